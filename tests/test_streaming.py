"""Streams over requests arriving in several files, stopped and restarted.

After the last file, each stream's result must equal the batch query over the
same rows; repeated deliveries of a request in a later file count once.
"""

import os

import pytest
from pyspark.sql import functions as F

from landlens.operators import cleaning, pricing
from landlens.operators import requests as req
from landlens.plans import catalog
from landlens.plans.training import model_store
from landlens.sources import tables
from landlens.sources.storage import small_table
from landlens.streaming import requests_stream as rs
from tests.frames import rows


def _write_parts(df, folder, n_parts, key):
    """Cut a table into files by key range, oldest first, and return their paths."""
    bounds = df.approxQuantile(key, [i / n_parts for i in range(1, n_parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(n_parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:02d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, folder, upto):
    """Link the first ``upto`` written parts into the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(folder, os.path.basename(p) + "-" + f)
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


@pytest.fixture(scope="module")
def setup(spark, sf001, tmp_path_factory):
    base = tmp_path_factory.mktemp("streams")
    requests = tables.load_requests(spark, sf001)
    # Re-deliver a slice of early requests inside the last file.
    again = requests.orderBy("request_id").limit(40)
    parts = _write_parts(requests, str(base / "parts"), 4, "request_id")
    again.coalesce(1).write.mode("append").parquet(parts[-1])
    store = model_store(spark, sf001)
    districts = small_table(tables.load_districts(spark, sf001))
    all_rows = spark.read.parquet(*parts)
    return {"base": base, "parts": parts, "store": store, "districts": districts, "all": all_rows}


def _run_twice(setup, name, start):
    src = str(setup["base"] / f"src-{name}")
    out, ckpt = str(setup["base"] / f"out-{name}"), str(setup["base"] / f"ckpt-{name}")
    _stage(setup["parts"], src, 2)
    start(src, out, ckpt)
    _stage(setup["parts"], src, 4)
    start(src, out, ckpt)  # restart from the checkpoint
    return out


def _same(a, b, digits=9):
    assert rows(a.toPandas(), digits) == rows(b.toPandas(), digits)


def test_stream_error_counts_equal_batch(spark, setup):
    out = _run_twice(setup, "counts", lambda s, o, c: rs.stream_request_outcomes(
        spark, s, setup["districts"], o, c))
    _same(rs.rejects_view(spark, out), req.request_rejects(setup["all"], setup["districts"]))
    _same(rs.error_counts_view(spark, out), req.request_error_counts(setup["all"], setup["districts"]))


def test_stream_pricing_and_quarantine_equal_batch(spark, setup):
    store = setup["store"]
    out = _run_twice(setup, "price", lambda s, o, c: rs.stream_price_requests(
        spark, s, setup["districts"], store.linear(), store.forest(), o, c))
    priced = spark.read.parquet(f"{out}/prediction_log").drop("batch_id")
    valid = pricing.valid_requests(setup["all"], setup["districts"])
    _same(priced.select(*pricing.PRICED_COLUMNS),
          pricing.price_parcels(valid, store.linear(), store.forest()).select(*pricing.PRICED_COLUMNS), 7)
    assert priced.count() == priced.select("request_id").distinct().count()
    rejected = spark.read.parquet(f"{out}/rejected_requests").drop("batch_id")
    _same(rejected, req.request_rejects(setup["all"], setup["districts"]))


def test_stream_last_prediction_equals_batch(spark, setup):
    lin = setup["store"].linear()
    out = _run_twice(setup, "last", lambda s, o, c: rs.stream_newest_predictions(
        spark, s, setup["districts"], lin, o, c, limit=1))
    got = rs.last_view(spark, out)
    valid = pricing.valid_requests(setup["all"], setup["districts"])
    _same(got, pricing.last_prediction(pricing.price_linear(valid, lin), by=("session_id",)), 7)


def test_stream_recent_predictions_equal_batch(spark, setup):
    lin = setup["store"].linear()
    out = _run_twice(setup, "recent", lambda s, o, c: rs.stream_newest_predictions(
        spark, s, setup["districts"], lin, o, c))
    got = rs.recent_view(spark, out, setup["districts"])
    valid = pricing.valid_requests(setup["all"], setup["districts"])
    _same(got, pricing.recent_predictions(pricing.price_linear(valid, lin), setup["districts"]), 7)


def test_stream_listing_counts_equal_batch(spark, sf001, setup):
    listings = tables.load_listings(spark, sf001)
    parts = _write_parts(listings, str(setup["base"] / "listing-parts"), 3, "listing_id")
    src = str(setup["base"] / "listing-src")
    out, ckpt = str(setup["base"] / "listing-out"), str(setup["base"] / "listing-ckpt")
    _stage(parts, src, 1)
    rs.stream_listing_counts(spark, src, out, ckpt)
    _stage(parts, src, 3)
    rs.stream_listing_counts(spark, src, out, ckpt)
    got = rs.latest_per_key(spark.read.parquet(out), ["district"]).select("district", "listings")
    batch = cleaning.ranged_listings(listings).groupBy("district").agg(F.count(F.lit(1)).alias("listings"))
    _same(got, batch)


def test_a_replayed_batch_replaces_only_its_own_output(spark, tmp_path):
    path = str(tmp_path / "sink")
    rs.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "request_id long, v string"), 0, path)
    rs.write_batch(spark.createDataFrame([(3, "c")], "request_id long, v string"), 1, path)
    # Batch 1 runs again after a failure and writes its rows again.
    rs.write_batch(spark.createDataFrame([(3, "c")], "request_id long, v string"), 1, path)
    got = sorted((r.request_id, r.batch_id) for r in spark.read.parquet(path).collect())
    assert got == [(1, 0), (2, 0), (3, 1)]
    latest = rs.latest_per_key(spark.read.parquet(path), ["request_id"]).collect()
    assert sorted(r.request_id for r in latest) == [1, 2, 3]


def test_valid_requests_alone_give_no_rejects(spark, setup, tmp_path):
    valid = pricing.valid_requests(setup["all"], setup["districts"]).select("request_id")
    setup["all"].join(valid, "request_id", "left_semi").limit(20).coalesce(1).write.parquet(str(tmp_path / "source"))
    store, out = setup["store"], str(tmp_path / "priced")
    rs.stream_price_requests(spark, str(tmp_path / "source"), setup["districts"], store.linear(), store.forest(), out, str(tmp_path / "c1"))
    assert rs.read_sink(spark, f"{out}/rejected_requests", rs.OUTCOME_SCHEMA).count() == 0
    rs.stream_request_outcomes(spark, str(tmp_path / "source"), setup["districts"], str(tmp_path / "outcomes"), str(tmp_path / "c2"))
    assert rs.rejects_view(spark, str(tmp_path / "outcomes")).count() == 0


@pytest.fixture(scope="module")
def small_files(spark, sf001, tmp_path_factory):
    data = str(tmp_path_factory.mktemp("small-files"))
    for name in ("requests", "listings", "districts"):
        tables.read_table(spark, sf001, name).repartition(5).write.parquet(tables.table_path(data, name))
    return data


@pytest.mark.parametrize("name", ["price_requests", "request_rejects", "listing_counts", "recent_predictions", "last_prediction"])
def test_a_backlog_of_small_files_takes_one_batch(spark, small_files, monkeypatch, name):
    batches, write = set(), rs.write_batch
    monkeypatch.setattr(rs, "write_batch", lambda df, batch_id, path: (batches.add(batch_id), write(df, batch_id, path)))
    assert getattr(catalog, f"stream_{name}")(spark, small_files).count() > 0
    assert batches == {0}
