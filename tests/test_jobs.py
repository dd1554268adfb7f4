"""The writing jobs: model store reuse, request pricing reruns and the report export."""

import json

from pyspark.sql import functions as F

from landlens.operators import pricing
from landlens.plans import catalog, jobs
from landlens.plans.training import ModelStore, model_store
from landlens.sources import tables
from landlens.sources.storage import small_table
from tests.frames import rows


def test_training_reuses_stored_models_for_unchanged_input(spark, sf001, tmp_path):
    listings = tables.load_listings(spark, sf001)
    path = [tables.table_path(sf001, "listings")]
    first = ModelStore(spark, listings, path, root=str(tmp_path))
    results = first.train_all().collect()
    assert {r.model for r in results} == {"linear", "random_forest"}
    assert set(first.refitted) == {"clean_split", "linear", "forest"}
    second = ModelStore(spark, listings, path, root=str(tmp_path))
    again = second.train_all().collect()
    assert second.refitted == [] and second.path == first.path
    assert [r.asDict() for r in again] == [r.asDict() for r in results]
    forest_r2 = {r.model: r.r2 for r in results}
    assert forest_r2["random_forest"] > forest_r2["linear"]


def test_refresh_reports_reuse(spark, sf001):
    catalog.train_price_models(spark, sf001)
    row = catalog.refresh_model(spark, sf001).first()
    assert row.reused and row.refitted == []


def test_price_requests_job_writes_each_request_once(spark, sf001, tmp_path):
    store = model_store(spark, sf001)
    requests = tables.load_requests(spark, sf001)
    districts = small_table(tables.load_districts(spark, sf001))
    out = str(tmp_path / "job")
    first = jobs.price_requests_job(spark, requests, districts, store, out)
    n = first.count()
    assert n == requests.select("request_id").distinct().count()
    second = jobs.price_requests_job(spark, requests, districts, store, out)
    assert second.count() == n
    assert second.select("request_id").distinct().count() == n
    priced = second.where(F.col("error").isNull())
    assert priced.where("price_per_m2_million < 0 or price_million_vnd < 0").count() == 0
    linear_rows = priced.where("model = 'linear'").select(*pricing.PRICED_COLUMNS)
    expected = catalog.price_parcels_linear(spark, sf001)
    assert rows(linear_rows.toPandas(), 12) == rows(expected.toPandas(), 12)
    rejected = second.where(F.col("error").isNotNull())
    assert rejected.where("price_per_m2_million is not null or algorithm is not null").count() == 0


def test_report_export_round_trips(spark, sf001, tmp_path):
    store = model_store(spark, sf001)
    districts = small_table(tables.load_districts(spark, sf001))
    out = str(tmp_path / "report")
    written = {r.part: r for r in jobs.report_export(store, districts, out).collect()}
    assert written["district_report"].rows == 7
    assert written["heatmap_points"].rows == 25
    assert written["loss"].rows == 120
    text = spark.read.text(f"{out}/bundle").first()[0]
    bundle = json.loads(text)
    assert len(bundle["district_report"]) == 7
    assert len(bundle["scatter_points"]) == written["scatter_points"].rows
    assert {m["model"] for m in bundle["metric_comparison"]} == {"linear", "random_forest"}


def test_changed_input_gets_a_new_store_and_a_refit(spark, sf001, tmp_path):
    folder = str(tmp_path / "listings")
    tables.load_listings(spark, sf001).write.parquet(folder)
    root = str(tmp_path / "store")
    first = ModelStore(spark, spark.read.parquet(folder), [folder], root=root)
    first.linear()
    assert "linear" in first.refitted
    same = ModelStore(spark, spark.read.parquet(folder), [folder], root=root)
    same.linear()
    assert same.refitted == [] and same.path == first.path
    # A new crawl batch lands in the folder.
    tables.load_listings(spark, sf001).limit(50).write.mode("append").parquet(folder)
    changed = ModelStore(spark, spark.read.parquet(folder), [folder], root=root)
    assert changed.path != first.path
    changed.linear()
    assert set(changed.refitted) == {"clean_split", "linear"}
    assert changed.clean().count() > first.clean().count()


def test_price_requests_job_appends_only_new_requests(spark, sf001, tmp_path):
    store = model_store(spark, sf001)
    requests = tables.load_requests(spark, sf001)
    districts = small_table(tables.load_districts(spark, sf001))
    cut = requests.approxQuantile("request_id", [0.5], 0.0)[0]
    out = str(tmp_path / "job")
    early = jobs.price_requests_job(spark, requests.where(F.col("request_id") <= cut), districts, store, out)
    early_rows = {r.request_id: r.asDict() for r in early.collect()}
    later = jobs.price_requests_job(spark, requests, districts, store, out)
    later_rows = {r.request_id: r.asDict() for r in later.collect()}
    assert len(later_rows) == later.count() == requests.select("request_id").distinct().count()
    assert all(later_rows[k] == v for k, v in early_rows.items())
