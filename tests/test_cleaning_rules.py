"""Hand-worked cases for parsing, cleaning, quantiles and the exact split."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from landlens.functions.columns import floor_zero, parse_number, round_even
from landlens.operators import cleaning, ranking
from landlens.operators.quantiles import approx_quantiles, exact_quantiles
from landlens.sources import tables


def _listing(i, unit, area="100", **kw):
    row = {
        "listing_id": i, "property_type": "land", "area_m2": area, "frontage_m": "5", "road_width_m": "7",
        "district": "Cam Le", "district_code": "6", "price_million_vnd": "5000", "price_per_m2_million": str(unit),
    }
    row.update(kw)
    return row


def _frame(spark, rows):
    cols = ["listing_id", "property_type", "area_m2", "frontage_m", "road_width_m", "district", "district_code",
            "price_million_vnd", "price_per_m2_million"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 "listing_id long, " + ", ".join(f"{c} string" for c in cols[1:]))


def test_parse_number_accepts_only_plain_decimals(spark):
    texts = [" 5 ", "1e2", "2.5E2", "+80", "75.", ".5", "5d", "2f", "0x1p3", "1,5", "1_0", "120m2", "NaN",
             "１００", "abc", "", None, "inf", "-Infinity", "INF"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got[:6] == [5.0, 100.0, 250.0, 80.0, 75.0, 0.5]
    assert got[6:17] == [None] * 11
    assert got[17] == math.inf and got[18] == -math.inf and got[19] == math.inf
    no_inf = [r[0] for r in df.select(parse_number("t", allow_infinity=False)).collect()]
    assert no_inf[17:] == [None, None, None]


def test_missing_text_becomes_null_for_district_only(spark):
    rows = [_listing(1, 50, district="N/A"), _listing(2, 50, district="NA "), _listing(3, 50, district="")]
    out = cleaning.coerce_numeric(_frame(spark, rows)).orderBy("listing_id").collect()
    assert [r.district for r in out] == [None, "NA ", None]


def test_land_filter_is_exact(spark):
    rows = [_listing(1, 50, property_type=t) for t in ("land", "Land", "land ", "house", None)]
    assert cleaning.filter_land(_frame(spark, rows)).count() == 1
    assert cleaning.filter_land(_frame(spark, rows).drop("property_type")).count() == 5


def test_range_bounds_are_inclusive(spark):
    rows = [_listing(i, 50, area=a) for i, a in enumerate(["19.99", "20", "5000", "5000.01"])]
    kept = cleaning.ranged_listings(_frame(spark, rows)).select("area_m2").collect()
    assert sorted(r[0] for r in kept) == [20.0, 5000.0]


def test_quantile_trim_of_one_to_hundred(spark):
    rows = [_listing(i, i) for i in range(1, 101)]
    ranged = cleaning.ranged_listings(_frame(spark, rows))
    lo, hi = cleaning.trim_bounds(ranged)
    assert lo == pytest.approx(5.95) and hi == pytest.approx(95.05)
    assert cleaning.trim_quantiles(ranged, (lo, hi)).count() == 90


def test_exact_quantiles_narrowing_path_agrees_with_sorting(spark):
    import random

    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(3, 1), 2) for _ in range(5000)] + [7.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.05, 0.5, 0.95, 0.98, 1.0]
    small_brackets = exact_quantiles(df, "v", probs, bracket_rows=50)
    srt = sorted(values)
    n = len(srt)
    for p in probs:
        pos = (n - 1) * p
        k = math.floor(pos)
        want = srt[k] + (srt[min(k + 1, n - 1)] - srt[k]) * (pos - k)
        assert small_brackets[p] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_approx_quantiles_are_present_values_within_rank_error(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.p: r.value for r in approx_quantiles(df, "v", [0.05, 0.95]).collect()}
    srt = sorted(values)
    for p, v in got.items():
        assert v in set(values)
        lo_rank = srt.index(v) + 1
        hi_rank = len(srt) - srt[::-1].index(v)
        assert lo_rank - 0.001 * len(srt) <= p * len(srt) <= hi_rank + 0.001 * len(srt)


def test_too_few_rows_fail_and_twenty_pass(spark):
    with pytest.raises(cleaning.TooFewRowsError):
        cleaning.clean_listings(_frame(spark, [_listing(i, i) for i in range(1, 24)]))
    clean = cleaning.clean_listings(_frame(spark, [_listing(i, i) for i in range(1, 25)]))
    assert clean.count() == 20
    split = ranking.train_test_split(clean)
    assert split.where("split = 'test'").count() == 4


def test_missing_columns_are_named_together(spark):
    df = _frame(spark, [_listing(1, 50)]).drop("frontage_m", "price_million_vnd")
    with pytest.raises(tables.MissingColumnsError) as err:
        cleaning.clean_listings(df)
    assert "frontage_m, price_million_vnd" in str(err.value)
    report = tables.missing_columns_report(spark, df).collect()
    assert [(r.position, r.column) for r in report] == [(2, "frontage_m"), (6, "price_million_vnd")]


def test_columns_bind_by_name(spark):
    df = _frame(spark, [_listing(i, i) for i in range(1, 41)])
    shuffled = df.select(*reversed(df.columns))
    a = cleaning.clean_listings(df).orderBy("listing_id").collect()
    b = cleaning.clean_listings(tables.scan_listings(shuffled)).orderBy("listing_id").collect()
    assert [r.asDict() for r in a] == [r.asDict() for r in b]


def test_round_even_and_floor_zero(spark):
    df = spark.createDataFrame([(7.25, -3.0), (2.5, None), (0.125, 4.0)], "v double, w double")
    out = df.select(round_even("v", 1).alias("r1"), round_even("v", 0).alias("r0"), floor_zero("w").alias("f")).collect()
    assert [r.r1 for r in out] == [7.2, 2.5, 0.1]
    assert [r.r0 for r in out] == [7.0, 2.0, 0.0]
    assert [r.f for r in out] == [0.0, None, 4.0]


def test_split_is_exact_disjoint_and_independent_of_partitioning(spark):
    rows = [_listing(i % 37, 10 + (i * 7) % 80) for i in range(400)]  # repeated ids and copies
    clean = cleaning.ranged_listings(_frame(spark, rows))
    a = ranking.train_test_split(clean).select("split_rank", "split", "listing_id", "price_per_m2_million")
    b = ranking.train_test_split(clean.repartition(7)).select("split_rank", "split", "listing_id", "price_per_m2_million")
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    assert [r.split_rank for r in ra] == list(range(1, 401))
    assert sum(r.split == "test" for r in ra) == 80


def test_split_handles_a_hot_listing(spark):
    # One listing captured many times holds a third of the rows.
    base = spark.range(300).select(
        F.when(F.col("id") < 100, F.lit(5)).otherwise(F.col("id")).alias("listing_id"),
        F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("scraped_at"),
        (F.col("id") % 9).cast("double").alias("v"),
    )
    got = ranking.exact_rank(base, "42:", rank_col="r").orderBy("r").collect()
    expected = sorted(base.collect(), key=lambda row: (
        hashlib.md5(f"42:{row.listing_id}".encode()).hexdigest(), row.listing_id, row.scraped_at, row.v))
    assert [r.r for r in got] == list(range(1, 301)) and got[0]._n == 300
    assert [(r.listing_id, r.scraped_at) for r in got] == [(e.listing_id, e.scraped_at) for e in expected]


def test_split_spreads_large_groups_of_copies(spark, tmp_path):
    base = spark.range(6000).select(F.lit(1).cast("long").alias("listing_id"), F.lit(2.0).alias("v"))
    base = base.unionByName(spark.range(5).select((F.col("id") + 10).alias("listing_id"), F.lit(1.0).alias("v")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions stay apart, as large ones would
    try:
        ranking.write_ranked(base, str(tmp_path), "42:")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranked = ranking.read_ranked(spark, str(tmp_path), "r")
    assert sorted(r.r for r in ranked.collect()) == list(range(1, 6006))
    before = sorted(r["_before"] for r in spark.read.parquet(f"{tmp_path}/starts").collect())
    assert len(before) > 4 and max(b - a for a, b in zip(before, [*before[1:], 6005])) < 2000
    for first in (0, 1, 7, 4000, 9999):
        assert ranking.read_ranked(spark, str(tmp_path), "r", first).count() == min(first, 6005)


def test_split_of_no_rows_is_empty(spark):
    assert ranking.train_test_split(spark.range(0).withColumnRenamed("id", "listing_id")).count() == 0


def test_split_shuffles_full_rows_once(spark):
    from tests.frames import plan_text

    rows = [_listing(i, 10 + (i * 7) % 80) for i in range(200)]
    clean = cleaning.ranged_listings(_frame(spark, rows))
    plan = plan_text(ranking.in_hash_order(clean, "42:"))
    tree = plan.split("\n\n\n")[0]
    assert tree.count("Exchange") == 1 and "rangepartitioning" in plan and "SinglePartition" not in plan
