"""Current listings, backtests, price ranges, sales and visits on rows made up for the tests."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from landlens.operators import captures, linear, market
from landlens.operators.cleaning import FEATURES, LABEL

DAY = [datetime(2026, 1, 1) + timedelta(days=d) for d in range(60)]


def _current(spark, path):
    return sorted(tuple(r) for r in captures.current_listings(spark.read.parquet(path)).collect())


def test_batches_in_any_order_and_twice_give_the_same_table(spark, tmp_path):
    schema = "listing_id long, scraped_at timestamp_ntz, title string, area_m2 string"
    batches = [
        [(1, DAY[0], "old", "5"), (600_000, DAY[0], "b", None)],
        [(1, DAY[3], "new", None), (1, DAY[3], "new", "7"), (2, DAY[3], None, "1"), (2, DAY[3], None, "1")],
        [(2, DAY[2], "late", "9"), (3, DAY[2], "only", "2")],
    ]
    frames = [spark.createDataFrame(b, schema) for b in batches]
    expected = [(1, DAY[3], "new", "7", DAY[0]), (2, DAY[3], None, "1", DAY[2]), (3, DAY[2], "only", "2", DAY[2]), (600_000, DAY[0], "b", None, DAY[0])]
    for number, order in enumerate(([0, 1, 2], [2, 1, 0, 1, 2], [1, 1, 0, 2])):
        path = f"{tmp_path}/{number}"
        for batch in order:
            captures.merge_batch(frames[batch], path)
        assert _current(spark, path) == expected
    whole = frames[0].union(frames[1]).union(frames[2])
    assert sorted(tuple(r) for r in captures.newest_captures(whole).collect()) == expected


def test_only_new_days_are_loaded(spark, tmp_path, monkeypatch):
    rows = [(i % 5, DAY[i // 4], str(i)) for i in range(20)]
    listings = spark.createDataFrame(rows, "listing_id long, scraped_at timestamp_ntz, title string")
    read = []
    merge = captures.merge_batch
    monkeypatch.setattr(captures, "merge_batch", lambda batch, path: (read.append(batch.count()), merge(batch, path)))
    path = str(tmp_path)
    captures.load_new_batches(listings.where(F.col("scraped_at") <= DAY[2]), path)
    assert captures.load_new_batches(listings, path).count() == 5
    again = sorted(tuple(r) for r in captures.load_new_batches(listings, path).collect())
    assert read == [12, 8] and again == sorted(tuple(r) for r in captures.newest_captures(listings).collect())
    late = listings.union(spark.createDataFrame([(9, DAY[1], "late")], listings.schema))
    assert captures.load_new_batches(late, path).count() == 6 and read == [12, 8, 5]


def _clean_months(spark, months=(1, 2, 4), rows=60):
    rng = np.random.default_rng(8)
    made = [(datetime(2026, m, 1 + i % 28), *map(float, rng.uniform(2, 90, 3)), float(i % 7 + 1), float(rng.uniform(10, 80)) + m) for m in months for i in range(rows + 10 * m)]
    return spark.createDataFrame(made, "scraped_at timestamp_ntz, " + ", ".join(f"{c} double" for c in (*FEATURES, LABEL)))


def test_backtest_equals_separate_fits(spark):
    clean = _clean_months(spark)
    got = {r.month: r for r in market.monthly_backtest(clean, epochs=400).collect()}
    assert sorted(got) == [date(2026, 2, 1), date(2026, 4, 1)]
    for month, r in got.items():
        train = clean.where(F.col("scraped_at") < F.lit(month)).withColumn("split", F.lit("train"))
        model = linear.fit_linear(train, epochs=400)
        test = clean.where(F.trunc("scraped_at", "month") == F.lit(month)).select((F.col(LABEL) * F.col("area_m2")).alias("a"), (model.unit_price() * F.col("area_m2")).alias("p")).toPandas()
        wrong = test.a - test.p
        assert (r.train_rows, r.test_rows) == (train.count(), len(test))
        assert [r.mae, r.mse, r.rmse, r.r2] == pytest.approx([wrong.abs().mean(), (wrong**2).mean(), (wrong**2).mean() ** 0.5, 1 - (wrong**2).mean() / test.a.var(ddof=0)])
    assert market.monthly_backtest(clean.where("month(scraped_at) = 1")).count() == 0


def test_margins_hold_nine_in_ten(spark):
    # Linear errors 1 to 19 in one district, forest errors 0; eight rows are too few for a margin.
    rows = [("a", 50.0, 50.0 + e, 50.0) for e in range(1, 20)] + [("b", 5.0, -3.0, 4.0)] * 8 + [("c", 5.0, -3.0, 4.0)] * 9
    margins = market.price_margins(spark.createDataFrame(rows, "district string, actual_unit double, linear_unit double, random_forest_unit double"))
    got = {(r.model, r.district): r.margin_per_m2 for r in margins.collect()}
    assert got == {("linear", "a"): 18.0, ("random_forest", "a"): 0.0, ("linear", "b"): None, ("random_forest", "b"): None, ("linear", "c"): 5.0, ("random_forest", "c"): 1.0}
    priced = spark.createDataFrame([(1, "a", "linear", 10.0, 2.0, 20.0), (2, "z", "linear", 10.0, 2.0, 20.0)],
                                   "request_id long, district string, model string, price_per_m2_million double, area_m2 double, price_million_vnd double")
    ranges = sorted(tuple(r) for r in market.price_ranges(priced, margins).collect())
    assert ranges == [(1, "a", "linear", 20.0, 18.0, 0.0, 56.0), (2, "z", "linear", 20.0, None, None, None)]


def test_sale_index_equals_dense_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        month, district = int(rng.integers(1, 7)), f"d{int(rng.integers(0, 9))}"
        size = [float(v) for v in rng.uniform((30, 3, 2), (500, 20, 15))]
        rows.append((district, datetime(2026, month, 5), float(np.exp(0.1 * month + len(district) + np.log(size[0]) + rng.normal(0, 0.1))), *size))
    # This month and district meet no other, so nothing ties the month to the first one.
    rows += [("alone", datetime(2026, 9, 1), 900.0, 80.0, 5.0, 5.0), ("alone", datetime(2026, 9, 2), 950.0, 90.0, 6.0, 5.0)]
    sales = spark.createDataFrame(rows, "district string, sold_at timestamp_ntz, actual double, area_m2 double, frontage_m double, road_width_m double")
    got = {r.month.month: (r.sales, r["index"]) for r in market.sale_price_index(sales).collect()}
    months, districts = sorted({r[1].month for r in rows}), sorted({r[0] for r in rows})
    x = np.array([[*(r[1].month == m for m in months), *(r[0] == d for d in districts), np.log(r[3]), r[4], r[5]] for r in rows], float)
    fit = np.linalg.lstsq(x, np.log([r[2] for r in rows]), rcond=None)[0]
    assert got.pop(9) == (2, None)
    assert {m: v for m, (_, v) in got.items()} == pytest.approx({m: 100 * np.exp(fit[i] - fit[0]) for i, m in enumerate(months) if m != 9})
    assert market.sale_price_index(sales.limit(0)).count() == 0


def test_visits_end_after_more_than_thirty_minutes(spark):
    start = datetime(2026, 1, 1, 9, 50)
    minutes = [0, 20, 50, 80, 111, 111]
    errors = [None, "bad_number", None, "unknown_district", None, "bad_number"]
    rows = [(i, 7, start + timedelta(minutes=m), e) for i, (m, e) in enumerate(zip(minutes, errors))] + [(9, 8, start, None)]
    got = sorted(tuple(r) for r in market.request_sessions(spark.createDataFrame(rows[::-1], "request_id long, session_id long, ts timestamp_ntz, error string")).collect())
    late = start + timedelta(minutes=111)
    assert got == [(7, start, start + timedelta(minutes=80), 4, 2, "unknown_district"), (7, late, late, 2, 1, "bad_number"), (8, start, start, 1, 1, "priced")]


def test_unsold_parcels_count_while_they_are_watched(spark):
    current = spark.createDataFrame([(i, "land" if i < 6 else "house", "a", DAY[0]) for i in range(8)], "listing_id long, property_type string, district string, first_scraped_at timestamp_ntz")
    sold = [(0, DAY[10]), (0, DAY[5]), (1, DAY[5] + timedelta(hours=23)), (2, DAY[20]), (7, DAY[1]), (None, DAY[2]), (3, None), (4, DAY[0] - timedelta(days=1))]
    sales = spark.createDataFrame(sold, "listing_id long, sold_at timestamp_ntz")
    got = sorted(tuple(r) for r in market.time_to_sale(current, sales, spark.createDataFrame([("a",)], "district string")).collect())
    assert got == [("a", 5, 5, 2, pytest.approx(0.6)), ("a", 20, 3, 1, pytest.approx(0.4))]
