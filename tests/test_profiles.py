"""Hand-worked cases for district profiles, correlations, the chart sample and scaling."""

import pytest

from landlens.operators import charts, linear, profiling
from landlens.operators.cleaning import FEATURES, LABEL

CLEAN_SCHEMA = (
    "listing_id long, scraped_at timestamp_ntz, district string, area_m2 double, frontage_m double, "
    "road_width_m double, district_code double, price_per_m2_million double"
)


def _clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_district_report_keeps_seven_rows_with_zeros(spark):
    rows = [(1, None, "Hai Chau", 100.0, 5.0, 7.0, 1.0, 10.0), (2, None, "Hai Chau", 200.0, 5.0, 7.0, 1.0, 20.0),
            (3, None, "Other", 50.0, 5.0, 7.0, 1.0, 99.0), (4, None, "Cam Le ", 50.0, 5.0, 7.0, 6.0, 99.0)]
    dims = spark.createDataFrame(
        [(1, "Hai Chau", "Hải Châu"), (2, "Thanh Khe", "Thanh Khê"), (3, "Son Tra", "Sơn Trà"),
         (4, "Ngu Hanh Son", "Ngũ Hành Sơn"), (5, "Lien Chieu", "Liên Chiểu"), (6, "Cam Le", "Cẩm Lệ"),
         (7, "Hoa Vang", "Hòa Vang")], "district_code int, district string, label string")
    report = profiling.district_report(_clean(spark, rows), dims).collect()
    assert [r.district_code for r in report] == list(range(1, 8))
    assert (report[0].listings, report[0].avg_price_per_m2, report[0].avg_area_m2) == (2, 15.0, 150.0)
    assert all((r.listings, r.avg_price_per_m2, r.avg_area_m2) == (0, 0.0, 0.0) for r in report[1:])
    counts = {r.district: r.listings for r in profiling.count_by_district(_clean(spark, rows)).collect()}
    assert counts == {"Hai Chau": 2, "Other": 1, "Cam Le ": 1}


def test_constant_columns_correlate_as_zero(spark):
    rows = [(i, None, "d", float(i), 5.0, float(i % 3), 2.0, 3.0 * i + 1) for i in range(1, 30)]
    cells = {(r.x, r.y): r.v for r in profiling.correlation_cells(_clean(spark, rows)).collect()}
    assert len(cells) == 25
    assert cells[("frontage_m", "frontage_m")] == 0.0
    assert cells[("district_code", "area_m2")] == 0.0
    assert cells[("area_m2", "area_m2")] == 1.0
    assert cells[("area_m2", LABEL)] == 1.0
    assert all(cells[(x, y)] == cells[(y, x)] for x, y in cells)
    grid = profiling.correlation_pivot(profiling.correlation_cells(_clean(spark, rows))).collect()
    assert [g.y for g in grid] == [*FEATURES, LABEL]


def test_trend_line_hand_case(spark):
    rows = [(1, None, "d", 1.0, 5.0, 7.0, 1.0, 10.0), (2, None, "d", 2.0, 5.0, 7.0, 1.0, 0.0),
            (3, None, "d", 3.0, 5.0, 7.0, 1.0, 0.0)]
    sample = charts.sample_fixed(_clean(spark, rows).select("listing_id", "scraped_at", "area_m2", LABEL))
    assert sample.count() == 3
    fit = charts.trend_fit(sample).first()
    assert fit.slope == pytest.approx(-5.0) and fit.n == 3
    ends = {r.end: (r.x, r.y) for r in charts.trend_line(sample).collect()}
    assert ends == {"min": (1.0, 8.33), "max": (3.0, 0.0)}
    flat = _clean(spark, [(i, None, "d", 5.0, 5.0, 7.0, 1.0, float(i)) for i in range(4)])
    flat_sample = charts.sample_fixed(flat.select("listing_id", "scraped_at", "area_m2", LABEL))
    assert charts.trend_fit(flat_sample).count() == 0 and charts.trend_line(flat_sample).count() == 0


def test_sample_takes_the_first_ranks_only_when_there_are_more(spark):
    rows = [(i, None, "d", float(i), 5.0, 7.0, 1.0, float(i)) for i in range(1, 501)]
    chart_rows = _clean(spark, rows).select("listing_id", "scraped_at", "area_m2", LABEL)
    sample = charts.sample_fixed(chart_rows).collect()
    assert [r.sample_rank for r in sample] == list(range(1, 351))
    assert len({r.listing_id for r in sample}) == 350
    small = charts.sample_fixed(chart_rows.where("listing_id <= 40"))
    assert small.count() == 40


def test_scaler_uses_train_rows_and_population_std(spark):
    rows = [(i, "train" if v < 4 else "test", v, 1.0, 1.0, 1.0, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0])]
    split = spark.createDataFrame(rows, "split_rank long, split string, " + ", ".join(f"{c} double" for c in FEATURES)
                                  + f", {LABEL} double")
    model = linear.fit_linear(split, epochs=1)
    assert model.feature_mean[0] == pytest.approx(2.0)
    assert model.feature_std[0] == pytest.approx(0.816497, rel=1e-6)
    assert model.feature_std[1] == 1.0  # a constant column scales by 1
    z = {r.split: r.z_area_m2 for r in linear.standardize(split, model).where("split_rank = 3").collect()}
    assert z["test"] == pytest.approx(2.449490, rel=1e-6)
    hist = linear.loss_history(spark, model).collect()
    assert len(hist) == 1 and hist[0].epoch == 0
