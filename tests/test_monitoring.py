"""Monitors of listings and requests on small rows made up for the tests, with results worked out by hand."""

from datetime import date, datetime

from landlens.operators import monitoring, profiling

INF = float("inf")


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_recaptures_take_the_lowest_price_of_a_time_and_skip_missing_prices(spark):
    a, b, c = datetime(2026, 1, 1), datetime(2026, 1, 2, 12), datetime(2026, 2, 1)
    rows = [(1, a, 40.0), (1, a, 40.0), (1, b, 44.0), (1, b, 42.0), (1, c, None), (1, c, INF), (2, a, 10.0), (2, a, 11.0), (3, b, 7.0), (3, a, 7.0)]
    parsed = spark.createDataFrame(rows, "listing_id long, scraped_at timestamp_ntz, price_per_m2_million double")
    assert _set(monitoring.listing_recaptures(parsed)) == {(1, 2, a, b, 40.0, 42.0, 1.5), (3, 2, a, b, 7.0, 7.0, 1.5)}


def test_ninety_days_are_not_stale(spark):
    seen = datetime(2026, 4, 1)
    rows = [("Cam Le", seen, datetime(2026, 1, 1)), ("Cam Le", seen, datetime(2025, 12, 31, 23, 59, 59)), ("Cam Le", seen, None),
            ("Cam Le", seen, datetime(2026, 5, 1)), ("cam le", seen, seen)]
    clean = spark.createDataFrame(rows, "district string, scraped_at timestamp_ntz, posted_at timestamp_ntz")
    assert _set(monitoring.stale_listing_share(clean)) == {("Cam Le", 4, 1, 1, 0.25), ("cam le", 1, 0, 0, 0.0)}


def test_variants_differ_by_case_accents_or_outer_space_only(spark):
    districts = spark.createDataFrame([("Hoa Vang",), ("Cam Le",)], "district string")
    texts = ["Hoa Vang", "Hòa Vang", "Hoà Vang", "Hoà Vang", "CAM LE", " Cam Le ", "Cam  Le", "Other", "", None, "CAM LE"]
    listings = spark.createDataFrame([(t,) for t in texts], "district string")
    clean = spark.createDataFrame([("CAM LE",), ("Hoa Vang",)], "district string")
    checked = spark.createDataFrame([("cam le", "unknown_district"), ("cam le", "bad_number"), ("Cam Le", None)], "district string, error string")
    assert _set(monitoring.district_name_variants(listings, clean, checked, districts)) == {
        ("listings", "Hòa Vang", "Hoa Vang", 1, 0), ("listings", "Hoà Vang", "Hoa Vang", 1, 0), ("listings", "Hoà Vang", "Hoa Vang", 1, 0),
        ("listings", "CAM LE", "Cam Le", 2, 1), ("listings", " Cam Le ", "Cam Le", 1, 0), ("requests", "cam le", "Cam Le", 2, 1)}


def test_trend_compares_with_the_month_directly_before(spark):
    def row(month, price, district="Cam Le"):
        return district, datetime(2026, month, 15), price

    rows = [row(1, 10.0), row(1, 20.0), row(1, 20.0), row(1, 40.0), row(2, 30.0), row(2, 20.0), row(4, 5.0), row(2, 1.0, "cam le")]
    clean = spark.createDataFrame(rows, "district string, scraped_at timestamp_ntz, price_per_m2_million double")
    districts = spark.createDataFrame([("Cam Le",)], "district string")
    assert _set(monitoring.price_trend_by_district(clean, districts)) == {
        (date(2026, 1, 1), "Cam Le", 4, 20.0, None), (date(2026, 2, 1), "Cam Le", 2, 25.0, 0.25), (date(2026, 4, 1), "Cam Le", 1, 5.0, None)}


def test_values_at_the_training_bounds_are_inside(spark):
    schema = "area_m2 double, frontage_m double, road_width_m double"
    train = spark.createDataFrame([(50.0, 4.0, 3.0), (200.0, 10.0, 8.0)], schema)
    valid = spark.createDataFrame([(50.0, 10.0, 2.0), (200.5, 3.0, 9.0), (9000.0, 5.0, 5.0)], schema)
    assert _set(monitoring.requests_outside_training(valid, train)) == {
        ("area_m2", 50.0, 200.0, 3, 0, 2), ("frontage_m", 4.0, 10.0, 3, 1, 0), ("road_width_m", 3.0, 8.0, 3, 1, 1)}


def test_heatmap_places_cells_by_label(spark):
    cells = spark.createDataFrame([("area_m2", "price_per_m2_million", -0.25)], "x string, y string, v double")
    assert _set(profiling.correlation_heatmap(cells)) == {(5, 1, "Diện tích", "Đơn giá", -0.25)}
