"""Every query with a SQL statement of what it returns is checked against it.

The SQL runs in DuckDB over the same Parquet tables; results must agree row
for row (floats to nine significant digits).
"""

import pytest
from pyspark.sql import functions as F

from landlens.operators import captures, charts, cleaning, evaluation, linear, market, monitoring, pricing, profiling, ranking, requests
from landlens.plans import catalog
from tests.frames import assert_same, duck

CASES = {
    "scan_listings": cleaning.SCAN_LISTINGS_SQL,
    "require_columns": cleaning.REQUIRE_COLUMNS_SQL,
    "filter_land": cleaning.FILTER_LAND_SQL,
    "coerce_numeric": cleaning.COERCE_NUMERIC_SQL,
    "drop_incomplete": cleaning.DROP_INCOMPLETE_SQL,
    "filter_ranges": cleaning.FILTER_RANGES_SQL,
    "exact_quantiles": cleaning.EXACT_QUANTILES_SQL,
    "trim_quantiles": cleaning.TRIM_QUANTILES_SQL,
    "require_min_rows": cleaning.REQUIRE_MIN_ROWS_SQL,
    "clean_listings": cleaning.CLEAN_LISTINGS_SQL,
    "select_features": cleaning.SELECT_FEATURES_SQL,
    "trim_upper_tails": cleaning.TRIM_UPPER_TAILS_SQL,
    "cleaning_funnel": cleaning.CLEANING_FUNNEL_SQL,
    "listing_rejects": cleaning.LISTING_REJECTS_SQL,
    "district_dimension": profiling.DISTRICT_DIMENSION_SQL,
    "count_by_district": profiling.COUNT_BY_DISTRICT_SQL,
    "avg_price_by_district": profiling.AVG_PRICE_BY_DISTRICT_SQL,
    "avg_area_by_district": profiling.AVG_AREA_BY_DISTRICT_SQL,
    "district_report": profiling.DISTRICT_REPORT_SQL,
    "correlation_matrix": profiling.CORRELATION_MATRIX_SQL,
    "correlation_pivot": profiling.CORRELATION_PIVOT_SQL,
    "listing_recaptures": monitoring.LISTING_RECAPTURES_SQL,
    "stale_listing_share": monitoring.STALE_LISTING_SHARE_SQL,
    "price_trend_by_district": monitoring.PRICE_TREND_BY_DISTRICT_SQL,
    "requests_outside_training": monitoring.REQUESTS_OUTSIDE_TRAINING_SQL,
    "train_test_split": ranking.TRAIN_TEST_SPLIT_SQL,
    "train_test_split_ratio": ranking.TRAIN_TEST_SPLIT_RATIO_SQL,
    "dataset_summary": ranking.DATASET_SUMMARY_SQL,
    "sample_fixed": charts.SAMPLE_FIXED_SQL,
    "scatter_points": charts.SCATTER_POINTS_SQL,
    "trend_fit": charts.TREND_FIT_SQL,
    "trend_line": charts.TREND_LINE_SQL,
    "scaler_stats": linear.SCALER_STATS_SQL,
    "standardize": linear.STANDARDIZE_SQL,
    "gradient_step": linear.GRADIENT_STEP_SQL,
    "linear_fit": linear.LINEAR_FIT_SQL,
    "loss_history": linear.LOSS_HISTORY_SQL,
    "mse_loss": linear.MSE_LOSS_SQL,
    "linear_response": linear.LINEAR_RESPONSE_SQL,
    "linear_score": linear.LINEAR_SCORE_SQL,
    "loss_curve": linear.LOSS_CURVE_SQL,
    "align_predictions": evaluation.ALIGN_PREDICTIONS_SQL,
    "regression_metrics": evaluation.REGRESSION_METRICS_SQL,
    "model_results_linear": evaluation.MODEL_RESULTS_LINEAR_SQL,
    "actual_vs_predicted_linear": evaluation.ACTUAL_VS_PREDICTED_LINEAR_SQL,
    "identity_line": evaluation.IDENTITY_LINE_SQL,
    "residuals_by_district": evaluation.RESIDUALS_BY_DISTRICT_SQL,
    "normalize_requests": requests.NORMALIZE_REQUESTS_SQL,
    "validate_requests": requests.VALIDATE_REQUESTS_SQL,
    "encode_district": requests.ENCODE_DISTRICT_SQL,
    "label_district": requests.LABEL_DISTRICT_SQL,
    "request_rejects": requests.REQUEST_REJECTS_SQL,
    "request_error_counts": requests.REQUEST_ERROR_COUNTS_SQL,
    "price_parcels_linear": pricing.PRICE_PARCELS_LINEAR_SQL,
    "recent_predictions": pricing.RECENT_PREDICTIONS_SQL,
    "last_prediction_linear": pricing.LAST_PREDICTION_LINEAR_SQL,
    "price_listings_linear": pricing.PRICE_LISTINGS_LINEAR_SQL,
    "predicted_price_by_district": pricing.PREDICTED_PRICE_BY_DISTRICT_SQL,
    "stream_request_rejects": requests.REQUEST_REJECTS_SQL,
    "stream_request_error_counts": requests.REQUEST_ERROR_COUNTS_SQL,
    "stream_recent_predictions": pricing.RECENT_PREDICTIONS_SQL,
    "stream_last_prediction": pricing.LAST_PREDICTION_LINEAR_SQL,
    "stream_listing_counts": cleaning.STREAM_LISTING_COUNTS_SQL,
    "current_listings": captures.CURRENT_LISTINGS_SQL,
    "time_to_sale": market.TIME_TO_SALE_SQL,
    "request_sessions": market.REQUEST_SESSIONS_SQL,
}

# Values that are a gradient-descent iterate or an average of one carry
# rounding differences between two engines; compare them more coarsely.
COARSE = {
    "gradient_step", "linear_fit", "loss_history", "mse_loss", "linear_response", "linear_score",
    "align_predictions", "regression_metrics", "model_results_linear", "residuals_by_district",
    "price_parcels_linear", "last_prediction_linear", "price_listings_linear", "predicted_price_by_district",
    "stream_last_prediction",
}


@pytest.fixture(scope="module")
def con_odd():
    from tests.conftest import scale_dir

    return duck(scale_dir("odd"))


@pytest.fixture(scope="module")
def con_sf01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf01, con_sf01, name):
    df = getattr(catalog, name)(spark, sf01)
    digits = 7 if name in COARSE else 9
    if name == "gradient_step" or name == "linear_fit":
        # The intercept is zero up to rounding in both engines.
        df = df.withColumn("weight", F.when(F.abs("weight") < 1e-12, F.lit(0.0)).otherwise(F.col("weight")))
        sql = f"SELECT term, CASE WHEN abs(weight) < 1e-12 THEN 0.0 ELSE weight END AS weight FROM ({CASES[name]})"
    else:
        sql = CASES[name]
    assert_same(df, sql, con_sf01, digits)


@pytest.mark.parametrize("name", ["clean_listings", "listing_rejects", "cleaning_funnel", "train_test_split",
                                  "exact_quantiles", "sample_fixed", "trend_line", "request_rejects",
                                  "validate_requests", "request_error_counts", "district_report",
                                  "correlation_matrix", "linear_fit", "price_parcels_linear", "recent_predictions",
                                  "current_listings", "time_to_sale", "request_sessions"])
def test_matches_sql_on_odd_rows(spark, con_odd, name):
    from tests.conftest import scale_dir

    df = getattr(catalog, name)(spark, scale_dir("odd"))
    sql = CASES[name]
    if name == "linear_fit":
        df = df.withColumn("weight", F.when(F.abs("weight") < 1e-12, F.lit(0.0)).otherwise(F.col("weight")))
        sql = f"SELECT term, CASE WHEN abs(weight) < 1e-12 THEN 0.0 ELSE weight END AS weight FROM ({sql})"
    assert_same(df, sql, con_odd, 7 if name in COARSE else 9)


def test_approximate_trim_bounds_are_present_values_within_rank_error(spark, sf01, con_sf01):
    row = catalog.approx_trim_quantiles(spark, sf01).first()
    prices = [r[0] for r in con_sf01.sql(f"SELECT price_per_m2_million FROM ({cleaning.FILTER_RANGES_SQL})").fetchall()]
    prices.sort()
    n = len(prices)
    for p, v in ((0.05, row.lo), (0.95, row.hi)):
        assert v in prices
        first = prices.index(v) + 1
        last = n - prices[::-1].index(v)
        assert first - 0.001 * n <= p * n <= last + 0.001 * n
    assert row.kept == sum(1 for x in prices if row.lo <= x <= row.hi)
    quantiles = {r.p: r.value for r in catalog.approx_unit_price_quantiles(spark, sf01).collect()}
    assert quantiles == {0.05: row.lo, 0.95: row.hi}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_clean_rows_give_back_the_whole_table(spark, folder):
    from tests.conftest import scale_dir

    d = scale_dir(folder)
    raw = catalog.scan_listings(spark, d).count()
    rejects = catalog.listing_rejects(spark, d)
    clean = catalog.clean_listings(spark, d).count()
    assert rejects.count() + clean == raw
    funnel = [r.rows for r in catalog.cleaning_funnel(spark, d).orderBy("step").collect()]
    assert funnel == sorted(funnel, reverse=True) and funnel[0] == raw and funnel[-1] == clean
