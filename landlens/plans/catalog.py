"""Named queries over a folder of tables.

Each function takes a Spark session and a data folder holding
``listings.parquet``, ``requests.parquet`` and ``districts.parquet`` and
returns a DataFrame. They are thin compositions of the operators; jobs that
need the fitted models share them through the model store of that input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.operators import captures, charts, cleaning, evaluation, forest, linear, market, monitoring, pricing, profiling
from landlens.operators import requests as req
from landlens.operators.quantiles import approx_quantiles
from landlens.plans.training import input_fingerprint, model_store, stored_once
from landlens.sources import storage, tables

LABEL = cleaning.LABEL


# -- inputs --------------------------------------------------------------------


def _listings(spark: SparkSession, d: str) -> DataFrame:
    return tables.load_listings(spark, d)


def _districts(spark: SparkSession, d: str) -> DataFrame:
    return storage.small_table(tables.load_districts(spark, d), 10_000)


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return tables.load_requests(spark, d)


def _clean(spark: SparkSession, d: str) -> DataFrame:
    """Clean listings of the folder: cleaned once per input and stored, then read."""
    return model_store(spark, d).clean()


# -- sources and cleaning ---------------------------------------------------------


def scan_listings(spark: SparkSession, d: str) -> DataFrame:
    """The raw listings table, columns taken by name, every value as delivered."""
    return _listings(spark, d)


def require_columns(spark: SparkSession, d: str) -> DataFrame:
    """The required listing columns that are missing (none on a valid table); raises naming all of them."""
    listings = _listings(spark, d)
    report = tables.missing_columns_report(spark, listings)
    tables.require_columns(listings)
    return report


def filter_land(spark: SparkSession, d: str) -> DataFrame:
    """Listings whose property type is exactly 'land'."""
    return cleaning.filter_land(_listings(spark, d))


def coerce_numeric(spark: SparkSession, d: str) -> DataFrame:
    """Land listings with the six numeric fields parsed to doubles and missing-value district text nulled."""
    return cleaning.coerce_numeric(cleaning.filter_land(_listings(spark, d)))


def drop_incomplete(spark: SparkSession, d: str) -> DataFrame:
    """Parsed land listings that have all seven required values."""
    return cleaning.drop_incomplete(cleaning.coerce_numeric(cleaning.filter_land(_listings(spark, d))))


def filter_ranges(spark: SparkSession, d: str) -> DataFrame:
    """Complete listings inside the inclusive area, frontage, road, district-code and price ranges."""
    return cleaning.ranged_listings(_listings(spark, d))


def exact_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """The exact quantiles behind both trims.

    Unit price 5th and 95th percentile over ranged rows; area and unit price
    98th percentile over clean rows.
    """
    store = model_store(spark, d)
    return cleaning.quantile_report(spark, store.trim_bounds(), store.chart_cutoffs())


def trim_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Ranged listings whose unit price lies between the exact 5th and 95th percentiles."""
    bounds = model_store(spark, d).trim_bounds()
    return cleaning.trim_quantiles(cleaning.ranged_listings(_listings(spark, d)), bounds)


def require_min_rows(spark: SparkSession, d: str) -> DataFrame:
    """The clean row count with an ok flag; raises when fewer than 20 rows remain."""
    return cleaning.min_rows_report(spark, trim_quantiles(spark, d))


def clean_listings(spark: SparkSession, d: str) -> DataFrame:
    """The clean listings every model and profile uses."""
    return _clean(spark, d)


def select_features(spark: SparkSession, d: str) -> DataFrame:
    """The four model features and the unit-price label of every clean listing."""
    return cleaning.select_features(_clean(spark, d))


def trim_upper_tails(spark: SparkSession, d: str) -> DataFrame:
    """Chart rows: clean listings at or below the 98th percentile of area and of unit price."""
    store = model_store(spark, d)
    return cleaning.trim_upper_tails(store.clean(), cutoffs=store.chart_cutoffs())


def cleaning_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Rows left after each cleaning step, for monitoring a listing load."""
    return cleaning.cleaning_funnel(_listings(spark, d), bounds=model_store(spark, d).trim_bounds())


def listing_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Every listing row cleaning drops, as delivered, with the first step that dropped it.

    Written once per input into a quarantine table, which is returned.
    """
    store = model_store(spark, d)
    return stored_once(spark, _job_dir(spark, "listing-rejects", store.fingerprint),
                       lambda: cleaning.listing_rejects(_listings(spark, d), bounds=store.trim_bounds()))


def approx_unit_price_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate 5th and 95th percentile of unit price over ranged rows, for very large loads."""
    return approx_quantiles(cleaning.ranged_listings(_listings(spark, d)), LABEL, [0.05, 0.95])


def approx_trim_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Trim with approximate bounds: (lo, hi) and the exact count of rows kept."""
    ranged = cleaning.ranged_listings(_listings(spark, d))
    q = {r.p: r.value for r in approx_quantiles(ranged, LABEL, [0.05, 0.95]).collect()}
    lo, hi = q.get(0.05), q.get(0.95)  # absent when no row passes the ranges
    kept = ranged.where(cleaning.in_bounds((lo, hi)))
    return kept.agg(F.count(F.lit(1)).alias("kept")).select(
        F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"), "kept"
    )


# -- profiles -------------------------------------------------------------------------


def district_dimension(spark: SparkSession, d: str) -> DataFrame:
    """The seven districts with code, name and display label, in report order."""
    return tables.load_districts(spark, d).orderBy("district_code")


def count_by_district(spark: SparkSession, d: str) -> DataFrame:
    """Clean listings per exact district text."""
    return profiling.count_by_district(_clean(spark, d))


def avg_price_by_district(spark: SparkSession, d: str) -> DataFrame:
    """Mean unit price per exact district text, to two decimals."""
    return profiling.avg_price_by_district(_clean(spark, d))


def avg_area_by_district(spark: SparkSession, d: str) -> DataFrame:
    """Mean area per exact district text, to two decimals."""
    return profiling.avg_area_by_district(_clean(spark, d))


def district_report(spark: SparkSession, d: str) -> DataFrame:
    """The seven-district report: label, listings, mean unit price and mean area."""
    return profiling.district_report(_clean(spark, d), _districts(spark, d))


def correlation_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Pearson correlations of the four features and the unit price, as 25 cells."""
    return profiling.correlation_cells(_clean(spark, d))


def correlation_pivot(spark: SparkSession, d: str) -> DataFrame:
    """The correlation cells as a five-by-five grid."""
    return profiling.correlation_pivot(profiling.correlation_cells(_clean(spark, d)))


def correlation_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """The correlation cells under the report's display labels and positions."""
    return profiling.correlation_heatmap(profiling.correlation_cells(_clean(spark, d)))


# -- monitors ----------------------------------------------------------------------------


def listing_recaptures(spark: SparkSession, d: str) -> DataFrame:
    """Listings captured more than once, with first and latest asking unit price."""
    return monitoring.listing_recaptures(coerce_numeric(spark, d))


def stale_listing_share(spark: SparkSession, d: str) -> DataFrame:
    """Share of clean listings per district posted more than 90 days before capture."""
    return monitoring.stale_listing_share(_clean(spark, d))


def district_name_variants(spark: SparkSession, d: str) -> DataFrame:
    """District spellings that miss a name only by case, accents or outer white space."""
    districts = _districts(spark, d)
    return monitoring.district_name_variants(
        _listings(spark, d), _clean(spark, d), req.checked_requests(_requests(spark, d), districts), districts)


def price_trend_by_district(spark: SparkSession, d: str) -> DataFrame:
    """Monthly median unit price per district, with its change from the month before."""
    return monitoring.price_trend_by_district(_clean(spark, d), _districts(spark, d))


def requests_outside_training(spark: SparkSession, d: str) -> DataFrame:
    """Valid requests that lie outside the training rows' sizes, per feature."""
    train = model_store(spark, d).split().where("split = 'train'")
    return monitoring.requests_outside_training(_valid(spark, d), train)


def current_listings(spark: SparkSession, d: str) -> DataFrame:
    """One row per listing as captured last; only batches that are new since the last call are read."""
    return captures.load_new_batches(_listings(spark, d), _job_dir(spark, "current-listings", tables.table_path(d, "listings")))


def time_to_sale(spark: SparkSession, d: str) -> DataFrame:
    """Share of parcels still unsold after so many days, per district."""
    return market.time_to_sale(current_listings(spark, d), tables.read_table(spark, d, "conveyances"), _districts(spark, d))


def sale_price_index(spark: SparkSession, d: str) -> DataFrame:
    """Monthly index of real sale prices for land of constant quality."""
    sales = evaluation.counted_sales(tables.read_table(spark, d, "conveyances"), model_store(spark, d).split(), extra=("district",))
    return market.sale_price_index(sales)


def request_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Visits of each session, with their length and how they ended."""
    return market.request_sessions(validate_requests(spark, d))


# -- split and charts ------------------------------------------------------------------


def train_test_split(spark: SparkSession, d: str) -> DataFrame:
    """The exact, repeatable 80/20 holdout of the clean listings."""
    split = model_store(spark, d).split()
    return split.select(F.col("split_rank").cast("int").alias("split_rank"), "split", "listing_id", "scraped_at")


def train_test_split_ratio(spark: SparkSession, d: str, ratio: float = 0.3) -> DataFrame:
    """The holdout split with the test share as a parameter (0.3 unless given)."""
    split = model_store(spark, d).split(test_ratio=ratio)
    return split.select(F.col("split_rank").cast("int").alias("split_rank"), "split", "listing_id", "scraped_at")


def dataset_summary(spark: SparkSession, d: str) -> DataFrame:
    """Clean, train and test row counts and the feature count."""
    split = model_store(spark, d).split()
    return split.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("split") == "train").alias("train_count"),
        F.count_if(F.col("split") == "test").alias("test_count"),
    ).select(
        F.col("row_count").cast("long"), F.col("train_count").cast("long"), F.col("test_count").cast("long"),
        F.lit(len(cleaning.FEATURES)).alias("feature_count"),
    )


def _sample(spark: SparkSession, d: str) -> DataFrame:
    return charts.sample_fixed(trim_upper_tails(spark, d))


def sample_fixed(spark: SparkSession, d: str) -> DataFrame:
    """The repeatable 350-row sample of chart rows."""
    return _sample(spark, d)


def scatter_points(spark: SparkSession, d: str) -> DataFrame:
    """The sample as rounded (area, unit price) points."""
    return charts.scatter_points(_sample(spark, d))


def trend_fit(spark: SparkSession, d: str) -> DataFrame:
    """Least-squares line of unit price on area over the sample."""
    return charts.trend_fit(_sample(spark, d))


def trend_line(spark: SparkSession, d: str) -> DataFrame:
    """The trend line's end points at the sample's smallest and largest area."""
    return charts.trend_line(_sample(spark, d))


# -- linear model ---------------------------------------------------------------------------


def scaler_stats(spark: SparkSession, d: str) -> DataFrame:
    """Train-only means and population standard deviations of features and label."""
    return linear.scaler_stats(spark, model_store(spark, d).linear())


def standardize(spark: SparkSession, d: str) -> DataFrame:
    """Every clean row standardised with the train statistics."""
    store = model_store(spark, d)
    return linear.standardize(store.split(), store.linear()).withColumn("split_rank", F.col("split_rank").cast("int"))


def gradient_step(spark: SparkSession, d: str) -> DataFrame:
    """The linear weights after one descent update from zero."""
    return linear.weights_table(spark, model_store(spark, d).linear().first_step)


def linear_fit(spark: SparkSession, d: str) -> DataFrame:
    """The linear weights after 3000 full-batch descent updates."""
    return linear.weights_table(spark, model_store(spark, d).linear().weights)


def loss_history(spark: SparkSession, d: str) -> DataFrame:
    """Train and test loss after every descent update."""
    return linear.loss_history(spark, model_store(spark, d).linear())


def mse_loss(spark: SparkSession, d: str) -> DataFrame:
    """Mean squared standardised residual of the fitted weights on each split."""
    store = model_store(spark, d)
    return linear.mse_loss(store.split(), store.linear())


def linear_response(spark: SparkSession, d: str) -> DataFrame:
    """Standardised linear response of every clean row."""
    store = model_store(spark, d)
    out = linear.linear_response(store.split(), store.linear())
    return out.withColumn("split_rank", F.col("split_rank").cast("int"))


def linear_score(spark: SparkSession, d: str) -> DataFrame:
    """Linear unit-price prediction of every clean row."""
    store = model_store(spark, d)
    return linear.linear_score(store.split(), store.linear()).withColumn("split_rank", F.col("split_rank").cast("int"))


def loss_curve(spark: SparkSession, d: str) -> DataFrame:
    """The loss history thinned to 120 points for display."""
    return evaluation.loss_curve(loss_history(spark, d))


# -- evaluation ----------------------------------------------------------------------------------


def _aligned_linear(spark: SparkSession, d: str) -> DataFrame:
    return model_store(spark, d).aligned(with_forest=False)


def align_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Test rows with actual and linear unit and total prices."""
    a = _aligned_linear(spark, d)
    return a.select(
        F.col("split_rank").cast("int").alias("split_rank"), "listing_id", "area_m2", "actual_unit", "linear_unit",
        (F.col("actual_unit") * F.col("area_m2")).alias("actual_total"),
        (F.col("linear_unit") * F.col("area_m2")).alias("linear_total"),
    )


def regression_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Linear holdout MAE, MSE, RMSE and R squared on total prices."""
    return evaluation.evaluate_holdout(_aligned_linear(spark, d)).select("mae", "mse", "rmse", "r2")


def model_results_linear(spark: SparkSession, d: str) -> DataFrame:
    """The linear model's result row with billion-scaled copies."""
    return evaluation.model_results(evaluation.evaluate_holdout(_aligned_linear(spark, d)))


def actual_vs_predicted_linear(spark: SparkSession, d: str) -> DataFrame:
    """Up to 250 test rows as rounded (actual, linear prediction) points."""
    first_rows = model_store(spark, d).aligned(with_forest=False, first=evaluation.CHART_POINTS)
    return evaluation.actual_vs_predicted(first_rows, "linear")


def identity_line(spark: SparkSession, d: str) -> DataFrame:
    """The perfect-prediction line for the actual-versus-predicted chart."""
    return evaluation.identity_line(actual_vs_predicted_linear(spark, d))


def residuals_by_district(spark: SparkSession, d: str) -> DataFrame:
    """Linear holdout error per exact district text."""
    return evaluation.residuals_by_district(_aligned_linear(spark, d))


def forest_fit(spark: SparkSession, d: str) -> DataFrame:
    """A summary of the fitted forest: one row per feature with its importance."""
    model = model_store(spark, d).forest()
    trees, nodes, depth = len(model.trees), sum(tree.numNodes for tree in model.trees), max(tree.depth for tree in model.trees)
    rows = [(f, importance, trees, nodes, depth) for f, importance in zip(cleaning.FEATURES, model.importances())]
    schema = "feature string, importance double, num_trees int, total_nodes int, max_depth int"
    return spark.createDataFrame(rows, schema)


def forest_feature_importance(spark: SparkSession, d: str) -> DataFrame:
    """Each feature's mean share, over the trees, of the squared error that splits take away."""
    return forest_fit(spark, d).select("feature", "importance")


def forest_score(spark: SparkSession, d: str) -> DataFrame:
    """Forest unit-price prediction of every test row."""
    scores = model_store(spark, d).forest_scores()
    return scores.select(F.col("split_rank").cast("int").alias("split_rank"), "pred_unit")


def evaluate_holdout(spark: SparkSession, d: str) -> DataFrame:
    """Holdout metrics of both models on total prices."""
    return model_store(spark, d).results().select("model", "name", "mae", "mse", "rmse", "r2")


def sale_price_evaluation(spark: SparkSession, d: str) -> DataFrame:
    """Both stored models, and the seller's asking price, judged against real sale prices."""
    store = model_store(spark, d)
    sales = evaluation.counted_sales(tables.read_table(spark, d, "conveyances"), store.split())
    priced = forest.forest_unit_price(sales.withColumn("linear_unit", store.linear().unit_price()), store.forest(), "forest_unit")
    return evaluation.sale_price_evaluation(priced)


def monthly_backtest(spark: SparkSession, d: str) -> DataFrame:
    """How the linear model would have priced each month's captures, trained on the months before."""
    return market.monthly_backtest(_clean(spark, d))


def model_results(spark: SparkSession, d: str) -> DataFrame:
    """Both models' result rows with billion-scaled copies."""
    return model_store(spark, d).results()


def best_model(spark: SparkSession, d: str) -> DataFrame:
    """The better model by holdout R squared; ties go to linear."""
    return evaluation.best_model(model_store(spark, d).results())


def model_verdict(spark: SparkSession, d: str) -> DataFrame:
    """Each model's role on the report: primary, better benchmark or benchmark."""
    return evaluation.model_verdict(model_store(spark, d).results())


def metric_comparison(spark: SparkSession, d: str) -> DataFrame:
    """Display metrics per model: MAE and RMSE in billions, R squared."""
    return evaluation.metric_comparison(model_store(spark, d).results())


def prediction_comparison(spark: SparkSession, d: str) -> DataFrame:
    """The first 60 test rows with actual, linear and forest unit prices."""
    return evaluation.prediction_comparison(model_store(spark, d).aligned())


def actual_vs_predicted_forest(spark: SparkSession, d: str) -> DataFrame:
    """Up to 250 test rows as rounded (actual, forest prediction) points."""
    return evaluation.actual_vs_predicted(model_store(spark, d).aligned(), "random_forest")


def train_price_models(spark: SparkSession, d: str) -> DataFrame:
    """The training job: clean, split, fit both models, evaluate and store; returns the result rows."""
    return model_store(spark, d).train_all()


# -- requests and pricing --------------------------------------------------------------------------


def normalize_requests(spark: SparkSession, d: str) -> DataFrame:
    """Distinct requests with defaults filled, numbers parsed and 'best' resolved to linear."""
    return req.normalize_requests(_requests(spark, d))


def validate_requests(spark: SparkSession, d: str) -> DataFrame:
    """Normalised requests with their first validation error, if any."""
    return req.validate_requests(_requests(spark, d), _districts(spark, d))


def encode_district(spark: SparkSession, d: str) -> DataFrame:
    """Each request's district code, null for unknown names."""
    return req.encode_district(_requests(spark, d), _districts(spark, d))


def label_district(spark: SparkSession, d: str) -> DataFrame:
    """Each request's district display label, falling back to the name given."""
    return req.label_district(_requests(spark, d), _districts(spark, d))


def request_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Requests that fail validation, fields as logged, with the error code.

    Written once per input into a quarantine table, which is returned.
    """
    inputs = input_fingerprint(spark, [tables.table_path(d, "requests"), tables.table_path(d, "districts")])
    return stored_once(spark, _job_dir(spark, "request-rejects", inputs),
                       lambda: req.request_rejects(_requests(spark, d), _districts(spark, d)))


def request_error_counts(spark: SparkSession, d: str) -> DataFrame:
    """Distinct requests per validation outcome."""
    return req.request_error_counts(_requests(spark, d), _districts(spark, d))


def _valid(spark: SparkSession, d: str) -> DataFrame:
    return pricing.valid_requests(_requests(spark, d), _districts(spark, d))


def price_parcels_linear(spark: SparkSession, d: str) -> DataFrame:
    """Valid linear requests priced with the stored linear model, floored at zero."""
    return pricing.price_linear(_valid(spark, d), model_store(spark, d).linear())


def price_parcels(spark: SparkSession, d: str) -> DataFrame:
    """Every valid request priced with the model it asks for."""
    store = model_store(spark, d)
    return pricing.price_parcels(_valid(spark, d), store.linear(), store.forest())


def price_ranges(spark: SparkSession, d: str) -> DataFrame:
    """Each priced request with the range that nine in ten holdout parcels of its district keep to."""
    return market.price_ranges(price_parcels(spark, d), model_store(spark, d).margins())


def recent_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Each session's newest eight linear predictions, rounded for display."""
    return pricing.recent_predictions(price_parcels_linear(spark, d), _districts(spark, d))


def last_prediction_linear(spark: SparkSession, d: str) -> DataFrame:
    """Each session's latest linear prediction, unrounded."""
    return pricing.last_prediction(price_parcels_linear(spark, d), by=("session_id",))


def last_prediction(spark: SparkSession, d: str) -> DataFrame:
    """Each session's latest prediction per model, unrounded."""
    return pricing.last_prediction(price_parcels(spark, d), by=("session_id", "model"))


def price_listings_linear(spark: SparkSession, d: str) -> DataFrame:
    """Every clean listing priced with the linear model."""
    store = model_store(spark, d)
    out = pricing.price_listings(store.split(), store.linear())
    return out.withColumn("split_rank", F.col("split_rank").cast("int"))


def predicted_price_by_district(spark: SparkSession, d: str) -> DataFrame:
    """Linear-priced requests per district with mean unit and total price."""
    return pricing.predicted_price_by_district(price_parcels_linear(spark, d))


# -- jobs that write -------------------------------------------------------------------------------


def _job_dir(spark: SparkSession, name: str, *keys: str) -> str:
    """A job's own folder, the same in every session for the same keys."""
    return f"{storage.shared_dir(spark)}/landlens-jobs/{name}/{hashlib.sha256(' '.join(keys).encode()).hexdigest()[:16]}"


def price_requests_job(spark: SparkSession, d: str) -> DataFrame:
    """Price the logged requests into the prediction log of this table and model; only new ones are priced."""
    from landlens.plans import jobs

    store = model_store(spark, d)
    out = _job_dir(spark, "price-requests", tables.table_path(d, "requests"), store.fingerprint)
    return jobs.price_requests_job(spark, _requests(spark, d), _districts(spark, d), store, out)


def report_export(spark: SparkSession, d: str) -> DataFrame:
    """Writes the analytics report parts and one bundle as JSON; returns what was written."""
    from landlens.plans import jobs

    out = storage.scratch_path(spark, "report")
    return jobs.report_export(model_store(spark, d), _districts(spark, d), out)


def refresh_model(spark: SparkSession, d: str) -> DataFrame:
    """Fits and stores whatever the current input lacks; reports whether anything was refitted."""
    from landlens.plans import jobs

    return jobs.refresh_model(model_store(spark, d))


# -- streams ---------------------------------------------------------------------------------------
# Each runs the stream over the files it has not taken in yet, then returns the
# result read from the tables its sink wrote. Folders are the same in every
# session, so a later call goes on where the last one stopped. Micro-batches are
# limited by size, not by files, so a backlog of many files takes few of them.


def _stream_dirs(spark: SparkSession, d: str, name: str, table: str = "requests", model: str = "") -> tuple[str, str]:
    base = _job_dir(spark, f"stream-{name}", tables.table_path(d, table), model)
    return f"{base}/out", f"{base}/checkpoint"


def stream_price_requests(spark: SparkSession, d: str) -> DataFrame:
    """Streams requests into the prediction log; returns the log after all files."""
    from landlens.streaming import requests_stream as rs

    store = model_store(spark, d)
    out, ckpt = _stream_dirs(spark, d, "price", model=store.fingerprint)
    rs.stream_price_requests(spark, tables.table_path(d, "requests"), _districts(spark, d), store.linear(),
                             store.forest(), out, ckpt, max_files=None)
    return rs.read_sink(spark, f"{out}/prediction_log", rs.PRICED_SCHEMA)


def _stream_outcomes(spark: SparkSession, d: str) -> str:
    from landlens.streaming import requests_stream as rs

    out, ckpt = _stream_dirs(spark, d, "outcomes")
    rs.stream_request_outcomes(spark, tables.table_path(d, "requests"), _districts(spark, d), out, ckpt, max_files=None)
    return out


def stream_request_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Streams requests through validation; returns the invalid ones after all files."""
    from landlens.streaming import requests_stream as rs

    return rs.rejects_view(spark, _stream_outcomes(spark, d))


def stream_request_error_counts(spark: SparkSession, d: str) -> DataFrame:
    """Streams requests through validation; returns the requests per outcome after all files."""
    from landlens.streaming import requests_stream as rs

    return rs.error_counts_view(spark, _stream_outcomes(spark, d))


def stream_recent_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Streams linear predictions; returns each session's newest eight after all files."""
    from landlens.streaming import requests_stream as rs

    store, districts = model_store(spark, d), _districts(spark, d)
    out, ckpt = _stream_dirs(spark, d, "recent", model=store.fingerprint)
    rs.stream_newest_predictions(spark, tables.table_path(d, "requests"), districts, store.linear(), out, ckpt, max_files=None)
    return rs.recent_view(spark, out, districts)


def stream_last_prediction(spark: SparkSession, d: str) -> DataFrame:
    """Streams linear predictions; returns each session's latest after all files."""
    from landlens.streaming import requests_stream as rs

    store = model_store(spark, d)
    out, ckpt = _stream_dirs(spark, d, "last", model=store.fingerprint)
    rs.stream_newest_predictions(spark, tables.table_path(d, "requests"), _districts(spark, d), store.linear(), out, ckpt, limit=1, max_files=None)
    return rs.last_view(spark, out)


def stream_listing_counts(spark: SparkSession, d: str) -> DataFrame:
    """Running counts per district of listings passing row-level cleaning; returns the final counts."""
    from landlens.streaming import requests_stream as rs

    out, ckpt = _stream_dirs(spark, d, "listing-counts", "listings")
    rs.stream_listing_counts(spark, tables.table_path(d, "listings"), out, ckpt, max_files=None)
    return rs.latest_per_key(spark.read.parquet(out), ["district"]).select("district", "listings")
