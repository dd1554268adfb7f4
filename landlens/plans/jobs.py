"""Batch jobs that write their results: request pricing, report export, refresh.

Writes are appends of whole Spark jobs (committed together or not at all),
and every job can be rerun over the same input without writing a row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from landlens.operators import charts, cleaning, evaluation, linear, pricing, profiling
from landlens.operators.requests import checked_requests, distinct_requests
from landlens.plans.training import ModelStore
from landlens.sources import storage, tables

JOB_COLUMNS = (
    "request_id", "session_id", "ts", "area_m2", "frontage_m", "road_width_m", "district", "model", "error",
    "algorithm", "price_per_m2_million", "price_million_vnd", "price_billion_vnd",
)
REJECT_COLUMNS = (
    "request_id", "session_id", "ts", "area_m2", "frontage_m", "road_width_m", "district", "algorithm", "error",
)
PARSED_FIELDS = ("area_m2", "frontage_m", "road_width_m", "district", "model")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def not_yet_written(new: DataFrame, log: DataFrame | None, key: str = "request_id") -> DataFrame:
    """Rows of ``new`` whose key is not in ``log``.

    The log is read only inside the key range of the new rows; request ids
    grow with arrival, so the range filter prunes all but recent files.
    """
    if log is None:
        return new
    bounds = new.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return new
    seen = log.where(F.col(key).between(bounds["lo"], bounds["hi"])).select(key)
    return new.join(seen, key, "left_anti")


def price_requests_job(spark: SparkSession, requests: DataFrame, districts: DataFrame, store: ModelStore,
                       out_dir: str) -> DataFrame:
    """Validate and price the requests that neither the log nor the quarantine holds yet.

    Valid ones are appended to the prediction log, rejected ones to the
    quarantine. Returns every request of both tables. A run that died between
    the two writes is completed by the next.
    """
    log_path, quarantine_path = f"{out_dir}/prediction_log", f"{out_dir}/rejected_requests"
    new = distinct_requests(requests)
    for path in (log_path, quarantine_path):
        new = not_yet_written(new, _read_or_none(spark, path))
    # Files of contiguous ids let later lookups skip all but recent ones. The raw rows are
    # arranged, not the priced ones, since arranging by range reads its input twice.
    arranged = new.repartitionByRange("request_id").sortWithinPartitions("request_id")
    checked = storage.write_table(checked_requests(arranged, districts, dedupe=False), "checked-requests")

    parsed = [F.col("p_" + c).alias(c) for c in PARSED_FIELDS]
    priced = pricing.price_parcels(pricing.valid_rows(checked), store.linear(), store.forest())
    priced = priced.withColumn("error", F.lit(None).cast("string")).select(*JOB_COLUMNS)
    priced.write.mode("append").parquet(log_path)
    rejected = checked.where(F.col("error").isNotNull()).select(*REJECT_COLUMNS, *[F.col("p_" + c) for c in PARSED_FIELDS])
    rejected.write.mode("append").parquet(quarantine_path)

    log = spark.read.schema(priced.schema).parquet(log_path)
    quarantine = spark.read.schema(rejected.schema).parquet(quarantine_path).select(
        "request_id", "session_id", "ts", *parsed, "error",
        F.lit(None).cast("string").alias("algorithm"),
        *[F.lit(None).cast("double").alias(c) for c in ("price_per_m2_million", "price_million_vnd", "price_billion_vnd")],
    )
    return log.unionByName(quarantine)


def import_listing_exports(spark: SparkSession, exports: str, data_dir: str) -> DataFrame:
    """Load comma-separated listing exports into the listings table of a new data folder.

    Texts arrive unchanged, but empty text becomes null. If any file lacks a
    required column, the job names every missing one and writes nothing.
    """
    parts = tables.csv_by_header(spark, exports, multi_line=True)
    missing = {column for part in parts for _, column in tables.missing_required_columns(part)}
    if missing:
        raise tables.MissingColumnsError([c for c in tables.REQUIRED_LISTING_COLUMNS if c in missing])
    loaded = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    types = {"listing_id": "bigint", "scraped_at": "timestamp_ntz", "posted_at": "timestamp_ntz"}
    texts = {c: F.nullif(F.col(c), F.lit("")) if c in loaded.columns else F.lit(None) for c in tables.LISTING_COLUMNS}
    typed = loaded.select(*[text.cast(types.get(c, "string")).alias(c) for c, text in texts.items()])
    typed.write.parquet(tables.table_path(data_dir, "listings"))
    return tables.load_listings(spark, data_dir)


def report_parts(store: ModelStore, districts: DataFrame) -> dict[str, DataFrame]:
    """Every dataset of the analytics report, each bounded in size."""
    split = store.split()
    clean = split.drop("split_rank", "split")
    sample = charts.sample_fixed(cleaning.trim_upper_tails(clean, cutoffs=store.chart_cutoffs()))
    aligned = store.aligned()
    results = store.results()
    return {
        "district_report": profiling.district_report(clean, districts),
        "scatter_points": charts.scatter_points(sample),
        "regression_line": charts.trend_line(sample),
        "loss": evaluation.loss_curve(linear.loss_history(store.spark, store.linear())),
        "actual_predicted": evaluation.actual_vs_predicted(aligned, "linear"),
        "rf_actual_predicted": evaluation.actual_vs_predicted(aligned, "random_forest"),
        "metric_comparison": evaluation.metric_comparison(results),
        "prediction_comparison": evaluation.prediction_comparison(aligned),
        "heatmap_points": profiling.correlation_cells(clean),
        "model_results": results,
        "model_verdict": evaluation.model_verdict(results),
    }


def report_export(store: ModelStore, districts: DataFrame, out_dir: str) -> DataFrame:
    """Write each report dataset as JSON lines, plus one bundle document.

    Every part has a fixed upper size (seven districts, 350 sample points,
    250 chart points, 120 loss points...), so each is written as one file and
    the bundle gathers them into a single JSON object.
    """
    spark = store.spark
    parts = report_parts(store, districts)
    written = []
    documents = []
    for name, df in parts.items():
        path = f"{out_dir}/{name}"
        df.coalesce(1).write.mode("overwrite").json(path)
        back = spark.read.schema(df.schema).json(path)
        row = back.agg(
            F.count(F.lit(1)).alias("rows"), F.to_json(F.collect_list(F.struct(*back.columns))).alias("doc")
        ).first()
        written.append((name, path, row["rows"]))
        documents.append(f'"{name}": {row["doc"]}')
    bundle = "{" + ", ".join(documents) + "}"
    spark.createDataFrame([(bundle,)], "report string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/bundle")
    written.append(("bundle", f"{out_dir}/bundle", 1))
    return spark.createDataFrame(written, "part string, path string, rows long")


def refresh_model(store: ModelStore) -> DataFrame:
    """Fit and store whatever part of the models is missing for this input.

    Unchanged input (same files, sizes, modification times and parameters)
    finds everything stored and refits nothing.
    """
    before = list(store.refitted)
    store.train_all()
    fitted = [p for p in store.refitted if p not in before]
    return store.spark.createDataFrame(
        [(store.fingerprint, store.path, fitted, not fitted)],
        "input_fingerprint string, store_path string, refitted array<string>, reused boolean",
    )
