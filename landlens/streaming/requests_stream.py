"""Structured Streaming versions of the request and listing jobs.

Requests arrive as Parquet files in a folder. Each stream

* reads new files in arrival order, ``max_files`` per micro-batch or, with None,
  up to ``BATCH_BYTES`` of them, so a backlog takes few batches,
* counts repeated deliveries of a request_id once, by looking them up in the
  tables it has written; no state grows with the log and no late request is lost,
* validates and prices with the models stored before the stream starts,
* writes every micro-batch into a Parquet table partitioned by batch id,
  overwriting only that partition, so a batch replayed after a failure
  replaces its own output instead of adding to it.

Progress lives in the checkpoint folder; a stopped stream restarts from the
last committed batch without losing or repeating requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from landlens.operators import cleaning, pricing
from landlens.operators.linear import LinearModel
from landlens.operators.requests import checked_requests
from landlens.sources.tables import scan_listings

RECENT_LIMIT = pricing.RECENT_LIMIT
#: Files of one micro-batch when their number is not limited. What a batch costs besides its rows
#: (planning, state, the lookup of earlier deliveries) is then paid per gigabyte, not per file.
BATCH_BYTES = 1 << 30
OUTCOME_COLUMNS = ("request_id", "session_id", "ts", "area_m2", "frontage_m", "road_width_m", "district", "algorithm", "error")
OUTCOME_SCHEMA = (
    "request_id long, session_id long, ts timestamp_ntz, area_m2 string, frontage_m string, road_width_m string, "
    "district string, algorithm string, error string"
)
PRICED_SCHEMA = (
    "request_id long, session_id long, ts timestamp_ntz, area_m2 double, frontage_m double, road_width_m double, district string, "
    "model string, price_per_m2_million double, price_million_vnd double, price_billion_vnd double, algorithm string"
)


# -- sources and sinks -------------------------------------------------------------------


def read_stream(spark: SparkSession, path: str, max_files: int | None = 1) -> DataFrame:
    """A Parquet folder (or a single file) as a stream; ``max_files`` None limits micro-batches by size only."""
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if path.rstrip("/").endswith(".parquet"):
        # A single file is read through a one-name glob rooted at its folder,
        # since a file stream treats a plain path as the folder of its files.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replay's."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run(stream_df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append",
        until_done: bool = True):
    """Start a stream into a batch sink; with ``until_done`` process what is there and stop."""
    writer = stream_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch that wrote each key (emitted state is a snapshot)."""
    newest = table.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return table.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows a stream has written to ``path``, none if every batch was empty."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(path).drop("batch_id")


def first_deliveries(batch: DataFrame, batch_id: int, paths: list[str]) -> DataFrame:
    """Rows of a micro-batch whose request no earlier batch wrote to any of ``paths``.

    The tables themselves are the memory: they are read only inside the batch's
    id range, so no state grows with the log and a request may come at any
    lateness. A replayed batch ignores its own earlier output.
    """
    bounds = batch.agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi")).first()
    if bounds["lo"] is None:
        return batch
    for path in paths:
        try:
            table = batch.sparkSession.read.parquet(path)
        except AnalysisException:  # nothing written yet
            continue
        seen = table.where((F.col("batch_id") != batch_id) & F.col("request_id").between(bounds["lo"], bounds["hi"]))
        batch = batch.join(seen.select("request_id"), "request_id", "left_anti")
    return batch


# -- streams ---------------------------------------------------------------------------------


def stream_price_requests(spark: SparkSession, source: str, districts: DataFrame, model: LinearModel, forest,
                          out_dir: str, checkpoint: str, max_files: int | None = 1, until_done: bool = True):
    """Price each new request once; valid ones go to the prediction log, the rest to quarantine."""
    log_path, quarantine_path = f"{out_dir}/prediction_log", f"{out_dir}/rejected_requests"

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch, batch_id, [log_path, quarantine_path])
        checked = checked_requests(new, districts).persist()
        write_batch(pricing.price_parcels(pricing.valid_rows(checked), model, forest), batch_id, log_path)
        write_batch(checked.where(F.col("error").isNotNull()).select(*OUTCOME_COLUMNS), batch_id, quarantine_path)
        checked.unpersist()

    return run(read_stream(spark, source, max_files), sink, checkpoint, "append", until_done)


def stream_request_outcomes(spark: SparkSession, source: str, districts: DataFrame, out_dir: str, checkpoint: str,
                            max_files: int | None = 1, until_done: bool = True):
    """Validate each new request once and write it with its error, null for a valid one.

    Rejects and outcome counts are both read from this table; no model is needed.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = checked_requests(first_deliveries(batch, batch_id, [out_dir]), districts)
        write_batch(checked.select(*OUTCOME_COLUMNS), batch_id, out_dir)

    return run(read_stream(spark, source, max_files), sink, checkpoint, "append", until_done)


def rejects_view(spark: SparkSession, path: str) -> DataFrame:
    """The requests that failed validation, fields as logged."""
    return read_sink(spark, path, OUTCOME_SCHEMA).where(F.col("error").isNotNull())


def error_counts_view(spark: SparkSession, path: str) -> DataFrame:
    """Requests per validation outcome."""
    outcomes = read_sink(spark, path, OUTCOME_SCHEMA).groupBy(F.coalesce("error", F.lit("ok")).alias("outcome"))
    return outcomes.agg(F.count(F.lit(1)).alias("requests"))


def stream_newest_predictions(spark: SparkSession, source: str, districts: DataFrame, model: LinearModel,
                              out_dir: str, checkpoint: str, limit: int = RECENT_LIMIT, max_files: int | None = 1,
                              until_done: bool = True):
    """Write each session's newest ``limit`` linear predictions of every micro-batch.

    The newest over all batches are among these rows, so the views below need
    nothing else. A busy session sends ``limit`` rows per task to the shuffle.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        priced = pricing.price_linear(pricing.valid_requests(batch, districts), model)
        write_batch(pricing.newest_predictions(priced, limit).select(*pricing.PRICED_COLUMNS), batch_id, out_dir)

    return run(read_stream(spark, source, max_files), sink, checkpoint, "append", until_done)


def recent_view(spark: SparkSession, path: str, districts: DataFrame) -> DataFrame:
    """Each session's newest eight predictions; a request delivered in two batches counts once."""
    return pricing.recent_predictions(read_sink(spark, path, PRICED_SCHEMA).dropDuplicates(["request_id"]), districts)


def last_view(spark: SparkSession, path: str) -> DataFrame:
    """Each session's latest prediction, unrounded."""
    return pricing.last_prediction(read_sink(spark, path, PRICED_SCHEMA), by=("session_id",))


def stream_listing_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = 1,
                          until_done: bool = True):
    """Running count per exact district text of rows passing the row-level cleaning."""
    stream = scan_listings(read_stream(spark, source, max_files))
    ranged = cleaning.filter_ranges(cleaning.drop_incomplete(cleaning.coerce_numeric(cleaning.filter_land(stream))))
    counts = ranged.groupBy("district").agg(F.count(F.lit(1)).alias("listings"))
    return run(counts, lambda df, i: write_batch(df, i, out_dir), checkpoint, "update", until_done)
