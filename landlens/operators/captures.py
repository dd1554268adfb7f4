"""The newest capture of every listing, kept up to date batch by batch.

Taking the newest capture is the same whatever the order and size of the batches,
and doing it twice changes nothing. So a batch is merged into the stored rows of
the listings it names, and earlier raw rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from landlens.sources import storage
from landlens.sources.tables import LISTING_COLUMNS

#: Listings whose numbers share a block are stored together. Numbers grow, so a batch touches few blocks.
IDS_PER_BLOCK = 500_000


def newest_captures(captures: DataFrame) -> DataFrame:
    """One row per listing, as captured last, with ``first_scraped_at`` of all its rows.

    Of different rows with one capture time the greatest wins, compared column by
    column, nulls lowest. Rows that already carry ``first_scraped_at`` count from then.
    """
    columns = [c for c in captures.columns if c != "first_scraped_at"]
    first = F.coalesce("first_scraped_at", "scraped_at") if "first_scraped_at" in captures.columns else F.col("scraped_at")
    newest = F.max(F.struct("scraped_at", *[c for c in columns if c not in ("listing_id", "scraped_at")]))
    kept = captures.groupBy("listing_id").agg(newest.alias("newest"), F.min(first).alias("first_scraped_at"))
    return kept.select(*["listing_id" if c == "listing_id" else f"newest.{c}" for c in columns], "first_scraped_at")


def merge_batch(batch: DataFrame, path: str) -> None:
    """Merge a batch of captures into the table of current listings below ``path``.

    Only the blocks of listing numbers that the batch names are read and replaced.
    A run that fails half-way can simply be repeated.
    """
    spark = batch.sparkSession
    merged = newest_captures(batch)
    try:
        stored = current_listings(spark.read.parquet(path), keep_block=True)
    except AnalysisException:  # nothing is stored yet
        stored = None
    if stored is not None:
        touched = storage.small_table(merged.select(_block()).distinct())
        kept = stored.join(touched, "id_block", "left_semi").drop("id_block")
        merged = newest_captures(kept.unionByName(merged, allowMissingColumns=True))
    blocks = merged.withColumn("id_block", _block()).hint("rebalance", "id_block")
    blocks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_block").parquet(path)


def _block():
    return F.expr(f"listing_id div {IDS_PER_BLOCK}").alias("id_block")


def current_listings(stored: DataFrame, keep_block: bool = False) -> DataFrame:
    """The stored table in the order of the listing columns."""
    typed = stored.withColumn("id_block", F.col("id_block").cast("long"))
    return typed if keep_block else typed.drop("id_block")


def load_new_batches(listings: DataFrame, path: str) -> DataFrame:
    """Merge the daily batches that the table below ``path`` lacks, and return it.

    A batch is a calendar day (UTC) of captures. It is loaded again if its number of
    rows has changed since, as when captures arrive late.
    """
    spark, day = listings.sparkSession, F.to_date("scraped_at").alias("day")
    batches = listings.groupBy(day).agg(F.count(F.lit(1)).alias("rows"))
    try:
        loaded = spark.read.parquet(f"{path}/batches")
        batches = batches.join(loaded, ["day", "rows"], "left_anti")
    except AnalysisException:  # no batch is loaded yet
        pass
    batches = storage.write_table(batches, "new-batches")
    if not batches.isEmpty():
        merge_batch(listings.join(storage.small_table(batches.select(F.col("day").alias("_day"))), F.to_date("scraped_at") == F.col("_day"), "left_semi"), f"{path}/current")
        batches.coalesce(1).write.mode("append").parquet(f"{path}/batches")
    return current_listings(spark.read.parquet(f"{path}/current"))


# ---------------------------------------------------------------------------
# SQL stating the same result (DuckDB dialect).
# ---------------------------------------------------------------------------

_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ("scraped_at", *[c for c in LISTING_COLUMNS if c not in ("listing_id", "scraped_at")]))

CURRENT_LISTINGS_SQL = f"""
SELECT {", ".join(LISTING_COLUMNS)}, first_scraped_at
FROM (SELECT *, min(scraped_at) OVER (PARTITION BY listing_id) AS first_scraped_at,
             row_number() OVER (PARTITION BY listing_id ORDER BY {_NEWEST_FIRST}) AS newest
      FROM listings)
WHERE newest = 1
"""
