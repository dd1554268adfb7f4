"""Repeatable exact ranks without a single-partition sort.

The holdout split and the chart sample order rows by the MD5 of a seeded key.
A global ``row_number`` would pull every row into one task. Instead the rows are
sorted once across all partitions and written with their partition and their
place in it. What lies before each partition is a short table, so every reader
works out the ranks row by row.

The ranks equal those of one global sort, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.functions.columns import seeded_md5
from landlens.sources import storage

#: ``monotonically_increasing_id`` counts a partition's rows in so many low bits.
ROW_BITS = 33


def sort_key_columns(df: DataFrame, key: str, tiebreak: list[str]) -> list[str]:
    """The key, the tie-breakers, then every other column in table order."""
    rest = [c for c in df.columns if c not in (key, *tiebreak)]
    return [key, *tiebreak, *rest]


def in_hash_order(df: DataFrame, seed_text: str, key: str = "listing_id", tiebreak: tuple[str, ...] = ("scraped_at",)) -> DataFrame:
    """The rows sorted by (md5(seed_text || key), key, tiebreak..., other columns), nulls first.

    Equal rows are interchangeable. Their number in the input comes last in the
    order, so a file loaded many times is spread over partitions too.
    """
    order = sort_key_columns(df, key, [c for c in tiebreak if c in df.columns])
    numbered = df.withColumn("_copy", F.monotonically_increasing_id())
    return numbered.orderBy(F.coalesce(seeded_md5(seed_text, key), F.lit("")), *[F.col(c).asc_nulls_first() for c in order], "_copy").drop("_copy")


def write_ranked(df: DataFrame, path: str, seed_text: str, key: str = "listing_id", tiebreak: tuple[str, ...] = ("scraped_at",)) -> None:
    """Write the rows in hash order below ``path``, for ``read_ranked``; they are shuffled once."""
    in_hash_order(df, seed_text, key, tiebreak).withColumn("_at", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{path}/rows")
    parts = df.sparkSession.read.parquet(f"{path}/rows").groupBy(F.shiftright("_at", ROW_BITS).alias("_part")).agg(F.count(F.lit(1)).alias("held"))
    before = F.sum("held").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("held").over(Window.partitionBy()).alias("_n"))
    starts.coalesce(1).write.mode("overwrite").parquet(f"{path}/starts")


def read_ranked(spark: SparkSession, path: str, rank_col: str = "rank", first: int | None = None) -> DataFrame:
    """The rows with their 1-based rank and the row count ``_n``; with ``first``, only so many.

    The starts have one row per partition of the sort, so they are always small
    enough to broadcast. For the first rows, only the files that hold them are read.
    """
    rows, starts = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/starts")
    if first is not None:
        last = starts.where(F.col("_before") < first).agg(F.max("_part")).first()[0] or 0
        rows = rows.where(F.col("_at") < F.lit((last + 1) << ROW_BITS))
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << ROW_BITS) - 1) + 1
    ranked = rows.join(F.broadcast(starts), F.shiftright("_at", ROW_BITS) == F.col("_part")).withColumn(rank_col, rank).drop("_at", "_part", "_before")
    return ranked if first is None else ranked.where(F.col(rank_col) <= first)


def exact_rank(df: DataFrame, seed_text: str, key: str = "listing_id", tiebreak: tuple[str, ...] = ("scraped_at",), rank_col: str = "rank") -> DataFrame:
    """Every row with its rank and ``_n``, through a table in the shared folder."""
    path = storage.scratch_path(df.sparkSession, "ranked-rows")
    write_ranked(df, path, seed_text, key, tiebreak)
    return read_ranked(df.sparkSession, path, rank_col)


def with_split(ranked: DataFrame, test_ratio: float) -> DataFrame:
    """``split`` from ``split_rank``: the first floor(ratio * n) ranks are 'test', all others 'train'."""
    if not 0 <= test_ratio <= 1:
        raise ValueError("test_ratio must lie in [0, 1]")
    return ranked.withColumn("split", split_of(F.col("split_rank"), F.col("_n"), test_ratio)).drop("_n")


def split_of(rank: Column, n: Column, test_ratio: float) -> Column:
    return F.when(rank <= F.floor(F.lit(float(test_ratio)) * n), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(clean: DataFrame, test_ratio: float = 0.2, seed_text: str = "42:") -> DataFrame:
    """Exact, repeatable holdout: every clean row with ``split_rank`` (1-based) and ``split``."""
    return with_split(exact_rank(clean, seed_text, rank_col="split_rank"), test_ratio)


def placed_in_groups(df: DataFrame, groups: list[str], order: str) -> DataFrame:
    """Every row's 1-based ``_place`` in its group by ``order``, and the group's ``_size``.

    One sort over all partitions, so a group that holds most rows is spread as well.
    """
    ordered = df.withColumn("_copy", F.monotonically_increasing_id()).orderBy(*groups, order, "_copy").drop("_copy")
    ordered = storage.write_table(ordered.withColumn("_at", F.monotonically_increasing_id()), "placed-rows").withColumn("_part", F.shiftright("_at", ROW_BITS))
    held = ordered.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_held"))
    group = Window.partitionBy(*groups)
    before = F.coalesce(F.sum("_held").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = held.select(*groups, "_part", (F.col("_first") - before).alias("_start"), F.sum("_held").over(group).alias("_size"))
    placed = ordered.join(storage.small_table(starts), [*groups, "_part"])
    return placed.withColumn("_place", F.col("_at") - F.col("_start") + 1).drop("_at", "_part", "_start")


def first_ranked(df: DataFrame, seed_text: str, k: int, key: str = "listing_id",
                 tiebreak: tuple[str, ...] = ("scraped_at",), rank_col: str = "sample_rank") -> DataFrame:
    """The first ``k`` rows in seeded-hash order, with their 1-based rank.

    A top-k: each partition keeps only its best k rows before one small merge.
    """
    order_cols = sort_key_columns(df, key, [c for c in tiebreak if c in df.columns])
    h = seeded_md5(seed_text, key)
    top = df.withColumn("_h", h).orderBy(
        F.col("_h").asc(), *[F.col(c).asc_nulls_first() for c in order_cols]
    ).limit(k)
    w = Window.orderBy(F.col("_h").asc(), *[F.col(c).asc_nulls_first() for c in order_cols])
    return top.withColumn(rank_col, F.row_number().over(w)).drop("_h")


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect). ``{clean}`` is the clean-listings query.
# ---------------------------------------------------------------------------

_CLEAN_ORDER_REST = (
    "source_file NULLS FIRST, posted_at NULLS FIRST, title NULLS FIRST, property_type NULLS FIRST, "
    "area_m2 NULLS FIRST, frontage_m NULLS FIRST, road_width_m NULLS FIRST, district NULLS FIRST, "
    "district_code NULLS FIRST, price_million_vnd NULLS FIRST, price_per_m2_million NULLS FIRST"
)


def split_rows_sql(ratio: float = 0.2) -> str:
    """Every clean row with split_rank and split."""
    from landlens.operators.cleaning import CLEAN_LISTINGS_SQL

    return f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(listing_id AS VARCHAR)), listing_id NULLS FIRST,
         scraped_at NULLS FIRST, {_CLEAN_ORDER_REST}) AS INTEGER) AS split_rank, *
  FROM clean)
SELECT CASE WHEN split_rank <= floor({ratio} * (SELECT count(*) FROM clean)) THEN 'test' ELSE 'train' END AS split, *
FROM r
"""


def _split_sql(ratio: float) -> str:
    return f"SELECT split_rank, split, listing_id, scraped_at FROM ({split_rows_sql(ratio)})"


TRAIN_TEST_SPLIT_SQL = _split_sql(0.2)
TRAIN_TEST_SPLIT_RATIO_SQL = _split_sql(0.3)

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, count(*) FILTER (WHERE split = 'train') AS train_count,
       count(*) FILTER (WHERE split = 'test') AS test_count, 4 AS feature_count
FROM ({split_rows_sql(0.2)})
"""
