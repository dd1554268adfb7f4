"""Chart data: the fixed scatter sample, its trend line and display rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.columns import floor_zero, round_even
from landlens.operators.cleaning import LABEL
from landlens.operators.ranking import first_ranked

SAMPLE_SIZE = 350
SAMPLE_SEED_TEXT = "sample42:"


def sample_fixed(chart_rows: DataFrame, size: int = SAMPLE_SIZE, seed_text: str = SAMPLE_SEED_TEXT) -> DataFrame:
    """The first ``size`` chart rows in seeded-hash order (all rows if fewer)."""
    ranked = first_ranked(chart_rows, seed_text, size, rank_col="sample_rank")
    return ranked.select(
        F.col("sample_rank").cast("int").alias("sample_rank"), "listing_id", "scraped_at", "area_m2", LABEL
    )


def scatter_points(sample: DataFrame) -> DataFrame:
    return sample.select("sample_rank", round_even("area_m2", 2).alias("x"), round_even(LABEL, 2).alias("y"))


def _trend_stats(sample: DataFrame) -> DataFrame:
    """One row: count, covariance, variance, means and the area range of the sample."""
    return sample.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("area_m2", LABEL).alias("cxy"),
        F.var_pop("area_m2").alias("vx"),
        F.avg("area_m2").alias("mx"),
        F.avg(LABEL).alias("my"),
        F.min("area_m2").alias("a_min"),
        F.max("area_m2").alias("a_max"),
    ).where((F.col("n") >= 2) & (F.col("vx") > 0))


def _slope():
    return F.col("cxy") / F.col("vx")


def trend_fit(sample: DataFrame) -> DataFrame:
    """Least-squares line of unit price on area; no row below 2 points or for constant area."""
    return _trend_stats(sample).select(
        _slope().alias("slope"),
        (F.col("my") - _slope() * F.col("mx")).alias("intercept"),
        F.col("n").cast("long").alias("n"),
    )


def trend_line(sample: DataFrame) -> DataFrame:
    """The trend line at the smallest and largest sample area, floored at zero."""
    stats = _trend_stats(sample).select(
        _slope().alias("slope"), (F.col("my") - _slope() * F.col("mx")).alias("intercept"), "a_min", "a_max"
    )
    points = F.array(
        F.struct(F.lit("min").alias("end"), F.col("a_min").alias("a")),
        F.struct(F.lit("max").alias("end"), F.col("a_max").alias("a")),
    )
    exploded = stats.select("slope", "intercept", F.inline(points))
    y = floor_zero(F.col("slope") * F.col("a") + F.col("intercept"))
    return exploded.select("end", round_even("a", 2).alias("x"), (round_even(y, 2) + F.lit(0.0)).alias("y"))


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) over the view listings.
# ---------------------------------------------------------------------------


def _sample_sql() -> str:
    from landlens.operators.cleaning import TRIM_UPPER_TAILS_SQL

    return f"""
SELECT CAST(row_number() OVER (ORDER BY md5('sample42:' || CAST(listing_id AS VARCHAR)), listing_id NULLS FIRST,
       scraped_at NULLS FIRST, area_m2 NULLS FIRST, price_per_m2_million NULLS FIRST) AS INTEGER) AS sample_rank,
       listing_id, scraped_at, area_m2, price_per_m2_million
FROM ({TRIM_UPPER_TAILS_SQL})
QUALIFY sample_rank <= 350
"""


SAMPLE_FIXED_SQL = _sample_sql()

SCATTER_POINTS_SQL = f"""
SELECT sample_rank, round_even(area_m2 * 100, 0) / 100 AS x, round_even(price_per_m2_million * 100, 0) / 100 AS y
FROM ({SAMPLE_FIXED_SQL})
"""

TREND_FIT_SQL = f"""
SELECT covar_pop(price_per_m2_million, area_m2) / var_pop(area_m2) AS slope,
       avg(price_per_m2_million) - covar_pop(price_per_m2_million, area_m2) / var_pop(area_m2) * avg(area_m2) AS intercept,
       count(*) AS n
FROM ({SAMPLE_FIXED_SQL})
HAVING count(*) >= 2 AND var_pop(area_m2) > 0
"""

TREND_LINE_SQL = f"""
WITH s AS ({SAMPLE_FIXED_SQL}),
f AS ({TREND_FIT_SQL}),
e AS (SELECT 'min' AS "end", min(area_m2) AS a FROM s UNION ALL SELECT 'max', max(area_m2) FROM s)
SELECT "end", round_even(a * 100, 0) / 100 AS x,
       round_even(greatest(slope * a + intercept, 0) * 100, 0) / 100 + 0.0 AS y
FROM e, f
"""
