"""Listing cleaning: land filter, parsing, completeness, ranges, quantile trim.

Each step is a ``DataFrame -> DataFrame`` function, so Catalyst fuses the
row-level steps into one filter over a single scan. Only the quantile trim
needs a whole-table statistic; its two bounds are computed exactly (see
``quantiles``) and applied as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.columns import null_missing_text, parse_number
from landlens.operators.quantiles import exact_quantiles
from landlens.sources.tables import REQUIRED_LISTING_COLUMNS, require_columns

NUMERIC_LISTING_COLUMNS = (
    "area_m2",
    "frontage_m",
    "road_width_m",
    "district_code",
    "price_million_vnd",
    "price_per_m2_million",
)

LABEL = "price_per_m2_million"
FEATURES = ("area_m2", "frontage_m", "road_width_m", "district_code")


@dataclass(frozen=True)
class ListingRules:
    """Inclusive ranges a listing must satisfy, and the quantile trim."""

    area_m2: tuple[float, float] = (20.0, 5000.0)
    frontage_m: tuple[float, float] = (0.0, 100.0)
    road_width_m: tuple[float, float] = (0.0, 100.0)
    district_code: tuple[float, float] = (1.0, 7.0)
    price_million_vnd: tuple[float, float] = (100.0, 200000.0)
    trim_low: float = 0.05
    trim_high: float = 0.95
    min_rows: int = 20

    def ranges(self) -> dict[str, tuple[float, float]]:
        return {
            "area_m2": self.area_m2,
            "frontage_m": self.frontage_m,
            "road_width_m": self.road_width_m,
            "district_code": self.district_code,
            "price_million_vnd": self.price_million_vnd,
        }


DEFAULT_RULES = ListingRules()


class TooFewRowsError(ValueError):
    """Raised when too few clean listings remain to train a model."""


def is_land(df: DataFrame) -> Column:
    """True for rows whose property_type is exactly 'land' (all rows if absent)."""
    if "property_type" not in df.columns:
        return F.lit(True)
    return F.coalesce(F.col("property_type") == F.lit("land"), F.lit(False))


def filter_land(df: DataFrame) -> DataFrame:
    """Keep rows whose property_type equals 'land'; case and spaces count."""
    return df.where(is_land(df))


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Parse the six numeric columns to doubles and null missing-value district text.

    The parsed values come out of a one-row generator, so each field is
    parsed once per row: the later filters read the generated columns instead
    of having the parse expressions substituted into every predicate.
    """
    targets = [c for c in df.columns if c in (*NUMERIC_LISTING_COLUMNS, "district")]
    if not targets:
        return df
    parsed = F.struct(*[parsed_column(c).alias(c) for c in targets])
    kept = [c for c in df.columns if c not in targets]
    return df.select(*kept, F.inline(F.array(parsed))).select(*df.columns)


def is_complete(names: dict[str, str] | None = None) -> Column:
    """True when every required value is present (NaN counts as missing).

    ``names`` maps a required column to the column that holds its parsed value.
    """
    names = names or {}
    cond = F.lit(True)
    for c in REQUIRED_LISTING_COLUMNS:
        col = F.col(names.get(c, c))
        present = col.isNotNull()
        if c != "district":
            present = present & ~F.isnan(col)
        cond = cond & present
    return F.coalesce(cond, F.lit(False))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing any of the seven required values after parsing."""
    return df.where(is_complete())


def in_ranges(rules: ListingRules = DEFAULT_RULES, names: dict[str, str] | None = None) -> Column:
    """True when the five range-checked values are inside their inclusive ranges."""
    names = names or {}
    cond = F.lit(True)
    for c, (lo, hi) in rules.ranges().items():
        cond = cond & F.col(names.get(c, c)).between(F.lit(lo), F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def filter_ranges(df: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows whose five range-checked fields are inside their inclusive ranges."""
    return df.where(in_ranges(rules))


def ranged_listings(listings: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Row-level cleaning: land filter, parsing, completeness and ranges."""
    require_columns(listings)
    return filter_ranges(drop_incomplete(coerce_numeric(filter_land(listings))), rules)


def trim_bounds(ranged: DataFrame, rules: ListingRules = DEFAULT_RULES) -> tuple[float, float]:
    """Exact unit-price quantiles that bound the trim, over all ranged rows."""
    q = exact_quantiles(ranged, LABEL, [rules.trim_low, rules.trim_high])
    return q[rules.trim_low], q[rules.trim_high]


def in_bounds(bounds: tuple[float | None, float | None], column: str = LABEL) -> Column:
    """True when the unit price lies inside the inclusive trim bounds."""
    lo, hi = bounds
    if lo is None or hi is None:
        return F.lit(False)
    return F.coalesce(F.col(column).between(F.lit(lo), F.lit(hi)), F.lit(False))


def trim_quantiles(ranged: DataFrame, bounds: tuple[float, float] | None = None,
                   rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows whose unit price lies in [q_low, q_high] of the ranged rows."""
    if bounds is None:
        bounds = trim_bounds(ranged, rules)
    return ranged.where(in_bounds(bounds))


def require_min_rows(df: DataFrame, min_rows: int = DEFAULT_RULES.min_rows) -> DataFrame:
    """Raise ``TooFewRowsError`` below ``min_rows`` rows; otherwise return ``df``.

    Only ``min_rows`` rows are ever counted, so the check is cheap on any size.
    """
    if df.limit(min_rows).count() < min_rows:
        raise TooFewRowsError(f"too few rows to train a model: fewer than {min_rows} clean listings")
    return df


def min_rows_report(spark: SparkSession, clean: DataFrame, min_rows: int = DEFAULT_RULES.min_rows) -> DataFrame:
    """One row (rows, ok) after the minimum-row check passes."""
    require_min_rows(clean, min_rows)
    return clean.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(True).alias("ok"))


def clean_listings_with_bounds(listings: DataFrame, rules: ListingRules = DEFAULT_RULES):
    """The full cleaning chain and the trim bounds it used."""
    ranged = ranged_listings(listings, rules)
    bounds = trim_bounds(ranged, rules)
    clean = require_min_rows(trim_quantiles(ranged, bounds, rules), rules.min_rows)
    return clean, bounds


def clean_listings(listings: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """The full cleaning chain; raises on missing columns or too few rows."""
    return clean_listings_with_bounds(listings, rules)[0]


def select_features(clean: DataFrame) -> DataFrame:
    """The four model features and the unit-price label; NULL features become 0."""
    return clean.select(
        "listing_id",
        "scraped_at",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES],
        F.coalesce(F.col(LABEL), F.lit(0.0)).alias("label"),
    )


def chart_cutoffs(clean: DataFrame, p: float = 0.98) -> tuple[float, float]:
    q_area = exact_quantiles(clean, "area_m2", [p])[p]
    q_unit = exact_quantiles(clean, LABEL, [p])[p]
    return q_area, q_unit


def trim_upper_tails(clean: DataFrame, p: float = 0.98, cutoffs: tuple[float, float] | None = None) -> DataFrame:
    """Chart rows: clean rows at or below the p-quantile of both area and unit price."""
    a, u = cutoffs if cutoffs is not None else chart_cutoffs(clean, p)
    return clean.where((F.col("area_m2") <= F.lit(a)) & (F.col(LABEL) <= F.lit(u))).select(
        "listing_id", "scraped_at", "area_m2", LABEL
    )


def quantile_report(spark: SparkSession, bounds: tuple[float, float], cutoffs: tuple[float, float],
                    rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """The quantiles that drive both trims, as rows (stage, column, p, value)."""
    lo, hi = bounds
    a98, u98 = cutoffs
    rows = [
        ("ranged", LABEL, rules.trim_low, lo),
        ("ranged", LABEL, rules.trim_high, hi),
        ("clean", "area_m2", 0.98, a98),
        ("clean", LABEL, 0.98, u98),
    ]
    return spark.createDataFrame(rows, "stage string, column string, p double, value double")


def cleaning_funnel(listings: DataFrame, rules: ListingRules = DEFAULT_RULES,
                    bounds: tuple[float, float] | None = None) -> DataFrame:
    """Rows left after each cleaning step, counted in one pass over the table.

    ``bounds`` are the trim bounds when already known (computed otherwise).
    """
    require_columns(listings)
    if bounds is None:
        bounds = trim_bounds(ranged_listings(listings, rules), rules)
    parsed = coerce_numeric(listings.withColumn("_land", is_land(listings)))
    flags = parsed.select(
        F.col("_land").alias("land"),
        (F.col("_land") & is_complete()).alias("complete"),
        (F.col("_land") & is_complete() & in_ranges(rules)).alias("in_range"),
        (F.col("_land") & is_complete() & in_ranges(rules) & in_bounds(bounds)).alias("trimmed"),
    )
    counts = flags.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if("land").alias("land"),
        F.count_if("complete").alias("complete"),
        F.count_if("in_range").alias("in_range"),
        F.count_if("trimmed").alias("trimmed"),
    )
    stages = ["raw", "land", "complete", "in_range", "trimmed"]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"))
                    for i, s in enumerate(stages)
                ]
            )
        )
    )


def parsed_column(name: str) -> Column:
    """The parsed value of one raw listing column, as in ``coerce_numeric``."""
    if name == "district":
        return null_missing_text(F.col(name))
    return parse_number(F.col(name).cast("string"))


def listing_rejects(listings: DataFrame, rules: ListingRules = DEFAULT_RULES,
                    bounds: tuple[float, float] | None = None) -> DataFrame:
    """Every row that cleaning drops, raw text unchanged, with the first failing step.

    Parsed values live in side columns, so the raw text is returned as read.
    Rejects plus clean rows give back the whole table. ``bounds`` are the
    trim bounds when already known (computed otherwise).
    """
    require_columns(listings)
    if bounds is None:
        bounds = trim_bounds(ranged_listings(listings, rules), rules)
    raw_cols = listings.columns
    names = {c: f"_p_{c}" for c in (*NUMERIC_LISTING_COLUMNS, "district")}
    side = F.struct(*[parsed_column(c).alias(a) for c, a in names.items()])
    parsed = listings.select("*", is_land(listings).alias("_land"), F.inline(F.array(side)))
    reason = (
        F.when(~F.col("_land"), "not_land")
        .when(~is_complete(names), "incomplete")
        .when(~in_ranges(rules, names), "out_of_range")
        .when(~in_bounds(bounds, names[LABEL]), "outside_quantiles")
    )
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*raw_cols, "reason")


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) over views named listings and districts.
# Used by the test suite to check the Spark jobs above on the same tables.
# ---------------------------------------------------------------------------


def sql_number(col: str, allow_infinity: bool = True) -> str:
    """SQL that parses text to a double exactly like ``parse_number``."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    out = (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) "
    )
    if allow_infinity:
        out += (
            f"WHEN regexp_full_match(lower({t}), '[+-]?inf(inity)?') "
            f"THEN CASE WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END "
        )
    return out + "END"


_MISSING_LIST_SQL = ", ".join("'" + m.replace("'", "''") + "'" for m in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
))

FILTER_LAND_SQL = "SELECT * FROM listings WHERE property_type = 'land'"

COERCE_NUMERIC_SQL = f"""
SELECT listing_id, source_file, scraped_at, posted_at, title, property_type,
  {sql_number('area_m2')} AS area_m2,
  {sql_number('frontage_m')} AS frontage_m,
  {sql_number('road_width_m')} AS road_width_m,
  CASE WHEN district IN ({_MISSING_LIST_SQL}) THEN NULL ELSE district END AS district,
  {sql_number('district_code')} AS district_code,
  {sql_number('price_million_vnd')} AS price_million_vnd,
  {sql_number('price_per_m2_million')} AS price_per_m2_million
FROM ({FILTER_LAND_SQL})
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({COERCE_NUMERIC_SQL})
WHERE area_m2 IS NOT NULL AND frontage_m IS NOT NULL AND road_width_m IS NOT NULL
  AND district IS NOT NULL AND district_code IS NOT NULL
  AND price_million_vnd IS NOT NULL AND price_per_m2_million IS NOT NULL
"""

FILTER_RANGES_SQL = f"""
SELECT * FROM ({DROP_INCOMPLETE_SQL})
WHERE area_m2 BETWEEN 20 AND 5000 AND frontage_m BETWEEN 0 AND 100
  AND road_width_m BETWEEN 0 AND 100 AND district_code BETWEEN 1 AND 7
  AND price_million_vnd BETWEEN 100 AND 200000
"""

TRIM_QUANTILES_SQL = f"""
WITH ranged AS ({FILTER_RANGES_SQL}),
b AS (SELECT quantile_cont(price_per_m2_million, 0.05) AS lo,
             quantile_cont(price_per_m2_million, 0.95) AS hi FROM ranged)
SELECT ranged.* FROM ranged, b WHERE price_per_m2_million BETWEEN lo AND hi
"""

CLEAN_LISTINGS_SQL = TRIM_QUANTILES_SQL

EXACT_QUANTILES_SQL = f"""
WITH ranged AS ({FILTER_RANGES_SQL}), clean AS ({TRIM_QUANTILES_SQL})
SELECT 'ranged' AS stage, 'price_per_m2_million' AS "column", 0.05 AS p,
       quantile_cont(price_per_m2_million, 0.05) AS value FROM ranged
UNION ALL SELECT 'ranged', 'price_per_m2_million', 0.95, quantile_cont(price_per_m2_million, 0.95) FROM ranged
UNION ALL SELECT 'clean', 'area_m2', 0.98, quantile_cont(area_m2, 0.98) FROM clean
UNION ALL SELECT 'clean', 'price_per_m2_million', 0.98, quantile_cont(price_per_m2_million, 0.98) FROM clean
"""

REQUIRE_MIN_ROWS_SQL = f"SELECT count(*) AS rows, true AS ok FROM ({TRIM_QUANTILES_SQL})"

SELECT_FEATURES_SQL = f"""
SELECT listing_id, scraped_at, area_m2, frontage_m, road_width_m, district_code,
       price_per_m2_million AS label
FROM ({CLEAN_LISTINGS_SQL})
"""

TRIM_UPPER_TAILS_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
c AS (SELECT quantile_cont(area_m2, 0.98) AS a, quantile_cont(price_per_m2_million, 0.98) AS u FROM clean)
SELECT listing_id, scraped_at, area_m2, price_per_m2_million FROM clean, c
WHERE area_m2 <= a AND price_per_m2_million <= u
"""

CLEANING_FUNNEL_SQL = f"""
SELECT 1 AS step, 'raw' AS stage, (SELECT count(*) FROM listings) AS rows
UNION ALL SELECT 2, 'land', (SELECT count(*) FROM ({FILTER_LAND_SQL}))
UNION ALL SELECT 3, 'complete', (SELECT count(*) FROM ({DROP_INCOMPLETE_SQL}))
UNION ALL SELECT 4, 'in_range', (SELECT count(*) FROM ({FILTER_RANGES_SQL}))
UNION ALL SELECT 5, 'trimmed', (SELECT count(*) FROM ({TRIM_QUANTILES_SQL}))
"""

SCAN_LISTINGS_SQL = """
SELECT listing_id, source_file, scraped_at, posted_at, title, property_type, area_m2, frontage_m,
       road_width_m, district, district_code, price_million_vnd, price_per_m2_million
FROM listings
"""

REQUIRE_COLUMNS_SQL = "SELECT CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS \"column\" WHERE false"

LISTING_REJECTS_SQL = f"""
WITH p AS (
  SELECT l.*,
    coalesce(property_type = 'land', false) AS is_land,
    {sql_number('area_m2')} AS a, {sql_number('frontage_m')} AS f, {sql_number('road_width_m')} AS r,
    CASE WHEN district IN ({_MISSING_LIST_SQL}) THEN NULL ELSE district END AS d,
    {sql_number('district_code')} AS dc, {sql_number('price_million_vnd')} AS pm,
    {sql_number('price_per_m2_million')} AS u
  FROM listings l),
b AS (SELECT quantile_cont(price_per_m2_million, 0.05) AS lo, quantile_cont(price_per_m2_million, 0.95) AS hi
      FROM ({FILTER_RANGES_SQL}))
SELECT listing_id, source_file, scraped_at, posted_at, title, property_type, area_m2, frontage_m, road_width_m,
       district, district_code, price_million_vnd, price_per_m2_million,
  CASE WHEN NOT is_land THEN 'not_land'
       WHEN a IS NULL OR f IS NULL OR r IS NULL OR d IS NULL OR dc IS NULL OR pm IS NULL OR u IS NULL THEN 'incomplete'
       WHEN NOT (a BETWEEN 20 AND 5000 AND f BETWEEN 0 AND 100 AND r BETWEEN 0 AND 100
                 AND dc BETWEEN 1 AND 7 AND pm BETWEEN 100 AND 200000) THEN 'out_of_range'
       WHEN NOT (u BETWEEN lo AND hi) THEN 'outside_quantiles' END AS reason
FROM p, b
WHERE reason IS NOT NULL
"""

STREAM_LISTING_COUNTS_SQL = f"SELECT district, count(*) AS listings FROM ({FILTER_RANGES_SQL}) GROUP BY district"
