"""Price requests: defaults, parsing, validation and district lookups.

A logged request may be delivered twice as an identical row, so every table
here has one row per request_id. The district dimension is tiny and fixed;
callers broadcast it after a size check, so validation never shuffles requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.functions.columns import parse_number

# Values a request takes for a field that was left out (null).
REQUEST_DEFAULTS = {
    "area_m2": "100",
    "frontage_m": "5",
    "road_width_m": "7.5",
    "district": "Cam Le",
    "algorithm": "linear",
}

RAW_FIELDS = ("area_m2", "frontage_m", "road_width_m", "district", "algorithm")
MODEL_KEYS = ("linear", "random_forest")
PRIMARY_MODEL = "linear"

# Validation outcomes, in the order they are checked.
ERROR_CODES = ("bad_number", "unknown_district", "unknown_algorithm", "area_not_positive", "negative_length")

LOG_COLUMNS = ("request_id", "session_id", "ts", *RAW_FIELDS)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    A request logged twice is an identical copy, so deduplicating whole rows
    of the log columns is deduplicating request ids; grouping by plain key
    columns lets Spark combine copies in a hash aggregate before the shuffle.
    """
    return requests.select(*LOG_COLUMNS).dropDuplicates()


def normalized_columns(prefix: str = "") -> list[Column]:
    """Defaults, parsed numbers and the resolved model key, as columns."""
    def raw(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(REQUEST_DEFAULTS[c]))

    algorithm = raw("algorithm")
    return [
        parse_number(raw("area_m2"), allow_infinity=False).alias(prefix + "area_m2"),
        parse_number(raw("frontage_m"), allow_infinity=False).alias(prefix + "frontage_m"),
        parse_number(raw("road_width_m"), allow_infinity=False).alias(prefix + "road_width_m"),
        raw("district").alias(prefix + "district"),
        F.when(algorithm == F.lit("best"), F.lit(PRIMARY_MODEL)).otherwise(algorithm).alias(prefix + "model"),
    ]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Fill left-out fields, parse the three numbers and resolve 'best' to linear."""
    return distinct_requests(requests).select("request_id", "session_id", "ts", *normalized_columns())


def attach_district_code(df: DataFrame, districts: DataFrame, name_col: str = "district") -> DataFrame:
    """Left-join the code and label of the district whose name matches exactly.

    Pass a size-checked dimension (see ``storage.small_table``) to have it
    broadcast, so the requests are not shuffled for the lookup.
    """
    dim = (districts.select(
        F.col("district").alias("_dim_name"), F.col("district_code").alias("_dim_code"), F.col("label").alias("_dim_label")
    ))
    return df.join(dim, F.col(name_col) == F.col("_dim_name"), "left").drop("_dim_name")


def validation_error(prefix: str = "") -> Column:
    """The first failing check, or NULL for a valid request."""
    a, f, r = (F.col(prefix + c) for c in ("area_m2", "frontage_m", "road_width_m"))
    return (
        F.when(a.isNull() | f.isNull() | r.isNull(), F.lit("bad_number"))
        .when(F.col("_dim_code").isNull(), F.lit("unknown_district"))
        .when(~F.col(prefix + "model").isin(*MODEL_KEYS), F.lit("unknown_algorithm"))
        .when(a <= 0, F.lit("area_not_positive"))
        .when((f < 0) | (r < 0), F.lit("negative_length"))
    )


def checked_requests(requests: DataFrame, districts: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct requests with raw fields, parsed fields (``p_`` prefix), code, label and error.

    ``dedupe=False`` skips the request_id deduplication for input that is
    already distinct (a stream deduplicated upstream).
    """
    distinct = distinct_requests(requests) if dedupe else requests
    # Parsed numbers come out of a one-row generator, so each is parsed once per
    # request rather than once per validation check that reads it. The texts stay
    # outside, so that a filter on the model already applies when the requests are read.
    *numbers, district, model = normalized_columns("p_")
    base = distinct.select(
        "request_id", "session_id", "ts", *[F.col(c) for c in RAW_FIELDS], district, model,
        F.inline(F.array(F.struct(*numbers))),
    )
    joined = attach_district_code(base, districts, "p_district")
    return joined.withColumn("error", validation_error("p_"))


def validate_requests(requests: DataFrame, districts: DataFrame) -> DataFrame:
    checked = checked_requests(requests, districts)
    return checked.select(
        "request_id", "session_id", "ts",
        *[F.col("p_" + c).alias(c) for c in ("area_m2", "frontage_m", "road_width_m", "district", "model")],
        "error",
    )


def encode_district(requests: DataFrame, districts: DataFrame) -> DataFrame:
    checked = checked_requests(requests, districts)
    return checked.select("request_id", F.col("p_district").alias("district"), F.col("_dim_code").cast("int").alias("district_code"))


def label_district(requests: DataFrame, districts: DataFrame) -> DataFrame:
    checked = checked_requests(requests, districts)
    return checked.select(
        "request_id", F.col("p_district").alias("district"), F.coalesce("_dim_label", "p_district").alias("label")
    )


def request_rejects(requests: DataFrame, districts: DataFrame) -> DataFrame:
    """Requests that fail validation, with their fields exactly as logged."""
    checked = checked_requests(requests, districts)
    return checked.where(F.col("error").isNotNull()).select(
        "request_id", "session_id", "ts", *RAW_FIELDS, "error"
    )


def request_error_counts(requests: DataFrame, districts: DataFrame) -> DataFrame:
    checked = checked_requests(requests, districts)
    return checked.groupBy(F.coalesce("error", F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests")
    )


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) over views requests and districts.
# ---------------------------------------------------------------------------


def _checked_sql() -> str:
    from landlens.operators.cleaning import sql_number

    return f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
n AS (
  SELECT request_id, session_id, ts, area_m2 AS raw_area_m2, frontage_m AS raw_frontage_m,
    road_width_m AS raw_road_width_m, district AS raw_district, algorithm AS raw_algorithm,
    {sql_number("coalesce(area_m2, '100')", False)} AS area_m2,
    {sql_number("coalesce(frontage_m, '5')", False)} AS frontage_m,
    {sql_number("coalesce(road_width_m, '7.5')", False)} AS road_width_m,
    coalesce(district, 'Cam Le') AS district,
    CASE WHEN coalesce(algorithm, 'linear') = 'best' THEN 'linear' ELSE coalesce(algorithm, 'linear') END AS model
  FROM r)
SELECT n.*, d.district_code, d.label,
  CASE WHEN n.area_m2 IS NULL OR n.frontage_m IS NULL OR n.road_width_m IS NULL THEN 'bad_number'
       WHEN d.district_code IS NULL THEN 'unknown_district'
       WHEN n.model NOT IN ('linear', 'random_forest') THEN 'unknown_algorithm'
       WHEN n.area_m2 <= 0 THEN 'area_not_positive'
       WHEN n.frontage_m < 0 OR n.road_width_m < 0 THEN 'negative_length' END AS error
FROM n LEFT JOIN districts d ON n.district = d.district
"""


CHECKED_REQUESTS_SQL = _checked_sql()

NORMALIZE_REQUESTS_SQL = f"""
SELECT request_id, session_id, ts, area_m2, frontage_m, road_width_m, district, model FROM ({CHECKED_REQUESTS_SQL})
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, session_id, ts, area_m2, frontage_m, road_width_m, district, model, error
FROM ({CHECKED_REQUESTS_SQL})
"""

ENCODE_DISTRICT_SQL = f"SELECT request_id, district, district_code FROM ({CHECKED_REQUESTS_SQL})"

LABEL_DISTRICT_SQL = f"SELECT request_id, district, coalesce(label, district) AS label FROM ({CHECKED_REQUESTS_SQL})"

REQUEST_REJECTS_SQL = f"""
SELECT request_id, session_id, ts, raw_area_m2 AS area_m2, raw_frontage_m AS frontage_m,
       raw_road_width_m AS road_width_m, raw_district AS district, raw_algorithm AS algorithm, error
FROM ({CHECKED_REQUESTS_SQL}) WHERE error IS NOT NULL
"""

REQUEST_ERROR_COUNTS_SQL = f"""
SELECT coalesce(error, 'ok') AS outcome, count(*) AS requests FROM ({CHECKED_REQUESTS_SQL}) GROUP BY ALL
"""
