"""Batch pricing of parcels with the fitted models, and the prediction log.

Scoring is a column expression (linear) or a function of whole batches (forest) over
the requests themselves: no join against a model table and no shuffle.
Prices are floored at zero; total price is unit price times area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landlens.functions.columns import floor_zero, round_even, to_billions
from landlens.operators.cleaning import FEATURES
from landlens.operators.evaluation import MODEL_NAMES
from landlens.operators.forest import forest_unit_price
from landlens.operators.linear import LinearModel
from landlens.operators.requests import checked_requests

PRICED_COLUMNS = (
    "request_id", "session_id", "ts", "area_m2", "frontage_m", "road_width_m", "district", "model",
    "price_per_m2_million", "price_million_vnd", "price_billion_vnd", "algorithm",
)
RECENT_LIMIT = 8


def _price_columns(unit_col: str) -> list:
    unit = floor_zero(F.col(unit_col))
    million = floor_zero(unit * F.col("area_m2"))
    return [unit.alias("price_per_m2_million"), million.alias("price_million_vnd"), to_billions(million).alias("price_billion_vnd")]


def valid_requests(requests: DataFrame, districts: DataFrame) -> DataFrame:
    """Valid distinct requests with parsed inputs and the district code."""
    return valid_rows(checked_requests(requests, districts))


def valid_rows(checked: DataFrame) -> DataFrame:
    """The rows of checked requests that have no error, with parsed inputs and the district code."""
    return checked.where(F.col("error").isNull()).select(
        "request_id", "session_id", "ts",
        *[F.col("p_" + c).alias(c) for c in ("area_m2", "frontage_m", "road_width_m", "district", "model")],
        F.col("_dim_code").cast("double").alias("district_code"),
    )


def price_linear(valid: DataFrame, model: LinearModel) -> DataFrame:
    """Price rows whose model is 'linear' with the linear model."""
    rows = valid.where(F.col("model") == "linear")
    scored = rows.withColumn("_unit", model.unit_price([F.col(c) for c in FEATURES]))
    return scored.select(
        *PRICED_COLUMNS[:8], *_price_columns("_unit"), F.lit(MODEL_NAMES["linear"]).alias("algorithm")
    )


def price_forest(valid: DataFrame, forest) -> DataFrame:
    """Price rows whose model is 'random_forest' with the forest."""
    rows = valid.where(F.col("model") == "random_forest")
    scored = forest_unit_price(rows, forest, "_unit")
    return scored.select(
        *PRICED_COLUMNS[:8], *_price_columns("_unit"), F.lit(MODEL_NAMES["random_forest"]).alias("algorithm")
    )


def price_parcels(valid: DataFrame, linear: LinearModel, forest=None) -> DataFrame:
    """Every valid request priced with the model it asks for."""
    out = price_linear(valid, linear)
    if forest is not None:
        out = out.unionByName(price_forest(valid, forest))
    return out


def price_listings(split: DataFrame, model: LinearModel) -> DataFrame:
    """Every clean listing priced with the linear model, floored at zero."""
    scored = split.withColumn("_unit", model.unit_price())
    return scored.select("split_rank", "listing_id", *_price_columns("_unit"))


def predicted_price_by_district(priced: DataFrame) -> DataFrame:
    return priced.groupBy("district").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("price_per_m2_million").alias("avg_price_per_m2"),
        F.avg("price_billion_vnd").alias("avg_price_billion"),
    )


def newest_predictions(priced: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Each session's newest ``limit`` predictions with their rank.

    ``row_number() <= k`` is planned as a window group limit: every map task
    keeps at most k rows per session before the shuffle, so a session with a
    huge share of the log sends only k rows per task.
    """
    w = Window.partitionBy("session_id").orderBy(F.col("ts").desc(), F.col("request_id").desc())
    return priced.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def recent_predictions(priced_linear: DataFrame, districts: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Each session's newest ``limit`` linear predictions, rounded for display."""
    labelled = newest_predictions(priced_linear, limit).join(districts.select("district", "label"), "district", "left")
    return labelled.select(
        "session_id",
        F.col("rank").cast("int").alias("rank"),
        "request_id",
        round_even("area_m2", 1).alias("area_m2"),
        round_even("frontage_m", 1).alias("frontage_m"),
        round_even("road_width_m", 1).alias("road_width_m"),
        F.coalesce("label", "district").alias("district"),
        "algorithm",
        round_even("price_billion_vnd", 2).alias("price_billion_vnd"),
    )


def last_prediction(priced: DataFrame, by=("session_id", "model")) -> DataFrame:
    """The row with the greatest (ts, request_id) per group, all columns unrounded.

    ``max_by`` is an ordinary aggregate with partial aggregation, so a hot
    session costs one row per map task in the shuffle.
    """
    others = [c for c in PRICED_COLUMNS if c not in by]
    latest = priced.groupBy(*by).agg(
        F.max_by(F.struct(*others), F.struct("ts", "request_id")).alias("_last")
    )
    return latest.select(*by, "_last.*").select(*PRICED_COLUMNS)


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) for linear pricing over listings, requests
# and districts.
# ---------------------------------------------------------------------------


def _price_linear_sql() -> str:
    from landlens.operators.linear import LINEAR_CTES
    from landlens.operators.requests import CHECKED_REQUESTS_SQL

    resp = " + ".join(
        ["w0"] + [f"w{i + 1} * (x{i + 1} - m{i}) / d{i}" for i in range(4)]
    )
    return f"""
WITH {LINEAR_CTES},
v AS (SELECT request_id, session_id, ts, area_m2, frontage_m, road_width_m, district, model,
             area_m2 AS x1, frontage_m AS x2, road_width_m AS x3, CAST(district_code AS DOUBLE) AS x4
      FROM ({CHECKED_REQUESTS_SQL}) WHERE error IS NULL AND model = 'linear'),
p AS (SELECT v.*, ({resp}) * d4 + m4 AS raw FROM v, w, sc),
q AS (SELECT p.*, CASE WHEN raw < 0 THEN 0.0 ELSE raw END AS unit FROM p)
SELECT request_id, session_id, ts, area_m2, frontage_m, road_width_m, district, model,
       unit AS price_per_m2_million,
       CASE WHEN unit * area_m2 < 0 THEN 0.0 ELSE unit * area_m2 END AS price_million_vnd,
       CASE WHEN unit * area_m2 < 0 THEN 0.0 ELSE unit * area_m2 END / 1000 AS price_billion_vnd,
       'Linear Regression' AS algorithm
FROM q
"""


PRICE_PARCELS_LINEAR_SQL = _price_linear_sql()

RECENT_PREDICTIONS_SQL = f"""
WITH p AS ({PRICE_PARCELS_LINEAR_SQL}),
r AS (SELECT p.*, CAST(row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, request_id DESC) AS INTEGER) AS rank
      FROM p)
SELECT session_id, rank, request_id, round_even(area_m2 * 10, 0) / 10 AS area_m2,
       round_even(frontage_m * 10, 0) / 10 AS frontage_m, round_even(road_width_m * 10, 0) / 10 AS road_width_m,
       coalesce(d.label, r.district) AS district, algorithm,
       round_even(price_billion_vnd * 100, 0) / 100 AS price_billion_vnd
FROM r LEFT JOIN districts d ON r.district = d.district
WHERE rank <= 8
"""

LAST_PREDICTION_LINEAR_SQL = f"""
SELECT * FROM ({PRICE_PARCELS_LINEAR_SQL})
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, request_id DESC) = 1
"""

PREDICTED_PRICE_BY_DISTRICT_SQL = f"""
SELECT district, count(*) AS requests, avg(price_per_m2_million) AS avg_price_per_m2,
       avg(price_billion_vnd) AS avg_price_billion
FROM ({PRICE_PARCELS_LINEAR_SQL}) GROUP BY district
"""


def _price_listings_sql() -> str:
    from landlens.operators.linear import LINEAR_CTES

    return f"""
WITH {LINEAR_CTES},
q AS (SELECT split_rank, listing_id, area_m2, CASE WHEN pred_unit < 0 THEN 0.0 ELSE pred_unit END AS unit FROM resp)
SELECT split_rank, listing_id, unit AS price_per_m2_million,
       CASE WHEN unit * area_m2 < 0 THEN 0.0 ELSE unit * area_m2 END AS price_million_vnd,
       CASE WHEN unit * area_m2 < 0 THEN 0.0 ELSE unit * area_m2 END / 1000 AS price_billion_vnd
FROM q
"""


PRICE_LISTINGS_LINEAR_SQL = _price_listings_sql()
