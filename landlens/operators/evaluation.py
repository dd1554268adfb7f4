"""Holdout evaluation, model comparison and the chart points built from it.

Errors are measured on total prices (unit price times area) of the test
rows. Both models' predictions sit on the same rows, so one unpivot and one
grouped aggregate evaluate any number of models together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.columns import round_even
from landlens.operators.cleaning import DEFAULT_RULES, FEATURES, LABEL, ListingRules

MODEL_NAMES = {"linear": "Linear Regression", "random_forest": "Random Forest"}
MODEL_ORDER = ("linear", "random_forest")
CHART_POINTS = 250
COMPARISON_ROWS = 60


def model_name(key_col) -> F.Column:
    expr = F.lit(None).cast("string")
    for key, name in MODEL_NAMES.items():
        expr = F.when(key_col == F.lit(key), F.lit(name)).otherwise(expr)
    return expr


def regression_metrics(actual, predicted) -> list:
    """MAE, MSE, RMSE and R squared as aggregate expressions.

    R squared is 1 - SSres/SStot, which equals 1 - MSE / population variance,
    and is 0 when the actual values are all equal.
    """
    e = actual - predicted
    mse = F.avg(e * e)
    var = F.var_pop(actual)
    return [
        F.avg(F.abs(e)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(var > 0, F.lit(1.0) - mse / var).otherwise(F.lit(0.0)).alias("r2"),
    ]


def evaluate_holdout(aligned: DataFrame, models=MODEL_ORDER) -> DataFrame:
    """One row per model: holdout MAE, MSE, RMSE and R squared on total prices."""
    present = [m for m in models if f"{m}_unit" in aligned.columns]
    long = aligned.select(
        F.col("actual_unit") * F.col("area_m2"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("model"), (F.col(f"{m}_unit") * F.col("area_m2")).alias("pred_total"))
                    for m in present
                ]
            )
        ),
    ).toDF("actual_total", "model", "pred_total")
    metrics = long.groupBy("model").agg(*regression_metrics(F.col("actual_total"), F.col("pred_total")))
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    return metrics.select("model", model_name(F.col("model")).alias("name"), "mae", "mse", "rmse", "r2").orderBy(order)


def counted_sales(conveyances: DataFrame, split: DataFrame, rules: ListingRules = DEFAULT_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each plausible sale with the parcel's latest clean capture not after it; other sales are left out.

    A sale counts if its listing and date are known and its price lies in the
    range of total prices that cleaning accepts. ``extra`` names further columns of
    the capture to return.
    """
    sales = conveyances.where(
        F.col("listing_id").isNotNull() & F.col("sold_at").isNotNull() & F.col("sold_price_million_vnd").between(*rules.price_million_vnd)
    ).select("sale_id", "listing_id", "sold_at", F.col("sold_price_million_vnd").alias("actual"))
    capture = F.struct("split", *FEATURES, *extra, F.col(LABEL).alias("asking_unit"))
    matched = sales.join(split, "listing_id").where("scraped_at <= sold_at")
    latest = matched.groupBy("sale_id", "sold_at", "actual").agg(F.max_by(capture, F.struct("scraped_at", "split_rank")).alias("capture"))
    return latest.select("sale_id", "sold_at", "actual", "capture.*")


def sale_price_evaluation(priced: DataFrame) -> DataFrame:
    """Errors of asking price and both models against sale prices, per split of the clean capture."""
    columns = [F.count(F.lit(1)).alias("sales")]
    for source, wanted in (("asking", ["mae"]), ("linear", ["mae", "rmse", "r2"]), ("forest", ["mae", "rmse", "r2"])):
        mae, _, rmse, r2 = regression_metrics(F.col("actual"), F.col(f"{source}_unit") * F.col("area_m2"))
        columns += [{"mae": mae, "rmse": rmse, "r2": r2}[m].alias(f"{source}_{m}") for m in wanted]
    return priced.groupBy("split").agg(*columns)


def model_results(holdout: DataFrame) -> DataFrame:
    """The metrics plus their billion-scaled copies (MSE scaled by a million)."""
    return holdout.select(
        "model", "name", "mae", "mse", "rmse", "r2",
        (F.col("mae") / 1000.0).alias("mae_billion"),
        (F.col("mse") / 1_000_000.0).alias("mse_billion2"),
        (F.col("rmse") / 1000.0).alias("rmse_billion"),
    )


def best_model(results: DataFrame) -> DataFrame:
    """The forest only when its R squared is strictly higher; ties go to linear."""
    priority = F.when(F.col("model") == "linear", F.lit(0)).otherwise(F.lit(1))
    return results.orderBy(F.col("r2").desc_nulls_last(), priority.asc()).limit(1).select("model", "name", "r2")


def model_verdict(results: DataFrame) -> DataFrame:
    """Linear is the primary model; the forest is a (better) benchmark."""
    best = best_model(results).first()
    best_key = best["model"] if best is not None else None
    verdict = (
        F.when(F.col("model") == "linear", F.lit("primary"))
        .when(F.col("model") == F.lit(best_key), F.lit("better benchmark"))
        .otherwise(F.lit("benchmark"))
    )
    return results.select("model", "name", verdict.alias("verdict"))


def metric_comparison(results: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    return results.select(
        "model",
        "name",
        round_even("mae_billion", 2).alias("mae_billion"),
        round_even("rmse_billion", 2).alias("rmse_billion"),
        round_even("r2", 3).alias("r2"),
    ).orderBy(order)


def actual_vs_predicted(aligned: DataFrame, model: str, limit: int = CHART_POINTS) -> DataFrame:
    """Up to ``limit`` test rows as (actual, predicted) unit price, rounded."""
    return aligned.where(F.col("split_rank") <= limit).select(
        F.col("split_rank").cast("int").alias("split_rank"),
        round_even("actual_unit", 2).alias("x"),
        round_even(f"{model}_unit", 2).alias("y"),
    )


def identity_line(points: DataFrame) -> DataFrame:
    """Perfect-prediction line from (0, 0) to (m, m), m the largest of 1 and all coordinates."""
    m = points.agg(F.greatest(F.lit(1.0), F.max("x"), F.max("y")).alias("m"))
    return m.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("point"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y")),
                F.struct(F.lit(2).alias("point"), F.col("m").alias("x"), F.col("m").alias("y")),
            )
        )
    )


def prediction_comparison(aligned: DataFrame, limit: int = COMPARISON_ROWS) -> DataFrame:
    return aligned.where(F.col("split_rank") <= limit).select(
        F.col("split_rank").cast("int").alias("split_rank"),
        F.col("split_rank").cast("string").alias("label"),
        round_even("actual_unit", 2).alias("actual"),
        round_even("linear_unit", 2).alias("linear"),
        round_even("random_forest_unit", 2).alias("random_forest"),
    )


def residuals_by_district(aligned: DataFrame, model: str = "linear") -> DataFrame:
    """Holdout error of one model per exact district text."""
    actual = F.col("actual_unit") * F.col("area_m2")
    pred = F.col(f"{model}_unit") * F.col("area_m2")
    return aligned.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(actual - pred)).alias("mae"),
        F.sqrt(F.avg((actual - pred) * (actual - pred))).alias("rmse"),
        F.avg(pred - actual).alias("bias"),
    )


def loss_curve(history: DataFrame, points: int = 120) -> DataFrame:
    """Every max(E // points, 1)-th loss from epoch 0, rounded to 6 decimals."""
    n = history.count()
    if n == 0:
        return history.select("epoch", "train_loss", "test_loss")
    step = max(n // points, 1)
    return history.where(F.col("epoch") % step == 0).select(
        "epoch", round_even("train_loss", 6).alias("train_loss"), round_even("test_loss", 6).alias("test_loss")
    )


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) for the linear model's evaluation.
# ---------------------------------------------------------------------------


def _ctes() -> str:
    from landlens.operators.linear import LINEAR_CTES

    return LINEAR_CTES


ALIGN_PREDICTIONS_SQL = f"""
WITH {_ctes()}
SELECT split_rank, listing_id, area_m2, price_per_m2_million AS actual_unit, pred_unit AS linear_unit,
       price_per_m2_million * area_m2 AS actual_total, pred_unit * area_m2 AS linear_total
FROM resp WHERE split = 'test'
"""

REGRESSION_METRICS_SQL = f"""
SELECT avg(abs(actual_total - linear_total)) AS mae, avg(power(actual_total - linear_total, 2)) AS mse,
       sqrt(avg(power(actual_total - linear_total, 2))) AS rmse,
       CASE WHEN var_pop(actual_total) > 0
            THEN 1 - sum(power(actual_total - linear_total, 2))
                     / sum(power(actual_total - (SELECT avg(actual_total) FROM ({ALIGN_PREDICTIONS_SQL})), 2))
            ELSE 0 END AS r2
FROM ({ALIGN_PREDICTIONS_SQL})
"""

MODEL_RESULTS_LINEAR_SQL = f"""
SELECT 'linear' AS model, 'Linear Regression' AS name, mae, mse, rmse, r2,
       mae / 1000 AS mae_billion, mse / 1000000 AS mse_billion2, rmse / 1000 AS rmse_billion
FROM ({REGRESSION_METRICS_SQL})
"""

ACTUAL_VS_PREDICTED_LINEAR_SQL = f"""
SELECT split_rank, round_even(actual_unit * 100, 0) / 100 AS x, round_even(linear_unit * 100, 0) / 100 AS y
FROM ({ALIGN_PREDICTIONS_SQL}) WHERE split_rank <= 250
"""

IDENTITY_LINE_SQL = f"""
WITH p AS ({ACTUAL_VS_PREDICTED_LINEAR_SQL}), m AS (SELECT greatest(1.0, max(x), max(y)) AS m FROM p)
SELECT 1 AS point, 0.0 AS x, 0.0 AS y UNION ALL SELECT 2, m, m FROM m
"""

RESIDUALS_BY_DISTRICT_SQL = f"""
WITH {_ctes()}
SELECT district, count(*) AS n,
       avg(abs(price_per_m2_million * area_m2 - pred_unit * area_m2)) AS mae,
       sqrt(avg(power(price_per_m2_million * area_m2 - pred_unit * area_m2, 2))) AS rmse,
       avg(pred_unit * area_m2 - price_per_m2_million * area_m2) AS bias
FROM resp WHERE split = 'test' GROUP BY district
"""
