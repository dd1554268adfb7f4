"""What the models and the market say over time: backtests, price ranges, sales and visits."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landlens.functions.columns import floor_zero
from landlens.operators import linear
from landlens.operators.captures import CURRENT_LISTINGS_SQL
from landlens.operators.cleaning import FEATURES, LABEL
from landlens.operators.evaluation import MODEL_ORDER, regression_metrics
from landlens.operators.ranking import placed_in_groups
from landlens.operators.requests import VALIDATE_REQUESTS_SQL
from landlens.sources import storage

SIZES = ("area_m2", "frontage_m", "road_width_m")
VISIT_GAP_MINUTES = 30


# -- backtest ------------------------------------------------------------------


def monthly_backtest(clean: DataFrame, epochs: int = linear.EPOCHS, rate: float = linear.LEARNING_RATE) -> DataFrame:
    """How a linear model of all earlier months would have priced each month's captures.

    One scan gives every month's moments; their running totals are all that the
    fits need. A second scan prices each row with its month's model.
    """
    months = clean.withColumn("month", F.trunc("scraped_at", "month"))
    moments = linear.split_moments(months, "month")
    earlier, models = None, []
    for month in sorted(moments):
        if earlier is not None:
            model = linear.fit_moments(earlier, None, epochs, rate)
            models.append((month, earlier["n"], *(list(map(float, v)) for v in (model.feature_mean, model.feature_std, model.weights)), model.label_mean, model.label_std))
        earlier = moments[month] if earlier is None else linear.joined_moments(earlier, moments[month])
    schema = "month date, train_rows long, center array<double>, scale array<double>, weights array<double>, label_mean double, label_std double"
    fitted = clean.sparkSession.createDataFrame(models, schema)  # one row per month
    terms = [F.col("weights")[i + 1] * ((F.col(c) - F.col("center")[i]) / F.col("scale")[i]) for i, c in enumerate(FEATURES)]
    unit = reduce(add, terms, F.col("weights")[0]) * F.col("label_std") + F.col("label_mean")
    priced = months.join(F.broadcast(fitted), "month")
    errors = regression_metrics(F.col(LABEL) * F.col("area_m2"), unit * F.col("area_m2"))
    return priced.groupBy("month", "train_rows").agg(F.count(F.lit(1)).alias("test_rows"), *errors)


# -- price ranges --------------------------------------------------------------


def price_margins(holdout: DataFrame) -> DataFrame:
    """Per model and district text, the margin that nine in ten new parcels' errors keep to.

    With n test errors it is the k-th smallest, k being 0.9 * (n + 1) rounded up; null if
    there are too few.
    """
    errors = holdout.select("district", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.abs(F.col("actual_unit") - floor_zero(f"{m}_unit")).alias("error")) for m in MODEL_ORDER])))
    placed = placed_in_groups(errors, ["model", "district"], "error")
    wanted = F.expr("(9 * (_size + 1) + 9) div 10")
    return placed.groupBy("model", "district").agg(F.max(F.when(F.col("_place") == wanted, F.col("error"))).alias("margin_per_m2"))


def price_ranges(priced: DataFrame, margins: DataFrame) -> DataFrame:
    """Each priced request with its margin and the total prices that it allows."""
    unit, margin, area = F.col("price_per_m2_million"), F.col("margin_per_m2"), F.col("area_m2")
    return priced.join(storage.small_table(margins), ["model", "district"], "left").select(
        "request_id", "district", "model", "price_million_vnd", "margin_per_m2",
        (floor_zero(unit - margin) * area).alias("low_million_vnd"), ((unit + margin) * area).alias("high_million_vnd"))


# -- sales ---------------------------------------------------------------------


def sale_price_index(sales: DataFrame) -> DataFrame:
    """Monthly index of sale prices of like parcels; the earliest month has 100.

    Least squares of the log price on month, district and size. Districts may be
    many, so their effects are swept out: what remains is one small matrix over
    months and sizes, summed over the districts in parallel. A month that the sales
    don't connect with the earliest one has no index.
    """
    rows = sales.select("district", F.trunc("sold_at", "month").alias("month"), F.log("actual").alias("y"),
                        F.log("area_m2").alias("x0"), F.col("frontage_m").alias("x1"), F.col("road_width_m").alias("x2"))
    values = ["x0", "x1", "x2", "y"]
    cells = storage.write_table(rows.groupBy("district", "month").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(v) for v in values],
        *[F.covar_pop(v, w).alias(f"{v}{w}") for i, v in enumerate(values) for w in values[i:]]), "sale-cells")
    counts = {r["month"]: r["n"] for r in cells.groupBy("month").agg(F.sum("n").alias("n")).collect()}
    months = sorted(counts)
    size = len(months) + len(values)

    def swept(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((size, size))
        for _, district in group.groupby("district", dropna=False):
            n = district["n"].to_numpy(float)
            here = np.zeros((len(district), size))
            here[np.arange(len(district)), [months.index(m) for m in district["month"]]] = 1
            here[:, len(months):] = district[values]
            apart = here - n @ here / n.sum()
            total += (apart.T * n) @ apart
            for i, v in enumerate(values):
                for j, w in enumerate(values[i:], i):
                    inside = float(n @ district[f"{v}{w}"])
                    total[len(months) + i, len(months) + j] += inside
                    if i != j:
                        total[len(months) + j, len(months) + i] += inside
        return pd.DataFrame({"total": [total.ravel().tolist()]})

    parts = cells.withColumn("part", F.pmod(F.xxhash64("district"), F.lit(64))).groupBy("part").applyInPandas(swept, "total array<double>").collect()
    total = sum((np.array(p["total"]).reshape(size, size) for p in parts), np.zeros((size, size)))
    effects = _month_effects(total, len(months))
    index = [None if e is None else float(100 * np.exp(e)) for e in effects]
    return sales.sparkSession.createDataFrame([(m, counts[m], i) for m, i in zip(months, index)], "month date, sales long, index double")


def _month_effects(total: np.ndarray, months: int) -> list[float | None]:
    """Each month's effect against the first; None where equally good fits differ."""
    if not months:
        return []
    normal, right = total[1:-1, 1:-1], total[1:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(normal), 1e-300))
    spread, axes = np.linalg.eigh(normal / np.outer(scale, scale))
    free = spread <= 1e-9 * max(1.0, spread.max(initial=0))
    fit = axes[:, ~free] @ ((axes[:, ~free].T @ (right / scale)) / spread[~free]) / scale
    open_ended = np.abs(axes[:, free] / scale[:, None] * scale.max(initial=1)).max(axis=1, initial=0) > 1e-6
    return [0.0, *[None if open_ended[m] else float(fit[m]) for m in range(months - 1)]]


def time_to_sale(current: DataFrame, conveyances: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district and number of days, the share of parcels still unsold (Kaplan-Meier).

    Parcels enter when first captured and leave when sold; unsold ones are watched
    until the last sale of all.
    """
    parcels = current.where("property_type = 'land'").join(districts.select("district"), "district", "left_semi").select("listing_id", "district", "first_scraped_at")
    sold = conveyances.where("listing_id is not null").groupBy("listing_id").agg(F.min("sold_at").alias("sold_at"))
    end = conveyances.agg(F.max("sold_at").alias("end"))  # one row
    watched = parcels.join(sold, "listing_id", "left").join(F.broadcast(end)).withColumn("until", F.coalesce("sold_at", "end")).where("until >= first_scraped_at")
    seconds = F.expr("cast(cast(until - first_scraped_at as interval second) as decimal(18, 6))")
    by_days = watched.groupBy("district", F.floor(seconds / 86400).cast("int").alias("days")).agg(F.count(F.lit(1)).alias("left"), F.count("sold_at").alias("sold"))
    later = Window.partitionBy("district").orderBy(F.desc("days"))
    at_risk = by_days.withColumn("at_risk", F.sum("left").over(later)).where("sold > 0")
    share = F.product(1 - F.col("sold") / F.col("at_risk")).over(Window.partitionBy("district").orderBy("days"))
    return at_risk.select("district", "days", "at_risk", "sold", share.alias("unsold_share"))


# -- visits --------------------------------------------------------------------


def request_sessions(validated: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits of each session: a longer gap than ``gap_minutes`` between requests starts a new one.

    Visits are formed within each hour first and joined across hours then, so a client
    that never stops is spread over tasks too.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    requests = validated.select("session_id", hour, F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"), F.lit(1).cast("long").alias("requests"),
                                F.col("error").isNull().cast("long").alias("priced"), F.coalesce("error", F.lit("priced")).alias("outcome"), F.col("request_id").alias("last_id"))
    hourly = _joined_visits(requests, ["session_id", "hour"], gap_minutes)
    return _joined_visits(hourly, ["session_id"], gap_minutes).drop("last_id")


def _joined_visits(visits: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("started_at", "last_id")
    gap = F.col("started_at") - F.lag("ended_at").over(order) > F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = visits.withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("_visit", F.sum("_new").over(order))
    last = F.max_by(F.struct("outcome", "last_id"), F.struct("ended_at", "last_id"))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"), F.sum("priced").alias("priced"), last.alias("_last"),
    ).select(*keys, "started_at", "ended_at", "requests", "priced", "_last.outcome", "_last.last_id")


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect).
# ---------------------------------------------------------------------------

TIME_TO_SALE_SQL = f"""
WITH parcels AS (SELECT listing_id, district, first_scraped_at FROM ({CURRENT_LISTINGS_SQL})
                 WHERE property_type = 'land' AND district IN (SELECT district FROM districts)),
sold AS (SELECT listing_id, min(sold_at) AS sold_at FROM conveyances GROUP BY listing_id),
watched AS (SELECT district, sold_at, first_scraped_at, coalesce(sold_at, (SELECT max(sold_at) FROM conveyances)) AS until
            FROM parcels LEFT JOIN sold USING (listing_id)),
spans AS (SELECT district, sold_at IS NOT NULL AS is_sold, CAST(floor(epoch_us(until - first_scraped_at) / 86400000000) AS INTEGER) AS days
          FROM watched WHERE until >= first_scraped_at),
by_days AS (SELECT district, days, count(*) AS n, count(*) FILTER (WHERE is_sold) AS sold FROM spans GROUP BY ALL),
at_risk AS (SELECT *, sum(n) OVER (PARTITION BY district ORDER BY days DESC) AS at_risk FROM by_days)
SELECT district, days, CAST(at_risk AS BIGINT) AS at_risk, sold,
       product(1 - sold / at_risk) OVER (PARTITION BY district ORDER BY days) AS unsold_share
FROM at_risk WHERE sold > 0
"""

REQUEST_SESSIONS_SQL = f"""
WITH gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY session_id ORDER BY ts, request_id) > INTERVAL {VISIT_GAP_MINUTES} MINUTE AS is_new FROM ({VALIDATE_REQUESTS_SQL})),
visits AS (SELECT *, sum(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY ts, request_id) AS visit FROM gaps)
SELECT session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests, count(*) FILTER (WHERE error IS NULL) AS priced,
       arg_max(coalesce(error, 'priced'), (ts, request_id)) AS outcome
FROM visits GROUP BY session_id, visit
"""
