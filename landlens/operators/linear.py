"""The linear price model: train-only scaling and full-batch gradient descent.

Squared loss depends on the rows only through second moments, so the whole
descent needs one distributed aggregate per split (counts, means and
population covariances of the four features and the label). With Z the
standardised features plus a constant column and y the standardised label:

    G = Z'Z / n,   b = Z'y / n,   c = y'y / n
    update:  w <- w - 2 * rate * (G_train w - b_train)
    loss:    c - 2 w'b + w'G w          (that split's G, b and c)

The 3000 updates then fold over a 5x5 matrix on the Spark driver, exactly the
iterates that row-wise descent produces, and the cost on the cluster is one
scan however many epochs are run. Test moments use the train scaling; the
shift of the test means is added analytically.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.operators.cleaning import FEATURES, LABEL

TERMS = ("intercept", *FEATURES)
COLUMNS = (*FEATURES, LABEL)
EPOCHS = 3000
LEARNING_RATE = 0.003


@dataclass
class LinearModel:
    """Weights in standardised units plus the train scaling that defines them."""

    feature_mean: np.ndarray
    feature_std: np.ndarray
    label_mean: float
    label_std: float
    weights: np.ndarray
    first_step: np.ndarray = field(default_factory=lambda: np.zeros(len(TERMS)))
    train_loss: np.ndarray = field(default_factory=lambda: np.zeros(0))
    test_loss: np.ndarray = field(default_factory=lambda: np.zeros(0))
    train_count: int = 0
    test_count: int = 0

    # -- column expressions ------------------------------------------------
    def z(self, i: int, col: Column) -> Column:
        return (col - F.lit(float(self.feature_mean[i]))) / F.lit(float(self.feature_std[i]))

    def z_label(self, col: Column) -> Column:
        return (col - F.lit(self.label_mean)) / F.lit(self.label_std)

    def response(self, features: list[Column] | None = None) -> Column:
        """w0 + sum w_j z_j, in standardised label units."""
        features = features or [F.col(c) for c in FEATURES]
        out = F.lit(float(self.weights[0]))
        for i, col in enumerate(features):
            out = out + F.lit(float(self.weights[i + 1])) * self.z(i, col)
        return out

    def unit_price(self, features: list[Column] | None = None) -> Column:
        """Predicted unit price in million VND per square metre, not floored."""
        return self.response(features) * F.lit(self.label_std) + F.lit(self.label_mean)


def split_moments(rows: DataFrame, by: str = "split") -> dict:
    """Count, means, population std and covariances per value of ``by`` (few), in one aggregate."""
    idx = range(len(COLUMNS))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(COLUMNS)]
    aggs += [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(COLUMNS)]
    aggs += [F.covar_pop(COLUMNS[i], COLUMNS[j]).alias(f"c{i}_{j}") for i, j in combinations_with_replacement(idx, 2)]
    out = {}
    for r in rows.groupBy(by).agg(*aggs).collect():
        k = len(COLUMNS)
        cov = np.zeros((k, k))
        for i, j in combinations_with_replacement(idx, 2):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
        out[r[by]] = {
            "n": int(r["n"]),
            "mean": np.array([r[f"m{i}"] for i in idx], dtype=float),
            "std": np.array([r[f"s{i}"] for i in idx], dtype=float),
            "cov": cov,
        }
    return out


def joined_moments(a: dict, b: dict) -> dict:
    """The moments of two sets of rows together."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    cov = (a["n"] * a["cov"] + b["n"] * b["cov"]) / n + np.outer(apart, apart) * (a["n"] / n) * (b["n"] / n)
    return {"n": n, "mean": a["mean"] + apart * (b["n"] / n), "std": np.sqrt(np.diag(cov)), "cov": cov}


def _standardised_moments(m: dict, mu: np.ndarray, sigma: np.ndarray):
    """G, b, c of one split in the train scaling."""
    shift = (m["mean"] - mu) / sigma
    second = m["cov"] / np.outer(sigma, sigma) + np.outer(shift, shift)
    k = len(FEATURES)
    G = np.empty((k + 1, k + 1))
    G[0, 0] = 1.0
    G[0, 1:] = G[1:, 0] = shift[:k]
    G[1:, 1:] = second[:k, :k]
    b = np.empty(k + 1)
    b[0] = shift[k]
    b[1:] = second[:k, k]
    c = second[k, k]
    return G, b, c


def descend(G_tr, b_tr, c_tr, G_te=None, b_te=None, c_te=None, epochs: int = EPOCHS, rate: float = LEARNING_RATE):
    """Full-batch descent from zero; returns weights, first step and both loss paths."""
    w = np.zeros(len(b_tr))
    first = None
    train_loss = np.empty(epochs)
    test_loss = np.full(epochs, np.nan)
    for e in range(epochs):
        w = w - rate * 2.0 * (G_tr @ w - b_tr)
        if first is None:
            first = w.copy()
        train_loss[e] = c_tr - 2.0 * (w @ b_tr) + w @ G_tr @ w
        if G_te is not None:
            test_loss[e] = c_te - 2.0 * (w @ b_te) + w @ G_te @ w
    if first is None:
        first = w.copy()
    return w, first, train_loss, test_loss


def fit_linear(split: DataFrame, epochs: int = EPOCHS, rate: float = LEARNING_RATE) -> LinearModel:
    """Fit on the 'train' rows of a split table; losses on both splits."""
    moments = split_moments(split)
    if "train" not in moments:
        raise ValueError("no train rows to fit the linear model")
    return fit_moments(moments["train"], moments.get("test"), epochs, rate)


def fit_moments(tr: dict, te: dict | None, epochs: int = EPOCHS, rate: float = LEARNING_RATE) -> LinearModel:
    """Fit on the moments of the train rows; test losses only if test moments are given."""
    mu = tr["mean"]
    sigma = np.where(tr["std"] == 0, 1.0, tr["std"])
    G_tr, b_tr, c_tr = _standardised_moments(tr, mu, sigma)
    G_te = b_te = c_te = None
    if te is not None and te["n"] > 0:
        G_te, b_te, c_te = _standardised_moments(te, mu, sigma)
    w, first, train_loss, test_loss = descend(G_tr, b_tr, c_tr, G_te, b_te, c_te, epochs, rate)
    k = len(FEATURES)
    return LinearModel(
        feature_mean=mu[:k],
        feature_std=sigma[:k],
        label_mean=float(mu[k]),
        label_std=float(sigma[k]),
        weights=w,
        first_step=first,
        train_loss=train_loss,
        test_loss=test_loss,
        train_count=tr["n"],
        test_count=te["n"] if te else 0,
    )


# -- result tables ----------------------------------------------------------


def scaler_stats(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(c, float(model.feature_mean[i]), float(model.feature_std[i])) for i, c in enumerate(FEATURES)]
    rows.append((LABEL, model.label_mean, model.label_std))
    return spark.createDataFrame(rows, "column string, mean double, std double")


def weights_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    return spark.createDataFrame([(t, float(w)) for t, w in zip(TERMS, weights)], "term string, weight double")


def loss_history(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(e, float(a), float(b)) for e, (a, b) in enumerate(zip(model.train_loss, model.test_loss))]
    return spark.createDataFrame(rows, "epoch int, train_loss double, test_loss double")


def standardize(split: DataFrame, model: LinearModel) -> DataFrame:
    """Standardised features and label of every row, with the train statistics."""
    return split.select(
        "split_rank",
        "split",
        *[model.z(i, F.col(c)).alias(f"z_{c}") for i, c in enumerate(FEATURES)],
        model.z_label(F.col(LABEL)).alias("z_label"),
    )


def linear_response(split: DataFrame, model: LinearModel) -> DataFrame:
    return split.select("split_rank", model.response().alias("response"))


def linear_score(split: DataFrame, model: LinearModel) -> DataFrame:
    return split.select("split_rank", "split", model.unit_price().alias("pred_unit"))


def mse_loss(split: DataFrame, model: LinearModel) -> DataFrame:
    """Mean squared standardised residual per split, aggregated over the rows."""
    resid = model.response() - model.z_label(F.col(LABEL))
    return split.groupBy("split").agg(F.avg(resid * resid).alias("mse"))


# -- storage ------------------------------------------------------------------


def save_linear(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write the model (one row) and its loss history (one row per epoch)."""
    row = [
        (
            [float(x) for x in model.feature_mean],
            [float(x) for x in model.feature_std],
            model.label_mean,
            model.label_std,
            [float(x) for x in model.weights],
            [float(x) for x in model.first_step],
            model.train_count,
            model.test_count,
        )
    ]
    schema = (
        "feature_mean array<double>, feature_std array<double>, label_mean double, label_std double, "
        "weights array<double>, first_step array<double>, train_count long, test_count long"
    )
    spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite").parquet(path + "/model")
    loss_history(spark, model).coalesce(1).write.mode("overwrite").parquet(path + "/loss_history")


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    r = spark.read.parquet(path + "/model").first()
    hist = spark.read.parquet(path + "/loss_history").orderBy("epoch").collect()
    return LinearModel(
        feature_mean=np.array(r["feature_mean"]),
        feature_std=np.array(r["feature_std"]),
        label_mean=r["label_mean"],
        label_std=r["label_std"],
        weights=np.array(r["weights"]),
        first_step=np.array(r["first_step"]),
        train_loss=np.array([h["train_loss"] for h in hist], dtype=float),
        test_loss=np.array([h["test_loss"] if h["test_loss"] is not None else np.nan for h in hist], dtype=float),
        train_count=r["train_count"],
        test_count=r["test_count"],
    )


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) over the view listings. The descent is a
# recursive query over moments taken directly from the standardised rows;
# losses are averaged over the rows for every epoch.
# ---------------------------------------------------------------------------


def _linear_ctes() -> str:
    from landlens.operators.ranking import split_rows_sql

    cols = list(COLUMNS)
    k = len(FEATURES)
    means = ", ".join(f"avg({c}) AS m{i}" for i, c in enumerate(cols))
    stds = ", ".join(f"CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS d{i}" for i, c in enumerate(cols))
    zcols = ", ".join(f"({c} - m{i}) / d{i} AS z{i + 1}" for i, c in enumerate(cols[:k]))
    mom = ["avg(y) AS b0", "avg(y * y) AS c"]
    mom += [f"avg(z{i}) AS e{i}" for i in range(1, k + 1)]
    mom += [f"avg(z{i} * y) AS b{i}" for i in range(1, k + 1)]
    mom += [f"avg(z{i} * z{j}) AS g{i}{j}" for i in range(1, k + 1) for j in range(1, k + 1)]

    def g(i: int, j: int) -> str:
        if i == 0 and j == 0:
            return "1"
        if i == 0:
            return f"e{j}"
        if j == 0:
            return f"e{i}"
        return f"g{i}{j}"

    updates = []
    for i in range(k + 1):
        grad = " + ".join(f"{g(i, j)} * w{j}" for j in range(k + 1))
        updates.append(f"w{i} - {2 * LEARNING_RATE!r} * (({grad}) - b{i})")
    resp = " + ".join(["w0"] + [f"w{j} * z{j}" for j in range(1, k + 1)])
    return f"""
s AS ({split_rows_sql(0.2)}),
sc AS (SELECT {means}, {stds} FROM s WHERE split = 'train'),
z AS (SELECT s.*, {zcols}, (price_per_m2_million - m{k}) / d{k} AS y FROM s, sc),
mom AS (SELECT {", ".join(mom)} FROM z WHERE split = 'train'),
gd(e, {", ".join(f"w{i}" for i in range(k + 1))}) AS (
  SELECT 0, {", ".join("0.0::DOUBLE" for _ in range(k + 1))}
  UNION ALL
  SELECT e + 1, {", ".join(updates)} FROM gd, mom WHERE e < {EPOCHS}),
w AS (SELECT * FROM gd WHERE e = {EPOCHS}),
resp AS (SELECT z.*, {resp} AS response, ({resp}) * d{k} + m{k} AS pred_unit FROM z, w, sc)
"""


LINEAR_CTES = "RECURSIVE " + _linear_ctes()

SCALER_STATS_SQL = f"""
WITH {LINEAR_CTES}
SELECT 'area_m2' AS "column", m0 AS mean, d0 AS std FROM sc
UNION ALL SELECT 'frontage_m', m1, d1 FROM sc
UNION ALL SELECT 'road_width_m', m2, d2 FROM sc
UNION ALL SELECT 'district_code', m3, d3 FROM sc
UNION ALL SELECT 'price_per_m2_million', m4, d4 FROM sc
"""

STANDARDIZE_SQL = f"""
WITH {LINEAR_CTES}
SELECT split_rank, split, z1 AS z_area_m2, z2 AS z_frontage_m, z3 AS z_road_width_m, z4 AS z_district_code,
       y AS z_label
FROM z
"""


def _weights_sql(epoch: str) -> str:
    terms = list(TERMS)
    parts = [f"SELECT '{t}' AS term, w{i} AS weight FROM gd WHERE e = {epoch}" for i, t in enumerate(terms)]
    return f"WITH {LINEAR_CTES}\n" + "\nUNION ALL ".join(parts)


GRADIENT_STEP_SQL = _weights_sql("1")
LINEAR_FIT_SQL = _weights_sql(str(EPOCHS))

LOSS_HISTORY_SQL = f"""
WITH {LINEAR_CTES},
per AS (
  SELECT gd.e - 1 AS epoch, z.split,
         avg(power(gd.w0 + gd.w1 * z.z1 + gd.w2 * z.z2 + gd.w3 * z.z3 + gd.w4 * z.z4 - z.y, 2)) AS loss
  FROM gd, z WHERE gd.e >= 1 GROUP BY ALL)
SELECT CAST(epoch AS INTEGER) AS epoch, max(loss) FILTER (WHERE split = 'train') AS train_loss,
       max(loss) FILTER (WHERE split = 'test') AS test_loss
FROM per GROUP BY epoch
"""

MSE_LOSS_SQL = f"""
WITH {LINEAR_CTES}
SELECT split, avg(power(response - y, 2)) AS mse FROM resp GROUP BY split
"""

LINEAR_RESPONSE_SQL = f"WITH {LINEAR_CTES}\nSELECT split_rank, response FROM resp"

LINEAR_SCORE_SQL = f"WITH {LINEAR_CTES}\nSELECT split_rank, split, pred_unit FROM resp"

LOSS_CURVE_SQL = f"""
SELECT epoch, round_even(train_loss * 1e6, 0) / 1e6 AS train_loss, round_even(test_loss * 1e6, 0) / 1e6 AS test_loss
FROM ({LOSS_HISTORY_SQL}) WHERE epoch % 25 = 0
"""
