"""The linear solver against row-wise descent, evaluation rules and forest laws."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from landlens.operators import evaluation, forest, linear
from landlens.operators.cleaning import FEATURES, LABEL


def _split_frame(spark, X, y, test_every=5):
    rows = []
    for i, (x, t) in enumerate(zip(X, y)):
        rows.append((i + 1, "test" if i % test_every == 0 else "train", *[float(v) for v in x], float(t)))
    cols = ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, f"split_rank long, split string, {cols}, {LABEL} double")


def _rowwise(X_tr, y_tr, X_te, y_te, epochs=3000, rate=0.003):
    """Plain full-batch descent over the rows, written out for the test."""
    mu, sd = X_tr.mean(0), X_tr.std(0)
    sd = np.where(sd == 0, 1, sd)
    ym, ys = y_tr.mean(), y_tr.std() or 1.0
    Z = np.hstack([np.ones((len(X_tr), 1)), (X_tr - mu) / sd])
    Zt = np.hstack([np.ones((len(X_te), 1)), (X_te - mu) / sd])
    yz, yt = (y_tr - ym) / ys, (y_te - ym) / ys
    w = np.zeros(Z.shape[1])
    tr, te = [], []
    for _ in range(epochs):
        w = w - rate * (2 / len(yz)) * Z.T @ (Z @ w - yz)
        tr.append(np.mean((Z @ w - yz) ** 2))
        te.append(np.mean((Zt @ w - yt) ** 2))
    return w, np.array(tr), np.array(te)


def test_moment_descent_equals_rowwise_descent(spark):
    rng = np.random.default_rng(3)
    X = np.column_stack([rng.uniform(20, 500, 400), rng.uniform(2, 20, 400), rng.uniform(3, 30, 400),
                         rng.integers(1, 8, 400)])
    y = 100 - 0.05 * X[:, 0] + 2 * X[:, 1] + X[:, 2] - 6 * X[:, 3] + rng.normal(0, 5, 400)
    split = _split_frame(spark, X, y)
    model = linear.fit_linear(split)
    test = np.arange(400) % 5 == 0
    w, tr, te = _rowwise(X[~test], y[~test], X[test], y[test])
    assert np.allclose(model.weights, w, rtol=1e-9, atol=1e-12)
    assert np.allclose(model.train_loss, tr, rtol=1e-9)
    assert np.allclose(model.test_loss, te, rtol=1e-9)
    assert np.all(np.diff(model.train_loss) <= 1e-15)
    assert abs(model.weights[0]) < 1e-9


def test_single_feature_weight_follows_closed_form(spark):
    x = np.arange(1, 101, dtype=float)
    X = np.column_stack([x, np.full(100, 3.0), np.full(100, 3.0), np.full(100, 3.0)])
    y = 2 * x + 1
    split = _split_frame(spark, X, y, test_every=10**9)  # all train (row 0 is test)
    model = linear.fit_linear(split.withColumn("split", F.lit("train")), epochs=50)
    # Standardised y equals standardised x, so w1 after t updates is 1 - 0.994^t.
    assert model.weights[1] == pytest.approx(1 - 0.994**50, rel=1e-12)
    assert model.first_step[1] == pytest.approx(0.006, rel=1e-12)
    assert model.train_loss[0] == pytest.approx(0.994**2, rel=1e-12)
    # Constant columns scale by 1 and get no weight.
    assert list(model.feature_std[1:]) == [1.0, 1.0, 1.0]
    assert np.allclose(model.weights[2:], 0)


def test_correlated_features_stop_short_of_least_squares(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(size=5000)
    b = 0.9 * a + np.sqrt(1 - 0.81) * rng.normal(size=5000)
    X = np.column_stack([a, b, np.full(5000, 1.0), np.full(5000, 1.0)])
    za, zb = (a - a.mean()) / a.std(), (b - b.mean()) / b.std()
    y = za - zb
    split = _split_frame(spark, X, y, test_every=10**9).withColumn("split", F.lit("train"))
    model = linear.fit_linear(split)
    Z = np.column_stack([np.ones(5000), za, zb])
    ls = np.linalg.lstsq(Z, (y - y.mean()) / y.std(), rcond=None)[0]
    share = model.weights[1] / ls[1]
    assert 0.80 < share < 0.87  # the 3000th iterate is not the least-squares solution


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)], "a double, p double")
    r = df.agg(*evaluation.regression_metrics(F.col("a"), F.col("p"))).first()
    assert r.mae == pytest.approx(16.666667, rel=1e-6)
    assert r.mse == pytest.approx(366.666667, rel=1e-6)
    assert r.rmse == pytest.approx(19.148542, rel=1e-6)
    assert r.r2 == pytest.approx(0.945, rel=1e-9)
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "a double, p double")
    assert const.agg(*evaluation.regression_metrics(F.col("a"), F.col("p"))).first().r2 == 0.0


def _results(spark, r2_linear, r2_forest):
    rows = [("linear", "Linear Regression", 1.0, 1.0, 1.0, r2_linear, 0.001, 1e-6, 0.001),
            ("random_forest", "Random Forest", 1.0, 1.0, 1.0, r2_forest, 0.001, 1e-6, 0.001)]
    return spark.createDataFrame(rows, "model string, name string, mae double, mse double, rmse double, r2 double, "
                                       "mae_billion double, mse_billion2 double, rmse_billion double")


def test_best_model_ties_go_to_linear_and_verdicts(spark):
    assert evaluation.best_model(_results(spark, 0.9, 0.9)).first().model == "linear"
    assert evaluation.best_model(_results(spark, 0.9, 0.95)).first().model == "random_forest"
    v = {r.model: r.verdict for r in evaluation.model_verdict(_results(spark, 0.9, 0.95)).collect()}
    assert v == {"linear": "primary", "random_forest": "better benchmark"}
    v = {r.model: r.verdict for r in evaluation.model_verdict(_results(spark, 0.9, 0.8)).collect()}
    assert v == {"linear": "primary", "random_forest": "benchmark"}


def _priced_test_rows(spark):
    """Four made-up test rows: actual, linear and forest unit prices, and areas."""
    rows = [(1, 50.125, 49.996, 50.375, 100.0), (2, 20.0, 25.0, 21.0, 200.0), (60, 30.005, 30.0, 0.0, 50.0), (61, 10.0, 10.0, 10.0, 10.0), (251, 1.0, 1.0, 1.0, 1.0)]
    return spark.createDataFrame(rows, "split_rank long, actual_unit double, linear_unit double, random_forest_unit double, area_m2 double")


def test_prediction_comparison_shows_the_first_sixty_rows(spark):
    got = [tuple(r) for r in evaluation.prediction_comparison(_priced_test_rows(spark)).collect()]
    assert got == [(1, "1", 50.12, 50.0, 50.38), (2, "2", 20.0, 25.0, 21.0), (60, "60", 30.0, 30.0, 0.0)]


def test_residuals_are_grouped_by_exact_district(spark):
    rows = [("Cam Le", 10.0, 12.0, 100.0), ("Cam Le", 10.0, 6.0, 100.0), ("Cam Le ", 5.0, 5.0, 40.0)]
    aligned = spark.createDataFrame(rows, "district string, actual_unit double, linear_unit double, area_m2 double")
    got = {r.district: r for r in evaluation.residuals_by_district(aligned).collect()}
    # Total prices are 200 too high and 400 too low.
    assert (got["Cam Le"].n, got["Cam Le"].mae, got["Cam Le"].bias) == (2, 300.0, -100.0)
    assert got["Cam Le"].rmse == pytest.approx(316.227766)
    assert (got["Cam Le "].n, got["Cam Le "].rmse) == (1, 0.0)


def test_forest_points_are_rounded_and_limited(spark):
    got = sorted(tuple(r) for r in evaluation.actual_vs_predicted(_priced_test_rows(spark), "random_forest").collect())
    # 50.125 and 50.375 lie halfway and go to the even neighbour; rank 251 is beyond the chart.
    assert got == [(1, 50.12, 50.38), (2, 20.0, 21.0), (60, 30.0, 0.0), (61, 10.0, 10.0)]


def test_metric_comparison_shows_billions(spark):
    rows = [("random_forest", "Random Forest", 0.0, 0.0, 0.0, 0.8125, 1.125, 9.0, 2.0),
            ("linear", "Linear Regression", 0.0, 0.0, 0.0, 0.73449, 1.375, 9.0, 2.346)]
    results = spark.createDataFrame(rows, "model string, name string, mae double, mse double, rmse double, r2 double, mae_billion double, mse_billion2 double, rmse_billion double")
    # 1.375 and 1.125 go to the even hundredth, 0.8125 to the even thousandth.
    assert [tuple(r) for r in evaluation.metric_comparison(results).collect()] == [
        ("linear", "Linear Regression", 1.38, 2.35, 0.734), ("random_forest", "Random Forest", 1.12, 2.0, 0.812)]


def test_loss_curve_thinning(spark):
    hist = spark.createDataFrame([(e, 1.0 / (e + 1), 2.0) for e in range(3000)], "epoch int, train_loss double, test_loss double")
    epochs = [r.epoch for r in evaluation.loss_curve(hist).orderBy("epoch").collect()]
    assert len(epochs) == 120 and epochs[0] == 0 and epochs[-1] == 2975
    small = hist.where("epoch < 239")
    assert evaluation.loss_curve(small).count() == 239
    assert evaluation.loss_curve(hist.limit(0)).count() == 0


@pytest.fixture(scope="module")
def fitted_forest(spark):
    rng = np.random.default_rng(5)
    n = 600
    X = np.column_stack([rng.uniform(20, 500, n), rng.uniform(2, 20, n), rng.uniform(3, 30, n), rng.integers(1, 8, n)])
    y = 30 + 10 * (X[:, 3] < 4) + 0.5 * X[:, 2] + rng.normal(0, 1, n)
    split = _split_frame(spark, X, y)
    params = forest.ForestParams(num_trees=20, trees_per_group=8, min_partitions=2)
    return split, forest.fit_forest(split, params), y


def test_forest_predictions_stay_in_the_label_range(fitted_forest):
    split, model, y = fitted_forest
    scored = forest.forest_score(split, model).collect()
    train_labels = [r[LABEL] for r in split.where("split = 'train'").collect()]
    assert all(min(train_labels) <= r.pred_unit <= max(train_labels) for r in scored)
    assert [g.getNumTrees for g in model.groups] == [8, 8, 4] and len(model.trees) == 20
    assert all(t.depth <= 6 for t in model.trees)
    # The price is the mean of all trees, and importance the mean of their shares.
    one = scored[0]
    features = split.where(F.col("split_rank") == one.split_rank).first()
    vector = Vectors.dense([features[c] for c in FEATURES])
    assert one.pred_unit == pytest.approx(np.mean([t.predict(vector) for t in model.trees]))
    assert model.importances() == pytest.approx(np.mean([t.featureImportances.toArray() for t in model.trees], axis=0))


def test_forest_equal_features_equal_predictions_and_reload(spark, fitted_forest, tmp_path):
    split, model, _ = fitted_forest
    rows = spark.createDataFrame([(100.0, 5.0, 7.5, 6.0), (100.0, 5.0, 7.5, 6.0)], ", ".join(f"{c} double" for c in FEATURES))
    preds = [r.pred_unit for r in forest.forest_unit_price(rows, model).collect()]
    assert preds[0] == preds[1]
    forest.save_forest(model, str(tmp_path / "m"))
    loaded = forest.load_forest(str(tmp_path / "m"), forest.ForestParams(num_trees=20, trees_per_group=8))
    again = forest.forest_unit_price(rows, loaded).collect()
    assert [r.pred_unit for r in again] == preds


def test_all_trees_grow_in_the_same_passes_however_rows_are_spread(spark, fitted_forest):
    split, model, _ = fitted_forest
    spark.sparkContext.setJobGroup("forest-passes", "fit a forest in groups of one tree")
    again = forest.fit_forest(split.repartition(11, "area_m2"), forest.ForestParams(num_trees=20, trees_per_group=1))
    spark.sparkContext.setJobGroup("other", "other")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest-passes")) <= 40
    assert sorted(forest.forest_score(split, again).collect()) == sorted(forest.forest_score(split, model).collect())


def test_a_tree_looks_for_a_leaf_once_per_cell_not_per_row(monkeypatch):
    whole = np.array([[0.0] * 4 + [1.0] * 4 + [0.0, 0.0]])
    rows = pa.record_batch({"rank": np.arange(4000), "cell": np.repeat([0, 5], 2000), "label": np.ones(4000)})
    placed, find = [], forest._leaves
    monkeypatch.setattr(forest, "_leaves", lambda bits, cells: (placed.append(cells.shape[1]), find(bits, cells))[1])
    count = forest._counted(forest._Grid([np.array([0.5])] * 4, 0.0, 1.0, 1.0, 4000), [whole] * 3, forest.ForestParams(num_trees=3))
    [counted] = count(iter([rows]))
    assert placed == [2, 2, 2]
    for held in counted["held"]:
        drawn, summed = np.frombuffer(held.as_py()).reshape(2, 4, 2)
        assert (drawn == summed).all() and (drawn.sum(axis=1) == drawn[0].sum()).all() and 3700 < drawn[0].sum() < 4300


def test_sales_meet_the_latest_earlier_capture(spark):
    # Sales and captures made up for the test.
    day = [datetime(2026, 1, d) for d in range(1, 10)]
    captures = [(1, day[1], 0, "train", 100.0, 50.0), (1, day[3], 1, "test", 100.0, 40.0), (1, day[3], 2, "train", 100.0, 30.0), (2, day[5], 3, "test", 10.0, 20.0)]
    split = spark.createDataFrame(captures, "listing_id long, scraped_at timestamp_ntz, split_rank long, split string, area_m2 double, price_per_m2_million double")
    split = split.withColumns({c: F.lit(1.0) for c in ("frontage_m", "road_width_m", "district_code")})
    sold = [(1, 1, day[2], 4900.0), (2, 1, day[3], 3100.0), (3, 2, day[4], 200.0), (4, 1, day[8], 0.0), (5, None, day[8], 500.0), (6, 1, None, 500.0), (7, 2, day[8], 150.0)]
    sales = evaluation.counted_sales(spark.createDataFrame(sold, "sale_id long, listing_id long, sold_at timestamp_ntz, sold_price_million_vnd double"), split)
    assert {(r.sale_id, r.split, r.asking_unit) for r in sales.collect()} == {(1, "train", 50.0), (2, "train", 30.0), (7, "test", 20.0)}
    priced = sales.withColumns({"linear_unit": F.lit(40.0), "forest_unit": F.col("asking_unit")})
    rows = {r.split: r for r in evaluation.sale_price_evaluation(priced).collect()}
    train, test = rows["train"], rows["test"]
    # Asking errors are 100 and 100; linear ones 900 and 900, on actual values 900 either side of their mean.
    assert (train.sales, train.asking_mae, train.linear_mae, train.linear_rmse, train.linear_r2) == (2, 100.0, 900.0, 900.0, 0.0)
    assert (test.sales, test.asking_mae, test.linear_mae, test.forest_r2) == (1, 50.0, 250.0, 0.0)
