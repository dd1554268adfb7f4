"""Request validation, pricing rules, prediction history and their plans."""

import datetime as dt
import re

import numpy as np
import pytest

from landlens.operators import pricing, requests as req
from landlens.operators.linear import LinearModel
from landlens.sources.storage import small_table
from tests.frames import plan_text

DISTRICTS = [(1, "Hai Chau", "Hải Châu"), (6, "Cam Le", "Cẩm Lệ"), (7, "Hoa Vang", "Hòa Vang")]
SCHEMA = ("request_id long, session_id long, ts timestamp_ntz, area_m2 string, frontage_m string, "
          "road_width_m string, district string, algorithm string")


@pytest.fixture(scope="module")
def districts(spark):
    return small_table(spark.createDataFrame(DISTRICTS, "district_code int, district string, label string"))


def _ts(minute):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)


def _model():
    # Unit price 50 at the means, falling 0.1 per square metre above them.
    return LinearModel(
        feature_mean=np.array([100.0, 5.0, 7.5, 4.0]), feature_std=np.array([10.0, 1.0, 1.0, 1.0]),
        label_mean=50.0, label_std=1.0, weights=np.array([0.0, -1.0, 0.0, 0.0, 0.0]),
    )


def test_validation_order_and_defaults(spark, districts):
    rows = [
        (1, 1, _ts(0), None, None, None, None, None),          # all defaults: valid linear
        (2, 1, _ts(1), "0", "5", "7", "Elsewhere", "linear"),   # district error wins over area
        (3, 1, _ts(2), "abc", "5", "7", "Elsewhere", "linear"),  # bad number first
        (4, 1, _ts(3), "100", "5", "7", "Cam Le", "other"),
        (5, 1, _ts(4), "-1", "5", "7", "Cam Le", "best"),
        (6, 1, _ts(5), "100", "-2", "7", "Cam Le", "linear"),
        (7, 1, _ts(6), "100", "5", "7", "Cẩm Lệ", "linear"),    # a label is not a name
        (8, 1, _ts(7), "nan", "5", "7", "Cam Le", "linear"),
        (9, 1, _ts(8), "", "5", "7", "Cam Le", "linear"),       # empty text gets no default
        (9, 1, _ts(8), "", "5", "7", "Cam Le", "linear"),       # a repeated delivery
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.request_id: r for r in req.validate_requests(df, districts).collect()}
    assert len(out) == 9
    assert out[1].error is None and out[1].model == "linear" and out[1].area_m2 == 100.0 and out[1].road_width_m == 7.5
    assert [out[i].error for i in range(2, 10)] == [
        "unknown_district", "bad_number", "unknown_algorithm", "area_not_positive", "negative_length",
        "unknown_district", "bad_number", "bad_number",
    ]
    assert out[5].model == "linear"
    counts = {r.outcome: r.requests for r in req.request_error_counts(df, districts).collect()}
    assert sum(counts.values()) == 9 and counts["ok"] == 1
    rejects = {r.request_id: r for r in req.request_rejects(df, districts).collect()}
    assert rejects[3].area_m2 == "abc" and rejects[9].area_m2 == "" and 1 not in rejects


def test_prices_are_floored_and_best_means_linear(spark, districts):
    rows = [(1, 1, _ts(0), "9000", "5", "7", "Cam Le", "linear"),
            (2, 1, _ts(1), "100", "5", "7", "Cam Le", "best"),
            (3, 1, _ts(2), "130", "5", "7", "Cam Le", None)]
    valid = pricing.valid_requests(spark.createDataFrame(rows, SCHEMA), districts)
    out = {r.request_id: r for r in pricing.price_linear(valid, _model()).collect()}
    assert out[1].price_per_m2_million == 0.0 and out[1].price_million_vnd == 0.0
    assert out[2].price_per_m2_million == pytest.approx(50.0)
    assert out[2].price_million_vnd == pytest.approx(5000.0) and out[2].price_billion_vnd == pytest.approx(5.0)
    assert out[3].price_per_m2_million == pytest.approx(47.0)
    assert {r.algorithm for r in out.values()} == {"Linear Regression"}


def test_recent_and_last_predictions(spark, districts):
    rows = [(i, 7, _ts(i), str(100 + i), "5.25", "7", "Hai Chau", "linear") for i in range(1, 11)]
    rows += [(11, 7, _ts(11), "100", "5", "7", "Hai Chau", "random_forest"), (12, 7, _ts(12), "0", "5", "7", "Hai Chau", "linear")]
    rows += [(13, 7, _ts(0) - dt.timedelta(days=1), "100", "5", "7", "Hai Chau", "linear")]  # arrives late
    valid = pricing.valid_requests(spark.createDataFrame(rows, SCHEMA), districts)
    priced = pricing.price_linear(valid, _model())
    recent = pricing.recent_predictions(priced, districts).orderBy("rank").collect()
    assert [r.request_id for r in recent] == [10, 9, 8, 7, 6, 5, 4, 3]
    assert recent[0].district == "Hải Châu" and recent[0].frontage_m == 5.2  # ties round to even
    last = pricing.last_prediction(priced, by=("session_id",)).collect()
    assert [r.request_id for r in last] == [10]


def test_recent_predictions_limit_the_window_before_the_shuffle(spark, districts):
    rows = [(i, 1 if i % 3 else 2, _ts(i), "100", "5", "7", "Cam Le", "linear") for i in range(200)]
    valid = pricing.valid_requests(spark.createDataFrame(rows, SCHEMA), districts)
    plan = plan_text(pricing.recent_predictions(pricing.price_linear(valid, _model()), districts))
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_linear_pricing_adds_no_shuffle(spark, districts):
    rows = [(i, i, _ts(i), "100", "5", "7", "Cam Le", "linear") for i in range(50)]
    valid = pricing.valid_requests(spark.createDataFrame(rows, SCHEMA), districts)
    scored = pricing.price_linear(valid, _model())
    plan = plan_text(scored)
    # One exchange for the request_id deduplication; the district lookup is
    # broadcast and scoring is a column expression.
    assert plan.count(" Exchange (") == 1
    assert "BroadcastHashJoin" in plan


def test_requests_for_other_models_are_left_out_before_the_shuffle(spark, districts):
    logged = spark.createDataFrame([(1, 1, _ts(1), "100", "5", "7", "Hai Chau", "best")], SCHEMA)
    for model in ("linear", "random_forest"):
        plan = plan_text(pricing.valid_requests(logged, districts).where(f"model = '{model}'"))
        first_steps = plan.split("\n(1) ")[1].split("HashAggregate")[0]
        assert re.search(r"Condition .*algorithm", first_steps)
