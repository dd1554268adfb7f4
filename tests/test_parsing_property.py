"""The Spark number parser against a plain Python statement of the same rule."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landlens.functions.columns import parse_number
from landlens.operators.quantiles import exact_quantiles

PLAIN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
INFINITE = re.compile(r"[+-]?inf(inity)?", re.IGNORECASE)


def expected(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if PLAIN.fullmatch(t):
        return float(t)
    if INFINITE.fullmatch(t):
        return -math.inf if t.startswith("-") else math.inf
    return None


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=list("0123456789.eE+- \tx,_dInfity"), max_size=8),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})? ?\Z"),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_parser_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    for text, value in zip(texts, got):
        want = expected(text)
        assert (value is None and want is None) or value == want, (text, value, want)


def test_exact_quantiles_of_empty_and_single_columns(spark):
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.5]) == {0.5: None}
    one = spark.createDataFrame([(3.5,), (None,), (float("nan"),)], "v double")
    assert exact_quantiles(one, "v", [0.0, 0.5, 1.0]) == {0.0: 3.5, 0.5: 3.5, 1.0: 3.5}
