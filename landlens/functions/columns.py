"""Column expressions shared by every job.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point (at
# least one digit), optional exponent; white space around it is ignored. Only
# ASCII digits count.
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Infinity spelled inf or infinity in any case, optionally signed.
_INFINITY = r"(?i:[+-]?inf(?:inity)?)"
NUMBER_PATTERN = r"^\s*(" + _DECIMAL + r")\s*$"
NUMBER_OR_INFINITY_PATTERN = r"^\s*(" + _DECIMAL + "|" + _INFINITY + r")\s*$"

# Texts that a comma-separated export reader treats as missing by default.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, allow_infinity: bool = True) -> Column:
    """Parse text to a double; anything that is not a plain number is NULL.

    ``5d``, ``0x1p3``, ``1,5``, ``1_0``, units, ``NaN`` and non-ASCII digits
    all give NULL, unlike a bare cast. With ``allow_infinity`` the words
    inf and infinity (any case, optional sign) give an infinite value; without
    it a number too large for a double, such as 1e999, is NULL as well.
    One regular-expression extraction per value, then a cast of the match.
    """
    pattern = NUMBER_OR_INFINITY_PATTERN if allow_infinity else NUMBER_PATTERN
    matched = F.regexp_extract(_as_col(c).cast("string"), pattern, 1)
    value = F.nullif(matched, F.lit("")).cast("double")
    return value if allow_infinity else F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def null_missing_text(c: Column | str) -> Column:
    """NULL when the text is exactly one of ``MISSING_TEXTS``; else unchanged."""
    col = _as_col(c)
    return F.when(~col.isin(*MISSING_TEXTS), col)


def round_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even: rint(v * 10^n) / 10^n."""
    scale = float(10**digits)
    return F.rint(_as_col(c) * F.lit(scale)) / F.lit(scale)


def floor_zero(c: Column | str) -> Column:
    """Clamp at zero; a NULL stays NULL (``greatest`` would turn it into 0)."""
    col = _as_col(c)
    return F.when(col < 0, F.lit(0.0)).otherwise(col)


def total_price(unit: Column | str, area: Column | str) -> Column:
    """Total price in million VND from a unit price and an area."""
    return _as_col(unit) * _as_col(area)


def to_billions(c: Column | str) -> Column:
    """Million VND to billion VND."""
    return _as_col(c) / F.lit(1000.0)


def seeded_md5(seed_text: str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed_text`` followed by the key in decimal."""
    return F.md5(F.concat(F.lit(seed_text), _as_col(key).cast("string")))
