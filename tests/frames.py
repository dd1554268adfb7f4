"""Comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("listings", "requests", "districts", "conveyances"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v.item() if hasattr(v, "item") else v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, con, digits: int = 9, columns: list[str] | None = None) -> None:
    """Rows of the Spark frame equal the SQL result, floats to ``digits`` significant digits."""
    got = spark_df.toPandas()
    exp = con.sql(sql).df()
    columns = columns or list(got.columns)
    assert list(exp.columns)[: len(columns)] == columns or set(columns) <= set(exp.columns), (
        f"columns differ: {list(exp.columns)} vs {columns}"
    )
    got = got[columns].astype(object).where(got[columns].notna(), None)
    exp = exp[columns].astype(object).where(exp[columns].notna(), None)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    a, b = rows(got, digits), rows(exp, digits)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark {x}\n sql   {y}"


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
