"""Exact and approximate quantiles that scale to very large tables.

``exact_quantiles`` returns the linearly interpolated quantile at position
(n - 1) * p of the sorted values, as a sorting library would, without ever
holding all values in one place. A first pass counts the values and brackets
each needed rank with ``percentile_approx`` (a bounded sketch merged across
partitions); exact counts then prove that each bracket holds its rank, and a
bracket that still holds too many rows is narrowed again. Only the rows inside
the final brackets are ranked, a small, size-checked set. The answer is exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10000


@dataclass
class _Target:
    rank: int  # 0-based rank of the wanted value in the sorted column
    lo: float = -math.inf
    hi: float = math.inf
    below: int = 0  # rows strictly below lo
    inside: int = 0  # rows in [lo, hi]

    def holds_rank(self) -> bool:
        return self.below <= self.rank < self.below + self.inside


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation the way array libraries do it (stable near b)."""
    if t == 0 or a == b:
        return a
    if math.isinf(a) or math.isinf(b):
        return a + (b - a) * t
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def _in(lo: float, hi: float):
    v = F.col("v")
    return (v >= F.lit(lo)) & (v <= F.lit(hi))


def _bracket_counts(values: DataFrame, targets: list[_Target]) -> None:
    """Exact counts below and inside every target's bracket, in one pass."""
    aggs = []
    for i, t in enumerate(targets):
        aggs.append(F.count_if(F.col("v") < F.lit(t.lo)).alias(f"b{i}"))
        aggs.append(F.count_if(_in(t.lo, t.hi)).alias(f"i{i}"))
    row = values.agg(*aggs).first()
    for i, t in enumerate(targets):
        t.below, t.inside = int(row[f"b{i}"]), int(row[f"i{i}"])


def _narrow(values: DataFrame, targets: list[_Target], limit: int, accuracy: int) -> None:
    """Shrink brackets with approximate quantiles until each is small enough."""
    margin = 3.0 / accuracy
    open_targets = [t for t in targets if t.inside > limit]
    for _ in range(8):
        if not open_targets:
            return
        aggs = []
        for i, t in enumerate(open_targets):
            frac = (t.rank - t.below) / max(t.inside - 1, 1)
            grid = [max(frac - margin, 0.0), min(frac + margin, 1.0)]
            inside = F.when(_in(t.lo, t.hi), F.col("v"))
            aggs.append(F.percentile_approx(inside, grid, accuracy).alias(f"q{i}"))
        row = values.agg(*aggs).first()
        old = [(t.lo, t.hi, t.below, t.inside) for t in open_targets]
        for i, t in enumerate(open_targets):
            t.lo, t.hi = float(row[f"q{i}"][0]), float(row[f"q{i}"][1])
        _bracket_counts(values, open_targets)
        still_open = []
        for t, prev in zip(open_targets, old):
            if not t.holds_rank() or t.inside >= prev[3]:
                # The sketch's error bound makes a miss unlikely; keep the last
                # bracket that provably holds the rank and stop narrowing it.
                t.lo, t.hi, t.below, t.inside = prev
            elif t.inside > limit:
                still_open.append(t)
        open_targets = still_open


def _select_ranks(values: DataFrame, targets: list[_Target]) -> dict[int, float]:
    """Exact value at every target rank, in one job over the bracketed rows."""
    spark = values.sparkSession
    spec = spark.createDataFrame(
        [(i, t.lo, t.hi, t.rank - t.below) for i, t in enumerate(targets)],
        "t int, lo double, hi double, r long",
    )
    # Each value joins the (few, broadcast) brackets that contain it.
    tagged = values.join(F.broadcast(spec), (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
    distinct = tagged.groupBy("t", "r", "v").agg(F.count(F.lit(1)).alias("c"))
    cum = distinct.withColumn("cum", F.sum("c").over(Window.partitionBy("t").orderBy("v")))
    picked = cum.where(F.col("cum") > F.col("r")).groupBy("t").agg(F.min("v").alias("v")).collect()
    by_t = {r["t"]: float(r["v"]) for r in picked}
    return {t.rank: by_t[i] for i, t in enumerate(targets)}


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: list[float],
    accuracy: int = APPROX_ACCURACY,
    bracket_rows: int = 1_000_000,
) -> dict[float, float | None]:
    """Exact interpolated quantiles of ``column`` for each p in ``probs``.

    NULLs and NaNs are ignored; infinite values take part in the order. Returns None
    for every p when the column has no values. The single projected column is
    kept (memory, then disk) while the few passes run, so the source is
    scanned once.
    """
    values = (
        df.select(F.col(column).cast("double").alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        margin = 3.0 / accuracy
        want = sorted(set(probs))
        grid = sorted({min(max(x, 0.0), 1.0) for p in want for x in (p - margin, p + margin)})
        first = values.agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("v", grid, accuracy).alias("q")
        ).first()
        n = int(first["n"])
        if n == 0:
            return {p: None for p in probs}
        approx = dict(zip(grid, first["q"]))

        targets: dict[int, _Target] = {}
        for p in want:
            k = int(math.floor((n - 1) * p))
            lo = float(approx[min(max(p - margin, 0.0), 1.0)])
            hi = float(approx[min(max(p + margin, 0.0), 1.0)])
            for rank in (k, min(k + 1, n - 1)):
                if rank not in targets:
                    targets[rank] = (
                        _Target(rank, -math.inf, math.inf, 0, n) if n <= bracket_rows else _Target(rank, lo, hi)
                    )
        tlist = list(targets.values())
        if n > bracket_rows:
            _bracket_counts(values, tlist)
            missed = [t for t in tlist if not t.holds_rank()]
            for t in missed:
                t.lo, t.hi, t.below, t.inside = -math.inf, math.inf, 0, n
            _narrow(values, tlist, bracket_rows, accuracy)
        picked = _select_ranks(values, tlist)
    finally:
        values.unpersist()

    result: dict[float, float | None] = {}
    for p in probs:
        pos = (n - 1) * p
        k = int(math.floor(pos))
        result[p] = _lerp(picked[k], picked[min(k + 1, n - 1)], pos - k)
    return result


def approx_quantiles(df: DataFrame, column: str, probs: list[float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles as rows (p, value); every value is present in the data.

    One bounded sketch per partition, merged once: the rank error is at most
    n / accuracy, and the cost does not depend on how many distinct values
    there are.
    """
    q = df.agg(F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy).alias("q"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select(F.inline(zipped))
