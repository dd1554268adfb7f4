"""Bit tables of fixed size that spare tasks work on rows that can't matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A full table lets more rows through and costs time, never results.
SCREEN_BITS = 1 << 26
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bit_table(numbers: DataFrame):
    """A broadcast table of ``SCREEN_BITS`` bits in which every ``number`` has its bit set."""
    place = F.col("number").bitwiseAND(SCREEN_BITS - 1) + 1
    parts = numbers.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(SCREEN_BITS // 8, np.uint8)
    for part, held in parts:
        bits[(part - 1) * len(held):part * len(held)] = np.frombuffer(held, np.uint8)
    return numbers.sparkSession.sparkContext.broadcast(bits)


def has_bit(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number (unsigned) may be in the table; False is certain."""
    place = (numbers & np.uint64(SCREEN_BITS - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7)) & 1 == 1


def bound_batches(spark: SparkSession, size: str = "1m") -> None:
    """Let texts reach Python in batches of about a megabyte, however long they are.

    Batches are counted in rows by default, so very long texts could fill a
    task's memory. A smaller setting of the session's own stays.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > 1 << 20:
        spark.conf.set(BATCH_BYTES, size)
