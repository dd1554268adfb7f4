"""Byte-balanced shards by Karmarkar-Karp differencing.

Documents with the same text stay together. Groups that hold a noticeable
share of all bytes are balanced one by one; the many small ones are first
hashed into a fixed number of bundles, so the driver balances a bounded list
of sizes whatever the corpus holds.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.sources import storage, tables

BUNDLES = 4096
SLOT_BUCKETS = 1024


def difference(sizes: list[int], parts: int) -> list[int]:
    """The part (0 to ``parts`` - 1) of each size, by repeated differencing.

    The two partial partitions with the largest spread are combined in
    opposite order, heaviest part with lightest, until one is left.
    """
    if not sizes:
        return []
    order = count()
    heap = [(-size, next(order), [(size, i)] + [(0, None)] * (parts - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(a + b, (x, y)) for (a, x), (b, y) in zip(one, reversed(other))]
        merged.sort(key=lambda part: -part[0])
        least = merged[-1][0]
        heapq.heappush(heap, (least - merged[0][0], next(order), [(s - least, members) for s, members in merged]))
    placed = [0] * len(sizes)
    for part, (_, members) in enumerate(heap[0][2]):
        open_nodes = [members]
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, tuple):
                open_nodes.extend(node)
            elif node is not None:
                placed[node] = part
    return placed


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document with its shard and its place there.

    Returns ``doc_id, size, text_crc32, shard, slot``: size is the text's UTF-8
    bytes plus 1, slots count from 0 without gaps. A null text counts as an
    empty one. Repeated rows are separate documents that share a shard.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("copies"),
    ).withColumn("bundle", F.pmod(F.xxhash64("copies"), F.lit(BUNDLES)).cast("int"))
    sized = storage.write_table(sized, "sized-documents")
    total = sized.agg(F.sum("size")).first()[0] or 0

    # At most BUNDLES groups reach this size, so those listed singly are bounded too.
    large = F.col("size") >= max(1, total // BUNDLES)
    groups = sized.groupBy("copies", "bundle").agg(F.sum("size").alias("size"))
    items = groups.groupBy(F.when(large, F.col("copies")).alias("copies"), "bundle").agg(F.sum("size").alias("size")).collect()
    placed = difference([r["size"] for r in items], shards)
    single = [(r["copies"], p) for r, p in zip(items, placed) if r["copies"] is not None]
    bundled = [(r["bundle"], p) for r, p in zip(items, placed) if r["copies"] is None]
    singles = spark.createDataFrame(single, "copies binary, single int")
    bundles = spark.createDataFrame(bundled, "bundle int, bundled int")

    placed_docs = (
        sized.join(F.broadcast(singles), "copies", "left").join(F.broadcast(bundles), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("single", "bundled").alias("shard"),
                F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).cast("int").alias("bucket"))
    )
    counts = placed_docs.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (
        placed_docs.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents table with nearly equal bytes."""
    docs = spark.read.parquet(tables.table_path(data_dir, "documents"))
    return assign_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
