"""Best-fit packing of tokenised documents into sequences of fixed length.

Only the number of pieces per length reaches the driver (at most ``capacity``
numbers). There the large lengths are rounded up within groups of equal
cardinality, the few rounded sizes are packed by an optimal mix of
configurations, real lengths take the rounded places, and everything left is
placed by best fit. Each placement covers a run of equal sequences, so the plan
stays small; Spark then gives every piece its own place.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.sources import storage, tables

CAPACITY = 1024
END_OF_TEXT = 2
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
GROUPS = 64
SMALL_SHARE = 8
#: Share of the large pieces that configurations place; best fit uses the others to fill what rounding leaves open.
CONFIGURED = 0.5
RANK_BUCKETS = 256
TEXT_BLOCK = 1 << 20


@lru_cache(maxsize=2)
def _encoding(path: str):
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks cut between a visible character and white space, where no token spans."""
    start = 0
    while len(text) - start > TEXT_BLOCK:
        cut = start + TEXT_BLOCK
        while cut < len(text) and not (text[cut].isspace() and not text[cut - 1].isspace()):
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The text's token ids and the end mark, as unsigned 32-bit integers."""
    encoding = _encoding(path)
    parts = [encoding.encode_to_numpy(block, allowed_special="all") for block in _blocks(text or "")]
    return np.concatenate([*parts, [END_OF_TEXT]]).astype("<u4")


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit ids. A longer document is cut so
    that all pieces but the first are full. A null text is an empty one, which
    still has its end mark.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in range(0, len(batch), 256):
                out = []
                for doc_id, text in batch.iloc[rows:rows + 256].itertuples(index=False):
                    ids = token_ids(text, tokenizer_path)
                    first = (len(ids) - 1) % capacity + 1
                    starts = [0, *range(first, len(ids), capacity)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        out.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
                frame["doc_id"] = pd.array(frame["doc_id"], dtype="Int64") if as_long else frame["doc_id"]
                yield frame

    kind = dict(docs.dtypes)["doc_id"]
    as_long = kind in ("bigint", "int")
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits (an unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    least = int(sizes.min())
    for room in range(least, capacity + 1):
        fits = sizes <= room
        totals = np.where(fits, best[np.where(fits, room - sizes, 0)] + values, 0)
        pick = int(totals.argmax())
        best[room] = totals[pick] if totals[pick] > best[room - 1] else best[room - 1]
        choice[room] = pick if totals[pick] > best[room - 1] else -1
    counts, room = np.zeros(len(sizes)), capacity
    while room >= least:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), counts


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """How often to use which mix of sizes, so that few bins meet the demand.

    The linear program over all configurations, solved by column generation;
    fractions are rounded down, so a few items of each size may stay over.
    """
    sizes_, need = np.array(sizes), np.array(demand, float)
    basis = np.diag((capacity // sizes_).astype(float))
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = _best_configuration(sizes_, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-7:
            break
        used, direction = np.linalg.solve(basis, need), np.linalg.solve(basis, column)
        ratios = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        basis[:, int(ratios.argmin())] = column
    used = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(int)
    return [(int(n), basis[:, i].astype(int).tolist()) for i, n in enumerate(used) if n > 0]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first_rank, count, first_sequence, offset)`` that place every piece.

    Pieces of one length are numbered from 0; those of a run go to consecutive
    sequences at the same offset. Offsets leave no gaps.
    """
    left = {length: n for length, n in sorted(histogram.items()) if n}
    ranks: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, ranks[length], n, sequence, offset))
        ranks[length] += n
        left[length] -= n

    open_bins: list[tuple[int, int, int]] = []  # (room, first sequence, how many)

    large = [length for length in left if capacity // SMALL_SHARE < length < capacity]
    total = sum(left[length] for length in large)
    groups: list[list[int]] = []  # lengths of equal-cardinality groups; the largest stands for all
    held = total
    for length in large:
        if not groups or held >= total / GROUPS:
            groups.append([])
            held = 0
        groups[-1].append(length)
        held += left[length]
    if groups:
        demand = [int(CONFIGURED * sum(left[x] for x in group)) for group in groups]
        for n, mix in configurations([group[-1] for group in groups], demand, capacity):
            # Real lengths take the rounded places, longest first, and the last place goes to
            # the longest that still fits; bins split where a length runs out.
            bins = [(sequences, n, 0)]
            sequences += n
            places = [group for group, copies in zip(reversed(groups), reversed(mix)) for _ in range(copies)]
            for number, group in enumerate(places, 1):
                filled = []
                for first, many, offset in bins:
                    while many:
                        fitting = group if number < len(places) else large[:bisect_right(large, capacity - offset)]
                        length = next((x for x in reversed(fitting) if left[x]), None)
                        if length is None:
                            filled.append((first, many, offset))
                            break
                        take = min(many, left[length])
                        place(length, take, first, offset)
                        filled.append((first, take, offset + length))
                        first, many = first + take, many - take
                bins = filled
            open_bins += [(capacity - offset, first, many) for first, many, offset in bins]
    open_bins.sort()
    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(open_bins, (length, -1, -1))
            if at == len(open_bins):
                per_bin = capacity // length
                many = max(1, left[length] // per_bin)
                insort(open_bins, (capacity, sequences, many))
                sequences += many
                continue
            room, first, many = open_bins.pop(at)
            take = min(many, left[length])
            place(length, take, first, capacity - room)
            if take < many:
                insort(open_bins, (room, first + take, many - take))
            if room > length:
                insort(open_bins, (room - length, first, take))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``.

    Other columns stay as they are. Lengths must lie between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = storage.write_table(
        pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int")), "pieces")
    counts = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_sequences(histogram, capacity), "length long, _first long, _count long, _sequence long, offset long")
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("_rank", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["length", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    in_run = (ranked["length"] == runs["length"]) & F.col("_rank").between(F.col("_first"), F.col("_first") + F.col("_count") - 1)
    return ranked.join(F.broadcast(runs), in_run).select(
        *[ranked[c] for c in pieces.columns if c != "_bucket"],
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, length, doc_ids, ids`` (ids as in ``tokenize``)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    docs = tables.read_table(spark, data_dir, "documents")
    pieces = tokenize(docs, tokenizer_path()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
