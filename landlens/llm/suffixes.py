"""Remove byte strings that occur more than once in a corpus, with suffix arrays.

Every 200-byte string holds one anchor, the 40-byte string in it with the least
hash, so equal strings have equal anchors. Neighbouring strings with one anchor
form a piece. Pieces that repeat as a whole are decided by counting; where
different pieces share an anchor, a suffix array over them finds which of their
strings repeat. Documents thus never have to fit into one index.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.hashing import BLOCK, batches_of_texts, range_hashes, utf8
from landlens.sources import storage, tables

LENGTH = 200
ANCHOR = 40
#: Different pieces that one suffix array compares at most; with more, each string is counted by its hash.
MOST_PIECES = 2000
#: Neighbouring strings that are compared as one.
CLASS = 16
#: Bytes of pieces that tasks index together.
INDEX_BYTES = 1 << 20


def suffix_array(text: Sequence[int]) -> list[int]:
    """The suffixes of a sequence of symbols (0 and up) in order, by linear grouping.

    First phase: suffixes are grouped by their longest Lyndon prefix. Groups are
    processed in descending order; the previous smaller suffix of each member
    moves up, into a new group right after its own. Second phase: in ascending
    order, each suffix places those that continue with it at the front of their
    groups. No names are assigned and nothing recurses.
    """
    n = len(text) + 1
    letters = [*(symbol + 1 for symbol in text), 0]
    order = sorted(range(n), key=letters.__getitem__)
    place, group, size, previous = [0] * n, [0] * n, [0] * n, [-1] * n
    start = 0
    for at, i in enumerate(order):
        if letters[i] != letters[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1

    def move_up(i: int, last: int) -> None:
        """Swap ``i`` to position ``last`` of the order."""
        at, other = place[i], order[last]
        order[at], order[last] = other, i
        place[other], place[i] = at, last

    end = n
    while end:
        start = group[order[end - 1]]
        if end - start == 1:
            i = order[start]
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0 and size[old := group[j]] > 1:
                last = old + size[old] - 1
                move_up(j, last)
                size[old] -= 1
                group[j], size[last] = last, 1
        else:
            smaller = []
            for i in sorted(order[start:end]):
                j = i - 1
                while j >= 0 and group[j] >= start:
                    j = previous[j]
                previous[i] = j
                if j >= 0:
                    smaller.append(j)
            repeats = defaultdict(list)
            for j, times in Counter(smaller).items():
                repeats[times].append(j)
            for times in sorted(repeats, reverse=True):
                together = defaultdict(list)
                for j in repeats[times]:
                    together[group[j]].append(j)
                for old, moved in together.items():
                    if len(moved) < size[old]:
                        new = old + size[old] - len(moved)
                        for last, j in enumerate(sorted(moved, key=place.__getitem__, reverse=True)):
                            move_up(j, old + size[old] - 1 - last)
                        for j in moved:
                            group[j] = new
                        size[old] -= len(moved)
                        size[new] = len(moved)
        end = start
    placed, front = [False] * n, list(range(n))
    order[0], placed[n - 1] = n - 1, True
    for at in range(n):
        j = order[at] - 1
        while j >= 0 and not placed[j]:
            order[front[group[j]]] = j
            front[group[j]] += 1
            placed[j] = True
            j = previous[j]
    return order[1:]


def repeated_starts(pieces: list[bytes], shifts: list[int]) -> list[np.ndarray]:
    """Per piece, the sorted starts of its strings of ``LENGTH`` bytes that start elsewhere too.

    ``shifts`` says where each piece's anchor is. ``CLASS`` neighbouring strings,
    counted from the anchor, share a core of ``LENGTH - CLASS + 1`` bytes. The
    core becomes one symbol, so each string is ``CLASS`` symbols long, and only
    pieces that agree in a core go into the suffix array.
    """
    text = b"".join(pieces)
    lengths, shift = np.array([len(p) for p in pieces]), np.array(shifts)
    begins, least = np.cumsum(lengths) - lengths, shift - (lengths - LENGTH)
    many = shift // CLASS - least // CLASS + 1
    owner = np.repeat(np.arange(len(pieces)), many)
    base = (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + (least // CLASS)[owner]) * CLASS
    before, after = np.minimum(shift[owner] - base, CLASS - 1), CLASS - 1 - np.maximum(least[owner] - base, 0)
    core = begins[owner] + shift[owner] - base
    end = core + LENGTH - CLASS + 1
    _, name, times = np.unique(range_hashes(np.frombuffer(text, np.uint8))(core, end), return_inverse=True, return_counts=True)
    alike: dict[tuple[bytes, int, bytes], list[tuple[int, int]]] = defaultdict(list)
    for i in np.flatnonzero(times[name] > 1).tolist():
        c, e = int(core[i]), int(end[i])
        alike[text[c - before[i]:c], int(name[i]), text[e:e + after[i]]].append((int(owner[i]), int(shift[owner[i]] - base[i] - before[i])))
    symbols: list[int] = []
    starts: dict[int, tuple[int, int]] = {}
    again = []
    for number, ((left, core_name, right), owners) in enumerate(alike.items()):
        strings = range(len(left) + len(right) + 2 - CLASS)
        starts.update((len(symbols) + at, (number, at)) for at in strings)
        if len(owners) > 1:
            again += [(number, at) for at in strings]
        symbols += [*(b + 1 for b in left), core_name + 257, *(b + 1 for b in right), 0]
    last = None
    for at in suffix_array(symbols):
        if at in starts:
            if last is not None and symbols[at:at + CLASS] == symbols[last:last + CLASS]:
                again += [starts[at], starts[last]]
            last = at
    found, owners = [[] for _ in pieces], list(alike.values())
    for number, at in set(again):
        for piece, first in owners[number]:
            found[piece].append(first + at)
    return [np.unique(np.array(f, np.int64)) for f in found]


def _pieces(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, start, strings, anchor's place and hash, and content hash of every piece of the joined texts."""
    block = np.frombuffer(data, np.uint8)
    hashed = range_hashes(block)
    hashes = hashed(slice(0, len(block) - ANCHOR + 1), slice(ANCHOR, None))
    width = LENGTH - ANCHOR + 1
    at = np.arange(len(hashes), dtype=np.uint64)
    bits = np.uint64(max(1, len(hashes)).bit_length())
    keys = np.full(-(-len(hashes) // width) * width, 2**64 - 1, np.uint64)
    keys[: len(hashes)] = (hashes >> bits << bits) | at  # the leftmost of equal hashes is the least
    rows = keys.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).reshape(-1)
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = len(hashes) - width + 1
    anchor = (np.minimum(onward[:windows], upto[width - 1: width - 1 + windows]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = np.arange(windows) + LENGTH <= ends[text[:windows]]
    change = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text[:windows], prepend=-1) != 0))
    counts = np.add.reduceat(inside, change) if len(change) else np.zeros(0, np.int64)
    first, counts = change[counts > 0], counts[counts > 0]
    content = hashed(first, first + counts + LENGTH - 1)
    return text[first], first - (ends[text[first]] - np.diff(ends, prepend=0)[text[first]]), counts, anchor[first] - first, hashes[anchor[first]], content


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Texts joined up to about a block, and longer ones in overlapping blocks: (text, shift, bytes, ends)."""
    for part in batches_of_texts(texts):
        data = [utf8(t) for t in texts[part]]
        if len(data) > 1 or len(data[0]) <= 4 * BLOCK:
            yield part.start, 0, b"".join(data), np.cumsum([len(d) for d in data])
        else:
            for shift in range(0, len(data[0]) - LENGTH + 1, 4 * BLOCK):
                block = data[0][shift:shift + 4 * BLOCK + LENGTH - 1]
                yield part.start, shift, block, np.array([len(block)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, skipped, data, ends in _blocks(batch.column("text").to_pylist()):
            if len(data) >= LENGTH:
                text, start, counts, shift, anchor, content = _pieces(data, ends)
                take = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(take), batch.column("check").take(take), pa.array(start + skipped), pa.array(counts.astype(np.int32)), pa.array(shift.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], ["doc_id", "check", "start", "strings", "shift", "anchor", "content"])


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by strings at the sorted starts."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > LENGTH) + 1
    return [(int(run[0]), int(run[-1]) + LENGTH) for run in np.split(starts, breaks)]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, check, start, end``: byte ranges made of strings that also start elsewhere (they may overlap).

    ``docs`` has ``doc_id, check, text``; the first two name a row.
    """
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, check long, start long, strings int, shift int, anchor long, content long"
    pieces = storage.write_table(docs.mapInArrow(_cut, schema), "pieces")
    shared = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    met = storage.write_table(pieces.join(shared.select("anchor", (F.col("low") != F.col("high")).alias("differ")), "anchor"), "shared-pieces")
    contents = met.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.first("differ").alias("differ"), F.min(F.struct("doc_id", "check", "start", "strings", "shift")).alias("at"))
    contents = storage.write_table(contents, "piece-contents")
    whole = met.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "doc_id", "check", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))

    open_pieces = contents.where("differ")
    groups = open_pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("n").alias("least")).where("least = 1").drop("least")
    wanted = open_pieces.join(groups, "anchor").select("at.*", "anchor", "n", "different")
    by_text = wanted.groupBy("doc_id", "check").agg(F.collect_list(F.struct("start", "strings", "shift", "anchor", "n", "different")).alias("wanted"))

    def copy_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, check, text, asked in batch.itertuples(index=False):
                data = utf8(text)
                rows += [(doc_id, check, w["start"], w["shift"], w["anchor"], w["n"], w["different"], data[w["start"]:w["start"] + w["strings"] + LENGTH - 1]) for w in asked]
            yield pd.DataFrame(rows, columns=["doc_id", "check", "start", "shift", "anchor", "n", "different", "piece"])

    same = docs["doc_id"].eqNullSafe(by_text["doc_id"]) & (docs["check"] == by_text["check"])
    texts = docs.join(by_text, same).select(docs["doc_id"], docs["check"], "text", "wanted")
    copied = texts.mapInPandas(copy_out, f"doc_id {kind}, check long, start long, shift int, anchor long, n long, different long, piece binary")
    copied = storage.write_table(copied, "open-pieces")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            out = []
            for row, starts in zip(rows.itertuples(index=False), repeated_starts(rows["piece"].tolist(), rows["shift"].tolist())):
                if row.n == 1:
                    out += [(row.doc_id, row.check, row.start + s, row.start + e) for s, e in _runs(starts)]
            return pd.DataFrame(out, columns=["doc_id", "check", "start", "end"])

        for batch in batches:
            held.append(batch)
            rows = pd.concat(held, ignore_index=True)
            # Whole anchors only: the last one may go on in the next batch.
            bundle = (rows["piece"].str.len().cumsum() // INDEX_BYTES).groupby(rows["anchor"]).transform("first")
            open_ = rows["anchor"] == rows["anchor"].iloc[-1] if len(rows) else []
            for _, part in rows[~open_].groupby(bundle[~open_]):
                yield compare(part)
            held = [rows[open_]]
        if held and len(held[0]):
            yield compare(held[0])

    few = copied.where(F.col("different") <= MOST_PIECES).repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInPandas(index, f"doc_id {kind}, check long, start long, end long")

    def each_string(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                strings = [hashlib.blake2b(row.piece[i:i + LENGTH], digest_size=16).digest() for i in range(len(row.piece) - LENGTH + 1)]
                yield pd.DataFrame({"doc_id": row.doc_id, "check": row.check, "start": row.start + np.arange(len(strings)), "string": strings})

    strings = copied.where(F.col("different") > MOST_PIECES).mapInPandas(each_string, f"doc_id {kind}, check long, start long, string binary")
    often = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = strings.join(often, "string").select("doc_id", "check", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(compared).union(counted)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document what stays of its UTF-8 bytes: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte goes if a 200-byte string over it also starts elsewhere, in this or
    another document. Null texts count as empty; repeated rows are copies, so
    nothing of a long enough one stays.
    """
    keyed = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("check"), "text")
    spans = repeated_spans(keyed).groupBy("doc_id", "check").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data, kept, at, runs = utf8(text), [], 0, 0
            for span in found if found is not None else ():
                if span["start"] > at or not runs:
                    kept.append(data[at:span["start"]])
                    runs += 1
                at = max(at, span["end"])
            kept.append(data[at:])
            stays = b"".join(kept)
            rows.append((len(data) - len(stays), runs, stays))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    same = keyed["doc_id"].eqNullSafe(spans["doc_id"]) & (keyed["check"] == spans["check"])
    data = F.coalesce("text", F.lit("")).cast("binary")
    joined = keyed.join(spans, same, "left").select(keyed["doc_id"], "text", "spans")
    # Texts without a span stay in the JVM: the function sees a null in their place.
    cut = joined.withColumn("cut", keep(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    return cut.select(
        "doc_id", F.octet_length(data).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
        F.when(F.col("spans").isNull(), data).otherwise(F.col("cut.kept")).alias("kept"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    left = remove_repeats(tables.read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
