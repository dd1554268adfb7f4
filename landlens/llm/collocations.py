"""Phrases whose words keep company more often than chance, counted without loss.

Words are coded as 64-bit numbers, and a phrase of up to five words as its codes in
a row. Each task counts phrases in counting quotient filters: an invertible
permutation scatters the phrases evenly, the leading bits of the permuted number
(the quotient) only say in which run a counter stands, and all other bits (the
remainder) are stored, so the phrase can be restored from its counter. Sorted
filters of the same quotients are merged across tasks.

A phrase can only be frequent if its parts are. Words are counted first, then
pairs of frequent words, then longer phrases of frequent pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.llm.hashing import BLOCK, batches_of_texts, byte_table, mix, range_hashes, utf8
from landlens.llm.screens import bit_table, bound_batches, has_bit
from landlens.sources import storage, tables

LONGEST = 5
MIN_COUNT = 100
REPORTED = 2000
#: These end a piece of text; no phrase goes across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LOWERED = byte_table(lambda b: b not in b" \t" + PIECE_ENDS)
PIECES = bytes(10 if b in PIECE_ENDS else LOWERED[b] for b in range(256))
#: Each quotient range is merged in one group, which holds about so many phrases at most.
RANGE_PHRASES = 1 << 21
LEAST_RANGES = 64
RUNS = 256
#: Counters that a task holds before it hands its filters on.
HELD = 1 << 19


def coded_words(texts: list[str | None], seeds: np.ndarray, salt: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """For stretches of text: the words' codes, the piece and text of each, and the words themselves.

    A code depends on the word and its text's seed. Stretches end between texts.
    """
    for part in batches_of_texts(texts):
        cleaned = [utf8(t).translate(PIECES) for t in texts[part]]
        text_ends, joined = np.cumsum([len(c) + 1 for c in cleaned]), b"\n".join(cleaned) + b"\n"
        found, at, pieces = [], 0, 0
        while at < len(joined):
            end = joined.find(b"\n", min(at + BLOCK, len(joined) - 1))
            space = joined.find(b" ", at + BLOCK, end)
            end = (end if space < 0 else space) + 1
            block = np.frombuffer(joined, np.uint8, end - at, at)
            breaks = block == 10
            edges = np.flatnonzero(np.diff((block != 32) & ~breaks, prepend=False, append=False)).astype(np.int32)
            starts, ends = edges[::2], edges[1::2]
            piece = np.cumsum(breaks)
            text = np.searchsorted(text_ends, starts.astype(np.int64) + at, "right") + part.start
            codes = mix(range_hashes(block)(starts, ends) ^ seeds[text] ^ mix(np.array([salt], np.uint64)))
            words = pa.Array.from_buffers(pa.string(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), pa.py_buffer(block)])
            found.append((np.maximum(codes, np.uint64(1)), piece[starts] + pieces, text, words.take(pa.array(np.arange(len(starts)) * 2))))
            pieces, at = pieces + int(piece[-1]), end
        yield (*(np.concatenate(c) for c in list(zip(*found))[:3]), pa.chunked_array([f[3] for f in found], pa.string()).combine_chunks())


_FIRST, _SECOND = pow(0xBF58476D1CE4E5B9, -1, 1 << 64), pow(0x94D049BB133111EB, -1, 1 << 64)


def unmix(x: np.ndarray) -> np.ndarray:
    """The number that ``mix`` turns into ``x``."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(_SECOND)
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(_FIRST)
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _folded(others: np.ndarray) -> np.ndarray:
    folded = np.zeros(len(others), np.uint64)
    for column in others.T:
        folded = mix(folded + column)
    return folded


def permute(phrases: np.ndarray) -> np.ndarray:
    """Scatter rows of word codes (0 fills short phrases) so that the leading number depends on every word."""
    out = phrases.copy()
    out[:, 0] = mix(phrases[:, 0] + _folded(phrases[:, 1:]))
    return out


def restore(numbers: np.ndarray) -> np.ndarray:
    """The phrases that ``permute`` scattered."""
    out = numbers.copy()
    out[:, 0] = unmix(numbers[:, 0]) - _folded(numbers[:, 1:])
    return out


class QuotientFilter:
    """Sorted counters of permuted phrases; ``numbers`` has one row for each and ``counts`` its count."""

    def __init__(self, numbers: np.ndarray, counts: np.ndarray):
        order = np.argsort(numbers[:, 0], kind="stable")
        same = self._equal_neighbours(numbers[order])
        if (~same & (np.diff(numbers[order, 0]) == 0)).any():  # two phrases share their leading number
            order = np.lexsort(numbers.T[::-1])
            same = self._equal_neighbours(numbers[order])
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(order)), bool), ~same]))
        self.numbers = numbers[order[first]]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts[:0]

    @staticmethod
    def _equal_neighbours(numbers: np.ndarray) -> np.ndarray:
        return (numbers[1:] == numbers[:-1]).all(axis=1)

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls(np.concatenate([f.numbers for f in filters]), np.concatenate([f.counts for f in filters]))

    def packed(self, range_bits: int) -> Iterator[tuple[int, bytes]]:
        """The filter in parts, one for each range of quotients.

        A part holds the length of each quotient's run, then the remainders (the
        leading number without the quotient's whole bytes, and the other words), then the counts.
        """
        quotients = (self.numbers[:, 0] >> np.uint64(64 - range_bits - 8)).astype(np.int64)
        drop = (range_bits + 8) // 8
        edges = np.searchsorted(quotients, np.arange((1 << range_bits) + 1) * RUNS)
        for number in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[number], edges[number + 1])
            runs = np.bincount(quotients[rows] - number * RUNS, minlength=RUNS).astype(np.uint32)
            leading = self.numbers[rows, 0].astype(">u8").view(np.uint8).reshape(-1, 8)[:, drop:]
            yield int(number), b"".join([runs.tobytes(), leading.tobytes(), self.numbers[rows, 1:].tobytes(), self.counts[rows].astype(np.int64).tobytes()])

    @classmethod
    def unpacked(cls, number: int, data: bytes, range_bits: int, words: int) -> QuotientFilter:
        """The part of a filter that ``packed`` gave for this range of quotients."""
        runs, drop, at = np.frombuffer(data, np.uint32, RUNS), (range_bits + 8) // 8, 4 * RUNS
        n = int(runs.sum())
        leading = np.zeros((n, 8), np.uint8)
        leading[:, drop:] = np.frombuffer(data, np.uint8, n * (8 - drop), at).reshape(n, 8 - drop)
        at += n * (8 - drop)
        quotients = np.repeat(np.arange(RUNS, dtype=np.uint64) + np.uint64(number * RUNS), runs) << np.uint64(64 - range_bits - 8)
        numbers = np.empty((n, words), np.uint64)
        numbers[:, 0] = leading.view(">u8")[:, 0].astype(np.uint64) | quotients
        numbers[:, 1:] = np.frombuffer(data, np.uint64, n * (words - 1), at).reshape(n, words - 1)
        return cls(numbers, np.frombuffer(data, np.int64, n, at + 8 * n * (words - 1)))


def _count_words(texts: DataFrame, salt: int) -> DataFrame:
    """``lang, code, word, n`` for every word; ``texts`` has ``text, lang, seed``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, seeds = batch.column("text").to_pylist(), batch.column("seed").to_numpy().view(np.uint64)
            for codes, _, text, words in coded_words(held, seeds, salt):
                found, first, n = np.unique(codes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(text[first])), pa.array(found.view(np.int64)), words.take(pa.array(first)), pa.array(n)], ["lang", "code", "word", "n"])

    counted = texts.mapInArrow(count, "lang string, code long, word string, n long")
    return counted.groupBy("lang", "code", "word").agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """The word counts, and a salt with which no frequent word shares its code with another word."""
    salt = 0
    while True:
        words = storage.write_table(_count_words(texts, salt), "collocation-words")
        codes = words.groupBy("code").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("n"))
        if codes.where((F.col("words") > 1) & (F.col("n") >= min_count)).isEmpty():
            return words, salt
        salt += 1


def _pairs(codes: np.ndarray, piece: np.ndarray, bits: np.ndarray) -> Iterator[np.ndarray]:
    """Neighbours in one piece that are both frequent words."""
    frequent = has_bit(bits, codes)
    at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:]))
    yield np.stack([codes[at], codes[at + 1]], axis=1)


def _longer(codes: np.ndarray, piece: np.ndarray, bits: np.ndarray) -> Iterator[np.ndarray]:
    """Phrases of three words and more, all of whose pairs are frequent."""
    at = np.flatnonzero(piece[:-1] == piece[1:])
    good = np.zeros(len(codes), bool)
    good[at] = has_bit(bits, permute(np.stack([codes[at], codes[at + 1]], axis=1))[:, 0])
    run = good.copy()
    for words in range(3, LONGEST + 1):
        run = run[:-1] & good[words - 2:][: len(run) - 1]
        at = np.flatnonzero(run)
        phrases = np.zeros((len(at), LONGEST), np.uint64)
        for word in range(words):
            phrases[:, word] = codes[at + word]
        yield phrases


def _count_phrases(texts: DataFrame, salt: int, phrases: Callable, bits, words: int, range_bits: int, min_count: int) -> DataFrame:
    """``number, words, n`` of the frequent phrases that ``phrases`` finds (``words`` codes each)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[QuotientFilter] = []

        def handed_on() -> pa.RecordBatch:
            parts = list(QuotientFilter.merged(held).packed(range_bits)) if held else []
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())], ["range", "filter"])

        for batch in batches:
            texts, seeds = batch.column("text").to_pylist(), batch.column("seed").to_numpy().view(np.uint64)
            for codes, piece, _, _ in coded_words(texts, seeds, salt):
                for found in phrases(codes, piece, bits.value):
                    held.append(QuotientFilter(permute(found), np.ones(len(found), np.int64)))
                if sum(len(f.counts) for f in held) >= HELD:
                    held[:] = [QuotientFilter.merged(held)]
                    if len(held[0].counts) >= HELD // 2:
                        yield handed_on()
        yield handed_on()

    def merge(group: pa.Table) -> pa.Table:
        number = group["range"][0].as_py()
        merged = QuotientFilter.merged([QuotientFilter.unpacked(number, data.as_py(), range_bits, words) for data in group["filter"]])
        often = merged.counts >= min_count
        numbers = merged.numbers[often]
        codes = restore(numbers)
        ends = np.cumsum((codes != 0).sum(axis=1))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(codes[codes != 0].view(np.int64)))
        return pa.table({"number": pa.array(numbers[:, 0].copy().view(np.int64)), "words": lists, "n": pa.array(merged.counts[often])})

    filters = texts.select("text", "seed").mapInArrow(count, "range int, filter binary")
    return filters.groupBy("range").applyInArrow(merge, "number long, words array<long>, n long")


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All words as ``lang, code, word, n``, and the frequent phrases of up to five words as ``words, n``.

    ``words`` lists codes; single words are included. Counts are exact. A null
    text is empty, and a null language is ``und``.
    """
    bound_batches(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    counted, salt = count_words(texts, min_count)
    frequent = counted.where(F.col("n") >= min_count)
    total = counted.agg(F.sum("n")).first()[0] or 0
    range_bits = (max(LEAST_RANGES, total // RANGE_PHRASES) - 1).bit_length()
    common = bit_table(frequent.select(F.col("code").alias("number")))
    pairs = storage.write_table(_count_phrases(texts, salt, _pairs, common, 2, range_bits, min_count), "collocation-pairs")
    common_pairs = bit_table(pairs)
    longer = storage.write_table(_count_phrases(texts, salt, _longer, common_pairs, LONGEST, range_bits, min_count), "collocation-phrases")
    single = frequent.select(F.array("code").alias("words"), "n")
    return counted, single.union(pairs.select("words", "n")).union(longer.select("words", "n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases of two to five words.

    ``a`` counts the phrase, ``n`` all words of its language. Cut in two where that
    makes the score smallest, ``l`` and ``r`` count the halves, and ``score`` is
    1000 * a * n / (l * r), rounded down. A phrase that always stands inside a longer
    one is left out. Repeated rows count as often as they occur.
    """
    counted, counts = count_phrases(docs, min_count)
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    # What holds a phrase also holds it with one word more, so the next longer phrases decide.
    inner = phrases.where(F.size("words") > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))).alias("words"), F.col("a").alias("within"))
    inner = inner.groupBy("words").agg(F.max("within").alias("within"))
    open_phrases = phrases.join(inner, "words", "left").where("within is null or within < a").drop("within")
    named = open_phrases.select("words", "a", F.posexplode("words").alias("at", "code")).join(counted.where(F.col("n") >= min_count).drop("n"), "code")
    named = named.groupBy("words", "a").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    named = named.select("words", "a", "lang", F.array_join(F.transform("spelt", lambda s: s["word"]), " ").alias("phrase"))
    cuts = named.join(storage.small_table(sizes), "lang").withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, F.size("words"))})
    cuts = cuts.join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first").join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    a, n, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r"))
    cuts = cuts.withColumns({"above": F.lit(1000).cast("decimal(4,0)") * a * n, "below": left * right})
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def top_collocations(docs: DataFrame, reported: int = REPORTED, min_count: int = MIN_COUNT) -> DataFrame:
    """Each language's first ``reported`` phrases by score, then count, then text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs, min_count).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out in each language of the documents."""
    return top_collocations(tables.read_table(spark, data_dir, "documents").select("text", "lang"))
