"""Find benchmark text in documents with an FM-index per shard of documents.

A window of benchmark words can only occur where enough consecutive document
words are all known to the benchmark. Each task keeps those stretches of its
documents, indexes them, searches all benchmark windows backwards through the
wavelet ranks and locates the hits by sampled suffix positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.hashing import LETTERS_AND_DIGITS, utf8
from landlens.sources import tables

WINDOW = 10
#: Benchmark words that one broadcast block holds at most (a longer item has a block of its own).
BLOCK_WORDS = 1_000_000
SAMPLE_EVERY = 8
#: Symbols of document text that one index covers at most, unless one document has more.
SHARD_SYMBOLS = 2_000_000


class WaveletRanks:
    """``rank(symbol, i)``: how often a symbol stands before position i, for many pairs at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(i), i
        for bit, ones, zeros in self.levels:
            right = ((symbol >> bit) & 1) == 1
            start = np.where(right, zeros + ones[start], start - ones[start])
            end = np.where(right, zeros + ones[end], end - ones[end])
        return end - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the compared prefix until all ranks differ."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ranked = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(ranked)
        rank[order] = ranked
        step *= 2
        if ranked[-1] == len(symbols) - 1 or step >= len(symbols):
            return order


class FMIndex:
    """Counts and finds phrases in a sequence of symbols (1 and up; 0 separates texts)."""

    def __init__(self, symbols: np.ndarray):
        text = np.concatenate([symbols, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 2))])
        self.ranks = WaveletRanks(self.last, max(1, int(text.max()).bit_length()))
        self.sampled = order % SAMPLE_EVERY == 0
        self.sampled |= self.last == 0  # a walk never crosses a separator
        self.samples_before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each row of symbols, matched from the last symbol to the first."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column]
            known = symbol < len(self.smaller) - 2
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.smaller[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.ranks.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix-array rows: walk left until a sampled one."""
        found, steps = np.zeros(len(rows), np.int64), 0
        live = np.arange(len(rows))
        while len(live):
            done = self.sampled[rows]
            found[live[done]] = self.samples[self.samples_before[rows[done]]] + steps
            live, rows = live[~done], rows[~done]
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return found


class Phrases:
    """One block of benchmark windows: a vocabulary and the windows by length."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in utf8(text).translate(LETTERS_AND_DIGITS).split()]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[i:i + window]), set()).add(str(item_id))
        self.shortest = min(map(len, windows), default=0)
        self.by_length: dict[int, tuple[np.ndarray, list[set[str]]]] = {}
        for length in sorted({len(w) for w in windows}):
            rows = [w for w in windows if len(w) == length]
            self.by_length[length] = (np.array(rows, np.int64), [windows[w] for w in rows])


def _known_stretches(symbols: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(symbols > 0, prepend=False, append=False))
    for start, end in zip(edges[::2], edges[1::2]):
        if end - start >= shortest:
            yield int(start), int(end)


def _search_shard(stretches: list[tuple[int, int, np.ndarray]], phrases: Phrases, hits: dict, items: dict) -> None:
    """Add (first word, end) spans to ``hits`` and item ids to ``items``, by document."""
    lengths = np.array([len(s) + 1 for _, _, s in stretches])
    begins = np.cumsum(lengths) - lengths
    index = FMIndex(np.concatenate([np.append(s, 0) for _, _, s in stretches]))
    for length, (rows, owners) in phrases.by_length.items():
        low, high = index.search(rows)
        found = np.flatnonzero(high > low)
        if not len(found):
            continue
        many = high[found] - low[found]
        which = np.repeat(found, many)
        places = index.locate(np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low[found], many))
        inside = np.searchsorted(begins, places, "right") - 1
        for window, place, stretch in zip(which.tolist(), (places - begins[inside]).tolist(), inside.tolist()):
            doc, start, _ = stretches[stretch]
            hits.setdefault(doc, []).append((start + place, start + place + length))
            items.setdefault(doc, set()).update(owners[window])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(s, e) for s, e in out]


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW) -> list:
    """The benchmark's windows as broadcasts of at most ``BLOCK_WORDS`` words each."""
    sc = benchmark.sparkSession.sparkContext
    blocks, held, words = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        held.append((row["item_id"], row["text"]))
        words += len(row["text"] or "") // 2 + 1
        if words >= BLOCK_WORDS:
            blocks.append(sc.broadcast(Phrases(held, window)))
            held, words = [], 0
    return [*blocks, sc.broadcast(Phrases(held, window))]


def _searcher(benchmark: DataFrame, window: int) -> Callable[[list[str | None]], pd.DataFrame]:
    """A function that finds the benchmark's windows in a batch of texts."""
    blocks = benchmark_blocks(benchmark, window)

    def shard(texts: list[str | None]) -> pd.DataFrame:
        n_words, hits, items = [0] * len(texts), {}, {}
        for number, block in enumerate(blocks):
            phrases, stretches, held = block.value, [], 0
            symbol_of = phrases.vocabulary.get
            for doc, text in enumerate(texts):
                words = utf8(text).translate(LETTERS_AND_DIGITS).split()
                n_words[doc] = len(words)
                if not phrases.shortest or len(words) < phrases.shortest:
                    continue
                symbols = np.fromiter((symbol_of(w, 0) for w in words), np.int64, len(words))
                for start, end in _known_stretches(symbols, phrases.shortest):
                    stretches.append((doc, start, symbols[start:end]))
                    held += end - start
                if held >= SHARD_SYMBOLS:
                    _search_shard(stretches, phrases, hits, items)
                    stretches, held = [], 0
            if stretches:
                _search_shard(stretches, phrases, hits, items)
        spans = [_merged(hits.get(doc, [])) for doc in range(len(texts))]
        return pd.DataFrame({
            "n_words": n_words,
            "hit_spans": [[{"start": s, "end": e} for s, e in found] for found in spans],
            "hit_items": [sorted(items.get(doc, ())) for doc in range(len(texts))],
        })

    return shard


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document what benchmark text it holds.

    New columns: ``n_words``; ``hit_spans``, merged (start, end) word ranges
    inside any occurrence of a benchmark window; ``hit_items``, the sorted ids of
    items with such a window. An item with fewer words than the window is one
    window. Null and empty texts have no words.
    """
    shard = _searcher(benchmark, window)

    @F.pandas_udf("n_words long, hit_spans array<struct<start:long,end:long>>, hit_items array<string>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield shard(batch.tolist())

    found = docs.withColumn("_found", search("text"))
    new = ["n_words", "hit_spans", "hit_items"]
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], *[F.col("_found")[c].alias(c) for c in new])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with the words inside any benchmark window cut from ``text``; other texts stay as they are."""
    shard = _searcher(benchmark, window)

    @F.pandas_udf("string")
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            held = batch.tolist()
            yield pd.Series([_without(t, [(s["start"], s["end"]) for s in spans]) for t, spans in zip(held, shard(held)["hit_spans"])], dtype=object)

    return docs.withColumn("text", cut("text"))


def _without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text less the bytes from the first to the last word of each span."""
    if not spans:
        return text
    data = utf8(text)
    plain = np.frombuffer(data.translate(LETTERS_AND_DIGITS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(plain, prepend=False, append=False))
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:edges[2 * start]])
        at = edges[2 * end - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in ten-word windows of the benchmark."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, tables.read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
