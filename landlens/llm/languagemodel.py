"""A hashed maximum-entropy language model with a class-factored softmax.

P(word | words before) = P(class | classes before) * P(word | class). The most
frequent words are classes of their own; the others are classed by their ending.
The class softmax adds weights of three features: the class before (n-gram), the
one before that (skip), and a hash of both. All documents that aren't held out
are reduced to counts per context and class, over which the gradient of the
whole corpus is computed in parallel, step by step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.hashing import NOT_SPACE, batches_of_texts, hashed_words_and_tails, mix
from landlens.llm.screens import bound_batches
from landlens.sources import storage, tables

OWN_CLASSES = 40
CLASSES = 128
PAIRS = 4096
STEPS = 8
#: A word is frequent if it has at least this share of all tokens, so there are at most so many.
FREQUENT_WORDS = 1 << 20
END = 0  # the hash of the token that ends each text
GRADIENT_TASKS = 16
SUMMING_TASKS = 8


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending class and text of every token; each text ends with ``END``."""
    words, counts, tails = hashed_words_and_tails(texts, NOT_SPACE)
    ends = np.cumsum(counts)
    shared = OWN_CLASSES + (mix(tails.astype(np.uint64)) % np.uint64(CLASSES - OWN_CLASSES)).astype(np.int64)
    return np.insert(words, ends, END), np.insert(shared, ends, OWN_CLASSES), np.repeat(np.arange(len(texts)), counts + 1)


@dataclass
class Vocabulary:
    """Counts of frequent words, sorted by hash; ``n`` tokens and ``v`` distinct words in all."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_sizes: np.ndarray
    n: int
    v: int

    def look_up(self, words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word (0 if it isn't frequent) and its class."""
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        here = self.keys[at] == words
        own = self.classes[at]
        return np.where(here, self.counts[at], 0), np.where(here & (own >= 0), own, shared)


def _contexts(classes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number; ``CLASSES`` stands before a text."""
    before = np.full(len(classes), CLASSES)
    skipped = np.full(len(classes), CLASSES)
    before[1:] = np.where(text[1:] == text[:-1], classes[:-1], CLASSES)
    skipped[2:] = np.where(text[2:] == text[:-2], classes[:-2], CLASSES)
    return before * (CLASSES + 1) + skipped


def _counted(texts: DataFrame, names: list[str], values) -> DataFrame:
    """Rows of ``values(texts)`` (64-bit integers, one array per name) with their number ``n``, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("text").to_pylist()
            for part in batches_of_texts(held):
                first, *others = values(held[part])
                _, at, n = np.unique(first, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c[at].astype(np.int64, copy=False).view(np.int64)) for c in (first.view(np.int64), *others)), pa.array(n)], [*names, "n"])

    schema = ", ".join(f"{c} long" for c in [*names, "n"])
    return texts.select("text").mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words of ``word, shared, n``, with the totals that cover all words."""
    by_class = {r["shared"]: r for r in counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    n, v = sum(r["n"] for r in by_class.values()), sum(r["v"] for r in by_class.values())
    often = counts.where(F.col("n") >= max(1, n / FREQUENT_WORDS)).toArrow()
    keys = often["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, found, shared = keys[order], often["n"].to_numpy()[order], often["shared"].to_numpy()[order]
    sizes = np.ones(CLASSES)  # each class keeps room for one unseen word
    for c, r in by_class.items():
        sizes[c] += r["n"] + r["v"]
    classes = np.full(len(keys), -1, np.int16)
    for own, at in enumerate(np.lexsort((keys, -found))[:OWN_CLASSES]):
        classes[at] = own
        sizes[own] += found[at]
        sizes[shared[at]] -= found[at] + 1
    if not len(keys):  # without words to learn from, a hash that no word has
        keys, found, classes = np.array([2**64 - 1], np.uint64), np.zeros(1, np.int64), np.full(1, -1, np.int16)
    return Vocabulary(keys, found, classes, sizes, n, v)


def features(contexts: np.ndarray) -> np.ndarray:
    """Weight rows of each context: bias, class before, class skipped to, hash of both."""
    before, skipped = contexts // (CLASSES + 1), contexts % (CLASSES + 1)
    pair = (mix(contexts.astype(np.uint64) + np.uint64(7)) % np.uint64(PAIRS)).astype(np.int64)
    return np.stack([np.zeros_like(before), 1 + before, CLASSES + 2 + skipped, 2 * CLASSES + 3 + pair], axis=1)


def class_log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    scores = weights[features(contexts)].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train_weights(observed: DataFrame) -> np.ndarray:
    """Fit the class softmax to ``context, class, n`` by gradient steps over all rows.

    Tasks work out the gradient and curvature of their contexts, and Spark sums them
    by weight row, so the driver receives two numbers per weight and step.
    """
    sc = observed.sparkSession.sparkContext
    rows = storage.write_table(observed.repartition(GRADIENT_TASKS, "context"), "contexts")
    shape = (2 * CLASSES + 3 + PAIRS, CLASSES)
    weights = np.zeros(shape, np.float32)
    for _ in range(STEPS):
        shared = sc.broadcast(weights.astype(np.float32))

        def gradient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            slope, curve = np.zeros(shape), np.zeros(shape)
            for batch in batches:
                contexts, at = np.unique(batch["context"].to_numpy(), return_inverse=True)
                seen = np.zeros((len(contexts), CLASSES))
                np.add.at(seen, (at, batch["class"].to_numpy()), batch["n"].to_numpy())
                expected = np.exp(class_log_probabilities(shared.value, contexts)) * seen.sum(axis=1, keepdims=True)
                for column in features(contexts).T:
                    np.add.at(slope, column, seen - expected)
                    np.add.at(curve, column, expected)
            used = np.flatnonzero(curve.any(axis=1))
            yield pd.DataFrame({"row": used.astype(np.int32), "both": [v.tobytes() for v in np.concatenate([slope[used], curve[used]], axis=1)]})

        def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for row, both in batch.itertuples(index=False):
                    sums[row] = sums.get(row, 0) + np.frombuffer(both)
            yield pd.DataFrame({"row": np.array(list(sums), np.int32), "both": [v.astype(np.float32).tobytes() for v in sums.values()]})

        parts = rows.mapInPandas(gradient, "row int, both binary").repartition(SUMMING_TASKS, "row").mapInPandas(total, "row int, both binary").toArrow()
        shared.unpersist()
        slope, curve = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
        for row, both in zip(parts["row"].to_pylist(), parts["both"]):
            slope[row], curve[row] = np.split(np.frombuffer(both.as_buffer(), np.float32), 2)
        weights += np.clip((slope - 0.1 * weights) / (curve + 1), -2, 2) / 4  # four features share each step
    return weights


def held_out():
    """True for the seventh of the documents that the model never learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def score_documents(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Per document: ``n_tokens, n_known, train_tokens, base_score, score``.

    ``base_score`` is the add-one unigram log10 probability, ``score`` the
    model's. Frequent words are scored in place; the counts of all others are
    joined by word. Null and empty texts hold the end token alone. Repeated rows
    return one row each.
    """
    sc = docs.sparkSession.sparkContext
    bound_batches(docs.sparkSession)
    counts = storage.write_table(_counted(learn_from, ["word", "shared"], lambda texts: tokens(texts)[:2]), "word-counts")
    vocabulary = build_vocabulary(counts)
    words = sc.broadcast(vocabulary)

    def context_classes(texts: list[str | None]) -> tuple[np.ndarray, ...]:
        hashes, shared, text = tokens(texts)
        classes = words.value.look_up(hashes, shared)[1]
        contexts = _contexts(classes, text)
        return contexts * CLASSES + classes, contexts, classes

    observed = _counted(learn_from, ["both", "context", "class"], context_classes).drop("both")
    weights = sc.broadcast(train_weights(observed).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        every = np.arange((CLASSES + 1) ** 2)
        of_class = np.concatenate([class_log_probabilities(weights.value, part) for part in np.array_split(every, 32)]) / np.log(10)
        of_class = (of_class - np.log10(known.class_sizes)).astype(np.float32)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in batches_of_texts(texts):
                hashes, shared, text = tokens(texts[part])
                n = part.stop - part.start
                found, classes = known.look_up(hashes, shared)
                given_class = of_class[_contexts(classes, text), classes]
                own = np.log10(found + 1.0)
                rare = found == 0
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.start, n), pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text[~rare], minlength=n)),
                    pa.array(np.bincount(text, own, n)), pa.array(np.bincount(text, given_class, n)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[rare].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_frequent", "own", "given_class", "rare"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_frequent long, own double, given_class double, rare array<long>"
    scored = docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    scored = storage.write_table(scored, "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_own"))
    own = F.col("own") + F.coalesce("rare_own", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(vocabulary.n).cast("long").alias("train_tokens"),
        (own - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.n + vocabulary.v + 1)))).alias("base_score"), (own + F.col("given_class")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the six sevenths that aren't held out."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, docs.where(~F.coalesce(held_out(), F.lit(False))))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
