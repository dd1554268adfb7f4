"""Text quality by a small convolutional network over bytes, in numpy.

The whole text is cut into overlapping chunks. Learned filters slide over the
bytes of each chunk, the strongest response of each filter is kept (max-pooling),
one hidden layer turns these into chunk features, and their mean over all chunks
gives one probability. Nothing is tokenised, so symbol runs, shouting or
repeated words in any language count alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.hashing import utf8
from landlens.sources import tables

CHUNK = 256
#: Chunks overlap by more than a filter's width, so no pattern is missed at a border.
STEP = CHUNK - 16
WIDTH = 6
FILTERS = 16
HIDDEN = 8
#: Labelled documents of each class that training takes at most.
SAMPLE_DOCS = 2000
#: Chunks of one document that training takes at most, spread evenly over the whole text.
SAMPLE_CHUNKS = 12
EPOCHS = 8
BATCH_DOCS = 32
GOOD_FROM = 0.7
#: Bytes that are scored at once.
BLOCK = 1 << 19


def chunks(data: bytes) -> np.ndarray:
    """The overlapping chunks of a text, one per row; the last is filled with zeros."""
    count = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def spread_chunks(text: str | None) -> bytes:
    """At most ``SAMPLE_CHUNKS`` chunks from all over a text, one after the other."""
    all_chunks = chunks(utf8(text))
    return all_chunks[np.unique(np.linspace(0, len(all_chunks) - 1, SAMPLE_CHUNKS).astype(int))].tobytes()


@dataclass
class QualityModel:
    """``filters[i, b]`` is what byte ``b`` adds to each filter at its ``i``-th place."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.bias]

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's response at each place of each chunk."""
        span = CHUNK - WIDTH + 1
        total = np.take(self.filters[0], rows[:, :span], axis=0)
        for place in range(1, WIDTH):
            total += np.take(self.filters[place], rows[:, place:place + span], axis=0)
        return total

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of good quality for each text."""
        pairs = np.arange(1 << 16)
        joined = [self.filters[i][pairs & 255] + self.filters[i + 1][pairs >> 8] for i in range(0, WIDTH, 2)]
        scores, held, counts = [], [], []

        def flush() -> None:
            pooled = np.concatenate(held) @ self.hidden + self.hidden_bias
            sums = np.add.reduceat(np.maximum(pooled, 0), np.cumsum([0, *counts[:-1]]), axis=0)
            scores.append(1 / (1 + np.exp(-(sums / np.array(counts)[:, None] @ self.out + self.bias))))
            held.clear()
            counts.clear()

        for text in texts:
            rows = chunks(utf8(text))
            counts.append(len(rows))
            for start in range(0, len(rows), BLOCK // CHUNK):
                held.append(self._pooled(rows[start:start + BLOCK // CHUNK], joined))
            if len(held) >= 1024:
                flush()
        if held:
            flush()
        return np.concatenate(scores).astype(float) if scores else np.zeros(0)

    def _pooled(self, rows: np.ndarray, joined: list[np.ndarray]) -> np.ndarray:
        """The strongest response of each filter, two neighbouring bytes looked up at a time."""
        span = CHUNK - WIDTH + 1
        pairs = rows[:, :-1].astype(np.int32) | (rows[:, 1:].astype(np.int32) << 8)
        total = np.take(joined[0], pairs[:, :span], axis=0)
        for i in range(1, WIDTH // 2):
            total += np.take(joined[i], pairs[:, 2 * i:2 * i + span], axis=0)
        return np.maximum(total.max(axis=1) + self.filter_bias, 0)


def fit(sampled: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Train by Adam steps on documents given as joined chunks.

    Without examples of both classes there is nothing to tell apart, and every text
    gets the share of good ones.
    """
    random = np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    rate = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    model = QualityModel(*[a.astype(np.float32) for a in (
        random.normal(0, 0.3, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.4, (FILTERS, HIDDEN)),
        np.full(HIDDEN, 0.1), random.normal(0, 0.4, HIDDEN), np.array(np.log(rate / (1 - rate))))])
    if not len(y) or y.min() == y.max():
        model.out[:] = 0
        return model
    parts = model.parts()
    slopes, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    rows = [np.frombuffer(s, np.uint8).reshape(-1, CHUNK) for s in sampled]
    for epoch in range(epochs):
        order = random.permutation(len(y))
        for start in range(0, len(order), BATCH_DOCS):
            batch = order[start:start + BATCH_DOCS]
            step += 1
            speed = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, m, v in zip(parts, _gradients(model, [rows[i] for i in batch], y[batch]), slopes, squares):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= speed * m / (np.sqrt(v) + 1e-8)
    return model


def _gradients(model: QualityModel, docs: list[np.ndarray], y: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log loss; only the place where a filter responded most passes them on."""
    rows, counts = np.concatenate(docs), np.array([len(d) for d in docs])
    doc, share = np.repeat(np.arange(len(docs)), counts), np.repeat(1 / counts, counts)[:, None].astype(np.float32)
    total = model.responses(rows)
    at = total.argmax(axis=1)
    best = np.take_along_axis(total, at[:, None, :], axis=1)[:, 0] + model.filter_bias
    pooled = np.maximum(best, 0)
    inner = pooled @ model.hidden + model.hidden_bias
    features = np.zeros((len(docs), HIDDEN), np.float32)
    np.add.at(features, doc, np.maximum(inner, 0) * share)
    wrong = (1 / (1 + np.exp(-(features @ model.out + model.bias))) - y) / len(y)
    to_inner = (wrong[doc, None] * model.out) * share * (inner > 0)
    to_best = to_inner @ model.hidden.T * (best > 0)
    filters = np.zeros_like(model.filters)
    chunk, number = np.arange(len(rows))[:, None], np.arange(FILTERS)[None, :]
    for place in range(WIDTH):
        np.add.at(filters[place], (rows[chunk, at + place], number), to_best)
    return [filters, to_best.sum(axis=0), pooled.T @ to_inner, to_inner.sum(axis=0), features.T @ wrong, wrong.sum()]


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of the labelled documents that aren't held out.

    At most ``SAMPLE_DOCS`` documents of each class take part, each with at most
    ``SAMPLE_CHUNKS`` chunks of its whole text, so the sample has a fixed bound.
    """
    known = labels.where("quality in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = known.where("quality = 1").limit(SAMPLE_DOCS).union(known.where("quality = 0").limit(SAMPLE_DOCS))

    @F.pandas_udf("binary")
    def spread(texts: pd.Series) -> pd.Series:
        return texts.map(spread_chunks)

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", spread("text").alias("chunks")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["chunks"]))
    return fit([bytes(r["chunks"]) for r in rows], [r["quality"] for r in rows])


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """Add the probability (0 to 1) that a text is of good quality.

    Null and empty texts score as a chunk without bytes. Every row returns, repeated
    ones too; a column of the same name is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype=float)

    return docs.withColumn(column, score("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a quarter of the labels held out for judging the scores."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, tables.read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
