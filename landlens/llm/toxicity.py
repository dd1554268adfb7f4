"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Each word becomes a 16-byte code, so a window of text shrinks by the codes its
dictionary knows, and the difference between both compressed lengths measures
which kind of text the window resembles. A calibrated logistic curve turns a
document's window differences into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.hashing import LETTERS_AND_DIGITS, batches_of_texts, hashed_words, mix
from landlens.sources import tables

WINDOW_WORDS = 16
DICTIONARY_BYTES = 16_000
#: Labelled documents of each class that training takes at most, and their longest text.
SAMPLE_DOCS = 3000
SAMPLE_CHARS = 50_000
#: A word is typical of a class that uses it in so many times more of its documents.
TYPICAL_RATIO = 12
TOXIC_FROM = 0.7


def _codes(texts: list[str | None]) -> list[np.ndarray]:
    hashes, counts = hashed_words(texts, LETTERS_AND_DIGITS)
    both = np.stack([hashes, mix(hashes ^ np.uint64(77))], axis=1)
    return np.split(both, np.cumsum(counts)[:-1])


def _typical(own: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Words in a noticeable share of one class's documents and few of the other's."""
    if not own:
        return np.zeros(0, np.uint64)
    words, n = np.unique(np.concatenate([np.unique(c[:, 0]) for c in own]), return_counts=True)
    seen, m = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.unique(c[:, 0]) for c in other]]), return_counts=True)
    at = np.minimum(np.searchsorted(seen, words), max(0, len(seen) - 1))
    elsewhere = np.where(seen[at] == words, m[at], 0) if len(seen) else np.zeros(len(words))
    common = n >= max(2, len(own) / 100)
    return words[common & (n / len(own) > TYPICAL_RATIO * (elsewhere + 1) / (len(other) + 1))]


def _dictionary(own: list[np.ndarray], words: np.ndarray) -> bytes:
    """The codes of the class's typical words, the most widespread last, where matches are cheapest."""
    seen = [c[np.unique(c[:, 0], return_index=True)[1]] for c in own]
    codes, n = np.unique(np.concatenate([c[np.isin(c[:, 0], words)] for c in seen]), axis=0, return_counts=True)
    return codes[np.argsort(n, kind="stable")].tobytes()[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, the largest window difference, their sum, and their sum per word, in words."""
        import zstandard

        toxic, ordinary = (
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d or b"-", dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False, write_dict_id=False)
            for d in (self.toxic, self.ordinary))
        rows = []
        for part in batches_of_texts(texts):
            for codes in _codes(texts[part]):
                windows = [codes[i:i + WINDOW_WORDS].tobytes() for i in range(0, max(1, len(codes)), WINDOW_WORDS)]
                near = [(len(ordinary.compress(w)) - len(toxic.compress(w))) / 16 for w in windows] if len(codes) else [0.0]
                rows.append((1.0, min(max(near), 4), np.log1p(max(0, sum(near))), min(100 * sum(near) / max(1, len(codes)), 5)))
        return np.array(rows).reshape(-1, 4)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ np.array(self.weights)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return w


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train both dictionaries on one half of the texts and calibrate the score on the other.

    With no toxic or no ordinary text there is nothing to tell apart, and every
    text gets the share of toxic labels as its score.
    """
    y = np.array(toxic, float)
    if not len(y) or y.min() == y.max():
        rate = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel(b"", b"", (float(np.log(rate / (1 - rate))), 0.0, 0.0, 0.0))
    codes = _codes(texts)
    learn = np.arange(len(y)) % 2 == 0
    if len(set(y[learn])) < 2 or len(set(y[~learn])) < 2:
        learn[:] = True
    own = [[c for c, k, used in zip(codes, y, learn) if used and k == kind] for kind in (1, 0)]
    model = ToxicityModel(_dictionary(own[0], _typical(own[0], own[1])), _dictionary(own[1], _typical(own[1], own[0])))
    judged = ~learn if not learn.all() else learn
    weights = _logistic(model.features([t for t, used in zip(texts, judged) if used]), y[judged])
    return ToxicityModel(model.toxic, model.ordinary, tuple(map(float, weights)))


def held_out(doc_id="doc_id"):
    """True for the third of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that aren't held out."""
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
    sample = known.where("toxic = 1").limit(SAMPLE_DOCS).union(known.where("toxic = 0").limit(SAMPLE_DOCS))
    texts = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARS).select("doc_id", "text")
    rows = sorted(texts.join(F.broadcast(sample), "doc_id").collect(), key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["doc_id"]))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that a text is toxic; null and empty texts get that of no evidence."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype=float)

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a third of the labels held out for judging the scores."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, tables.read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
