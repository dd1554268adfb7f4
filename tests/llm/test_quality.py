"""The quality network on texts that the tests make up."""

import random

import numpy as np
import pytest

from landlens.llm import quality


def made_up(good, rng, words=60):
    text = [rng.choice(["lorem", "ipsum", "dolor", "sit", "amet", "elit", "sed"]) for _ in range(words)]
    return " ".join(text) if good else "&&& ".join(text).upper()


def test_chunks_cover_every_byte_and_overlap():
    for size in (0, 1, 255, 256, 257, 496, 497, 5000):
        data = bytes(random.Random(size).randrange(1, 256) for _ in range(size))
        rows = quality.chunks(data)
        joined = rows[0].tobytes() + b"".join(row[quality.CHUNK - quality.STEP:].tobytes() for row in rows[1:])
        assert joined.rstrip(b"\0") == data and len(joined) - size < quality.STEP or size < quality.CHUNK
    assert len(quality.spread_chunks("x" * 1_000_000)) == quality.SAMPLE_CHUNKS * quality.CHUNK


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    model = quality.fit([], [])
    for part in model.parts():
        part += rng.normal(0, 0.3, part.shape).astype(np.float32)
    docs, y = [rng.integers(0, 256, (n, quality.CHUNK)).astype(np.uint8) for n in (1, 3)], np.array([1, 0], np.float32)

    def loss():
        # The texts are decoded byte by byte, so chunks are scored as they are.
        pooled = [np.maximum(model.responses(d).max(axis=1) + model.filter_bias, 0) for d in docs]
        features = np.stack([np.maximum(p @ model.hidden + model.hidden_bias, 0).mean(axis=0) for p in pooled])
        p = 1 / (1 + np.exp(-(features @ model.out + model.bias).astype(float)))
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    for part, slope in list(zip(model.parts(), quality._gradients(model, docs, y)))[1:5]:
        at = np.unravel_index(np.abs(slope).argmax(), part.shape)
        held = part[at]
        part[at] = held + 0.01
        above = loss()
        part[at] = held - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(slope[at], rel=0.1, abs=1e-3)
        part[at] = held


def test_junk_is_told_from_prose_it_was_not_trained_on(spark):
    rng = random.Random(2)
    rows = [(i, made_up(i % 3 > 0, rng, rng.choice([20, 60, 3000 if i % 50 == 0 else 90]))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "x"), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(901, None)], "doc_id long, quality int")
    model = quality.fit_on_labels(docs, labels)
    judged = quality.score_quality(docs, model, "score").withColumn("held_out", quality.held_out()).collect()
    assert len(judged) == 404 and all(0 <= r["score"] <= 1 for r in judged)
    unseen = [r for r in judged if r["held_out"] and r["doc_id"] < 400]
    assert len(unseen) > 50 and np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 3 > 0) for r in unseen]) > 0.95


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = quality.fit_on_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in quality.score_quality(docs, model, "score").collect()] == [0.5, 0.5]
    assert quality.score_quality(docs.limit(0), model).count() == 0
