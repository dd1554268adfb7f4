"""The language model's counts, base scores and probabilities against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from landlens.llm import languagemodel

TEXTS = ["the cat sat on the mat", "The dog\tsat  on the\nlog", "a cat and a dog", "", None, "é É x", "the " * 3000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def plain_tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowered), None]  # None ends the text


def test_counts_and_base_scores_equal_a_plain_version(spark):
    docs = frame(spark, [*TEXTS, "never seen before the"])
    counts = Counter(token for text in TEXTS for token in plain_tokens(text))
    n, v = sum(counts.values()), len(counts)
    for row in languagemodel.score_documents(docs, docs.where("doc_id < 7")).collect():
        tokens = plain_tokens([*TEXTS, "never seen before the"][row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n * 1.0 + v + 1)) for t in tokens))
        assert row["score"] < 0


def test_learnt_order_scores_above_a_shuffled_one(spark):
    learnt = ["one two three four five six"] * 60 + ["six one four two five three"]
    scores = {r["doc_id"]: r["score"] for r in languagemodel.score_documents(frame(spark, learnt), frame(spark, learnt[:60])).collect()}
    assert scores[0] > scores[60] + 1


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(2).normal(size=(2 * languagemodel.CLASSES + 3 + languagemodel.PAIRS, languagemodel.CLASSES))
    log = languagemodel.class_log_probabilities(weights, np.arange(0, 16_000, 37))
    assert np.exp(log).sum(axis=1) == pytest.approx(1)


def test_words_of_all_classes_and_one_unseen_word_each_sum_to_one(spark):
    docs = frame(spark, TEXTS)
    counts = languagemodel._counted(docs, ["word", "shared"], lambda texts: languagemodel.tokens(texts)[:2])
    vocabulary = languagemodel.build_vocabulary(counts)
    rows = counts.toPandas()
    found, classes = vocabulary.look_up(rows["word"].to_numpy().view(np.uint64), rows["shared"].to_numpy())
    held = np.bincount(classes, found + 1, languagemodel.CLASSES) / vocabulary.class_sizes
    assert (held <= 1 + 1e-9).all() and (found == rows["n"]).all()


def test_empty_tables_and_nothing_to_learn_from(spark):
    docs = frame(spark, TEXTS)
    assert languagemodel.score_documents(docs.limit(0), docs.limit(0)).count() == 0
    rows = languagemodel.score_documents(docs, docs.limit(0)).collect()
    assert len(rows) == 7 and all(r["n_known"] == 0 and r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in rows)
