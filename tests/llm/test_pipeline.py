"""The pipeline's stages on odd rows: nothing that is clean may get lost."""

import random

import corpus_pipeline
from landlens.llm import decontamination

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def some_texts(count, words=80):
    rng = random.Random(11)
    return [" ".join(rng.choice(["alpha", "beta", "gamma", "delta", "rho", "tau", "chi"]) + str(rng.randrange(40)) for _ in range(words)) for _ in range(count)]


def test_one_row_of_each_class_stays_and_ids_may_be_missing(spark):
    a, b, c, d = some_texts(4)
    rows = [(1, a), (2, a), (None, b), (3, c), (3, c), (None, None), (4, None), (5, ""), (None, d + " more")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found in [sorted([(first, a), *[rows[i] for i in (2, 3, 5, 6, 7, 8)]], key=str) for first in (1, 2)]


def test_all_stages_run_on_a_small_corpus(spark, tmp_path):
    texts = some_texts(60)
    exam = some_texts(61)[60]
    # The address is made up for the test.
    texts[5] = f"{texts[5]} {exam} {texts[6]}"
    texts[7] = texts[7] + " write to someone@mail.example.com now"
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)] + [(99, texts[0], "en", "web", 1), (None, "", None, None, None)]
    labels = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", exam)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        if number == 3:
            by_id = {r["doc_id"]: r for r in docs.collect()}
            assert "<email>" in by_id[7]["text"] and "example" not in by_id[7]["text"]
            assert exam[:100] not in by_id[5]["text"] and by_id[5]["n_chars"] == len(by_id[5]["text"])
            assert decontamination.find_benchmark_text(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).where("size(hit_spans) > 0").count() == 0
    assert counts[:4] == [62, 61, 61, 61] and counts[4] == 61
    assert "sequence_id" in docs.columns
