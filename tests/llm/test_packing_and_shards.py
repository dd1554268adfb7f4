"""Packing, sharding, benchmark search and toxicity against plain restatements."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from landlens.llm import decontamination, packing, sharding, toxicity

ODD_TEXTS = [None, "", " ", "a", "été À la Über 漢字 word", "x" * 5000, "one two three " * 400, "one two three " * 400, "<|endoftext|> ends"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", "clash", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, shard string, n_words int")


def test_differencing_keeps_parts_close():
    random.seed(1)
    sizes = [random.randint(1, 5000) for _ in range(900)] + [90_000]
    parts = Counter()
    for size, part in zip(sizes, sharding.difference(sizes, 8)):
        parts[part] += size
    assert len(parts) == 8 and max(parts.values()) - min(parts.values()) <= 2
    assert sharding.difference([], 3) == []


def test_shards_keep_copies_together_and_slots_gapless(spark, sf01, odd_docs):
    for docs in (spark.read.parquet(sf01 + "/documents.parquet"), odd_docs, odd_docs.limit(0)):
        rows = sharding.assign_shards(docs, 8).collect()
        texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(map(str, texts))
        together, slots = defaultdict(set), defaultdict(list)
        for r in rows:
            data = texts[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
            together[data].add(r["shard"])
            slots[r["shard"]].append(r["slot"])
        assert all(len(s) == 1 for s in together.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def _place(histogram, capacity):
    fill, ranks = defaultdict(list), defaultdict(int)
    for length, first, n, sequence, offset in packing.plan_sequences(histogram, capacity):
        assert first == ranks[length]
        ranks[length] += n
        for i in range(n):
            fill[sequence + i].append((offset, length))
    assert dict(ranks) == {k: v for k, v in histogram.items() if v}
    for parts in fill.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(fill)


def test_plan_fills_sequences_almost_fully():
    random.seed(2)
    lengths = Counter(random.randint(1, 1024) for _ in range(30_000))
    least = -(-sum(k * v for k, v in lengths.items()) // 1024)
    assert _place(lengths, 1024) <= 1.01 * least
    assert _place({}, 1024) == 0 and _place({1024: 3}, 1024) == 3 and _place({600: 5}, 1024) == 5
    assert _place({512: 4, 1: 1, 341: 3}, 1024) == 3  # 3072 tokens fill three sequences exactly
    assert _place({1: 10}, 1024) == 1


def test_packed_ids_come_back_in_order(spark, odd_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(packing.tokenize(odd_docs.where("doc_id is not null"), packing.tokenizer_path()))
    whole = defaultdict(dict)
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] <= 1024
        whole[r["doc_id"]][r["start"]] = ids.tolist()
    for doc_id, text in enumerate(ODD_TEXTS):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((whole[doc_id][s] for s in sorted(whole[doc_id])), []) == expected
    stored = packing.sequences(packed).collect()
    assert all(len(r["ids"]) == 4 * r["length"] for r in stored)
    assert packing.pack(packing.tokenize(odd_docs.limit(0), packing.tokenizer_path())).count() == 0


def test_long_texts_tokenise_the_same_in_blocks(monkeypatch):
    text = "Some words,  and\n\n spaces 123 " * 40
    whole = packing.token_ids(text, packing.tokenizer_path())
    monkeypatch.setattr(packing, "TEXT_BLOCK", 17)
    assert packing.token_ids(text, packing.tokenizer_path()).tolist() == whole.tolist()


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _benchmark_by_scan(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        yield doc_id, (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())


def test_benchmark_overlap_equals_a_plain_scan(spark, sf01):
    docs = [(r[0], r[1]) for r in spark.read.parquet(sf01 + "/documents.parquet").select("doc_id", "text").collect()]
    items = [(r[0], r[1]) for r in spark.read.parquet(sf01 + "/benchmark.parquet").select("item_id", "text").collect()]
    expected = dict(_benchmark_by_scan(docs, items))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in decontamination.benchmark_overlap(spark, sf01).collect()}
    assert got == expected and any(v[1] for v in got.values())


def test_benchmark_words_are_cut_and_short_items_count(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 3)  # several blocks
    items = spark.createDataFrame([(1, "Two three"), (2, None), (3, ""), (4, "word"), (5, "absent thing")], "item_id long, text string")
    found = decontamination.find_benchmark_text(odd_docs, items)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[4]["hit_items"] == ["4"] and rows[6]["hit_items"] == ["1"] and len(rows[6]["hit_spans"]) == 400
    assert rows[0]["n_words"] == 0 and rows[0]["shard"] == "clash"
    texts = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_text(odd_docs, items).collect()}
    assert texts[4] == "été À la Über 漢字 " and texts[0] is None and _words(texts[6]) == ["one"] * 400
    assert decontamination.find_benchmark_text(odd_docs, items.limit(0)).where("size(hit_spans) > 0").count() == 0


def test_toxicity_on_held_out_labels(spark, sf01):
    data = os.path.join(os.path.dirname(sf01), "sf0.1")
    scored = toxicity.document_toxicity(spark, data).join(spark.read.parquet(data + "/labels.parquet"), "doc_id").where("held_out")
    rows = scored.select("score", "toxic", "predicted").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows) / len(rows)
    caught = np.mean([r["predicted"] for r in rows if r["toxic"]])
    false = np.mean([r["predicted"] for r in rows if not r["toxic"]])
    print(right, caught, false)
    assert right > 0.97 and caught > 0.85 and false < 0.01


def test_toxicity_without_labels_scores_every_row(spark, odd_docs):
    model = toxicity.fit([], [])
    rows = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(rows) == 10 and all(0 <= r["toxicity"] <= 0.01 for r in rows)
