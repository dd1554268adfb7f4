"""Phrase counts against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np

from landlens.llm import collocations


def plainly(rows, min_count, reported):
    counts, sizes, out = {}, Counter(), []
    for text, lang in rows:
        lang, lowered = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= of[p[i:i + k]]}
        ranked = []
        for phrase, a in often.items():
            if phrase not in inside:
                halves = [(of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * sizes[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(halves))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def some_rows():
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "é", "a-b", "<x>", "the"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", " "]) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, "und"])) for _ in range(80)]
    return rows + [(None, "en"), ("", None), ("one two three four five six " * 9, "en"), rows[3], rows[3]]


def test_phrases_equal_a_plain_count(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, score int")
    for min_count, reported in ((3, 1000), (8, 4)):
        found = sorted(tuple(r) for r in collocations.top_collocations(docs, reported, min_count).collect())
        assert found == plainly(rows, min_count, reported)
    assert collocations.top_collocations(docs.limit(0)).count() == 0


def test_long_texts_and_full_filters_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 1000)
    rows = some_rows() + [("red green blue " * 4000, "en"), ("no-end " * 3000 + "\n", "en")]
    texts, seeds = [r[0] for r in rows], np.zeros(len(rows), np.uint64)
    codes, _, text, words = (np.concatenate(c) for c in zip(*collocations.coded_words(texts, seeds, 0)))
    lowered = [[w for w in re.split("[ \t.,;:!?\n-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] for t in texts]
    assert words.tolist() == [w for t in lowered for w in t]
    assert text.tolist() == [i for i, t in enumerate(lowered) for _ in t]
    assert len(set(codes.tolist())) == len(set(words.tolist()))


def test_filters_restore_and_merge_their_phrases():
    rng = np.random.default_rng(3)
    phrases = rng.integers(1, 2**64, (500, 5), dtype=np.uint64)
    phrases[::2, 3:] = 0
    assert (collocations.restore(collocations.permute(phrases)) == phrases).all()
    drawn = phrases[rng.integers(0, 500, 9000)]
    parts = [collocations.QuotientFilter(collocations.permute(d), np.ones(len(d), np.int64)) for d in np.array_split(drawn, 7)]
    for bits in (0, 3, 8):
        by_range = {}
        for part in parts:
            for number, data in part.packed(bits):
                by_range.setdefault(number, []).append(collocations.QuotientFilter.unpacked(number, data, bits, 5))
        found = Counter()
        for filters in by_range.values():
            merged = collocations.QuotientFilter.merged(filters)
            found.update({tuple(p): int(n) for p, n in zip(collocations.restore(merged.numbers).tolist(), merged.counts)})
        assert found == Counter(map(tuple, drawn.tolist()))


def test_phrases_with_the_same_leading_number_stay_apart():
    numbers = np.array([[7, 1], [7, 2], [7, 1], [5, 0]], np.uint64)
    held = collocations.QuotientFilter(numbers, np.ones(4, np.int64))
    assert held.numbers.tolist() == [[5, 0], [7, 1], [7, 2]] and held.counts.tolist() == [1, 2, 1]


def test_colliding_codes_are_replaced(spark, monkeypatch):
    rows = [("a b a b", "en", 5), ("a b", "en", 5)]
    texts = spark.createDataFrame(rows, "text string, lang string, seed long")
    once = collocations._count_words

    def colliding(texts, salt):
        words = once(texts, salt)
        return words.withColumn("code", words["code"] * 0) if salt == 0 else words

    monkeypatch.setattr(collocations, "_count_words", colliding)
    words, salt = collocations.count_words(texts, 2)
    assert salt == 1 and {r["word"]: r["n"] for r in words.collect()} == {"a": 3, "b": 3}
