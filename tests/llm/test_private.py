"""Private data against a plain scan, in rewritten forms and in very long texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from landlens.llm import private

# All addresses, numbers and keys in this file are made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def plain_scan(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                spans.append((kind, m.start(), m.end()))
    return spans


def card(rng):
    body = "".join(rng.choice("0123456789") for _ in range(15))
    return next(body + d for d in "0123456789" if luhn(body + d))


def datum(rng):
    ip = ".".join(str(rng.randrange(300)) for _ in range(4))
    return rng.choice([f"u{rng.randrange(99)}.x@mail{rng.randrange(9)}.example.com", ip, card(rng), f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}", "12", "@", "é😀"])


def long_text(count, seed=1):
    rng = random.Random(seed)
    return " ".join(f"word{datum(rng) if i % 7 == 0 else ' ' + datum(rng)}" for i in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    odd = [None, "", "a@b@c.d.e@f.g", "+1 2 3 4 5 6 7 8 1.2.3.4.5.6.7.8", "é😀 x@y.example\n+44 20 7946 0000", "1" * 5000, "." * 3000 + "@" * 3000]
    texts = odd + [long_text(n, n) for n in (1, 3, 20, 63, 64, 65, 200, 4500)]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, _certain string").drop("_certain")


def test_certain_spans_equal_a_plain_scan(docs):
    for row in private.find_private_spans(docs, []).collect():
        assert [tuple(s) for s in row["certain_spans"]] == plain_scan(row["text"] or ""), row["doc_id"]


def test_redaction_equals_a_plain_loop(docs):
    found = private.find_private_spans(docs, [])
    new = {r["doc_id"]: r["text"] for r in private.redact(found).collect()}
    for row in found.collect():
        out, at = "", 0
        for kind, start, end in sorted(row["private_spans"], key=lambda s: (s[1], s[2], s[0])):
            if start >= at:
                out += f"{row['text'][at:start]}<{kind}>"
            at = max(at, end)
        assert new[row["doc_id"]] == (None if row["text"] is None else out + row["text"][at:])


def test_other_forms_are_learnt_from_certain_ones(spark):
    rng = random.Random(2)
    plain = [f"some words user{i}@mail.example.com and 10.{i}.0.{i % 9}, then +1 (555) 555-{1000 + i}, {card(rng)} here" for i in range(200)]
    noise = [f"on 2024-01-{10 + i % 20} we sold {i} of 1,{100 + i} parts" for i in range(200)]
    other = [f"write to person{i} (at) mail.example.org today" for i in range(20)] + [f"call 1 555 555 {2000 + i} today" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(plain + noise + other)), "doc_id long, text string")
    found = private.find_private_spans(docs, private.accepted_codes(docs.where("doc_id < 400")))
    sizes = {r["doc_id"]: r["n"] for r in found.select("doc_id", F.size("private_spans").alias("n")).collect()}
    assert sum(sizes[i] > 0 for i in range(400, 440)) >= 36
    assert sum(sizes[i] > 0 for i in range(200, 400)) == 0


def test_secrets_are_redacted_and_kept_apart(spark):
    docs = spark.createDataFrame([(1, 'the token = "0b96a8c8d79c4a5085c9" of'), (2, "a token = none")], "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in private.redact(private.find_private_spans(docs, [])).collect()}
    assert rows == {1: 'the token = "<secret>" of', 2: "a token = none"}


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(count):
        text = " ".join(f"10.0.{i % 250}.{i % 199}" for i in range(count))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        row = private.redact(private.find_private_spans(docs, [1])).first()
        assert row["text"] == " ".join(["<ip>"] * count)
        return time.monotonic() - start

    seconds(100)
    short, long = seconds(20_000), seconds(80_000)
    assert long < 8 * short + 2


def test_an_empty_table_has_no_codes(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert private.accepted_codes(docs) == [] and private.find_private_spans(docs, []).count() == 0
