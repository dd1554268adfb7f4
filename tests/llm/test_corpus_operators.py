"""Corpus operators on small odd rows against plain restatements."""

import random

import numpy as np
import pyarrow as pa
import pytest

from landlens.llm.components import components
from landlens.llm import decontamination, fingerprints, licences, neardup, private, suffixes

WORDS = [f"word{i}" for i in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(3)
    base = [random.choice(WORDS) for _ in range(200)]
    near = base[:100] + ["changed"] + base[101:]
    other = [random.choice(WORDS) for _ in range(200)]
    # The address and the numbers are made up for the test.
    mixed = "Mail a.b@mail.example.com or call +1 (555) 555-0100. Released under the MIT License."
    texts = [" ".join(base), " ".join(near), " ".join(other), " ".join(base), None, "", "", mixed, "aa " * 300]
    return spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string, licences string")


def test_suffix_array_sorts_suffixes():
    random.seed(4)
    for _ in range(500):
        text = bytes(random.choices(b"abc", k=random.randint(0, 40)))
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes_equal_a_plain_scan(docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = {}
    for doc, data in texts.items():
        for i in range(len(data) - 199):
            seen.setdefault(data[i:i + 200], []).append((doc, i))
    for row in suffixes.remove_repeats(docs).collect():
        data = texts[row["doc_id"]]
        gone = {at for i in range(len(data) - 199) if len(seen[data[i:i + 200]]) > 1 for at in range(i, i + 200)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert row["n_removed"] == len(gone)


def test_near_copies_share_a_class(docs):
    classes = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}


def test_signatures_estimate_similarity():
    one, other = np.arange(1000, dtype=np.uint32), np.arange(200, 1200, dtype=np.uint32)
    held = neardup.signatures(np.concatenate([one, other]), np.repeat([0, 1], 1000), np.ones(2000), 2, 4000)
    assert abs((held[0] == held[1]).mean() - 800 / 1200) < 0.04


def test_private_spans_and_licences(docs):
    rows = {r["doc_id"]: r for r in private.redact(private.find_private_spans(docs, [])).collect()}
    assert rows[7]["text"].startswith("Mail <email> or call <phone>. Released") and rows[4]["text"] is None
    found = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    assert found[7] == ["MIT"] and found[4] == [] and found[0] == []


def test_equal_texts_have_equal_fingerprints(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == 9 and rows[0]["fingerprint"] == rows[3]["fingerprint"]
    assert rows[5]["near_next"] == 1.0 and rows[0]["near_edited"] > 0.8


@pytest.mark.parametrize("range_rows", [1, 1000])
def test_each_text_meets_the_next_however_many_ranges(spark, range_rows):
    ids = random.Random(8).sample(range(-5000, 5000), 450)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    rows = fingerprints.with_next(docs, range_rows).where("not guest").select("doc_id", "next_text").collect()
    ids.sort()
    assert sorted(map(tuple, rows)) == [(i, f"text {after}") for i, after in zip(ids, [*ids[1:], ids[0]])]


def test_search_finds_exactly_the_fingerprints_within_the_radius(spark):
    random.seed(5)
    prints = [random.getrandbits(128) for _ in range(20)]
    prints += [p ^ sum(1 << i for i in random.sample(range(128), n)) for p in prints for n in (1, 4, 12, 16, 17, 18, 25)]
    table = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    found = [tuple(r) for r in fingerprints.within_radius(table.limit(20), table).collect()]
    near = {(f"{p:032x}", f"{q:032x}", (p ^ q).bit_count()) for p in prints[:20] for q in prints if (p ^ q).bit_count() <= 17}
    assert len(found) == len(near) and set(found) == near


def test_search_finds_texts_with_one_replaced_word(spark):
    random.seed(6)
    texts = []
    for _ in range(40):
        words = [random.choice(WORDS) for _ in range(250)]
        texts += [" ".join(words), " ".join([*words[:100], "replaced", *words[101:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    printed = fingerprints.compare_with_edits(docs).select("doc_id", "fingerprint").cache()
    found = {(r["query"], r["fingerprint"]) for r in fingerprints.within_radius(printed, printed).collect()}
    of = {r["doc_id"]: r["fingerprint"] for r in printed.collect()}
    assert sum((of[i], of[i + 1]) in found for i in range(0, 80, 2)) >= 39


def test_repeated_passages_do_not_part_similar_texts():
    random.seed(7)
    texts = []
    for _ in range(60):
        words = [random.choice(WORDS) for _ in range(400)]
        texts += [" ".join(words), " ".join(words[:180] * 100 + words[:360] + [random.choice(WORDS) for _ in range(40)])]
    batch = pa.RecordBatch.from_pydict({"copies": [bytes([i]) for i in range(120)], "text": texts})
    bands = {row["copies"][0]: set(row["bands"]) for row in pa.Table.from_batches(neardup._signed([batch])).to_pylist()}
    assert all(bands[i] & bands[i + 1] for i in range(0, 120, 2))


def plain_classes(texts):
    """The smallest index of each text's class, by comparing all texts."""
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    names = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if one and common >= 0.8 * (len(one) + len(sets[j]) - common) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    return names


def test_classes_equal_a_comparison_of_all_texts(spark):
    random.seed(8)
    texts = []
    for length, copies in ((150, 350), (80, 60), (20, 20), (4, 5)):
        base = [random.choice(WORDS) for _ in range(length)]
        for _ in range(copies):
            edited = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 3, 5])):
                edited[random.randrange(length)] = random.choice(WORDS)
            texts.append(" ".join(edited))
    texts += [" ".join(random.choice(WORDS) for _ in range(n)) for n in range(60)] + [" ".join(WORDS * 70)]
    random.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs.repartition(6)).collect()}
    plain = plain_classes(texts)
    assert np.mean([found[i] == name for i, name in enumerate(plain)]) > 0.95
    for class_id in set(found.values()):  # texts of different classes never meet
        assert len({plain[i] for i in found if found[i] == class_id}) == 1


def test_similar_texts_meet_in_bands_crowded_by_less_similar_ones(spark):
    random.seed(9)
    base = [random.choice(WORDS) for _ in range(400)]
    texts = []
    for _ in range(150):
        one = list(base)
        for at in random.sample(range(400), 6):
            one[at] = random.choice(WORDS)
        other = list(one)
        for at in random.sample(range(400), 7):
            other[at] = random.choice(WORDS)
        texts += [" ".join(one), " ".join(other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(300)] == plain_classes(texts)


@pytest.mark.parametrize("block_shingles", [60_000, 1_000_000])
def test_less_similar_texts_beside_a_large_group_cost_few_rows(spark, monkeypatch, block_shingles):
    random.seed(10)
    base = [random.choice(WORDS) for _ in range(400)]
    texts = []
    for edits in [1] * 600 + [11] * 200:
        edited = list(base)
        for at in random.sample(range(5, 395, 5), edits):
            edited[at] = f"new{random.randrange(10**6)}"
        texts.append(" ".join(edited))
    rows, write_table = [], neardup.storage.write_table

    def counted(df, name):
        table = write_table(df, name)
        rows.append(table.count())
        return table

    monkeypatch.setattr(neardup.storage, "write_table", counted)
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block_shingles, raising=False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(800)] == [0] * 600 + list(range(600, 800))
    assert max(rows) <= len(texts) * neardup.BANDS * (neardup.LOOK_BACK + 1)


def test_components_join_the_links_of_a_dense_group_once(spark, monkeypatch):
    rng = np.random.default_rng(4)
    names = (rng.permutation(300) + 10).tolist()
    ring = [(names[at], names[(at + step) % 300]) for at in range(300) for step in range(1, 11)]
    chain = [(at, at + 1) for at in range(1000, 1040)]
    links = spark.createDataFrame(ring + chain + [(1, 5)], "a long, b long")
    joined, join = [], type(links).join

    def counted(self, *args, **kwargs):
        found = join(self, *args, **kwargs)
        joined.append(found.count())
        return found

    monkeypatch.setattr(type(links), "join", counted)
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {name: 10 for name in names} | {at: 1000 for at in range(1000, 1041)} | {1: 1, 5: 1}
    assert sum(joined) <= 4 * len(ring)


def test_links_between_components_equal_a_comparison_of_all_sets():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(24, rng.integers(12, 24), replace=False)).astype(np.int32) for _ in range(60)]
    table = pa.table({
        "copies": pa.array([bytes([i]) for i in range(60)]), "component": pa.array([bytes([i // 2 * 2]) for i in range(60)]),
        "shingles": pa.array(sets, pa.list_(pa.int32())), "asking": [i >= 20 for i in range(60)]})
    links = [(r["one"][0], r["other"][0]) for r in neardup._links_apart(table).to_pylist()]
    similar = [(i, j) for i in range(20, 60) for j in range(20)
               if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))]
    assert similar and set(links) <= set(similar)

    def joined(pairs):
        names = [i // 2 * 2 for i in range(60)]
        for i, j in pairs:
            low, high = sorted((names[i], names[j]))
            names = [low if n == high else n for n in names]
        return names

    assert joined(links) == joined(similar)
    assert len(links) == 30 - len(set(joined(similar)))


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert neardup.near_duplicates(docs).count() == 0


def test_a_symbol_beyond_the_indexed_ones_is_unknown():
    text = np.array([3, 15, 4, 0, 15, 2])
    low, high = decontamination.FMIndex(text).search(np.array([[15, 16], [3, 15], [2, 17]]))
    assert (high - low).tolist() == [0, 1, 0]
