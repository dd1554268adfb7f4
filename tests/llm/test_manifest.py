"""The manifest against a plain restatement, on rows with nulls, copies and clashing names."""

import hashlib

from pyspark.sql import functions as F

from landlens.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def path_of(levels, at):
    path = []
    for level in levels[:-1]:
        first = at // 16 * 16
        path.append(("".join(level[first:at]), "".join(level[at + 1:first + 16])))
        at //= 16
    return path


def test_paths_equal_a_plain_tree(spark):
    sources = ["b"] * 300 + ["é"] * 17 + [None] * 16 + ["a"] + ["z"] * 2
    rows = [(i if i != 5 else None, s, f"text {i % 290}", "kept", "kept") for i, s in enumerate(sources)]
    rows += [rows[7], rows[7]]  # repeated rows, each with a place of its own
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, place string, root string")
    leaves = table.repartition(5).withColumn("leaf", merkle.leaf_digest("doc_id", "text"))
    proved = merkle.manifest(leaves).withColumn("folded", merkle.folded_root("leaf")).collect()
    assert len(proved) == len(rows) and proved[0]["place"] == "kept"

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {}
    for doc, source, text, *_ in rows:
        key = (doc is not None, doc or 0, sha(value(doc) + value(text)))
        trees.setdefault((source is not None, (source or "").encode()), []).append(key)
    names = sorted(trees)
    built = [levels_of([leaf for _, _, leaf in sorted(trees[n])]) for n in names]
    top = levels_of([levels[-1][0] for levels in built])
    expected = []
    for number, name in enumerate(names):
        for at, (_, _, leaf) in enumerate(sorted(trees[name])):
            expected.append((leaf, built[number][-1][0], top[-1][0], path_of(built[number], at) + path_of(top, number)))
    found = [(r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in proved]
    assert sorted(found) == sorted(expected)
    assert all(r["folded"] == r["root"] for r in proved)


def test_a_changed_row_fails_and_single_rows_and_empty_tables_work(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "doc_id long, source string, text string")
    proved = merkle.manifest(table.withColumn("leaf", merkle.leaf_digest("doc_id", "text")))
    forged = proved.select((merkle.folded_root(merkle.leaf_digest("doc_id", F.upper("text"))) == F.col("root")).alias("ok")).collect()
    assert [r["ok"] for r in forged] == [False, False]
    single = merkle.manifest(table.where("doc_id = 1").withColumn("leaf", merkle.leaf_digest("doc_id"))).first()
    assert single["root"] == single["subroot"] == single["leaf"] == sha("1:1") and single["path"] == []
    assert merkle.manifest(table.limit(0).withColumn("leaf", F.lit("x"))).count() == 0
