"""SimHash fingerprints of documents, with SQL expressions only.

Each pair of neighbouring words hashes to 128 signed votes; the sign of each
vote's sum is one bit of the fingerprint. Texts that share words in order get
close fingerprints. Two votes travel in one 64-bit sum, so a document's votes
are 64 partial aggregates. Fingerprints within a Hamming radius are found by
their blocks: two such fingerprints nearly agree in one, so a query looks up
every value that its own blocks can have there.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.sources import storage, tables

BITS = 128
#: One replaced word moves 5 bits on average and at most 15 in 99 of 100 texts (median length 252 words);
#: replacing 2 % of the words moves 11 and at most 17 in 95 of 100. Unrelated texts are some 60 bits apart.
RADIUS = 17
#: Blocks of a fingerprint, of 20 or 24 bits. Within the radius, one block differs in RADIUS // BLOCKS bits at most.
BLOCKS = 6
#: The next document is looked up in ranges of ids: at least so many, and with about ``RANGE_ROWS`` documents each at most.
RANGES = 200
RANGE_ROWS = 250_000
#: Words are runs of letters, digits and non-ASCII characters.
WORD_BREAK = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def terms(text: Column) -> Column:
    """Pairs of neighbouring words, with a null after the last word, so that every text has a term."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK)
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.size(words)).alias("next"))


def votes(word: Column, following: Column) -> list[Column]:
    """Aggregates that sum the votes of all terms: bit i in the low, bit i + 32 in the high half of each sum."""
    out = []
    for seed in range(BITS // 64):
        bits = F.xxhash64(F.lit(seed), word, following)
        for i in range(32):
            both = F.shiftrightunsigned(bits, i).bitwiseAND(F.lit((1 << 32) + 1))
            out.append(F.sum(both).alias(f"v{seed}_{i}"))
    return out


def fingerprint(n_terms: Column) -> Column:
    """The hexadecimal fingerprint from the columns of ``votes`` and the number of terms."""
    parts = []
    for seed in range(BITS // 64):
        totals = F.array(*[F.col(f"v{seed}_{i}") for i in reversed(range(32))])
        ones = F.concat(F.transform(totals, lambda t: F.shiftrightunsigned(t, 32)), F.transform(totals, lambda t: t.bitwiseAND(F.lit((1 << 32) - 1))))
        value = F.aggregate(
            ones, F.lit(0).cast("long"), lambda done, n: F.shiftleft(done, 1).bitwiseOR(F.when(2 * n > n_terms, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))))
        parts.append(F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.concat(*parts))


def differing_bits(one: Column, other: Column) -> Column:
    return sum(
        F.bit_count(F.conv(F.substring(one, at, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(other, at, 8), 16, 10).cast("long")))
        for at in range(1, BITS // 4, 8))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about a half for unrelated texts."""
    return 1 - differing_bits(one, other) / F.lit(float(BITS))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``query, fingerprint, distance`` of distinct fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``. Equal fingerprints are one, so
    groups of copies don't multiply. The search is exact: ``fingerprints`` are
    keyed by each block, ``queries`` by each block with every choice of up to
    ``radius // BLOCKS`` bits flipped. A pair counts in the first block that
    brings it together. Queries have over a thousand keys each, so they should
    be the smaller table.
    """
    digits, flips = BITS // 4, radius // BLOCKS
    edges = [digits * b // BLOCKS for b in range(BLOCKS + 1)]
    widths = [4 * (end - start) for start, end in zip(edges, edges[1:])]
    masks = {w: F.lit([sum(1 << i for i in chosen) for n in range(flips + 1) for chosen in combinations(range(w), n)]).cast("array<long>") for w in set(widths)}

    def block(name: str, b: int) -> Column:
        return F.conv(F.substring(name, edges[b] + 1, edges[b + 1] - edges[b]), 16, 10).cast("long")

    def keys(name: str, b: int, flipped: bool) -> Column:
        value = block(name, b)
        values = F.transform(masks[widths[b]], lambda mask: value.bitwiseXOR(mask)) if flipped else F.array(value)
        return F.transform(values, lambda v: F.struct(F.lit(b).alias("block"), v.alias("value")))

    def keyed(df: DataFrame, name: str, flipped: bool) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        if flipped:
            # A few megabytes of queries would stay in one task, though their keys are a thousand times as many.
            distinct = distinct.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return distinct.select(name, F.explode(F.flatten(F.array(*[keys(name, b, flipped) for b in range(BLOCKS)]))).alias(f"{name}_key"))

    asked, held = keyed(queries, "query", True), keyed(fingerprints, "fingerprint", False)
    differing = [F.bit_count(block("query", b).bitwiseXOR(block("fingerprint", b))) for b in range(BLOCKS)]
    first = F.coalesce(*[F.when(n <= flips, F.lit(b)) for b, n in enumerate(differing)])
    distance = differing_bits(F.col("query"), F.col("fingerprint"))
    same = (F.col("query_key.block") == F.col("fingerprint_key.block")) & (F.col("query_key.value") == F.col("fingerprint_key.value"))
    # Merged, as the queries' keys are far larger than the table they are made from, which Spark would broadcast.
    near = asked.join(held.hint("merge"), same & (distance <= radius) & (first == F.col("query_key.block")))
    return near.select("query", "fingerprint", distance.cast("int").alias("distance"))


def with_next(docs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``doc_id, text, next_text, part, guest``: each document beside the next by id, the last beside the first.

    Documents are dealt by id range. The first of each range also goes, as a
    guest, to the range before, so one shuffle brings all neighbours together.
    Rows without an id come first; equal ids are ordered by text.
    """
    ranges = max(RANGES, docs.count() // range_rows)
    ids = docs.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 50 * ranges).alias("cuts"), F.min("doc_id").alias("first")).first()
    cuts = sorted({c for c in ids["cuts"] or [] if c > ids["first"]})
    split = Bucketizer(splits=[-float("inf"), *map(float, cuts), float("inf")], inputCol="_id", outputCol="_part") if cuts else None
    parts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("_id"))
    parts = (split.transform(parts) if split else parts.withColumn("_part", F.lit(0.0))).withColumn("part", F.col("_part").cast("int"))
    starts = {float(c): i for i, c in enumerate(cuts)}
    before = F.when(F.col("_id").isin(list(starts)), F.col("part") - 1) if cuts else F.lit(None).cast("int")
    before = F.when(F.col("doc_id") == F.lit(ids["first"]), F.lit(len(cuts))).otherwise(before)
    seats = F.array_compact(F.array(F.struct("part", F.lit(False).alias("guest")), F.when(before.isNotNull(), F.struct(before.alias("part"), F.lit(True).alias("guest")))))
    seated = parts.select("doc_id", "text", F.explode(seats).alias("seat")).select("doc_id", "text", "seat.part", "seat.guest")
    order = Window.partitionBy("part").orderBy("guest", "doc_id", "text")
    return seated.withColumn("next_text", F.lead("text").over(order)).withColumn("place", F.row_number().over(order))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edit and its successor.

    The edit replaces the last half of the text by as many characters from the
    start of the next document. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. Null texts count
    as empty; an only document is its own successor.
    """
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
    both = with_next(docs).select("part", "place", "guest", "doc_id", F.length(text).alias("n_chars"), text.alias("text"), edited.alias("edited"))
    both = both.withColumn("sha", F.sha2(F.col("edited").cast("binary"), 256))
    versions = F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))
    rows = both.select("part", "place", "guest", "doc_id", "n_chars", "sha", F.explode(versions).alias("v"))
    words = rows.select("part", "place", "v.version", "guest", "doc_id", "n_chars", "sha", F.explode(terms(F.col("v.text"))).alias("term"))
    # Texts' data are grouping keys, not aggregates: strings among these would force a sort of all terms.
    kept = ["part", "place", "guest", "doc_id", "n_chars", "sha"]
    summed = words.groupBy(*kept, "version").agg(F.count(F.lit(1)).alias("n"), *votes(F.col("term.word"), F.col("term.next")))
    printed = summed.select(*kept, "version", fingerprint(F.col("n")).alias("print"))
    pairs = printed.groupBy(*kept).agg(
        F.max(F.when(F.col("version") == 0, F.col("print"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("print"))).alias("edited_fingerprint"))
    after = pairs.withColumn("next_fingerprint", F.lead("fingerprint").over(Window.partitionBy("part").orderBy("place")))
    return after.where(~F.col("guest")).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.col("sha").alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next_fingerprint", "fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edits.

    For documents whose id is divisible by 100, ``n_close`` counts the other
    distinct fingerprints of the corpus within the radius; it is null elsewhere.
    """
    docs = tables.read_table(spark, data_dir, "documents")
    printed = storage.write_table(compare_with_edits(docs), "fingerprints")
    asked = printed.where(F.col("doc_id") % 100 == 0)
    close = within_radius(asked, printed).where("distance > 0").groupBy(F.col("query").alias("fingerprint")).agg(F.count(F.lit(1)).alias("n"))
    return printed.join(close, "fingerprint", "left").select(
        *printed.columns, F.when(F.col("doc_id") % 100 == 0, F.coalesce("n", F.lit(0))).alias("n_close"))
