"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Documents are sets of five-word shingles; how often one occurs in a text does not
count. A signature agrees in each position with the probability of the texts'
similarity. Texts that agree in a band are candidates; shared shingles decide. Most links
are found between texts that stand together when the band is sorted, and all other pairs
of the band are compared unless links already join them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.components import components
from landlens.llm.hashing import LETTERS_AND_DIGITS, batches_of_texts, hashed_words, mix
from landlens.llm.screens import bit_table, bound_batches, has_bit
from landlens.sources import storage, tables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 5
#: Texts before each one in a band that it is compared with first.
LOOK_BACK = 3
#: In bands of at most so many texts all pairs are compared at once.
SMALL_BAND = 5
#: Shingles of a band's texts that one task compares with as many others.
BLOCK_SHINGLES = 1_000_000


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 32-bit shingle hashes of all texts, the text of each, and its count there.

    A text of fewer than five words, but not none, is one shingle.
    """
    words, counts = hashed_words(texts, LETTERS_AND_DIGITS)
    ends = np.cumsum(counts)
    starts = ends - counts
    many = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), many)
    first = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + starts[text]
    joined = np.zeros(len(first), np.uint64)
    for step in range(SHINGLE_WORDS):
        at = first + step
        inside = at < ends[text]
        joined = mix(joined * np.uint64(31) + np.where(inside, words[np.minimum(at, max(len(words) - 1, 0))] if len(words) else 0, 0).astype(np.uint64))
    keys = np.sort((text.astype(np.uint64) << np.uint64(32)) | (joined >> np.uint64(32)))
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    distinct = keys[new]
    return (distinct & np.uint64(0xFFFFFFFF)).astype(np.uint32), (distinct >> np.uint64(32)).astype(np.int64), np.diff(np.append(new, len(keys)))


def signatures(elements: np.ndarray, text: np.ndarray, weights: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash: ``size`` positions per text, each holding the element that reaches it first.

    Every element arrives at random positions in a Poisson process whose rate is
    its weight. An element is done once its next arrival is later than all
    positions of its text, so most need one or two arrivals.
    """
    first = np.full(texts * size, np.inf)
    held = np.zeros(texts * size, np.uint32)
    live, time, turn = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(live):
        random = mix(elements[live].astype(np.uint64) + np.uint64((turn * 0x9E3779B97F4A7C15 + 1) % 2**64))
        time[live] -= np.log1p(-(random >> np.uint64(11)).astype(float) * 2.0**-53) / weights[live]
        position = text[live] * size + (mix(random) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, position, time[live])
        won = first[position] == time[live]
        held[position[won]] = elements[live[won]]
        last = first.reshape(texts, size).max(axis=1)
        live = live[time[live] < last[text[live]]]
        turn += 1
    return held.reshape(texts, size)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The band keys of every text that has words, and a byte of each signature position."""
    for batch in batches:
        texts, ids = batch.column("text").to_pylist(), batch.column("copies")
        for part in batches_of_texts(texts):
            elements, text, _ = shingles(texts[part])
            n = part.stop - part.start
            held = signatures(elements, text, np.ones(len(elements)), n).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(31) + held.reshape(n, BANDS, ROWS)[:, :, row] + np.uint64(1))
            some = np.flatnonzero(np.bincount(text, minlength=n))
            marks = np.ascontiguousarray(mix(held[some]).astype(np.uint8))
            offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(part.start, n).take(pa.array(some)), pa.ListArray.from_arrays(offsets, pa.array(keys[some].reshape(-1).view(np.int64))),
                 pa.array([row.tobytes() for row in marks], pa.binary())], ["copies", "bands", "marks"])


def _sets(bits) -> Callable:
    """The shingles of texts that the bit table asks for."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = np.flatnonzero(has_bit(bits.value, batch.column("number").to_numpy().view(np.uint64)))
            ids, texts = batch.column("copies").take(pa.array(asked)), batch.column("text").take(pa.array(asked)).to_pylist()
            for part in batches_of_texts(texts):
                elements, text, _ = shingles(texts[part])
                n = part.stop - part.start
                ends = np.cumsum(np.bincount(text, minlength=n))
                sets = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(elements.view(np.int32)))
                yield pa.RecordBatch.from_arrays([ids.slice(part.start, n), sets], ["copies", "shingles"])

    return found


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to verify: each member of a band with the ``LOOK_BACK`` before it and with the band's first.

    Rows come sorted by band and signature.
    """
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        old = 0 if kept is None else len(kept)
        bands = rows["band"].to_numpy()
        at = np.arange(len(rows))
        first = np.maximum.accumulate(np.where(np.diff(bands, prepend=~bands[:1]) != 0, at, 0))
        pairs = [np.stack([at[old:], np.maximum(at[old:] - back, first[old:])], axis=1) for back in range(1, LOOK_BACK + 1)]
        pairs = np.unique(np.concatenate([*pairs, np.stack([at[old:], first[old:]], axis=1)]), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        ids = rows["copies"]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(pairs[:, side])).combine_chunks() for side in (0, 1)], ["one", "other"])
        last = [first[-1], *range(max(first[-1] + 1, len(rows) - LOOK_BACK), len(rows))]
        kept = rows.take(pa.array(last))


def _links_apart(group: pa.Table) -> pa.Table:
    """Links from the ``asking`` texts to the others, found by comparing all shingles.

    Two components need one link, so a text is only linked to components that
    earlier links have not joined to its own.
    """
    group = group.take(pc.sort_indices(pc.list_value_length(group["shingles"]))).combine_chunks()
    names = group["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    asking = group["asking"].to_numpy()
    sets, sizes = group["shingles"].combine_chunks(), pc.list_value_length(group["shingles"]).to_numpy()
    others = np.flatnonzero(~asking)
    known, codes = np.unique(sets.take(pa.array(others)).flatten().to_numpy(), return_inverse=True)
    ends = np.cumsum(sizes[others])
    starts, links = ends - sizes[others], [np.zeros((0, 2), np.int64)]
    for one in np.flatnonzero(asking):
        # Similar sets differ little in size, and the others are sorted by it.
        low, high = np.searchsorted(sizes[others], [SIMILARITY * sizes[one] - 1e-6, sizes[one] / SIMILARITY + 1e-6])
        within = others[low:high]
        apart = names[within] != names[one]
        if not apart.any():
            continue
        held = np.isin(known, sets[one].values.to_numpy(), assume_unique=True).astype(np.int32)
        common = np.add.reduceat(held[codes[starts[low]:ends[high - 1]]], starts[low:high] - starts[low])
        near = within[apart & (common >= SIMILARITY * (sizes[one] + sizes[within] - common) - 1e-9)]
        met, first = np.unique(names[near], return_index=True)
        links.append(np.stack([np.full(len(first), one), near[first]], axis=1))
        names[np.isin(names, met)] = names[one]
    pairs = np.concatenate(links)
    return pa.table({name: group["copies"].take(pa.array(pairs[:, side])) for side, name in enumerate(("one", "other"))})


def _links_between_components(texts: DataFrame, members: DataFrame, named: DataFrame) -> DataFrame:
    """Links among the texts of a band that ``named`` leaves in different components.

    The texts outside the band's largest component are compared with all texts of the
    band. Both sides are cut into blocks of some ``BLOCK_SHINGLES``, and every two
    blocks meet in a group of their own, so no task holds a whole band.
    """
    placed = members.select("band", "copies").join(named.withColumnRenamed("node", "copies"), "copies", "left")
    placed = storage.write_table(placed.withColumn("component", F.coalesce("component", "copies")), "placed-members")
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    parted = counts.groupBy("band").agg(F.count(F.lit(1)).alias("components"), F.max_by("component", F.struct("n", "component")).alias("largest"))
    parted = storage.write_table(parted.where("components > 1").select("band", "largest"), "parted-bands")
    apart = placed.join(storage.small_table(parted), "band").withColumn("outside", F.col("component") != F.col("largest")).drop("largest")
    apart = storage.write_table(apart, "members-apart")
    sets = _shingle_sets(texts, apart.select("copies"))
    sized = apart.join(sets.select("copies", F.size("shingles").cast("long").alias("size")), "copies")
    blocks = sized.groupBy("band").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"), F.ceil(F.sum(F.when(F.col("outside"), F.col("size"))) / BLOCK_SHINGLES).alias("asking_blocks"))
    full = apart.join(storage.small_table(storage.write_table(blocks, "band-blocks")), "band").join(sets, "copies")
    own = [F.pmod(F.xxhash64("copies"), n) for n in ("blocks", "asking_blocks")]
    each = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("blocks", "asking_blocks")]
    columns = ["band", "copies", "component", "shingles"]
    others = full.select(*columns, F.lit(False).alias("asking"), own[0].alias("block"), each[1].alias("asking_block"))
    asking = full.where("outside").select(*columns, F.lit(True).alias("asking"), each[0].alias("block"), own[1].alias("asking_block"))
    found = others.union(asking).groupBy("band", "block", "asking_block").applyInArrow(_links_apart, "one binary, other binary")
    return storage.write_table(_ordered(found), "similar-pairs")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def _shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``copies, shingles`` of at least the texts whose ``copies`` are wanted."""
    number = F.xxhash64("copies").alias("number")
    asked = bit_table(wanted.select(number))
    return storage.write_table(texts.select("copies", "text", number).mapInArrow(_sets(asked), "copies binary, shingles array<int>").distinct(), "shingle-sets")


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts share enough shingles."""
    sets = _shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("copies")))
    one, other = (sets.select(F.col("copies").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = pairs.join(one, "a").join(other, "b").where(common >= SIMILARITY * (F.size("set_a") + F.size("set_b") - common) - 1e-9)
    return storage.write_table(similar.select("a", "b"), "similar-pairs")


def similar_texts(texts: DataFrame) -> DataFrame:
    """``node, component`` for every text that is similar to another; ``texts`` has ``copies, text``.

    ``copies`` is a key of the text. In a small band all pairs are compared. The texts
    of a large one are sorted by the rest of their signatures, so the most similar ones
    stand together, and each is compared with its neighbours and the band's first text.
    That joins nearly all of a large group for a few comparisons per text and band.
    What it leaves apart within a band is then compared in full, so no link between
    components is lost.
    """
    bound_batches(texts.sparkSession)
    signed = storage.write_table(texts.select("copies", "text").mapInArrow(_signed, "copies binary, bands array<long>, marks binary").distinct(), "signatures")
    bands = signed.select("copies", F.posexplode("bands").alias("at", "band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = storage.write_table(bands.join(shared, "band").join(signed.select("copies", "marks"), "copies"), "band-members")
    small, large = members.where(F.col("n") <= SMALL_BAND), members.where(F.col("n") > SMALL_BAND)
    together = small.groupBy("band").agg(F.collect_list("copies").alias("all"))
    pairs = together.select("all", F.explode("all").alias("one")).select("one", F.explode("all").alias("other")).where("one < other")
    after = f"substring(marks, {ROWS} * (at + 1) + 1) || substring(marks, 1, {ROWS} * (at + 1))"
    ordered = large.orderBy("band", F.expr(after), "copies").select("band", "copies")
    pairs = pairs.union(ordered.mapInArrow(_neighbours, "one binary, other binary"))
    links = _verified(texts, storage.write_table(_ordered(pairs), "candidates"))
    named = components(links)
    more = _links_between_components(texts, large, named)
    return named if more.isEmpty() else components(named.toDF("a", "b").union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, is_kept``: documents whose texts are equal or similar share a class.

    A class is named by its smallest doc_id, and that document is the one to
    keep. A null text is like no other; texts without words equal only exact
    copies. Repeated rows share a class, and each row returns.
    """
    texts = docs.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("copies"), "text")
    keyed = storage.write_table(texts.drop("text"), "text-keys")
    first = keyed.where("copies is not null").groupBy("copies").agg(F.min("doc_id").alias("doc_id"))
    named = similar_texts(texts.where("text is not null"))
    classed = first.join(named.withColumnRenamed("node", "copies"), "copies", "left").select("copies", "doc_id", F.coalesce("component", "copies").alias("class"))
    classes = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    by_text = classed.join(classes, "class").select("copies", "class_id")
    placed = keyed.join(by_text, "copies", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return placed.withColumn("is_kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(tables.read_table(spark, data_dir, "documents"))
