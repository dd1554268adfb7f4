"""A Merkle manifest: one digest that covers a whole dataset, and a short proof for each row.

Rows are the leaves of one tree per group (a source, say), in the order of their
ids; the groups' top digests are the leaves of a last tree, whose top is the
root. A node has at most ``FANOUT`` children. Whoever knows the root can check a
single row with the digests beside its way up, without any other row.

A level is one aggregation: every node's children are spread over ``FANOUT`` slot
columns, whose digests together make the node's own. The siblings of a child are
the same columns without its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlens.sources import storage

FANOUT = 16
SLOTS = [f"slot{k}" for k in range(FANOUT)]
#: The digests to the left and right of each node on the way up, from the leaf on.
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of all parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row's values: each is ``-`` if null, else its UTF-8 byte count, ``:`` and itself."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf digest and the siblings on its way up."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda below, beside: digest(beside["left"], below, beside["right"]))


def _numbered(nodes: DataFrame, *order: Column | str) -> tuple[DataFrame, int]:
    """Add each node's ``place`` (from 0) in its tree and the tree's number of nodes ``n``; also the largest ``n``.

    The ids of a global sort count rows within each sorted partition; what
    lies before a partition is summed per tree and partition.
    """
    ordered = nodes.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id())
    ordered = storage.write_table(ordered, "ordered-leaves").withColumn("part", F.shiftright("at", 33))
    runs = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("start"), F.sum("held").over(tree).alias("n"))
    starts = storage.write_table(starts, "leaf-runs")
    placed = ordered.join(storage.small_table(starts), ["tree", "part"])
    return placed.select("tree", (F.col("at") - F.col("start")).alias("place"), "n", "digest", "item"), starts.agg(F.max("n")).first()[0] or 0


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all trees that still have several nodes: children by slot, and the digest over them."""
    slot = F.col("place") % FANOUT
    children = [F.first(F.when(slot == k, F.struct("digest", "item")), ignorenulls=True).alias(name) for k, name in enumerate(SLOTS)]
    parent, left = F.expr(f"place div {FANOUT}"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}")
    parents = nodes.where("n > 1").groupBy("tree", parent.alias("place"), left.alias("n")).agg(*children)
    return parents.withColumn("digest", digest(*[F.coalesce(F.col(s)["digest"], F.lit("")) for s in SLOTS]))


def _levels(leaves: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the leaves, lowest first, and the top digest of every tree; ``most`` is the largest tree's size."""
    levels, nodes, tops = [], leaves, leaves.where("n = 1").select("tree", "digest")
    while most > 1:
        levels.append(storage.write_table(_parents(nodes), "manifest-level"))
        nodes = levels[-1].select("tree", "place", "n", "digest", F.lit(None).cast("int").alias("item"))
        tops = tops.union(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // FANOUT)
    return levels, tops


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``item, digest, subroot, root, path`` of all leaves; ``above`` has the last three for every tree's top."""
    known = ["subroot", "root", "path"]
    lower = None
    for parents in reversed(levels):
        held = parents.where("n = 1").join(above, "tree")
        if lower is not None:
            held = held.unionByName(parents.where("n > 1").join(lower.select("tree", "place", *known), ["tree", "place"]))
        children = F.array_compact(F.array(*SLOTS))
        held = held.select("tree", "place", *known, F.transform(children, lambda c: c["digest"]).alias("digests"), F.posexplode(children).alias("slot", "child"))
        beside = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("slot")), "").alias("left"),
                          F.array_join(F.slice("digests", F.col("slot") + 2, F.lit(FANOUT)), "").alias("right"))
        lower = held.select("tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), "subroot", "root",
                            F.concat(F.array(beside), "path").alias("path"), "child.digest", "child.item")
    single = leaves.where("n = 1").join(above, "tree").select("item", "digest", *known)
    return single if lower is None else lower.select("item", "digest", *known).unionByName(single)


def manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``rows`` with the columns ``subroot`` (of the row's group), ``root`` and ``path``.

    ``leaf`` names the column with each row's digest. Leaves ascend by ``order``,
    nulls first and ties by digest, so equal rows each have a place of their own and
    the result doesn't depend on how the table is partitioned. Groups ascend
    bytewise, null first. A group's only row is its own subroot. Columns of ``rows``
    under the new names are replaced. An empty table gives no rows.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*[f"`{c}`" for c in kept]).alias("item"))
    leaves, most = _numbered(leaves, F.col("item")[order], "digest")
    levels, subroots = _levels(leaves, most)
    groups = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"))
    groups, most = _numbered(groups, "item")
    group_levels, root = _levels(groups, most)
    top = root.select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = _with_paths(groups, group_levels, top).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    above = storage.write_table(above, "manifest-groups")
    return _with_paths(leaves, levels, above).select("item.*", "subroot", "root", "path")
