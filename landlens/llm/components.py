"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.sources import storage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Every round draws a new random order and merges each node into the first of its
    neighbours and itself. Links within a merged node go, equal ones become one, so a
    round leaves a part of the nodes and, in a dense group, few of the links.
    """
    links, named, turn = storage.write_table(links.select("a", "b").distinct(), "links"), None, 0
    while True:
        def placed(column: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), column).alias("place"), F.col(column).alias("name"))

        both = links.union(links.select("b", "a")).toDF("node", "other")
        first = both.groupBy("node").agg(F.min(placed("other")).alias("first"))
        merged = storage.write_table(first.select("node", F.least("first", placed("node"))["name"].alias("name")), "merged-nodes")
        into = storage.small_table(merged)
        if named is None:
            named = merged.withColumnRenamed("name", "component")
        else:
            renamed = named.join(into.withColumnRenamed("node", "component"), "component", "left")
            named = storage.write_table(renamed.select("node", F.coalesce("name", "component").alias("component")), "components")
        ends = links.join(into.toDF("a", "one"), "a").join(into.toDF("b", "other"), "b").where("one <> other")
        links = storage.write_table(ends.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct(), "links")
        turn += 1
        if links.isEmpty():
            smallest = named.groupBy("component").agg(F.min("node").alias("smallest"))
            return storage.write_table(named.join(storage.small_table(smallest), "component").select("node", F.col("smallest").alias("component")), "components")
