"""Connected groups of a graph given as a table of links.

Two steps take turns until nothing changes. In the large step every node links
its larger neighbours to the smallest node it knows; in the small step it does
so with itself and its smaller neighbours. Links never cross groups, chains
halve instead of moving on by one link, and in the end each node links to the
smallest of its group. Rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import cut_lineage


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add to each pair the smallest of ``node`` and all its ``other``s, as ``low``.

    Aggregated before the join, so a node with very many links sends one row
    per task, and the join's large side can be split.
    """
    low = pairs.groupBy("node").agg(F.min("other").alias("low"))
    low = low.select(F.col("node").alias("at"), F.least("node", "low").alias("low"))
    return pairs.join(low, F.col("node") == F.col("at")).select("node", "other", "low")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The group of every node that has a link to another node.

    Returns ``node`` and ``component``, the smallest node of its group, itself
    included. Links with a null end and links of a node to itself are ignored,
    repeated ones count once. No links give an empty table.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    pairs = cut_lineage(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_with_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        marked = _with_smallest(large)
        small = (marked.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .unionByName(marked.select("node", F.col("low").alias("other"))).distinct())
        pairs = cut_lineage(small)
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    roots = pairs.select(F.col("other").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select("node", F.col("other").alias("component")).unionByName(roots)
