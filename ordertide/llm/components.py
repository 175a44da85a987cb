"""Connected components of a large graph, by contraction.

Each round moves every node to its least neighbour and replaces the edges by
those between the nodes that are left, so the graph shrinks until it has no
edge.  Nodes are ordered by a hash, which makes a chain shrink as fast as a
bundle.  The least neighbour is found inside each task before the shuffle, so a
node with very many edges costs one row per task, and no component is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.session import cut_lineage


def node_key(node: Column) -> Column:
    """The name of a node in ``components``; xxhash64 maps the longs one to one."""
    return F.xxhash64(node.cast("long"))


def components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (columns ``a`` and ``b`` of type long).

    Returns ``key`` (the node's ``node_key``) and ``root``: two nodes have one root
    exactly if a path joins them.  Loops and repeated edges do no harm; a node
    without an edge to another one is left out.
    """
    edges = cut_lineage(edges.where("a <> b").select(node_key(F.col("a")).alias("a"), node_key(F.col("b")).alias("b")).distinct())
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves.append(cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("key"), F.least("a", "b").alias("root"))))
        for end in ("a", "b"):
            edges = edges.join(moves[-1].toDF(end, "root"), end).drop(end).withColumnRenamed("root", end)
        edges = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    found = edges.toDF("key", "root")
    for move in reversed(moves):
        later = found.toDF("root", "last")
        found = cut_lineage(move.join(later, "root", "left").select("key", F.coalesce("last", "root").alias("root")))
    return found
