"""Connected components by alternating large-star and small-star steps.

Every step replaces a node's links by links to the smallest node it knows, so
long chains fold up in logarithmically many rounds and there is no round limit.
Each step is a grouped minimum (combined before the shuffle) and a join back
on the node, which adaptive execution may split for a node with very many
links.  Links are stored after each round in the shared folder; the driver
only sees one count and one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``u > v`` in every row."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node with a link to another node.

    ``links`` holds undirected links between orderable ids of one type; NULL
    ends, self-links and repeated links are ignored.  ``component`` is the
    smallest node reachable.  Nodes without links do not appear.
    """
    a, b = F.col(left), F.col(right)
    current = stored(
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    seen = None
    while True:
        mark = current.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        current = stored(_small_star(_large_star(current)))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its component.

    ``edges`` holds one row per (left, right) link; rows with a NULL end are
    ignored.  Left nodes that share a right node are chained to the smallest of
    them, so a right node with many links adds one link per left node.  Returns
    ``(left, component)``.
    """
    pairs = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(left, right).distinct()
    anchors = pairs.groupBy(right).agg(F.min(left).alias("_anchor"))
    found = connected_components(pairs.join(anchors, right), left, "_anchor")
    nodes = pairs.select(left).distinct()
    return nodes.join(found.withColumnRenamed("node", left), left, "left").select(
        left, F.coalesce("component", left).alias("component")
    )
