"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The least node (``component``) that each linked ``node`` can reach.

    ``links`` has the columns ``a`` and ``b``, in any direction, repeats and
    links to itself allowed. In turns, the larger and the smaller neighbours of
    each node are linked to its least neighbour, until only stars are left. The
    turns grow with the logarithm of the number of nodes.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = materialize(_link_smaller(materialize(_link_larger(edges), "links")), "links")


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
    moved = edges.join(least, "a").select(F.inline(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))))
    return moved.where("a != m").select("a", F.col("m").alias("b")).distinct()
