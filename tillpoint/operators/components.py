"""Connected components of a graph given as an edge table.

Alternating large-star and small-star passes (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) shrink every component to a star
around its smallest node. The passes needed grow with the logarithm of the
longest chain, and they run until nothing changes, so no chain is too long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import staged


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) of a symmetric table with `m`, the smallest of u and all its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # Written first, so that the join shuffles both sides itself and Spark can
    # split the edges of a node that links to a large share of all others.
    return edges.join(staged(smallest, "smallest-neighbours"), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _with_smallest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    found = _with_smallest(down)
    linked = found.select(F.col("v").alias("u"), F.col("m").alias("v")).union(found.select("u", F.col("m").alias("v")))
    return linked.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of at least one edge between two different nodes.

    `component` is the component's smallest node. Edges with a null end, from
    a node to itself, or repeated, change nothing.
    """
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where(F.col("u") != F.col("v"))
    state = staged(pairs.distinct(), "component-edges")
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or mark[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = mark
        state = staged(_small_star(_large_star(state)), "component-edges")
