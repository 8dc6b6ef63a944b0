"""Connected components of an undirected graph held as an edge table.

Alternates two star contractions until only stars are left. The large star links
every larger neighbour of a vertex to the smallest vertex around it, the small
star does the same for the smaller ones. The table never outgrows the input,
the number of rounds grows with the logarithm of the longest path, and a vertex
with a large share of all edges is only ever aggregated or joined, never held
in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadpulse.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(centre, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(centre.select("a", F.col("m").alias("b"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex has one smaller neighbour at most, and none if it has larger ones."""
    ends = edges.select(F.col("a").alias("v"), F.lit(1).alias("above")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("v").agg(F.sum("above").alias("n"), F.min("above").alias("least")).where("n > 1 or n = 1 and least = 0").isEmpty()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(vertex, component) for every vertex with an edge to another vertex.

    ``component`` is the smallest vertex of the component. Edges with a null
    end, loops and repeated edges change nothing; vertices without another
    neighbour are not listed, so callers fall back to the vertex itself.
    Vertices may be of any orderable type.
    """
    pairs = edges.select(F.col(first).alias("x"), F.col(second).alias("y")).where("x is not null and y is not null and x != y")
    stars = cut_lineage(pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    while not _are_stars(stars):
        stars = cut_lineage(_small_star(_large_star(stars)))
    roots = stars.select("b").distinct()
    return stars.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        roots.select("b", F.col("b").alias("component")))
