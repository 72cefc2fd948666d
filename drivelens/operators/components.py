"""Connected components of a graph held as an edge table.

Every node is pointed at the smallest node it can see, first over all its neighbours
(large star), then over its smaller ones (small star), until the edge table stops
changing. The distance to the component's smallest node shrinks geometrically, whatever
the order of the ids along a path, so there is no limit on the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens.session import ensure_checkpoint_dir


def _point_at_minimum(links: DataFrame, keep) -> DataFrame:
    """Edges (neighbour, smallest node seen by u) for the rows (u, v) where ``keep`` holds.

    The minimum is a map-side-combined aggregate joined back, so a node with very many
    neighbours is never gathered into one row; adaptive execution splits its join.
    """
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return links.filter(keep).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _state(edges: DataFrame) -> tuple:
    """Order-free fingerprint of an edge table."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has an edge.

    ``edges`` holds undirected edges in two columns (a, b) of one orderable type, in
    either or both directions; self-loops, repeats and nulls are ignored. Nodes without
    edges do not appear. Each round is checkpointed to the shared checkpoint folder, so a
    lost executor costs one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _point_at_minimum(both, F.col("v") > F.col("u")).filter("a <> b").distinct()
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        smallest = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (down.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))))
        edges = small.filter("a <> b").distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
