"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callframe.session import shared_root


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its least neighbour."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Edges run from the larger node a to the smaller b, so only the large star looks both ways.
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges (``a``, ``b``).

    ``component`` is the smallest node reachable. Loops and repeated edges do no harm; a node
    with loops only is not listed. Each round is checkpointed to the shared folder.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        # Finished when every node hangs on one root and no root hangs on another.
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
            F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
        )).alias("end")).select("end.*")
        unfinished = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
        if unfinished.isEmpty():
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
