"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has two columns of one orderable type. Alternates two steps until no
    edge changes: every node links its larger neighbours to the smallest one, then
    its smaller neighbours. Each step aggregates minima before the shuffle, so a node
    with very many neighbours is no single group, and writes a checkpoint, so lost
    executors cost one step. Returns ``node`` and ``component`` for every node with an
    edge to another node; loops and edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
