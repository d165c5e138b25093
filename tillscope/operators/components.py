"""Connected components of an undirected edge list, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node with an edge to another; component is the smallest node it can reach.

    In each round every node joins the neighbour (or itself) that a hash, new
    in every round, ranks lowest, and the edges are drawn anew between the
    nodes joined. At least one end of every edge joins another node, so on
    average half the nodes go, whatever the shape of the graph: a chain of n
    nodes takes about log2(n) rounds. The loop ends when no edge is left.

    Tables are checkpointed each round. Neighbours are ranked by an aggregate
    that combines before the shuffle, and joins read plain tables, whose hot
    keys adaptive execution can split.
    """
    distinct = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    left = distinct.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint()
    labels = left.select(F.explode(F.array("u", "v")).alias("node")).distinct().select("node", F.col("node").alias("label")).checkpoint()
    round_ = 0
    while left.limit(1).count():
        round_ += 1
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(round_)).alias("rank"), node.alias("node"))
        both = left.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        lowest = both.groupBy("u").agg(F.min(rank(F.col("v"))).alias("near"))
        joined = lowest.select("u", F.least(F.col("near"), rank(F.col("u")))["node"].alias("joined")).checkpoint()
        of = lambda name: joined.select(F.col("u").alias(name), F.col("joined").alias(f"{name}_joined"))
        moved = left.join(of("u"), "u").join(of("v"), "v").where(F.col("u_joined") != F.col("v_joined"))
        left = moved.select(F.least("u_joined", "v_joined").alias("u"), F.greatest("u_joined", "v_joined").alias("v")).distinct().checkpoint()
        labels = labels.join(of("label"), "label", "left").select("node", F.coalesce("label_joined", "label").alias("label")).checkpoint()
    smallest = labels.groupBy("label").agg(F.min("node").alias("component")).checkpoint()
    return labels.join(smallest, "label").select("node", "component")
