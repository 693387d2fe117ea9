"""Connected components of a table of links, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketflow.session import checkpoint_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    Alternates two steps until nothing changes. In the first, every node hands its larger
    neighbours to the smallest one; in the second, its smaller neighbours. Each step is one
    aggregation and one join, so a node with very many links is split like any skewed join key.
    Every round is written to the shared checkpoint folder, so a lost executor costs one round.
    Links that are null on a side or join a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = _tidy(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(F.col(left).isNotNull() & F.col(right).isNotNull())).checkpoint()
    state = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        edges = _tidy(larger)
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _tidy(smaller.unionByName(smallest.select("a", F.col("m").alias("b")))).checkpoint()
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
