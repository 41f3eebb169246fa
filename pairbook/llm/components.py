"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairbook.llm.storage import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of an edge.

    `edges` has two columns of numbers. Each step hangs the neighbours of every
    node on the smallest of them, first the larger neighbours and then the
    smaller ones, until every component is a star; the number of steps grows
    with the logarithm of the number of nodes. Steps are joins and minimums, so
    a node with very many edges does not meet in one task.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = stored(edges, "edges")
    before, now = None, _checksum(edges)
    while now != before:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        larger = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), "low").distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("smallest"))
        smaller = larger.join(smallest, "high").where("low != smallest").select(F.col("low").alias("high"), "smallest")
        edges = stored(smaller.unionByName(smallest).distinct().select("high", F.col("smallest").alias("low")), "edges")
        before, now = now, _checksum(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
