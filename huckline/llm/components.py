"""Connected components of a graph given as edges, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huckline.llm.text import written


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Links nodes to the smallest node near them.

    ``large``: every node hands its larger neighbours to the smallest one around.
    Otherwise it hands over its smaller neighbours and itself.
    """
    if large:
        edges = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
    # In (a, b) rows of the small step b < a, so the smallest is among the b.
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = edges.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) edges; the root is its component's smallest node.

    Every round is written to the shared folder, and the number of rounds grows
    with the logarithm of the longest path. The driver only sees a row count and a
    checksum. Self-links, repeated and mirrored edges do no harm; without edges the
    result is empty.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    sign = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges, before = written(edges.distinct(), "links"), None
    while before != (before := sign(edges)) and before[0]:
        edges = written(_stars(_stars(edges, large=True), large=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.selectExpr("b AS node", "b AS root").distinct())
