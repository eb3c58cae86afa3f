"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.rows import stored


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links every node's neighbours to the smallest node among them and itself.

    With ``both_ways`` only the larger neighbours move, otherwise the smaller
    ones and the node. The minima are stored before they are joined, so that
    Spark can split the rows of a node with very many links.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")))
    met = links.join(least, "a")
    if both_ways:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return stored(moved.where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where root is the component's smallest node.

    Alternating star contraction: each round halves the way to the root or
    better, so the number of rounds grows with the logarithm of the longest
    path. Nodes without links don't appear. Links may repeat and point either way.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        links = _hang(_hang(links, both_ways=True), both_ways=False)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
