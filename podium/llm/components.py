"""Connected components of a graph given as pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): the smallest node it is connected to.

    Every round lets each node tell its larger neighbours, then its smaller ones, of
    the smallest node it knows, until each component is a star around its smallest
    node. The number of rounds grows with the logarithm of the graph's size, and
    links never become more. Each round's table is written, so that it can be read
    again when an executor is lost.
    """
    least, most = F.least("a", "b"), F.greatest("a", "b")
    edges = materialize(links.where("a <> b").select(most.alias("a"), least.alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.unionByName(roots.where("root < a").select("a", F.col("root").alias("b"))).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = materialize(smaller.distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.count_distinct("a")).first()
        if new == state and new[0] == new[2]:
            break
        state = new
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
