"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.tables import stored


def _stars(links: DataFrame) -> DataFrame:
    """Hang every neighbour of a node, and the node, on the smallest id among them."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    root = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = both.join(root, "a")
    return (hung.filter("b > a").select("root", F.col("b").alias("child"))
            .unionByName(root.select("root", F.col("a").alias("child")))
            .filter("root < child"))


def _shrink(links: DataFrame) -> DataFrame:
    """Point every node at its smallest parent, and the other parents at that one too."""
    root = links.groupBy("child").agg(F.min("root").alias("best"))
    return (links.join(root, "child")
            .select(F.col("best").alias("a"), F.when(F.col("root") > F.col("best"), F.col("root"))
                    .otherwise(F.col("child")).alias("b"))
            .unionByName(root.select(F.col("best").alias("a"), F.col("child").alias("b")))
            .distinct())


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over the links (a, b), for every linked id.

    Each pass is a grouped minimum and a join, so a node with very many links
    is combined before the shuffle. Passes grow with the logarithm of the
    longest chain; each ends in a stored table.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct())
    seen = None
    while True:
        links = stored(_shrink(_stars(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first()
        if state == seen:
            break
        seen = state
    nodes = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
    return stored(nodes.unionByName(links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()))
