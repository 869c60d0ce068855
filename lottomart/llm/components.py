"""Connected components of a link table by repeated contraction of stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottomart.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b); the component is its smallest node.

    Each node gets a random-looking priority. In every pass the nodes beside
    a local minimum merge into it, which leaves about a constant share of
    the links, so long chains also end after few passes. Nulls and links of a
    node to itself are ignored. Only counts reach the driver.
    """
    links = materialize(links.where("a <> b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"), F.col("a").alias("id_a"), F.col("b").alias("id_b")))
    members = links.select(F.col("a").alias("node"), F.col("id_a").alias("id")).union(links.select("b", "id_b")).distinct()
    members = members.withColumn("root", F.col("node"))
    links = links.select("a", "b")
    while not links.isEmpty():
        least = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        least = materialize(least)
        centres = least.where("b > a").select(F.col("a").alias("centre"))
        moves = materialize(least.where("b < a").join(centres, F.col("b") == F.col("centre"), "left_semi").select(F.col("a").alias("old"), F.col("b").alias("new")))
        for end in ("a", "b"):
            links = links.join(moves, F.col(end) == F.col("old"), "left").withColumn(end, F.coalesce("new", end)).drop("old", "new")
        links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        members = materialize(members.join(moves, F.col("root") == F.col("old"), "left").select("node", "id", F.coalesce("new", "root").alias("root")))
    smallest = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(smallest, "root").select(F.col("id").alias("node"), "component")
