"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import keep


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has two columns of one type, in either direction, repeats allowed; links with a
    null or from a node to itself count for nothing. Each round replaces a node's links by links
    to the smallest neighbour, first for its larger neighbours and then for its smaller ones
    (large-star and small-star), until only stars are left. All steps are joins and minima, so a
    node with very many links is pre-aggregated and its rows can be split over tasks.
    """
    first, second = links.columns
    edges = keep(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(f"{first} is not null and {second} is not null and {first} != {second}").distinct(),
        "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = keep(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = keep(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
