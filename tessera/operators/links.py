"""Steps through a graph whose links are shared groups, such as products in one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.conf import shared_dir


def steps_from(start: DataFrame, items: DataFrame, node: str, group: str) -> DataFrame:
    """All nodes that can be reached from ``start`` (one column, ``node``), with the fewest ``steps``.

    Two nodes are linked if they share a group in ``items``. Each round goes from the newest nodes to their
    groups and on to the other nodes in them. The links themselves, whose number grows with the square of a
    group, are never formed, and a group is used once. Rounds end when no new node is found.
    """
    shared_dir(items.sparkSession)  # sets the checkpoint folder
    items = items.select(node, group).distinct().checkpoint()
    reached = newest = start.select(node).distinct().withColumn("steps", F.lit(0)).checkpoint()
    steps = 0
    while not newest.isEmpty():
        steps += 1
        groups = items.join(newest, node, "left_semi").select(group).distinct()
        found = items.join(groups, group, "left_semi").select(node).distinct()
        newest = found.join(reached, node, "left_anti").withColumn("steps", F.lit(steps)).checkpoint()
        items = items.join(groups, group, "left_anti").checkpoint()
        reached = reached.unionByName(newest)
    return reached
