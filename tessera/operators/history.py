"""Histories with validity periods, kept up to date from daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_snapshots(history: DataFrame | None, snapshots: DataFrame, key: str, value: str) -> DataFrame:
    """Bring ``history`` up to date with the ``snapshots`` of one or more days.

    ``snapshots`` has at most one row for each ``key`` and ``date``. The result has one row for each period
    in which a key's listed ``value`` stayed the same: ``key``, ``value``, ``valid_from`` and ``valid_to``, the
    date on which the next period begins, NULL for the last one. Days without a listing neither end nor begin a
    period. Days have to come in order, but may come again: a repeated snapshot changes nothing.
    """
    listed = snapshots.select(key, "date", value, F.lit(1).alias("_new"))
    if history is not None:
        listed = listed.unionByName(history.select(key, F.col("valid_from").alias("date"), value, F.lit(0).alias("_new")))
    days = Window.partitionBy(key).orderBy("date")
    return (
        listed.groupBy(key, "date").agg(F.max_by(value, "_new").alias(value))
        .withColumn("_before", F.lag(value).over(days)).where(F.col("_before").isNull() | (F.col("_before") != F.col(value)))
        .select(key, value, F.col("date").alias("valid_from"), F.lead("date").over(days).alias("valid_to")))
