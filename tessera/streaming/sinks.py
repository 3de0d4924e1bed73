"""An idempotent sink for running aggregates.

Stateful aggregations run in ``update`` mode: each micro-batch emits only the keys whose value
changed. ``upsert_batches`` writes those rows below ``<path>/batch=<id>``, replacing that folder
if a failed batch is retried with the same id, so a restart never double counts. The current
table is the row of the newest batch for every key (``read_latest``), an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import versions


def upsert_batches(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that stores each batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def newest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the row of the newest ``batch``, that column included."""
    values = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """For each key, the row written by the newest batch."""
    return newest_rows(spark.read.parquet(path), keys).drop("batch")


def merge_batches(path: str, keys: Sequence[str], derive: Callable[[DataFrame], DataFrame], keep: int = 10):
    """A ``foreachBatch`` function that merges each batch's changed rows into one table, and derives
    a second one from it.

    The work of a batch depends on the number of keys, not on the number of batches before it.
    Both tables appear together as a new version (see ``sources.versions``). Of the versions that
    this stream has written since its start, the last ``keep`` stay. A retried batch merges the
    same rows again.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        before = versions.newest(spark, path)
        if before:
            rows = rows.unionByName(spark.read.parquet(f"{before}/state"))

        def fill(version: str) -> None:
            newest_rows(rows, keys).write.parquet(f"{version}/state")
            derive(spark.read.parquet(f"{version}/state").drop("batch")).write.parquet(f"{version}/derived")

        written.append(versions.write_version(spark, path, fill))
        if len(written) > keep:
            versions.drop_own(spark, written.pop(0))

    return write


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """The derived table of the newest version."""
    return spark.read.parquet(f"{versions.newest(spark, path)}/derived")
