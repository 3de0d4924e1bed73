"""Intermediate tables, kept in the folder that all machines of the cluster share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.conf import new_run_dir


BROADCAST_CELLS = 2_000_000  # about 32 MB
TEXTS_PER_BATCH = 500


def small_batches(df: DataFrame) -> DataFrame:
    """Let the session send whole texts to Python in small batches, to bound a worker's memory."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key, "10000")) <= TEXTS_PER_BATCH:
        conf.set(key, str(TEXTS_PER_BATCH))
    return df


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and return the table.

    Later steps read the rows instead of computing them again, survive lost executors, and plan
    with the table's true size. The files stay below ``spark.checkpoint.dir`` until the cluster
    clears that folder.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_sized(df: DataFrame, side: DataFrame, on: Sequence[str], how: str, cells: Column | None = None) -> DataFrame:
    """Join a wide table with a narrow one, without moving the wide one if the other is small.

    ``side`` is a kept table and ``cells`` the number of values in one of its rows, by default the
    number of its columns. Up to BROADCAST_CELLS it is sent to all machines; beyond that both sides
    are shuffled. The result is the same.
    """
    total = side.agg(F.sum(F.lit(len(side.columns)) if cells is None else cells)).first()[0] or 0
    return df.join(F.broadcast(side) if total <= BROADCAST_CELLS else side, list(on), how)
