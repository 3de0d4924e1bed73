"""Exact running totals over a table in a global order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.scratch import keep


def running_totals(df: DataFrame, order: Sequence[Column], amounts: Sequence[str]) -> DataFrame:
    """Add ``<amount>_before``, the sum of a whole-number column over all earlier rows.

    Rows are range-partitioned by ``order``, which should end in a unique column: each task then
    sums its own run, and the totals of the runs before it are added afterwards. Only one row for
    each task meets in one place. Null amounts count as 0. Pass narrow tables: the rows cross to Python.
    """
    amounts = list(amounts)
    schema = T.StructType([
        *df.schema.fields, T.StructField("_run", T.IntegerType()),
        *(T.StructField(f"{a}_before", T.LongType()) for a in amounts)])

    def sum_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, so_far = TaskContext.get().partitionId(), dict.fromkeys(amounts, 0)
        for batch in batches:
            columns = [*batch.columns, pa.array(np.full(batch.num_rows, run, np.int32))]
            for a in amounts:
                own = batch.column(a).cast(pa.int64()).fill_null(0).to_numpy()
                upto = so_far[a] + np.cumsum(own)
                columns.append(pa.array(upto - own))
                so_far[a] = int(upto[-1]) if len(upto) else so_far[a]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    spark = df.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = keep(df.repartitionByRange(runs, *order).sortWithinPartitions(*order)
                 .mapInArrow(sum_run, schema), "running")
    upto = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = table.groupBy("_run").agg(*(F.sum(a).alias(a) for a in amounts)).select(
        "_run", *(F.coalesce(F.sum(a).over(upto), F.lit(0)).alias(f"_{a}_offset") for a in amounts))
    return table.join(offsets, "_run").select(
        *df.columns, *((F.col(f"{a}_before") + F.col(f"_{a}_offset")).alias(f"{a}_before") for a in amounts))
