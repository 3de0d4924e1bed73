"""Top-k and ranked frequency tables.

Every top-k here keeps its limit inside the plan (``orderBy(...).limit(k)`` becomes a
per-partition top-k followed by a merge of at most ``k`` rows per partition), so nothing but the
``k`` winners ever meets in one task. Ranks are numbered after the limit, over at most ``k`` rows.
``rows_below`` ranks a whole table instead, from range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.conf import shared_dir


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column | str],
    *,
    rank_col: str = "rank",
    offset: int = 0,
) -> DataFrame:
    """Rows ``offset`` to ``offset + k - 1`` of ``df`` under ``order``, with a 1-based rank.

    ``order`` must be a total order (end it with a unique column) for a repeatable result.
    """
    order_cols = _sort_cols(order)
    ranked = df.orderBy(*order_cols)
    if offset:
        ranked = ranked.offset(offset)
    ranked = ranked.limit(k)
    w = Window.orderBy(*order_cols)
    return ranked.withColumn(rank_col, (F.row_number().over(w) + F.lit(offset)).cast("int"))


def value_counts(
    df: DataFrame, col: str, *, count_col: str = "n", drop_null: bool = False
) -> DataFrame:
    """Rows per distinct value of ``col``; NULL forms its own group unless ``drop_null``."""
    src = df.where(F.col(col).isNotNull()) if drop_null else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def leading_values(
    df: DataFrame,
    col: str,
    k: int,
    *,
    count_col: str = "n",
    skip: int = 0,
    drop_null: bool = True,
) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with rank (1 = most frequent) and count.

    Ties are broken by the value in ascending binary order; NULL is left out unless
    ``drop_null`` is False, in which case it sorts before every value on a tie. ``skip``
    drops that many leaders first.
    """
    counts = value_counts(df, col, count_col=count_col, drop_null=drop_null)
    return top_k(
        counts, k, [F.desc(count_col), F.asc_nulls_first(col)], offset=skip
    ).select("rank", col, count_col)


def rows_below(df: DataFrame, col: str) -> DataFrame:
    """For each non-NULL value of ``col``, how many rows have a lower one: ``col``, ``below``.

    Equal values are counted first. The values are then range-partitioned; each partition adds up
    its own counts in order, and only the partitions' totals, one row each, meet in one task.
    """
    shared_dir(df.sparkSession)  # sets the checkpoint folder, which fixes who lies in which partition
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = value_counts(df, col, count_col="_n", drop_null=True).repartitionByRange(parts, col).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    ahead = ranged.groupBy("_part").agg(F.sum("_n").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(*earlier)), F.lit(0)).alias("_ahead"))
    own = F.sum("_n").over(Window.partitionBy("_part").orderBy(col).rowsBetween(*earlier))
    return ranged.withColumn("_own", F.coalesce(own, F.lit(0))).join(F.broadcast(ahead), "_part").select(
        col, (F.col("_own") + F.col("_ahead")).alias("below"))
