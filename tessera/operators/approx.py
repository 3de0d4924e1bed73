"""Approximate aggregates for whole-log profiling.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): exact-list mode
for small groups, HLL registers for large ones, relative standard error about 0.8% at
``lg_k=14``; sketches merge across partitions (and can be stored and unioned later). Quantiles
use Spark's Greenwald-Khanna summary (``percentile_approx``). No group is ever materialised in
one task.

``heavy_hitters`` finds the most frequent values with Spark's own frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` (an aggregate expression)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_by(
    df: DataFrame, keys: list[str], col: str, *, lg_k: int = 14, out: str = "approx_users"
) -> DataFrame:
    """Estimated distinct ``col`` values per group."""
    return df.groupBy(*keys).agg(approx_distinct(col, lg_k).alias(out))


def approx_quartiles_by(
    df: DataFrame, keys: list[str], col: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Exact non-NULL count and approximate 25th, 50th and 75th percentiles per group.

    Each percentile is a value of the group whose rank is within ``n / accuracy`` of exact.
    """
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(col).alias("n_priced"), q.alias("_q"))
        .select(
            *keys, "n_priced",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        )
    )


def heavy_hitters(df: DataFrame, col: str, k: int, *, tracked: int = 10_000, out: str = "est_events") -> DataFrame:
    """The ``k`` values with the most rows by a frequent-items sketch; NULL values are left out.

    A count is off by at most 3.5 / ``tracked`` of the non-NULL rows; counts are exact while no
    more than ``tracked`` values occur.
    """
    top = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("_t"))
    return top.select(F.inline("_t")).select(F.col("item").alias(col), F.col("count").alias(out))


def distinct_sketches(df: DataFrame, keys: list[str], col: str, *, lg_k: int = 14, out: str = "user_sketch") -> DataFrame:
    """Rows and a mergeable sketch of the distinct ``col`` values per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"), F.hll_sketch_agg(col, lg_k).alias(out))
