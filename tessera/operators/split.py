"""Reproducible train/test splits.

``keyed_split`` draws each row from a hash of its key and a seed. ``exact_split`` puts exactly
``ceil(fraction * n)`` rows in the test part: rows are ordered by (hash, key), the hash range
is cut into buckets whose sizes are counted in one small aggregate, and only the one bucket that
holds the boundary is ranked, so no step sorts the whole table in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import key_hash, uniform_draw

BUCKET_BITS = 16


def in_test(keys: Sequence[Column | str], fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of keys, chosen by hash."""
    return uniform_draw(keys, seed) < F.lit(float(fraction))


def keyed_split(
    df: DataFrame, keys: Sequence[Column | str], fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """(train, test) with about ``fraction`` of rows in test, by key hash."""
    flag = in_test(keys, fraction, seed)
    return df.where(~flag), df.where(flag)


def draw_distinct(df: DataFrame, col: str, n: int, seed: int) -> DataFrame:
    """``n`` distinct non-NULL values of ``col`` drawn at random, each equally likely however
    many rows it has; all values if there are fewer."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.orderBy(key_hash([col], seed), col).limit(n)


def exact_split_flags(
    df: DataFrame, key: str, fraction: float, seed: int, *, out: str = "in_test"
) -> DataFrame:
    """``df`` with a boolean ``out`` that is true for exactly ``ceil(fraction * n)`` rows.

    ``key`` must be unique. The chosen rows are those with the smallest (hash, key).
    """
    h = key_hash([key], seed)
    hashed = df.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS)
    )
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).orderBy("_b").collect()
    n = sum(r["_n"] for r in counts)
    want = math.ceil(fraction * n - 1e-9)
    if want <= 0:
        return hashed.withColumn(out, F.lit(False)).drop("_h", "_b")
    if want >= n:
        return hashed.withColumn(out, F.lit(True)).drop("_h", "_b")
    seen = 0
    for r in counts:
        if seen + r["_n"] >= want:
            boundary, need = r["_b"], want - seen
            break
        seen += r["_n"]
    last = (
        hashed.where(F.col("_b") == boundary)
        .orderBy("_h", key)
        .offset(need - 1)
        .limit(1)
        .select("_h", key)
        .first()
    )
    cut_h, cut_k = last["_h"], last[key]
    flag = (F.col("_h") < F.lit(cut_h)) | ((F.col("_h") == F.lit(cut_h)) & (F.col(key) <= F.lit(cut_k)))
    return hashed.withColumn(out, flag).drop("_h", "_b")
