"""Compare rows of neighbouring buckets without putting a large bucket into one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(df: DataFrame, key: str, bucket: str, partners: str, block_rows: int) -> DataFrame:
    """Deal rows out to pairs of blocks, so that each pair of neighbouring buckets meets once.

    ``bucket`` is a row's own bucket and ``partners`` an array of the buckets it has to be
    compared with, its own included. A bucket of more than ``block_rows`` rows is cut into blocks
    by the hash of ``key``; no row is left out. The result has one row for each row of ``df`` and
    pair of blocks, with the pair in ``low`` and ``high`` and the row's own side in ``is_low``.
    Two rows meet in exactly one pair if each names the other's bucket.
    """
    sizes = df.groupBy(F.col(bucket).alias("_bucket")).agg(
        F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("_blocks"))
    own = (
        df.join(sizes, F.col(bucket) == F.col("_bucket"))
        .withColumn("_own", F.struct(
            F.col("_bucket").alias("bucket"),
            F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int").alias("block")))
        .drop("_bucket", "_blocks", bucket)
    )
    met = (
        own.withColumn("_partner", F.explode(partners)).drop(partners)
        .join(sizes, F.col("_partner") == F.col("_bucket"))
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_other", F.struct(
            F.col("_bucket").alias("bucket"), F.col("_block").alias("block")))
    )
    return met.select(
        *(c for c in df.columns if c not in (bucket, partners)),
        F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
        (F.col("_own") <= F.col("_other")).alias("is_low"),
    )


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 and the links left[i]-right[i], the smallest item each can reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
