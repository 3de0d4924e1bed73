"""Categorical codebooks, indicator coding and scaling.

A codebook is computed as one distributed aggregate over all categorical columns at once
(``stack`` to long form, then ``groupBy(column, level)``). Only a fitted model takes its levels to
the driver, which also holds a coefficient for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_codebook(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column and non-NULL level: ``column_name, level, n, code``.

    Codes number levels by falling frequency, ties by level in ascending binary order, from 0.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("level"))
        for c in cols
    ])
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("level"))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def collect_levels(codebook: DataFrame) -> dict[str, list[str]]:
    """Levels of each column in code order, for a model that has a coefficient for each."""
    out: dict[str, list[str]] = {}
    for r in sorted(codebook.select("column_name", "level", "code").collect(), key=lambda r: (r["column_name"], r["code"])):
        out.setdefault(r["column_name"], []).append(r["level"])
    return out


def one_hot_long(df: DataFrame, key: str, codebook: DataFrame, cols: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Long-form indicator coding: one row per key, column and slot with value 0 or 1.

    A column with k levels in ``codebook`` gets slots 0 .. k - 2; a value with code c < k - 1 sets slot c.
    """
    last = codebook.groupBy("column_name").agg(F.max("code").alias("_last"))
    book = codebook.select("column_name", "level", "code").join(last.where("_last > 0"), "column_name")
    answers = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("level")) for c in cols])
    return df.select(key, *carry, F.inline(answers)).join(book, ["column_name", "level"]).select(
        key, "column_name", F.explode(F.sequence(F.lit(0), F.col("_last") - 1)).alias("slot"), "code", *carry,
    ).select(key, "column_name", "slot", (F.col("slot") == F.col("code")).cast("int").alias("value"), *carry)


def fixed_indicators(col: str, values: Sequence[str], names: Sequence[str], *, normalise: bool = True) -> list[Column]:
    """One 0/1 column per value; with ``normalise`` the cell is trimmed and lower-cased first.
    NULL or any other value gives 0 everywhere."""
    c = F.col(f"`{col}`")
    if normalise:
        c = F.lower(F.trim(c))
    return [F.when(c == F.lit(v), 1).otherwise(0).alias(n) for v, n in zip(values, names)]


def deviations(df: DataFrame, cols: Sequence[str]) -> list[float | None]:
    """The sample standard deviation of each column, in one pass."""
    row = df.agg(*[F.stddev_samp(F.col(f"`{c}`").cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    return list(row)


def scaled_columns(cols: Sequence[str], by: Sequence[float | None]) -> list[Column]:
    """Each column divided by its deviation, without centring. A column whose deviation is 0 or
    undefined becomes 0; NULL stays NULL."""
    out = []
    for c, s in zip(cols, by):
        x = F.col(f"`{c}`").cast("double")
        val = x / F.lit(float(s)) if s is not None and s > 0 else F.lit(0.0)
        out.append(F.when(x.isNotNull(), val).alias(c))
    return out


def std_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Divide each column by its sample standard deviation, without centring.

    The deviations are fitted in one aggregate pass (one number per column reaches the
    driver, as with Spark ML's ``StandardScaler``) and applied as literals.
    """
    return df.select(*[F.col(f"`{k}`") for k in keep], *scaled_columns(cols, deviations(df, cols)))


def dense_index(df: DataFrame, col: str, out: str = "index", buckets: int = 4096) -> DataFrame:
    """The distinct non-NULL values of ``col``, numbered from 0 without gaps in 32 bits.

    Values are numbered within hash buckets, and each bucket starts where the one before ends,
    so no task orders all values. The numbers depend on the set of values alone.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    sizes = values.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1
    return values.withColumn("_p", place).join(starts, "_b").select(
        col, (F.col("_start") + F.col("_p")).cast("int").alias(out))
