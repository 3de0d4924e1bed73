"""Shards cut along a Hilbert curve, so that filters on several columns skip most files."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.running import running_totals
from tessera.llm.scratch import keep

BITS = 8  # of each dimension
GROUPS_A_SHARD = 32  # groups up to this fraction of a shard stay whole


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Each point's place on the Hilbert curve through a grid of 2^bits cells a side.

    From the highest bit down, the sub-cube that holds the point is numbered in Gray-code order
    within the curve's current orientation: the corner where it enters and the axis it runs along.
    """
    n = len(axes)
    full = (1 << n) - 1
    gray = [w ^ (w >> 1) for w in range(full + 1)]
    number = np.argsort(gray)
    corner = np.array([gray[(w - 1) & ~1] if w else 0 for w in range(full + 1)])
    ones = [(~w & (w + 1)).bit_length() - 1 for w in range(full + 1)]  # trailing 1 bits
    axis = np.array([ones[w if w & 1 else w - 1] % n if w else 0 for w in range(full + 1)])
    entry, along, index = (np.zeros(len(axes[0]), np.int64) for _ in range(3))
    for bit in reversed(range(bits)):
        cell = sum(((np.asarray(a, np.int64) >> bit) & 1) << i for i, a in enumerate(axes)) ^ entry
        turn = (along + 1) % n
        w = number[((cell >> turn) | (cell << (n - turn))) & full]
        index = (index << n) | w
        entry ^= ((corner[w] << turn) | (corner[w] >> (n - turn))) & full
        along = (along + axis[w] + 1) % n
    return index


def quantise(df: DataFrame, column: str, out: str, bits: int = BITS) -> DataFrame:
    """Add the equal-depth bin of a column's value, by the share of rows with smaller values.

    Equal values share a bin and nulls come first. Only distinct values are ordered.
    """
    counts = keep(df.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n")), "values")
    total = counts.agg(F.sum("_n")).first()[0] or 1
    bins = running_totals(counts, [F.col("_value")], ["_n"]).select(
        "_value", F.floor(F.col("_n_before") * (1 << bits) / F.lit(total)).cast("int").alias(out))
    return df.join(bins, df[column].eqNullSafe(bins["_value"])).drop("_value")


def on_curve(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add ``curve``, each row's place on the Hilbert curve through the bins of its dimensions."""
    binned = df
    for i, column in enumerate(dimensions):
        binned = quantise(binned, column, f"_axis{i}")
    axes = [f"_axis{i}" for i in range(len(dimensions))]

    @F.arrow_udf("long")
    def curve(points: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([x.to_numpy(zero_copy_only=False) for x in points.flatten()], BITS))

    return binned.withColumn("curve", curve(F.struct(*axes))).drop(*axes)


def hilbert_shards(df: DataFrame, key: str, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` to every row: equal runs of rows along the curve.

    Shards differ by one row at most. Within a shard, ``slot`` counts from 0 in curve order. Rows
    with the same place on the curve are ordered by ``key`` and then by the other columns. Pass a
    narrow table and join the result to the wide one.
    """
    order = ["curve", key, *(c for c in df.columns if c != key)]
    placed = on_curve(df, dimensions).withColumn("_one", F.lit(1))
    placed = keep(running_totals(placed, [F.col(c) for c in order], ["_one"]), "curve")
    rows = placed.count()
    place = F.col("_one_before")
    shard = F.floor(place * shards / F.lit(max(rows, 1))).cast("int")
    starts = F.array(*(F.lit(-(-i * rows // shards)) for i in range(shards)))
    return placed.withColumns({"shard": shard}).withColumn(
        "slot", (place - F.element_at(starts, F.col("shard") + 1)).cast("long")).drop("_one", "_one_before")


def hilbert_group_shards(
        df: DataFrame, key: str, dimensions: Sequence[str], shards: int, size: str, group: Column) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``: runs of near equal total ``size`` that don't split groups.

    A group, such as the copies of one text, lies where its first row lies on the curve, and the curve
    is cut at the end of a group that is nearest to an equal share. Groups above 1/GROUPS_A_SHARD of a
    shard would make the sizes unequal: their rows keep their own places and may be cut apart. Shards
    then differ by no more than that fraction, or by one row if a row is larger. ``size`` holds whole
    numbers, null counting as 0, and rows whose group is null form a group. Slots count from 0.
    """
    placed = keep(on_curve(df, dimensions).withColumn("_group", F.coalesce(group.cast("string"), F.lit(""))), "placed")
    groups = keep(placed.groupBy("_group").agg(
        F.min("curve").alias("_start"), F.coalesce(F.sum(size), F.lit(0)).alias("_amount")), "groups")
    total = max(groups.agg(F.sum("_amount")).first()[0] or 0, 1)
    large = F.broadcast(groups.where(F.col("_amount") * shards * GROUPS_A_SHARD > total).select("_group"))  # few by definition
    whole = placed.join(large, "_group", "left_anti").join(groups.select("_group", "_start"), "_group").withColumn("_whole", F.lit(True))
    apart = placed.join(large, "_group", "left_semi").withColumns({"_start": F.col("curve"), "_whole": F.lit(False)})
    order = ["_start", "_group", "curve", key, *(c for c in df.columns if c != key)]
    rows = whole.unionByName(apart).withColumns({"_one": F.lit(1), "_size": F.coalesce(size, F.lit(0)).cast("long")})
    rows = keep(running_totals(rows, [F.col(c) for c in order], ["_one", "_size"]).withColumn(
        "_unit", F.when(F.col("_whole"), -1).otherwise(F.col("_one_before"))), "curve")

    # Equal shares end inside at most one unit each, a whole group or a row; cut at its nearer end.
    unit = ["_start", "_group", "_unit"]
    end = F.col("_size_before") + F.col("_size")
    shares = [i * total // shards for i in range(1, shards)]
    ends_inside = F.exists(F.array(*map(F.lit, shares)).cast("array<long>"), lambda s: (F.col("_size_before") <= s) & (s < end))
    crossed = rows.where(ends_inside).select(unit).distinct()
    spans = rows.join(F.broadcast(crossed), unit).groupBy(unit).agg(
        F.min("_size_before").alias("low"), F.max(end).alias("high"),
        F.min("_one_before").alias("first"), F.max(F.col("_one_before") + 1).alias("after")).collect()
    cuts = [0]
    for share in shares:
        cuts += [s.first if share - s.low <= s.high - share else s.after for s in spans if s.low <= share < s.high][:1]
    starts = F.array(*(F.lit(c).cast("long") for c in cuts))
    shard = F.size(F.filter(starts, lambda c: c <= F.col("_one_before"))) - 1
    return rows.withColumn("shard", shard).select(
        *df.columns, "curve", "shard", (F.col("_one_before") - F.get(starts, F.col("shard"))).alias("slot"))


def write_shards(df: DataFrame, path: str, files: int) -> None:
    """Write rows with ``shard`` and ``slot`` to a folder for each shard, each file a run of the curve."""
    df.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)
