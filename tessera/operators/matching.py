"""Joins in time: the latest earlier row, intervals that overlap, and steps taken in order.

Logs have accounts, such as crawlers, with a large share of all rows. Every join here therefore also
splits by time, so that one account's rows are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import MICROS_PER_DAY, utc_date

MINUTE = 60_000_000  # microseconds


def _slot(ts: str, width: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width))


def latest_before(
    rows: DataFrame, others: DataFrame, by: Sequence[str], ts: str, values: Sequence[str], slot: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add to each of ``rows`` a struct ``latest``: ``ts`` and ``values`` of the last of ``others`` before it.

    Both tables have the columns ``by`` and ``ts``; rows at the very same time don't count as earlier. Of
    several at the latest time, the one with the highest values is taken, a NULL value being lowest. Without
    an earlier row ``latest`` is NULL. Rows are merged in time order within slots of ``slot`` microseconds; what
    earlier slots end on comes from one summary for each slot.
    """
    seen = F.struct(ts, *values)
    merged = rows.select("*", F.lit(True).alias("_asks"), F.lit(None).alias("_seen")).unionByName(
        others.select(*by, ts, seen.alias("_seen"), F.lit(False).alias("_asks")), allowMissingColumns=True)
    keys = [*by, "_slot"]
    merged = merged.withColumn("_slot", _slot(ts, slot))
    earlier = Window.partitionBy(*keys).orderBy(F.unix_micros(ts)).rangeBetween(Window.unboundedPreceding, -1)
    own = merged.withColumn("_own", F.max("_seen").over(earlier)).where("_asks")
    before = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy(*keys).agg(F.max("_seen").alias("_last"), F.bool_or("_asks").alias("_asked")).withColumn(
        "_carried", F.max("_last").over(before)).where("_asked and _carried is not null").select(*keys, "_carried")
    return own.join(carried, keys, "left").select(*rows.columns, F.coalesce("_own", "_carried").alias("latest"))


def overlapping_pairs(
    spans: DataFrame, by: str, key: str, start: str, end: str, width: int = 15 * MINUTE, factor: int = 4,
) -> DataFrame:
    """Pairs of rows with the same ``by`` whose times from ``start`` to ``end``, both included, overlap.

    Returns ``by``, ``<key>_a`` and ``<key>_b`` (the smaller first), ``overlap_start`` and ``overlap_end``. Of two
    spans that overlap, the later one starts within the other. So starts are looked up in buckets of time that
    the other spans fill. A span lies in buckets about as wide as itself, hence in few of them, and a start
    looks into one bucket of each width that occurs.
    """
    longest = spans.agg(F.max(F.unix_micros(end) - F.unix_micros(start))).first()[0] or 0
    widths = [width]
    while widths[-1] < longest:
        widths.append(widths[-1] * factor)
    lasts = F.unix_micros(end) - F.unix_micros(start)
    fitting = F.lit(widths[-1])
    for w in reversed(widths[:-1]):
        fitting = F.when(lasts <= w, F.lit(w)).otherwise(fitting)
    filled = spans.withColumn("_width", fitting.cast("long")).select(
        by, "_width", F.explode(F.sequence(F.floor(F.unix_micros(start) / F.col("_width")), F.floor(F.unix_micros(end) / F.col("_width"))))
        .alias("_bucket"), F.col(key).alias("_key"), F.col(start).alias("_start"), F.col(end).alias("_end"))
    starts = spans.withColumn("_width", F.explode(F.array(*[F.lit(w).cast("long") for w in widths]))).withColumn(
        "_bucket", F.floor(F.unix_micros(start) / F.col("_width")))
    within = (F.col(start) <= F.col("_end")) & (
        (F.col(start) > F.col("_start")) | ((F.col(start) == F.col("_start")) & (F.col(key) > F.col("_key"))))
    return starts.join(filled, [by, "_width", "_bucket"]).where(within).select(
        by, F.least(key, "_key").alias(f"{key}_a"), F.greatest(key, "_key").alias(f"{key}_b"),
        F.col(start).alias("overlap_start"), F.least(end, "_end").alias("overlap_end"))


def steps_by_slot(
    events: DataFrame, user: str, ts: str, kind: str, steps: tuple[str, str, str], minutes: int = 60, slot: int = 60 * MINUTE,
) -> DataFrame:
    """First steps with their slot of time, and each later step once for every slot from which it can be reached.

    Slots as long as ``minutes`` copy a later step to two of them at most. Shorter ones would copy it more often,
    longer ones would put more of a crawler's rows into one task.
    """
    first, second, third = (F.col(kind) == step for step in steps)
    at = F.unix_micros(ts)
    return events.where(F.col(kind).isin(*steps)).select(
        user, at.alias("_at"), F.when(first, at).alias("_first"), second.alias("_second"), third.alias("_third"),
        F.explode(F.sequence(F.floor((at - F.when(first, 0).otherwise(minutes * MINUTE)) / slot), F.floor(at / slot))).alias("_slot"))


def three_step_funnel(
    events: DataFrame, user: str, ts: str, kind: str, steps: tuple[str, str, str], minutes: int = 60, slot: int = 60 * MINUTE,
) -> DataFrame:
    """Per UTC date of the first step: distinct users who took it, then the second, then all three in order.

    All steps lie within ``minutes`` of the first one; steps at the same time are in order. A day has a whole
    number of slots (see ``steps_by_slot``). In each slot the latest first step before a later one decides, as it
    leaves the most time. What slots find is merged by user and date.
    """
    limit = minutes * MINUTE
    reached = steps_by_slot(events, user, ts, kind, steps, minutes, slot)
    so_far = Window.partitionBy(user, "_slot").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    chained = (
        reached.withColumn("_first", F.max("_first").over(so_far))
        .withColumn("_both", F.max(F.when(F.col("_second"), F.col("_first"))).over(so_far)))
    day = utc_date(F.timestamp_micros(F.col("_slot") * slot))
    users = chained.where(F.col("_first").isNotNull()).groupBy(day.alias("date"), user).agg(
        F.bool_or(F.col("_second") & (F.col("_at") - F.col("_first") <= limit)).alias("_second"),
        F.bool_or(F.col("_third") & (F.col("_at") - F.col("_both") <= limit)).alias("_third"))
    return users.groupBy("date").agg(
        F.count("*").alias("n_first"), F.count_if("_second").alias("n_second"), F.count_if("_third").alias("n_third"))
