"""Sessionisation of event logs.

``gap_sessions`` splits each user's events into runs separated by more than ``gap`` of
inactivity without ever sorting one user's events in a single task. Events are first reduced
to one summary per (user, time slot of width ``gap``): all events of one slot lie less than
``gap`` apart, so a slot never straddles two sessions. That reduction is a plain aggregate, and
partial aggregation collapses a hot user inside each map task. Only slot summaries are then
ordered per user; a user has at most (time span / gap) of them however many events they
produce, so the window over them is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(
    events: DataFrame,
    *,
    user: str = "user_id",
    ts: str = "event_time",
    event_type: str = "event_type",
    gap_minutes: int = 30,
    counted_types: dict[str, str] | None = None,
) -> DataFrame:
    """One row per session: user, session_start, session_end, n_events and one count per
    entry of ``counted_types`` (output column -> exact event type)."""
    if counted_types is None:
        counted_types = {"n_views": "view", "n_purchases": "purchase"}
    gap_us = gap_minutes * 60 * 1_000_000
    us = F.unix_micros(F.col(ts))
    slot_aggs = [
        F.min(ts).alias("_start"),
        F.max(ts).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
    ] + [F.count_if(F.col(event_type) == F.lit(v)).alias(f"_{k}") for k, v in counted_types.items()]
    slots = (
        events.select(user, ts, event_type)
        .withColumn("_slot", F.floor(us / F.lit(gap_us)))
        .groupBy(user, "_slot")
        .agg(*slot_aggs)
    )
    w = Window.partitionBy(user).orderBy("_slot")
    prev_end = F.lag("_end").over(w)
    starts = F.when(
        prev_end.isNull()
        | ((F.unix_micros(F.col("_start")) - F.unix_micros(prev_end)) > F.lit(gap_us)),
        1,
    ).otherwise(0)
    numbered = slots.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    out = numbered.groupBy(user, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").cast("bigint").alias("n_events"),
        *[F.sum(f"_{k}").cast("bigint").alias(k) for k in counted_types],
    )
    return out.select(user, "session_start", "session_end", "n_events", *counted_types)


def recorded_sessions(
    events: DataFrame,
    *,
    session: str = "user_session",
    user: str = "user_id",
    ts: str = "event_time",
    event_type: str = "event_type",
    price: str = "price",
    purchase: str = "purchase",
) -> DataFrame:
    """One row per non-NULL recorded session id: smallest user, first and last event, event
    count, purchase count and purchase value (0 when none)."""
    is_purchase = F.col(event_type) == F.lit(purchase)
    return (
        events.where(F.col(session).isNotNull())
        .groupBy(session)
        .agg(
            F.min(user).alias(user),
            F.min(ts).alias("first_event"),
            F.max(ts).alias("last_event"),
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(is_purchase).alias("n_purchases"),
            F.coalesce(F.sum(F.when(is_purchase, F.col(price))), F.lit(0.0)).alias("purchase_value"),
        )
    )
