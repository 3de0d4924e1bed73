"""Streams that follow shoppers: who is in the shop, which carts were left, what was looked at before buying.

Late rows count at their event time. The first two jobs take them however late they are, so they keep
small summaries for good; the third one forgets rows once nothing can match them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.click_stream import click_stream, start_query
from tessera.streaming.sinks import read_latest, upsert_batches

QUIET_MINUTES = 30  # a visit ends with a longer pause
LEFT_MINUTES = 60
CONSIDERED_MINUTES = 60
MINUTE = 60_000_000  # microseconds


# --- who is in the shop ------------------------------------------------------------------------

def visit_slots(events: DataFrame) -> DataFrame:
    """First and last event and number of rows per user, product and slot of the length of a pause.

    Rows of one slot always belong to the same visit, so visits can be put together from slots, and a
    crawler's rows are added up wherever they are read.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(QUIET_MINUTES * MINUTE))
    return events.groupBy("user_id", slot.alias("slot"), "product_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("n"))


def latest_visits(slots: DataFrame) -> DataFrame:
    """Each user's latest visit; ``is_live`` if it isn't over by the time of the newest row of all."""
    # Rows without a user belong to no visit but count for the newest time. They are looked up apart, so that all other
    # steps have the same filter and share one read.
    named, nameless = slots.where("user_id is not null"), slots.where("user_id is null")
    by_slot = named.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = by_slot.withColumn("_pause", pause).where(
        F.col("_pause").isNull() | (F.col("_pause") > QUIET_MINUTES * MINUTE)
    ).groupBy("user_id").agg(F.max("first").alias("visit_start"))
    clock = F.greatest(*[part.agg(F.max(F.unix_micros("last"))).scalar() for part in (named, nameless)])
    # one short row per user is looked up by hash, so that the far more numerous slots need no sorting
    return named.join(begun.hint("shuffle_hash"), "user_id").where("first >= visit_start").groupBy("user_id", "visit_start").agg(
        F.max("last").alias("last_event"), F.sum("n").alias("n_events"), F.count_distinct("product_id").alias("n_products"),
    ).withColumn("is_live", F.unix_micros("last_event") >= clock - QUIET_MINUTES * MINUTE)


def start_live_visits(spark: SparkSession, source: str, output: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    slots = visit_slots(click_stream(spark, source))
    return start_query(slots.writeStream.outputMode("update").foreachBatch(upsert_batches(output)), checkpoint, once)


def read_live_visits(spark: SparkSession, output: str) -> DataFrame:
    return latest_visits(read_latest(spark, output, ["user_id", "slot", "product_id"]))


# --- carts that were left ------------------------------------------------------------------------

def visit_logs(baskets: DataFrame) -> DataFrame:
    """All that is known of each visit: its different cart, removal and purchase rows.

    ``clock`` is the newest event time of any row. Rows without a visit add to the clock alone.
    """
    counts = F.col("visit_id").isNotNull() & F.col("event_type").isin("cart", "remove_from_cart", "purchase")
    row = F.struct(F.col("event_time").alias("at"), "product_id", (F.col("event_type") == "cart").alias("carted"))
    return baskets.groupBy("visit_id").agg(
        F.max("event_time").alias("clock"), F.collect_set(F.when(counts, row)).alias("rows"))


def quiet_carts(visits: DataFrame) -> DataFrame:
    """For each visit the times after which it was quiet for an hour, as far as known, with a cart then.

    ``carts`` is an array of ``left_at`` and ``n_products``. A product is in the cart if its latest rows up to
    then are all cart rows. The hour of the last entry may not be over yet.
    """
    rows = visits.select("visit_id", F.inline("rows"))
    in_order = Window.partitionBy("visit_id").orderBy("at")
    pause = F.unix_micros(F.lead("at").over(in_order)) - F.unix_micros("at")
    quiet = rows.select("visit_id", "at").distinct().withColumn("_pause", pause).where(
        F.col("_pause").isNull() | (F.col("_pause") > LEFT_MINUTES * MINUTE)).select("visit_id", F.col("at").alias("left_at"))
    latest = (
        rows.groupBy("visit_id", "product_id", "at").agg(F.bool_and("carted").alias("carted"))
        .join(quiet, "visit_id").where("at <= left_at")
        .groupBy("visit_id", "left_at", "product_id").agg(F.max_by("carted", "at").alias("in_cart")))
    carts = latest.where("in_cart").groupBy("visit_id", "left_at").agg(F.count("*").alias("n_products")).groupBy("visit_id").agg(
        F.collect_list(F.struct("left_at", "n_products")).alias("carts"))
    return visits.select("visit_id", "clock").join(carts, "visit_id", "left")


def start_left_carts(spark: SparkSession, source: str, output: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Work out the carts of each visit again when rows of it arrive, which may withdraw an earlier report."""
    logs = visit_logs(click_stream(spark, source, table="basket_events"))
    return start_query(logs.writeStream.outputMode("update").foreachBatch(upsert_batches(output, quiet_carts)), checkpoint, once)


def read_left_carts(spark: SparkSession, output: str) -> DataFrame:
    """Carts whose visit has been quiet for over an hour by the newest event time read."""
    visits = read_latest(spark, output, ["visit_id"])
    clock = visits.agg(F.max(F.unix_micros("clock"))).scalar()
    return visits.select("visit_id", F.inline("carts")).where(clock - F.unix_micros("left_at") > LEFT_MINUTES * MINUTE)


# --- what was looked at before a purchase -----------------------------------------------------------

def considered_products(events: DataFrame, others: DataFrame, delay: str = "7 days") -> DataFrame:
    """Each purchase in ``events`` with the same user's views in ``others`` from the hour before it.

    Either side may arrive first. Rows over ``delay`` behind the newest ones may be ignored, so that both
    sides are forgotten in time. The join is also by hour, which spreads a crawler's views over all tasks.
    """
    hour = 60 * MINUTE
    bought = events.where("event_type = 'purchase'").select(
        "user_id", "product_id", F.col("event_time").alias("purchase_time")).withWatermark("purchase_time", delay)
    viewed = others.where("event_type = 'view'").select(
        F.col("user_id").alias("viewer"), F.col("product_id").alias("viewed_product_id"), F.col("event_time").alias("view_time"),
        F.floor(F.unix_micros("event_time") / F.lit(hour)).alias("view_hour")).withWatermark("view_time", delay)
    last = F.floor(F.unix_micros("purchase_time") / F.lit(hour))
    bought = bought.withColumn("hour", F.explode(F.array(last - 1, last)))
    return bought.join(viewed, F.expr(
        f"user_id = viewer and hour = view_hour and view_time <= purchase_time"
        f" and view_time >= purchase_time - interval {CONSIDERED_MINUTES} minutes"
    )).select("user_id", "product_id", "purchase_time", "viewed_product_id", "view_time")


def start_considered_products(spark: SparkSession, source: str, output: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    pairs = considered_products(click_stream(spark, source), click_stream(spark, source))
    return start_query(pairs.writeStream.format("parquet").option("path", output), checkpoint, once)


def read_considered_products(spark: SparkSession, output: str) -> DataFrame:
    """The pairs found so far; rows that the log repeats count once."""
    return spark.read.parquet(output).distinct()


# Equivalent SQL (DuckDB dialect) for the final state of each stream, used by the tests.

LIVE_VISITS_SQL = """
WITH g AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause FROM shop_events),
s AS (SELECT user_id, max(event_time) AS t FROM g WHERE pause IS NULL OR pause > INTERVAL 30 MINUTE GROUP BY user_id)
SELECT e.user_id, s.t AS visit_start, max(event_time) AS last_event, count(*) AS n_events, count(DISTINCT product_id) AS n_products,
       max(event_time) >= (SELECT max(event_time) FROM shop_events) - INTERVAL 30 MINUTE AS is_live
FROM shop_events e JOIN s ON e.user_id = s.user_id AND e.event_time >= s.t GROUP BY e.user_id, s.t
"""

LEFT_CARTS_SQL = """
WITH e AS (SELECT visit_id AS v, product_id AS p, event_time AS t, bool_and(event_type = 'cart') AS carted FROM basket_events
           WHERE visit_id IS NOT NULL AND event_type IN ('cart', 'remove_from_cart', 'purchase') GROUP BY ALL),
q AS (SELECT DISTINCT v, t FROM e WHERE t + INTERVAL 60 MINUTE < (SELECT max(event_time) FROM basket_events)
      AND NOT EXISTS (SELECT 1 FROM e n WHERE n.v = e.v AND n.t > e.t AND n.t <= e.t + INTERVAL 60 MINUTE)),
c AS (SELECT q.v, q.t, e.p, arg_max(e.carted, e.t) AS carted FROM q JOIN e ON e.v = q.v AND e.t <= q.t GROUP BY ALL)
SELECT v AS visit_id, t AS left_at, count(*) AS n_products FROM c WHERE carted GROUP BY ALL
"""

CONSIDERED_PRODUCTS_SQL = """
SELECT DISTINCT p.user_id, p.product_id, p.event_time AS purchase_time, v.product_id AS viewed_product_id, v.event_time AS view_time
FROM shop_events p JOIN shop_events v ON v.user_id = p.user_id AND v.event_type = 'view'
     AND v.event_time BETWEEN p.event_time - INTERVAL 60 MINUTE AND p.event_time
WHERE p.event_type = 'purchase'
"""
