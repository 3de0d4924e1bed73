"""What shoppers do before they purchase, from the click log (``shop_events``).

Event types are compared exactly as stored, as in the other reports over this log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import matching
from tessera.sources.tables import read_table


def views_before_purchases(events: DataFrame) -> DataFrame:
    """Each purchase (user, product and time) with its highest price, and the last earlier view of the product."""
    bought = events.where(F.col("event_type") == "purchase").groupBy("user_id", "product_id", "event_time").agg(
        F.max("price").alias("price_paid"))
    views = events.where(F.col("event_type") == "view").select("user_id", "product_id", "event_time", "price")
    return matching.latest_before(bought, views, ["user_id", "product_id"], "event_time", ["price"]).select(
        "user_id", "product_id", F.col("event_time").alias("purchase_time"), "price_paid",
        F.col("latest.event_time").alias("view_time"), F.col("latest.price").alias("price_seen"))


def last_view_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each purchase's user last viewed the product before, and the price shown then."""
    return views_before_purchases(read_table(spark, data_dir, "shop_events"))


def overlapping_visits(events: DataFrame) -> DataFrame:
    """Pairs of recorded sessions of one user that have an instant in common."""
    visits = events.where(F.col("user_session").isNotNull()).groupBy("user_id", "user_session").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    return matching.overlapping_pairs(visits, "user_id", "user_session", "first_event", "last_event").withColumnsRenamed(
        {"user_session_a": "session_a", "user_session_b": "session_b"})


def overlapping_account_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of one account at the same time, which point to accounts used in several places."""
    return overlapping_visits(read_table(spark, data_dir, "shop_events"))


def daily_funnel(events: DataFrame) -> DataFrame:
    """Per UTC date of the view: users who viewed, then carted, then purchased, all within an hour."""
    return matching.three_step_funnel(events, "user_id", "event_time", "event_type", ("view", "cart", "purchase")).select(
        F.col("date").alias("view_date"), F.col("n_first").alias("n_viewers"), F.col("n_second").alias("n_carters"),
        F.col("n_third").alias("n_buyers"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users go from a view to a cart to a purchase within an hour, per day."""
    return daily_funnel(read_table(spark, data_dir, "shop_events"))


# Equivalent SQL (DuckDB dialect), used by the tests.

LAST_VIEW_BEFORE_PURCHASE_SQL = """
WITH p AS (SELECT user_id, product_id, event_time AS t, max(price) AS paid FROM shop_events
           WHERE event_type = 'purchase' GROUP BY ALL),
v AS (SELECT user_id, product_id, event_time AS t, max(price) AS seen FROM shop_events
      WHERE event_type = 'view' GROUP BY ALL)
SELECT p.user_id, p.product_id, p.t AS purchase_time, p.paid AS price_paid, v.t AS view_time, v.seen AS price_seen
FROM p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.product_id = v.product_id AND p.t > v.t
"""

OVERLAPPING_ACCOUNT_VISITS_SQL = """
WITH s AS (SELECT user_id, user_session AS k, min(event_time) AS a, max(event_time) AS b FROM shop_events
           WHERE user_session IS NOT NULL GROUP BY ALL)
SELECT x.user_id, x.k AS session_a, y.k AS session_b, greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end
FROM s x JOIN s y ON x.user_id = y.user_id AND x.k < y.k AND x.a <= y.b AND y.a <= x.b
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, event_type AS k, event_time AS t FROM shop_events
           WHERE event_type IN ('view', 'cart', 'purchase')),
v AS (SELECT u, t, CAST(t AS DATE) AS d FROM e WHERE k = 'view'),
c AS (SELECT DISTINCT v.d, v.u, v.t, c.t AS ct FROM v JOIN e c ON c.k = 'cart' AND c.u = v.u
      AND c.t BETWEEN v.t AND v.t + INTERVAL 60 MINUTE),
b AS (SELECT DISTINCT c.d, c.u FROM c JOIN e p ON p.k = 'purchase' AND p.u = c.u
      AND p.t BETWEEN c.ct AND c.t + INTERVAL 60 MINUTE)
SELECT d AS view_date, count(DISTINCT u) AS n_viewers,
       (SELECT count(DISTINCT u) FROM c WHERE c.d = v.d) AS n_carters, (SELECT count(*) FROM b WHERE b.d = v.d) AS n_buyers
FROM v GROUP BY d
"""
