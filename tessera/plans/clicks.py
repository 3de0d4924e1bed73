"""Reports over the web-shop click log (``shop_events``).

Event types and brands are compared exactly as stored: the log carries stray spellings such as
``'VIEW'`` or ``'view '`` and brands differing only by case, and each is its own value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators import approx, behavior, sessions
from tessera.operators.ranking import leading_values, top_k
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path

EVENT_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
    "price", "user_id", "user_session",
]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def leading_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five non-NULL brands with the most rows, with rank and row count."""
    return behavior.leading_brands(_events(spark, data_dir), 5)


def user_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine features per user: view and cart counts, counts for the five leading brands, and
    the sum and mean of prices over all event types."""
    return behavior.user_behavior_features(_events(spark, data_dir))


def brand_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per brand value, NULL as its own group, largest first."""
    counts = _events(spark, data_dir).groupBy("brand").agg(F.count(F.lit(1)).alias("n_events"))
    return counts.orderBy(F.desc("n_events"), F.asc_nulls_first("brand"))


def distinct_brand_and_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brand values (with and without NULL) and distinct users, in one pass."""
    ev = _events(spark, data_dir)
    named = F.count_distinct("brand")
    return ev.agg(
        (named + F.coalesce(F.max(F.col("brand").isNull().cast("int")), F.lit(0))).cast("bigint").alias("n_brand_values"),
        named.alias("n_named_brands"),
        F.count_distinct("user_id").alias("n_users"),
    )


def events_for_top_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the most frequent named brand, matched case-sensitively."""
    ev = _events(spark, data_dir)
    top = leading_values(ev, "brand", 1).select("brand")
    return ev.join(F.broadcast(top), "brand", "left_semi").select(*EVENT_COLUMNS)


def costly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows priced above 100; a NULL price fails."""
    ev = _events(spark, data_dir)
    return ev.where((F.col("event_type") == "purchase") & (F.col("price") > 100)).select(*EVENT_COLUMNS)


def _price_stats() -> list:
    return [
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.sum("price").alias("sum_price"),
        F.stddev_samp("price").alias("stddev_price"),
    ]


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows, priced rows, min, max, mean, total and sample deviation of price."""
    return _events(spark, data_dir).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        *_price_stats(),
    ).select("category_id", "n_rows", "n_priced", "min_price", "max_price", "mean_price",
             "sum_price", "stddev_price")


def click_log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-log row count and price totals, with the sum formatted for people."""
    totals = _events(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"), *_price_stats())
    return totals.withColumn("formatted_sum", F.format_number("sum_price", 2))


def brand_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's purchase value and its share of all purchase value (NULL brand included)."""
    purchases = _events(spark, data_dir).where(F.col("event_type") == "purchase")
    per_brand = purchases.groupBy("brand").agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("purchase_value")
    )
    total = per_brand.agg(F.sum("purchase_value")).scalar()
    return per_brand.withColumn("share", F.try_divide(F.col("purchase_value"), total))


def category_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL category paths, in ascending binary order."""
    ev = _events(spark, data_dir)
    return ev.where(F.col("category_code").isNotNull()).select("category_code").distinct().orderBy("category_code")


def priciest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the highest price seen, ties by smaller product id."""
    per_product = (
        _events(spark, data_dir).where(F.col("price").isNotNull())
        .groupBy("product_id").agg(F.max("price").alias("max_price"))
    )
    return top_k(per_product, 20, [F.desc("max_price"), F.asc("product_id")]).select(
        "rank", "product_id", "max_price"
    )


def _view_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    # One aggregate gives both sides of the view/purchase joins: the per-user view count and
    # purchase count. Each join variant is then a filter on which side is present.
    return _events(spark, data_dir).groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "view").alias("n_views"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
    )


def _nullif_zero(c: str):
    return F.when(F.col(c) > 0, F.col(c)).alias(c)


def viewers_with_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of viewers to purchasers: every viewer, purchase count NULL when none."""
    counts = _view_purchase_counts(spark, data_dir)
    return counts.where(F.col("n_views") > 0).select("user_id", "n_views", _nullif_zero("n_purchases"))


def viewers_who_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of viewers and purchasers, with both counts."""
    counts = _view_purchase_counts(spark, data_dir)
    return counts.where((F.col("n_views") > 0) & (F.col("n_purchases") > 0))


def purchasers_with_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join of viewers to purchasers: every purchaser, view count NULL when none."""
    counts = _view_purchase_counts(spark, data_dir)
    return counts.where(F.col("n_purchases") > 0).select("user_id", _nullif_zero("n_views"), "n_purchases")


def user_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split at more than thirty minutes of inactivity, per user."""
    return sessions.gap_sessions(_events(spark, data_dir), gap_minutes=30)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recorded session id: user, time span, events and purchase value."""
    return sessions.recorded_sessions(_events(spark, data_dir))


def approx_users_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per named brand (HLL sketch, about 0.8% standard error)."""
    ev = _events(spark, data_dir).where(F.col("brand").isNotNull())
    return approx.approx_distinct_by(ev, ["brand"], "user_id")


def approx_price_quartiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per category, rank error at most 0.01% of the group."""
    return approx.approx_quartiles_by(_events(spark, data_dir), ["category_id"], "price")


def approx_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty leading named brands by a frequent-items sketch (error under 0.05% of rows)."""
    return approx.heavy_hitters(_events(spark, data_dir), "brand", 20)


def daily_brand_user_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored distinct-user sketch per UTC day and brand, with the day's users and those of the
    month so far, which come from the stored sketches alone."""
    root = versions.table_root(spark, "daily_brand_user_sketches", table_path(data_dir, "shop_events"))
    ev = _events(spark, data_dir).where(F.col("brand").isNotNull()).withColumn("event_date", utc_date("event_time"))
    stored = approx.distinct_sketches(ev, ["event_date", "brand"], "user_id")
    version = versions.write_version(spark, root, lambda path: stored.write.parquet(f"{path}/sketches"))
    so_far = Window.partitionBy("brand", F.trunc("event_date", "month")).orderBy("event_date")
    return spark.read.parquet(f"{version}/sketches").select(
        "event_date", "brand", "n_events", "user_sketch",
        F.hll_sketch_estimate("user_sketch").cast("double").alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("user_sketch").over(so_far)).cast("double").alias("approx_users_month"))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact events and estimated distinct users per UTC day."""
    ev = _events(spark, data_dir).withColumn("event_date", utc_date("event_time"))
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        approx.approx_distinct("user_id").alias("approx_users"),
    )


# Equivalent SQL (DuckDB dialect) for each report over the raw table, used by the tests.

USER_BEHAVIOR_FEATURES_SQL = """
WITH counts AS (
  SELECT brand, count(*) AS n FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
), leaders AS (
  SELECT brand, row_number() OVER (ORDER BY n DESC, brand) AS rnk
  FROM (SELECT * FROM counts ORDER BY n DESC, brand LIMIT 5)
)
SELECT e.user_id,
       count(*) FILTER (WHERE e.event_type = 'view') AS view_count,
       count(*) FILTER (WHERE e.event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE l.rnk = 1) AS brand_1,
       count(*) FILTER (WHERE l.rnk = 2) AS brand_2,
       count(*) FILTER (WHERE l.rnk = 3) AS brand_3,
       count(*) FILTER (WHERE l.rnk = 4) AS brand_4,
       count(*) FILTER (WHERE l.rnk = 5) AS brand_5,
       coalesce(sum(e.price), 0) AS price_sum,
       coalesce(avg(e.price), 0) AS price_mean
FROM shop_events e LEFT JOIN leaders l ON e.brand = l.brand
GROUP BY e.user_id
"""

LEADING_BRANDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, brand) AS INTEGER) AS rank, brand, n_events
FROM (SELECT brand, count(*) AS n_events FROM shop_events WHERE brand IS NOT NULL
      GROUP BY brand ORDER BY n_events DESC, brand LIMIT 5)
"""

BRAND_VALUE_COUNTS_SQL = """
SELECT brand, count(*) AS n_events FROM shop_events GROUP BY brand
"""

DISTINCT_BRAND_AND_USER_COUNTS_SQL = """
SELECT count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS n_brand_values,
       count(DISTINCT brand) AS n_named_brands,
       count(DISTINCT user_id) AS n_users
FROM shop_events
"""

EVENTS_FOR_TOP_BRAND_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session
FROM shop_events
WHERE brand = (SELECT brand FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
               ORDER BY count(*) DESC, brand LIMIT 1)
"""

COSTLY_PURCHASES_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session
FROM shop_events WHERE event_type = 'purchase' AND price > 100
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT category_id, count(*) AS n_rows, count(price) AS n_priced, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price, sum(price) AS sum_price,
       stddev_samp(price) AS stddev_price
FROM shop_events GROUP BY category_id
"""

CLICK_LOG_TOTALS_SQL = """
SELECT count(*) AS n_rows, max(price) AS max_price, avg(price) AS mean_price,
       sum(price) AS sum_price, stddev_samp(price) AS stddev_price,
       format('{:,.2f}', sum(price)) AS formatted_sum
FROM shop_events
"""

BRAND_PURCHASE_SHARE_SQL = """
WITH per_brand AS (
  SELECT brand, coalesce(sum(price), 0) AS purchase_value
  FROM shop_events WHERE event_type = 'purchase' GROUP BY brand
)
SELECT brand, purchase_value,
       CASE WHEN (SELECT sum(purchase_value) FROM per_brand) = 0 THEN NULL
            ELSE purchase_value / (SELECT sum(purchase_value) FROM per_brand) END AS share
FROM per_brand
"""

CATEGORY_CODE_VALUES_SQL = """
SELECT DISTINCT category_code FROM shop_events WHERE category_code IS NOT NULL
"""

PRICIEST_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY max_price DESC, product_id) AS INTEGER) AS rank,
       product_id, max_price
FROM (SELECT product_id, max(price) AS max_price FROM shop_events WHERE price IS NOT NULL
      GROUP BY product_id ORDER BY max_price DESC, product_id LIMIT 20)
"""

_VIEW_PURCHASE_CTE = """
WITH v AS (SELECT user_id, count(*) AS n_views FROM shop_events
           WHERE event_type = 'view' GROUP BY user_id),
     p AS (SELECT user_id, count(*) AS n_purchases FROM shop_events
           WHERE event_type = 'purchase' GROUP BY user_id)
"""

VIEWERS_WITH_PURCHASE_COUNTS_SQL = _VIEW_PURCHASE_CTE + """
SELECT v.user_id, v.n_views, p.n_purchases FROM v LEFT JOIN p ON v.user_id = p.user_id
"""

VIEWERS_WHO_PURCHASED_SQL = _VIEW_PURCHASE_CTE + """
SELECT v.user_id, v.n_views, p.n_purchases FROM v JOIN p ON v.user_id = p.user_id
"""

PURCHASERS_WITH_VIEW_COUNTS_SQL = _VIEW_PURCHASE_CTE + """
SELECT p.user_id, v.n_views, p.n_purchases FROM v RIGHT JOIN p ON v.user_id = p.user_id
"""

USER_GAP_SESSIONS_SQL = """
WITH ordered AS (
  SELECT user_id, event_time, event_type,
         CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                   > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS is_new
  FROM shop_events
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY event_time
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ordered
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'view') AS n_views,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM numbered GROUP BY user_id, sid
"""

SESSION_SUMMARY_SQL = """
SELECT user_session, min(user_id) AS user_id, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
"""
