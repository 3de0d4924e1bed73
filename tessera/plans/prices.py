"""Prices and purchase value in the web shop's logs (``shop_events``, ``basket_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators.history import merge_snapshots
from tessera.operators.ranking import rows_below
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path


def price_percentiles(events: DataFrame) -> DataFrame:
    """Every event with the percentage of priced events that are cheaper; NULL without a price."""
    below = rows_below(events, "price")
    priced = events.agg(F.count("price")).first()[0]
    percentile = F.lit(100.0) * F.col("below") / F.lit(priced)
    return events.join(below, "price", "left").select(
        "event_time", "event_type", "product_id", "user_id", "price",
        (percentile if priced else F.lit(None).cast("double")).alias("price_percentile"))


def event_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each event's price stands among all prices, from 0 for the cheapest."""
    return price_percentiles(read_table(spark, data_dir, "shop_events"))


def price_lists(events: DataFrame) -> DataFrame:
    """Each UTC date's price list: a product's price on most of its rows that day, ties to the lowest."""
    counts = events.where("price > 0").groupBy("product_id", utc_date("event_time").alias("date"), "price").agg(
        F.count("*").alias("n"))
    return counts.groupBy("product_id", "date").agg(F.min(F.struct(-F.col("n"), "price"))["price"].alias("price"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's prices with the dates between which they held, kept as a table.

    Each run merges the log's price lists into the history that the last run left for the same log.
    """
    root = versions.result_root(spark, "product_price_history", [table_path(data_dir, "shop_events")])
    before = versions.newest(spark, root)
    history = spark.read.parquet(f"{before}/history") if before else None
    merged = merge_snapshots(history, price_lists(read_table(spark, data_dir, "shop_events")), "product_id", "price")
    version = versions.write_version(spark, root, lambda path: merged.write.parquet(f"{path}/history"))
    return spark.read.parquet(f"{version}/history")


def value_by_category(purchases: DataFrame, paths: DataFrame) -> DataFrame:
    """Number and value of purchases by month and by each level of the category path, with totals.

    ``paths`` gives products their ``category_code``. A path ``a.b`` counts for ``a`` and ``a.b``, and every
    purchase counts for all products together (depth 0). Rows are added up for each product and month before
    they are copied to the levels.
    """
    monthly = purchases.groupBy("product_id", utc_date("event_time").cast("string").substr(1, 7).alias("month")).agg(
        F.count("*").alias("n"), F.sum("price").alias("value")).join(paths, "product_id", "left")
    parts = F.split("category_code", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda depth: F.struct(
        depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), ".").alias("category")))
    everything = F.array(F.struct(F.lit(0).alias("depth"), F.lit("").alias("category")))
    grouped = monthly.select("month", "n", "value", F.inline(
        F.when(F.col("category_code").isNull(), everything).otherwise(F.concat(everything, levels))))
    return grouped.groupingSets([["month", "depth", "category"], ["depth", "category"]], "month", "depth", "category").agg(
        F.when(F.grouping("month") == 1, "all").otherwise(F.col("month")).alias("period"), F.sum("n").alias("n_purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("purchase_value"),
    ).select("period", "depth", "category", "n_purchases", "purchase_value")


def purchase_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value over both shop logs, by month and category level."""
    clicks, baskets = (read_table(spark, data_dir, name) for name in ("shop_events", "basket_events"))
    bought = [log.where("event_type = 'purchase'").select("product_id", "event_time", "price") for log in (clicks, baskets)]
    paths = clicks.where("category_code is not null").groupBy("product_id").agg(F.min("category_code").alias("category_code"))
    return value_by_category(bought[0].unionByName(bought[1]), paths)


# Equivalent SQL (DuckDB dialect), used by the tests.

EVENT_PRICE_PERCENTILES_SQL = """
SELECT event_time, event_type, product_id, user_id, price,
       CASE WHEN price IS NOT NULL THEN 100.0 * (rank() OVER (ORDER BY price NULLS LAST) - 1) / count(price) OVER () END AS price_percentile
FROM shop_events
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH n AS (SELECT product_id, CAST(event_time AS DATE) AS d, price, count(*) AS n FROM shop_events WHERE price > 0 GROUP BY ALL),
l AS (SELECT product_id, d, price FROM n QUALIFY row_number() OVER (PARTITION BY product_id, d ORDER BY n DESC, price) = 1),
c AS (SELECT * FROM l QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY d))
SELECT product_id, price, d AS valid_from, lead(d) OVER (PARTITION BY product_id ORDER BY d) AS valid_to FROM c
"""

PURCHASE_VALUE_ROLLUP_SQL = """
WITH c AS (SELECT product_id, string_split(min(category_code), '.') AS parts FROM shop_events WHERE category_code IS NOT NULL GROUP BY 1),
p AS (SELECT product_id, strftime(event_time, '%Y-%m') AS m, price FROM shop_events WHERE event_type = 'purchase'
      UNION ALL SELECT product_id, strftime(event_time, '%Y-%m'), price FROM basket_events WHERE event_type = 'purchase'),
g AS (SELECT m, price, CAST(unnest(range(0, coalesce(len(parts), 0) + 1)) AS INTEGER) AS depth, parts FROM p LEFT JOIN c USING (product_id))
SELECT coalesce(m, 'all') AS period, depth, coalesce(array_to_string(parts[1:depth], '.'), '') AS category, count(*) AS n_purchases,
       coalesce(sum(price), 0) AS purchase_value
FROM (SELECT m, depth, parts[1:depth] AS parts, price FROM g)
GROUP BY GROUPING SETS ((m, depth, category), (depth, category))
"""
