"""Click-log streams: exactly-once ingest, running counts and live per-user features.

Every job reads Parquet files as they land in a folder, with the declared schema, and keeps its
progress and state in a checkpoint folder, so it can be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.functions.time import utc_date
from tessera.operators import behavior
from tessera.sources.ingest import prepare_clicks
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import merge_batches, read_derived, read_latest, upsert_batches


def click_stream(spark: SparkSession, source: str, *, files_per_batch: int | None = None, table: str = "shop_events") -> DataFrame:
    """The click log, or another ``table``, as a stream of Parquet files under ``source`` (a folder or glob).

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_query(writer: DataStreamWriter, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a stream that ends with the files at hand (``once``) or goes on until it is stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- exactly-once ingest ---------------------------------------------------------------------

DATE_SHARES = 4  # a batch's rows of one date are dealt into so many shares, which Spark may split further or put together


def start_click_ingest(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, *, once: bool = True
) -> list[StreamingQuery]:
    """Append valid rows to ``table`` (partitioned by event date) and invalid ones, with the
    failed rule, to ``quarantine``. The file sink's commit log makes each file land once."""
    valid, bad = prepare_clicks(click_stream(spark, source))
    # The sink sorts each task's rows by date, so tasks should hold few rows, however many a batch has. A date goes
    # to few tasks, so that it has few files, but not to one: what one task read of a date can't be split later.
    valid = valid.withColumn("_share", F.pmod(F.hash("user_id"), F.lit(DATE_SHARES))).hint(
        "rebalance", "event_date", "_share").drop("_share")
    q_valid = start_query(
        valid.writeStream.format("parquet").partitionBy("event_date").option("path", table),
        f"{checkpoint}/valid", once,
    )
    q_bad = start_query(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine", once)
    return [q_valid, q_bad]


# --- running aggregates ----------------------------------------------------------------------

def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Rows per one-hour UTC window and event type (no watermark: late rows still count)."""
    return events.groupBy(F.window("event_time", "1 hour"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def _flat_window(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *[c for c in df.columns if c != "window"],
    )


def start_hourly_counts(spark: SparkSession, source: str, output: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    counts = hourly_event_counts(click_stream(spark, source))
    return start_query(counts.writeStream.outputMode("update").foreachBatch(upsert_batches(output, _flat_window)),
                  checkpoint, once)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["window_start", "event_type"]).select(
        "window_start", "window_end", "event_type", "n_events"
    )


def watermarked_brand_views(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """View rows per hour window and brand; rows older than the watermark (newest event time
    seen minus ``delay``) are dropped."""
    views = events.withWatermark("event_time", delay).where(F.col("event_type") == "view")
    return views.groupBy(F.window("event_time", "1 hour"), "brand").agg(F.count(F.lit(1)).alias("n_views"))


def start_brand_views(spark: SparkSession, source: str, output: str, checkpoint: str, *, delay: str = "1 hour",
                      once: bool = True) -> StreamingQuery:
    views = watermarked_brand_views(click_stream(spark, source), delay)
    return start_query(views.writeStream.outputMode("update").foreachBatch(upsert_batches(output, _flat_window)),
                  checkpoint, once)


def read_brand_views(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["window_start", "brand"]).select(
        "window_start", "window_end", "brand", "n_views"
    )


def daily_brand_purchases(events: DataFrame) -> DataFrame:
    """Purchase rows and value per UTC date and brand (NULL brand is a group)."""
    purchases = events.where(F.col("event_type") == "purchase").withColumn("event_date", utc_date("event_time"))
    return purchases.groupBy("event_date", "brand").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("price").alias("_value")
    )


def _purchase_value(df: DataFrame) -> DataFrame:
    return df.withColumn("purchase_value", F.coalesce("_value", F.lit(0.0))).drop("_value")


def start_purchase_totals(spark: SparkSession, source: str, output: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    totals = daily_brand_purchases(click_stream(spark, source))
    return start_query(totals.writeStream.outputMode("update").foreachBatch(upsert_batches(output, _purchase_value)),
                  checkpoint, once)


def read_purchase_totals(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["event_date", "brand"]).select(
        "event_date", "brand", "n_purchases", "purchase_value"
    )


# --- live behaviour features -------------------------------------------------------------------

def start_user_features(spark: SparkSession, source: str, output: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Keep per-(user, brand) partial counts and publish the current nine-feature table after every
    batch. The leading brands are recomputed from the partials each time, so they may change as
    data arrives."""
    partials = behavior.user_brand_partials(click_stream(spark, source))
    merge = merge_batches(output, ["user_id", "brand"], behavior.features_from_partials)
    return start_query(partials.writeStream.outputMode("update").foreachBatch(merge), checkpoint, once)


def read_user_features(spark: SparkSession, output: str) -> DataFrame:
    return read_derived(spark, output)


# Equivalent SQL (DuckDB dialect) for the final state of each stream, used by the tests.

HOURLY_EVENT_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS n_events
FROM shop_events GROUP BY ALL
"""

PURCHASE_TOTALS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, brand, count(*) AS n_purchases,
       coalesce(sum(price), 0) AS purchase_value
FROM shop_events WHERE event_type = 'purchase' GROUP BY ALL
"""
