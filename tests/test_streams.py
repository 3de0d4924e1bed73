"""Streams over small made-up click logs that land in two steps."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS
from tessera.streaming import click_stream as cs
from tessera.streaming import visits


def _land(spark, folder, events):
    rows = [(datetime(2019, 11, 5, h, m, tzinfo=timezone.utc), kind, 1, 1, None, brand, price, user, None)
            for h, m, kind, brand, price, user in events]
    spark.createDataFrame(rows, SCHEMAS["shop_events"]).coalesce(1).write.mode("append").parquet(folder)


def test_events_behind_the_watermark_are_dropped(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    _land(spark, src, [(9, 5, "view", "a", 1.0, 1), (12, 30, "view", "a", 1.0, 1)])
    cs.start_brand_views(spark, src, out, ck).awaitTermination()
    # the watermark is now 11:30: the 9 o'clock window is closed, the 11 o'clock one is not
    _land(spark, src, [(9, 50, "view", "a", 1.0, 2), (11, 40, "view", "a", 1.0, 2), (12, 10, "view", "a", 1.0, 2)])
    cs.start_brand_views(spark, src, out, ck).awaitTermination()
    got = {r["window_start"].hour: r["n_views"] for r in cs.read_brand_views(spark, out).collect()}
    assert got == {9: 1, 11: 1, 12: 2}


def test_user_features_add_up_over_batches(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    for events in ([(9, 0, "view", "a", 2.0, 1), (9, 1, "cart", None, None, 1)],
                   [(8, 0, "view", "a", 4.0, 1), (8, 0, "view", "b", 1.0, 2)]):
        _land(spark, src, events)
        cs.start_user_features(spark, src, out, ck).awaitTermination()
    got = {r["user_id"]: r for r in cs.read_user_features(spark, out).collect()}
    assert (got[1]["view_count"], got[1]["cart_count"], got[1]["brand_1"], got[1]["price_sum"], got[1]["price_mean"]) == (2, 1, 2, 6.0, 3.0)
    assert (got[2]["view_count"], got[2]["brand_1"], got[2]["brand_2"]) == (1, 0, 1)


def test_latest_visits_are_found_without_sorting_all_slots(spark, capsys):
    rows = [(datetime(2019, 11, 5, h, m, tzinfo=timezone.utc), "view", product, 1, None, None, 1.0, user, None)
            for h, m, product, user in [(9, 0, 1, 1), (9, 40, 1, 1), (10, 5, 2, 1), (10, 5, 2, 1), (8, 0, 3, 2), (9, 0, 3, None)]]
    latest = visits.latest_visits(visits.visit_slots(spark.createDataFrame(rows, SCHEMAS["shop_events"])))
    latest.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    got = {r["user_id"]: (r["visit_start"].minute, r["n_events"], r["n_products"], r["is_live"]) for r in latest.collect()}
    assert got == {1: (40, 3, 2, True), 2: (0, 1, 1, False)}


def test_stored_visit_slots_are_read_and_merged_once(spark, tmp_path, capsys):
    src, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    _land(spark, src, [(9, 0, "view", "a", 1.0, 1), (9, 20, "view", "a", 1.0, 1), (9, 50, "view", "a", 1.0, 2)])
    visits.start_live_visits(spark, src, out, ck).awaitTermination()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is shared before it runs
    try:
        visits.read_live_visits(spark, out).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert len([line for line in scans if "IsNull(user_id)" not in line]) == 1


def test_rows_without_a_user_have_no_visit_but_move_the_time(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    for events in ([(9, 0, "view", "a", 1.0, 1), (9, 0, "view", "a", 1.0, 1), (9, 20, "view", "a", 1.0, 2), (9, 25, None, "a", 1.0, None)],
                   [(9, 50, "view", "a", 1.0, None)]):
        _land(spark, src, events)
        visits.start_live_visits(spark, src, out, ck).awaitTermination()
    assert {r["user_id"]: (r["n_events"], r["is_live"]) for r in visits.read_live_visits(spark, out).collect()} == {1: (2, False), 2: (1, True)}
    nameless = visits.latest_visits(visits.visit_slots(spark.read.parquet(src).where("user_id is null")))
    assert nameless.count() == 0


def test_a_large_batch_of_one_date_is_written_in_shares(spark, tmp_path):
    n = 200_000
    spark.range(n).coalesce(1).select(
        F.timestamp_seconds(1572912000 + F.col("id") % 3600).alias("event_time"), F.lit("view").alias("event_type"),
        F.col("id").alias("product_id"), F.lit(1).cast("long").alias("category_id"), F.lit(None).cast("string").alias("category_code"),
        F.lit("a").alias("brand"), F.lit(1.0).alias("price"), F.col("id").alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("user_session"),
    ).write.parquet(str(tmp_path / "in"))
    table = str(tmp_path / "table")
    for query in cs.start_click_ingest(spark, str(tmp_path / "in"), table, str(tmp_path / "bad"), str(tmp_path / "checkpoint")):
        query.awaitTermination()
    written = spark.read.parquet(table)
    assert (written.count(), written.select("product_id").distinct().count()) == (n, n)
    shares = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert max(shares) <= n / 2
