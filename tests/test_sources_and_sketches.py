"""Delimited-text round trips, ingest rules, sessions and approximate aggregates."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tessera.operators import approx, sessions
from tessera.plans import clicks, ships
from tessera.sources import versions


def test_gap_sessions_split_on_long_pauses(spark):
    # made-up events: minutes after midnight for one user
    minutes = [0, 10, 40, 71, 75, 200, 200]
    df = spark.createDataFrame([(1, m * 60, "view") for m in minutes], "user_id long, s long, event_type string") \
        .withColumn("event_time", F.timestamp_seconds("s"))
    got = sorted((r["n_events"]) for r in sessions.gap_sessions(df).collect())
    assert got == sorted([3, 2, 2])


def test_heavy_hitters_error_bound(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet").repartition(5)
    exact = Counter(r["brand"] for r in ev.select("brand").collect() if r["brand"] is not None)
    n = sum(exact.values())
    got = approx.heavy_hitters(ev, "brand", 20).collect()
    assert len(got) == 20
    assert all(abs(r["est_events"] - exact[r["brand"]]) <= n * 3.5 / 10_000 for r in got)


def test_month_to_date_users_come_from_stored_sketches(spark, sf001):
    got = clicks.daily_brand_user_sketches(spark, sf001).drop("user_sketch").collect()
    ev = spark.read.parquet(f"{sf001}/shop_events.parquet").where("brand IS NOT NULL").selectExpr(
        "brand", "user_id", "date(event_time) AS d").distinct().collect()
    first = {}
    for r in ev:
        key = (r["brand"], r["d"].month, r["user_id"])
        first[key] = min(first.get(key, r["d"]), r["d"])
    starts = Counter((b, m, d) for (b, m, _), d in first.items())
    for r in got:
        b, day = r["brand"], r["event_date"]
        exact = sum(starts[b, day.month, day.replace(day=i)] for i in range(1, day.day + 1))
        assert abs(r["approx_users_month"] - exact) <= 0.05 * exact


def test_unfinished_versions_are_not_read(spark, tmp_path):
    done = versions.write_version(spark, str(tmp_path), lambda path: spark.range(3).write.parquet(f"{path}/t"))
    spark.range(5).write.parquet(versions.new_version(str(tmp_path)) + "/t")
    assert versions.newest(spark, str(tmp_path)) == done


def test_text_that_is_no_number_stops_the_job(spark):
    # made-up ship rows, the second with a corrupted field
    names = "ship_id ship_name cruise_line age tonnage passengers length cabins passenger_density crew".split()
    good = ("1", "A", "L", "6", "30.2", "6.9", "5.9", "3.5", "42.6", "3.5")
    df = spark.createDataFrame([good], names)
    assert ships.training_vectors(df).first().features == [6.0, 30.2, 6.9, 5.9, 3.5]
    for wrong in ("n/a", "", None):
        bad = spark.createDataFrame([good, good[:3] + (wrong,) + good[4:]], ", ".join(f"{n} string" for n in names))
        with pytest.raises(Exception, match="not a number"):
            ships.training_vectors(bad).collect()


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["brand"]: r["approx_users"] for r in clicks.approx_users_per_brand(spark, sf001).collect()}
    ev = spark.read.parquet(f"{sf001}/shop_events.parquet").where("brand IS NOT NULL")
    exact = {r["brand"]: r["n"] for r in ev.groupBy("brand").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_quartiles_are_within_rank_error(spark, sf001):
    q = {r["category_id"]: r for r in clicks.approx_price_quartiles_by_category(spark, sf001).collect()}
    ev = spark.read.parquet(f"{sf001}/shop_events.parquet").where("price IS NOT NULL").select("category_id", "price").collect()
    by = {}
    for r in ev:
        by.setdefault(r["category_id"], []).append(r["price"])
    for cid, prices in by.items():
        n = len(prices)
        for qq, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = q[cid][name]
            below = sum(p < v for p in prices)
            at_or_below = sum(p <= v for p in prices)
            assert below <= qq * n + 0.01 * n + 1e-9 and at_or_below >= qq * n - 0.01 * n - 1e-9
            assert math.isfinite(v)
