"""Joins in time, funnels, ranks, histories and links on small made-up rows with results worked out by hand."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tessera.operators import matching
from tessera.operators.history import merge_snapshots
from tessera.operators.links import steps_from
from tessera.operators.ranking import rows_below
from tessera.plans import baskets, journeys, prices
from tessera.streaming import visits

EVENTS = "user_id long, product_id long, event_type string, event_time timestamp, price double"
START = datetime(2019, 11, 5)


def at(minutes):
    return START + timedelta(minutes=minutes)


def _events(spark, rows):
    return spark.createDataFrame([(u, p, k, at(m), price) for u, p, k, m, price in rows], EVENTS)


def test_latest_view_may_lie_in_an_earlier_slot(spark):
    day = 24 * 60
    events = _events(spark, [
        (1, 7, "view", 0, 5.0), (1, 7, "view", 3, 6.0), (1, 7, "view", 3, None), (1, 7, "view", 5 * day, 9.0), (1, 8, "view", 2, 1.0),
        (1, 7, "purchase", 3, 4.0), (1, 7, "purchase", 5 * day, None), (1, 7, "purchase", 5 * day, 8.0), (2, 7, "purchase", 9, 2.0),
        (1, 7, "purchase", 6 * day, 3.0), (1, 7, "View", 1, 7.0)])
    found = sorted(tuple(r) for r in journeys.views_before_purchases(events).collect())
    assert found == [(1, 7, at(3), 4.0, at(0), 5.0), (1, 7, at(5 * day), 8.0, at(3), 6.0), (1, 7, at(6 * day), 3.0, at(5 * day), 9.0),
                     (2, 7, at(9), 2.0, None, None)]


def test_each_overlapping_pair_is_found_once(spark):
    month = 30 * 24 * 60
    # A span of a month, two equal ones, one that only touches, one instant, and one of another account.
    spans = [(1, "long", 0, month), (1, "a", 10, 50), (1, "b", 10, 50), (1, "c", 50, 90), (1, "d", 70, 70), (2, "a", 0, 99), (1, "e", month + 1, month + 9)]
    df = spark.createDataFrame([(u, k, at(s), at(e)) for u, k, s, e in spans], "u int, k string, s timestamp, e timestamp")
    found = sorted((r.k_a, r.k_b, r.overlap_start, r.overlap_end) for r in matching.overlapping_pairs(df, "u", "k", "s", "e").collect())
    expected = [("a", "b", 10, 50), ("a", "c", 50, 50), ("a", "long", 10, 50), ("b", "c", 50, 50), ("b", "long", 10, 50), ("c", "d", 70, 70),
                ("c", "long", 50, 90), ("d", "long", 70, 70)]
    assert found == [(a, b, at(s), at(e)) for a, b, s, e in expected]
    assert matching.overlapping_pairs(df.where("false"), "u", "k", "s", "e").count() == 0


def test_funnel_steps_are_in_order_and_within_an_hour(spark):
    late = 24 * 60 - 20  # twenty minutes before midnight
    events = _events(spark, [(u, 1, k, m, None) for u, k, m in [
        (1, "view", 0), (1, "cart", 0), (1, "purchase", 60),  # all bounds count
        (2, "view", 0), (2, "cart", 30), (2, "purchase", 61), (2, "cart", 70),  # too late
        (3, "view", 5), (3, "purchase", 6), (3, "cart", 7),  # no purchase after the cart
        (4, "view", 0), (4, "view", 50), (4, "cart", 55), (4, "purchase", 100),  # the later view counts
        (5, "cart", 0), (5, "view", 1), (6, "purchase", 3),
        (7, "view", late), (7, "view", late + 30), (7, "cart", late + 35), (7, "purchase", late + 55)]])  # counts for both dates
    found = {r.view_date: (r.n_viewers, r.n_carters, r.n_buyers) for r in journeys.daily_funnel(events).collect()}
    assert found == {date(2019, 11, 5): (6, 5, 3), date(2019, 11, 6): (1, 1, 1)}


def test_later_funnel_steps_are_copied_to_two_slots_at_most(spark):
    events = _events(spark, [(1, 1, kind, m, None) for m in range(0, 180, 7) for kind in ("view", "cart", "purchase", "other")])
    copies = matching.steps_by_slot(events, "user_id", "event_time", "event_type", ("view", "cart", "purchase")).groupBy(
        "_at", "_second", "_third").count().collect()
    assert len(copies) == 3 * 26
    assert all(r["count"] <= (2 if r["_second"] or r["_third"] else 1) for r in copies)


def test_funnel_of_rows_without_user_time_or_type_and_of_repeated_rows(spark):
    rows = [(None, 1, "view", 55, None), (None, 1, "cart", 65, None), (None, 1, "purchase", 115, None), (1, 1, None, 5, None),
            (2, 1, "view", 5, None), (2, 1, "View", 6, None), (2, 1, " cart", 7, None)]
    events = _events(spark, rows + rows)
    events = events.unionByName(events.withColumn("event_time", F.lit(None).cast("timestamp")).withColumn("user_id", F.lit(9).cast("long")))
    assert [tuple(r) for r in journeys.daily_funnel(events).collect()] == [(date(2019, 11, 5), 2, 1, 1)]
    assert journeys.daily_funnel(events.where("false")).count() == 0


def test_ranks_over_all_partitions(spark):
    values = [None, -1.0, 0.0, -0.0, 5.0, 5.0, 5.0, *map(float, range(6, 300))]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    assert {r.v: r.below for r in rows_below(df, "v").collect()} == {v: sum(w < v for w in values[1:]) for v in values[1:]}
    events = _events(spark, [(1, 1, "view", 0, p) for p in (3.0, None, 1.0, 3.0, 8.0)])
    assert sorted(((r.price, r.price_percentile) for r in prices.price_percentiles(events).collect()), key=str) == [
        (1.0, 0.0), (3.0, 25.0), (3.0, 25.0), (8.0, 75.0), (None, None)]
    assert prices.price_percentiles(events.where("price is null")).first().price_percentile is None


def test_history_grows_by_snapshots_and_repeats_change_nothing(spark):
    def lists(*rows):
        return spark.createDataFrame([(p, date(2019, 11, d), v) for p, d, v in rows], "product_id long, date date, price double")

    first = lists((1, 1, 5.0), (2, 1, 9.0), (1, 2, 5.0), (1, 3, 6.0))
    second = lists((1, 5, 6.0), (1, 6, 5.0), (2, 6, 9.0), (3, 6, 1.0))
    history = merge_snapshots(None, first, "product_id", "price")
    for more in (second, second, first):
        history = merge_snapshots(history, more, "product_id", "price")
    day = {n: date(2019, 11, n) for n in (1, 3, 6)}
    expected = [(1, 5.0, day[1], day[3]), (1, 5.0, day[6], None), (1, 6.0, day[3], day[6]), (2, 9.0, day[1], None), (3, 1.0, day[6], None)]
    assert sorted(map(tuple, history.collect()), key=str) == expected


def test_price_list_takes_the_most_frequent_price(spark):
    events = _events(spark, [(1, 1, "view", m, p) for m, p in [(0, 5.0), (1, 4.0), (2, 4.0), (3, 5.0), (4, 9.0), (5, 0.0), (6, 0.0), (7, 0.0), (8, None)]])
    assert [tuple(r) for r in prices.price_lists(events).collect()] == [(1, date(2019, 11, 5), 4.0)]


def test_subtotals_of_category_levels(spark):
    bought = _events(spark, [(1, 1, "purchase", 0, 10.0), (1, 1, "purchase", 0, 10.0), (1, 2, "purchase", 60 * 24 * 40, None), (1, 3, "purchase", 1, 2.0)])
    paths = spark.createDataFrame([(1, "a.b"), (2, "a")], "product_id long, category_code string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in prices.value_by_category(bought, paths).collect()}
    assert found == {
        ("2019-11", 0, ""): (3, 22.0), ("2019-11", 1, "a"): (2, 20.0), ("2019-11", 2, "a.b"): (2, 20.0), ("2019-12", 0, ""): (1, 0.0),
        ("2019-12", 1, "a"): (1, 0.0), ("all", 0, ""): (4, 22.0), ("all", 1, "a"): (3, 20.0), ("all", 2, "a.b"): (2, 20.0)}


def test_steps_between_products(spark):
    carts = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 12), (3, 10), (4, 12), (4, 13), (5, 20), (5, 21), (6, 10), (6, 10), (None, 30), (None, 10)]
    events = spark.createDataFrame([(v, p, "purchase") for v, p in carts] + [(1, 40, "cart")], "visit_id long, product_id long, event_type string")
    assert sorted(map(tuple, baskets.linked_products(events).collect())) == [(10, 0), (11, 1), (12, 1), (13, 2)]
    items = events.where("product_id >= 20")
    assert steps_from(items.where("product_id = 99").select("product_id"), items, "product_id", "visit_id").count() == 0
    assert baskets.linked_products(events.where("false")).count() == 0


def test_latest_visit_of_each_user(spark):
    events = _events(spark, [(1, p, "view", m, None) for p, m in [(1, 0), (1, 31), (2, 61), (2, 61), (3, 91)]] + [(2, 9, "x", 122, None), (3, 9, "x", 95, None)])
    found = sorted(map(tuple, visits.latest_visits(visits.visit_slots(events)).collect()))
    assert found == [(1, at(31), at(91), 4, 3, False), (2, at(122), at(122), 1, 1, True), (3, at(95), at(95), 1, 1, True)]


def test_carts_of_quiet_visits(spark):
    rows = [(1, 1, "cart", 0), (1, 2, "cart", 5), (1, 2, "purchase", 5), (1, 3, "cart", 10), (1, 3, "remove_from_cart", 12),  # left with one
            (1, 3, "cart", 80), (1, 1, "purchase", 140),  # within the hour, so left later
            (2, 1, "Cart", 0), (3, 1, "cart", 150), (None, 5, "cart", 0), (None, 5, "x", 205)]
    df = spark.createDataFrame([(v, p, k, at(m)) for v, p, k, m in rows], "visit_id long, product_id long, event_type string, event_time timestamp")
    found = visits.quiet_carts(visits.visit_logs(df))
    assert found.agg(F.max("clock")).first()[0] == at(205)
    carts = found.select("visit_id", F.inline("carts")).collect()
    assert sorted(map(tuple, carts)) == [(1, at(12), 1), (1, at(140), 1), (3, at(150), 1)]


def test_views_of_the_hour_before_a_purchase(spark):
    events = _events(spark, [(1, 1, "purchase", 70, None), (1, 2, "view", 10, None), (1, 3, "view", 70, None), (1, 4, "view", 9, None),
                             (1, 5, "view", 71, None), (2, 6, "view", 60, None)])
    found = visits.considered_products(events, events).collect()
    assert sorted(map(tuple, found)) == [(1, 1, at(70), 2, at(10)), (1, 1, at(70), 3, at(70))]
