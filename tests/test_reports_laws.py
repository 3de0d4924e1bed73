"""Reports without equivalent SQL, against results recomputed in plain Python or the laws they keep."""

import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import adverts, baskets, clicks, ratings, ships, shoppers

CUT = datetime(2019, 10, 1, tzinfo=timezone.utc)


def _log(spark, rows):
    """Made-up basket rows: user, product, type, days after the cut-off, price."""
    return spark.createDataFrame([(u, p, k, CUT + timedelta(days=d), x) for u, p, k, d, x in rows],
                                 "user_id long, product_id long, event_type string, event_time timestamp, price double")


def test_buyers_at_a_cut_off(spark):
    events = _log(spark, [(1, 1, "purchase", -10, 5.0), (1, 2, "purchase", -10, None), (1, 1, "purchase", -4, 1.0), (1, 1, "purchase", 0, 9.0),
                          (2, 1, "purchase", -1, None), (2, 1, "purchase", 30, 1.0), (3, 1, "purchase", 2, 1.0), (None, 1, "purchase", -1, 1.0),
                          (4, 1, "cart", -1, 1.0)])
    assert sorted(map(tuple, baskets.buyers_at(events, CUT).collect())) == [(1, 2, 4.0, 6.0, 1), (2, 1, 1.0, 0.0, 0)]


def test_backtest_counts_later_purchases(spark):
    before = [(u, p, "cart", -5, 1.0) for u in range(1, 9) for p in range(1, 13) if p < 11 or u == 1]
    later = [(1, 1, "purchase", 0, 1.0), (1, 1, "purchase", 3, 1.0), (1, 12, "purchase", 1, 1.0), (2, 99, "purchase", 1, 1.0),
             (3, 1, "cart", 1, 1.0), (50, 1, "purchase", 1, 1.0)]
    row = baskets.backtest(_log(spark, before + later), CUT).first()
    assert (row.n_users, row.n_targets, row.popular_hit_rate, row.popular_recall) == (2, 3, 0.5, 1 / 3)
    assert 0 <= row.recall <= 2 / 3 and row.hit_rate <= 0.5
    assert tuple(baskets.backtest(_log(spark, before), CUT).first()) == (0, 0, None, None, None, None)


def test_repurchase_probabilities_add_up_on_the_training_month(spark, sf001):
    buyers = baskets.buyers_at(spark.read.parquet(f"{sf001}/basket_events.parquet"), baskets.EARLIER_CUT_OFF)
    total = baskets.fit_repurchase(buyers).transform(buyers).agg(F.sum("prediction"), F.sum("bought_next")).first()
    assert total[0] == pytest.approx(total[1], rel=1e-6)
    assert baskets.repurchase_scores(spark, sf001).where("probability between 0 and 1").count() > 0


def test_estimates_stay_close_to_exact_counts(spark, sf001):
    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    days = {r.d: r.n for r in events.groupBy(F.to_date("event_time").alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()}
    found = clicks.approx_daily_users(spark, sf001).collect()
    assert len(found) == len(days) and all(abs(r.approx_users / days[r.event_date] - 1) < 0.05 for r in found)
    exact = events.where("brand is not null").groupBy("brand").count().orderBy(F.desc("count")).limit(3).collect()
    top = clicks.approx_top_brands(spark, sf001).collect()
    assert len(top) == 20 and {r.brand for r in exact} <= {r.brand for r in top}


def test_advert_vocabulary_matches_a_plain_count(spark, odd):
    counts = Counter()
    for row in adverts.tokenised(spark.read.parquet(f"{odd}/ad_texts.parquet")).collect():
        counts.update(row.tokens or [])
    found = adverts.ad_vocabulary(spark, odd).collect()
    assert all(counts[r.term] == r.total_count for r in found)
    assert [r.term for r in sorted(found, key=lambda r: r["rank"])] == sorted((r.term for r in found), key=lambda t: (-counts[t], t))


def _least_squares(table, inputs, label):
    x = np.column_stack([table[inputs].to_numpy(float), np.ones(len(table))])
    y = table[label].to_numpy(float)
    return y, x @ np.linalg.lstsq(x, y, rcond=None)[0]


def test_fits_match_numpy(spark, sf001):
    ship = spark.read.parquet(f"{sf001}/ship_specs.parquet").toPandas()
    y, fitted = _least_squares(ship, ["age", "tonnage", "passengers", "length", "cabins"], "crew")
    row, rss = ships.crew_fit_statistics(spark, sf001).first(), ((y - fitted) ** 2).sum()
    assert (row.n, row.mse, row.r2) == pytest.approx((len(y), rss / len(y), 1 - rss / ((y - y.mean()) ** 2).sum()))
    accounts = spark.read.parquet(f"{sf001}/shopper_accounts.parquet").toPandas().dropna(subset=shoppers.MEASURES)
    _, fitted = _least_squares(accounts, shoppers.MEASURES, shoppers.LABEL)
    found = {r.email: r.prediction for r in shoppers.spend_predictions(spark, sf001).collect()}
    assert [found[e] for e in accounts["email"]] == pytest.approx(fitted.tolist())


def test_regression_reports_hold_out_rows(spark, sf001):
    for report, n in ((shoppers.spend_regression_report, "shopper_accounts"), (ships.crew_regression_report, "ship_specs")):
        rows = report(spark, sf001).collect()
        assert len({(r.n_train, r.n_test) for r in rows}) == 1 and rows[-1].term == "intercept"
        assert rows[0].n_test < rows[0].n_train <= spark.read.parquet(f"{sf001}/{n}.parquet").count()
    assert shoppers.spend_training_statistics(spark, sf001).first().n_iterations == 0


def test_chosen_ids_get_what_everyone_gets(spark, sf001):
    for chosen, full, key in ((ratings.recommend_for_chosen_users, ratings.recommend_movies_for_users, "user_id"),
                              (ratings.recommend_for_chosen_movies, ratings.recommend_users_for_movies, "movie_id")):
        some = chosen(spark, sf001)
        same = full(spark, sf001).join(some.select(key).distinct(), key, "left_semi").select(some.columns)
        assert some.count() > 0 and sorted(map(tuple, some.drop("score").collect())) == sorted(map(tuple, same.drop("score").collect()))
    spread = ratings.prediction_spread_by_rating(spark, sf001).collect()
    assert all(r.min_prediction <= r.p25 <= r.p50 <= r.p75 <= r.max_prediction for r in spread)
