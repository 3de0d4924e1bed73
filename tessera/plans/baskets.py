"""Reports over the shop's basket log (``basket_events``): repeat purchases, abandoned carts,
products bought together, recommendations from carts and purchases, and shopper profiles.

Event types are compared exactly as stored; stray spellings such as ``'Cart'`` count as neither
carts nor purchases.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.conf import new_run_dir
from tessera.functions.time import utc_date
from tessera.operators import categorical, classification, links, ranking, recommend, wrangle
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path

REPEAT_DAYS = 30
ALS_SEED = 41
CUT_OFF = datetime(2019, 10, 1, tzinfo=timezone.utc)  # models are judged by what came after it
EARLIER_CUT_OFF = datetime(2019, 9, 1, tzinfo=timezone.utc)
BUYER_MEASURES = ["n_orders", "days_idle", "past_spend"]


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_events")


def repeat_rate(events: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Per week of first purchase (Monday, UTC): new buyers, those who purchase again at a later
    time within ``days``, their share, and whether the log covers every buyer's whole period.

    Rows are first reduced to distinct purchase times, so products bought together count once.
    """
    period = F.make_dt_interval(days=F.lit(days))
    times = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()).select(
        "user_id", "event_time").distinct()
    first = times.groupBy("user_id").agg(F.min("event_time").alias("_first"))
    later = times.join(first, "user_id").groupBy("user_id", "_first").agg(
        F.max((F.col("event_time") > F.col("_first"))
              & (F.col("event_time") <= F.col("_first") + period)).alias("_again"))
    day = utc_date("_first")
    weeks = later.groupBy(F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_users"), F.count_if("_again").alias("n_repeat"))
    last_seen = events.agg(F.max(F.unix_micros("event_time"))).scalar()
    end = (F.unix_date("week_start").cast("bigint") + F.lit(7 + days)) * F.lit(86_400_000_000)
    return weeks.select("week_start", "n_users", "n_repeat", (F.col("n_repeat") / F.col("n_users")).alias("repeat_rate"),
                        (end <= last_seen).alias("fully_observed"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new buyers who purchase again within thirty days, per week of first purchase."""
    return repeat_rate(_baskets(spark, data_dir))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Per visit with a cart row: smallest user, first cart time, products carted and products
    whose last cart row no purchase in the visit follows at the same or a later time."""
    cart = F.when(F.col("event_type") == "cart", F.col("event_time"))
    bought = F.when(F.col("event_type") == "purchase", F.col("event_time"))
    products = events.where(F.col("visit_id").isNotNull()).groupBy("visit_id", "product_id").agg(
        F.min("user_id").alias("_user"), F.min(cart).alias("_first"), F.max(cart).alias("_last"),
        F.max(bought).alias("_bought"))
    left = F.col("_last").isNotNull() & F.coalesce(F.col("_bought") < F.col("_last"), F.lit(True))
    return products.groupBy("visit_id").agg(
        F.min("_user").alias("user_id"), F.min("_first").alias("first_cart"),
        F.count("_last").alias("n_carted"), F.count_if(left).alias("n_abandoned"),
    ).where(F.col("n_carted") > 0)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop visit, how many carted products were not purchased afterwards."""
    return abandoned_carts(_baskets(spark, data_dir))


def bought_together(events: DataFrame) -> DataFrame:
    """Ordered pairs of products that share a basket (the distinct products of one visit), with
    the number of such baskets, confidence and lift.

    The pairs of one basket come from an equi-join on the visit; a basket holds what one customer
    buys in one visit, and adaptive execution splits the join if some hold very much.
    """
    items = events.where((F.col("event_type") == "purchase") & F.col("visit_id").isNotNull()).select(
        "visit_id", "product_id").distinct()
    n_baskets = items.agg(F.count_distinct("visit_id")).scalar()
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    other = items.select("visit_id", F.col("product_id").alias("other_product_id"))
    pairs = items.join(other, "visit_id").where(F.col("product_id") < F.col("other_product_id")).groupBy(
        "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("n_together"))
    counted = pairs.join(sold.withColumnRenamed("_n", "_a"), "product_id").join(
        sold.select(F.col("product_id").alias("other_product_id"), F.col("_n").alias("_b")), "other_product_id")
    lift = F.col("n_together") / F.col("_a") * n_baskets / F.col("_b")
    ways = F.array(*[
        F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id"), F.col("n_together"),
                 (F.col("n_together") / F.col(n)).alias("confidence"), lift.alias("lift"))
        for x, y, n in (("product_id", "other_product_id", "_a"), ("other_product_id", "product_id", "_b"))
    ])
    return counted.select(F.inline(ways))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought in the same visit, how often, and how much more than by chance."""
    return bought_together(_baskets(spark, data_dir))


def linked_products(events: DataFrame) -> DataFrame:
    """All products that shared baskets link to the best seller, and by how many steps.

    The best seller is in the most baskets; of several, it is the one with the smallest id.
    """
    items = events.where((F.col("event_type") == "purchase") & F.col("visit_id").isNotNull()).select(
        "visit_id", "product_id").distinct()
    start = items.groupBy("product_id").agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), "product_id").limit(1)
    return links.steps_from(start, items, "product_id", "visit_id")


def products_linked_by_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to suggest beside the best seller, from its direct companions to distant ones."""
    return linked_products(_baskets(spark, data_dir))


def interaction_strengths(events: DataFrame) -> DataFrame:
    """Cart and purchase rows per known user and product."""
    return events.where(F.col("event_type").isin("cart", "purchase") & F.col("user_id").isNotNull()).groupBy(
        "user_id", "product_id").agg(F.count(F.lit(1)).alias("strength"))


def fit_product_factors(events: DataFrame) -> recommend.FactorModel:
    return recommend.fit_factors(
        interaction_strengths(events), "user_id", "product_id", "strength",
        rank=10, max_iter=10, reg=0.1, seed=ALS_SEED, implicit=True, alpha=1.0)


def implicit_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per shopper from implicit-feedback factors, which are kept for later scoring."""
    factors = versions.fitted(
        spark, "basket_factors", [table_path(data_dir, "basket_events")], {"seed": ALS_SEED, "rank": 10},
        lambda: fit_product_factors(_baskets(spark, data_dir)),
        lambda model, path: model.save(path), lambda path: recommend.FactorModel.load(spark, path))
    return factors.recommend_items(10)


def backtest(events: DataFrame, cut_off: datetime) -> DataFrame:
    """Fit the recommender on what came before ``cut_off`` and look for what shoppers bought from then on.

    One row: shoppers known before who purchased later, the different products they purchased, the share of
    shoppers with a hit among their ten recommendations, the share of products found, and both shares for the
    ten products with the most earlier rows, shown to everyone. The shares are NULL without such shoppers.
    """
    used = events.where(F.col("event_type").isin("cart", "purchase") & F.col("user_id").isNotNull())
    before = F.col("event_time") < F.lit(cut_off)
    known = used.where(before)
    targets = used.where(~before & (F.col("event_type") == "purchase")).select("user_id", "product_id").distinct().join(
        known.select("user_id").distinct(), "user_id", "left_semi")
    popular = ranking.leading_values(known, "product_id", 10).select("product_id", F.lit(True).alias("_popular"))
    if targets.isEmpty():
        shown = targets.withColumn("_shown", F.lit(True)).limit(0)
    else:
        saved = new_run_dir(events.sparkSession, "backtest_factors")  # read from there, factors are computed once
        fit_product_factors(known).save(saved)
        factors = recommend.FactorModel.load(events.sparkSession, saved)
        shown = factors.recommend_items(10, targets.select("user_id")).select("user_id", "product_id", F.lit(True).alias("_shown"))
    found = targets.join(shown, ["user_id", "product_id"], "left").join(F.broadcast(popular), "product_id", "left")
    hits = found.groupBy("user_id").agg(
        F.count("*").alias("n"), F.count("_shown").alias("shown"), F.count("_popular").alias("popular"))
    users, pairs = F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    return hits.agg(
        users.alias("n_users"), pairs.alias("n_targets"),
        *(measure for column, prefix in (("shown", ""), ("popular", "popular_")) for measure in (
            F.try_divide(F.count_if(F.col(column) > 0), users).alias(f"{prefix}hit_rate"),
            F.try_divide(F.sum(column), pairs).alias(f"{prefix}recall"))))


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product recommender against later purchases, beside recommending the most popular products."""
    return backtest(_baskets(spark, data_dir), CUT_OFF)


def buyers_at(events: DataFrame, cut_off: datetime) -> DataFrame:
    """What is known at ``cut_off`` of each user who has purchased before, and whether they do so again.

    Number of different purchase times, days since the last one, spend, and ``bought_next``: 1 if a purchase
    follows within thirty days.
    """
    at = F.lit(cut_off)
    before = F.col("event_time") < at
    soon = ~before & (F.col("event_time") < at + F.make_dt_interval(days=F.lit(REPEAT_DAYS)))
    idle = F.unix_micros(at) - F.unix_micros(F.max(F.when(before, F.col("event_time"))))
    return events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct(F.when(before, F.col("event_time"))).alias("n_orders"),
        (idle / F.lit(86_400_000_000.0)).alias("days_idle"),
        F.coalesce(F.sum(F.when(before, F.col("price"))), F.lit(0.0)).alias("past_spend"),
        F.max(soon.cast("int")).alias("bought_next")).where("n_orders > 0")


def fit_repurchase(buyers: DataFrame) -> PipelineModel:
    """Maximum-likelihood logistic regression of ``bought_next`` on the three measures, as one model to save."""
    stages, _ = categorical.encoding_stages(buyers, [], BUYER_MEASURES)
    design = categorical.encode_rows(buyers.withColumn("label", F.col("bought_next").cast("double")), stages)
    return PipelineModel([*stages, classification.glm_logit_fit(design)])


def repurchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each past buyer buys again within thirty days, by a model fitted a month earlier."""
    events = _baskets(spark, data_dir)
    model = versions.fitted_pipeline(
        spark, "repurchase_model", [table_path(data_dir, "basket_events")], {"cut_off": EARLIER_CUT_OFF.isoformat()},
        lambda: fit_repurchase(buyers_at(events, EARLIER_CUT_OFF)))
    return model.transform(buyers_at(events, CUT_OFF)).select(
        "user_id", *BUYER_MEASURES, "bought_next", F.col("prediction").alias("probability"))


def favourite(events: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Each key's most frequent non-NULL value of ``col``, ties to the smallest in binary order."""
    counts = events.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v")))["v"].alias(out))


def shopper_profiles(clicks: DataFrame, baskets: DataFrame) -> DataFrame:
    """One profile per user found in either log: clicks, favourite brand and past purchases."""
    clicks, baskets = (t.where(F.col("user_id").isNotNull()) for t in (clicks, baskets))
    viewed = clicks.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "view").alias("view_count"),
        F.count_if(F.col("event_type") == "cart").alias("cart_count"),
        F.max("event_time").alias("last_click"), F.lit(1).alias("_clicks"))
    bought = F.col("event_type") == "purchase"
    past = baskets.groupBy("user_id").agg(
        F.count_if(bought).alias("past_purchases"), F.sum(F.when(bought, F.col("price"))).alias("past_spend"),
        F.max(F.when(bought, F.col("event_time"))).alias("last_purchase"), F.lit(1).alias("_baskets"))
    joined = wrangle.join_feature_tables(
        [viewed, favourite(clicks, "user_id", "brand", "favourite_brand"), past], "user_id")
    source = F.when(F.col("_clicks") + F.col("_baskets") == 2, "both").when(F.col("_clicks") == 1, "clicks")
    return wrangle.fill_by_column(joined, {"favourite_brand": "none"}).select(
        "user_id", "view_count", "cart_count", "favourite_brand", "last_click", "past_purchases", "past_spend",
        "last_purchase", source.otherwise("baskets").alias("source"))


def shopper_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """This month's clicks joined with the purchases of the half year before, for all shoppers."""
    return shopper_profiles(read_table(spark, data_dir, "shop_events"), _baskets(spark, data_dir))


REPEAT_PURCHASE_RATE_SQL = """
WITH p AS (SELECT user_id, event_time FROM basket_events WHERE event_type = 'purchase' AND user_id IS NOT NULL),
f AS (SELECT user_id, min(event_time) AS t FROM p GROUP BY user_id),
u AS (SELECT user_id, t, EXISTS (SELECT 1 FROM p WHERE p.user_id = f.user_id AND p.event_time > f.t
                                 AND p.event_time <= f.t + INTERVAL 30 DAY) AS again FROM f)
SELECT CAST(date_trunc('week', t) AS DATE) AS week_start, count(*) AS n_users,
       count(*) FILTER (WHERE again) AS n_repeat, count(*) FILTER (WHERE again) / count(*) AS repeat_rate,
       date_trunc('week', min(t)) + INTERVAL 37 DAY <= (SELECT max(event_time) FROM basket_events) AS fully_observed
FROM u GROUP BY date_trunc('week', t)
"""

CART_ABANDONMENT_SQL = """
WITH c AS (SELECT DISTINCT visit_id, product_id, event_time FROM basket_events
           WHERE event_type = 'cart' AND visit_id IS NOT NULL),
a AS (SELECT visit_id, product_id, event_time, NOT EXISTS (
        SELECT 1 FROM basket_events b WHERE b.event_type = 'purchase' AND b.visit_id = c.visit_id
        AND b.product_id = c.product_id AND b.event_time >= c.event_time) AS abandoned FROM c)
SELECT visit_id, (SELECT min(user_id) FROM basket_events b WHERE b.visit_id = a.visit_id) AS user_id,
       min(event_time) AS first_cart, count(DISTINCT product_id) AS n_carted,
       count(DISTINCT product_id) FILTER (WHERE abandoned) AS n_abandoned
FROM a GROUP BY visit_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT visit_id, product_id FROM basket_events
           WHERE event_type = 'purchase' AND visit_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_together, count(*) / any_value(sa.n) AS confidence,
       (count(*) / any_value(sa.n)) / (any_value(sb.n) / (SELECT count(DISTINCT visit_id) FROM i)) AS lift
FROM i a JOIN i b ON a.visit_id = b.visit_id AND a.product_id <> b.product_id
JOIN s sa ON sa.product_id = a.product_id JOIN s sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

PRODUCTS_LINKED_BY_BASKETS_SQL = """
WITH RECURSIVE i AS (SELECT DISTINCT visit_id, product_id FROM basket_events
                     WHERE event_type = 'purchase' AND visit_id IS NOT NULL),
r AS (SELECT * FROM (SELECT product_id, 0 AS steps FROM i GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1)
      UNION SELECT b.product_id, steps + 1 FROM r JOIN i a USING (product_id) JOIN i b USING (visit_id) WHERE steps < 20)
SELECT product_id, min(steps) AS steps FROM r GROUP BY product_id
"""

SHOPPER_ACTIVITY_PROFILE_SQL = """
WITH u AS (SELECT user_id FROM shop_events UNION SELECT user_id FROM basket_events),
c AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'cart') AS k,
             max(event_time) AS t FROM shop_events GROUP BY user_id),
n AS (SELECT user_id, brand, count(*) AS n FROM shop_events WHERE brand IS NOT NULL GROUP BY user_id, brand),
b AS (SELECT user_id, brand FROM n QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, brand) = 1),
p AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'purchase') AS n,
             sum(price) FILTER (WHERE event_type = 'purchase') AS s,
             max(event_time) FILTER (WHERE event_type = 'purchase') AS t FROM basket_events GROUP BY user_id)
SELECT u.user_id, coalesce(c.v, 0) AS view_count, coalesce(c.k, 0) AS cart_count,
       coalesce(b.brand, 'none') AS favourite_brand, c.t AS last_click, coalesce(p.n, 0) AS past_purchases,
       coalesce(p.s, 0) AS past_spend, p.t AS last_purchase,
       CASE WHEN c.user_id IS NULL THEN 'baskets' WHEN p.user_id IS NULL THEN 'clicks' ELSE 'both' END AS source
FROM u LEFT JOIN c USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN p USING (user_id)
WHERE u.user_id IS NOT NULL
"""
