"""Recommendations: ties, ids beyond 32 bits, and factors that are fitted once."""

from tessera.operators import encode, recommend
from tessera.plans import baskets, ratings

BIG = 5_000_000_000


def test_ties_go_to_the_smaller_ids(spark, tmp_path):
    # 40 users who gave movie 1 the same rating have the same factors, hence equal scores
    rows = [(BIG + u, 1, 5) for u in range(40)] + [(BIG + 100, 1, 1), (BIG + 100, 2, 4)]
    model = recommend.fit_factors(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int"),
                                  "user_id", "movie_id", "rating", rank=2, max_iter=5)
    out = [r for r in model.recommend_users(10).collect() if r["movie_id"] == 1]
    assert [(r["rank"], r["user_id"]) for r in sorted(out)] == [(i + 1, BIG + i) for i in range(10)]
    model.save(str(tmp_path / "factors"))
    again = recommend.FactorModel.load(spark, str(tmp_path / "factors"))
    assert sorted(again.recommend_users(10).collect()) == sorted(model.recommend_users(10).collect())


def test_dense_index_has_no_gaps(spark):
    df = spark.range(0, 5000, 7).selectExpr("if(id % 5 = 0, NULL, id * 10000000000) AS k")
    rows = encode.dense_index(df.union(df), "k").collect()
    assert sorted(r["index"] for r in rows) == list(range(df.where("k IS NOT NULL").count()))
    assert len({r["k"] for r in rows}) == len(rows)


def test_implicit_recommendations_beat_best_sellers(spark, sf001):
    out = baskets.implicit_product_recommendations(spark, sf001)
    own = baskets.interaction_strengths(spark.read.parquet(f"{sf001}/basket_events.parquet"))
    top = own.groupBy("product_id").sum("strength").orderBy("sum(strength)", ascending=False).limit(10)
    found = out.join(own, ["user_id", "product_id"]).select("user_id").distinct().count()
    assert found >= own.join(top, "product_id").select("user_id").distinct().count()
    assert out.count() == out.select("user_id", "product_id").distinct().count() == 10 * out.select("user_id").distinct().count()


def test_sampled_histories_are_complete(spark, sf001):
    out = ratings.rating_histories_sample(spark, sf001)
    users = [r[0] for r in out.select("user_id").distinct().collect()]
    assert len(users) == 100
    rows = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    assert out.count() == rows.where(rows.user_id.isin(users)).count()


def test_best_products_over_several_blocks_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_ROWS", 20)
    # whole numbers, so that many products are equal
    keys, others = ({n * BIG + i: [float(i * a % 7 - 3), float(i * b % 5 - 2)] for i in range(n * 45)} for n, a, b in ((1, 3, 2), (2, 5, 3)))
    tables = [spark.createDataFrame(list(t.items()), f"{name} bigint, features array<float>")
              for t, name in ((keys, "user_id"), (others, "movie_id"))]
    got = sorted(tuple(r) for r in recommend.best_products(*tables, 7).collect())
    expected = []
    for key, v in keys.items():
        scores = sorted((-(v[0] * w[0] + v[1] * w[1]), other) for other, w in others.items())
        expected += [(key, place + 1, other, -s) for place, (s, other) in enumerate(scores[:7])]
    assert got == sorted(expected)
