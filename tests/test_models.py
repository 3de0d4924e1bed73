"""Model fits against NumPy recomputation, and the laws the reports promise."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import encode, neural, regression, split
from tessera.plans import cars, passengers, ratings, shoppers, survey


def test_ols_matches_numpy(spark, sf001):
    table = {r["term"]: r for r in shoppers.spend_coefficient_table(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/shopper_accounts.parquet").toPandas().dropna(
        subset=shoppers.MEASURES + [shoppers.LABEL])
    x = np.column_stack([pdf[shoppers.MEASURES].to_numpy(), np.ones(len(pdf))])
    y = pdf[shoppers.LABEL].to_numpy()
    b = np.linalg.solve(x.T @ x, x.T @ y)
    r = y - x @ b
    se = np.sqrt(np.diag(r @ r / (len(y) - 5) * np.linalg.inv(x.T @ x)))
    for i, term in enumerate(shoppers.MEASURES + ["intercept"]):
        assert abs(table[term]["estimate"] - b[i]) < 1e-6 * max(1, abs(b[i]))
        assert abs(table[term]["std_error"] - se[i]) < 1e-6 * max(1, se[i])


def test_ols_rank_deficient_gives_null_statistics(spark):
    # made-up rows: the second input is a copy of the first
    rows = [(float(i), float(i), 2.0 * i + 1.0 + (i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    out = regression.coefficient_rows(regression.ols_fit(df, ["a", "b"], "y"))
    assert all(r[2] is None and r[3] is None and r[4] is None for r in out)


def test_glm_matches_newton(spark, data_root):
    sf = f"{data_root}/sf0.1"
    table = {r["term"]: r for r in survey.survey_glm_coefficients(spark, sf).collect()}
    df = spark.read.parquet(f"{sf}/survey_responses.parquet")
    levels = encode.collect_levels(encode.category_codebook(df, survey.ANSWERS))
    pdf = df.toPandas().dropna(subset=survey.ANSWERS)
    cols, names = [], []
    for c in survey.ANSWERS:
        for lv in levels[c][:-1]:
            cols.append((pdf[c] == lv).astype(float).to_numpy())
            names.append(f"{c}_{lv}")
    x = np.column_stack(cols + [np.ones(len(pdf))])
    y = pdf["y"].to_numpy(dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        h = x.T @ (x * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(h, x.T @ (y - p))
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    for i, t in enumerate(names + ["intercept"]):
        assert abs(table[t]["estimate"] - beta[i]) < 1e-5
        assert abs(table[t]["std_error"] - se[i]) < 1e-5
        assert abs(table[t]["p_value"] - math.erfc(abs(beta[i] / se[i]) / math.sqrt(2))) < 1e-6


def test_survival_scores_fill_gaps(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/passengers.parquet")
    scores = passengers.passenger_survival_scores(spark, sf001)
    assert scores.where("probability > 0 AND probability < 1").count() == rows.count()
    full = rows.dropna(subset=passengers.MODEL_COLUMNS)
    # with an intercept, fitted probabilities sum to the number of survivors
    total = scores.join(full, "passenger_id").agg(F.sum("probability"), F.sum("survived")).first()
    assert abs(total[0] - total[1]) < 1e-4


def test_keyed_split_ignores_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/car_listings.parquet")
    a = split.keyed_split(df, ["listing_id"], 0.2, 3)[1].select("listing_id")
    b = split.keyed_split(df.repartition(7), ["listing_id"], 0.2, 3)[1].select("listing_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_exact_split_size(spark, odd):
    out = cars.car_listing_exact_split(spark, odd)
    n = out.count()
    assert out.where("in_test").count() == math.ceil(0.2 * n)
    again = cars.car_listing_exact_split(spark, odd).where("in_test").select("listing_id")
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in out.where("in_test").select("listing_id").collect())


def test_als_laws(spark, sf001):
    rep = ratings.als_rating_report(spark, sf001).first()
    n = spark.read.parquet(f"{sf001}/movie_ratings.parquet").count()
    assert rep["n_train"] + rep["n_test"] == n
    assert abs(rep["n_test"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert math.isfinite(rep["rmse"]) and rep["rmse"] < rep["mean_rmse"]
    model = ratings.rating_model(spark, sf001)
    uf = {r["user_id"]: np.array(r["features"]) for r in model.user_factors().collect()}
    itf = {r["movie_id"]: np.array(r["features"]) for r in model.item_factors().collect()}
    recs = ratings.recommend_movies_for_users(spark, sf001).where("user_id <= 5").collect()
    for u in {r["user_id"] for r in recs}:
        mine = sorted((r for r in recs if r["user_id"] == u), key=lambda r: r["rank"])
        scores = {m: float(uf[u] @ f) for m, f in itf.items()}
        best = sorted(scores, key=lambda m: (-scores[m], m))[:10]
        assert [r["movie_id"] for r in mine] == best
        assert all(abs(r["score"] - scores[r["movie_id"]]) < 1e-4 for r in mine)


def test_network_gradient_matches_finite_differences():
    layers = [4, 5, 5, 1]
    rng = np.random.default_rng(0)
    theta = neural._init(layers, 1) + rng.normal(0, 0.1, size=neural._init(layers, 1).shape)
    x, y = rng.normal(size=(12, 4)), rng.normal(size=12)
    _, g = neural.loss_and_grad(theta, layers, x, y)
    eps = 1e-6
    for i in range(0, len(theta), 7):
        tp, tm = theta.copy(), theta.copy()
        tp[i] += eps
        tm[i] -= eps
        num = (neural.loss_and_grad(tp, layers, x, y)[0] - neural.loss_and_grad(tm, layers, x, y)[0]) / (2 * eps)
        assert abs(num - g[i]) < 1e-5


def test_network_beats_mean(spark, sf001):
    rep = cars.car_price_network_report(spark, sf001).first()
    assert rep["test_rmse"] < rep["baseline_rmse"]
