"""Movie ratings: frequency tables, descriptive statistics and the factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile, recommend, split
from tessera.sources import versions
from tessera.sources.tables import read_table, row_identity_cols, table_path

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def _ratings(spark: SparkSession, data_dir: str, *, row_identity: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings", row_identity=row_identity)


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star rating and their share of all rows."""
    return profile.shares(_ratings(spark, data_dir), "rating", count_col="n_ratings")


def ratings_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column."""
    return profile.describe(_ratings(spark, data_dir), RATING_COLUMNS)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie; the highest of those given at the same time."""
    last = F.max(F.struct("rated_at", "rating"))
    return ratings.groupBy("user_id", "movie_id").agg(last.alias("_l")).select(
        "user_id", "movie_id", "_l.rating", "_l.rated_at")


def rating_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings without re-rating noise: the latest per user and movie."""
    return latest_ratings(_ratings(spark, data_dir))


SAMPLE_USERS = 100
SAMPLE_SEED = 43


def rating_histories_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rating histories of one hundred users drawn at random, for small trials."""
    rows = _ratings(spark, data_dir)
    drawn = split.draw_distinct(rows, "user_id", SAMPLE_USERS, SAMPLE_SEED)
    return rows.join(drawn, "user_id", "left_semi")


RATING_DEDUP_LATEST_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM movie_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""

RATINGS_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    "FROM movie_ratings"
    for c in RATING_COLUMNS
)


# --- factor model ---------------------------------------------------------------------------

SPLIT_SEED = 13
ALS_SEED = 31
CHOSEN_USERS = [1, 2, 3]
CHOSEN_MOVIES = [1, 2, 3]


def split_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test): about 20% of rows in test, drawn by each row's position in its file, so
    repeated rows and re-ratings are independent observations."""
    rows = _ratings(spark, data_dir, row_identity=True)
    return split.keyed_split(rows, row_identity_cols(), 0.2, SPLIT_SEED)


def rating_model(spark: SparkSession, data_dir: str) -> recommend.FactorModel:
    """ALS with rank 10, 10 iterations and regularisation 0.1 on the training ratings; the saved
    factors if these ratings have been factorised before."""
    return versions.fitted(
        spark, "rating_factors", [table_path(data_dir, "movie_ratings")],
        {"rank": 10, "max_iter": 10, "reg": 0.1, "seed": ALS_SEED, "split": SPLIT_SEED},
        lambda: recommend.fit_factors(split_ratings(spark, data_dir)[0], "user_id", "movie_id", "rating",
                                      rank=10, max_iter=10, reg=0.1, seed=ALS_SEED),
        lambda model, path: model.save(path), lambda path: recommend.FactorModel.load(spark, path))


def als_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes, RMSE on scored test rows and the RMSE of the training mean."""
    train, test = split_ratings(spark, data_dir)
    scored = rating_model(spark, data_dir).score(test.select("user_id", "movie_id", "rating"))
    train_mean = train.agg(F.avg("rating")).scalar()
    m = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - train_mean) ** 2)).alias("mean_rmse"),
    )
    n_train = train.agg(F.count(F.lit(1))).scalar()
    n_test = test.agg(F.count(F.lit(1))).scalar()
    return m.select(n_train.alias("n_train"), n_test.alias("n_test"), "n_scored", "rmse", "mean_rmse")


def recommend_movies_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-scoring movies per user with factors."""
    return rating_model(spark, data_dir).recommend_items(10)


def recommend_users_for_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-scoring users per movie with factors."""
    return rating_model(spark, data_dir).recommend_users(10)


def recommend_for_chosen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten movies for users 1, 2 and 3 (those with factors)."""
    users = spark.createDataFrame([(u,) for u in CHOSEN_USERS], "user_id bigint")
    return rating_model(spark, data_dir).recommend_items(10, users)


def recommend_for_chosen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten users for movies 1, 2 and 3 (those with factors)."""
    movies = spark.createDataFrame([(m,) for m in CHOSEN_MOVIES], "movie_id bigint")
    return rating_model(spark, data_dir).recommend_users(10, movies)


def prediction_spread_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true rating of scored test rows: count, min, max and approximate quartiles of the
    model's predictions (in place of a violin plot)."""
    _, test = split_ratings(spark, data_dir)
    scored = rating_model(spark, data_dir).score(test.select("user_id", "movie_id", "rating"))
    q = F.percentile_approx("prediction", [0.25, 0.5, 0.75], 10_000)
    return scored.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"), F.min("prediction").cast("double").alias("min_prediction"),
        q.alias("_q"), F.max("prediction").cast("double").alias("max_prediction"),
    ).select(
        "rating", "n", "min_prediction", F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"), F.col("_q")[2].cast("double").alias("p75"),
        "max_prediction",
    )
