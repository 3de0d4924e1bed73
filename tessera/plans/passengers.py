"""Passenger-list profiling, cleaning and the survival classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import categorical, classification, profile, split, wrangle
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path

MODEL_COLUMNS = ["passenger_id", "survived", "pclass", "sex", "age", "sib_sp", "parch", "fare", "embarked"]


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's type and NULL count beside the row count."""
    return profile.table_profile(_passengers(spark, data_dir))


def passenger_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numeric values replaced by -99; text columns keep their NULLs."""
    return wrangle.fill_numeric_nulls(_passengers(spark, data_dir), -99)


def passenger_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model columns, keeping only passengers with none of them missing."""
    return wrangle.complete_rows(_passengers(spark, data_dir), MODEL_COLUMNS)


def passenger_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: head count, youngest age, fare mean and sample deviation, survivors."""
    return _passengers(spark, data_dir).groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("age").alias("min_age"),
        F.avg("fare").alias("mean_fare"),
        F.stddev_samp("fare").alias("stddev_fare"),
        F.count_if(F.col("survived") == 1).alias("n_survived"),
    )


CATEGORICAL = ["sex", "embarked"]
NUMERIC = ["pclass", "age", "sib_sp", "parch", "fare"]
SPLIT_SEED = 5


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("survived").cast("double"))


def fit_classifier(train: DataFrame) -> PipelineModel:
    """Encoding and logistic classifier as one model that can be saved.

    Nothing is learnt about a level that ``train`` lacks, so it counts as the rarest one.
    """
    stages, _ = categorical.encoding_stages(train, CATEGORICAL, NUMERIC)
    return PipelineModel([*stages, classification.logistic_fit(categorical.encode_rows(_labelled(train), stages))])


def predict_survival(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted`` for each row: 1 where the probability of survival is above one half."""
    return model.transform(rows).select(
        *rows.columns, classification.threshold_label(classification.positive_probability()).alias("predicted"))


def fit_survival_scores(rows: DataFrame) -> PipelineModel:
    """Fill values, encoding and maximum-likelihood logistic model of survival as one model, from passengers
    with no model column missing. NULL ages become the mean, NULL ports the most frequent one."""
    ports = rows.groupBy("embarked").count().orderBy(F.desc("count"), "embarked").first()
    fill = categorical.fill_stage({"age": rows.agg(F.avg("age")).first()[0], "embarked": ports["embarked"]})
    stages, _ = categorical.encoding_stages(rows, CATEGORICAL, NUMERIC)
    return PipelineModel([fill, *stages, classification.glm_logit_fit(categorical.encode_rows(_labelled(rows), stages))])


def passenger_survival_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability of every passenger, incomplete ones included, from the saved model."""
    passengers = _passengers(spark, data_dir)
    model = versions.fitted_pipeline(
        spark, "survival_scores", [table_path(data_dir, "passengers")], {},
        lambda: fit_survival_scores(wrangle.complete_rows(passengers, MODEL_COLUMNS)))
    return model.transform(passengers).select("passenger_id", F.col("prediction").alias("probability")).withColumn(
        "predicted", classification.threshold_label("probability"))


def passenger_survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test outcome counts of the classifier fitted on 70% of the complete rows, which is saved; all four cells."""
    rows = wrangle.complete_rows(_passengers(spark, data_dir), MODEL_COLUMNS)
    train, test = split.keyed_split(rows, ["passenger_id"], 0.3, SPLIT_SEED)
    model = fit_classifier(train)
    versions.keep_model(spark, "survival_model", [table_path(data_dir, "passengers")], {"split": SPLIT_SEED}, model)
    return classification.confusion_matrix(predict_survival(model, test), "survived", "predicted")


PASSENGER_PROFILE_SQL = """
SELECT column_name, data_type, n_rows, n_nulls FROM (
  SELECT 'passenger_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count(passenger_id) AS n_nulls FROM passengers
  UNION ALL SELECT 'survived', 'int', count(*), count(*) - count(survived) FROM passengers
  UNION ALL SELECT 'pclass', 'int', count(*), count(*) - count(pclass) FROM passengers
  UNION ALL SELECT 'name', 'string', count(*), count(*) - count(name) FROM passengers
  UNION ALL SELECT 'sex', 'string', count(*), count(*) - count(sex) FROM passengers
  UNION ALL SELECT 'age', 'double', count(*), count(*) - count(age) FROM passengers
  UNION ALL SELECT 'sib_sp', 'int', count(*), count(*) - count(sib_sp) FROM passengers
  UNION ALL SELECT 'parch', 'int', count(*), count(*) - count(parch) FROM passengers
  UNION ALL SELECT 'ticket', 'string', count(*), count(*) - count(ticket) FROM passengers
  UNION ALL SELECT 'fare', 'double', count(*), count(*) - count(fare) FROM passengers
  UNION ALL SELECT 'cabin', 'string', count(*), count(*) - count(cabin) FROM passengers
  UNION ALL SELECT 'embarked', 'string', count(*), count(*) - count(embarked) FROM passengers
)
"""

PASSENGER_FILL_NULLS_SQL = """
SELECT passenger_id, coalesce(survived, -99) AS survived, coalesce(pclass, -99) AS pclass, name,
       sex, CASE WHEN age IS NULL OR isnan(age) THEN -99 ELSE age END AS age,
       coalesce(sib_sp, -99) AS sib_sp, coalesce(parch, -99) AS parch, ticket,
       CASE WHEN fare IS NULL OR isnan(fare) THEN -99 ELSE fare END AS fare, cabin, embarked
FROM passengers
"""

PASSENGER_COMPLETE_ROWS_SQL = """
SELECT passenger_id, survived, pclass, sex, age, sib_sp, parch, fare, embarked FROM passengers
WHERE passenger_id IS NOT NULL AND survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL
  AND age IS NOT NULL AND sib_sp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL
  AND embarked IS NOT NULL
"""

PASSENGER_CLASS_STATS_SQL = """
SELECT pclass, count(*) AS n, min(age) AS min_age, avg(fare) AS mean_fare,
       stddev_samp(fare) AS stddev_fare, count(*) FILTER (WHERE survived = 1) AS n_survived
FROM passengers GROUP BY pclass
"""
