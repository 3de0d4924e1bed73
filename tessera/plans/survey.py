"""Survey answers: cleaning, codebooks, indicator coding and the binomial logit model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import categorical, classification, encode, split, wrangle
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path

ANSWERS = ["age", "education", "wants_more"]
# Stray spellings of the yes/no answer and their canonical values.
CANONICAL_ANSWERS = {"Yes": "yes", " yes": "yes", "NO": "no"}


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def survey_category_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer level with its frequency and code (codes by falling frequency)."""
    return encode.category_codebook(_survey(spark, data_dir), ANSWERS).select(
        "column_name", "level", "n", "code"
    )


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("age").isNotNull() & F.col("education").isNotNull() & F.col("wants_more").isNotNull())


def survey_one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form k - 1 indicator slots per answer, the rarest level being all zeros."""
    df = _survey(spark, data_dir)
    return encode.one_hot_long(_complete(df), "respondent_id", encode.category_codebook(df, ANSWERS), ANSWERS, carry=["y"])


SPLIT_SEED = 3


def _labelled(df: DataFrame) -> DataFrame:
    return _complete(df).withColumn("label", F.col("y").cast("double"))


def survey_glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial logit of y on all indicator slots: estimate, standard error, Wald z and p."""
    df = _survey(spark, data_dir)
    stages, terms = categorical.encoding_stages(df, ANSWERS)
    design = categorical.encode_rows(_labelled(df), stages)
    return classification.glm_coefficient_table(spark, classification.glm_logit_fit(design), terms, design)


def fit_logit(train: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Encoding and binomial logit as one model that can be saved, and the names of its terms."""
    stages, terms = categorical.encoding_stages(train, ANSWERS)
    model = classification.glm_logit_fit(categorical.encode_rows(_labelled(train), stages))
    return PipelineModel([*stages, model]), terms


def predict_answers(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted`` for each complete row: 1 where the fitted probability is above one half."""
    return model.transform(_complete(rows)).select(*rows.columns, classification.threshold_label("prediction").alias("predicted"))


def fit_survey_logit(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, list[str], DataFrame, DataFrame]:
    """The model fitted on 80% of the complete rows, which is also saved, its terms, and both parts."""
    train, test = split.keyed_split(_complete(_survey(spark, data_dir)), ["respondent_id"], 0.2, SPLIT_SEED)
    model, terms = fit_logit(train)
    versions.keep_model(spark, "survey_model", [table_path(data_dir, "survey_responses")], {"split": SPLIT_SEED}, model)
    return model, terms, train, test


def survey_logit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test confusion matrix of the logit model cut at 0.5, all four cells."""
    model, _, _, test = fit_survey_logit(spark, data_dir)
    return classification.confusion_matrix(predict_answers(model, test), "y", "predicted")


def survey_logit_training_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the logit model fitted on the training part."""
    model, terms, train, _ = fit_survey_logit(spark, data_dir)
    design = PipelineModel(model.stages[:-1]).transform(_labelled(train))
    return classification.glm_coefficient_table(spark, model.stages[-1], terms, design)


def survey_clean_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stray yes/no spellings replaced by their canonical values, whole cells only."""
    return wrangle.replace_whole_values(_survey(spark, data_dir), CANONICAL_ANSWERS, ["wants_more"])


SURVEY_CATEGORY_CODEBOOK_SQL = """
WITH long AS (
  SELECT 'age' AS column_name, age AS level FROM survey_responses
  UNION ALL SELECT 'education', education FROM survey_responses
  UNION ALL SELECT 'wants_more', wants_more FROM survey_responses
), counts AS (
  SELECT column_name, level, count(*) AS n FROM long WHERE level IS NOT NULL GROUP BY ALL
)
SELECT column_name, level, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS INTEGER) AS code
FROM counts
"""

SURVEY_ONE_HOT_ENCODING_SQL = """
WITH long AS (
  SELECT 'age' AS column_name, age AS level FROM survey_responses
  UNION ALL SELECT 'education', education FROM survey_responses
  UNION ALL SELECT 'wants_more', wants_more FROM survey_responses
), counts AS (
  SELECT column_name, level, count(*) AS n FROM long WHERE level IS NOT NULL GROUP BY ALL
), book AS (
  SELECT column_name, level,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS code,
         count(*) OVER (PARTITION BY column_name) AS k
  FROM counts
), kept AS (
  SELECT * FROM survey_responses
  WHERE age IS NOT NULL AND education IS NOT NULL AND wants_more IS NOT NULL
), answers AS (
  SELECT respondent_id, y, 'age' AS column_name, age AS level FROM kept
  UNION ALL SELECT respondent_id, y, 'education', education FROM kept
  UNION ALL SELECT respondent_id, y, 'wants_more', wants_more FROM kept
)
SELECT a.respondent_id, a.column_name, CAST(s.code AS INTEGER) AS slot,
       CASE WHEN b.code = s.code THEN 1 ELSE 0 END AS value, a.y
FROM answers a
JOIN book b ON a.column_name = b.column_name AND a.level = b.level
JOIN book s ON s.column_name = a.column_name AND s.code < s.k - 1
"""

SURVEY_CLEAN_ANSWERS_SQL = """
SELECT respondent_id, age, education,
       CASE WHEN wants_more IN ('Yes', ' yes') THEN 'yes' WHEN wants_more = 'NO' THEN 'no'
            ELSE wants_more END AS wants_more, y
FROM survey_responses
"""
