"""Saved models score new rows by themselves, and encodings hold any number of levels."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import categorical, encode, split, wrangle
from tessera.plans import passengers, survey
from tessera.sources import versions
from tessera.sources.tables import table_path


def _saved(spark, data_dir, name, table, seed):
    """The newest saved version of a model, read as a later session would."""
    root = versions.result_root(spark.newSession(), name, [table_path(data_dir, table)], {"split": seed})
    return PipelineModel.load(f"{versions.newest(spark, root)}/model")


def test_saved_survey_model_reproduces_the_report(spark, odd):
    report = {(r.actual, r.predicted): r.n for r in survey.survey_logit_report(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/survey_responses.parquet").dropna(subset=survey.ANSWERS)
    _, test = split.keyed_split(rows, ["respondent_id"], 0.2, survey.SPLIT_SEED)
    model = _saved(spark, odd, "survey_model", "survey_responses", survey.SPLIT_SEED)
    again = survey.predict_answers(model, test).groupBy("y", "predicted").count().collect()
    assert {(r.y, r.predicted): r["count"] for r in again} == {k: n for k, n in report.items() if n} and len(report) == 4


def test_saved_survival_model_reproduces_the_report(spark, odd):
    report = {(r.actual, r.predicted): r.n for r in passengers.passenger_survival_report(spark, odd).collect()}
    rows = wrangle.complete_rows(spark.read.parquet(f"{odd}/passengers.parquet"), passengers.MODEL_COLUMNS)
    _, test = split.keyed_split(rows, ["passenger_id"], 0.3, passengers.SPLIT_SEED)
    model = _saved(spark, odd, "survival_model", "passengers", passengers.SPLIT_SEED)
    again = passengers.predict_survival(model, test).groupBy("survived", "predicted").count().collect()
    assert {(r.survived, r.predicted): r["count"] for r in again} == {k: n for k, n in report.items() if n} and len(report) == 4


def test_slots_of_odd_levels(spark, tmp_path):
    # Made-up levels with quotes, separators and different cases.
    rows = spark.createDataFrame([("it's", 1.5), ("it's", 2.0), ("a\\b", 3.0), ("a\\b", 3.0), ("A\\b", 0.0), ("0=x", 1.0), (None, 4.0)], "k string, v double")
    stages, terms = categorical.encoding_stages(rows, ["k"], ["v"])
    assert terms == ["k_a\\b", "k_it's", "k_0=x", "v"]
    model = PipelineModel([categorical.fill_stage({"k": "it's"}), *stages])
    model.save(str(tmp_path / "model"))
    new = spark.createDataFrame([("a\\b", 1), ("A\\b", 1), ("new", 1), (None, 1), ("0=x", 1)], "k string, v int")
    found = [r.features.toArray().tolist() for r in PipelineModel.load(str(tmp_path / "model")).transform(new).collect()]
    assert found == [[1, 0, 0, 1], [0, 0, 0, 1], [0, 0, 0, 1], [0, 1, 0, 1], [0, 0, 1, 1]]


def test_many_levels(spark):
    """A column with 10,001 levels is coded, and a classifier learns from it."""
    rows = spark.range(30_003).select(
        F.col("id").alias("passenger_id"), (F.col("id") % 10_001).cast("string").alias("embarked"), F.lit("x").alias("sex"),
        (F.col("id") % 10_001 % 2).cast("int").alias("survived"),
        *[(F.xxhash64("id", F.lit(c)) % 10).cast("int").alias(c) for c in passengers.NUMERIC])
    model = passengers.fit_classifier(rows)
    assert model.stages[-1].numFeatures == 10_000 + len(passengers.NUMERIC)
    scored = passengers.predict_survival(model, rows)
    assert scored.where("predicted = survived").count() > 0.99 * 30_003
    coded = encode.one_hot_long(rows.limit(3), "passenger_id", encode.category_codebook(rows, ["embarked", "sex"]), ["embarked", "sex"])
    assert coded.count() == 3 * 10_000 and coded.agg(F.sum("value")).first()[0] == 3
