"""Shop members' yearly spend: least-squares model, coefficient table, scores and hold-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import regression, split
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path

MEASURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
LABEL = "yearly_amount_spent"
SPLIT_SEED = 7


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_accounts")


def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in MEASURES + [LABEL]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_spend_model(spark: SparkSession, data_dir: str) -> regression.OlsFit:
    """Least squares of yearly spend on the four usage measures over all complete rows."""
    return regression.ols_fit(_complete(_accounts(spark, data_dir)), MEASURES, LABEL)


def spend_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, standard error, t and two-sided p per term, intercept last."""
    return regression.coefficient_table(spark, fit_spend_model(spark, data_dir))


def spend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted spend and residual for every member (NULL when a measure is missing)."""
    fit = fit_spend_model(spark, data_dir)
    accounts = _accounts(spark, data_dir)
    pred = fit.predict(accounts)
    return accounts.select("email", LABEL, pred.alias("prediction")).withColumn(
        "residual", F.col(LABEL) - F.col("prediction")
    )


REPORT_SCHEMA = T.StructType(regression.COEFFICIENT_SCHEMA.fields + [
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("test_rmse", T.DoubleType()), T.StructField("test_mse", T.DoubleType()),
    T.StructField("test_r2", T.DoubleType()),
])


def spend_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients fitted on 70% of complete rows, with test RMSE, MSE and R squared."""
    rows = _complete(_accounts(spark, data_dir))
    train, test = split.keyed_split(rows, ["email"], 0.3, SPLIT_SEED)
    fit = regression.ols_fit(train, MEASURES, LABEL)
    versions.keep_model(spark, "spend_model", [table_path(data_dir, "shopper_accounts")], {"split": SPLIT_SEED}, fit.model)
    scored = test.select(F.col(LABEL).alias("_y"), fit.predict(test).alias("_p"))
    m = regression.regression_metrics(scored, "_y", "_p").first()
    out = [
        r + (fit.n, int(m["n"]), m["rmse"], m["mse"], m["r2"])
        for r in regression.coefficient_rows(fit)
    ]
    return spark.createDataFrame(out, REPORT_SCHEMA)


def spend_training_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training n, MSE, RMSE, R squared and adjusted R squared of the 70% fit, and the solver's iterations."""
    rows = _complete(_accounts(spark, data_dir))
    train, _ = split.keyed_split(rows, ["email"], 0.3, SPLIT_SEED)
    fit = regression.ols_fit(train, MEASURES, LABEL)
    return regression.fit_statistics(train, fit).withColumn("n_iterations", F.lit(fit.iterations))
