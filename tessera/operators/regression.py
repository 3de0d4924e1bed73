"""Least-squares regression with coefficient tables, fit statistics and hold-out metrics.

Fitting uses Spark ML's normal-equation solver: one distributed pass accumulates the
(p + 1) x (p + 1) Gram matrix, which is solved on the driver (model-sized). Standard errors,
t statistics and two-sided p-values come from the same solve. Metrics on scored rows are one
aggregate over the predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.vectors import assemble

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


@dataclass
class OlsFit:
    """A fitted least-squares model with the names of its inputs."""

    model: LinearRegressionModel
    features: list[str]
    label: str
    n: int

    @property
    def iterations(self) -> int:
        """Steps of the solver: 0 for the normal equations, which are solved at once."""
        return int(self.model.summary.totalIterations)

    def predict(self, df: DataFrame) -> Column:
        """The prediction as a plain column expression (NULL when an input is NULL)."""
        pred = F.lit(float(self.model.intercept))
        for name, coef in zip(self.features, self.model.coefficients.toArray()):
            pred = pred + F.col(f"`{name}`").cast("double") * F.lit(float(coef))
        return pred


def ols_fit(df: DataFrame, features: Sequence[str], label: str) -> OlsFit:
    """Unpenalised least squares of ``label`` on ``features`` with an intercept."""
    data = assemble(df, features, keep=[label]).withColumnRenamed(label, "_label")
    lr = LinearRegression(
        featuresCol="features", labelCol="_label", solver="normal", regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, standardization=False,
    )
    model = lr.fit(data)
    return OlsFit(model=model, features=list(features), label=label, n=int(model.summary.numInstances))


def _finite(x: float) -> float | None:
    return float(x) if x is not None and math.isfinite(x) else None


def coefficient_rows(fit: OlsFit) -> list[tuple]:
    """(term, estimate, std_error, t_value, p_value), inputs in order then the intercept.

    Statistics are NULL when the design is rank-deficient or has no residual degrees of
    freedom (the solver then reports no standard errors).
    """
    estimates = list(fit.model.coefficients.toArray()) + [fit.model.intercept]
    terms = list(fit.features) + ["intercept"]
    dof = fit.n - len(fit.features) - 1
    se = tv = pv = [None] * len(terms)
    if dof > 0:
        s = fit.model.summary
        try:
            se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
        except UnsupportedOperationException:  # the solver has no inverse of a rank-deficient design
            pass
    return [
        (t, _finite(e), _finite(a) if a is not None else None, _finite(b) if b is not None else None,
         _finite(c) if c is not None else None)
        for t, e, a, b, c in zip(terms, estimates, se, tv, pv)
    ]


def coefficient_table(spark: SparkSession, fit: OlsFit) -> DataFrame:
    """The coefficient table as a DataFrame (model-sized: one row per term)."""
    return spark.createDataFrame(coefficient_rows(fit), COEFFICIENT_SCHEMA)


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, mse, rmse, mae and r2 (1 - RSS / total sum of squares about the mean)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = y - p
    agg = scored.where(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_rss"),
        F.sum(F.abs(err)).alias("_sae"),
        F.var_pop(y).alias("_var"),
    )
    mse = F.try_divide(F.col("_rss"), F.col("n"))
    return agg.select(
        "n",
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.try_divide(F.col("_sae"), F.col("n")).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.col("_rss"), F.col("_var") * F.col("n"))).alias("r2"),
    )


def fit_statistics(df: DataFrame, fit: OlsFit) -> DataFrame:
    """Training n, mse, rmse, r2 and adjusted r2 (NULL when n <= p + 1)."""
    scored = df.select(F.col(f"`{fit.label}`").alias("_y"), fit.predict(df).alias("_p"))
    m = regression_metrics(scored, "_y", "_p")
    p = len(fit.features)
    adj = F.when(
        F.col("n") > p + 1,
        F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - p - 1),
    )
    return m.select("n", "mse", "rmse", "r2", adj.alias("adj_r2"))
