"""Small made-up inputs with separators, missing values and designs that are easy to get wrong."""

import math
from tessera.operators import regression, wrangle


def test_complete_rows_keep_nan(spark):
    df = spark.createDataFrame([(1, math.nan), (2, None), (None, 1.0), (4, 4.0)], "a int, b double")
    assert [r.a for r in wrangle.complete_rows(df, ["a", "b"]).collect()] == [1, 4]


def test_coefficients_of_a_rank_deficient_design(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 3.0 * i + i % 2) for i in range(20)], "a double, b double, y double")
    assert len(regression.coefficient_rows(regression.ols_fit(df, ["a", "b"], "y"))) == 3
    full = regression.coefficient_rows(regression.ols_fit(df, ["a"], "y"))
    assert full[0][4] < 1e-6
