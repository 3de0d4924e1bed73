"""Cruise ships: crew-size regression, k-means table and delimited-text reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import clustering, regression, split, wrangle
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path

CREW_INPUTS = ["age", "tonnage", "passengers", "length", "cabins"]
CLUSTER_FEATURES = ["age", "tonnage", "passengers", "length", "cabins", "passenger_density", "crew"]
SPLIT_SEED = 11


def _ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ship_specs")


def crew_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MSE, RMSE, R squared and adjusted R squared of crew on five specifications."""
    ships = _ships(spark, data_dir)
    return regression.fit_statistics(ships, regression.ols_fit(ships, CREW_INPUTS, "crew"))


REPORT_SCHEMA = T.StructType(regression.COEFFICIENT_SCHEMA.fields + [
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("test_rmse", T.DoubleType()), T.StructField("test_r2", T.DoubleType()),
])


def crew_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients fitted on 80% of ships, with test RMSE and R squared."""
    ships = _ships(spark, data_dir)
    train, test = split.keyed_split(ships, ["ship_id"], 0.2, SPLIT_SEED)
    fit = regression.ols_fit(train, CREW_INPUTS, "crew")
    versions.keep_model(spark, "crew_model", [table_path(data_dir, "ship_specs")], {"split": SPLIT_SEED}, fit.model)
    scored = test.select(F.col("crew").alias("_y"), fit.predict(test).alias("_p"))
    m = regression.regression_metrics(scored, "_y", "_p").first()
    out = [r + (fit.n, int(m["n"]), m["rmse"], m["r2"]) for r in regression.coefficient_rows(fit)]
    return spark.createDataFrame(out, REPORT_SCHEMA)


CLUSTER_SEED = 29


def _ship_clusters(spark: SparkSession, data_dir: str) -> clustering.ScaledClusters:
    """The saved clusters of these ships, fitted if there are none yet."""
    return clustering.ScaledClusters.restore(versions.fitted_record(
        spark, "ship_clusters", [table_path(data_dir, "ship_specs")], {"k": 3, "seed": CLUSTER_SEED},
        lambda: clustering.fit_scaled(_ships(spark, data_dir), "ship_id", CLUSTER_FEATURES, 3, seed=CLUSTER_SEED).record()))


def ship_cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster 0-2 per ship from k-means on the scaled numeric specifications."""
    return _ship_clusters(spark, data_dir).label(_ships(spark, data_dir)).select("ship_id", "cluster")


def ship_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships per cluster, centres in scaled units and within-cluster cost."""
    return clustering.centre_table(spark, _ship_clusters(spark, data_dir).partition, "cluster")


NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def training_vectors(ships: DataFrame) -> DataFrame:
    """Labelled vectors from a ship table whose fields are all text, by column position: the
    fourth to the third-last column are features, the last one is the label.

    A field that is missing or not a number stops the job, whatever ``spark.sql.ansi.enabled`` says.
    """
    def number(c: str) -> Column:
        text = F.col(f"`{c}`")
        wrong = F.raise_error(F.concat(F.lit(f"{c} is not a number: "), F.coalesce(text, F.lit("NULL"))))
        return F.when(text.rlike(NUMBER), text.cast("double")).otherwise(wrong.cast("double"))

    columns = wrangle.select_by_position(ships, 3, -2).columns
    return ships.select(
        F.col(ships.columns[0]).cast("bigint").alias("ship_id"),
        F.array(*[number(c) for c in columns]).alias("features"), number(ships.columns[-1]).alias("label"))
