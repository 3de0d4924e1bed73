"""Used-car listings: indicators, descriptive statistics, derived columns, paging, splits and
the neural price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import encode, neural, profile, split
from tessera.operators.ranking import top_k
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path

FUELS = ["cng", "diesel", "petrol"]
FUEL_COLUMNS = ["fuel_cng", "fuel_diesel", "fuel_petrol"]
SPLIT_SEED = 42


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def fuel_indicators() -> list:
    """fuel_cng, fuel_diesel, fuel_petrol from fuel_type, trimmed and case-insensitive."""
    return encode.fixed_indicators("fuel_type", FUELS, FUEL_COLUMNS, normalise=True)


def car_fuel_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per fuel in place of the fuel type."""
    return _cars(spark, data_dir).select("listing_id", *fuel_indicators())


def car_listing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    cars = _cars(spark, data_dir)
    return profile.describe(cars, profile.numeric_columns(cars))


def car_price_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log price, price in thousands, price band, formatted price and a fuel-mileage tag."""
    price = F.col("price")
    return _cars(spark, data_dir).select(
        "listing_id",
        F.when(price > 0, F.ln(price.cast("double"))).alias("log_price"),
        (price.cast("double") / F.lit(1000.0)).alias("price_k"),
        F.when(price < 8000, "low").when(price < 15000, "mid").otherwise("high").alias("price_band"),
        F.format_number(price.cast("double"), 2).alias("price_text"),
        F.concat(F.col("fuel_type"), F.col("km").cast("string")).alias("fuel_km"),
    )


def car_listing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions 100 to 199 of the listings ordered by price (high first), then id."""
    ranked = top_k(_cars(spark, data_dir), 100, [F.desc("price"), F.asc("listing_id")], offset=100)
    return ranked.select((F.col("rank") - 1).cast("int").alias("position"), "listing_id", "model", "price")


def car_listing_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(n / 5) listings flagged for test, chosen by a seeded hash of the id."""
    ids = _cars(spark, data_dir).select("listing_id")
    return split.exact_split_flags(ids, "listing_id", 0.2, SPLIT_SEED)


NETWORK_INPUTS = [
    "age_months", "km", "hp", "automatic", "doors", "quarterly_tax", "mfr_guarantee",
    "guarantee_period", "airco", "automatic_airco", "cd_player", "powered_windows", "sport_model",
    "tow_bar", *FUEL_COLUMNS,
]
NETWORK_SEED = 2


def network_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with known mileage, their network inputs, and the exact one-fifth test flag."""
    cars = _cars(spark, data_dir).where(F.col("km").isNotNull())
    rows = cars.select("listing_id", "price", *[c for c in NETWORK_INPUTS if c not in FUEL_COLUMNS],
                       *fuel_indicators())
    return split.exact_split_flags(rows, "listing_id", 0.2, SPLIT_SEED)


def price_network(spark: SparkSession, data_dir: str) -> neural.NeuralRegressor:
    """The 17-5-5-1 price network of these listings, trained if there is none yet."""
    params = {"hidden": [5, 5], "epochs": 20, "batch": 10, "seed": NETWORK_SEED, "partitions": 8}
    return neural.NeuralRegressor.restore(versions.fitted_record(
        spark, "price_network", [table_path(data_dir, "car_listings")], params,
        lambda: neural.fit_regressor(network_rows(spark, data_dir).where(~F.col("in_test")), "listing_id",
                                     NETWORK_INPUTS, "price", **params).record()))


def car_price_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes, test RMSE of the network and of the training mean price."""
    model, flagged = price_network(spark, data_dir), network_rows(spark, data_dir)
    train_mean = flagged.where(~F.col("in_test")).agg(F.avg(F.col("price").cast("double"))).scalar()
    test = flagged.where(F.col("in_test"))
    err = F.col("price").cast("double") - model.predict()
    base = F.col("price").cast("double") - train_mean
    out = flagged.agg(
        F.count_if(~F.col("in_test")).alias("n_train"),
        F.count_if(F.col("in_test")).alias("n_test"),
    ).select(
        "n_train", "n_test",
        test.agg(F.sqrt(F.avg(err * err))).scalar().alias("test_rmse"),
        test.agg(F.sqrt(F.avg(base * base))).scalar().alias("baseline_rmse"),
    )
    return out


CAR_FUEL_DUMMIES_SQL = """
SELECT listing_id,
       CASE WHEN lower(trim(fuel_type)) = 'cng' THEN 1 ELSE 0 END AS fuel_cng,
       CASE WHEN lower(trim(fuel_type)) = 'diesel' THEN 1 ELSE 0 END AS fuel_diesel,
       CASE WHEN lower(trim(fuel_type)) = 'petrol' THEN 1 ELSE 0 END AS fuel_petrol
FROM car_listings
"""

CAR_PRICE_TRANSFORMS_SQL = """
SELECT listing_id, CASE WHEN price > 0 THEN ln(price) END AS log_price,
       price / 1000.0 AS price_k,
       CASE WHEN price < 8000 THEN 'low' WHEN price < 15000 THEN 'mid' ELSE 'high' END AS price_band,
       format('{:,.2f}', price::DOUBLE) AS price_text,
       fuel_type || CAST(km AS VARCHAR) AS fuel_km
FROM car_listings
"""

CAR_LISTING_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, listing_id) - 1 AS INTEGER) AS position,
       listing_id, model, price
FROM car_listings ORDER BY price DESC, listing_id LIMIT 100 OFFSET 100
"""

CAR_LISTING_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    "FROM car_listings"
    for c in ["listing_id", "price", "age_months", "km", "hp", "automatic", "doors",
              "quarterly_tax", "mfr_guarantee", "guarantee_period", "airco", "automatic_airco",
              "cd_player", "powered_windows", "sport_model", "tow_bar"]
)
