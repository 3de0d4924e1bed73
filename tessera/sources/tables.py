"""Declared schemas of the raw tables and a loader that never infers types.

Each table is one or more Parquet files named ``<table>.parquet`` (or a folder of that name)
under a data folder. Reading with the declared schema keeps a job's types fixed even when a
file's own schema drifts, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_events": _schema(
        ("event_time", T.TimestampType()), ("event_type", _S), ("product_id", _L),
        ("category_id", _L), ("category_code", _S), ("brand", _S), ("price", _D),
        ("user_id", _L), ("user_session", _S),
    ),
    "basket_events": _schema(
        ("event_time", T.TimestampType()), ("event_type", _S), ("product_id", _L), ("price", _D),
        ("user_id", _L), ("visit_id", _L),
    ),
    "job_postings": _schema(
        ("job_id", _L), ("title", _S), ("location", _S), ("department", _S),
        ("salary_range", _S), ("company_profile", _S), ("description", _S),
        ("requirements", _S), ("benefits", _S), ("telecommuting", _I),
        ("has_company_logo", _I), ("has_questions", _I), ("employment_type", _S),
        ("required_experience", _S), ("required_education", _S), ("industry", _S),
        ("function", _S), ("fraudulent", _I),
    ),
    "ad_texts": _schema(("ad_id", _L), ("ad_class", _I), ("ad_text", _S)),
    "movie_ratings": _schema(
        ("user_id", _L), ("movie_id", _L), ("rating", _I), ("rated_at", _L),
    ),
    "car_listings": _schema(
        ("listing_id", _L), ("model", _S), ("price", _L), ("age_months", _I), ("km", _L),
        ("fuel_type", _S), ("hp", _I), ("automatic", _I), ("doors", _I),
        ("quarterly_tax", _I), ("mfr_guarantee", _I), ("guarantee_period", _I),
        ("airco", _I), ("automatic_airco", _I), ("cd_player", _I),
        ("powered_windows", _I), ("sport_model", _I), ("tow_bar", _I),
    ),
    "shopper_accounts": _schema(
        ("email", _S), ("address", _S), ("avatar", _S), ("avg_session_length", _D),
        ("time_on_app", _D), ("time_on_website", _D), ("length_of_membership", _D),
        ("yearly_amount_spent", _D),
    ),
    "survey_responses": _schema(
        ("respondent_id", _L), ("age", _S), ("education", _S), ("wants_more", _S), ("y", _I),
    ),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _I), ("pclass", _I), ("name", _S), ("sex", _S),
        ("age", _D), ("sib_sp", _I), ("parch", _I), ("ticket", _S), ("fare", _D),
        ("cabin", _S), ("embarked", _S),
    ),
    "ship_specs": _schema(
        ("ship_id", _L), ("ship_name", _S), ("cruise_line", _S), ("age", _I),
        ("tonnage", _D), ("passengers", _D), ("length", _D), ("cabins", _D),
        ("passenger_density", _D), ("crew", _D),
    ),
    "net_sessions": _schema(
        ("session_id", _L), ("session_connection_time", _D), ("bytes_transferred", _D),
        ("trace_tool_used", _I), ("servers_corrupted", _D), ("pages_corrupted", _D),
        ("location", _S), ("wpm_typing_speed", _D),
    ),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", _I),
    ),
}

# Columns that identify a row's position in its source file; used where a table has no key.
ROW_FILE = "_src_file"
ROW_INDEX = "_src_row"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, row_identity: bool = False
) -> DataFrame:
    """Load ``name`` from ``data_dir`` with its declared schema.

    With ``row_identity`` two extra columns, the source file name and the row's position in
    it, give every row a stable identity that does not depend on partitioning or on values.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if row_identity:
        df = df.select(
            "*",
            F.col("_metadata.file_name").alias(ROW_FILE),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def row_identity_cols() -> list[Column]:
    return [F.col(ROW_FILE), F.col(ROW_INDEX)]
