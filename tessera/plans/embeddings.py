"""Reshaping of fixed-length embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions import arrays
from tessera.sources.tables import read_table


def embedding_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 64-long embedding as eight rows of eight, row-major; other lengths give NULL."""
    emb = read_table(spark, data_dir, "embeddings")
    return emb.select("vec_id", arrays.reshape("embedding", 8, 8).alias("matrix"), "label")


def embedding_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested matrices flattened back to one list per row, row-major."""
    return embedding_matrix_rows(spark, data_dir).select(
        "vec_id", arrays.flatten("matrix").alias("values")
    )


EMBEDDING_FLATTEN_SQL = """
SELECT vec_id, CASE WHEN len(embedding) = 64 THEN embedding END AS "values" FROM embeddings
"""

EMBEDDING_MATRIX_ROWS_SQL = """
SELECT vec_id,
       CASE WHEN len(embedding) = 64 THEN [embedding[8 * i + 1 : 8 * i + 8] FOR i IN range(8)] END AS matrix,
       label
FROM embeddings
"""
