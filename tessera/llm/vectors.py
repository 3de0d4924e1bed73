"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, key: str, vector: str, **more: Column) -> DataFrame:
    """``key`` and ``vector`` of the rows with a direction, under these names, and ``more`` columns.

    Left out are vectors that are null, empty or zero, that hold a null or non-finite component, or
    whose length isn't the most frequent one.
    """
    named = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"), *(c.alias(name) for name, c in more.items()))
    finite = named.where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = finite.agg(F.mode(F.size("vector"))).first()[0]
    return finite.where(F.size("vector") == F.lit(length))


def fixed_point(df: DataFrame, key: str, vector: str, scale: int, **more: Column) -> DataFrame:
    """``key`` and ``vector`` under these names, and ``more`` columns, with components as whole numbers.

    A component becomes the largest number of steps of 1/``scale`` that isn't above it, so that sums and
    products are exact in any order. Left out are vectors that are null or empty, that hold a null or
    non-finite component, or whose length isn't the most frequent one.
    """
    named = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"), *(c.alias(name) for name, c in more.items()))
    finite = named.where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    length = finite.agg(F.mode(F.size("vector"), True)).first()[0]
    return finite.where(F.size("vector") == F.lit(length)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """A list column of equal lengths as a matrix, of doubles by default."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1) for c in chunks if len(c)]
    return np.concatenate(parts).astype(kind) if parts else np.zeros((0, 0))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
