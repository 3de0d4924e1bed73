"""Whitening of embeddings: projections on the principal directions, each with variance one.

The covariance is never formed, as that would square the rounding errors. Tasks reduce their centred
rows to triangles by QR, which are stacked and reduced again until one is left. Its singular values and
directions are those of the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bidiagonal import EPS, leading_directions
from tessera.llm.scratch import keep
from tessera.llm.vectors import fixed_point, matrix

FAN_IN = 32  # triangles reduced by one task


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector; ``scales`` are NaN where the vectors don't vary."""

    n: int
    sums: np.ndarray  # of each dimension, over the n vectors
    directions: np.ndarray  # one column for each component
    scales: np.ndarray
    explained: np.ndarray  # share of the whole variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (vectors - whole) - rest / max(self.n, 1)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions * self.scales

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """The exact squared distance of each vector from the mean, times the square of ``n``."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        apart = vectors - whole
        most = int(np.abs(apart).max(initial=0) + 1) * self.n
        if most * most * apart.shape[1] >= 1 << 63:
            apart, rest = apart.astype(object), rest.astype(object)
        apart = apart * self.n - rest
        return [Decimal(int(total)) for total in (apart * apart).sum(axis=1)]


def _triangles(batches: Iterator[pa.RecordBatch], read) -> Iterator[pa.RecordBatch]:
    """One triangle for all rows of a task."""
    triangle = None
    for batch in batches:
        if batch.num_rows:
            rows = read(batch["vector"])
            triangle = np.linalg.qr(rows if triangle is None else np.r_[triangle, rows], mode="r")
    if triangle is not None:
        yield pa.RecordBatch.from_arrays([pa.array(triangle.tolist(), pa.list_(pa.float64()))], names=["vector"])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Learn the directions with the most variance; ``vectors`` has a column ``vector`` of whole numbers."""
    n = vectors.count()
    totals = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).sort("pos").collect()
    sums = np.array([total for _, total in totals], np.int64)
    mean = Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    rows = keep(vectors.mapInArrow(
        lambda batches: _triangles(batches, lambda column: mean.centred(matrix(column, np.int64))), "vector array<double>"), "triangles")
    while (size := rows.count()) > FAN_IN * len(sums) > 0:
        tasks = math.ceil(size / (FAN_IN * len(sums)))
        rows = keep(rows.repartition(tasks).mapInArrow(lambda batches: _triangles(batches, matrix), "vector array<double>"), "triangles")
    left = matrix(rows.toArrow()["vector"])
    if not len(left):
        return mean
    triangle = np.zeros((len(sums), len(sums)))
    reduced = np.linalg.qr(left, mode="r")
    triangle[:len(reduced)] = reduced
    values, directions = leading_directions(triangle, min(components, len(sums)))
    lead = values[:directions.shape[1]]
    varies = lead > (10 * len(sums) * EPS) ** 2 * values[0]
    scales = np.where(varies, np.sqrt(n / np.where(varies, lead, 1.0)), np.nan)
    return Whitening(n, sums, directions, scales, lead / (values.sum() or 1.0))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, in its worst entry."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                rows = np.c_[np.ones(batch.num_rows), model.whiten(matrix(batch["vector"], np.int64))[:, ~np.isnan(model.scales)]]
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = vectors.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total")).sort("cell").collect()
    side = math.isqrt(len(cells))
    if side < 2:
        return 0.0
    table = np.array([total for _, total in cells]).reshape(side, side) / model.n
    return float(np.abs(table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:]) - np.eye(side - 1)).max())


def whiten(df: DataFrame, key: str, vector: str, components: int = 16, scale: int = 64) -> DataFrame:
    """Each row's position along the directions in which the embeddings vary most.

    Returns ``key``; ``n``, the number of different vectors, which the model is fitted on; ``deviation``, the
    exact squared distance from their mean times n squared (a decimal); ``whitened``, an array with one value
    for each component; ``explained``, each component's share of the variance; and ``identity_error``.

    Components are counted in steps of 1/``scale``. Repeated vectors count once in the fit and have results of
    their own, as do rows with a null or repeated key. Vectors left out by ``fixed_point`` have no result.
    Where the vectors don't vary, as with a single one, ``whitened`` holds null.
    """
    rows = fixed_point(df, key, vector, scale)
    fitted = keep(rows.select("vector").distinct(), "vectors")
    model = fit_whitening(fitted, components)
    error = identity_error(fitted, model)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch["vector"], np.int64)
                values = model.whiten(vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], pa.array(model.deviations(vectors), pa.decimal128(38, 0)), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]),
                        pa.array(values.ravel(), mask=np.isnan(values.ravel())))],
                    names=["key", "deviation", "whitened"])

    kind = df.schema[key].dataType.simpleString()
    return rows.mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>").select(
        F.col("key").alias(key), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
