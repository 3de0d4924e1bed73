"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_draw
from tessera.llm.buckets import local_roots, pair_blocks
from tessera.llm.components import connected_components
from tessera.llm.scratch import keep
from tessera.llm.vectors import matrix, unit_rows, usable_vectors

CELL_ROWS = 2048
MOST_CELLS = 2048  # larger tables have larger cells, so that a worker's share of the centres stays small
SAMPLE_ROWS = 50_000  # k-means is fitted on about so many vectors
STRIP = 1024  # rows of one matrix product


def fit_cells(vectors: DataFrame, rows: int, cell_rows: int) -> np.ndarray:
    """Unit centres of spherical k-means, one for each ``cell_rows`` vectors, but at most MOST_CELLS."""
    sample = vectors.where(uniform_draw(["key"], 6) < min(1.0, SAMPLE_ROWS / max(rows, 1)))
    cells = min(math.ceil(rows / cell_rows), MOST_CELLS)
    if cells < 2:
        return np.zeros((1, 1))
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=6, featuresCol="features").fit(
        sample.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features")))
    return np.array(model.clusterCenters())


def centre_gaps(centres: np.ndarray) -> np.ndarray:
    """The distance between each two unit centres, never less than the true one."""
    return np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0) + 1e-12)


def _cells(vectors: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """Add each vector's nearest ``cell`` and the cells ``near`` that may hold a partner.

    Two vectors in different cells lie on either side of the plane between the two centres. If their
    cosine is ``least`` or more, neither is further from that plane than the sine of that angle.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((centres, centre_gaps(centres)))
    reach = math.sqrt(1 - least * least) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, gaps = shared.value
        for whole in batches:
            for batch in (whole.slice(at, STRIP) for at in range(0, whole.num_rows, STRIP)):
                units = unit_rows(matrix(batch["vector"]))
                scores = units @ centres.T if len(centres) > 1 else np.zeros((len(units), 1))
                home = scores.argmax(axis=1)
                near = scores.max(axis=1, keepdims=True) - scores <= reach * gaps[home]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home.astype(np.int32)), pa.ListArray.from_arrays(
                        pa.array(np.r_[0, near.sum(axis=1).cumsum()].astype(np.int32)),
                        pa.array(np.nonzero(near)[1].astype(np.int32)))],
                    names=[*batch.schema.names, "cell", "near"])

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(assign, f"{names}, cell int, near array<int>")


def near_vectors(
    df: DataFrame, key: str, vector: str = "embedding", least: float = 0.9, cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Each row's links at a cosine of ``least`` or more and the representative of its group.

    Returns ``key`` (a long and unique), ``n_links``, ``component_id`` (the smallest key that links
    reach) and ``kept`` (whether that is the row itself). All links are found: vectors near the border
    of their cell are also compared with the neighbouring cells. Equal vectors are one row until
    the end, a large cell is compared in blocks, and tasks return sums and one link for each vector.
    Vectors without a direction (see ``usable_vectors``) link with nothing. Embeddings without any
    clusters have no far-off cells, so that the work tends to a comparison of all blocks.
    """
    usable = usable_vectors(df, key, vector)
    points = keep(usable.groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("n")), "vectors")
    centres = fit_cells(points, points.count(), cell_rows)
    placed = keep(_cells(points, centres, least), "vectors")

    def compare(blocks: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        alone = blocks[0].as_py() == blocks[1].as_py()  # a block and itself; of two blocks, one may send no rows
        rows = rows.sort_by("key")
        units, weight = unit_rows(matrix(rows["vector"])), rows["n"].to_numpy()
        low = rows["is_low"].to_numpy()
        left, right = (np.arange(len(low)),) * 2 if alone else (np.flatnonzero(low), np.flatnonzero(~low))
        links, pairs = np.zeros(len(low), np.int64), [(left[:0], right[:0])]
        for at in range(0, len(left), STRIP):
            strip = left[at:at + STRIP]
            i, j = np.nonzero(units[strip] @ units[right].T >= least)
            i, j = strip[i], right[j]
            pairs.append((i[i != j], j[i != j]))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        np.add.at(links, i, weight[j])
        if not alone:
            np.add.at(links, j, weight[i])
        found = np.flatnonzero(links)
        keys = rows["key"].to_numpy()
        return pa.table({"key": keys[found], "links": links[found], "root": keys[local_roots(len(low), i, j)[found]]})

    met = pair_blocks(placed, "key", "cell", "near", 2 * cell_rows)
    found = keep(met.groupBy("low", "high").applyInArrow(compare, "key long, links long, root long"), "links")
    groups = connected_components(found.select("key", "root"))
    summed = (
        points.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(groups, F.col("key") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "key").alias("component_id")))
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    return rows.join(summed, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        (F.col("key") == F.coalesce("component_id", "key")).alias("kept"))
