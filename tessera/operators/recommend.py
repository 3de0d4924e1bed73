"""Matrix factorisation (ALS) for explicit or implicit feedback, and top-n recommendations.

Spark ML's ALS shuffles factor blocks per half-iteration. Recommendations are a blocked product of
factor matrices with a per-block top-n, so no user's or item's ratings or candidates are ever
gathered in one place beyond ``n`` per key and block. ALS takes 32-bit ids only, so
users and items are numbered first; the numbering is kept with the factors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.encode import dense_index

BLOCK_ROWS = 16_384
CHUNK_ROWS = 64  # rows multiplied at a time; their scores should stay in the processor's cache


@dataclass
class FactorModel:
    """User and item factors with the original ids: ``users`` and ``items`` map id to ``index``."""

    als: ALSModel
    users: DataFrame
    items: DataFrame

    def save(self, path: str) -> None:
        self.als.save(f"{path}/als")
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FactorModel:
        return FactorModel(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"),
                           spark.read.parquet(f"{path}/items"))

    def user_factors(self) -> DataFrame:
        """The user's id and ``features`` (array<float>)."""
        return _named(self.als.userFactors, self.users)

    def item_factors(self) -> DataFrame:
        """The item's id and ``features`` (array<float>)."""
        return _named(self.als.itemFactors, self.items)

    def score(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with a ``prediction`` column; pairs with an unknown user or item are dropped."""
        known = pairs.join(self.users.withColumnRenamed("index", "_user"), self.users.columns[0]).join(
            self.items.withColumnRenamed("index", "_item"), self.items.columns[0])
        return self.als.transform(known).select(*pairs.columns, "prediction")

    def recommend_items(self, n: int = 10, users: DataFrame | None = None) -> DataFrame:
        """Top ``n`` items per user: all users with factors, or those among the ids in ``users``."""
        return best_products(_among(self.user_factors(), users), self.item_factors(), n)

    def recommend_users(self, n: int = 10, items: DataFrame | None = None) -> DataFrame:
        """Top ``n`` users per item: all items with factors, or those among the ids in ``items``."""
        return best_products(_among(self.item_factors(), items), self.user_factors(), n)


def fit_factors(
    ratings: DataFrame, user: str, item: str, rating: str, *, rank: int = 10, max_iter: int = 10,
    reg: float = 0.1, seed: int = 0, implicit: bool = False, alpha: float = 1.0, nonnegative: bool = False,
    blocks: int | None = None,
) -> FactorModel:
    """Factorise ratings or, with ``implicit``, interaction strengths weighted by ``alpha``.

    Users and items are dealt to ``blocks`` blocks each, by default one for every core of the
    cluster (ten at least). Rows with a NULL id are left out.
    """
    users, items = dense_index(ratings, user), dense_index(ratings, item)
    data = ratings.join(users.withColumnRenamed("index", "_user"), user).join(
        items.withColumnRenamed("index", "_item"), item).select("_user", "_item", F.col(rating).cast("float").alias("_rating"))
    n_blocks = blocks or max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, userCol="_user", itemCol="_item", ratingCol="_rating",
        implicitPrefs=implicit, alpha=alpha, nonnegative=nonnegative, coldStartStrategy="drop", seed=seed,
        numUserBlocks=n_blocks, numItemBlocks=n_blocks,
    )
    return FactorModel(als.fit(data), users, items)


def _named(factors: DataFrame, names: DataFrame) -> DataFrame:
    return names.join(factors, F.col("index") == F.col("id")).select(names.columns[0], "features")


def _among(factors: DataFrame, ids: DataFrame | None) -> DataFrame:
    return factors if ids is None else factors.join(ids.distinct(), factors.columns[0], "left_semi")


def _matrix(factors: pa.ChunkedArray) -> np.ndarray:
    values = factors.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def best_products(keys: DataFrame, others: DataFrame, n: int) -> DataFrame:
    """(key, rank, other, score): for each row of ``keys`` the ``n`` rows of ``others`` with the largest
    inner product of ``features``, ties to the smaller id.

    Both tables have an id and ``features``. They are dealt to blocks by a hash of the id; each pair of blocks
    is a group of its own that keeps ``n`` rows per key, so no task needs a whole table.
    """
    key, other = keys.columns[0], others.columns[0]
    n_keys, n_others = (max(1, math.ceil(t.count() / BLOCK_ROWS)) for t in (keys, others))

    def dealt(table: DataFrame, own: str, blocks: int, opposite: str, n_opposite: int) -> DataFrame:
        return table.select(F.col(table.columns[0]).alias("id"), "features",
                            F.pmod(F.xxhash64(table.columns[0]), F.lit(blocks)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(n_opposite - 1))).alias(opposite))

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        ids, names, width = left["id"].combine_chunks(), right["id"].combine_chunks(), min(n, len(right))
        found_ids, found_scores = [], []
        if width:
            a, b = _matrix(left["features"]), _matrix(right["features"]).T
            backwards = np.arange(len(right))[::-1]  # of equal scores the smaller id, which comes first, is larger
            for at in range(0, len(a), CHUNK_ROWS):
                scores = (a[at:at + CHUNK_ROWS] @ b).astype(np.float32) + np.float32(0)
                bits = scores.view(np.int32)
                order = ((bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32) | backwards
                best = -np.sort(-np.partition(order, len(right) - width, axis=1)[:, len(right) - width:], axis=1)
                place = len(right) - 1 - (best & 0xFFFFFFFF)
                found_ids.append(place.ravel())
                found_scores.append(np.take_along_axis(scores, place, axis=1).ravel())
        rows = len(left) if width else 0
        flat = [np.concatenate(x) if x else np.zeros(0) for x in (found_ids, found_scores)]
        ends = pa.array(np.arange(rows + 1) * width, pa.int32())
        return pa.table({"key": ids[:rows], "ids": pa.ListArray.from_arrays(ends, names.take(pa.array(flat[0], pa.int64()))),
                         "scores": pa.ListArray.from_arrays(ends, pa.array(flat[1], pa.float32()))})

    by = ["_key_block", "_other_block"]
    kinds = [t.schema[0].dataType.simpleString() for t in (keys, others)]
    found = dealt(keys, by[0], n_keys, by[1], n_others).groupBy(*by).cogroup(
        dealt(others, by[1], n_others, by[0], n_keys).groupBy(*by)).applyInArrow(
        multiply, f"key {kinds[0]}, ids array<{kinds[1]}>, scores array<float>")
    places = F.flatten(F.collect_list(F.transform(F.arrays_zip("ids", "scores"), lambda p: F.struct(
        (-p["scores"]).alias("neg"), p["ids"].alias("id"), p["scores"].alias("score")))))
    best = found.groupBy("key").agg(F.slice(F.sort_array(places), 1, n).alias("_best"))
    return best.select(F.col("key").alias(key), F.posexplode("_best").alias("_pos", "_r")).select(
        key, (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_r.id").alias(other), F.col("_r.score").alias("score"))
