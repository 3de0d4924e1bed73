"""Hard negatives for contrastive training, from exact scores in a residue number system.

Inner products of whole numbers grow beyond what float32 holds exactly, but their remainders modulo a
small prime don't. Each block of vectors is multiplied once for each of a few primes, as fast float32
matrix products, and the Chinese remainder theorem gives the signed scores back without any rounding.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import keep
from tessera.llm.vectors import fixed_point, matrix

EXACT = 1 << 24  # float32 holds all whole numbers up to here
ANCHOR_BLOCK = 4096
ROW_BLOCK = 1 << 14
STRIP = 256  # anchors of one matrix product
NONE = np.iinfo(np.int64).min


def moduli(dims: int, bound: int) -> list[int]:
    """The largest primes with exact products of ``dims`` terms, enough to tell -bound to bound apart."""
    half = math.isqrt(EXACT // dims)
    primes, product = [], 1
    for p in range(2 * half + 1, 2, -2):
        if product > 2 * bound:
            break
        if all(p % d for d in range(3, math.isqrt(p) + 1, 2)):
            primes.append(p)
            product *= p
    if product <= 2 * bound:
        raise ValueError(f"no set of primes covers inner products of up to {bound} over {dims} dimensions")
    return primes


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """For each prime the remainders nearest to zero, as float32."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The inner products of all rows on the left with all on the right, given by ``residues``."""
    value, product = np.int64(0), 1
    for a, b, p in zip(left, right, primes):
        digit = ((a @ b.T).astype(np.int64) - value) * pow(product, -1, p) % p
        value, product = value + digit * product, product * p
    return np.where(value > product // 2, value - product, value)


def _in_order(scores: np.ndarray) -> np.ndarray:
    """One whole number for each score and column: higher scores first, then earlier columns."""
    n = scores.shape[1]
    return scores * n + np.arange(n - 1, -1, -1)


def _scores(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    return codes // n, n - 1 - codes % n


def mine_negatives(
    df: DataFrame, key: str, label: str, vector: str, is_anchor: Column, positives: int = 5, negatives: int = 10,
    window: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """The hardest rows of other labels that are still clearly less alike than a positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. An anchor's positives are its best other rows of the same label. Its negatives for a
    positive are the best rows of other labels whose score lies in the ``window``, in percent of the
    positive's score. Scores are inner products of components counted in steps of 1/``scale``; ties go to
    the smaller key. All rows are searched, in blocks, for all rows where ``is_anchor`` holds.

    Rows without a key or label, and vectors left out by ``fixed_point``, take no part. Of rows that share a
    key, the one with the smallest label and vector counts. An anchor without positives has no result.
    """
    usable = fixed_point(df, key, vector, scale, label=F.col(label), anchor=F.coalesce(is_anchor, F.lit(False)))
    rows = keep(
        usable.where("key is not null and label is not null").groupBy("key")
        .agg(F.min(F.struct("label", "vector")).alias("row"), F.bool_or("anchor").alias("anchor"))
        .select("key", "row.*", "anchor"), "vectors")
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    count, anchors, dims, bound = rows.agg(
        F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(square)).first()
    primes = moduli(dims or 1, bound or 1)
    if math.prod(primes) * ROW_BLOCK * 4 >= 1 << 63:
        raise ValueError(f"inner products of up to {bound} are too large; use a smaller scale")
    held_blocks, asked_blocks = (max(1, math.ceil(n / size)) for n, size in ((count, ROW_BLOCK), (anchors, ANCHOR_BLOCK)))

    def met(asked: DataFrame, search, schema: str) -> DataFrame:
        """Let each block of anchors meet each block of rows.

        Block numbers have one type on both sides, since equal numbers of different types hash differently
        and their groups would end up in different tasks.
        """
        own, other = (F.pmod(F.xxhash64("key"), F.lit(n)).cast("int") for n in (asked_blocks, held_blocks))
        asked = asked.withColumns({"asked": own, "held": F.explode(F.sequence(F.lit(0), F.lit(held_blocks - 1)))})
        held = rows.drop("anchor").withColumns({"held": other, "asked": F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1)))})
        return asked.groupBy("asked", "held").cogroup(held.groupBy("asked", "held")).applyInArrow(search, schema)

    def best_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        held = held.sort_by("key")
        asked_labels, held_labels = (np.unique(pa.concat_arrays(t["label"].chunks).to_numpy(zero_copy_only=False), return_inverse=True)
                                     if t.num_rows else (np.zeros(0), np.zeros(0, int)) for t in (asked, held))
        for at, name in enumerate(asked_labels[0]):
            mine = np.flatnonzero(asked_labels[1] == at)
            same = np.flatnonzero(held_labels[0][held_labels[1]] == name) if held.num_rows else mine[:0]
            if not len(same):
                continue
            right, keys = residues(matrix(held["vector"].take(same), np.int64), primes), held["key"].take(same).to_numpy()
            for start in range(0, len(mine), STRIP):
                part = asked.take(mine[start:start + STRIP])
                ids = part["key"].to_numpy()
                codes = _in_order(exact_products(residues(matrix(part["vector"], np.int64), primes), right, primes))
                codes[ids[:, None] == keys] = NONE
                best = np.partition(codes, max(len(same) - positives, 0), axis=1)[:, -positives:]
                row, place = np.nonzero(best != NONE)
                score, column = _scores(best[row, place], len(same))
                found.append((ids[row], keys[column], score))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 3
        return pa.table([np.concatenate(c) for c in columns], names=["anchor_id", "positive_id", "positive_score"])

    def in_window(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        held = held.sort_by("key")
        if asked.num_rows and held.num_rows:
            right, keys, n = residues(matrix(held["vector"], np.int64), primes), held["key"].to_numpy(), held.num_rows
            names, held_labels = np.unique(held["label"].to_numpy(), return_inverse=True)
            for start in range(0, asked.num_rows, STRIP):
                part = asked.slice(start, STRIP)
                codes = _in_order(exact_products(residues(matrix(part["vector"], np.int64), primes), right, primes))
                codes[part["label"].to_numpy()[:, None] == names[held_labels]] = NONE
                codes.sort(axis=1)
                for row, id_, own in zip(codes, part["key"].to_pylist(), part["positives"].to_pylist()):
                    for positive in own:
                        low, high = (-(-window[0] * positive["score"] // 100), window[1] * positive["score"] // 100)
                        first, last = np.searchsorted(row, [max(low * n, NONE + 1), (high + 1) * n])
                        score, column = _scores(row[max(first, last - negatives):last], n)
                        size = len(score)
                        found.append((np.full(size, id_), np.full(size, positive["id"]), keys[column],
                                      np.full(size, positive["score"]), score))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 5
        return pa.table([np.concatenate(c).astype(np.int64) for c in columns],
                        names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    asked = rows.where("anchor").drop("anchor")
    place = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        met(asked, best_positives, "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(place)).where(F.col("place") <= positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))
                                  .alias("positives")))
    ready = keep(asked.join(chosen, F.col("key") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    rank = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        met(ready, in_window, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
