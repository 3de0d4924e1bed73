"""Nearest neighbours by learned partitions: a balanced cut of a neighbour graph and a router."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_draw
from tessera.llm.scratch import keep
from tessera.llm.vectors import matrix, usable_vectors

SAMPLE_ROWS = 8192  # the graph and the router are fitted on about so many vectors, more for many parts
PART_SAMPLE = 64  # vectors of the sample for each part, at least
PART_ROWS = 16384  # a large table gets a part for each so many rows
LEAST_PARTS, MOST_PARTS = 16, 256  # the fit on the driver bounds the number of parts
BLOCK_ROWS = 4096  # candidates, and queries, that meet in one task
RECALL = 0.96  # aimed at on the sample, to stay above 0.9 on the whole table
STRIP = 128  # queries of one matrix product, to bound the memory
PAIRS = 65536  # pairs of vectors scored exactly at once
TIE = 1e-9  # candidates this close to the last place are scored again exactly


@dataclass(frozen=True)
class Router:
    """A softmax classifier from vectors to parts, and how many parts a query has to visit."""

    weights: np.ndarray
    probes: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.c_[vectors, np.ones(len(vectors))] @ self.weights


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each vector the ``k`` others with the largest inner product."""
    k, found = min(k, len(vectors) - 1), []
    for at in range(0, len(vectors), STRIP):
        scores = vectors[at:at + STRIP] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, sweeps: int = 12, slack: float = 1.05) -> np.ndarray:
    """Cut a graph into parts of about equal size with few edges between them.

    A breadth-first order gives the first cut. Then nodes move, the surest first, to the part with
    room that holds most of their neighbours in either direction.
    """
    n, k = graph.shape
    order, seen = [], np.zeros(n, bool)
    for start in range(n):
        if not seen[start]:
            seen[start] = True
            front = [start]
            while front:
                order += front
                reached = np.unique(graph[front])
                front = reached[~seen[reached]].tolist()
                seen[front] = True
    label = np.empty(n, np.int64)
    label[order] = np.arange(n) * parts // n
    most = int(np.ceil(slack * n / parts))
    source, target = np.repeat(np.arange(n), k), graph.ravel()
    for _ in range(sweeps):
        votes = np.bincount(source * parts + label[target], minlength=n * parts)
        votes = (votes + np.bincount(target * parts + label[source], minlength=n * parts)).reshape(n, parts).astype(float)
        votes[np.arange(n), label] += 0.5
        room = np.full(parts, most)
        for node in np.argsort(-votes.max(axis=1), kind="stable"):
            part = int(np.where(room > 0, votes[node], -1).argmax())
            label[node] = part
            room[part] -= 1
    return label


def fit_router(vectors: np.ndarray, parts: int, k: int, steps: int = 300) -> Router:
    """Learn to tell a vector's part, and count the parts that hold RECALL of its neighbours."""
    if parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(vectors, k)
    label = balanced_parts(graph, parts)
    scale = np.linalg.norm(vectors, axis=1).mean()
    inputs = np.c_[vectors / scale, np.ones(len(vectors))]
    wanted = np.eye(parts)[label]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(steps):
        odds = np.exp((z := inputs @ weights) - z.max(axis=1, keepdims=True))
        slope = inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - wanted) / len(inputs)
        speed = 0.9 * speed - 4.0 * slope
        weights += speed
    weights[:-1] /= scale
    router = Router(weights, parts)
    scores = router.scores(vectors)
    place = np.argsort(np.argsort(-scores, axis=1), axis=1)
    visited = np.sort(place[np.repeat(np.arange(len(vectors)), graph.shape[1]), scores.argmax(axis=1)[graph].ravel()])
    return Router(weights, int(visited[int(RECALL * (len(visited) - 1))]) + 1)


def parts_for(rows: int) -> int:
    """How many parts a table of so many rows is cut into."""
    return min(max(rows // PART_ROWS, LEAST_PARTS), MOST_PARTS)


def best_of_block(asked: np.ndarray, ids: np.ndarray, held: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, key and exact score of each query's ``k`` best candidates, its own key left out."""
    found = []
    for at in range(0, len(asked), STRIP):
        strip, own = asked[at:at + STRIP], ids[at:at + STRIP]
        scores = strip @ held.T
        scores[own[:, None] == keys] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if len(held) > k else np.full(len(strip), -np.inf)
        query, near = np.nonzero((scores >= (last - TIE * np.maximum(1.0, np.abs(last)))[:, None]) & (scores > -np.inf))
        exact = np.concatenate([np.zeros(0), *(
            (held[near[i:i + PAIRS]] * strip[query[i:i + PAIRS]]).sum(axis=1) for i in range(0, len(near), PAIRS))])
        order = np.lexsort((keys[near], -exact, query))
        query, near, exact = query[order], near[order], exact[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((own[query[first]], keys[near[first]], exact[first]))
    return tuple(np.concatenate(column) for column in zip(*found))


def nearest(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, parts: int | None = None) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key. Every
    usable row is indexed in the part that the router thinks likeliest; a query visits its most
    probable parts, where candidates are scored exactly in double precision. ``key`` is unique: rows
    with the query's own key are not its neighbours. The number of parts follows the table's size
    unless ``parts`` is given. Blocks of a part's queries meet blocks of its rows, so a part may hold
    any share of the table and of the queries. Vectors without a direction take no part.
    """
    rows = keep(usable_vectors(df, key, vector, query=F.coalesce(is_query, F.lit(False))), "vectors")
    count = rows.count()
    parts = parts or parts_for(count)
    wanted = max(SAMPLE_ROWS, parts * PART_SAMPLE)
    sample = rows.where(uniform_draw(["key"], 5) < min(1.0, wanted / max(count, 1))).select("key", "vector").toArrow()
    fitted = matrix(sample.sort_by("key")["vector"])
    parts = max(1, min(parts, len(fitted) // PART_SAMPLE))
    router = fit_router(fitted, parts, k) if len(fitted) else Router(np.zeros((1, 1)), 1)
    shared = df.sparkSession.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-shared.value.scores(matrix(batch["vector"])), axis=1, kind="stable").astype(np.int32)
                visits = np.where(batch["query"].to_numpy(zero_copy_only=False), shared.value.probes, 1)
                ends = np.r_[0, np.cumsum(visits)].astype(np.int32)
                visited = order[np.arange(order.shape[1]) < visits[:, None]]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(visited))],
                    names=[*batch.schema.names, "parts"])

    kind = df.schema[vector].dataType.simpleString()
    routed = keep(rows.select("key", "vector", "query").mapInArrow(
        route, f"key long, vector {kind}, query boolean, parts array<int>"), "routed")
    visits = routed.select("query", F.posexplode("parts").alias("place", "part"))
    sizes = visits.groupBy("part").agg(
        F.ceil(F.count_if(F.col("place") == 0) / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count_if("query") / BLOCK_ROWS).cast("int").alias("query_blocks")).where("blocks > 0 AND query_blocks > 0")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return table.join(F.broadcast(sizes), "part").select(
            "*", F.pmod(F.xxhash64("key"), F.col(f"{own}s")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))

    asked = dealt(routed.where("query").withColumn("part", F.explode("parts")), "query_block", "block")
    held = dealt(routed.withColumn("part", F.col("parts")[0]), "block", "query_block")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_id", "key", "score"]
        if not (queries.num_rows and candidates.num_rows):
            return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.float64())], names=names)
        return pa.table(list(best_of_block(
            matrix(queries["wanted"]), queries["query_id"].to_numpy(), matrix(candidates["vector"]),
            candidates["key"].to_numpy(), k)), names=names)

    met = ["part", "block", "query_block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (
        asked.select(*met, F.col("key").alias("query_id"), F.col("vector").alias("wanted")).groupBy(*met)
        .cogroup(held.select(*met, "key", "vector").groupBy(*met))
        .applyInArrow(search, "query_id long, key long, score double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("key").alias(key), "score")
    )
