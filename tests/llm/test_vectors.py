"""Whitening and hard negatives against plain numpy, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import negatives, queries, whitening
from tessera.llm.bidiagonal import leading_directions

SCHEMA = "vec_id long, embedding array<float>, label int, key string, vector string, anchor string, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(7)
    base = (rng.normal(size=(900, 6)) * [3, 2, 1, 1, 0.5, 0.1]).round(2)
    base = np.r_[base, base[:50], np.zeros((2, 6))]
    rows = [(i, v.tolist(), int(i * i % 4), "own", "own", "own", "own") for i, v in enumerate(base)]
    # Made-up vectors that can't be used, and one that lacks a label.
    odd = [(2000, None), (2001, []), (2002, [math.nan] * 6), (2003, [1.0] * 5 + [None]), (2004, [math.inf] * 6), (2005, [1.0] * 7)]
    return (spark.createDataFrame(rows + [(i, v, 1, "own", "own", "own", "own") for i, v in odd], SCHEMA),
            np.array([r[1] for r in rows], np.float32).astype(float), np.array([r[2] for r in rows]))


def test_whitening_matches_the_covariance(vectors, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    df, plain, _ = vectors
    steps = np.floor(plain * 64).astype(np.int64)
    fitted = np.unique(steps, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (steps - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = {r.vec_id: r for r in whitening.whiten(df.repartition(9), "vec_id", "embedding", components=4).collect()}
    assert set(found) == set(range(len(plain)))
    got = np.array([found[i].whitened for i in range(len(plain))])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert [int(found[i].deviation) for i in range(len(plain))] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum()) and found[0].n == n and found[0].identity_error < 1e-9


def test_whitening_of_vectors_that_do_not_vary(spark):
    df = spark.createDataFrame([(1, [0.5, 2.0]), (None, [0.5, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(df, "vec_id", "embedding").collect()] == [(1, 0, [None, None])] * 2
    assert whitening.whiten(df.where("false"), "vec_id", "embedding").count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "vec_id long, embedding array<double>")
    rows = whitening.whiten(line, "vec_id", "embedding").collect()
    assert np.isclose(np.var([r.whitened[0] for r in rows]), 1) and {r.whitened[1] for r in rows} == {None}


def test_exact_deviation_of_large_vectors():
    model = whitening.Whitening(3, np.array([3 << 40, 6]), np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[0, 0], [1 << 41, 4]])) == [9 * (2**80 + 4)] * 2


@pytest.mark.parametrize("kind", ["random", "equal", "clusters", "singular", "graded", "zero"])
def test_directions_match_the_library(kind):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    scales = {"random": rng.uniform(1, 2, 24), "equal": np.ones(24), "clusters": np.repeat([3, 2, 1 + 1e-9, 1], 6),
              "singular": np.r_[np.ones(12), np.zeros(12)], "graded": 10.0 ** -np.arange(24) / 3, "zero": np.zeros(24)}[kind]
    matrix = turn * scales @ np.linalg.qr(rng.normal(size=(24, 24)))[0].T
    values, directions = leading_directions(matrix, 24)
    assert np.allclose(np.sqrt(values), np.linalg.svd(matrix, compute_uv=False), rtol=1e-9, atol=1e-14)
    assert np.allclose(directions.T @ directions, np.eye(24), atol=1e-11)
    assert np.allclose(matrix.T @ matrix @ directions, directions * values, atol=1e-12)


def test_products_are_exact():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-9_000, 9_000, (40, 30)), rng.integers(-9_000, 9_000, (50, 30))
    primes = negatives.moduli(30, 30 * 9_000**2)
    parts = [negatives.residues(x, primes) for x in (left, right)]
    assert (negatives.exact_products(*parts, primes) == left @ right.T).all()
    with pytest.raises(ValueError):
        negatives.moduli(1 << 22, 1 << 40)


def _negatives(plain, labels):
    steps = np.floor(plain * 256).astype(np.int64)
    result = []
    for anchor in range(0, len(steps), 10):
        scores = steps @ steps[anchor]
        order = np.lexsort((np.arange(len(scores)), -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fit = (30 * scores[positive] <= 100 * scores[order]) & (100 * scores[order] <= 90 * scores[positive])
            chosen = order[fit & (labels[order] != labels[anchor])][:10]
            result += [(anchor, positive, k + 1, i, scores[positive], scores[i]) for k, i in enumerate(chosen)]
    return sorted(result)


def test_hard_negatives_match_a_full_search(vectors, monkeypatch):
    df, plain, labels = vectors
    extra = df.where("vec_id = 7").unionByName(df.where("vec_id = 8").withColumn("label", F.lit(None).cast("int")))
    tables = df.unionByName(extra).unionByName(df.where("vec_id = 9").withColumn("vec_id", F.lit(None).cast("long")))
    expected = _negatives(plain, labels)
    for anchor_block, row_block in ((4096, 1 << 14), (30, 200)):
        monkeypatch.setattr(negatives, "ANCHOR_BLOCK", anchor_block)
        monkeypatch.setattr(negatives, "ROW_BLOCK", row_block)
        found = negatives.mine_negatives(tables, "vec_id", "label", "embedding", F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == expected


def test_blocks_meet_in_every_number_of_tasks(spark, vectors, monkeypatch):
    df, plain, labels = vectors
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 30)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 200)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # small tables would otherwise meet in one task
    try:
        found = negatives.mine_negatives(df, "vec_id", "label", "embedding", F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(map(tuple, found)) == _negatives(plain, labels)


def test_zero_vectors_alone_have_negatives_too(spark):
    rows = spark.createDataFrame([(i, [0.0, 0.0], i % 2) for i in range(4)], "vec_id long, embedding array<float>, label int")
    found = negatives.mine_negatives(rows, "vec_id", "label", "embedding", F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)]


def test_no_vectors_and_no_anchors(vectors):
    df = vectors[0]
    assert negatives.mine_negatives(df.where("false"), "vec_id", "label", "embedding", F.lit(True)).count() == 0
    assert negatives.mine_negatives(df, "vec_id", "label", "embedding", F.lit(False)).count() == 0


def test_one_row_for_each_embedding_and_component(spark, odd):
    rows = queries.embedding_whitening(spark, odd)
    assert rows.groupBy("component").count().agg(F.count_distinct("count"), F.count("*")).first() == (1, 16)
    assert rows.agg(F.max("identity_error")).first()[0] <= 1e-4
