"""Operators on URLs, vectors, shards and mixes against brute force, on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import embedding_dedup, mixing, neighbours, sharding, urls


def test_url_rules(spark):
    rules = urls.rule_table(spark, [
        ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "a.com", "/x")])
    cases = {
        "http://example.org/es/1": ("example.org/es/", "block"), "http://WWW.Example.ORG/en/12?q=1": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://notexample.org/es/": ("org/", "allow"),
        "http://example.org": (None, "allow"), "ftp://b.a.com/xyz#f": ("a.com/x", "block"), "a.com/x": (None, "allow"),
        "http://aa.com/x": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    df = spark.createDataFrame([(u, "own") for u in [*cases, "http://example.org/es/1"]], "url string, rule string")
    rows = urls.judge_urls(df, rules).collect()
    assert len(rows) == len(cases) + 1
    assert all((r.rule, r.verdict) == cases[r.url] for r in rows)
    assert urls.judge_urls(df.where("false"), rules).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(700, 8))
    near = base[:200] + rng.normal(size=(200, 8)) * 0.12
    rows = [(i, v.tolist()) for i, v in enumerate(np.r_[base, near, base[:20]].astype(np.float32).astype(float))]
    # Made-up vectors that can't be compared.
    odd = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [math.nan] * 8), (2004, [1.0] * 7 + [None]), (2005, [math.inf] + [1.0] * 7)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), np.array([v for _, v in rows])


def test_near_vectors_match_brute_force(spark):
    df, vectors = _vectors(spark)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    group = np.arange(len(links))
    for _ in range(len(links)):
        new = np.where(links, group, len(links)).min(axis=1)
        if (new == group).all():
            break
        group = new
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(df, "vec_id", cell_rows=100).collect()}
    assert len(found) == len(links) + 6
    for i, (n, g) in enumerate(zip(links.sum(axis=1) - 1, group)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (n, g, g == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(2000, 2006))
    assert embedding_dedup.near_vectors(df.where("false"), "vec_id").count() == 0


def test_near_vectors_of_tight_clusters(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = np.repeat(centres, 100, axis=0) + rng.normal(size=(1200, 8)) * rng.choice([0.01, 0.3], (12, 1)).repeat(100, axis=0)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(df, "vec_id", cell_rows=100).collect()}
    assert [found[i] for i in range(1200)] == ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()


def test_number_of_cells_is_bounded(spark, monkeypatch):
    df, _ = _vectors(spark)
    points = df.where("vec_id < 900").withColumnsRenamed({"vec_id": "key", "embedding": "vector"})
    monkeypatch.setattr(embedding_dedup, "MOST_CELLS", 3)
    centres = embedding_dedup.fit_cells(points, 900, 100)
    assert len(centres) == 3
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    assert np.allclose(embedding_dedup.centre_gaps(centres), gaps, atol=1e-5)
    assert (embedding_dedup.centre_gaps(centres) >= gaps).all()


def test_nearest_vectors(spark):
    df, vectors = _vectors(spark)
    rows = neighbours.nearest(df, "vec_id", "embedding", F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for query in range(0, len(vectors), 10):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r[2] for r in own], scores[[r[1] for r in own]])
        hits += len({r[1] for r in own} & set(np.lexsort((np.arange(len(scores)), -scores))[:5].tolist()))
    assert hits / (5 * len(range(0, len(vectors), 10))) >= 0.9
    assert neighbours.nearest(df.where("vec_id < 3"), "vec_id", "embedding", F.lit(True)).count() == 6


def test_number_of_parts_follows_the_table():
    assert [neighbours.parts_for(n) for n in (0, 10_000, 1_048_576, 10**12)] == [16, 16, 64, 256]


def test_blocks_of_queries_and_rows_find_what_whole_parts_find(spark, monkeypatch):
    df, _ = _vectors(spark)
    whole = neighbours.nearest(df, "vec_id", "embedding", F.lit(True), k=5, parts=6).collect()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    assert sorted(neighbours.nearest(df, "vec_id", "embedding", F.lit(True), k=5, parts=6).collect()) == sorted(whole)


def test_best_of_block_with_ties():
    held = np.repeat(np.eye(3), [400, 3, 2], axis=0)
    keys = np.arange(len(held))[::-1].copy()
    ids, found, scores = neighbours.best_of_block(np.array([[1.0, 0, 0], [0, 2, 1]]), np.array([5, 900]), held, keys, 4)
    assert ids.tolist() == [5] * 4 + [900] * 4
    assert found.tolist() == [6, 7, 8, 9, 2, 3, 4, 0] and scores.tolist() == [1.0] * 4 + [2.0] * 3 + [1.0]


def test_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
        index = sharding.hilbert_index(list(grid.T), bits)
        assert sorted(index) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_equal_runs(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", i * i % 50) for i in range(203)]
    df = sharding.hilbert_shards(spark.createDataFrame(rows, "k long, source string, size long"), "k", ["source", "size"], 8)
    slots = {}
    for r in df.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [25] * 5 + [26] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(df, str(tmp_path / "shards"), 8)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 203


def test_shards_keep_groups_whole(spark):
    rng = np.random.default_rng(9)
    # Groups of one to five copies, rows without a group or source, and one group of a third of all rows.
    groups = np.repeat(np.arange(900), rng.integers(1, 6, 900)).tolist()
    rows = [(i, None if i % 50 == 0 else "abc"[i % 3], 20 + g % 90, None if g == 7 else f"g{g}") for i, g in enumerate(groups)]
    rows += [(10_000 + i, "abc"[i % 3], 60, "large") for i in range(len(rows) // 2)] + [(None, "a", None, "g0")] * 2
    df = spark.createDataFrame(rows, "k long, source string, size long, name string")
    found = sharding.hilbert_group_shards(df, "k", ["source", "size"], 8, "size", F.col("name")).collect()
    assert sorted(map(str, (tuple(r)[:4] for r in found))) == sorted(map(str, rows))
    sizes, slots, homes = {}, {}, {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + (r["size"] or 0)
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.name, set()).add(r.shard)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= sum(sizes.values()) / 8 / sharding.GROUPS_A_SHARD
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {name for name, shards in homes.items() if len(shards) > 1} == {"large"}
    assert sharding.hilbert_group_shards(df.where("false"), "k", ["source", "size"], 8, "size", F.col("name")).count() == 0


def test_shares_are_filled_by_weight():
    assert mixing.share_by_weight([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    assert mixing.share_by_weight([280, 10, 10], [1, 2, 3], 3) == [240, 30, 30]
    assert mixing.share_by_weight([0, 0], [1, 2], 3) == [0, 0]


def test_mix_that_is_not_balanced_in_time(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_STEPS", 1)
    df = spark.createDataFrame([(i, "ab"[i % 2], "w " * (i + 1)) for i in range(60)], "doc_id long, source string, text string")
    with pytest.raises(RuntimeError):
        mixing.mix_sources(df, "doc_id")


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, None if i % 4 == 3 else "abc"[i % 4], "w " * int(n)) for i, n in enumerate(rng.integers(0, 90, 800))]
    df = spark.createDataFrame([*rows, (800, "a", None)], "doc_id long, source string, text string")
    found = mixing.mix_sources(df, "doc_id").collect()
    assert sorted(found) == sorted(mixing.mix_sources(df.repartition(3), "doc_id").collect())
    assert len(found) == 801 and all(0 <= r.taken <= 3 * r["size"] for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target
    assert mixing.mix_sources(df.where("false"), "doc_id").count() == 0
