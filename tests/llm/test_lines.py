"""Dropping common lines against a plain count of all lines, on small made-up rows."""

import random

import pytest

from tessera.llm import lines

NOTICE = "All rights reserved. Copying is not allowed."
DOCS = "doc_id long, text string, id string, rows string, kept string, hash string"


def _expected(rows, least_docs=5, least_chars=40):
    keys = {}
    lower = str.maketrans(lines.CAPITALS, lines.SMALL)

    def key(line):
        return line.strip(lines.BLANKS).translate(lower)

    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars:
                keys.setdefault(key(line), set()).add(-1 if doc is None else doc)
    result = []
    for doc, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(keys.get(key(x), ())) < least_docs or max(keys[key(x)]) == (-1 if doc is None else doc)]
        result.append((doc, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    pool = ["é" * n + " common line " + "x" * 20 for n in range(5, 45)] + [NOTICE, f"\t{NOTICE.upper()} \r", "", "short", "ÉCOLE " * 9, "école " * 9]
    made = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(80)]
    # Made-up odd rows: null and empty texts, null and repeated ids, repeated rows, a very long text.
    odd = [(100, None), (101, ""), (102, "\n\n"), (None, NOTICE), (None, NOTICE + "\nown"), (3, NOTICE), (3, NOTICE), (103, f"{NOTICE}\n" * 3000)]
    return [*made, *odd]


def _found(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in df.collect()), key=repr)


def test_lines_match_a_plain_count(spark, rows):
    df = spark.createDataFrame([(*r, "own", "own", "own", "own") for r in rows], DOCS)
    out = lines.drop_common_lines(df, "doc_id")
    assert {"id", "rows", "hash"} <= set(out.columns)
    assert _found(out) == _expected(rows)


def test_hot_lines_and_merged_runs_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(lines, "HOT_KEYS", 5)
    monkeypatch.setattr(lines, "RUNS_PER_LEVEL", 2)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(lines.drop_common_lines(df, "doc_id", least_docs=3, least_chars=5)) == _expected(rows, 3, 5)


def test_runs_hold_each_hash_once_and_their_tables_are_forgotten(spark):
    before = spark.catalog.listTables()
    runs = lines.LineRuns(spark)
    for batch in ([1, 2], [2, 3], [1, 3, 4], [5], [5, 6]):
        runs.add(spark.createDataFrame([(k, k, batch[0], 1) for k in batch], "hash long, hash2 long, id long, rows long"))
    assert sorted((r.hash, r.id) for r in runs.close().collect()) == [(1, 1), (2, 1), (3, 2), (4, 1), (5, 5), (6, 5)]
    assert spark.catalog.listTables() == before


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_common_lines(none, "doc_id").count() == 0
