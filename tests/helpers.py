"""Order-insensitive comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "shop_events", "job_postings", "ad_texts", "movie_ratings", "car_listings",
    "shopper_accounts", "survey_responses", "passengers", "ship_specs", "net_sessions", "embeddings",
    "basket_events",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql, digits=6):
    ours = [tuple(r) for r in df.collect()]
    theirs = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert df.columns == names
    assert len(ours) == len(theirs)
    assert canon(ours, digits) == canon(theirs, digits)
