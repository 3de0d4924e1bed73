"""Projection, missing-value and value-replacement helpers that quote awkward column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column reference that survives dots, spaces and parentheses in the name."""
    return F.col(f"`{name}`")


def select_by_position(df: DataFrame, start: int | None, stop: int | None) -> DataFrame:
    """Columns ``start:stop`` with Python slice semantics (negative bounds allowed)."""
    return df.select(*[q(c) for c in df.columns[start:stop]])


def fill_numeric_nulls(df: DataFrame, value: float | int) -> DataFrame:
    """Replace NULL (and NaN) in every numeric column by ``value`` cast to the column's type;
    string columns are left alone."""
    return df.fillna(value)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` and drop every row with a NULL among them; NaN is a value and stays."""
    return df.select(*[q(c) for c in cols]).where(reduce(and_, (q(c).isNotNull() for c in cols)))


def replace_whole_values(df: DataFrame, mapping: Mapping[str, str], cols: Sequence[str]) -> DataFrame:
    """Replace whole-cell values of ``cols`` by ``mapping``; NULL and other values stay."""
    return df.na.replace(dict(mapping), subset=list(cols))


def fill_by_column(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULLs of each named column with its own default."""
    return df.fillna(dict(defaults))


def join_feature_tables(tables: Sequence[DataFrame], key: str, fill: float | int = 0) -> DataFrame:
    """Full outer join of per-entity feature tables on ``key``; gaps become ``fill``.

    Prefer one conditional aggregate when the tables come from the same source: each join here
    is a shuffle of both sides.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, key, "full")
    return out.fillna(fill)
