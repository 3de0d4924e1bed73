"""Column profiles, descriptive statistics and correlations, each as one aggregate pass.

Per-column results are computed as one wide ``agg`` (a single scan and a single tiny shuffle)
and then turned into one row per column with ``inline``, so the work does not grow with the
number of columns beyond the width of that one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
    ]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL short type name, table row count and NULL count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("n_rows"),
            F.col(f"_n{i}").alias("n_nulls"),
        )
        for i, f in enumerate(fields)
    ])
    return wide.select(F.inline(rows))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column, as numbers (not text)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("n"), F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


def correlation_matrix(
    df: DataFrame, cols: Sequence[str], *, ordered: bool = False, diagonal: bool = False
) -> DataFrame:
    """Pearson r for pairs of columns over rows where both are non-NULL: ``col_a, col_b, r``.

    Unordered pairs follow the order of ``cols``; ``ordered`` gives every ordered pair and
    ``diagonal`` adds each column with itself. r is NULL when either column is constant over
    the qualifying rows or fewer than two rows qualify (no division-by-zero error in ANSI mode).
    """
    cols = list(cols)
    if ordered:
        pairs = [(a, b) for a in cols for b in cols if diagonal or a != b]
    else:
        pairs = list(combinations(cols, 2))
        if diagonal:
            pairs += [(c, c) for c in cols]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        y, x = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
        r = F.when(F.regr_count(y, x) >= 2, F.try_divide(sxy, F.sqrt(sxx * syy)))
        aggs.append(r.alias(f"_r{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{i}").alias("r"))
        for i, (a, b) in enumerate(pairs)
    ])
    return wide.select(F.inline(rows))


def shares(df: DataFrame, key: str, *, count_col: str = "n", share_col: str = "share") -> DataFrame:
    """Rows per value of ``key`` and their fraction of all rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.try_divide(F.col(count_col), total))
