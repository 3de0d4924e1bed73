"""Array reshaping in row-major order, as higher-order SQL functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reshape(col: Column | str, rows: int, cols: int) -> Column:
    """Nest a flat array into ``rows`` lists of ``cols``: element j of list i is element
    ``i * cols + j``. NULL, or an array of any other length, gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    nested = F.transform(
        F.sequence(F.lit(0), F.lit(rows - 1)),
        lambda i: F.slice(c, i * F.lit(cols) + F.lit(1), F.lit(cols)),
    )
    return F.when(F.size(c) == F.lit(rows * cols), nested)


def flatten(col: Column | str) -> Column:
    """Concatenate nested lists in order; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.flatten(c)
