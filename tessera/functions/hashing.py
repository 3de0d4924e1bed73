"""Deterministic pseudo-random numbers derived from row keys.

A row's draw depends only on its key and a seed, so a split is the same however the data is
partitioned or ordered, and on every rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RESOLUTION = 1 << 30


def key_hash(keys: Sequence[Column | str], seed: int) -> Column:
    """A 64-bit hash of ``keys`` salted by ``seed``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(f"split-seed-{seed}"), *cols)


def uniform_draw(keys: Sequence[Column | str], seed: int) -> Column:
    """A value in [0, 1) that looks uniform and independent of the key's value."""
    return F.pmod(key_hash(keys, seed), F.lit(RESOLUTION)).cast("double") / F.lit(float(RESOLUTION))
