"""Tail probabilities for coefficient tests."""

from __future__ import annotations

import math


def normal_two_sided(z: float) -> float | None:
    """P(|Z| >= |z|) for a standard normal Z, accurate far into the tails."""
    if z is None or not math.isfinite(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))
