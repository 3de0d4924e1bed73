"""Mix sources to target weights by entropy balancing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.running import running_totals
from tessera.llm.scratch import keep

UNIT = 1 << 20  # rates are whole multiples of 1 / UNIT, so that sums don't depend on their order
TOLERANCE = 1e-5
MOST_STEPS = 60
AT_LIMIT = 1e9  # a tilt that takes every document as often as allowed
MENDS = 3  # documents of each source that may be taken once more or once less


@dataclass
class Source:
    """One source's total size, target, mean document size and the tilt of its rates."""

    name: str | None
    size: int
    target: float
    mean: float
    tilt: float = 0.0


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_by_weight(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Share the sum of ``sizes`` by weight, with at most ``most`` times its own size for each."""
    limits = [float(most * s) for s in sizes]
    shares, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        rest = sum(sizes) - sum(limits[i] for i in range(len(sizes)) if i not in free)
        weight = sum(weights[i] for i in free)
        full = {i for i in free if rest * weights[i] / weight >= limits[i]}
        for i in full or free:
            shares[i] = limits[i] if full else rest * weights[i] / weight
        free = free - full if full else set()
    return shares


def _rate(most: int) -> Column:
    """A document's rate in units: exponential in its size, at most ``most`` copies; 0 without words."""
    exponent = F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(20.0))
    rate = F.least(F.round(F.exp(exponent) * UNIT), F.lit(float(most * UNIT)))
    return F.when(F.col("size") > 0, rate).otherwise(0).cast("long")


def _with_sources(df: DataFrame, sources: list[Source]) -> DataFrame:
    rows = [(s.name, s.size, s.target, s.mean, s.tilt) for s in sources]
    state = df.sparkSession.createDataFrame(
        rows, "_name string, source_size long, target double, mean double, tilt double")
    return df.join(state, df["source"].eqNullSafe(state["_name"])).drop("_name")


def balance(groups: DataFrame, sources: list[Source], most: int) -> list[Source]:
    """Find each source's tilt, so that its documents' rates take its target of words.

    Of all rates from 0 to ``most`` that meet the target, those closest to 1 in relative entropy are
    exponential in the document's size. Their convex dual has one unknown for each source. All are
    solved together by Newton steps, each one aggregate over ``groups`` (``source``, ``size`` and the
    number ``n`` of such documents). A step out of the known bracket is replaced by its middle.
    """
    low, high = np.full(len(sources), -1e3), np.full(len(sources), 1e3)
    words = (F.col("size") * F.col("n")).cast("decimal(38,0)")
    for _ in range(MOST_STEPS):
        rated = _with_sources(groups, sources).withColumn("rate", _rate(most))
        found = {r.source: r for r in rated.groupBy("source").agg(
            (F.sum(F.col("rate") * words) / UNIT).cast("double").alias("taken"),
            (F.sum(F.when(F.col("rate") < most * UNIT, F.col("rate") * F.col("size")).otherwise(0) * words)
             / UNIT).cast("double").alias("slope")).collect()}
        done = True
        for i, s in enumerate(sources):
            over = found[s.name].taken - s.target
            if abs(over) <= TOLERANCE * s.target + 1e-3 or high[i] - low[i] < 1e-9:
                continue
            done = False
            low[i], high[i] = (low[i], s.tilt) if over > 0 else (s.tilt, high[i])
            slope = found[s.name].slope / s.mean
            step = s.tilt - over / slope if slope else np.inf
            s.tilt = float(step if low[i] < step < high[i] else (low[i] + high[i]) / 2)
        if done:
            return sources
    raise RuntimeError(f"the sources did not come to their targets within {MOST_STEPS} steps")


def mix_sources(df: DataFrame, key: str, source: str = "source", text: str = "text",
                most: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often each document enters a mix that has as many words as the table.

    Sources by code point, null last, have the given weights in turn, and none takes more than
    ``most`` times its own words. Rates from ``balance`` become whole copies by carrying what is
    rounded off to the next document of about the same size; then a few documents whose sizes come
    closest to a source's remaining gap are taken once more or once less. Reruns give the same mix.
    Growing sources favour long documents and shrinking ones short documents. Documents without
    words take nothing. One number for each source passes through the driver.
    Returns ``key``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
    """
    sized = keep(df.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")
    groups = keep(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    totals = groups.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size"), F.sum("n").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_by_weight([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    sources = balance(groups, [
        Source(r.source, r["size"], t, max(r["size"] / r.n, 1.0), tilt=AT_LIMIT if t >= most * r["size"] else 0.0)
        for r, t in zip(totals, targets)], most)

    rated = _with_sources(sized, sources).withColumns({"rate": _rate(most), "one": F.lit(1)})
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.xxhash64("key"), F.col("key")]
    placed = running_totals(rated, order, ["rate", "one"])
    upto = [F.floor((F.col("rate_before") + x + UNIT // 2) / UNIT) for x in (F.lit(0), F.col("rate"))]
    copied = keep(placed.withColumn("copies", (upto[1] - upto[0]).cast("int")), "copies")

    for _ in range(MENDS):
        copied = _mend(copied, most)
    return copied.select(
        F.col("key").alias(key), "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def _mend(copied: DataFrame, most: int) -> DataFrame:
    """Take one document of each source once more or once less, if that narrows the source's gap."""
    gaps = copied.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")).withColumnRenamed("source", "_name")
    left = F.abs(F.abs("gap") - F.col("size"))
    may = (left < F.abs("gap")) & (F.col("size") > 0) & F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    chosen = copied.join(gaps, F.expr("source <=> _name")).where(may).groupBy("source").agg(
        F.min(F.struct(left.alias("left"), "one_before", F.signum("gap").cast("int").alias("change"))).alias("best")
    ).select("best.one_before", "best.change")
    return keep(copied.join(chosen, "one_before", "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change"), "copies")
