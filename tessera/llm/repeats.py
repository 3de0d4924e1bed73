"""Remove passages that occur more than once anywhere in a collection of texts.

Two suffixes share their first ``length`` bytes exactly if a suffix array of the whole collection
holds them side by side with a common prefix of at least ``length``. Only this relation is needed,
not the order of all suffixes, so it is found by joins on content hashes that grow in proportion to
the text:

1. Each window of ``length`` bytes has an anchor, the place in it whose next ``length`` / 2 bytes
   hash lowest. Equal windows have equal anchors, and neighbouring windows mostly share one: such a
   run of windows is one row.
2. Runs whose anchor bytes occur once hold no repeated window. Runs that occur twice as a whole are
   repeated as a whole.
3. For the remaining runs, mostly at the edges of repeated passages, each window's hash is counted.

What is removed rests on hashes alone, of 128 bits together: a run's anchor and content, or two for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import join_sized, keep, small_batches

PIECE_BYTES = 1 << 18  # very long texts are scanned in pieces that overlap by a window


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two random numbers for each byte, and the powers of a multiplier and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    size = 2 * PIECE_BYTES
    up = np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
    down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(base, -1, 1 << 64), np.uint64)])
    return np.random.default_rng(400).integers(0, 1 << 64, (2, 256), np.uint64), up, down


def _prefix_sums(data: np.ndarray, which: int = 0) -> np.ndarray:
    values, up, _ = _powers()
    return np.cumsum(np.r_[np.uint64(0), values[which][data] * up[:len(data)]])


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``, which depend on their distance from ``origin`` only."""
    mixed = (sums[ends] - sums[starts]) * _powers()[2][origin]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(data: np.ndarray, length: int, which: int) -> np.ndarray:
    """The first or second hash of each run of ``length`` bytes."""
    starts = np.arange(len(data) - length + 1)
    return _hashes(_prefix_sums(data, which), starts, starts + length, starts)


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and content hash of each run of a text."""
    parts = []
    for at in range(0, len(data) - length + 1, PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES + length - 1]
        sums, anchor = _prefix_sums(piece), length // 2
        places = np.arange(len(piece) - anchor + 1)
        grams = _hashes(sums, places, places + anchor, places)
        lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        span, width = length - anchor + 1, 1
        while 2 * width <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if width < span:
            lowest = np.minimum(lowest[:width - span], lowest[span - width:])
        place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[first, len(place)])
        place = place[first]
        parts.append((first + at, count, grams[place], _hashes(sums, first, first + count - 1 + length, place)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(values.astype(kind.to_pandas_dtype())))


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """The repeated byte ranges of each row, merged: ``_row``, ``_row2``, ``_spans`` (start, end).

    ``rows`` has a text under the row id ``_row``, ``_row2``. Rows without repeats are absent.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_bytes(t) for t in batch["text"]]
            long = [i for i, t in enumerate(texts) if len(t) >= length]
            columns = list(zip(*(anchored_runs(texts[i], length) for i in long))) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["_row"].take(pa.array(long, pa.int64())), batch["_row2"].take(pa.array(long, pa.int64())),
                 _lists(list(columns[0]), pa.int32()), _lists(list(columns[1]), pa.int32()),
                 _lists([c.view(np.int64) for c in columns[2]], pa.int64()),
                 _lists([c.view(np.int64) for c in columns[3]], pa.int64())],
                names=["_row", "_row2", "start", "count", "anchor", "content"])

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Two hashes of each window; its ``place`` holds ``_row2`` and its start, as shuffled rows should be short."""
        for batch in batches:
            for id_, id2, text, runs in zip(*(batch[c] for c in ("_row", "_row2", "text", "runs"))):
                data, runs = _bytes(text), runs.as_py()
                places = [np.arange(r["start"], r["start"] + r["count"]) for r in runs]
                spans = [data[r["start"]:r["start"] + r["count"] - 1 + length] for r in runs]
                hashes = [np.concatenate([window_hashes(s, length, which) for s in spans]).view(np.int64) for which in (0, 1)]
                single = np.repeat([r["single"] for r in runs], [r["count"] for r in runs])
                n = len(single)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, id_.as_py())), pa.array((id2.as_py() << 32) + np.concatenate(places)),
                     *map(pa.array, hashes), pa.array(single)],
                    names=["_row", "place", "window", "window2", "single"])

    runs = keep(rows.select("_row", "_row2", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "_row long, _row2 int, start array<int>, count array<int>, anchor array<long>, content array<long>"), "runs")
    runs = runs.select("_row", "_row2", F.inline(F.arrays_zip("start", "count", "anchor", "content")))
    anchors = keep(runs.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1").drop("n"), "anchors")
    likely = keep(runs.join(anchors, "anchor"), "runs")

    # Repeated contents and windows are written before rows are joined with them. Spark then knows their
    # size, and can split the rows of a passage that very many texts share.
    same = ["anchor", "content"]
    contents = keep(likely.groupBy(*same).agg(
        F.count("*").alias("n"), F.first("differ").alias("differ"), F.min(F.struct("_row", "_row2", "start", "count")).alias("run")
    ).where("n > 1 or differ"), "contents")
    whole = likely.join(contents.where("n > 1").select(same), same).select("_row", "_row2", "start", "count")
    open_runs = keep(
        contents.where("differ").select("run.*", (F.col("n") == 1).alias("single"))
        .groupBy("_row", "_row2").agg(F.collect_list(F.struct("start", "count", "single")).alias("runs")), "runs")
    windows = join_sized(rows, open_runs, ["_row", "_row2"], "inner", 2 + 3 * F.size("runs")).select(
        "_row", "_row2", F.col("text").cast("binary").alias("text"), "runs"
    ).mapInArrow(hash_windows, "_row long, place long, window long, window2 long, single boolean")
    both = ["window", "window2"]
    repeated = keep(windows.groupBy(*both).agg(F.count("*").alias("n")).where("n > 1").select(both), "windows")
    partly = windows.where("single").drop("single").join(repeated, both).select(
        "_row", F.shiftright("place", 32).cast("int").alias("_row2"), F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("start"),
        F.lit(1).alias("count"))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def merge(starts: pa.Array, counts: pa.Array) -> pa.Array:
        merged = []
        for start, count in zip(starts, counts):
            start, count = (np.asarray(x.values) for x in (start, count))
            order = np.argsort(start, kind="stable")
            end = np.maximum.accumulate((start + count - 1 + length)[order])
            start = start[order]
            new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
            merged.append([{"start": s, "end": e} for s, e in zip(
                start[new].tolist(), end[np.r_[new[1:] - 1, len(end) - 1]].tolist())])
        return pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return keep(
        whole.unionByName(partly).groupBy("_row", "_row2")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
        .select("_row", "_row2", merge("starts", "counts").alias("_spans")), "spans")


def remove_repeats(df: DataFrame, key: str, text: str = "text", length: int = 400) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``, replacing columns so named.

    Each byte goes that lies in a run of ``length`` bytes which also starts elsewhere, in the same
    text or another, overlaps included. All runs are judged on the input, so no copy is spared.
    Texts are UTF-8 bytes, a null text is empty; ``kept`` may begin or end within a character.
    Repeated rows are copies of one another, whatever their keys.
    """
    rows = small_batches(df).withColumns({"_row": F.xxhash64(key, text), "_row2": F.hash(text, key)})
    spans = repeated_spans(rows.select("_row", "_row2", F.col(text).alias("text")), length)

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for data, gone in zip(texts, spans):
            data, at, parts = data.as_py() or b"", 0, []
            for span in gone.as_py() or ():
                parts.append(data[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, data[at:]]))
        return pa.array(kept, pa.binary())

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return join_sized(rows, spans, ["_row", "_row2"], "left", 2 + 2 * F.size("_spans")).withColumns({
        "kept": cut(F.col(text).cast("binary"), "_spans"), "n_bytes": size,
        "n_removed": F.coalesce(F.aggregate("_spans", F.lit(0), lambda n, s: n + s.end - s.start), F.lit(0)).cast("long"),
        "n_spans": F.coalesce(F.size("_spans"), F.lit(0)).cast("long"),
    }).drop("_row", "_row2", "_spans")


def whole_characters(column: str) -> Column:
    """UTF-8 bytes as text, without the parts of characters that a cut has left."""
    @F.arrow_udf("string")
    def text(data: pa.Array) -> pa.Array:
        return pa.array((None if d is None else d.decode("utf-8", "ignore") for d in data.to_pylist()), pa.string())

    return text(column)
