"""Near-duplicate documents by SimHash: fingerprints linked at a few differing bits."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buckets import local_roots, pair_blocks
from tessera.llm.components import connected_components
from tessera.llm.scratch import keep, small_batches

SEED = 42
PIECE_BYTES = 1 << 20
BLOCK_ROWS = 1 << 15
LEAST_DEPTH = 6  # levels of the trie that Spark walks, if the fingerprints don't need more
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in runs of about PIECE_BYTES."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words than ``shingle``
    is one shingle; one without words has the fingerprint 0.
    """
    ones, total, carry = np.zeros(64, np.int64), 0, []
    for words in _word_runs(text.encode("utf-8", "surrogatepass").lower()):
        words = carry + words
        shingles = zip(*(words[i:] for i in range(shingle)))
        hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in map(b" ".join, shingles)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        total, carry = total + len(hashes) // 8, words[max(0, len(words) - shingle + 1):]
    if not total and carry:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(carry), SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def add_fingerprints(df: DataFrame, text: str, shingle: int, out: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as a long; a null text counts as empty."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py() or "", shingle) for t in texts), pa.int64())

    return small_batches(df).withColumn(out, fingerprints(text))


def trie_links(left: np.ndarray, right: np.ndarray, max_bits: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two sorted arrays of distinct uint64 whose values differ in at most ``max_bits``.

    A sorted array is a binary trie: a node is a range of values with a common prefix. Both tries
    are walked together from the roots, a level at a time. A pair of nodes carries the number of
    bits in which their prefixes differ and is dropped once that exceeds ``max_bits``. With
    ``same`` the arrays are one, and each pair is found once.
    """
    one = np.uint64(1)
    nodes = np.array([[0, len(left), 0, len(right), 0, same]], np.int64)
    found = []
    for level in range(63, -1, -1):
        single = (nodes[:, 1] - nodes[:, 0] == 1) & (nodes[:, 3] - nodes[:, 2] == 1)
        found.append(nodes[single & (nodes[:, 5] == 0)][:, [0, 2]])
        nodes = nodes[~single]
        if not len(nodes):
            break
        cuts = []
        for values, low, high in ((left, nodes[:, 0], nodes[:, 1]), (right, nodes[:, 2], nodes[:, 3])):
            first = values[low]
            upper = (first >> np.uint64(level) | one) << np.uint64(level)
            cuts.append(np.clip(np.searchsorted(values, upper), low, high))
        a, b = cuts
        lo_a, hi_a, lo_b, hi_b, bits, twin = nodes.T
        nodes = np.concatenate([
            np.stack([lo_a, a, lo_b, b, bits, twin], 1),
            np.stack([a, hi_a, b, hi_b, bits, twin], 1),
            np.stack([lo_a, a, b, hi_b, bits + 1, np.zeros_like(twin)], 1),
            np.stack([a, hi_a, lo_b, b, bits + 1, np.zeros_like(twin)], 1)[twin == 0],
        ])
        nodes = nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (nodes[:, 4] <= max_bits)]
    found.append(nodes[nodes[:, 5] == 0][:, [0, 2]])
    i, j = np.concatenate(found).T
    near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
    return i[near], j[near]


def link_fingerprints(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` of one another.

    ``prints`` has one row for each distinct ``fingerprint`` (long), named by ``node``. The top
    levels of the trie are walked by Spark: rows with a common prefix are a bucket, and only buckets
    whose prefixes differ in few enough bits meet. The rest of the walk runs inside the tasks, which
    return a link from each node to the smallest one it reaches there, never all pairs.
    """
    depth = max(LEAST_DEPTH, math.ceil(math.log2(max(prints.count(), 1) / block_rows)) + 1)
    flips = [sum(1 << i for i in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]
    prefix = F.shiftrightunsigned("fingerprint", 64 - depth)
    met = pair_blocks(
        prints.withColumn("bucket", prefix).withColumn(
            "near", F.transform(F.lit(flips).cast("array<long>"), lambda m: prefix.bitwiseXOR(m))),
        "fingerprint", "bucket", "near", block_rows)

    def walk(rows: pa.Table) -> pa.Table:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, nodes = values[order], rows["node"].to_numpy()[order]
        low = rows["is_low"].to_numpy()[order]
        if low.all():
            i, j = trie_links(values, values, max_bits, True)
        else:
            i, j = trie_links(values[low], values[~low], max_bits, False)
            i, j = np.flatnonzero(low)[i], np.flatnonzero(~low)[j]
        by_node = np.argsort(nodes)
        place = np.empty_like(by_node)
        place[by_node] = np.arange(len(nodes))
        root = local_roots(len(nodes), place[i], place[j])
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table({"a": nodes[by_node][linked], "b": nodes[by_node][root[linked]]})

    return met.groupBy("low", "high").applyInArrow(walk, "a long, b long")


def near_duplicates(
    df: DataFrame, key: str, text: str = "text", shingle: int = 3, max_bits: int = 2,
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``key`` it can reach.

    Documents link if their fingerprints differ in at most ``max_bits`` bits, texts without words
    (fingerprint 0) like any other. Equal fingerprints are joined first, so copies cost one row.
    ``key`` is a long and unique: rows that share it count as one document, and a null key gets the
    component of its fingerprint. Returns ``key``, ``fingerprint`` (long) and ``component_id``.
    """
    marked = keep(add_fingerprints(df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")),
                                   "text", shingle).drop("text"), "fingerprints")
    prints = keep(marked.groupBy("fingerprint").agg(F.min("key").alias("node")), "fingerprints")
    links = link_fingerprints(prints.where("node is not null"), max_bits)
    groups = prints.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
