"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_draw
from tessera.llm.scratch import small_batches

ORDERS = (2, 3)  # lengths of the n-grams
BUCKETS = 1 << 16  # n-grams are hashed to so many features
BLOCK_CHARS = 1 << 18  # texts are scored in blocks of about this size
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has a row for each language and a column for each feature, and a last one of zeros."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the code of its lower-case letter, or 0 if it is no letter."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in chars), np.uint32, 0x110000)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with about BLOCK_CHARS characters, with the position of their first."""
    start, block, size = 0, [], 0
    for i, text in enumerate(texts):
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield start, block
            start, block, size = i + 1, [], 0
    if block:
        yield start, block


def ngram_features(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets of the texts, and for each order one feature for each place in the joined texts.

    Runs of other characters than letters count as one space. Places whose n-gram would reach
    into the next text have the feature BUCKETS, which weighs nothing.
    """
    ends = np.cumsum([0, *map(len, texts)])
    folded = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    held = folded != 0
    after = np.zeros_like(held)
    after[1:] = held[:-1]
    after[ends[:-1][ends[:-1] < len(held)]] = False
    held |= after
    offsets = np.concatenate([[0], np.cumsum(held)])[ends]
    folded = folded[held].astype(np.uint64)
    features = []
    for order in ORDERS:
        mixed = np.zeros(len(folded), np.uint64)
        for i in range(order):
            mixed[:len(folded) - i] += folded[i:]
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        feature = (mixed % np.uint64(BUCKETS)).astype(np.int32)
        for i in range(1, order):
            last = offsets[1:] - i
            feature[last[last >= 0]] = BUCKETS
        features.append(feature)
    return offsets, features


def fit_languages(
    labelled: DataFrame, key: str, text: str = "text", label: str = "lang",
    rows_per_language: int = 5000, smoothing: float = 0.5,
) -> LanguageModel:
    """Learn the languages of a labelled table; rows without text or label teach nothing.

    The model is fitted on about ``rows_per_language`` whole texts of each language, chosen by the
    hash of ``key``, so that reruns learn the same. Only language x feature counts reach the driver.
    """
    labelled = small_batches(labelled).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")
    ).where("text is not null and label is not null")
    rows = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not rows:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1), np.float32))
    languages = sorted(rows)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, rows_per_language / rows[k])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            labels = np.array([languages.index(x.as_py()) for x in batch.column(1)])
            for start, texts in _blocks(batch.column(0)):
                offsets, features = ngram_features(texts)
                owner = np.repeat(labels[start:start + len(texts)], np.diff(offsets))
                for feature in features:
                    counts += np.bincount(
                        owner * (BUCKETS + 1) + feature, minlength=counts.size).reshape(counts.shape)
        language, feature = np.nonzero(counts[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(feature.astype(np.int32)), pa.array(counts[language, feature])],
            names=["language", "feature", "n"])

    counted = (
        labelled.where(uniform_draw(["key"], 1) < share[F.col("label")]).select("text", "label")
        .mapInArrow(count, "language int, feature int, n long")
        .groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.full((len(languages), BUCKETS), smoothing)
    counts[counted["language"].to_numpy(), counted["feature"].to_numpy()] += counted["n"].to_numpy()
    log_probs = np.zeros((len(languages), BUCKETS + 1), np.float32)
    log_probs[:, :BUCKETS] = np.log(counts / counts.sum(axis=1, keepdims=True))
    priors = np.array([rows[k] for k in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probs)


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The most probable language of each text and its probability; -1 where there is no letter."""
    offsets, features = ngram_features(texts)
    found = np.flatnonzero(np.diff(offsets))
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if len(found) and model.languages:
        total = np.stack([
            prior + sum(np.add.reduceat(row[f], offsets[found], dtype=np.float64) for f in features)
            for prior, row in zip(model.log_priors, model.log_probs)])
        best[found] = total.argmax(axis=0)
        score[found] = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
    return best, score


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every row, replacing columns so named.

    The whole text counts. A text that is null or has no letter is ``und`` with score 0. Ties go
    to the language that sorts first.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identified(texts: pa.Array) -> pa.Array:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        parts = [score_texts(shared.value, block) for _, block in _blocks(texts)]
        best = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, int)
        score = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(score)], names=["lang_pred", "score"])

    # Not marked as deterministic, or a filter on the result would make Spark score every text twice.
    return small_batches(df).withColumn("_found", identified.asNondeterministic()(text)).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
