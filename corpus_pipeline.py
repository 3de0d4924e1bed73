"""From raw documents to token ids for training, one stage after the other.

Each stage takes the table that the one before has written and returns the documents it keeps, with
the columns of ``documents``; the last one returns token ids. Ids of documents may be null or repeat,
so the first stage numbers the rows, and the stages up to the mix tell them apart by ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, language, mixing, repeats, simhash
from tessera.llm.scratch import join_sized, keep
from tessera.sources.tables import table_path

LEAST_SCORE = 0.5  # probability of the likeliest language
FILE_ROWS = 1 << 40  # row ids set aside for each file


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, a unique long made of a row's file and its place there, the same on every rerun."""
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    starts = docs.sparkSession.createDataFrame(
        [(name, i * FILE_ROWS) for i, name in enumerate(files)], "_file string, _start long")
    return placed.join(F.broadcast(starts), "_file").select(
        (F.col("_start") + F.col("_place")).alias("row_id"), *docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language; documents without letters or a likely language go."""
    docs = number_rows(docs)
    model = language.fit_languages(docs, "row_id")
    found = language.identify_languages(docs, model)
    sure = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return sure.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest document id, null last, then the first row."""
    groups = keep(simhash.near_duplicates(docs, "row_id").join(docs.select("row_id", "doc_id"), "row_id"), "groups")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first"))
    others = keep(groups.join(first.select("first.row_id"), "row_id", "left_anti").select("row_id"), "duplicates")
    return join_sized(docs, others, ["row_id"], "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document may be left with an empty text."""
    cut = repeats.remove_repeats(docs, "row_id")
    text = F.when(F.col("n_removed") > 0, repeats.whole_characters("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that the sources come to their weights."""
    copies = keep(mixing.mix_sources(docs, "row_id").where("copies > 0").select("row_id", "copies"), "copies")
    return join_sized(docs, copies, ["row_id"], "inner").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns).drop("row_id")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers, and their number."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks()).select(
        "doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_repeated_passages", remove_repeated_passages),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written once."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
