"""The operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe, embedding_dedup, extraction, language, lines, mixing, neighbours, repeats, scratch, sharding, simhash, urls, whitening,
)
from tessera.sources.tables import table_path

URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out.

    A fifth of the documents, chosen by a checksum of their id, is held out to measure accuracy.
    """
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(documents.where(~held_out), "doc_id")
    return language.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the bytes they decode to."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded.drop("text"), ranks).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), "doc_id")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 400 bytes and more that repeat."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        repeats.whole_characters("kept").alias("text"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal size along a curve through language, source and size, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    described = scratch.keep(_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_md5")), "documents")
    return sharding.hilbert_group_shards(described, "doc_id", ["lang", "source", "size"], 8, "size", F.col("text_md5")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the long lines that five documents or more share."""
    found = lines.drop_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"), "kept")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components, one row for each; a deviation beyond a long is null."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    deviation = F.col("deviation").try_cast("long").alias("deviation")
    return found.select("vec_id", "n", deviation, "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links at a cosine of 0.9 or more, group and representative of every embedding."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"), "vec_id")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices and other boilerplate."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_text(pages).select("page_id", "url", "text", F.length("text").alias("n_chars"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and the rule that decides."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.rule_table(spark, URL_RULES)).drop("url")
