"""Advert landing-page texts: lengths, class codebook, vocabulary, TF-IDF vectors and the
accept/reject classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from tessera.functions import text
from tessera.operators import classification, split
from tessera.operators import text as terms
from tessera.sources import versions
from tessera.sources.tables import read_table, table_path


def _ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_texts")


def class_codebook(ads: DataFrame) -> DataFrame:
    """``ad_class, n_ads, label``: label indexes classes by falling frequency, ties by the
    class's decimal text; the number of classes is small, so ranking them is cheap."""
    counts = ads.groupBy("ad_class").agg(F.count(F.lit(1)).alias("n_ads"))
    # One row per class label: ordering them in a single task is bounded by the label count.
    w = Window.orderBy(F.desc("n_ads"), F.col("ad_class").cast("string").asc())
    return counts.select("ad_class", "n_ads", (F.row_number().over(w) - 1).cast("double").alias("label"))


def ad_text_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean text length (code points) per class."""
    return _ads(spark, data_dir).groupBy("ad_class").agg(
        F.count(F.lit(1)).alias("n_ads"), F.avg(text.char_length("ad_text")).alias("mean_length")
    )


def ad_class_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping from advert class to model label index."""
    return class_codebook(_ads(spark, data_dir))


VOCAB_SIZE = 262_144
SPLIT_SEED = 37


def tokenised(ads: DataFrame) -> DataFrame:
    """Adverts with lower-case tokens (stop words removed) and text length (0 when NULL)."""
    return ads.select(
        "ad_id", "ad_class",
        text.remove_stop_words(text.tokenize("ad_text")).alias("tokens"),
        F.coalesce(text.char_length("ad_text"), F.lit(0)).alias("length"),
    )


def ad_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advert tokens by falling total count, capped at 262,144 terms."""
    counts = terms.term_counts(tokenised(_ads(spark, data_dir)), "ad_id")
    return terms.vocabulary(counts, size=VOCAB_SIZE).select("term", "rank", "total_count", "doc_count")


def _vectors(ads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored term counts per advert, and the vocabulary."""
    counts = terms.stored_counts(tokenised(ads), "ad_id", "ad_term_counts")
    return counts, terms.vocabulary(counts, size=VOCAB_SIZE)


def ad_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of each advert's vector: TF-IDF by vocabulary rank, then the text
    length at index V (the vocabulary size)."""
    ads = _ads(spark, data_dir)
    counts, vocab = _vectors(ads)
    n_docs = ads.agg(F.count(F.lit(1))).scalar()
    v_size = vocab.agg(F.count(F.lit(1))).scalar()
    weights = terms.tf_idf(counts, vocab, n_docs).select(
        "ad_id", F.col("vocab_index").alias("idx"), F.col("tf_idf").alias("value")
    )
    lengths = tokenised(ads).select("ad_id", v_size.cast("int").alias("idx"), F.col("length").cast("double").alias("value"))
    return weights.unionByName(lengths).where(F.col("value") != 0)


def ad_feature_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector size V + 1 and the number of zero entries per advert."""
    ads = _ads(spark, data_dir)
    counts, vocab = _vectors(ads)
    n_docs = ads.agg(F.count(F.lit(1))).scalar()
    size = (vocab.agg(F.count(F.lit(1))).scalar() + 1).cast("int")
    # A term found in every advert has weight zero.
    weighted = vocab.where(F.col("doc_count") < n_docs).select("term")
    per_ad = counts.join(weighted, "term").groupBy("ad_id").agg(F.count(F.lit(1)).alias("_nz"))
    lengths = tokenised(ads).groupBy("ad_id").agg(F.max("length").alias("_len"))
    nonzero = F.coalesce("_nz", F.lit(0)) + F.when(F.col("_len") > 0, 1).otherwise(0)
    return lengths.join(per_ad, "ad_id", "left").select(
        "ad_id", size.alias("vector_size"), (size - nonzero).cast("int").alias("n_zero"))


def fit_ad_model(spark: SparkSession, data_dir: str):
    """Advert classifier on 60% of adverts: label from the class codebook (all rows),
    vocabulary and IDF from training rows, TF-IDF plus text length, unpenalised logistic
    regression. Returns (pipeline model, train, test)."""
    ads = _ads(spark, data_dir)
    labels = class_codebook(ads).select("ad_class", "label")
    toks = tokenised(ads).join(labels, "ad_class")
    train, test = split.keyed_split(toks, ["ad_id"], 0.4, SPLIT_SEED)
    train = terms.spread(train).persist()
    vocab = terms.vocabulary(terms.term_counts(train, "ad_id"), size=VOCAB_SIZE)
    features = terms.tfidf_stages(train, terms.collect_terms(vocab, VOCAB_SIZE))
    assembler = VectorAssembler(inputCols=["tfidf", "length"], outputCol="features")
    lr = classification.logistic_fit(assembler.transform(features.transform(train)))
    train.unpersist()
    model = PipelineModel(stages=[*features.stages, assembler, lr])
    versions.keep_model(spark, "ad_model", [table_path(data_dir, "ad_texts")], {"split": SPLIT_SEED}, model)
    return model, train, test


def ad_text_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test sizes, test confusion counts (positive = label 1) and accuracy."""
    model, train, test = fit_ad_model(spark, data_dir)
    scored = model.transform(test).select(
        F.col("label").cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted")
    )
    counts = classification.confusion_counts(scored, "actual", "predicted")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        n_train.alias("n_train"), (tp + fp + tn + fn).alias("n_test"), "tp", "fp", "tn", "fn",
        F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
    )


AD_TEXT_LENGTH_BY_CLASS_SQL = """
SELECT ad_class, count(*) AS n_ads, avg(length(ad_text)) AS mean_length FROM ad_texts GROUP BY ad_class
"""

AD_CLASS_CODEBOOK_SQL = """
SELECT ad_class, n_ads,
       CAST(row_number() OVER (ORDER BY n_ads DESC, CAST(ad_class AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM (SELECT ad_class, count(*) AS n_ads FROM ad_texts GROUP BY ad_class)
"""
