"""Tokens, vocabularies and TF-IDF against plain-Python recomputation."""

import math
import re

from pyspark.sql import functions as F
from tessera.plans import adverts

WS = re.compile(r"[ \t\n\r\f\x0b]")


def py_tokens(s, stop):
    if s is None:
        return []
    parts = WS.split(s.lower())
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        parts = []
    return [t for t in parts if t not in stop]


def test_ad_zero_counts_agree_with_vectors(spark, odd):
    vec = adverts.ad_feature_vectors(spark, odd).groupBy("ad_id").agg(F.count(F.lit(1)).alias("nz"))
    zeros = adverts.ad_feature_zero_counts(spark, odd)
    n_ads = spark.read.parquet(f"{odd}/ad_texts.parquet").count()
    joined = zeros.join(vec, "ad_id", "left").fillna(0, ["nz"]).collect()
    assert len(joined) == n_ads
    assert all(r["n_zero"] == r["vector_size"] - r["nz"] for r in joined)
