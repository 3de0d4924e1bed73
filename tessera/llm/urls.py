"""Allow and block lists for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BYTES = 4  # of an expression's SHA-256; enough to make false candidates rare


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty where there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _hashed(df: DataFrame) -> DataFrame:
    digest = F.sha2("expression", 256)
    return df.withColumn("digest", digest).withColumn(
        "prefix", F.conv(F.substring("digest", 1, 2 * PREFIX_BYTES), 16, 10).cast("long"))


def rule_table(spark, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A rule table from (verdict, host, path) triples."""
    return spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, replacing columns so named.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path. Each
    distinct host and path becomes one expression for each host suffix and rule-path length; only
    a few bytes of their hashes are joined, and the full digests confirm a match. The rule with
    the longest text wins, then the one with the longer host, then `block`. ``rule`` is the text
    of the winner, null if none fits; ``verdict`` is then ``default``. A null URL, or one without
    `://`, has an empty host and path. Rows repeat as they came.
    """
    lengths = [r[0] for r in rules.where("rule_path is not null")
               .select(F.length("rule_path")).distinct().sort(F.length("rule_path")).collect()]
    judged = df.drop("host", "path", "rule", "verdict") if url not in ("host", "path", "rule", "verdict") else df
    judged = judged.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    labels = F.split("host", r"\.")
    expressions = (
        judged.select("host", "path").distinct()
        .withColumn("suffix", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels)),
            lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
        .where(F.col("length") <= F.length("path"))
        .withColumn("expression", F.concat(
            "suffix", F.lit("\n"), F.col("path").substr(F.lit(1), F.col("length"))))
    )
    listed = _hashed(rules.select(
        "verdict", F.concat("rule_host", "rule_path").alias("rule"), F.length("rule_host").alias("n_host"),
        F.concat("rule_host", F.lit("\n"), "rule_path").alias("expression")).where("expression is not null"))
    winners = (
        _hashed(expressions.select("host", "path", "expression"))
        .join(listed.withColumnRenamed("digest", "full").drop("expression"), "prefix")
        .where("digest = full")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "n_host", (F.col("verdict") == "block").alias("blocks"),
                            "rule", F.col("verdict").alias("says"))).alias("best"))
        .select("host", "path", "best.rule", F.col("best.says").alias("verdict"))
    )
    return judged.join(winners, ["host", "path"], "left").select(
        *(c for c in judged.columns if c not in ("host", "path")), "host", "path", "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))
