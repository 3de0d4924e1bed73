"""Drop lines that many documents share: page furniture, licences, repeated notices.

Batches of documents are taken from the largest id down. The hashes of the common lines met so far
lie in sorted runs. A batch is merge-anti-joined with all runs: what remains are lines that no larger
id holds, and they become a run of their own. Runs are merged level by level, so that a batch meets
few of them, and each is read and sorted again only a few times.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.conf import new_run_dir
from tessera.llm.scratch import join_sized, keep

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["hash", "hash2"]  # 128 bits together
BATCHES = 6
RUNS_PER_LEVEL = 3
HOT_KEYS = 10_000  # keys with over a 10,000th of all lines each; there can't be more of them
NO_ID = -(1 << 63)


class LineRuns:
    """Line hashes with the id that holds each, in levels of sorted runs.

    Each run is a table bucketed and sorted by hash, so that joining a batch moves the batch only.
    RUNS_PER_LEVEL runs of one level are merged into one of the next.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", new_run_dir(self.spark, "line_run")).saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def add(self, batch: DataFrame) -> None:
        """Add the rows of ``batch`` (one for each hash) whose hash no run holds yet."""
        for name in sum(self.levels, []):
            batch = batch.join(self.spark.table(name), HASH, "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) == RUNS_PER_LEVEL:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._union(merged), level + 1)
            self._forget(merged)
            level += 1

    def _union(self, names: list[str]) -> DataFrame:
        rows = self.spark.table(names[0])
        for name in names[1:]:
            rows = rows.unionByName(self.spark.table(name))
        return rows

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")  # the catalogue's entry; the files stay

    def close(self) -> DataFrame:
        """All rows as one table."""
        names = sum(self.levels, [])
        rows = keep(self._union(names), "lines")
        self._forget(names)
        return rows


def line_key(line: Column) -> Column:
    """A line without blanks around it, and A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, SMALL)


def common_lines(lines: DataFrame, least_docs: int) -> DataFrame:
    """Hashes found in ``least_docs`` ids or more, with the largest ``id`` and the number of ``rows``."""
    cuts = lines.agg(F.percentile_approx("id", [i / BATCHES for i in range(1, BATCHES)], 10_000)).first()[0] or []
    batch = sum((F.when(F.col("id") < cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    held = (
        lines.groupBy(*HASH, batch.alias("batch"))
        .agg(F.count_distinct("id").alias("docs"), F.count("*").alias("rows"), F.max("id").alias("id"))
        .groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.sum("rows").alias("rows"),
                            F.collect_list(F.struct("batch", "id")).alias("held"))
        .where(F.col("docs") >= least_docs))
    held = keep(held.select(*HASH, "rows", F.inline("held")), "common")
    runs = LineRuns(lines.sparkSession)
    for number in range(len(cuts) + 1):
        runs.add(held.where(F.col("batch") == number).select(*HASH, "id", "rows"))
    return runs.close()


def drop_common_lines(
    df: DataFrame, key: str, text: str = "text", least_docs: int = 5, least_chars: int = 40,
) -> DataFrame:
    """Add ``kept`` (the remaining text), ``n_lines`` and ``n_dropped``, replacing columns so named.

    Lines end at a line feed. They are compared without blanks around them and without regard to the
    case of A to Z. A line of ``least_chars`` characters or more that ``least_docs`` documents or more
    hold goes from all of them but the one with the largest ``key``, a whole number, where all its
    repeats stay. A null text is one empty line. Rows with the same key are one document, as are
    those without a key, which comes before all others. Lines are compared by 128-bit hashes.
    """
    rows = df.withColumns({"_row": F.xxhash64(key, text), "_row2": F.hash(text, key)})
    lines = keep(
        rows.select("_row", "_row2", F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                    F.posexplode(F.split(text, "\n")).alias("place", "line"))
        .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= least_chars)
        .select("_row", "_row2", "id", "place", F.xxhash64("line").alias("hash"),
                F.xxhash64(F.lit(1), "line").alias("hash2")), "lines")
    common = common_lines(lines, least_docs).withColumnRenamed("id", "holder")

    # The hottest lines go to all machines, so that no task has to take all rows of one of them.
    hot = F.col("rows") * HOT_KEYS > lines.count()
    hottest = F.broadcast(common.where(hot))
    found = lines.join(hottest, HASH).unionByName(
        lines.join(hottest, HASH, "left_anti").join(common.where(~hot), HASH))
    gone = keep(found.where("id != holder").groupBy("_row", "_row2").agg(
        F.sort_array(F.collect_set("place")).alias("_gone")), "gone")

    split = F.split(F.coalesce(text, F.lit("")), "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform("_gone", lambda place: place + 1))
    ends = F.concat("_gone", F.array("n_lines"))
    remaining = F.transform(F.array(split), lambda all_lines: F.array_join(F.flatten(F.zip_with(
        starts, ends, lambda start, end: F.slice(all_lines, start + 1, end - start))), "\n"))[0]
    return (
        join_sized(rows, gone, ["_row", "_row2"], "left", 2 + F.size("_gone"))
        .withColumn("n_lines", F.size(split))
        .withColumn("kept", F.when(F.col("_gone").isNull(), F.coalesce(text, F.lit(""))).otherwise(remaining))
        .withColumns({"n_lines": F.col("n_lines").cast("long"), "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")})
        .drop("_row", "_row2", "_gone"))
