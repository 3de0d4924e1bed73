"""Tables and fitted models that outlive a run, kept as versions below the shared folder.

A job writes a new version next to the earlier ones and marks it complete at the end. Readers
take the newest complete version, so a rerun replaces what they see in one step, a failed run
changes nothing, and nobody finds half a table. Earlier versions stay until the folder is
cleared by its owner.

Results live under a key made from the input files (path, size and time of change), the
parameters and the library's version. A changed input or parameter therefore never meets an old
model.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tessera import __version__
from tessera.conf import lasting_dir

M = TypeVar("M")

_MARK = "_COMPLETE"


def _path(spark: SparkSession, path: str):
    """(file system, path) of a Hadoop path."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def result_root(spark: SparkSession, name: str, inputs: Sequence[str], params: dict | None = None) -> str:
    """The folder that holds the versions of result ``name`` for these input paths and parameters."""
    digest = hashlib.sha256(json.dumps([__version__, name, params or {}], sort_keys=True).encode())
    for source in sorted(inputs):
        fs, p = _path(spark, source)
        seen = []
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
        for line in sorted(seen):
            digest.update(line.encode())
    return f"{lasting_dir(spark)}/tessera/{name}/{digest.hexdigest()[:24]}"


def table_root(spark: SparkSession, job: str, source: str) -> str:
    """The folder that holds the versions of the table that ``job`` makes from ``source``."""
    return f"{lasting_dir(spark)}/tessera/{job}/{hashlib.sha256(source.encode()).hexdigest()[:24]}"


def new_version(root: str) -> str:
    """A fresh folder below ``root``; names sort by time."""
    return f"{root}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, version: str) -> str:
    """Mark a fully written version, which makes it visible to ``newest``."""
    fs, p = _path(spark, f"{version}/{_MARK}")
    fs.create(p, False).close()
    return version


def newest(spark: SparkSession, root: str) -> str | None:
    """The newest complete version below ``root``, or None."""
    fs, p = _path(spark, root)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True)
    for name in names:
        if fs.exists(_path(spark, f"{root}/{name}/{_MARK}")[1]):
            return f"{root}/{name}"
    return None


def drop_own(spark: SparkSession, version: str) -> None:
    """Delete a version; only for the process that wrote it."""
    fs, p = _path(spark, version)
    fs.delete(p, True)


def write_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version, then make it the current one."""
    version = new_version(root)
    write(version)
    return complete(spark, version)


def fitted(
    spark: SparkSession, name: str, inputs: Sequence[str], params: dict, fit: Callable[[], M],
    save: Callable[[M, str], None], load: Callable[[str], M],
) -> M:
    """The saved model for these inputs and parameters; it is fitted and saved only if absent."""
    root = result_root(spark, name, inputs, params)
    version = newest(spark, root)
    if version is None:
        version = write_version(spark, root, lambda path: save(fit(), path))
    return load(version)


def keep_model(spark: SparkSession, name: str, inputs: Sequence[str], params: dict, model) -> None:
    """Save a freshly fitted Spark ML model as the current one for these inputs and parameters."""
    write_version(spark, result_root(spark, name, inputs, params), lambda path: model.save(f"{path}/model"))


def fitted_pipeline(
    spark: SparkSession, name: str, inputs: Sequence[str], params: dict, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    """``fitted`` for a Spark ML pipeline."""
    return fitted(spark, name, inputs, params, fit, lambda m, path: m.save(f"{path}/model"),
                  lambda path: PipelineModel.load(f"{path}/model"))


def save_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write a small, model-sized dictionary as one line of JSON."""
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(path)


def load_record(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def fitted_record(spark: SparkSession, name: str, inputs: Sequence[str], params: dict, fit: Callable[[], dict]) -> dict:
    """``fitted`` for a model that is a small dictionary."""
    return fitted(spark, name, inputs, params, fit, lambda r, path: save_record(spark, r, f"{path}/record"),
                  lambda path: load_record(spark, f"{path}/record"))
