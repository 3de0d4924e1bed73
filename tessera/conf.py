"""Where jobs keep intermediate and output data.

Jobs never invent a machine-local folder: they read the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory) and create fresh,
uniquely named sub-folders below it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder itself, the same for every session, for results that later runs read.

    Spark gives each session a sub-folder of its own for checkpoints, so the setting is read
    first; without it (one session only) that sub-folder has to do.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")
