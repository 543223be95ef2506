"""Where jobs put the data they store between steps.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and stored
tables (log table, orders with part names, fitted models) need a folder every
executor can read.  Both use the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder shared by all executors"
        )
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
