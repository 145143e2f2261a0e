"""Where jobs keep what they write when the caller names no location.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so executors on any node see it and the folder
survives the loss of an executor.  Where a local session has no such setting
(a laptop or a test), a fresh local folder is chosen and made the context's
checkpoint folder, so later calls use the same one; a cluster must name one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    folder = spark.conf.get(_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {_KEY} to a folder that all executors share")
        # The setting itself cannot change in a running session; the context's
        # checkpoint folder can, and is what later calls read back.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the named job, under the shared folder."""
    return f"{shared_folder(spark)}/loglens/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared folder and read them back.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
