"""Where jobs write their tables.

Outputs and streaming checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a rerun never removes or
overwrites an earlier run's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a clear error when none is configured.

    A session that runs on this machine alone gets a new temporary folder instead.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curdle-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder "
            "visible to every executor"
        )
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return os.path.join(shared_dir(spark), "curdle", job, uuid.uuid4().hex)


def with_checkpoint_dir(spark: SparkSession) -> None:
    """Make RDD-level checkpoint() use the shared folder too."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "curdle", "rdd"))
