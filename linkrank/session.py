"""Session helpers: table loading, checkpoint folder and output root.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder, so tests and laptops work out of the box while a
cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; iterative jobs cut "
            "their lineage there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """A fresh folder for job output when the caller gives none.

    ``spark.linkrank.outputRoot`` wins; otherwise a new sub-folder of the
    checkpoint folder is used, which is shared storage on a cluster.
    """
    base = spark.conf.get("spark.linkrank.outputRoot", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/linkrank-output"
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that are no longer used.

    It finds out when the driver's garbage is collected, which can take so long that the
    files of all steps of a job add up on disk.  The latest job is remembered until the
    next one, so a tiny one comes first.
    """
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()
