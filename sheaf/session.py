"""Session helpers: table loading and scratch folders on the shared checkpoint store."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  Only when neither is set and the session runs in local mode,
    as in a test, a fresh local folder is created and registered so
    ``DataFrame.checkpoint`` works.  On a cluster the setting is required:
    a folder on one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage (HDFS, S3, ...) "
                "for checkpoints and job outputs"
            )
        conf = tempfile.mkdtemp(prefix="sheaf-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint store for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
