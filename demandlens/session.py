"""Session helpers: where jobs put their layers and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage named by the cluster for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set, a local session gets a private folder, registered as the
    checkpoint folder; on a cluster that would be a folder on each machine, and is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="demandlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/demandlens/{name}-{uuid.uuid4().hex[:12]}"
