"""Where jobs put the tables, logs and checkpoints they write themselves.

Jobs that must write intermediate state (stream checkpoints, upsert logs,
result tables) place it under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a session that has no such folder gets a
fresh local one, which is what happens in a single-machine test run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir`` or from the folder already set
    on the context.  When neither is set, a session on a single machine gets a
    new local folder; one on a cluster raises a RuntimeError.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="obsflow-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/obsflow/{name}-{uuid.uuid4().hex}"
