"""Where jobs keep their state: the cluster's shared checkpoint folder.

Streaming checkpoints, staged tables and published reports go under the folder the
cluster names in ``spark.checkpoint.dir``; a job never falls back to a machine-local
temporary folder on a cluster. Only a ``local`` master without that setting (a test or a
laptop run) gets a private temporary folder, which is then registered as the session's
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors "
                "(for example on the cluster's distributed file system)"
            )
        root = tempfile.mkdtemp(prefix="callframe-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under :func:`shared_root` for one run of job ``label``."""
    return f"{shared_root(spark)}/callframe/{label}/{uuid.uuid4().hex}"
