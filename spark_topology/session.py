"""Where jobs keep what they write between steps.

Jobs cut lineage and store intermediate tables in the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh private folder, so tests and single-machine runs work
unchanged while a cluster never writes to a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on a local session when missing."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="spark-topology-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root}/{name}-{uuid.uuid4().hex[:12]}"
