"""Session helpers: checkpoint location and scratch folders.

Jobs that need to cut lineage (global ranking, exact sampling, streaming state)
write to the shared folder named by ``spark.checkpoint.dir``.  The folder is
read from the session; callers (a cluster launcher, the tests) set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    A single-machine session (``local`` master) that names none gets a fresh
    folder on its own disk, which all its executor threads share.  On a
    cluster this raises instead: a machine-local folder would be lost with the
    executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="chatterlens-checkpoints-")
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/chatterlens-{name}-{uuid.uuid4().hex[:12]}"
