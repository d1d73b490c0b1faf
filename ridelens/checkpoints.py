"""Where jobs write intermediate and output tables.

Iterative jobs cut their lineage with reliable ``checkpoint()`` and streaming
jobs keep their state and tables under the shared folder the cluster names in
``spark.checkpoint.dir``, so an executor lost mid-job costs a retry of its
tasks, not a recomputation from the sources. Only when a session has no such
folder (a local test session) is a private temporary folder set.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only when none is configured."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ridelens-checkpoints-")
    _log.warning("spark.checkpoint.dir is not set; using local folder %s", local)
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ridelens/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the checkpointed frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
