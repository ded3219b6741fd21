"""Where jobs keep the files they write: models, sinks, checkpoints, reports.

On a cluster the shared folder comes from ``spark.checkpoint.dir``, so every executor
and a restarted driver see the same files. Jobs never fall back to a machine-local
folder; the caller (or a test) sets the option when it is missing.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, from ``spark.checkpoint.dir``.

    A local-mode session (one machine, so every task sees the same disk) without the
    setting gets a fresh scratch folder, recorded in the session. Any other session
    without it is an error: a machine-local folder is not shared between executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="deskroute-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/deskroute/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``SparkContext.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) while a block makes several passes over it.

    A lost executor only costs a recomputation from the source, which stays readable.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
