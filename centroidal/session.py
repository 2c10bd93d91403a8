"""Session helpers: where jobs keep their working state.

Iterative fits and streaming jobs need durable folders that every executor
can reach.  They live under the checkpoint directory the cluster names in
``spark.checkpoint.dir``; a session without one (a laptop, a test) gets a
fresh directory of its own, set once on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    A local-mode session without one gets a fresh temporary directory; on a
    cluster a machine-local folder would not be shared by the executors, so
    the setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="centroidal-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the checkpoint directory that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with ``/`` for local and remote file systems alike."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def default_parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused input in memory, spilling to disk; lost blocks recompute from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system that Spark uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))
