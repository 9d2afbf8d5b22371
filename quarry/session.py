"""Session settings and storage locations shared by all jobs.

Jobs that write tables put them below the folder named by ``spark.checkpoint.dir``,
which on a cluster must be a shared file system (HDFS, S3, ...). The same folder backs
``DataFrame.checkpoint()``, used to cut long lineages in iterative operators.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# Keeps large streaming state (e.g. all keys seen by an exact de-duplication) on local
# disk of the executors instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and make sure a checkpoint folder exists.

    All timestamps in the data are UTC instants; day, hour and week boundaries are UTC.
    Streaming state uses RocksDB unless the session already names a state store.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the setting
    gets a fresh temporary folder; a cluster session without it is an error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder for this cluster"
            )
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry-output/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file system path behind ``path``, or None for remote file systems."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None
