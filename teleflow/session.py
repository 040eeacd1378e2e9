"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC for every date and hour bucket, AQE for
# skewed joins and partition coalescing, partial merging of session windows
# inside each task, and RocksDB for streaming state (kept off the JVM heap).
RECOMMENDED_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "teleflow") -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Checkpoint folder of each running application, found or made once.
_CHECKPOINT_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Reliable checkpoints and intermediate tables go here, never to a
    machine-local temporary folder.  When the session names no folder, one
    is chosen once per application under the home directory of the session's
    default file system (shared storage on a cluster).
    """
    context = spark.sparkContext
    root = _CHECKPOINT_ROOTS.get(context.applicationId)
    if root is None:
        # setCheckpointDir appends a folder of its own to what it is given, so
        # it runs once and a folder set earlier by the caller is kept.
        root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        if not root:
            jvm = context._jvm
            fs = jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
            home = fs.getHomeDirectory().toString().rstrip("/")
            root = f"{home}/teleflow-checkpoints/{context.applicationId}"
        root = root.rstrip("/")
        _CHECKPOINT_ROOTS[context.applicationId] = root
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/teleflow-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set (tests)."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)
