"""Session helpers: a sensible local session, and the shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "logtally",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on, the UI off and UTC as session zone.

    On a cluster, pass no master and let ``spark-submit`` decide; ``shuffle_partitions``
    defaults to Spark's own setting there, AQE coalescing small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(CHECKPOINT_DIR_KEY, tempfile.mkdtemp(prefix="logtally-"))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming state (message deduplication, active clients) in RocksDB, with
               # changelog checkpoints, so large state neither fills the JVM heap nor is
               # rewritten whole at every commit.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job state.

    It is read from ``spark.checkpoint.dir``, which must be set when the session is built;
    ``build_session`` sets it to a fresh local folder for local masters.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    return value.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
