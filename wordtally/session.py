"""Spark session settings and shared scratch folders.

Jobs that write intermediate output (exports read back, checkpoints that cut
long lineages, stream state) put it under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster must be a shared file system
(HDFS, object store) so that a lost executor's work can be recomputed or
re-read by any other.  Only a local-mode session without that setting gets a
fresh private folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a data team would run the engine with: adaptive execution re-plans
# shuffles at run time (partition coalescing, skew-join splitting, broadcast
# conversion), timestamps are UTC, and the web UI is off for batch use.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream state (one entry per message id or word) is kept in RocksDB
    # rather than on the executor heap; its durable copy is written to each
    # query's checkpoint folder on shared storage.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "wordtally", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the engine's default settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).  A
    local-mode session without one gets a new private folder; any other
    session without one is a configuration error, because executors on other
    machines could not see a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder, for one run's output."""
    return f"{checkpoint_root(spark)}/wordtally-{purpose}-{uuid.uuid4().hex}"
