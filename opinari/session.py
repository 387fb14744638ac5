"""Session helpers: a sensibly configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark delete its own checkpoint files once their RDDs are garbage-collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (line dedup, daily counts, windows) in RocksDB on local disk,
    # with changelog checkpoints, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark lists the files of every micro-batch in tasks of their own, up to 10,000 of them by default.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(app_name: str = "opinari", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with UTC time and adaptive execution on.

    On a cluster leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stream_session(spark: SparkSession) -> SparkSession:
    """A session of the same application with this library's SQL settings, for streams of a session built elsewhere."""
    session = spark.newSession()
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            session.conf.set(key, value)
    return session


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch tables or checkpoints put them here, because it is the
    folder every executor can reach. When the setting is missing and Spark runs in
    local mode a fresh temporary folder is taken (the situation of tests and
    single-machine runs); on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="opinari-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a random sub-folder; report what Spark actually uses.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job's intermediate table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
