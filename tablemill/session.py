"""Session construction and shared working folders.

Jobs that write side tables, checkpoint lineage or save fitted models put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
that every executor can reach them and a lost executor can be replaced
without losing work.  The folder is read from the session; jobs never fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings a production session should carry.  AQE re-plans shuffles at run
#: time (coalescing small partitions, splitting skewed ones); RocksDB keeps
#: streaming state off the JVM heap so deduplication state can grow large.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about this size; AQE merges smaller ones, so the
    # shuffle partition count can be set for the largest shuffle of a job.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of this size; the raw tables are read in parallel by split.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tablemill", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the cluster names none: writing lineage cuts or side tables to
    a node-local folder would not survive the loss of that node.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (for example on HDFS or an object store)")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tablemill/{job}/{uuid.uuid4().hex}"
