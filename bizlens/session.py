"""Spark session settings suited to the jobs in this library.

The jobs are written for large clusters: adaptive execution re-plans joins and
partition counts at run time, skewed shuffle partitions are split, and wall-clock
timestamps are kept zone-free (``timestamp_ntz``) with the session zone pinned
to UTC so that date arithmetic never shifts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "bizlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 128-256 MB at the target scale; adaptive execution coalesces the
    partitions that turn out smaller.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and streaming progress.

    This is the cluster's ``spark.checkpoint.dir``.  Jobs never fall back to a
    machine-local temporary folder: if the setting is missing they fail with a
    clear message, because executors on other machines could not see the files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)")
    return root.rstrip("/")
