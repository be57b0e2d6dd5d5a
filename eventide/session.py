"""Session construction and shared working folders.

Jobs that write intermediate tables, checkpoints or stream state put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: event times are UTC, adaptive execution
# re-plans joins and coalesces shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "eventide", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job state."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state "
            "(SparkContext.setCheckpointDir or the spark.checkpoint.dir setting)"
        )
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings sized for an input: file splits of ``partition_bytes`` and about two shuffle partitions per split.

    Shuffle partitions are kept at least twice the cores so every core has
    work; adaptive execution still coalesces small stages and splits skewed
    partitions at run time.
    """
    splits = max(1, input_bytes // partition_bytes)
    shuffle = max(2 * cores, 2 * splits)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
