"""Session helpers: the shared working folder jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    It is ``spark.checkpoint.dir`` as set on the session. Only a local-mode
    session without one gets a fresh local folder, which is then also set as
    its checkpoint folder; a cluster session without one is an error, since
    a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    local = tempfile.mkdtemp(prefix="carelake-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cluster_settings(executors: int, cores_per_executor: int,
                     input_bytes: int | None = None) -> dict[str, str]:
    """Settings for large runs of the jobs.

    Shuffle partitions start at about three per core, or one per 256 MB of
    input when that is larger, and adaptive execution coalesces them after
    each stage to ~256 MB, splits skewed join and rebalance partitions, and
    turns sort-merge joins into broadcasts only when a side measured at run
    time is under the broadcast threshold.
    """
    cores = executors * cores_per_executor
    partitions = max(3 * cores, (input_bytes or 0) // (256 << 20))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
    }
