"""Session settings and shared output locations.

The library never builds its own session: callers own it. ``recommended_conf`` lists the
settings the jobs are tuned for, and ``output_dir`` picks a fresh folder for a job's
tables under the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200,
                     partition_bytes: str = "256m") -> dict[str, str]:
    """Settings the jobs assume: adaptive execution with skew handling, no web UI.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces from; size it
    to the largest shuffle (input bytes / ``partition_bytes``). ``partition_bytes`` sets
    both the scan split size and the target size of shuffle partitions, so a task's
    data fits executor memory and skewed partitions above five times it are split.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Checkpoints cut the lineage of merges and iterative jobs; let Spark delete
        # them once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set in a local session, a folder under the SQL warehouse is registered as the
    checkpoint folder so that later calls agree. On a cluster that is an error: its
    default would be a folder on one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if context is not None and not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if context is not None:
        context.setCheckpointDir(fallback)
    else:
        spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job run's tables, under the shared folder."""
    return f"{shared_dir(spark)}/ordermart/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the re-read frame.

    Used by iterative jobs so that the plan does not grow with every iteration; a lost
    executor then recomputes from the checkpoint rather than from the raw feed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
