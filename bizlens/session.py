"""Session helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def builder(
    app_name: str = "bizlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    target_partition_mb: int = 128,
) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions, which matters for the hot keys in
    the fact tables (walk-in diner account, kiosk cookie, corporate pizza
    account). The session time zone is UTC because clickstream timestamps are
    instants whose calendar fields are reported in UTC.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces
    from; on a large cluster set it to about (largest shuffle size) /
    ``target_partition_mb``, e.g. 20000 for 2.5 TB of shuffled data. Scan
    splits and post-shuffle partitions aim at ``target_partition_mb`` each so
    that tasks fit executor memory without spilling.
    """
    target = f"{target_partition_mb}m"
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", target)
        .config("spark.sql.files.maxPartitionBytes", target)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        b = b.master(master)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints and lineage cuts live here so that they survive the
    loss of any executor. It is read from ``spark.checkpoint.dir``; callers
    that run without a cluster (tests) set that option on their session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder where report tables are written unless a caller names one."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
