"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: naive timestamps compare in UTC, adaptive
# execution re-plans joins and shuffle sizes at run time, and skewed join
# partitions are split.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "rebuy",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package defaults.

    ``checkpoint_dir`` is only applied when the cluster names none: on a
    cluster the shared folder comes from ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and required:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir so jobs can write "
            "their tables and cut lineage."
        )
    return root.rstrip("/") if root else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder of the session.

    Only a session whose executors run on this machine may go without
    ``spark.checkpoint.dir``; it gets a new temporary folder. On a cluster a
    missing setting is an error, because executors could not share the files.
    """
    root = checkpoint_root(spark, required=not spark.sparkContext.master.startswith("local["))
    if not root:
        root = tempfile.mkdtemp(prefix="rebuy-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan settings sized to the input volume.

    Shuffles start with enough partitions for about ``partition_bytes`` of
    input each (at least two per core) and adaptive execution merges small
    ones; scans split files into pieces of the same size, so tasks fit in
    executor memory at any data size.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
