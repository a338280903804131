"""Session helpers: the shared working folder and a default local session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``); it must be reachable by every executor, so jobs
    never fall back to a machine-local temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return "/".join([base.rstrip("/"), *parts])


def local_session(app: str = "tracelens", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session tuned for laptop-sized traces (no UI, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
