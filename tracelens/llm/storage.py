"""Tables read by path and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint folder.

    A session without one gets a temporary folder, which only suits local runs.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tracelens-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


#: Lets a finished write remove its shuffle files; otherwise they stay as long as the driver knows of them.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    This cuts its lineage and keeps later steps from computing it again; the
    files outlive the loss of any executor. Shuffle files of the write go at
    once, so that steps do not add up on the executors' disks.
    """
    spark = frame.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
