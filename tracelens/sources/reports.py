"""Report sink: small result tables written as one CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_report(df: DataFrame, path: str, sort_by: list[str]) -> None:
    """Write ``df`` sorted by ``sort_by`` as a single CSV part with a header.

    Earlier output at ``path`` is replaced. Reports are aggregates whose row
    count is bounded by distinct values (capacities, requests, priorities), so
    funnelling them into one file is cheap; the sort runs distributed and
    ``coalesce(1)`` concatenates its range partitions in order.
    """
    (
        df.orderBy(*sort_by)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report` back with its types.

    ``schema`` is a StructType or a DDL string such as ``"a int, b double"``.
    """
    return spark.read.schema(schema).option("header", "true").csv(path)
