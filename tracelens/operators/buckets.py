"""Split time intervals over fixed-width buckets (hours, windows).

An interval ``[start, end)`` is clipped to a bounded range first, so a sample
whose end is the after-the-trace marker never expands into billions of
buckets. Each output row carries the bucket start and the overlap length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _floor(c: Column, width: int) -> Column:
    return c - F.pmod(c, F.lit(width))


def split_over_buckets(
    df: DataFrame,
    start: str,
    end: str,
    width: int,
    lo: int,
    hi: int,
    bucket: str = "bucket_start",
    overlap: str = "overlap",
) -> DataFrame:
    """One row per (input row, bucket it overlaps) inside ``[lo, hi)``.

    ``lo`` and ``hi`` must be multiples of ``width``. Rows whose clipped
    interval is empty produce nothing. Adds ``bucket`` and ``overlap``
    (microseconds of the interval inside that bucket).
    """
    s = F.greatest(F.col(start), F.lit(lo))
    e = F.least(F.col(end), F.lit(hi))
    clipped = df.withColumn("_s", s).withColumn("_e", e).where(F.col("_e") > F.col("_s"))
    first = _floor(F.col("_s"), width)
    last = _floor(F.col("_e") - F.lit(1), width)
    exploded = clipped.withColumn(
        bucket, F.explode(F.sequence(first, last, F.lit(width).cast("long")))
    )
    b = F.col(bucket)
    ov = F.least(F.col("_e"), b + F.lit(width)) - F.greatest(F.col("_s"), b)
    return exploded.withColumn(overlap, ov).drop("_s", "_e")
