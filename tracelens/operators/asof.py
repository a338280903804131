"""As-of lookup: for each probe (key, time), the latest fact at or before it.

Spark has no as-of join, so it is composed from built-ins. The facts are
turned into validity intervals per key: one window over the (small) fact
table gives each fact time the next one as its end. The probes then join
those intervals on the key, with the probe time inside the interval. Each
probe matches at most one interval; probes are never sorted or grouped, and
because the interval side holds only a few rows per key, adaptive skew
handling can split a key that owns a large share of the probes across many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fact_intervals(facts: DataFrame, key: str, fact_time: str, fact_value: str) -> DataFrame:
    """Per key, ``[_from, _to)`` ranges over which one fact value holds.

    Facts with a NULL key, time or value are ignored; among facts at the
    same time the largest value wins. The last range is open (``_to`` NULL).
    """
    at_time = (
        facts.where(
            F.col(key).isNotNull() & F.col(fact_time).isNotNull() & F.col(fact_value).isNotNull()
        )
        .groupBy(key, fact_time)
        .agg(F.max(fact_value).alias("_v"))
    )
    w = Window.partitionBy(key).orderBy(fact_time)
    return at_time.select(
        F.col(key).alias("_k"),
        F.col(fact_time).alias("_from"),
        F.lead(fact_time).over(w).alias("_to"),
        "_v",
    )


def asof_lookup(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: str,
    fact_time: str,
    fact_value: str,
    out: str,
) -> DataFrame:
    """Add to every probe row the column ``out``: the value of the latest fact
    with ``fact_time <= probe_time`` for the same ``key``.

    Among facts sharing the deciding time, the largest value wins. Probes
    with no earlier fact get NULL. The result has the probe rows, unchanged,
    plus ``out``.
    """
    ranges = fact_intervals(facts, key, fact_time, fact_value)
    t = F.col(probe_time)
    inside = (
        (F.col(key) == F.col("_k"))
        & (t >= F.col("_from"))
        & (F.col("_to").isNull() | (t < F.col("_to")))
    )
    return probes.join(ranges, inside, "left").select(
        *[F.col(c) for c in probes.columns], F.col("_v").alias(out)
    )
