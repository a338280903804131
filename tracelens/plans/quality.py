"""Data quality: mandatory fields, consistency rules and exact de-duplication.

Counting reports scan each table once and evaluate every rule as a
conditional count in the same aggregate, then unpivot the one-row result:
one pass, no per-rule scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.sources import read_table


def _explode_counts(counts: DataFrame, names: list[str], label: str, value: str) -> Column:
    """One (label, value) struct per named count column of a one-row frame."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias(label), F.col(n).alias(value)) for n in names])
    ).alias("v")


def mandatory_nulls(df: DataFrame, table: str) -> DataFrame:
    """Rows, and NULLs in each mandatory column, of one trace table."""
    cols = schemas.MANDATORY[table]
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        F.col("_n_rows").alias("n_rows"),
        _explode_counts(counts, cols, "column_name", "n_null"),
    ).select("table_name", "v.column_name", "n_rows", "v.n_null")


def mandatory_field_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, mandatory column): rows in the table and rows lacking it."""
    out = None
    for table in schemas.TABLES:
        part = mandatory_nulls(tables[table], table)
        out = part if out is None else out.unionByName(part)
    return out


def _rule_counts(tu: DataFrame) -> dict[str, Column]:
    c = F.col

    def both(a: str, b: str) -> Column:
        return c(a).isNotNull() & c(b).isNotNull()

    sp = c("sample_portion")
    return {
        "end_not_after_start": both("start_time", "end_time") & (c("end_time") <= c("start_time")),
        "window_too_long": both("start_time", "end_time")
        & ((c("end_time") - c("start_time")) > F.lit(schemas.WINDOW_US)),
        "cpu_above_max": both("cpu_rate", "max_cpu_rate") & (c("cpu_rate") > c("max_cpu_rate")),
        "memory_above_max": both("canonical_memory_usage", "max_memory_usage")
        & (c("canonical_memory_usage") > c("max_memory_usage")),
        "unmapped_above_total": both("unmapped_page_cache", "total_page_cache")
        & (c("unmapped_page_cache") > c("total_page_cache")),
        "portion_out_of_range": sp.isNotNull() & ((sp < 0) | (sp > 1)),
    }


def usage_consistency_violations(tu: DataFrame) -> DataFrame:
    """Per consistency rule: rows in ``task_usage`` and rows breaking it.

    A rule is only broken when every value it compares is present. The
    window-length difference is computed on 64-bit integers.
    """
    rules = _rule_counts(tu)
    counts = tu.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(cond).alias(name) for name, cond in rules.items()],
    )
    return counts.select(
        F.col("_n_rows").alias("n_rows"),
        _explode_counts(counts, list(rules), "rule", "n_violations"),
    ).select("v.rule", "n_rows", "v.n_violations")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row exactly once; NULL equals NULL, strings byte-wise."""
    return df.distinct()


def dedup_task_events(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Write the task event log without exact repeated rows as a new Parquet
    table at ``out`` (which must not exist yet) and return the written table."""
    te = read_table(spark, root, schemas.TASK_EVENTS, fmt)
    dedup_rows(te).write.parquet(out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------
# Jobs: (spark, root) entry points


def mandatory_field_violations_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    tables = {t: read_table(spark, root, t, fmt) for t in schemas.TABLES}
    return mandatory_field_violations(tables)


def usage_consistency_violations_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return usage_consistency_violations(read_table(spark, root, schemas.TASK_USAGE, fmt))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the trace tables as views.


def _mandatory_sql() -> str:
    parts = []
    for t in schemas.TABLES:
        for c in schemas.MANDATORY[t]:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


MANDATORY_FIELD_VIOLATIONS_SQL = _mandatory_sql()

USAGE_CONSISTENCY_VIOLATIONS_SQL = """
SELECT rule, n_rows, n_violations FROM (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE end_time <= start_time) AS end_not_after_start,
    count(*) FILTER (WHERE end_time - start_time > 300000000) AS window_too_long,
    count(*) FILTER (WHERE cpu_rate > max_cpu_rate) AS cpu_above_max,
    count(*) FILTER (WHERE canonical_memory_usage > max_memory_usage) AS memory_above_max,
    count(*) FILTER (WHERE unmapped_page_cache > total_page_cache) AS unmapped_above_total,
    count(*) FILTER (WHERE sample_portion < 0 OR sample_portion > 1) AS portion_out_of_range
  FROM task_usage)
UNPIVOT (n_violations FOR rule IN (end_not_after_start, window_too_long, cpu_above_max,
                                   memory_above_max, unmapped_above_total, portion_out_of_range))
"""

DEDUP_TASK_EVENTS_SQL = "SELECT DISTINCT * FROM task_events"
