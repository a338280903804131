"""Requests, consumption and load: the ``task_usage`` analyses.

``task_usage`` is by far the largest table, so every analysis reduces it to
one row per task (keyed by both ``job_id`` and ``task_index``) before any
join. Keying on the full task key also spreads the long-running service job,
which owns a tenth of all samples, over many reducers.

Where repeated samples must count once, ``distinct`` runs first as its own
aggregate: it collapses copies map-side, so even a group of identical rows
holding a large share of the table sends one row per partition to one
reducer. The per-task aggregate then shuffles the de-duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import (
    TASK_KEY,
    not_null,
    pearson,
    ratio,
    real_time,
    sample_seconds,
    task_label,
)
from tracelens.sources import read_report, read_table, write_report

# Relative accuracy parameter of ``percentile_approx`` (error about 1/N).
QUANTILE_ACCURACY = 10_000
# log2 of the number of HLL sketch buckets: relative standard error ~0.8 %.
HLL_LG_K = 14


# --------------------------------------------------------------------------
# Per-task requests and consumption


def task_requests(te: DataFrame) -> DataFrame:
    """Largest CPU and memory request per task, each taken independently,
    over the rows that carry both requests."""
    return (
        te.where(not_null("job_id", "task_index", "cpu_request", "memory_request"))
        .groupBy(*TASK_KEY)
        .agg(
            F.max("cpu_request").alias("cpu_request"),
            F.max("memory_request").alias("memory_request"),
        )
    )


def task_consumption(tu: DataFrame) -> DataFrame:
    """Sums of CPU rate and canonical memory per task over samples with both.

    These are sums of rates, not weighted by window length, so they grow
    with the number of samples.
    """
    return (
        tu.where(not_null("job_id", "task_index", "cpu_rate", "canonical_memory_usage"))
        .groupBy(*TASK_KEY)
        .agg(
            F.sum("cpu_rate").alias("total_cpu_usage"),
            F.sum("canonical_memory_usage").alias("total_memory_usage"),
        )
    )


def request_vs_usage(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per task present on both sides: requests next to consumption.

    Both inputs are already one row per task, so this is a one-to-one join
    of two aggregates that share their hash partitioning.
    """
    return task_requests(te).join(task_consumption(tu), TASK_KEY, "inner").select(
        task_label().alias("task_id"),
        "cpu_request",
        "memory_request",
        "total_cpu_usage",
        "total_memory_usage",
    )


def usage_by_request(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Mean per-task consumption for each exact requested value.

    One row per (resource, request): resource ``memory`` averages the
    per-task memory totals per requested memory value, ``cpu`` the CPU
    totals per requested CPU value. No binning. Each task row is emitted
    once per resource, so the per-task join runs once.
    """
    both = F.explode(
        F.array(
            F.struct(
                F.lit("memory").alias("resource"),
                F.col("memory_request").alias("request"),
                F.col("total_memory_usage").alias("usage"),
            ),
            F.struct(
                F.lit("cpu").alias("resource"),
                F.col("cpu_request").alias("request"),
                F.col("total_cpu_usage").alias("usage"),
            ),
        )
    ).alias("r")
    return (
        request_vs_usage(te, tu)
        .select(both)
        .groupBy(F.col("r.resource").alias("resource"), F.col("r.request").alias("request"))
        .agg(F.avg("r.usage").alias("avg_usage"))
    )


def memory_usage_by_request(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Mean per-task memory total for each exact requested memory value."""
    return (
        request_vs_usage(te, tu)
        .groupBy("memory_request")
        .agg(F.avg("total_memory_usage").alias("avg_memory_usage"))
        .orderBy("memory_request")
    )


def cpu_usage_by_request(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Mean per-task CPU total for each exact requested CPU value."""
    return (
        request_vs_usage(te, tu)
        .groupBy("cpu_request")
        .agg(F.avg("total_cpu_usage").alias("avg_cpu_usage"))
        .orderBy("cpu_request")
    )


def task_priority(te: DataFrame) -> DataFrame:
    """Highest priority each task ever had (not its latest)."""
    return (
        te.where(not_null("job_id", "task_index", "priority"))
        .groupBy(*TASK_KEY)
        .agg(F.max("priority").alias("priority"))
    )


def task_cpu_consumption(tu: DataFrame) -> DataFrame:
    """Sum of CPU rate per task, keeping samples that lack memory."""
    return (
        tu.where(not_null("job_id", "task_index", "cpu_rate"))
        .groupBy(*TASK_KEY)
        .agg(F.sum("cpu_rate").alias("total_cpu_usage"))
    )


def cpu_usage_by_priority(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Mean per-task CPU consumption for each task priority."""
    return (
        task_priority(te)
        .join(task_cpu_consumption(tu), TASK_KEY, "inner")
        .groupBy("priority")
        .agg(F.avg("total_cpu_usage").alias("avg_cpu_consumption"))
        .orderBy("priority")
    )


def request_usage_correlation(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Do tasks that request more use more: Pearson r per resource."""
    return request_vs_usage(te, tu).agg(
        F.count(F.lit(1)).alias("n_tasks"),
        pearson("cpu_request", "total_cpu_usage").alias("cpu_correlation"),
        pearson("memory_request", "total_memory_usage").alias("memory_correlation"),
    )


def request_usage_ratio_by_class(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per scheduling class: mean share of its requests a task actually uses.

    A task's class is its largest class, its requests the largest ones, its
    use the mean sampled rate. A ratio exists when both sides do and the
    request is positive. Tasks without a class are left out.
    """
    req = (
        te.where(not_null(*TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(
            F.max("scheduling_class").alias("scheduling_class"),
            F.max("cpu_request").alias("cpu_req"),
            F.max("memory_request").alias("mem_req"),
        )
        .where(F.col("scheduling_class").isNotNull())
    )
    use = (
        tu.where(not_null(*TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(
            F.avg("cpu_rate").alias("cpu_mean"),
            F.avg("canonical_memory_usage").alias("mem_mean"),
        )
    )
    per_task = req.join(use, TASK_KEY, "inner").select(
        "scheduling_class",
        F.when(F.col("cpu_req") > 0, ratio("cpu_mean", "cpu_req")).alias("cpu_ratio"),
        F.when(F.col("mem_req") > 0, ratio("mem_mean", "mem_req")).alias("memory_ratio"),
    )
    return (
        per_task.where(F.col("cpu_ratio").isNotNull() | F.col("memory_ratio").isNotNull())
        .groupBy("scheduling_class")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.avg("cpu_ratio").alias("mean_cpu_ratio"),
            F.avg("memory_ratio").alias("mean_memory_ratio"),
        )
        .orderBy("scheduling_class")
    )


def memory_overrun_tasks(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Tasks whose peak memory exceeded the largest memory they requested."""
    req = (
        te.where(not_null(*TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(F.max("memory_request").alias("memory_request"))
        .where(F.col("memory_request") > 0)
    )
    peak = (
        tu.where(not_null(*TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(F.max("max_memory_usage").alias("peak_memory"))
        .where(F.col("peak_memory").isNotNull())
    )
    return (
        req.join(peak, TASK_KEY, "inner")
        .where(F.col("peak_memory") > F.col("memory_request"))
        .select(
            *TASK_KEY,
            "memory_request",
            "peak_memory",
            ratio("peak_memory", "memory_request").alias("overrun_ratio"),
        )
    )


# --------------------------------------------------------------------------
# Length-weighted consumption over distinct samples


def distinct_samples_by_task(tu: DataFrame) -> DataFrame:
    """Usage rows with a task key, each distinct row once.

    The de-duplication pre-aggregates map-side, so a large group of
    identical rows never lands whole on one reducer.
    """
    return tu.where(not_null(*TASK_KEY)).distinct()


def task_cpu_seconds(tu: DataFrame) -> DataFrame:
    """Per task: CPU and memory weighted by sample length, distinct samples."""
    secs = sample_seconds()
    return (
        distinct_samples_by_task(tu)
        .groupBy(*TASK_KEY)
        .agg(
            F.sum(F.col("cpu_rate") * secs).alias("cpu_seconds"),
            F.sum(F.col("canonical_memory_usage") * secs).alias("memory_seconds"),
            F.count(F.lit(1)).alias("n_samples"),
        )
    )


def job_resource_totals(tu: DataFrame) -> DataFrame:
    """Per job: tasks with usage, weighted CPU and memory, active span.

    Reduced per task first (spreading the hot job over task keys), then per
    job, where at most one row per task remains.
    """
    secs = sample_seconds()
    per_task = (
        distinct_samples_by_task(tu)
        .groupBy(*TASK_KEY)
        .agg(
            F.sum(F.col("cpu_rate") * secs).alias("cpu_seconds"),
            F.sum(F.col("canonical_memory_usage") * secs).alias("memory_seconds"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
        )
    )
    return per_task.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.sum("cpu_seconds").alias("cpu_seconds"),
        F.sum("memory_seconds").alias("memory_seconds"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )


def job_request_efficiency(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per job: length-weighted CPU used against CPU requested while running.

    A task's request is its largest CPU request; its running time is the
    span of its distinct usage samples (first start to last end). Requested
    CPU seconds = request × running time, summed over the job's tasks that
    have both; efficiency = used / requested, NULL when nothing was
    requested.
    """
    secs = sample_seconds()
    used = (
        distinct_samples_by_task(tu)
        .groupBy(*TASK_KEY)
        .agg(
            F.sum(F.col("cpu_rate") * secs).alias("cpu_seconds"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
        )
    )
    requested = (
        te.where(not_null(*TASK_KEY, "cpu_request"))
        .groupBy(*TASK_KEY)
        .agg(F.max("cpu_request").alias("cpu_request"))
    )
    span = F.greatest(F.col("last_end") - F.col("first_start"), F.lit(0)).cast("double") / F.lit(
        1_000_000.0
    )
    per_task = used.join(requested, TASK_KEY, "inner").select(
        "job_id", "cpu_seconds", (F.col("cpu_request") * span).alias("requested")
    )
    return (
        per_task.groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.coalesce(F.sum("cpu_seconds"), F.lit(0.0)).alias("cpu_seconds"),
            F.sum("requested").alias("requested_cpu_seconds"),
        )
        .withColumn("efficiency", ratio("cpu_seconds", "requested_cpu_seconds"))
    )


def job_users(je: DataFrame) -> DataFrame:
    """A job's user: its smallest non-NULL user name (byte order)."""
    return (
        je.where(not_null("job_id", "user_name"))
        .groupBy("job_id")
        .agg(F.min("user_name").alias("user_name"))
    )


def user_usage_summary(je: DataFrame, tu: DataFrame) -> DataFrame:
    """Per user: number of jobs and their total length-weighted CPU."""
    job_cpu = task_cpu_seconds(tu).groupBy("job_id").agg(F.sum("cpu_seconds").alias("cpu"))
    return (
        job_users(je)
        .join(job_cpu, "job_id", "left")
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.sum(F.coalesce(F.col("cpu"), F.lit(0.0))).alias("cpu_seconds"),
        )
    )


def _top(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based rank.

    The sort-and-limit runs as a distributed top-k (each partition keeps
    ``n`` rows); only those ``n`` rows are ranked.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_users_by_cpu(je: DataFrame, tu: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users whose jobs consumed the most length-weighted CPU."""
    order = [F.col("cpu_seconds").desc(), F.col("user_name").asc()]
    return _top(user_usage_summary(je, tu), order, n).select(
        "rank", "user_name", "n_jobs", "cpu_seconds"
    )


def top_jobs_by_usage_rows(tu: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` jobs with the most usage samples, ties by smaller job id."""
    counts = (
        tu.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    order = [F.col("n_rows").desc(), F.col("job_id").asc()]
    return _top(counts, order, n).select("rank", "job_id", "n_rows")


# --------------------------------------------------------------------------
# Volume and load over time


def cpu_per_window(tu: DataFrame) -> DataFrame:
    """Total CPU rate per exact (start, end) measurement window."""
    return (
        tu.where(F.col("cpu_rate").isNotNull())
        .groupBy("start_time", "end_time")
        .agg(F.sum("cpu_rate").alias("total_cpu_rate"))
        .orderBy("start_time", "end_time")
    )


def usage_row_count(tu: DataFrame) -> DataFrame:
    """All usage samples, unfiltered."""
    return tu.agg(F.count(F.lit(1)).alias("n_rows"))


def usage_rows_per_machine(tu: DataFrame) -> DataFrame:
    """Samples per machine; NULL machine is a group of its own."""
    return tu.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_rows"))


def usage_rows_per_task(tu: DataFrame) -> DataFrame:
    """Samples per task; the result stays distributed."""
    return tu.groupBy(*TASK_KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def _day(c: str):
    return F.floor(F.col(c) / F.lit(schemas.DAY_US)).cast("long")


def daily_cluster_summary(
    spark: SparkSession, je: DataFrame, te: DataFrame, tu: DataFrame, n_days: int = 30
) -> DataFrame:
    """One row per trace day: submissions, evictions and CPU seconds.

    Days with nothing get zeros. Each input is reduced to one row per day
    before the three small results are joined to the day range.
    """
    days = spark.range(n_days).select(F.col("id").alias("day"))
    jobs = (
        je.where((F.col("event_type") == schemas.SUBMIT) & real_time("event_time"))
        .where(F.col("job_id").isNotNull())
        .select(_day("event_time").alias("day"), "job_id")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("jobs_submitted"))
    )
    tasks = (
        te.where(real_time("event_time"))
        .groupBy(_day("event_time").alias("day"))
        .agg(
            F.count_if(F.col("event_type") == schemas.SUBMIT).alias("tasks_submitted"),
            F.count_if(F.col("event_type") == schemas.EVICT).alias("evictions"),
        )
    )
    cpu = (
        tu.where(
            F.col("cpu_rate").isNotNull()
            & real_time("start_time")
            & (F.col("end_time") > F.col("start_time"))
        )
        .distinct()
        .groupBy(_day("start_time").alias("day"))
        .agg(F.sum(F.col("cpu_rate") * sample_seconds()).alias("cpu_seconds"))
    )
    return (
        days.join(jobs, "day", "left")
        .join(tasks, "day", "left")
        .join(cpu, "day", "left")
        .select(
            "day",
            F.coalesce("jobs_submitted", F.lit(0)).cast("long").alias("jobs_submitted"),
            F.coalesce("tasks_submitted", F.lit(0)).cast("long").alias("tasks_submitted"),
            F.coalesce("evictions", F.lit(0)).cast("long").alias("evictions"),
            F.coalesce("cpu_seconds", F.lit(0.0)).alias("cpu_seconds"),
        )
        .orderBy("day")
    )


def usage_row_sample(tu: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample: each row kept independently with ``fraction``.

    Repeatable for a given seed and input partitioning.
    """
    return tu.sample(withReplacement=False, fraction=fraction, seed=seed)


def usage_row_sample_by_place(tu: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of a table read from Parquet files, the same for a seed however the files are split.

    A row is kept by a hash of the seed, its file and its place in the file, so
    repeated rows are kept independently.
    """
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return tu.where(F.pmod(drawn, F.lit(1 << 32)) < int(fraction * (1 << 32)))


# --------------------------------------------------------------------------
# Approximate aggregates: mergeable sketches, no distinct shuffle


def approx_distinct_tasks_per_machine(tu: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimate of the distinct tasks seen on each machine.

    Sketches merge map-side, so a machine's shuffle volume is one sketch per
    partition, whatever the number of samples.
    """
    sketch = F.hll_sketch_agg(task_label(), lg_k)
    return (
        tu.where(not_null("machine_id", "job_id", "task_index"))
        .groupBy("machine_id")
        .agg(F.hll_sketch_estimate(sketch).alias("approx_tasks"))
    )


def approx_distinct_users_per_day(te: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimate of distinct users active each trace day."""
    return (
        te.where(F.col("user_name").isNotNull() & real_time("event_time"))
        .groupBy(F.floor(F.col("event_time") / F.lit(schemas.DAY_US)).cast("long").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("approx_users"))
        .orderBy("day")
    )


def approx_cpu_quantiles_by_priority(
    te: DataFrame, tu: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, p90 and p99 of sampled CPU rate per task priority.

    Samples are tagged with their task's highest priority by a join on the
    task key; ``percentile_approx`` keeps mergeable quantile summaries, so
    each priority is pre-aggregated map-side.
    """
    samples = tu.where(not_null("job_id", "task_index", "cpu_rate")).select(
        *TASK_KEY, "cpu_rate"
    )
    q = F.percentile_approx("cpu_rate", [0.5, 0.9, 0.99], accuracy)
    return (
        samples.join(task_priority(te), TASK_KEY, "inner")
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("n_samples"), q.alias("q"))
        .select(
            "priority",
            "n_samples",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("priority")
    )


# --------------------------------------------------------------------------
# Jobs: (spark, root) entry points


def _te(spark, root, fmt):
    return read_table(spark, root, schemas.TASK_EVENTS, fmt)


def _tu(spark, root, fmt):
    return read_table(spark, root, schemas.TASK_USAGE, fmt)


def _je(spark, root, fmt):
    return read_table(spark, root, schemas.JOB_EVENTS, fmt)


def task_requests_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_requests(_te(spark, root, fmt))


def task_consumption_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_consumption(_tu(spark, root, fmt))


def request_vs_usage_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return request_vs_usage(_te(spark, root, fmt), _tu(spark, root, fmt))


def usage_by_request_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return usage_by_request(_te(spark, root, fmt), _tu(spark, root, fmt))


REQUEST_REPORT_SCHEMA = "request double, avg_usage double"


def request_usage_report(
    spark: SparkSession, root: str, out: str, fmt: str = "csv"
) -> DataFrame:
    """Write the memory and CPU rows of :func:`usage_by_request` as two
    one-file CSV reports, ``<out>/memory`` and ``<out>/cpu``, sorted by
    request, and return both read back."""
    rows = usage_by_request(_te(spark, root, fmt), _tu(spark, root, fmt))
    parts = []
    for resource in ("memory", "cpu"):
        path = f"{out.rstrip('/')}/{resource}"
        one = rows.where(F.col("resource") == resource).select("request", "avg_usage")
        write_report(one, path, ["request"])
        back = read_report(spark, path, REQUEST_REPORT_SCHEMA)
        parts.append(back.select(F.lit(resource).alias("resource"), "request", "avg_usage"))
    return parts[0].unionByName(parts[1])


def task_priority_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_priority(_te(spark, root, fmt))


def task_cpu_consumption_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_cpu_consumption(_tu(spark, root, fmt))


def cpu_usage_by_priority_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return cpu_usage_by_priority(_te(spark, root, fmt), _tu(spark, root, fmt))


CPU_BY_PRIORITY_SCHEMA = "priority int, avg_cpu_consumption double"


def cpu_usage_by_priority_report(
    spark: SparkSession, root: str, out: str, fmt: str = "csv"
) -> DataFrame:
    """Write :func:`cpu_usage_by_priority` as a one-file CSV report at
    ``out`` and return it read back."""
    write_report(cpu_usage_by_priority_job(spark, root, fmt), out, ["priority"])
    return read_report(spark, out, CPU_BY_PRIORITY_SCHEMA)


def request_usage_correlation_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return request_usage_correlation(_te(spark, root, fmt), _tu(spark, root, fmt))


def request_usage_ratio_by_class_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return request_usage_ratio_by_class(_te(spark, root, fmt), _tu(spark, root, fmt))


def memory_overrun_tasks_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return memory_overrun_tasks(_te(spark, root, fmt), _tu(spark, root, fmt))


def task_cpu_seconds_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_cpu_seconds(_tu(spark, root, fmt))


def job_resource_totals_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return job_resource_totals(_tu(spark, root, fmt))


def job_request_efficiency_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return job_request_efficiency(_te(spark, root, fmt), _tu(spark, root, fmt))


def user_usage_summary_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return user_usage_summary(_je(spark, root, fmt), _tu(spark, root, fmt))


def top_users_by_cpu_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return top_users_by_cpu(_je(spark, root, fmt), _tu(spark, root, fmt))


def top_jobs_by_usage_rows_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return top_jobs_by_usage_rows(_tu(spark, root, fmt))


def cpu_per_window_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return cpu_per_window(_tu(spark, root, fmt))


def usage_row_count_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return usage_row_count(_tu(spark, root, fmt))


def usage_rows_per_machine_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return usage_rows_per_machine(_tu(spark, root, fmt))


def usage_rows_per_task_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return usage_rows_per_task(_tu(spark, root, fmt))


def daily_cluster_summary_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return daily_cluster_summary(
        spark, _je(spark, root, fmt), _te(spark, root, fmt), _tu(spark, root, fmt)
    )


def usage_row_sample_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One-percent sample; raw CSV has no row index, so there it also depends on how files are split."""
    sample = usage_row_sample_by_place if fmt == "parquet" else usage_row_sample
    return sample(_tu(spark, root, fmt))


def approx_distinct_tasks_per_machine_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return approx_distinct_tasks_per_machine(_tu(spark, root, fmt))


def approx_distinct_users_per_day_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return approx_distinct_users_per_day(_te(spark, root, fmt))


def approx_cpu_quantiles_by_priority_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return approx_cpu_quantiles_by_priority(_te(spark, root, fmt), _tu(spark, root, fmt))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the trace tables as views.

_CORR = (
    "CASE WHEN stddev_pop({x}) = 0 OR stddev_pop({y}) = 0 THEN NULL "
    "ELSE covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"
)

TASK_REQUESTS_SQL = """
SELECT job_id, task_index, max(cpu_request) AS cpu_request, max(memory_request) AS memory_request
FROM task_events
WHERE job_id IS NOT NULL AND task_index IS NOT NULL
  AND cpu_request IS NOT NULL AND memory_request IS NOT NULL
GROUP BY job_id, task_index
"""

TASK_CONSUMPTION_SQL = """
SELECT job_id, task_index, sum(cpu_rate) AS total_cpu_usage,
       sum(canonical_memory_usage) AS total_memory_usage
FROM task_usage
WHERE job_id IS NOT NULL AND task_index IS NOT NULL
  AND cpu_rate IS NOT NULL AND canonical_memory_usage IS NOT NULL
GROUP BY job_id, task_index
"""

REQUEST_VS_USAGE_SQL = f"""
SELECT CAST(r.job_id AS VARCHAR) || '_' || CAST(r.task_index AS VARCHAR) AS task_id,
       r.cpu_request, r.memory_request, c.total_cpu_usage, c.total_memory_usage
FROM ({TASK_REQUESTS_SQL}) r JOIN ({TASK_CONSUMPTION_SQL}) c USING (job_id, task_index)
"""

USAGE_BY_REQUEST_SQL = f"""
SELECT 'memory' AS resource, memory_request AS request, avg(total_memory_usage) AS avg_usage
FROM ({REQUEST_VS_USAGE_SQL}) GROUP BY memory_request
UNION ALL
SELECT 'cpu' AS resource, cpu_request AS request, avg(total_cpu_usage) AS avg_usage
FROM ({REQUEST_VS_USAGE_SQL}) GROUP BY cpu_request
"""

TASK_PRIORITY_SQL = """
SELECT job_id, task_index, max(priority) AS priority
FROM task_events
WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND priority IS NOT NULL
GROUP BY job_id, task_index
"""

TASK_CPU_CONSUMPTION_SQL = """
SELECT job_id, task_index, sum(cpu_rate) AS total_cpu_usage
FROM task_usage
WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND cpu_rate IS NOT NULL
GROUP BY job_id, task_index
"""

CPU_USAGE_BY_PRIORITY_SQL = f"""
SELECT p.priority, avg(c.total_cpu_usage) AS avg_cpu_consumption
FROM ({TASK_PRIORITY_SQL}) p JOIN ({TASK_CPU_CONSUMPTION_SQL}) c USING (job_id, task_index)
GROUP BY p.priority
"""

REQUEST_USAGE_CORRELATION_SQL = f"""
SELECT count(*) AS n_tasks,
       {_CORR.format(x="cpu_request", y="total_cpu_usage")} AS cpu_correlation,
       {_CORR.format(x="memory_request", y="total_memory_usage")} AS memory_correlation
FROM ({REQUEST_VS_USAGE_SQL})
"""

REQUEST_USAGE_RATIO_BY_CLASS_SQL = """
WITH r AS (
  SELECT job_id, task_index, max(scheduling_class) AS scheduling_class,
         max(cpu_request) AS cpu_req, max(memory_request) AS mem_req
  FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL
  GROUP BY job_id, task_index),
u AS (
  SELECT job_id, task_index, avg(cpu_rate) AS cpu_mean, avg(canonical_memory_usage) AS mem_mean
  FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL
  GROUP BY job_id, task_index),
t AS (
  SELECT r.scheduling_class,
         CASE WHEN r.cpu_req > 0 THEN u.cpu_mean / r.cpu_req END AS cpu_ratio,
         CASE WHEN r.mem_req > 0 THEN u.mem_mean / r.mem_req END AS memory_ratio
  FROM r JOIN u USING (job_id, task_index) WHERE r.scheduling_class IS NOT NULL)
SELECT scheduling_class, count(*) AS n_tasks, avg(cpu_ratio) AS mean_cpu_ratio,
       avg(memory_ratio) AS mean_memory_ratio
FROM t WHERE cpu_ratio IS NOT NULL OR memory_ratio IS NOT NULL
GROUP BY scheduling_class
"""

MEMORY_OVERRUN_TASKS_SQL = """
WITH r AS (
  SELECT job_id, task_index, max(memory_request) AS memory_request
  FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL
  GROUP BY job_id, task_index),
p AS (
  SELECT job_id, task_index, max(max_memory_usage) AS peak_memory
  FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL
  GROUP BY job_id, task_index)
SELECT job_id, task_index, r.memory_request, p.peak_memory,
       p.peak_memory / r.memory_request AS overrun_ratio
FROM r JOIN p USING (job_id, task_index)
WHERE r.memory_request > 0 AND p.peak_memory > r.memory_request
"""

_DISTINCT_USAGE = (
    "(SELECT DISTINCT * FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL)"
)
_SECS = "CASE WHEN end_time > start_time THEN (end_time - start_time) / 1000000.0 ELSE 0.0 END"

TASK_CPU_SECONDS_SQL = f"""
SELECT job_id, task_index, sum(cpu_rate * {_SECS}) AS cpu_seconds,
       sum(canonical_memory_usage * {_SECS}) AS memory_seconds, count(*) AS n_samples
FROM {_DISTINCT_USAGE} GROUP BY job_id, task_index
"""

JOB_RESOURCE_TOTALS_SQL = f"""
SELECT job_id, count(DISTINCT task_index) AS n_tasks, sum(cpu_rate * {_SECS}) AS cpu_seconds,
       sum(canonical_memory_usage * {_SECS}) AS memory_seconds,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM {_DISTINCT_USAGE} GROUP BY job_id
"""

USER_USAGE_SUMMARY_SQL = f"""
WITH ju AS (SELECT job_id, min(user_name) AS user_name FROM job_events
            WHERE job_id IS NOT NULL AND user_name IS NOT NULL GROUP BY job_id),
jc AS (SELECT job_id, sum(cpu_seconds) AS cpu FROM ({TASK_CPU_SECONDS_SQL}) GROUP BY job_id)
SELECT user_name, count(*) AS n_jobs, sum(coalesce(cpu, 0.0)) AS cpu_seconds
FROM ju LEFT JOIN jc USING (job_id) GROUP BY user_name
"""

TOP_USERS_BY_CPU_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cpu_seconds DESC, user_name) AS INTEGER) AS rank,
       user_name, n_jobs, cpu_seconds
FROM ({USER_USAGE_SUMMARY_SQL})
ORDER BY cpu_seconds DESC, user_name LIMIT 10
"""

TOP_JOBS_BY_USAGE_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, job_id) AS INTEGER) AS rank, job_id, n_rows
FROM (SELECT job_id, count(*) AS n_rows FROM task_usage WHERE job_id IS NOT NULL GROUP BY job_id)
ORDER BY n_rows DESC, job_id LIMIT 10
"""

CPU_PER_WINDOW_SQL = """
SELECT start_time, end_time, sum(cpu_rate) AS total_cpu_rate
FROM task_usage WHERE cpu_rate IS NOT NULL GROUP BY start_time, end_time
"""

USAGE_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM task_usage"

USAGE_ROWS_PER_MACHINE_SQL = """
SELECT machine_id, count(*) AS n_rows FROM task_usage GROUP BY machine_id
"""

USAGE_ROWS_PER_TASK_SQL = """
SELECT job_id, task_index, count(*) AS n_rows FROM task_usage GROUP BY job_id, task_index
"""

DAILY_CLUSTER_SUMMARY_SQL = f"""
WITH d AS (SELECT range AS day FROM range(30)),
j AS (SELECT event_time // 86400000000 AS day, count(DISTINCT job_id) AS n FROM job_events
      WHERE event_type = 0 AND job_id IS NOT NULL AND event_time IS NOT NULL
        AND event_time <> 9223372036854775807 GROUP BY 1),
t AS (SELECT event_time // 86400000000 AS day,
             count(*) FILTER (WHERE event_type = 0) AS subs,
             count(*) FILTER (WHERE event_type = 2) AS evs
      FROM task_events WHERE event_time IS NOT NULL AND event_time <> 9223372036854775807
      GROUP BY 1),
c AS (SELECT start_time // 86400000000 AS day, sum(cpu_rate * {_SECS}) AS cpu
      FROM (SELECT DISTINCT * FROM task_usage
            WHERE cpu_rate IS NOT NULL AND start_time IS NOT NULL
              AND start_time <> 9223372036854775807 AND end_time > start_time)
      GROUP BY 1)
SELECT d.day, coalesce(j.n, 0) AS jobs_submitted, coalesce(t.subs, 0) AS tasks_submitted,
       coalesce(t.evs, 0) AS evictions, coalesce(c.cpu, 0.0) AS cpu_seconds
FROM d LEFT JOIN j USING (day) LEFT JOIN t USING (day) LEFT JOIN c USING (day)
"""

JOB_REQUEST_EFFICIENCY_SQL = f"""
WITH u AS (SELECT job_id, task_index, sum(cpu_rate * {_SECS}) AS cpu_seconds,
                  min(start_time) AS first_start, max(end_time) AS last_end
           FROM {_DISTINCT_USAGE} GROUP BY 1, 2),
r AS (SELECT job_id, task_index, max(cpu_request) AS cpu_request FROM task_events
      WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND cpu_request IS NOT NULL GROUP BY 1, 2),
t AS (SELECT job_id, cpu_seconds,
             cpu_request * greatest(last_end - first_start, 0) / 1000000.0 AS requested
      FROM u JOIN r USING (job_id, task_index))
SELECT job_id, count(*) AS n_tasks, coalesce(sum(cpu_seconds), 0.0) AS cpu_seconds,
       sum(requested) AS requested_cpu_seconds,
       CASE WHEN sum(requested) = 0 THEN NULL
            ELSE coalesce(sum(cpu_seconds), 0.0) / sum(requested) END AS efficiency
FROM t GROUP BY job_id
"""
