"""Job shape: tasks per job, scheduling classes, priorities and placement.

Distinct counts per job are written as ``distinct`` on (job, member) followed
by a count per job. The first shuffle is keyed by the member too, so a job
holding a large share of all rows is split across reducers; the second one
shuffles at most one partial count per job and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, floor_to, inside_trace, not_null, pearson, percent
from tracelens.operators.components import connected_components
from tracelens.sources import read_table


def tasks_per_job(te: DataFrame) -> DataFrame:
    """Distinct task indexes per job, over all rows and event types.

    A NULL job is a group of its own and a NULL index counts as one task,
    as the raw log may hold both.
    """
    return (
        te.select(*TASK_KEY)
        .distinct()
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("n_tasks"))
    )


def avg_tasks_per_job(te: DataFrame) -> DataFrame:
    """Mean of :func:`tasks_per_job`, exact and rounded half to even."""
    avg = F.avg(F.col("n_tasks").cast("double"))
    return tasks_per_job(te).agg(
        avg.alias("avg_tasks"),
        F.bround(avg, 0).cast("long").alias("avg_tasks_rounded"),
    )


def job_classes(je: DataFrame) -> DataFrame:
    """Each job's distinct scheduling classes from the job event log."""
    return (
        je.where(not_null("job_id", "scheduling_class"))
        .select("job_id", F.col("scheduling_class").alias("job_scheduling_class"))
        .distinct()
    )


def task_class_priorities(te: DataFrame) -> DataFrame:
    """Each job's distinct (task scheduling class, priority) combinations."""
    return (
        te.where(not_null("job_id", "scheduling_class", "priority"))
        .select(
            "job_id",
            F.col("scheduling_class").alias("task_scheduling_class"),
            "priority",
        )
        .distinct()
    )


def job_task_classes(je: DataFrame, te: DataFrame) -> DataFrame:
    """Job classes next to the job's task classes and priorities.

    Both sides are distinct per job (a handful of rows each), so the
    many-to-many equi-join on ``job_id`` yields a small product per job.
    """
    return job_classes(je).join(task_class_priorities(te), "job_id", "inner").select(
        "job_id", "job_scheduling_class", "task_scheduling_class", "priority"
    )


def class_priority_correlation(te: DataFrame) -> DataFrame:
    """Pearson r of task class and priority over distinct job-level triples.

    Each (job, class, priority) weighs once. NULL, never an error, when
    there are fewer than two triples or either variable is constant.
    """
    return task_class_priorities(te).agg(
        pearson("task_scheduling_class", "priority").alias("correlation")
    )


def machines_per_job(te: DataFrame) -> DataFrame:
    """Distinct machines per placed job, over all event types."""
    return (
        te.where(not_null("job_id", "machine_id"))
        .select("job_id", "machine_id")
        .distinct()
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("n_machines"))
    )


def single_machine_job_share(te: DataFrame) -> DataFrame:
    """Percentage of placed jobs whose tasks all ran on one machine."""
    return (
        machines_per_job(te)
        .agg(
            F.count_if(F.col("n_machines") == 1).alias("n_single_machine_jobs"),
            F.count(F.lit(1)).alias("n_jobs"),
        )
        .select(
            "n_single_machine_jobs",
            "n_jobs",
            percent("n_single_machine_jobs", "n_jobs").alias("single_machine_pct"),
        )
    )


def job_size_distribution(te: DataFrame) -> DataFrame:
    """How many jobs have each number of distinct tasks."""
    sizes = (
        te.where(not_null(*TASK_KEY))
        .select(*TASK_KEY)
        .distinct()
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("n_tasks"))
    )
    return (
        sizes.groupBy("n_tasks")
        .agg(F.count(F.lit(1)).alias("n_jobs"))
        .orderBy("n_tasks")
    )


def job_duration(je: DataFrame) -> DataFrame:
    """Per finished job: submission, final event, duration and how it ended.

    Only rows with a real in-trace time count. The final event is the latest
    fail, finish, kill or lost row, the largest type winning a tie.
    """
    t = F.col("event_time")
    typ = F.col("event_type")
    ending = typ.between(schemas.FAIL, schemas.LOST)
    per_job = (
        je.where(not_null("job_id", "event_type") & inside_trace("event_time"))
        .groupBy("job_id")
        .agg(
            F.min(F.when(typ == schemas.SUBMIT, t)).alias("submit_time"),
            F.max(F.when(ending, F.struct(t.alias("t"), typ.alias("k")))).alias("last"),
        )
    )
    return per_job.where(
        F.col("submit_time").isNotNull()
        & F.col("last").isNotNull()
        & (F.col("last.t") >= F.col("submit_time"))
    ).select(
        "job_id",
        "submit_time",
        F.col("last.t").alias("end_time"),
        (F.col("last.t") - F.col("submit_time")).alias("duration_us"),
        F.col("last.k").alias("final_event_type"),
    )


def logical_job_recurrence(je: DataFrame) -> DataFrame:
    """Per logical job name: distinct jobs, distinct users and first submit."""
    t = F.col("event_time")
    return (
        je.where(not_null("logical_job_name", "job_id"))
        .groupBy("logical_job_name")
        .agg(
            F.count_distinct("job_id").alias("n_jobs"),
            F.count_distinct("user_name").alias("n_users"),
            F.min(F.when(F.col("event_type") == schemas.SUBMIT, t)).alias("first_submit"),
        )
    )


def job_machine_components(tu: DataFrame) -> DataFrame:
    """Group jobs that shared a machine in a 5-minute window, transitively.

    Within each (machine, window) every job is linked to the group's
    smallest job: a star with one edge per member, never all pairs. The
    star edges then go through :func:`connected_components`. Every job in
    the input appears, alone in its component when it has no link.
    """
    placed = (
        tu.where(
            not_null("job_id", "machine_id")
            & (F.col("start_time") < F.lit(schemas.AFTER_TRACE))
        )
        .select(
            "job_id", "machine_id", floor_to("start_time", schemas.WINDOW_US).alias("window")
        )
        .distinct()
    )
    # The smallest job per group is a partial aggregate, joined back on the
    # group key, so a crowded (machine, window) never sorts in one task.
    smallest = placed.groupBy("machine_id", "window").agg(F.min("job_id").alias("v"))
    edges = placed.join(smallest, ["machine_id", "window"], "inner").select(
        F.col("job_id").alias("u"), "v"
    )
    nodes = placed.select(F.col("job_id").alias("id"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component", "inner").select(
        F.col("id").alias("job_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )


# --------------------------------------------------------------------------
# Jobs: (spark, root) entry points


def _te(spark, root, fmt):
    return read_table(spark, root, schemas.TASK_EVENTS, fmt)


def _je(spark, root, fmt):
    return read_table(spark, root, schemas.JOB_EVENTS, fmt)


def tasks_per_job_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return tasks_per_job(_te(spark, root, fmt))


def avg_tasks_per_job_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return avg_tasks_per_job(_te(spark, root, fmt))


def job_classes_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return job_classes(_je(spark, root, fmt))


def task_class_priorities_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_class_priorities(_te(spark, root, fmt))


def job_task_classes_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return job_task_classes(_je(spark, root, fmt), _te(spark, root, fmt))


def class_priority_correlation_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return class_priority_correlation(_te(spark, root, fmt))


def machines_per_job_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return machines_per_job(_te(spark, root, fmt))


def single_machine_job_share_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return single_machine_job_share(_te(spark, root, fmt))


def job_size_distribution_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return job_size_distribution(_te(spark, root, fmt))


def job_machine_components_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return job_machine_components(read_table(spark, root, schemas.TASK_USAGE, fmt))


def job_duration_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return job_duration(_je(spark, root, fmt))


def logical_job_recurrence_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return logical_job_recurrence(_je(spark, root, fmt))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the trace tables as views.

TASKS_PER_JOB_SQL = """
SELECT job_id, count(*) AS n_tasks
FROM (SELECT DISTINCT job_id, task_index FROM task_events)
GROUP BY job_id
"""

AVG_TASKS_PER_JOB_SQL = """
SELECT avg(n) AS avg_tasks, CAST(round_even(avg(n), 0) AS BIGINT) AS avg_tasks_rounded
FROM (SELECT job_id, count(*) AS n
      FROM (SELECT DISTINCT job_id, task_index FROM task_events) GROUP BY job_id)
"""

JOB_CLASSES_SQL = """
SELECT DISTINCT job_id, scheduling_class AS job_scheduling_class
FROM job_events WHERE job_id IS NOT NULL AND scheduling_class IS NOT NULL
"""

TASK_CLASS_PRIORITIES_SQL = """
SELECT DISTINCT job_id, scheduling_class AS task_scheduling_class, priority
FROM task_events
WHERE job_id IS NOT NULL AND scheduling_class IS NOT NULL AND priority IS NOT NULL
"""

JOB_TASK_CLASSES_SQL = f"""
SELECT a.job_id, a.job_scheduling_class, b.task_scheduling_class, b.priority
FROM ({JOB_CLASSES_SQL}) a JOIN ({TASK_CLASS_PRIORITIES_SQL}) b USING (job_id)
"""

CLASS_PRIORITY_CORRELATION_SQL = f"""
SELECT CASE WHEN stddev_pop(task_scheduling_class) = 0 OR stddev_pop(priority) = 0 THEN NULL
            ELSE covar_pop(task_scheduling_class, priority)
                 / (stddev_pop(task_scheduling_class) * stddev_pop(priority)) END AS correlation
FROM ({TASK_CLASS_PRIORITIES_SQL})
"""

MACHINES_PER_JOB_SQL = """
SELECT job_id, count(DISTINCT machine_id) AS n_machines
FROM task_events WHERE job_id IS NOT NULL AND machine_id IS NOT NULL
GROUP BY job_id
"""

SINGLE_MACHINE_JOB_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE n_machines = 1) AS n_single_machine_jobs,
       count(*) AS n_jobs,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE n_machines = 1) / count(*) END
         AS single_machine_pct
FROM ({MACHINES_PER_JOB_SQL})
"""

JOB_SIZE_DISTRIBUTION_SQL = """
SELECT n AS n_tasks, count(*) AS n_jobs
FROM (SELECT job_id, count(DISTINCT task_index) AS n FROM task_events
      WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY job_id)
GROUP BY n
"""

JOB_DURATION_SQL = """
WITH b AS (
  SELECT * FROM job_events
  WHERE job_id IS NOT NULL AND event_type IS NOT NULL
    AND event_time > 0 AND event_time < 9223372036854775807),
s AS (SELECT job_id, min(event_time) AS submit_time FROM b WHERE event_type = 0 GROUP BY job_id),
e AS (SELECT job_id, max(event_time) AS end_time FROM b
      WHERE event_type BETWEEN 3 AND 6 GROUP BY job_id)
SELECT s.job_id, s.submit_time, e.end_time, e.end_time - s.submit_time AS duration_us,
       (SELECT max(event_type) FROM b WHERE b.job_id = s.job_id AND b.event_time = e.end_time
          AND b.event_type BETWEEN 3 AND 6) AS final_event_type
FROM s JOIN e USING (job_id)
WHERE e.end_time >= s.submit_time
"""

LOGICAL_JOB_RECURRENCE_SQL = """
SELECT logical_job_name, count(DISTINCT job_id) AS n_jobs, count(DISTINCT user_name) AS n_users,
       min(event_time) FILTER (WHERE event_type = 0) AS first_submit
FROM job_events WHERE logical_job_name IS NOT NULL AND job_id IS NOT NULL
GROUP BY logical_job_name
"""
