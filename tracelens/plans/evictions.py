"""Task events: priorities, evictions, outcomes and task life cycles.

Each analysis takes the ``task_events`` DataFrame and returns a lazy
DataFrame. Counting analyses aggregate in one pass with conditional counts, so
Spark pre-aggregates map-side and shuffles one row per key per partition.
Distinct-task counts first reduce to one row per (group, task): the shuffle
key then includes the task, which spreads a job that owns a large share of
the log across many reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, floor_to, inside_trace, not_null, ratio, real_time
from tracelens.sources import read_table


def _type():
    return F.col("event_type")


def _task_events(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    return read_table(spark, root, schemas.TASK_EVENTS, fmt)


# --------------------------------------------------------------------------
# Events and evictions per priority


def events_per_priority(te: DataFrame) -> DataFrame:
    """Rows per priority; every event counts, repeated rows included."""
    return (
        te.where(not_null("event_type", "priority"))
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .orderBy("priority")
    )


def evictions_per_priority(te: DataFrame) -> DataFrame:
    """Eviction rows per priority; a task evicted twice counts twice."""
    return (
        te.where((_type() == schemas.EVICT) & F.col("priority").isNotNull())
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("n_evictions"))
        .orderBy("priority")
    )


def eviction_probability(te: DataFrame, per: str = "event", keep_zero: bool = False) -> DataFrame:
    """Eviction probability at each priority.

    ``per="event"`` (the original study's definition): eviction rows per
    task event row, both counts from one aggregate over one scan.
    ``per="task"``: share of distinct tasks seen at a priority that were
    evicted at it (see :func:`task_eviction_share`). Priorities without an
    eviction are left out unless ``keep_zero``.
    """
    if per == "task":
        shares = task_eviction_share(te)
        if not keep_zero:
            shares = shares.where(F.col("n_evicted") > 0)
        return shares.select(
            "priority", F.col("eviction_share").alias("eviction_probability")
        ).orderBy("priority")
    if per != "event":
        raise ValueError(f"unknown eviction probability basis {per!r}")
    counts = (
        te.where(not_null("event_type", "priority"))
        .groupBy("priority")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(_type() == schemas.EVICT).alias("n_evictions"),
        )
    )
    if not keep_zero:
        counts = counts.where(F.col("n_evictions") > 0)
    return counts.select(
        "priority", ratio("n_evictions", "n_events").alias("eviction_probability")
    ).orderBy("priority")


def task_eviction_share(te: DataFrame) -> DataFrame:
    """Share of distinct tasks seen at a priority that were evicted at it.

    Zero shares are kept. A task whose priority changed counts under each.
    """
    per_task = (
        te.where(not_null("job_id", "task_index", "event_type", "priority"))
        .groupBy("priority", *TASK_KEY)
        .agg(F.max((_type() == schemas.EVICT).cast("int")).alias("evicted"))
    )
    return (
        per_task.groupBy("priority")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.sum("evicted").cast("long").alias("n_evicted"),
        )
        .select(
            "priority",
            "n_tasks",
            "n_evicted",
            ratio("n_evicted", "n_tasks").alias("eviction_share"),
        )
        .orderBy("priority")
    )


def task_outcome_by_priority(te: DataFrame) -> DataFrame:
    """Distinct tasks and events per (priority, outcome) for evict..lost."""
    per_task = (
        te.where(
            not_null("job_id", "task_index", "priority")
            & _type().between(schemas.EVICT, schemas.LOST)
        )
        .groupBy("priority", "event_type", *TASK_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_task.groupBy("priority", "event_type")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.sum("rows").cast("long").alias("n_events"),
        )
        .orderBy("priority", "event_type")
    )


def evictions_per_machine(te: DataFrame) -> DataFrame:
    """Per machine: distinct tasks scheduled there and distinct evictions.

    An eviction is a distinct (task, time) among the machine's evict rows.
    Only machines with at least one schedule row appear.
    """
    base = te.where(not_null("machine_id", "job_id", "task_index"))
    marks = base.where(_type().isin(schemas.SCHEDULE, schemas.EVICT)).select(
        "machine_id",
        "job_id",
        "task_index",
        F.col("event_type").alias("kind"),
        F.when(_type() == schemas.EVICT, F.col("event_time")).alias("at"),
    )
    counts = (
        marks.distinct()
        .groupBy("machine_id")
        .agg(
            F.count_if(F.col("kind") == schemas.SCHEDULE).alias("n_scheduled"),
            F.count_if(F.col("kind") == schemas.EVICT).alias("n_evictions"),
        )
    )
    return counts.where(F.col("n_scheduled") > 0).select(
        "machine_id",
        "n_scheduled",
        "n_evictions",
        ratio("n_evictions", "n_scheduled").alias("eviction_rate"),
    )


def eviction_events(te: DataFrame) -> DataFrame:
    """Every eviction row that carries a CPU request, all columns unchanged."""
    return te.where((_type() == schemas.EVICT) & F.col("cpu_request").isNotNull()).select(
        *schemas.column_names(schemas.TASK_EVENTS)
    )


def hourly_event_counts(te: DataFrame) -> DataFrame:
    """Task events of each type per trace hour, repeated rows included."""
    return (
        te.where(_type().isNotNull() & real_time("event_time"))
        .groupBy(floor_to("event_time", schemas.HOUR_US).alias("hour_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .orderBy("hour_start", "event_type")
    )


def user_eviction_exposure(te: DataFrame) -> DataFrame:
    """Per user: scheduled tasks, how many were ever evicted, and their
    priorities.

    A task belongs to its smallest non-NULL user name; it counts when it has
    a schedule row. ``mean_priority`` averages each such task's highest
    priority. Tasks reduce to one row each before the per-user aggregate, so
    a user owning a large share of the log is pre-aggregated map-side.
    """
    per_task = (
        te.where(not_null(*TASK_KEY, "event_type"))
        .groupBy(*TASK_KEY)
        .agg(
            F.min("user_name").alias("user_name"),
            F.max((_type() == schemas.SCHEDULE).cast("int")).alias("scheduled"),
            F.max((_type() == schemas.EVICT).cast("int")).alias("evicted"),
            F.max("priority").alias("priority"),
        )
        .where((F.col("scheduled") == 1) & F.col("user_name").isNotNull())
    )
    return (
        per_task.groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("n_scheduled_tasks"),
            F.sum("evicted").cast("long").alias("n_evicted_tasks"),
            F.avg("priority").alias("mean_priority"),
        )
        .withColumn("eviction_share", ratio("n_evicted_tasks", "n_scheduled_tasks"))
    )


# --------------------------------------------------------------------------
# Task life cycles


def task_attempts(te: DataFrame) -> DataFrame:
    """Per task: distinct submission, eviction and failure times, and machines."""
    t = F.col("event_time")
    return (
        te.where(not_null("job_id", "task_index", "event_type"))
        .groupBy(*TASK_KEY)
        .agg(
            F.count_distinct(F.when(_type() == schemas.SUBMIT, t)).alias("n_submissions"),
            F.count_distinct(F.when(_type() == schemas.EVICT, t)).alias("n_evictions"),
            F.count_distinct(F.when(_type() == schemas.FAIL, t)).alias("n_failures"),
            F.count_distinct("machine_id").alias("n_machines"),
        )
    )


def task_final_state(te: DataFrame) -> DataFrame:
    """Each task's last event: its time, its type (largest at a tie) and count.

    The after-the-trace time counts as the largest time.
    """
    agg = (
        te.where(not_null("job_id", "task_index", "event_type", "event_time"))
        .groupBy(*TASK_KEY)
        .agg(
            F.max(F.struct("event_time", "event_type")).alias("last"),
            F.count(F.lit(1)).alias("n_events"),
        )
    )
    return agg.select(
        *TASK_KEY,
        F.col("last.event_time").alias("final_time"),
        F.col("last.event_type").alias("final_event_type"),
        "n_events",
    )


def task_scheduling_delay(te: DataFrame) -> DataFrame:
    """Per task: first submission and the first scheduling at or after it.

    Rows before or after the trace (times 0 and 2^63 - 1) have no real time
    and are ignored. The per-task first submission is joined back to the
    schedule rows on the task key, a one-to-many equi-join.
    """
    base = te.where(not_null("job_id", "task_index") & inside_trace("event_time"))
    submits = (
        base.where(_type() == schemas.SUBMIT)
        .groupBy(*TASK_KEY)
        .agg(F.min("event_time").alias("submit_time"))
    )
    schedules = base.where(_type() == schemas.SCHEDULE).select(
        *TASK_KEY, F.col("event_time").alias("schedule_time")
    )
    return (
        submits.join(schedules, TASK_KEY, "inner")
        .where(F.col("schedule_time") >= F.col("submit_time"))
        .groupBy(*TASK_KEY, "submit_time")
        .agg(F.min("schedule_time").alias("schedule_time"))
        .select(
            *TASK_KEY,
            "submit_time",
            "schedule_time",
            (F.col("schedule_time") - F.col("submit_time")).alias("delay_us"),
        )
    )


def task_resubmission_gap(te: DataFrame) -> DataFrame:
    """For each eviction or failure of a task, the time to its next
    submission at or after it.

    Repeated rows count once. A range frame over the task's own timeline
    finds the next submission; ``resubmit_time`` and ``gap_us`` are NULL when
    the task was never submitted again.
    """
    events = (
        te.where(not_null(*TASK_KEY, "event_type") & inside_trace("event_time"))
        .select(*TASK_KEY, "event_time", "event_type")
        .distinct()
    )
    ahead = (
        Window.partitionBy(*TASK_KEY)
        .orderBy("event_time")
        .rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    nxt = F.min(F.when(_type() == schemas.SUBMIT, F.col("event_time"))).over(ahead)
    return (
        events.withColumn("resubmit_time", nxt)
        .where(_type().isin(schemas.EVICT, schemas.FAIL))
        .select(
            *TASK_KEY,
            "event_time",
            "event_type",
            "resubmit_time",
            (F.col("resubmit_time") - F.col("event_time")).alias("gap_us"),
        )
    )


# Last hour start not after the trace end, as for the hourly machine views.
_LAST_HOUR = schemas.TRACE_END - schemas.TRACE_END % schemas.HOUR_US


def _ceil_hour(c: Column) -> Column:
    up = c + F.lit(schemas.HOUR_US - 1)
    return up - F.pmod(up, F.lit(schemas.HOUR_US))


def _hourly_state_counts(rows: DataFrame, states: tuple[int, ...], groups: list[str]) -> DataFrame:
    """Tasks in one of ``states`` at each trace hour start, per group.

    ``rows`` are distinct task events with the ``groups`` columns. A task's
    state at hour ``h`` is its latest row at or before ``h`` (greatest time,
    then largest type, then largest group values); it counts under that
    row's group values. Each stretch in a wanted state adds +1 at its first
    hour and -1 after its last; a running sum over the trace hours per group
    turns the changes into counts. Hours where a group has none are left out.
    """
    w = Window.partitionBy(*TASK_KEY).orderBy(
        "event_time", "event_type", *[F.col(g).asc_nulls_first() for g in groups]
    )
    stretches = rows.withColumn("_next", F.lead("event_time").over(w)).where(_type().isin(*states))
    end = _LAST_HOUR + schemas.HOUR_US
    start_h = _ceil_hour(F.col("event_time"))
    stop_h = F.least(F.coalesce(_ceil_hour(F.col("_next")), F.lit(end)), F.lit(end))
    spans = stretches.select(*groups, start_h.alias("a"), stop_h.alias("b")).where(
        F.col("b") > F.col("a")
    )
    both_ends = F.explode(
        F.array(
            F.struct(F.col("a").alias("h"), F.lit(1).alias("d")),
            F.struct(F.col("b").alias("h"), F.lit(-1).alias("d")),
        )
    ).alias("x")
    changes = (
        spans.select(*groups, both_ends)
        .select(*groups, F.col("x.h").alias("hour_start"), F.col("x.d").alias("d"))
        .where(F.col("hour_start") < F.lit(end))
        .groupBy(*groups, "hour_start")
        .agg(F.sum("d").alias("d"))
    )
    hours = changes.select(*groups).distinct().select(
        *groups,
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_LAST_HOUR), F.lit(schemas.HOUR_US))).alias(
            "hour_start"
        ),
    )
    # NULL group values form groups of their own: match null-safely.
    ch = changes.select(*[F.col(g).alias(f"_g_{g}") for g in groups], F.col("hour_start").alias("_h"), "d")
    cond = F.col("hour_start") == F.col("_h")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    running = (
        Window.partitionBy(*groups)
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = hours.join(ch, cond, "left").select(
        "hour_start",
        *groups,
        F.sum(F.coalesce("d", F.lit(0))).over(running).cast("long").alias("n"),
    )
    return counts.where(F.col("n") > 0)


def _task_rows(te: DataFrame, *extra: str) -> DataFrame:
    return (
        te.where(not_null(*TASK_KEY, "event_type") & real_time("event_time"))
        .select(*TASK_KEY, "event_time", "event_type", *extra)
        .distinct()
    )


def priority_class_mix_per_hour(te: DataFrame) -> DataFrame:
    """Tasks running at each trace hour start, by priority and scheduling
    class.

    A task runs at hour ``h`` when its latest row at or before ``h``
    (greatest time, then largest type, then largest priority and class) is a
    schedule or an update-running; it counts under that row's priority and
    class.
    """
    rows = _task_rows(te, "priority", "scheduling_class")
    counts = _hourly_state_counts(
        rows, (schemas.SCHEDULE, schemas.UPDATE_RUNNING), ["priority", "scheduling_class"]
    )
    return counts.select("hour_start", "priority", "scheduling_class", F.col("n").alias("n_running"))


def pending_tasks_per_hour(te: DataFrame, tc: DataFrame) -> DataFrame:
    """Tasks waiting to be scheduled at each trace hour start, and how many
    of them carry placement constraints.

    A task is pending at hour ``h`` when its latest row at or before ``h``
    is a submit or an update-pending. A task is constrained when it has any
    row in ``task_constraints``. Hours with no pending task are left out.
    """
    constrained = (
        tc.where(not_null(*TASK_KEY)).select(*TASK_KEY).distinct().withColumn("constrained", F.lit(True))
    )
    rows = (
        _task_rows(te)
        .join(constrained, TASK_KEY, "left")
        .withColumn("constrained", F.coalesce(F.col("constrained"), F.lit(False)))
    )
    counts = _hourly_state_counts(rows, (schemas.SUBMIT, schemas.UPDATE_PENDING), ["constrained"])
    return counts.groupBy("hour_start").agg(
        F.sum("n").alias("n_pending"),
        F.coalesce(F.sum(F.when(F.col("constrained"), F.col("n"))), F.lit(0)).cast("long").alias(
            "n_pending_constrained"
        ),
    )


# --------------------------------------------------------------------------
# Jobs: (spark, root) entry points


def events_per_priority_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return events_per_priority(_task_events(spark, root, fmt))


def evictions_per_priority_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return evictions_per_priority(_task_events(spark, root, fmt))


def eviction_probability_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return eviction_probability(_task_events(spark, root, fmt))


def task_eviction_share_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_eviction_share(_task_events(spark, root, fmt))


def task_outcome_by_priority_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return task_outcome_by_priority(_task_events(spark, root, fmt))


def evictions_per_machine_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return evictions_per_machine(_task_events(spark, root, fmt))


def eviction_events_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return eviction_events(_task_events(spark, root, fmt))


def hourly_event_counts_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return hourly_event_counts(_task_events(spark, root, fmt))


def task_attempts_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_attempts(_task_events(spark, root, fmt))


def task_final_state_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_final_state(_task_events(spark, root, fmt))


def user_eviction_exposure_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return user_eviction_exposure(_task_events(spark, root, fmt))


def priority_class_mix_per_hour_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return priority_class_mix_per_hour(_task_events(spark, root, fmt))


def pending_tasks_per_hour_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return pending_tasks_per_hour(
        _task_events(spark, root, fmt), read_table(spark, root, schemas.TASK_CONSTRAINTS, fmt)
    )


def task_resubmission_gap_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_resubmission_gap(_task_events(spark, root, fmt))


def task_scheduling_delay_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_scheduling_delay(_task_events(spark, root, fmt))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each analysis returns, over
# the trace tables registered as views under their own names.

EVENTS_PER_PRIORITY_SQL = """
SELECT priority, count(*) AS n_events
FROM task_events WHERE event_type IS NOT NULL AND priority IS NOT NULL
GROUP BY priority
"""

EVICTIONS_PER_PRIORITY_SQL = """
SELECT priority, count(*) AS n_evictions
FROM task_events WHERE event_type = 2 AND priority IS NOT NULL
GROUP BY priority
"""

EVICTION_PROBABILITY_SQL = """
SELECT priority,
       count(*) FILTER (WHERE event_type = 2) / count(*) AS eviction_probability
FROM task_events WHERE event_type IS NOT NULL AND priority IS NOT NULL
GROUP BY priority
HAVING count(*) FILTER (WHERE event_type = 2) > 0
"""

TASK_EVICTION_SHARE_SQL = """
WITH t AS (
  SELECT priority, job_id, task_index, max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS ev
  FROM task_events
  WHERE job_id IS NOT NULL AND task_index IS NOT NULL
    AND event_type IS NOT NULL AND priority IS NOT NULL
  GROUP BY priority, job_id, task_index)
SELECT priority, count(*) AS n_tasks, CAST(sum(ev) AS BIGINT) AS n_evicted,
       sum(ev) / count(*) AS eviction_share
FROM t GROUP BY priority
"""

TASK_OUTCOME_BY_PRIORITY_SQL = """
SELECT priority, event_type,
       count(DISTINCT (job_id, task_index)) AS n_tasks, count(*) AS n_events
FROM task_events
WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND priority IS NOT NULL
  AND event_type BETWEEN 2 AND 6
GROUP BY priority, event_type
"""

EVICTIONS_PER_MACHINE_SQL = """
WITH b AS (
  SELECT * FROM task_events
  WHERE machine_id IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL),
s AS (SELECT machine_id, count(DISTINCT (job_id, task_index)) AS n_scheduled
      FROM b WHERE event_type = 1 GROUP BY machine_id),
e AS (SELECT machine_id, count(DISTINCT (job_id, task_index, event_time)) AS n_evictions
      FROM b WHERE event_type = 2 GROUP BY machine_id)
SELECT s.machine_id, s.n_scheduled, coalesce(e.n_evictions, 0) AS n_evictions,
       coalesce(e.n_evictions, 0) / s.n_scheduled AS eviction_rate
FROM s LEFT JOIN e USING (machine_id)
"""

EVICTION_EVENTS_SQL = """
SELECT * FROM task_events WHERE event_type = 2 AND cpu_request IS NOT NULL
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT event_time - event_time % 3600000000 AS hour_start, event_type, count(*) AS n_events
FROM task_events
WHERE event_type IS NOT NULL AND event_time IS NOT NULL AND event_time <> 9223372036854775807
GROUP BY 1, 2
"""

TASK_ATTEMPTS_SQL = """
SELECT job_id, task_index,
       count(DISTINCT event_time) FILTER (WHERE event_type = 0) AS n_submissions,
       count(DISTINCT event_time) FILTER (WHERE event_type = 2) AS n_evictions,
       count(DISTINCT event_time) FILTER (WHERE event_type = 3) AS n_failures,
       count(DISTINCT machine_id) AS n_machines
FROM task_events
WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL
GROUP BY job_id, task_index
"""

TASK_FINAL_STATE_SQL = """
WITH b AS (
  SELECT * FROM task_events
  WHERE job_id IS NOT NULL AND task_index IS NOT NULL
    AND event_type IS NOT NULL AND event_time IS NOT NULL),
m AS (SELECT job_id, task_index, max(event_time) AS final_time, count(*) AS n_events
      FROM b GROUP BY job_id, task_index)
SELECT m.job_id, m.task_index, m.final_time,
       (SELECT max(b.event_type) FROM b
        WHERE b.job_id = m.job_id AND b.task_index = m.task_index
          AND b.event_time = m.final_time) AS final_event_type,
       m.n_events
FROM m
"""

TASK_SCHEDULING_DELAY_SQL = """
WITH b AS (
  SELECT * FROM task_events
  WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_time > 0
    AND event_time < 9223372036854775807),
s AS (SELECT job_id, task_index, min(event_time) AS submit_time
      FROM b WHERE event_type = 0 GROUP BY job_id, task_index)
SELECT s.job_id, s.task_index, s.submit_time, min(b.event_time) AS schedule_time,
       min(b.event_time) - s.submit_time AS delay_us
FROM s JOIN b ON b.job_id = s.job_id AND b.task_index = s.task_index
WHERE b.event_type = 1 AND b.event_time >= s.submit_time
GROUP BY s.job_id, s.task_index, s.submit_time
"""

TASK_RESUBMISSION_GAP_SQL = """
WITH e AS (SELECT DISTINCT job_id, task_index, event_time, event_type FROM task_events
           WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL
             AND event_time > 0 AND event_time < 9223372036854775807)
SELECT a.job_id, a.task_index, a.event_time, a.event_type,
       min(b.event_time) AS resubmit_time, min(b.event_time) - a.event_time AS gap_us
FROM e a LEFT JOIN e b ON b.job_id = a.job_id AND b.task_index = a.task_index
  AND b.event_type = 0 AND b.event_time >= a.event_time
WHERE a.event_type IN (2, 3)
GROUP BY a.job_id, a.task_index, a.event_time, a.event_type
"""

USER_EVICTION_EXPOSURE_SQL = """
WITH t AS (
  SELECT job_id, task_index, min(user_name) AS user_name,
         max(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) AS scheduled,
         max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS evicted,
         max(priority) AS priority
  FROM task_events
  WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL
  GROUP BY 1, 2)
SELECT user_name, count(*) AS n_scheduled_tasks, CAST(sum(evicted) AS BIGINT) AS n_evicted_tasks,
       avg(priority) AS mean_priority, sum(evicted) / count(*) AS eviction_share
FROM t WHERE scheduled = 1 AND user_name IS NOT NULL GROUP BY user_name
"""

# Brute force over every (task, hour) pair: fine for a test oracle.
PRIORITY_CLASS_MIX_PER_HOUR_SQL = """
WITH e AS (SELECT DISTINCT job_id, task_index, event_time, event_type, priority, scheduling_class
           FROM task_events
           WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL
             AND event_time IS NOT NULL AND event_time <> 9223372036854775807),
h AS (SELECT range * 3600000000 AS hour_start FROM range(697)),
s AS (SELECT h.hour_start, e.job_id, e.task_index,
             arg_max((e.event_type, e.priority, e.scheduling_class),
                     (e.event_time, e.event_type, coalesce(e.priority, -1),
                      coalesce(e.scheduling_class, -1))) AS r
      FROM h JOIN e ON e.event_time <= h.hour_start
      GROUP BY 1, 2, 3)
SELECT hour_start, r[2] AS priority, r[3] AS scheduling_class, count(*) AS n_running
FROM s WHERE r[1] IN (1, 8) GROUP BY 1, 2, 3
"""

# Brute force over every (task, hour) pair: fine for a test oracle.
PENDING_TASKS_PER_HOUR_SQL = """
WITH e AS (SELECT DISTINCT job_id, task_index, event_time, event_type FROM task_events
           WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL
             AND event_time IS NOT NULL AND event_time <> 9223372036854775807),
c AS (SELECT DISTINCT job_id, task_index FROM task_constraints
      WHERE job_id IS NOT NULL AND task_index IS NOT NULL),
h AS (SELECT range * 3600000000 AS hour_start FROM range(697)),
s AS (SELECT h.hour_start, e.job_id, e.task_index,
             arg_max(e.event_type, (e.event_time, e.event_type)) AS t
      FROM h JOIN e ON e.event_time <= h.hour_start GROUP BY 1, 2, 3)
SELECT s.hour_start, CAST(count(*) AS BIGINT) AS n_pending,
       CAST(count(c.job_id) AS BIGINT) AS n_pending_constrained
FROM s LEFT JOIN c USING (job_id, task_index)
WHERE s.t IN (0, 7) GROUP BY s.hour_start
"""
