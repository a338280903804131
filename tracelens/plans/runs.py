"""Runs of tasks: where and when each attempt ran, how it ended, and what it cost.

The event log is turned into runs with one window per task. Usage samples then
join the runs of their task by time, which says what evictions, failures and
machine outages waste.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, floor_to, not_null, pearson, ratio, real_time
from tracelens.functions.columns import sample_seconds
from tracelens.plans.placement import MACHINE_WINDOW_UTILIZATION_SQL, machine_window_utilization
from tracelens.plans.usage import TASK_PRIORITY_SQL, distinct_samples_by_task, task_priority
from tracelens.sources import read_table

#: Ends of runs that lose their work.
LOST_ENDS = (schemas.EVICT, schemas.FAIL, schemas.LOST)


def run_intervals(te: DataFrame) -> DataFrame:
    """One row per run: task, ``start_time``, ``machine_id``, ``end_time``, ``end_type``, ``next_start``.

    A run starts at each time with a schedule event. It ends at the first end
    event after that, unless the task's next run starts earlier; an end at the
    very start of the next run belongs to the run before. Of several machines or
    end types at one time the largest counts, so neither repeated rows nor their
    order matter.
    """
    is_start = F.col("event_type") == schemas.SCHEDULE
    is_end = F.col("event_type").between(schemas.EVICT, schemas.LOST)
    at_time = (
        te.where(not_null(*TASK_KEY) & real_time("event_time") & (is_start | is_end))
        .groupBy(*TASK_KEY, "event_time")
        .agg(
            F.bool_or(is_start).alias("starts"),
            F.max(F.when(is_start, F.col("machine_id"))).alias("machine_id"),
            F.max(F.when(is_end, F.col("event_type"))).alias("end_type"),
        )
    )
    later = Window.partitionBy(*TASK_KEY).orderBy("event_time").rowsBetween(1, Window.unboundedFollowing)
    end = F.when(F.col("end_type").isNotNull(), F.struct("event_time", "end_type"))
    found = at_time.select(
        *TASK_KEY,
        "starts",
        "machine_id",
        F.col("event_time").alias("start_time"),
        F.min(end).over(later).alias("end"),
        F.min(F.when(F.col("starts"), F.col("event_time"))).over(later).alias("next_start"),
    ).where("starts")
    ended = F.col("next_start").isNull() | (F.col("end.event_time") <= F.col("next_start"))
    return found.select(
        *TASK_KEY,
        "start_time",
        "machine_id",
        F.when(ended, F.col("end.event_time")).alias("end_time"),
        F.when(ended, F.col("end.end_type")).alias("end_type"),
        "next_start",
    )


def _cpu_by_run(runs: DataFrame, tu: DataFrame) -> DataFrame:
    """CPU seconds of the samples that start in each run or before the next one.

    The join has a third key that follows from the other two. Its result is
    therefore not yet grouped by run, and adaptive execution may split a task
    that owns a large share of all samples; sums are formed on both sides of
    the shuffle that follows.
    """
    lane = F.xxhash64(*TASK_KEY)
    samples = distinct_samples_by_task(tu).where(not_null("start_time", "cpu_rate")).select(
        *TASK_KEY, lane.alias("lane"), F.col("start_time").alias("at"), (F.col("cpu_rate") * sample_seconds()).alias("cpu")
    )
    spans = runs.select(*TASK_KEY, lane.alias("lane"), "start_time", "next_start")
    during = (F.col("at") >= F.col("start_time")) & (F.col("next_start").isNull() | (F.col("at") < F.col("next_start")))
    joined = samples.join(spans, [*TASK_KEY, "lane"]).where(during)
    return joined.groupBy(*TASK_KEY, "start_time").agg(F.sum("cpu").alias("cpu"))


def task_runs(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Every run with the CPU seconds of its distinct usage samples, 0 if it has none."""
    runs = run_intervals(te)
    return runs.join(_cpu_by_run(runs, tu), [*TASK_KEY, "start_time"], "left").select(
        *TASK_KEY, "start_time", "machine_id", "end_time", "end_type", F.coalesce("cpu", F.lit(0.0)).alias("cpu_seconds")
    )


def lost_work_by_priority(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per task priority: runs, and CPU seconds, that ended in eviction, failure or loss."""
    lost = F.coalesce(F.col("end_type").isin(*LOST_ENDS), F.lit(False))
    totals = (
        task_runs(te, tu)
        .join(task_priority(te), TASK_KEY, "left")
        .groupBy("priority")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_if(lost).alias("n_lost_runs"),
            F.sum("cpu_seconds").alias("cpu_seconds"),
            F.sum(F.when(lost, F.col("cpu_seconds")).otherwise(0.0)).alias("lost_cpu_seconds"),
        )
    )
    return totals.withColumn("lost_share", ratio("lost_cpu_seconds", "cpu_seconds"))


def machine_outages(me: DataFrame) -> DataFrame:
    """Each removal of a machine (``down_time``) and its next addition at or after it (``up_time``)."""
    at_time = (
        me.where(F.col("machine_id").isNotNull() & real_time("event_time"))
        .groupBy("machine_id", "event_time")
        .agg(
            F.bool_or(F.col("event_type") == schemas.MACHINE_REMOVE).alias("down"),
            F.max(F.when(F.col("event_type") == schemas.MACHINE_ADD, F.col("event_time"))).alias("up"),
        )
    )
    from_here = Window.partitionBy("machine_id").orderBy("event_time").rowsBetween(0, Window.unboundedFollowing)
    found = at_time.withColumn("up_time", F.min("up").over(from_here)).where("down")
    return found.select("machine_id", F.col("event_time").alias("down_time"), "up_time")


def outage_impact(me: DataFrame, te: DataFrame) -> DataFrame:
    """Per machine outage: runs in progress, how many it stopped, and how long those took to run again.

    A run is looked up by the days on which it was in progress while its machine
    had outages, so it meets only outages of those days.
    """
    outages = machine_outages(me)
    day = schemas.DAY_US
    # One row per machine; most runs end here, outside their machine's outages.
    spans = outages.groupBy(F.col("machine_id").alias("machine")).agg(F.min("down_time").alias("first"), F.max("down_time").alias("last"))
    until = F.coalesce("end_time", "next_start", "last")
    running = (
        run_intervals(te)
        .join(spans, F.col("machine_id") == F.col("machine"))
        .withColumn("until", F.least(until, "last"))
        .withColumn("since", F.greatest("start_time", "first"))
        .where("until >= since")
        .select("machine", "start_time", "until", "end_time", "next_start", F.explode(F.sequence(F.expr(f"since div {day}"), F.expr(f"until div {day}"))).alias("day"))
    )
    hit = (
        outages.withColumn("day", F.expr(f"down_time div {day}"))
        .join(running.withColumnRenamed("machine", "machine_id"), ["machine_id", "day"])
        .where("start_time < down_time AND until >= down_time")
    )
    stopped = F.col("end_time").isNotNull() & (F.col("up_time").isNull() | (F.col("end_time") <= F.col("up_time")))
    restarted = stopped & F.col("next_start").isNotNull()
    impact = hit.groupBy("machine_id", "down_time").agg(
        F.count(F.lit(1)).alias("running"),
        F.count_if(stopped).alias("stopped"),
        F.count_if(restarted).alias("restarted"),
        F.avg(F.when(restarted, F.col("next_start") - F.col("end_time"))).alias("avg_restart_us"),
    )
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(f"n_{c}") for c in ("running", "stopped", "restarted")]
    return outages.join(impact, ["machine_id", "down_time"], "left").select("machine_id", "down_time", "up_time", *counts, "avg_restart_us")


def eviction_load_relation(te: DataFrame, tu: DataFrame, me: DataFrame) -> DataFrame:
    """Whether machines evict tasks when they are busy: utilization of windows with and without evictions."""
    windows = machine_window_utilization(tu, me).where("utilization IS NOT NULL").select("machine_id", "window_start", "utilization")
    evictions = (
        te.where(F.col("event_type") == schemas.EVICT)
        .select("machine_id", *TASK_KEY, "event_time")
        .distinct()
        .groupBy("machine_id", floor_to("event_time", schemas.WINDOW_US).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A full join keeps the evictions that fall into no window.
    both = windows.join(evictions, ["machine_id", "window_start"], "full")
    known, n = F.col("utilization").isNotNull(), F.coalesce("n", F.lit(0))
    zero = F.lit(0).cast("bigint")
    return both.agg(
        F.count_if(known).alias("n_windows"),
        F.count_if(known & (n > 0)).alias("n_eviction_windows"),
        F.coalesce(F.sum(F.when(known, n)), zero).alias("n_evictions"),
        F.coalesce(F.sum(F.when(~known, n)), zero).alias("n_unmatched"),
        F.avg(F.when(n > 0, F.col("utilization"))).alias("avg_utilization_evicting"),
        F.avg(F.when(n == 0, F.col("utilization"))).alias("avg_utilization_other"),
        pearson(F.col("utilization"), F.when(known, n)).alias("correlation"),
    )


def user_peak_demand(te: DataFrame) -> DataFrame:
    """Per user: the most runs in progress at one moment, when that was first, and the most CPU and memory requested.

    A user's runs are added up hour by hour, and within each hour from the
    total before it, so that a user who owns a large share of all runs is
    spread over many tasks. Requests are exact decimals: what a run adds at its
    start is gone at its end.
    """
    amounts = ("tasks", "cpu", "memory")
    exact = "decimal(38,18)"
    facts = te.where(not_null(*TASK_KEY)).groupBy(*TASK_KEY).agg(
        F.min("user_name").alias("user_name"),
        F.lit(1).cast(exact).alias("tasks"),
        *[F.coalesce(F.max(f"{a}_request"), F.lit(0.0)).cast(exact).alias(a) for a in amounts[1:]],
    )
    runs = run_intervals(te).withColumn("until", F.coalesce("end_time", "next_start")).join(facts.where("user_name IS NOT NULL"), TASK_KEY)
    start = F.struct(F.col("start_time").alias("at"), *amounts)
    end = F.struct(F.col("until").alias("at"), *[(-F.col(a)).alias(a) for a in amounts])
    changes = runs.select("user_name", F.inline(F.array(start, end))).where("at IS NOT NULL")
    changes = changes.groupBy("user_name", "at", F.expr(f"at div {schemas.HOUR_US}").alias("hour")).agg(*[F.sum(a).cast(exact).alias(a) for a in amounts])

    earlier = Window.partitionBy("user_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("user_name", "hour").agg(*[F.sum(a).alias(a) for a in amounts])
    before = hours.select("user_name", "hour", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"{a}_before") for a in amounts])
    upto = Window.partitionBy("user_name", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = changes.select("user_name", "hour", "at", *[F.sum(a).over(upto).alias(a) for a in amounts])
    totals = within.join(before, ["user_name", "hour"]).select("user_name", "at", *[(F.col(a) + F.col(f"{a}_before")).alias(a) for a in amounts])
    most = F.max(F.struct("tasks", (-F.col("at")).alias("earliest")))
    return totals.groupBy("user_name").agg(
        most["tasks"].cast("bigint").alias("peak_tasks"),
        (-most["earliest"]).alias("peak_time"),
        *[F.max(a).cast("double").alias(f"peak_{a}_request") for a in amounts[1:]],
    )


def task_runs_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return task_runs(read_table(spark, root, schemas.TASK_EVENTS, fmt), read_table(spark, root, schemas.TASK_USAGE, fmt))


def lost_work_by_priority_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return lost_work_by_priority(read_table(spark, root, schemas.TASK_EVENTS, fmt), read_table(spark, root, schemas.TASK_USAGE, fmt))


def outage_impact_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return outage_impact(read_table(spark, root, schemas.MACHINE_EVENTS, fmt), read_table(spark, root, schemas.TASK_EVENTS, fmt))


def user_peak_demand_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return user_peak_demand(read_table(spark, root, schemas.TASK_EVENTS, fmt))


def eviction_load_relation_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    tables = (schemas.TASK_EVENTS, schemas.TASK_USAGE, schemas.MACHINE_EVENTS)
    return eviction_load_relation(*[read_table(spark, root, t, fmt) for t in tables])


# --------------------------------------------------------------------------
# The same results as SQL

RUNS_SQL = """
e AS (SELECT * FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL
      AND event_time IS NOT NULL AND event_time <> 9223372036854775807),
s AS (SELECT job_id, task_index, event_time AS start_time, max(machine_id) AS machine_id
      FROM e WHERE event_type = 1 GROUP BY ALL),
n AS (SELECT *, lead(start_time) OVER (PARTITION BY job_id, task_index ORDER BY start_time) AS next_start FROM s),
x AS (SELECT n.job_id, n.task_index, n.start_time, min(e.event_time) AS end_time
      FROM n JOIN e ON n.job_id = e.job_id AND n.task_index = e.task_index AND e.event_type BETWEEN 2 AND 6
       AND e.event_time > n.start_time AND (n.next_start IS NULL OR e.event_time <= n.next_start) GROUP BY ALL),
runs AS (SELECT n.job_id, n.task_index, n.start_time, n.machine_id, x.end_time, n.next_start,
                (SELECT max(event_type) FROM e WHERE e.job_id = n.job_id AND e.task_index = n.task_index
                 AND e.event_time = x.end_time AND e.event_type BETWEEN 2 AND 6) AS end_type
         FROM n LEFT JOIN x ON n.job_id = x.job_id AND n.task_index = x.task_index AND n.start_time = x.start_time)
"""

TASK_RUNS_SQL = f"""
WITH {RUNS_SQL},
u AS (SELECT DISTINCT * FROM task_usage),
c AS (SELECT r.job_id, r.task_index, r.start_time,
             sum(u.cpu_rate * CASE WHEN u.end_time > u.start_time THEN (u.end_time - u.start_time) / 1000000.0 ELSE 0 END) AS cpu
      FROM runs r JOIN u ON r.job_id = u.job_id AND r.task_index = u.task_index AND u.start_time >= r.start_time
       AND (r.next_start IS NULL OR u.start_time < r.next_start) GROUP BY ALL)
SELECT r.job_id, r.task_index, r.start_time, r.machine_id, r.end_time, r.end_type, coalesce(c.cpu, 0.0) AS cpu_seconds
FROM runs r LEFT JOIN c ON r.job_id = c.job_id AND r.task_index = c.task_index AND r.start_time = c.start_time
"""

LOST_WORK_BY_PRIORITY_SQL = f"""
SELECT priority, count(*) AS n_runs, count(*) FILTER (end_type IN (2, 3, 6)) AS n_lost_runs,
       sum(cpu_seconds) AS cpu_seconds, coalesce(sum(cpu_seconds) FILTER (end_type IN (2, 3, 6)), 0.0) AS lost_cpu_seconds,
       CASE WHEN sum(cpu_seconds) > 0 THEN coalesce(sum(cpu_seconds) FILTER (end_type IN (2, 3, 6)), 0.0) / sum(cpu_seconds) END AS lost_share
FROM ({TASK_RUNS_SQL}) LEFT JOIN ({TASK_PRIORITY_SQL}) USING (job_id, task_index) GROUP BY priority
"""

OUTAGE_IMPACT_SQL = f"""
WITH {RUNS_SQL},
m AS (SELECT * FROM machine_events WHERE machine_id IS NOT NULL AND event_time IS NOT NULL AND event_time <> 9223372036854775807),
o AS (SELECT DISTINCT machine_id, event_time AS down_time,
             (SELECT min(a.event_time) FROM m a WHERE a.machine_id = m.machine_id AND a.event_type = 0 AND a.event_time >= m.event_time) AS up_time
      FROM m WHERE event_type = 1),
h AS (SELECT o.*, r.start_time, r.end_time, r.next_start,
             r.end_time IS NOT NULL AND (o.up_time IS NULL OR r.end_time <= o.up_time) AS stopped
      FROM o LEFT JOIN runs r ON r.machine_id = o.machine_id AND r.start_time < o.down_time
       AND (r.next_start IS NULL OR r.next_start >= o.down_time) AND (r.end_time IS NULL OR r.end_time >= o.down_time))
SELECT machine_id, down_time, up_time, count(start_time) AS n_running, count(*) FILTER (stopped) AS n_stopped,
       count(*) FILTER (stopped AND next_start IS NOT NULL) AS n_restarted,
       avg(next_start - end_time) FILTER (stopped) AS avg_restart_us
FROM h GROUP BY ALL
"""

EVICTION_LOAD_RELATION_SQL = f"""
WITH w AS (SELECT * FROM ({MACHINE_WINDOW_UTILIZATION_SQL}) WHERE utilization IS NOT NULL),
v AS (SELECT DISTINCT machine_id, job_id, task_index, event_time FROM task_events WHERE event_type = 2),
c AS (SELECT w.machine_id, w.window_start, any_value(w.utilization) AS u, count(v.event_time) AS n
      FROM w LEFT JOIN v ON v.machine_id = w.machine_id AND v.event_time >= w.window_start AND v.event_time < w.window_start + 300000000
      GROUP BY ALL)
SELECT count(*) AS n_windows, count(*) FILTER (n > 0) AS n_eviction_windows, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_evictions,
       CAST((SELECT count(*) FROM v) - coalesce(sum(n), 0) AS BIGINT) AS n_unmatched,
       avg(u) FILTER (n > 0) AS avg_utilization_evicting, avg(u) FILTER (n = 0) AS avg_utilization_other,
       CASE WHEN stddev_pop(u) > 0 AND stddev_pop(n) > 0 THEN covar_pop(u, n) / (stddev_pop(u) * stddev_pop(n)) END AS correlation
FROM c
"""

USER_PEAK_DEMAND_SQL = f"""
WITH {RUNS_SQL},
f AS (SELECT job_id, task_index, min(user_name) AS user_name, coalesce(max(cpu_request), 0) AS cpu, coalesce(max(memory_request), 0) AS memory
      FROM task_events GROUP BY ALL),
r AS (SELECT *, coalesce(end_time, next_start, 9223372036854775807) AS until FROM runs JOIN f USING (job_id, task_index) WHERE user_name IS NOT NULL),
m AS (SELECT a.user_name, a.start_time AS t, count(*) AS n, sum(b.cpu) AS cpu, sum(b.memory) AS memory
      FROM (SELECT DISTINCT user_name, start_time FROM r) a
      JOIN r b ON b.user_name = a.user_name AND b.start_time <= a.start_time AND b.until > a.start_time GROUP BY ALL)
SELECT user_name, max(n) AS peak_tasks, arg_max(t, (n, -t)) AS peak_time, max(cpu) AS peak_cpu_request, max(memory) AS peak_memory_request
FROM m GROUP BY user_name
"""
