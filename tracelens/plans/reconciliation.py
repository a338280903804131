"""Do the logs of a trace agree? Each log is checked against the others.

A row that disagrees is kept with the name of the check that it fails, once for
every such check, in the table of its log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, not_null, real_time
from tracelens.operators.asof import asof_lookup
from tracelens.plans.runs import RUNS_SQL, run_intervals
from tracelens.sources import read_table

#: Before any time in a trace.
NEVER = -(1 << 63)
#: Per check: whether a row is checked, and whether it then fails.
Checks = dict[str, tuple[Column, Column]]


def usage_with_runs(tu: DataFrame, te: DataFrame, me: DataFrame) -> DataFrame:
    """Usage rows with ``has_task``, their task's latest ``run`` by then, and whether their machine was ``up``."""
    task = F.struct(*TASK_KEY).alias("task")
    run = F.struct("end_time", "machine_id").alias("run")
    runs = run_intervals(te).select(task, F.col("start_time").alias("since"), F.struct(run).alias("found"))
    no_run = F.lit(None).cast("struct<end_time: bigint, machine_id: bigint>").alias("run")
    # Every task is found from the start on, at first without a run.
    tasks = te.where(not_null(*TASK_KEY)).select(task).distinct().select("task", F.lit(NEVER).alias("since"), F.struct(no_run).alias("found"))
    probes = tu.select("*", task, F.coalesce("start_time", F.lit(NEVER)).alias("at"))
    found = asof_lookup(probes, tasks.unionByName(runs), "task", "at", "since", "found", "found")
    states = me.where(real_time("event_time") & F.col("event_type").isin(schemas.MACHINE_ADD, schemas.MACHINE_REMOVE))
    states = states.select("machine_id", "event_time", (F.col("event_type") == schemas.MACHINE_ADD).alias("is_up"))
    up = asof_lookup(found, states, "machine_id", "start_time", "event_time", "is_up", "up")
    return up.select(*tu.columns, F.col("found").isNotNull().alias("has_task"), F.col("found.run").alias("run"), F.coalesce("up", F.lit(False)).alias("up"))


def with_known_job(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` with ``known``: whether ``others`` has their job.

    The second join key follows from the first. With it both sides are shuffled
    for the join alone, so that the rows of one large job can be split.
    """
    jobs = others.where("job_id IS NOT NULL").select(F.col("job_id").alias("other")).distinct().withColumn("lane", F.xxhash64("other"))
    same = (F.col("job_id") == F.col("other")) & (F.xxhash64("job_id") == F.col("lane"))
    return rows.join(jobs, same, "left").select(*rows.columns, F.col("other").isNotNull().alias("known"))


def write_violations(rows: DataFrame, checks: Checks, columns: list[str], path: str) -> list[tuple[str, int, int]]:
    """Write ``columns`` of the rows that fail to ``path``, once for every check that they fail.

    Returns the name of each check, how many rows it looked at and how many
    fail it. They are counted while the rows pass by on their way to the table.
    """
    counted = Observation()
    counts = [(F.count_if(applies).alias(f"{name}_rows"), F.count_if(applies & fails).alias(f"{name}_violations")) for name, (applies, fails) in checks.items()]
    failed = F.array_compact(F.array(*[F.when(applies & fails, F.lit(name)) for name, (applies, fails) in checks.items()]))
    rows.observe(counted, *[c for pair in counts for c in pair]).select(F.explode(failed).alias("check_name"), *columns).write.parquet(path)
    return [(name, counted.get[f"{name}_rows"], counted.get[f"{name}_violations"]) for name in checks]


def trace_reconciliation(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Check the logs against each other; return how many rows each check looked at and how many fail it.

    The failing rows are written to ``<out>/<table>`` and the counts to
    ``<out>/summary``. Neither may exist yet. Repeated rows count each time.
    """
    me, je, te, tu = (read_table(spark, root, t, fmt) for t in (schemas.MACHINE_EVENTS, schemas.JOB_EVENTS, schemas.TASK_EVENTS, schemas.TASK_USAGE))
    every, has_task, run = F.lit(True), F.col("has_task"), F.col("run")
    late = F.coalesce(F.col("end_time") > run["end_time"], F.lit(False))
    unknown_job = (every, ~F.col("known"))
    plans: list[tuple[str, DataFrame, Checks]] = [
        (schemas.TASK_USAGE, usage_with_runs(tu, te, me), {
            "usage_without_task": (every, ~has_task),
            "usage_outside_run": (has_task, run.isNull() | late),
            "usage_on_other_machine": (run.isNotNull() & F.col("machine_id").isNotNull() & run["machine_id"].isNotNull(), F.col("machine_id") != run["machine_id"]),
            "usage_on_down_machine": (F.col("machine_id").isNotNull(), ~F.col("up")),
        }),
        (schemas.TASK_EVENTS, with_known_job(te, je), {"task_without_job": unknown_job}),
        (schemas.JOB_EVENTS, with_known_job(je, te), {"job_without_task": unknown_job}),
    ]
    found = [line for table, rows, checks in plans for line in write_violations(rows, checks, schemas.column_names(table), f"{out}/{table}")]
    spark.createDataFrame(found, "check_name string, n_rows bigint, n_violations bigint").write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


#: The counts, worked out row by row.
TRACE_RECONCILIATION_SQL = f"""
WITH {RUNS_SQL},
m AS (SELECT machine_id, event_time, max(event_type = 0) AS up FROM machine_events
      WHERE event_type IN (0, 1) AND event_time <> 9223372036854775807 GROUP BY ALL),
u AS (SELECT u.*, (u.job_id, u.task_index) IN (SELECT (job_id, task_index) FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL) AS has_task,
             r.start_time AS run_start, r.end_time AS run_end, r.machine_id AS run_machine
      FROM task_usage u ASOF LEFT JOIN runs r ON u.job_id = r.job_id AND u.task_index = r.task_index AND u.start_time >= r.start_time),
v AS (SELECT u.*, coalesce(m.up, false) AS up FROM u ASOF LEFT JOIN m ON u.machine_id = m.machine_id AND u.start_time >= m.event_time)
SELECT 'usage_without_task' AS check_name, count(*) AS n_rows, count(*) FILTER (NOT coalesce(has_task, false)) AS n_violations FROM v
UNION ALL SELECT 'usage_outside_run', count(*), count(*) FILTER (run_start IS NULL OR end_time > run_end) FROM v WHERE has_task
UNION ALL SELECT 'usage_on_other_machine', count(*), count(*) FILTER (machine_id <> run_machine) FROM v
  WHERE run_start IS NOT NULL AND machine_id IS NOT NULL AND run_machine IS NOT NULL
UNION ALL SELECT 'usage_on_down_machine', count(*), count(*) FILTER (NOT up) FROM v WHERE machine_id IS NOT NULL
UNION ALL SELECT 'task_without_job', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM job_events j WHERE j.job_id = t.job_id)) FROM task_events t
UNION ALL SELECT 'job_without_task', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM task_events t WHERE t.job_id = j.job_id)) FROM job_events j
"""
