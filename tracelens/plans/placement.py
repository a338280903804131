"""Placement: per-machine load against capacity, and constraint matching.

Per (machine, 5-minute window) results first reduce the usage samples to one
row per machine and window, then attach the machine's capacity at the window
start with an as-of lookup (see :mod:`tracelens.operators.asof`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, floor_to, not_null, ratio
from tracelens.operators.asof import asof_lookup
from tracelens.plans.machines import attribute_state_partial, attribute_state_view, machine_current_state
from tracelens.sources import read_table


def _with_capacity_at_window(rows: DataFrame, me: DataFrame) -> DataFrame:
    """Add ``capacity_cpu``: each machine's capacity as of each window start.

    ``rows`` holds one row per (machine, window); they are the probes of the
    as-of lookup and come back unchanged with the capacity added.
    """
    facts = me.select("machine_id", "event_time", "capacity_cpu")
    return asof_lookup(
        rows, facts, "machine_id", "window_start", "event_time", "capacity_cpu", "capacity_cpu"
    )


def machine_window_utilization(tu: DataFrame, me: DataFrame) -> DataFrame:
    """CPU used on each machine per 5-minute window against its capacity.

    Distinct samples only: the de-duplication pre-aggregates map-side, then
    the per-window sum shuffles the distinct rows by (machine, window).
    """
    window_start = floor_to("start_time", schemas.WINDOW_US)
    used_secs = F.when(
        F.col("end_time") > F.col("start_time"), F.col("end_time") - F.col("start_time")
    ).otherwise(F.lit(0))
    used = (
        tu.where(not_null("machine_id", "cpu_rate"))
        .distinct()
        .groupBy("machine_id", window_start.alias("window_start"))
        .agg(
            (F.sum(F.col("cpu_rate") * used_secs.cast("double")) / F.lit(float(schemas.WINDOW_US)))
            .alias("cpu_used")
        )
    )
    return _with_capacity_at_window(used, me).select(
        "machine_id",
        "window_start",
        "cpu_used",
        "capacity_cpu",
        ratio("cpu_used", "capacity_cpu").alias("utilization"),
    )


def machine_request_overcommit(te: DataFrame, tu: DataFrame, me: DataFrame) -> DataFrame:
    """CPU requested by the tasks running on a machine per window, against
    its capacity. A task requests its largest CPU request ever."""
    requests = (
        te.where(not_null(*TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(F.max("cpu_request").alias("req"))
    )
    present = (
        tu.where(not_null("machine_id", *TASK_KEY))
        .select(
            "machine_id",
            floor_to("start_time", schemas.WINDOW_US).alias("window_start"),
            *TASK_KEY,
        )
        .distinct()
    )
    per_window = (
        present.join(requests, TASK_KEY, "left")
        .groupBy("machine_id", "window_start")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.coalesce(F.sum("req"), F.lit(0.0)).alias("requested_cpu"),
        )
    )
    return _with_capacity_at_window(per_window, me).select(
        "machine_id",
        "window_start",
        "n_tasks",
        "requested_cpu",
        "capacity_cpu",
        ratio("requested_cpu", "capacity_cpu").alias("overcommit"),
    )


# --------------------------------------------------------------------------
# Constraint matching


def task_constraint_sets(tc: DataFrame) -> DataFrame:
    """Per task: its distinct (operator, name, value) constraints at its
    latest event time, as a sorted array ``cset`` (the set's identity)."""
    base = tc.where(not_null("event_time", *TASK_KEY, "comparison_operator", "attribute_name"))
    latest = base.groupBy(*TASK_KEY).agg(F.max("event_time").alias("event_time"))
    rows = base.join(latest, [*TASK_KEY, "event_time"], "inner")
    item = F.struct(
        F.col("comparison_operator").alias("op"),
        F.col("attribute_name").alias("name"),
        F.col("attribute_value").alias("value"),
    )
    return rows.groupBy(*TASK_KEY).agg(F.sort_array(F.collect_set(item)).alias("cset"))


def _as_long(c: Column) -> Column:
    return c.try_cast("long")


def constraint_met(op: Column, value: Column, mvalue: Column, present: Column) -> Column:
    """Whether a machine meets one constraint; ``present`` says whether the
    machine has the attribute at all. Unknown operators are never met."""
    return F.coalesce(
        F.when(op == schemas.OP_EQUAL, present & (value.isNull() | (mvalue == value)))
        .when(
            op == schemas.OP_NOT_EQUAL,
            ~present | (value.isNotNull() & (mvalue.isNull() | (mvalue != value))),
        )
        .when(op == schemas.OP_LESS_THAN, present & (_as_long(mvalue) < _as_long(value)))
        .when(op == schemas.OP_GREATER_THAN, present & (_as_long(mvalue) > _as_long(value))),
        F.lit(False),
    )


_C = ["op", "name", "value"]


def _join_constraint(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (op, name, value) with NULL values matching each other."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in _C else F.col(c) for c in right.columns])
    cond = (
        (F.col("op") == F.col("_r_op"))
        & (F.col("name") == F.col("_r_name"))
        & F.col("value").eqNullSafe(F.col("_r_value"))
    )
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in _C])


def constrained_task_candidates(
    tc: DataFrame, ma: DataFrame, me: DataFrame
) -> DataFrame:
    """For each constrained task, how many machines up at trace end satisfy
    all of its constraints.

    Work is done per distinct constraint and per distinct constraint set,
    never per task. The machines meeting each distinct constraint that
    requires an attribute (equal, less than, greater than) come from an
    equi-join on attribute name. A set with such constraints draws its
    candidates from its most selective one only; they are then checked
    against the set's other constraints. A set of not-equal constraints
    starts from every up machine and removes the violators. A set with one
    such constraint needs only a count. No task × machine product is
    formed.
    """
    sets = task_constraint_sets(tc)
    distinct_sets = sets.select("cset").distinct()
    constraints = distinct_sets.select("cset", F.explode("cset").alias("c")).select(
        "cset", *[F.col(f"c.{k}").alias(k) for k in _C]
    )
    up = machine_current_state(me).where(F.col("is_up")).select("machine_id")
    attrs = (
        attribute_state_view(attribute_state_partial(ma))
        .join(up, "machine_id", "left_semi")
        .select(
            "machine_id",
            F.col("attribute_name").alias("name"),
            F.col("attribute_value").alias("mvalue"),
        )
    )
    n_up = up.agg(F.count(F.lit(1))).scalar()
    kinds = constraints.select(*_C).distinct()
    present = F.lit(True)

    # Machines meeting each distinct constraint that needs the attribute.
    needs = kinds.where(F.col("op") != schemas.OP_NOT_EQUAL)
    meets = needs.join(attrs, "name", "inner").where(
        constraint_met(F.col("op"), F.col("value"), F.col("mvalue"), present)
    ).select(*_C, "machine_id")
    n_meets = meets.groupBy(*_C).agg(F.count(F.lit(1)).alias("n_meet"))

    # Each set's most selective such constraint (fewest machines meeting it).
    pos = constraints.where(F.col("op") != schemas.OP_NOT_EQUAL)
    ranked = _join_constraint(pos, n_meets, "left").select(
        "cset", *_C, F.coalesce(F.col("n_meet"), F.lit(0)).alias("n_meet")
    )
    pivot = ranked.groupBy("cset").agg(
        F.min(F.struct("n_meet", *_C)).alias("p")
    ).select("cset", *[F.col(f"p.{k}").alias(k) for k in _C])
    candidates = _join_constraint(pivot, meets, "inner").select("cset", "machine_id")
    # Check every constraint of the set on each candidate machine.
    checks = (
        candidates.join(constraints, "cset", "inner")
        .join(
            attrs.withColumn("_has", F.lit(True)),
            ["machine_id", "name"],
            "left",
        )
        .groupBy("cset", "machine_id")
        .agg(
            F.bool_and(
                constraint_met(
                    F.col("op"), F.col("value"), F.col("mvalue"), F.coalesce(F.col("_has"), F.lit(False))
                )
            ).alias("ok")
        )
    )
    with_pos = checks.where(F.col("ok")).groupBy("cset").agg(
        F.count(F.lit(1)).alias("n_candidates")
    )

    # Sets made only of not-equal constraints: every up machine but violators.
    neg_sets = distinct_sets.join(pivot, "cset", "left_anti")
    neg = constraints.join(neg_sets, "cset", "left_semi")
    violates = (
        kinds.where(F.col("op") == schemas.OP_NOT_EQUAL)
        .join(attrs, "name", "inner")
        .where(F.col("value").isNull() | (F.col("mvalue") == F.col("value")))
        .select(*_C, "machine_id")
    )
    single = neg_sets.where(F.size("cset") == 1)
    single_c = single.select("cset", F.col("cset")[0].alias("c")).select(
        "cset", *[F.col(f"c.{k}").alias(k) for k in _C]
    )
    n_viol = violates.groupBy(*_C).agg(F.count(F.lit(1)).alias("n_viol"))
    single_n = _join_constraint(single_c, n_viol, "left").select(
        "cset", (n_up - F.coalesce(F.col("n_viol"), F.lit(0))).alias("n_candidates")
    )
    multi = neg.join(single, "cset", "left_anti")
    multi_viol = (
        _join_constraint(multi, violates, "inner")
        .select("cset", "machine_id")
        .distinct()
        .groupBy("cset")
        .agg(F.count(F.lit(1)).alias("n_viol"))
    )
    multi_n = (
        multi.select("cset")
        .distinct()
        .join(multi_viol, "cset", "left")
        .select("cset", (n_up - F.coalesce(F.col("n_viol"), F.lit(0))).alias("n_candidates"))
    )

    per_set = (
        distinct_sets.join(with_pos.unionByName(single_n).unionByName(multi_n), "cset", "left")
        .select("cset", F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long").alias("n_candidates"))
    )
    return sets.join(per_set, "cset", "inner").select(
        *TASK_KEY,
        F.size("cset").cast("long").alias("n_constraints"),
        "n_candidates",
    )


# --------------------------------------------------------------------------
# Jobs: (spark, root) entry points


def machine_window_utilization_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return machine_window_utilization(
        read_table(spark, root, schemas.TASK_USAGE, fmt),
        read_table(spark, root, schemas.MACHINE_EVENTS, fmt),
    )


def machine_request_overcommit_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return machine_request_overcommit(
        read_table(spark, root, schemas.TASK_EVENTS, fmt),
        read_table(spark, root, schemas.TASK_USAGE, fmt),
        read_table(spark, root, schemas.MACHINE_EVENTS, fmt),
    )


def constrained_task_candidates_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return constrained_task_candidates(
        read_table(spark, root, schemas.TASK_CONSTRAINTS, fmt),
        read_table(spark, root, schemas.MACHINE_ATTRIBUTES, fmt),
        read_table(spark, root, schemas.MACHINE_EVENTS, fmt),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the trace tables as views.

_CAPACITY_ASOF = """
  (SELECT arg_max(capacity_cpu, (event_time, capacity_cpu)) FROM machine_events e
   WHERE e.machine_id = w.machine_id AND e.capacity_cpu IS NOT NULL
     AND e.event_time IS NOT NULL AND e.event_time <= w.window_start)
"""

MACHINE_WINDOW_UTILIZATION_SQL = f"""
WITH w AS (
  SELECT machine_id, start_time - start_time % 300000000 AS window_start,
         sum(cpu_rate * CASE WHEN end_time > start_time THEN end_time - start_time ELSE 0 END)
           / 300000000.0 AS cpu_used
  FROM (SELECT DISTINCT * FROM task_usage WHERE machine_id IS NOT NULL AND cpu_rate IS NOT NULL)
  GROUP BY 1, 2),
c AS (SELECT w.*, {_CAPACITY_ASOF} AS capacity_cpu FROM w)
SELECT machine_id, window_start, cpu_used, capacity_cpu,
       CASE WHEN capacity_cpu = 0 THEN NULL ELSE cpu_used / capacity_cpu END AS utilization
FROM c
"""

MACHINE_REQUEST_OVERCOMMIT_SQL = f"""
WITH r AS (SELECT job_id, task_index, max(cpu_request) AS req FROM task_events
           WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT machine_id, start_time - start_time % 300000000 AS window_start,
             job_id, task_index
      FROM task_usage WHERE machine_id IS NOT NULL AND job_id IS NOT NULL
        AND task_index IS NOT NULL),
w AS (SELECT machine_id, window_start, count(*) AS n_tasks,
             coalesce(sum(r.req), 0.0) AS requested_cpu
      FROM p LEFT JOIN r USING (job_id, task_index) GROUP BY 1, 2),
c AS (SELECT w.*, {_CAPACITY_ASOF} AS capacity_cpu FROM w)
SELECT machine_id, window_start, n_tasks, requested_cpu, capacity_cpu,
       CASE WHEN capacity_cpu = 0 THEN NULL ELSE requested_cpu / capacity_cpu END AS overcommit
FROM c
"""

# Brute force over every (task, up machine) pair: fine for a test oracle.
CONSTRAINED_TASK_CANDIDATES_SQL = """
WITH b AS (SELECT * FROM task_constraints
           WHERE event_time IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL
             AND comparison_operator IS NOT NULL AND attribute_name IS NOT NULL),
l AS (SELECT job_id, task_index, max(event_time) AS t FROM b GROUP BY 1, 2),
c AS (SELECT DISTINCT b.job_id, b.task_index, b.comparison_operator AS op,
             b.attribute_name AS name, b.attribute_value AS value
      FROM b JOIN l ON b.job_id = l.job_id AND b.task_index = l.task_index AND b.event_time = l.t),
e AS (SELECT * FROM machine_events WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
      AND event_time <> 9223372036854775807),
up AS (SELECT machine_id FROM e GROUP BY machine_id
       HAVING coalesce(arg_max(event_type = 0,
                 (event_time, CASE WHEN event_type = 0 THEN 1 ELSE 0 END))
                 FILTER (WHERE event_type IN (0, 1)), false)),
d AS (SELECT machine_id, attribute_name,
             arg_max((attribute_deleted, attribute_value),
                     (event_time, attribute_deleted, attribute_value IS NOT NULL, attribute_value)) AS r
      FROM machine_attributes
      WHERE event_time IS NOT NULL AND machine_id IS NOT NULL AND attribute_name IS NOT NULL
        AND attribute_deleted IS NOT NULL
      GROUP BY 1, 2),
a AS (SELECT machine_id, attribute_name AS name, r[2] AS mvalue FROM d WHERE NOT r[1]),
ev AS (
  SELECT c.job_id, c.task_index, up.machine_id,
         coalesce(CASE c.op
           WHEN 0 THEN a.name IS NOT NULL AND (c.value IS NULL OR a.mvalue = c.value)
           WHEN 1 THEN CASE WHEN c.value IS NULL THEN a.name IS NULL
                            ELSE a.name IS NULL OR a.mvalue IS NULL OR a.mvalue <> c.value END
           WHEN 2 THEN a.name IS NOT NULL AND coalesce(TRY_CAST(a.mvalue AS BIGINT)
                                                       < TRY_CAST(c.value AS BIGINT), false)
           WHEN 3 THEN a.name IS NOT NULL AND coalesce(TRY_CAST(a.mvalue AS BIGINT)
                                                       > TRY_CAST(c.value AS BIGINT), false)
           ELSE false END, false) AS ok
  FROM c CROSS JOIN up LEFT JOIN a ON a.machine_id = up.machine_id AND a.name = c.name),
t AS (SELECT job_id, task_index, machine_id, bool_and(ok) AS all_ok FROM ev GROUP BY 1, 2, 3),
n AS (SELECT job_id, task_index, count(*) AS n_constraints FROM c GROUP BY 1, 2)
SELECT n.job_id, n.task_index, n.n_constraints,
       (SELECT count(*) FROM t WHERE t.job_id = n.job_id AND t.task_index = n.task_index
          AND t.all_ok) AS n_candidates
FROM n
"""
