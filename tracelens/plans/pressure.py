"""How hard it is to place the tasks that wait, hour by hour.

Tasks with equal constraints have equal candidates, so machines are matched with
distinct constraint sets, not with tasks. Everything that holds for a time span,
such as an attribute's value, a machine being up or a task waiting, adds its
count at the first hour it covers and takes it back at the first it no longer
does. Running sums over these changes give the state at each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, not_null
from tracelens.plans.machines import N_HOURS, machine_up_segments
from tracelens.plans.placement import constraint_met
from tracelens.sources import read_table


def _first_hour(time: Column) -> Column:
    """The first hour (0, 1, ...) that starts at ``time`` or later."""
    return F.ceil(time / F.lit(schemas.HOUR_US))


def _over_hours(states: DataFrame, key: list[str]) -> DataFrame:
    """States that hold from their ``event_time`` to the key's next, as hours ``[since, until)``; none without an hour start."""
    after = F.lead("event_time").over(Window.partitionBy(*key).orderBy("event_time"))
    # ``least`` passes over the missing end of a key's last state.
    until = F.least(_first_hour(after), F.lit(N_HOURS)).alias("until")
    spans = states.select("*", F.greatest(_first_hour(F.col("event_time")), F.lit(0)).alias("since"), until)
    return spans.where("since < until").drop("event_time")


def _changes(spans: DataFrame, *counts: str) -> DataFrame:
    """Each span's ``counts`` at its first hour and their negation at the hour after its last."""
    rest = [c for c in spans.columns if c not in ("since", "until", *counts)]
    ends = [F.struct(F.col(at).alias("hour"), *[(F.col(c) * sign).alias(c) for c in counts]) for at, sign in (("since", 1), ("until", -1))]
    return spans.select(*rest, F.inline(F.array(*ends)))


def _running(changes: DataFrame, key: list[str], *counts: str) -> DataFrame:
    """Running sums of ``counts`` per key, one row per hour with a change."""
    upto = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = changes.groupBy(*key, "hour").agg(*[F.sum(c).alias(c) for c in counts])
    return summed.select(*key, "hour", *[F.sum(c).over(upto).alias(c) for c in counts])


def constraint_sets_over_time(tc: DataFrame) -> DataFrame:
    """Per task, the hours over which each of its constraint sets (``cset``) is the latest."""
    constraint = F.struct(F.col("comparison_operator").alias("op"), F.col("attribute_name").alias("name"), F.col("attribute_value").alias("value"))
    sets = (
        tc.where(not_null(*TASK_KEY, "event_time", "comparison_operator", "attribute_name"))
        .groupBy(*TASK_KEY, "event_time")
        .agg(F.sort_array(F.collect_set(constraint)).alias("cset"))
    )
    return _over_hours(sets, TASK_KEY)


def waiting_by_constraint_set(te: DataFrame, tc: DataFrame) -> DataFrame:
    """``n_waiting`` tasks per constraint set from each ``hour`` at which the number changes."""
    sets = constraint_sets_over_time(tc)
    latest = te.where(not_null(*TASK_KEY, "event_time")).join(sets.select(*TASK_KEY).distinct(), TASK_KEY, "left_semi")
    latest = latest.groupBy(*TASK_KEY, "event_time").agg(F.max("event_type").alias("event_type"))
    waits = _over_hours(latest, TASK_KEY).where(F.col("event_type").isin(schemas.SUBMIT, schemas.UPDATE_PENDING))
    both = waits.withColumnsRenamed({"since": "from", "until": "to"}).join(sets, TASK_KEY).select(
        "cset", F.greatest("since", "from").alias("since"), F.least("until", "to").alias("until"), F.lit(1).alias("n_waiting")
    )
    return _running(_changes(both.where("since < until"), "n_waiting"), ["cset"], "n_waiting")


def attributes_over_time(ma: DataFrame) -> DataFrame:
    """The hours over which each machine has an attribute, with its value then (``mvalue``)."""
    deciding = F.max(F.struct("attribute_deleted", "attribute_value")).alias("last")
    states = (
        ma.where(not_null("event_time", "machine_id", "attribute_name", "attribute_deleted"))
        .groupBy("machine_id", F.col("attribute_name").alias("name"), "event_time")
        .agg(deciding)
    )
    present = _over_hours(states, ["machine_id", "name"]).where("NOT last.attribute_deleted")
    return present.select("machine_id", "name", F.col("last.attribute_value").alias("mvalue"), "since", "until")


def candidates_by_constraint_set(sets: DataFrame, ma: DataFrame, me: DataFrame) -> DataFrame:
    """``n_candidates`` of each distinct ``cset`` from each ``hour`` at which the number changes; 0 before the first.

    A constraint either needs an attribute or forbids one, and in both cases only
    machines that have the attribute matter. A set that needs attributes looks at
    the machines that ever meet its rarest need, a set that only forbids looks at
    offenders and takes them from the machines that are up.
    """
    forbids = F.col("c.op") == schemas.OP_NOT_EQUAL
    # Pairs of sets and machines are many, so they carry a number instead of the set.
    sets = sets.select("cset", F.monotonically_increasing_id().alias("set")).checkpoint()
    parts = sets.select("set", F.explode("cset").alias("c"))
    has, value, mvalue = F.lit(True), F.col("c.value"), F.col("mvalue")
    met = constraint_met(F.col("c.op"), value, mvalue, has)
    # Where the attribute speaks for the machine (1) or against it (-1).
    matches = parts.select("c", F.col("c.name").alias("name")).distinct().join(attributes_over_time(ma), "name")
    matches = matches.where(met != forbids).select("c", "machine_id", "since", "until", F.when(forbids, -1).otherwise(1).alias("score"))
    reach = matches.groupBy("c").agg(F.count_distinct("machine_id").alias("n_machines"))
    needs = F.count_if(~forbids).alias("n_needs")
    rarest = F.min(F.when(~forbids, F.struct(F.coalesce("n_machines", F.lit(0)).alias("n"), "c")))["c"].alias("rarest")
    plan = parts.join(reach, "c", "left").groupBy("set").agg(needs, rarest)

    machines = matches.select("c", "machine_id").distinct()
    watched = plan.join(parts, "set").where(F.col("rarest").isNull() | (F.col("c") == F.col("rarest")))
    watched = watched.join(machines, "c").select("set", "n_needs", "machine_id").distinct()
    up = machine_up_segments(me).where("up").select(
        "machine_id",
        F.greatest(F.expr(f"hour_from div {schemas.HOUR_US}"), F.lit(0)).alias("since"),
        F.least(F.expr(f"hour_to div {schemas.HOUR_US}"), F.lit(N_HOURS)).alias("until"),
    ).where("since < until")
    scores = watched.join(parts, "set").join(matches, ["c", "machine_id"]).select("set", "n_needs", "machine_id", "since", "until", "score", F.lit(0).alias("up"))
    ups = watched.join(up, "machine_id").select("set", "n_needs", "machine_id", "since", "until", F.lit(0).alias("score"), F.lit(1).alias("up"))
    pair = ["set", "n_needs", "machine_id"]
    # Dealt by pair before they are summed, so that no task holds the sums of more than its share.
    changes = _changes(scores.unionByName(ups), "score", "up").repartition(*pair)
    states = _running(changes, pair, "score", "up")
    is_up, fits = F.col("up") > 0, F.col("score") == F.col("n_needs")
    counts = F.when(is_up & (F.col("n_needs") > 0) & fits, 1).when(is_up & (F.col("n_needs") == 0) & ~fits, -1).otherwise(0)
    before = F.lag("n", 1, 0).over(Window.partitionBy(*pair).orderBy("hour"))
    moves = states.withColumn("n", counts).select("set", "hour", (F.col("n") - before).alias("n_candidates"))
    # Sets that need nothing start from all machines that are up: one number for each hour with a change.
    all_up = _changes(up.select("since", "until", F.lit(1).alias("n")), "n").groupBy("hour").agg(F.sum("n").alias("n_candidates"))
    per_hour = all_up.agg(F.collect_list(F.struct("hour", "n_candidates"))).scalar()
    free = plan.where("n_needs = 0").select("set", F.inline(per_hour))
    return _running(moves.unionByName(free), ["set"], "n_candidates").join(sets, "set").select("cset", "hour", "n_candidates")


def constraint_pressure_per_hour(spark: SparkSession, te: DataFrame, tc: DataFrame, ma: DataFrame, me: DataFrame) -> DataFrame:
    """Per trace hour: waiting tasks with constraints, and how many machines could take them.

    Only rows up to the hour count, in every table. Hours without such tasks
    have no smallest or mean number of candidates.
    """
    waiting = waiting_by_constraint_set(te, tc).checkpoint()
    candidates = candidates_by_constraint_set(waiting.select("cset").distinct(), ma, me)
    steps = waiting.unionByName(candidates, allowMissingColumns=True).groupBy("cset", "hour").agg(F.max("n_waiting").alias("n"), F.max("n_candidates").alias("c"))
    order = Window.partitionBy("cset").orderBy("hour")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.coalesce(F.last(c, ignorenulls=True).over(upto), F.lit(0)).alias(c) for c in ("n", "c")]
    spans = steps.select("hour", F.coalesce(F.lead("hour").over(order), F.lit(N_HOURS)).alias("until"), *known).where("n > 0 AND hour < until")
    hours = spans.select("n", "c", F.explode(F.sequence("hour", F.col("until") - 1)).alias("hour"))
    found = hours.groupBy("hour").agg(
        F.sum("n").alias("n_waiting"),
        F.sum(F.when(F.col("c") == 0, F.col("n"))).alias("n_unplaceable"),
        F.min("c").alias("min_candidates"),
        (F.sum(F.col("n") * F.col("c")) / F.sum("n")).alias("avg_candidates"),
    )
    numbers = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_waiting", "n_unplaceable")]
    return spark.range(N_HOURS).withColumnRenamed("id", "hour").join(found, "hour", "left").select(
        (F.col("hour") * schemas.HOUR_US).alias("hour_start"), *numbers, F.col("min_candidates").cast("bigint").alias("min_candidates"), "avg_candidates"
    )


def constraint_pressure_per_hour_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    tables = (schemas.TASK_EVENTS, schemas.TASK_CONSTRAINTS, schemas.MACHINE_ATTRIBUTES, schemas.MACHINE_EVENTS)
    return constraint_pressure_per_hour(spark, *[read_table(spark, root, t, fmt) for t in tables])


#: The same by looking at every machine for every waiting task and hour.
CONSTRAINT_PRESSURE_PER_HOUR_SQL = """
WITH hours AS (SELECT range * 3600000000 AS h FROM range(697)),
c AS (SELECT DISTINCT job_id, task_index, event_time, comparison_operator AS op, attribute_name AS name, attribute_value AS value
      FROM task_constraints WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_time IS NOT NULL
        AND comparison_operator IS NOT NULL AND attribute_name IS NOT NULL),
s AS (SELECT h, job_id, task_index, arg_max(coalesce(event_type, -1), (event_time, coalesce(event_type, -1))) AS state
      FROM hours JOIN task_events ON event_time <= h
      WHERE (job_id, task_index) IN (SELECT (job_id, task_index) FROM c) GROUP BY ALL),
w AS (SELECT h, job_id, task_index, max(c.event_time) AS event_time FROM s JOIN c USING (job_id, task_index)
      WHERE state IN (0, 7) AND c.event_time <= h GROUP BY ALL),
up AS (SELECT h, machine_id FROM hours JOIN machine_events ON event_time <= h
       WHERE event_type IN (0, 1) AND machine_id IS NOT NULL AND h IN (SELECT h FROM w) GROUP BY ALL
       HAVING arg_max(event_type, (event_time, -event_type)) = 0),
a AS (SELECT h, machine_id, attribute_name AS name,
             arg_max((attribute_deleted, attribute_value), (event_time, attribute_deleted, attribute_value IS NOT NULL, attribute_value)) AS r
      FROM hours JOIN machine_attributes ON event_time <= h
      WHERE machine_id IS NOT NULL AND attribute_name IN (SELECT name FROM c) AND attribute_deleted IS NOT NULL
        AND h IN (SELECT h FROM w) GROUP BY ALL),
m AS (SELECT w.h, w.job_id, w.task_index, up.machine_id, bool_and(coalesce(CASE c.op
               WHEN 0 THEN a.name IS NOT NULL AND (c.value IS NULL OR a.r[2] = c.value)
               WHEN 1 THEN a.name IS NULL OR (c.value IS NOT NULL AND (a.r[2] IS NULL OR a.r[2] <> c.value))
               WHEN 2 THEN TRY_CAST(a.r[2] AS BIGINT) < TRY_CAST(c.value AS BIGINT)
               WHEN 3 THEN TRY_CAST(a.r[2] AS BIGINT) > TRY_CAST(c.value AS BIGINT) END, false)) AS fits
      FROM w JOIN c USING (job_id, task_index, event_time) JOIN up ON up.h = w.h
      LEFT JOIN a ON a.h = w.h AND a.machine_id = up.machine_id AND a.name = c.name AND NOT a.r[1] GROUP BY ALL),
n AS (SELECT w.h, w.job_id, w.task_index, count(*) FILTER (m.fits) AS n FROM w LEFT JOIN m USING (h, job_id, task_index) GROUP BY ALL)
SELECT hours.h AS hour_start, count(n.n) AS n_waiting, count(*) FILTER (n.n = 0) AS n_unplaceable,
       min(n.n) AS min_candidates, avg(n.n) AS avg_candidates
FROM hours LEFT JOIN n USING (h) GROUP BY ALL
"""
