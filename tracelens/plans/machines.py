"""Machines: capacity, availability, downtime and load over time.

The machine tables describe the cluster, not the workload: they do not grow
with data volume (12,000 machines at full size), so per-machine windows are
bounded. Global scalars, such as the trace horizon ``T``, are computed once
as scalar subqueries rather than collected to the driver.

Ordering rule shared by every availability analysis: a machine's add (0) and
remove (1) rows are ordered by time, removes before adds at equal times, so
a remove and an add at the same instant leave the machine up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import not_null, ratio, real_time
from tracelens.operators.buckets import split_over_buckets
from tracelens.sources import read_report, read_table, write_report

# Last hour start not after the trace end, and the number of trace hours.
LAST_HOUR = schemas.TRACE_END - schemas.TRACE_END % schemas.HOUR_US
N_HOURS = LAST_HOUR // schemas.HOUR_US + 1


def _type() -> Column:
    return F.col("event_type")


def _is_add_or_remove() -> Column:
    return _type().isin(schemas.MACHINE_ADD, schemas.MACHINE_REMOVE)


def _with_capacity(me: DataFrame) -> DataFrame:
    """Rows with a capacity and a real time (the set the loss formulas use)."""
    return me.where(F.col("capacity_cpu").isNotNull() & real_time("event_time"))


# --------------------------------------------------------------------------
# Capacity distribution and per-machine histories


def cpu_capacity_distribution(me: DataFrame) -> DataFrame:
    """Distinct machines per CPU capacity value, over every row.

    A machine whose capacity changed counts once under each value.
    """
    return (
        me.where(not_null("machine_id", "capacity_cpu"))
        .select("machine_id", "capacity_cpu")
        .distinct()
        .groupBy("capacity_cpu")
        .agg(F.count(F.lit(1)).alias("n_machines"))
        .orderBy("capacity_cpu")
    )


def machine_event_history(me: DataFrame) -> DataFrame:
    """Per (machine, capacity): its add and remove events in time order.

    Removes sort before adds at equal times; repeated rows stay. Updates are
    left out.
    """
    rows = _with_capacity(me).where(_is_add_or_remove())
    item = F.struct(
        F.col("event_time"),
        (F.lit(1) - _type()).alias("_order"),
        F.col("event_type"),
    )
    return (
        rows.groupBy("machine_id", "capacity_cpu")
        .agg(F.sort_array(F.collect_list(item)).alias("_events"))
        .select(
            "machine_id",
            "capacity_cpu",
            F.transform(
                "_events",
                lambda e: F.struct(
                    e["event_time"].alias("event_time"), e["event_type"].alias("event_type")
                ),
            ).alias("events"),
        )
    )


def _horizon(me: DataFrame) -> Column:
    """``T``: the largest real time among rows with a capacity, as a scalar."""
    return _with_capacity(me).agg(F.max("event_time")).scalar()


def machine_downtime(me: DataFrame) -> DataFrame:
    """Per (machine, capacity): Σ add times − Σ remove times, plus ``T`` when
    the last event is a remove.

    This is the event-sum formula of the original study; time before a first
    add counts as down, so values can be negative. Computed as conditional
    sums and a ``max(struct)`` for the last event: no lists, no UDF.
    """
    t = F.col("event_time")
    per_group = (
        _with_capacity(me)
        .where(_is_add_or_remove())
        .groupBy("machine_id", "capacity_cpu")
        .agg(
            F.sum(F.when(_type() == schemas.MACHINE_ADD, t).otherwise(-t)).alias("_signed"),
            F.max(F.struct(t, (_type() == schemas.MACHINE_ADD).alias("is_add"))).alias("_last"),
        )
    )
    tail = F.when(~F.col("_last.is_add"), _horizon(me)).otherwise(F.lit(0))
    return per_group.select(
        "machine_id", "capacity_cpu", (F.col("_signed") + tail).alias("total_down_time")
    )


def maintenance_capacity_loss(me: DataFrame) -> DataFrame:
    """Share of CPU capacity lost to removals, by the event-sum formula.

    lost = Σ capacity × downtime over (machine, capacity) groups; ideal =
    Σ capacity × ``T`` over every kept row, updates included. lost_pct is
    rounded half to even to 2 places and NULL when ideal is 0 or empty.
    """
    horizon = _horizon(me)
    ideal = (
        _with_capacity(me)
        .agg(F.sum(F.col("capacity_cpu") * horizon.cast("double")))
        .scalar()
    )
    lost = machine_downtime(me).agg(
        F.sum(F.col("capacity_cpu") * F.col("total_down_time").cast("double")).alias(
            "lost_capacity"
        )
    )
    return lost.select(
        "lost_capacity",
        ideal.alias("ideal_capacity"),
        F.bround(ratio("lost_capacity", ideal) * F.lit(100.0), 2).alias("lost_pct"),
    )


def capacity_loss_intervals(me: DataFrame) -> DataFrame:
    """Share of CPU capacity lost, measured over actual down intervals.

    Per machine, rows with a capacity are ordered by (time, type desc,
    capacity); each spans to the next row or ``T``. A span is down when the
    latest add or remove so far, itself included, is a remove.
    """
    rows = _with_capacity(me)
    horizon = _horizon(me)
    w = Window.partitionBy("machine_id").orderBy(
        F.col("event_time"), _type().desc(), F.col("capacity_cpu")
    )
    spans = rows.select(
        "capacity_cpu",
        (F.coalesce(F.lead("event_time").over(w), horizon) - F.col("event_time")).alias("span"),
        F.last(
            F.when(_is_add_or_remove(), _type() == schemas.MACHINE_REMOVE), ignorenulls=True
        )
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("down"),
    )
    weighted = F.col("capacity_cpu") * F.col("span").cast("double")
    totals = spans.agg(
        F.sum(F.when(F.col("down"), weighted).otherwise(F.lit(0.0))).alias("lost_capacity"),
        F.sum(weighted).alias("ideal_capacity"),
    )
    return totals.select(
        "lost_capacity",
        "ideal_capacity",
        F.bround(ratio("lost_capacity", "ideal_capacity") * F.lit(100.0), 2).alias("lost_pct"),
    )


def capacity_loss(me: DataFrame, method: str = "event_sum") -> DataFrame:
    """Share of CPU capacity lost to outages.

    ``event_sum`` is the original study's formula
    (:func:`maintenance_capacity_loss`); ``intervals`` measures actual down
    intervals (:func:`capacity_loss_intervals`).
    """
    if method == "event_sum":
        return maintenance_capacity_loss(me)
    if method == "intervals":
        return capacity_loss_intervals(me)
    raise ValueError(f"unknown capacity loss method {method!r}")


def machine_down_intervals(me: DataFrame) -> DataFrame:
    """Each machine's down intervals: from a removal while up (or first
    known) to its next addition.

    Rows at one instant fold first (an add there wins), repeated removes
    extend one interval, and ``capacity_cpu`` is the machine's capacity as of
    the removal. ``down_end`` and ``duration_us`` are NULL for a machine that
    never came back.
    """
    at_instant = (
        me.where(F.col("machine_id").isNotNull() & real_time("event_time"))
        .repartition("machine_id")
        .groupBy("machine_id", "event_time")
        .agg(
            F.when(F.count_if(_type() == schemas.MACHINE_ADD) > 0, F.lit(True))
            .when(F.count_if(_type() == schemas.MACHINE_REMOVE) > 0, F.lit(False))
            .alias("_status"),
            F.max("capacity_cpu").alias("_cap"),
        )
    )
    w = Window.partitionBy("machine_id").orderBy("event_time")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = at_instant.select(
        "machine_id",
        "event_time",
        F.last("_status", ignorenulls=True).over(upto).alias("up"),
        F.last("_cap", ignorenulls=True).over(upto).alias("capacity_cpu"),
    ).where(F.col("up").isNotNull())
    changes = states.withColumn("_prev", F.lag("up").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("up"))
    )
    return (
        changes.withColumn("down_end", F.lead("event_time").over(w))
        .where(~F.col("up"))
        .select(
            "machine_id",
            F.col("event_time").alias("down_start"),
            "down_end",
            (F.col("down_end") - F.col("event_time")).alias("duration_us"),
            "capacity_cpu",
        )
    )


# --------------------------------------------------------------------------
# Cluster capacity and load per hour


def _ceil_to(c: Column, width: int) -> Column:
    up = c + F.lit(width - 1)
    return up - F.pmod(up, F.lit(width))


def machine_up_segments(me: DataFrame) -> DataFrame:
    """Per machine, the hour ranges ``[hour_from, hour_to)`` with a constant
    state: ``up`` and ``capacity_cpu`` as seen at each hour start.

    Rows at one instant are folded first (an add at that instant wins over a
    remove; the largest capacity wins), then state is carried forward per
    machine and sampled at hour starts: the state at hour ``h`` is the one
    after the last instant ``<= h``. One hash partitioning by machine serves
    both the fold and the per-machine window.
    """
    at_instant = (
        me.where(F.col("machine_id").isNotNull() & real_time("event_time"))
        .repartition("machine_id")
        .groupBy("machine_id", "event_time")
        .agg(
            F.when(F.count_if(_type() == schemas.MACHINE_ADD) > 0, F.lit(True))
            .when(F.count_if(_type() == schemas.MACHINE_REMOVE) > 0, F.lit(False))
            .alias("_status"),
            F.max("capacity_cpu").alias("_cap"),
        )
    )
    w = Window.partitionBy("machine_id").orderBy("event_time")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = at_instant.select(
        "machine_id",
        "event_time",
        F.coalesce(F.last("_status", ignorenulls=True).over(upto), F.lit(False)).alias("up"),
        F.last("_cap", ignorenulls=True).over(upto).alias("capacity_cpu"),
        _ceil_to(F.col("event_time"), schemas.HOUR_US).alias("hour_from"),
    )
    last_in_hour = states.withColumn(
        "_last", F.coalesce(F.lead("hour_from").over(w) != F.col("hour_from"), F.lit(True))
    ).where(F.col("_last"))
    return last_in_hour.select(
        "machine_id",
        "up",
        "capacity_cpu",
        "hour_from",
        F.coalesce(F.lead("hour_from").over(w), F.lit(LAST_HOUR + schemas.HOUR_US)).alias(
            "hour_to"
        ),
    )


def _hours(spark: SparkSession) -> DataFrame:
    return spark.range(N_HOURS).select(
        (F.col("id") * F.lit(schemas.HOUR_US)).alias("hour_start")
    )


# Capacities are summed as exact decimals so that adding and later removing
# a machine's capacity returns the running total exactly to where it was.
_EXACT = "decimal(38,18)"


def cluster_capacity_over_time(spark: SparkSession, me: DataFrame) -> DataFrame:
    """Machines up and their total CPU capacity at every trace hour start.

    Each up segment of a machine contributes +1 machine and +capacity at
    its first hour and the reverse at its end, so the work grows with the
    number of state changes, not machines × hours. A running sum over the
    trace's hours (697 rows, one ordered pass) turns the changes into
    totals.
    """
    end = LAST_HOUR + schemas.HOUR_US
    seg = (
        machine_up_segments(me)
        .where(F.col("up"))
        .select(
            F.greatest("hour_from", F.lit(0)).alias("a"),
            F.least("hour_to", F.lit(end)).alias("b"),
            F.coalesce(F.col("capacity_cpu").cast(_EXACT), F.lit(0).cast(_EXACT)).alias("cap"),
        )
        .where(F.col("b") > F.col("a"))
    )
    both_ends = F.explode(
        F.array(
            F.struct(F.col("a").alias("h"), F.lit(1).alias("n"), F.col("cap").alias("c")),
            F.struct(F.col("b").alias("h"), F.lit(-1).alias("n"), (-F.col("cap")).alias("c")),
        )
    ).alias("d")
    changes = (
        seg.select(both_ends)
        .select(F.col("d.h").alias("hour_start"), F.col("d.n").alias("dn"), F.col("d.c").alias("dc"))
        .where(F.col("hour_start") < F.lit(end))
        .groupBy("hour_start")
        .agg(F.sum("dn").alias("dn"), F.sum("dc").alias("dc"))
    )
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _hours(spark)
        .join(changes, "hour_start", "left")
        .select(
            "hour_start",
            F.sum(F.coalesce("dn", F.lit(0))).over(running).cast("long").alias("n_machines_up"),
            F.sum(F.coalesce("dc", F.lit(0).cast(_EXACT))).over(running).cast("double")
            .alias("capacity_cpu_up"),
        )
        .orderBy("hour_start")
    )


def cluster_load_vs_capacity(spark: SparkSession, tu: DataFrame, me: DataFrame) -> DataFrame:
    """Average CPU in use per trace hour against the capacity of machines up.

    Distinct samples are split over the hours they overlap (a 5-minute
    sample touches at most two) and weighted by the overlap.
    """
    samples = (
        tu.where(F.col("cpu_rate").isNotNull())
        .distinct()
        .select("start_time", "end_time", "cpu_rate")
    )
    parts = split_over_buckets(
        samples, "start_time", "end_time", schemas.HOUR_US, 0, LAST_HOUR + schemas.HOUR_US,
        bucket="hour_start", overlap="_ov",
    )
    used = parts.groupBy("hour_start").agg(
        (F.sum(F.col("cpu_rate") * F.col("_ov").cast("double")) / F.lit(float(schemas.HOUR_US)))
        .alias("avg_cpu_used")
    )
    cap = cluster_capacity_over_time(spark, me)
    return (
        cap.join(used, "hour_start", "left")
        .select(
            "hour_start",
            F.coalesce("avg_cpu_used", F.lit(0.0)).alias("avg_cpu_used"),
            "capacity_cpu_up",
        )
        .withColumn("load_ratio", ratio("avg_cpu_used", "capacity_cpu_up"))
        .orderBy("hour_start")
    )


# --------------------------------------------------------------------------
# Current machine state and attributes, as mergeable partial states
#
# A partial state keeps, per key, the deciding (time, value) pair of each
# field as a struct. Merging two partial states is a ``max`` per field, which
# is associative and commutative, so the final table does not depend on how
# the events were split into batches or in which order they arrived.


def machine_state_partial(me: DataFrame) -> DataFrame:
    """Reduce machine events to one partial state row per machine."""
    t = F.col("event_time")

    def newest(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).alias("v"))))

    return (
        me.where(F.col("machine_id").isNotNull() & real_time("event_time"))
        .groupBy("machine_id")
        .agg(
            F.max(
                F.when(
                    _is_add_or_remove(),
                    F.struct(t.alias("t"), (_type() == schemas.MACHINE_ADD).alias("v")),
                )
            ).alias("updown"),
            F.max(t).alias("last_event_time"),
            newest("capacity_cpu").alias("cpu"),
            newest("capacity_memory").alias("memory"),
            newest("platform_id").alias("platform"),
        )
    )


def merge_machine_states(*states: DataFrame) -> DataFrame:
    """Merge partial machine states (from any batches) into one."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("machine_id").agg(
        F.max("updown").alias("updown"),
        F.max("last_event_time").alias("last_event_time"),
        F.max("cpu").alias("cpu"),
        F.max("memory").alias("memory"),
        F.max("platform").alias("platform"),
    )


def machine_state_view(state: DataFrame) -> DataFrame:
    """The readable table: one row per machine with its current state."""
    return state.select(
        "machine_id",
        F.coalesce(F.col("updown.v"), F.lit(False)).alias("is_up"),
        "last_event_time",
        F.col("cpu.v").alias("capacity_cpu"),
        F.col("memory.v").alias("capacity_memory"),
        F.col("platform.v").alias("platform_id"),
    )


def machine_current_state(me: DataFrame) -> DataFrame:
    """Each machine's latest state: up or down, capacity and platform."""
    return machine_state_view(machine_state_partial(me))


def attribute_state_partial(ma: DataFrame) -> DataFrame:
    """Reduce attribute events to the deciding row per (machine, attribute).

    Latest time wins; at equal times a deletion wins, then the greatest
    value in byte order (NULL lowest). Deletions are kept as tombstones so
    that a later batch holding an older set cannot revive the attribute.
    """
    return (
        ma.where(not_null("event_time", "machine_id", "attribute_name", "attribute_deleted"))
        .groupBy("machine_id", "attribute_name")
        .agg(
            F.max(
                F.struct(
                    F.col("event_time").alias("t"),
                    F.col("attribute_deleted").alias("deleted"),
                    F.col("attribute_value").alias("v"),
                )
            ).alias("decided")
        )
    )


def merge_attribute_states(*states: DataFrame) -> DataFrame:
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("machine_id", "attribute_name").agg(F.max("decided").alias("decided"))


def attribute_state_view(state: DataFrame) -> DataFrame:
    """Current attributes: deciding rows that are not deletions."""
    return state.where(~F.col("decided.deleted")).select(
        "machine_id",
        "attribute_name",
        F.col("decided.v").alias("attribute_value"),
        F.col("decided.t").alias("set_time"),
    )


def machine_current_attributes(ma: DataFrame) -> DataFrame:
    return attribute_state_view(attribute_state_partial(ma))


def attribute_churn_per_day(ma: DataFrame) -> DataFrame:
    """Per attribute name and trace day: attributes set, changed and deleted.

    Each (machine, attribute) timeline is ordered by time (a deletion last
    at a tie, then by value). A row is ``set`` when the attribute was
    absent or deleted before it, ``changed`` when it replaces a different
    value, ``deleted`` when it deletes a present attribute; repeats of the
    current state count as nothing. Repeated rows count once.
    """
    rows = (
        ma.where(
            not_null("event_time", "machine_id", "attribute_name", "attribute_deleted")
            & real_time("event_time")
        )
        .select("machine_id", "attribute_name", "event_time", "attribute_deleted", "attribute_value")
        .distinct()
    )
    w = Window.partitionBy("machine_id", "attribute_name").orderBy(
        "event_time", "attribute_deleted", F.col("attribute_value").asc_nulls_first()
    )
    prev_present = F.coalesce(~F.lag("attribute_deleted").over(w), F.lit(False))
    prev_value = F.lag("attribute_value").over(w)
    marked = rows.select(
        "attribute_name",
        F.floor(F.col("event_time") / F.lit(schemas.DAY_US)).cast("long").alias("day"),
        F.when(~F.col("attribute_deleted") & ~prev_present, F.lit("set"))
        .when(
            ~F.col("attribute_deleted") & prev_present & ~F.col("attribute_value").eqNullSafe(prev_value),
            F.lit("changed"),
        )
        .when(F.col("attribute_deleted") & prev_present, F.lit("deleted"))
        .alias("kind"),
    )
    return (
        marked.where(F.col("kind").isNotNull())
        .groupBy("attribute_name", "day")
        .agg(
            F.count_if(F.col("kind") == "set").alias("n_set"),
            F.count_if(F.col("kind") == "changed").alias("n_changed"),
            F.count_if(F.col("kind") == "deleted").alias("n_deleted"),
        )
    )


# --------------------------------------------------------------------------
# Jobs: (spark, root) entry points


def _me(spark, root, fmt):
    return read_table(spark, root, schemas.MACHINE_EVENTS, fmt)


def cpu_capacity_distribution_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return cpu_capacity_distribution(_me(spark, root, fmt))


CAPACITY_REPORT_SCHEMA = "capacity_cpu double, n_machines bigint"


def machine_capacity_report(
    spark: SparkSession, root: str, out: str, fmt: str = "csv"
) -> DataFrame:
    """Write the capacity distribution as a one-file CSV report at ``out``,
    sorted by capacity, replacing earlier output; return it read back."""
    write_report(cpu_capacity_distribution_job(spark, root, fmt), out, ["capacity_cpu"])
    return read_report(spark, out, CAPACITY_REPORT_SCHEMA)


def machine_event_history_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return machine_event_history(_me(spark, root, fmt))


def machine_downtime_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return machine_downtime(_me(spark, root, fmt))


def maintenance_capacity_loss_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return maintenance_capacity_loss(_me(spark, root, fmt))


def attribute_churn_per_day_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return attribute_churn_per_day(read_table(spark, root, schemas.MACHINE_ATTRIBUTES, fmt))


def machine_down_intervals_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return machine_down_intervals(_me(spark, root, fmt))


def capacity_loss_intervals_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return capacity_loss_intervals(_me(spark, root, fmt))


def cluster_capacity_over_time_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return cluster_capacity_over_time(spark, _me(spark, root, fmt))


def cluster_load_vs_capacity_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    tu = read_table(spark, root, schemas.TASK_USAGE, fmt)
    return cluster_load_vs_capacity(spark, tu, _me(spark, root, fmt))


def machine_current_state_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return machine_current_state(_me(spark, root, fmt))


def machine_current_attributes_job(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame:
    return machine_current_attributes(read_table(spark, root, schemas.MACHINE_ATTRIBUTES, fmt))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the trace tables as views.

_KEPT = (
    "(SELECT * FROM machine_events WHERE capacity_cpu IS NOT NULL AND event_time IS NOT NULL "
    "AND event_time <> 9223372036854775807)"
)

CPU_CAPACITY_DISTRIBUTION_SQL = """
SELECT capacity_cpu, count(DISTINCT machine_id) AS n_machines
FROM machine_events WHERE capacity_cpu IS NOT NULL AND machine_id IS NOT NULL
GROUP BY capacity_cpu
"""

MACHINE_EVENT_HISTORY_SQL = f"""
SELECT machine_id, capacity_cpu,
       list({{'event_time': event_time, 'event_type': event_type}}
            ORDER BY event_time, event_type DESC) AS events
FROM {_KEPT} k WHERE event_type IN (0, 1)
GROUP BY machine_id, capacity_cpu
"""

MACHINE_DOWNTIME_SQL = f"""
WITH g AS (
  SELECT machine_id, capacity_cpu,
         sum(CASE WHEN event_type = 0 THEN event_time ELSE -event_time END) AS s,
         arg_max(event_type, (event_time, CASE WHEN event_type = 0 THEN 1 ELSE 0 END)) AS last_type
  FROM {_KEPT} k WHERE event_type IN (0, 1) GROUP BY machine_id, capacity_cpu)
SELECT machine_id, capacity_cpu,
       CAST(s + CASE WHEN last_type = 1 THEN (SELECT max(event_time) FROM {_KEPT} k2) ELSE 0 END
            AS BIGINT) AS total_down_time
FROM g
"""

MAINTENANCE_CAPACITY_LOSS_SQL = f"""
WITH d AS ({MACHINE_DOWNTIME_SQL}),
l AS (SELECT sum(capacity_cpu * total_down_time) AS lost FROM d),
i AS (SELECT sum(capacity_cpu * (SELECT max(event_time) FROM {_KEPT} k2)) AS ideal FROM {_KEPT} k)
SELECT l.lost AS lost_capacity, i.ideal AS ideal_capacity,
       CASE WHEN i.ideal = 0 OR i.ideal IS NULL THEN NULL
            ELSE round_even(100.0 * l.lost / i.ideal, 2) END AS lost_pct
FROM l, i
"""

CAPACITY_LOSS_INTERVALS_SQL = f"""
WITH r AS (
  SELECT machine_id, event_time, event_type, capacity_cpu,
         row_number() OVER (PARTITION BY machine_id
                            ORDER BY event_time, event_type DESC, capacity_cpu) AS rn
  FROM {_KEPT} k),
s AS (
  SELECT capacity_cpu,
         coalesce(lead(event_time) OVER (PARTITION BY machine_id ORDER BY rn),
                  (SELECT max(event_time) FROM {_KEPT} k2)) - event_time AS span,
         last_value(CASE WHEN event_type IN (0, 1) THEN event_type = 1 END IGNORE NULLS)
           OVER (PARTITION BY machine_id ORDER BY rn
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS down
  FROM r)
SELECT sum(CASE WHEN down THEN capacity_cpu * span ELSE 0.0 END) AS lost_capacity,
       sum(capacity_cpu * span) AS ideal_capacity,
       CASE WHEN sum(capacity_cpu * span) = 0 THEN NULL
            ELSE round_even(100.0 * sum(CASE WHEN down THEN capacity_cpu * span ELSE 0.0 END)
                            / sum(capacity_cpu * span), 2) END AS lost_pct
FROM s
"""

MACHINE_DOWN_INTERVALS_SQL = """
WITH e AS (SELECT * FROM machine_events WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
           AND event_time <> 9223372036854775807),
i AS (SELECT machine_id, event_time,
             CASE WHEN count(*) FILTER (WHERE event_type = 0) > 0 THEN true
                  WHEN count(*) FILTER (WHERE event_type = 1) > 0 THEN false END AS st,
             max(capacity_cpu) AS cap
      FROM e GROUP BY 1, 2),
s AS (SELECT machine_id, event_time,
             last_value(st IGNORE NULLS) OVER w AS up,
             last_value(cap IGNORE NULLS) OVER w AS capacity_cpu
      FROM i WINDOW w AS (PARTITION BY machine_id ORDER BY event_time
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT *, lag(up) OVER (PARTITION BY machine_id ORDER BY event_time) AS prev
      FROM s WHERE up IS NOT NULL),
d AS (SELECT *, lead(event_time) OVER (PARTITION BY machine_id ORDER BY event_time) AS down_end
      FROM c WHERE prev IS NULL OR prev <> up)
SELECT machine_id, event_time AS down_start, down_end, down_end - event_time AS duration_us,
       capacity_cpu
FROM d WHERE NOT up
"""

# Brute force over every (machine, hour) pair: fine for a test oracle.
CLUSTER_CAPACITY_OVER_TIME_SQL = f"""
WITH h AS (SELECT range * 3600000000 AS hour_start FROM range({N_HOURS})),
e AS (SELECT * FROM machine_events WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
      AND event_time <> 9223372036854775807),
m AS (SELECT DISTINCT machine_id FROM e),
st AS (
  SELECT h.hour_start, m.machine_id,
    (SELECT arg_max(event_type = 0, (event_time, CASE WHEN event_type = 0 THEN 1 ELSE 0 END))
     FROM e WHERE e.machine_id = m.machine_id AND e.event_type IN (0, 1)
       AND e.event_time <= h.hour_start) AS up,
    (SELECT arg_max(capacity_cpu, (event_time, capacity_cpu)) FROM e
     WHERE e.machine_id = m.machine_id AND e.capacity_cpu IS NOT NULL
       AND e.event_time <= h.hour_start) AS cap
  FROM h, m)
SELECT h.hour_start, count(st.machine_id) FILTER (WHERE st.up) AS n_machines_up,
       coalesce(sum(st.cap) FILTER (WHERE st.up), 0.0) AS capacity_cpu_up
FROM h LEFT JOIN st USING (hour_start) GROUP BY h.hour_start
"""

CLUSTER_LOAD_VS_CAPACITY_SQL = f"""
WITH c AS ({CLUSTER_CAPACITY_OVER_TIME_SQL}),
u AS (SELECT DISTINCT * FROM task_usage WHERE cpu_rate IS NOT NULL),
x AS (
  SELECT c.hour_start,
         coalesce(sum(u.cpu_rate * (least(u.end_time, c.hour_start + 3600000000)
                                    - greatest(u.start_time, c.hour_start))), 0) / 3600000000.0
           AS used
  FROM c LEFT JOIN u ON u.start_time < c.hour_start + 3600000000 AND u.end_time > c.hour_start
  GROUP BY c.hour_start)
SELECT c.hour_start, x.used AS avg_cpu_used, c.capacity_cpu_up,
       CASE WHEN c.capacity_cpu_up = 0 THEN NULL ELSE x.used / c.capacity_cpu_up END AS load_ratio
FROM c JOIN x USING (hour_start)
"""

MACHINE_CURRENT_STATE_SQL = """
WITH e AS (SELECT * FROM machine_events WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
           AND event_time <> 9223372036854775807)
SELECT machine_id,
       coalesce(arg_max(event_type = 0, (event_time, CASE WHEN event_type = 0 THEN 1 ELSE 0 END))
                  FILTER (WHERE event_type IN (0, 1)), false) AS is_up,
       max(event_time) AS last_event_time,
       arg_max(capacity_cpu, (event_time, capacity_cpu))
         FILTER (WHERE capacity_cpu IS NOT NULL) AS capacity_cpu,
       arg_max(capacity_memory, (event_time, capacity_memory))
         FILTER (WHERE capacity_memory IS NOT NULL) AS capacity_memory,
       arg_max(platform_id, (event_time, platform_id))
         FILTER (WHERE platform_id IS NOT NULL) AS platform_id
FROM e GROUP BY machine_id
"""

MACHINE_CURRENT_ATTRIBUTES_SQL = """
WITH d AS (
  SELECT machine_id, attribute_name,
         arg_max((attribute_deleted, attribute_value, event_time),
                 (event_time, attribute_deleted, attribute_value IS NOT NULL, attribute_value))
           AS r
  FROM machine_attributes
  WHERE event_time IS NOT NULL AND machine_id IS NOT NULL AND attribute_name IS NOT NULL
    AND attribute_deleted IS NOT NULL
  GROUP BY machine_id, attribute_name)
SELECT machine_id, attribute_name, r[2] AS attribute_value, r[3] AS set_time
FROM d WHERE NOT r[1]
"""

ATTRIBUTE_CHURN_PER_DAY_SQL = """
WITH r AS (SELECT DISTINCT machine_id, attribute_name, event_time, attribute_deleted, attribute_value
           FROM machine_attributes
           WHERE event_time IS NOT NULL AND machine_id IS NOT NULL AND attribute_name IS NOT NULL
             AND attribute_deleted IS NOT NULL AND event_time <> 9223372036854775807),
p AS (SELECT *,
             lag(attribute_deleted) OVER w AS prev_deleted,
             lag(attribute_value) OVER w AS prev_value,
             row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY machine_id, attribute_name
                          ORDER BY event_time, attribute_deleted, attribute_value NULLS FIRST)),
k AS (SELECT attribute_name, event_time // 86400000000 AS day,
             CASE WHEN NOT attribute_deleted AND (rn = 1 OR prev_deleted) THEN 'set'
                  WHEN NOT attribute_deleted AND rn > 1 AND NOT prev_deleted
                       AND attribute_value IS DISTINCT FROM prev_value THEN 'changed'
                  WHEN attribute_deleted AND rn > 1 AND NOT prev_deleted THEN 'deleted' END AS kind
      FROM p)
SELECT attribute_name, day, count(*) FILTER (WHERE kind = 'set') AS n_set,
       count(*) FILTER (WHERE kind = 'changed') AS n_changed,
       count(*) FILTER (WHERE kind = 'deleted') AS n_deleted
FROM k WHERE kind IS NOT NULL GROUP BY 1, 2
"""
