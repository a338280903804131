"""Which machines could be switched off, if running tasks moved closer together.

Machines are dealt into groups of about ``GROUP_MACHINES``, each with the tasks
that run there, and all groups are packed at once. A larger group finds a few
more machines to switch off, but takes longer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, not_null
from tracelens.plans.runs import run_intervals
from tracelens.sources import read_table

GROUP_MACHINES = 200
#: Sums of requests may pass a capacity by this much through rounding alone.
ROUNDING = 1e-9


def machines_at(me: DataFrame, at: int) -> DataFrame:
    """Machines that are up at a time, with their capacities then."""
    rows = me.where(F.col("machine_id").isNotNull() & (F.col("event_time") <= at))
    is_add = F.col("event_type") == schemas.MACHINE_ADD
    changed = F.when(is_add | (F.col("event_type") == schemas.MACHINE_REMOVE), F.struct("event_time", is_add.alias("up")))

    def latest(name: str):
        return F.max(F.when(F.col(name).isNotNull(), F.struct("event_time", name)))[name].alias(name)

    found = rows.groupBy("machine_id").agg(F.max(changed)["up"].alias("up"), latest("capacity_cpu"), latest("capacity_memory"))
    return found.where("up").drop("up")


def busiest_hour(te: DataFrame) -> int:
    """The first hour start at which most tasks run."""
    ends = F.coalesce("end_time", "next_start", F.lit(schemas.TRACE_END + schemas.HOUR_US))
    steps = [F.struct(F.ceil(time / F.lit(schemas.HOUR_US)).alias("hour"), F.lit(n).alias("n")) for time, n in ((F.col("start_time"), 1), (ends, -1))]
    changes = run_intervals(te).select(F.inline(F.array(*steps))).groupBy("hour").agg(F.sum("n").alias("n"))
    running = changes.select("hour", F.sum("n").over(Window.orderBy("hour")).alias("n"))
    first = running.orderBy(F.desc("n"), "hour").first()
    return first["hour"] * schemas.HOUR_US if first else 0


def tasks_at(te: DataFrame, tc: DataFrame, at: int) -> DataFrame:
    """Tasks that run at a time: machine, requests (the largest so far), and what keeps them from moving freely.

    ``fixed`` tasks have placement constraints and stay. Tasks that are
    ``apart`` never share a machine with another such task of their job.
    """
    # Later rows only say when a run ends.
    ends = F.coalesce("end_time", "next_start", F.lit(schemas.AFTER_TRACE))
    running = run_intervals(te).where((F.col("start_time") <= at) & (ends > at) & F.col("machine_id").isNotNull())
    requests = te.where(not_null(*TASK_KEY) & (F.col("event_time") <= at)).groupBy(*TASK_KEY).agg(
        F.coalesce(F.max("cpu_request"), F.lit(0.0)).alias("cpu"),
        F.coalesce(F.max("memory_request"), F.lit(0.0)).alias("memory"),
        F.coalesce(F.bool_or("machine_restrictions"), F.lit(False)).alias("apart"),
    )
    constrained = tc.where(not_null(*TASK_KEY) & (F.col("event_time") <= at)).select(*TASK_KEY, F.lit(True).alias("fixed")).distinct()
    return (
        running.select(*TASK_KEY, "machine_id")
        .join(requests, TASK_KEY)
        .join(constrained, TASK_KEY, "left")
        .withColumn("fixed", F.coalesce("fixed", F.lit(False)))
    )


def pack(machines: pd.DataFrame, tasks: pd.DataFrame) -> np.ndarray:
    """The machine of each task after emptying as many machines as a greedy search finds.

    Machines are tried from the least used on. One is emptied only if each of its
    tasks, largest first, fits on another machine in use; the fullest one is taken.
    """
    ids = machines["machine_id"].to_numpy()
    place = pd.Index(ids).get_indexer(tasks["machine_id"])
    size = tasks[["cpu", "memory"]].to_numpy()
    room = machines[["capacity_cpu", "capacity_memory"]].to_numpy(dtype=float, na_value=0.0)
    capacity = np.where(room > 0, room, np.inf).copy()
    np.subtract.at(room, place, size)
    in_use = np.bincount(place, minlength=len(ids)) > 0
    apart = tasks["apart"].to_numpy()
    jobs, fixed = tasks["job_id"].to_numpy(), tasks["fixed"].to_numpy()
    fill = 1 - room / capacity
    for source in np.lexsort((ids, fill.max(axis=1))):
        own = np.flatnonzero(place == source)
        if not len(own) or fixed[own].any():
            continue
        old_room, old_place = room.copy(), place.copy()
        in_use[source] = False
        for task in own[np.lexsort((own, -size[own].max(axis=1)))]:
            fits = in_use & (room + ROUNDING >= size[task]).all(axis=1)
            if apart[task]:
                fits[place[apart & (jobs == jobs[task]) & (place != source)]] = False
            if not fits.any():
                room, place, in_use[source] = old_room, old_place, True
                break
            left = np.where(fits, (room / capacity).min(axis=1), np.inf)
            place[task] = left.argmin()
            room[place[task]] -= size[task]
            room[source] += size[task]
    return ids[place]


def consolidated_tasks(machines: DataFrame, tasks: DataFrame) -> DataFrame:
    """``tasks`` on machines that are up, each with its ``planned_machine_id``."""
    n_groups = F.greatest(F.ceil(machines.agg(F.count(F.lit(1))).scalar() / F.lit(GROUP_MACHINES)), F.lit(1))
    group = F.pmod(F.xxhash64("machine_id"), n_groups).alias("group")
    schema = tasks.select(*TASK_KEY, "machine_id", "cpu", "memory", F.col("machine_id").alias("planned_machine_id")).schema

    def plan(machines: pd.DataFrame, tasks: pd.DataFrame) -> pd.DataFrame:
        machines = machines.sort_values("machine_id", ignore_index=True)
        tasks = tasks[tasks["machine_id"].isin(machines["machine_id"])].sort_values(TASK_KEY, ignore_index=True)
        return tasks.assign(planned_machine_id=pack(machines, tasks) if len(tasks) else tasks["machine_id"])[schema.names]

    return machines.select("*", group).groupBy("group").cogroup(tasks.select("*", group).groupBy("group")).applyInPandas(plan, schema)


def machine_consolidation_plan(te: DataFrame, tc: DataFrame, me: DataFrame, at: int) -> DataFrame:
    """Per machine that is up at ``at``: its tasks now and as planned, and whether it can be switched off.

    No machine gets more than its capacity in CPU or memory. One that is already
    beyond it, as schedulers promise more than they have, gets nothing more.
    """
    machines = machines_at(me, at)
    tasks = consolidated_tasks(machines, tasks_at(te, tc, at)).select(
        "cpu", "memory", F.inline(F.array(*[F.struct(F.col(c).alias("machine_id"), F.lit(p).alias("planned")) for c, p in (("machine_id", False), ("planned_machine_id", True))]))
    )
    planned = F.col("planned")
    totals = tasks.groupBy("machine_id").agg(
        F.count_if(~planned).alias("n_tasks"),
        F.count_if(planned).alias("n_tasks_planned"),
        F.sum(F.when(planned, F.col("cpu"))).alias("cpu_planned"),
        F.sum(F.when(planned, F.col("memory"))).alias("memory_planned"),
    )
    return machines.join(totals, "machine_id", "left").na.fill(0, totals.columns[1:]).withColumn("can_switch_off", F.col("n_tasks_planned") == 0)


def machine_consolidation_plan_job(spark: SparkSession, root: str, fmt: str = "parquet", at: int | None = None) -> DataFrame:
    """The plan for a time, or else for the busiest hour."""
    te, tc, me = (read_table(spark, root, t, fmt) for t in (schemas.TASK_EVENTS, schemas.TASK_CONSTRAINTS, schemas.MACHINE_EVENTS))
    return machine_consolidation_plan(te, tc, me, busiest_hour(te) if at is None else at)
