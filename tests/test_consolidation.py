"""The consolidation plan, on clusters made up for the test."""

import numpy as np
import pandas as pd
import pytest

from tracelens import schemas
from tracelens.plans import consolidation


def packed(capacities, tasks):
    """Machines 0, 1, ... with equal CPU and memory; tasks of (machine, size, job, apart, fixed)."""
    machines = pd.DataFrame({"machine_id": range(len(capacities)), "capacity_cpu": capacities, "capacity_memory": capacities})
    frame = pd.DataFrame(tasks, columns=["machine_id", "cpu", "job_id", "apart", "fixed"]).assign(memory=lambda t: t["cpu"])
    return consolidation.pack(machines, frame).tolist()


def test_least_used_machines_are_emptied_into_the_fullest():
    assert packed([1.0, 1.0, 1.0], [(0, 0.1, 1, False, False), (1, 0.5, 2, False, False), (2, 0.8, 3, False, False)]) == [2, 1, 2]
    # Exactly full is not overfull; all or nothing of a machine moves.
    assert packed([1.0, 1.0], [(0, 0.3, 1, False, False), (1, 0.7, 2, False, False)]) == [1, 1]
    assert packed([1.0, 1.0], [(0, 0.2, 1, False, False), (0, 0.2, 1, False, False), (1, 0.7, 2, False, False)]) == [0, 0, 1]


def test_constraints_separation_and_unknown_capacity_are_kept():
    assert packed([1.0, 1.0], [(0, 0.1, 1, True, False), (1, 0.5, 1, True, False)]) == [0, 1]
    assert packed([1.0, 1.0], [(0, 0.1, 1, True, False), (1, 0.5, 2, True, False)]) == [1, 1]
    assert packed([1.0, 1.0], [(0, 0.1, 1, False, True), (1, 0.5, 1, False, False)]) == [0, 0]
    assert packed([1.0, None], [(0, 0.1, 1, False, True), (1, 0.5, 1, False, False)]) == [0, 0]
    # An overfull machine gets nothing.
    assert packed([1.0, 1.0], [(0, 0.1, 1, False, False), (1, 0.7, 2, False, False), (1, 0.7, 3, False, False)]) == [0, 1, 1]


@pytest.mark.parametrize("group_machines", [5, 1000])
def test_plan_keeps_every_task_and_no_machine_is_overfull(spark, monkeypatch, group_machines):
    monkeypatch.setattr(consolidation, "GROUP_MACHINES", group_machines)
    rng = np.random.default_rng(1)
    me = [(0, m, 0, "p", 0.5 + 0.5 * (m % 2), 1.0) for m in range(40)] + [(50, 39, 1, "p", None, None), (200, 0, 1, "p", None, None)]
    te = [(10, None, j, i, int(rng.integers(40)), 1, "u", 0, 0, float(rng.random() / 8), float(rng.random() / 8), None, bool(j % 2)) for j in range(20) for i in range(4)]
    te += te[:5] + [(90, None, 0, 0, None, 4, "u", 0, 0, None, None, None, None), (150, None, 0, 1, None, 4, "u", 0, 0, None, None, None, None)]
    tables = [spark.createDataFrame(rows, schemas.schema(t)) for t, rows in (
        (schemas.TASK_EVENTS, te), (schemas.TASK_CONSTRAINTS, [(10, 4, 0, 0, "a", "x")]), (schemas.MACHINE_EVENTS, me))]
    plan = consolidation.machine_consolidation_plan(*tables, at=100).toPandas()
    gone = sum(t[4] == 39 for t in te[:80])
    assert sorted(plan["machine_id"]) == list(range(39))
    assert plan["n_tasks"].sum() == plan["n_tasks_planned"].sum() == 79 - gone
    assert (plan["cpu_planned"] <= plan["capacity_cpu"] + 1e-9).all() and (plan["memory_planned"] <= plan["capacity_memory"] + 1e-9).all()
    assert plan["can_switch_off"].sum() > (plan["n_tasks"] == 0).sum()
    assert consolidation.busiest_hour(tables[0]) == schemas.HOUR_US
    empty = [t.limit(0) for t in tables]
    assert consolidation.machine_consolidation_plan(*empty, at=100).count() == 0
    assert consolidation.machine_consolidation_plan(empty[0], empty[1], tables[2], at=100).where("can_switch_off").count() == 39


def test_plan_of_the_trace(spark, mid_root):
    plan = consolidation.machine_consolidation_plan_job(spark, mid_root).toPandas()
    assert plan["n_tasks"].sum() == plan["n_tasks_planned"].sum() > 0
