"""Runs, lost work, outages and advice: against SQL, and on a trace small enough to work out by hand."""

import random

import pytest
from oracle import assert_same

from tracelens import schemas
from tracelens.plans import advice, runs

QUERIES = [
    (runs.task_runs_job, runs.TASK_RUNS_SQL),
    (runs.lost_work_by_priority_job, runs.LOST_WORK_BY_PRIORITY_SQL),
    (runs.outage_impact_job, runs.OUTAGE_IMPACT_SQL),
    (runs.user_peak_demand_job, runs.USER_PEAK_DEMAND_SQL),
    (runs.eviction_load_relation_job, runs.EVICTION_LOAD_RELATION_SQL),
    (advice.memory_request_advice_job, advice.MEMORY_REQUEST_ADVICE_SQL),
    (advice.machine_slowdown_job, advice.MACHINE_SLOWDOWN_SQL),
]


@pytest.mark.parametrize("job, sql", QUERIES, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, mid_root, odd_root, job, sql):
    for root in (mid_root, odd_root):
        assert_same(job(spark, root), root, sql)


MARK = schemas.AFTER_TRACE


def task_events(spark, rows):
    """Rows of (time, job, index, machine, type, priority)."""
    full = [(t, None, job, i, machine, kind, "u", 0, priority, None, None, None, None) for t, job, i, machine, kind, priority in rows]
    return spark.createDataFrame(full, schemas.schema(schemas.TASK_EVENTS))


def usage(spark, rows):
    """Rows of (start, end, job, index, machine, cpu rate, largest memory, cycles per instruction)."""
    full = [(s, e, job, i, m, cpu, None, None, None, None, mem, None, None, None, None, cycles, None, None, None, None) for s, e, job, i, m, cpu, mem, cycles in rows]
    return spark.createDataFrame(full, schemas.schema(schemas.TASK_USAGE))


EVENTS = [
    (0, 1, 0, None, 0, 3), (10, 1, 0, 7, 1, 3), (10, 1, 0, 8, 1, 3), (10, 1, 0, 8, 1, 3), (10, 1, 0, 8, 2, 3),
    (20, 1, 0, 8, 2, 3), (20, 1, 0, 8, 3, 3), (20, 1, 0, 9, 1, 3), (30, 1, 0, 9, 1, 3), (40, 1, 0, 9, 4, 3),
    (15, 2, 0, 8, 1, None), (MARK, 2, 0, 8, 4, None), (None, 2, 0, 8, 4, None), (5, 3, 0, None, 1, 1), (3, None, 0, 8, 1, 1),
]


def test_runs_with_ties_and_missing_ends(spark):
    s = 1_000_000
    samples = [(9, 9 + s, 1, 0, 8, 1.0, None, None), (10, 10 + s, 1, 0, 8, 1.0, None, None), (10, 10 + s, 1, 0, 8, 1.0, None, None)]
    samples += [(19, 19 + s, 1, 0, 8, 2.0, None, None), (20, 20 + s, 1, 0, 8, 4.0, None, None), (99, 99 + s, 1, 0, 8, 8.0, None, None), (50, 40, 2, 0, 8, 1.0, None, None)]
    te, tu = task_events(spark, EVENTS), usage(spark, samples)
    assert sorted(map(tuple, runs.task_runs(te, tu).collect()), key=str) == [
        (1, 0, 10, 8, 20, 3, 3.0),
        (1, 0, 20, 9, None, None, 4.0),
        (1, 0, 30, 9, 40, 4, 8.0),
        (2, 0, 15, 8, None, None, 0.0),
        (3, 0, 5, None, None, None, 0.0),
    ]
    lost = {r.priority: r[1:] for r in runs.lost_work_by_priority(te, tu).collect()}
    assert lost == {3: (3, 1, 15.0, 3.0, 0.2), None: (1, 0, 0.0, 0.0, None), 1: (1, 0, 0.0, 0.0, None)}


def test_outages_count_the_runs_they_hit(spark):
    rows = [(0, 8, 0), (10, 8, 1), (20, 8, 1), (20, 8, 1), (25, 8, 0), (30, 8, 1), (MARK, 8, 0), (5, 9, 1), (5, 9, 0)]
    me = spark.createDataFrame([(*r, "p", 0.5, 0.5) for r in rows], schemas.schema(schemas.MACHINE_EVENTS))
    found = sorted(map(tuple, runs.outage_impact(me, task_events(spark, EVENTS)).collect()))
    # At 10, the run that starts then is not yet in progress.
    assert found == [(8, 10, 25, 0, 0, 0, None), (8, 20, 25, 2, 1, 1, 0.0), (8, 30, None, 1, 0, 0, None), (9, 5, 5, 0, 0, 0, None)]


def test_a_task_with_most_samples_is_split(spark):
    """Sums by run are formed on both sides of a shuffle, and skewed partitions of the join are divided."""
    te = task_events(spark, [(10 * i, j, 0, 1, 1, 0) for j in range(50) for i in range(3)])
    tu = usage(spark, [(i, i + 1_000_000, max(0, i - 19_950), 0, 1, 1.0, 0.5, float(i)) for i in range(20_000)])
    options = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        found = runs.task_runs(te, tu)
        assert sum(r.cpu_seconds for r in found.collect()) == 20_000
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_kth_smallest_without_sorting_whole_groups(spark):
    rng = random.Random(1)
    values = [(f"n{i % 7}" if i > 900 else "hot", rng.choice([0.0, 0.5, rng.random(), rng.random() / 5000, 3.5])) for i in range(1000)]
    found = advice._kth_smallest(spark.createDataFrame(values, "name string, peak double"), "name", "peak", 95).collect()
    groups = {}
    for name, value in values:
        groups.setdefault(name, []).append(value)
    assert {r.name: r.kth for r in found} == {k: sorted(v)[-(-95 * len(v) // 100) - 1] for k, v in groups.items()}


def test_slow_machines_stand_out(spark):
    rows = [(i, i + 1, job, 0, m, None, None, (1.0 + job) * (1.5 if m == 3 else 1.0)) for i in range(4) for job in (1, 2) for m in (1, 2, 3)]
    rows += [(0, 1, 9, 0, 4, None, None, 50.0), rows[0]]
    found = {r.machine_id: r for r in advice.machine_slowdown(usage(spark, rows)).collect()}
    assert set(found) == {1, 2, 3} and (found[3].n_samples, found[3].n_jobs, found[3].slowdown) == (8, 2, 1.5)
    assert found[1].slowdown == 0.8


def test_peak_demand_of_users(spark):
    h = schemas.HOUR_US

    def row(t, job, kind, user="u", cpu=None, memory=None):
        return (t, None, job, 0, 1, kind, user, 0, 0, cpu, memory, None, None)

    rows = [row(5, 1, 1, cpu=0.5), row(h, 1, 4, cpu=0.25), row(h, 2, 1, memory=0.5), row(h, 2, 1, memory=0.5)]
    # One run starts as another ends; the peak of two comes an hour later and again at the end.
    rows += [row(2 * h + 1, 3, 1, cpu=0.375), row(3 * h, 3, 2), row(9 * h, 4, 1), row(1, 5, 1, user=None), row(1, 6, 1, user="U "), row(2, 7, 0, user="v")]
    te = spark.createDataFrame(rows, schemas.schema(schemas.TASK_EVENTS))
    assert sorted(map(tuple, runs.user_peak_demand(te).collect())) == [("U ", 1, 1, 0.0, 0.0), ("u", 2, 2 * h + 1, 0.5, 0.5)]
    assert runs.user_peak_demand(te.limit(0)).count() == 0
