"""Job and usage analyses on a trace made up for the test, small enough to
work out by hand.

Fractions are multiples of 1/8, so sums are exact in any order. Job J needs
64 bits.
"""

import pytest

from tracelens import schemas
from tracelens.plans import jobs as jb
from tracelens.plans import usage as us

J = 6_000_000_000

JOB_EVENTS = [
    (0, None, 10, 0, "u1", 0, "n1", "l1"),
    (5, None, 10, 1, "u1", 0, "n1", "l1"),
    (0, None, 20, 0, "u2", 2, "n2", "l2"),
    (9, None, 20, 8, "u2", 3, "n2", "l2"),
    (0, None, 30, 0, "u3", None, "n3", "l3"),
    (0, None, J, 0, "u4", 1, "n4", "l4"),
]

TASK_EVENTS = [
    (0, None, 10, 0, None, 0, "u1", 0, 0, 0.125, 0.25, 0.0, False),
    (10, None, 10, 0, 1, 1, "u1", 0, 0, 0.125, 0.25, 0.0, False),
    (20, None, 10, 0, 1, 2, "u1", 0, 0, 0.125, 0.25, 0.0, False),
    (30, None, 10, 0, 2, 1, "u1", 0, 0, 0.25, 0.125, 0.0, False),
    (40, None, 10, 0, 2, 2, "u1", 0, 0, None, None, None, False),
    (10, None, 10, 1, 1, 1, "u1", 0, 0, 0.25, 0.25, 0.0, True),
    (10, None, 20, 0, 3, 1, "u2", 2, 2, 0.5, 0.5, 0.0, False),
    (50, None, 20, 0, 3, 8, "u2", 3, 9, 0.5, 0.5, 0.0, False),
    (0, None, 30, 0, None, 0, "u3", None, 2, 0.5, None, None, None),
    (3000000000, None, J, 0, 4000000000, 1, "u4", 1, 2, 0.5, 0.25, 0.0, False),
    (3000000100, None, J, 0, 4000000000, 2, "u4", 1, 2, 0.5, 0.25, 0.0, False),
]


def _usage(start, end, job, idx, machine, cpu, mem):
    return (start, end, job, idx, machine, cpu, mem) + (None,) * 13


TASK_USAGE = [
    _usage(0, 300, 10, 0, 1, 0.125, 0.25),
    _usage(300, 600, 10, 0, 2, 0.25, 0.125),
    _usage(0, 300, 10, 1, 1, 0.125, 0.125),
    _usage(0, 300, 20, 0, 3, 0.5, 0.25),
    _usage(300, 600, 20, 0, 3, 0.25, None),
    _usage(300, 450, 40, 0, 3, 0.125, 0.125),
    _usage(600, 900, 10, 1, 1, None, 0.5),
    _usage(3000000000, 3000000100, J, 0, 4000000000, 0.25, 0.5),
]


@pytest.fixture(scope="module")
def trace(spark):
    return (
        spark.createDataFrame(JOB_EVENTS, schemas.schema(schemas.JOB_EVENTS)),
        spark.createDataFrame(TASK_EVENTS, schemas.schema(schemas.TASK_EVENTS)),
        spark.createDataFrame(TASK_USAGE, schemas.schema(schemas.TASK_USAGE)),
    )


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_job_shape(trace):
    je, te, _ = trace
    assert rows(jb.tasks_per_job(te)) == [(10, 2), (20, 1), (30, 1), (J, 1)]
    assert rows(jb.avg_tasks_per_job(te)) == [(1.25, 1)]
    assert rows(jb.job_classes(je)) == [(10, 0), (20, 2), (20, 3), (J, 1)]
    assert rows(jb.task_class_priorities(te)) == [(10, 0, 0), (20, 2, 2), (20, 3, 9), (J, 1, 2)]
    assert rows(jb.job_task_classes(je, te)) == [
        (10, 0, 0, 0),
        (20, 2, 2, 2),
        (20, 2, 3, 9),
        (20, 3, 2, 2),
        (20, 3, 3, 9),
        (J, 1, 1, 2),
    ]
    assert rows(jb.class_priority_correlation(te)) == [(0.882994,)]
    assert rows(jb.machines_per_job(te)) == [(10, 2), (20, 1), (J, 1)]
    assert rows(jb.single_machine_job_share(te)) == [(2, 3, 66.666667)]


def test_requests_and_usage(trace):
    _, te, tu = trace
    assert rows(us.task_requests(te)) == [
        (10, 0, 0.25, 0.25),
        (10, 1, 0.25, 0.25),
        (20, 0, 0.5, 0.5),
        (J, 0, 0.5, 0.25),
    ]
    assert rows(us.task_consumption(tu)) == [
        (10, 0, 0.375, 0.375),
        (10, 1, 0.125, 0.125),
        (20, 0, 0.5, 0.25),
        (40, 0, 0.125, 0.125),
        (J, 0, 0.25, 0.5),
    ]
    assert rows(us.request_vs_usage(te, tu)) == [
        ("10_0", 0.25, 0.25, 0.375, 0.375),
        ("10_1", 0.25, 0.25, 0.125, 0.125),
        ("20_0", 0.5, 0.5, 0.5, 0.25),
        ("6000000000_0", 0.5, 0.25, 0.25, 0.5),
    ]
    assert rows(us.memory_usage_by_request(te, tu)) == [(0.25, 0.333333), (0.5, 0.25)]
    assert rows(us.cpu_usage_by_request(te, tu)) == [(0.25, 0.25), (0.5, 0.375)]
    assert rows(us.task_priority(te)) == [(10, 0, 0), (10, 1, 0), (20, 0, 9), (30, 0, 2), (J, 0, 2)]
    assert rows(us.task_cpu_consumption(tu)) == [
        (10, 0, 0.375),
        (10, 1, 0.125),
        (20, 0, 0.75),
        (40, 0, 0.125),
        (J, 0, 0.25),
    ]
    assert rows(us.cpu_usage_by_priority(te, tu)) == [(0, 0.25), (2, 0.25), (9, 0.75)]


def test_volume(trace):
    _, te, tu = trace
    assert rows(us.cpu_per_window(tu)) == [
        (0, 300, 0.75),
        (300, 450, 0.125),
        (300, 600, 0.5),
        (3000000000, 3000000100, 0.25),
    ]
    assert rows(us.usage_row_count(tu)) == [(8,)]
    assert rows(us.usage_rows_per_machine(tu)) == [(1, 3), (2, 1), (3, 3), (4000000000, 1)]
    assert rows(us.usage_rows_per_task(tu)) == [(10, 0, 2), (10, 1, 2), (20, 0, 2), (40, 0, 1), (J, 0, 1)]
    from tracelens.plans import evictions as ev

    assert [r.event_time for r in ev.eviction_events(te).collect()] == [20, 3000000100]


def test_empty_tables(spark):
    te = spark.createDataFrame([], schemas.schema(schemas.TASK_EVENTS))
    tu = spark.createDataFrame([], schemas.schema(schemas.TASK_USAGE))
    assert rows(jb.avg_tasks_per_job(te)) == [(None, None)]
    assert rows(jb.class_priority_correlation(te)) == [(None,)]
    assert rows(jb.single_machine_job_share(te)) == [(0, 0, None)]
    assert rows(us.usage_row_count(tu)) == [(0,)]
    assert jb.tasks_per_job(te).count() == 0


def test_one_class_correlation_is_null(spark):
    te = spark.createDataFrame(
        [r[:7] + (1,) + r[8:] for r in TASK_EVENTS], schemas.schema(schemas.TASK_EVENTS)
    )
    assert rows(jb.class_priority_correlation(te)) == [(None,)]


def test_half_to_even_rounding(spark):
    te = spark.createDataFrame(
        [(0, None, 1, i, None, 0, "u", 0, 0, None, None, None, None) for i in range(2)]
        + [(0, None, 2, i, None, 0, "u", 0, 0, None, None, None, None) for i in range(3)],
        schemas.schema(schemas.TASK_EVENTS),
    )
    assert rows(jb.avg_tasks_per_job(te)) == [(2.5, 2)]


def test_shuffled_input_gives_same_results(spark, trace):
    _, te, tu = trace
    te2 = te.repartition(5).orderBy("task_index")
    tu2 = tu.repartition(3)
    assert rows(us.request_vs_usage(te2, tu2)) == rows(us.request_vs_usage(te, tu))
    assert rows(us.task_cpu_seconds(tu2)) == rows(us.task_cpu_seconds(tu))
