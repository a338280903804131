import pytest
from oracle import assert_same

from tracelens import schemas
from tracelens.plans import placement as pl
from tracelens.plans import quality as qu

CASES = [
    (pl.machine_window_utilization_job, pl.MACHINE_WINDOW_UTILIZATION_SQL),
    (pl.machine_request_overcommit_job, pl.MACHINE_REQUEST_OVERCOMMIT_SQL),
    (pl.constrained_task_candidates_job, pl.CONSTRAINED_TASK_CANDIDATES_SQL),
    (qu.mandatory_field_violations_job, qu.MANDATORY_FIELD_VIOLATIONS_SQL),
    (qu.usage_consistency_violations_job, qu.USAGE_CONSISTENCY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_dedup_task_events(spark, odd_root, scratch):
    out = f"{scratch}/dedup_task_events"
    got = qu.dedup_task_events(spark, odd_root, out)
    assert_same(got, odd_root, qu.DEDUP_TASK_EVENTS_SQL)


def test_constraint_operators_by_hand(spark):
    # Machines, attributes and constraints made up for the test.
    me = spark.createDataFrame(
        [(0, m, 0, "p", 0.5, 0.5) for m in (1, 2, 3, 4)] + [(5, 4, 1, "p", 0.5, 0.5)],
        schemas.schema(schemas.MACHINE_EVENTS),
    )
    ma = spark.createDataFrame(
        [
            (0, 1, "rack", "7", False),
            (0, 2, "rack", "9", False),
            (0, 3, "gpu", None, False),
            (0, 3, "rack", "x", False),
            (0, 4, "rack", "7", False),
            (0, 2, "gpu", None, False),
            (10, 2, "gpu", None, True),
        ],
        schemas.schema(schemas.MACHINE_ATTRIBUTES),
    )
    tc = spark.createDataFrame(
        [
            (1, 100, 0, 0, "rack", "7"),
            (1, 100, 1, 2, "rack", "8"),
            (1, 100, 2, 1, "gpu", None),
            (1, 100, 3, 3, "rack", "8"),
            (1, 100, 4, 0, "gpu", None),
            (0, 100, 4, 0, "rack", "7"),
            (1, 100, 5, 1, "rack", "7"),
            (1, 100, 6, 0, "gpu", None),
            (1, 100, 6, 1, "rack", "x"),
            (1, 100, 7, 1, "rack", "7"),
            (1, 100, 7, 1, "gpu", None),
            (1, 100, 8, 2, "rack", "8"),
            (1, 100, 8, 0, "rack", None),
            (1, 100, 9, 5, "rack", "7"),
            (1, 100, 10, 0, "rack", "7"),
            (1, 100, 10, 3, "rack", "6"),
            (1, 100, 10, 3, "rack", "6"),
        ],
        schemas.schema(schemas.TASK_CONSTRAINTS),
    )
    got = {
        r.task_index: (r.n_constraints, r.n_candidates)
        for r in pl.constrained_task_candidates(tc, ma, me).collect()
    }
    # Machines up: 1 (rack 7), 2 (rack 9, gpu deleted), 3 (gpu, rack "x").
    assert got == {
        0: (1, 1), 1: (1, 1), 2: (1, 2), 3: (1, 1), 4: (1, 1), 5: (1, 2),
        6: (2, 0), 7: (2, 1), 8: (2, 1), 9: (1, 0), 10: (2, 1),
    }
