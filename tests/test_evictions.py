import pytest
from oracle import assert_same

from tracelens.plans import evictions as ev

CASES = [
    (ev.events_per_priority_job, ev.EVENTS_PER_PRIORITY_SQL),
    (ev.evictions_per_priority_job, ev.EVICTIONS_PER_PRIORITY_SQL),
    (ev.eviction_probability_job, ev.EVICTION_PROBABILITY_SQL),
    (ev.task_eviction_share_job, ev.TASK_EVICTION_SHARE_SQL),
    (ev.task_outcome_by_priority_job, ev.TASK_OUTCOME_BY_PRIORITY_SQL),
    (ev.evictions_per_machine_job, ev.EVICTIONS_PER_MACHINE_SQL),
    (ev.eviction_events_job, ev.EVICTION_EVENTS_SQL),
    (ev.hourly_event_counts_job, ev.HOURLY_EVENT_COUNTS_SQL),
    (ev.task_attempts_job, ev.TASK_ATTEMPTS_SQL),
    (ev.task_final_state_job, ev.TASK_FINAL_STATE_SQL),
    (ev.task_scheduling_delay_job, ev.TASK_SCHEDULING_DELAY_SQL),
    (ev.task_resubmission_gap_job, ev.TASK_RESUBMISSION_GAP_SQL),
    (ev.user_eviction_exposure_job, ev.USER_EVICTION_EXPOSURE_SQL),
    (ev.priority_class_mix_per_hour_job, ev.PRIORITY_CLASS_MIX_PER_HOUR_SQL),
    (ev.pending_tasks_per_hour_job, ev.PENDING_TASKS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_probability_bounds(spark, mid_root):
    rows = ev.eviction_probability_job(spark, mid_root).collect()
    assert rows and all(0 < r.eviction_probability <= 1 for r in rows)
    events = {r.priority: r.n_events for r in ev.events_per_priority_job(spark, mid_root).collect()}
    for r in ev.evictions_per_priority_job(spark, mid_root).collect():
        assert r.n_evictions <= events[r.priority]


# A hand-made task log: task (10,0) is evicted twice at priority 0; (20,0)
# moves from priority 2 to 9; (30,0) is never placed.
MICRO = [
    (0, None, 10, 0, None, 0, "u1", 0, 0, 0.125, 0.25, 0.0, False),
    (10, None, 10, 0, 1, 1, "u1", 0, 0, 0.125, 0.25, 0.0, False),
    (20, None, 10, 0, 1, 2, "u1", 0, 0, 0.125, 0.25, 0.0, False),
    (30, None, 10, 0, 2, 1, "u1", 0, 0, 0.25, 0.125, 0.0, False),
    (40, None, 10, 0, 2, 2, "u1", 0, 0, None, None, None, False),
    (10, None, 10, 1, 1, 1, "u1", 0, 0, 0.25, 0.25, 0.0, True),
    (10, None, 20, 0, 3, 1, "u2", 2, 2, 0.5, 0.5, 0.0, False),
    (50, None, 20, 0, 3, 8, "u2", 3, 9, 0.5, 0.5, 0.0, False),
    (0, None, 30, 0, None, 0, "u3", None, 2, 0.5, None, None, None),
    (3000000000, None, 6000000000, 0, 4000000000, 1, "u4", 1, 2, 0.5, 0.25, 0.0, False),
    (3000000100, None, 6000000000, 0, 4000000000, 2, "u4", 1, 2, 0.5, 0.25, 0.0, False),
]


def test_probability_options_by_hand(spark):
    from tracelens import schemas

    te = spark.createDataFrame(MICRO, schemas.schema(schemas.TASK_EVENTS))
    per_event = {r.priority: round(r.eviction_probability, 6) for r in ev.eviction_probability(te).collect()}
    assert per_event == {0: 0.333333, 2: 0.25}
    per_task = {
        r.priority: round(r.eviction_probability, 6)
        for r in ev.eviction_probability(te, per="task", keep_zero=True).collect()
    }
    assert per_task == {0: 0.5, 2: 0.333333, 9: 0.0}
