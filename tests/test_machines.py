import pytest
from oracle import assert_same
from pyspark.sql import Row

from tracelens import schemas
from tracelens.plans import machines as mc

CASES = [
    (mc.cpu_capacity_distribution_job, mc.CPU_CAPACITY_DISTRIBUTION_SQL),
    (mc.machine_event_history_job, mc.MACHINE_EVENT_HISTORY_SQL),
    (mc.machine_downtime_job, mc.MACHINE_DOWNTIME_SQL),
    (mc.maintenance_capacity_loss_job, mc.MAINTENANCE_CAPACITY_LOSS_SQL),
    (mc.capacity_loss_intervals_job, mc.CAPACITY_LOSS_INTERVALS_SQL),
    (mc.cluster_capacity_over_time_job, mc.CLUSTER_CAPACITY_OVER_TIME_SQL),
    (mc.cluster_load_vs_capacity_job, mc.CLUSTER_LOAD_VS_CAPACITY_SQL),
    (mc.machine_current_state_job, mc.MACHINE_CURRENT_STATE_SQL),
    (mc.machine_current_attributes_job, mc.MACHINE_CURRENT_ATTRIBUTES_SQL),
    (mc.machine_down_intervals_job, mc.MACHINE_DOWN_INTERVALS_SQL),
    (mc.attribute_churn_per_day_job, mc.ATTRIBUTE_CHURN_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


# A hand-made machine log, small enough to work out by hand. Machine 1 never
# goes down (its after-the-trace removal is ignored); 2 has one outage; 3 is
# removed for good; 4 joins late; 5 changes capacity; 6 has no capacity.
MICRO = [
    (0, 1, 0, "pA", 0.5, 0.5),
    (0, 2, 0, "pA", 0.5, 0.25),
    (0, 3, 0, "pB", 1.0, 1.0),
    (0, 5, 0, "pA", 0.25, 0.25),
    (100, 2, 1, "pA", 0.5, 0.25),
    (200, 4, 0, "pB", 0.25, 0.5),
    (300, 2, 0, "pA", 0.5, 0.25),
    (400, 5, 2, "pA", 0.5, 0.25),
    (500, 5, 1, "pA", 0.5, 0.25),
    (600, 3, 1, "pB", 1.0, 1.0),
    (700, 5, 0, "pA", 1.0, 0.25),
    (1000, 1, 2, "pA", 0.5, 0.75),
    (2000, 6, 0, "pC", None, None),
    (schemas.AFTER_TRACE, 1, 1, "pA", 0.5, 0.5),
]


@pytest.fixture()
def micro(spark):
    return spark.createDataFrame(MICRO, schemas.schema(schemas.MACHINE_EVENTS))


def test_downtime_by_hand(micro):
    got = {(r.machine_id, r.capacity_cpu): r.total_down_time for r in mc.machine_downtime(micro).collect()}
    assert got == {
        (1, 0.5): 0,
        (2, 0.5): 200,
        (3, 1.0): 400,
        (4, 0.25): 200,
        (5, 0.25): 0,
        (5, 0.5): 500,
        (5, 1.0): 700,
    }


def test_capacity_loss_by_hand(micro):
    r = mc.maintenance_capacity_loss(micro).collect()[0]
    assert (r.lost_capacity, r.ideal_capacity, r.lost_pct) == (1500.0, 7000.0, 21.43)
    r = mc.capacity_loss_intervals(micro).collect()[0]
    assert (r.lost_capacity, r.ideal_capacity, r.lost_pct) == (600.0, 2750.0, 21.82)


def test_history_orders_removes_first(spark):
    rows = [(10, 7, 0, "p", 0.5, 0.5), (10, 7, 1, "p", 0.5, 0.5), (0, 7, 0, "p", 0.5, 0.5)]
    df = spark.createDataFrame(rows, schemas.schema(schemas.MACHINE_EVENTS))
    (r,) = mc.machine_event_history(df).collect()
    assert [(e.event_time, e.event_type) for e in r.events] == [(0, 0), (10, 1), (10, 0)]
    (s,) = mc.machine_current_state(df).collect()
    assert s.is_up is True


def test_state_merge_is_batch_independent(spark, mid_root):
    me = spark.read.parquet(f"{mid_root}/machine_events.parquet")
    a, b, c = me.randomSplit([0.3, 0.3, 0.4], seed=7)
    merged = mc.machine_state_view(
        mc.merge_machine_states(
            mc.machine_state_partial(a), mc.machine_state_partial(b), mc.machine_state_partial(c)
        )
    )
    whole = mc.machine_current_state(me)
    assert sorted(merged.collect()) == sorted(whole.collect())
    ma = spark.read.parquet(f"{mid_root}/machine_attributes.parquet")
    parts = [mc.attribute_state_partial(p) for p in ma.randomSplit([0.5, 0.5], seed=3)]
    merged = mc.attribute_state_view(mc.merge_attribute_states(*parts))
    assert sorted(merged.collect()) == sorted(mc.machine_current_attributes(ma).collect())


def test_empty_loss_is_null(spark):
    empty = spark.createDataFrame([], schemas.schema(schemas.MACHINE_EVENTS))
    assert mc.maintenance_capacity_loss(empty).collect() == [Row(lost_capacity=None, ideal_capacity=None, lost_pct=None)]
    assert mc.capacity_loss_intervals(empty).collect()[0].lost_pct is None


def test_down_intervals_by_hand(micro):
    got = sorted(tuple(r) for r in mc.machine_down_intervals(micro).collect())
    assert got == [(2, 100, 300, 200, 0.5), (3, 600, None, None, 1.0), (5, 500, 700, 200, 0.5)]


def test_attribute_churn_by_hand(spark):
    rows = [
        (0, 1, "a", "1", False),
        (5, 1, "a", "1", False),
        (10, 1, "a", "2", False),
        (20, 1, "a", None, True),
        (20, 1, "a", None, True),
        (30, 1, "a", None, True),
        (schemas.DAY_US + 1, 1, "a", "3", False),
        (0, 2, "a", None, True),
    ]
    ma = spark.createDataFrame(rows, schemas.schema(schemas.MACHINE_ATTRIBUTES))
    got = sorted(tuple(r) for r in mc.attribute_churn_per_day(ma).collect())
    assert got == [("a", 0, 1, 1, 1), ("a", 1, 1, 0, 0)]
