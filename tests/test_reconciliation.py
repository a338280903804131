"""Checks of the logs against each other: against SQL, and on rows made up for the test."""

from oracle import assert_same
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.plans import reconciliation


def test_equals_sql(spark, mid_root, odd_root, scratch):
    for n, root in enumerate((mid_root, odd_root)):
        found = reconciliation.trace_reconciliation(spark, root, f"{scratch}/reconciliation-{n}")
        assert_same(found, root, reconciliation.TRACE_RECONCILIATION_SQL)


def test_every_kind_of_disagreement_is_kept(spark, scratch):
    def event(t, job, kind, machine=1):
        return (t, None, job, 0, machine, kind, "u", 0, 0, None, None, None, None)

    def usage(start, end, job, machine=1):
        return (start, end, job, 0, machine) + (None,) * 15

    rows = {
        schemas.MACHINE_EVENTS: [(0, 1, 0, "p", 1.0, 1.0), (0, 2, 0, "p", 1.0, 1.0), (50, 2, 1, "p", 1.0, 1.0)],
        schemas.JOB_EVENTS: [(0, None, job, 0, "u", 0, "n", "l") for job in (1, 3, None)],
        schemas.TASK_EVENTS: [event(10, 1, 1), event(20, 1, 4), event(5, 2, 0, None)],
        schemas.TASK_USAGE: [
            usage(10, 20, 1), usage(15, 21, 1), usage(15, 21, 1), usage(9, 10, 1), usage(12, 13, 1, 2), usage(12, 13, 1, None),
            usage(60, 61, 2, 2), usage(1, 2, 9), usage(1, 2, None), usage(None, 2, 1),
        ],
    }
    root, out = f"{scratch}/disagreeing", f"{scratch}/disagreements"
    for table, found in rows.items():
        spark.createDataFrame(found, schemas.schema(table)).write.parquet(f"{root}/{table}.parquet")
    got = {r.check_name: (r.n_rows, r.n_violations) for r in reconciliation.trace_reconciliation(spark, root, out).collect()}
    assert got == {
        "usage_without_task": (10, 2),
        "usage_outside_run": (8, 5),
        "usage_on_other_machine": (4, 1),
        "usage_on_down_machine": (9, 2),
        "task_without_job": (3, 1),
        "job_without_task": (3, 2),
    }
    kept = spark.read.parquet(f"{out}/task_usage")
    assert kept.count() == 10 and kept.columns == ["check_name", *schemas.column_names(schemas.TASK_USAGE)]
    assert [r.machine_id for r in kept.where("check_name = 'usage_on_other_machine'").collect()] == [2]
    assert spark.read.parquet(f"{out}/task_events").select("check_name", "job_id").collect() == [("task_without_job", 2)]


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    passes = spark.sparkContext.accumulator(0)

    def is_even(n):
        passes.add(1)
        return n % 2 == 0

    rows = spark.range(10).withColumn("even", F.udf(is_even, "boolean").asNondeterministic()("id"))
    checks = {"odd": (F.lit(True), ~F.col("even")), "small_odd": (F.col("id") < 4, ~F.col("even"))}
    assert reconciliation.write_violations(rows, checks, ["id"], f"{tmp_path}/failing") == [("odd", 10, 5), ("small_odd", 4, 2)]
    assert passes.value == 10
    assert spark.read.parquet(f"{tmp_path}/failing").count() == 7
    assert reconciliation.write_violations(rows.where("id > 10"), checks, ["id"], f"{tmp_path}/none") == [("odd", 0, 0), ("small_odd", 0, 0)]
