"""Constraint pressure: against SQL, and on a trace made up for the test."""

from oracle import assert_same

from tracelens import schemas
from tracelens.plans import pressure

H, MARK = schemas.HOUR_US, schemas.AFTER_TRACE


def test_equals_sql(spark, mid_root, odd_root):
    for root in (mid_root, odd_root):
        assert_same(pressure.constraint_pressure_per_hour_job(spark, root), root, pressure.CONSTRAINT_PRESSURE_PER_HOUR_SQL)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schemas.schema(table))


def test_counts_follow_every_change(spark):
    te = [(t, None, job, 0, None, kind, "u", 0, 0, None, None, None, None) for t, job, kind in [
        (1, 1, 0), (1, 1, 0), (3 * H, 1, 1),  # waits at hours 1 and 2
        (2 * H, 2, 0), (2 * H + 5, 2, 1), (2 * H + 9, 2, 7), (5 * H + 1, 2, 5),  # waits at 2, 3, 4 and 5
        (6 * H + 1, 3, 0), (6 * H + 2, 3, 1),  # starts within the hour
        (1, 4, 0), (MARK, 4, 5),  # waits for ever, constrained from hour 690 on
    ]]
    tc = [(1, 1, 0, 0, "a", "x"), (1, 1, 0, 0, "a", "x"), (1, 1, 0, 1, "b", None), (2, 2, 0, 1, "a", "x")]
    tc += [(4 * H, 2, 0, 3, "n", "4"), (1, 3, 0, 0, "a", None), (690 * H, 4, 0, 0, "a", None), (None, 5, 0, 0, "a", None)]
    me = [(t, m, kind, "p", 0.5, 0.5) for t, m, kind in [(0, 1, 0), (0, 2, 0), (2 * H, 3, 0), (3 * H, 1, 1), (3 * H, 1, 0), (5 * H, 2, 1)]]
    ma = [(0, 1, "a", "x", False), (0, 2, "a", "x", False), (0, 2, "b", None, False), (H + 1, 2, "b", None, True), (0, 3, "n", "5", False), (5 * H, 3, "n", "no", False)]
    tables = [frame(spark, t, rows) for t, rows in ((schemas.TASK_EVENTS, te), (schemas.TASK_CONSTRAINTS, tc), (schemas.MACHINE_ATTRIBUTES, ma), (schemas.MACHINE_EVENTS, me))]
    got = {r.hour_start // H: tuple(r)[1:] for r in pressure.constraint_pressure_per_hour(spark, *tables).collect()}
    assert len(got) == 697
    assert {h: got[h] for h in range(8)} == {
        0: (0, 0, None, None),
        1: (1, 0, 1, 1.0),  # machine 2 has the forbidden b
        2: (2, 0, 1, 1.5),  # b is gone; machine 3 has no a
        3: (1, 0, 1, 1.0),
        4: (1, 0, 1, 1.0),  # the later constraint needs n above 4
        5: (1, 1, 0, 0.0),  # no longer a number
        6: (0, 0, None, None),
        7: (0, 0, None, None),
    }
    assert got[689] == (0, 0, None, None) and got[690] == got[696] == (1, 0, 1, 1.0)


def test_empty_tables(spark):
    tables = [frame(spark, t, []) for t in (schemas.TASK_EVENTS, schemas.TASK_CONSTRAINTS, schemas.MACHINE_ATTRIBUTES, schemas.MACHINE_EVENTS)]
    rows = pressure.constraint_pressure_per_hour(spark, *tables).collect()
    assert len(rows) == 697 and {tuple(r)[1:] for r in rows} == {(0, 0, None, None)}


def test_pairs_are_dealt_by_set_number_before_they_are_summed(spark):
    constraint = "array(named_struct('op', 1, 'name', 'a', 'value', 'x')) AS cset"
    tables = [frame(spark, t, []) for t in (schemas.MACHINE_ATTRIBUTES, schemas.MACHINE_EVENTS)]
    found = pressure.candidates_by_constraint_set(spark.range(1).selectExpr(constraint), *tables)
    assert "RepartitionByExpression [set#" in found._jdf.queryExecution().analyzed().toString()
