"""CPU by priority from two streams, on rows made up for the test."""

import itertools
import os
import random

import duckdb
import pytest

from tracelens import schemas
from tracelens.streaming import priority_load

W, DAY = schemas.WINDOW_US, schemas.DAY_US
_ids = itertools.count()


def event(t, job, priority, index=0):
    return (t, None, job, index, 1, 1, "u", 0, priority, None, None, None, None)


def sample(start, end, job, cpu, index=0):
    return (start, end, job, index, 1, cpu) + (None,) * 14


class Feed:
    """Two folders and what the streaming job makes of them."""

    def __init__(self, spark, scratch):
        self.spark, self.base = spark, f"{scratch}/priority-load-{next(_ids)}"
        for table in (schemas.TASK_EVENTS, schemas.TASK_USAGE):
            os.makedirs(f"{self.base}/{table}")

    def run(self, events=(), samples=()):
        for table, rows in ((schemas.TASK_EVENTS, events), (schemas.TASK_USAGE, samples)):
            if rows:
                self.spark.createDataFrame(rows, schemas.schema(table)).coalesce(1).write.mode("append").parquet(f"{self.base}/{table}")
        folders = [f"{self.base}/{f}" for f in (schemas.TASK_EVENTS, schemas.TASK_USAGE, "out", "checkpoint")]
        found = priority_load.run_cpu_by_priority(self.spark, *folders).collect()
        return sorted(map(tuple, found), key=str)


def test_late_events_correct_counted_samples(spark, scratch):
    feed = Feed(spark, scratch)
    samples = [sample(W, 2 * W, 1, 0.5), sample(W, 2 * W, 1, 0.5), sample(3 * W, 4 * W, 1, 0.25), sample(W, W + W // 2, 2, 1.0)]
    ignored = [sample(W, W, 1, 9.0), sample(W, schemas.AFTER_TRACE, 1, 9.0), sample(W, 2 * W, 1, None), sample(W, 2 * W, None, 9.0)]
    # Usage is ahead: no priority is known yet.
    assert feed.run(samples=samples + ignored) == [(W, None, 1.5, 3), (3 * W, None, 0.25, 1)]
    # At equal times the largest priority counts, and an event counts from its own time on.
    assert feed.run(events=[event(W, 1, 2), event(W, 1, 4), event(W, 1, None), event(W + 1, 2, 9)]) == [
        (W, 4, 1.0, 2), (W, None, 0.5, 1), (3 * W, 4, 0.25, 1),
    ]
    # Between two known times, and before all of them.
    assert feed.run(events=[event(2 * W, 1, 0), event(0, 2, 7)], samples=[sample(2 * W, 3 * W, 1, 1.0)]) == [
        (W, 4, 1.0, 2), (W, 7, 0.5, 1), (2 * W, 0, 1.0, 1), (3 * W, 0, 0.25, 1),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_cut_gives_the_same_load(spark, scratch, seed):
    rng = random.Random(seed)
    events = [event(rng.randrange(3 * DAY), rng.randrange(4), rng.choice([None, 0, 1, 2])) for _ in range(40)]
    samples = [sample(s, s + rng.randrange(1, W), rng.randrange(5), rng.random()) for s in (rng.randrange(3 * DAY) for _ in range(80))]
    samples += samples[:5]
    feed = Feed(spark, scratch)
    # Usage ahead, both at once, then events ahead.
    feed.run(samples=samples[:40])
    feed.run(events=events[:25], samples=samples[40:60])
    feed.run(events=events[25:])
    got = feed.run(samples=samples[60:])
    once = Feed(spark, scratch).run(events, samples)
    assert got == once
    con = duckdb.connect()
    for table in (schemas.TASK_EVENTS, schemas.TASK_USAGE):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{feed.base}/{table}/*.parquet'")
    want = sorted(con.execute(priority_load.CPU_BY_PRIORITY_SQL).fetchall(), key=str)
    assert [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in want]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in want])


def test_a_batch_that_runs_again_counts_once(spark, scratch):
    feed = Feed(spark, scratch)
    feed.run(samples=[sample(W, 2 * W, 1, 0.5)])
    before = feed.run(events=[event(0, 1, 3)], samples=[sample(W, 2 * W, 1, 0.5), sample(W, 2 * W, 1, 0.5)])
    assert before == [(W, 3, 1.5, 3)]
    event_rows = spark.createDataFrame([event(0, 1, 3)], schemas.schema(schemas.TASK_EVENTS))
    usage_rows = spark.createDataFrame([sample(W, 2 * W, 1, 0.5)] * 2, schemas.schema(schemas.TASK_USAGE))
    both = event_rows.selectExpr("struct(*) AS event").unionByName(usage_rows.selectExpr("struct(*) AS sample"), allowMissingColumns=True)
    priority_load.add_batch(both, 1, f"{feed.base}/out")
    assert feed.run() == before


def test_batches_hold_only_the_columns_needed(spark, scratch, monkeypatch):
    seen, add_batch = [], priority_load.add_batch

    def add(batch, batch_id, out):
        seen.append(batch.schema)
        add_batch(batch, batch_id, out)

    monkeypatch.setattr(priority_load, "add_batch", add)
    # A task without a job, an event without a priority and a batch without any usable event.
    feed = Feed(spark, scratch)
    assert feed.run(events=[event(W, 1, None), event(0, None, 3)], samples=[sample(W, 2 * W, 1, 0.5)]) == [(W, None, 0.5, 1)]
    assert feed.run(events=[event(2 * W, 1, None)], samples=[sample(W, 2 * W, 1, 0.5)]) == [(W, None, 1.0, 2)]
    assert feed.run(events=[event(W, 1, 4)] * 2) == [(W, 4, 1.0, 2)]
    assert [len(batch[side].dataType) for batch in seen for side in ("event", "sample")] == [4, 5] * 3
