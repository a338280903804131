"""CPU load per task priority from two streams that need not keep step.

Usage samples and task events arrive in folders of their own. A sample counts
for the priority its task had when the sample began. The event that says so may
arrive later, so results already counted have to be corrected.

One streaming query reads both folders, and a batch takes what has arrived in
either. It keeps three tables under ``out``:

* ``priorities``: each task's priority from a time on;
* ``samples``: CPU and number of samples by task and start time;
* ``load``: the change that each batch made to the result, summed on reading.

New samples look up the priorities known so far. Where a batch brings new
priorities, earlier samples of these tasks are looked up both with and without
them, and those that differ move from one priority to the other. Only the
trace days from the earliest new priority on are read for that.

CPU is summed as exact decimals, so neither the order of arrival nor the cut
into batches changes the result. A batch that runs again after a failure only
writes equal rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens import schemas
from tracelens.functions import TASK_KEY, floor_to, not_null
from tracelens.operators.asof import asof_lookup
from tracelens.streaming.changelog import BATCH, KeyedTable, read_if_written
from tracelens.streaming.streams import START_DAY, read_stream, run_batches

_EXACT = T.DecimalType(38, 18)
_TASK = T.StructType().add("job_id", T.LongType()).add("task_index", T.IntegerType())
_PRIORITIES = T.StructType().add("task", _TASK).add("event_time", T.LongType()).add("priority", T.IntegerType())
_TOTALS = [T.StructField("cpu_used", _EXACT), T.StructField("n_samples", T.LongType())]
_LOAD = T.StructType([T.StructField("window_start", T.LongType()), T.StructField("priority", T.IntegerType()), *_TOTALS])
_FOLDERS = [T.StructField(BATCH, T.LongType()), T.StructField(START_DAY, T.LongType())]
_SAMPLES = T.StructType([T.StructField("task", _TASK), T.StructField("start_time", T.LongType()), *_TOTALS, *_FOLDERS])


def _latest_priorities(rows: DataFrame) -> DataFrame:
    return rows.groupBy("task", "event_time").agg(F.max("priority").alias("priority"))


def _summed(rows: DataFrame) -> DataFrame:
    cpu = F.sum("cpu_used").cast(_EXACT).alias("cpu_used")
    return rows.groupBy("window_start", "priority").agg(cpu, F.sum("n_samples").alias("n_samples"))


def _tables(out: str) -> tuple[KeyedTable, KeyedTable]:
    priorities = KeyedTable(f"{out}/priorities", _PRIORITIES, ["task", "event_time"], merge=_latest_priorities)
    return priorities, KeyedTable(f"{out}/load", _LOAD, ["window_start", "priority"], merge=_summed, additive=True)


def task_priorities(te: DataFrame) -> DataFrame:
    """Each task's priority from a time on; of several at one time, the largest."""
    rows = te.where(not_null(*TASK_KEY, "event_time", "priority"))
    return _latest_priorities(rows.select(F.struct(*TASK_KEY).alias("task"), "event_time", "priority"))


def task_samples(tu: DataFrame) -> DataFrame:
    """CPU, as a share of a full window, and number of samples by task and start time."""
    length = F.col("end_time") - F.col("start_time")
    cpu = (F.col("cpu_rate") * length / F.lit(float(schemas.WINDOW_US))).cast(_EXACT)
    return (
        tu.where(not_null(*TASK_KEY, "cpu_rate") & (F.col("start_time") < F.col("end_time")) & (F.col("end_time") < schemas.AFTER_TRACE))
        .groupBy(F.struct(*TASK_KEY).alias("task"), "start_time")
        .agg(F.sum(cpu).cast(_EXACT).alias("cpu_used"), F.count(F.lit(1)).alias("n_samples"))
    )


def _with_priority(samples: DataFrame, priorities: DataFrame, name: str) -> DataFrame:
    return asof_lookup(samples, priorities, "task", "start_time", "event_time", "priority", name)


def _corrections(samples: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What leaves the old priority of each sample and joins the new one, where they differ."""
    both = _with_priority(_with_priority(samples, before, "old"), after, "new").where(~F.col("old").eqNullSafe(F.col("new")))
    moves = F.array(
        F.struct(F.col("old").alias("priority"), (-F.col("cpu_used")).alias("cpu_used"), (-F.col("n_samples")).alias("n_samples")),
        F.struct(F.col("new").alias("priority"), "cpu_used", "n_samples"),
    )
    return both.select("start_time", F.inline(moves))


def add_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Take in one batch of rows that hold either an ``event`` or a ``sample``."""
    spark = batch.sparkSession
    priorities, load = _tables(out)
    arriving = Observation()
    priorities.sink(lambda rows: task_priorities(rows.select("event.*")).observe(arriving, F.min("event_time").alias("earliest")))(batch, batch_id)
    day = F.floor(F.col("start_time") / schemas.DAY_US).cast("bigint")
    new = task_samples(batch.select("sample.*")).withColumn(START_DAY, day)
    new.write.mode("append").partitionBy(START_DAY).parquet(f"{out}/samples/{BATCH}={batch_id}")

    samples = read_if_written(spark, f"{out}/samples", _SAMPLES)
    known = priorities.current(spark, upto=batch_id)
    changes = _with_priority(samples.where(F.col(BATCH) == batch_id).drop(BATCH, START_DAY).distinct(), known, "priority")
    changes = changes.select("start_time", "priority", "cpu_used", "n_samples")
    earliest = arriving.get["earliest"]
    if batch_id > 0 and earliest is not None:
        arrived = spark.read.schema(_PRIORITIES).parquet(f"{priorities.path}/{BATCH}={batch_id}")
        since = arrived.groupBy("task").agg(F.min("event_time").alias("since"))
        # Rows of a batch that ran twice are equal; those of different batches all count.
        earlier = samples.where((F.col(BATCH) < batch_id) & (F.col(START_DAY) >= earliest // schemas.DAY_US)).drop(START_DAY).distinct()
        touched = earlier.join(since, "task").where("start_time >= since")
        # Priorities of other tasks are of no use here.
        before, after = (p.join(since, "task", "left_semi") for p in (priorities.current(spark, upto=batch_id - 1), known))
        changes = changes.unionByName(_corrections(touched, before, after))
    window = floor_to("start_time", schemas.WINDOW_US).alias("window_start")
    load.sink()(_summed(changes.select(window, "priority", "cpu_used", "n_samples")), batch_id)


def current_cpu_by_priority(spark: SparkSession, out: str) -> DataFrame:
    """The load per window and priority as of the last batch; tasks without a known priority count as NULL."""
    load = _tables(out)[1].current(spark).where("n_samples > 0")
    return load.select("window_start", "priority", F.col("cpu_used").cast("double").alias("cpu_used"), "n_samples")


def run_cpu_by_priority(
    spark: SparkSession, events: str, usage: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Take in the task events and usage samples that have arrived in two folders; return the load.

    Both folders must exist, but either may be empty or far ahead of the other.
    Every row counts, repeated ones included, however late it arrives.
    """
    # A batch is gone through once for each of its tables, so it holds no more columns than they need.
    te = read_stream(spark, events, schemas.TASK_EVENTS, max_files).select(F.struct(*TASK_KEY, "event_time", "priority").alias("event"))
    tu = read_stream(spark, usage, schemas.TASK_USAGE, max_files).select(F.struct(*TASK_KEY, "start_time", "end_time", "cpu_rate").alias("sample"))
    run_batches(te.unionByName(tu, allowMissingColumns=True), lambda batch, n: add_batch(batch, n, out), checkpoint)
    return current_cpu_by_priority(spark, out)


#: The same result over the complete tables.
CPU_BY_PRIORITY_SQL = """
WITH u AS (SELECT job_id, task_index, start_time, cpu_rate * (end_time - start_time) / 300000000.0 AS cpu
           FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND cpu_rate IS NOT NULL
             AND start_time < end_time AND end_time < 9223372036854775807),
e AS (SELECT job_id, task_index, event_time, max(priority) AS priority FROM task_events
      WHERE priority IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT u.start_time - u.start_time % 300000000 AS window_start, e.priority, sum(u.cpu) AS cpu_used, count(*) AS n_samples
FROM u ASOF LEFT JOIN e ON u.job_id = e.job_id AND u.task_index = e.task_index AND u.start_time >= e.event_time
GROUP BY ALL
"""
