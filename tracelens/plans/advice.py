"""What to change: memory requests that past peaks justify, and machines that run work slower."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.functions import TASK_KEY, not_null, ratio
from tracelens.sources import read_table

#: Tasks first sampled in the trace's first 20 days are the past that advice is drawn from; the others test it.
LATER_FROM = schemas.TRACE_START + 20 * schemas.DAY_US
#: Share of past tasks, in hundredths, whose peak the advised request covers.
COVERED = 95
#: Peaks are first counted in steps of this share of the largest machine's memory.
STEP = 1 / 4096


def _kth_smallest(values: DataFrame, key: str, value: str, covered: int) -> DataFrame:
    """Per ``key``, its k-th smallest ``value``, where k is ``covered`` hundredths of its values, rounded up.

    Values are counted by steps first. Only the step that holds the answer is
    then looked at value by value, so that no group is sorted as a whole.
    """
    step = F.floor(F.col(value) / STEP).alias("step")
    counts = values.groupBy(key, step, value).agg(F.count(F.lit(1)).alias("n"))
    steps = counts.groupBy(key, "step").agg(F.sum("n").alias("in_step"))
    by_key = Window.partitionBy(key)
    place = steps.select(
        key, "step", "in_step",
        F.sum("in_step").over(by_key.orderBy("step")).alias("up_to"),
        F.expr("cast(ceil(sum(in_step) OVER (PARTITION BY {0}) * {1} / 100) as bigint)".format(f"`{key}`", covered)).alias("k"),
    ).where("k <= up_to AND k > up_to - in_step")
    inside = counts.join(place.withColumn("k", F.expr("k - (up_to - in_step)")).select(key, "step", "k"), [key, "step"])
    reached = F.sum("n").over(Window.partitionBy(key).orderBy(value))
    return inside.withColumn("reached", reached).where("reached >= k").groupBy(key).agg(F.min(value).alias("kth"))


def memory_request_advice(je: DataFrame, te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per recurring job: the memory that 95 % of its past tasks stayed within, tried on its later tasks."""
    names = je.where(not_null("job_id", "logical_job_name")).groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name"))
    peaks = tu.where(not_null(*TASK_KEY)).groupBy(*TASK_KEY).agg(F.max("max_memory_usage").alias("peak"), F.min("start_time").alias("first"))
    requests = te.where(not_null(*TASK_KEY, "memory_request")).groupBy(*TASK_KEY).agg(F.max("memory_request").alias("request"))
    tasks = (
        peaks.where("peak IS NOT NULL")
        .join(requests, TASK_KEY, "left")
        .join(names, "job_id")
        .select("logical_job_name", "peak", "request", (F.col("first") < LATER_FROM).alias("past"))
    )
    advised = _kth_smallest(tasks.where("past"), "logical_job_name", "peak", COVERED).withColumnRenamed("kth", "advised_memory")
    past, later = F.col("past"), F.coalesce(~F.col("past"), F.lit(True))
    return (
        tasks.join(advised, "logical_job_name")
        .groupBy("logical_job_name", "advised_memory")
        .agg(
            F.count_if(past).alias("n_past"),
            F.avg(F.when(past, F.col("request"))).alias("avg_request"),
            F.count_if(later).alias("n_later"),
            F.count_if(later & (F.col("peak") > F.col("advised_memory"))).alias("n_over_advice"),
            F.count_if(later & (F.col("peak") > F.col("request"))).alias("n_over_request"),
        )
        .select("logical_job_name", "n_past", "avg_request", "advised_memory", "n_later", "n_over_advice", "n_over_request")
    )


def machine_slowdown(tu: DataFrame) -> DataFrame:
    """Per machine: cycles per instruction there against the same jobs' mean on all other machines.

    A job's mean elsewhere is its total without the machine's own part, so
    samples are summed once per job and machine. Jobs seen on one machine only
    say nothing and are left out.
    """
    here = (
        tu.where(not_null("machine_id", "job_id", "cycles_per_instruction"))
        .distinct()
        .groupBy("job_id", "machine_id")
        .agg(F.sum("cycles_per_instruction").alias("cpi"), F.count(F.lit(1)).alias("n"))
    )
    # At most one row per machine of a job.
    job = Window.partitionBy("job_id")
    compared = here.select(
        "machine_id", "cpi", "n", (F.sum("n").over(job) - F.col("n")).alias("others"), (F.sum("cpi").over(job) - F.col("cpi")).alias("elsewhere")
    ).where("others > 0")
    sums = compared.groupBy("machine_id").agg(
        F.sum("n").alias("n_samples"),
        F.count(F.lit(1)).alias("n_jobs"),
        ratio(F.sum("cpi"), F.sum("n")).alias("avg_cpi"),
        ratio(F.sum(F.col("n") * F.col("elsewhere") / F.col("others")), F.sum("n")).alias("expected_cpi"),
    )
    return sums.withColumn("slowdown", ratio("avg_cpi", "expected_cpi"))


def memory_request_advice_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return memory_request_advice(*[read_table(spark, root, t, fmt) for t in (schemas.JOB_EVENTS, schemas.TASK_EVENTS, schemas.TASK_USAGE)])


def machine_slowdown_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return machine_slowdown(read_table(spark, root, schemas.TASK_USAGE, fmt))


MEMORY_REQUEST_ADVICE_SQL = f"""
WITH j AS (SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events
           WHERE job_id IS NOT NULL AND logical_job_name IS NOT NULL GROUP BY 1),
p AS (SELECT job_id, task_index, max(max_memory_usage) AS peak, min(start_time) AS first FROM task_usage
      WHERE task_index IS NOT NULL GROUP BY 1, 2 HAVING max(max_memory_usage) IS NOT NULL),
r AS (SELECT job_id, task_index, max(memory_request) AS request FROM task_events GROUP BY 1, 2),
t AS (SELECT logical_job_name, peak, request, coalesce(first < {LATER_FROM}, false) AS past
      FROM p JOIN j USING (job_id) LEFT JOIN r USING (job_id, task_index)),
k AS (SELECT logical_job_name, peak, row_number() OVER (PARTITION BY logical_job_name ORDER BY peak) AS i,
             count(*) OVER (PARTITION BY logical_job_name) AS n FROM t WHERE past),
a AS (SELECT logical_job_name, peak AS advised_memory FROM k WHERE i = (95 * n + 99) // 100)
SELECT logical_job_name, count(*) FILTER (past) AS n_past, avg(request) FILTER (past) AS avg_request, any_value(advised_memory) AS advised_memory,
       count(*) FILTER (NOT past) AS n_later, count(*) FILTER (NOT past AND peak > advised_memory) AS n_over_advice,
       count(*) FILTER (NOT past AND peak > request) AS n_over_request
FROM t JOIN a USING (logical_job_name) GROUP BY logical_job_name
"""

MACHINE_SLOWDOWN_SQL = """
WITH u AS (SELECT DISTINCT * FROM task_usage WHERE machine_id IS NOT NULL AND job_id IS NOT NULL AND cycles_per_instruction IS NOT NULL),
p AS (SELECT job_id, machine_id, count(*) AS n, sum(cycles_per_instruction) AS s FROM u GROUP BY 1, 2),
x AS (SELECT a.job_id, a.machine_id, sum(b.s) / sum(b.n) AS expected
      FROM p a JOIN p b ON a.job_id = b.job_id AND a.machine_id <> b.machine_id GROUP BY 1, 2)
SELECT machine_id, count(*) AS n_samples, count(DISTINCT job_id) AS n_jobs, avg(cycles_per_instruction) AS avg_cpi,
       avg(expected) AS expected_cpi, CASE WHEN avg(expected) <> 0 THEN avg(cycles_per_instruction) / avg(expected) END AS slowdown
FROM u JOIN x USING (job_id, machine_id) GROUP BY machine_id
"""
