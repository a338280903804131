import math

import duckdb
import pytest
from oracle import assert_same

from tracelens.plans import jobs as jb
from tracelens.plans import usage as us

CASES = [
    (jb.tasks_per_job_job, jb.TASKS_PER_JOB_SQL),
    (jb.avg_tasks_per_job_job, jb.AVG_TASKS_PER_JOB_SQL),
    (jb.job_classes_job, jb.JOB_CLASSES_SQL),
    (jb.task_class_priorities_job, jb.TASK_CLASS_PRIORITIES_SQL),
    (jb.job_task_classes_job, jb.JOB_TASK_CLASSES_SQL),
    (jb.class_priority_correlation_job, jb.CLASS_PRIORITY_CORRELATION_SQL),
    (jb.machines_per_job_job, jb.MACHINES_PER_JOB_SQL),
    (jb.single_machine_job_share_job, jb.SINGLE_MACHINE_JOB_SHARE_SQL),
    (jb.job_size_distribution_job, jb.JOB_SIZE_DISTRIBUTION_SQL),
    (jb.job_duration_job, jb.JOB_DURATION_SQL),
    (jb.logical_job_recurrence_job, jb.LOGICAL_JOB_RECURRENCE_SQL),
    (us.task_requests_job, us.TASK_REQUESTS_SQL),
    (us.task_consumption_job, us.TASK_CONSUMPTION_SQL),
    (us.request_vs_usage_job, us.REQUEST_VS_USAGE_SQL),
    (us.usage_by_request_job, us.USAGE_BY_REQUEST_SQL),
    (us.task_priority_job, us.TASK_PRIORITY_SQL),
    (us.task_cpu_consumption_job, us.TASK_CPU_CONSUMPTION_SQL),
    (us.cpu_usage_by_priority_job, us.CPU_USAGE_BY_PRIORITY_SQL),
    (us.request_usage_correlation_job, us.REQUEST_USAGE_CORRELATION_SQL),
    (us.request_usage_ratio_by_class_job, us.REQUEST_USAGE_RATIO_BY_CLASS_SQL),
    (us.memory_overrun_tasks_job, us.MEMORY_OVERRUN_TASKS_SQL),
    (us.task_cpu_seconds_job, us.TASK_CPU_SECONDS_SQL),
    (us.job_resource_totals_job, us.JOB_RESOURCE_TOTALS_SQL),
    (us.user_usage_summary_job, us.USER_USAGE_SUMMARY_SQL),
    (us.top_users_by_cpu_job, us.TOP_USERS_BY_CPU_SQL),
    (us.top_jobs_by_usage_rows_job, us.TOP_JOBS_BY_USAGE_ROWS_SQL),
    (us.cpu_per_window_job, us.CPU_PER_WINDOW_SQL),
    (us.usage_row_count_job, us.USAGE_ROW_COUNT_SQL),
    (us.usage_rows_per_machine_job, us.USAGE_ROWS_PER_MACHINE_SQL),
    (us.usage_rows_per_task_job, us.USAGE_ROWS_PER_TASK_SQL),
    (us.daily_cluster_summary_job, us.DAILY_CLUSTER_SUMMARY_SQL),
    (us.job_request_efficiency_job, us.JOB_REQUEST_EFFICIENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _exact(root, sql):
    con = duckdb.connect()
    return dict(con.execute(sql.format(root=root)).fetchall())


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_approx_distinct_tasks_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _exact(
        root,
        "SELECT machine_id, count(DISTINCT (job_id, task_index)) FROM "
        "'{root}/task_usage.parquet' WHERE machine_id IS NOT NULL AND job_id IS NOT NULL "
        "AND task_index IS NOT NULL GROUP BY 1",
    )
    got = {r.machine_id: r.approx_tasks for r in us.approx_distinct_tasks_per_machine_job(spark, root).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_approx_distinct_users_within_bound(spark, mid_root):
    exact = _exact(
        mid_root,
        "SELECT event_time // 86400000000, count(DISTINCT user_name) FROM "
        "'{root}/task_events.parquet' WHERE user_name IS NOT NULL AND event_time IS NOT NULL "
        "AND event_time <> 9223372036854775807 GROUP BY 1",
    )
    got = {r.day: r.approx_users for r in us.approx_distinct_users_per_day_job(spark, mid_root).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, mid_root):
    con = duckdb.connect()
    rows = con.execute(
        f"""
        WITH p AS (SELECT job_id, task_index, max(priority) AS priority
                   FROM '{mid_root}/task_events.parquet'
                   WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND priority IS NOT NULL
                   GROUP BY 1, 2)
        SELECT p.priority, list(u.cpu_rate ORDER BY u.cpu_rate)
        FROM '{mid_root}/task_usage.parquet' u JOIN p USING (job_id, task_index)
        WHERE u.cpu_rate IS NOT NULL GROUP BY 1"""
    ).fetchall()
    values = dict(rows)
    got = us.approx_cpu_quantiles_by_priority_job(spark, mid_root).collect()
    assert {r.priority for r in got} == values.keys()
    for r in got:
        vals = values[r.priority]
        n = len(vals)
        assert r.n_samples == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.priority, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_usage_sample_is_bernoulli(spark, mid_root):
    full = spark.read.parquet(f"{mid_root}/task_usage.parquet")
    n = full.count()
    s1 = us.usage_row_sample_job(spark, mid_root)
    k = s1.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert s1.exceptAll(full).count() == 0
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(
        map(tuple, us.usage_row_sample_job(spark, mid_root).collect()), key=str
    )


def test_usage_sample_depends_on_the_seed_only(spark, mid_root):
    def sample(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            return sorted(map(str, us.usage_row_sample_job(spark, mid_root).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    rows = sample("64k")
    assert rows and rows == sample("128m")
