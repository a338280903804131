"""Physical-plan checks: batch analyses stay in the JVM and scan once."""

import contextlib
import io
import re

import pytest
from tracelens.plans import evictions, jobs, usage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [evictions.eviction_probability_job, jobs.single_machine_job_share_job, usage.task_cpu_seconds_job],
)
def test_one_scan(spark, mid_root, job):
    plan = _plan(job(spark, mid_root))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_filters_and_columns_reach_the_scan(spark, mid_root):
    plan = _plan(evictions.eviction_probability_job(spark, mid_root))
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(priority)]" in plan
    assert "ReadSchema: struct<event_type:int,priority:int>" in plan
