"""Run an analysis, report, load or stream from the command line.

    python -m tracelens <analysis> <trace_root> <output> [--fmt csv]
    python -m tracelens <report> <trace_root> <output> [--fmt csv]
    python -m tracelens load_trace <raw_root> <output>
    python -m tracelens <stream> <folder> <output> --checkpoint <folder>
    python -m tracelens --list

An analysis writes its result as Parquet. Reports and loads write their own files
and print a summary. A stream takes in the files that arrived in its folder since
its last run with the same checkpoint. ``trace_root`` holds ``<table>.parquet`` (or raw ``<table>/part-*.csv.gz``
folders with ``--fmt csv``). Set ``--master`` for a local run; on a cluster,
ship the package with ``--py-files`` and submit this file with
``spark-submit`` and the cluster's own settings.
"""

from __future__ import annotations

import argparse
import sys

from tracelens.plans import (
    advice,
    consolidation,
    evictions,
    jobs,
    machines,
    models,
    placement,
    pressure,
    quality,
    reconciliation,
    runs,
    usage,
)
from tracelens.sources import loading
from tracelens.streaming import priority_load, streams

ANALYSES = {
    "cpu_capacity_distribution": machines.cpu_capacity_distribution_job,
    "machine_event_history": machines.machine_event_history_job,
    "machine_downtime": machines.machine_downtime_job,
    "maintenance_capacity_loss": machines.maintenance_capacity_loss_job,
    "capacity_loss_intervals": machines.capacity_loss_intervals_job,
    "machine_down_intervals": machines.machine_down_intervals_job,
    "attribute_churn_per_day": machines.attribute_churn_per_day_job,
    "cluster_capacity_over_time": machines.cluster_capacity_over_time_job,
    "cluster_load_vs_capacity": machines.cluster_load_vs_capacity_job,
    "machine_current_state": machines.machine_current_state_job,
    "machine_current_attributes": machines.machine_current_attributes_job,
    "machine_window_utilization": placement.machine_window_utilization_job,
    "machine_request_overcommit": placement.machine_request_overcommit_job,
    "constrained_task_candidates": placement.constrained_task_candidates_job,
    "constraint_pressure_per_hour": pressure.constraint_pressure_per_hour_job,
    "tasks_per_job": jobs.tasks_per_job_job,
    "avg_tasks_per_job": jobs.avg_tasks_per_job_job,
    "job_classes": jobs.job_classes_job,
    "task_class_priorities": jobs.task_class_priorities_job,
    "job_task_classes": jobs.job_task_classes_job,
    "class_priority_correlation": jobs.class_priority_correlation_job,
    "machines_per_job": jobs.machines_per_job_job,
    "single_machine_job_share": jobs.single_machine_job_share_job,
    "job_size_distribution": jobs.job_size_distribution_job,
    "job_duration": jobs.job_duration_job,
    "logical_job_recurrence": jobs.logical_job_recurrence_job,
    "job_machine_components": jobs.job_machine_components_job,
    "events_per_priority": evictions.events_per_priority_job,
    "evictions_per_priority": evictions.evictions_per_priority_job,
    "eviction_probability": evictions.eviction_probability_job,
    "task_eviction_share": evictions.task_eviction_share_job,
    "task_outcome_by_priority": evictions.task_outcome_by_priority_job,
    "evictions_per_machine": evictions.evictions_per_machine_job,
    "eviction_events": evictions.eviction_events_job,
    "hourly_event_counts": evictions.hourly_event_counts_job,
    "task_attempts": evictions.task_attempts_job,
    "task_final_state": evictions.task_final_state_job,
    "task_scheduling_delay": evictions.task_scheduling_delay_job,
    "task_resubmission_gap": evictions.task_resubmission_gap_job,
    "user_eviction_exposure": evictions.user_eviction_exposure_job,
    "priority_class_mix_per_hour": evictions.priority_class_mix_per_hour_job,
    "pending_tasks_per_hour": evictions.pending_tasks_per_hour_job,
    "task_runs": runs.task_runs_job,
    "lost_work_by_priority": runs.lost_work_by_priority_job,
    "outage_impact": runs.outage_impact_job,
    "eviction_load_relation": runs.eviction_load_relation_job,
    "user_peak_demand": runs.user_peak_demand_job,
    "machine_consolidation_plan": consolidation.machine_consolidation_plan_job,
    "memory_request_advice": advice.memory_request_advice_job,
    "machine_slowdown": advice.machine_slowdown_job,
    "task_requests": usage.task_requests_job,
    "task_consumption": usage.task_consumption_job,
    "request_vs_usage": usage.request_vs_usage_job,
    "usage_by_request": usage.usage_by_request_job,
    "task_priority": usage.task_priority_job,
    "task_cpu_consumption": usage.task_cpu_consumption_job,
    "cpu_usage_by_priority": usage.cpu_usage_by_priority_job,
    "request_usage_correlation": usage.request_usage_correlation_job,
    "request_usage_ratio_by_class": usage.request_usage_ratio_by_class_job,
    "memory_overrun_tasks": usage.memory_overrun_tasks_job,
    "task_cpu_seconds": usage.task_cpu_seconds_job,
    "job_resource_totals": usage.job_resource_totals_job,
    "job_request_efficiency": usage.job_request_efficiency_job,
    "user_usage_summary": usage.user_usage_summary_job,
    "top_users_by_cpu": usage.top_users_by_cpu_job,
    "top_jobs_by_usage_rows": usage.top_jobs_by_usage_rows_job,
    "cpu_per_window": usage.cpu_per_window_job,
    "usage_row_count": usage.usage_row_count_job,
    "usage_rows_per_machine": usage.usage_rows_per_machine_job,
    "usage_rows_per_task": usage.usage_rows_per_task_job,
    "daily_cluster_summary": usage.daily_cluster_summary_job,
    "usage_row_sample": usage.usage_row_sample_job,
    "approx_distinct_tasks_per_machine": usage.approx_distinct_tasks_per_machine_job,
    "approx_distinct_users_per_day": usage.approx_distinct_users_per_day_job,
    "approx_cpu_quantiles_by_priority": usage.approx_cpu_quantiles_by_priority_job,
    "mandatory_field_violations": quality.mandatory_field_violations_job,
    "usage_consistency_violations": quality.usage_consistency_violations_job,
    "task_usage_clusters": models.task_usage_clusters_job,
    "machine_cpu_forecast": models.machine_cpu_forecast_job,
    "machine_anomaly_scores": models.machine_anomaly_scores_job,
}

#: Jobs that write their own files: functions of (spark, root, output, fmt).
WRITERS = {
    "load_trace": lambda spark, root, output, fmt: loading.load_trace(spark, root, output),
    "machine_capacity_report": machines.machine_capacity_report,
    "request_usage_report": usage.request_usage_report,
    "cpu_usage_by_priority_report": usage.cpu_usage_by_priority_report,
    "trace_reconciliation": reconciliation.trace_reconciliation,
    "dedup_task_events": quality.dedup_task_events,
}

#: Functions of (spark, source folder, output, checkpoint).
STREAMS = {
    "stream_evictions_per_hour": streams.run_evictions_per_hour,
    # Its folder holds the two folders task_events and task_usage.
    "stream_cpu_by_priority": lambda spark, root, out, checkpoint: priority_load.run_cpu_by_priority(
        spark, f"{root}/task_events", f"{root}/task_usage", out, checkpoint
    ),
    "stream_machine_cpu_sliding": streams.run_machine_cpu_sliding,
    "stream_dedup_usage": streams.run_dedup_usage,
    "stream_usage_ingest": streams.run_incremental_usage_ingest,
    "stream_job_status": streams.run_job_status_upsert,
    "stream_running_tasks": streams.run_running_tasks,
    "stream_machine_state": streams.run_machine_state_upsert,
    "stream_machine_attributes": streams.run_machine_attributes_upsert,
    "stream_task_sessions": streams.run_task_sessions,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tracelens", description=__doc__.split("\n")[0])
    parser.add_argument("analysis", nargs="?", help="name of an analysis, report, load or stream (see --list)")
    parser.add_argument("root", nargs="?", help="trace folder")
    parser.add_argument("output", nargs="?", help="output path (must not exist for analyses and loads)")
    parser.add_argument("--fmt", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--checkpoint", help="folder that remembers what a stream has taken in")
    parser.add_argument("--master", default=None, help="e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list analyses and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted([*ANALYSES, *WRITERS, *STREAMS])))
        return 0
    name = args.analysis
    if not (name and args.root and args.output) or name not in {*ANALYSES, *WRITERS, *STREAMS}:
        parser.error("give a known name, a trace folder and an output path")
    if name in STREAMS and not args.checkpoint:
        parser.error("a stream needs --checkpoint")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tracelens-{name}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if name in ANALYSES:
        ANALYSES[name](spark, args.root, args.fmt).write.parquet(args.output)
    elif name in WRITERS:
        WRITERS[name](spark, args.root, args.output, args.fmt).show(truncate=False)
    else:
        print(STREAMS[name](spark, args.root, args.output, args.checkpoint).count(), "rows in the table now")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
