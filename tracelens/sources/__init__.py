"""Sources and sinks: typed table readers, raw trace ingest and CSV reports."""

from tracelens.sources.reports import read_report, write_report
from tracelens.sources.trace_files import (
    TRACE_FILE_PATTERN,
    ingest_trace_table,
    read_job_events,
    read_machine_attributes,
    read_machine_events,
    read_raw_fields,
    read_table,
    read_task_constraints,
    read_task_events,
    read_task_usage,
    read_trace_csv,
    with_mandatory_flag,
)

__all__ = [
    "TRACE_FILE_PATTERN",
    "ingest_trace_table",
    "read_job_events",
    "read_machine_attributes",
    "read_machine_events",
    "read_raw_fields",
    "read_task_constraints",
    "read_task_events",
    "read_task_usage",
    "read_report",
    "read_table",
    "read_trace_csv",
    "with_mandatory_flag",
    "write_report",
]
