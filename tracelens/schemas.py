"""Table layouts, event codes and time constants of a compute-cluster trace.

The trace is six flat logs. Each raw file is a headerless CSV whose fields are
read by position, so the column order below is part of the format. Ids and
times are 64-bit integers (times are microseconds since trace start), codes and
indexes are 32-bit integers, resources are doubles scaled so the largest
machine is 1.0, and names are opaque hash strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Table names, in the order the trace catalogue lists them.
MACHINE_EVENTS = "machine_events"
MACHINE_ATTRIBUTES = "machine_attributes"
JOB_EVENTS = "job_events"
TASK_EVENTS = "task_events"
TASK_CONSTRAINTS = "task_constraints"
TASK_USAGE = "task_usage"

TABLES = (
    MACHINE_EVENTS,
    MACHINE_ATTRIBUTES,
    JOB_EVENTS,
    TASK_EVENTS,
    TASK_CONSTRAINTS,
    TASK_USAGE,
)

_LONG = T.LongType()
_INT = T.IntegerType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_BOOL = T.BooleanType()

# Columns of each table in file order: (name, Spark type).
COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    MACHINE_EVENTS: [
        ("event_time", _LONG),
        ("machine_id", _LONG),
        ("event_type", _INT),
        ("platform_id", _STRING),
        ("capacity_cpu", _DOUBLE),
        ("capacity_memory", _DOUBLE),
    ],
    MACHINE_ATTRIBUTES: [
        ("event_time", _LONG),
        ("machine_id", _LONG),
        ("attribute_name", _STRING),
        ("attribute_value", _STRING),
        ("attribute_deleted", _BOOL),
    ],
    JOB_EVENTS: [
        ("event_time", _LONG),
        ("missing_info", _INT),
        ("job_id", _LONG),
        ("event_type", _INT),
        ("user_name", _STRING),
        ("scheduling_class", _INT),
        ("job_name", _STRING),
        ("logical_job_name", _STRING),
    ],
    TASK_EVENTS: [
        ("event_time", _LONG),
        ("missing_info", _INT),
        ("job_id", _LONG),
        ("task_index", _INT),
        ("machine_id", _LONG),
        ("event_type", _INT),
        ("user_name", _STRING),
        ("scheduling_class", _INT),
        ("priority", _INT),
        ("cpu_request", _DOUBLE),
        ("memory_request", _DOUBLE),
        ("disk_space_request", _DOUBLE),
        ("machine_restrictions", _BOOL),
    ],
    TASK_CONSTRAINTS: [
        ("event_time", _LONG),
        ("job_id", _LONG),
        ("task_index", _INT),
        ("comparison_operator", _INT),
        ("attribute_name", _STRING),
        ("attribute_value", _STRING),
    ],
    TASK_USAGE: [
        ("start_time", _LONG),
        ("end_time", _LONG),
        ("job_id", _LONG),
        ("task_index", _INT),
        ("machine_id", _LONG),
        ("cpu_rate", _DOUBLE),
        ("canonical_memory_usage", _DOUBLE),
        ("assigned_memory_usage", _DOUBLE),
        ("unmapped_page_cache", _DOUBLE),
        ("total_page_cache", _DOUBLE),
        ("max_memory_usage", _DOUBLE),
        ("disk_io_time", _DOUBLE),
        ("local_disk_space_usage", _DOUBLE),
        ("max_cpu_rate", _DOUBLE),
        ("max_disk_io_time", _DOUBLE),
        ("cycles_per_instruction", _DOUBLE),
        ("memory_accesses_per_instruction", _DOUBLE),
        ("sample_portion", _DOUBLE),
        ("aggregation_type", _BOOL),
        ("sampled_cpu_usage", _DOUBLE),
    ],
}

# Fields the trace catalogue marks mandatory, per table, in file order.
MANDATORY: dict[str, list[str]] = {
    MACHINE_EVENTS: ["event_time", "machine_id", "event_type"],
    MACHINE_ATTRIBUTES: ["event_time", "machine_id", "attribute_name", "attribute_deleted"],
    JOB_EVENTS: ["event_time", "job_id", "event_type"],
    TASK_EVENTS: ["event_time", "job_id", "task_index", "event_type", "priority"],
    TASK_CONSTRAINTS: [
        "event_time",
        "job_id",
        "task_index",
        "comparison_operator",
        "attribute_name",
    ],
    TASK_USAGE: ["start_time", "end_time", "job_id", "task_index", "machine_id"],
}


def schema(table: str) -> T.StructType:
    """All-nullable Spark schema of a trace table, in file order."""
    return T.StructType([T.StructField(n, t, True) for n, t in COLUMNS[table]])


def column_names(table: str) -> list[str]:
    return [n for n, _ in COLUMNS[table]]


# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Task constraint comparison operators.
OP_EQUAL = 0
OP_NOT_EQUAL = 1
OP_LESS_THAN = 2
OP_GREATER_THAN = 3

# Time markers and bucket widths, in microseconds.
BEFORE_TRACE = 0
AFTER_TRACE = 2**63 - 1
TRACE_START = 600_000_000
TRACE_END = 2_506_200_000_000
WINDOW_US = 300_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
