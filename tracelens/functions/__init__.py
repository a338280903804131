"""Column expressions shared by the analyses."""

from tracelens.functions.columns import (
    TASK_KEY,
    floor_to,
    inside_trace,
    not_null,
    pearson,
    percent,
    ratio,
    real_time,
    sample_seconds,
    task_label,
)

__all__ = [
    "TASK_KEY",
    "floor_to",
    "inside_trace",
    "not_null",
    "pearson",
    "percent",
    "ratio",
    "real_time",
    "sample_seconds",
    "task_label",
]
