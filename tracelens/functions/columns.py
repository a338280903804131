"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelens import schemas

TASK_KEY = ["job_id", "task_index"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(*cols: str) -> Column:
    """Predicate: every named column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def real_time(c: str | Column) -> Column:
    """A time that is set and is not the after-the-trace marker (2^63 - 1)."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(schemas.AFTER_TRACE))


def inside_trace(c: str | Column) -> Column:
    """A time strictly between before-the-trace (0) and after-the-trace."""
    c = col_of(c)
    return real_time(c) & (c > F.lit(schemas.BEFORE_TRACE))


def floor_to(c: str | Column, width: int) -> Column:
    """Round a non-negative integer time down to a multiple of ``width``.

    Integer arithmetic, so 64-bit times stay exact.
    """
    c = col_of(c)
    return c - F.pmod(c, F.lit(width))


def task_label(job: str | Column = "job_id", index: str | Column = "task_index") -> Column:
    """A task's id as text, ``<job_id>_<task_index>``."""
    return F.concat_ws("_", col_of(job).cast("string"), col_of(index).cast("string"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def percent(num: str | Column, den: str | Column) -> Column:
    return ratio(num, den) * F.lit(100.0)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Population Pearson correlation that never raises.

    NULL when there are fewer than two points or either side is constant,
    where ``corr`` would divide by zero.
    """
    x, y = col_of(x), col_of(y)
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def sample_seconds(start: str = "start_time", end: str = "end_time") -> Column:
    """Length of a usage sample in seconds, 0 when it does not move forward."""
    s, e = F.col(start), F.col(end)
    return F.when(e > s, (e - s).cast("double") / F.lit(1_000_000.0)).otherwise(F.lit(0.0))
