"""Readers for the trace: columnar tables and raw positional CSV files.

Raw trace files are headerless, comma-separated and gzip-compressed, one folder
per table, named ``part-NNNNN-of-NNNNN.csv.gz``. Fields are positional and an
empty field means NULL. Parsing is deliberately forgiving: every field is read
as text and converted with ``try_cast``, so a bad field becomes NULL without
dropping its row, short lines get NULL trailing fields and extra fields are
ignored. Booleans are stored as ``0``/``1``.

Every reader returns a lazy DataFrame; column pruning and filters applied by
the caller reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens import schemas

# File-name pattern of raw trace part files.
TRACE_FILE_PATTERN = "part-?????-of-?????.csv.gz"


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of a table under a trace root.

    ``parquet``: ``<root>/<table>.parquet`` (a file or a folder of parts).
    ``csv``: the raw trace files ``<root>/<table>/part-*-of-*.csv.gz``.
    """
    root = root.rstrip("/")
    if fmt == "parquet":
        return f"{root}/{table}.parquet"
    if fmt == "csv":
        return f"{root}/{table}/{TRACE_FILE_PATTERN}"
    raise ValueError(f"unknown trace format {fmt!r}")


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one trace table with its typed schema, from Parquet or raw CSV."""
    if fmt == "csv":
        return read_trace_csv(spark, f"{root.rstrip('/')}/{table}", table)
    return spark.read.schema(schemas.schema(table)).parquet(table_path(root, table, fmt))


def _text_schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField(n, T.StringType(), True) for n in schemas.column_names(table)]
    )


def typed_field(text: Column, dtype: T.DataType) -> Column:
    """Convert one text field to its column type; invalid text gives NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "0", F.lit(False)).when(text == "1", F.lit(True))
    return text.try_cast(dtype)


CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "quote": "\u0000",
    "escape": "\u0000",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def typed_columns(table: str) -> list[Column]:
    """Typed columns of a table from its all-text positional columns."""
    return [typed_field(F.col(n), t).alias(n) for n, t in schemas.COLUMNS[table]]


def read_trace_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Typed positional scan of the raw part files of one table.

    ``folder`` holds the part files; only names matching the trace pattern are
    read. Quotes get no special meaning, as the trace never quotes fields.
    """
    text = (
        spark.read.schema(_text_schema(table))
        .options(**CSV_OPTIONS)
        .csv(f"{folder.rstrip('/')}/{TRACE_FILE_PATTERN}")
    )
    return text.select(*typed_columns(table))


def typed_lines(lines: DataFrame, table: str) -> DataFrame:
    """Typed columns of whole lines (column ``value``), the same rows as :func:`read_trace_csv` gives.

    Cutting a line at its commas takes a fraction of the CSV parser's time when
    all fields are wanted. Lines of nothing but white space are no rows.
    """
    fields = lines.where(F.col("value").rlike(r"[^\x00-\x20]")).select(F.split("value", ",", -1).alias("fields"))
    text = [F.get("fields", F.lit(i)) for i in range(len(schemas.COLUMNS[table]))]
    return fields.select(
        *[typed_field(F.nullif(c, F.lit("")) if isinstance(t, T.StringType) else c, t).alias(n) for c, (n, t) in zip(text, schemas.COLUMNS[table])]
    )


def read_machine_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of raw ``machine_events`` part files (6 fields)."""
    return read_trace_csv(spark, folder, schemas.MACHINE_EVENTS)


def read_job_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of raw ``job_events`` part files (8 fields)."""
    return read_trace_csv(spark, folder, schemas.JOB_EVENTS)


def read_task_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of raw ``task_events`` part files (13 fields)."""
    return read_trace_csv(spark, folder, schemas.TASK_EVENTS)


def read_task_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of raw ``task_usage`` part files, all 20 fields declared;
    column pruning reads only what the caller selects."""
    return read_trace_csv(spark, folder, schemas.TASK_USAGE)


def read_machine_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of raw ``machine_attributes`` part files (5 fields)."""
    return read_trace_csv(spark, folder, schemas.MACHINE_ATTRIBUTES)


def read_task_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of raw ``task_constraints`` part files (6 fields)."""
    return read_trace_csv(spark, folder, schemas.TASK_CONSTRAINTS)


def with_mandatory_flag(df: DataFrame, table: str) -> DataFrame:
    """Add ``mandatory_ok``: true exactly when every mandatory field is set."""
    ok = F.lit(True)
    for name in schemas.MANDATORY[table]:
        ok = ok & F.col(name).isNotNull()
    return df.withColumn("mandatory_ok", ok)


def ingest_trace_table(
    spark: SparkSession, table: str, input_folder: str, output_path: str
) -> DataFrame:
    """Convert one table's raw part files into a typed Parquet table.

    Every line becomes one row (repeated lines kept), typed by position, with
    ``mandatory_ok`` flagging rows that lack a mandatory field. The output
    must not exist yet; the written table is returned.
    """
    lines = spark.read.text(f"{input_folder.rstrip('/')}/{TRACE_FILE_PATTERN}")
    typed = with_mandatory_flag(typed_lines(lines, table), table)
    typed.write.parquet(output_path)
    return spark.read.parquet(output_path)


def read_raw_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Untyped scan: every line of the part files split at each comma.

    An empty field is the empty string, and trailing empty fields are kept, so
    each array has one more element than its line has commas.
    """
    lines = spark.read.text(f"{folder.rstrip('/')}/{TRACE_FILE_PATTERN}")
    return lines.select(F.split(F.col("value"), ",", -1).alias("fields"))
