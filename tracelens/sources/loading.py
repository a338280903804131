"""Loads a whole raw trace into clean tables and accounts for every line.

A line is loaded once into its table, counted there as a repeat, or set aside in
the quarantine table with what is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens import schemas
from tracelens.sources.trace_files import TRACE_FILE_PATTERN, typed_field

QUARANTINE = "quarantine"
#: Numbers as the trace writes them; casts alone would also take ``1d``, `` 1`` or ``NaN``.
NUMBER = r"^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$"
#: Text that is a value of its type for sure, whatever its digits. Other text may be one too.
PLAIN = {"string": "[^,]+", "boolean": "[01]", "int": "-?[0-9]{1,9}", "bigint": "-?[0-9]{1,18}", "double": NUMBER[1:-1]}
COUNTS = "table_name string, n_lines bigint, n_bad bigint, n_repeats bigint, n_loaded bigint"


def _problem(table: str, name: str, dtype: T.DataType) -> Column:
    """What is wrong with one field of a line, or NULL."""
    text = F.col(name)
    missing = F.when(text == "", f"{name} is missing") if name in schemas.MANDATORY[table] else F.lit(None).cast("string")
    if isinstance(dtype, T.StringType):
        return missing
    valid = typed_field(text, dtype).isNotNull()
    if not isinstance(dtype, T.BooleanType):
        valid = valid & text.rlike(NUMBER)
    return F.coalesce(missing, F.when((text != "") & ~valid, f"{name} is not of type {dtype.simpleString()}"))


def is_plain(table: str) -> Column:
    """Whether one pattern is enough to tell that a line is good; if not, its fields have to be checked."""
    fields = [f"(?:{PLAIN[dtype.simpleString()]})" + ("" if name in schemas.MANDATORY[table] else "?") for name, dtype in schemas.COLUMNS[table]]
    return F.col("value").rlike(r"\A" + ",".join(fields) + r"\z")


def checked_lines(lines: DataFrame, table: str) -> DataFrame:
    """Each line (column ``value``) with its typed fields and its ``problems``, an array that is empty if it is good."""
    columns = schemas.COLUMNS[table]
    fields = F.col("fields")
    # Exploding an array of one keeps filters on the fields from splitting the line again for each of them.
    split = lines.select("value", F.explode(F.array(F.split("value", ",", -1))).alias("fields"))
    text = split.select("value", F.size(fields).alias("n_fields"), *[F.coalesce(F.get(fields, F.lit(i)), F.lit("")).alias(name) for i, (name, _) in enumerate(columns)])
    count = F.when(F.col("n_fields") != len(columns), F.format_string("%d fields instead of " + str(len(columns)), "n_fields"))
    found = F.array_compact(F.array(count, *[_problem(table, *column) for column in columns]))
    problems = F.when(is_plain(table), F.array().cast("array<string>")).otherwise(found)
    typed = [F.when(F.col(name) != "", typed_field(F.col(name), dtype)).alias(name) for name, dtype in columns]
    return text.select("value", problems.alias("problems"), *typed)


def load_table(spark: SparkSession, table: str, folder: str, output: str) -> tuple[str, int, int, int, int]:
    """Load one table's part files and return its row of ``COUNTS``.

    Writes ``<output>/<table>.parquet`` with each different good line once and
    ``n_lines``, how often it was there, and the bad lines to the quarantine
    folder. Neither may exist yet. Lines are counted where they are read and
    again on their way into each table.
    """
    lines = spark.read.text(f"{folder.rstrip('/')}/{TRACE_FILE_PATTERN}")
    read, bad, loaded = Observation(), Observation(), Observation()
    n = F.count(F.lit(1)).alias("n")
    # Counted in the write that has no shuffle: there a repeated task adds nothing to the count.
    doubtful = lines.observe(read, n).where(~is_plain(table))
    aside = checked_lines(doubtful, table).where(F.size("problems") > 0).select(F.col("value").alias("line"), "problems")
    aside.observe(bad, n).write.parquet(f"{output}/{QUARANTINE}/table_name={table}")
    good = checked_lines(lines, table).where(F.size("problems") == 0)
    clean = good.groupBy(*schemas.column_names(table)).agg(F.count(F.lit(1)).alias("n_lines"))
    repeats = F.coalesce(F.sum(F.col("n_lines") - 1), F.lit(0)).alias("repeats")
    clean.observe(loaded, n, repeats).write.parquet(f"{output}/{table}.parquet")
    return table, read.get["n"], bad.get["n"], loaded.get["repeats"], loaded.get["n"]


def load_trace(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Load the part files ``<root>/<table>/part-*`` of all six tables into ``output``.

    Returns one row per table: lines read, bad lines, repeats and rows loaded,
    each counted by itself, so that a lost line would show. The clean
    tables can be analysed like any trace folder. Bad lines, with their table and
    ``problems``, are in ``<output>/quarantine``.
    """
    counts = [load_table(spark, table, f"{root.rstrip('/')}/{table}", output) for table in schemas.TABLES]
    return spark.createDataFrame(counts, COUNTS)
