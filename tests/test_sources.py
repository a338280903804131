import glob
import gzip
import os

from pyspark.sql import Row

from tracelens import schemas
from tracelens.sources import loading
from tracelens.sources.trace_files import typed_lines
from tracelens.sources import (
    ingest_trace_table,
    read_raw_fields,
    read_report,
    read_table,
    read_trace_csv,
    write_report,
)


def _write_parts(folder: str, parts: list[list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, lines in enumerate(parts):
        name = os.path.join(folder, f"part-{i:05d}-of-{len(parts):05d}.csv.gz")
        with gzip.open(name, "wt") as f:
            f.write("".join(line + "\n" for line in lines))


# Hand-made raw lines for the test: a normal row, a short row, a long row,
# text in numeric fields, a 64-bit id, boolean codes 0, 1 and 7, padding and
# a quote that must be kept byte for byte.
TASK_LINES = [
    "10,,6000000000,3,4000000000,2,u1,1,9,0.5,0.25,0.0,1",
    "11,,7,0,,0,u2,,2,,,,0",
    "12,,8,1",
    "13,,9,2,5,1,u3,0,1,0.1,0.2,0.3,7,extra,fields",
    "x14,,abc,2.5,5,1, u4 ,0,1,bad,0.2,1e-3,",
    '15,,10,0,5,1,"q,0,1,0.1,0.2,0.3,0',
]


def test_positional_reader_is_forgiving(spark, scratch):
    folder = f"{scratch}/raw_task_events"
    _write_parts(folder, [TASK_LINES[:3], TASK_LINES[3:]])
    # A file outside the trace's naming pattern is not read.
    with gzip.open(os.path.join(folder, "notes.csv.gz"), "wt") as f:
        f.write("1,2,3\n")
    rows = sorted(read_trace_csv(spark, folder, schemas.TASK_EVENTS).collect(), key=lambda r: str(r))
    assert len(rows) == len(TASK_LINES)
    by_time = {r.event_time: r for r in rows}
    r = by_time[10]
    assert (r.job_id, r.machine_id, r.machine_restrictions) == (6000000000, 4000000000, True)
    assert by_time[11].machine_restrictions is False and by_time[11].cpu_request is None
    short = by_time[12]
    assert short.task_index == 1 and short.machine_id is None and short.priority is None
    long = by_time[13]
    assert long.machine_restrictions is None and long.disk_space_request == 0.3
    bad = by_time[None]
    assert bad.job_id is None and bad.task_index is None and bad.cpu_request is None
    assert bad.user_name == " u4 " and bad.disk_space_request == 0.001
    assert by_time[15].user_name == '"q'


def test_whole_lines_are_typed_like_the_positional_reader_does(spark, scratch):
    folder = f"{scratch}/raw_whole_lines"
    # Blank lines are no rows; a line of commas is one.
    _write_parts(folder, [TASK_LINES, ["", " \t", "," * 12, " "]])
    typed = typed_lines(spark.read.text(folder), schemas.TASK_EVENTS)
    expected = read_trace_csv(spark, folder, schemas.TASK_EVENTS)
    assert typed.schema == expected.schema
    assert sorted(map(str, typed.collect())) == sorted(map(str, expected.collect()))
    assert typed.count() == len(TASK_LINES) + 1
    # Each line is split once, not once for every field.
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_ingest_flags_mandatory_fields(spark, scratch):
    folder = f"{scratch}/raw_task_events_ingest"
    _write_parts(folder, [TASK_LINES])
    out = ingest_trace_table(spark, schemas.TASK_EVENTS, folder, f"{scratch}/ingested_te")
    flags = {r.event_time: r.mandatory_ok for r in out.collect()}
    assert flags[10] is True and flags[11] is True
    assert flags[12] is False and flags[None] is False
    assert out.columns == schemas.column_names(schemas.TASK_EVENTS) + ["mandatory_ok"]


def test_raw_fields_keep_empty_strings(spark, scratch):
    folder = f"{scratch}/raw_usage"
    _write_parts(folder, [["1,2,,", ",,", "a"]])
    got = sorted(tuple(r.fields) for r in read_raw_fields(spark, folder).collect())
    assert got == sorted([("1", "2", "", ""), ("", "", ""), ("a",)])


def test_report_replaces_output_in_one_sorted_file(spark, scratch):
    path = f"{scratch}/report"
    first = spark.createDataFrame([(3, 1.0), (1, 2.0)], "priority int, v double")
    second = spark.createDataFrame([(i % 7, float(i)) for i in range(50)], "priority int, v double").repartition(5)
    write_report(first, path, ["priority"])
    write_report(second, path, ["priority", "v"])
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as f:
        lines = f.read().splitlines()
    assert lines[0] == "priority,v" and len(lines) == 51
    back = read_report(spark, path, "priority int, v double").collect()
    assert back == sorted(back, key=lambda r: (r.priority, r.v))
    assert back[0] == Row(priority=0, v=0.0)


def test_every_line_of_a_trace_is_accounted_for(spark, scratch):
    # Lines made up for the test; the task lines above are bad but for the first two and the last.
    root, out = f"{scratch}/whole_trace", f"{scratch}/loaded_trace"
    lines = {
        schemas.MACHINE_EVENTS: ["0,5,0,p,0.5,0.25", "0,5,0,p,0.5,0.25", "0,5,0,P,0.5,0.25", "0,,0,p,1,1", "0,5,0,p,1,NaN", "9223372036854775808,5,0,p,1,1", ""],
        schemas.MACHINE_ATTRIBUTES: ["0,5,a,,0", "0,5,a,,2", "0,5,a,x,"],
        schemas.JOB_EVENTS: ["1,,9223372036854775807,0,u,,,"] * 3,
        schemas.TASK_EVENTS: TASK_LINES,
        schemas.TASK_CONSTRAINTS: ["1,2,3,0,a, b "],
        schemas.TASK_USAGE: ["0,1,2,3,4" + "," * 15, "0,1,2,3,4,1e-3,1d" + "," * 13],
    }
    for table, rows in lines.items():
        _write_parts(f"{root}/{table}", [rows[:1], rows[1:]])
    found = {r.table_name: tuple(r)[1:] for r in loading.load_trace(spark, root, out).collect()}
    assert found == {
        schemas.MACHINE_EVENTS: (7, 4, 1, 2),
        schemas.MACHINE_ATTRIBUTES: (3, 2, 0, 1),
        schemas.JOB_EVENTS: (3, 0, 2, 1),
        schemas.TASK_EVENTS: (6, 3, 0, 3),
        schemas.TASK_CONSTRAINTS: (1, 0, 0, 1),
        schemas.TASK_USAGE: (2, 1, 0, 1),
    }
    assert read_table(spark, out, schemas.JOB_EVENTS).first().job_id == 2**63 - 1
    assert read_table(spark, out, schemas.TASK_CONSTRAINTS).first().attribute_value == " b "
    bad = {(r.table_name, r.line): r.problems for r in spark.read.parquet(f"{out}/{loading.QUARANTINE}").collect()}
    assert bad[schemas.MACHINE_EVENTS, "0,,0,p,1,1"] == ["machine_id is missing"]
    assert bad[schemas.MACHINE_EVENTS, "0,5,0,p,1,NaN"] == ["capacity_memory is not of type double"]
    assert bad[schemas.MACHINE_ATTRIBUTES, "0,5,a,,2"] == ["attribute_deleted is not of type boolean"]
    assert bad[schemas.TASK_EVENTS, "12,,8,1"] == ["4 fields instead of 13", "event_type is missing", "priority is missing"]


def test_filters_on_fields_do_not_split_a_line_again(spark):
    from tracelens.sources.loading import checked_lines

    good = checked_lines(spark.range(3).selectExpr("CAST(id AS string) AS value"), schemas.TASK_USAGE).where("size(problems) = 0")
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_counts_of_a_loaded_trace_need_no_second_look(spark, scratch):
    # Lines made up for the test: tables without lines, with bad ones only, and with blank and repeated ones.
    root, out = f"{scratch}/sparse_trace", f"{scratch}/loaded_sparse_trace"
    lines = {schemas.MACHINE_EVENTS: ["", " ", "0,5"], schemas.JOB_EVENTS: ["1,,2,0,,,,", "1,,2,0,,,,", "+1,,02,0,,,,", ""]}
    for table in schemas.TABLES:
        _write_parts(f"{root}/{table}", [lines.get(table, []), []])
    counted = loading.load_trace(spark, root, out)
    assert counted.inputFiles() == []
    expected = {t: (0, 0, 0, 0) for t in schemas.TABLES} | {schemas.MACHINE_EVENTS: (3, 3, 0, 0), schemas.JOB_EVENTS: (4, 1, 2, 1)}
    assert {r.table_name: tuple(r)[1:] for r in counted.collect()} == expected
    assert {t: read_table(spark, out, t).count() for t in schemas.TABLES} == {t: n[3] for t, n in expected.items()}
    assert spark.read.parquet(f"{out}/{loading.QUARANTINE}").count() == 4


def test_a_plain_line_has_no_problems(spark, monkeypatch):
    # Values made up for the test, at and beyond the limits of each type.
    values = ["", " ", "0", "1", "2", "-1", "+1", "1.5", ".5", "5.", "1e3", "1E-400", "1e999", "1d", " 1", "NaN", "x", "1\u2028", "1,", "999999999", "2147483648", "-" + "9" * 18, "9" * 19]
    for table in schemas.TABLES:
        usual = ["x" if t.simpleString() == "string" else "1" for _, t in schemas.COLUMNS[table]]
        lines = [(",".join([*usual[:i], v, *usual[i + 1 :]]),) for i in range(len(usual)) for v in values]
        rows = spark.createDataFrame(lines, "value string")
        found = rows.select("value", loading.is_plain(table).alias("plain"))
        assert found.where("plain").count() > len(usual)
        with monkeypatch.context() as every_field_is_checked:
            every_field_is_checked.setattr(loading, "PLAIN", dict.fromkeys(loading.PLAIN, "(?!)"))
            problems = loading.checked_lines(found.where("plain"), table).where("size(problems) > 0")
        assert problems.collect() == []
