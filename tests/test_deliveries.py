"""Merged deliveries, the ingest log, daily appends and the hours without a file."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callframe.operators import agent_load, cleaning, deliveries
from callframe.plans import daily, loader, merging, publishing
from callframe.schema import EXPORT_FIELDS
from callframe.sources.export_lines import file_audit
from callframe.sources.tables import read_table
from callframe.streaming import ingest
from tests.compare import assert_same_rows
from tests.conftest import tables

T0 = dt.datetime(2025, 8, 2)


def export_lines(spark, files):
    """Made-up export lines: {file name: (hours after T0 when it landed, lines)}."""
    rows = [
        (name, i, bytearray(line.encode()), T0 + dt.timedelta(hours=landed))
        for name, (landed, lines) in files.items()
        for i, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, raw binary, landed_at timestamp_ntz")


# Call 7/1 comes three times, the last copy on another day and without a label; one row has no
# call id; one key is repeated within a file.
FILES = {
    "d/cdr_20250801_10.csv": (0, ["2025-08-01 10:00:00;1;7;;;;;;;011;A;ANSWERED;FLOW", "2025-08-01 10:05:00;1;x;;;;;;;012;B;BUSY;FLOW"]),
    "d/cdr_20250801_11.csv": (1, ["2025-08-01 10:00:00;1;7;;;;;;;011;A;CORRECTED;FLOW", "2025-08-01 11:00:00;2;7", "2025-08-01 11:00:00;2;7"]),
    "d/cdr_20250802_08.csv": (9, ["2025-08-02 08:00:00;1;7;;;;;;;011"]),
    "d/cdr_20250803_08.csv": (9, ["not-a-date;3;8;;;;;;;013"]),
}


def merged_rows(spark, table):
    return sorted(
        (r.chave_unica, str(r.data), r.Disposition_Desc, r.file_name, r.copies) for r in merging.current_calls(spark, table).collect()
    )


def test_merge_is_the_same_in_any_order_and_when_repeated(spark, scratch):
    expected = [
        ("7_1", "2025-08-02", "SEM_DISPOSITION", "d/cdr_20250802_08.csv", 3),
        ("7_2", "2025-08-01", "SEM_DISPOSITION", "d/cdr_20250801_11.csv", 2),
        ("8_3", "None", "SEM_DISPOSITION", "d/cdr_20250803_08.csv", 1),
        ("SEM_CALLID_1", "2025-08-01", "BUSY", "d/cdr_20250801_10.csv", 1),
    ]
    names = list(FILES)
    for merges in ([names], [[names[2], names[3]], [names[1]], [names[0]], [names[1]]]):
        table = f"merged_{len(merges)}"
        merging.ensure_current_table(spark, table, f"{scratch}/{table}")
        for files in merges:
            merging.merge_files(spark, export_lines(spark, {name: FILES[name] for name in files}), table)
        assert merged_rows(spark, table) == expected


def test_merge_rewrites_only_the_days_it_touches(spark, scratch):
    merging.ensure_current_table(spark, "merged_days", f"{scratch}/t")
    names = list(FILES)
    merging.merge_files(spark, export_lines(spark, {names[0]: FILES[names[0]]}), "merged_days")
    merging.merge_files(spark, export_lines(spark, {names[3]: FILES[names[3]]}), "merged_days")
    before = set(os.listdir(f"{scratch}/t/call_day=none"))
    # The only call of a day moves to another day, and the first day is left empty.
    moved = {"d/cdr_20250804_08.csv": (20, ["2025-08-04 08:00:00;1;7", "2025-08-04 08:00:00;1;9"])}
    merging.merge_files(spark, export_lines(spark, moved), "merged_days")
    again = {"d/cdr_20250805_08.csv": (30, ["2025-08-05 08:00:00;1;7", "2025-08-05 08:00:00;1;9"])}
    merging.merge_files(spark, export_lines(spark, again), "merged_days")
    assert set(os.listdir(f"{scratch}/t/call_day=none")) == before
    days = {r.chave_unica: str(r.data) for r in merging.current_calls(spark, "merged_days").collect()}
    assert days == {"7_1": "2025-08-05", "9_1": "2025-08-05", "8_3": "None", "SEM_CALLID_1": "2025-08-01"}


def test_days_can_be_loaded_one_by_one_and_again(spark, scratch):
    files = FILES | {"d/other.csv": (0, ["2025-08-01 10:00:00;5;5"]), "d/cdr_20250230_10.csv": (0, ["2025-08-01 10:00:00;6;6"])}
    whole = daily.treated_by_day(spark, export_lines(spark, files), "days_whole", f"{scratch}/whole")
    assert {str(r.file_day) for r in whole.where("SeqNum > 4").collect()} == {"None"}
    by_day = {}
    for name, content in files.items():
        by_day.setdefault(name[:14] if "cdr_202508" in name else "", {})[name] = content
    parts = [export_lines(spark, part) for part in by_day.values()]
    for part in [*reversed(parts), parts[0]]:
        got = daily.treated_by_day(spark, part, "days_parts", f"{scratch}/parts")
    daily.reprocess_day(spark, export_lines(spark, files), "days_parts", "2025-08-01")
    assert_same_rows(spark.table("days_parts"), whole.columns, whole.collect())


def test_file_log_has_one_row_for_a_file_in_two_batches(spark, scratch):
    # Made-up lines; the second part of "bad" is not valid UTF-8.
    os.makedirs(f"{scratch}/landing")
    parts = [("a", b"2025-08-01 10:00:00;1;7"), ("bad", b"2025-08-01 10:00:00;1;7"), ("a", b"NULL;1;7"), ("bad", b"\xff;1;7")]
    for i, (name, raw) in enumerate(parts):
        part = pa.table({"file_name": [name], "line_no": pa.array([i + 1], pa.int32()), "raw": [raw],
                         "landed_at": pa.array([i], pa.timestamp("us"))})
        pq.write_table(part, f"{scratch}/landing/part-{i}.parquet")
    paths = [f"{scratch}/{x}" for x in ("treated", "log", "checkpoint")]
    ingest.start_export_ingest(spark, f"{scratch}/landing", *paths, max_files_per_trigger=1).awaitTermination()
    ingest.start_export_ingest(spark, f"{scratch}/landing", *paths, max_files_per_trigger=1).awaitTermination()
    log = {r.file_name: (r.readable, r.lines, r.records, r.rows_appended) for r in ingest.file_log(spark, paths[1]).collect()}
    assert log == {"a": (True, 2, 2, 1), "bad": (False, 2, 0, 0)}
    assert ingest.ingested_calls(spark, *paths[:2]).count() == 1


def test_daily_appends_can_be_repeated_and_read_elsewhere(spark, scratch):
    source = read_table(spark, tables("odd"), "treated_export")
    load = lambda rows: loader.append_days(spark, rows, "appended_calls", scratch, "vw_appended").orderBy(F.asc_nulls_last("data")).collect()
    first = load(source)
    assert load(source) == first and first[-1].data is None
    assert spark.table("appended_calls").count() == source.count() == max(r.table_rows for r in first)
    view = spark.newSession().table("vw_appended")
    expected = loader.kpi_view(spark, tables("odd"))
    assert_same_rows(view, expected.columns, expected.collect())
    # A date that comes again replaces its batch; the others stay.
    day = source.where(F.col("CallStartDt").startswith("2025-08-01")).limit(5)
    assert [(r.source_rows, r.total_chamadas) for r in load(day)] == [(5, 5)]
    lost = next(r.source_rows for r in first if str(r.data) == "2025-08-01") - 5
    assert spark.table("appended_calls").count() == source.count() - lost


def test_missing_hours_statuses(spark):
    audit = spark.createDataFrame(
        [("a/cdr_20250801_08.csv", True, 3), ("a/cdr_20250801_09.csv", False, 0), ("a/cdr_20250801_09_r1.csv", False, 0),
         ("a/cdr_20250801_10.csv", True, 0), ("a/cdr_20250801_11.csv", False, 0), ("a/cdr_20250801_11_r1.csv", True, 2),
         ("cdr_20250801_07.csv", True, 1), ("a/xcdr_20250802_08.csv", True, 1), ("a/cdr_20250231_08.csv", True, 1),
         ("cdr_20250801_08/notes.csv", True, 1)],
        "file_name string, readable boolean, valid_rows long",
    )
    got = {(r.folder, r.hora): (r.status, r.files) for r in deliveries.missing_hours(audit, (8, 11)).collect()}
    assert got == {("a", 9): ("UNREADABLE", 2), ("a", 10): ("EMPTY", 1)} | {("", h): ("MISSING", 0) for h in range(8, 12)}
    assert deliveries.missing_hours(audit.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_agent_load_against_brute_force(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2025, 8, 1, 9, 30)
    calls = []
    for i in range(300):
        start = base + dt.timedelta(seconds=rng.randrange(0, 7200, 20))
        end = start + dt.timedelta(seconds=rng.choice([20, 40, 600, 5000, 1800]))
        calls.append((f"k{i % 290}", rng.choice("AAB"), start, end, (end - start).total_seconds()))
    calls += [calls[0], ("n", "A", None, base, None), ("z", "A", base, base, 0.0)]
    df = spark.createDataFrame(calls, "chave_unica string, ResourceGroupDesc string, AnswerDt timestamp_ntz, WrapEndDt timestamp_ntz, talk_time_sec double")
    expected = []
    distinct = {c[:4] for c in calls if c[4]}
    for group in "AB":
        for h in range(9, 14):
            lo = dt.datetime(2025, 8, 1, h)
            hi = lo + dt.timedelta(hours=1)
            mine = [(max(a, lo), min(b, hi)) for _, g, a, b in distinct if g == group and a < hi and b > lo]
            if mine:
                peak = max(sum(a <= moment < b for a, b in mine) for moment, _ in mine)
                expected.append((lo.date(), h, group, len(mine), sum((b - a).total_seconds() for a, b in mine), peak))
    got = agent_load.agent_load_by_hour(df)
    assert_same_rows(got, got.columns, expected)


def test_repaired_starts_ignore_clock_changes(spark):
    # Made-up starts; 00:30 on 4 November 2018 was skipped in Sao Paulo.
    texts = ["04/11/2018 00:30:00", "31/02/2025 10:00:00", "29/07/2025 10:11:12.5", "2025-07-29 10:00:00", "29/07/2025 10:11", "NULL"]
    raw = spark.createDataFrame([(t, "f") for t in texts], "CallStartDt string, src_file string")
    raw = raw.select(*[F.col(c) if c == "CallStartDt" else F.lit("29/07/2025 10:12:00" if c == "CallEndDt" else None).cast("string").alias(c)
                       for c in EXPORT_FIELDS], "src_file")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = {r.start_text: (r.CallStartDt and r.CallStartDt.isoformat(), r.hora, r.call_duration_sec)
               for r in cleaning.repair_call_starts(raw).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got["04/11/2018 00:30:00"][:2] == ("2018-11-04T00:30:00", 0)
    assert got["29/07/2025 10:11:12.5"] == ("2025-07-29T10:11:12.500000", 10, 47.5)
    assert got["31/02/2025 10:00:00"] == got["29/07/2025 10:11"] == (None, None, None)
    assert len(got) == 4


def test_restated_figures_follow_each_delivery(spark):
    # Made up: call 7/1 is delivered unanswered, then answered, then moves to the next day.
    answered = "2025-08-01 10:00:00;1;7;;2025-08-01 10:00:20;;;;2025-08-01 10:00:10;011"
    lines = export_lines(spark, {
        "a.csv": (0, ["2025-08-01 10:00:00;1;7", "2025-08-01 11:00:00;1;x"]),
        "b.csv": (24, [answered, answered]),
        "c.csv": (72, ["2025-08-02 10:00:00;1;7", "not-a-date;2;7"]),
    })
    found = sorted((str(r.as_of), str(r.data), *tuple(r)[2:]) for r in merging.restated_daily_kpis(spark, lines).collect())
    assert found == [
        ("2025-08-02", "2025-08-01", 2, 0, 0, 0.0, None, 2),
        ("2025-08-03", "2025-08-01", 2, 1, 1, 0.5, 1.0, 0),
        ("2025-08-05", "2025-08-01", 1, 0, 0, 0.0, None, -1),
        ("2025-08-05", "2025-08-02", 1, 0, 0, 0.0, None, 1),
        ("2025-08-05", "None", 1, 0, 0, 0.0, None, 1),
    ]
    assert merging.restated_daily_kpis(spark, lines.where("false")).count() == 0


def test_a_day_is_published_once_its_last_file_arrives(spark, scratch):
    # Made-up files of two dialers; the second one's 23h file comes late and redelivers a call.
    call = "2025-08-0{} 10:00:00;{};7;;2025-08-01 10:00:20;;;;2025-08-01 10:00:10;011"
    files = {f"{d}/cdr_20250801_{h:02}.csv": (0, [call.format(1, h + 100 * (d == "b"))]) for d in "ab" for h in range(8, 24)}
    late = {"b/cdr_20250801_23.csv": (30, [call.format(2, 108)])}
    merging.ensure_current_table(spark, "calls_to_publish", f"{scratch}/calls")

    def publish(arrived):
        lines = export_lines(spark, arrived)
        merging.merge_files(spark, lines, "calls_to_publish")
        current = merging.current_calls(spark, "calls_to_publish")
        state = publishing.publish_complete_days(spark, file_audit(lines), current, "published_figures", f"{scratch}/published")
        rows = sorted(tuple(r)[:1] + tuple(r)[2:] for r in state.collect())
        return rows, sorted(r.folder for r in spark.table("published_figures").collect())

    first = {name: f for name, f in files.items() if name not in late}
    full = ("a", "PUBLISHED", 0, 16, 16, 16, 1.0, 1.0)
    assert publish(first) == ([full, ("b", "HELD", 1, None, None, None, None, None)], ["a"])
    for _ in range(2):
        assert publish(first | late) == ([full, ("b", "PUBLISHED", 0, 15, 15, 15, 1.0, 1.0)], ["a", "b"])
