"""Streams and incremental jobs end with the same rows as the batch jobs."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from callframe.plans import daily, exports, streams
from callframe.plans.treatment import treated_from_lines
from callframe.schema import TREATED_COLUMNS
from callframe.sources.tables import read_table
from callframe.streaming import ingest, live_kpis
from tests.compare import assert_same_rows
from tests.conftest import tables


def land_files(src_folder, landing, start, stop):
    """Write export lines as one Parquet part per landed file, in landing order."""
    table = pq.read_table(f"{src_folder}/export_lines.parquet")
    order = sorted({(r["landed_at"], r["file_name"]) for r in table.select(["landed_at", "file_name"]).to_pylist()})
    names = table.column("file_name").to_pylist()
    for i, (_, name) in enumerate(order[start:stop], start=start):
        part = table.filter(pa.array([n == name for n in names]))
        pq.write_table(part, os.path.join(landing, f"part-{i:05d}.parquet"))
    return len(order)


def test_ingest_resumes_without_loss_or_repeat(spark, scratch):
    folder = tables("odd")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, log, ckpt, bad = (os.path.join(scratch, x) for x in ("treated", "log", "ckpt", "bad"))
    n_files = land_files(folder, landing, 0, 40)
    ingest.start_export_ingest(
        spark, landing, out, log, ckpt, max_files_per_trigger=7, quarantine_path=bad
    ).awaitTermination()
    land_files(folder, landing, 40, n_files)
    ingest.start_export_ingest(
        spark, landing, out, log, ckpt, max_files_per_trigger=50, quarantine_path=bad
    ).awaitTermination()
    got = ingest.ingested_calls(spark, out)
    expected = treated_from_lines(read_table(spark, folder, "export_lines"))
    assert_same_rows(got.select(*expected.columns), expected.columns, expected.collect())
    files = spark.read.parquet(log)
    assert files.count() == n_files == files.select("file_name").distinct().count()
    assert files.agg(F.sum("rows_appended")).first()[0] == expected.count()
    assert spark.read.parquet(bad).count() == exports.bad_line_quarantine(spark, folder).count()


def test_incremental_query_equals_batch_job(spark):
    folder = tables("sf0.001")
    got = streams.incremental_export_ingest(spark, folder)
    batch = exports.treat_cdr_exports(spark, folder)
    assert_same_rows(got.select(*TREATED_COLUMNS), batch.columns, batch.collect())


def test_live_view_over_split_stream_equals_batch(spark, scratch):
    folder = tables("odd")
    landing = os.path.join(scratch, "raw")
    os.makedirs(landing)
    raw = pq.read_table(f"{folder}/cdr_raw.parquet")
    step = raw.num_rows // 5 + 1
    for i in range(5):
        pq.write_table(raw.slice(i * step, step), os.path.join(landing, f"part-{i}.parquet"))
    stream = live_kpis.raw_call_stream(spark, landing, max_files_per_trigger=2)
    live_kpis.start_complete_table(
        live_kpis.live_kpi_view(stream), os.path.join(scratch, "view"), os.path.join(scratch, "ckpt")
    ).awaitTermination()
    got = spark.read.parquet(os.path.join(scratch, "view"))
    expected = live_kpis.live_kpi_view(read_table(spark, folder, "cdr_raw"))
    assert_same_rows(got, expected.columns, expected.collect())


def test_reprocess_day_replaces_only_that_day(spark, scratch):
    folder = tables("sf0.01")
    lines = read_table(spark, folder, "export_lines")
    table = "treated_by_day_test"
    daily.ensure_treated_table(spark, table, os.path.join(scratch, "table"))
    daily.load_days(spark, lines, table)
    before = spark.table(table).filter(F.col("file_day") != F.lit("2025-08-01")).collect()
    day = daily.reprocess_day(spark, lines, table, "2025-08-01")
    expected = treated_from_lines(lines.filter(F.col("file_name").contains("cdr_20250801_")))
    assert_same_rows(day, expected.columns, expected.collect())
    after = spark.table(table).filter(F.col("file_day") != F.lit("2025-08-01"))
    assert_same_rows(after, after.columns, before)
    total = spark.table(table).count()
    daily.reprocess_day(spark, lines, table, "2025-08-01")
    assert spark.table(table).count() == total


def test_live_streams_resume_after_stop(spark, scratch):
    folder = tables("sf0.01")
    landing = os.path.join(scratch, "raw")
    os.makedirs(landing)
    raw = pq.read_table(f"{folder}/cdr_raw.parquet")
    step = raw.num_rows // 6 + 1

    def land(parts):
        for i in parts:
            pq.write_table(raw.slice(i * step, step), os.path.join(landing, f"part-{i}.parquet"))

    def run():
        stream = live_kpis.raw_call_stream(spark, landing, max_files_per_trigger=1)
        live_kpis.start_complete_table(
            live_kpis.live_kpi_view(stream), os.path.join(scratch, "view"), os.path.join(scratch, "ckpt_view")
        ).awaitTermination()
        stream = live_kpis.raw_call_stream(spark, landing, max_files_per_trigger=1)
        live_kpis.start_complete_table(
            live_kpis.sla_alerts(stream), os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt_alerts")
        ).awaitTermination()

    land(range(3))
    run()
    land(range(3, 6))
    run()
    table = read_table(spark, folder, "cdr_raw")
    view = live_kpis.live_kpi_view(table)
    assert_same_rows(spark.read.parquet(os.path.join(scratch, "view")), view.columns, view.collect())
    alerts = live_kpis.sla_alerts(table)
    assert_same_rows(spark.read.parquet(os.path.join(scratch, "alerts")), alerts.columns, alerts.collect())


def test_live_table_versions_switch_behind_catalog_table(spark, scratch):
    folder = tables("sf0.001")
    landing = os.path.join(scratch, "raw")
    os.makedirs(landing)
    raw = pq.read_table(f"{folder}/cdr_raw.parquet")
    step = raw.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(raw.slice(i * step, step), os.path.join(landing, f"part-{i}.parquet"))
    stream = live_kpis.raw_call_stream(spark, landing, max_files_per_trigger=1)
    live_kpis.start_complete_table(
        live_kpis.live_kpi_view(stream), os.path.join(scratch, "versions"), os.path.join(scratch, "ckpt"),
        table="live_view_test",
    ).awaitTermination()
    assert len(os.listdir(os.path.join(scratch, "versions"))) == 3
    expected = live_kpis.live_kpi_view(read_table(spark, folder, "cdr_raw"))
    assert_same_rows(spark.table("live_view_test"), expected.columns, expected.collect())


def test_registered_streams_resume_over_part_files(spark, scratch):
    folder = tables("odd")
    raw = pq.read_table(f"{folder}/cdr_raw.parquet")
    lines = pq.read_table(f"{folder}/export_lines.parquet")
    for name in ("cdr_raw", "export_lines"):
        os.makedirs(f"{scratch}/{name}.parquet")
    for i in range(2):
        for name, table in (("cdr_raw", raw), ("export_lines", lines)):
            half = table.num_rows // 2 + 1
            # The cut goes through a file, so it must be judged from both parts.
            pq.write_table(table.slice(i * half, half), f"{scratch}/{name}.parquet/part-{i}.parquet")
        view = streams.kpi_view_stream(spark, scratch, f"{scratch}/view")
        alerts = streams.sla_alerts_stream(spark, scratch, f"{scratch}/alerts")
        calls = streams.incremental_export_ingest(spark, scratch, f"{scratch}/ingest")
    for got, expected in (
        (view, live_kpis.live_kpi_view(read_table(spark, folder, "cdr_raw"))),
        (alerts, live_kpis.sla_alerts(read_table(spark, folder, "cdr_raw"))),
        (calls, treated_from_lines(read_table(spark, folder, "export_lines"))),
    ):
        assert_same_rows(got.select(*expected.columns), expected.columns, expected.collect())


def test_file_split_over_batches_is_judged_whole(spark, scratch):
    # Made-up lines: the second part of file "a" is not valid UTF-8; file "b" has no valid row.
    good, bad = b"2025-08-01 10:00:00;1;7", b"\xff;1;7"
    os.makedirs(f"{scratch}/landing")
    for i, (name, raw) in enumerate([("a", good), ("a", bad), ("b", b"NULL;1;2")]):
        part = pa.table(
            {"file_name": [name], "line_no": pa.array([i + 1], pa.int32()), "raw": [raw], "landed_at": pa.array([0], pa.timestamp("us"))}
        )
        pq.write_table(part, f"{scratch}/landing/part-{i}.parquet")
    paths = [f"{scratch}/{x}" for x in ("treated", "log", "checkpoint")]
    ingest.start_export_ingest(spark, f"{scratch}/landing", *paths, max_files_per_trigger=1).awaitTermination()
    assert ingest.ingested_calls(spark, paths[0]).count() == 1
    assert ingest.ingested_calls(spark, *paths[:2]).count() == 0


def test_reprocess_day_in_an_existing_table(spark, scratch):
    folder = tables("sf0.001")
    daily.ensure_treated_table(spark, "kept_days_test", f"{scratch}/table")
    daily.load_days(spark, read_table(spark, folder, "export_lines"), "kept_days_test")
    before = spark.table("kept_days_test").collect()
    streams.reprocess_day(spark, folder, "2025-08-01", table="kept_days_test")
    assert_same_rows(spark.table("kept_days_test"), spark.table("kept_days_test").columns, before)
