"""Streaming and incremental queries over a tables folder.

Each query runs its stream to completion over what the folder holds (``availableNow``),
with checkpoints and outputs in a fresh run folder under the shared checkpoint root or in a
given state folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callframe.plans import daily
from callframe.plans.calls import TREATED_CALLS_SQL
from callframe.plans.duckdb_sql import treated_calls_sql
from callframe.plans.exports import FILE_AUDIT_SQL, READ_CDR_EXPORTS_SQL
from callframe.session import run_folder
from callframe.sources.tables import read_table
from callframe.streaming import ingest, live_kpis

REPROCESS_DAY = "2025-08-01"
#: Part files of export lines that one ingest batch takes.
FILES_PER_TRIGGER = 200


def _table_glob(tables_dir: str, name: str) -> str:
    """A path that a file stream reads for a table of one file and of a folder of parts alike."""
    return f"{tables_dir}/{name}.parque[t]"


def incremental_export_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the export-line files of the folder, a bounded number of files at a time.

    With the ``state_dir`` of an earlier call, only files that came since are ingested.
    """
    folder = _ingest(spark, tables_dir, state_dir)
    return ingest.ingested_calls(spark, f"{folder}/treated", f"{folder}/file_log")


def incremental_file_log(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """What the ingest did with each export file: its lines, records and appended rows.

    With the ``state_dir`` of an earlier call, only files that came since are ingested; the
    log covers them all.
    """
    return ingest.file_log(spark, f"{_ingest(spark, tables_dir, state_dir)}/file_log")


def _ingest(spark: SparkSession, tables_dir: str, state_dir: str | None) -> str:
    """Ingest what has landed in the tables folder; returns the folder with the results."""
    folder = state_dir or run_folder(spark, "ingest")
    query = ingest.start_export_ingest(
        spark,
        _table_glob(tables_dir, "export_lines"),
        f"{folder}/treated",
        f"{folder}/file_log",
        f"{folder}/checkpoint",
        max_files_per_trigger=FILES_PER_TRIGGER,
        quarantine_path=f"{folder}/quarantine",
    )
    query.awaitTermination()
    return folder


def _live_result(spark: SparkSession, result: DataFrame, folder: str) -> DataFrame:
    live_kpis.start_complete_table(
        result, f"{folder}/versions", f"{folder}/checkpoint", keep_versions=True
    ).awaitTermination()
    return live_kpis.latest_version(spark, f"{folder}/versions")


def kpi_view_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """KPI view kept current over the stream of raw rows; returns the final view.

    With the ``state_dir`` of an earlier call, only files that came since are read.
    """
    raw = live_kpis.raw_call_stream(spark, _table_glob(tables_dir, "cdr_raw"))
    return _live_result(spark, live_kpis.live_kpi_view(raw), state_dir or run_folder(spark, "kpi-view-stream"))


def sla_alerts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Service-level alerts over the stream of raw rows; returns the final alerts.

    With the ``state_dir`` of an earlier call, only files that came since are read.
    """
    raw = live_kpis.raw_call_stream(spark, _table_glob(tables_dir, "cdr_raw"))
    return _live_result(spark, live_kpis.sla_alerts(raw), state_dir or run_folder(spark, "sla-alerts-stream"))


def treated_table_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day of export files into a new treated table divided by file day."""
    folder = run_folder(spark, "treated-by-day")
    table = f"treated_by_day_{folder.rsplit('/', 1)[-1]}"
    return daily.treated_by_day(spark, read_table(spark, tables_dir, "export_lines"), table, f"{folder}/table")


def reprocess_day(
    spark: SparkSession, tables_dir: str, day: str = REPROCESS_DAY, table: str | None = None
) -> DataFrame:
    """Reprocess one day of export files into a day-partitioned treated table.

    ``table`` names an existing one, whose other days stay as they are; without it a new
    table is made.
    """
    if table is None:
        folder = run_folder(spark, "daily")
        table = f"treated_daily_{folder.rsplit('/', 1)[-1]}"
        daily.ensure_treated_table(spark, table, f"{folder}/table")
    return daily.reprocess_day(spark, read_table(spark, tables_dir, "export_lines"), table, day)


SLA_ALERTS_STREAM_SQL = f"""
SELECT data, hora, ResourceGroupDesc, COUNT(*) AS total_chamadas, SUM(atendida) AS atendidas,
  SUM(sla_15s) AS sla_15_total, SUM(sla_15s) / SUM(atendida) AS sla_15_rate
FROM ({TREATED_CALLS_SQL}) AS t
WHERE data IS NOT NULL
GROUP BY data, hora, ResourceGroupDesc
HAVING COUNT(*) >= 30 AND SUM(atendida) > 0 AND SUM(sla_15s) / SUM(atendida) < 0.80
"""

INCREMENTAL_FILE_LOG_SQL = f"""
SELECT file_name, landed_at, readable, lines, records, valid_rows AS rows_appended
FROM ({FILE_AUDIT_SQL}) AS a
JOIN (SELECT file_name, MIN(landed_at) AS landed_at FROM export_lines GROUP BY file_name) AS l USING (file_name)
"""

TREATED_TABLE_BY_DAY_SQL = f"""
SELECT *, CAST(try_strptime(regexp_extract(file_name, 'cdr_(\\d{{8}})_\\d{{2}}', 1), '%Y%m%d') AS DATE) AS file_day
FROM ({treated_calls_sql(source=f"({READ_CDR_EXPORTS_SQL}) AS records", extra=("file_name",))}) AS t
"""
