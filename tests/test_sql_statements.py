"""Each query with a checking SQL statement gives the same rows as DuckDB running it."""

import pytest

from callframe.plans import calls, exports, loader, streams
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import tables

CASES = {
    "treated_calls": (calls.treated_calls, calls.TREATED_CALLS_SQL),
    "kpi_view_from_raw": (calls.kpi_view_from_raw, calls.KPI_VIEW_FROM_RAW_SQL),
    "kpis_by_hour": (calls.kpis_by_hour, calls.KPIS_BY_HOUR_SQL),
    "kpis_by_group": (calls.kpis_by_group, calls.KPIS_BY_GROUP_SQL),
    "kpis_by_hour_group": (calls.kpis_by_hour_group, calls.KPIS_BY_HOUR_GROUP_SQL),
    "disposition_share": (calls.disposition_share, calls.DISPOSITION_SHARE_SQL),
    "disposition_by_hour": (calls.disposition_by_hour, calls.DISPOSITION_BY_HOUR_SQL),
    "overall_kpis": (calls.overall_kpis, calls.OVERALL_KPIS_SQL),
    "key_uniqueness": (calls.key_uniqueness, calls.KEY_UNIQUENESS_SQL),
    "timestamp_parse_counts": (calls.timestamp_parse_counts, calls.TIMESTAMP_PARSE_COUNTS_SQL),
    "time_inconsistencies": (calls.time_inconsistencies, calls.TIME_INCONSISTENCIES_SQL),
    "redial_summary": (calls.redial_summary, calls.REDIAL_SUMMARY_SQL),
    "duplicate_call_keys": (calls.duplicate_call_keys, calls.DUPLICATE_CALL_KEYS_SQL),
    "quality_report": (calls.quality_report, calls.QUALITY_REPORT_SQL),
    "quality_alerts": (calls.quality_alerts, calls.QUALITY_ALERTS_SQL),
    "executive_summary": (calls.executive_summary, calls.EXECUTIVE_SUMMARY_SQL),
    "anomalies_by_hour": (calls.anomalies_by_hour, calls.ANOMALIES_BY_HOUR_SQL),
    "anomalies_by_group": (calls.anomalies_by_group, calls.ANOMALIES_BY_GROUP_SQL),
    "anomalies_by_hour_group": (calls.anomalies_by_hour_group, calls.ANOMALIES_BY_HOUR_GROUP_SQL),
    "anomaly_counts": (calls.anomaly_counts, calls.ANOMALY_COUNTS_SQL),
    "normalize_column_names": (loader.normalize_column_names, loader.NORMALIZE_COLUMN_NAMES_SQL),
    "sanitize_text_columns": (loader.sanitize_text_columns, loader.SANITIZE_TEXT_COLUMNS_SQL),
    "kpi_base": (loader.kpi_base, loader.KPI_BASE_SQL),
    "kpi_view": (loader.kpi_view, loader.KPI_VIEW_SQL),
    "kpi_rollup_by_hour": (loader.kpi_rollup_by_hour, loader.KPI_ROLLUP_BY_HOUR_SQL),
    "kpi_rollup_by_group": (loader.kpi_rollup_by_group, loader.KPI_ROLLUP_BY_GROUP_SQL),
    "kpi_rollup_by_date": (loader.kpi_rollup_by_date, loader.KPI_ROLLUP_BY_DATE_SQL),
    "kpi_rollup_by_date_hour": (loader.kpi_rollup_by_date_hour, loader.KPI_ROLLUP_BY_DATE_HOUR_SQL),
    "kpi_rollup_filtered": (loader.kpi_rollup_filtered, loader.KPI_ROLLUP_FILTERED_SQL),
    "kpi_view_text_fallback": (loader.kpi_view_text_fallback, loader.KPI_VIEW_TEXT_FALLBACK_SQL),
    "infer_column_types": (loader.infer_column_types, loader.INFER_COLUMN_TYPES_SQL),
    "read_cdr_exports": (exports.read_cdr_exports, exports.READ_CDR_EXPORTS_SQL),
    "bad_line_quarantine": (exports.bad_line_quarantine, exports.BAD_LINE_QUARANTINE_SQL),
    "file_audit": (exports.file_audit, exports.FILE_AUDIT_SQL),
    "treat_cdr_exports": (exports.treat_cdr_exports, exports.TREAT_CDR_EXPORTS_SQL),
    "agent_load_by_hour": (calls.agent_load_by_hour, calls.AGENT_LOAD_BY_HOUR_SQL),
    "required_agents": (calls.required_agents, calls.REQUIRED_AGENTS_SQL),
    "dialing_pressure": (calls.dialing_pressure, calls.DIALING_PRESSURE_SQL),
    "publish_complete_days": (exports.publish_complete_days, exports.PUBLISH_COMPLETE_DAYS_SQL),
    "restated_daily_kpis": (exports.restated_daily_kpis, exports.RESTATED_DAILY_KPIS_SQL),
    "repair_call_starts": (calls.repair_call_starts, calls.REPAIR_CALL_STARTS_SQL),
    "missing_export_hours": (exports.missing_export_hours, exports.MISSING_EXPORT_HOURS_SQL),
    "merge_redelivered_calls": (exports.merge_redelivered_calls, exports.MERGE_REDELIVERED_CALLS_SQL),
    "incremental_file_log": (streams.incremental_file_log, streams.INCREMENTAL_FILE_LOG_SQL),
    "treated_table_by_day": (streams.treated_table_by_day, streams.TREATED_TABLE_BY_DAY_SQL),
    "append_daily_batches": (loader.append_daily_batches, loader.APPEND_DAILY_BATCHES_SQL),
    "export_quoted_csv": (loader.export_quoted_csv, loader.EXPORT_QUOTED_CSV_SQL),
    "sla_alerts_stream": (streams.sla_alerts_stream, streams.SLA_ALERTS_STREAM_SQL),
}


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_checking_sql(spark, name, table_set):
    query, sql = CASES[name]
    folder = tables(table_set)
    cols, rows = duck_rows(sql, folder)
    assert_same_rows(query(spark, folder), cols, rows)
