"""Queries and jobs over dialer export lines (the ``export_lines`` table of a tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callframe.operators import deliveries
from callframe.plans import merging, publishing, treatment
from callframe.plans.duckdb_sql import CLEANING_TOKENS_SQL, treated_calls_sql
from callframe.schema import EXPORT_FIELDS
from callframe.session import run_folder
from callframe.sources import export_lines as lines_src
from callframe.sources.tables import read_table

LINES_TABLE = "export_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def read_cdr_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the export files as text, skipping malformed lines and unreadable files."""
    return lines_src.read_cdr_exports(_lines(spark, tables_dir))


def bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines that cannot be read as records to their own table and return it."""
    path = f"{run_folder(spark, 'quarantine')}/bad_lines"
    lines_src.bad_line_quarantine(_lines(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: readable, lines, records, skipped lines, valid rows."""
    return lines_src.file_audit(_lines(spark, tables_dir))


def treat_cdr_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole cleaning job and return the treated calls it wrote."""
    paths = treatment.run_treatment(spark, _lines(spark, tables_dir), run_folder(spark, "treatment"))
    return spark.read.parquet(paths["treated"])


def missing_export_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working hours for which a dialer delivered no usable export file."""
    return deliveries.missing_hours(lines_src.file_audit(_lines(spark, tables_dir), fail_when_none_readable=False))


def merge_redelivered_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all export files into a new table with one current row per call attempt."""
    folder = run_folder(spark, "merged-calls")
    table = f"current_calls_{folder.rsplit('/', 1)[-1]}"
    merging.ensure_current_table(spark, table, f"{folder}/table")
    merging.merge_files(spark, _lines(spark, tables_dir), table)
    return merging.current_calls(spark, table)


def publish_complete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each dialer's figures for the days whose files are all usable; hold back the others."""
    folder = run_folder(spark, "published-days")
    audit = lines_src.file_audit(_lines(spark, tables_dir), fail_when_none_readable=False)
    table = f"published_days_{folder.rsplit('/', 1)[-1]}"
    return publishing.publish_complete_days(spark, audit, merge_redelivered_calls(spark, tables_dir), table, f"{folder}/table")


def restated_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of published figures: each day's KPIs as known on every delivery date."""
    return merging.restated_daily_kpis(spark, _lines(spark, tables_dir))


# Checking SQL (DuckDB). With a ';' put in front of the line, every field is a ';' followed
# by either a quoted field or a run of characters other than ';', which splits exactly like
# the quote-aware rule for well-formed lines.
_FIELD_SQL = r""";("(?:[^"]|"")*"|[^;]*)"""


def _unquote_sql(f: str) -> str:
    return (
        f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END"
    )


_SPLIT_LINES_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, raw, try(decode(raw)) AS txt FROM export_lines
),
files AS (
  SELECT file_name, bool_and(txt IS NOT NULL) AS readable, COUNT(*) AS n_lines FROM lines GROUP BY file_name
),
decoded AS (
  SELECT l.file_name, l.line_no, l.raw, f.readable, f.n_lines,
    CASE WHEN l.line_no = 1 AND starts_with(l.txt, chr(65279)) THEN substr(l.txt, 2) ELSE l.txt END AS t,
    octet_length(l.raw) = 0 OR (l.line_no = 1 AND l.raw = '\\xEF\\xBB\\xBF'::BLOB) AS empty_line
  FROM lines AS l JOIN files AS f USING (file_name)
),
split AS (
  SELECT *, regexp_extract_all(';' || t, '{_FIELD_SQL}', 1) AS parts FROM decoded
)"""

READ_CDR_EXPORTS_SQL = (
    _SPLIT_LINES_SQL
    + "\nSELECT file_name, line_no, "
    + ", ".join(f"{_unquote_sql(f'parts[{i + 1}]')} AS {c}" for i, c in enumerate(EXPORT_FIELDS))
    + "\nFROM split WHERE readable AND NOT empty_line AND len(parts) <= 13\n"
)

BAD_LINE_QUARANTINE_SQL = (
    _SPLIT_LINES_SQL
    + """
SELECT file_name, line_no, 'INVALID_UTF8' AS reason, CAST(NULL AS INTEGER) AS n_fields, raw
FROM split WHERE NOT readable AND NOT empty_line
UNION ALL
SELECT file_name, line_no, 'TOO_MANY_FIELDS', CAST(len(parts) AS INTEGER), raw
FROM split WHERE readable AND NOT empty_line AND len(parts) > 13
"""
)

FILE_AUDIT_SQL = (
    _SPLIT_LINES_SQL
    + f"""
SELECT file_name, readable, COUNT(*) AS lines,
  CASE WHEN readable THEN COUNT(*) FILTER (NOT empty_line AND len(parts) <= 13) ELSE 0 END AS records,
  CASE WHEN readable THEN COUNT(*) FILTER (NOT empty_line AND len(parts) > 13) ELSE 0 END AS skipped_lines,
  CASE WHEN readable THEN COUNT(*) FILTER (NOT empty_line AND len(parts) <= 13
    AND {_unquote_sql('parts[1]')} IS NOT NULL AND {_unquote_sql('parts[1]')} NOT IN ({CLEANING_TOKENS_SQL})) ELSE 0 END AS valid_rows
FROM split GROUP BY file_name, readable
"""
)

TREAT_CDR_EXPORTS_SQL = treated_calls_sql(source=f"({READ_CDR_EXPORTS_SQL}) AS records")

MISSING_EXPORT_HOURS_SQL = f"""
WITH named AS (
  SELECT *, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(file_name, '[^/]*$') AS base
  FROM ({FILE_AUDIT_SQL}) AS a
),
d AS (
  SELECT *, CAST(try_strptime(base[5:12], '%Y%m%d') AS DATE) AS data, CAST(base[14:15] AS INTEGER) AS hora
  FROM named WHERE regexp_matches(base, '^cdr_[0-9]{{8}}_[0-9]{{2}}')
),
expected AS (
  SELECT folder, data, CAST(hora AS INTEGER) AS hora
  FROM (SELECT DISTINCT folder FROM d WHERE data IS NOT NULL)
  CROSS JOIN (SELECT DISTINCT data FROM d WHERE data IS NOT NULL) CROSS JOIN range(8, 24) AS r(hora)
)
SELECT e.folder, e.data, e.hora,
  CASE WHEN COUNT(d.file_name) = 0 THEN 'MISSING' WHEN NOT bool_or(d.readable) THEN 'UNREADABLE' ELSE 'EMPTY' END AS status,
  COUNT(d.file_name) AS files
FROM expected AS e LEFT JOIN d ON d.folder = e.folder AND d.data = e.data AND d.hora = e.hora
GROUP BY e.folder, e.data, e.hora
HAVING COALESCE(SUM(d.valid_rows), 0) = 0
"""

_DELIVERED_CALLS_SQL = f"""
  SELECT t.*, landed_at FROM ({treated_calls_sql(source=f"({READ_CDR_EXPORTS_SQL}) AS records", extra=("file_name", "line_no"))}) AS t
  JOIN (SELECT file_name, line_no, MAX(landed_at) AS landed_at FROM export_lines GROUP BY file_name, line_no) AS l
  USING (file_name, line_no)
"""

MERGE_REDELIVERED_CALLS_SQL = f"""
WITH t AS ({_DELIVERED_CALLS_SQL})
SELECT * EXCLUDE (line_no, landed_at), 1 AS copies FROM t WHERE CallId IS NULL OR SeqNum IS NULL
UNION ALL
SELECT * EXCLUDE (line_no, landed_at, place, copies), copies FROM (
  SELECT *, row_number() OVER (PARTITION BY chave_unica ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS place,
    COUNT(*) OVER (PARTITION BY chave_unica) AS copies
  FROM t WHERE CallId IS NOT NULL AND SeqNum IS NOT NULL
) AS ranked WHERE place = 1
"""

_FILE_DAY_SQL = """regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
  CAST(try_strptime(regexp_extract(file_name, '(^|/)cdr_([0-9]{8})_[0-9]{2}[^/]*$', 2), '%Y%m%d') AS DATE) AS data"""

PUBLISH_COMPLETE_DAYS_SQL = f"""
WITH files AS (SELECT DISTINCT {_FILE_DAY_SQL} FROM export_lines),
days AS (
  SELECT folder, data FROM (SELECT DISTINCT folder FROM files WHERE data IS NOT NULL)
  CROSS JOIN (SELECT DISTINCT data FROM files WHERE data IS NOT NULL)
),
gaps AS (SELECT folder, data, COUNT(*) AS missing_hours FROM ({MISSING_EXPORT_HOURS_SQL}) AS m GROUP BY ALL),
sums AS (
  SELECT folder, data, COUNT(*) AS n, SUM(atendida) AS answered, SUM(sla_15s) AS in_time
  FROM (SELECT {_FILE_DAY_SQL}, atendida, sla_15s FROM ({MERGE_REDELIVERED_CALLS_SQL}) AS m) AS c GROUP BY ALL
)
SELECT folder, data, CASE WHEN missing_hours IS NULL THEN 'PUBLISHED' ELSE 'HELD' END AS status,
  COALESCE(missing_hours, 0) AS missing_hours,
  CASE WHEN missing_hours IS NULL THEN COALESCE(n, 0) END AS total_chamadas,
  CASE WHEN missing_hours IS NULL THEN COALESCE(answered, 0) END AS atendidas,
  CASE WHEN missing_hours IS NULL THEN COALESCE(in_time, 0) END AS sla_15_total,
  CASE WHEN missing_hours IS NULL AND n > 0 THEN answered / n END AS taxa_atendimento,
  CASE WHEN missing_hours IS NULL AND answered > 0 THEN in_time / answered END AS sla_15_rate
FROM days LEFT JOIN gaps USING (folder, data) LEFT JOIN sums USING (folder, data)
"""

RESTATED_DAILY_KPIS_SQL = f"""
WITH t AS ({_DELIVERED_CALLS_SQL}),
dates AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS i FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS as_of FROM t) AS d),
known AS (
  SELECT i, as_of, t.*, CallId IS NULL OR SeqNum IS NULL OR row_number() OVER (
    PARTITION BY i, chave_unica ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1 AS stays
  FROM dates JOIN t ON CAST(landed_at AS DATE) <= as_of
),
days AS (
  SELECT i, as_of, data, COUNT(*) AS total_chamadas, SUM(atendida) AS atendidas, SUM(sla_15s) AS sla_15_total
  FROM known WHERE stays GROUP BY ALL
)
SELECT d.as_of, d.data, d.total_chamadas, d.atendidas, d.sla_15_total, d.atendidas / d.total_chamadas AS taxa_atendimento,
  CASE WHEN d.atendidas > 0 THEN d.sla_15_total / d.atendidas END AS sla_15_rate,
  d.total_chamadas - COALESCE(b.total_chamadas, 0) AS change_chamadas
FROM days AS d LEFT JOIN days AS b ON b.i = d.i - 1 AND b.data IS NOT DISTINCT FROM d.data
"""
