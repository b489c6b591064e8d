"""Queries and the load job over the loader's text input (``treated_export`` of a tables folder)."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.functions import parse_strict_timestamp
from callframe.operators import kpi_view as view_ops
from callframe.operators import loading
from callframe.plans.daily import create_namespace
from callframe.plans.duckdb_sql import LOADER_TOKENS_SQL, number_sql, strip_sql, whole_sql
from callframe.session import run_folder
from callframe.sources.delimited import read_csv_lines, sanitize_frame, write_safe_csv
from callframe.sources.tables import read_table

EXPORT_TABLE = "treated_export"
BRONZE_TABLE = "bronze.base_callcenter"
KPI_VIEW_NAME = "vw_callcenter_kpis"
# Batch of rows without a call date.
UNDATED = "undated"
# Columns of the loaded table that the KPI view reads.
VIEW_INPUTS = frozenset(
    {"CALLSTARTDT", "RESOURCEGROUPDESC", "DISPOSITION_DESC", "ATENDIDA", "RING_TIME_SEC", "TALK_TIME_SEC", "CALL_DURATION_SEC"}
)


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_TABLE)


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_ops.loader_nulls(_export(spark, tables_dir))


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse column names of the loader's input, in order."""
    return loading.column_name_map(spark, _export(spark, tables_dir))


def sanitize_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text value made safe for a quoted delimited load (NULL stays NULL)."""
    return sanitize_frame(_export(spark, tables_dir))


def kpi_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row base of the KPI view over the loader's input."""
    return view_ops.kpi_base(_loaded(spark, tables_dir))


def kpi_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI view per date, hour, resource group and disposition over the loader's input."""
    return view_ops.kpi_view(kpi_base(spark, tables_dir))


def kpi_rollup_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: the view re-aggregated per hour of day over all dates."""
    return view_ops.kpi_rollup(kpi_view(spark, tables_dir), ["hora"])


def kpi_rollup_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: the view re-aggregated per resource group."""
    return view_ops.kpi_rollup(kpi_view(spark, tables_dir), ["ResourceGroupDesc"])


def kpi_rollup_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: daily KPIs from the view."""
    return view_ops.kpi_rollup(kpi_view(spark, tables_dir), ["data"])


def kpi_rollup_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: hourly evolution per date from the view."""
    return view_ops.kpi_rollup(kpi_view(spark, tables_dir), ["data", "hora"])


def kpi_rollup_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard under a filter: group FLOW at 10h to 12h, per date and disposition."""
    where = (F.col("ResourceGroupDesc") == F.lit("FLOW")) & F.col("hora").between(10, 12)
    return view_ops.kpi_rollup(kpi_view(spark, tables_dir), ["data", "Disposition_Desc"], where)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse type inferred from all values of every column, in order."""
    types = loading.infer_types(_loaded(spark, tables_dir))
    return spark.createDataFrame(types, "position int, column_name string, inferred_type string")


def kpi_view_text_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI view over the all-text fallback load (every value sanitised before loading)."""
    text = loading.text_load_frame(_loaded(spark, tables_dir))
    return view_ops.kpi_view(view_ops.kpi_base(text))


def point_table(spark: SparkSession, table: str, path: str) -> None:
    """Make catalog table ``table`` show the Parquet data under ``path``.

    With the same columns as before only its location changes. Otherwise the entry is made
    anew, and the old one is put back if that fails. No data is deleted.
    """
    old = None
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            return
        old = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]
        spark.sql(f"DROP TABLE {table}")
    try:
        spark.catalog.createTable(table, path=path, source="parquet")
    except Exception:
        if old:
            spark.catalog.createTable(table, path=old, source="parquet")
        raise


def load_bronze(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    location: str,
    view: str = KPI_VIEW_NAME,
    types: list[tuple[int, str, str]] | None = None,
    forced_text: tuple[str, ...] = loading.FORCED_TEXT_FRAGMENTS,
    detect_dates: bool = False,
    persistent_view: bool = True,
) -> DataFrame:
    """Load the loader's text input into catalog table ``table`` stored under ``location``.

    Loader null words become NULL. Column names are the warehouse names; types are inferred
    from all rows unless given as ``types``. Columns whose names contain a ``forced_text`` fragment stay text, and
    ``detect_dates`` lets all-midnight date columns load as DATE.

    The typed load is used unless an INT64 column holds a fractional or out-of-range number,
    or the typed write raises; then every column is loaded as sanitised text. The decision
    is taken once for the whole table. Each load writes its data to a new folder under
    ``location/<table name>/`` and only then points the catalog table at it, so a failed
    load leaves the previous table readable.

    The KPI view ``view`` is then (re)created over the table when it has the view's input
    columns: stored in the catalog as SQL, or for this session only without
    ``persistent_view``. An audit row is
    appended to ``location/_load_audit``, and the call raises if the loaded row count does
    not match the source. Returns the audit row.
    """
    started = time.monotonic()
    loaded = view_ops.loader_nulls(source)
    if types is None:
        types = loading.infer_types(loaded, forced_text, detect_dates)
        violations = 0
    else:
        violations = loading.int64_violations(loaded, types)
    database, _, name = table.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}.db'")

    def write(frame: DataFrame) -> None:
        # The new data goes to a folder of its own first; only when it is complete does the
        # catalog entry move to it, so a failed load leaves the previous table readable.
        path = f"{location}/{name}/load-{uuid.uuid4().hex}"
        frame.write.mode("errorifexists").parquet(path)
        point_table(spark, table, path)

    mode, error = "typed", ""
    if violations:
        mode, error = "text", f"{violations} fractional or out-of-range values in INT64 columns"
    else:
        typed = loading.apply_types(loaded, types)
        if typed.schema != loading.build_schema(types):
            raise RuntimeError("typed frame does not match the inferred table schema")
        try:
            write(typed)
        except Exception as exc:
            mode, error = "text", f"typed write failed: {exc}"
    if mode == "text":
        write(loading.text_load_frame(loaded))
    stored = spark.table(table)
    if VIEW_INPUTS <= {c.upper() for c in stored.columns}:
        view_ops.create_kpi_view(spark, table, view, persistent=persistent_view)
    source_rows = source.count()
    loaded_rows = stored.count()
    status = "ok" if source_rows == loaded_rows else "error"
    audit = spark.createDataFrame(
        [(source_rows, loaded_rows, mode, status)],
        "source_rows bigint, loaded_rows bigint, load_mode string, status string",
    )
    source_bytes = (
        source.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        .distinct()
        .agg(F.sum("s"))
        .first()[0]
        if "_metadata" not in source.columns and _has_file_metadata(source)
        else None
    )
    audit.select(
        "*",
        F.lit(table).alias("table_name"),
        F.lit(source_bytes).cast("bigint").alias("source_bytes"),
        F.lit(round(time.monotonic() - started, 3)).alias("duration_sec"),
        F.lit(error).alias("error"),
        F.localtimestamp().alias("loaded_at"),
    ).write.mode("append").parquet(f"{location}/_load_audit")
    if status != "ok":
        raise RuntimeError(f"load of {table} incomplete: {loaded_rows} of {source_rows} rows")
    return audit


def append_days(
    spark: SparkSession, source: DataFrame, table: str, location: str, view: str = KPI_VIEW_NAME
) -> DataFrame:
    """Append the loader's text input to catalog table ``table``, one batch per call date.

    Batches go in by date, rows without one last. A new table gets the types inferred from
    all rows; later runs convert to the types that the table has. Each batch is a folder of
    its own under ``location``, replaced when its date is loaded again, so a load can be
    repeated after a failure without doubling rows. The KPI view ``view`` over the table is
    stored in the catalog for other sessions.

    Returns one row per batch: ``data``, ``source_rows``, ``table_rows`` (rows of the table up
    to this batch), and what the view counts for the date: ``total_chamadas``, ``atendidas``.
    Raises if a batch in the table does not have as many rows as its source.
    """
    folder = run_folder(spark, "daily-batches")
    loaded = view_ops.loader_nulls(source)
    if spark.catalog.tableExists(table):
        kinds = {kind: name for name, kind in loading.WAREHOUSE_TYPES.items()}
        types = [(i, f.name, kinds[f.dataType]) for i, f in enumerate(spark.table(table).schema, start=1)]
    else:
        types = loading.infer_types(loaded)
        create_namespace(spark, table, location)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in loading.build_schema(types))
        # Batches lie in subfolders, which are no partitions: their date is not a column.
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{location}/batches'")
    day = F.coalesce(F.to_date(parse_strict_timestamp(F.col("CallStartDt"))).cast("string"), F.lit(UNDATED))
    # One pass over the source lays out all batches; each append then reads its own rows only.
    loading.apply_types(loaded.withColumn("_batch", day), [*types, (len(types) + 1, "_batch", "STRING")]).write.partitionBy(
        "_batch"
    ).parquet(f"{folder}/staged")
    staged = spark.read.schema(f"{_columns_of(spark, table)}, _batch string").parquet(f"{folder}/staged")
    sizes = {r["_batch"]: r["count"] for r in staged.groupBy("_batch").count().collect()}
    for batch in sorted(sizes):  # 'undated' sorts after every date
        loading.append_table(staged.where(F.col("_batch") == batch).drop("_batch"), table, f"{location}/batches/{batch}")
    view_ops.create_kpi_view(spark, table, view, persistent=True)

    in_table = spark.table(table).groupBy(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("batch")).count().collect()
    stored = {r["batch"]: r["count"] for r in in_table}
    wrong = {b: (n, stored.get(b, 0)) for b, n in sizes.items() if stored.get(b, 0) != n}
    if wrong:
        raise RuntimeError(f"batches of {table} incomplete (source rows, table rows): {wrong}")
    rows = [(b, n, sum(m for other, m in stored.items() if other <= b)) for b, n in sorted(sizes.items())]
    batches = spark.createDataFrame(rows, "batch string, source_rows bigint, table_rows bigint")
    counted = spark.table(view).groupBy(F.coalesce(F.col("data").cast("string"), F.lit(UNDATED)).alias("batch")).agg(
        F.sum("total_chamadas").alias("total_chamadas"), F.sum("atendidas").alias("atendidas")
    )
    return batches.join(counted, "batch", "left").select(
        F.col("batch").try_cast("date").alias("data"), "source_rows", "table_rows", "total_chamadas", "atendidas"
    )


def _columns_of(spark: SparkSession, table: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).schema)


def _has_file_metadata(df: DataFrame) -> bool:
    try:
        df.select("_metadata.file_size")
        return True
    except Exception:
        return False


def load_bronze_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole load job over the loader's input; returns its audit row."""
    return load_bronze(spark, _export(spark, tables_dir), BRONZE_TABLE, run_folder(spark, "bronze"))


def append_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load: append each date's typed calls to a new table; one row per batch."""
    folder = run_folder(spark, "daily-table")
    run = folder.rsplit("/", 1)[-1]
    return append_days(spark, _export(spark, tables_dir), f"daily_calls_{run}", folder, view=f"vw_daily_kpis_{run}")


def export_quoted_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loader's input as fully quoted files for a bulk loader; returns their lines."""
    path = f"{run_folder(spark, 'quoted-export')}/csv"
    write_safe_csv(loading.normalize_columns(_loaded(spark, tables_dir)), path)
    return read_csv_lines(spark, path)


def _loader_null_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({LOADER_TOKENS_SQL}) THEN NULL ELSE {c} END"


_TS_SQL = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?"


def _base_sql(source: str) -> str:
    start = f"CASE WHEN regexp_full_match(CallStartDt, '{_TS_SQL}') THEN TRY_CAST(CallStartDt AS TIMESTAMP) END"

    def nonneg(c: str) -> str:
        return f"CASE WHEN {number_sql(c)} >= 0 THEN {number_sql(c)} END"

    return f"""
SELECT data, hora, ResourceGroupDesc, Disposition_Desc, atendida_i, ring_time_sec_f,
  talk_time_sec_f, call_duration_sec_f,
  CASE WHEN atendida_i = 1 AND ring_time_sec_f <= 15 THEN 1 ELSE 0 END AS sla_15_ok,
  CASE WHEN atendida_i = 1 AND ring_time_sec_f <= 30 THEN 1 ELSE 0 END AS sla_30_ok
FROM (
  SELECT CAST({start} AS DATE) AS data, CAST(hour({start}) AS INTEGER) AS hora,
    ResourceGroupDesc, Disposition_Desc, {whole_sql('atendida')} AS atendida_i,
    {nonneg('ring_time_sec')} AS ring_time_sec_f, {nonneg('talk_time_sec')} AS talk_time_sec_f,
    {nonneg('call_duration_sec')} AS call_duration_sec_f
  FROM ({source}) AS src
) AS b
"""


_LOADED_SQL = (
    "SELECT "
    + ", ".join(
        f"{_loader_null_sql(c)} AS {c}"
        for c in (
            "CallStartDt",
            "ResourceGroupDesc",
            "Disposition_Desc",
            "atendida",
            "ring_time_sec",
            "talk_time_sec",
            "call_duration_sec",
        )
    )
    + " FROM treated_export"
)

KPI_BASE_SQL = _base_sql(_LOADED_SQL)


def _view_sql(base: str) -> str:
    return f"""
SELECT data, hora, ResourceGroupDesc, Disposition_Desc,
  COUNT(*) AS total_chamadas, SUM(atendida_i) AS atendidas,
  COUNT(*) - SUM(atendida_i) AS nao_atendidas, SUM(atendida_i) / COUNT(*) AS taxa_atendimento,
  SUM(sla_30_ok) AS sla_30_total, SUM(sla_15_ok) AS sla_15_total,
  SUM(sla_15_ok) / NULLIF(SUM(atendida_i), 0) AS sla_15_rate,
  SUM(sla_30_ok) / NULLIF(SUM(atendida_i), 0) AS sla_30_rate,
  SUM(ring_time_sec_f) AS ring_total, COUNT(ring_time_sec_f) AS qtd_ring,
  SUM(talk_time_sec_f) AS talk_total, COUNT(talk_time_sec_f) AS qtd_talk,
  AVG(ring_time_sec_f) AS ring_medio, AVG(talk_time_sec_f) AS talk_medio,
  AVG(call_duration_sec_f) AS duracao_media
FROM ({base}) AS base GROUP BY data, hora, ResourceGroupDesc, Disposition_Desc
"""


KPI_VIEW_SQL = _view_sql(KPI_BASE_SQL)


def _rollup_sql(keys: str, where: str = "") -> str:
    return f"""
SELECT {keys}, SUM(total_chamadas) AS total_chamadas, SUM(atendidas) AS atendidas,
  SUM(nao_atendidas) AS nao_atendidas, SUM(atendidas) / SUM(total_chamadas) AS taxa_atendimento,
  SUM(sla_15_total) AS sla_15_total, SUM(sla_30_total) AS sla_30_total,
  SUM(sla_15_total) / NULLIF(SUM(atendidas), 0) AS sla_15_rate,
  SUM(sla_30_total) / NULLIF(SUM(atendidas), 0) AS sla_30_rate,
  SUM(ring_total) / NULLIF(SUM(qtd_ring), 0) AS ring_medio,
  SUM(talk_total) / NULLIF(SUM(qtd_talk), 0) AS talk_medio
FROM ({KPI_VIEW_SQL}) AS v {where} GROUP BY {keys}
"""


KPI_ROLLUP_BY_HOUR_SQL = _rollup_sql("hora")
KPI_ROLLUP_BY_GROUP_SQL = _rollup_sql("ResourceGroupDesc")
KPI_ROLLUP_BY_DATE_SQL = _rollup_sql("data")
KPI_ROLLUP_BY_DATE_HOUR_SQL = _rollup_sql("data, hora")
KPI_ROLLUP_FILTERED_SQL = _rollup_sql(
    "data, Disposition_Desc", "WHERE ResourceGroupDesc = 'FLOW' AND hora BETWEEN 10 AND 12"
)

# Unicode category C except tab, for RE2.
_CONTROL_SQL = r"[^\P{C}\t]"


def _sanitize_sql(c: str) -> str:
    replaced = f"replace(replace(replace({c}, '\"', ''''), chr(13), ' '), chr(10), ' ')"
    return strip_sql(f"regexp_replace({replaced}, '{_CONTROL_SQL}', '', 'g')")


_EXPORT_COLUMNS = (
    "chave_unica", "CallStartDt", "SeqNum", "CallId", "DetectionDt", "AnswerDt", "WrapEndDt",
    "CallInsertDt", "CallEndDt", "TimePhoneStartingRinging", "DialedNum", "Disp_c",
    "Disposition_Desc", "ResourceGroupDesc", "ring_time_sec", "talk_time_sec",
    "call_duration_sec", "wrap_time_sec", "atendida", "sla_15s", "sla_30s", "hora", "data",
)

SANITIZE_TEXT_COLUMNS_SQL = (
    "SELECT " + ", ".join(f"{_sanitize_sql(c)} AS {c}" for c in _EXPORT_COLUMNS) + " FROM treated_export"
)

KPI_VIEW_TEXT_FALLBACK_SQL = _view_sql(
    _base_sql(
        "SELECT "
        + ", ".join(
            f"NULLIF({_sanitize_sql(_loader_null_sql(c))}, '') AS {c}"
            for c in (
                "CallStartDt",
                "ResourceGroupDesc",
                "Disposition_Desc",
                "atendida",
                "ring_time_sec",
                "talk_time_sec",
                "call_duration_sec",
            )
        )
        + " FROM treated_export"
    )
)

NORMALIZE_COLUMN_NAMES_SQL = r"""
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
  upper(regexp_replace(regexp_replace(column_name, '[^\p{L}\p{N}_]+', '_', 'g'), '^_+|_+$', '', 'g')) AS column_name
FROM information_schema.columns WHERE table_name = 'treated_export'
"""


_DECIMAL_SQL = r"[+-]?(\d+(\.\d*)?|\.\d+)"
_DATE_OR_TS_SQL = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?"
_DIGITS_SQL = r"regexp_extract(v, '^[+-]?0*(\d*)', 1)"

INFER_COLUMN_TYPES_SQL = f"""
WITH cols AS (
  SELECT ordinal_position AS position, column_name AS src,
    upper(regexp_replace(regexp_replace(column_name, '[^\\p{{L}}\\p{{N}}_]+', '_', 'g'), '^_+|_+$', '', 'g')) AS name
  FROM information_schema.columns WHERE table_name = 'treated_export'
),
cells AS (
  SELECT col, v FROM (UNPIVOT (SELECT * FROM treated_export) ON COLUMNS(*) INTO NAME col VALUE v) AS u
  WHERE v NOT IN ({LOADER_TOKENS_SQL})
),
stats AS (
  SELECT col, COUNT(*) AS n,
    COUNT(*) FILTER (NOT regexp_full_match(v, '{_DECIMAL_SQL}')) AS nd,
    COUNT(*) FILTER (regexp_full_match(v, '{_DECIMAL_SQL}') AND regexp_matches(v, '\\.\\d*[1-9]')) AS fr,
    COUNT(*) FILTER (regexp_full_match(v, '{_DECIMAL_SQL}') AND (length({_DIGITS_SQL}) > 19
      OR (length({_DIGITS_SQL}) = 19 AND {_DIGITS_SQL} > '9223372036854775807'))) AS bg,
    COUNT(*) FILTER (NOT (regexp_full_match(v, '{_DATE_OR_TS_SQL}') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL)) AS ndt
  FROM cells GROUP BY col
)
SELECT CAST(position AS INTEGER) AS position, name AS column_name,
  CASE
    WHEN {" OR ".join(f"name LIKE '%{f}%'" for f in loading.FORCED_TEXT_FRAGMENTS)} OR COALESCE(n, 0) = 0 THEN 'STRING'
    WHEN nd = 0 THEN CASE WHEN fr > 0 THEN 'FLOAT64' WHEN bg > 0 THEN 'STRING' ELSE 'INT64' END
    WHEN ndt = 0 THEN 'DATETIME'
    ELSE 'STRING'
  END AS inferred_type
FROM cols LEFT JOIN stats ON stats.col = cols.src
"""

APPEND_DAILY_BATCHES_SQL = f"""
SELECT data, COUNT(*) AS source_rows, SUM(COUNT(*)) OVER (ORDER BY data NULLS LAST) AS table_rows,
  COUNT(*) AS total_chamadas, SUM(atendida_i) AS atendidas
FROM ({KPI_BASE_SQL}) AS b GROUP BY data
"""

_QUOTED_SQL = " || ',' || ".join(
    f"""'"' || COALESCE(replace({c}, '\\', '\\\\'), '') || '"'""" for c in _EXPORT_COLUMNS
)
EXPORT_QUOTED_CSV_SQL = f"""
SELECT {_QUOTED_SQL} AS line FROM (
  SELECT {", ".join(f"{_sanitize_sql(_loader_null_sql(c))} AS {c}" for c in _EXPORT_COLUMNS)} FROM treated_export
) AS t
"""
