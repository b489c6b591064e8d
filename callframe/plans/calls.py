"""Queries over raw call attempts (the ``cdr_raw`` table of a tables folder).

Every query starts from :func:`treated` - the cleaning of ``cdr_raw`` as one narrow stage -
and reduces it with the operators of :mod:`callframe.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.operators import anomalies as anomaly_ops
from callframe.operators import agent_load, cleaning, dialing
from callframe.operators import kpi_view as view_ops
from callframe.operators import kpis as kpi_ops
from callframe.functions import null_cell
from callframe.operators import profiling
from callframe.operators import quality as quality_ops
from callframe.plans import treatment
from callframe.plans.duckdb_sql import LOADER_TOKENS_SQL, secs_sql, treated_calls_sql, ts_sql
from callframe.schema import EXPORT_FIELDS
from callframe.session import run_folder
from callframe.sources.delimited import stage_parquet
from callframe.sources.tables import read_table

RAW_TABLE = "cdr_raw"


def treated(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Treated calls of ``cdr_raw`` (23 columns, plus ``keep`` raw columns)."""
    return cleaning.treat_calls(read_table(spark, tables_dir, RAW_TABLE), keep=keep)


def treated_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, type and enrich every raw call attempt (repeats kept)."""
    return treated(spark, tables_dir)


TREATED_CALLS_SQL = treated_calls_sql()


def kpi_view_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exports straight to KPI view rows per date, hour, group and disposition."""
    return view_ops.kpi_view(view_ops.base_from_treated(treated(spark, tables_dir)))


def _view_sql_from(base: str) -> str:
    return f"""
SELECT data, hora, ResourceGroupDesc, Disposition_Desc,
  COUNT(*) AS total_chamadas,
  SUM(atendida_i) AS atendidas,
  COUNT(*) - SUM(atendida_i) AS nao_atendidas,
  SUM(atendida_i) / COUNT(*) AS taxa_atendimento,
  SUM(sla_30_ok) AS sla_30_total,
  SUM(sla_15_ok) AS sla_15_total,
  SUM(sla_15_ok) / NULLIF(SUM(atendida_i), 0) AS sla_15_rate,
  SUM(sla_30_ok) / NULLIF(SUM(atendida_i), 0) AS sla_30_rate,
  SUM(ring_time_sec_f) AS ring_total,
  COUNT(ring_time_sec_f) AS qtd_ring,
  SUM(talk_time_sec_f) AS talk_total,
  COUNT(talk_time_sec_f) AS qtd_talk,
  AVG(ring_time_sec_f) AS ring_medio,
  AVG(talk_time_sec_f) AS talk_medio,
  AVG(call_duration_sec_f) AS duracao_media
FROM ({base}) AS base
GROUP BY data, hora, ResourceGroupDesc, Disposition_Desc
"""


KPI_VIEW_FROM_RAW_SQL = _view_sql_from(
    f"""
SELECT data, hora,
  CASE WHEN ResourceGroupDesc IN ({LOADER_TOKENS_SQL}) THEN NULL ELSE ResourceGroupDesc END AS ResourceGroupDesc,
  CASE WHEN Disposition_Desc IN ({LOADER_TOKENS_SQL}) THEN NULL ELSE Disposition_Desc END AS Disposition_Desc,
  CAST(atendida AS BIGINT) AS atendida_i, ring_time_sec AS ring_time_sec_f,
  talk_time_sec AS talk_time_sec_f, call_duration_sec AS call_duration_sec_f,
  sla_15s AS sla_15_ok, sla_30s AS sla_30_ok
FROM ({TREATED_CALLS_SQL}) AS t
"""
)


def kpis_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call, answer and service-level measures per hour of day, pooled over dates."""
    return kpi_ops.kpis_by_hour(treated(spark, tables_dir))


def _call_kpis_sql(keys: str) -> str:
    return f"""
SELECT {keys}, COUNT(*) AS total_chamadas, SUM(atendida) AS atendidas,
  SUM(sla_15s) AS sla_15, SUM(sla_30s) AS sla_30,
  AVG(ring_time_sec) AS ring_medio, AVG(talk_time_sec) AS talk_medio,
  SUM(atendida) / COUNT(*) AS taxa_atendimento,
  SUM(sla_15s) / NULLIF(SUM(atendida), 0) AS sla15_rate,
  SUM(sla_30s) / NULLIF(SUM(atendida), 0) AS sla30_rate
FROM ({TREATED_CALLS_SQL}) AS t GROUP BY {keys}
"""


KPIS_BY_HOUR_SQL = _call_kpis_sql("hora")


def kpis_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call, answer and service-level measures per resource group."""
    return kpi_ops.kpis_by_group(treated(spark, tables_dir))


KPIS_BY_GROUP_SQL = _call_kpis_sql("ResourceGroupDesc")


def kpis_by_hour_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, answered calls and answer rate per hour and resource group."""
    return kpi_ops.kpis_by_hour_group(treated(spark, tables_dir))


KPIS_BY_HOUR_GROUP_SQL = f"""
SELECT hora, ResourceGroupDesc, COUNT(*) AS total_chamadas, SUM(atendida) AS atendidas,
  SUM(atendida) / COUNT(*) AS taxa_atendimento
FROM ({TREATED_CALLS_SQL}) AS t GROUP BY hora, ResourceGroupDesc
"""


def disposition_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per disposition and their percent of all calls."""
    return kpi_ops.disposition_share(treated(spark, tables_dir))


DISPOSITION_SHARE_SQL = f"""
SELECT Disposition_Desc, COUNT(*) AS total_chamadas,
  round_even(100 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS perc_total
FROM ({TREATED_CALLS_SQL}) AS t GROUP BY Disposition_Desc
"""


def disposition_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per hour and disposition with the hour's total and percent."""
    return kpi_ops.disposition_by_hour(treated(spark, tables_dir))


DISPOSITION_BY_HOUR_SQL = f"""
WITH t AS ({TREATED_CALLS_SQL}),
c AS (SELECT hora, Disposition_Desc, COUNT(*) AS total_chamadas FROM t GROUP BY ALL),
h AS (SELECT hora, COUNT(*) AS total_hora FROM t WHERE hora IS NOT NULL GROUP BY hora)
SELECT c.hora, c.Disposition_Desc, c.total_chamadas, h.total_hora,
  round_even(100 * c.total_chamadas / h.total_hora, 2) AS perc_na_hora
FROM c LEFT JOIN h ON c.hora = h.hora
"""


def overall_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of a run (one row)."""
    return kpi_ops.overall_kpis(treated(spark, tables_dir))


OVERALL_KPIS_SQL = f"""
WITH t AS ({TREATED_CALLS_SQL}),
a AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT chave_unica) AS k, COALESCE(SUM(atendida), 0) AS ans,
    SUM(sla_15s) AS s15, SUM(sla_30s) AS s30, AVG(ring_time_sec) AS r,
    AVG(talk_time_sec) AS tk, AVG(wrap_time_sec) AS w
  FROM t
)
SELECT n AS total_chamadas, k AS chaves_unicas, ans AS atendidas, n - ans AS nao_atendidas,
  k / NULLIF(n, 0) * 100 AS perc_unicas, ans / NULLIF(n, 0) * 100 AS perc_atendidas,
  (n - ans) / NULLIF(n, 0) * 100 AS perc_nao_atendidas,
  CASE WHEN ans > 0 THEN s15 END AS sla_15, CASE WHEN ans > 0 THEN s30 END AS sla_30,
  CASE WHEN ans > 0 THEN s15 / ans * 100 END AS sla15_perc,
  CASE WHEN ans > 0 THEN s30 / ans * 100 END AS sla30_perc,
  CASE WHEN ans > 0 THEN r END AS ring_medio, CASE WHEN ans > 0 THEN tk END AS talk_medio,
  CASE WHEN ans > 0 THEN w END AS wrap_medio
FROM a
"""


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct call keys and surplus duplicates of the treated calls."""
    return kpi_ops.key_uniqueness(treated(spark, tables_dir))


KEY_UNIQUENESS_SQL = f"""
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT chave_unica) AS distinct_keys,
  COUNT(*) - COUNT(DISTINCT chave_unica) AS surplus_duplicates
FROM ({TREATED_CALLS_SQL}) AS t
"""


def approx_distinct_call_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and a sketch estimate of distinct call keys (within 2%)."""
    return kpi_ops.approx_distinct_keys(treated(spark, tables_dir))


def timestamp_parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and NULL counts of the seven call milestones after parsing."""
    return kpi_ops.timestamp_parse_counts(treated(spark, tables_dir))


TIMESTAMP_PARSE_COUNTS_SQL = f"""
WITH t AS ({TREATED_CALLS_SQL})
SELECT * FROM (
  UNPIVOT (SELECT COUNT(CallStartDt) AS CallStartDt, COUNT(DetectionDt) AS DetectionDt,
      COUNT(AnswerDt) AS AnswerDt, COUNT(WrapEndDt) AS WrapEndDt, COUNT(CallInsertDt) AS CallInsertDt,
      COUNT(CallEndDt) AS CallEndDt, COUNT(TimePhoneStartingRinging) AS TimePhoneStartingRinging
    FROM t)
  ON COLUMNS(*) INTO NAME coluna VALUE validos
) AS v, LATERAL (SELECT (SELECT COUNT(*) FROM t) - v.validos AS nulos)
"""


def time_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per duration, negative (nulled) differences and missing timestamps."""
    return kpi_ops.time_inconsistencies(treated(spark, tables_dir))


def _inconsistency_sql(name: str, start: str, end: str) -> str:
    return f"""SELECT '{name}' AS metrica,
  COUNT(*) FILTER ({start} IS NOT NULL AND {end} IS NOT NULL AND {end} < {start}) AS negativos,
  COUNT(*) FILTER ({start} IS NULL OR {end} IS NULL) AS ausentes,
  round_even(100 * COUNT(*) FILTER ({start} IS NOT NULL AND {end} IS NOT NULL AND {end} < {start}) / NULLIF(COUNT(*), 0), 2) AS perc_negativos
FROM t"""


TIME_INCONSISTENCIES_SQL = (
    f"WITH t AS ({TREATED_CALLS_SQL})\n"
    + "\nUNION ALL\n".join(
        [
            _inconsistency_sql("ring_time_sec", "TimePhoneStartingRinging", "AnswerDt"),
            _inconsistency_sql("talk_time_sec", "AnswerDt", "WrapEndDt"),
            _inconsistency_sql("call_duration_sec", "CallStartDt", "CallEndDt"),
            _inconsistency_sql("wrap_time_sec", "CallEndDt", "WrapEndDt"),
        ]
    )
)


def redial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dialer call id: attempts, distinct attempt numbers and numbers, answer outcome."""
    return kpi_ops.redial_summary(treated(spark, tables_dir))


REDIAL_SUMMARY_SQL = f"""
SELECT CallId, COUNT(*) AS attempts, COUNT(DISTINCT SeqNum) AS distinct_seqnums,
  COUNT(DISTINCT DialedNum) AS distinct_numbers, MAX(atendida) AS answered_any,
  MIN(SeqNum) FILTER (atendida = 1) AS first_answered_seq, MIN(CallStartDt) AS first_start
FROM ({TREATED_CALLS_SQL}) AS t WHERE CallId IS NOT NULL GROUP BY CallId
"""

_RAW_COPIES = tuple(f"raw_{c}" for c in EXPORT_FIELDS)


def duplicate_call_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one treated call: occurrences, files and identical copies."""
    raw = read_table(spark, tables_dir, RAW_TABLE)
    raw = raw.select("*", *[F.col(c).alias(f"raw_{c}") for c in EXPORT_FIELDS])
    calls = cleaning.treat_calls(raw, keep=("src_file",) + _RAW_COPIES)
    return kpi_ops.duplicate_call_keys(calls, _RAW_COPIES, file_col="src_file")


_RAW_WITH_COPIES_SQL = (
    "(SELECT *, " + ", ".join(f"{c} AS raw_{c}" for c in EXPORT_FIELDS) + " FROM cdr_raw) AS r"
)

DUPLICATE_CALL_KEYS_SQL = f"""
WITH t AS ({treated_calls_sql(source=_RAW_WITH_COPIES_SQL, extra=["src_file", *_RAW_COPIES])})
SELECT chave_unica, COUNT(*) AS occurrences, COUNT(DISTINCT src_file) AS files,
  COUNT(DISTINCT ({", ".join(_RAW_COPIES)})) = 1 AS identical_rows
FROM t GROUP BY chave_unica HAVING COUNT(*) > 1
"""


def anomalies_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of day with unusual volume or a low answer rate."""
    return anomaly_ops.anomalies_by_hour(treated(spark, tables_dir))


def anomalies_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource groups with unusual volume or a low answer rate."""
    return anomaly_ops.anomalies_by_group(treated(spark, tables_dir))


def anomalies_by_hour_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a group's answer rate is low against its own other hours."""
    return anomaly_ops.anomalies_by_hour_group(treated(spark, tables_dir))


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of flagged hours and flagged resource groups."""
    return anomaly_ops.anomaly_counts(treated(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality findings of the treated calls with percent and severity."""
    return quality_ops.quality_report(treated(spark, tables_dir))


QUALITY_REPORT_SQL = f"""
WITH t AS ({TREATED_CALLS_SQL}),
s AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (CallId IS NULL) AS cid,
    COUNT(*) FILTER (CallStartDt IS NULL) AS st, COUNT(*) FILTER (wrap_time_sec IS NULL) AS wr,
    COUNT(*) - COUNT(DISTINCT chave_unica) AS dup
  FROM t
)
SELECT 'VALORES_AUSENTES' AS categoria, 'total_registros' AS metrica, n AS valor, 'INFO' AS severidade, CAST(NULL AS DOUBLE) AS percentual FROM s
UNION ALL SELECT 'VALORES_AUSENTES', 'callid_nulo', cid, CASE WHEN cid > 0 THEN 'CRÍTICO' ELSE 'OK' END, round_even(100 * cid / NULLIF(n, 0), 2) FROM s
UNION ALL SELECT 'VALORES_AUSENTES', 'callstartdt_nulo', st, CASE WHEN st > 0 THEN 'CRÍTICO' ELSE 'OK' END, round_even(100 * st / NULLIF(n, 0), 2) FROM s
UNION ALL SELECT 'TEMPOS', 'wrap_time_nulo', wr, 'ALERTA', round_even(100 * wr / NULLIF(n, 0), 2) FROM s
UNION ALL SELECT 'DUPLICIDADE', 'duplicatas_chave_unica', dup,
  CASE WHEN dup > n * 0.01 THEN 'CRÍTICO' WHEN dup > 0 THEN 'ALERTA' ELSE 'OK' END,
  round_even(100 * dup / NULLIF(n, 0), 2) FROM s
"""


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical and alert findings of the quality report, counted per severity."""
    return quality_ops.quality_alerts(quality_report(spark, tables_dir))


QUALITY_ALERTS_SQL = f"""
WITH q AS ({QUALITY_REPORT_SQL})
SELECT severidade, metrica, valor, COUNT(*) OVER (PARTITION BY severidade) AS n_na_severidade
FROM q WHERE severidade IN ('CRÍTICO', 'ALERTA')
"""


def _raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def sample_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of 10,000 raw rows (with a start) drawn without replacement."""
    raw = _raw_rows(spark, tables_dir)
    kept = raw.filter(null_cell(F.col("CallStartDt")).isNotNull())
    return profiling.sample_rows(kept)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each raw export column before typing, over all rows with a start."""
    rows = treatment.raw_profile_rows(_raw_rows(spark, tables_dir))
    return profiling.column_profile(rows, EXPORT_FIELDS)


def sample_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column profile on the seeded sample of 10,000 rows."""
    sample = sample_calls(spark, tables_dir)
    return profiling.column_profile(treatment.raw_profile_rows(sample), EXPORT_FIELDS)


def publish_treatment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the eight report tables of a treatment run over ``cdr_raw``; returns the manifest."""
    raw = _raw_rows(spark, tables_dir)
    folder = run_folder(spark, "report")
    calls = stage_parquet(spark, cleaning.treat_calls(raw), f"{folder}/treated")
    return treatment.publish_report(spark, treatment.report_tables(calls, raw), f"{folder}/reports")


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline rows of a treatment run with status marks (first table of the report)."""
    return quality_ops.executive_summary(treated(spark, tables_dir))


EXECUTIVE_SUMMARY_SQL = f"""
WITH t AS ({TREATED_CALLS_SQL}),
s AS (SELECT COUNT(*) AS n, COALESCE(SUM(atendida), 0) AS ans, COALESCE(SUM(sla_15s), 0) AS s15,
        AVG(wrap_time_sec) AS w FROM t),
p AS (SELECT *, COALESCE(ans / NULLIF(n, 0) * 100, 0) AS pa, s15 / NULLIF(ans, 0) * 100 AS ps FROM s)
SELECT 'GERAL' AS Categoria, 'Total de chamadas' AS "Métrica", CAST(n AS DOUBLE) AS Valor, '100.00%' AS Percentual, '✓' AS Status FROM p
UNION ALL SELECT 'GERAL', 'Chamadas atendidas', ans, printf('%.1f%%', round_even(pa, 1)), CASE WHEN pa > 20 THEN '✓' ELSE '⚠' END FROM p
UNION ALL SELECT 'TEMPOS', 'Wrap médio (s)', round_even(w, 2), '', '✓' FROM p
UNION ALL SELECT 'SLA', 'SLA 15s (das atendidas)', s15, printf('%.1f%%', round_even(ps, 1)), CASE WHEN ps >= 80 THEN '✓' ELSE '⚠' END FROM p WHERE ans > 0
"""


def _zscore_sql(x: str, over: str) -> str:
    sd = f"STDDEV_POP({x}) OVER ({over})"
    flat = f"{sd} IS NULL OR {sd} = 0 OR MIN({x}) OVER ({over}) = MAX({x}) OVER ({over})"
    return f"CASE WHEN {flat} THEN 0.0 ELSE ({x} - AVG({x}) OVER ({over})) / {sd} END"


def _anomalies_sql(key: str, min_points: int) -> str:
    return f"""
WITH k AS ({_call_kpis_sql(key)}),
z AS (
  SELECT *, {_zscore_sql('total_chamadas', '')} AS z_volume,
    {_zscore_sql('taxa_atendimento', '')} AS z_taxa_atendimento,
    COUNT(*) OVER () >= {min_points} AS enough
  FROM k
),
f AS (
  SELECT * EXCLUDE (enough),
    enough AND COALESCE(abs(z_volume) >= 1.5, false) AS anomalia_volume,
    enough AND COALESCE(z_taxa_atendimento <= -2.0, false) AS anomalia_taxa_atendimento
  FROM z
)
SELECT *, anomalia_volume OR anomalia_taxa_atendimento AS flag_anomalia,
  concat_ws(' ', CASE WHEN anomalia_volume THEN 'VOLUME_FORA_PADRAO;' END,
    CASE WHEN anomalia_taxa_atendimento THEN 'TAXA_ATENDIMENTO_BAIXA;' END) AS motivo_anomalia
FROM f
"""


ANOMALIES_BY_HOUR_SQL = _anomalies_sql("hora", 8)
ANOMALIES_BY_GROUP_SQL = _anomalies_sql("ResourceGroupDesc", 0)

ANOMALIES_BY_HOUR_GROUP_SQL = f"""
WITH c AS (SELECT * FROM ({KPIS_BY_HOUR_GROUP_SQL}) AS cells WHERE total_chamadas >= 30),
z AS (
  SELECT *, {_zscore_sql('taxa_atendimento', 'PARTITION BY ResourceGroupDesc')} AS z_taxa_atendimento_no_grupo
  FROM c
)
SELECT *, COALESCE(z_taxa_atendimento_no_grupo <= -2.0, false) AS anomalia_taxa_no_grupo FROM z
"""

ANOMALY_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({ANOMALIES_BY_HOUR_SQL}) AS h WHERE flag_anomalia) AS horas_com_anomalia,
  (SELECT COUNT(*) FROM ({ANOMALIES_BY_GROUP_SQL}) AS g WHERE flag_anomalia) AS grupos_com_anomalia
"""


def agent_load_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffing: how long agents were busy, and how many at once, per hour and group."""
    return agent_load.agent_load_by_hour(treated(spark, tables_dir))


AGENT_LOAD_BY_HOUR_SQL = f"""
WITH busy AS (
  SELECT DISTINCT chave_unica, ResourceGroupDesc, AnswerDt, WrapEndDt
  FROM ({TREATED_CALLS_SQL}) AS t WHERE talk_time_sec > 0
),
pieces AS (
  SELECT ResourceGroupDesc, h, greatest(AnswerDt, h) AS a, least(WrapEndDt, h + INTERVAL 1 HOUR) AS b
  FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', AnswerDt),
      date_trunc('hour', WrapEndDt - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h FROM busy
  ) AS hours
),
sums AS (
  SELECT h, ResourceGroupDesc, COUNT(*) AS calls, SUM(epoch_us(b) - epoch_us(a)) / 1000000.0 AS busy_seconds
  FROM pieces GROUP BY ALL
),
moments AS (
  SELECT h, ResourceGroupDesc, moment, SUM(change) AS change
  FROM (SELECT *, a AS moment, 1 AS change FROM pieces UNION ALL SELECT *, b, -1 FROM pieces) AS e GROUP BY ALL
),
peaks AS (
  SELECT h, ResourceGroupDesc, MAX(level) AS peak_busy
  FROM (SELECT *, SUM(change) OVER (PARTITION BY h, ResourceGroupDesc ORDER BY moment) AS level FROM moments) AS l GROUP BY ALL
)
SELECT CAST(h AS DATE) AS data, CAST(hour(h) AS INTEGER) AS hora, ResourceGroupDesc, calls, busy_seconds, peak_busy
FROM sums JOIN peaks USING (h, ResourceGroupDesc)
"""


def repair_call_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call starts in other date formats, read where possible."""
    return cleaning.repair_call_starts(read_table(spark, tables_dir, RAW_TABLE))


def _any_time_sql(column: str) -> str:
    shape = r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"
    iso = f"{column}[7:10] || '-' || {column}[4:5] || '-' || {column}[1:2] || {column}[11:]"
    return f"COALESCE({ts_sql(column)}, CASE WHEN regexp_full_match({column}, '{shape}') THEN TRY_CAST({iso} AS TIMESTAMP) END)"


REPAIR_CALL_STARTS_SQL = f"""
SELECT chave_unica, src_file, start_text, start AS CallStartDt, CAST(hour(start) AS INTEGER) AS hora,
  CAST(start AS DATE) AS data, {secs_sql("start", "finish")} AS call_duration_sec
FROM (
  SELECT *, {_any_time_sql("start_text")} AS start, {_any_time_sql("end_text")} AS finish
  FROM ({treated_calls_sql(source="(SELECT *, CallStartDt AS start_text, CallEndDt AS end_text FROM cdr_raw)",
                           extra=("src_file", "start_text", "end_text"))}) AS t
  WHERE CallStartDt IS NULL
) AS times
"""


def required_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffing plan: agents needed per hour and group for four fifths of calls to wait at most 15 s."""
    return agent_load.required_agents(treated(spark, tables_dir))


REQUIRED_AGENTS_SQL = f"""
WITH RECURSIVE cells AS (
  SELECT CAST(AnswerDt AS DATE) AS data, CAST(hour(AnswerDt) AS INTEGER) AS hora, ResourceGroupDesc,
    COUNT(*) AS calls, AVG(talk_time_sec) AS talk_medio, COUNT(*) * AVG(talk_time_sec) / 3600 AS load
  FROM (
    SELECT DISTINCT chave_unica, ResourceGroupDesc, AnswerDt, WrapEndDt, talk_time_sec
    FROM ({TREATED_CALLS_SQL}) AS t WHERE talk_time_sec > 0
  ) AS busy GROUP BY ALL
),
-- total is the sum of load^k / k! for k below n, term is load^n / n!.
terms AS (
  SELECT *, CAST(1 AS BIGINT) AS n, load AS term, CAST(1 AS DOUBLE) AS total FROM cells
  UNION ALL
  SELECT * EXCLUDE (n, term, total), n + 1, term * load / (n + 1), total + term FROM terms WHERE n < load + 4 * sqrt(load) + 10
),
levels AS (
  SELECT *, term * n / (n - load) AS x FROM terms WHERE n > load
),
rated AS (
  SELECT *, 1 - x / (total + x) * exp(-(n - load) * 15 / talk_medio) AS sla FROM levels
)
SELECT data, hora, ResourceGroupDesc, calls, talk_medio, load, MIN(n) AS agents, arg_min(sla, n) AS expected_sla
FROM rated WHERE sla >= 0.8 GROUP BY data, hora, ResourceGroupDesc, calls, talk_medio, load
"""


def dialing_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most attempts within any 24 hours for each dialled number."""
    return dialing.dialing_pressure(treated(spark, tables_dir))


DIALING_PRESSURE_SQL = f"""
WITH attempts AS (
  SELECT DISTINCT chave_unica, DialedNum, CallStartDt FROM ({TREATED_CALLS_SQL}) AS t
  WHERE CallStartDt IS NOT NULL AND DialedNum IS NOT NULL
),
held AS (
  SELECT *, COUNT(*) OVER (PARTITION BY DialedNum ORDER BY CallStartDt
    RANGE BETWEEN CURRENT ROW AND INTERVAL 86399999999 MICROSECONDS FOLLOWING) AS n
  FROM attempts
),
peaks AS (SELECT *, MAX(n) OVER (PARTITION BY DialedNum) AS peak, COUNT(*) OVER (PARTITION BY DialedNum) AS attempts FROM held)
SELECT DialedNum, attempts, peak AS peak_24h, MIN(CallStartDt) AS peak_start FROM peaks WHERE n = peak GROUP BY ALL
"""
