"""The KPI view: per date, hour, resource group and disposition, and its dashboard rollups.

The view is additive: it keeps sums and non-null counts next to the means, so any rollup
recomputes rates and means from sums (``ring_medio = sum(ring_total) / sum(qtd_ring)``)
instead of averaging averages. Every step is a partial + final hash aggregate with one
shuffle of (at most) one row per group per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callframe.functions import (
    LOADER_NULL_TOKENS,
    null_cell,
    parse_decimal_number,
    parse_strict_timestamp,
    parse_whole_bigint,
    ratio,
)
from callframe.functions.parsing import NUMBER_PATTERN, TIMESTAMP_PATTERN, WHOLE_NUMBER_PATTERN

VIEW_KEYS: tuple[str, ...] = ("data", "hora", "ResourceGroupDesc", "Disposition_Desc")

VIEW_COLUMNS: tuple[str, ...] = VIEW_KEYS + (
    "total_chamadas",
    "atendidas",
    "nao_atendidas",
    "taxa_atendimento",
    "sla_30_total",
    "sla_15_total",
    "sla_15_rate",
    "sla_30_rate",
    "ring_total",
    "qtd_ring",
    "talk_total",
    "qtd_talk",
    "ring_medio",
    "talk_medio",
    "duracao_media",
)

BASE_COLUMNS: tuple[str, ...] = (
    "data",
    "hora",
    "ResourceGroupDesc",
    "Disposition_Desc",
    "atendida_i",
    "ring_time_sec_f",
    "talk_time_sec_f",
    "call_duration_sec_f",
    "sla_15_ok",
    "sla_30_ok",
)


def _non_negative(c: Column) -> Column:
    return F.when(c >= 0, c)


def _sla_ok(answered: Column, ring: Column, limit: int) -> Column:
    return F.when((answered == 1) & (ring <= F.lit(float(limit))), 1).otherwise(0)


def _column(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` matched without regard to case (the warehouse upper-cases
    names), so the view also resolves under a case-sensitive session."""
    for c in df.columns:
        if c.lower() == name.lower():
            return df[c]
    return F.col(name)


def kpi_base(loaded: DataFrame) -> DataFrame:
    """Per-row base of the view over the loader's table (text or typed columns).

    Date and hour come from ``CallStartDt`` read strictly; durations are read as numbers
    and a negative one is NULL; both service-level flags are derived again from the ring
    time (stored flags are ignored). Labels are taken as stored.
    """

    def text(name: str) -> Column:
        return _column(loaded, name).cast("string")

    start = parse_strict_timestamp(text("CallStartDt"))
    answered = parse_whole_bigint(text("atendida"))
    ring = _non_negative(parse_decimal_number(text("ring_time_sec")))
    talk = _non_negative(parse_decimal_number(text("talk_time_sec")))
    duration = _non_negative(parse_decimal_number(text("call_duration_sec")))
    return (
        loaded.select(
            F.to_date(start).alias("data"),
            F.hour(start).alias("hora"),
            text("ResourceGroupDesc").alias("ResourceGroupDesc"),
            text("Disposition_Desc").alias("Disposition_Desc"),
            answered.alias("atendida_i"),
            ring.alias("ring_time_sec_f"),
            talk.alias("talk_time_sec_f"),
            duration.alias("call_duration_sec_f"),
        )
        .withColumns(
            {
                "sla_15_ok": _sla_ok(F.col("atendida_i"), F.col("ring_time_sec_f"), 15),
                "sla_30_ok": _sla_ok(F.col("atendida_i"), F.col("ring_time_sec_f"), 30),
            }
        )
        .select(*BASE_COLUMNS)
    )


def loader_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace the loader's null words by NULL in ``columns`` (default: all string columns)."""
    types = dict(df.dtypes)
    wanted = set(columns) if columns is not None else {c for c, t in types.items() if t == "string"}
    toks = list(LOADER_NULL_TOKENS)
    return df.select(
        *[null_cell(F.col(c), toks).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def base_from_treated(calls: DataFrame) -> DataFrame:
    """View base from treated calls: typed measures as they are, labels as loading makes them.

    A label equal to a loader null word (``none``, ``NaT``...) becomes NULL, as it would in
    the warehouse table.
    """
    toks = list(LOADER_NULL_TOKENS)
    return calls.select(
        F.col("data"),
        F.col("hora"),
        null_cell(F.col("ResourceGroupDesc"), toks).alias("ResourceGroupDesc"),
        null_cell(F.col("Disposition_Desc"), toks).alias("Disposition_Desc"),
        F.col("atendida").cast("bigint").alias("atendida_i"),
        F.col("ring_time_sec").alias("ring_time_sec_f"),
        F.col("talk_time_sec").alias("talk_time_sec_f"),
        F.col("call_duration_sec").alias("call_duration_sec_f"),
        F.col("sla_15s").alias("sla_15_ok"),
        F.col("sla_30s").alias("sla_30_ok"),
    )


def kpi_view(base: DataFrame, keys: Sequence[str] = VIEW_KEYS) -> DataFrame:
    """Aggregate a view base into the 15 KPI measures per ``keys`` (NULL is a key value)."""
    agg = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_chamadas"),
        F.sum("atendida_i").alias("atendidas"),
        F.sum("sla_30_ok").alias("sla_30_total"),
        F.sum("sla_15_ok").alias("sla_15_total"),
        F.sum("ring_time_sec_f").alias("ring_total"),
        F.count("ring_time_sec_f").alias("qtd_ring"),
        F.sum("talk_time_sec_f").alias("talk_total"),
        F.count("talk_time_sec_f").alias("qtd_talk"),
        F.avg("ring_time_sec_f").alias("ring_medio"),
        F.avg("talk_time_sec_f").alias("talk_medio"),
        F.avg("call_duration_sec_f").alias("duracao_media"),
    )
    total, answered = F.col("total_chamadas"), F.col("atendidas")
    return agg.select(
        *keys,
        total,
        answered,
        (total - answered).alias("nao_atendidas"),
        ratio(answered, total).alias("taxa_atendimento"),
        F.col("sla_30_total"),
        F.col("sla_15_total"),
        ratio(F.col("sla_15_total"), answered).alias("sla_15_rate"),
        ratio(F.col("sla_30_total"), answered).alias("sla_30_rate"),
        "ring_total",
        "qtd_ring",
        "talk_total",
        "qtd_talk",
        "ring_medio",
        "talk_medio",
        "duracao_media",
    )


ROLLUP_MEASURES: tuple[str, ...] = (
    "total_chamadas",
    "atendidas",
    "nao_atendidas",
    "taxa_atendimento",
    "sla_15_total",
    "sla_30_total",
    "sla_15_rate",
    "sla_30_rate",
    "ring_medio",
    "talk_medio",
)


def kpi_rollup(view: DataFrame, by: Sequence[str], where: Column | None = None) -> DataFrame:
    """Re-aggregate view rows under an optional filter to the keys ``by``.

    Counts are summed; rates and means are recomputed from the summed counts and totals.
    The mean call duration is not available: the view keeps no sum for it.
    """
    rows = view if where is None else view.filter(where)
    agg = rows.groupBy(*by).agg(
        F.sum("total_chamadas").alias("total_chamadas"),
        F.sum("atendidas").alias("atendidas"),
        (F.sum("total_chamadas") - F.sum("atendidas")).alias("nao_atendidas"),
        F.sum("sla_15_total").alias("sla_15_total"),
        F.sum("sla_30_total").alias("sla_30_total"),
        F.sum("ring_total").alias("_ring_total"),
        F.sum("qtd_ring").alias("_qtd_ring"),
        F.sum("talk_total").alias("_talk_total"),
        F.sum("qtd_talk").alias("_qtd_talk"),
    )
    answered = F.col("atendidas")
    return agg.select(
        *by,
        "total_chamadas",
        "atendidas",
        "nao_atendidas",
        ratio(answered, F.col("total_chamadas")).alias("taxa_atendimento"),
        "sla_15_total",
        "sla_30_total",
        ratio(F.col("sla_15_total"), answered).alias("sla_15_rate"),
        ratio(F.col("sla_30_total"), answered).alias("sla_30_rate"),
        ratio(F.col("_ring_total"), F.col("_qtd_ring")).alias("ring_medio"),
        ratio(F.col("_talk_total"), F.col("_qtd_talk")).alias("talk_medio"),
    )


def _number_sql(name: str) -> str:
    text = f"CAST({name} AS STRING)"
    number = f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    return f"CASE WHEN {number} >= 0 THEN {number} END"


def kpi_view_sql(table: str) -> str:
    """The KPI view over ``table`` as Spark SQL text, for a view stored in the catalog.

    It states the same rules as ``kpi_view(kpi_base(...))``: strict start time, numbers
    read leniently and negative ones NULL, both service-level flags derived again.
    """
    start = "CAST(CallStartDt AS STRING)"
    answered = "CAST(atendida AS STRING)"
    return f"""
SELECT data, hora, ResourceGroupDesc, Disposition_Desc,
  COUNT(*) AS total_chamadas,
  SUM(atendida_i) AS atendidas,
  COUNT(*) - SUM(atendida_i) AS nao_atendidas,
  try_divide(CAST(SUM(atendida_i) AS DOUBLE), CAST(NULLIF(COUNT(*), 0) AS DOUBLE)) AS taxa_atendimento,
  SUM(sla_30_ok) AS sla_30_total,
  SUM(sla_15_ok) AS sla_15_total,
  try_divide(CAST(SUM(sla_15_ok) AS DOUBLE), CAST(NULLIF(SUM(atendida_i), 0) AS DOUBLE)) AS sla_15_rate,
  try_divide(CAST(SUM(sla_30_ok) AS DOUBLE), CAST(NULLIF(SUM(atendida_i), 0) AS DOUBLE)) AS sla_30_rate,
  SUM(ring_time_sec_f) AS ring_total,
  COUNT(ring_time_sec_f) AS qtd_ring,
  SUM(talk_time_sec_f) AS talk_total,
  COUNT(talk_time_sec_f) AS qtd_talk,
  AVG(ring_time_sec_f) AS ring_medio,
  AVG(talk_time_sec_f) AS talk_medio,
  AVG(call_duration_sec_f) AS duracao_media
FROM (
  SELECT *,
    CASE WHEN atendida_i = 1 AND ring_time_sec_f <= 15 THEN 1 ELSE 0 END AS sla_15_ok,
    CASE WHEN atendida_i = 1 AND ring_time_sec_f <= 30 THEN 1 ELSE 0 END AS sla_30_ok
  FROM (
    SELECT to_date(ts) AS data, hour(ts) AS hora,
      CAST(ResourceGroupDesc AS STRING) AS ResourceGroupDesc,
      CAST(Disposition_Desc AS STRING) AS Disposition_Desc,
      CASE WHEN {answered} RLIKE r'{WHOLE_NUMBER_PATTERN}'
        THEN try_cast(substring_index({answered}, '.', 1) AS BIGINT) END AS atendida_i,
      {_number_sql("ring_time_sec")} AS ring_time_sec_f,
      {_number_sql("talk_time_sec")} AS talk_time_sec_f,
      {_number_sql("call_duration_sec")} AS call_duration_sec_f
    FROM (
      SELECT *, CASE WHEN {start} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({start} AS TIMESTAMP_NTZ) END AS ts
      FROM {table}
    ) AS typed
  ) AS base
) AS flagged
GROUP BY data, hora, ResourceGroupDesc, Disposition_Desc
"""


def create_kpi_view(spark, table: str, view: str, persistent: bool = False) -> DataFrame:
    """Create or replace ``view``: the KPI view over catalog table ``table``.

    By default a session view built from :func:`kpi_view`; with ``persistent`` a catalog
    view stored as SQL text (:func:`kpi_view_sql`), visible to other sessions and SQL
    clients of the same metastore.
    """
    if persistent:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {kpi_view_sql(table)}")
        return spark.table(view)
    result = kpi_view(kpi_base(spark.table(table)))
    result.createOrReplaceTempView(view)
    return result
