"""Data-quality findings, alerts and the executive summary of a treatment run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callframe.functions import ratio, round_half_even
from callframe.operators.kpis import share_percent

CRITICAL = "CRÍTICO"
ALERT = "ALERTA"
OK = "OK"
INFO = "INFO"
DUPLICATE_CRITICAL_SHARE = 0.01

CHECK = "✓"
WARN = "⚠"


def quality_report(calls: DataFrame) -> DataFrame:
    """Five findings: rows, NULL call ids, unparsed starts, NULL wrap times, duplicate keys.

    ``percentual`` is the count over all rows times 100, two decimals (ties to even); it is
    NULL for the row count itself and everywhere when there are no rows. Duplicates are
    critical above 1% of rows, an alert when any, else OK.
    """
    per_key = F.col("chave_unica")
    stats = (
        calls.groupBy(per_key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("CallId").isNull()).alias("cid"),
            F.count_if(F.col("CallStartDt").isNull()).alias("start"),
            F.count_if(F.col("wrap_time_sec").isNull()).alias("wrap"),
        )
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("N"),
            F.count(F.lit(1)).alias("keys"),
            F.coalesce(F.sum("cid"), F.lit(0)).alias("cid"),
            F.coalesce(F.sum("start"), F.lit(0)).alias("start"),
            F.coalesce(F.sum("wrap"), F.lit(0)).alias("wrap"),
        )
        .withColumn("dup", F.col("N") - F.col("keys"))
    )
    n = F.col("N")

    def row(cat: str, metric: str, value, severity):
        pct = F.lit(None).cast("double") if metric == "total_registros" else share_percent(value, n)
        return F.struct(
            F.lit(cat).alias("categoria"),
            F.lit(metric).alias("metrica"),
            value.cast("bigint").alias("valor"),
            severity.alias("severidade"),
            pct.alias("percentual"),
        )

    def critical_if_any(c):
        return F.when(c > 0, F.lit(CRITICAL)).otherwise(F.lit(OK))

    dup = F.col("dup")
    dup_severity = (
        F.when(dup > n * F.lit(DUPLICATE_CRITICAL_SHARE), F.lit(CRITICAL))
        .when(dup > 0, F.lit(ALERT))
        .otherwise(F.lit(OK))
    )
    rows = F.array(
        row("VALORES_AUSENTES", "total_registros", n, F.lit(INFO)),
        row("VALORES_AUSENTES", "callid_nulo", F.col("cid"), critical_if_any(F.col("cid"))),
        row("VALORES_AUSENTES", "callstartdt_nulo", F.col("start"), critical_if_any(F.col("start"))),
        row("TEMPOS", "wrap_time_nulo", F.col("wrap"), F.lit(ALERT)),
        row("DUPLICIDADE", "duplicatas_chave_unica", dup, dup_severity),
    )
    return stats.select(F.inline(rows))


def quality_alerts(report: DataFrame) -> DataFrame:
    """Critical and alert findings with how many findings share each severity."""
    flagged = report.filter(F.col("severidade").isin(CRITICAL, ALERT))
    per_severity = F.count(F.lit(1)).over(Window.partitionBy("severidade"))
    return flagged.select("severidade", "metrica", "valor", per_severity.alias("n_na_severidade"))


def _percent_text(x) -> F.Column:
    """One-decimal percent text such as ``57.1%`` (rounded half to even first)."""
    return F.format_string("%.1f%%", round_half_even(x, 1))


def executive_summary(calls: DataFrame) -> DataFrame:
    """Three or four headline rows with a status mark.

    Total calls; answered calls with their share (fine above 20%); mean wrap time; and, only
    when some call was answered, calls within 15 s with their share of answered calls
    (fine at 80% or more).
    """
    t = calls.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("atendida"), F.lit(0)).alias("ans"),
        F.coalesce(F.sum("sla_15s"), F.lit(0)).alias("s15"),
        F.avg("wrap_time_sec").alias("wrap"),
    )
    n, ans, s15 = F.col("n"), F.col("ans"), F.col("s15")
    pct_ans = F.coalesce(ratio(ans, n) * F.lit(100.0), F.lit(0.0))
    pct_sla = ratio(s15, ans) * F.lit(100.0)

    def row(cat, metric, value, pct, status):
        return F.struct(
            F.lit(cat).alias("Categoria"),
            F.lit(metric).alias("Métrica"),
            value.cast("double").alias("Valor"),
            pct.alias("Percentual"),
            status.alias("Status"),
        )

    rows = F.array(
        row("GERAL", "Total de chamadas", n, F.lit("100.00%"), F.lit(CHECK)),
        row(
            "GERAL",
            "Chamadas atendidas",
            ans,
            _percent_text(pct_ans),
            F.when(pct_ans > 20, F.lit(CHECK)).otherwise(F.lit(WARN)),
        ),
        row("TEMPOS", "Wrap médio (s)", round_half_even(F.col("wrap"), 2), F.lit(""), F.lit(CHECK)),
        row(
            "SLA",
            "SLA 15s (das atendidas)",
            s15,
            _percent_text(pct_sla),
            F.when(pct_sla >= 80, F.lit(CHECK)).otherwise(F.lit(WARN)),
        ),
    )
    return (
        t.select(F.inline(rows), (ans > 0).alias("_answered"))
        .filter((F.col("Categoria") != "SLA") | F.col("_answered"))
        .drop("_answered")
    )
