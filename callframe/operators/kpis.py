"""Aggregates over treated calls.

All of them reduce call rows to a handful of groups with partial (map-side) aggregation, so
a hot group (one resource group holds about a third of the calls) costs one row per map
task in the shuffle. Windows here only ever see aggregate rows, never call rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callframe.functions import ratio, round_half_even
from callframe.operators.pieces import in_pieces
from callframe.schema import DURATIONS, TIMESTAMP_FIELDS

PERCENT = 100.0


def call_kpis(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calls, answered, service-level counts, mean ring and talk time and the three rates.

    Rates divide by all calls (answer rate) or by all answered calls (service levels,
    answered calls without a valid ring time included); they are NULL on a zero divisor.
    """
    agg = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_chamadas"),
        F.sum("atendida").alias("atendidas"),
        F.sum("sla_15s").alias("sla_15"),
        F.sum("sla_30s").alias("sla_30"),
        F.avg("ring_time_sec").alias("ring_medio"),
        F.avg("talk_time_sec").alias("talk_medio"),
    )
    answered = F.col("atendidas")
    return agg.select(
        *keys,
        "total_chamadas",
        "atendidas",
        "sla_15",
        "sla_30",
        "ring_medio",
        "talk_medio",
        ratio(answered, F.col("total_chamadas")).alias("taxa_atendimento"),
        ratio(F.col("sla_15"), answered).alias("sla15_rate"),
        ratio(F.col("sla_30"), answered).alias("sla30_rate"),
    )


def kpis_by_hour(calls: DataFrame) -> DataFrame:
    """:func:`call_kpis` per hour of day, pooled over dates; the NULL hour is its own row."""
    return call_kpis(calls, ["hora"])


def kpis_by_group(calls: DataFrame) -> DataFrame:
    """:func:`call_kpis` per resource group (labels compare exactly)."""
    return call_kpis(calls, ["ResourceGroupDesc"])


def kpis_by_hour_group(calls: DataFrame) -> DataFrame:
    """Calls, answered calls and answer rate per (hour, resource group) cell."""
    agg = calls.groupBy("hora", "ResourceGroupDesc").agg(
        F.count(F.lit(1)).alias("total_chamadas"),
        F.sum("atendida").alias("atendidas"),
    )
    return agg.select(
        "hora",
        "ResourceGroupDesc",
        "total_chamadas",
        "atendidas",
        ratio(F.col("atendidas"), F.col("total_chamadas")).alias("taxa_atendimento"),
    )


def share_percent(part, whole) -> F.Column:
    """``100 * part / whole`` rounded to two decimals, ties to even; NULL on a NULL/zero whole."""
    return round_half_even(ratio(part * PERCENT, whole), 2)


def disposition_share(calls: DataFrame) -> DataFrame:
    """Calls per disposition and their percent of all calls."""
    counts = calls.groupBy("Disposition_Desc").agg(F.count(F.lit(1)).alias("total_chamadas"))
    # The window runs over one row per disposition, never over call rows.
    everything = F.sum("total_chamadas").over(Window.partitionBy())
    return counts.select(
        "Disposition_Desc",
        "total_chamadas",
        share_percent(F.col("total_chamadas"), everything).alias("perc_total"),
    )


def with_hour_totals(counts: DataFrame) -> DataFrame:
    """Add ``total_hora``, the calls of each hour, to per-(hour, disposition) counts.

    The window runs over counts, never over calls; the NULL hour keeps a NULL total.
    """
    total = F.sum("total_chamadas").over(Window.partitionBy("hora"))
    return counts.withColumn("total_hora", F.when(F.col("hora").isNotNull(), total))


def disposition_by_hour(calls: DataFrame) -> DataFrame:
    """Calls per (hour, disposition), the hour's total and the disposition's percent of it."""
    counts = calls.groupBy("hora", "Disposition_Desc").agg(
        F.count(F.lit(1)).alias("total_chamadas")
    )
    return with_hour_totals(counts).select(
        "hora",
        "Disposition_Desc",
        "total_chamadas",
        "total_hora",
        share_percent(F.col("total_chamadas"), F.col("total_hora")).alias("perc_na_hora"),
    )


def per_key_counts(calls: DataFrame, **counts: F.Column) -> DataFrame:
    """First phase of an exact distinct-key count: one row per ``chave_unica``.

    ``counts`` are extra per-key sums (``name=Column`` of 0/1 or numbers). Map-side
    combining collapses a hot key (the placeholder key of calls without ids) before the
    shuffle, so its size never reaches one reducer.
    """
    return calls.groupBy("chave_unica").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(name) for name, c in counts.items()]
    )


def key_uniqueness(calls: DataFrame) -> DataFrame:
    """Rows, distinct keys (placeholders collide like any key) and surplus duplicate rows."""
    stats = per_key_counts(calls).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return stats.select(
        "total_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_duplicates"),
    )


def approx_distinct_keys(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct keys (relative s.d. ``rsd``).

    One pass with no shuffle of keys: each task keeps a fixed-size sketch. With the default
    ``rsd`` the estimate is within 2% with about 98% probability; it is capped at the row
    count.
    """
    agg = calls.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("chave_unica", rsd).alias("_approx"),
    )
    return agg.select("total_rows", F.least("_approx", "total_rows").alias("approx_distinct_keys"))


def overall_kpis(calls: DataFrame) -> DataFrame:
    """Headline figures of a run (one row).

    Shares are unrounded percents. Service-level counts, their percents and the three mean
    times are NULL when no call was answered.
    """
    per_key = calls.groupBy("chave_unica").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("atendida").alias("ans"),
        F.sum("sla_15s").alias("s15"),
        F.sum("sla_30s").alias("s30"),
        F.sum("ring_time_sec").alias("ring_sum"),
        F.count("ring_time_sec").alias("ring_n"),
        F.sum("talk_time_sec").alias("talk_sum"),
        F.count("talk_time_sec").alias("talk_n"),
        F.sum("wrap_time_sec").alias("wrap_sum"),
        F.count("wrap_time_sec").alias("wrap_n"),
    )
    t = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_chamadas"),
        F.count(F.lit(1)).alias("chaves_unicas"),
        F.coalesce(F.sum("ans"), F.lit(0)).alias("atendidas"),
        F.sum("s15").alias("s15"),
        F.sum("s30").alias("s30"),
        F.sum("ring_sum").alias("ring_sum"),
        F.sum("ring_n").alias("ring_n"),
        F.sum("talk_sum").alias("talk_sum"),
        F.sum("talk_n").alias("talk_n"),
        F.sum("wrap_sum").alias("wrap_sum"),
        F.sum("wrap_n").alias("wrap_n"),
    )
    total, answered = F.col("total_chamadas"), F.col("atendidas")
    any_answered = answered > 0
    return t.select(
        total,
        "chaves_unicas",
        answered,
        (total - answered).alias("nao_atendidas"),
        (ratio(F.col("chaves_unicas"), total) * PERCENT).alias("perc_unicas"),
        (ratio(answered, total) * PERCENT).alias("perc_atendidas"),
        (ratio(total - answered, total) * PERCENT).alias("perc_nao_atendidas"),
        F.when(any_answered, F.col("s15")).alias("sla_15"),
        F.when(any_answered, F.col("s30")).alias("sla_30"),
        F.when(any_answered, ratio(F.col("s15"), answered) * PERCENT).alias("sla15_perc"),
        F.when(any_answered, ratio(F.col("s30"), answered) * PERCENT).alias("sla30_perc"),
        F.when(any_answered, ratio(F.col("ring_sum"), F.col("ring_n"))).alias("ring_medio"),
        F.when(any_answered, ratio(F.col("talk_sum"), F.col("talk_n"))).alias("talk_medio"),
        F.when(any_answered, ratio(F.col("wrap_sum"), F.col("wrap_n"))).alias("wrap_medio"),
    )


def timestamp_parse_counts(calls: DataFrame, columns: Sequence[str] = TIMESTAMP_FIELDS) -> DataFrame:
    """Valid and NULL counts of each parsed call milestone (one row per column)."""
    agg = calls.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("coluna"),
                F.col(f"_v{i}").alias("validos"),
                (F.col("_n") - F.col(f"_v{i}")).alias("nulos"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.inline(rows))


def time_inconsistencies(calls: DataFrame) -> DataFrame:
    """Per duration: calls whose difference was negative (and nulled) and calls missing a side."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (start, end) in enumerate(DURATIONS.values()):
        s, e = F.col(start), F.col(end)
        aggs.append(F.count_if(s.isNotNull() & e.isNotNull() & (e < s)).alias(f"_neg{i}"))
        aggs.append(F.count_if(s.isNull() | e.isNull()).alias(f"_abs{i}"))
    agg = calls.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metrica"),
                F.col(f"_neg{i}").alias("negativos"),
                F.col(f"_abs{i}").alias("ausentes"),
                share_percent(F.col(f"_neg{i}"), F.col("_n")).alias("perc_negativos"),
            )
            for i, name in enumerate(DURATIONS)
        ]
    )
    return agg.select(F.inline(rows))


def redial_summary(calls: DataFrame) -> DataFrame:
    """Per dialer call id: attempts, distinct attempt numbers and numbers, answer outcome.

    Distinct counts are planned by Catalyst as an expand + two-level aggregate, so a call
    id with very many attempts is combined map-side before it reaches one reducer. That
    first level holds nearly every call of its task, so calls are dealt into pieces before.
    """
    answered = F.col("atendida") == 1
    attempts = calls.filter(F.col("CallId").isNotNull()).select("CallId", "SeqNum", "DialedNum", "atendida", "CallStartDt")
    return (
        in_pieces(attempts)
        .groupBy("CallId")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("SeqNum").alias("distinct_seqnums"),
            F.count_distinct("DialedNum").alias("distinct_numbers"),
            F.max("atendida").alias("answered_any"),
            F.min(F.when(answered, F.col("SeqNum"))).alias("first_answered_seq"),
            F.min("CallStartDt").alias("first_start"),
        )
    )


def row_fingerprints(fields: Sequence[str]) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit hashes of the text ``fields``, NULLs marked explicitly.

    Together they form a 128-bit fingerprint: two different field tuples get the same
    fingerprint only by a double hash collision (about 2^-128 per pair).
    """
    parts = []
    for f in fields:
        c = F.col(f)
        parts += [c.isNull(), F.coalesce(c, F.lit(""))]
    return F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts)


def duplicate_call_keys(keyed: DataFrame, fields: Sequence[str], file_col: str = "src_file") -> DataFrame:
    """Keys held by more than one row, with occurrences, distinct files and identical-copy test.

    ``keyed`` has ``chave_unica``, ``file_col`` and the text ``fields`` to compare. The copies
    of a key are identical when all their fingerprints (see :func:`row_fingerprints`) are
    equal. Two fixed-width aggregation levels - (key, file) then key - run as hash
    aggregates with map-side combining, so a hot key reaches its reducer as one row per
    (map task, file).
    """
    h1, h2 = row_fingerprints(fields)
    first = keyed.select("chave_unica", file_col, h1.alias("_h1"), h2.alias("_h2")).groupBy(
        "chave_unica", file_col
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_h1").alias("_lo1"),
        F.max("_h1").alias("_hi1"),
        F.min("_h2").alias("_lo2"),
        F.max("_h2").alias("_hi2"),
    )
    second = first.groupBy("chave_unica").agg(
        F.sum("n").alias("occurrences"),
        F.count(file_col).alias("files"),
        F.min("_lo1").alias("_lo1"),
        F.max("_hi1").alias("_hi1"),
        F.min("_lo2").alias("_lo2"),
        F.max("_hi2").alias("_hi2"),
    )
    same = (F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))
    return second.filter(F.col("occurrences") > 1).select(
        "chave_unica", "occurrences", "files", same.alias("identical_rows")
    )
