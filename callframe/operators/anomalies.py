"""Z-score anomaly flags over aggregated calls.

Scores are computed over aggregate rows (hours, groups, hour-group cells), never over call
rows, so the unpartitioned windows below hold at most a few hundred rows whatever the
volume of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callframe.operators.kpis import call_kpis, kpis_by_hour_group

VOLUME_K = 1.5
RATE_Z = -2.0
MIN_HOUR_POINTS = 8
MIN_CELL_CALLS = 30

VOLUME_REASON = "VOLUME_FORA_PADRAO;"
RATE_REASON = "TAXA_ATENDIMENTO_BAIXA;"


def zscore(col: Column, window=None) -> Column:
    """Population z-score of ``col`` over ``window`` (default: all rows together).

    Mean and deviation use the non-NULL values. When the deviation is 0 or undefined, or
    all values are equal, every row scores 0 (a NULL one too); otherwise NULL scores NULL.
    """
    w = window if window is not None else Window.partitionBy()
    x = col.cast("double")
    sd = F.stddev_pop(x).over(w)
    flat = sd.isNull() | (sd == 0) | (F.min(x).over(w) == F.max(x).over(w))
    return F.when(flat, F.lit(0.0)).otherwise((x - F.avg(x).over(w)) / sd)


def zscore_by(col: Column, by: str | list[str]) -> Column:
    """:func:`zscore` within each group of ``by`` (whole-group frame)."""
    keys = [by] if isinstance(by, str) else list(by)
    return zscore(col, Window.partitionBy(*keys))


def anomaly_reasons(volume_flag: Column, rate_flag: Column) -> Column:
    """Reason text: the volume and/or the rate reason joined by one space, else ''."""
    return F.concat_ws(" ", F.when(volume_flag, F.lit(VOLUME_REASON)), F.when(rate_flag, F.lit(RATE_REASON)))


def _flag_volume_and_rate(
    kpis: DataFrame, volume_k: float, rate_z: float, min_points: int, window=None
) -> DataFrame:
    w = window if window is not None else Window.partitionBy()
    scored = kpis.withColumns(
        {
            "z_volume": zscore(F.col("total_chamadas"), w),
            "z_taxa_atendimento": zscore(F.col("taxa_atendimento"), w),
        }
    )
    enough = F.count(F.lit(1)).over(w) >= F.lit(min_points) if min_points > 0 else F.lit(True)
    volume = enough & F.coalesce(F.abs(F.col("z_volume")) >= F.lit(volume_k), F.lit(False))
    rate = enough & F.coalesce(F.col("z_taxa_atendimento") <= F.lit(rate_z), F.lit(False))
    flagged = scored.withColumns({"anomalia_volume": volume, "anomalia_taxa_atendimento": rate})
    return flagged.withColumns(
        {
            "flag_anomalia": F.col("anomalia_volume") | F.col("anomalia_taxa_atendimento"),
            "motivo_anomalia": anomaly_reasons(
                F.col("anomalia_volume"), F.col("anomalia_taxa_atendimento")
            ),
        }
    )


def anomalies_by_hour(
    calls: DataFrame,
    volume_k: float = VOLUME_K,
    rate_z: float = RATE_Z,
    min_points: int = MIN_HOUR_POINTS,
) -> DataFrame:
    """Hours of day with unusual volume (|z| >= 1.5) or a low answer rate (z <= -2).

    With fewer than ``min_points`` hour rows (the NULL hour included) no hour is flagged,
    but the scores are still reported.
    """
    return _flag_volume_and_rate(call_kpis(calls, ["hora"]), volume_k, rate_z, min_points)


def anomalies_by_group(
    calls: DataFrame, volume_k: float = VOLUME_K, rate_z: float = RATE_Z
) -> DataFrame:
    """Resource groups with unusual volume or a low answer rate; no minimum number of groups."""
    return _flag_volume_and_rate(call_kpis(calls, ["ResourceGroupDesc"]), volume_k, rate_z, 0)


def min_volume(cells: DataFrame, min_calls: int = MIN_CELL_CALLS) -> DataFrame:
    """Keep aggregate cells with at least ``min_calls`` calls."""
    return cells.filter(F.col("total_chamadas") >= F.lit(min_calls))


def anomalies_by_hour_group(
    calls: DataFrame, min_calls: int = MIN_CELL_CALLS, rate_z: float = RATE_Z
) -> DataFrame:
    """Hours in which a group's answer rate is low against that group's own other hours.

    Cells with fewer than ``min_calls`` calls are dropped before scoring.
    """
    cells = min_volume(kpis_by_hour_group(calls), min_calls)
    z = zscore_by(F.col("taxa_atendimento"), "ResourceGroupDesc")
    return cells.withColumn("z_taxa_atendimento_no_grupo", z).withColumn(
        "anomalia_taxa_no_grupo",
        F.coalesce(F.col("z_taxa_atendimento_no_grupo") <= F.lit(rate_z), F.lit(False)),
    )


def anomaly_counts(
    calls: DataFrame,
    volume_k: float = VOLUME_K,
    rate_z: float = RATE_Z,
    min_points: int = MIN_HOUR_POINTS,
) -> DataFrame:
    """Number of flagged hours and flagged groups, from one scan of the calls.

    Both aggregates come from a single grouping-sets aggregate; the two populations are
    then scored in one window partitioned by grouping set.
    """
    both = calls.groupingSets([["hora"], ["ResourceGroupDesc"]], "hora", "ResourceGroupDesc").agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("total_chamadas"),
        F.sum("atendida").alias("atendidas"),
    )
    both = both.withColumn("taxa_atendimento", F.try_divide(F.col("atendidas").cast("double"), F.col("total_chamadas")))
    # grouping_id is 1 for the hour set (group column aggregated away) and 2 for the group set.
    w = Window.partitionBy("_set")
    is_hour = F.col("_set") == 1
    points = F.when(is_hour, F.lit(min_points)).otherwise(F.lit(0))
    scored = both.withColumns(
        {
            "_zv": zscore(F.col("total_chamadas"), w),
            "_zr": zscore(F.col("taxa_atendimento"), w),
            "_enough": F.count(F.lit(1)).over(w) >= points,
        }
    )
    flag = F.col("_enough") & (
        F.coalesce(F.abs(F.col("_zv")) >= F.lit(volume_k), F.lit(False))
        | F.coalesce(F.col("_zr") <= F.lit(rate_z), F.lit(False))
    )
    return scored.agg(
        F.count_if(is_hour & flag).alias("horas_com_anomalia"),
        F.count_if(~is_hour & flag).alias("grupos_com_anomalia"),
    )
