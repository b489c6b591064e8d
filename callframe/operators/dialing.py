"""How often the same number is dialled within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callframe.operators.agent_load import EPOCH, HOUR, hour_number, micros


def dialing_pressure(calls: DataFrame) -> DataFrame:
    """The most attempts that any 24 hours hold, per dialled number.

    Rows equal in key, number and start are one attempt; rows without a start or a number are
    left out. The 24 hours include their first moment and not their last. ``peak_start`` is
    the earliest start from which they hold ``peak_24h`` attempts.

    A number may have very many attempts, so its starts are never sorted as a whole. Each clock
    hour is swept by itself, together with the hour one day later: as the 24 hours move on
    through it, attempts leave in the one and enter in the other. What lies between is a sum
    over whole hours.
    """
    moments = (
        calls.where("CallStartDt IS NOT NULL AND DialedNum IS NOT NULL")
        .select("chave_unica", "DialedNum", "CallStartDt")
        .distinct()
        .select("DialedNum", micros("CallStartDt").alias("at"))
        .select("DialedNum", hour_number(F.col("at")).alias("hour"), F.pmod("at", F.lit(HOUR)).alias("offset"))
    )
    none, one = F.lit(0), F.lit(1)
    leaving = F.struct("hour", one.alias("own"), none.alias("later"))
    entering = F.struct((F.col("hour") - 24).alias("hour"), none.alias("own"), one.alias("later"))
    cell = ("DialedNum", "hour")
    swept = (
        moments.select("DialedNum", "offset", F.explode(F.array(leaving, entering)).alias("m"))
        .groupBy("DialedNum", F.col("m.hour").alias("hour"), "offset")
        .agg(F.sum("m.own").alias("own"), F.sum("m.later").alias("later"))
    )
    before = Window.partitionBy(*cell).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    change = F.coalesce(F.sum(F.col("later") - F.col("own")).over(before), F.lit(0))
    hours = (
        swept.withColumn("change", change)
        .where("own > 0")
        .groupBy(*cell)
        .agg(F.sum("own").alias("own"), F.max(F.struct("change", (-F.col("offset")).alias("first"))).alias("best"))
    )
    day = Window.partitionBy("DialedNum").orderBy("hour").rangeBetween(0, 23)
    peak = F.struct(
        (F.sum("own").over(day) + F.col("best.change")).alias("held"),
        (F.col("best.first") - F.col("hour") * HOUR).alias("first"),
    )
    start = F.timestamp_add("MICROSECOND", -F.col("peak.first"), F.lit(EPOCH).cast("timestamp_ntz"))
    return (
        hours.withColumn("peak", peak)
        .groupBy("DialedNum")
        .agg(F.sum("own").alias("attempts"), F.max("peak").alias("peak"))
        .select("DialedNum", "attempts", F.col("peak.held").alias("peak_24h"), start.alias("peak_start"))
    )
