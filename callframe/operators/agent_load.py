"""How many agents are busy, or are needed, hour by hour, from the talk intervals of answered calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
HOUR = 60 * MINUTE
EPOCH = "1970-01-01"


def micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))


def _unit(micros: Column, size: int) -> Column:
    """Number of the unit of ``size`` microseconds that a moment lies in."""
    return ((micros - F.pmod(micros, F.lit(size))) / F.lit(size)).cast("long")


def hour_number(micros: Column) -> Column:
    return _unit(micros, HOUR)


def _busy_times(calls: DataFrame) -> DataFrame:
    """When an agent was busy with each call, in microseconds; copies of a call count once."""
    return (
        calls.where("talk_time_sec > 0")
        .select("chave_unica", "ResourceGroupDesc", "AnswerDt", "WrapEndDt")
        .distinct()
        .select("ResourceGroupDesc", micros("AnswerDt").alias("from"), micros("WrapEndDt").alias("to"))
    )


def _clock(hour: str) -> tuple[Column, Column]:
    """Date and hour of day of a numbered hour."""
    day = F.date_add(F.lit(EPOCH).cast("date"), _unit(F.col(hour), 24).cast("int"))
    return day.alias("data"), F.pmod(hour, F.lit(24)).cast("int").alias("hora")


def agent_load_by_hour(calls: DataFrame) -> DataFrame:
    """Calls in progress, busy seconds and the most agents busy at once, per hour and group.

    A treated call with talk time keeps one agent busy from ``AnswerDt`` up to, but not
    including, ``WrapEndDt``. Copies (equal key, group, answer and wrap-up times) count once.
    A call over several hours counts in each of them; ``data`` and ``hora`` are those of the
    work. No rows come from calls without talk time.

    Starts (+1) and ends (-1) are first added up per moment, so a busy group shuffles as
    counts. Running sums then go minute by minute: each minute yields its net change and its
    highest level, and the minutes of an hour are chained afterwards. No task ever sorts more
    than one group's distinct moments of one minute.
    """
    busy = _busy_times(calls)
    hours = F.sequence(_unit(F.col("from"), HOUR), _unit(F.col("to") - 1, HOUR))
    pieces = busy.select("*", F.explode(hours).alias("hour")).select(
        "ResourceGroupDesc",
        "hour",
        F.greatest("from", F.col("hour") * HOUR).alias("from"),
        F.least("to", (F.col("hour") + 1) * HOUR).alias("to"),
    )
    start = F.struct(F.col("from").alias("at"), F.lit(1).alias("change"), (F.col("to") - F.col("from")).alias("busy"))
    end = F.struct(F.col("to").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy"))
    moments = (
        pieces.select("ResourceGroupDesc", "hour", F.explode(F.array(start, end)).alias("e"))
        .select("ResourceGroupDesc", "hour", "e.*")
        .groupBy("ResourceGroupDesc", "hour", _unit(F.col("at"), MINUTE).alias("minute"), "at")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("calls"), F.sum("busy").alias("busy"))
    )
    cell = ("ResourceGroupDesc", "hour")
    level = F.sum("change").over(Window.partitionBy(*cell, "minute").orderBy("at"))
    minutes = (
        moments.withColumn("level", level)
        .groupBy(*cell, "minute")
        .agg(F.max("level").alias("top"), F.sum("change").alias("net"), F.sum("calls").alias("calls"), F.sum("busy").alias("busy"))
    )
    before = Window.partitionBy(*cell).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (
        minutes.withColumn("top", F.col("top") + F.coalesce(F.sum("net").over(before), F.lit(0)))
        .groupBy(*cell)
        .agg(F.sum("calls").alias("calls"), (F.sum("busy") / 1e6).alias("busy_seconds"), F.max("top").alias("peak_busy"))
        .select(
            *_clock("hour"), "ResourceGroupDesc", "calls", "busy_seconds", "peak_busy",
        )
    )


def required_agents(calls: DataFrame, target: float = 0.8, wait_seconds: float = 15) -> DataFrame:
    """Agents that each group needed per hour for ``target`` of its calls to wait at most ``wait_seconds``.

    A busy call counts whole in the hour of its answer. ``load`` is the hour's talk time in
    agent hours. ``agents`` is the smallest number above it whose Erlang C service level,
    ``expected_sla``, reaches the target. Hours without a busy call have no row.

    The chance that all agents are busy is built up one agent at a time, which keeps every
    figure between 0 and 1 however large the load.
    """
    cells = (
        _busy_times(calls)
        .groupBy("ResourceGroupDesc", hour_number(F.col("from")).alias("hour"))
        .agg(F.count("*").alias("calls"), F.sum(F.col("to") - F.col("from")).alias("talk"))
        .withColumn("talk_medio", F.col("talk") / 1e6 / F.col("calls"))
        .withColumn("load", F.col("calls") * F.col("talk_medio") / 3600)
    )
    load = F.col("load")

    def add_agent(state: Column, n: Column) -> Column:
        lost = load * state["lost"] / (n + load * state["lost"])
        waiting = n * lost / (n - load * (1 - lost))
        level = 1 - waiting * F.exp(-(n - load) * wait_seconds / F.col("talk_medio"))
        enough = (n > load) & (level >= target)
        return F.when(state["agents"].isNotNull(), state).otherwise(
            F.struct(lost.alias("lost"), F.when(enough, n).alias("agents"), F.when(enough, level).alias("level"))
        )

    nobody = F.struct(F.lit(1.0).alias("lost"), F.lit(None).cast("long").alias("agents"), F.lit(None).cast("double").alias("level"))
    # Spare agents grow with the root of the load: at most one call in a thousand waits with so many.
    most = F.ceil(load + 4 * F.sqrt(load) + 10).cast("long")
    plan = F.aggregate(F.sequence(F.lit(1).cast("long"), most), nobody, add_agent)
    return cells.withColumn("plan", plan).select(
        *_clock("hour"), "ResourceGroupDesc", "calls", "talk_medio", "load",
        F.col("plan.agents").alias("agents"), F.col("plan.level").alias("expected_sla"),
    )
