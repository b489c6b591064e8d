"""Daily figures that appear only once all of a dialer's files for the day are usable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.operators import deliveries
from callframe.plans.daily import create_namespace

_FIGURES = "total_chamadas bigint, atendidas bigint, sla_15_total bigint, taxa_atendimento double, sla_15_rate double"


def publish_complete_days(spark: SparkSession, audit: DataFrame, calls: DataFrame, table: str, location: str) -> DataFrame:
    """Write the figures of complete days to ``table`` and return the state of every day.

    ``audit`` has all export files so far and ``calls`` one current row per call attempt with its
    ``file_name``. A folder's day is ``PUBLISHED`` if no working hour lacks a usable file, else
    ``HELD``; held days have no figures and are not in the table. Calls count on the day of
    their file, whenever they started.

    The table is small, with a row per folder and day, and each run writes it anew. A held day
    thus appears with the first run after its missing files came, and a rerun changes nothing.
    """
    days = (
        deliveries.expected_hours(audit)
        .groupBy("folder", "data")
        .agg(F.count("status").alias("missing_hours"))
        .withColumn("status", F.when(F.col("missing_hours") == 0, "PUBLISHED").otherwise("HELD"))
    )
    sums = (
        deliveries.deliveries(calls)
        .groupBy("folder", "data")
        .agg(F.count("*").alias("total_chamadas"), F.sum("atendida").alias("atendidas"), F.sum("sla_15s").alias("sla_15_total"))
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("total_chamadas", "atendidas", "sla_15_total")]
    figures = (
        days.where("status = 'PUBLISHED'").join(sums, ["folder", "data"], "left")
        .select("folder", "data", *counts)
        .withColumn("taxa_atendimento", F.try_divide("atendidas", "total_chamadas"))
        .withColumn("sla_15_rate", F.try_divide("sla_15_total", "atendidas"))
    )
    create_namespace(spark, table, location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (folder string, data date, {_FIGURES}) USING parquet LOCATION '{location}'")
    figures.write.insertInto(table, overwrite=True)
    state = days.join(spark.table(table), ["folder", "data"], "left")
    return state.select("folder", "data", "status", "missing_hours", *spark.table(table).columns[2:])
