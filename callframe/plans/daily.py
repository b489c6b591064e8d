"""The treated table divided by file day: loading all days, reprocessing single ones."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.plans.treatment import treated_from_lines
from callframe.schema import TREATED_COLUMNS, TREATED_SCHEMA

FILE_DAY_PATTERN = r"cdr_(\d{8})_\d{2}"

_TABLE_SCHEMA = f"{TREATED_SCHEMA}, file_name string, file_day date"


def file_day(file_name: Column) -> Column:
    """The day an export file belongs to, from its name ``cdr_<yyyymmdd>_<hh>[_r1].csv``."""
    return F.try_to_date(F.regexp_extract(file_name, FILE_DAY_PATTERN, 1), "yyyyMMdd")


def create_namespace(spark: SparkSession, table: str, location: str) -> None:
    """Create the database of ``table``, if it names one, unless it exists."""
    database, _, _ = table.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/_{database}.db'")


def ensure_treated_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the day-partitioned treated table (and its namespace) if absent."""
    create_namespace(spark, table, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_TABLE_SCHEMA}) USING parquet "
        f"PARTITIONED BY (file_day) LOCATION '{location}'"
    )


def replace_partitions(rows: DataFrame, table: str) -> None:
    """Replace those partitions of catalog table ``table`` that ``rows`` has rows for."""
    conf, mode = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    # Inserts into catalog tables follow the session's setting, not a writer option.
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)


def load_days(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Treat all export lines and overwrite the partitions of the days they cover."""
    rows = treated_from_lines(lines).withColumn("file_day", file_day(F.col("file_name")))
    replace_partitions(rows.select(*TREATED_COLUMNS, "file_name", "file_day"), table)


def treated_by_day(spark: SparkSession, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Create ``table`` under ``location`` if absent, load all days of ``lines`` and return it.

    Rows belong to the day in their file's name; files without a valid one share the NULL
    day. Each day that ``lines`` covers is replaced, others stay, so loading days one by one,
    in any order or again, gives the same table.
    """
    ensure_treated_table(spark, table, location)
    load_days(spark, lines, table)
    return spark.table(table)


def reprocess_day(spark: SparkSession, lines: DataFrame, table: str, day: str) -> DataFrame:
    """Treat the files of ``day`` again and replace that day's partition of ``table``.

    The day's files are those named ``cdr_<yyyymmdd>_<hh>`` (redeliveries included); their
    rows belong to the file's day whatever their start time. Only that partition is
    overwritten (with an empty result too), so other days stay untouched and a rerun
    leaves the same table. Returns the day's rows with their ``file_name``.
    """
    d = dt.date.fromisoformat(day)
    token = f"cdr_{d:%Y%m%d}_"
    day_lines = lines.filter(F.col("file_name").contains(token))
    day_lines = day_lines.filter(file_day(F.col("file_name")) == F.lit(d))
    rows = treated_from_lines(day_lines)
    view = f"reprocess_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        cols = ", ".join((*TREATED_COLUMNS, "file_name"))
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (file_day = DATE'{d.isoformat()}') "
            f"SELECT {cols} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table).filter(F.col("file_day") == F.lit(d)).drop("file_day")
