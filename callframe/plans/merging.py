"""A table with one current row per call attempt, kept up to date as files land.

Dialers deliver files again and repeat records in later files. The table keeps the row of the
latest delivery per key, with how many rows each file had for it. A merge reads only the keys
of the stored rows to find the days it touches, and rewrites those days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callframe.operators import cleaning
from callframe.plans.daily import create_namespace, replace_partitions
from callframe.schema import TREATED_COLUMNS, TREATED_SCHEMA
from callframe.session import run_folder
from callframe.sources import export_lines as lines_src
from callframe.sources.delimited import stage_parquet

# Where a row was delivered; the greatest one is the current one.
_PLACE = ("landed_at", "file_name", "line_no")
_STORED = (*TREATED_COLUMNS, *_PLACE, "deliveries", "call_day")
_NO_DAY = "none"
_MATCHED = "CallId IS NOT NULL AND SeqNum IS NOT NULL"


def ensure_current_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the table of current calls, divided by day of the call, if absent."""
    create_namespace(spark, table, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({TREATED_SCHEMA}, landed_at timestamp_ntz, file_name string, line_no int, "
        "deliveries array<struct<file_name: string, copies: bigint>>, call_day string) "
        f"USING parquet PARTITIONED BY (call_day) LOCATION '{location}'"
    )


def _per_file(rows: DataFrame) -> DataFrame:
    """One row per key and file: its last row there as ``call`` and its ``copies``."""
    return rows.groupBy("chave_unica", F.col("file_name").alias("delivered")).agg(
        F.max(F.struct(*_PLACE, *TREATED_COLUMNS)).alias("call"), F.count("*").alias("copies")
    )


def _current(per_file: DataFrame) -> DataFrame:
    """One stored row per key from its rows per file; a file that comes twice counts once."""
    once = per_file.groupBy("chave_unica", "delivered").agg(F.max("call").alias("call"), F.max("copies").alias("copies"))
    latest = once.groupBy("chave_unica").agg(
        F.max("call").alias("call"),
        F.sort_array(F.collect_list(F.struct(F.col("delivered").alias("file_name"), "copies"))).alias("deliveries"),
    )
    return latest.select("call.*", "deliveries")


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("call_day", F.coalesce(F.col("data").cast("string"), F.lit(_NO_DAY))).select(*_STORED)


def merge_files(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Merge the calls of export files into ``table``.

    Of all rows with the same ``CallId`` and ``SeqNum`` the one stays whose line landed last
    (ties: greatest file name, then line number), whole: its NULLs are not filled. Rows
    that lack either number cannot be matched and all stay. The order of merges does not
    matter, and merging a file again changes nothing; a file's lines are taken to stay the
    same under its name. A merge that failed half-way is mended by running it again.

    Every stored row lists the files that had its key, so its size grows with the number of
    files, not of rows, in which one call attempt was delivered.
    """
    folder = run_folder(spark, "merge")
    records = lines_src.read_cdr_exports(lines, keep=("landed_at",))
    fresh = stage_parquet(spark, cleaning.treat_calls(records, keep=_PLACE), f"{folder}/fresh")
    matched, unmatched = fresh.where(_MATCHED), fresh.where(f"NOT ({_MATCHED})")
    stored = spark.table(table)
    # Days are few; those of stored rows that this merge may replace, and those of its own rows.
    hit = stored.where(_MATCHED).join(matched.select("chave_unica").distinct(), "chave_unica", "left_semi").select("call_day")
    again = stored.where(f"NOT ({_MATCHED})").join(unmatched.select("file_name").distinct(), "file_name", "left_semi").select("call_day")
    own = fresh.select(F.coalesce(F.col("data").cast("string"), F.lit(_NO_DAY)).alias("call_day"))
    days = [r.call_day for r in hit.unionByName(again).unionByName(own).distinct().collect()]
    kept = stored.where(F.col("call_day").isin(days))
    known = kept.where(_MATCHED).select(
        "chave_unica", F.struct(*_PLACE, *TREATED_COLUMNS).alias("call"), F.explode("deliveries").alias("d")
    ).select(
        "chave_unica", F.col("d.file_name").alias("delivered"),
        F.when(F.col("call.file_name") == F.col("d.file_name"), F.col("call")).alias("call"), "d.copies",
    )
    alone = F.array(F.struct("file_name", F.lit(1).cast("long").alias("copies")))
    merged = (
        _current(_per_file(matched).unionByName(known))
        .unionByName(unmatched.withColumn("deliveries", alone))
        .transform(_with_day)
        .unionByName(
            kept.where(f"NOT ({_MATCHED})").join(unmatched.select("file_name").distinct(), "file_name", "left_anti").select(*_STORED)
        )
    )
    # Written aside first, as the days to replace are read here too.
    result = stage_parquet(spark, merged, f"{folder}/merged")
    replace_partitions(result, table)
    left = {r.call_day for r in result.select("call_day").distinct().collect()}
    for day in set(days) - left:  # every call of such a day moved to another one
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (call_day = '{day}') "
            f"SELECT {', '.join(_STORED[:-1])} FROM {{rows}} WHERE false", rows=result,
        )


def current_calls(spark: SparkSession, table: str) -> DataFrame:
    """Current calls with the file of their row and ``copies``, the rows delivered for their key."""
    copies = F.aggregate("deliveries", F.lit(0).cast("long"), lambda n, d: n + d["copies"])
    return spark.table(table).select(*TREATED_COLUMNS, "file_name", copies.alias("copies"))


def restated_daily_kpis(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Each day's figures as known on every delivery date, by the rules of :func:`merge_files`.

    One row per delivery date (``as_of``) and day of calls known by then, changed or not. A call
    without a readable start counts on the null day. ``change_chamadas`` compares with the
    delivery date before.

    Nothing is merged again per date. A row counts from its delivery on until a later one
    replaces it, so it adds to one date's figures and is taken off at another's; running sums
    over the dates then give what was known. Only the list of delivery dates, as long as the
    calendar, reaches the driver.
    """
    rows = cleaning.treat_calls(lines_src.read_cdr_exports(lines, keep=("landed_at",)), keep=_PLACE)
    figures = ("atendida", "sla_15s")
    counted = rows.select("chave_unica", F.expr(_MATCHED).alias("matched"), F.to_date("landed_at").alias("as_of"), *_PLACE, "data", *figures)
    latest = (
        counted.where("matched").groupBy("chave_unica", "as_of")
        .agg(F.max(F.struct(*_PLACE, "data", *figures)).alias("call"))
        .withColumn("until", F.lead("as_of").over(Window.partitionBy("chave_unica").orderBy("as_of")))
        .select("as_of", "until", "call.data", *[f"call.{f}" for f in figures])
    )
    lasting = counted.where("NOT matched").select("as_of", F.lit(None).cast("date").alias("until"), "data", *figures)
    entry = lambda date, sign: F.struct(F.col(date).alias("as_of"), *[(F.lit(sign) * c).alias(n) for n, c in (
        ("total", F.lit(1)), ("atendidas", F.col("atendida")), ("sla_15_total", F.col("sla_15s")))])
    changes = (
        latest.unionByName(lasting)
        .select("data", F.explode(F.array(entry("as_of", 1), entry("until", -1))).alias("e"))
        .where("e.as_of IS NOT NULL")
        .groupBy("data", "e.as_of")
        .agg(*[F.sum(f"e.{n}").alias(n) for n in ("total", "atendidas", "sla_15_total")])
    )
    changes = stage_parquet(spark, changes, f"{run_folder(spark, 'restated')}/changes")
    dates = F.array(*[F.lit(r.as_of) for r in changes.select("as_of").distinct().collect()]).cast("array<date>")
    unchanged = changes.select("data").distinct().select(
        "data", F.explode(dates).alias("as_of"), *[F.lit(0).cast("long").alias(n) for n in ("total", "atendidas", "sla_15_total")]
    )
    by_date = Window.partitionBy("data").orderBy("as_of")
    known = lambda name: F.sum(name).over(by_date)
    return (
        changes.unionByName(unchanged)
        .groupBy("as_of", "data").agg(*[F.sum(n).alias(n) for n in ("total", "atendidas", "sla_15_total")])
        .select("as_of", "data", known("total").alias("total_chamadas"), known("atendidas").alias("atendidas"),
                known("sla_15_total").alias("sla_15_total"), F.col("total").alias("change_chamadas"))
        .where("total_chamadas > 0")
        .select("as_of", "data", "total_chamadas", "atendidas", "sla_15_total",
                F.try_divide("atendidas", "total_chamadas").alias("taxa_atendimento"),
                F.try_divide("sla_15_total", "atendidas").alias("sla_15_rate"), "change_chamadas")
    )
