"""Ingest export files as they land, each file treated once, with restart after a stop.

The source is a folder where each landed export file arrives as Parquet in the
export-lines layout (one or more whole files per part). Structured Streaming lists new
parts in arrival order and records each micro-batch's parts in its checkpoint before
processing them; ``foreachBatch`` then treats the batch and writes its rows and its file
log under ``batch_id=<n>`` with dynamic partition overwrite. A batch replayed after a
failure therefore replaces its own output instead of appending it twice: every file is
processed exactly once in the final tables.

A batch's log is written last and makes the batch count: readers that know the log leave out
rows of a batch without one, so a file's rows and its log entry appear together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callframe.operators import cleaning
from callframe.schema import EXPORT_LINES_SCHEMA, TREATED_COLUMNS, TREATED_SCHEMA
from callframe.sources import export_lines as lines_src


def _write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    (
        frame.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def process_export_batch(
    batch: DataFrame, batch_id: int, table_path: str, log_path: str, quarantine_path: str | None = None
) -> None:
    """Treat one micro-batch of export lines; write its calls, its per-file log and (when
    ``quarantine_path`` is given) its unreadable lines."""
    decoded = lines_src.decode_lines(batch).persist()
    try:
        audit = lines_src.audit_of(decoded, fail_when_none_readable=False)
        unreadable = audit.filter(~F.col("readable")).select("file_name")
        log = audit.select(
            "file_name", "landed_at", "readable", "lines", "records", "skipped_lines",
            F.col("valid_rows").alias("rows_appended"),
        )
        calls = cleaning.treat_calls(lines_src.records_of(decoded, unreadable), keep=("file_name",))
        _write_batch(calls, table_path, batch_id)
        if quarantine_path is not None:
            _write_batch(lines_src.bad_lines_of(decoded, unreadable), quarantine_path, batch_id)
        _write_batch(log, log_path, batch_id)
    finally:
        decoded.unpersist()


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    log_path: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    quarantine_path: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream over ``landing_dir``.

    ``available_now`` processes what has landed and stops (a scheduled run); otherwise the
    query keeps running and picks new files up as they land. Restarting with the same
    ``checkpoint`` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(EXPORT_LINES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)
    writer = (
        lines.writeStream
        .foreachBatch(lambda df, bid: process_export_batch(df, bid, table_path, log_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per ingested file: ``file_name``, ``landed_at``, ``readable``, ``lines``,
    ``records`` and ``rows_appended``.

    A file whose lines came in several batches has one row, with its parts added up. If any
    part is not valid UTF-8 the file is unreadable and gives no records.
    """
    readable = F.bool_and("readable")
    total = lambda c: F.when(readable, F.sum(c)).otherwise(F.lit(0)).alias(c)
    return spark.read.parquet(log_path).groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), readable.alias("readable"), F.sum("lines").alias("lines"),
        total("records"), total("rows_appended"),
    )


def ingested_calls(spark: SparkSession, table_path: str, log_path: str | None = None) -> DataFrame:
    """All ingested treated calls with their ``file_name``.

    With ``log_path``, only batches that have been logged count, and a file whose lines came
    in several batches is judged whole: when one of its parts is not valid UTF-8, its rows
    from other batches are left out too.
    """
    calls = spark.read.schema(f"{TREATED_SCHEMA}, file_name string, batch_id int").parquet(table_path)
    if log_path is not None:
        log = spark.read.parquet(log_path)
        calls = calls.join(log.select("batch_id").distinct(), "batch_id", "left_semi").join(
            log.filter(~F.col("readable")).select("file_name"), "file_name", "left_anti"
        )
    return calls.select(*TREATED_COLUMNS, "file_name")
