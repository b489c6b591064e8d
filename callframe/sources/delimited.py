"""Delimited-file sinks and sources of the treatment and load jobs, and Parquet staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.functions import sanitize_text

# Timestamps in written files: date, space, time and microseconds.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
STAGE_ROWS_PER_FILE = 500_000


def write_treated_csv(calls: DataFrame, path: str) -> None:
    """Write treated calls as comma-separated text with a header (a folder of part files).

    Values are written as they are: no trimming of white space, standard double-quote
    escaping, timestamps as ``yyyy-MM-dd HH:mm:ss.ffffff``.
    """
    (
        calls.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a delimited file with a header as text columns (the loader's input).

    Every column stays a string; typing is the loader's job. A missing path is an error.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )


def sanitize_frame(df: DataFrame) -> DataFrame:
    """Apply :func:`callframe.functions.sanitize_text` to every string column."""
    types = dict(df.dtypes)
    return df.select(
        *[sanitize_text(F.col(c)).alias(c) if types[c] == "string" else F.col(c) for c in df.columns]
    )


def write_safe_csv(df: DataFrame, path: str) -> None:
    """Write text columns sanitised for a quoted load: every field quoted, LF line ends.

    Each file starts with a header line. A NULL or empty value is ``""`` and a backslash is
    doubled, so backslash is the escape character when reading.
    """
    (
        sanitize_frame(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", "\\")
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of delimited files as they are, one ``line`` column, without the header lines."""
    # A separator that sanitised text cannot hold makes each line a single field.
    return (
        spark.read.schema("line string")
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("lineSep", "\n")
        .csv(path)
    )


def stage_parquet(
    spark: SparkSession, df: DataFrame, path: str, rows_per_file: int = STAGE_ROWS_PER_FILE
) -> DataFrame:
    """Write ``df`` as Snappy Parquet parts of at most ``rows_per_file`` rows and read it back.

    Staging cuts the lineage (a lost executor re-reads the parts instead of recomputing the
    upstream plan) and lets several outputs share one computation.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", "snappy")
        .parquet(path)
    )
    return spark.read.parquet(path)
