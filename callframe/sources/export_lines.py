"""Dialer export files, one row per physical line: decoding, quarantine and file audit.

The input has the layout of the ``export_lines`` table: ``file_name``, ``line_no`` (1-based),
``raw`` (the line's bytes without terminator) and ``landed_at``. Decoding is per line and
narrow; the only per-file fact is whether the whole file is valid UTF-8, which comes from
a partial aggregate (one row per file) and never from shuffling lines by file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callframe.functions import CLEANING_NULL_TOKENS
from callframe.schema import EXPORT_FIELDS

FIELD_COUNT = len(EXPORT_FIELDS)
SEPARATOR = ";"
# With a ';' put before the line, every field is a ';' and either a closed quoted field or
# anything up to the next ';'. A stray quote thus stays within its own field.
QUOTED_FIELDS = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*+)'
BYTE_ORDER_MARK = "\ufeff"

REASON_INVALID_UTF8 = "INVALID_UTF8"
REASON_TOO_MANY_FIELDS = "TOO_MANY_FIELDS"


def valid_utf8(raw: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(raw.cast("string"))


def _line_text() -> Column:
    text = F.col("raw").cast("string")
    has_bom = (F.col("line_no") == 1) & text.startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substring(text, 2, 1 << 30)).otherwise(text)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Split each line into fields.

    Adds ``is_empty`` (nothing but an optional leading byte-order mark), ``n_fields`` and the
    13 export fields as text: an empty field is '', an absent trailing field is NULL, and a
    field enclosed in double quotes loses them (a doubled quote inside is one quote). The
    quote-aware split only runs on lines that contain a quote.
    """
    text = _line_text()
    has_quote = F.instr(text, '"') > 0
    parts = F.when(has_quote, F.regexp_extract_all(F.concat(F.lit(SEPARATOR), text), F.lit(QUOTED_FIELDS), F.lit(1))).otherwise(
        F.split(text, SEPARATOR, -1)
    )
    decoded = lines.select("*", text.alias("_text"), has_quote.alias("_quoted"), parts.alias("_parts"))
    fields = [
        F.when(F.col("_quoted"), _unquote(F.get("_parts", i))).otherwise(F.get("_parts", i)).alias(name)
        for i, name in enumerate(EXPORT_FIELDS)
    ]
    return decoded.select(
        *lines.columns,
        (F.octet_length("_text") == 0).alias("is_empty"),
        F.size("_parts").alias("n_fields"),
        *fields,
    )


def file_readability(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``readable`` (all its bytes are valid UTF-8)."""
    return lines.groupBy("file_name").agg(F.bool_and(valid_utf8(F.col("raw"))).alias("readable"))


def unreadable_files(lines: DataFrame) -> DataFrame:
    """``file_name`` of every file that is not valid UTF-8 throughout."""
    return file_readability(lines).filter(~F.col("readable")).select("file_name")


def records_of(decoded: DataFrame, unreadable: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records among decoded lines: not empty, at most 13 fields, and of a readable file.

    ``keep`` names further columns of the lines to carry along.
    """
    lines = decoded.filter(~F.col("is_empty") & (F.col("n_fields") <= FIELD_COUNT))
    return lines.join(unreadable, "file_name", "left_anti").select("file_name", "line_no", *keep, *EXPORT_FIELDS)


def read_cdr_exports(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records of export lines: file, line number and the 13 export fields as text.

    Files that are not valid UTF-8 are skipped whole; empty lines and lines with more than
    13 fields are skipped; everything else (a header-like line too) is a record, repeats
    included. Values are otherwise unchanged: no trimming, no null words.
    """
    return records_of(decode_lines(lines), unreadable_files(lines), keep)


def bad_lines_of(decoded: DataFrame, unreadable: DataFrame) -> DataFrame:
    """The decoded lines that :func:`records_of` leaves out, except empty ones, with the reason."""
    marked = decoded.filter(~F.col("is_empty")).join(unreadable.withColumn("_unreadable", F.lit(True)), "file_name", "left")
    whole_file = F.col("_unreadable").isNotNull()
    return marked.filter(whole_file | (F.col("n_fields") > FIELD_COUNT)).select(
        "file_name",
        "line_no",
        F.when(whole_file, F.lit(REASON_INVALID_UTF8)).otherwise(F.lit(REASON_TOO_MANY_FIELDS)).alias("reason"),
        F.when(~whole_file, F.col("n_fields")).cast("int").alias("n_fields"),
        "raw",
    )


def bad_line_quarantine(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are not turned into records, with the reason and the raw bytes.

    ``INVALID_UTF8`` for every non-empty line of an unreadable file (``n_fields`` NULL);
    ``TOO_MANY_FIELDS`` for a line of a readable file with more than 13 fields.
    """
    return bad_lines_of(decode_lines(lines), unreadable_files(lines))


def file_audit(lines: DataFrame, fail_when_none_readable: bool = True) -> DataFrame:
    """Per file: readable, lines, records, skipped (too long) lines and valid rows.

    A valid row is a record whose start time is not a null cell. Counts other than ``lines``
    are 0 for an unreadable file. One aggregate pass, no join. When
    ``fail_when_none_readable``, evaluating the result raises if no file is readable (the
    check runs over the per-file rows only).
    """
    return audit_of(decode_lines(lines), fail_when_none_readable).drop("landed_at")


def audit_of(decoded: DataFrame, fail_when_none_readable: bool = True) -> DataFrame:
    """:func:`file_audit` of lines that are decoded already; adds ``landed_at`` of each file."""
    record = ~F.col("is_empty") & (F.col("n_fields") <= FIELD_COUNT)
    too_long = ~F.col("is_empty") & (F.col("n_fields") > FIELD_COUNT)
    start_ok = F.col("CallStartDt").isNotNull() & ~F.col("CallStartDt").isin(list(CLEANING_NULL_TOKENS))
    per_file = decoded.groupBy("file_name").agg(
        F.bool_and(valid_utf8(F.col("raw"))).alias("readable"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(record).alias("_records"),
        F.count_if(too_long).alias("_skipped"),
        F.count_if(record & start_ok).alias("_valid"),
        F.min("landed_at").alias("landed_at"),
    )
    readable = F.col("readable")
    zero = F.lit(0).cast("bigint")
    audit = per_file.select(
        "file_name",
        readable,
        "lines",
        F.when(readable, F.col("_records")).otherwise(zero).alias("records"),
        F.when(readable, F.col("_skipped")).otherwise(zero).alias("skipped_lines"),
        F.when(readable, F.col("_valid")).otherwise(zero).alias("valid_rows"),
        "landed_at",
    )
    if not fail_when_none_readable:
        return audit
    any_readable = F.max(readable.cast("int")).over(Window.partitionBy())
    guard = F.when(any_readable == 1, F.lit(True)).otherwise(
        F.raise_error(F.lit("no export file could be read: every file is invalid UTF-8"))
    )
    return audit.withColumn("_guard", guard).filter(F.col("_guard")).drop("_guard")


def read_export_files(
    spark: SparkSession, folder: str, glob: str = "*.csv", recursive: bool = True
) -> DataFrame:
    """Read a folder of export files into the export-lines layout (one row per line).

    Each file is read whole (hourly exports are small) and split on LF; a trailing CR is
    removed and the empty piece after a final terminator is dropped. Splitting goes through
    ISO-8859-1, which maps every byte to one character and back, so ``raw`` keeps the exact
    bytes even for a file that is not valid UTF-8. ``landed_at`` is the file's modification
    time. With ``recursive``, files in subfolders (one per dialer, say) are read too.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", recursive)
        .load(folder)
        .select(
            F.col("path").alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            F.split(F.decode(F.col("content"), "ISO-8859-1"), "\n", -1).alias("_lines"),
        )
    )
    exploded = files.select(
        "file_name",
        "landed_at",
        F.size("_lines").alias("_n"),
        F.posexplode("_lines").alias("_pos", "_line"),
    )
    last_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("_line") == "")
    line = F.regexp_replace(F.col("_line"), "\r$", "")
    return exploded.filter(~last_empty).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.encode(line, "ISO-8859-1").alias("raw"),
        "landed_at",
    )
