"""Cleaning and enrichment of raw call attempts.

Every step is a projection or a filter, so the whole treatment is one narrow, code-generated
stage: Catalyst prunes the columns a downstream aggregate does not need and pushes the
start-time filter into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callframe.functions import (
    CLEANING_NULL_TOKENS,
    null_cells,
    parse_strict_timestamp,
    parse_whole_bigint,
    strip_ws,
)
from callframe.schema import (
    CALLID_PLACEHOLDER,
    DISPOSITION_DEFAULT,
    DURATIONS,
    EXPORT_FIELDS,
    GROUP_DEFAULT,
    ID_FIELDS,
    SEQNUM_PLACEHOLDER,
    TIMESTAMP_FIELDS,
    TREATED_COLUMNS,
)

SLA_LIMITS: tuple[int, int] = (15, 30)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of batches with the same columns (matched by name); duplicates are kept."""
    if not batches:
        raise ValueError("no batch to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def drop_empty_rows(df: DataFrame, columns: Sequence[str] = EXPORT_FIELDS) -> DataFrame:
    """Drop rows in which every one of ``columns`` is NULL."""
    return df.dropna(how="all", subset=list(columns))


def normalize_nulls(
    df: DataFrame,
    columns: Iterable[str] = EXPORT_FIELDS,
    tokens: Iterable[str] = CLEANING_NULL_TOKENS,
) -> DataFrame:
    """Turn whole-cell null tokens of ``columns`` into NULL, in one projection."""
    return null_cells(df, columns, tokens)


def require_start(df: DataFrame, tokens: Iterable[str] = CLEANING_NULL_TOKENS) -> DataFrame:
    """Keep rows whose ``CallStartDt`` text is present (not NULL and not a null token).

    Written as ``IS NOT NULL AND NOT IN (...)`` on the column itself so that the filter
    reaches the Parquet reader; it gives the same rows before or after null normalisation.
    """
    start = F.col("CallStartDt")
    return df.filter(start.isNotNull() & ~start.isin(list(tokens)))


def parse_timestamps(
    df: DataFrame, columns: Iterable[str] = TIMESTAMP_FIELDS, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the call milestones as ``timestamp_ntz``; a value of any other shape is NULL.

    ``formats`` lists further shapes to accept, such as ``dd/MM/yyyy HH:mm``.
    """
    wanted = set(columns)
    return df.select(
        *[parse_strict_timestamp(F.col(c), formats=formats).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def parse_ids(df: DataFrame, columns: Iterable[str] = ID_FIELDS) -> DataFrame:
    """Parse ``SeqNum`` and ``CallId`` as whole bigints; anything else is NULL."""
    wanted = set(columns)
    return df.select(
        *[parse_whole_bigint(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Exact fractional seconds from ``start`` to ``end`` (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def call_durations(df: DataFrame) -> DataFrame:
    """Add ring, talk, total and wrap seconds; a negative (illogical) duration is NULL."""
    cols = []
    for name, (start, end) in DURATIONS.items():
        d = seconds_between(F.col(start), F.col(end))
        cols.append(F.when(d >= 0, d).alias(name))
    return df.select("*", *cols)


def answered_flag(df: DataFrame) -> DataFrame:
    """``atendida`` is 1 when ``AnswerDt`` parsed, else 0."""
    return df.withColumn("atendida", F.col("AnswerDt").isNotNull().cast("int"))


def sla_flags(df: DataFrame, limits: Sequence[int] = SLA_LIMITS) -> DataFrame:
    """``sla_<n>s`` is 1 when the call was answered with a valid ring time of at most n seconds."""
    answered = F.col("atendida") == 1
    ring = F.col("ring_time_sec")
    return df.select(
        "*",
        *[
            F.when(answered & (ring <= F.lit(float(n))), 1).otherwise(0).alias(f"sla_{n}s")
            for n in limits
        ],
    )


def time_buckets(df: DataFrame) -> DataFrame:
    """Hour of day and date of the call start (NULL when the start did not parse)."""
    start = F.col("CallStartDt")
    return df.withColumns({"hora": F.hour(start), "data": F.to_date(start)})


def default_label(col: Column, default: str) -> Column:
    """Strip outer white space; NULL or blank becomes ``default``; case is kept."""
    return F.coalesce(F.nullif(strip_ws(col), F.lit("")), F.lit(default))


def default_labels(df: DataFrame) -> DataFrame:
    """Apply :func:`default_label` to the resource group and the disposition."""
    return df.withColumns(
        {
            "ResourceGroupDesc": default_label(F.col("ResourceGroupDesc"), GROUP_DEFAULT),
            "Disposition_Desc": default_label(F.col("Disposition_Desc"), DISPOSITION_DEFAULT),
        }
    )


def composite_key(df: DataFrame) -> DataFrame:
    """Add ``chave_unica`` = ``<CallId>_<SeqNum>`` with placeholders for missing parts."""
    key = F.concat(
        F.coalesce(F.col("CallId").cast("string"), F.lit(CALLID_PLACEHOLDER)),
        F.lit("_"),
        F.coalesce(F.col("SeqNum").cast("string"), F.lit(SEQNUM_PLACEHOLDER)),
    )
    return df.withColumn("chave_unica", key)


def treat_calls(raw: DataFrame, keep: Sequence[str] = (), formats: Sequence[str] = ()) -> DataFrame:
    """Clean, type and enrich raw call attempts (13 text fields) into treated calls.

    ``keep`` names extra input columns (such as the source file) carried after the 23
    treated columns; ``formats`` further timestamp formats to accept. Rows whose start is a null cell are dropped; repeats are kept.
    """
    passthrough = [c for c in keep if c in raw.columns]
    df = raw.select(*EXPORT_FIELDS, *passthrough)
    return (
        df.transform(require_start)
        .transform(normalize_nulls)
        .transform(parse_timestamps, formats=formats)
        .transform(parse_ids)
        .transform(call_durations)
        .transform(answered_flag)
        .transform(sla_flags)
        .transform(time_buckets)
        .transform(default_labels)
        .transform(composite_key)
        .select(*TREATED_COLUMNS, *passthrough)
    )


#: Other ways in which dialers write a time; a fraction of a second is optional.
OTHER_TIME_FORMATS: tuple[str, ...] = ("dd/MM/yyyy HH:mm:ss[.SSSSSSSSS]",)


def repair_call_starts(raw: DataFrame, formats: Sequence[str] = OTHER_TIME_FORMATS) -> DataFrame:
    """Attempts whose start is not in the usual format, read by further ``formats``.

    One row per such attempt, repeats kept, with its text in ``start_text``. A start that no
    format fits, or a date that does not exist, stays NULL. Other milestones are read the
    same way, so the duration is that of the repaired times.
    """
    unread = raw.where(parse_strict_timestamp(F.col("CallStartDt")).isNull())
    rows = treat_calls(unread.withColumn("start_text", F.col("CallStartDt")), keep=("src_file", "start_text"), formats=formats)
    return rows.select("chave_unica", "src_file", "start_text", "CallStartDt", "hora", "data", "call_duration_sec")
