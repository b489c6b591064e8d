"""Typing and loading the treated delimited export into a warehouse table.

Type inference reads every row in one aggregate pass (a handful of counters per column,
combined map-side) and collects one small row: the only driver-side data is the type map.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from callframe.functions import is_decimal_text, parse_strict_timestamp, parse_whole_bigint
from callframe.functions.parsing import DATE_OR_TIMESTAMP_PATTERN
from callframe.sources.delimited import sanitize_frame

# Name fragments that force a text column (identity and phone numbers keep leading zeros).
FORCED_TEXT_FRAGMENTS: tuple[str, ...] = ("CPF", "CNPJ", "EAN", "TELEFONE", "CEP", "DIALEDNUM")
MAX_INT64_TEXT = "9223372036854775807"

WAREHOUSE_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT64": LongType(),
    "FLOAT64": DoubleType(),
    "DATETIME": TimestampNTZType(),
    "DATE": DateType(),
}


def normalize_column_name(name: str) -> str:
    """Each run of characters other than letters, digits and '_' becomes '_'; outer '_'
    are removed; the rest is upper-cased (accents survive)."""
    return re.sub(r"\W+", "_", name).strip("_").upper()


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Warehouse names for ``columns``; raises ``ValueError`` naming any colliding columns."""
    names = [normalize_column_name(c) for c in columns]
    seen: dict[str, list[str]] = {}
    for src, dst in zip(columns, names):
        seen.setdefault(dst, []).append(src)
    clashes = {dst: srcs for dst, srcs in seen.items() if len(srcs) > 1}
    if clashes:
        detail = "; ".join(f"{dst} <- {', '.join(srcs)}" for dst, srcs in clashes.items())
        raise ValueError(f"column names collide after normalisation: {detail}")
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """``df`` with its columns renamed to warehouse names (collisions raise)."""
    return df.toDF(*normalized_names(df.columns))


def column_name_map(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position (1-based), source name and warehouse name."""
    names = normalized_names(df.columns)
    rows = [(i + 1, src, dst) for i, (src, dst) in enumerate(zip(df.columns, names))]
    return spark.createDataFrame(rows, "position int, source_name string, column_name string")


def _too_big(c: Column) -> Column:
    digits = F.regexp_extract(c, r"^[+-]?0*(\d*)", 1)
    n = F.length(digits)
    return (n > 19) | ((n == 19) & (digits > F.lit(MAX_INT64_TEXT)))


def _non_zero_fraction(c: Column) -> Column:
    return c.rlike(r"\.\d*[1-9]")


def infer_types(
    df: DataFrame, forced_text: Iterable[str] = FORCED_TEXT_FRAGMENTS, detect_dates: bool = False
) -> list[tuple[int, str, str]]:
    """Infer a warehouse type per column from all of its (null-normalised) text values.

    First matching rule: a name containing a forced-text fragment is STRING; no value is
    STRING; all decimal numbers is FLOAT64 when any has a non-zero fraction, else STRING
    when any magnitude exceeds int64, else INT64; all dates or timestamps is DATETIME;
    otherwise STRING. With ``detect_dates``, an all-date column whose values are all exactly
    midnight is DATE instead of DATETIME. Returns ``(position, column_name, inferred_type)``.

    One pass: cells are unpivoted to (column, value) and a handful of counters is kept per
    column, combined map-side; one row of counts per column reaches the driver.
    """
    cols = df.columns
    names = normalized_names(cols)
    # One (position, value) row per cell: a small generated aggregate over one value column
    # instead of a very wide one over every column.
    cells = df.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)]).unpivot(
        [], [f"c{i}" for i in range(len(cols))], "pos", "v"
    )
    v = F.col("v")
    present = v.isNotNull()
    decimal = is_decimal_text(v)
    parsed = parse_strict_timestamp(v, DATE_OR_TIMESTAMP_PATTERN)
    aggs = [
        F.count(v).alias("n"),
        F.count_if(present & ~decimal).alias("nd"),
        F.count_if(decimal & _non_zero_fraction(v)).alias("fr"),
        F.count_if(decimal & _too_big(v)).alias("bg"),
        F.count_if(present & parsed.isNull()).alias("ndt"),
    ]
    if detect_dates:
        midnight = parsed == F.to_timestamp_ntz(F.to_date(parsed))
        aggs.append(F.count_if(present & ~F.coalesce(midnight, F.lit(False))).alias("nm"))
    per_column = {r["pos"]: r.asDict() for r in cells.groupBy("pos").agg(*aggs).collect()}
    stats = {}
    for i in range(len(cols)):
        counts = per_column.get(f"c{i}", {})
        for key in ("n", "nd", "fr", "bg", "ndt", "nm"):
            stats[f"{key}{i}"] = counts.get(key, 0)
    fragments = tuple(forced_text)
    out = []
    for i, name in enumerate(names):
        if any(f in name for f in fragments) or stats[f"n{i}"] == 0:
            kind = "STRING"
        elif stats[f"nd{i}"] == 0:
            kind = "FLOAT64" if stats[f"fr{i}"] > 0 else ("STRING" if stats[f"bg{i}"] > 0 else "INT64")
        elif stats[f"ndt{i}"] == 0:
            kind = "DATE" if detect_dates and stats[f"nm{i}"] == 0 else "DATETIME"
        else:
            kind = "STRING"
        out.append((i + 1, name, kind))
    return out


def build_schema(types: Sequence[tuple[int, str, str]]) -> StructType:
    """Ordered, nullable warehouse schema from inferred ``(position, name, type)`` rows."""
    return StructType(
        [StructField(name, WAREHOUSE_TYPES.get(kind, StringType()), True) for _, name, kind in sorted(types)]
    )


def convert(c: Column, kind: str) -> Column:
    """Lenient conversion of text to a warehouse type; what does not convert is NULL."""
    text = c.cast("string")
    if kind == "INT64":
        return parse_whole_bigint(F.when(is_decimal_text(text), text))
    if kind == "FLOAT64":
        return F.when(is_decimal_text(text), text.try_cast("double"))
    if kind == "DATETIME":
        return parse_strict_timestamp(text, DATE_OR_TIMESTAMP_PATTERN)
    if kind == "DATE":
        return F.to_date(parse_strict_timestamp(text, DATE_OR_TIMESTAMP_PATTERN))
    return text


def apply_types(df: DataFrame, types: Sequence[tuple[int, str, str]]) -> DataFrame:
    """Rename columns to their warehouse names and convert each to its inferred type."""
    by_pos = {pos: (name, kind) for pos, name, kind in types}
    cols = []
    for i, c in enumerate(df.columns):
        name, kind = by_pos.get(i + 1, (normalize_column_name(c), "STRING"))
        cols.append(convert(F.col(c), kind).alias(name))
    return df.select(*cols)


def int64_violations(df: DataFrame, types: Sequence[tuple[int, str, str]]) -> int:
    """Values of INT64 columns that are fractional or out-of-range numbers (one pass)."""
    checks = []
    for pos, _, kind in types:
        if kind != "INT64":
            continue
        v = F.col(df.columns[pos - 1]).cast("string")
        decimal = is_decimal_text(v)
        checks.append(F.count_if(decimal & (_non_zero_fraction(v) | _too_big(v))))
    if not checks:
        return 0
    total = checks[0]
    for c in checks[1:]:
        total = total + c
    return int(df.agg(total.alias("bad")).first()["bad"] or 0)


def text_load_frame(df: DataFrame) -> DataFrame:
    """The all-text fallback: every value sanitised; a value left empty becomes NULL;
    columns renamed to their warehouse names."""
    names = normalized_names(df.columns)
    clean = sanitize_frame(df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]))
    return clean.select(*[F.nullif(F.col(c), F.lit("")).alias(n) for c, n in zip(df.columns, names)])


def append_table(df: DataFrame, table: str, batch: str | None = None) -> bool:
    """Append ``df`` to catalog table ``table``; an empty frame is skipped. True if written.

    With ``batch``, a folder of its own in the table's location, the rows replace those that
    an earlier run put there, so repeating an append doubles nothing. The table must read
    its subfolders (``recursiveFileLookup``).
    """
    if df.isEmpty():
        return False
    if batch is None:
        df.write.mode("append").saveAsTable(table)
    else:
        df.write.mode("overwrite").parquet(batch)
        df.sparkSession.catalog.refreshTable(table)
    return True
