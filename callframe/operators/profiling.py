"""Sampling and column profiling of raw (text) call attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callframe.functions import is_number_text, parse_strict_timestamp, round_half_even
from callframe.operators.pieces import MOST_PIECES, in_pieces, slot

SAMPLE_SIZE = 10_000
SAMPLE_SEED = 42
DATETIME_SHARE = 0.8
EXAMPLES = 3
EXAMPLE_WIDTH = 30
EXAMPLE_SEPARATOR = " | "
_EXAMPLE_CANDIDATES = 5


def _row_rank(df: DataFrame, seed: int) -> Column:
    """A 63-bit non-negative hash of the whole row and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), 1)


def sample_rows(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, fixed by ``seed``.

    Rows are ranked by a seeded 63-bit hash of their content (ties broken by the content
    itself) and the ``n`` lowest ranks are kept: a uniform sample that depends neither on
    the partitioning nor on row order. One aggregate pass first counts rows per bit length
    of the rank (at most 64 groups); the smallest power of two that still has ``n`` ranks
    below it becomes a filter, so the final top-``n`` sorts about ``n`` to ``2n``
    candidates instead of ``n`` per partition.
    """
    rank = _row_rank(df, seed)
    bit_length = F.when(rank == 0, F.lit(0)).otherwise(F.length(F.bin(rank)))
    histogram = {r["bits"]: r["count"] for r in df.select(bit_length.alias("bits")).groupBy("bits").count().collect()}
    if sum(histogram.values()) <= n:
        return df
    below, threshold_bits = 0, 63
    for bits in range(0, 64):
        below += histogram.get(bits, 0)
        if below >= n:
            threshold_bits = bits
            break
    ranked = df.select("*", rank.alias("_rank"))
    if threshold_bits < 63:
        ranked = ranked.filter(F.col("_rank") < F.lit(1 << threshold_bits))
    return ranked.orderBy("_rank", *df.columns).limit(n).drop("_rank")


def _examples(value: Column) -> list[Column]:
    present = value.isNotNull()
    return [
        F.min_by(value, F.when(present, F.xxhash64(F.lit(k), value))) for k in range(_EXAMPLE_CANDIDATES)
    ]


def detect_kind(filled: Column, numeric: Column, dates: Column) -> Column:
    """Kind of a text column from its counts: ``numeric`` when every non-NULL value is a
    number, else ``datetime`` when more than 80% parse as timestamps, else ``string`` (also
    when the column has no value)."""
    return (
        F.when(filled == 0, F.lit("string"))
        .when(numeric == filled, F.lit("numeric"))
        .when(dates > filled * F.lit(DATETIME_SHARE), F.lit("datetime"))
        .otherwise(F.lit("string"))
    )


def _value_counts(texts: DataFrame) -> DataFrame:
    """How often each value stands in each column: ``coluna``, ``v`` and ``n``.

    Most times and numbers differ, so there are nearly as many values as cells. Many rows are
    first counted piece by piece, so that a frequent value is few rows; the values are then
    dealt into as many parts as possible, whatever the session's number of shuffle partitions.
    """
    dealt = in_pieces(texts)
    count = F.count(F.lit(1)).alias("n")
    if dealt is texts:
        return texts.unpivot([], texts.columns, "coluna", "v").groupBy("coluna", "v").agg(count)
    # Numbers stand for column names meanwhile, as a task holds one with every value.
    names = F.array(*[F.lit(c) for c in texts.columns])
    cells = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("v")) for i, c in enumerate(texts.columns)])
    counted = (
        dealt.select(slot(texts.columns).alias("_slot"), cells.alias("_cells"))
        .select("_slot", F.inline("_cells")).groupBy("_slot", "at", "v").agg(count)
        .repartition(MOST_PIECES, "at", "v").groupBy("at", "v").agg(F.sum("n").alias("n"))
    )
    return counted.select(F.get(names, "at").alias("coluna"), "v", "n")


def column_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile text columns: detected kind, distinct values, NULLs, fill share, examples.

    ``rows`` already has NULL for missing cells. Two aggregation levels: (column, value)
    first - map-side combining collapses repeated values, and the type tests then run once
    per distinct value - then per column. ``tipo_detectado`` is ``numeric`` when every
    non-NULL value is a number, else ``datetime`` when more than 80% parse as timestamps,
    else ``string`` (also for an all-NULL column).
    """
    cols = list(columns)
    texts = rows.select(*[F.col(c).cast("string") for c in cols])
    # One weightless NULL per column, so that an empty input has its columns listed too.
    listed = rows.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("coluna"), F.lit(None).cast("string").alias("v"), F.lit(0).cast("bigint").alias("n")
    )
    per_value = _value_counts(texts).unionByName(listed)
    v, n = F.col("v"), F.col("n")
    # The example picks keep a string in their aggregation buffer, so this level is a
    # sort-based aggregate; its partial step runs inside each map task and leaves at most
    # one row per column per task, so no task ever sees a whole column.
    per_column = per_value.groupBy("coluna").agg(
        F.sum(n).alias("_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("valores_nulos"),
        F.count(v).alias("valores_unicos"),
        F.coalesce(F.sum(F.when(is_number_text(v), n)), F.lit(0)).alias("_numeric"),
        F.coalesce(F.sum(F.when(parse_strict_timestamp(v).isNotNull(), n)), F.lit(0)).alias("_dates"),
        F.array(*_examples(v)).alias("_candidates"),
    )
    filled = F.col("_rows") - F.col("valores_nulos")
    kind = detect_kind(filled, F.col("_numeric"), F.col("_dates"))
    picked = F.slice(F.array_distinct(F.filter("_candidates", lambda x: x.isNotNull())), 1, EXAMPLES)
    examples = F.array_join(F.transform(picked, lambda x: F.substring(x, 1, EXAMPLE_WIDTH)), EXAMPLE_SEPARATOR)
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("coluna"))
    return (
        per_column.select(
            "coluna",
            kind.alias("tipo_detectado"),
            "valores_unicos",
            "valores_nulos",
            filled.alias("valores_preenchidos"),
            round_half_even(F.try_divide(filled * F.lit(100.0), F.col("_rows")), 2).alias(
                "perc_preenchimento"
            ),
            examples.alias("exemplos"),
            order.alias("_order"),
        )
        .orderBy("_order")
        .drop("_order")
    )
