"""Shared column helpers and written intermediate tables for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.session import run_folder

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: maximal runs of non-blank characters; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def word_count(text: Column) -> Column:
    """How many words a text has, counted without building them; 0 for a null text."""
    body = F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    # Each word, with the blanks before it, becomes one letter.
    return F.length(F.regexp_replace(body, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "w"))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs one task and nothing upstream runs twice.
    """
    spark: SparkSession = df.sparkSession
    folder = run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 23, rows: int = 4096) -> Iterator[None]:
    """Hand tasks' Python functions about ``size`` bytes at a time while the block runs.

    Both the executor and its Python worker hold a whole batch, by default up to 64 MiB.
    Parquet files are decoded ``rows`` rows at a time; of very long rows, the usual 4,096
    would be a whole file.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(size),
        "spark.sql.parquet.columnarReaderBatchSize": str(rows),
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def with_results(df: DataFrame, **columns: Column) -> DataFrame:
    """Add result columns; an input column of the same name (in any case) gives way."""
    taken = {c.lower() for c in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(n) for n, c in columns.items()])


#: Bits of the filter in :func:`with_possible`: 16 MiB in all, whatever the input.
FILTER_BITS = 1 << 27


def with_possible(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Add ``_possible``: whether ``key`` may be among those of ``wanted``, without a shuffle.

    It is true for every row that has a match, and for a few others.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = (
        wanted.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    )
    place = F.bitmap_bit_position("_slot").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (
        df.withColumn("_slot", slot).withColumn("_bucket", F.bitmap_bucket_number("_slot"))
        .join(F.broadcast(bits), "_bucket", "left")
        .withColumn("_possible", F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1, F.lit(False)))
        .drop("_slot", "_bucket", "_bits")
    )


def possible_matches(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be among those of ``wanted``, without a shuffle.

    A row that has a match always stays. A few others stay too, so an exact join follows;
    it then shuffles little more than the rows it returns.
    """
    return with_possible(df, key, wanted).where("_possible").drop("_possible")


def without_matches(df: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among those of ``unwanted``; null keys match each other.

    Only rows that may have a match are shuffled. ``unwanted`` is read three times.
    """
    step = with_possible(df, key, unwanted)
    keys = unwanted.select(F.col(key).alias("_unwanted"))
    checked = step.where("_possible").join(keys, F.col(key).eqNullSafe(F.col("_unwanted")), "left_anti")
    return step.where("NOT _possible").unionByName(checked).drop("_possible")


#: Largest bitmap that :func:`key_filter` sends to every task, in bits: 32 MiB.
MOST_BITS = 1 << 28


class KeyFilter:
    """Tells tasks which 64-bit keys may be in a set: all that are, and a few others."""

    def __init__(self, bitmap=None):
        self.bitmap = bitmap

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if self.bitmap is None:
            return np.ones(len(keys), bool)
        bitmap = np.frombuffer(self.bitmap.value, np.uint8)
        low = keys.view(np.int64) & (len(bitmap) * 8 - 1)
        found = np.flatnonzero(bitmap[low >> 3] >> (low & 7).astype(np.uint8) & 1)
        high = keys[found].view(np.int64) >> 32 & (len(bitmap) * 8 - 1)
        passed = np.zeros(len(keys), bool)
        passed[found] = bitmap[high >> 3] >> (high & 7).astype(np.uint8) & 1 > 0
        return passed


def key_filter(keys: DataFrame, most_bits: int = MOST_BITS) -> KeyFilter:
    """A filter for the well-mixed keys in the ``key`` column, which is read twice.

    Each key sets two bits, by its lower and its upper half.

    The bitmap grows with the keys. If they need more than ``most_bits``, every key passes:
    results are then the same, as an exact comparison follows, and only more rows shuffle.
    """
    bits = 1 << max(15, (16 * keys.count()).bit_length())
    if bits > most_bits:
        return KeyFilter()
    halves = F.explode(F.array("key", F.shiftright("key", 32))).alias("half")
    slot = F.col("half").bitwiseAND(F.lit(bits - 1))
    parts = keys.select(halves).groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    )
    bitmap = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(bitmap.tobytes()))
