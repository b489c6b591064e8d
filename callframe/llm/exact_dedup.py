"""Exact deduplication in two passes around a counting Bloom filter.

Pass one sets a few bits per text hash and keeps, for each bit, whether two or more rows
hit it. Pass two looks every row up: a text whose bits are not all hit twice is certainly
unique and goes straight through, only the others shuffle and are compared by digest. The
filter has a fixed largest size; a fuller filter lets more unique rows shuffle and changes
no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callframe.llm.tables import BLANKS, with_results, written

#: Bits in one block of the filter; all probes of a text fall into one block.
BLOCK_BITS = 1 << 13
PROBES = 3
BITS_PER_ROW = 16
#: Largest filter: 2**14 blocks of 1 KiB, 16 MiB in all.
MAX_BLOCKS = 1 << 14
#: Shares into which copies with one id are dealt.
SHARES = 1 << 10


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with each blank run as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ").cast("binary"), 256)


def _probes(digest: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(BLOCK_BITS)).cast("int") for k in range(1, PROBES + 1)]


def _count_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block, the bits hit once or more and the bits hit twice or more."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        if "once" in batch:  # already bitmaps, of several tasks
            for block, one, two in zip(batch["block"], batch["once"], batch["twice"]):
                one, two = np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
                seen = once.get(block)
                if seen is None:
                    once[block], twice[block] = one, two
                else:
                    once[block], twice[block] = seen | one, twice[block] | two | (seen & one)
            continue
        probes = [batch[f"p{k}"].to_numpy() for k in range(PROBES)]
        slots = np.concatenate([batch["block"].to_numpy().astype(np.int64) * BLOCK_BITS + p for p in probes])
        slots, counts = np.unique(slots, return_counts=True)
        cuts = np.flatnonzero(np.diff(slots // BLOCK_BITS, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(slots)]):
            block, bits = int(slots[a] // BLOCK_BITS), np.zeros((2, BLOCK_BITS), bool)
            bits[0, slots[a:b] % BLOCK_BITS] = True
            bits[1, slots[a:b] % BLOCK_BITS] = counts[a:b] > 1
            one, two = np.packbits(bits, axis=1, bitorder="little")
            seen = once.get(block)
            once[block] = one if seen is None else seen | one
            twice[block] = two if seen is None else twice[block] | two | (seen & one)
    if once:
        yield pd.DataFrame(
            {"block": list(once), "once": [x.tobytes() for x in once.values()], "twice": [x.tobytes() for x in twice.values()]}
        )


def repeated_bits(digests: DataFrame, blocks: int) -> DataFrame:
    """The filter of possibly repeated digests: (``block``, ``twice``: bits as array of long)."""
    schema = "block int, once binary, twice binary"
    hashed = digests.select(
        F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int").alias("block"),
        *[p.alias(f"p{k}") for k, p in enumerate(_probes(F.col("digest")))],
    )
    merged = hashed.mapInPandas(_count_bits, schema).repartition("block").mapInPandas(_count_bits, schema)
    return merged.select("block", F.col("twice").alias("bits"))


def _with_maybe(df: DataFrame, digest: str, bits: DataFrame, blocks: int) -> DataFrame:
    """Add ``_maybe``: whether the filter holds the digest as possibly repeated."""
    byte = lambda p: F.conv(F.hex(F.substring("_bits", F.shiftright(p, 3) + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.lit(True)
    for p in _probes(F.col(digest)):
        hit = hit & (F.getbit(byte(p), p.bitwiseAND(F.lit(7))) == 1)
    return (
        df.withColumn("_block", F.pmod(F.xxhash64(digest), F.lit(blocks)).cast("int"))
        .join(bits.select(F.col("block").alias("_block"), F.col("bits").alias("_bits")), "_block", "left")
        .withColumn("_maybe", F.coalesce(hit, F.lit(False)))
        .drop("_block", "_bits")
    )


def _one_first(rows: DataFrame) -> DataFrame:
    """Leave ``_first`` true for one row per digest, where several rows share the smallest id.

    Rows are dealt into SHARES per digest, and the first of each share then meet, so no task
    gets all copies of one text.
    """
    number = lambda share: F.row_number().over(Window.partitionBy("text_sha256", "_first", share).orderBy(share))
    return (
        rows.withColumn("_share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(SHARES)))
        .withColumn("_final", F.when(F.col("_first") & (number("_share") == 1), -1).otherwise(F.col("_share")))
        .withColumn("_number", number("_final"))
        .withColumn("_first", F.col("_first") & (F.col("_final") == -1) & (F.col("_number") == 1))
        .drop("_share", "_final", "_number")
    )


def mark_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are equal when they agree after each blank run becomes one space; a null text is
    an empty one. Of equal texts the smallest ``doc_id`` stays (a row without an id only if
    all are without). Of rows repeated with that id one stays. Input columns named like a
    result are replaced. An empty table gives an empty result.
    """
    step = with_results(docs, text_sha256=text_digest(F.col(text)))
    digests = written(step.select(F.col("text_sha256").alias("digest"), "doc_id"), "exact-dedup-digests")
    rows = digests.count()  # from the files' footers
    blocks = 1
    while blocks < MAX_BLOCKS and blocks * BLOCK_BITS < rows * BITS_PER_ROW:
        blocks *= 2
    # At most MAX_BLOCKS rows of 1 KiB, whatever the input.
    bits = F.broadcast(repeated_bits(digests, blocks))
    step = _with_maybe(step, "text_sha256", bits, blocks)
    unique = with_results(
        step.where("NOT _maybe"), keep_id=F.col("doc_id"), group_size=F.lit(1).cast("long"), kept=F.lit(True)
    ).drop("_maybe")
    maybe = step.where("_maybe").drop("_maybe")
    # One row per digest; its copies join it, and a hot digest's copies can be split over tasks.
    groups = written(
        _with_maybe(digests, "digest", bits, blocks).where("_maybe")
        .groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
        .groupBy(F.col("digest").alias("text_sha256"))
        .agg(F.min("doc_id").alias("_keep"), F.sum("n").alias("_size"), F.max("n").alias("_same_id")),
        "exact-dedup-groups",
    )
    joined = maybe.join(groups.drop("_same_id"), "text_sha256").withColumn("_first", F.col("doc_id").eqNullSafe(F.col("_keep")))
    if not groups.where("_same_id > 1").isEmpty():
        joined = _one_first(joined)
    joined = with_results(joined, keep_id=F.col("_keep"), group_size=F.col("_size"), kept=F.col("_first")).drop("_keep", "_size", "_first")
    return unique.unionByName(joined)
