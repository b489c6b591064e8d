"""Find passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the last 32 bytes decides where chunks end, so an insertion moves
only the chunks around it. Spans of whole chunks, just long enough to count as a passage, are
compared by digest: every occurrence but the first is a repeat, and repeats that overlap join.
So phrases that are common one by one make no passage unless they follow each other elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callframe.llm.wordhash import TextGroup, span_hashes, text_groups

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
#: One position in 2**CUT_BITS can end a chunk, if none of the APART bytes before it can.
CUT_BITS = 4
APART = 11


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Whether a chunk may end after each byte; depends on the last 43 bytes only."""
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # doubling: 2, 4, ... 32 bytes
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    can = rolled >> np.uint32(32 - CUT_BITS) == 0
    can[:-1] &= data[1:] & 0xC0 != 0x80  # never inside a character
    seen = np.cumsum(can)
    before = np.zeros_like(seen)
    before[APART + 1 :] = seen[: -APART - 1]
    return can & (seen - can == before)


def _spans(group: TextGroup, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest, text number, first and last character (exclusive) of every span."""
    ends = np.zeros(len(group.data), bool)
    for a, b in zip(group.offsets[:-1], group.offsets[1:]):
        if b > a:
            ends[a:b] = chunk_ends(group.data[a:b])
            ends[b - 1] = True
    stops = np.flatnonzero(ends) + 1
    starts = np.append(0, stops[:-1])
    text = np.searchsorted(group.offsets, starts, "right") - 1
    chars = np.append(0, np.cumsum(group.data & 0xC0 != 0x80))
    opens, closes, n = chars[starts], chars[stops], len(starts)
    # The shortest span from each chunk on, and the shortest one up to each chunk: together
    # they cover every long enough run of chunks to its ends.
    first = np.append(np.arange(n), np.searchsorted(opens, closes - least, "right") - 1)
    last = np.append(np.searchsorted(closes, opens + least), np.arange(n))
    inside = (first >= 0) & (last < n)
    first, last = first[inside], last[inside]
    same = text[first] == text[last]
    first, last = np.divmod(np.unique(first[same] * n + last[same]), n)
    digests = span_hashes(group.data, starts[first], stops[last])
    before = chars[group.offsets[text[first]]]
    return digests, text[first], opens[first] - before, closes[last] - before


def text_spans(docs: DataFrame, text: str, least: int) -> DataFrame:
    """Spans of all texts: ``digest``, ``doc_id``, ``start`` and ``end`` in characters."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(1)):
                if len(group.data):
                    digests, row, start, end = _spans(group, least)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digests.view(np.int64)), batch.column(0).take(pa.array(row + group.first)),
                         pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                        ["digest", "doc_id", "start", "end"],
                    )

    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInArrow(
        cut, "digest long, doc_id long, start int, end int"
    )


def repeated_passages(docs: DataFrame, text: str = "text", least: int = 80) -> DataFrame:
    """Passages of ``least`` characters or more that occurred before, one row each.

    Each part of a passage lies in a stretch of ``least`` characters that one earlier text has
    as a whole; stretches that overlap make one passage, also if their first texts differ.

    Columns: ``doc_id``, ``start``, ``end`` (characters, end exclusive) and ``first_doc_id``,
    the document with the first occurrence of the passage's opening. "Before" is the order of
    (``doc_id``, position), so the first document keeps its passage. Documents without
    repeats, null and empty texts have no rows. Rows repeated with one id count as one
    document; rows with a null id are compared by text, but not reported.
    """
    spans = text_spans(docs, text, max(least, 1)).where("doc_id IS NOT NULL")
    repeated = (
        spans.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"))
        .where("first != last")
        .select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    )
    later = (
        spans.join(repeated, "digest")
        .where("doc_id != first_doc_id OR start != first_start")
        .select("doc_id", "start", "end", "first_doc_id")
    )
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((reached <= F.col("start")).cast("int"), F.lit(1))
    return (
        later.withColumn("opens", opens)
        .withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_doc_id", F.struct("start", "end")).alias("first_doc_id"))
        .select("doc_id", "start", "end", "first_doc_id")
    )


def remove_passages(docs: DataFrame, passages: DataFrame, text: str = "text") -> DataFrame:
    """Cut the given passages out of the texts; rows without any pass unchanged."""
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    whole = F.col(text)
    kept = F.aggregate(
        "_cuts",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, c: F.struct(
            c["end"].alias("at"),
            F.concat(acc["out"], F.substring(whole, acc["at"] + 1, c["start"] - acc["at"])).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(whole, acc["at"] + 1, F.length(whole))),
    )
    joined = docs.join(cuts, "doc_id", "left").withColumn("_kept", F.when(F.col("_cuts").isNull(), whole).otherwise(kept))
    return joined.select(*[F.col("_kept").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
