"""Find every stretch of bytes that an earlier document has too, by a depth-limited suffix sort.

Two documents share a window of ``DEPTH`` bytes exactly if two of their suffixes agree that
far, so suffixes are ordered through that depth only, from the most significant digit on,
and a group that one document has to itself drops out after each pass:

1. The wide first digit is the hash of 16 bytes. Of the 35 such digits in a window the least
   one stands for it, so neighbouring windows mostly share one digit and travel as one row.
2. The bytes around a shared digit form a block of neighbouring windows; blocks with one digit
   meet in one task. Equal blocks need no further pass: all but the earliest document's are
   repeats.
3. Suffixes of different blocks with the same digit are sorted there by 8-byte digits to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callframe.llm.tables import MOST_BITS, key_filter, with_possible, with_results, written
from callframe.llm.wordhash import mix, text_groups

DEPTH = 50
DIGIT = 16
#: Texts are read in stretches of this many bytes; windows may reach into the next one.
STRETCH = 1 << 21
#: Most windows in one block.
BLOCK = 64
#: Blocks with one digit that a task sorts; with more, each window is compared by itself.
CROWD = 1 << 17
#: Blocks that one task sorts at a time.
SORTED_BLOCKS = 1 << 15

_BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


def least_digits(data: np.ndarray) -> np.ndarray:
    """For each window of ``DEPTH`` bytes, the least hash of ``DIGIT`` bytes in it."""
    hashes, size = _BYTES[data], 1
    while size < DIGIT:
        hashes = hashes[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + hashes[size:]
        size *= 2
    least, size, wanted = mix(hashes), 1, DEPTH - DIGIT + 1
    while size * 2 <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = wanted - size
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def blocks_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of windows with one digit: digit, text number, first window and number of windows."""
    for at in range(0, len(data), STRETCH):
        part = data[at : at + STRETCH + DEPTH - 1]
        if len(part) < DEPTH:
            continue
        digits = least_digits(part)
        position = at + np.arange(len(digits))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, at, at + len(digits))))
        whole = position + DEPTH <= offsets[text + 1]
        opens = whole.copy()
        opens[1:] &= (digits[1:] != digits[:-1]) | (text[1:] != text[:-1])
        closes = whole.copy()
        closes[:-1] &= opens[1:] | ~whole[1:]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        # Long runs, as in texts of few letters, are cut from their start on.
        pieces = (last - first) // BLOCK + 1
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(first, pieces) + piece * BLOCK
        size = np.minimum(BLOCK, np.repeat(last, pieces) + 1 - start)
        yield digits[start].view(np.int64), text[start], at + start, size


def _digit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each digit of a group of texts, and how many blocks have it; 1 if all are of one text."""
    for batch in batches:
        for group in text_groups(batch.column(0)):
            for digits, text, _, _ in blocks_of(group.data, group.offsets):
                if not len(digits):
                    continue
                order = np.argsort(digits)
                digits, text = digits[order], text[order]
                cuts = np.flatnonzero(np.append(True, digits[1:] != digits[:-1]))
                several = np.maximum.reduceat(text, cuts) > np.minimum.reduceat(text, cuts)
                counts = np.where(several, np.diff(np.append(cuts, len(digits))), 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(digits[cuts]), pa.array(counts)], ["key", "n"])


def _slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


#: A place of a block: document, mark of its text and first byte. A row packs all places of a
#: block, as most have one and arrays would take more room than their contents.
PLACE = np.dtype([("doc", "<i8"), ("mark", "<i4"), ("start", "<i4")])
_BLOCK_ROWS = "digit long, block binary, places binary"
_CUTS = "doc_id long, text_mark int, start int, end int"


def _block_rows(wanted):
    """Blocks whose digit may be shared; equal ones of a group of texts make one row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            for group in text_groups(batch.column(0)):
                for digits, text, start, size in blocks_of(group.data, group.offsets):
                    keep = wanted(digits)
                    digits, text, start, size = digits[keep], text[keep], start[keep], size[keep]
                    if not len(digits):
                        continue
                    blocks = _slices(group.data, start, size + DEPTH - 1).dictionary_encode()
                    number = blocks.indices.to_numpy()
                    order = np.argsort(number, kind="stable")
                    cuts = np.flatnonzero(np.diff(number[order], prepend=-1))
                    text, start = text[order], start[order]
                    places = np.empty(len(order), PLACE)
                    places["doc"], places["mark"] = ids[group.first + text], marks[group.first + text]
                    places["start"] = start - group.offsets[text]
                    ends = (np.append(cuts, len(order)) * PLACE.itemsize).astype(np.int32)
                    packed = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(places.view(np.uint8))])
                    yield pa.RecordBatch.from_arrays([pa.array(digits[order][cuts]), blocks.dictionary, packed], ["digit", "block", "places"])

    return cut


def _unpacked(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All places of a column, and the row that each belongs to."""
    ends = np.frombuffer(places.buffers()[1], np.int32)[places.offset : places.offset + len(places) + 1]
    data = np.frombuffer(places.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data.view(PLACE), np.repeat(np.arange(len(places)), np.diff(ends) // PLACE.itemsize)


def _place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per place of each block."""
    for batch in batches:
        places, row = _unpacked(batch.column(1))
        columns = [pa.array(np.ascontiguousarray(places[c])) for c in PLACE.names]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns], ["block", "doc_id", "text_mark", "start"])


def equal_suffixes(data: np.ndarray, starts: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes, in passes from the most significant digit.

    Returns the suffixes (indices into ``starts``) that equal another one, and their groups.
    """
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, depth, 8):
        places = starts[left] + min(at, depth - 8)  # the last digit may overlap the one before
        digit = data[places[:, None] + np.arange(8)].view(">u8")[:, 0].astype(np.uint64)
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        fresh = np.append(True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1]))[: len(left)]
        group = np.cumsum(fresh)
        several = np.bincount(group)[group] > 1
        left, group = left[several], group[several]
        if not len(left):
            break
    return left, group


def _repeated_places(blocks: pa.Array, low: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows in the ``wanted`` blocks that a block of an earlier document has too.

    ``low`` is the first document with each block. Returns block numbers, and the first and the
    last window of each run.
    """
    offsets = np.frombuffer(blocks.buffers()[1], np.int32)[: len(blocks) + 1].astype(np.int64)
    data = np.frombuffer(blocks.buffers()[2], np.uint8)
    windows = np.diff(offsets)[wanted] - DEPTH + 1
    block = np.repeat(wanted, windows)
    place = np.arange(len(block)) - np.repeat(np.cumsum(windows) - windows, windows)
    left, group = equal_suffixes(data, offsets[block] + place)
    if len(left):
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        earliest = np.repeat(np.minimum.reduceat(low[block[left]], cuts), np.diff(np.append(cuts, len(group))))
        left = np.sort(left[low[block[left]] > earliest])
    # Windows are numbered block by block, so those of a run follow each other.
    opens = np.append(True, (np.diff(left) > 1) | (np.diff(block[left]) > 0))[: len(left)]
    closes = np.append(opens[1:], True)[: len(left)]
    return block[left[opens]], place[left[opens]], place[left[closes]]


def _sort_blocks(table: pa.Table) -> pa.Table:
    """Stretches of all texts in which an earlier document has the same windows."""
    table = table.combine_chunks()
    column = lambda name: table[name].chunk(0)
    coded = column("block").dictionary_encode()
    code, blocks = coded.indices.to_numpy(), coded.dictionary
    places, row = _unpacked(column("places"))
    owner, docs, texts, starts = code[row], places["doc"], places["mark"], places["start"]
    low = np.full(len(blocks), np.iinfo(np.int64).max)
    np.minimum.at(low, owner, docs)
    digit = np.empty(len(blocks), np.int64)
    digit[code] = table["digit"].to_numpy()
    _, which, crowd = np.unique(digit, return_inverse=True, return_counts=True)
    block, first, last = _repeated_places(blocks, low, np.flatnonzero(crowd[which] > 1))

    later = docs > low[owner]
    sizes = np.diff(np.frombuffer(blocks.buffers()[1], np.int32)[: len(blocks) + 1])
    # A block's runs belong to each of its places in its first document.
    own = np.flatnonzero(~later)
    own = own[np.argsort(owner[own], kind="stable")]
    from_, to = np.searchsorted(owner[own], block), np.searchsorted(owner[own], block, "right")
    run = np.repeat(np.arange(len(block)), to - from_)
    member = own[np.arange(len(run)) + np.repeat(from_ - np.cumsum(to - from_) + to - from_, to - from_)]
    rows = np.append(np.flatnonzero(later), member)
    start = np.append(starts[later], starts[member] + first[run])
    end = np.append(starts[later] + sizes[owner[later]], starts[member] + last[run] + DEPTH)
    return pa.table({"doc_id": docs[rows], "text_mark": texts[rows], "start": start.astype(np.int32), "end": end.astype(np.int32)})


def _crowded_cuts(blocks: DataFrame) -> DataFrame:
    """Like :func:`_sort_blocks` for digits with very many blocks: windows are compared one by one."""
    places = blocks.select("block", "places").mapInArrow(_place_rows, "block binary, doc_id long, text_mark int, start int")
    firsts = written(
        places.groupBy("block").agg(F.min("doc_id").alias("first")).withColumn("id", F.monotonically_increasing_id()), "suffix-firsts"
    )
    window = lambda i: F.substring(F.col("block"), i, F.lit(DEPTH))
    single = firsts.select(
        "id", "first", F.posexplode(F.transform(F.sequence(F.lit(1), F.octet_length("block") - DEPTH + 1), window)).alias("place", "window")
    )
    lows = single.groupBy("window").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    partly = single.join(lows, "window").where("first > low").groupBy("id").agg(F.collect_list("place").alias("places"))
    end = lambda start, size: F.struct(start.alias("start"), (start + size).alias("end"))
    whole = F.array(end(F.col("start"), F.octet_length("block")))
    some = F.transform("places", lambda p: end(F.col("start") + p, F.lit(DEPTH)))
    return (
        places.join(firsts, "block").join(partly, "id", "left")
        .where("doc_id > first OR places IS NOT NULL")
        .select("doc_id", "text_mark", F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(some)).alias("cut"))
        .select("doc_id", "text_mark", "cut.*")
    )


def repeated_windows(docs: DataFrame, text: str = "text", most_bits: int = MOST_BITS, crowd: int = CROWD) -> DataFrame:
    """Byte stretches of each text that a document with a smaller ``doc_id`` has as well.

    Columns: ``doc_id``, ``text_mark`` (a hash that tells rows with one id apart) and ``cuts``
    (start and end of stretches that may overlap, unordered). Texts without repeats have no row.
    """
    rows = docs.where("doc_id IS NOT NULL").select(
        F.col(text).alias("text"), F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("mark")
    )
    counted = rows.select("text").mapInArrow(_digit_rows, "key long, n int")
    shared = written(counted.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"), "suffix-digits")
    wanted = key_filter(shared.select("key"), most_bits)
    blocks = rows.mapInArrow(_block_rows(wanted), _BLOCK_ROWS)
    if wanted.bitmap is None:
        blocks = blocks.join(shared, blocks["digit"] == shared["key"], "left_semi")
    sizes = shared.agg(F.sum("n").alias("all"), F.max("n").alias("most")).first()
    crowded = None
    if (sizes["most"] or 0) > crowd:
        blocks = written(blocks, "suffix-blocks")
        many = shared.where(F.col("n") > crowd).select(F.col("key").alias("digit"))
        crowded = _crowded_cuts(blocks.join(many, "digit", "left_semi"))
        blocks = blocks.join(many, "digit", "left_anti")
    tasks = 1 + (sizes["all"] or 0) // SORTED_BLOCKS
    # Half of each digit tells blocks apart well enough; a chance match only costs some sorting.
    half = blocks.withColumn("digit", F.shiftright("digit", 32).cast("int"))
    cuts = half.groupBy(F.pmod("digit", F.lit(tasks)).alias("task")).applyInArrow(_sort_blocks, _CUTS)
    if crowded is not None:
        cuts = cuts.unionByName(crowded)
    return cuts.groupBy("doc_id", "text_mark").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        columns = batch.schema.names
        texts, cuts = batch.column(columns.index("_bytes")), batch.column(columns.index("_cuts"))
        for i in range(len(batch)):
            data, spans = texts[i].as_py(), []
            if cuts[i].is_valid:
                flat = cuts[i].values
                starts, ends = flat.field("start").to_numpy(), flat.field("end").to_numpy()
                order = np.argsort(starts)
                starts, reach = starts[order], np.maximum.accumulate(ends[order])
                opens = np.append(True, starts[1:] > reach[:-1])
                last = np.append(np.flatnonzero(opens)[1:] - 1, len(starts) - 1)
                spans = list(zip(starts[opens].tolist(), reach[last].tolist()))
            edges = [0, *[e for span in spans for e in span], len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        out = [batch.column(i) for i, c in enumerate(columns) if c not in ("_bytes", "_cuts")]
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*out, pa.array(kept, pa.binary()), pa.array(removed, spans_type)],
            [*[c for c in columns if c not in ("_bytes", "_cuts")], "kept_bytes", "removed"],
        )


def remove_repeated_bytes(docs: DataFrame, text: str = "text", most_bits: int = MOST_BITS, crowd: int = CROWD) -> DataFrame:
    """Remove every byte that lies in 50 bytes which start in a document with a smaller id too.

    Adds ``kept_bytes`` (the rest; a cut may fall inside a character, so it is binary) and
    ``removed`` (start and end of each maximal removed run, in bytes). Repeats are judged on
    the texts as given. A null text counts as empty; texts under 50 bytes stay whole. Rows
    with a null id stay whole and take nothing from others; rows with the same id do not
    count as earlier than each other. Input columns with these names give way.
    """
    cuts = written(repeated_windows(docs, text, most_bits, crowd), "suffix-cuts").withColumnsRenamed({"doc_id": "_id", "text_mark": "_mark"})
    body = F.coalesce(F.col(text), F.lit(""))
    # Texts without repeats stay where they are; only the others meet their cuts.
    step = with_possible(docs.withColumn("_doc", F.col("doc_id").cast("long")), "_doc", cuts.select(F.col("_id").alias("_doc")))
    cut = step.where("_possible").join(cuts, (F.col("_doc") == F.col("_id")) & (F.hash(text) == F.col("_mark")), "left")
    joined = cut.unionByName(step.where("NOT _possible"), allowMissingColumns=True)
    ready = with_results(joined.drop("_id", "_mark", "_doc", "_possible"), _bytes=body.cast("binary"), _cuts=F.col("cuts")).drop("cuts", "kept_bytes", "removed")
    plain = [f for f in ready.schema.fields if f.name not in ("_bytes", "_cuts")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain)
    return ready.mapInArrow(_cut_out, f"{schema}, kept_bytes binary, removed array<struct<start: bigint, end: bigint>>")
