"""Find phrases whose words occur together more often than apart, per language.

Every task indexes a shard of texts as word numbers: the suffixes in order of their first
words, the word before each one (the Burrows-Wheeler transform) and where that word's own
suffix lies. All occurrences of a phrase are one interval of this order. An interval grows to
the right by splitting at the next word and to the left through the words before it, which
counts every phrase of up to four words without listing occurrences. Counts add up over shards.

A phrase cannot be frequent unless its word pairs are, so a first pass counts pairs by hash
and a second one only grows intervals through frequent ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callframe.llm.tables import MOST_BITS, KeyFilter, key_filter, small_batches, written
from callframe.llm.wordhash import mix, span_hashes, text_groups

#: Longest phrase, in words.
LONGEST = 4
#: Bytes of text in one index, give or take a group of texts; the index takes far more memory.
SHARD_BYTES = 1 << 20
#: Language of texts without one.
NO_LANGUAGE = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STOP = np.zeros(256, bool)  # ends a piece; phrases lie within one
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _STOP.copy()
_GAP[[0x20, 0x09]] = True


class PhraseIndex:
    """Index of a shard for phrases of up to ``depth`` words.

    ``data`` holds the texts one after the other, ``offsets`` their ends and ``langs`` the
    number of each one's language in ``names``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, names: list[str], depth: int = LONGEST):
        number, fresh = self._numbered(data, offsets, langs, names)
        places = np.arange(len(number)) + np.cumsum(fresh)
        self.text = np.zeros(len(number) + int(fresh.sum()) + 1 + depth, np.int64)
        self.text[places] = number + 1
        size = len(self.text) - depth
        rank, width = self.text, 1
        while width < depth:  # rank by twice as many words each time
            _, rank = np.unique(rank * np.int64(rank.max() + 1) + np.append(rank[width:], np.zeros(width, np.int64)), return_inverse=True)
            width *= 2
        self.order = np.argsort(rank[:size], kind="stable")
        self.first = self.text[self.order]
        self.before = self.text[self.order - 1]  # before the first suffix stands the end
        self.before[self.order == 0] = 0
        self.step = np.empty(size, np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(size)
        self.linked = np.ones(len(self.text), bool)

    def _numbered(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and whether it opens a piece. What is as long as the texts ends with the call."""
        solid = ~_GAP[data]
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        inner = offsets[offsets < len(data)]
        opens[inner] = solid[inner]
        starts = np.flatnonzero(opens)
        text = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(_STOP[data], dtype=np.int32)[starts]
        # The letters of all words without gaps, so that each word is a slice of them.
        ends = np.append(np.cumsum(solid, dtype=np.int32)[starts] - 1, solid.sum()).astype(np.int64)
        letters = _LOWER[data[solid]]
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
        spelled, lang = words.dictionary, langs[text]
        pairs, number = np.unique(lang * np.int64(max(len(spelled), 1)) + words.indices.to_numpy(), return_inverse=True)
        which = pairs % max(len(spelled), 1)
        #: Word and language of each number; 0 stands between pieces.
        self.words = spelled.take(pa.array(which))
        self.names, self.lang = names, pairs // max(len(spelled), 1)
        body = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)
        at = np.frombuffer(spelled.buffers()[1], np.int64)[: len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
        seeds = np.array([zlib.crc32(n.encode()) for n in names], np.uint64)
        self.hashes = np.append(np.uint64(0), mix(span_hashes(body, at[:-1], at[1:])[which] + seeds[self.lang]))

        return number, np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]))[: len(starts)]

    def pair_keys(self) -> np.ndarray:
        """Hash of the two words at each position of the text."""
        return mix(self.hashes[self.text[:-1]] * np.uint64(3) + self.hashes[self.text[1:]])

    def link(self, wanted: KeyFilter) -> None:
        """Let phrases grow only through these word pairs."""
        self.linked[:-1] = wanted(self.pair_keys().view(np.int64))

    def _intervals(self, label: np.ndarray, split: np.ndarray) -> np.ndarray:
        """Number the runs of equal label and word; -1 stays outside."""
        fresh = np.append(True, (label[1:] != label[:-1]) | (split[1:] != split[:-1]))
        return np.where(label < 0, -1, np.cumsum(fresh))

    def single(self) -> np.ndarray:
        """The interval (number or -1) of one word at each place of the order."""
        return np.where(self.first > 0, self.first, -1)

    def grow_right(self, label: np.ndarray, length: int) -> np.ndarray:
        """Intervals of the phrases with one more word at their end."""
        after = self.text[self.order + length]
        grows = (label >= 0) & (after > 0) & self.linked[self.order + length - 1]
        return self._intervals(np.where(grows, label, -1), after)

    def grow_left(self, label: np.ndarray) -> np.ndarray:
        """Intervals of the phrases with one more word at their start."""
        grows = (label >= 0) & (self.before > 0) & self.linked[self.order - 1]
        grown = np.full(len(label), -1)
        grown[self.step[grows]] = label[grows]
        return self._intervals(grown, self.first)

    def counted(self, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One text position and the number of occurrences of each interval's phrase."""
        cuts = np.flatnonzero(np.append(True, label[1:] != label[:-1]))
        sizes = np.diff(np.append(cuts, len(label)))
        keep = label[cuts] >= 0
        return self.order[cuts[keep]], sizes[keep]


def _shards(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[PhraseIndex]:
    data, sizes, langs, names = [], [], [], {}

    def index() -> PhraseIndex:
        made = PhraseIndex(np.concatenate(data), np.append(0, np.cumsum(np.concatenate(sizes))), np.concatenate(langs), list(names), depth)
        for kept in (data, sizes, langs, names):
            kept.clear()
        pa.default_memory_pool().release_unused()
        return made

    for batch in batches:
        spoken = batch.column(1).to_pylist()
        for group in text_groups(batch.column(0)):
            # A very long text is cut where a piece ends.
            stops = np.flatnonzero(_STOP[group.data]) if len(group.data) > SHARD_BYTES else np.zeros(0, np.int64)
            at = 0
            while at < len(group.data):
                end = len(group.data)
                if end - at > SHARD_BYTES and len(stops):
                    near = int(np.searchsorted(stops, at + SHARD_BYTES))
                    end = int(stops[near]) + 1 if near < len(stops) else end
                offsets = np.clip(group.offsets, at, end)
                data.append(group.data[at:end])
                sizes.append(np.diff(offsets))
                langs.append(np.array([names.setdefault(n, len(names)) for n in spoken[group.first : group.first + group.rows]]))
                at = end
                if sum(map(len, data)) >= SHARD_BYTES:
                    yield index()
    if data:
        yield index()


def _hashed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all words and word pairs of each shard, with their counts."""
    for shard in _shards(batches, depth=2):
        label = shard.single()
        at, n = shard.counted(label)
        yield pa.RecordBatch.from_arrays([pa.array(mix(shard.hashes[shard.text[at]]).view(np.int64)), pa.array(n)], ["key", "n"])
        at, n = shard.counted(shard.grow_right(label, 1))
        yield pa.RecordBatch.from_arrays([pa.array(shard.pair_keys()[at].view(np.int64)), pa.array(n)], ["key", "n"])


def _phrase_counts(wanted: KeyFilter):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, LONGEST):
            shard.link(wanted)

            def rows(at: np.ndarray, n: np.ndarray, length: int) -> pa.RecordBatch:
                parts = [shard.words.take(pa.array(shard.text[at + k] - 1)) for k in range(length)]
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if length > 1 else parts[0]
                langs = pa.array(shard.names, pa.string()).take(pa.array(shard.lang[shard.text[at] - 1]))
                return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(at), length, np.int32)), phrase.cast(pa.string()), pa.array(n)],
                                                  ["lang", "length", "phrase", "n"])

            label = shard.single()
            at, n = shard.counted(label)
            totals = np.bincount(shard.lang[shard.text[at] - 1], n, len(shard.names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.names, pa.string()), pa.array(np.zeros(len(totals), np.int32)), pa.array([""] * len(totals)), pa.array(totals)],
                ["lang", "length", "phrase", "n"],
            )
            known = wanted(mix(shard.hashes[shard.text[at]]).view(np.int64))
            yield rows(at[known], n[known], 1)
            for length in range(2, LONGEST + 1):  # to the right and to the left in turn
                label = shard.grow_left(label) if length % 2 else shard.grow_right(label, length - 1)
                yield rows(*shard.counted(label), length)

    return count


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang", most_bits: int = MOST_BITS) -> DataFrame:
    """All phrases of one to four words that occur ``least`` times or more in a language.

    Columns: ``lang``, ``length``, ``phrase`` (words joined by a space) and ``n``; a row of
    length 0 has the language's number of words. Overlapping occurrences count.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    hashed = rows.mapInArrow(_hashed_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    wanted = key_filter(written(hashed.where(F.col("n") >= least).select("key"), "phrase-pairs"), most_bits)
    counted = rows.mapInArrow(_phrase_counts(wanted), "lang string, length int, phrase string, n long")
    return counted.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("length") == 0))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text: str = "text", lang: str = "lang",
                 most_bits: int = MOST_BITS) -> DataFrame:
    """The ``top`` phrases of two to four words per language that stick together most.

    A phrase that occurs ``a`` times is cut in two; with ``l`` and ``r`` occurrences of the
    parts its score is 2,000,000 * a / (l + r), rounded down, at the cut where that is
    lowest (ties: the first). A phrase is left out if a longer one that contains it occurs
    at least 0.8 times as often. Ties rank by ``a``, then by phrase in byte order.

    Words are lower-cased (A-Z) and end at blanks; phrases do not cross ``. , ; : ! ?`` or
    line ends. A null language counts as ``und``; null and empty texts have no phrases.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.
    """
    with small_batches(docs.sparkSession):
        counts = written(phrase_counts(docs, least, text, lang, most_bits), "phrase-counts")
    phrases = counts.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "*", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right")
    )
    known = counts.where("length > 0")
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("2000000BD * CAST(a AS DECIMAL(20, 0)) div CAST(l + r AS DECIMAL(20, 0))"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("length") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: part(start, size)),
    ))
    around = (
        phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    alone = scored.join(around, ["lang", "phrase"], "left").where(
        "longer IS NULL OR 100BD * CAST(longer AS DECIMAL(20, 0)) < 80BD * CAST(a AS DECIMAL(20, 0))"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("length = 0").select("lang", "n")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").alias("score"),
    )
