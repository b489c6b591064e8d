"""Group spelling variants of the words of a corpus, by neighbourhoods over a small alphabet.

Letters hash to ``SYMBOLS`` symbols. If two words differ by one letter, their reduced words
differ by one symbol at most, so all reduced words one edit away are generated for each word
and looked up among those of the vocabulary. With so few symbols a neighbourhood stays small
whatever the script; what matches by chance is then compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callframe.llm.tables import MOST_BITS, key_filter, written
from callframe.llm.wordhash import mix

SYMBOLS = 8
#: Words shorter than this are not compared: too many of them are one letter apart.
SHORTEST = 7
#: A word's form is at least this many times as frequent.
RATIO = 10
#: Letters that a task reduces at a time.
LETTERS = 1 << 17
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _symbols(letters: np.ndarray) -> np.ndarray:
    """Symbol (1 to ``SYMBOLS``) of each code point."""
    return (mix(letters.astype(np.uint64) + np.uint64(11)) % np.uint64(SYMBOLS)) + np.uint64(1)


def reduced_keys(words: list[str]) -> np.ndarray:
    """Hash of each reduced word."""
    return neighbourhoods(words, edits=False)[0]


def neighbourhoods(words: list[str], edits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all reduced words at most one edit from each word's, and the word's number.

    A reduced word is a number with one digit per letter; an edit changes it by arithmetic on
    the parts before and after the edit.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - first[owner]
    power = np.full(int(sizes.max(initial=0)) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    symbols, base = _symbols(letters), np.uint64(_BASE)
    terms = symbols * power[place]
    sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
    before = sums[:-1] - sums[first][owner]
    total = sums[first + sizes] - sums[first]
    if not edits:
        return mix(total), np.arange(len(words))
    after = total[owner] - before - terms
    keys, owners = [total, before + after * np.uint64(_BACK)], [np.arange(len(words)), owner]
    for symbol in range(1, SYMBOLS + 1):
        here = np.uint64(symbol) * power[place]
        keys += [before + here + after, before + here + (after + terms) * base, total + np.uint64(symbol) * power[sizes]]
        owners += [owner, owner, np.arange(len(words))]
    keys, owners = mix(np.concatenate(keys)), np.concatenate(owners)
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[: len(keys)]
    return keys[fresh], owners[fresh]


def corpus_words(docs: DataFrame, text: str = "text", slip_every: int = 0, shortest: int = SHORTEST) -> DataFrame:
    """Count runs of Latin letters, as ``word`` and ``n``; A-Z count as a-z.

    With ``slip_every``, one run in that many loses a letter, chosen by a checksum of the
    document and the run: spelling mistakes whose right form is known. Runs shorter than
    ``shortest``, after that, are left out. Null texts have none.
    """
    runs = re.compile(r"[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = runs.findall(body.as_buffer().to_pybytes().translate(_LOWER).decode("utf-8", "replace")) if body.is_valid else ()
                if not slip_every:
                    counts.update(found)
                else:
                    start = zlib.crc32(f"{doc}:".encode())
                    for word, n in Counter(found).items():
                        check = zlib.crc32(word.encode(), start)
                        if check % slip_every == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < shortest:
                                continue
                        counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    ids = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id")
    return docs.select(ids, F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``LETTERS`` letters; a longer word is alone."""
    sizes = np.cumsum(pc.utf8_length(batch.column(0)).to_numpy().astype(np.int64))
    at = 0
    while at < len(sizes):
        end = max(int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + LETTERS, "right")), at + 1)
        yield batch.slice(at, end - at)
        at = end


def near_words(vocabulary: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs of words one insertion, deletion or replacement apart, in both directions.

    ``vocabulary`` has distinct words and their counts (``word``, ``n``). Columns: ``word``,
    ``n``, ``near`` and ``near_n``.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                keys = reduced_keys(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), part.column(0), part.column(1)], ["key", "near", "near_n"])

    reduced = written(vocabulary.select("word", "n").mapInArrow(reduce, "key long, near string, near_n long"), "spelling-reduced")
    wanted = key_filter(reduced.select("key").distinct(), most_bits)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                keys, owner = neighbourhoods(part.column(0).to_pylist())
                keep = wanted(keys.view(np.int64))
                owner = pa.array(owner[keep])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[keep].view(np.int64)), part.column(0).take(owner), part.column(1).take(owner)], ["key", "word", "n"]
                )

    # Files of words are small next to their rows, so Spark would take them for small tables and
    # broadcast them through the driver's memory. Here and below, vocabularies are merged instead.
    pairs = vocabulary.select("word", "n").mapInArrow(around, "key long, word string, n long").join(reduced.hint("merge"), "key")
    alike = F.levenshtein("word", "near", 1) == 1
    return pairs.where((F.abs(F.length("word") - F.length("near")) <= 1) & alike).select("word", "n", "near", "near_n")


def spelling_forms(vocabulary: DataFrame, ratio: int = RATIO, most_bits: int = MOST_BITS) -> DataFrame:
    """The usual form of every word of a vocabulary (``word``, ``n``; distinct words).

    A word's ``form`` is its most frequent near word (ties: first in code-point order), if
    that is at least ``ratio`` times as frequent, else null; ``form_n`` is its count. ``root``
    follows forms to the last one. ``n_near`` counts near words. An empty vocabulary gives none.
    """
    near = near_words(vocabulary, most_bits).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    formed = written(
        vocabulary.join(near.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    links = formed.where("form IS NOT NULL").select(F.col("word").alias("_from"), F.col("form").alias("_to")).hint("merge")
    # Counts grow by the ratio with every step, which bounds the length of a chain.
    most = formed.agg(F.max("form_n")).first()[0] or 0
    rooted = formed.withColumn("root", F.coalesce("form", "word"))
    while most >= ratio * ratio:
        most //= ratio
        rooted = rooted.join(links, rooted["root"] == links["_from"], "left").withColumn("root", F.coalesce("_to", "root")).drop("_from", "_to")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
