"""Pack tokenised documents into fixed windows that follow the source mixture.

Each source is a queue of tokens. Every window grants each source its share of tokens; a
source spends its credit in whole quanta and carries the rest over to the next window
(deficit round-robin). How much a source has spent after k windows is a function of k
alone, so a task can place any stretch of any queue without seeing the others: deficits
carry across windows and partitions with no sequential pass.
"""

from __future__ import annotations

import itertools
import json
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callframe.llm.tables import small_batches, written

WINDOW = 2048
QUANTUM = 256
END_OF_TEXT = 1
#: Letters of rare words whose ids a worker remembers, and what a word takes besides; beyond
#: 32 MiB in all it starts afresh.
REMEMBERED_BYTES = 1 << 25
BYTES_PER_WORD = 200
#: Letters that are tokenised together; a longer text is cut at blanks.
LETTERS_TOGETHER = 1 << 19
#: Letters in one stretch of documents; a longer text is a stretch of its own.
STRETCH_LETTERS = 1 << 21
#: Stretches that a task decodes together; each has up to several MB of ids.
STRETCHES_TOGETHER = 4
#: Numbers that a task looks at together when it places a stretch.
PLACED_TOGETHER = 1 << 20


#: Kinds of characters that the vocabulary's split pattern tells apart. Odd ones are those that
#: its normaliser may change beyond lower case, and all above 255.
BLANK, LETTER, DIGIT, MARK, ODD = range(5)
_BLANK = re.compile(r"[\x20\x09-\x0D]")


def _kind(char: str) -> int:
    if _BLANK.match(char):
        return BLANK
    if not re.match(r"[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]", char):
        return ODD
    return LETTER if char.isalpha() else DIGIT if char.isdigit() else MARK


_KINDS = np.array([*(_kind(chr(c)) for c in range(256)), ODD], np.uint8)
#: Lower case of each plain character; all others are zero.
_LOWER = np.array([ord(chr(c).lower()) if k in (LETTER, DIGIT, MARK) else 0 for c, k in enumerate(_KINDS)], np.uint8)
#: What the split pattern cuts off after an apostrophe.
_ENDINGS = {b"s": 1, b"t": 1, b"m": 1, b"d": 1, b"re": 2, b"ve": 2, b"ll": 2}
#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _distinct(letters: np.ndarray, starts: np.ndarray, stops: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal pieces of ``letters``: one piece's number of each group, and each piece's group.

    Pieces of more than 16 letters and those marked ``alone`` are groups of their own.
    """
    length = stops - starts
    alone = alone | (length > 16)
    padded = np.concatenate([letters, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(letters) + 9, "<u8", padded, strides=(1,))  # the eight letters from each place on
    low = eight[starts] & _FIRST_BYTES[np.minimum(length, 8)]
    high = eight[starts + np.minimum(length, 8)] & _FIRST_BYTES[np.clip(length - 8, 0, 8)]
    low[alone], high[alone] = starts[alone], _FIRST_BYTES[8]
    group, keys = pd.factorize(low * np.uint64(0x9E3779B97F4A7C15) ^ high)
    one = np.empty(len(keys), np.int64)
    one[group] = np.arange(len(group))
    same = one[group]
    if not (np.array_equal(low[same], low) and np.array_equal(high[same], high)):  # two keys met
        one = group = np.arange(len(starts))
    return one, group


class WordTokenizer:
    """Ids of a word-level BPE tokenizer, several times faster than by ``tokenizers`` alone.

    The tokenizer drops white space and never merges across it, so a text's ids are its
    words' ids in a row. Words of plain letters, digits and marks are cut into pieces for
    many texts at once, and each different piece goes once through the same merges in
    ``tiktoken``. Words with any other character go through ``tokenizers``, and their ids
    are remembered.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        # A printable stand-in exists for each byte; a piece's end is written as a space,
        # which no piece contains.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        end = model["end_of_word_suffix"]
        ranks = {}
        #: Whether a piece ends with this token.
        self.is_last = np.zeros(max(model["vocab"].values()) + 1, bool)
        for token, number in model["vocab"].items():
            if not self.special.fullmatch(token):
                last = self.is_last[number] = token.endswith(end)
                ranks[bytes(byte_of[c] for c in (token[: -len(end)] if last else token)) + b" " * last] = number
        self.merges = tiktoken.Encoding("word-pieces", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        #: Ids of each odd word, as 32-bit little-endian bytes.
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def _odd_ids(self, words: list[str]) -> list[bytes]:
        if self.remembered > REMEMBERED_BYTES:
            self.known.clear()
            self.remembered = 0
        fresh = [w for w in set(words) if w not in self.known]
        # A letter takes up to four bytes, and its ids about as many.
        self.remembered += sum(map(len, fresh)) * 5 + len(fresh) * BYTES_PER_WORD
        for word, found in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        return [self.known[w] for w in words]

    def _together(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        text = "".join(t + "\n" for t in texts) or "\n"
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds, letters = _KINDS.take(codes, mode="clip"), _LOWER.take(codes, mode="clip")
        if kinds.max() == ODD:  # then so is the whole word
            word = np.cumsum(kinds == BLANK)
            is_odd = np.zeros(word[-1] + 1, bool)
            is_odd[word[kinds == ODD]] = True
            kinds[is_odd[word] & (kinds != BLANK)] = ODD
        # A piece ends where the kind of character changes, and after every digit. The last character is a blank.
        ends = (kinds[:-1] != kinds[1:]) | (kinds[:-1] == DIGIT)
        for at in np.flatnonzero((letters == ord("'")) & (kinds == MARK)).tolist():
            if at == 0 or kinds[at - 1] != MARK:
                after = letters[at + 1 : at + 3].tobytes()
                length = _ENDINGS.get(after[:1]) or _ENDINGS.get(after)
                if length:
                    ends[at], ends[at + length] = False, True
        stops = np.flatnonzero(ends) + 1
        starts = np.concatenate([[0], stops[:-1]]) if len(stops) else stops
        filled = kinds[starts] != BLANK
        starts, stops = starts[filled], stops[filled]
        odd = kinds[starts] == ODD
        one, group = _distinct(letters, starts, stops, odd)

        # Ids of the different pieces in a row: plain ones, then odd words.
        one_odd = odd[one]
        places = lambda which: zip(starts[one[which]].tolist(), stops[one[which]].tolist())
        shown = letters.tobytes().decode("latin-1")
        pieces = " ".join([*[shown[a:b] for a, b in places(~one_odd)], ""])
        ids = self.merges.encode_to_numpy(pieces, disallowed_special=())
        odd_ids = self._odd_ids([text[a:b] for a, b in places(one_odd)])
        sizes = np.concatenate([np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1), [len(x) // 4 for x in odd_ids]]).astype(np.int64)
        ids = np.concatenate([ids, np.frombuffer(b"".join(odd_ids), "<u4")])
        row = np.empty(len(one), np.int64)
        row[np.argsort(one_odd, kind="stable")] = np.arange(len(one))
        # Every piece's ids, copied from there.
        first, row = np.cumsum(sizes) - sizes, row[group]
        size = sizes[row]
        done = np.concatenate([[0], np.cumsum(size)])
        data = ids[np.repeat(first[row] - done[:-1], size) + np.arange(done[-1])].tobytes()
        cuts = done[np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))] * 4
        return [data[a:b] for a, b in itertools.pairwise(cuts.tolist())]

    def ids_of(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit little-endian bytes."""
        found: list[list[bytes]] = [[] for _ in texts]
        parts, owners, letters = [], [], 0

        def finish() -> None:
            for owner, ids in zip(owners, self._together(parts)):
                found[owner].append(ids)
            parts.clear(), owners.clear()

        for number, text in enumerate(texts):
            if self.special.search(text):  # special tokens may hold or span words
                found[number].append(array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes())
                continue
            at = 0
            while at < len(text):
                blank = _BLANK.search(text, at + LETTERS_TOGETHER)
                end = blank.start() if blank else len(text)
                if parts and letters + end - at > LETTERS_TOGETHER:
                    finish()
                    letters = 0
                parts.append(text[at:end])
                owners.append(number)
                letters, at = letters + end - at, end
        finish()
        return [b"".join(x) for x in found]

    def ids(self, text: str) -> bytes:
        """Ids of one text as 32-bit little-endian bytes."""
        return self.ids_of([text])[0]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenised_stretches(docs: DataFrame, tokenizer: str, text: str = "text", rows: int = 2000) -> DataFrame:
    """Tokenise texts; one row holds a source's documents out of ``rows`` consecutive ones, or
    fewer if they are long.

    Columns: ``stretch`` (unique number), ``source``, ``doc_ids``, ``lengths`` and ``ids``
    (32-bit little-endian, each document's followed by the end-of-text id).
    """
    schema = "stretch long, source string, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = tokenizer_at(tokenizer), END_OF_TEXT.to_bytes(4, "little")
        number = itertools.count(TaskContext.get().partitionId() << 32)
        types = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        names = ["stretch", "source", "n_tokens", "doc_ids", "lengths", "ids"]
        for batch in batches:
            letters = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(letters):
                full = int(np.searchsorted(letters, (letters[at - 1] if at else 0) + STRETCH_LETTERS, "right"))
                part = batch.slice(at, min(max(full, at + 1), at + rows) - at)
                at += part.num_rows
                queues: dict[str | None, tuple[list, list]] = {}
                found = model.ids_of([t or "" for t in part["text"].to_pylist()])
                for doc, source, mine in zip(part["doc_id"].to_pylist(), part["source"].to_pylist(), found):
                    doc_ids, ids = queues.setdefault(source, ([], []))
                    doc_ids.append(doc)
                    ids.append(mine + end)
                for source, (doc_ids, ids) in queues.items():
                    lengths = [len(x) // 4 for x in ids]
                    row = [next(number), source, sum(lengths), doc_ids, lengths, b"".join(ids)]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    columns = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col(text).alias("text"))
    return columns.mapInArrow(tokenise, schema)


class Schedule:
    """Where each source's tokens go: sources by number, with ``totals`` tokens each."""

    def __init__(self, totals: list[int], window: int = WINDOW, quantum: int = QUANTUM):
        self.totals = np.array(totals, np.int64)
        self.quantum = quantum
        self.rounds = math.ceil(self.totals.sum() / window)
        self.grant = self.totals / max(self.rounds, 1)

    def spent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens each source has sent before the given rounds: one row per round."""
        credit = np.floor(np.asarray(rounds)[:, None] * self.grant / self.quantum).astype(np.int64) * self.quantum
        credit = np.minimum(credit, self.totals)
        credit[np.asarray(rounds) >= self.rounds] = self.totals
        return credit

    def place(self, source: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut tokens [start, end) of a queue by round: starts, ends and global positions."""
        # Rounds in which the source completes a quantum of this stretch, give or take one for
        # rounding; a small source has few of them however many rounds lie between.
        quanta = np.arange(start // self.quantum, end // self.quantum + 2)
        near = np.ceil(quanta * self.quantum / self.grant[source]).astype(np.int64)
        near = np.concatenate([near - 2, near - 1, near, [self.rounds]])
        rounds, found = np.unique(np.clip(near, 0, self.rounds - 1)), []
        together = max(1, PLACED_TOGETHER // len(self.totals))
        for i in range(0, len(rounds), together):
            before, after = self.spent(rounds[i : i + together]), self.spent(rounds[i : i + together] + 1)
            # Positions: all that went before the round, then the lower-numbered sources in it.
            base = before.sum(1) + (after[:, :source] - before[:, :source]).sum(1)
            lows, highs = np.maximum(before[:, source], start), np.minimum(after[:, source], end)
            some = highs > lows
            found.append((lows[some], highs[some], (base + lows - before[:, source])[some]))
        return tuple(np.concatenate(x) for x in zip(*found))


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", window: int = WINDOW,
                   quantum: int = QUANTUM) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row per piece.

    A null text gives only the end-of-text id; null ids and repeated rows are packed like
    others; a null source is a queue of its own. Columns: ``doc_id``, ``start``, ``length``,
    ``ids_crc32`` (of the piece's 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Sequences are full except the last one. An empty table gives no pieces. Other columns
    are ignored. The number of sources is taken to be that of a mixture (thousands at most):
    their token totals are the only thing sent to every task.
    """
    with small_batches(docs.sparkSession):
        stored = written(tokenised_stretches(docs, tokenizer, text), "packing-tokens")
    sizes = stored.select("stretch", "source", "n_tokens")
    totals = sizes.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    number = {r["source"]: i for i, r in enumerate(totals)}
    schedule = Schedule([r["n"] for r in totals], window, quantum)
    # Where each stretch starts in its queue, by running sums over short rows.
    starts = written(
        sizes.select(
            "stretch",
            (F.sum("n_tokens").over(Window.partitionBy("source").orderBy("stretch")) - F.col("n_tokens")).alias("queued"),
        ),
        "packing-queues",
    )
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                source = row.source if isinstance(row.source, str) else None
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                low, high, at = schedule.place(number[source], row.queued, row.queued + row.n_tokens)
                low, high = low - row.queued, high - row.queued
                # Cut at documents, rounds and sequence ends alike.
                seams = [np.arange(-a % window + l, h, window) for a, l, h in zip(at, low, high)]
                cuts = np.unique(np.concatenate([low, ends - lengths, *seams]))
                stops = np.append(cuts[1:], row.n_tokens)
                doc = np.searchsorted(ends, cuts, "right")
                part = np.searchsorted(low, cuts, "right") - 1
                position = at[part] + cuts - low[part]
                # Neighbouring pieces that also follow each other in a sequence are one.
                joined = (doc[1:] == doc[:-1]) & (position[1:] == position[:-1] + (stops - cuts)[:-1]) & (position[1:] % window > 0)
                keep = np.append(True, ~joined)
                cuts, doc, position = cuts[keep], doc[keep], position[keep]
                stops = np.append(cuts[1:], row.n_tokens)
                data = memoryview(row.ids)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([row.doc_ids[d] for d in doc], "Int64"), "start": cuts - (ends - lengths)[doc],
                        "length": stops - cuts,
                        "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(cuts.tolist(), stops.tolist())],
                        "doc_tokens": lengths[doc], "sequence_id": position // window, "offset": position % window,
                    }
                )

    # Written here, as a later reader would get many stretches at a time.
    with small_batches(docs.sparkSession, rows=STRETCHES_TOGETHER):
        return written(stored.join(starts, "stretch").mapInPandas(cut, schema), "packing-pieces")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
