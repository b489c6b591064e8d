"""Vectorised word hashing over Arrow text columns.

Texts stay in Arrow's byte buffer; word boundaries, hashes and shingles come from a few
numpy passes over the bytes, so no Python string is made per word. Words are maximal runs
of bytes other than space and 0x09-0x0D, and A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes; a longer text forms its own group.
GROUP_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = _VALUES.copy()
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_VALUES[_BLANK] = 0
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, in unsigned wrap-around arithmetic."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, GROUP_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * GROUP_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class TextGroup:
    """Consecutive texts of a batch: ``first`` is the row of the first one."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_groups(column: pa.Array) -> Iterator[TextGroup]:
    """Cut a text column into groups of whole texts; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        part = offsets[row : end + 1]
        yield TextGroup(row, data[part[0] : part[-1]], part - part[0])
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit digests of byte spans; upper and lower case differ."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = _BYTES[data] * _power(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a text group: byte spans, hashes, and each text's first word (plus the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words_of(group: TextGroup) -> Words:
    """Find and hash the words of every text in a group."""
    data, offsets = group.data, group.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~_BLANK[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = offsets[offsets < len(data)]
    opens[inner] = solid[inner]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    last = offsets[offsets > 0] - 1
    closes[last] = solid[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if len(starts):
        terms = _VALUES[data] * _power(_BASE, len(data))
        sums = np.add.reduceat(terms, starts)
        hashes = mix(sums * _power(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets).astype(np.int64))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles, ascending per text, and each text's bounds.

    A text with fewer words gives its whole sequence as one shingle; without words, none.
    """
    counts = np.diff(words.bounds)
    total = len(words.hashes)
    if not total:
        return words.hashes, np.zeros(len(counts) + 1, np.int64)
    text = words.text_of_word()
    rolled = np.zeros(total, np.uint64)
    place = np.arange(total) - words.bounds[text]
    for k in range(size):
        n = total - k
        part = mix(words.hashes[k:] + np.uint64(k + 1))
        if n > 0:
            # Only texts shorter than a shingle run out of words here.
            inside = place[:n] + k < counts[text[:n]]
            rolled[:n] += np.where(inside, part, np.uint64(0))
    valid = (place + size <= counts[text]) | ((place == 0) & (counts[text] < size))
    text, rolled = text[valid], mix(rolled[valid])
    order = np.lexsort((rolled, text))
    text, rolled = text[order], rolled[order]
    fresh = np.ones(len(rolled), bool)
    fresh[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
    text, rolled = text[fresh], rolled[fresh]
    return rolled, np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int64)
