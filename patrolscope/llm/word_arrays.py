"""Words of many texts at once, as NumPy arrays over an Arrow column's bytes.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. Hashes only propose matches: callers compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Arrays made for a slice take some 25 times its size, in each Python process of an executor.
SLICE_BYTES = 1 << 20
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWERED = np.where(_UPPER, _BYTES + 32, _BYTES)
_IN_WORD = (_BYTES >= 0x80) | ((_LOWERED >= 0x61) & (_LOWERED <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
#: The lower-case byte inside a word, 0 outside.
WORD_BYTE = np.where(_IN_WORD, _LOWERED, 0).astype(np.uint8)
_PLACES = 1 << 12
_PLACE_WEIGHT = np.cumprod(np.full(_PLACES, 0x9E3779B97F4A7C15 | 1, dtype=np.uint64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and each text's offsets in them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits the column between texts so that a slice holds about ``most`` bytes: (first row, bytes, offsets)."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of a slice in order: where each begins and ends, its text's row and its hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    lowered: np.ndarray

    def text(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, lower-case, joined by spaces."""
        spans = zip(self.starts[first : first + count].tolist(), self.ends[first : first + count].tolist(), strict=True)
        return b" ".join(self.lowered[a:b].tobytes() for a, b in spans)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts laid end to end in ``data``."""
    lowered = WORD_BYTE[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = lowered != 0
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges + 1]
    finishes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    if len(starts) == 0:
        return Words(starts, ends, rows, np.zeros(0, np.uint64), lowered)
    body = lowered[starts[0] :]
    place = np.arange(len(body), dtype=np.int32) - np.repeat(
        (starts - starts[0]).astype(np.int32), np.diff(starts, append=len(data))
    )
    place &= _PLACES - 1
    hashes = np.add.reduceat(_PLACE_WEIGHT[place] * body, starts - starts[0])
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    return Words(starts, ends, rows, hashes, lowered)


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``length`` words, and whether the run lies within one text."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total *= _MIX
        total += words.hashes[k : k + count]
    return total, words.rows[:count] == words.rows[length - 1 :]
