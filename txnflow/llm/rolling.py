"""Hashes of every stretch of a token sequence, and runs of windows that share an anchor.

All work is on whole Arrow batches with numpy: texts stay one UTF-8 buffer,
words are stretches of it, and the hash of any stretch comes from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_POSITION_BITS = np.uint64(26)
MOST_TOKENS = 1 << 26


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchor_rank(grams: np.ndarray) -> np.ndarray:
    """The order in which grams are preferred as anchors: one cheap mixing step."""
    return (grams ^ (grams >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


# A fixed 64-bit code for every byte.
BYTE_CODES = mix(np.arange(1, 257, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^j and base^-j modulo 2^64 for j < size; an odd base has an inverse."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, "uint64")
        p[0] = 1
        out.append(np.cumprod(p, dtype="uint64"))
    return out[0], out[1]


class StretchHash:
    """Hashes of stretches [start, end) of a sequence of codes; equal stretches hash alike wherever they stand."""

    def __init__(self, codes: np.ndarray, base: int = 0):
        size = 1 << max(16, int(len(codes)).bit_length())
        power, self.inverse = _powers(_BASES[base], size)
        self.sums = np.zeros(len(codes) + 1, "uint64")
        np.cumsum(codes * power[:len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def grams(self, n: int) -> np.ndarray:
        """The hash of each n consecutive codes."""
        count = max(0, len(self.sums) - n)
        return (self.sums[n:] - self.sums[:count]) * self.inverse[:count]


def text_bytes(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and each text's start (and the last one's end)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    kind = "int64" if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else "int32"
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype("int64") if len(column) else np.zeros(1, "int64")
    return np.frombuffer(data or b"", "uint8")[at[0]:at[-1]], at - at[0]


def in_steps(column: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Slices of a text column of about `size` bytes, or one text, each."""
    _, at = text_bytes(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield column.slice(row, to - row)
        row = to


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of each text's first word (and one past the last)."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = IS_SPACE[data]
    begins = ~blank[1:] & blank[:-1]
    ends = blank[1:] & ~blank[:-1]
    # Texts lie side by side in the buffer: a word ends where its text does.
    inner = starts[1:-1]
    joined = inner[(inner > 0) & (inner < len(data))]
    joined = joined[~blank[joined] & ~blank[joined + 1]]
    begins[joined] = True
    ends[joined] = True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return begin, end, np.searchsorted(begin, starts)


class Runs(NamedTuple):
    """Maximal runs of consecutive windows that share an anchor: window starts first..last, the hash of
    the anchor and the hash of everything from the first window's start to the last one's end."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def anchored_runs(codes: np.ndarray, starts: np.ndarray, window: int, gram: int) -> Runs:
    """Split all windows of `window` codes within each text into runs by their anchor.

    The anchor of a window is its `gram` codes with the least hash. It depends
    on the window's content alone, so equal windows have equal anchors at equal
    places, wherever they stand; only a run whose anchor occurs elsewhere can
    hold a repeated window.
    """
    n = len(codes) - window + 1
    if n <= 0:
        none = np.empty(0, "int64")
        return Runs(none, none, none.astype("uint64"), none.astype("uint64"))
    grams = StretchHash(codes).grams(gram)
    least = (anchor_rank(grams) >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype="uint64")
    reach, width = 1, window - gram + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchor = (least & np.uint64(MOST_TOKENS - 1)).astype("int64")
    inside = np.ones(n + 1, bool)
    inside[n] = False
    for end in starts[1:-1]:
        inside[max(0, end - window + 1):min(end, n)] = False
    # A text shorter than a window has none, even where the loop above left its first positions alone.
    opens = inside[:n].copy()
    opens[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:n - 1]
    closes = inside[:n].copy()
    closes[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:n]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return Runs(first, last, grams[anchor[first]], StretchHash(codes, 1).of(first, last + window))


def anchors_of(hashes: StretchHash, first: np.ndarray, last: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Where the anchors of runs of windows first..last lie, as `anchored_runs` chose them."""
    places = last[:, None] + np.arange(window - gram + 1)
    within = places <= (first + window - gram)[:, None]
    places = np.where(within, places, last[:, None])
    rank = anchor_rank(hashes.of(places, places + gram)) >> _POSITION_BITS
    return last + np.argmin(np.where(within, rank, ~np.uint64(0)), axis=1)
