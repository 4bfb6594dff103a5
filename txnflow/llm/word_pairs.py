"""Hashed word and word-pair features of texts, a whole batch of documents at a time.

CRC-32 is linear but for a constant that depends on the length alone. So a
table of what each byte value adds at each distance from the end of a feature
replaces the byte-by-byte loop: look up every byte of every feature at once and
XOR the results feature by feature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes a feature may have before it is folded in blocks of this size.
DEPTH = 64
# Documents are read in groups of about this many bytes, and their words in runs of as many.
STEP = 1 << 18

# Digits, letters and every byte of a character beyond ASCII belong to words; A-Z count as a-z.
LOWER = np.arange(256, dtype="uint8")
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    IN_WORD[first:last + 1] = True


def _contributions() -> np.ndarray:
    """Row d, column b: what byte b adds to a checksum that ends d bytes later."""
    bits = np.arange(256, dtype="uint32")
    for _ in range(8):
        bits = (bits >> 1) ^ np.where(bits & 1, np.uint32(0xEDB88320), np.uint32(0))
    rows = [bits]
    for _ in range(DEPTH - 1):
        rows.append((rows[-1] >> 8) ^ bits[rows[-1] & 255])
    return np.array(rows)


ADDS = _contributions()
OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(DEPTH + 1)], dtype="uint32")


def _xor_spans(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XOR of the contributions of each span's bytes; spans hold 1 to DEPTH bytes."""
    firsts = np.cumsum(lengths) - lengths
    nth = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    from_end = np.repeat(lengths - 1, lengths) - nth
    return np.bitwise_xor.reduceat(ADDS.ravel()[from_end * 256 + text[np.repeat(starts, lengths) + nth]], firsts)


def span_checksums(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of `text`; no span is empty."""
    out = np.empty(len(starts), dtype="uint32")
    short = lengths <= DEPTH
    if short.any():
        out[short] = _xor_spans(text, starts[short], lengths[short]) ^ OF_LENGTH[lengths[short]]
    if not short.all():
        out[~short] = _fold_blocks(text, starts[~short], lengths[~short])
    return out


def _fold_blocks(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Long spans: a first block that may be shorter, then whole blocks, each moving the sum so far by DEPTH bytes."""
    blocks = -(-lengths // DEPTH)
    firsts = np.cumsum(blocks) - blocks
    nth = np.arange(blocks.sum()) - np.repeat(firsts, blocks)
    head = lengths - (blocks - 1) * DEPTH
    begin = np.repeat(starts, blocks) + np.where(nth, np.repeat(head, blocks) + (nth - 1) * DEPTH, 0)
    values = _xor_spans(text, begin, np.where(nth, DEPTH, np.repeat(head, blocks)))
    total = values[firsts]
    order = np.argsort(-blocks, kind="stable")
    for n in range(1, blocks.max()):
        going = order = order[blocks[order] > n]
        moved = total[going]
        total[going] = values[firsts[going] + n] ^ np.bitwise_xor.reduce(
            [ADDS[DEPTH - 1 - i][moved >> (8 * i) & 255] for i in range(4)])
    distinct, which = np.unique(lengths, return_inverse=True)
    return total ^ np.array([zlib.crc32(bytes(n)) for n in distinct.tolist()], dtype="uint32")[which]


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows with about STEP bytes in all; a longer text is a run of its own."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP, "right")) - 1)
        yield at, end
        at = end


def hashed_features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row, bucket) of every word and every pair of neighbouring words, repeats included.

    Null and empty texts, and texts without words, have none. Beside the batch
    itself this takes some ten bytes for each byte of the longest text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")
    for first, last in _groups(offsets):
        text, edges = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        # A blank goes before each text, so that no word runs on into the next text.
        inside = np.insert(IN_WORD[text], edges, False)
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = turns[::2], turns[1::2]
        rows = np.searchsorted(edges + np.arange(len(edges)), starts, "right") - 1
        starts, lengths = starts - rows, ends - starts
        ends_at = np.cumsum(lengths + 1)
        at = 0
        while at < len(starts):
            # One word more than the run has, for the pair that reaches over its end.
            end = max(at + 1, int(np.searchsorted(ends_at, ends_at[at] + STEP)))
            run = slice(at, end + 1)
            size = lengths[run]
            begin = np.cumsum(size + 1) - size - 1
            joined = np.full(int((size + 1).sum()), 32, dtype="uint8")
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            joined[np.repeat(begin, size) + nth] = LOWER[text[np.repeat(starts[run], size) + nth]]
            own = end - at
            paired = np.flatnonzero(rows[run][1:] == rows[run][:-1])
            sums = span_checksums(joined, np.concatenate([begin[:own], begin[paired]]),
                                  np.concatenate([size[:own], size[paired] + 1 + size[paired + 1]]))
            yield first + np.concatenate([rows[at:end], rows[run][paired]]), sums % np.uint32(buckets)
            at = end
