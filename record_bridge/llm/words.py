"""Words and word shingles of Arrow text columns as 64-bit hashes, computed on whole batches.

A word is a run of characters other than ASCII white space, with A-Z lower-cased. Two different words
share a hash with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once; the working arrays take about 30 bytes for each.
_BLOCK = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, and where each text's words begin (one more entry at the end).

    Null texts have no words.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]

    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    ends = np.append(starts[1:], len(data))
    out = np.empty(len(starts), np.uint64)
    powers = _powers(1 << 10)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        low, high = starts[at], ends[to - 1]
        begin = starts[at:to] - low
        lengths = ends[at:to] - starts[at:to]
        if lengths.max() > len(powers):
            powers = _powers(int(lengths.max()))
        place = np.arange(high - low) - np.repeat(begin, lengths)
        out[at:to] = np.add.reduceat(_BYTE[data[low:high]] * powers[place], begin)
        at = to
    return mix(out), np.searchsorted(starts, offsets).astype(np.int64)


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words gives its whole word sequence as one shingle, a text without words none.
    """
    hashes, begins = word_hashes(column)
    joined = hashes.copy()
    for k in range(1, min(width, len(hashes))):
        joined[: len(hashes) - k] = joined[: len(hashes) - k] * _STEP + hashes[k:]
    joined = mix(joined)
    for low, high in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if high - low >= width:
            yield np.unique(joined[low:high - width + 1])
        elif high > low:
            short = np.array([high - low], np.uint64)
            for at in range(low, high):
                short = mix(short * _STEP + hashes[at:at + 1])
            yield short
        else:
            yield np.zeros(0, np.uint64)
