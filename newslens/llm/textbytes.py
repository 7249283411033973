"""Word and shingle hashes of whole text columns, vectorised over their UTF-8 bytes.

Words are runs of bytes other than ASCII white space. Every function takes an Arrow string array, as it arrives in ``mapInArrow``,
and works on slices of bounded size, so that memory follows the longest text
and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Every ASCII character but letters and digits, for words without punctuation.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_MULTIPLIER, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, their bytes, row offsets into those bytes).

    A slice ends before the row that would take it over ``limit`` bytes; a
    longer row comes alone. Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a slice and, per row, where its words begin (one more entry than rows).

    ``gaps`` marks the bytes that part words.
    """
    if not len(data):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of the bytes of each span; with ``fold_case``, A-Z count as a-z."""
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    if len(data) > len(_POWERS[0]):
        _POWERS[:] = [_powers(_MULTIPLIER, len(data)), _powers(_INVERSE, len(data))]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _POWERS[0][: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _POWERS[1][start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded hashes of all words of a slice and, per row, where its words begin."""
    start, end, at = word_spans(data, offsets)
    return span_hashes(data, start, end), at


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its runs of ``width`` words).

    A text with fewer words is one shingle, its whole word sequence; a text
    without words has none.
    """
    for first, data, offsets in text_slices(texts):
        words, at = word_hashes(data, offsets)
        runs = np.zeros(len(words), dtype=np.uint64)
        for k in range(width):
            runs[: len(words) - k] = runs[: len(words) - k] * _MULTIPLIER + words[k:]
        runs = mix(runs)
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            if b - a >= width:
                yield first + i, np.unique(runs[a : b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = np.uint64((int(short) * int(_MULTIPLIER) + int(w)) & 0xFFFFFFFFFFFFFFFF)
                yield first + i, mix(np.array([short], dtype=np.uint64))
            else:
                yield first + i, np.empty(0, dtype=np.uint64)
