"""Whole-batch text arithmetic on UTF-8 bytes.

The functions work on the concatenated bytes of many documents at once
(``data``, with ``offsets`` of length documents + 1), so a task handles a
batch of texts with a few array operations instead of a loop over words.
All word separators and case changes used here are ASCII, which UTF-8 never
mixes into longer characters, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

#: Words are what stands between these: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[_SPACES] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SYMBOLS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower case of A-Z and of the accented capitals of Western European languages."""
    lower = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    lower[accented] += 32
    return lower


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stays distinct)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 64)
        for base, name in ((_BASE, "_powers"), (_INVERSE, "_inverses")):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            globals()[name] = np.multiply.accumulate(p)
    return _powers, _inverses


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else pa.binary()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(kind)
    _, ends, data = column.buffers()
    width = np.int64 if kind == pa.large_binary() else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole documents of about ``max_bytes``
    (a longer document stands alone): first row, end row, bytes, offsets."""
    data, offsets = text_bytes(column)
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1)
        own = offsets[low : high + 1]
        yield low, high, data[own[0] : own[-1]], own - own[0]
        low = high
    # Python workers outlive their tasks and would keep what earlier batches took.
    pa.default_memory_pool().release_unused()


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every word; no word crosses documents."""
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = offsets[:-1]
    cut = cut[cut < len(data)]
    begins[cut] = inside[cut]
    cut = cut[cut > 0] - 1
    ends[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever it stands."""
    powers, inverses = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingles(hashes: np.ndarray, docs: np.ndarray, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``n`` words; with ``short``, a document
    of fewer words gives its whole sequence as one."""
    if not len(hashes):
        return hashes, docs
    total = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n):
        total += hashes[k : k + len(total)] * _grown(n + 1)[0][k]
    whole = docs[: len(total)] == docs[n - 1 :] if len(total) else np.zeros(0, bool)
    out, own = mix(total[whole]), docs[: len(total)][whole]
    if short:
        first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
        count = np.diff(np.append(first, len(docs)))
        few = count < n
        if few.any():
            weights = _grown(n + 1)[0]
            place = np.arange(len(docs)) - np.repeat(first, count)
            sums = np.add.reduceat(hashes * weights[np.minimum(place, n)], first)
            out = np.concatenate((out, mix(sums[few] + count[few].astype(np.uint64))))
            own = np.concatenate((own, docs[first[few]]))
    return out, own
