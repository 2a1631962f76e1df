"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases whose borders depend only on the few symbols
around them: deterministic coin tossing turns each symbol into a tiny label by
where it first differs from its left neighbour, and local minima of the labels
start phrases.  Phrases get names from their contents and are parsed again,
level by level.  Equal passages therefore get equal names inside, wherever
they stand.  The fingerprint samples the names of two levels: one byte for
each of ``BINS`` bins, taken from the bin's smallest name.

Equal texts have equal fingerprints.  Null and empty texts share the
fingerprint of zeros.  The work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from revlens.llm.texts import chunks, mix

BINS = 64
#: Levels whose phrase names make up the fingerprint: some ten and some thirty bytes long.
LEVELS = (2, 3)
_FOLD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(64, _FOLD))


def _toss(labels: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which neighbours differ, plus that bit."""
    apart = labels ^ left
    place = np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    return place * np.uint64(2) + (labels >> place & np.uint64(1))


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level's phrases and where each text's begin."""
    opens = np.zeros(len(symbols), dtype=bool)
    opens[first] = True
    fresh = opens.copy()
    fresh[1:] |= symbols[1:] != symbols[:-1]
    start = np.flatnonzero(fresh)
    run = np.diff(np.append(start, len(symbols))).astype(np.uint64)
    symbols, opens = mix(symbols[start] * _FOLD + run), opens[start]  # a run of one symbol is a symbol of its own
    labels = symbols
    for _ in range(4):  # 64 bits to 128 values, then 14, 8 and 6
        left = np.concatenate(([np.uint64(0)], labels[:-1]))
        left[opens] = labels[opens] ^ np.uint64(1)
        labels = _toss(labels, left)
    left, right = np.concatenate(([np.uint64(99)], labels[:-1])), np.concatenate((labels[1:], [np.uint64(99)]))
    right[:-1][opens[1:]] = 99
    start = np.flatnonzero(opens | ((labels < left) & (labels < right)))
    length = np.diff(np.append(start, len(symbols)))
    place = np.minimum(np.arange(len(symbols)) - np.repeat(start, length), 63)
    names = mix(np.add.reduceat(symbols * _POWERS[place], start) + length.astype(np.uint64))
    return names, np.flatnonzero(opens[start])


def sketch(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``BINS`` bytes for each text."""
    texts = len(offsets) - 1
    best = np.full(texts * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        names, first = data.astype(np.uint64) + np.uint64(1), offsets[full]
        for level in range(1, max(LEVELS) + 1):
            names, first = parse(names, first)
            if level in LEVELS:
                owner = np.repeat(full, np.diff(np.append(first, len(names))))
                keys = mix(names + np.uint64(level))
                np.minimum.at(best, owner * BINS + (keys >> np.uint64(58)).astype(np.int64), keys << np.uint64(6))
    best = best.reshape(texts, BINS)
    empty = best == np.iinfo(np.uint64).max
    for turn in range(1, BINS):  # an empty bin takes over the next full one's name, changed by the distance
        missing = empty & (best == np.iinfo(np.uint64).max)
        if not missing[full].any():
            break
        lent = np.roll(np.where(empty, np.iinfo(np.uint64).max, best), -turn, axis=1)
        take = missing & (lent != np.iinfo(np.uint64).max)
        best[take] = mix(lent[take] + np.uint64(turn))
    out = (mix(best) & np.uint64(255)).astype(np.uint8)
    out[np.diff(offsets) == 0] = 0
    return out


def fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each row's text as a hexadecimal string."""
    kept = [c for c in docs.columns if c != name or c == text_col]
    schema = StructType([docs.schema[c] for c in kept]).add(name, StringType())

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes().hex() for _, _, data, offsets in chunks(batch.column(text_col)) for row in sketch(data, offsets)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.string())], names=[*kept, name])

    return docs.mapInArrow(named, schema)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common phrases (0 to 1): equal bins, less those equal by chance."""
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    equal = F.size(F.filter(bins, lambda i: F.substring(left, i * 2 + 1, F.lit(2)) == F.substring(right, i * 2 + 1, F.lit(2))))
    return F.greatest(F.lit(0.0), (equal / BINS - 1 / 256) / (1 - 1 / 256))
