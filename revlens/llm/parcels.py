"""Many small records sent through a shuffle as a few rows.

A task sorts its records by where they go and packs each target's records
into one row of binary columns.  Spark shuffles and retries these rows like
any others, at a fraction of the cost of a row for each record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


_ZSTD = pa.Codec("zstd", 1)


def squeeze(data: bytes) -> bytes:
    """Compressed text; it packs much tighter than the shuffle's own codec gets it."""
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of the given spans, one after the other."""
    ends = np.cumsum(lengths)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


def ddl(target: str, columns: Iterable[str]) -> str:
    return f"{target} int, " + ", ".join(f"{c} binary" for c in columns)


def pack(target: str, to: np.ndarray, columns: dict[str, np.ndarray], text: tuple[str, np.ndarray, np.ndarray, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """One row for each target; ``text`` is (column, bytes, starts, lengths) of a text with each record."""
    if not len(to):
        return
    order = np.argsort(to, kind="stable")
    to = to[order]
    cuts = np.append(np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1]))), len(to))
    out = {target: pa.array(to[cuts[:-1]].astype(np.int32))}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    if text:
        name, data, starts, lengths = text
        starts, lengths = starts[order], lengths[order]
        out[name] = pa.array([squeeze(gather(data, starts[a:b], lengths[a:b]).tobytes()) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    yield pa.RecordBatch.from_pydict(out)


def unpack(tables: Iterable[pa.RecordBatch | pa.Table], kinds: dict[str, type], text: str | None = None) -> list[np.ndarray]:
    """All records of the given rows, column by column; ``text`` names the text column."""
    found = {name: bytearray() for name in kinds}  # grown in place, so that no piece is held twice
    for table in tables:
        for name in kinds:
            for x in table.column(name):
                if x.is_valid:
                    found[name] += unsqueeze(x.as_py()) if name == text else x.as_buffer()
    return [np.frombuffer(data, kind) for data, kind in zip(found.values(), kinds.values())]
