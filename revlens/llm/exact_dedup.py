"""Exact duplicates by an extendible-hash index of all texts.

The index is a folder of Parquet files in which each distinct text has one
entry: its SHA-256, how many rows have it and which of them stays.  Entries lie
in buckets by the leading bits of the digest.  A directory maps leading bits to
buckets; a bucket that holds more text than ``BUCKET_BYTES`` is split in two, and
the directory doubles when the bucket was as deep as it.

1. Digests of all rows are counted to size the buckets and lay out the directory.
2. Tasks compare the texts they read and send each distinct one once, compressed,
   to the task that owns its range of buckets.  A third of all rows may be copies
   of one text: they cost one text for each batch read.
3. Owners go through their buckets one at a time.  Texts whose keys are equal form
   a chain and are compared byte by byte.  Memory is bounded by a bucket's
   distinct text.
4. Every row looks up its digest.

Null texts count as empty.  Of equal texts the row with the largest id stays; a row
without an id only stays if no copy has one, and of rows that repeat that id one stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.groups import join_groups
from revlens.llm.parcels import squeeze, unsqueeze
from revlens.session import ensure_checkpoint_dir, new_run_dir

BUCKET_BYTES = 32 << 20
#: Distinct text that a task gathers before it sends it.
BATCH_BYTES = 32 << 20
#: Leading bits of a digest that address its bucket, and bytes that make its key in the chain.
ADDRESS_BITS, KEY_BYTES = 32, 8

_NO_ID = -(1 << 63)


def directory(cells: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every slot, buckets in order of their range.

    ``cells`` holds the load of equal ranges of the address space, a power of two of them."""
    bits = len(cells).bit_length() - 1
    before = np.concatenate(([0], np.cumsum(cells)))
    slots, depth, last = np.zeros(1, np.int64), 0, 0
    waiting = [(0, 0, 0)]  # bucket, its leading bits, how many they are
    while waiting:
        bucket, prefix, own = waiting.pop()
        load = before[(prefix + 1) << (bits - own)] - before[prefix << (bits - own)]
        if load <= capacity or own == bits:
            continue
        if own == depth:
            slots, depth = np.repeat(slots, 2), depth + 1
        last, half = last + 1, 1 << (depth - own - 1)
        slots[(2 * prefix + 1) * half : (2 * prefix + 2) * half] = last
        waiting += [(bucket, 2 * prefix, own + 1), (last, 2 * prefix + 1, own + 1)]
    return np.concatenate(([0], np.cumsum(slots[1:] != slots[:-1])))


def distinct_texts(rows: list[tuple[int | None, bytes]]) -> dict[bytes, list[int]]:
    """Of each text: its rows, the largest id and how many rows have that id."""
    found: dict[bytes, list[int]] = {}
    for doc_id, text in rows:
        merge(found.setdefault(text, [0, _NO_ID, 0]), 1, _NO_ID if doc_id is None else doc_id, 1)
    return found


def merge(entry: list[int], rows: int, top: int, ties: int) -> None:
    entry[0] += rows
    if top > entry[1]:
        entry[1:] = top, ties
    elif top == entry[1]:
        entry[2] += ties


def chained(parcels: Iterator[tuple[bytes, bytes, bytes]], key_bytes: int = KEY_BYTES) -> Iterator[tuple[bytes, list[int]]]:
    """Digest and entry of every distinct text in one bucket's parcels."""
    chains: dict[bytes, list[tuple[bytes, bytes, list[int]]]] = {}
    for digests, counts, texts in parcels:
        text, at = unsqueeze(texts), 0
        for k, (length, *own) in enumerate(np.frombuffer(counts, np.int64).reshape(-1, 4).tolist()):
            digest, one = digests[32 * k : 32 * k + 32], text[at : at + length]
            at += length
            chain = chains.setdefault(digest[:key_bytes], [])
            for _, other, entry in chain:
                if other == one:
                    merge(entry, *own)
                    break
            else:
                chain.append((digest, one, own))
    for chain in chains.values():
        for digest, _, entry in chain:
            yield digest, entry


def build_index(docs: DataFrame, digests: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of ``docs`` to ``folder``; ``digests`` has ``digest`` and ``n_bytes`` of every row."""
    spark = docs.sparkSession
    sizes = digests.groupBy("digest").agg(F.max("n_bytes").alias("n_bytes")).select(F.conv(F.substring("digest", 1, ADDRESS_BITS // 4), 16, 10).cast("long").alias("address"), "n_bytes")
    held = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(ADDRESS_BITS, max(1, held // BUCKET_BYTES).bit_length() + 2)  # a few cells for each bucket
    loads = sizes.groupBy(F.shiftright("address", ADDRESS_BITS - bits).alias("cell")).agg(F.sum("n_bytes").alias("load")).toArrow()
    cells = np.zeros(1 << bits, np.int64)
    cells[loads["cell"].to_numpy()] = loads["load"].to_numpy()
    slots = directory(cells, BUCKET_BYTES)
    shift, buckets = ADDRESS_BITS - (len(slots).bit_length() - 1), int(slots[-1]) + 1
    owners = min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def parcelled(found: dict[bytes, list[int]]) -> pa.RecordBatch:
        dealt: dict[int, list] = {}
        for text, entry in found.items():
            digest = sha256(text).digest()
            dealt.setdefault(int(slots[int.from_bytes(digest[: ADDRESS_BITS // 8], "big") >> shift]), []).append((digest, [len(text), *entry], text))
        parcels = [(b, b"".join(d for d, _, _ in own), np.array([c for _, c, _ in own], np.int64).tobytes(), squeeze(b"".join(t for _, _, t in own))) for b, own in dealt.items()]
        return pa.RecordBatch.from_pylist([dict(zip(("bucket", "digests", "counts", "texts"), p)) for p in parcels],
                                          pa.schema({"bucket": pa.int32(), "digests": pa.binary(), "counts": pa.binary(), "texts": pa.binary()}))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            for text, entry in distinct_texts(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())).items():
                if text not in found:
                    held += len(text)
                merge(found.setdefault(text, [0, _NO_ID, 0]), *entry)
            if held > BATCH_BYTES:
                yield parcelled(found)
                found, held = {}, 0
        if found:
            yield parcelled(found)

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, parcels in by_bucket(batches):
            digests, entries = zip(*chained(parcels))
            rows, top, ties = np.array(entries, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), bucket, np.int32)), pa.array([d.hex() for d in digests]), pa.array(rows),
                                              pa.array(top, mask=top == _NO_ID), pa.array(ties)], names=["bucket", "digest", "group_size", "keep_id", "ties"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    parcels = rows.mapInArrow(sent, "bucket int, digests binary, counts binary, texts binary")
    ranges = parcels.repartitionById(owners, F.floor(F.col("bucket") * F.lit(owners) / buckets).cast("int")).sortWithinPartitions("bucket")
    ranges.mapInArrow(owned, "bucket int, digest string, group_size long, keep_id long, ties long").write.parquet(folder)
    return spark.read.parquet(folder)


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[bytes, bytes, bytes]]]]:
    """The parcels of each bucket in turn, read as they are needed."""
    rows = ((b, parcel) for batch in batches for b, *parcel in zip(*(batch.column(i).to_pylist() for i in range(4))))
    for bucket, own in groupby(rows, key=lambda row: row[0]):
        yield bucket, (parcel for _, parcel in own)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """``doc_id``, ``keep_id`` (of the row that stays), ``group_size``, ``kept`` and ``text_sha256`` of every row.

    ``folder`` takes the index; it must not exist yet."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("n_bytes"), F.monotonically_increasing_id().alias("row")).checkpoint()
    index = build_index(docs, digests, folder or new_run_dir(spark, "text-index"), id_col, text_col)
    found = join_groups(digests, index, ["digest"], "group_size", digests.count())
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    repeated = index.where("ties > 1")
    if repeated.isEmpty():
        found = found.withColumn("kept", kept)
    else:
        firsts = digests.join(repeated.select("digest", F.col("keep_id").alias("doc")), "digest").where(F.col("doc_id").eqNullSafe(F.col("doc"))).groupBy("digest").agg(F.min("row").alias("row"))
        found = found.join(firsts.select("row", F.lit(True).alias("first")), "row", "left").withColumn("kept", kept & ((F.col("ties") == 1) | F.col("first").isNotNull()))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
