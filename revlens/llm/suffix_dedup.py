"""Exact removal of passages that repeat across documents, by suffix sorting.

Every byte is removed that is covered by a string of ``length`` bytes which
also starts in a document with a smaller id.  A full suffix table of the
corpus would be fifty times its size, so only suffixes that can repeat are
sorted:

1. Each string of ``length`` bytes is marked by the smallest hash of the short
   grams in it.  Equal strings have equal marks, and neighbouring strings mostly
   share theirs, so a document has one mark for some twenty bytes.  Marks that
   only one document has are dropped.
2. The strings that share a remaining mark travel together as one suffix that
   starts with the marked gram.  Sampled splitters range-partition the suffixes
   by their leading bytes.
   Of suffixes that are equal as a whole, each group of documents sends one.
3. Each bucket first drops suffixes that are equal as a whole, then sorts the
   others' strings by multikey quicksort, eight bytes at a time, and marks all
   but those of the smallest id.  A gram can be so frequent that splitters fall
   among its suffixes; what a bucket has kept of such grams is then compared
   across the boundaries by packed hashes, one for each string and bucket at most.

Neither a passage in every document nor a hot source gathers rows in one task:
documents are dealt by a hash of their id and suffixes by their text, and a bucket gets at
most one copy of a suffix from each group of documents, however many hold it.

Null texts are empty.  Rows without an id are neither compared nor cut, and
rows of one id do not count as repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from revlens.llm import parcels
from revlens.llm.texts import chunks, mix, span_hashes
from revlens.session import bound_batches, ensure_checkpoint_dir

LENGTH = 50
GRAM = 16
#: Bytes of a suffix that splitters look at: the gram and some of what follows it.
LEADING = 24
SAMPLED_DOCUMENTS = 4_000
#: Bytes of rows that are dealt at a time; the more there are, the better each group's share packs.
DEALT_BYTES = 16 << 20
#: Marks that are dealt at a time; sorting them takes some 120 bytes for each.
DEALT_MARKS = 500_000
#: Strings that a bucket sorts at a time (those of one gram always together).
SORTED_STRINGS = 100_000
#: Bytes of a mark that travel, besides what the bucket tells of it.
MARK_BYTES = 5
_PLACE_BITS = 24
#: Strings that are marked at a time; a run is cut there, which costs nothing but one more run.
MARKED_STRINGS = 1 << 17
#: Stands for the gram's place where a record is a span that is known to repeat.
SETTLED = -1
_SUFFIX = {"ids": np.int64, "first": np.int32, "strings": np.int32, "gram": np.int32, "bytes": np.uint8}


def suffixes(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one mark: the run's first string, its
    number of strings, where its marked gram stands, the mark and the document."""
    out = []
    for low in range(0, max(len(data) - length + 1, 0), MARKED_STRINGS):
        part = data[low : low + MARKED_STRINGS + length - 1]
        grams = np.arange(len(part) - GRAM + 1)
        marks = span_hashes(part, grams, grams + GRAM)
        least = (marks & ~np.uint64((1 << _PLACE_BITS) - 1)) | grams.astype(np.uint64)
        span, width = length - GRAM + 1, 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        strings = np.arange(len(least))
        doc = np.searchsorted(offsets, strings + low, side="right") - 1
        inside = np.flatnonzero(strings + low + length <= offsets[doc + 1])
        if not len(inside):
            continue
        place, doc = least[inside] & np.uint64((1 << _PLACE_BITS) - 1), doc[inside]
        fresh = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1]))))
        at = place[fresh].astype(np.int64)
        out.append((inside[fresh] + low, np.diff(np.append(fresh, len(inside))), at + low, marks[at], doc[fresh]))
    if not out:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none
    return tuple(np.concatenate(x) for x in zip(*out))


def sort_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings and, in that order, a number for each distinct one.

    Multikey quicksort with eight bytes as a key: strings are sorted by one key,
    and only those that tie go on to the next."""
    order, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    open_ = np.arange(len(starts))  # places whose strings still tie with a neighbour's
    for depth in range(0, length, 8):
        if not len(open_):
            break
        own = starts[order[open_]]
        key = np.zeros(len(open_), dtype=np.uint64)
        for k in range(depth, min(depth + 8, length)):
            key = key << np.uint64(8) | data[own + k]
        inner = np.lexsort((key, group[open_]))
        order[open_] = order[open_][inner]
        key, own_group = key[inner], group[open_]
        split = np.zeros(len(open_), dtype=np.int64)
        split[1:] = (key[1:] != key[:-1]) | (own_group[1:] != own_group[:-1])
        # A group's number is the place of its first string.
        first = np.where(np.concatenate(([True], split[1:] > 0)), open_, 0)
        group[open_] = np.maximum.accumulate(first)
        alone = np.concatenate((group[open_][1:] != group[open_][:-1], [True])) & (group[open_] == open_)
        open_ = open_[~alone]
    return order, group


def _covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they touch or overlap."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[fresh], ends[np.append(np.flatnonzero(fresh)[1:] - 1, len(ends) - 1)]


def _joined(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of many documents, joined where those of one document touch or overlap."""
    if not len(doc_id):
        return doc_id, start, end
    place = np.argsort(doc_id, kind="stable")
    doc_id, start, end = doc_id[place], start[place], end[place]
    number = np.cumsum(np.concatenate(([0], doc_id[1:] != doc_id[:-1])))
    wide = int(end.max()) + 1
    start, end = _covered(number * wide + start, number * wide + end)
    return doc_id[np.searchsorted(number, start // wide)], start % wide, end - start + start % wide


def _copies(ids: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which suffixes a document with a smaller id has too; ``whole`` names equal ones."""
    order = np.lexsort((ids, whole))
    head = np.flatnonzero(np.concatenate(([True], whole[order][1:] != whole[order][:-1])))
    least = np.empty(len(ids), dtype=np.int64)
    least[order] = np.repeat(ids[order][head], np.diff(np.append(head, len(ids))))
    return ids > least


def _repeated_marks(docs: DataFrame, groups: int, length: int) -> DataFrame:
    """For each group of documents: ids and marks (their low half) that other documents have too."""
    buckets = groups // 4

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, ids, held = [], [], 0
        for batch in batches:
            doc_id = batch.column(0).to_numpy(zero_copy_only=False)
            for low, _, data, offsets in chunks(batch.column(1)):
                *_, mark, doc = suffixes(data, offsets, length)
                marks.append(mark)
                ids.append(doc_id[low + doc])
                held += len(mark)
                if held >= DEALT_MARKS:
                    yield from parcelled(np.concatenate(marks), np.concatenate(ids))
                    marks, ids, held = [], [], 0
        if held:
            yield from parcelled(np.concatenate(marks), np.concatenate(ids))

    def parcelled(mark: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((ids, mark))
        mark, ids = mark[order], ids[order]
        fresh = np.ones(len(mark), dtype=bool)
        fresh[1:] = (mark[1:] != mark[:-1]) | (ids[1:] != ids[:-1])
        mark, ids = mark[fresh], ids[fresh]
        first = np.flatnonzero(np.concatenate(([True], mark[1:] != mark[:-1])))
        many = np.diff(np.append(first, len(mark))) > 1
        # Marks that repeat right here are settled: all but two documents go straight to the answer.
        place = np.arange(len(mark)) - np.repeat(first, np.diff(np.append(first, len(mark))))
        settled = np.repeat(many, np.diff(np.append(first, len(mark)))) & (place > 1)
        yield from sent(mark[~settled], ids[~settled], ((mark[~settled] >> np.uint64(8 * MARK_BYTES)) % np.uint64(buckets)).astype(np.int64), False)
        yield from sent(mark[settled], ids[settled], ids[settled] % buckets, True)

    def sent(mark: np.ndarray, ids: np.ndarray, to: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((ids, to))
        mark, ids, to = mark[order], ids[order], to[order]
        cuts = np.append(np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))[: len(to)], len(to))
        for a, b in zip(cuts[:-1], cuts[1:]):
            first = np.flatnonzero(np.concatenate(([True], ids[a + 1 : b] != ids[a : b - 1])))
            runs = np.diff(np.append(first, b - a)).astype(np.int32)
            # Part of a mark is enough: two that look alike only let one more suffix through.
            short = mark[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES]
            yield pa.RecordBatch.from_arrays([pa.array([int(to[a])], pa.int32()), pa.array([settled]), *(pa.array([x.tobytes()], pa.binary()) for x in (short, runs, ids[a:b][first]))],
                                             names=["bucket", "settled", "marks", "runs", "ids"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, ids, settled = [], [], []
        for batch in batches:
            for to, done, mark, runs, listed in zip(*(batch.column(i).to_pylist() for i in range(5))):
                short = np.frombuffer(mark, np.uint8).reshape(-1, MARK_BYTES)
                wide = np.zeros((len(short), 8), np.uint8)
                wide[:, :MARK_BYTES] = short
                marks.append(wide.view("<u8").ravel())
                ids.append(np.repeat(np.frombuffer(listed, np.int64), np.frombuffer(runs, np.int32)))
                settled.append(np.full(len(marks[-1]), done))
        if marks:
            mark, doc_id, known = np.concatenate(marks), np.concatenate(ids), np.concatenate(settled)
            order = np.lexsort((doc_id, mark))
            mark, doc_id, known = mark[order], doc_id[order], known[order]
            first = np.flatnonzero(np.concatenate(([True], mark[1:] != mark[:-1])))
            size = np.diff(np.append(first, len(mark)))
            shared = np.repeat(doc_id[first] != doc_id[first + size - 1], size) | known
            mark, doc_id = mark[shared], doc_id[shared]
            order = np.argsort(doc_id, kind="stable")
            mark, doc_id = mark[order], doc_id[order]
            yield from parcels.pack("part", part_of(doc_id, groups), {"ids": doc_id, "marks": mark.astype(np.uint32)})

    rows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(dealt, "bucket int, settled boolean, marks binary, runs binary, ids binary")
    return rows.repartitionById(buckets, "bucket").mapInArrow(answered, "part int, ids binary, marks binary")


def part_of(ids: np.ndarray, groups: int) -> np.ndarray:
    """The group of documents that each id belongs to."""
    return (mix(ids.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _dealt(docs: DataFrame, id_col: str, groups: int) -> DataFrame:
    """All rows by group of documents, the share of a group in some batches compressed as one."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= DEALT_BYTES:
                yield shared(held)
                size = 0
        if held:
            yield shared(held)
        pa.default_memory_pool().release_unused()

    def shared(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.chunked_array([b.column(id_col) for b in batches]).cast(pa.int64()).combine_chunks()
        part = np.where(ids.is_valid().to_numpy(zero_copy_only=False), part_of(ids.fill_null(0).to_numpy(), groups), np.arange(len(ids)) % groups)
        order = np.argsort(part, kind="stable")
        part = part[order]
        cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))).tolist() if len(part) else []
        first, found = np.cumsum([0, *(len(b) for b in batches)]), []
        for low, high in zip(cuts, cuts[1:] + [len(part)]):
            # Only one group's rows are copied at a time, not the texts of all.
            own = np.split(order[low:high], np.searchsorted(order[low:high], first[1:-1]))
            rows = pa.Table.from_batches([b.take(pa.array(at - start)) for b, at, start in zip(batches, own, first) if len(at)])
            with pa.BufferOutputStream() as sink:
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1))) as stream:
                    stream.write_table(rows.combine_chunks())
                found.append(sink.getvalue().to_pybytes())
        batches.clear()
        return pa.RecordBatch.from_arrays([pa.array(part[cuts].astype(np.int32)), pa.array(found, pa.binary())], names=["part", "rows"])

    return docs.mapInArrow(packed, "part int, rows binary")


def _undealt(packed: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(rows).read_all() for rows in packed.column("rows").to_pylist()]).combine_chunks()


def _leading(data: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first bytes of the suffixes at ``at``, padded with zeros after ``ends``."""
    place = at[:, None] + np.arange(LEADING)
    return np.where(place < ends[:, None], data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8)


def _splitters(docs: DataFrame, buckets: int, length: int) -> np.ndarray:
    """Leading bytes that cut a sample of the suffixes into equal parts."""

    def led(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                _, _, at, _, doc = suffixes(data, offsets, length)
                some = np.random.default_rng(len(data)).permutation(len(at))[: max(1, len(at) // 50)]
                found = _leading(data, offsets[doc[some] + 1], at[some])
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary())], names=["leading"])

    sample = docs.where("text is not null").select("text").sample(0.02, 7).limit(SAMPLED_DOCUMENTS)
    found = sorted(r[0] for r in sample.mapInArrow(led, "leading binary").collect())
    cuts = sorted({found[len(found) * i // buckets] for i in range(1, buckets)}) if found else []
    return np.array(cuts, dtype=f"S{LEADING}")


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole characters only."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def moving_suffixes(texts: pa.Table, marked: pa.Table, splitters: np.ndarray, groups: int, length: int = LENGTH) -> pa.Table:
    """The suffixes of one group of documents whose marks repeat, by bucket."""
    ids, marks = parcels.unpack([marked], {"ids": np.int64, "marks": np.uint32})
    wanted = np.unique(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ marks)
    out, found, at_byte = [], [], 0
    if len(wanted) and len(texts):
        texts = texts.combine_chunks()
        doc_id = texts.column("doc_id").to_numpy(zero_copy_only=False)
        for low, _, data, offsets in chunks(texts.column("text").chunk(0)):
            first, strings, at, mark, doc = suffixes(data, offsets, length)
            own = doc_id[low + doc]
            asked = own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ mark.astype(np.uint32)
            hit = wanted[np.minimum(np.searchsorted(wanted, asked), len(wanted) - 1)] == asked
            first, strings, at, doc, own = first[hit], strings[hit], at[hit], doc[hit], own[hit]
            if len(first):
                leading = _leading(data, offsets[doc + 1], at).reshape(-1).view(f"S{LEADING}")
                whole = span_hashes(data, first, first + strings + length - 1) + (at - first).astype(np.uint64)
                found.append((leading, own, (first - offsets[doc]).astype(np.int32), strings.astype(np.int32), (at - first).astype(np.int32), whole, first + at_byte, data))
                at_byte += len(data)
    if found:
        leading, own, first, strings, gram, whole, start, data = map(np.concatenate, zip(*found))
        # Copies are settled here: only their spans travel, without text and dealt by document.
        gone = _copies(own, whole)
        ids, low, high = _joined(own[gone], first[gone].astype(np.int64), first[gone] + strings[gone].astype(np.int64) + length - 1)
        columns = {"ids": ids, "first": low.astype(np.int32), "strings": (high - low).astype(np.int32), "gram": np.full(len(ids), SETTLED, np.int32)}
        out.extend(parcels.pack("bucket", part_of(ids, groups // 4), columns, ("bytes", data, low, np.zeros(len(ids), np.int64))))
        order = np.flatnonzero(~gone)
        order = order[np.argsort(leading[order], kind="stable")]  # neighbours look alike and pack well
        columns = {"ids": own[order], "first": first[order], "strings": strings[order], "gram": gram[order]}
        out.extend(parcels.pack("bucket", np.searchsorted(splitters, leading[order], side="right"), columns, ("bytes", data, start[order], strings[order].astype(np.int64) + length - 1)))
    return pa.Table.from_batches(out) if out else pa.schema([("bucket", pa.int32()), *((k, pa.binary()) for k in _SUFFIX)]).empty_table()


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """All rows and columns of ``docs`` with ``spans`` (start and end bytes of what
    repeats, in order, none touching another), ``n_bytes`` and ``kept``, the other bytes.

    With ``whole_characters`` a span leaves out characters that it covers in part,
    so ``kept`` is valid text."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    own_ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    splitters = _splitters(own_ids, groups // 4, length)
    boundary_grams = np.unique(np.array([x.ljust(LEADING, b"\0")[:GRAM] for x in splitters.tolist()], dtype=f"S{GRAM}"))

    def taken(packed: pa.Table, marked: pa.Table) -> pa.Table:
        return moving_suffixes(_undealt(packed), marked, splitters, groups, length)

    def sent(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_id, start, end = _joined(doc_id, start, end)
        yield from labelled(part_of(doc_id, groups), False, doc_id, start, end.astype(np.int64))

    def labelled(to: np.ndarray, across: bool, ids: np.ndarray, start: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in parcels.pack("part", to, {"ids": ids, "starts": start.astype(np.int32), "ends": ends}):
            yield batch.append_column("across", pa.array([across] * len(batch)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans that repeat, by group of documents, and strings to compare across boundaries."""
        ids, first, strings, gram, data = parcels.unpack(batches, _SUFFIX, text="bytes")
        settled = gram == SETTLED
        out_ids, out_start = [ids[settled]], [first[settled].astype(np.int64)]
        out_end = [out_start[0] + strings[settled]]
        ids, first, strings, gram = (x[~settled] for x in (ids, first, strings, gram))
        if not len(ids):
            yield from sent(out_ids[0], out_start[0], out_end[0])
            return
        size = strings.astype(np.int64) + length - 1
        at = np.cumsum(size) - size
        # Suffixes equal as a whole: only those of the smallest document stay.
        whole = np.zeros(len(ids), dtype=np.uint64)
        low = 0
        while low < len(ids):
            high = max(low + 1, int(np.searchsorted(at, at[low] + (1 << 20))))
            part_ = data[at[low] : at[high - 1] + size[high - 1]]
            whole[low:high] = span_hashes(part_, at[low:high] - at[low], at[low:high] - at[low] + size[low:high]) + gram[low:high].astype(np.uint64)
            low = high
        gone = _copies(ids, whole)
        out_ids.append(ids[gone])
        out_start.append(first[gone].astype(np.int64))
        out_end.append(first[gone] + size[gone])
        # What stays meets the other suffixes that start with the same gram.
        kept = np.flatnonzero(~gone)
        grams = np.ascontiguousarray(data[(at[kept] + gram[kept])[:, None] + np.arange(GRAM)]).reshape(-1).view(f"S{GRAM}")
        _, kind = np.unique(grams, return_inverse=True)
        order = np.lexsort((ids[kept], kind))
        head = np.flatnonzero(np.concatenate(([True], kind[order][1:] != kind[order][:-1])))
        many = np.diff(np.append(head, len(order)))
        several = np.empty(len(kept), dtype=bool)
        several[order] = np.repeat(ids[kept][order][head] != ids[kept][order][np.append(head[1:], len(order)) - 1], many)
        split = np.isin(grams, boundary_grams)
        # Suffixes of one gram are compared together, and as many grams at a time as fit in memory.
        order = np.flatnonzero(several | split)
        order = order[np.argsort(kind[order], kind="stable")]
        many = np.cumsum(strings[kept[order]])
        turn = many // SORTED_STRINGS
        fresh = np.flatnonzero(np.concatenate(([True], kind[order][1:] != kind[order][:-1])))[: len(order)]
        cuts = np.append(fresh[np.concatenate(([True], turn[fresh][1:] != turn[fresh][:-1]))[: len(fresh)]], len(order))
        edges = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            wanted = kept[order[low:high]]
            row = np.repeat(wanted, strings[wanted])
            within = np.arange(len(row)) - np.repeat(np.cumsum(strings[wanted]) - strings[wanted], strings[wanted])
            places = at[row] + within
            sorted_, group = sort_strings(data, places, length)
            owner = ids[row[sorted_]]
            head = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            repeats = owner > np.repeat(np.minimum.reduceat(owner, head), np.diff(np.append(head, len(owner))))
            found = sorted_[repeats]
            out_ids.append(ids[row[found]])
            out_start.append(first[row[found]].astype(np.int64) + within[found])
            out_end.append(out_start[-1] + length)
            edge = sorted_[np.isin(row[sorted_], kept[split]) & ~repeats]
            for part_low in range(0, len(edge), 20_000):
                own = edge[part_low : part_low + 20_000]
                text, begins = data[places[own][:, None] + np.arange(length)].ravel(), np.arange(len(own)) * length
                edges.append((ids[row[own]], first[row[own]] + within[own], span_hashes(text, begins, begins + length)))
        if edges:
            own, start, name = map(np.concatenate, zip(*edges))
            yield from labelled((name % np.uint64(groups)).astype(np.int64), True, own, start, name)
        yield from sent(np.concatenate(out_ids), np.concatenate(out_start), np.concatenate(out_end))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of strings that a smaller id has in another bucket."""
        ids, start, name = parcels.unpack(batches, {"ids": np.int64, "starts": np.int32, "ends": np.uint64})
        if len(ids):
            order = np.lexsort((ids, name))
            ids, start, name = ids[order], start[order].astype(np.int64), name[order]
            head = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1])))
            late = ids > np.repeat(ids[head], np.diff(np.append(head, len(ids))))
            yield from sent(ids[late], start[late], start[late] + length)

    record = "part int, ids binary, starts binary, ends binary, across boolean"
    marked = _repeated_marks(own_ids, groups, length)
    moved = _dealt(own_ids, "doc_id", groups).groupBy("part").cogroup(marked.groupBy("part")).applyInArrow(taken, parcels.ddl("bucket", _SUFFIX))
    found = moved.repartitionById(groups // 4, "bucket").mapInArrow(compared, record).checkpoint()
    spans = found.where("not across").unionAll(found.where("across").repartition("part").mapInArrow(met, record))

    schema = StructType(docs.drop("spans", "n_bytes", "kept").schema.fields)
    names = list(schema.names)
    schema = schema.add("n_bytes", LongType()).add("spans", ArrayType(StructType().add("start", LongType()).add("end", LongType()))).add("kept", BinaryType())

    def cut(packed: pa.Table, gone: pa.Table) -> pa.Table:
        rows = _undealt(packed)
        ids, start, end = parcels.unpack([gone], {"ids": np.int64, "starts": np.int32, "ends": np.int64})
        order = np.argsort(ids, kind="stable")
        ids, start, end = ids[order], start[order].astype(np.int64), end[order]
        n_bytes, spans_, kept = [], [], []
        texts_ = rows.column(text_col).cast(pa.binary()).to_pylist()
        for doc_id, text in zip(rows.column(id_col).to_pylist(), texts_):
            text = text or b""
            a, b = np.searchsorted(ids, (doc_id, doc_id + 1)) if doc_id is not None else (0, 0)
            low, high = _covered(start[a:b], end[a:b])
            own = list(zip(low.tolist(), high.tolist()))
            if whole_characters:
                own = [_whole_characters(text, s, e) for s, e in own]
            at, pieces = 0, []
            for s, e in own:
                pieces.append(text[at:s])
                at = e
            n_bytes.append(len(text))
            spans_.append([{"start": s, "end": e} for s, e in own])
            kept.append(b"".join(pieces) + text[at:])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({**{n: rows.column(n) for n in names}, "n_bytes": pa.array(n_bytes, pa.int64()), "spans": pa.array(spans_, kind), "kept": pa.array(kept, pa.binary())})

    return _dealt(docs.select(*names), id_col, groups).groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(cut, schema)
