"""N-gram scores of whole texts from a distributed Elias-Fano trie.

The model is a bigram model with Dirichlet smoothing: after context ``c`` a
word ``w`` has probability ``(n(c w) + MU * q(w)) / (n(c) + MU)``, where ``q``
is the word's smoothed frequency.  Its logarithm is a sum of one term that
only tries under ``w`` know and one that only counts of ``c`` know, so texts
are scored where the counts are and no task needs the whole model.

Counts cover every training text.  Each bucket of words builds its part of the
trie: words with their counts, and under each word the words before it.
Pointers and sorted keys are Elias-Fano coded, smoothed values are quantised to
16 bits, and the levels lie in one block of bytes that queries read in place
(``Trie``).  A query finds its word, then its predecessor among that word's
children by successor search.

Words that make up a large share of the corpus would flood their bucket.  There
are at most ``FREQUENT`` of them, so their counts are broadcast and their
occurrences are dealt by word pair; pairs as frequent as that are scored on the
spot.  A word is known by a 64-bit hash.

Null and empty texts consist of the end token.  Repeated rows count in training
each time they occur.  Sums are kept by text, so copies share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm import parcels
from revlens.llm.texts import LOWER, chunks, mix, span_hashes, words
from revlens.session import bound_batches, ensure_checkpoint_dir

MU = 50.0
FREQUENT = 1024
#: Sixteenths of a bucket's words that are scored at a time.
TURNS = 2
#: The end of a text, which is also what its first word follows.
END = np.uint64(0x1F83D9ABFB41BD6B)


class EliasFano:
    """A rising sequence: low bytes as they are, high parts as gaps in a bit vector."""

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        low_bytes = next(b for b in (0, 1, 2, 4, 8) if n == 0 or top >> (8 * b) <= 2 * n)
        high = (values >> np.uint64(8 * low_bytes)).astype(np.int64) if low_bytes < 8 else np.zeros(n, np.int64)
        bits = np.zeros((int(high[-1]) if n else 0) + n, dtype=bool)
        bits[high + np.arange(n)] = True
        low = values.astype(f"<u{low_bytes}").tobytes() if low_bytes else b""
        packed = np.packbits(bits).tobytes()
        return np.array([n, low_bytes, len(packed)], "<i8").tobytes() + low + packed

    @staticmethod
    def decode(data: memoryview) -> tuple[np.ndarray, int]:
        """The sequence, and how many bytes it took."""
        n, low_bytes, packed = np.frombuffer(data, "<i8", 3).tolist()
        at = 24 + n * low_bytes
        bits = np.unpackbits(np.frombuffer(data, np.uint8, packed, at))
        high = (np.flatnonzero(bits)[:n] - np.arange(n)).astype(np.uint64)
        if low_bytes:
            low = np.frombuffer(data, f"<u{low_bytes}", n, 24).astype(np.uint64)
            high = low if low_bytes == 8 else high << np.uint64(8 * low_bytes) | low
        return high, at + packed


@dataclass
class Trie:
    """Two levels over one block of bytes: words, and the words before each."""

    words: np.ndarray
    counts: np.ndarray
    pointers: np.ndarray
    children: np.ndarray  # word number << 32 | half the hash of the word before
    values: np.ndarray  # quantised log10(n(c w) + MU * q(w))
    low: float
    step: float

    @staticmethod
    def build(words_: np.ndarray, counts: np.ndarray, pointers: np.ndarray, children: np.ndarray, smoothed: np.ndarray) -> bytes:
        low, high = (float(smoothed.min()), float(smoothed.max())) if len(smoothed) else (0.0, 0.0)
        step = max((high - low) / 65535, 1e-12)
        scale = np.array([low, step], "<f8").tobytes()
        totals = np.cumsum(counts).astype(np.uint64)  # counts as a rising sequence
        return scale + b"".join(map(EliasFano.encode, (words_, totals, pointers.astype(np.uint64), children))) + np.rint((smoothed - low) / step).astype("<u2").tobytes()

    @classmethod
    def read(cls, block: bytes) -> Trie:
        view, at, levels = memoryview(block), 16, []
        low, step = np.frombuffer(view, "<f8", 2).tolist()
        for _ in range(4):
            values, size = EliasFano.decode(view[at:])
            levels.append(values)
            at += size
        counts = np.diff(np.concatenate(([np.uint64(0)], levels[1]))).astype(np.int64)
        return cls(levels[0], counts, levels[2].astype(np.int64), levels[3], np.frombuffer(view, "<u2", -1, at), low, step)

    def find(self, words_: np.ndarray) -> np.ndarray:
        """Number of each word, or -1."""
        if not len(self.words):
            return np.full(len(words_), -1)
        at = np.minimum(np.searchsorted(self.words, words_), len(self.words) - 1)
        return np.where(self.words[at] == words_, at, -1)

    def smoothed(self, word: np.ndarray, before: np.ndarray, unseen: np.ndarray) -> np.ndarray:
        """log10 of the smoothed count of each pair; ``unseen`` where the word has no such child."""
        out = unseen.copy()
        known = np.flatnonzero(word >= 0)
        if len(known) and len(self.children):
            key = word[known].astype(np.uint64) << np.uint64(32) | before[known].astype(np.uint64)
            at = np.searchsorted(self.children, key)  # the successor; beyond the word's last child it belongs to another word
            near = np.minimum(at, len(self.children) - 1)
            hit = (self.children[near] == key) & (near < self.pointers[word[known] + 1])
            out[known[hit]] = self.low + self.step * self.values[near[hit]]
        return out


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token, the one before it and its document; every document ends with ``END``."""
    lower = LOWER[data]
    starts, ends, docs = words(lower, offsets)
    count = np.bincount(docs, minlength=len(offsets) - 1)
    last = np.cumsum(count + 1) - 1
    out = np.full(len(starts) + len(count), END)
    inner = np.ones(len(out), dtype=bool)
    inner[last] = False
    out[inner] = span_hashes(lower, starts, ends)
    before = np.concatenate(([END], out[:-1]))  # what stands before a first word is the last document's end
    return out, before, np.repeat(np.arange(len(count)), count + 1)


def _pair(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(word + before * np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class Corpus:
    """What every task knows: totals, and counts of frequent words and pairs."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def frequency(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[: len(keys)]
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_corpus(texts: DataFrame, frequent: int = FREQUENT) -> Corpus:
    """Totals over all training texts, and the words and pairs that make up more than 1 / ``frequent`` of them."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                found = np.unique(tokens(data, offsets)[0], return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
                held += len(found[0])
                if held > 1_500_000:
                    merged = _summed(np.concatenate(keys), np.concatenate(counts))
                    if len(merged[0]) > 1_000_000:
                        yield from parcels.pack("bucket", (merged[0] % np.uint64(buckets)).astype(np.int64), {"words": merged[0], "counts": merged[1].astype(np.int32)})
                        merged = (merged[0][:0], merged[1][:0])
                    keys, counts, held = [merged[0]], [merged[1]], len(merged[0])
        if held:
            key, count = _summed(np.concatenate(keys), np.concatenate(counts))
            yield from parcels.pack("bucket", (key % np.uint64(buckets)).astype(np.int64), {"words": key, "counts": count.astype(np.int32)})

    def totalled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, count = _summed(*parcels.unpack(batches, {"words": np.uint64, "counts": np.int32}))
        count = count.astype(np.int64)
        # A word that is frequent in the corpus is so among the fewer words here.
        top = np.flatnonzero(count * frequent >= count.sum())
        yield pa.RecordBatch.from_arrays([pa.array([None, *word[top].view(np.int64).tolist()], pa.int64()), pa.array([int(count.sum()), *count[top].tolist()], pa.int64()), pa.array([len(word)] + [None] * len(top), pa.int64())], names=["word", "n", "distinct"])

    found = texts.mapInArrow(counted, parcels.ddl("bucket", ("words", "counts"))).repartitionById(buckets, "bucket").mapInArrow(totalled, "word long, n long, distinct long").checkpoint()
    total, distinct = found.where("word is null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    least = max(total / frequent, 1)
    top = found.where(F.col("word").isNotNull() & (F.col("n") >= least)).select("word", "n").collect()
    top = sorted((r["word"] % (1 << 64), r["n"]) for r in top)
    listed = np.array([w for w, _ in top], dtype=np.uint64)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for _, _, data, offsets in chunks(batch.column(0)):
                word, before, _ = tokens(data, offsets)
                both = (_find(listed, word) >= 0) & (_find(listed, before) >= 0)
                pairs.append(_pair(word[both], before[both]))
            if pairs:
                key, count = np.unique(np.concatenate(pairs), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], names=["pair", "n"])

    common = texts.mapInArrow(paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
    common = sorted((r["pair"] % (1 << 64), r["n"]) for r in common)
    return Corpus(total, distinct, listed, np.array([n for _, n in top], dtype=np.int64), np.array([p for p, _ in common], dtype=np.uint64), np.array([n for _, n in common], dtype=np.int64))


#: Sums over the tokens of all copies of a text; ``rows`` is the text's key.
SUMS = {"rows": np.int64, "tokens": np.int32, "n_known": np.int32, "base": np.float64, "score": np.float64}


def score_texts(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (words by their frequency alone) and ``score``, both log10 of a probability.

    The model learns from the rows for which ``training`` is true."""
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = docs.select(*(c for c in docs.columns if c not in added or c == text_col), F.coalesce(training, F.lit(False)).alias("__train"))
    rows = rows.withColumn("__row", F.xxhash64(text_col, "__train"))
    corpus = docs.sparkSession.sparkContext.broadcast(count_corpus(docs.where(training).select(text_col)))
    kept = [c for c in rows.columns if c not in ("__train", "__row", text_col)]
    sent = ("words", "runs", "before", "numbers", "rows", "train")

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = corpus.value, [], 0
        for batch in batches:
            row, train = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for low, _, data, offsets in chunks(batch.column(0)):
                word, before, doc = tokens(data, offsets)
                common, pair = _find(known.words, word), _pair(word, before)
                here = _find(known.pairs, pair)
                done = np.flatnonzero(here >= 0)
                count = known.counts[common[done]]
                terms = _terms(known, count, np.log10(known.pair_counts[here[done]] + MU * known.frequency(count)))
                yield from posted_sums(totals_of(row[low + doc[done]], np.ones(len(done)), np.ones(len(done)), *terms), True)
                rest = np.flatnonzero(here < 0)
                to = np.where(common[rest] >= 0, pair[rest], word[rest]) % np.uint64(buckets)
                held.append((to.astype(np.int32), word[rest], before[rest].astype(np.uint32), row[low + doc[rest]], train[low + doc[rest]]))
                size += len(rest)
            if size > 400_000:
                yield from posted(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield from posted(*map(np.concatenate, zip(*held)))

    def posted(to: np.ndarray, word: np.ndarray, before: np.ndarray, row: np.ndarray, train: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((word, to))
        to, word, before, row, train = to[order], word[order], before[order], row[order], train[order]
        cuts = np.searchsorted(to, np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[b], cuts[b + 1])
            first = np.flatnonzero(np.concatenate(([True], word[own][1:] != word[own][:-1])))
            listed, at, number = np.unique(row[own], return_index=True, return_inverse=True)
            columns = (word[own][first], np.diff(np.append(first, own.stop - own.start)).astype(np.int32), before[own], number.astype(np.int32), listed, train[own][at])
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([int(b)], pa.int32()), **{k: pa.array([v.tobytes()], pa.binary()) for k, v in zip(sent, columns)}, **{k: pa.nulls(1, pa.binary()) for k in list(SUMS)[1:]}})

    def _terms(known: Corpus, count: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A token's share of the base score and of the score: as a word, and as the context of the next one."""
        return np.log10(known.frequency(count)), pair - np.log10(count + MU)

    def totals_of(row: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        listed, number = np.unique(row, return_inverse=True)
        return [listed, *(np.bincount(number, v, len(listed)) for v in values)]

    def posted_sums(totals: list[np.ndarray], early: bool) -> Iterator[pa.RecordBatch]:
        columns = {name: column.astype(kind) for (name, kind), column in zip(SUMS.items(), totals)}
        for part in parcels.pack("bucket", totals[0] % buckets, columns):
            if early:  # these pass the trie by
                part = pa.RecordBatch.from_pydict({"bucket": part.column("bucket"), **{k: part.column("rows") if k == "rows" else pa.nulls(part.num_rows, pa.binary()) for k in sent}, **{k: part.column(k) for k in list(SUMS)[1:]}})
            yield part

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, columns = corpus.value, [[] for _ in range(4)]
        for batch in batches:
            early = batch.column("base").is_valid()
            if early.true_count:
                yield batch.filter(early).select(["bucket", *SUMS])
            for r in batch.filter(batch.column("base").is_null()).to_pylist():
                number = np.frombuffer(r["numbers"], np.int32)
                for column, values in zip(columns, (np.repeat(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["runs"], np.int32)), np.frombuffer(r["before"], np.uint32),
                                                    np.frombuffer(r["rows"], np.int64)[number], np.frombuffer(r["train"], bool)[number])):
                    column.append(values)
        if not columns[0]:
            return
        columns = list(map(np.concatenate, columns))
        turn, found = (columns[0] >> np.uint64(60)).astype(np.uint8) // TURNS, []
        for k in range(16 // TURNS):  # a few words at a time, to keep the levels small in memory
            word, before, row, train = (x[turn == k] for x in columns)
            if not len(word):
                continue
            trie = Trie.read(build(known, word[train], before[train]))
            at = trie.find(word)
            common = _find(known.words, word)
            count = np.where(common >= 0, known.counts[common] if len(known.counts) else 0, np.where(at >= 0, trie.counts[at] if len(trie.counts) else 0, 0))
            unseen = np.log10(MU * known.frequency(count))
            found.append(totals_of(row, np.ones(len(row)), count > 0, *_terms(known, count, trie.smoothed(at, before, unseen))))
        yield from posted_sums(totals_of(*map(np.concatenate, zip(*found))), False)

    def build(known: Corpus, word: np.ndarray, before: np.ndarray) -> bytes:
        listed, number, count = np.unique(word, return_inverse=True, return_counts=True)
        children, times = np.unique(number.astype(np.uint64) << np.uint64(32) | before, return_counts=True)
        parent = (children >> np.uint64(32)).astype(np.int64)
        common = _find(known.words, listed)
        whole = np.where(common >= 0, known.counts[common] if len(known.counts) else 0, count)
        return Trie.build(listed, count, np.searchsorted(parent, np.arange(len(listed) + 1)), children, np.log10(times + MU * known.frequency(whole[parent])))

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, *columns = parcels.unpack(batches, SUMS)
        listed, number = np.unique(row, return_inverse=True)
        if len(listed):
            yield pa.RecordBatch.from_arrays([pa.array(listed), *(pa.array(np.bincount(number, x)) for x in columns)], names=["__row", *list(SUMS)[1:]])

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = [np.bincount(tokens(data, offsets)[2], minlength=len(offsets) - 1) for _, _, data, offsets in chunks(batch.column(text_col))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), batch.column("__row"), pa.array(np.concatenate(count), pa.int64())], names=[*kept, "__row", "n_tokens"])

    wide = parcels.ddl("bucket", [*sent, *list(SUMS)[1:]])
    posts = rows.select(text_col, "__row", "__train").mapInArrow(dealt, wide)
    found = posts.repartitionById(buckets, "bucket").mapInArrow(looked_up, parcels.ddl("bucket", SUMS))
    scores = found.repartitionById(buckets, "bucket").mapInArrow(added_up, "__row long, tokens double, n_known double, base double, score double")
    from pyspark.sql.types import LongType, StructType

    schema = StructType([rows.schema[c] for c in [*kept, "__row"]]).add("n_tokens", LongType())
    share = F.col("n_tokens") / F.col("tokens")  # one over the number of copies
    return rows.mapInArrow(sized, schema).join(scores, "__row").select(
        *kept, "n_tokens", F.round(F.col("n_known") * share).cast("long").alias("n_known"), F.lit(corpus.value.total).cast("long").alias("train_tokens"),
        (F.col("base") * share).alias("base_score"), (F.col("score") * share).alias("score"))
