"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``similarity``.  The join is exact and loses no link between groups:

1. Documents with equal sets form one node, so thousands of copies cost no
   more than one.
2. Each set is dealt by hash into more parts than two similar sets can differ
   in, so similar sets have a part in common.  Nodes with a part in common form
   a group.
3. Most groups only share a passage.  Parity marks of the sets (as many bits as
   a set has shingles, or up to twice as many) bound from below in how many
   shingles two sets differ; pairs that must differ too much are no links.  What remains of a group is written as a spanning
   forest, at most one row for each node.
4. Each node is compared with its best connected neighbour.  Where this leaves a
   cluster in several trees, the nodes of all trees but the largest are searched
   for among its nodes by T-occurrence search: the short inverted lists of their
   shingles are merged, the long ones are probed by binary search (DivideSkip),
   and nodes that reach the required overlap are links.

No task gathers a whole group of copies and no step writes all pairs of one.
Null, empty and blank texts have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components
from revlens.llm.texts import LOWER, chunks, mix, shingles, span_hashes, words
from revlens.session import bound_batches, ensure_checkpoint_dir

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Nodes that one task compares at a time: of a group by their marks, of a cluster by their texts.
GROUP_NODES, PIECE_NODES = 500, 2_000
#: Bytes of text that a piece of a cluster holds.
PIECE_BYTES = 8 << 20
#: Fewest bits of a set's parity marks, and bytes of marks that are compared at a time.
LEAST_MARKS, MARK_BYTES = 64, 4 << 20
#: Bytes of a key that travel, besides its bucket; two keys that look alike only bring more sets together.
KEY_BYTES = 5
#: Up to this many document ids, their texts are picked by a broadcast.
BROADCAST_IDS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, and where each document's begin."""
    lower = LOWER[data]
    starts, ends, docs = words(lower, offsets)
    found, own = shingles(span_hashes(lower, starts, ends), docs, size)
    order = np.lexsort((found, own))
    found, own = found[order], own[order]
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:] != found[:-1]) | (own[1:] != own[:-1])
    found, own = found[fresh], own[fresh]
    return found, np.searchsorted(own, np.arange(len(offsets)))


def set_names(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set: equal sets, and in practice only they, share it."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(found + np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def parity_marks(found: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Per set a power of two of bits, at least one for each shingle: whether an odd number of shingles falls on it.

    Sets differ in at least as many shingles as their marks in bits.  Marks grow with
    their sets, as a fixed number would say nothing of large ones."""
    count = np.diff(first)
    bits = np.maximum(1 << np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64), LEAST_MARKS)
    end = np.cumsum(bits)
    place = np.repeat(end - bits, count) + (mix(found) >> np.uint64(20)).astype(np.int64) % np.repeat(bits, count)
    packed = np.packbits((np.bincount(place, minlength=bits.sum()) & 1).astype(np.uint8)).tobytes()
    return [packed[low:high] for low, high in zip(((end - bits) // 8).tolist(), (end // 8).tolist())]


def fewest_differences(marks: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many shingles the sets of each pair differ at least; the longer marks are folded to the length of the others."""
    size = np.array([len(m) for m in marks])
    out, common = np.zeros(len(a), np.int64), np.minimum(size[a], size[b])
    for width in np.unique(common).tolist():
        own = np.flatnonzero(common == width)
        nodes, number = np.unique(np.concatenate((a[own], b[own])), return_inverse=True)
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(marks[i], np.uint64).reshape(-1, width // 8), axis=0) for i in nodes.tolist()])
        x, y, step = number[: len(own)], number[len(own) :], max(1, MARK_BYTES // width)
        for low in range(0, len(own), step):
            part = slice(low, low + step)
            out[own[part]] = np.bitwise_count(folded[x[part]] ^ folded[y[part]]).sum(axis=1)
    return out


def parts_of(found: np.ndarray, first: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which similar sets are sure to meet, and the set of each key.

    Sizes fall into levels that grow by ``1 / similarity``; two similar sets meet
    at the level of the smaller.  A part stands for all shingles dealt into it, so
    sets that differ in fewer places than one of them has parts share a part.
    Parts of few shingles are left out where enough others remain: a common line
    alone then brings no sets together."""
    count = np.diff(first)
    level_of = lambda n: np.floor(np.log(np.maximum(n, 1)) / -np.log(similarity) + 1e-9).astype(np.int64)
    own_level, low_level = level_of(count), level_of(np.ceil(count * similarity - 1e-9))
    keys, owners = [], []
    for down in (False, True):
        sets = np.flatnonzero((count > 0) & ((low_level < own_level) | (not down)))
        if not len(sets):
            continue
        level = (low_level if down else own_level)[sets]
        largest = np.ceil(similarity ** -(level + 1.0) + 1e-6)
        apart = np.floor((1 - similarity) / (1 + similarity) * largest * (1 + 1 / similarity) + 1e-9).astype(np.int64)
        parts = np.ceil(1.25 * (apart + 1)).astype(np.int64)
        base = np.concatenate(([0], np.cumsum(parts)))
        n = count[sets]
        at = np.repeat(first[sets] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        own = np.repeat(np.arange(len(sets)), n)
        spread = mix(found[at])
        place = base[own] + ((spread >> np.uint64(32)) * parts[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(place, minlength=base[-1])
        sums = np.zeros(base[-1], dtype=np.uint64)
        np.add.at(sums, place, spread)
        holder = np.repeat(np.arange(len(sets)), parts)
        enough = [np.bincount(holder[held >= m], minlength=len(sets)) > apart for m in (1, 2, 3)]
        least = 1 + (enough[1]).astype(np.int64) + (enough[1] & enough[2])
        full = np.flatnonzero(held >= least[holder])
        owner = holder[full]
        keys.append(mix(sums[full] + (full - base[owner]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + level[owner].astype(np.uint64)))
        owners.append(sets[owner])
        # Too few parts hold anything: such sets also meet by the first shingles in order of hash.
        for k in np.flatnonzero(~enough[0]):
            own_set = found[first[sets[k]] : first[sets[k] + 1]]
            keys.append(mix(own_set[: len(own_set) - int(np.ceil(similarity * len(own_set) - 1e-9)) + 1] + np.uint64(level[k])))
            owners.append(np.full(len(keys[-1]), sets[k]))
    return np.concatenate([*keys, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])


def required_overlap(a: np.ndarray | int, b: np.ndarray | int, similarity: float) -> np.ndarray:
    """Shared shingles that sets of these sizes need."""
    return np.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)


def spanning(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Numbers of edges that connect what all edges connect, none in a circle; those of well connected nodes first."""
    degree = np.bincount(np.concatenate((a, b)), minlength=nodes)
    rank = np.argsort(-np.maximum(degree[a], degree[b]), kind="stable")
    a, b, label, kept = a[rank], b[rank], np.arange(nodes), []
    while True:
        apart = np.flatnonzero(label[a] != label[b])
        if not len(apart):
            return rank[np.unique(np.concatenate([*kept, np.zeros(0, np.int64)]))]
        best = np.full(nodes, len(a))
        for side in (a, b):
            np.minimum.at(best, label[side[apart]], apart)
        chosen = np.unique(best[best < len(a)])
        kept.append(chosen)
        x, y, before = label[a[chosen]], label[b[chosen]], None
        merged = np.arange(nodes)
        while before is None or (merged != before).any():
            before = merged.copy()
            least = np.minimum(merged[x], merged[y])
            np.minimum.at(merged, x, least)
            np.minimum.at(merged, y, least)
            merged = merged[merged]
        label = merged[label]


def likely_links(group: np.ndarray, sizes: np.ndarray, marks: list[bytes], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the pairs in each group that may be similar; groups stand one after the other."""
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    end = np.repeat(np.append(first[1:], len(group)), np.diff(np.append(first, len(group))))
    after = end - np.arange(len(group)) - 1
    a = np.repeat(np.arange(len(group)), after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    most = sizes[a] + sizes[b] - 2 * required_overlap(sizes[a], sizes[b], similarity)
    able = (np.abs(sizes[a] - sizes[b]) <= most)
    a, b, most = a[able], b[able], most[able]
    able = fewest_differences(marks, a, b) <= most
    a, b = a[able], b[able]
    kept = spanning(a, b, len(group))
    return a[kept], b[kept]


def whole_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Sorted rows again, no group in two tables and few groups in one: ``most`` pairs or a single group."""
    rest = None
    for batch in _and_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest else table
        if not rest:
            continue
        keys = rest["group"].to_numpy()
        cuts = np.append(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))), len(keys))
        ready = len(cuts) - 1 if batch is None else len(cuts) - 2
        pairs, low = np.concatenate(([0], np.cumsum(np.diff(cuts) ** 2))), 0
        while low < ready:
            high = min(ready, max(low + 1, int(np.searchsorted(pairs, pairs[low] + most, side="right")) - 1))
            yield rest.slice(cuts[low], cuts[high] - cuts[low])
            low = high
        rest = rest.slice(cuts[ready])


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _groups(sets: DataFrame, similarity: float, size: int, buckets: int) -> DataFrame:
    """``group, node``: nodes that have a part in common; groups of the same nodes count once."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, nodes, held = [], [], 0
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                found, first = shingle_sets(data, offsets, size)
                names = set_names(found, first)
                fresh = np.array([n not in seen and not seen.add(n) for n in names.tolist()], dtype=bool)
                key, own = parts_of(found, first, similarity)
                keep = np.argsort(own, kind="stable")
                keep = keep[fresh[own[keep]]]
                keys.append(key[keep])
                nodes.append(names[own[keep]])
                held += len(keys[-1])
                if held > 2_000_000:
                    yield from parcels(np.concatenate(keys), np.concatenate(nodes))
                    keys, nodes, held = [], [], 0
        if held:
            yield from parcels(np.concatenate(keys), np.concatenate(nodes))

    def parcels(keys: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        # A node has many keys: its name goes once for those that stand together.
        to = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(to, kind="stable")
        keys, nodes, cuts = keys[order], nodes[order], np.searchsorted(to[order], np.arange(buckets + 1))
        short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, -KEY_BYTES:]
        for b in np.flatnonzero(np.diff(cuts)):
            own, part = nodes[cuts[b] : cuts[b + 1]], short[cuts[b] : cuts[b + 1]]
            at = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            runs = np.diff(np.append(at, len(own))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([int(b)], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (part, runs, own[at]))], names=["bucket", "keys", "runs", "nodes"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes = [], []
        for batch in batches:
            for bucket, key, runs, listed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                short = np.frombuffer(key, np.uint8).reshape(-1, KEY_BYTES)
                wide = np.zeros((len(short), 8), np.uint8)
                wide[:, :KEY_BYTES] = short
                keys.append(wide.view("<u8").ravel() << np.uint64(8 * (8 - KEY_BYTES)) | np.uint64(bucket))
                nodes.append(np.repeat(np.frombuffer(listed, np.int64), np.frombuffer(runs, np.int32)))
        if keys:
            key, node = np.concatenate(keys), np.concatenate(nodes)
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])))
            key, node = key[fresh], node[fresh]
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            count = np.diff(np.append(first, len(key)))
            name = np.add.reduceat(mix(node.view(np.uint64)), first)
            _, one = np.unique(name, return_index=True)
            chosen = np.zeros(len(first), bool)
            chosen[one] = True
            chosen = np.repeat(chosen & (count > 1), count)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(name, count)[chosen].view(np.int64)), pa.array(node[chosen])], names=["group", "node"])

    parcelled = sets.mapInArrow(dealt, "bucket int, keys binary, runs binary, nodes binary")
    return parcelled.repartitionById(buckets, "bucket").mapInArrow(met, "group long, node long").distinct().checkpoint()


def _candidates(groups: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: pairs that connect all nodes that may be similar."""
    # A large group is compared in pairs of its pieces.
    pieces = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP_NODES).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("node"), "pieces").cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.xxhash64("group", F.least("own", other), F.greatest("own", other)))
    rows = groups.join(pieces.where("pieces > 1"), "group", "left").withColumn("own", own)
    rows = rows.select("node", F.explode(F.when(F.col("pieces").isNull(), F.array("group")).otherwise(cells)).alias("group"))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2 * GROUP_NODES**2):
            node = table["node"].to_numpy()
            a, b = likely_links(table["group"].to_numpy(), table["n_shingles"].to_numpy(), table["marks"].to_pylist(), similarity)
            low, high = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], names=["a", "b"])

    dealt = rows.join(nodes.select("node", "n_shingles", "marks"), "node").repartition("group").sortWithinPartitions("group")
    return dealt.select("group", "node", "n_shingles", "marks").mapInArrow(paired, "a long, b long").distinct().checkpoint()


def links_to(query: np.ndarray, index: Inverted, similarity: float) -> np.ndarray:
    """Sets of the index that are similar to the query: T-occurrence search with DivideSkip."""
    lists = [index.postings[a:b] for a, b in index.ranges(query)]
    lists = sorted((x for x in lists if len(x)), key=len)
    least = int(np.ceil(similarity * len(query) - 1e-9))  # the overlap that the smallest partner needs
    if len(lists) < least:
        return np.zeros(0, np.int64)
    long = min(least - 1, floor(least / (0.01 * np.log2(len(lists[-1]) + 1) + 1)))
    short, probed = lists[: len(lists) - long], lists[len(lists) - long :]
    merged = np.sort(np.concatenate(short))  # merging sorted lists: equal sets come together
    first = np.flatnonzero(np.concatenate(([True], merged[1:] != merged[:-1])))
    found, times = merged[first], np.diff(np.append(first, len(merged)))
    need = required_overlap(len(query), index.sizes[found], similarity)
    left = times + long >= need
    found, times, need = found[left], times[left], need[left]
    for k, postings in enumerate(probed):
        if not len(found):
            break
        at = np.minimum(np.searchsorted(postings, found), len(postings) - 1)
        times = times + (postings[at] == found)
        left = times + (len(probed) - k - 1) >= need
        found, times, need = found[left], times[left], need[left]
    return found[times >= need]


class Inverted:
    """For each shingle the sorted numbers of the sets that hold it."""

    def __init__(self, found: np.ndarray, first: np.ndarray):
        self.sizes = np.diff(first)
        order = np.argsort(found, kind="stable")  # sets stand in order, so the postings of a shingle stay sorted
        self.keys, self.postings = found[order], np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)[order]

    def ranges(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        return zip(np.searchsorted(self.keys, query).tolist(), np.searchsorted(self.keys, query, side="right").tolist())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) of every row.

    Rows of one id and equal text count as one document."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                found, first = shingle_sets(data, offsets, shingle_words)
                marks = pa.array(parity_marks(found, first), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(np.diff(first)), pa.array(set_names(found, first)), marks], names=["doc_id", "n_shingles", "node", "marks"])

    every = rows.mapInArrow(named, "doc_id long, n_shingles long, node long, marks binary").checkpoint()
    nodes = every.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("marks").alias("marks")).checkpoint()
    pairs = _candidates(_groups(rows.select("text"), similarity, shingle_words, buckets), nodes, similarity)
    members = components(pairs).withColumnRenamed("component", "cluster").join(nodes.select("node", "doc_id"), "node").checkpoint()
    chosen = members.select("doc_id", "node", "cluster")
    if members.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    texts = rows.join(chosen, "doc_id").dropDuplicates(["node"]).select("cluster", "node", "text").checkpoint()
    found = components(_links(texts, pairs, similarity, shingle_words))
    ids = found.join(nodes, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    smallest = nodes.join(found, "node", "left").join(ids, "component", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return every.join(smallest, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _best_neighbours(pairs: DataFrame) -> DataFrame:
    """``node, best``: for each node the neighbour with most neighbours, if it has more than the node (or as many and a larger name)."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = both.groupBy("a").agg(F.count("*").alias("degree"))
    ranked = both.join(degrees.select(F.col("a").alias("b"), "degree"), "b").groupBy("a").agg(F.max(F.struct("degree", "b")).alias("best"))
    ahead = F.col("best") > F.struct("degree", F.col("a").alias("b"))
    return ranked.join(degrees, "a").where(ahead).select(F.col("a").alias("node"), F.col("best.b").alias("best"))


def _links(texts: DataFrame, pairs: DataFrame, similarity: float, size: int) -> DataFrame:
    """Links that connect similar nodes; ``a`` and ``b`` are nodes."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[], []]
            for side, column in zip(sides, (3, 4)):
                for _, _, data, offsets in chunks(batch.column(column)):
                    found, first = shingle_sets(data, offsets, size)
                    side.extend(np.split(found, first[1:-1]))
            near = np.array([len(np.intersect1d(x, y, assume_unique=True)) >= required_overlap(len(x), len(y), similarity) for x, y in zip(*sides)], bool)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(near)) for c in batch.columns[:3]], names=["cluster", "a", "b"])

    asked = texts.join(_best_neighbours(pairs), "node")
    other = texts.select(F.col("node").alias("best"), F.col("text").alias("other"))
    tried = asked.join(other, "best").select("cluster", "node", "best", "text", "other").mapInArrow(compared, "cluster long, a long, b long").checkpoint()
    direct = tried.select("a", "b")

    # Links found so far make trees; a cluster of one tree is done, and one of two nodes has been compared whole.
    nodes = texts.select("cluster", "node", F.octet_length("text").alias("bytes"))
    linked = tried.groupBy("cluster").agg(F.count("*").alias("links"))
    pieces = F.ceil(F.greatest(F.col("n") / PIECE_NODES, F.col("bytes") / PIECE_BYTES)).cast("int").alias("pieces")
    split = nodes.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).join(linked, "cluster", "left").where("n - coalesce(links, 0) > 1 and n > 2").select("cluster", pieces).checkpoint()
    trees = components(tried.join(split, "cluster").select("a", "b")).withColumnRenamed("component", "tree")
    placed = nodes.drop("bytes").join(split, "cluster").join(trees, "node", "left").withColumn("tree", F.coalesce("tree", "node")).checkpoint()
    largest = placed.groupBy("cluster", "tree").count().groupBy("cluster").agg(F.max(F.struct("count", "tree")).getField("tree").alias("largest"))
    open_ = texts.join(placed.join(largest, "cluster").select("node", "tree", "largest", "pieces"), "node").withColumn("own", F.pmod(F.xxhash64("node"), "pieces").cast("int"))
    # Every piece that asks meets every piece that is searched; no task holds more than one of each.
    each = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    held = open_.select("cluster", F.col("own").alias("held"), each.alias("asking"), "node", "text", "tree", F.lit(False).alias("asks"))
    asking = open_.where("tree <> largest").select("cluster", each.alias("held"), F.col("own").alias("asking"), "node", "text", "tree", F.lit(True).alias("asks"))

    def searched(key: tuple, table: pa.Table) -> pa.Table:
        sets = []
        for part in table.column("text").chunks:
            for _, _, data, offsets in chunks(part):
                found, first = shingle_sets(data, offsets, size)
                sets.extend(np.split(found, first[1:-1]))
        node, asks, group = table.column("node").to_numpy(), table.column("asks").to_numpy(), table.column("tree").to_numpy().copy()
        held_at = np.flatnonzero(~asks)
        none = [np.zeros(0, np.uint64)]
        index = Inverted(np.concatenate([sets[i] for i in held_at] + none), np.concatenate(([0], np.cumsum([len(sets[i]) for i in held_at]))).astype(np.int64))
        a, b = [], []
        for i in np.flatnonzero(asks):  # links are written only where they join trees
            partners = held_at[links_to(sets[i], index, similarity)]
            joined, at = np.unique(group[partners], return_index=True)
            at = at[joined != group[i]]
            a.append(np.full(len(at), node[i]))
            b.append(node[partners[at]])
            group[np.isin(group, joined)] = group[i]
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a + none), "b": np.concatenate(b + none)})

    indirect = held.unionAll(asking).groupBy("cluster", "held", "asking").applyInArrow(searched, "a long, b long")
    return direct.unionAll(indirect)
