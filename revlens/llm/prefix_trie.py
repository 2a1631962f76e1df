"""A trie of conversations: what training on shared beginnings once would save.

Each distinct sequence of first turns is a node; conversations that begin with it
are its members.  The trie is built by van Emde Boas recursion.  A sequence is cut
at half its depth, its first half gets a name, and the upper trie of first halves
and the lower forests below them are built by themselves, each cut in half again:

* ``_named``: the name of a prefix is made of the name of the cut prefix and that
  of the rest after the cut.  All halves of one size are named at once, so a
  conversation of ``n`` turns takes ``log2 n`` steps.  Stretches of ``CHUNK`` turns
  are named within a task; longer conversations repeat this over their stretches.
* ``_grafted``: totals of the lower forests are added to the nodes of the upper
  trie they hang on, small halves first, ``log2 n`` times.

Texts never travel, only their 120-bit names.  Neither a conversation nor a node's
members are gathered in one task; only the digest of a node's ends reads them in
order, packed into few rows.

Turns stand by ``turn`` (null first; turns of equal number by content); null roles and
texts count as empty.  Rows without a conversation id belong to none and are left out.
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
from revlens.llm.texts import mix
from revlens.operators.rank import positions_within
from revlens.session import ensure_checkpoint_dir

#: Turns that one task names together; a power of two.
CHUNK = 1024
_WORD = r"[^\x20\x09-\x0D]+"
_NAME = ["a", "b"]
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows again, but no chunk of a conversation in two tables."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        conv, chunk = table["conv"].to_numpy(), (table["depth"].to_numpy() - 1) // CHUNK
        done = np.flatnonzero((conv != conv[-1:]) | (chunk != chunk[-1:]))
        if len(done):
            yield table.slice(0, done[-1] + 1)
            table = table.slice(done[-1] + 1)
        rest = table
    if rest:
        yield rest


def prefix_names(depth: np.ndarray, names: np.ndarray) -> np.ndarray:
    """From names of single turns (two columns) to names of all that leads up to them in their chunk.

    Rows stand in order, whole chunks one after the other."""
    place, at = (depth - 1) % CHUNK, np.arange(len(depth))
    half = 1
    while half <= place.max(initial=0):
        lower = np.flatnonzero(place & half)
        cut = at[lower] - (place[lower] & (half - 1)) - 1  # the last turn before the cut
        names[lower] = mix(names[cut] * _FACTORS + names[lower])
        half *= 2
    return names


def _named(turns: DataFrame, longest: int) -> DataFrame:
    """``conv, depth, a, b``: the name of each conversation's first ``depth`` turns."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_chunks(batches):
            names = prefix_names(table["depth"].to_numpy(), np.stack([table[c].to_numpy().view(np.uint64) for c in _NAME], axis=1))
            for k, c in enumerate(_NAME):
                table = table.set_column(table.schema.get_field_index(c), c, pa.array(names[:, k].copy().view(np.int64)))
            yield from table.to_batches()

    chunk = F.floor((F.col("depth") - 1) / CHUNK)
    dealt = turns.withColumn("chunk", chunk).repartition("conv", "chunk").sortWithinPartitions("conv", "chunk", "depth")
    found = dealt.mapInArrow(local, dealt.schema)
    if longest <= CHUNK:
        return found.drop("chunk")
    found = found.checkpoint()
    stretches = found.where(F.col("depth") % CHUNK == 0).select("conv", (F.col("depth") / CHUNK).cast("long").alias("depth"), *_NAME)
    before = _named(stretches, longest // CHUNK).select("conv", F.col("depth").alias("chunk"), F.col("a").alias("c"), F.col("b").alias("d"))
    joined = {n: F.when(F.col("c").isNull(), F.col(n)).otherwise(F.xxhash64(F.lit(n), "c", "d", *_NAME)) for n in _NAME}
    return found.join(before, ["conv", "chunk"], "left").withColumns(joined).drop("chunk", "c", "d")


def _grafted(weights: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree.

    A node at a depth of ``odd * 2^k`` tops a lower forest of as many levels; its
    total goes to the ``2^k`` nodes above it, up to the cut before."""
    totals, level = [weights], 0
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    while 1 << level <= deepest:
        size = 1 << level
        bits = min(level + 1, CHUNK.bit_length() - 1)  # a long way up is dealt to several tasks
        tops = None
        for part in totals:
            part = part.where(F.col("depth") % (2 * size) == size)
            tops = part if tops is None else tops.unionByName(part)
        low = F.shiftright(F.col("depth") - size, bits)
        tops = tops.groupBy("node", "depth").agg(*sums).select(F.col("node").alias("conv"), F.col("depth").alias("top"), "leaves", "saved", F.explode(F.sequence(low, F.shiftright(F.col("depth") - 1, bits))).alias("stretch"))
        above = paths.where(F.col("depth") % (2 * size) < size).withColumn("stretch", F.shiftright("depth", bits))
        met = above.join(tops, ["conv", "stretch"]).where((F.col("depth") < F.col("top")) & (F.col("depth") >= F.col("top") - size))
        totals.append(met.groupBy("node", "depth").agg(*sums).checkpoint())
        level += 1
    every = totals[0]
    for part in totals[1:]:
        every = every.unionByName(part)
    return every.groupBy("node", "depth").agg(*sums)


def _ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each node's conversations that end there."""
    key = lambda row: (row["node"], row["depth"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"node": n, "depth": d, "first": own[0]["conv"], "ids": ",".join(str(r["conv"]) for r in own)} for (n, d), own in ((k, list(g)) for k, g in groupby(batch.to_pylist(), key))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"node": pa.int64(), "depth": pa.int64(), "first": pa.int64(), "ids": pa.string()}))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (node, depth), own in groupby((row for batch in batches for row in batch.to_pylist()), key):
            digest = sha256(next(own)["ids"].encode())
            for row in own:
                digest.update(b"," + row["ids"].encode())
            yield pa.RecordBatch.from_pylist([{"node": node, "depth": depth, "ends_sha256": digest.hexdigest()}], pa.schema({"node": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}))

    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = ends.repartitionByRange(n, "node", "depth", "conv").sortWithinPartitions("node", "depth", "conv").mapInArrow(joined, "node long, depth long, first long, ids string")
    return pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "first").mapInArrow(hashed, "node long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: ``conv_id`` (its smallest member) and ``depth`` name it.

    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes below or at it), ``saved_tokens`` (words of last texts below or at it that
    further members repeat) and ``ends_sha256`` (of the ids that end there) follow.
    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists
    ids that count even if they have no turns."""
    ensure_checkpoint_dir(turns.sparkSession)
    text, name = F.coalesce("text", F.lit("")), F.col("name")
    content = F.sha2(F.concat_ws(":", F.octet_length(F.coalesce("role", F.lit(""))), F.coalesce("role", F.lit("")), text), 256)
    halves = [F.conv(F.substring(name, k, 15), 16, 10).cast("long").alias(c) for k, c in zip((1, 16), _NAME)]
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv"), "turn", content.alias("name"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    placed = positions_within(rows.select("conv", "turn", "words", *halves).checkpoint(), ["conv"], [F.asc_nulls_first("turn"), *_NAME], "depth").drop("turn").checkpoint()
    lengths = placed.groupBy("conv").agg(F.max("depth").alias("depth"))
    if conversations is not None:
        every = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv"), F.lit(0).cast("long").alias("depth"))
        lengths = lengths.unionByName(every).groupBy("conv").agg(F.max("depth").alias("depth"))
    lengths = lengths.checkpoint()
    deepest = lengths.agg(F.max("depth")).first()[0] or 0

    nothing = F.lit(0).cast("long")
    roots = lengths.select("conv", nothing.alias("depth"), nothing.alias("words"), *[nothing.alias(c) for c in _NAME])
    named = _named(placed, deepest).unionByName(roots).checkpoint()
    nodes = named.groupBy("depth", *_NAME).agg(F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words")).checkpoint()
    paths = join_groups(named.drop("words"), nodes, ["depth", *_NAME], "n_convs", named.count()).select("conv", "depth", "node").checkpoint()

    parents = paths.select(F.col("conv").alias("node"), F.col("depth") + 1, F.col("node").alias("parent")).toDF("node", "depth", "parent")
    nodes = nodes.select("node", "depth", "n_convs", "words").join(parents, ["node", "depth"], "left").checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["node", "depth"], "left").withColumn("n_children", F.coalesce("n_children", nothing)).checkpoint()
    weights = nodes.select("node", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    ends = _ends(paths.join(lengths, ["conv", "depth"]))
    found = nodes.join(_grafted(weights, paths, deepest), ["node", "depth"]).join(ends, ["node", "depth"], "left")
    return found.select(F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
