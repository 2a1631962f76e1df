"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The leaves of a part (say, all documents of one source) are hashed in runs of
``ARITY`` until one digest, the part's subroot, remains; the subroots are hashed
likewise to the root.  Whoever holds the root can check any single row with the
digests beside its way up (its proof), without the other rows.

The tree is worked through time-forward: a node is handled once its children's
digests have arrived, in order of node labels (level, then place in the level).
Spark's shuffle brings the leaves of a pack of ``PACK`` neighbours together in
order; inside a pack a priority queue delivers digests to parents.  Each pack
sends one digest on, so the next pass has ``PACK`` times fewer rows.  A reversed
sweep then goes down the same packs and hands every node the end of its proof.
A part of any size is spread over many packs, and no step depends on how many
rows one part holds.

Null values are leaves' content like any other (``-``); rows without a part form
a part of their own, which comes first.  Repeated rows are leaves each.  An
empty table gives an empty manifest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revlens.operators.rank import positions_within
from revlens.session import ensure_checkpoint_dir

ARITY = 3
#: Levels that one pack covers, and its leaves.
PACK_LEVELS = 6
PACK = ARITY**PACK_LEVELS

_ITEM = "part string, place long, digest string, lift int"


def leaf_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 of the given values, each written with its length so that no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def lifted(digest: str, levels: int) -> str:
    """The digest after some levels at which it had no neighbour."""
    for _ in range(levels):
        digest = joined_digest([digest])
    return digest


def climb(digests: list[str]) -> list[list[str]]:
    """All levels of a tree over ``digests``, leaves first.

    The queue holds digests under the label of the node that waits for them."""
    levels, queue = [digests], [(1, i // ARITY, i, d) for i, d in enumerate(digests)] if len(digests) > 1 else []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        if level == len(levels):
            levels.append([])
        levels[level].append(joined_digest(children))
        if len(levels[level - 1]) > ARITY:
            heapq.heappush(queue, (level + 1, place // ARITY, place, levels[level][place]))
    return levels


def proofs(levels: list[list[str]], end: bytes) -> list[bytes]:
    """The proof of every leaf: the step at each level, from the leaf up, then ``end``.

    A step is one byte, ``16 * own place in the run + siblings``, and the siblings' digests."""
    above = [end]
    for nodes in reversed(levels[:-1]):
        below = []
        for first in range(0, len(nodes), ARITY):
            run = [bytes.fromhex(d) for d in nodes[first : first + ARITY]]
            below += [bytes([16 * k + len(run) - 1]) + b"".join(run[:k] + run[k + 1 :]) + above[first // ARITY] for k in range(len(run))]
        above = below
    return above


def steps(proof: bytes) -> Iterator[tuple[int, list[str]]]:
    """Own place in the run and the siblings' digests, level by level."""
    at = 0
    while at < len(proof):
        place, siblings = divmod(proof[at], 16)
        yield place, [proof[i : i + 32].hex() for i in range(at + 1, at + 1 + 32 * siblings, 32)]
        at += 1 + 32 * siblings


def fold(leaf: str, proof: bytes) -> str:
    """The root that follows from a leaf and its proof."""
    for place, siblings in steps(proof):
        leaf = joined_digest([*siblings[:place], leaf, *siblings[place:]])
    return leaf


def _tops(items: DataFrame) -> DataFrame:
    """One digest for each pack, and the levels by which it falls short of a whole pack's height."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = climb([lifted(d, n) for d, n in zip(table["digest"].to_pylist(), table["lift"].to_pylist())])
        return pa.table({"part": table["part"][:1], "place": [table["place"][0].as_py() // PACK], "digest": [levels[-1][0]], "lift": pa.array([PACK_LEVELS + 1 - len(levels)], pa.int32())})

    packs = items.groupBy("part", F.floor(F.col("place") / PACK)).applyInArrow(top, _ITEM).checkpoint()
    # The only pack of a part is its whole tree; beside others, a smaller pack grows to their height.
    counts = packs.groupBy("part").agg((F.count("*") > 1).alias("several"))
    return packs.join(counts.withColumnRenamed("part", "own"), F.col("part").eqNullSafe(F.col("own"))).select(
        "part", "place", "digest", F.when(F.col("several"), F.col("lift")).otherwise(0).alias("lift"))


def _handed_down(items: DataFrame, ends: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The proof of every item, and its part's subroot; ``ends`` has both for each pack's top."""
    schema = "part string, place long, digest string, proof binary, subroot string" + "".join(f", {c} {items.schema[c].dataType.simpleString()}" for c in keep)

    def down(table: pa.Table, end: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        lifts = table["lift"].to_pylist()
        found = proofs(climb([lifted(d, n) for d, n in zip(table["digest"].to_pylist(), lifts)]), end["proof"][0].as_py())
        found = [bytes(n) + p for n, p in zip(lifts, found)]  # a step without siblings is a zero byte
        own = {"part": table["part"], "place": table["place"], "digest": table["digest"], "proof": pa.array(found, pa.binary())}
        return pa.table(own | {"subroot": pa.array(end["subroot"].to_pylist() * len(found), pa.string())} | {c: table[c] for c in keep})

    packs = items.groupBy("part", F.floor(F.col("place") / PACK).alias("pack"))
    return packs.cogroup(ends.groupBy("part", "place")).applyInArrow(down, schema)


def _tree(items: DataFrame, most: int) -> list[DataFrame]:
    """Items of every pass; the last has one for each part.  ``most`` is the largest part's count."""
    passes = [items, _tops(items)]
    while most > PACK:
        most = -(-most // PACK)
        passes.append(_tops(passes[-1]))
    return passes


def manifest(docs: DataFrame, columns: Sequence[str], part: str = "source", order: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """``order`` and the ``keep`` columns of every row, with its ``leaf``, its
    part's ``subroot``, the ``root``, its ``proof`` and ``proof_sha256`` (of the
    siblings' digests as hex text).  ``columns`` make up the leaf; within a part
    the leaves stand by ``order``, equal ones by digest."""
    ensure_checkpoint_dir(docs.sparkSession)
    kept = {f"keep{i}": c for i, c in enumerate([order, *keep])}
    rows = docs.select(F.col(part).cast("string").alias("part"), leaf_digest(columns).alias("digest"), *[F.col(c).alias(k) for k, c in kept.items()])
    placed = positions_within(rows.checkpoint(), ["part"], [F.asc_nulls_first("keep0"), F.asc("digest")], "place")
    leaves = placed.withColumns({"place": F.col("place") - 1, "lift": F.lit(0)}).checkpoint()
    parts = _tree(leaves, (leaves.agg(F.max("place")).first()[0] or 0) + 1)

    subroots = parts[-1].select(F.lit("").alias("all"), "part", "digest")
    ranked = positions_within(subroots, ["all"], [F.asc_nulls_first("part")], "place")
    heads = ranked.select(F.col("all").alias("part"), F.col("place") - 1, "digest", F.lit(0), "part").toDF("part", "place", "digest", "lift", "own").checkpoint()
    whole = _tree(heads, heads.count())
    root = whole[-1].first()

    ends = whole[-1].select("part", "place", F.lit(b"").alias("proof"), F.lit(None).cast("string").alias("subroot"))
    for items in reversed(whole[:-1]):
        ends = _handed_down(items, ends, ["own"] if items is heads else [])
    ends = ends.select(F.col("own").alias("part"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    for items in reversed(parts[:-1]):
        ends = _handed_down(items, ends, [*kept] if items is leaves else [])
    return ends.select(*[F.col(k).alias(c) for k, c in kept.items()], F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                       "proof", siblings_digest("proof").alias("proof_sha256"))


@F.arrow_udf(StringType())
def siblings_digest(proof: pa.Array) -> pa.Array:
    """SHA-256 of all siblings in a proof, from the leaf up."""
    return pa.array([joined_digest([d for _, run in steps(p) for d in run]) for p in proof.to_pylist()], pa.string())


@F.arrow_udf(StringType())
def folded_root(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """The root that follows from a row's leaf and its proof; any other than the manifest's tells of a changed row."""
    return pa.array([fold(a, p) for a, p in zip(leaf.to_pylist(), proof.to_pylist())], pa.string())
