"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from revlens.llm import merkle

SCHEMA = "doc_id long, source string, text string, leaf string, root string, part string"


def digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def tree(nodes):
    """Root and each node's siblings from below."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, place in enumerate(at):
            run = runs[place // 3]
            beside[leaf] += run[: place % 3] + run[place % 3 + 1 :]
            at[leaf] = place // 3
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0] if nodes else None, beside


@pytest.mark.parametrize("pack_levels", [1, 2, 6])
def test_manifest_matches_brute_force(spark, monkeypatch, pack_levels):
    monkeypatch.setattr(merkle, "PACK_LEVELS", pack_levels)
    monkeypatch.setattr(merkle, "PACK", merkle.ARITY**pack_levels)
    sizes = {None: 5, "a": 1, "é": 30, "z": 4, "": 2, "b": 10}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 7
            rows.append((n % 101, source, [None, "", f"text {n}\nß", "x" * 5000][n % 4], "l", "r", "p"))
    rows += [(None, "z", "no id", "l", "r", "p"), rows[8], rows[8]]  # a repeated row is a leaf each time
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source", "text"], keep=["text"])
    found = found.withColumn("folded", merkle.folded_root("leaf", "proof")).withColumn("other", merkle.folded_root(F.sha2("leaf", 256), "proof")).collect()

    expected, subroots = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, digest(*r[:3])))
        leaves = [digest(*r[:3]) for r in own]
        subroot, beside = tree(leaves)
        subroots.append(subroot)
        expected += [(r[0], leaf, subroot, len(subroots) - 1, b) for r, leaf, b in zip(own, leaves, beside)]
    root, above = tree(subroots)
    key = lambda r: tuple(str(x) for x in r)
    expected = sorted(((i, leaf, subroot, root, sha256("".join(b + above[k]).encode()).hexdigest()) for i, leaf, subroot, k, b in expected), key=key)
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found), key=key) == expected
    assert all(r["folded"] == root != r["other"] for r in found)


def test_lone_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, None, "l", "r", "p")], SCHEMA)
    row = merkle.manifest(one, ["doc_id", "text"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest(1, None) and row["proof"] == b""
    assert merkle.manifest(one.limit(0), ["doc_id"]).count() == 0
