"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from revlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def brute_force(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        out[min(own), len(node)] = (min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below), len(leaves),
                                    sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("chunk", [2, 8, 1024])
def test_trie_matches_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    rng = np.random.default_rng(5)
    # Chat turns made up for the test.
    said = ["", "hello there", "how are you  today", "fine\nthanks a lot", "x"]
    convs = {int(c): [("user" if d % 2 else "", said[rng.integers(0, 2 + d % 3)]) for d in range(rng.integers(1, 9))] for c in rng.permutation(60)}
    long = [("user", said[i % 5]) for i in range(41)]
    convs |= {100: long, 101: long, 102: long[:37], 103: long[:20] + [("system", "stop")] * 3, 104: []}
    rows = [(c, i if i else None, r or None, t or None, "d", "n") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "d", "n"))
    order = rng.permutation(len(rows))
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame([rows[i] for i in order], SCHEMA), ids).collect()
    expected = brute_force(convs)
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.conversation_trie(none).count() == 0
    (row,) = prefix_trie.conversation_trie(none, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert row["conv_id"] == 5 and row["n_convs"] == 2 and row["n_leaves"] == 1 and row["ends_sha256"] == sha256(b"5,7").hexdigest()
