"""The text index against plain grouping, with colliding keys and small buckets."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from revlens.llm import exact_dedup
from revlens.llm.parcels import squeeze

SCHEMA = "doc_id long, text string, digest string, row string, keep_id string"


@pytest.mark.parametrize("bucket_bytes", [200, 32 << 20])
def test_equal_texts_match_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(exact_dedup, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(exact_dedup, "BATCH_BYTES", 500)
    texts = [None, "", " ", "a", "a ", "A", "é", "é", "line\nline", "x" * 30_000, "x" * 29_999]
    rows = [(i, texts[i * i % len(texts)] if i % 3 else "hot") for i in range(400)] + [(900, "a"), (900, "a"), (None, "a"), (None, "alone"), (None, "alone")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame([(*r, "d", "r", "k") for r in rows], SCHEMA)).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[sha256((t or "").encode()).hexdigest()].append(i)
    assert len(found) == len(rows)
    for digest, ids in groups.items():
        own = [r for r in found if r["text_sha256"] == digest]
        best = max((i for i in ids if i is not None), default=None)
        assert sorted(str(r["doc_id"]) for r in own) == sorted(map(str, ids))
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(best, len(ids))}
        assert [r["doc_id"] for r in own if r["kept"]] == [best]


def test_chains_part_texts_whose_keys_are_equal():
    texts = [b"one", b"two", b"one", b""]
    parcel = (b"".join(sha256(t).digest() for t in texts), np.array([[len(t), 1, i, 1] for i, t in enumerate(texts)]).tobytes(), squeeze(b"".join(texts)))
    found = {digest: entry for digest, entry in exact_dedup.chained(iter([parcel, parcel]), key_bytes=0)}
    assert found == {sha256(t).digest(): e for t, e in ((b"one", [4, 2, 2]), (b"two", [2, 1, 2]), (b"", [2, 3, 2]))}


def test_directory_splits_full_buckets_only():
    cells = np.array([1, 1, 1, 1, 9, 0, 2, 2])
    slots = exact_dedup.directory(cells, 4)
    assert slots.tolist() == [0, 0, 0, 0, 1, 2, 3, 3]
    assert exact_dedup.directory(np.array([1, 1]), 4).tolist() == [0]


def test_no_rows(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
