"""Streaming jobs: results equal batch answers, and restarts, replays and
out-of-order runs change nothing.  All pages here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

from revlens import schemas
from revlens.plans.warehouse import full_load_job
from revlens.sources.store import TableStore
from revlens.streaming.incremental import run_incremental_load
from revlens.streaming.review_counts import current_counts, run_review_count_streams
from tests.compare import duck
from tests.fixtures import GOLDEN_PRS, GOLDEN_REVIEWS, write_landing

COUNTS_SQL = """
SELECT owner || '/' || repo AS repo_full_name,
       CAST(try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day,
       count(DISTINCT id) AS review_count, count(DISTINCT "user".login) AS reviewer_count
FROM review_records
WHERE regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
GROUP BY 1, 2 HAVING day IS NOT NULL
"""


def test_review_counts_match_batch_and_survive_restart(spark, odd_dir):
    state = tempfile.mkdtemp(prefix="revlens-stream-")
    run_review_count_streams(spark, odd_dir, state)
    first = sorted(tuple(r) for r in current_counts(spark, state).collect())
    want = sorted(tuple(r) for r in duck(odd_dir).sql(COUNTS_SQL).fetchall())
    assert first == want
    # A restart with nothing new must not change or double anything.
    run_review_count_streams(spark, odd_dir, state)
    assert sorted(tuple(r) for r in current_counts(spark, state).collect()) == first


def test_review_counts_ignore_a_relanded_file(spark, small_dir):
    src = tempfile.mkdtemp(prefix="revlens-src-")
    records = spark.read.parquet(os.path.join(small_dir, "review_records.parquet"))
    records.write.parquet(os.path.join(src, "review_records.parquet"))
    state = tempfile.mkdtemp(prefix="revlens-stream-")
    run_review_count_streams(spark, src, state)
    before = sorted(tuple(r) for r in current_counts(spark, state).collect())
    # The same records land again in a new file: every review is a repeat.
    records.write.mode("append").parquet(os.path.join(src, "review_records.parquet"))
    run_review_count_streams(spark, src, state)
    assert sorted(tuple(r) for r in current_counts(spark, state).collect()) == before


T0 = dt.datetime(2025, 1, 3, 2, 0)


def pulls_page(path, run, items):
    return (path, "pulls", "acme", "api", None, run, T0, json.dumps(items))


def reviews_page(path, run, number, items):
    return (path, "reviews", "acme", "api", number, run, T0, json.dumps(items))


def item(pid, number, state, created, merged=None, closed=None, title=None, updated="2025-01-02T00:00:00Z"):
    return {"id": pid, "number": number, "title": title or f"PR {pid}", "state": state,
            "user": {"login": "ann", "id": 1}, "created_at": created, "updated_at": updated,
            "merged_at": merged, "closed_at": closed, "commits": 1, "comments": 0, "review_comments": 0}


def write_pages(spark, folder, rows):
    """Land one more page file in the folder of the landing's page table."""
    spark.createDataFrame(rows, schemas.API_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "api_pages.parquet")
    )
    time.sleep(1.1)  # distinct modification times keep the file order


def fact(spark, warehouse):
    rows = TableStore(spark, warehouse).read("fact_pull_requests").collect()
    return {r["pr_id"]: (r["title"], r["state"], r["merged_at"], r["cycle_time_hours"], r["is_reviewed"]) for r in rows}


def test_incremental_load_orders_runs_and_is_restartable(spark):
    folder = write_landing(spark, GOLDEN_PRS, GOLDEN_REVIEWS)
    warehouse = tempfile.mkdtemp(prefix="revlens-wh-")
    checkpoint = os.path.join(warehouse, "_checkpoints", "incremental")
    full_load_job(spark, folder, warehouse)
    later = [
        pulls_page("p-later", "run-20250104T0200", [
            item(103, 3, "closed", "2024-12-27T15:00:00Z", merged="2025-01-02T15:00:00Z",
                 closed="2025-01-02T15:00:00Z", title="renamed"),
            item(106, 6, "open", "2025-01-01T00:00:00Z"),
        ]),
        reviews_page("r-later", "run-20250104T0200", 3, [
            {"id": 907, "user": {"login": "di", "id": 4}, "body": "ok", "state": "APPROVED",
             "submitted_at": "2024-12-27T16:00:00Z"},
        ]),
        pulls_page("p-broken", "run-20250104T0200", None),
        # An earlier review of PR 1 than any loaded one lands late.
        reviews_page("r-late", "run-20250104T0200", 1, [
            {"id": 908, "user": {"login": "cy", "id": 3}, "body": "", "state": "COMMENTED",
             "submitted_at": "2024-12-27T10:00:00Z"},
        ]),
    ]
    earlier = [pulls_page("p-earlier", "run-20250103T0200", [item(103, 3, "open", "2024-12-27T15:00:00Z")])]
    # The later run's file arrives first; the earlier run must not override it.
    write_pages(spark, folder, later)
    write_pages(spark, folder, earlier)
    run_incremental_load(spark, folder, warehouse, checkpoint)
    got = fact(spark, warehouse)
    assert got[103][:2] == ("PR 103", "merged")
    assert float(got[103][3]) == 144.0 and got[103][4] is True
    assert got[106][1] == "open"
    assert got[101][1] == "merged" and float(got[101][3]) == 72.0
    reviews = {r["review_id"]: r for r in TableStore(spark, warehouse).read("fact_reviews").collect()}
    assert reviews[907]["is_first_review"] is True and float(reviews[907]["response_time_hours"]) == 1.0
    assert reviews[908]["is_first_review"] is True and reviews[901]["is_first_review"] is False
    assert reviews[904]["is_first_review"] is True
    # Restart with nothing new, then replay the earlier run: nothing changes.
    run_incremental_load(spark, folder, warehouse, checkpoint)
    assert fact(spark, warehouse) == got
    write_pages(spark, folder, earlier)
    run_incremental_load(spark, folder, warehouse, checkpoint)
    assert fact(spark, warehouse) == got

