"""Staging tables: which landing stays, and what travels on the way."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from revlens.operators.clean import clean_reviews
from revlens.operators.facts import collapse_pr_rows
from revlens.operators.feeds import raw_review_feed
from revlens.operators.keep import keep_first, keep_first_of_rare
from revlens.schemas import PR_RECORD_SCHEMA, REVIEW_RECORD_SCHEMA


def test_rare_repeats_keep_the_same_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, 1, "c"), (3, 2, "d"), (3, 2, "d"), (None, 3, "e"), (None, 4, "f")], "id long, seq long, x string")
    order = [F.col("seq").desc()]
    expected = sorted(keep_first(rows, ["id"], order).collect(), key=str)
    assert sorted(keep_first_of_rare(rows, "id", order).collect(), key=str) == expected and len(expected) == 4
    monkeypatch.setattr("revlens.operators.keep.BROADCAST_KEYS", 0)
    assert sorted(keep_first_of_rare(rows, "id", order).collect(), key=str) == expected


def test_reviews_are_shuffled_once_to_meet_their_pr(spark):
    # Reviews made up for the test: one landed twice, one has no PR number.
    row = {"run_id": "run", "owner": "o", "repo": "r", "submitted_at": "2024-01-02T00:00:00Z", "state": "APPROVED"}
    rows = [row | {"seq": n, "id": i, "pr_number": p} for n, i, p in [(1, 20, 3), (2, 20, 3), (3, 21, None), (4, 22, 3)]]
    feed = raw_review_feed(spark.createDataFrame(rows, REVIEW_RECORD_SCHEMA))
    prs = spark.createDataFrame([("o/r", 3, "2024-01-01"), ("o/r", None, "2024-01-01")], "repo_full_name string, pr_number long, created_at string").withColumn("created_at", F.to_timestamp("created_at"))
    stored = clean_reviews(feed, prs, at_once=True)
    found = sorted(stored.collect(), key=str)
    assert found == sorted(clean_reviews(feed, prs).collect(), key=str)
    assert [(r["review_id"], r["response_time_hours"]) for r in sorted(found, key=lambda r: r["_seq"])] == [(20, 24.0), (21, None), (22, 24.0)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = clean_reviews(feed, prs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # To the joins: reviews, first marks and PRs; then by review id.
    assert plan.count("Exchange hashpartitioning") <= 5


def test_repeated_prs_collapse_alike(spark):
    ints = "lines_added, lines_deleted, files_changed, commits_count, comments_count, review_comments_count"
    rows = spark.range(6).selectExpr("id as _seq", "if(id = 5, null, id % 4) as pr_id", "'o/r' as repo_full_name", "id as pr_number", "string(id) as title", "'open' as state", "'a' as author_login",
                                     "timestamp '2024-01-01' as created_at", "timestamp '2024-01-02' as merged_at", "timestamp '2024-01-02' as closed_at", "20240101 as date_key",
                                     *(f"id as {c}" for c in ints.split(", ")), "double(id) as cycle_time_hours", "true as is_reviewed")
    expected = sorted(collapse_pr_rows(rows).collect(), key=str)
    assert sorted(collapse_pr_rows(rows, at_once=True).collect(), key=str) == expected and len(expected) == 5
