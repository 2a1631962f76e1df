"""Corrections of a loaded warehouse.  All PRs, reviews, accounts and GraphQL
pages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from revlens.plans.amendments import load_graphql_prs, repair_lost_users
from revlens.plans.warehouse import full_load_job
from revlens.session import new_run_dir
from revlens.sources.store import TableStore
from tests.fixtures import pr, review, write_landing


def stamp(day, month=1):
    return f"2025-{month:02}-{day:02}T00:00:00Z"


def page(path, day, *nodes):
    body = json.dumps({"data": {"repository": {"pullRequests": {"nodes": list(nodes)}}}})
    return (path, "graphql_pulls", "acme", "api", None, "run-1", dt.datetime(2025, 3, day), body)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_graphql_nodes_update_the_fact(spark):
    author = ("ann", 1)
    folder = write_landing(spark, [
        pr(1, 1, "acme/api", 1, "open", author, stamp(1), None, None, 1),
        pr(2, 2, "acme/api", 2, "closed", author, stamp(1, 2), stamp(3, 2), stamp(3, 2), 1),
        pr(3, 3, "acme/api", 3, "open", author, stamp(1), None, None, 1),
    ], [], pages=[
        page("a", 1, {"number": 1, "state": "CLOSED", "closedAt": stamp(5)}, {"number": 9, "state": "OPEN"}),
        page("b", 2, {"number": 1, "state": "MERGED", "mergedAt": stamp(2), "closedAt": stamp(2)}, {"number": 2, "state": "OPEN"}),
        page("c", 3, {"number": 1, "state": "DRAFT"}, {"number": 3, "state": "MERGED", "mergedAt": "2024-12-31T00:00:00Z"}),
        ("d", "graphql_pulls", "acme", "api", None, "run-1", dt.datetime(2025, 3, 4), "{truncated"),
    ])
    root = new_run_dir(spark, "warehouse")
    full_load_job(spark, folder, root)
    store = TableStore(spark, root)
    before = rows(store.read("fact_pull_requests"), "pr_key", "author_key", "title", "commits_count")
    columns = ["pr_id", "state", "merged_at", "closed_at", "cycle_time_hours"]
    second = dt.datetime(2025, 1, 2)
    want = [(1, "merged", second, second, Decimal("24.00")), (2, "open", None, None, None), (3, "open", None, None, None)]
    for _ in range(2):  # loading the same pages again changes nothing
        load_graphql_prs(spark, folder, root)
        assert rows(store.read("fact_pull_requests"), *columns) == want
        assert rows(store.read("fact_pull_requests"), "pr_key", "author_key", "title", "commits_count") == before
        assert {(r.path, r.position, r.reason) for r in store.read("graphql_quarantine").collect()} == {
            ("a", 1, "pr_not_found"), ("c", 0, "invalid_state"), ("c", 1, "merged_before_created"), ("d", None, "invalid_json")}
    assert rows(spark.table("vw_pull_requests"), "pr_id", "state") == [r[:2] for r in want]


def test_lost_users_get_their_keys_back(spark):
    folder = write_landing(spark, [
        pr(1, 1, "acme/api", 1, "open", ("late", None), stamp(1), None, None, 1),  # its id lands with PR 2
        pr(2, 2, "acme/api", 2, "open", ("late", 7), stamp(1, 2), None, None, 1),
        pr(3, 3, "acme/api", 3, "open", ("old-name", 8), stamp(1), None, None, 1),
        pr(4, 4, "acme/api", 4, "open", ("new-name", 8), stamp(1), None, None, 1),
        pr(5, 5, "acme/api", 5, "open", None, stamp(1), None, None, 1),
    ], [
        review(1, 11, "acme/api", 1, ("old-name", 8), "APPROVED", stamp(2), 1),
        review(2, 12, "acme/api", 1, ("ghost", None), "APPROVED", stamp(3), 1),
        review(3, 13, "acme/api", 1, ("new-name", 8), "APPROVED", stamp(4), 1),
    ])
    root = new_run_dir(spark, "warehouse")
    full_load_job(spark, folder, root)
    store = TableStore(spark, root)
    users = rows(store.read("dim_users"), "user_id", "login", "user_key")
    assert [u[:2] for u in users] == [(8, "new-name")]
    found = {tuple(r) for r in repair_lost_users(spark, folder, root).collect()}
    assert found == {
        ("fact_pull_requests", 1, "late", 7), ("fact_pull_requests", 2, "late", 7), ("fact_pull_requests", 3, "old-name", 8),
        ("fact_reviews", 11, "old-name", 8), ("fact_reviews", 12, "ghost", None)}
    keys = {r.user_id: r.user_key for r in store.read("dim_users").collect()}
    assert keys.keys() == {7, 8} and keys[8] == users[0][2] != keys[7]
    prs = {r.pr_id: r.author_key for r in store.read("fact_pull_requests").collect()}
    assert prs == {1: keys[7], 2: keys[7], 3: keys[8], 4: keys[8], 5: None}
    assert {r.review_id: r.reviewer_key for r in store.read("fact_reviews").collect()} == {11: keys[8], 12: None, 13: keys[8]}
    # A second repair finds only what nobody knows.
    assert rows(repair_lost_users(spark, folder, root), "record_id") == [(12,)]
