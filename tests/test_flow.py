"""Flow reports over a small landing folder whose results were worked out by
hand.  All PRs, reviews and pages are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.plans import reports
from tests.fixtures import pr, review, write_landing

PRS = [
    pr(1, 1, "acme/api", 1, "open", ("ann", 1), "2025-01-01T00:00:00Z", None, None, 1),
    pr(2, 1, "acme/api", 1, "closed", ("ann", 1), "2025-01-01T00:00:00Z", "2025-01-03T00:00:00Z", "2025-01-03T00:00:00Z", 1,
       updated="2025-01-03T00:00:00Z"),
    pr(3, 2, "acme/api", 2, "closed", None, "2025-01-01T12:00:00Z", "2025-01-02T12:00:00Z", None, 1),
    pr(4, 3, "acme/api", 3, "closed", ("bo", 2), "2025-01-02T00:00:00Z", None, "2025-01-01T00:00:00Z", 1),
    pr(5, 4, "acme/old", 1, "open", ("bo", 2), "2019-05-01T00:00:00Z", None, None, 1),
    pr(6, 5, "acme/old", None, "closed", ("bo", 2), "junk", "2025-01-02T00:00:00Z", None, 1),
    pr(7, 6, "acme/new", 1, "open", ("bo", 2), "2026-03-01T00:00:00Z", None, None, 1),
]
REVIEWS = [
    review(1, 11, "acme/api", 1, ("ann", 1), "APPROVED", "2025-01-01T06:00:00Z", 1),
    review(2, 12, "acme/api", 1, ("bo", 2), "CHANGES_REQUESTED", "2025-01-01T12:00:00Z", 1),
    review(3, 13, "acme/api", 1, ("cy", 3), "APPROVED", "2025-01-02T00:00:00Z", 1),
    review(4, 14, "acme/api", 1, ("bo", 2), "COMMENTED", "2025-01-02T12:00:00Z", 1),
    review(5, 15, "acme/api", 1, ("bo", 2), "APPROVED", "2025-01-04T00:00:00Z", 1),
    review(6, 16, "acme/api", 2, (None, None), "APPROVED", "2025-01-01T13:00:00Z", 1),
]


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def page(path, kind, number, day, body):
    return (path, kind, "acme", "api", number, "run-20250105T0200", at(day), body)


DETAILS = [("acme", "api", 1, at(2), 1, 1, 1, None), ("acme", "api", 2, at(5), 1, 1, 1, None)]
PAGES = [
    page("a", "reviews", 1, 3, "{truncated"), page("b", "reviews", 1, 4, "[]"),
    page("c", "reviews", 2, 3, '[{"id": 17}, {"id": 16}]'), page("d", "reviews", 2, 4, None),
    page("e", "pulls", None, 4, '[{"id": 9, "number": 9}, {"id": 8, "number": 0}]'),
    page("f", "graphql_pulls", None, 4, '{"data": {"repository": {"pullRequests": {"nodes": ['
         '{"number": 2, "reviews": {"totalCount": 2}}, {"number": 1, "reviews": {"totalCount": 6}}]}}}}'),
]


@pytest.fixture(scope="module")
def landing(spark):
    return write_landing(spark, PRS, REVIEWS, details=DETAILS, pages=PAGES)


def test_phases_add_up_and_stay_null_without_a_review(spark, landing):
    got = {r["pr_id"]: tuple(r)[3:] for r in reports.cycle_time_phases(spark, landing).collect()}
    assert got == {1: (48.0, 6.0, 18.0, 24.0), 2: (24.0, 1.0, 0.0, 23.0)}


def test_unapproved_merges(spark, landing):
    got = {r["pr_id"]: (r["approvals"], r["change_requests"]) for r in reports.unapproved_merges(spark, landing).collect()}
    # A comment and an approval after the merge leave the change request standing; a nameless review approves nothing.
    assert got == {1: (1, 1), 2: (0, 0), 5: (0, 0)}


def test_backlog_counts_quiet_days_and_older_prs(spark, landing):
    rows = reports.open_pr_backlog(spark, landing, last_day="2025-01-04").collect()
    api = {r["day"].day: tuple(r)[2:] for r in rows if r["repo_full_name"] == "acme/api"}
    assert api == {1: (2, 2, 0, 0), 2: (1, 1, 1, 1), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0)}
    old = [r for r in rows if r["repo_full_name"] == "acme/old"]
    assert min(r["day"] for r in old) == dt.date(2020, 1, 1) and len(old) == (dt.date(2025, 1, 4) - dt.date(2020, 1, 1)).days + 1
    assert {(r["open_prs"], r["opened"]) for r in old} == {(1, 0)}
    assert not [r for r in rows if r["repo_full_name"] == "acme/new"]


def test_refetch_list_names_each_reason(spark, landing):
    got = {(r["repo_full_name"], r["pr_number"], r["reason"]): r["fetched_at"] for r in reports.refetch_list(spark, landing).collect()}
    assert got == {
        ("acme/api", 1, "details_outdated"): at(2),
        ("acme/api", 1, "reviews_incomplete"): at(4),
        ("acme/api", 2, "reviews_unreadable"): at(4),
        ("acme/api", 3, "details_missing"): None,
        ("acme/api", 9, "details_missing"): None,
        ("acme/old", 1, "details_missing"): None,
        ("acme/new", 1, "details_missing"): None,
    }


def test_flow_reports_take_empty_feeds(spark):
    empty = write_landing(spark, [], [])
    for report in (reports.cycle_time_phases, reports.unapproved_merges, reports.open_pr_backlog, reports.refetch_list):
        assert report(spark, empty).count() == 0
