"""The hand-worked fixture: every expected value was worked out by hand."""

from __future__ import annotations

import pytest

from revlens.operators import kpis
from revlens.plans import reports
from revlens.plans.workspace import Workspace
from tests.fixtures import GOLDEN_PRS, GOLDEN_REVIEWS, write_landing


@pytest.fixture(scope="module")
def golden(spark):
    return write_landing(spark, GOLDEN_PRS, GOLDEN_REVIEWS)


@pytest.fixture(scope="module")
def ws(spark, golden):
    return Workspace(spark, golden)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_clean_pull_requests(ws):
    rows = by(ws.clean_prs.collect(), "pr_id")
    assert sorted(rows) == [101, 102, 103, 104, 201]
    assert rows[101]["cycle_time_hours"] == 72
    assert rows[102]["cycle_time_hours"] == pytest.approx(120.005)
    assert rows[103]["cycle_time_hours"] is None
    assert rows[104]["cycle_time_hours"] == 6
    assert rows[201]["cycle_time_hours"] is None
    assert {k for k, r in rows.items() if r["is_reviewed"]} == {101, 104}
    assert rows[101]["_seq"] == 1 and rows[101]["commits_count"] == 3


def test_clean_reviews(ws):
    rows = by(ws.clean_reviews.collect(), "review_id")
    assert sorted(rows) == [901, 902, 903, 904, 905]
    assert [rows[i]["response_time_hours"] for i in sorted(rows)] == [2, 2, 24, 24, None]
    assert {k for k, r in rows.items() if r["is_first_review"]} == {901, 904, 905}
    assert [rows[i]["comments_count"] for i in sorted(rows)] == [1, 0, 0, 1, 1]


def test_users_and_repository_ids(ws):
    users = {r["login"]: r["user_id"] for r in ws.dim_users.collect()}
    assert users == {"ann": 1, "bo": 2, "cy": 3, "di": 4}
    repos = {r["full_name"]: r["repo_id"] for r in ws.dim_repositories.collect()}
    assert repos == {"acme/api": 210793464, "acme/web": 878482342}


def test_review_fact_skips_orphan(ws):
    ids = sorted(r["review_id"] for r in ws.fact_reviews.collect())
    assert ids == [901, 902, 903, 904]
    skipped = [r["review_id"] for r in ws.review_load.skipped.collect()]
    assert skipped == [905]


def test_weekly_merge_counts(ws):
    got = {(r["repo_full_name"], r["week_str"]): r["merge_count"] for r in kpis.weekly_merge_counts(ws.clean_prs).collect()}
    assert got == {("acme/api", "2024-W01"): 2, ("acme/api", "2025-W01"): 1}
    iso = {r["week_str"]: r["merge_count"] for r in kpis.weekly_merge_counts(ws.clean_prs, iso=True).collect()}
    assert iso == {"2024-W01": 1, "2025-W01": 2}


def test_daily_metrics(ws):
    got = {
        (r["repo_full_name"], r["date_key"]): (r["open_prs"], r["merged_prs"], r["total_commits"], r["active_contributors"])
        for r in ws.fact_daily.collect()
    }
    assert got == {
        ("acme/api", 20240102): (0, 1, 1, 1),
        ("acme/api", 20241227): (1, 2, 5, 3),
        ("acme/web", 20240601): (0, 0, 0, 1),
    }


def test_weekly_cycle_time(spark, golden):
    got = {str(r["week_start"]): (r["week"], r["pr_count"], r["avg_cycle_hours"], r["avg_cycle_days"])
           for r in reports.weekly_cycle_time(spark, golden).collect()}
    assert got == {"2024-01-01": ("2024-W01", 1, 6.0, 0.25), "2024-12-30": ("2024-W01", 2, 96.01, 4.0)}


def test_review_responsiveness(spark, golden):
    got = by(reports.review_responsiveness(spark, golden).collect(), "repo_full_name")
    api = got["acme/api"]
    assert (api["avg_response_hours"], api["min_response_hours"], api["max_response_hours"],
            api["first_review_count"]) == (13.0, 2.0, 24.0, 2)
    web = got["acme/web"]
    assert web["first_review_count"] == 0 and web["avg_response_hours"] is None


def test_repo_summary(spark, golden):
    got = {r["repo"]: tuple(r)[1:] for r in reports.repo_summary(spark, golden).collect()}
    assert got == {"acme/api": (4, 4, 68.4, 50.0), "acme/web": (1, 0, None, 0.0)}
    weighted = {r["repo"]: r["avg_cycle_hours"] for r in reports.repo_summary_pr_weighted(spark, golden).collect()}
    assert weighted["acme/api"] == 66.0


def test_merged_review_coverage(spark, golden):
    got = by(reports.merged_review_coverage(spark, golden).collect(), "repo_full_name")["acme/api"]
    assert (got["merged_prs"], got["reviewed_merged_prs"], got["reviewed_before_merge"]) == (3, 2, 1)
