"""Each validation rule fires on its own bad row; all rows are made up."""

from __future__ import annotations

import pytest

from revlens.plans import reports
from tests.fixtures import pr, review, write_landing

PRS = [
    pr(1, 11, "o/r", None, "open", ("a", 1), "2024-01-01T00:00:00Z", None, None, 1),
    pr(2, 12, "o/r", 0, "open", ("a", 1), "2024-01-01T00:00:00Z", None, None, 1),
    pr(3, 13, "o/r", 3, "open", ("a", 1), "2024-01-01T00:00:00+02:00", None, None, 1),
    pr(4, 14, "o/r", 4, "closed", ("a", 1), "2024-01-02T00:00:00Z", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z", 1),
    pr(5, 15, "o/r", 5, "Closed", ("a", 1), "2024-01-01T00:00:00Z", None, None, 1),
    pr(6, 16, "o/r", 6, None, ("a", 1), "2024-01-01T00:00:00Z", None, None, 1),
    pr(7, 17, "o/r", 7, "open", ("a", 1), "2024-01-01T00:00:00Z", None, None, 1, title="x" * 1025),
    pr(8, 18, "o/r", 8, "open", ("a", 1), "2024-01-01T00:00:00Z", None, None, 1, comments=None),
    pr(9, 19, "o/r", 9, "open", ("a", 1), "2024-01-01T00:00:00Z", None, None, 1),
]
REVIEWS = [
    review(1, None, "o/r", 9, ("b", 2), "APPROVED", "2024-01-02T00:00:00Z", 1),
    review(2, 902, "o/r", 0, ("b", 2), "APPROVED", "2024-01-02T00:00:00Z", 1),
    review(3, 903, "o/r", 9, ("b", 2), "PENDING", None, 1),
    review(4, 904, "o/r", 9, None, "INVALID", "2024-01-02T00:00:00Z", 1),
    review(5, 905, "o/r", 9, ("b", 2), "APPROVED", "2023-12-31T00:00:00Z", 1),
]


@pytest.fixture(scope="module")
def folder(spark):
    return write_landing(spark, PRS, REVIEWS)


def rules(df, key):
    return {(r[key], r["rule"]) for r in df.collect()}


def test_raw_pr_rules(spark, folder):
    got = rules(reports.validate_raw_prs(spark, folder), "_seq")
    assert got == {(1, "pr_number_null"), (2, "pr_number_not_positive"), (3, "created_at_unreadable")}


def test_clean_pr_rules(spark, folder):
    got = rules(reports.validate_clean_prs(spark, folder), "_seq")
    assert (4, "merged_before_created") in got and (4, "negative_cycle_time") in got
    assert (5, "invalid_state") in got and (6, "invalid_state") in got
    assert (3, "created_at_null") in got and (1, "pr_number_null") in got
    assert not {r for r in got if r[0] in (7, 8, 9)}


def test_raw_review_rules(spark, folder):
    got = rules(reports.validate_raw_reviews(spark, folder), "_seq")
    assert got == {(1, "review_id_null"), (2, "pr_number_not_positive"), (3, "submitted_at_unreadable")}


def test_clean_review_gate(spark, folder):
    got = rules(reports.validate_clean_reviews(spark, folder), "review_id")
    assert {(903, "invalid_state"), (903, "submitted_at_null"), (904, "invalid_state"),
            (904, "reviewer_login_null"), (902, "pr_number_not_positive")} <= got
    assert not {r for r in got if r[0] == 905}


def test_strict_gate_raises(spark, folder):
    from revlens.operators.quality import ValidationError
    with pytest.raises(ValidationError):
        reports.validate_clean_reviews(spark, folder, strict=True)


def test_row_constraints(spark, folder):
    got = {(r["table_name"], r["row_id"], r["rule"]) for r in reports.check_row_constraints(spark, folder).collect()}
    assert ("fact_pull_requests", "17", "title:too_long") in got
    assert ("fact_pull_requests", "15", "state:not_allowed") in got
    assert ("fact_pull_requests", "16", "state:not_null") in got
    assert ("fact_pull_requests", "18", "comments_count:not_null") in got
    assert ("fact_pull_requests", "14", "cycle_time_hours:negative") in got
    assert ("fact_reviews", "905", "response_time_hours:negative") in got


def test_fact_rejections_and_skips(spark, folder):
    from revlens.plans.workspace import Workspace
    ws = Workspace(spark, folder)
    rejected = {r["pr_id"]: r["reason"] for r in ws.pr_load.rejected.collect()}
    assert "title_too_long" in rejected[17] and "invalid_state" in rejected[15]
    assert "comments_count_null" in rejected[18] and "negative_cycle_time" in rejected[14]
    loaded = {r["pr_id"] for r in ws.fact_prs.collect()}
    assert loaded == {12, 19}  # number 0 breaks a validator rule, not the fact's constraints
    reviews = {r["review_id"]: r["reason"] for r in ws.review_load.rejected.collect()}
    assert "negative_response_time" in reviews[905] and "submitted_at_null" in reviews[903]
