"""Plan checks: report jobs stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from revlens.plans import reports

REPORTS = [
    "raw_pr_feed", "overall_kpis", "weekly_cycle_time", "repo_summary", "review_responsiveness",
    "rolling_cycle_time", "human_review_coverage", "author_reviewer_pairs", "newest_first",
    "check_foreign_keys", "check_row_constraints", "vw_reviews_frame", "unresolved_rows",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udfs_or_cartesian_products(spark, small_dir, name):
    text = plan_text(getattr(reports, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = reports.filter_state(spark, small_dir)
    text = plan_text(df)
    assert "PushedFilters" in text or "pushedFilters" in text.lower()
    assert "body" not in df.columns
