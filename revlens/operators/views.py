"""Denormalised views over the star schema.

The calendar has a fixed, known size (one row per day of the calendar range),
so it is broadcast; the repository and user dimensions grow with the data and
are left to the planner, which broadcasts them only when their measured size
is under Spark's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR_VIEW_COLUMNS = [
    "full_date", "year", "quarter", "month", "month_name", "week_of_year", "day_name", "is_weekend",
]


def _calendar(dim_date: DataFrame, cols: list[str]) -> DataFrame:
    return F.broadcast(dim_date.select("date_key", *cols))


def _repos(dim_repositories: DataFrame) -> DataFrame:
    return dim_repositories.select(
        "repo_key", "repo_name", "org_name", F.col("full_name").alias("dim_full_name")
    )


def vw_pull_requests(fact_prs: DataFrame, dim_repositories: DataFrame, dim_users: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """Each PR fact row with its repository, author and creation-day calendar."""
    users = dim_users.select(
        F.col("user_key").alias("author_key"), F.col("login").alias("author_login"),
        F.col("display_name").alias("author_name"),
    )
    joined = (
        fact_prs.select("pr_id", "pr_number", "state", "created_at", "cycle_time_hours", "is_reviewed",
                        "repo_key", "author_key", "date_key")
        .join(_repos(dim_repositories), "repo_key", "left")
        .join(users, "author_key", "left")
        .join(_calendar(dim_date, CALENDAR_VIEW_COLUMNS), "date_key", "left")
    )
    return joined.select(
        "pr_id", "pr_number", "state", "created_at", "cycle_time_hours", "is_reviewed",
        "repo_name", "org_name", F.col("dim_full_name").alias("repo_full_name"), "author_login",
        "author_name", *CALENDAR_VIEW_COLUMNS,
    )


def vw_reviews(fact_reviews: DataFrame, fact_prs: DataFrame, dim_repositories: DataFrame,
               dim_users: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each review fact row with its PR's repository, its reviewer and the
    submission-day calendar (no weekend flag)."""
    users = dim_users.select(
        F.col("user_key").alias("reviewer_key"), F.col("login").alias("reviewer_login"),
        F.col("display_name").alias("reviewer_name"),
    )
    cal_cols = [c for c in CALENDAR_VIEW_COLUMNS if c != "is_weekend"]
    joined = (
        fact_reviews.select("review_id", "pr_id", "review_state", "submitted_at", "response_time_hours",
                            "is_first_review", "pr_key", "reviewer_key", "date_key")
        .join(fact_prs.select("pr_key", "repo_key"), "pr_key", "left")
        .join(_repos(dim_repositories), "repo_key", "left")
        .join(users, "reviewer_key", "left")
        .join(_calendar(dim_date, cal_cols), "date_key", "left")
    )
    return joined.select(
        "review_id", "pr_id", "review_state", "submitted_at", "response_time_hours", "is_first_review",
        "repo_name", "org_name", F.col("dim_full_name").alias("repo_full_name"), "reviewer_login",
        "reviewer_name", *cal_cols,
    )


def vw_daily_metrics(fact_daily: DataFrame, dim_repositories: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each daily metrics row with repository names and the day's calendar."""
    joined = (
        fact_daily.drop("repo_full_name")
        .join(_repos(dim_repositories), "repo_key", "left")
        .join(_calendar(dim_date, CALENDAR_VIEW_COLUMNS), "date_key", "left")
    )
    return joined.select(
        F.col("dim_full_name").alias("repo_full_name"), "date_key", "open_prs", "merged_prs",
        "total_commits", "active_contributors", "test_file_count", "production_file_count",
        "test_coverage_ratio", "repo_name", "org_name", *CALENDAR_VIEW_COLUMNS,
    )
