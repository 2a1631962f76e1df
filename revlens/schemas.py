"""Declared schemas of the landed API elements and the warehouse tables."""

from __future__ import annotations

# Elements of landed list responses: a PR list item, a review, and a GraphQL
# PR node.  Fields absent from a page or of another JSON type read as null.
PR_ELEMENT_SCHEMA = (
    "id BIGINT, number BIGINT, title STRING, state STRING, draft BOOLEAN, "
    "user STRUCT<login: STRING, id: BIGINT, type: STRING>, base STRUCT<ref: STRING>, "
    "head STRUCT<ref: STRING>, created_at STRING, updated_at STRING, merged_at STRING, "
    "closed_at STRING, commits BIGINT, comments BIGINT, review_comments BIGINT"
)
REVIEW_ELEMENT_SCHEMA = (
    "id BIGINT, user STRUCT<login: STRING, id: BIGINT>, body STRING, state STRING, "
    "submitted_at STRING, commit_id STRING, html_url STRING"
)
GRAPHQL_PR_NODE_SCHEMA = (
    "number BIGINT, title STRING, state STRING, createdAt STRING, mergedAt STRING, closedAt STRING, "
    "author STRUCT<login: STRING>, baseRefName STRING, reviews STRUCT<totalCount: BIGINT>"
)

# Warehouse tables as stored.
WAREHOUSE_SCHEMAS = {
    "dim_date": (
        "date_key INT, full_date DATE, year SMALLINT, quarter SMALLINT, month SMALLINT, "
        "month_name STRING, week_of_year SMALLINT, day_of_week SMALLINT, day_name STRING, "
        "is_weekend BOOLEAN"
    ),
    "dim_repositories": (
        "repo_key BIGINT, repo_id BIGINT, repo_name STRING, org_name STRING, full_name STRING, "
        "default_branch STRING, language STRING, is_private BOOLEAN, created_at TIMESTAMP, "
        "updated_at TIMESTAMP, loaded_at TIMESTAMP"
    ),
    "dim_users": (
        "user_key BIGINT, user_id BIGINT, login STRING, display_name STRING, avatar_url STRING, "
        "user_type STRING, first_seen_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "fact_pull_requests": (
        "pr_key BIGINT, pr_id BIGINT, repo_full_name STRING, repo_key BIGINT, author_key BIGINT, "
        "date_key INT, pr_number INT, title STRING, state STRING, created_at TIMESTAMP, "
        "merged_at TIMESTAMP, closed_at TIMESTAMP, lines_added INT, lines_deleted INT, "
        "files_changed INT, commits_count INT, comments_count INT, review_comments_count INT, "
        "cycle_time_hours DECIMAL(10,2), is_reviewed BOOLEAN, merge_method STRING, author_login STRING"
    ),
    "fact_reviews": (
        "review_key BIGINT, review_id BIGINT, pr_key BIGINT, pr_id BIGINT, reviewer_key BIGINT, "
        "date_key INT, review_state STRING, submitted_at TIMESTAMP, "
        "response_time_hours DECIMAL(10,2), comments_count INT, is_first_review BOOLEAN, reviewer_login STRING"
    ),
    "fact_daily_repo_metrics": (
        "metric_key BIGINT, repo_key BIGINT, repo_full_name STRING, date_key INT, open_prs INT, "
        "merged_prs INT, total_commits INT, active_contributors INT, test_file_count INT, "
        "production_file_count INT, test_coverage_ratio DECIMAL(6,4)"
    ),
}

# Primary and unique keys of the warehouse and staging tables.  A derived
# repository id (CRC-32 of the name, 31 bits) can collide; the check reports
# it, but a load does not refuse to publish over it (see PUBLISH_KEYS).
TABLE_KEYS = {
    "dim_date": [["date_key"], ["full_date"]],
    "dim_repositories": [["repo_key"], ["repo_id"], ["full_name"]],
    "dim_users": [["user_key"], ["user_id"], ["login"]],
    "fact_pull_requests": [["pr_key"], ["pr_id", "repo_key"]],
    "fact_reviews": [["review_key"], ["review_id"]],
    "fact_daily_repo_metrics": [["metric_key"], ["repo_key", "date_key"]],
    "raw_pull_requests": [["pr_id", "repo_id"]],
    "raw_reviews": [["review_id"]],
}

# Landed tables read as streams need their schema declared up front.
REVIEW_RECORD_SCHEMA = (
    "seq BIGINT, run_id STRING, extracted_at TIMESTAMP, owner STRING, repo STRING, pr_number BIGINT, "
    "id BIGINT, user STRUCT<login: STRING, id: BIGINT>, body STRING, state STRING, submitted_at STRING, "
    "commit_id STRING, html_url STRING"
)
API_PAGE_SCHEMA = (
    "path STRING, kind STRING, owner STRING, repo STRING, pr_number BIGINT, run_id STRING, "
    "fetched_at TIMESTAMP, body STRING"
)

# The landed tables as a landing folder holds them.
PR_RECORD_SCHEMA = (
    "seq BIGINT, run_id STRING, extracted_at TIMESTAMP, owner STRING, repo STRING, id BIGINT, "
    "number BIGINT, title STRING, state STRING, draft BOOLEAN, user STRUCT<login: STRING, id: BIGINT>, "
    "base STRUCT<ref: STRING>, head STRUCT<ref: STRING>, created_at STRING, updated_at STRING, "
    "merged_at STRING, closed_at STRING, commits BIGINT, comments BIGINT, review_comments BIGINT"
)
PR_DETAIL_SCHEMA = (
    "owner STRING, repo STRING, number BIGINT, fetched_at TIMESTAMP, additions BIGINT, "
    "deletions BIGINT, changed_files BIGINT, merge_commit_sha STRING"
)
REPO_METADATA_SCHEMA = (
    "id BIGINT, full_name STRING, default_branch STRING, language STRING, private BOOLEAN, "
    "created_at TIMESTAMP, updated_at TIMESTAMP"
)
ACCOUNT_SCHEMA = "login STRING, id BIGINT, type STRING, name STRING, avatar_url STRING, fetched_at TIMESTAMP"
REPO_FILE_SCHEMA = "repo_full_name STRING, branch STRING, snapshot_date DATE, path STRING, size_bytes BIGINT"
TEST_GLOB_SCHEMA = "repo_full_name STRING, pattern STRING"

# Keys a load must hold before it publishes: every key the build guarantees.
PUBLISH_KEYS = {
    name: [k for k in keys if not (name == "dim_repositories" and k == ["repo_id"])]
    for name, keys in TABLE_KEYS.items()
}
