"""The flat raw feeds every later job starts from.

``raw_pr_feed`` flattens landed PR list items and attaches the latest detail
fetch of each PR; ``raw_review_feed`` flattens landed reviews and replaces the
body by its length.  Repeated landings stay separate rows; ``_seq`` is the
landing order.  Both are narrow projections apart from one join of the PR
records with the deduplicated detail fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import body_length, repo_full_name

PR_FEED_COLUMNS = [
    "_seq", "run_id", "pr_id", "repo_full_name", "pr_number", "title", "state", "draft",
    "author_login", "author_id", "base_branch", "head_branch", "merge_commit_sha",
    "created_at", "updated_at", "merged_at", "closed_at", "lines_added", "lines_deleted",
    "changed_files", "commits", "comments", "review_comments",
]

REVIEW_FEED_COLUMNS = [
    "_seq", "run_id", "review_id", "pr_number", "repo_full_name", "reviewer_login",
    "reviewer_id", "state", "submitted_at", "commit_id", "html_url", "body_length",
]


def latest_details(pr_details: DataFrame) -> DataFrame:
    """One detail fetch per (owner, repo, number): the latest ``fetched_at``
    (fetches sharing a time are copies).

    A grouped ``max_by`` rather than a window: it reduces map-side, and the
    result is visibly unique on its keys, so Catalyst drops the whole detail
    join from plans that never read a detail column.
    """
    values = F.struct("additions", "deletions", "changed_files", "merge_commit_sha")
    return (
        pr_details.groupBy("owner", "repo", "number")
        .agg(F.max_by(values, "fetched_at").alias("d"))
        .select("owner", "repo", "number", "d.*")
    )


def pr_record_columns(pr_records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flatten PR list items (no detail columns); keeps owner, repo, the
    landing time and the ``carry`` columns for joins and staging."""
    draft = F.coalesce(F.col("draft"), F.lit(False))
    return pr_records.select(
        F.col("seq").alias("_seq"),
        "run_id",
        "extracted_at",
        "owner",
        "repo",
        F.col("id").alias("pr_id"),
        repo_full_name("owner", "repo").alias("repo_full_name"),
        F.col("number").alias("pr_number"),
        "title",
        "state",
        draft.alias("draft"),
        F.col("user.login").alias("author_login"),
        F.col("user.id").alias("author_id"),
        F.col("base.ref").alias("base_branch"),
        F.col("head.ref").alias("head_branch"),
        "created_at",
        "updated_at",
        "merged_at",
        "closed_at",
        "commits",
        "comments",
        "review_comments",
        *[c for c in carry if c != "extracted_at"],
    )


def raw_pr_feed(pr_records: DataFrame, pr_details: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat raw PR feed: one row per landed PR record, with its latest detail
    fetch (lines added and deleted, changed files, merge SHA) or nulls.

    ``keep`` names extra landing columns to carry along (``extracted_at``).
    """
    prs = pr_record_columns(pr_records, keep).alias("p")
    details = latest_details(pr_details).alias("d")
    on = (
        (F.col("p.owner") == F.col("d.owner"))
        & (F.col("p.repo") == F.col("d.repo"))
        & (F.col("p.pr_number") == F.col("d.number"))
    )
    joined = prs.join(details, on, "left").select(
        "p.*",
        F.col("d.additions").alias("lines_added"),
        F.col("d.deletions").alias("lines_deleted"),
        F.col("d.changed_files").alias("changed_files"),
        F.col("d.merge_commit_sha").alias("merge_commit_sha"),
    )
    return joined.select(*PR_FEED_COLUMNS, *keep)


def raw_review_feed(review_records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat raw review feed: one row per landed review, body replaced by its
    length in code points.  ``keep`` names extra landing columns."""
    return review_records.select(
        F.col("seq").alias("_seq"),
        "run_id",
        F.col("id").alias("review_id"),
        "pr_number",
        repo_full_name("owner", "repo").alias("repo_full_name"),
        F.col("user.login").alias("reviewer_login"),
        F.col("user.id").alias("reviewer_id"),
        "state",
        "submitted_at",
        "commit_id",
        "html_url",
        body_length("body").alias("body_length"),
        *keep,
    )
