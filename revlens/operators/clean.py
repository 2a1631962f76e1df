"""Cleaning the raw feeds into one row per PR and one row per review.

Order of work, which decides the results on dirty data:

* PRs: keep the first landing per (repository, PR number), read the times
  strictly, derive cycle time and the creation date key.
* Reviews: rank every landing of a PR's reviews by submission time (ties by
  landing order) to find its first review, attach the PR's creation time,
  derive response time, comment flag and date key, and only then keep the
  first landing per review id.  A repeated landing can therefore hold a PR's
  first-review mark and leave the PR without a first review after
  deduplication; ``first_review_dedup_first`` gives the alternative.
* Finally a PR is flagged reviewed when any clean review has its repository
  and number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import date_key, hours_between, parse_api_time
from revlens.operators.keep import keep_first, keep_first_of_rare

CLEAN_PR_COLUMNS = [
    "_seq", "pr_id", "repo_full_name", "pr_number", "title", "state", "author_login",
    "author_id", "created_at", "merged_at", "closed_at", "lines_added", "lines_deleted",
    "files_changed", "commits_count", "comments_count", "review_comments_count",
    "cycle_time_hours", "is_reviewed", "date_key",
]

CLEAN_REVIEW_COLUMNS = [
    "_seq", "review_id", "pr_number", "repo_full_name", "reviewer_login", "reviewer_id",
    "review_state", "submitted_at", "response_time_hours", "comments_count",
    "is_first_review", "date_key",
]

PR_KEY = ["repo_full_name", "pr_number"]


def first_pr_landings(pr_feed: DataFrame) -> DataFrame:
    """Clean PR columns from the first landing of each (repository, number);
    a null number forms one group per repository.  ``is_reviewed`` is not set."""
    first = keep_first(pr_feed, PR_KEY, [F.col("_seq")])
    created = parse_api_time("created_at")
    merged = parse_api_time("merged_at")
    return first.select(
        "_seq",
        "pr_id",
        "repo_full_name",
        "pr_number",
        "title",
        "state",
        "author_login",
        "author_id",
        created.alias("created_at"),
        merged.alias("merged_at"),
        parse_api_time("closed_at").alias("closed_at"),
        "lines_added",
        "lines_deleted",
        F.col("changed_files").alias("files_changed"),
        F.col("commits").alias("commits_count"),
        F.col("comments").alias("comments_count"),
        F.col("review_comments").alias("review_comments_count"),
        hours_between(created, merged).alias("cycle_time_hours"),
        date_key(created).alias("date_key"),
    )


def first_review_marks(review_feed: DataFrame) -> DataFrame:
    """Per (repository, PR number): the (submitted time, _seq) of the earliest
    landed review with a readable time.  A grouped minimum, so partial
    aggregation bounds what a busy PR sends through the shuffle."""
    timed = review_feed.select(*PR_KEY, parse_api_time("submitted_at").alias("ts"), "_seq")
    return (
        timed.where(F.col("ts").isNotNull())
        .groupBy(*PR_KEY)
        .agg(F.min(F.struct("ts", "_seq")).alias("first"))
    )


def clean_reviews(review_feed: DataFrame, pr_base: DataFrame, at_once: bool = False) -> DataFrame:
    """Clean reviews from the raw review feed and the clean PRs (or
    ``first_pr_landings``), one row per review id.

    A job that stores them can look for repeated ids ``at_once``; then only
    reviews that landed again are shuffled to find the first landing."""
    submitted = parse_api_time("submitted_at")
    landed = keep_first_of_rare(review_feed, "review_id", [F.col("_seq")]) if at_once else review_feed
    reviews = landed.withColumn("submitted_ts", submitted).alias("r")
    marks = first_review_marks(review_feed).alias("m")
    # PRs without a number match no review.
    prs = pr_base.where(F.col("pr_number").isNotNull()).select(*PR_KEY, F.col("created_at").alias("pr_created_at")).alias("p")

    def same_pr(other: str) -> Column:
        # Both joins compare alike, so the reviews are shuffled once for them.
        return (F.col("r.repo_full_name") == F.col(f"{other}.repo_full_name")) & F.col("r.pr_number").eqNullSafe(F.col(f"{other}.pr_number"))

    is_first = F.when(
        F.col("r.submitted_ts").isNotNull(),
        (F.col("r.submitted_ts") == F.col("m.first.ts")) & (F.col("r._seq") == F.col("m.first._seq")),
    )
    ranked = (
        reviews.join(marks, same_pr("m"), "left")
        .join(prs, same_pr("p"), "left")
        .select(
            "r._seq",
            "r.review_id",
            "r.pr_number",
            "r.repo_full_name",
            "r.reviewer_login",
            "r.reviewer_id",
            F.col("r.state").alias("review_state"),
            F.col("r.submitted_ts").alias("submitted_at"),
            hours_between("p.pr_created_at", "r.submitted_ts").alias("response_time_hours"),
            F.when(F.col("r.body_length") > 0, 1).otherwise(0).cast("long").alias("comments_count"),
            is_first.alias("is_first_review"),
            date_key("r.submitted_ts").alias("date_key"),
        )
    )
    return (ranked if at_once else keep_first(ranked, ["review_id"], [F.col("_seq")])).select(*CLEAN_REVIEW_COLUMNS)


def reviewed_pr_keys(review_feed: DataFrame) -> DataFrame:
    """Distinct (repository, PR number) of the clean reviews: the first landing
    of every review id, reduced to its PR key."""
    first = keep_first(review_feed.select("review_id", "_seq", *PR_KEY), ["review_id"], [F.col("_seq")])
    return first.select(*PR_KEY).where(F.col("pr_number").isNotNull()).distinct()


def flag_reviewed(pr_base: DataFrame, reviewed_keys: DataFrame) -> DataFrame:
    """Set ``is_reviewed`` when a reviewed key equals the PR's repository and
    number exactly (any review state, reviewer or time)."""
    keys = reviewed_keys.select(*PR_KEY).withColumn("__reviewed", F.lit(True))
    flagged = pr_base.join(keys, PR_KEY, "left").withColumn(
        "is_reviewed", F.coalesce(F.col("__reviewed"), F.lit(False))
    )
    return flagged.select(*CLEAN_PR_COLUMNS)


def clean_pull_requests(pr_feed: DataFrame, review_feed: DataFrame) -> DataFrame:
    """Clean PRs from the raw PR and review feeds, one row per (repository,
    PR number)."""
    return flag_reviewed(first_pr_landings(pr_feed), reviewed_pr_keys(review_feed))
