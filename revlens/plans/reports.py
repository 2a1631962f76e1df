"""Read-only jobs over a landing folder: feeds, clean tables, selections,
validations and KPIs.  Each takes ``(spark, folder)`` plus keyword
parameters and returns a lazy DataFrame with the job's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import filters, flow, history, kpis, quality
from revlens.operators.clean import CLEAN_PR_COLUMNS, CLEAN_REVIEW_COLUMNS
from revlens.operators.feeds import PR_FEED_COLUMNS, REVIEW_FEED_COLUMNS
from revlens.operators.views import vw_daily_metrics, vw_pull_requests, vw_reviews
from revlens.plans.workspace import Workspace
from revlens.sources.pages import land_graphql_pages, land_pr_pages, land_review_pages

# Parameters of the extractor-style selections and the stale-PR report.
DEFAULT_SINCE = "2025-07-01T00:00:00Z"
DEFAULT_STATE = "closed"
DEFAULT_AS_OF = "2026-01-01T00:00:00Z"
DEFAULT_LOOKBACK_DAYS = 90
DEFAULT_MIN_AGE_DAYS = 30
DEFAULT_LAST_DAY = "2025-12-31"


# ---- feeds ----


def raw_pr_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Flat raw PR feed with the latest detail fetch of each PR."""
    return Workspace(spark, folder).pr_feed.select(*PR_FEED_COLUMNS)


def raw_review_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Flat raw review feed, body replaced by its length."""
    return Workspace(spark, folder).review_feed.select(*REVIEW_FEED_COLUMNS)


def filter_since(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Raw PRs created at or after ``since`` or with an unreadable time."""
    feed = Workspace(spark, folder).pr_feed
    return filters.filter_since(feed, since).select(
        "_seq", "pr_id", "repo_full_name", "pr_number", "state", "created_at", "merged_at", "closed_at"
    )


def filter_state(spark: SparkSession, folder: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Raw PRs of one API state (``open``, ``closed`` or ``all``)."""
    feed = Workspace(spark, folder).pr_feed
    return filters.filter_state(feed, state).select(
        "_seq", "pr_id", "repo_full_name", "pr_number", "state", "merged_at", "closed_at"
    )


def filter_tracked(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Raw PRs of repositories with metadata, created within the lookback."""
    ws = Workspace(spark, folder)
    return filters.filter_tracked(ws.pr_feed, ws.tables.repo_metadata, as_of, lookback_days).select(
        "_seq", "pr_id", "repo_full_name", "pr_number", "created_at"
    )


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's PR landings newest first with their position."""
    return filters.newest_first(Workspace(spark, folder).pr_feed)


def preview_records(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` landed PR records in arrival order."""
    return filters.preview_records(Workspace(spark, folder).tables.pr_records, n)


def reviews_for_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews whose PR is in the raw PR feed."""
    ws = Workspace(spark, folder)
    return filters.reviews_for_prs(ws.review_feed, ws.pr_feed).select(
        "_seq", "review_id", "repo_full_name", "pr_number", "state", "submitted_at"
    )


def stale_open_prs(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                   min_age_days: int = DEFAULT_MIN_AGE_DAYS) -> DataFrame:
    """PRs open at ``as_of`` by their latest landing and old enough."""
    return filters.stale_open_prs(Workspace(spark, folder).pr_feed, as_of, min_age_days)


def daily_repo_metrics_current(spark: SparkSession, folder: str) -> DataFrame:
    """Daily repository metrics from each PR's latest landing."""
    return filters.daily_repo_metrics_current(Workspace(spark, folder).pr_feed)


# ---- clean tables ----


def clean_pull_requests_frame(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).clean_prs.select(*CLEAN_PR_COLUMNS)


def clean_reviews_frame(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).clean_reviews.select(*CLEAN_REVIEW_COLUMNS)


# ---- validation ----


def validate_raw_prs(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rule violations of the raw PR landings."""
    found = quality.validate_raw_prs(Workspace(spark, folder).pr_feed)
    if strict:
        quality.assert_no_violations(found, "raw pull requests")
    return found


def validate_clean_prs(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rule violations of the clean PRs."""
    found = quality.validate_clean_prs(Workspace(spark, folder).clean_prs)
    if strict:
        quality.assert_no_violations(found, "clean pull requests")
    return found


def validate_raw_reviews(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rule violations of the raw review landings."""
    found = quality.validate_raw_reviews(Workspace(spark, folder).review_feed)
    if strict:
        quality.assert_no_violations(found, "raw reviews")
    return found


def validate_clean_reviews(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rule violations of the clean reviews (the opt-in gate)."""
    found = quality.validate_clean_reviews(Workspace(spark, folder).clean_reviews)
    if strict:
        quality.assert_no_violations(found, "clean reviews")
    return found


# ---- KPIs over clean tables ----


def review_rounds_per_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds of requested changes before each PR's approval."""
    ws = Workspace(spark, folder)
    return kpis.review_rounds_per_pr(ws.clean_prs, ws.clean_reviews)


def weekly_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged PRs per repository and calendar-year + ISO-week label, in
    repository and label order."""
    return kpis.weekly_merge_counts(Workspace(spark, folder).clean_prs).orderBy("repo_full_name", "week_str")


def weekly_merge_counts_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Merged PRs per repository and ISO week-numbering label."""
    return kpis.weekly_merge_counts(Workspace(spark, folder).clean_prs, iso=True)


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline figures."""
    ws = Workspace(spark, folder)
    return kpis.overall_kpis(ws.clean_prs, ws.clean_reviews)


def merged_review_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Review coverage of merged PRs per repository."""
    ws = Workspace(spark, folder)
    return kpis.merged_review_coverage(ws.clean_prs, ws.clean_reviews)


def time_to_first_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per PR: the shortest delay to any review."""
    ws = Workspace(spark, folder)
    return kpis.time_to_first_review(ws.clean_prs, ws.clean_reviews)


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: reviews, PRs, states and mean response."""
    return kpis.reviewer_activity(Workspace(spark, folder).clean_reviews)


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: PRs opened and merged, repositories and mean cycle time."""
    return kpis.author_activity(Workspace(spark, folder).clean_prs)


def author_reviewer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Review and PR counts per author and reviewer pair."""
    ws = Workspace(spark, folder)
    return kpis.author_reviewer_pairs(ws.clean_prs, ws.clean_reviews)


def human_review_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Review coverage per repository counting only reviews by people."""
    ws = Workspace(spark, folder)
    return kpis.human_review_coverage(ws.clean_prs, ws.clean_reviews, ws.tables.accounts)


def weekly_review_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """PRs opened per repository and week and the share reviewed."""
    return kpis.weekly_review_coverage(Workspace(spark, folder).clean_prs)


def top_reviewers_per_repo(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The most active reviewers of each repository."""
    return kpis.top_reviewers_per_repo(Workspace(spark, folder).clean_reviews, top)


def approx_cycle_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of cycle time per repository."""
    return kpis.approx_cycle_time_quantiles(Workspace(spark, folder).clean_prs)


def approx_active_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct authors per repository and creation month."""
    return kpis.approx_active_contributors(Workspace(spark, folder).clean_prs)


def first_review_dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each PR's first review among deduplicated reviews."""
    return kpis.first_review_dedup_first(Workspace(spark, folder).clean_reviews)


def reviewer_weekly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, PRs and first reviews per reviewer and week."""
    return kpis.reviewer_weekly_load(Workspace(spark, folder).clean_reviews)


# ---- how PRs flow ----


def cycle_time_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Each merged PR's cycle time split at its first review and last approval."""
    ws = Workspace(spark, folder)
    return flow.cycle_time_phases(ws.pr_feed, ws.clean_reviews)


def unapproved_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Merged PRs without an approval by others or against a change request."""
    ws = Workspace(spark, folder)
    return flow.unapproved_merges(ws.pr_feed, ws.clean_reviews)


def open_pr_backlog(spark: SparkSession, folder: str, last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Open, opened, merged and closed PRs per repository and day."""
    return flow.open_pr_backlog(Workspace(spark, folder).pr_feed, last_day)


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """PR details and reviews that the next extraction must fetch again."""
    t = Workspace(spark, folder).tables
    reviews = land_review_pages(t.api_pages)
    return flow.refetch_list(
        t.pr_records, t.pr_details, t.review_records, t.api_pages,
        land_pr_pages(t.api_pages).rows, reviews.rows, reviews.quarantine, land_graphql_pages(t.api_pages).rows,
    )


# ---- KPIs and views over the star schema ----


def weekly_cycle_time(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Mean cycle time of merged PRs per repository and merge week, in week
    order; ``repo`` restricts it to one repository's full name."""
    return kpis.weekly_cycle_time(Workspace(spark, folder).pr_values, repo).orderBy("repo_full_name", "week_start")


def review_responsiveness(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """First-review response times per repository; ``repo`` restricts it to
    one repository's full name."""
    ws = Workspace(spark, folder)
    return kpis.review_responsiveness(ws.valid_reviews, ws.pr_values, ws.repositories, repo)


def repo_summary(spark: SparkSession, folder: str, org: str | None = None) -> DataFrame:
    """The per-repository summary report (review-weighted mean cycle time)."""
    ws = Workspace(spark, folder)
    return kpis.repo_summary(ws.pr_values, ws.valid_reviews, ws.repositories, org=org).orderBy("repo")


def repo_summary_pr_weighted(spark: SparkSession, folder: str, org: str | None = None) -> DataFrame:
    """The per-repository summary with each PR counted once in the mean."""
    ws = Workspace(spark, folder)
    return kpis.repo_summary(ws.pr_values, ws.valid_reviews, ws.repositories, org=org, weight="pr").orderBy("repo")


def rolling_cycle_time(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    """Trailing mean cycle time per repository and merge week."""
    return kpis.rolling_cycle_time(Workspace(spark, folder).pr_values, weeks)


def cycle_time_by_pr_size(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle time of merged PRs per repository and PR size bucket."""
    return kpis.cycle_time_by_pr_size(Workspace(spark, folder).pr_values)


def merge_odds_by_age(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per repository and age: the share of PRs merged, closed and still open."""
    return history.merge_odds_by_age(Workspace(spark, folder).pr_feed, as_of)


def monthly_repo_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly roll-up of the daily repository metrics."""
    return kpis.monthly_repo_metrics(Workspace(spark, folder).daily_values)


def vw_pull_requests_frame(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return vw_pull_requests(ws.fact_prs, ws.dim_repositories, ws.dim_users, ws.dim_date)


def vw_reviews_frame(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return vw_reviews(ws.fact_reviews, ws.fact_prs, ws.dim_repositories, ws.dim_users, ws.dim_date)


def vw_daily_metrics_frame(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return vw_daily_metrics(ws.fact_daily, ws.dim_repositories, ws.dim_date)


def unresolved_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows that key resolution skips, with the reason: reviews without
    a loaded PR of equal repository and number, PRs without a repository."""
    ws = Workspace(spark, folder)
    loaded = ws.pr_values.select("repo_full_name", F.col("pr_number").cast("long").alias("pr_number"))
    reviews = ws.clean_reviews.join(loaded, ["repo_full_name", "pr_number"], "left_anti").select(
        F.lit("reviews").alias("source"), "_seq", F.col("review_id").alias("record_id"),
        "repo_full_name", "pr_number", F.lit("pr_not_found").alias("reason"),
    )
    repos = ws.repositories.select(F.col("full_name").alias("repo_full_name"))
    prs = ws.clean_prs.join(repos, "repo_full_name", "left_anti").select(
        F.lit("pull_requests").alias("source"), "_seq", F.col("pr_id").alias("record_id"),
        "repo_full_name", "pr_number", F.lit("repo_not_found").alias("reason"),
    )
    return reviews.unionByName(prs)


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the warehouse candidate rows."""
    ws = Workspace(spark, folder)
    return quality.check_row_constraints(
        ws.pr_candidates, ws.review_candidates, ws.daily_candidates, ws.dim_repositories, ws.dim_users
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched references of the warehouse candidate rows."""
    ws = Workspace(spark, folder)
    return quality.check_foreign_keys(
        ws.pr_candidates, ws.review_candidates, ws.daily_candidates, ws.dim_repositories,
        ws.dim_users, ws.dim_date, ws.fact_prs,
    )
