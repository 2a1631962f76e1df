"""Loading the PR, review and daily repository facts.

Each loader resolves surrogate keys by joining the dimensions (never by
collecting them), splits rows into loaded, rejected (breaking the fact's
constraints, with reasons) and skipped (no key to resolve), and upserts the
loaded rows into the existing fact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import date_key_in_calendar
from revlens.operators.keep import parted_by_repeats
from revlens.operators.upsert import upsert

# Fact surrogate keys are derived from the fact's own unique natural key: the
# PR id, the review id, and (repository key, day) for daily rows.  Unique by
# the fact's key constraint, stable across reloads, and free of any shuffle.
DAY_KEY_SPAN = 100_000_000


def daily_metric_key() -> Column:
    """Surrogate key of a daily row: repository key times 10^8 plus the day."""
    return (F.col("repo_key") * F.lit(DAY_KEY_SPAN) + F.col("date_key")).cast("long")

PR_STATES = ("open", "closed", "merged")
REVIEW_STATES = ("APPROVED", "CHANGES_REQUESTED", "COMMENTED", "DISMISSED", "PENDING")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
TITLE_MAX = 1024

FACT_PR_COLUMNS = [
    "pr_key", "pr_id", "repo_full_name", "repo_key", "author_key", "date_key", "pr_number",
    "title", "state", "created_at", "merged_at", "closed_at", "lines_added", "lines_deleted",
    "files_changed", "commits_count", "comments_count", "review_comments_count",
    "cycle_time_hours", "is_reviewed", "merge_method",
]
PR_INSERT_ONLY = ["author_key", "author_login", "date_key", "pr_number", "title", "created_at"]

FACT_REVIEW_COLUMNS = [
    "review_key", "review_id", "pr_key", "pr_id", "reviewer_key", "date_key", "review_state",
    "submitted_at", "response_time_hours", "comments_count", "is_first_review",
]
REVIEW_INSERT_ONLY = ["pr_key", "reviewer_key", "reviewer_login", "date_key", "submitted_at"]

FACT_DAILY_COLUMNS = [
    "metric_key", "repo_key", "repo_full_name", "date_key", "open_prs", "merged_prs",
    "total_commits", "active_contributors", "test_file_count", "production_file_count",
    "test_coverage_ratio",
]


# The facts also keep the login that each user key was looked up by.
STORED_PR_COLUMNS = [*FACT_PR_COLUMNS, "author_login"]
STORED_REVIEW_COLUMNS = [*FACT_REVIEW_COLUMNS, "reviewer_login"]


@dataclass
class LoadResult:
    """A fact load: the merged fact, quarantined rows with a ``reason`` and
    rows skipped for an unresolved key (with a ``reason``)."""

    table: DataFrame
    rejected: DataFrame
    skipped: DataFrame


#: Stores a table and returns it read back; by default it stays a plan.
Keep = Callable[[DataFrame], DataFrame]


def as_planned(df: DataFrame) -> DataFrame:
    return df


def judged(candidates: DataFrame, key: str, missing: str, rules: Column, keep: Keep) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid, rejected and skipped rows; the last two have a ``reason``.

    Each candidate is judged once and kept, so the joins that found its keys run
    once for the three outputs."""
    unknown = F.col(key).isNull()
    rows = keep(candidates.withColumn("reason", F.when(unknown, F.lit(missing)).otherwise(rules)))
    return rows.where(F.col("reason").isNull()), rows.where(~unknown & F.col("reason").isNotNull()), rows.where(unknown)


def reasons(*rules: tuple[str, Column]) -> Column:
    """The names of the rules whose condition is true, joined by ``;``; null
    when none fires (a null condition does not fire)."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return F.when(F.size(names) > 0, F.array_join(names, ";"))


def stored_from_hours(hours: Column | str) -> Column:
    """Hours kept as whole seconds / 3600 back to ``DECIMAL(10,2)``, rounded
    half up; exact because the double holds a whole number of seconds."""
    h = F.col(hours) if isinstance(hours, str) else hours
    secs = F.round(h * F.lit(3600.0)).cast("decimal(20,0)")
    return F.round(secs / F.lit(3600).cast("decimal(4,0)"), 2).try_cast("decimal(10,2)")


def with_pr_state(clean_prs: DataFrame) -> DataFrame:
    """Clean PRs with the fact's state: ``merged`` when merged, else the raw state."""
    return clean_prs.withColumn(
        "state", F.when(F.col("merged_at").isNotNull(), F.lit("merged")).otherwise(F.col("state"))
    )


def pr_rejection_reason(
    created: str = "created_at",
    state: str = "state",
    cycle: str = "cycle_time_hours",
    comments: str = "comments_count",
    review_comments: str = "review_comments_count",
) -> Column:
    """Why the PR fact rejects a row (rules joined by ``;``), null when valid.
    Column names are parameters so raw landings can be judged too."""
    return reasons(
        ("created_at_null", F.col(created).isNull()),
        ("date_outside_calendar", ~date_key_in_calendar("date_key")),
        ("pr_number_null", F.col("pr_number").isNull()),
        ("pr_number_out_of_range", ~F.col("pr_number").between(INT_MIN, INT_MAX)),
        ("invalid_state", F.coalesce(~F.col(state).isin(*PR_STATES), F.lit(True))),
        ("comments_count_null", F.col(comments).isNull()),
        ("review_comments_count_null", F.col(review_comments).isNull()),
        ("negative_cycle_time", F.col(cycle) < 0),
        ("title_too_long", F.char_length("title") > TITLE_MAX),
    )


def resolve_repo_key(df: DataFrame, dim_repositories: DataFrame) -> DataFrame:
    """Add ``repo_key`` by exact full name (left join; null when unknown)."""
    repos = dim_repositories.select(F.col("full_name").alias("repo_full_name"), "repo_key")
    return df.join(repos, "repo_full_name", "left")


def resolve_user_key(df: DataFrame, dim_users: DataFrame, login: str, key: str) -> DataFrame:
    """Add ``key`` = the user key of column ``login`` (null when unknown)."""
    users = dim_users.select(F.col("login").alias(login), F.col("user_key").alias(key))
    return df.join(users, login, "left")


def collapse_pr_rows(valid: DataFrame, at_once: bool = False) -> DataFrame:
    """One row per PR id from valid fact candidates: author, date key, number,
    title and creation time from the first landing (smallest ``_seq``),
    everything else from the last.  Keeps ``repo_key`` when present.

    With ``at_once``, for rows that are stored already, repeated ids are looked
    for first; then only their rows are shuffled."""
    first_cols = ["author_login", "date_key", "pr_number", "title", "created_at"]
    last_cols = [
        "repo_full_name", "state", "merged_at", "closed_at", "lines_added", "lines_deleted",
        "files_changed", "commits_count", "comments_count", "review_comments_count",
        "cycle_time_hours", "is_reviewed",
    ]
    keyed = "repo_key" in valid.columns
    if keyed:
        last_cols.append("repo_key")
    once, again = parted_by_repeats(valid, "pr_id") if at_once else (None, valid)
    first, last = F.struct(*first_cols), F.struct(*last_cols)
    per_pr = again.groupBy("pr_id").agg(F.min_by(first, "_seq").alias("f"), F.max_by(last, "_seq").alias("l"))
    if once is not None:
        per_pr = once.select("pr_id", first.alias("f"), last.alias("l")).unionByName(per_pr)
    return per_pr.select(
        "pr_id",
        F.col("l.repo_full_name").alias("repo_full_name"),
        *([F.col("l.repo_key").alias("repo_key")] if keyed else []),
        F.col("f.author_login").alias("author_login"),
        F.col("f.date_key").alias("date_key"),
        F.col("f.pr_number").cast("int").alias("pr_number"),
        F.col("f.title").alias("title"),
        F.col("l.state").alias("state"),
        F.col("f.created_at").alias("created_at"),
        F.col("l.merged_at").alias("merged_at"),
        F.col("l.closed_at").alias("closed_at"),
        F.col("l.lines_added").try_cast("int").alias("lines_added"),
        F.col("l.lines_deleted").try_cast("int").alias("lines_deleted"),
        F.col("l.files_changed").try_cast("int").alias("files_changed"),
        F.col("l.commits_count").try_cast("int").alias("commits_count"),
        F.col("l.comments_count").try_cast("int").alias("comments_count"),
        F.col("l.review_comments_count").try_cast("int").alias("review_comments_count"),
        stored_from_hours(F.col("l.cycle_time_hours")).alias("cycle_time_hours"),
        F.col("l.is_reviewed").alias("is_reviewed"),
        F.lit(None).cast("string").alias("merge_method"),
    )


def pr_fact_values(clean_prs: DataFrame) -> DataFrame:
    """The PR fact's rows by natural key (PR id, repository name, author
    login), without surrogate keys, for reports that never read them.

    Equal to the loaded fact's values whenever every repository of the clean
    PRs is in the repository dimension, which holds for a dimension built
    from the same landing.
    """
    checked = with_pr_state(clean_prs).withColumn("reason", pr_rejection_reason())
    return collapse_pr_rows(checked.where(F.col("reason").isNull()))


def load_fact_pull_requests(
    clean_prs: DataFrame,
    dim_repositories: DataFrame,
    dim_users: DataFrame,
    existing: DataFrame | None = None,
    keep: Keep = as_planned,
) -> LoadResult:
    """Load clean PRs into the PR fact, one row per PR id.

    Among valid clean rows sharing a PR id, the author, date key, number,
    title and creation time come from the first landing (smallest ``_seq``)
    and everything else from the last.  On reload the surrogate key and those
    insert-only columns keep their stored values; other columns are
    overwritten, nulls included.
    """
    staged = resolve_repo_key(with_pr_state(clean_prs), dim_repositories)
    valid, rejected, skipped = judged(staged, "repo_key", "repo_not_found", pr_rejection_reason(), keep)
    rows = collapse_pr_rows(valid, at_once=keep is not as_planned)
    source = (
        resolve_user_key(rows, dim_users, "author_login", "author_key")
        .withColumn("pr_key", F.col("pr_id"))
    )
    table = upsert(existing, source, ["pr_id"], insert_only=["pr_key", *PR_INSERT_ONLY])
    return LoadResult(table.select(*STORED_PR_COLUMNS), rejected, skipped)


def review_rejection_reason() -> Column:
    return reasons(
        ("submitted_at_null", F.col("submitted_at").isNull()),
        ("date_outside_calendar", ~date_key_in_calendar("date_key")),
        ("invalid_state", F.coalesce(~F.col("review_state").isin(*REVIEW_STATES), F.lit(True))),
        ("negative_response_time", F.col("response_time_hours") < 0),
    )


def resolve_pr_key(clean_reviews: DataFrame, fact_prs: DataFrame) -> DataFrame:
    """Add ``pr_key`` and ``pr_id`` of the loaded PR with equal repository and
    number (exact); null when there is none."""
    prs = fact_prs.select(
        "repo_full_name", F.col("pr_number").cast("long").alias("pr_number"), "pr_key",
        F.col("pr_id").alias("fact_pr_id"),
    )
    return clean_reviews.join(prs, ["repo_full_name", "pr_number"], "left")


def valid_review_rows(clean_reviews: DataFrame) -> DataFrame:
    """Clean reviews that pass the review fact's rules, with stored hours;
    still keyed by repository and PR number (not yet resolved to a PR)."""
    valid = clean_reviews.where(review_rejection_reason().isNull())
    return valid.select(
        "review_id",
        "repo_full_name",
        "pr_number",
        "reviewer_login",
        "date_key",
        "review_state",
        "submitted_at",
        stored_from_hours("response_time_hours").alias("response_time_hours"),
        F.col("comments_count").cast("int").alias("comments_count"),
        "is_first_review",
    )


def load_fact_reviews(
    clean_reviews: DataFrame,
    fact_prs: DataFrame,
    dim_users: DataFrame,
    existing: DataFrame | None = None,
    keep: Keep = as_planned,
) -> LoadResult:
    """Load clean reviews into the review fact, one row per review id.

    Reviews of unknown PRs are skipped; resolved reviews that break the fact's
    constraints are rejected.  On reload the surrogate key, PR key, reviewer
    key, date key and submission time keep their stored values.
    """
    staged = resolve_pr_key(clean_reviews, fact_prs)
    valid, rejected, skipped = judged(staged, "pr_key", "pr_not_found", review_rejection_reason(), keep)
    rows = resolve_user_key(valid, dim_users, "reviewer_login", "reviewer_key").select(
        "review_id",
        "pr_key",
        F.col("fact_pr_id").alias("pr_id"),
        "reviewer_key",
        "reviewer_login",
        "date_key",
        "review_state",
        "submitted_at",
        stored_from_hours("response_time_hours").alias("response_time_hours"),
        F.col("comments_count").cast("int").alias("comments_count"),
        "is_first_review",
    )
    rows = rows.withColumn("review_key", F.col("review_id"))
    table = upsert(existing, rows, ["review_id"], insert_only=["review_key", *REVIEW_INSERT_ONLY])
    return LoadResult(table.select(*STORED_REVIEW_COLUMNS), rejected, skipped)


def daily_groups(prs: DataFrame) -> DataFrame:
    """Per repository and creation day (``date_key``): open PRs (neither merged
    nor closed), merged PRs, commits (0 when all null) and distinct authors
    (a null author counts as one)."""
    return prs.groupBy("repo_full_name", "date_key").agg(
        F.count_if(F.col("merged_at").isNull() & F.col("closed_at").isNull()).alias("open_prs"),
        F.count_if(F.col("merged_at").isNotNull()).alias("merged_prs"),
        F.coalesce(F.sum("commits_count"), F.lit(0)).cast("long").alias("total_commits"),
        F.count_distinct(F.struct("author_login")).alias("active_contributors"),
    )


def daily_values(clean_prs: DataFrame) -> DataFrame:
    """The daily fact's measures by repository name and day, for the groups a
    load accepts (a day within the calendar)."""
    groups = daily_groups(clean_prs).where(date_key_in_calendar("date_key"))
    return groups.select(
        "repo_full_name",
        "date_key",
        F.col("open_prs").cast("int").alias("open_prs"),
        F.col("merged_prs").cast("int").alias("merged_prs"),
        F.col("total_commits").try_cast("int").alias("total_commits"),
        F.col("active_contributors").cast("int").alias("active_contributors"),
    )


def load_fact_daily_metrics(
    clean_prs: DataFrame,
    dim_repositories: DataFrame,
    existing: DataFrame | None = None,
    keep: Keep = as_planned,
) -> LoadResult:
    """Load per-repository, per-creation-day PR counts into the daily fact.

    All clean PRs count, including those the PR fact rejects.  Groups with a
    null or out-of-calendar day are rejected.  A reload replaces every measure
    of the (repository, day) rows in the batch (test-file columns reset to 0
    and null) and leaves other rows alone.
    """
    groups = resolve_repo_key(daily_groups(clean_prs), dim_repositories)
    rules = reasons(
        ("date_key_null", F.col("date_key").isNull()),
        ("date_outside_calendar", ~date_key_in_calendar("date_key")),
        ("total_commits_out_of_range", ~F.col("total_commits").between(INT_MIN, INT_MAX)),
    )
    valid, rejected, skipped = judged(groups, "repo_key", "repo_not_found", rules, keep)
    rows = valid.select(
        "repo_key",
        "repo_full_name",
        "date_key",
        F.col("open_prs").cast("int").alias("open_prs"),
        F.col("merged_prs").cast("int").alias("merged_prs"),
        F.col("total_commits").try_cast("int").alias("total_commits"),
        F.col("active_contributors").cast("int").alias("active_contributors"),
        F.lit(0).alias("test_file_count"),
        F.lit(0).alias("production_file_count"),
        F.lit(None).cast("decimal(6,4)").alias("test_coverage_ratio"),
    )
    rows = rows.withColumn("metric_key", daily_metric_key())
    table = upsert(existing, rows, ["repo_key", "date_key"], insert_only=["metric_key"])
    return LoadResult(table.select(*FACT_DAILY_COLUMNS), rejected, skipped)
