"""Selections over the raw feeds: cut-offs, states, tracked repositories,
ordering and the latest state of each PR."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import date_key, date_key_in_calendar, parse_api_time, parse_iso_time
from revlens.operators.facts import daily_groups
from revlens.operators.keep import keep_first
from revlens.operators.rank import positions_within

PR_KEY = ["repo_full_name", "pr_number"]


def filter_since(pr_feed: DataFrame, since: str) -> DataFrame:
    """Keep PRs created at or after ``since`` (ISO 8601; no offset means UTC),
    and those whose creation time cannot be read, as the list extractor does.
    Each landing is judged on its own."""
    cutoff = parse_iso_time(F.lit(since))
    created = parse_iso_time("created_at")
    return pr_feed.where(created.isNull() | (created >= cutoff))


def filter_state(pr_feed: DataFrame, state: str) -> DataFrame:
    """Keep PRs whose raw state equals ``state`` exactly (``open`` or
    ``closed``); ``all`` keeps every row."""
    if state == "all":
        return pr_feed
    if state not in ("open", "closed"):
        raise ValueError(f"state must be 'open', 'closed' or 'all', not {state!r}")
    return pr_feed.where(F.col("state") == F.lit(state))


def filter_tracked(pr_feed: DataFrame, tracked: DataFrame, as_of: str, lookback_days: int) -> DataFrame:
    """Keep PRs of tracked repositories (``tracked.full_name``, exact) created
    (strictly readable time) at or after ``as_of`` minus ``lookback_days``."""
    start = parse_api_time(F.lit(as_of)) - F.make_dt_interval(F.lit(lookback_days))
    names = tracked.select(F.col("full_name").alias("repo_full_name")).distinct()
    return pr_feed.join(names, "repo_full_name", "left_semi").where(parse_api_time("created_at") >= start)


def newest_first(pr_feed: DataFrame) -> DataFrame:
    """Each repository's PR landings newest first (strict creation time,
    unreadable last, ties by landing order) with their 1-based position.

    A busy repository is ranked across many tasks (``positions_within``),
    not sorted by one.
    """
    created = parse_api_time("created_at")
    rows = pr_feed.select("repo_full_name", "_seq", "pr_id", "pr_number", created.alias("created_ts"))
    ranked = positions_within(rows, ["repo_full_name"], [F.col("created_ts").desc_nulls_last(), F.col("_seq")])
    return ranked.select("repo_full_name", "position", "_seq", "pr_id", "pr_number", "created_ts")


def preview_records(pr_records: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` landed PR records in arrival order (a top-n, so each
    task keeps at most ``n`` rows)."""
    return pr_records.select("seq", "run_id", "owner", "repo", "id", "number", "state").orderBy("seq").limit(n)


def reviews_for_prs(review_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """Review landings whose PR (repository and number, exact) landed at all;
    each kept once however often its PR landed."""
    prs = pr_feed.select(*PR_KEY).where(F.col("pr_number").isNotNull())
    return review_feed.join(prs, PR_KEY, "left_semi")


def latest_landing(pr_feed: DataFrame, keys: list[str]) -> DataFrame:
    """The landing with the largest ``_seq`` per ``keys``."""
    return keep_first(pr_feed, keys, [F.col("_seq").desc()])


def stale_open_prs(pr_feed: DataFrame, as_of: str, min_age_days: int) -> DataFrame:
    """PRs still open at ``as_of`` by their latest landing, at least
    ``min_age_days`` whole days old."""
    latest = latest_landing(pr_feed, ["pr_id"])
    created = parse_api_time("created_at")
    as_of_ts = parse_api_time(F.lit(as_of))
    age = F.floor(F.timestamp_diff("SECOND", created, as_of_ts) / F.lit(86400)).cast("int")
    open_now = F.col("merged_at").isNull() & F.col("closed_at").isNull()
    return (
        latest.where(open_now)
        .select("pr_id", "repo_full_name", "pr_number", "author_login", created.alias("created_at"),
                age.alias("age_days"))
        .where(F.col("created_at").isNotNull() & (F.col("age_days") >= min_age_days))
    )


def daily_repo_metrics_current(pr_feed: DataFrame) -> DataFrame:
    """Daily repository metrics by creation day from each PR's latest landing
    over the full history (days outside the calendar left out)."""
    latest = latest_landing(pr_feed, PR_KEY)
    created = parse_api_time("created_at")
    prs = latest.select(
        "repo_full_name",
        date_key(created).alias("date_key"),
        parse_api_time("merged_at").alias("merged_at"),
        parse_api_time("closed_at").alias("closed_at"),
        F.col("commits").alias("commits_count"),
        "author_login",
    ).where(date_key_in_calendar("date_key"))
    return daily_groups(prs)
