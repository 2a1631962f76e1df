"""Applying landings run after run, and selecting what changed since the last
load.

Replaying runs in order is expressed without a loop: within a run each PR's
first valid landing counts; across runs the landing of the latest run
supplies the values a daily load overwrites and the landing of the earliest
run supplies the values a load never changes.  Both are grouped extrema, so
the result depends only on the order of the runs, not on how they are split
into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import date_key, hours_between, parse_api_time
from revlens.operators.facts import pr_rejection_reason, stored_from_hours
from revlens.operators.keep import keep_first

REPLAY_COLUMNS = [
    "pr_id", "repo_full_name", "pr_number", "title", "created_at", "state", "merged_at",
    "closed_at", "cycle_time_hours",
]


def fact_values(landings: DataFrame) -> DataFrame:
    """PR landings with the values the PR fact would store (``created_ts``,
    ``merged_ts``, ``closed_ts``, ``fact_state``, ``cycle_hours``,
    ``date_key``) and ``reject_reason``, null when the fact would accept it."""
    created = parse_api_time("created_at")
    merged = parse_api_time("merged_at")
    rows = landings.select(
        "*",
        created.alias("created_ts"),
        merged.alias("merged_ts"),
        parse_api_time("closed_at").alias("closed_ts"),
        F.when(merged.isNotNull(), F.lit("merged")).otherwise(F.col("state")).alias("fact_state"),
        hours_between(created, merged).alias("cycle_hours"),
        date_key(created).alias("date_key"),
    )
    return rows.withColumn(
        "reject_reason",
        pr_rejection_reason("created_ts", "fact_state", "cycle_hours", "comments", "review_comments"),
    )


def replay_runs_in_order(pr_feed: DataFrame) -> DataFrame:
    """Final PR fact values after applying every landing run in ``run_id``
    order: overwritable values from the latest run, insert-only values from
    the earliest run, one row per PR id with a valid landing."""
    valid = fact_values(pr_feed).where(F.col("reject_reason").isNull())
    per_run = keep_first(valid, ["pr_id", "run_id"], [F.col("_seq")])
    first_cols = F.struct("pr_number", "title", F.col("created_ts").alias("created_at"))
    last_cols = F.struct(
        "repo_full_name", F.col("fact_state").alias("state"), F.col("merged_ts").alias("merged_at"),
        F.col("closed_ts").alias("closed_at"), F.col("cycle_hours").alias("cycle_hours"),
    )
    per_pr = per_run.groupBy("pr_id").agg(
        F.min_by(first_cols, "run_id").alias("f"), F.max_by(last_cols, "run_id").alias("l")
    )
    return per_pr.select(
        "pr_id",
        F.col("l.repo_full_name").alias("repo_full_name"),
        F.col("f.pr_number").alias("pr_number"),
        F.col("f.title").alias("title"),
        F.col("f.created_at").alias("created_at"),
        F.col("l.state").alias("state"),
        F.col("l.merged_at").alias("merged_at"),
        F.col("l.closed_at").alias("closed_at"),
        stored_from_hours(F.col("l.cycle_hours")).alias("cycle_time_hours"),
    )


def high_water_marks(pr_records_feed: DataFrame) -> DataFrame:
    """Per repository: the latest strictly readable ``updated_at`` loaded so far."""
    return pr_records_feed.groupBy("repo_full_name").agg(
        F.max(parse_api_time("updated_at")).alias("mark")
    )


def changed_since(landed_prs: DataFrame, landed_reviews: DataFrame, marks: DataFrame) -> DataFrame:
    """Landed PRs updated at or after their repository's mark (or with no mark,
    or an unreadable update time), plus the landed reviews of those PRs."""
    updated = parse_api_time("updated_at")
    prs = landed_prs.join(marks, "repo_full_name", "left").where(
        F.col("mark").isNull() | updated.isNull() | (updated >= F.col("mark"))
    )
    changed = prs.select(
        F.lit("pr").alias("kind"), "path", "position", "repo_full_name", "pr_number",
        F.col("pr_id").alias("record_id"),
    )
    keys = changed.select("repo_full_name", "pr_number").where(F.col("pr_number").isNotNull()).distinct()
    reviews = landed_reviews.join(keys, ["repo_full_name", "pr_number"], "left_semi").select(
        F.lit("review").alias("kind"), "path", "position", "repo_full_name", "pr_number",
        F.col("review_id").alias("record_id"),
    )
    return changed.unionByName(reviews)
