"""How pull requests flow: phases of the cycle time, the open backlog, merges
without approval, and what the next extraction has to fetch again.

PRs are judged by their latest landing.  Reviews are joined to them once and
reduced per PR; running totals are taken over one row per repository and day,
never over the PRs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import hours_between, parse_api_time, repo_full_name
from revlens.operators.filters import latest_landing

PR_KEY = ["repo_full_name", "pr_number"]
#: First day of the backlog; what happened earlier is its opening balance.
BACKLOG_START = "2020-01-01"


def judged_prs(pr_feed: DataFrame) -> DataFrame:
    """Each PR by its latest landing, with strictly read times."""
    return latest_landing(pr_feed, ["pr_id"]).select(
        "pr_id", *PR_KEY, "author_login",
        parse_api_time("created_at").alias("created_at"),
        parse_api_time("merged_at").alias("merged_at"),
        parse_api_time("closed_at").alias("closed_at"),
    )


def cycle_time_phases(pr_feed: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Per merged PR: hours until the first review, from there to the last
    approval, and from there to the merge.

    Only reviews between creation and merge count.  Phases without their
    review or approval are null; where all are known they add up to
    ``cycle_hours``.
    """
    merged = judged_prs(pr_feed).where(F.col("merged_at") >= F.col("created_at"))
    reviews = clean_reviews.select(*PR_KEY, "submitted_at", "review_state")
    during = F.col("submitted_at").between(F.col("created_at"), F.col("merged_at"))
    marks = (
        merged.join(reviews, PR_KEY).where(during)
        .groupBy("pr_id")
        .agg(
            F.min("submitted_at").alias("first_review"),
            F.max(F.when(F.col("review_state") == "APPROVED", F.col("submitted_at"))).alias("last_approval"),
        )
    )
    return merged.join(marks, "pr_id", "left").select(
        "pr_id", *PR_KEY,
        hours_between("created_at", "merged_at").alias("cycle_hours"),
        hours_between("created_at", "first_review").alias("pickup_hours"),
        hours_between("first_review", "last_approval").alias("review_hours"),
        hours_between("last_approval", "merged_at").alias("merge_hours"),
    )


def unapproved_merges(pr_feed: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Merged PRs that nobody but the author had approved by the merge, or
    that a reviewer's change request still stood against.

    A reviewer's verdict is their latest approval, change request or
    dismissal; comments do not change it.
    """
    merged = judged_prs(pr_feed).where(F.col("merged_at").isNotNull()).drop("created_at", "closed_at")
    verdicts = clean_reviews.where(
        F.col("reviewer_login").isNotNull() & F.col("review_state").isin("APPROVED", "CHANGES_REQUESTED", "DISMISSED")
    ).select(*PR_KEY, "reviewer_login", "review_state", "submitted_at", "_seq")
    by_others = ~F.col("reviewer_login").eqNullSafe(F.col("author_login"))
    last = (
        merged.join(verdicts, PR_KEY)
        .where(by_others & (F.col("submitted_at") <= F.col("merged_at")))
        .groupBy("pr_id", "reviewer_login")
        .agg(F.max_by("review_state", F.struct("submitted_at", "_seq")).alias("verdict"))
    )
    counts = last.groupBy("pr_id").agg(
        F.count_if(F.col("verdict") == "APPROVED").alias("approvals"),
        F.count_if(F.col("verdict") == "CHANGES_REQUESTED").alias("change_requests"),
    )
    found = merged.join(counts, "pr_id", "left").fillna(0, ["approvals", "change_requests"])
    return found.where((F.col("approvals") == 0) | (F.col("change_requests") > 0)).select(
        "pr_id", *PR_KEY, "author_login", "merged_at", "approvals", "change_requests"
    )


def open_pr_backlog(pr_feed: DataFrame, last_day: str) -> DataFrame:
    """Per repository and day, quiet days included: PRs opened, merged and
    closed unmerged that day, and PRs open at its end.

    A PR ends with its merge, else when it is closed; an end before its
    creation counts at the creation.  Days run from the repository's first PR,
    but not before ``BACKLOG_START``, to ``last_day``.
    """
    start, last = F.lit(BACKLOG_START).cast("date"), F.lit(last_day).cast("date")
    prs = judged_prs(pr_feed).where(F.col("created_at").isNotNull())
    end = F.coalesce("merged_at", "closed_at")
    ended = F.when(end.isNotNull(), F.greatest(end, F.col("created_at")))
    kind = F.when(F.col("merged_at").isNotNull(), "merged").otherwise("closed_unmerged")
    events = prs.select(
        "repo_full_name",
        F.explode(F.array(
            F.struct(F.to_date("created_at").alias("day"), F.lit("opened").alias("kind")),
            F.struct(F.to_date(ended).alias("day"), kind.alias("kind")),
        )).alias("e"),
    ).select("repo_full_name", F.greatest(F.col("e.day"), F.date_sub(start, 1)).alias("day"), "e.kind",
             F.col("e.day").isNotNull().alias("happened"))
    daily = events.where(F.col("happened") & (F.col("day") <= last)).groupBy("repo_full_name", "day").agg(
        *(F.count_if(F.col("kind") == k).alias(k) for k in ("opened", "merged", "closed_unmerged"))
    )
    days = daily.groupBy("repo_full_name").agg(F.min("day").alias("first")).select(
        "repo_full_name", F.explode(F.sequence("first", last)).alias("day")
    )
    filled = days.join(daily, ["repo_full_name", "day"], "left").fillna(0, ["opened", "merged", "closed_unmerged"])
    so_far = Window.partitionBy("repo_full_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("opened") - F.col("merged") - F.col("closed_unmerged")
    return filled.withColumn("open_prs", F.sum(change).over(so_far)).where(F.col("day") >= start).select(
        "repo_full_name", "day", "open_prs", "opened", "merged", "closed_unmerged"
    )


def refetch_list(pr_records: DataFrame, pr_details: DataFrame, review_records: DataFrame, pages: DataFrame,
                 landed_prs: DataFrame, landed_reviews: DataFrame, unreadable_reviews: DataFrame,
                 landed_graphql: DataFrame) -> DataFrame:
    """PRs whose details or reviews must be fetched again, one row per reason.

    ``details_missing``: no detail fetch; ``details_outdated``: the PR changed
    after its latest one; ``reviews_unreadable``: its latest page of reviews is
    in ``unreadable_reviews``; ``reviews_incomplete``: the latest GraphQL
    response counts more reviews than have landed.  ``fetched_at`` is the time
    of the fetch that the reason rests on.
    """
    name = repo_full_name("owner", "repo").alias("repo_full_name")
    prs = (
        pr_records.select(name, F.col("number").alias("pr_number"), "updated_at")
        .unionByName(landed_prs.select(*PR_KEY, "updated_at"))
        .where(F.col("pr_number") >= 1)
        .groupBy(*PR_KEY)
        .agg(F.max(parse_api_time("updated_at")).alias("updated"))
    )
    details = pr_details.groupBy(name, F.col("number").alias("pr_number")).agg(F.max("fetched_at").alias("details_at"))
    latest_page = (
        pages.where(F.col("kind") == "reviews")
        .groupBy(name, "pr_number")
        .agg(F.max(F.struct("fetched_at", "path")).alias("page"))
        .select(*PR_KEY, F.col("page.path").alias("path"), F.col("page.fetched_at").alias("unreadable_at"))
    )
    unreadable = latest_page.join(unreadable_reviews, "path", "left_semi").drop("path")
    counted = (
        landed_graphql.groupBy(*PR_KEY)
        .agg(F.max(F.struct("fetched_at", "path", "position", "review_count")).alias("g"))
        .select(*PR_KEY, F.col("g.review_count").alias("expected"), F.col("g.fetched_at").alias("counted_at"))
    )
    landed = (
        review_records.select(name, "pr_number", F.col("id").alias("review_id"))
        .unionByName(landed_reviews.select(*PR_KEY, "review_id"))
        .groupBy(*PR_KEY)
        .agg(F.count_distinct("review_id").alias("landed"))
    )
    known = prs
    for side in (details, unreadable, counted, landed):
        known = known.join(side, PR_KEY, "left")

    def reason(label: str, applies, fetched_at):
        return F.when(applies, F.struct(F.lit(label).alias("reason"), fetched_at.alias("fetched_at")))

    reasons = F.array_compact(F.array(
        reason("details_missing", F.col("details_at").isNull(), F.lit(None).cast("timestamp")),
        reason("details_outdated", F.col("updated") > F.col("details_at"), F.col("details_at")),
        reason("reviews_unreadable", F.col("unreadable_at").isNotNull(), F.col("unreadable_at")),
        reason("reviews_incomplete", F.col("expected") > F.coalesce("landed", F.lit(0)), F.col("counted_at")),
    ))
    return known.select(*PR_KEY, F.inline(reasons))
