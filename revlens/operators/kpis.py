"""Engineering KPIs over clean tables and the star schema.

Every KPI is a grouped aggregate (partial aggregation before the shuffle), a
join of pre-aggregated tables, or a window over already aggregated rows; none
joins raw facts to raw facts without reducing one side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import (
    iso_week_label,
    mean_half_up,
    merge_week_label,
    ratio_half_up,
    week_start,
)
from revlens.operators.keep import keep_first

PR_KEY = ["repo_full_name", "pr_number"]


# ---- over clean PRs and reviews -------------------------------------------------


def weekly_merge_counts(clean_prs: DataFrame, iso: bool = False) -> DataFrame:
    """Merged PRs per repository and merge-week label.

    The default label is calendar year + ISO week (2024-12-30 is ``2024-W01``
    and counts with early January 2024); ``iso=True`` labels by the ISO
    week-numbering year instead.
    """
    label = iso_week_label("merged_at") if iso else merge_week_label("merged_at")
    return (
        clean_prs.where(F.col("merged_at").isNotNull())
        .groupBy("repo_full_name", label.alias("week_str"))
        .agg(F.count(F.lit(1)).alias("merge_count"))
    )


def overall_kpis(clean_prs: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """One row of headline figures on unrounded hours.

    PR and review rows are stacked and reduced by one global aggregate, so
    each input is scanned once and no join is needed.
    """
    prs = clean_prs.select(
        F.lit(True).alias("is_pr"),
        F.col("merged_at").isNotNull().alias("merged"),
        F.col("cycle_time_hours").alias("cycle"),
        F.col("is_reviewed").alias("reviewed"),
        F.lit(None).cast("boolean").alias("first"),
        F.lit(None).cast("double").alias("response"),
    )
    reviews = clean_reviews.select(
        F.lit(False).alias("is_pr"),
        F.lit(None).cast("boolean").alias("merged"),
        F.lit(None).cast("double").alias("cycle"),
        F.lit(None).cast("boolean").alias("reviewed"),
        F.col("is_first_review").alias("first"),
        F.col("response_time_hours").alias("response"),
    )
    agg = prs.unionByName(reviews).agg(
        F.count_if("is_pr").alias("total_prs"),
        F.count_if(F.col("is_pr") & F.col("merged")).alias("merged_prs"),
        F.avg(F.when(F.col("merged"), F.col("cycle"))).alias("avg_cycle_hours"),
        F.count_if(F.col("is_pr") & F.col("reviewed")).alias("reviewed_prs"),
        F.count_if(~F.col("is_pr") & F.col("first")).alias("first_review_count"),
        F.avg(F.when(F.col("first"), F.col("response"))).alias("avg_first_response_hours"),
    )
    return agg.select(
        "total_prs", "merged_prs", "avg_cycle_hours", "reviewed_prs",
        F.when(F.col("total_prs") > 0, F.col("reviewed_prs") / F.col("total_prs")).alias("reviewed_share"),
        "first_review_count", "avg_first_response_hours",
    )


def review_stats_per_pr(clean_reviews: DataFrame) -> DataFrame:
    """Per (repository, PR number) with a number: review count, earliest
    submission and smallest response time."""
    return (
        clean_reviews.where(F.col("pr_number").isNotNull())
        .groupBy(*PR_KEY)
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.min("response_time_hours").alias("first_review_hours"),
        )
    )


def merged_review_coverage(clean_prs: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Per repository with merged PRs: how many were reviewed at all, and how
    many had their earliest review at or before the merge."""
    merged = clean_prs.where(F.col("merged_at").isNotNull()).select(*PR_KEY, "merged_at", "is_reviewed")
    stats = review_stats_per_pr(clean_reviews).select(*PR_KEY, "first_submitted_at")
    return (
        merged.join(stats, PR_KEY, "left")
        .groupBy("repo_full_name")
        .agg(
            F.count(F.lit(1)).alias("merged_prs"),
            F.count_if("is_reviewed").alias("reviewed_merged_prs"),
            F.count_if(F.col("first_submitted_at") <= F.col("merged_at")).alias("reviewed_before_merge"),
        )
        .withColumn("coverage_share", F.col("reviewed_merged_prs") / F.col("merged_prs"))
    )


def time_to_first_review(clean_prs: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Per clean PR: the smallest response time of its reviews (negative kept)
    and its review count."""
    stats = review_stats_per_pr(clean_reviews).select(*PR_KEY, "first_review_hours", "review_count")
    return clean_prs.select(*PR_KEY, "pr_id").join(stats, PR_KEY, "left").select(
        *PR_KEY, "pr_id", "first_review_hours",
        F.coalesce(F.col("review_count"), F.lit(0)).alias("review_count"),
    )


def reviewer_activity(clean_reviews: DataFrame) -> DataFrame:
    """Per reviewer login (nulls as one row): reviews, distinct PRs, counts by
    state and mean response time."""
    state = F.col("review_state")
    return clean_reviews.groupBy("reviewer_login").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct(F.struct(*PR_KEY)).alias("prs_reviewed"),
        F.count_if(state == "APPROVED").alias("approved"),
        F.count_if(state == "CHANGES_REQUESTED").alias("changes_requested"),
        F.count_if(state == "COMMENTED").alias("commented"),
        F.count_if(state == "DISMISSED").alias("dismissed"),
        F.count_if(state == "PENDING").alias("pending"),
        F.avg("response_time_hours").alias("avg_response_hours"),
    )


def author_activity(clean_prs: DataFrame) -> DataFrame:
    """Per PR author login (nulls as one row): PRs opened and merged,
    repositories touched and mean cycle time of merged PRs."""
    merged = F.col("merged_at").isNotNull()
    return clean_prs.groupBy("author_login").agg(
        F.count(F.lit(1)).alias("prs_opened"),
        F.count_if(merged).alias("prs_merged"),
        F.count_distinct("repo_full_name").alias("repos"),
        F.avg(F.when(merged, F.col("cycle_time_hours"))).alias("avg_cycle_hours"),
    )


def author_reviewer_pairs(clean_prs: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Who reviews whom: reviews and distinct PRs per (author, reviewer) pair,
    self reviews included."""
    reviews = clean_reviews.where(F.col("reviewer_login").isNotNull()).select(*PR_KEY, "reviewer_login")
    authors = clean_prs.where(F.col("author_login").isNotNull()).select(*PR_KEY, "author_login")
    return (
        reviews.join(authors, PR_KEY, "inner")
        .groupBy("author_login", "reviewer_login")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct(F.struct(*PR_KEY)).alias("prs"),
        )
    )


def human_review_coverage(clean_prs: DataFrame, clean_reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per repository: review coverage counting only reviews by people.

    A review is a bot's when the accounts table types its login ``Bot``; null
    or unknown logins count as human.  ``reviewed_prs = human_reviewed_prs +
    bot_only_prs``.
    """
    bots = accounts.where(F.col("type") == "Bot").select(
        F.col("login").alias("reviewer_login"), F.lit(True).alias("is_bot")
    )
    per_pr = (
        clean_reviews.where(F.col("pr_number").isNotNull())
        .select(*PR_KEY, "reviewer_login")
        .join(bots, "reviewer_login", "left")
        .groupBy(*PR_KEY)
        .agg(
            F.count_if(F.col("is_bot").isNull()).alias("human"),
            F.count_if(F.col("is_bot")).alias("bot"),
        )
    )
    return (
        clean_prs.select(*PR_KEY, "is_reviewed")
        .join(per_pr, PR_KEY, "left")
        .groupBy("repo_full_name")
        .agg(
            F.count(F.lit(1)).alias("total_prs"),
            F.count_if("is_reviewed").alias("reviewed_prs"),
            F.count_if(F.col("human") > 0).alias("human_reviewed_prs"),
            F.count_if((F.col("bot") > 0) & (F.col("human") == 0)).alias("bot_only_prs"),
        )
        .withColumn("human_coverage_share", F.col("human_reviewed_prs") / F.col("total_prs"))
    )


def weekly_review_coverage(clean_prs: DataFrame) -> DataFrame:
    """Per repository and creation week (Monday): PRs opened and the share
    that received any review."""
    return (
        clean_prs.where(F.col("created_at").isNotNull())
        .groupBy("repo_full_name", week_start("created_at").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("prs_created"), F.count_if("is_reviewed").alias("prs_reviewed"))
        .withColumn("coverage_share", F.col("prs_reviewed") / F.col("prs_created"))
    )


def top_reviewers_per_repo(clean_reviews: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` reviewers of each repository by review count (ties by
    login, binary order), ranked 1.. without gaps."""
    counts = (
        clean_reviews.where(F.col("reviewer_login").isNotNull())
        .groupBy("repo_full_name", "reviewer_login")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    w = Window.partitionBy("repo_full_name").orderBy(F.col("review_count").desc(), F.col("reviewer_login"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("repo_full_name", F.col("rank").cast("int").alias("rank"), "reviewer_login", "review_count")
    )


def approx_cycle_time_quantiles(clean_prs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per repository over merged PRs: count and approximate median and 90th
    percentile of cycle time (rank error about ``1/accuracy`` of the count)."""
    merged = clean_prs.where(F.col("merged_at").isNotNull() & F.col("cycle_time_hours").isNotNull())
    return merged.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.percentile_approx("cycle_time_hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("cycle_time_hours", 0.9, accuracy).alias("p90_hours"),
    )


def approx_active_contributors(clean_prs: DataFrame, bits: int = 14) -> DataFrame:
    """Per repository and creation month: PR count and an estimate of the
    number of distinct authors (a sketch of 2 ** ``bits`` registers that starts
    small and is exact for small groups)."""
    return (
        clean_prs.where(F.col("created_at").isNotNull())
        .groupBy("repo_full_name", F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("prs"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("author_login", F.lit(bits))), F.lit(0)).cast("long").alias("approx_authors"),
        )
    )


def review_rounds_per_pr(clean_prs: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Per clean PR: its first approval, and how often changes were requested
    before it (or at all, if it was never approved)."""
    timed = clean_reviews.where(F.col("submitted_at").isNotNull())
    approved = F.min(F.when(F.col("review_state") == "APPROVED", F.col("submitted_at")))
    requests = F.collect_list(F.when(F.col("review_state") == "CHANGES_REQUESTED", F.col("submitted_at")))
    per_pr = timed.groupBy(*PR_KEY).agg(approved.alias("approved_at"), requests.alias("requests"))
    before = F.filter("requests", lambda at: F.col("approved_at").isNull() | (at < F.col("approved_at")))
    rounds = per_pr.select(*PR_KEY, F.size(before).cast("long").alias("change_rounds"), "approved_at")
    return clean_prs.select(*PR_KEY).join(rounds, PR_KEY, "left").select(
        *PR_KEY, F.coalesce("change_rounds", F.lit(0)).cast("long").alias("change_rounds"), "approved_at"
    )


def first_review_dedup_first(clean_reviews: DataFrame) -> DataFrame:
    """Each PR's first review among deduplicated reviews with a time: earliest
    submission, ties by landing order."""
    timed = clean_reviews.where(F.col("submitted_at").isNotNull())
    first = keep_first(timed, PR_KEY, [F.col("submitted_at"), F.col("_seq")])
    return first.select(*PR_KEY, "review_id", "reviewer_login", "submitted_at", "response_time_hours")


# ---- over the star schema -------------------------------------------------------


def merged_fact_rows(fact_prs: DataFrame) -> DataFrame:
    return fact_prs.where(F.col("merged_at").isNotNull() & (F.col("state") == "merged"))


def weekly_cycle_time(fact_prs: DataFrame, repo: str | None = None) -> DataFrame:
    """Per repository and merge week (Monday, UTC): merged PRs and the exact
    mean of stored cycle hours, in hours and days, rounded half up to 2.
    ``repo`` keeps one repository (its full name)."""
    merged = merged_fact_rows(fact_prs)
    if repo is not None:
        merged = merged.where(F.col("repo_full_name") == F.lit(repo))
    merged = merged.withColumn("week_start", week_start("merged_at"))
    agg = merged.groupBy("repo_full_name", "week_start").agg(
        F.count(F.lit(1)).alias("pr_count"),
        F.sum("cycle_time_hours").alias("h_sum"),
        F.count("cycle_time_hours").alias("h_n"),
    )
    return agg.select(
        "repo_full_name",
        "week_start",
        merge_week_label("week_start").alias("week"),
        "pr_count",
        mean_half_up(F.col("h_sum"), F.col("h_n"), 2, 2).alias("avg_cycle_hours"),
        mean_half_up(F.col("h_sum"), F.col("h_n"), 2, 2, divisor=24).alias("avg_cycle_days"),
    )


def _pr_number_long(df: DataFrame) -> DataFrame:
    return df.withColumn("pr_number", F.col("pr_number").cast("long"))


def review_responsiveness(reviews: DataFrame, prs: DataFrame, repositories: DataFrame,
                          repo: str | None = None) -> DataFrame:
    """Per repository of ``repositories`` (``full_name``): mean (exact, half
    up to 2), minimum and maximum stored response hours of first reviews, and
    their count.

    ``reviews`` are review fact rows keyed by ``repo_full_name`` and
    ``pr_number``; a review counts when a row of ``prs`` (the loaded PRs) has
    that repository and number, and its repository is the PR's.  ``repo``
    keeps one repository (its full name).
    """
    if repo is not None:
        reviews = reviews.where(F.col("repo_full_name") == F.lit(repo))
        repositories = repositories.where(F.col("full_name") == F.lit(repo))
    loaded = _pr_number_long(prs.select("repo_full_name", "pr_number"))
    first = (
        _pr_number_long(reviews.where(F.col("is_first_review")).select(*PR_KEY, "response_time_hours"))
        .join(loaded, PR_KEY, "left_semi")
    )
    per_repo = first.groupBy("repo_full_name").agg(
        F.sum("response_time_hours").alias("h_sum"),
        F.count("response_time_hours").alias("h_n"),
        F.min("response_time_hours").alias("h_min"),
        F.max("response_time_hours").alias("h_max"),
        F.count(F.lit(1)).alias("n"),
    )
    repos = repositories.select(F.col("full_name").alias("repo_full_name"))
    return repos.join(per_repo, "repo_full_name", "left").select(
        "repo_full_name",
        mean_half_up(F.col("h_sum"), F.col("h_n"), 2, 2).alias("avg_response_hours"),
        F.col("h_min").cast("double").alias("min_response_hours"),
        F.col("h_max").cast("double").alias("max_response_hours"),
        F.coalesce(F.col("n"), F.lit(0)).alias("first_review_count"),
    )


def repo_summary(
    prs: DataFrame,
    reviews: DataFrame,
    repositories: DataFrame,
    org: str | None = None,
    weight: str = "review",
) -> DataFrame:
    """Per repository of ``repositories`` (``full_name``, ``org_name``),
    optionally one organisation: PR count, review count, average cycle hours
    and the percentage of reviewed PRs, both rounded half up to one place.

    ``prs`` are PR fact rows and ``reviews`` review fact rows, both keyed by
    ``repo_full_name`` and ``pr_number``.  With ``weight="review"`` the
    average weighs each PR by ``max(1, its review count)``, as the
    repository-to-PR-to-review left join of the summary report does;
    ``weight="pr"`` counts each PR once.  Reviews are counted per PR first,
    so the join never fans out.
    """
    reviews_per_pr = _pr_number_long(reviews.select(*PR_KEY)).groupBy(*PR_KEY).agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    joined_prs = _pr_number_long(prs.select(*PR_KEY, "cycle_time_hours", "is_reviewed")).join(
        reviews_per_pr, PR_KEY, "left"
    )
    n = F.coalesce(F.col("n_reviews"), F.lit(0))
    w = F.greatest(n, F.lit(1)) if weight == "review" else F.lit(1)
    per_repo = joined_prs.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("pr_count"),
        F.sum(n).alias("review_count"),
        F.sum(F.col("cycle_time_hours") * w).alias("h_sum"),
        F.sum(F.when(F.col("cycle_time_hours").isNotNull(), w)).alias("h_n"),
        F.count_if("is_reviewed").alias("reviewed"),
    )
    repos = repositories.select(F.col("full_name").alias("repo_full_name"), "org_name")
    if org is not None:
        repos = repos.where(F.col("org_name") == org)
    joined = repos.join(per_repo, "repo_full_name", "left")
    pr_count = F.coalesce(F.col("pr_count"), F.lit(0))
    return joined.select(
        F.col("repo_full_name").alias("repo"),
        pr_count.alias("pr_count"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"),
        mean_half_up(F.col("h_sum"), F.col("h_n"), 2, 1).alias("avg_cycle_hours"),
        ratio_half_up(F.col("reviewed") * 100, pr_count, 1).alias("review_coverage_pct"),
    )


def rolling_cycle_time(fact_prs: DataFrame, weeks: int = 4) -> DataFrame:
    """Per repository and merge week, every week from its first to its last
    merge week: merged PRs that week and the exact mean of stored cycle hours
    over that week and the ``weeks - 1`` before it (half up to 2 places)."""
    merged = merged_fact_rows(fact_prs).withColumn("week_start", week_start("merged_at"))
    weekly = merged.groupBy("repo_full_name", "week_start").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.sum("cycle_time_hours").alias("h_sum"),
        F.count("cycle_time_hours").alias("h_n"),
    )
    spans = weekly.groupBy("repo_full_name").agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")
    )
    all_weeks = spans.select(
        "repo_full_name",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = all_weeks.join(weekly, ["repo_full_name", "week_start"], "left")
    # One row per repository and week: the window runs over aggregated rows.
    w = Window.partitionBy("repo_full_name").orderBy("week_start").rowsBetween(-(weeks - 1), 0)
    return filled.select(
        "repo_full_name",
        "week_start",
        F.coalesce(F.col("merged_prs"), F.lit(0)).alias("merged_prs"),
        mean_half_up(F.sum("h_sum").over(w), F.sum("h_n").over(w), 2, 2).alias("rolling_avg_hours"),
    )


def monthly_repo_metrics(daily: DataFrame) -> DataFrame:
    """Monthly roll-up of daily metrics rows (the daily view, the fact or its
    values): sums of open PRs, merged PRs and commits, and the number of daily
    rows (active days).  The month comes from the integer ``date_key``."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return (
        daily.groupBy("repo_full_name", F.trunc(day, "month").alias("month"))
        .agg(
            F.sum("open_prs").cast("long").alias("open_prs"),
            F.sum("merged_prs").cast("long").alias("merged_prs"),
            F.sum("total_commits").cast("long").alias("total_commits"),
            F.count(F.lit(1)).alias("active_days"),
        )
    )


# ---- further review and size KPIs ------------------------------------------------

# PR size buckets by lines added plus lines deleted: upper bounds, exclusive.
SIZE_BUCKETS = [("XS", 10), ("S", 50), ("M", 250), ("L", 1000)]
LARGEST_BUCKET = "XL"


def reviewer_weekly_load(clean_reviews: DataFrame) -> DataFrame:
    """Per reviewer login and submission week (Monday, UTC): reviews, distinct
    PRs, first reviews and their share, to spot overloaded reviewers."""
    timed = clean_reviews.where(F.col("reviewer_login").isNotNull() & F.col("submitted_at").isNotNull())
    agg = timed.groupBy("reviewer_login", week_start("submitted_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct(F.struct(*PR_KEY)).alias("prs_reviewed"),
        F.count_if("is_first_review").alias("first_reviews"),
    )
    return agg.withColumn("first_review_share", F.col("first_reviews") / F.col("reviews"))


def size_bucket(added: str = "lines_added", deleted: str = "lines_deleted") -> Column:
    """Size bucket of a PR by lines added plus deleted; ``unknown`` without a
    detail fetch."""
    size = F.col(added).cast("long") + F.col(deleted).cast("long")
    bucket = F.when(size.isNull(), F.lit("unknown"))
    for name, bound in SIZE_BUCKETS:
        bucket = bucket.when(size < bound, F.lit(name))
    return bucket.otherwise(F.lit(LARGEST_BUCKET))


def cycle_time_by_pr_size(fact_prs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per repository and size bucket over merged PR fact rows: count, exact
    mean of stored cycle hours (half up to 2) and approximate median."""
    merged = merged_fact_rows(fact_prs).withColumn("size_bucket", size_bucket())
    agg = merged.groupBy("repo_full_name", "size_bucket").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.sum("cycle_time_hours").alias("h_sum"),
        F.count("cycle_time_hours").alias("h_n"),
        F.percentile_approx(F.col("cycle_time_hours").cast("double"), 0.5, accuracy).alias("median_cycle_hours"),
    )
    return agg.select(
        "repo_full_name", "size_bucket", "merged_prs",
        mean_half_up(F.col("h_sum"), F.col("h_n"), 2, 2).alias("avg_cycle_hours"),
        "median_cycle_hours",
    )
