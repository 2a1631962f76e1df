"""Lazy wiring of one landing folder to feeds, clean tables and the star schema.

Nothing here runs Spark work by itself: every property is a lazy DataFrame,
built once per workspace so jobs that use several of them share one plan
(and Spark reuses identical shuffles within it).  The star schema built here
is the one a full load would write; the warehouse jobs persist it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.clean import clean_reviews, first_pr_landings, flag_reviewed, reviewed_pr_keys
from revlens.operators.dimensions import (
    build_dim_date,
    build_dim_repositories,
    build_dim_users,
    repository_candidates,
)
from revlens.operators.facts import (
    LoadResult,
    daily_groups,
    daily_values,
    load_fact_daily_metrics,
    load_fact_pull_requests,
    load_fact_reviews,
    pr_fact_values,
    resolve_pr_key,
    valid_review_rows,
    resolve_repo_key,
    resolve_user_key,
    with_pr_state,
)
from revlens.operators.feeds import raw_pr_feed, raw_review_feed
from revlens.sources.tables import LandingTables


class Workspace:
    """Feeds, clean tables and star schema derived from one landing folder."""

    def __init__(self, spark: SparkSession, folder: str, loaded_at: str | None = None):
        self.tables = LandingTables(spark, folder)
        self.spark = self.tables.spark
        self.loaded_at = loaded_at

    # ---- feeds and clean tables ----

    @cached_property
    def pr_feed(self) -> DataFrame:
        return raw_pr_feed(self.tables.pr_records, self.tables.pr_details)

    @cached_property
    def review_feed(self) -> DataFrame:
        return raw_review_feed(self.tables.review_records)

    @cached_property
    def pr_base(self) -> DataFrame:
        return first_pr_landings(self.pr_feed)

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return clean_reviews(self.review_feed, self.pr_base)

    @cached_property
    def clean_prs(self) -> DataFrame:
        return flag_reviewed(self.pr_base, reviewed_pr_keys(self.review_feed))

    # ---- fact rows by natural key (no surrogate keys), for reports ----

    @cached_property
    def repositories(self) -> DataFrame:
        return repository_candidates(self.tables.pr_records, self.tables.repo_metadata)

    @cached_property
    def pr_values(self) -> DataFrame:
        return pr_fact_values(self.clean_prs)

    @cached_property
    def valid_reviews(self) -> DataFrame:
        """Review fact rows keyed by repository and PR number, not yet
        resolved: joined to ``pr_values`` by the KPI that uses them."""
        return valid_review_rows(self.clean_reviews)

    @cached_property
    def daily_values(self) -> DataFrame:
        return daily_values(self.clean_prs)

    # ---- star schema ----

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.spark)

    @cached_property
    def dim_repositories(self) -> DataFrame:
        return build_dim_repositories(
            self.tables.pr_records, self.tables.repo_metadata, loaded_at=self.loaded_at
        )

    @cached_property
    def dim_users(self) -> DataFrame:
        return build_dim_users(
            self.tables.pr_records, self.tables.review_records, self.tables.accounts,
            loaded_at=self.loaded_at,
        )

    @cached_property
    def pr_load(self) -> LoadResult:
        return load_fact_pull_requests(self.clean_prs, self.dim_repositories, self.dim_users)

    @cached_property
    def review_load(self) -> LoadResult:
        return load_fact_reviews(self.clean_reviews, self.pr_load.table, self.dim_users)

    @cached_property
    def daily_load(self) -> LoadResult:
        return load_fact_daily_metrics(self.clean_prs, self.dim_repositories)

    @property
    def fact_prs(self) -> DataFrame:
        return self.pr_load.table

    @property
    def fact_reviews(self) -> DataFrame:
        return self.review_load.table

    @property
    def fact_daily(self) -> DataFrame:
        return self.daily_load.table

    # ---- candidates for the constraint and reference checks ----

    @cached_property
    def pr_candidates(self) -> DataFrame:
        """Clean PRs with the fact's state and keys, before rejection."""
        staged = resolve_repo_key(with_pr_state(self.clean_prs), self.dim_repositories)
        return resolve_user_key(staged, self.dim_users, "author_login", "author_key")

    @cached_property
    def review_candidates(self) -> DataFrame:
        """Clean reviews resolved to a loaded PR, with their reviewer key."""
        resolved = resolve_pr_key(self.clean_reviews, self.fact_prs).where(F.col("pr_key").isNotNull())
        return resolve_user_key(resolved, self.dim_users, "reviewer_login", "reviewer_key")

    @cached_property
    def daily_candidates(self) -> DataFrame:
        """Daily groups of all clean PRs with their repository key."""
        return resolve_repo_key(daily_groups(self.clean_prs), self.dim_repositories).withColumn(
            "test_file_count", F.lit(0)
        ).withColumn("production_file_count", F.lit(0)).withColumn(
            "test_coverage_ratio", F.lit(None).cast("decimal(6,4)")
        )
