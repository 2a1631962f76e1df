"""The dashboard table: KPIs of merged PRs by scope and period.

Every PR counts in twelve groups: all repositories, its organization and its
repository, each overall and by year, quarter and month.  Measures are reduced
per repository and month first, so only small rows are spread over the groups,
and the group of everything is built from those, not from its PRs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.measures import mean_half_up

GROUP = ["scope_level", "scope", "period"]
ROLLUP_COLUMNS = [
    *GROUP, "merged_prs", "authors", "avg_cycle_hours", "median_cycle_hours", "reviewed_share", "avg_first_response_hours",
]
_CELL = ["org_name", "repo_full_name", "month"]


def _spread(cells: DataFrame) -> DataFrame:
    """Each row of a repository and month once for every group it counts in."""
    def scope(level: str, name: Column) -> Column:
        return F.struct(F.lit(level).alias("scope_level"), name.alias("scope"))

    scopes = F.array(scope("all", F.lit("all")), scope("organization", F.col("org_name")), scope("repository", F.col("repo_full_name")))
    year = F.date_format("month", "yyyy")
    periods = F.array(F.lit("all"), year, F.concat(year, F.lit("-Q"), F.quarter("month").cast("string")), F.date_format("month", "yyyy-MM"))
    return cells.withColumn("of", F.explode(scopes)).withColumn("period", F.explode(periods)).select("of.*", "*").drop("of", *_CELL)


def _hours(total: str, count: str) -> Column:
    return mean_half_up(F.col(total), F.col(count), scale=2, places=2).cast("decimal(10,2)")


def kpi_rollup(fact_prs: DataFrame, fact_reviews: DataFrame, dim_repositories: DataFrame) -> DataFrame:
    """One row per scope and period with a merged PR.

    Authors and medians are exact for each group, not combined from smaller
    ones.  The median is the smallest stored value that at least half of the
    values do not exceed.
    """
    responses = fact_reviews.where("is_first_review").groupBy("pr_key").agg(
        F.sum("response_time_hours").alias("response_hours"), F.count("response_time_hours").alias("responses")
    )
    merged = (
        fact_prs.where("merged_at is not null")
        .join(dim_repositories.select("repo_key", "org_name"), "repo_key")
        .join(responses, "pr_key", "left")
        .withColumn("month", F.trunc("merged_at", "month"))
    )
    totals = {
        "merged_prs": F.count("*"), "reviewed": F.count_if("is_reviewed"),
        "cycle_hours": F.sum("cycle_time_hours"), "cycles": F.count("cycle_time_hours"),
        "response_hours": F.sum("response_hours"), "responses": F.sum("responses"),
    }
    cells = merged.groupBy(*_CELL).agg(*(total.alias(name) for name, total in totals.items()))
    measures = _spread(cells).groupBy(*GROUP).agg(*(F.sum(name).alias(name) for name in totals))
    authors = _spread(merged.where("author_key is not null").select(*_CELL, "author_key").distinct()).groupBy(*GROUP).agg(F.countDistinct("author_key").alias("authors"))

    # Stored hours have two places, so a group has a bounded number of distinct values, however many PRs it has.
    values = _spread(merged.where("cycle_time_hours is not null").groupBy(*_CELL, "cycle_time_hours").agg(F.count("*").alias("n")))
    values = values.groupBy(*GROUP, "cycle_time_hours").agg(F.sum("n").alias("n"))
    reached = values.withColumn("reached", F.sum("n").over(Window.partitionBy(*GROUP).orderBy("cycle_time_hours")))
    medians = reached.join(measures.select(*GROUP, "cycles"), GROUP).where("2 * reached >= cycles").groupBy(*GROUP).agg(F.min("cycle_time_hours").alias("median_cycle_hours"))

    return measures.join(authors, GROUP, "left").join(medians, GROUP, "left").select(
        *GROUP, "merged_prs", F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
        _hours("cycle_hours", "cycles").alias("avg_cycle_hours"), "median_cycle_hours",
        (F.col("reviewed") / F.col("merged_prs")).alias("reviewed_share"),
        _hours("response_hours", "responses").alias("avg_first_response_hours"),
    )
