"""Test-file counts from branch file listings.

Per repository the test-file globs are its own rows of the glob table if it
has any, else the default rows (null repository).  All globs of a repository
become one alternation regex, so each file is matched once; the default
regex is a one-row scalar subquery, the per-repository regexes are joined and
left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import glob_to_regex, ratio_half_up

SNAPSHOT_COLUMNS = ["repo_full_name", "snapshot_date", "test_file_count", "production_file_count",
                    "test_coverage_ratio"]


def repository_regexes(test_globs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(own, default): one combined regex per repository with its own globs,
    and the one-row default regex."""
    regex = test_globs.select("repo_full_name", F.concat(F.lit("(?:"), glob_to_regex("pattern"), F.lit(")")).alias("r"))
    own = (
        regex.where(F.col("repo_full_name").isNotNull())
        .groupBy("repo_full_name")
        .agg(F.array_join(F.array_sort(F.collect_set("r")), "|").alias("own_regex"))
    )
    default = regex.where(F.col("repo_full_name").isNull()).agg(
        F.array_join(F.array_sort(F.collect_set("r")), "|").alias("default_regex")
    )
    return own, default


def test_file_snapshot(repo_files: DataFrame, test_globs: DataFrame, default_branches: DataFrame) -> DataFrame:
    """Per repository and snapshot date on its default branch (``main`` when
    unknown): distinct test paths, other paths and the test share rounded half
    up to four places.  ``default_branches`` has ``full_name`` and
    ``default_branch``."""
    branches = default_branches.select(F.col("full_name").alias("repo_full_name"), "default_branch")
    own, default = repository_regexes(test_globs)
    files = (
        repo_files.select("repo_full_name", "branch", "snapshot_date", "path")
        .join(branches, "repo_full_name", "left")
        .where(F.col("branch") == F.coalesce(F.col("default_branch"), F.lit("main")))
        .select("repo_full_name", "snapshot_date", "path")
        .distinct()
    )
    # The default regex is a one-row aggregate, used as a scalar subquery.
    fallback = default.select("default_regex").scalar()
    matched = (
        files.join(own, "repo_full_name", "left")
        .withColumn("__regex", F.coalesce(F.col("own_regex"), fallback))
        .withColumn("is_test", F.coalesce(F.expr("path rlike __regex"), F.lit(False)))
    )
    counts = matched.groupBy("repo_full_name", "snapshot_date").agg(
        F.count_if("is_test").alias("t"), F.count_if(~F.col("is_test")).alias("p")
    )
    return counts.select(
        "repo_full_name",
        "snapshot_date",
        F.col("t").cast("int").alias("test_file_count"),
        F.col("p").cast("int").alias("production_file_count"),
        ratio_half_up(F.col("t"), F.col("t") + F.col("p"), 4).cast("decimal(6,4)").alias("test_coverage_ratio"),
    )


def test_file_trend(snapshot: DataFrame) -> DataFrame:
    """Each repository's test-file count per snapshot with the change from its
    previous snapshot (a window over a handful of rows per repository)."""
    w = Window.partitionBy("repo_full_name").orderBy("snapshot_date")
    prev = F.lag("test_file_count").over(w)
    return snapshot.select(
        "repo_full_name", "snapshot_date", "test_file_count",
        prev.alias("previous_count"), (F.col("test_file_count") - prev).alias("change"),
    )
