"""Validation rules and warehouse constraint checks, as violation tables.

Every check is one pass over its input: the failing rule names of a row are
gathered in an array and exploded, so a row yields one violation per broken
rule.  A rule whose inputs are null does not fire unless it tests for null,
as a SQL ``CHECK`` constraint behaves.  ``assert_no_violations`` is the strict
gate that stops a run before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_api_time
from revlens.operators.facts import PR_STATES, REVIEW_STATES

GATE_REVIEW_STATES = ("APPROVED", "CHANGES_REQUESTED", "COMMENTED", "DISMISSED")
USER_TYPES = ("User", "Bot", "Organization")


class ValidationError(RuntimeError):
    """Raised by the strict gate when a violation exists."""


def violations(df: DataFrame, rules: Sequence[tuple[str, Column]], keep: Sequence[str],
               rule_column: str = "rule") -> DataFrame:
    """One row per input row and fired rule, with the ``keep`` columns."""
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(*keep, F.explode(fired).alias(rule_column))


def assert_no_violations(found: DataFrame, what: str) -> None:
    """Strict mode: raise before any write when ``found`` has a row."""
    if not found.isEmpty():
        raise ValidationError(f"{what}: validation failed")


def _state_invalid(col: str, allowed: Sequence[str]) -> Column:
    return F.coalesce(~F.col(col).isin(*allowed), F.lit(True))


def validate_raw_prs(pr_feed: DataFrame) -> DataFrame:
    """Raw PR landings: number present and positive, creation time readable."""
    rules = [
        ("pr_number_null", F.col("pr_number").isNull()),
        ("pr_number_not_positive", F.col("pr_number") <= 0),
        ("created_at_unreadable", parse_api_time("created_at").isNull()),
    ]
    return violations(pr_feed, rules, ["_seq", "pr_id", "repo_full_name", "pr_number"]).select(
        "_seq", "rule", "pr_id", "repo_full_name", "pr_number"
    )


def validate_clean_prs(clean_prs: DataFrame) -> DataFrame:
    """Clean PRs: the raw rules plus merge not before creation, non-negative
    cycle time and an allowed state."""
    rules = [
        ("pr_number_null", F.col("pr_number").isNull()),
        ("pr_number_not_positive", F.col("pr_number") <= 0),
        ("created_at_null", F.col("created_at").isNull()),
        ("merged_before_created", F.col("merged_at") < F.col("created_at")),
        ("negative_cycle_time", F.col("cycle_time_hours") < 0),
        ("invalid_state", _state_invalid("state", PR_STATES)),
    ]
    return violations(clean_prs, rules, ["_seq", "pr_id", "repo_full_name", "pr_number"]).select(
        "_seq", "rule", "pr_id", "repo_full_name", "pr_number"
    )


def validate_raw_reviews(review_feed: DataFrame) -> DataFrame:
    """Raw review landings: id present, PR number positive, time readable."""
    rules = [
        ("review_id_null", F.col("review_id").isNull()),
        ("pr_number_not_positive", F.coalesce(F.col("pr_number") <= 0, F.lit(True))),
        ("submitted_at_unreadable", parse_api_time("submitted_at").isNull()),
    ]
    return violations(review_feed, rules, ["_seq", "review_id", "repo_full_name", "pr_number"]).select(
        "_seq", "rule", "review_id", "repo_full_name", "pr_number"
    )


def validate_clean_reviews(clean_reviews: DataFrame) -> DataFrame:
    """Clean reviews, an opt-in gate stricter than the load: PR number
    positive, a time, one of four states (not PENDING) and a reviewer."""
    rules = [
        ("pr_number_not_positive", F.coalesce(F.col("pr_number") <= 0, F.lit(True))),
        ("submitted_at_null", F.col("submitted_at").isNull()),
        ("invalid_state", _state_invalid("review_state", GATE_REVIEW_STATES)),
        ("reviewer_login_null", F.col("reviewer_login").isNull()),
    ]
    return violations(clean_reviews, rules, ["review_id", "repo_full_name", "pr_number"]).select(
        "review_id", "rule", "repo_full_name", "pr_number"
    )


# ---- declared column constraints ------------------------------------------------


def _not_null(cols: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"{c}:not_null", F.col(c).isNull()) for c in cols]


def _too_long(limits: dict[str, int]) -> list[tuple[str, Column]]:
    return [(f"{c}:too_long", F.char_length(c) > n) for c, n in limits.items()]


def _not_allowed(col: str, allowed: Sequence[str]) -> tuple[str, Column]:
    return (f"{col}:not_allowed", ~F.col(col).isin(*allowed))


def _negative(col: str) -> tuple[str, Column]:
    return (f"{col}:negative", F.col(col) < 0)


def _constraint_rows(df: DataFrame, table: str, row_id: Column, rules) -> DataFrame:
    return violations(df.withColumn("row_id", row_id.cast("string")), rules, ["row_id"]).select(
        F.lit(table).alias("table_name"), "row_id", "rule"
    )


def daily_row_id() -> Column:
    return F.concat_ws("|", F.col("repo_full_name"), F.col("date_key").cast("string"))


def check_row_constraints(
    pr_candidates: DataFrame,
    review_candidates: DataFrame,
    daily_candidates: DataFrame,
    dim_repositories: DataFrame,
    dim_users: DataFrame,
) -> DataFrame:
    """Check candidate rows of the three facts and the two built dimensions
    against the declared NOT NULL, length, allowed-value and range rules.

    ``pr_candidates`` are clean PRs with the fact's state and repository key,
    ``review_candidates`` resolved clean reviews with their PR key and
    ``daily_candidates`` the daily groups with their repository key.
    """
    pr_rules = [
        *_not_null(["pr_id", "repo_key", "date_key", "pr_number", "state", "created_at",
                    "comments_count", "review_comments_count", "is_reviewed"]),
        *_too_long({"title": 1024, "state": 20}),
        _not_allowed("state", PR_STATES),
        _negative("cycle_time_hours"),
    ]
    review_rules = [
        *_not_null(["review_id", "pr_key", "date_key", "review_state", "submitted_at",
                    "comments_count", "is_first_review"]),
        *_too_long({"review_state": 30}),
        _not_allowed("review_state", REVIEW_STATES),
        _negative("response_time_hours"),
    ]
    daily_rules = [
        *_not_null(["repo_key", "date_key", "open_prs", "merged_prs", "total_commits",
                    "active_contributors", "test_file_count", "production_file_count"]),
        ("test_coverage_ratio:out_of_range", ~F.col("test_coverage_ratio").between(0, 1)),
    ]
    repo_rules = [
        *_not_null(["repo_key", "repo_id", "repo_name", "org_name", "full_name", "default_branch",
                    "is_private"]),
        *_too_long({"repo_name": 255, "org_name": 255, "full_name": 512, "default_branch": 100,
                    "language": 100}),
    ]
    user_rules = [
        *_not_null(["user_key", "user_id", "login", "user_type"]),
        *_too_long({"login": 255, "display_name": 255, "avatar_url": 1024, "user_type": 50}),
        _not_allowed("user_type", USER_TYPES),
    ]
    parts = [
        _constraint_rows(pr_candidates, "fact_pull_requests", F.col("pr_id"), pr_rules),
        _constraint_rows(review_candidates, "fact_reviews", F.col("review_id"), review_rules),
        _constraint_rows(daily_candidates, "fact_daily_repo_metrics", daily_row_id(), daily_rules),
        _constraint_rows(dim_repositories, "dim_repositories", F.col("full_name"), repo_rules),
        _constraint_rows(dim_users, "dim_users", F.col("login"), user_rules),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- keys -----------------------------------------------------------------------


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Values of ``keys`` held by more than one row (rows with a null key part
    are not compared)."""
    present = df.select(*keys)
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    dup = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return dup.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_name"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
        "occurrences",
    )


def check_unique_keys(tables: dict[str, DataFrame], keys: dict[str, list[list[str]]]) -> DataFrame:
    """Duplicate values of every listed key of every table."""
    out = None
    for name, key_sets in keys.items():
        for ks in key_sets:
            part = duplicate_keys(tables[name], name, ks)
            out = part if out is None else out.unionByName(part)
    return out


def missing_references(df: DataFrame, table: str, fk: str, row_id: Column, target: DataFrame,
                       target_key: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``fk`` has no ``target_key`` in ``target``."""
    keys = target.select(F.col(target_key).alias(fk)).distinct()
    return (
        df.where(F.col(fk).isNotNull())
        .join(keys, fk, "left_anti")
        .select(
            F.lit(table).alias("table_name"),
            F.lit(fk).alias("fk_name"),
            row_id.cast("string").alias("row_id"),
            F.col(fk).cast("string").alias("value"),
        )
    )


def check_foreign_keys(
    pr_candidates: DataFrame,
    review_candidates: DataFrame,
    daily_candidates: DataFrame,
    dim_repositories: DataFrame,
    dim_users: DataFrame,
    dim_date: DataFrame,
    fact_prs: DataFrame,
) -> DataFrame:
    """The eight references of the facts; null references pass and a day
    outside the calendar fails its date reference."""
    parts = [
        missing_references(pr_candidates, "fact_pull_requests", "repo_key", F.col("pr_id"), dim_repositories, "repo_key"),
        missing_references(pr_candidates, "fact_pull_requests", "author_key", F.col("pr_id"), dim_users, "user_key"),
        missing_references(pr_candidates, "fact_pull_requests", "date_key", F.col("pr_id"), dim_date, "date_key"),
        missing_references(review_candidates, "fact_reviews", "pr_key", F.col("review_id"), fact_prs, "pr_key"),
        missing_references(review_candidates, "fact_reviews", "reviewer_key", F.col("review_id"), dim_users, "user_key"),
        missing_references(review_candidates, "fact_reviews", "date_key", F.col("review_id"), dim_date, "date_key"),
        missing_references(daily_candidates, "fact_daily_repo_metrics", "repo_key", daily_row_id(), dim_repositories, "repo_key"),
        missing_references(daily_candidates, "fact_daily_repo_metrics", "date_key", daily_row_id(), dim_date, "date_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
