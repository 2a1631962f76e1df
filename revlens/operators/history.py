"""Pull requests over time: every version of a PR, and the chance that a PR
of a given age has been merged.

Both reduce what was landed before they look at its order: versions keep one
landing per PR and update time, and the odds one row per repository and age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import parse_api_time
from revlens.functions.measures import seconds_between
from revlens.operators.flow import judged_prs
from revlens.operators.keep import keep_first

VERSION_FIELDS = ["repo_full_name", "title", "state", "draft", "base_branch", "merged_at", "closed_at"]
VERSION_COLUMNS = ["pr_id", "valid_from", "valid_to", *VERSION_FIELDS]
#: Landing order: records by their number, then pages by run, fetch time, path and place.
_LANDING_ORDER = {"page": "int", "_seq": "long", "run_id": "string", "fetched_at": "timestamp", "path": "string", "position": "int"}


def _landings(rows: DataFrame, page: int, order: list[str]) -> DataFrame:
    """The versioned fields of landed PRs with their place in the landing order."""
    merged_at = parse_api_time("merged_at")
    known = {"page": F.lit(page)} | {name: F.col(name) for name in order}
    place = F.struct(*(known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _LANDING_ORDER.items()))
    return rows.select(
        F.col("pr_id").cast("long").alias("pr_id"),
        parse_api_time("updated_at").alias("valid_from"),
        "repo_full_name", "title",
        F.when(merged_at.isNotNull(), F.lit("merged")).otherwise(F.col("state")).alias("state"),
        F.coalesce("draft", F.lit(False)).alias("draft"),
        "base_branch", merged_at.alias("merged_at"),
        parse_api_time("closed_at").alias("closed_at"),
        place.alias("landed"),
    )


def pr_versions(pr_feed: DataFrame, page_prs: DataFrame) -> DataFrame:
    """Every version of each PR with the time from which and until which it held.

    ``page_prs`` are PRs read from list pages; they land after the records of
    ``pr_feed``.  Landings without an id or a readable update time say nothing
    about any moment and are left out.  Of several landings with one update
    time the last counts; otherwise a late landing takes its place in time.
    """
    landed = _landings(pr_feed, 0, ["_seq"]).unionByName(
        _landings(page_prs, 1, ["run_id", "fetched_at", "path", "position"])
    ).where("pr_id is not null and valid_from is not null")
    known = keep_first(landed, ["pr_id", "valid_from"], [F.col("landed").desc()])
    in_time = Window.partitionBy("pr_id").orderBy("valid_from")
    content = F.struct(*VERSION_FIELDS)
    changed = known.withColumn("same", content.eqNullSafe(F.lag(content).over(in_time))).where("not same")
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(*VERSION_COLUMNS)


def merge_odds_by_age(pr_feed: DataFrame, as_of: str) -> DataFrame:
    """Per repository and age in days at which a PR ended: the share of PRs still
    open, merged and closed by that age.

    PRs that are still open count for as long as they have been watched, so young
    ones do not lower the odds (the Aalen-Johansen estimate of competing ends).
    """
    now = parse_api_time(F.lit(as_of))
    ended = F.coalesce("merged_at", "closed_at")
    prs = judged_prs(pr_feed).where(F.col("created_at") <= now).withColumn("ended", F.when(ended <= now, F.greatest(ended, "created_at")))
    days = F.floor(seconds_between("created_at", F.coalesce("ended", now)) / 86400).cast("int")
    merged = F.col("ended").isNotNull() & F.col("merged_at").isNotNull()
    closed = F.col("ended").isNotNull() & F.col("merged_at").isNull()
    ages = prs.groupBy("repo_full_name", days.alias("age_days")).agg(
        F.count("*").alias("prs"), F.count_if(merged).alias("merged"), F.count_if(closed).alias("closed")
    )
    repo = Window.partitionBy("repo_full_name")
    at_risk = F.sum("prs").over(repo.orderBy(F.desc("age_days")))
    younger = repo.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ages.withColumn("at_risk", at_risk).where("merged + closed > 0")
        .withColumn("open_share", F.product(1 - (F.col("merged") + F.col("closed")) / F.col("at_risk")).over(younger))
        .withColumn("before", F.lag("open_share", 1, 1.0).over(repo.orderBy("age_days")))
        .select(
            "repo_full_name", "age_days", "at_risk", "merged", "closed", "open_share",
            F.sum(F.col("before") * F.col("merged") / F.col("at_risk")).over(younger).alias("merged_share"),
            F.sum(F.col("before") * F.col("closed") / F.col("at_risk")).over(younger).alias("closed_share"),
        )
    )
