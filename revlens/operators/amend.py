"""Corrections to facts that are already loaded: states of PRs fetched over
GraphQL, and users that a row lost although their account is known."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_api_time
from revlens.functions.measures import stored_hours
from revlens.operators.dimensions import described_users, user_landings, users_by_id
from revlens.operators.facts import PR_STATES, reasons
from revlens.operators.keep import keep_first
from revlens.operators.upsert import assign_keys

GRAPHQL_VALUES = ["state", "merged_at", "closed_at", "cycle_time_hours"]


def judged_nodes(nodes: DataFrame, fact_prs: DataFrame) -> DataFrame:
    """GraphQL nodes with the loaded PR that they belong to, the values they give
    it, and the ``reason`` why a node can't be used (null if it can).

    Nodes carry no PR id, so they match on repository and number; of several PRs
    with one number the smallest id counts."""
    owners = fact_prs.groupBy("repo_full_name", F.col("pr_number").cast("long").alias("pr_number")).agg(
        F.min(F.struct("pr_id", "created_at", "date_key")).alias("pr")
    )
    merged_at = parse_api_time("merged_at")
    found = nodes.join(owners, ["repo_full_name", "pr_number"], "left").select(
        "path", "position", "fetched_at", "repo_full_name", "pr_number", "pr.pr_id", "pr.created_at", "pr.date_key",
        F.when(merged_at.isNotNull(), F.lit("merged")).otherwise(F.lower("state")).alias("state"),
        merged_at.alias("merged_at"), parse_api_time("closed_at").alias("closed_at"),
    )
    return found.withColumn("cycle_time_hours", stored_hours("created_at", "merged_at")).withColumn("reason", reasons(
        ("pr_not_found", F.col("pr_id").isNull()),
        ("invalid_state", ~F.coalesce(F.col("state").isin(*PR_STATES), F.lit(False))),
        ("merged_before_created", F.col("merged_at") < F.col("created_at")),
    ))


def latest_node_values(judged: DataFrame) -> DataFrame:
    """What the latest usable node of each PR says, nulls included."""
    usable = judged.where("reason is null")
    latest = keep_first(usable, ["pr_id"], [F.desc("fetched_at"), F.desc("path"), F.desc("position")])
    return latest.select("pr_id", "date_key", *GRAPHQL_VALUES)


def lost_users(facts: dict[str, tuple[DataFrame, str, str, str]], pr_records: DataFrame, review_records: DataFrame) -> DataFrame:
    """Fact rows with a login but no user key, and the first id landed with that
    login (null if there is none).  ``facts`` gives for each table its rows and
    the names of its id, login and user key."""
    rows = reduce(DataFrame.unionByName, (
        fact.where(F.col(user_key).isNull() & F.col(login).isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(record).alias("record_id"), F.col(login).alias("login"), "date_key")
        for name, (fact, record, login, user_key) in facts.items()
    ))
    with_id = user_landings(pr_records, review_records).where("user_id is not null")
    return rows.join(keep_first(with_id, ["login"], [F.col("source_rank"), F.col("_seq")]), "login", "left")


def missing_users(lost: DataFrame, dim_users: DataFrame, accounts: DataFrame) -> DataFrame:
    """New rows of the user dimension for ids that it lacks; if several logins
    share an id, the later one names the user."""
    named = lost.select("login", "user_id", "source_rank", "_seq").distinct()
    absent = users_by_id(named).join(dim_users.select("user_id"), "user_id", "left_anti")
    described = described_users(absent, accounts, F.current_timestamp())
    return assign_keys(described, ["user_id"], "user_key", dim_users.select("user_key")).select(*dim_users.columns)
