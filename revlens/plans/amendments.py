"""Jobs that correct a loaded warehouse.

They write only the months that hold a corrected row and publish all their
changes in one step, so an interrupted job leaves the former tables and can
simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import amend
from revlens.operators.upsert import upsert
from revlens.plans.warehouse import WAREHOUSE_TABLES, full_load_job, register_views
from revlens.session import new_run_dir, prepare
from revlens.sources.pages import land_graphql_pages
from revlens.sources.store import TableStore, Update, month_part
from revlens.sources.tables import LandingTables

_SORTED_BY = {"fact_pull_requests": ["repo_key", "date_key"], "fact_reviews": ["date_key"]}


def _overwrite(update: Update, name: str, key: str, changes: DataFrame) -> DataFrame:
    """Overwrite the columns of ``changes`` in the stored rows with its keys;
    ``date_key`` tells which months hold them."""
    months = [r[0] for r in changes.select(month_part()).distinct().collect()]
    if not months:
        return update.read(name)
    rows = upsert(update.read(name, months), changes.drop("date_key"), [key])
    return update.add(update.store.write_parts(name, rows, month_part(), _SORTED_BY[name], replaces=months))


def _publish(spark: SparkSession, update: Update) -> None:
    update.publish()
    register_views(spark, {name: update.read(name) for name in WAREHOUSE_TABLES})


def load_graphql_prs(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Bring the PR fact up to date with landed GraphQL pages; returns the fact.

    State, merge and closing time and cycle hours come from the latest node of
    each PR.  Unreadable pages and unusable nodes are quarantined with a reason.
    Loading the same pages again changes nothing."""
    store = TableStore(prepare(spark), warehouse)
    update = store.update()
    landed = land_graphql_pages(LandingTables(spark, folder).api_pages)
    judged = update.add(store.write("judged_graphql_nodes", amend.judged_nodes(landed.rows, update.read("fact_pull_requests"))))
    pages = landed.quarantine.select("path", F.lit(None).cast("int").alias("position"), "reason")
    nodes = judged.where("reason is not null").select("path", "position", "reason")
    update.add(store.write("graphql_quarantine", pages.unionByName(nodes)))
    fact = _overwrite(update, "fact_pull_requests", "pr_id", amend.latest_node_values(judged))
    _publish(spark, update)
    return fact


def repair_lost_users(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Fill empty user keys of both facts where the account's id has landed.

    Users that the dimension lacks are added; existing keys never change.
    Returns one row for each fact row that had a login but no key."""
    store = TableStore(prepare(spark), warehouse)
    update, landed = store.update(), LandingTables(spark, folder)
    keys = {"fact_pull_requests": ("pr_id", "author_login", "author_key"), "fact_reviews": ("review_id", "reviewer_login", "reviewer_key")}
    facts = {name: (update.read(name), *columns) for name, columns in keys.items()}
    lost = update.add(store.write("lost_users", amend.lost_users(facts, landed.pr_records, landed.review_records)))
    users = update.read("dim_users")
    found = lost.where("user_id is not null")
    users = update.add(store.write("dim_users", users.unionByName(amend.missing_users(found, users, landed.accounts))))
    keyed = found.join(users.select("user_id", "user_key"), "user_id")
    for name, (record, _, user_key) in keys.items():
        own = keyed.where(F.col("table_name") == name)
        _overwrite(update, name, record, own.select(F.col("record_id").alias(record), "date_key", F.col("user_key").alias(user_key)))
    _publish(spark, update)
    return lost.select("table_name", "record_id", "login", "user_id")


def graphql_pr_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full load into a fresh warehouse, then the landed GraphQL pages."""
    root = new_run_dir(spark, "warehouse")
    full_load_job(spark, folder, root)
    return load_graphql_prs(spark, folder, root).select("pr_id", "repo_full_name", "pr_number", *amend.GRAPHQL_VALUES)


def repair_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Full load into a fresh warehouse, then the repair of its empty user keys."""
    root = new_run_dir(spark, "warehouse")
    full_load_job(spark, folder, root)
    return repair_lost_users(spark, folder, root)
