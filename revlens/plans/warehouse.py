"""Batch jobs that persist the warehouse: staging, dimensions, facts, the
full load and the reports that read what it wrote.

Every job writes below a warehouse folder given by the caller (the
``*_job`` functions) or, for the ``(spark, folder)`` entry points, a fresh
folder below the session's shared root.  Written tables are read back before
later steps use them, which cuts the lineage at each table and lets a lost
executor cost one stage rather than the whole load.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import quality, rollup
from revlens.operators.clean import clean_reviews as clean_review_rows
from revlens.operators.dimensions import (
    DIM_REPOSITORY_COLUMNS,
    DIM_USER_COLUMNS,
    build_dim_date,
    build_dim_repositories,
    build_dim_users,
    dropped_user_logins,
    insert_missing_dates,
)
from revlens.operators.facts import (
    FACT_DAILY_COLUMNS,
    FACT_PR_COLUMNS,
    FACT_REVIEW_COLUMNS,
    LoadResult,
    load_fact_daily_metrics,
    load_fact_pull_requests,
    load_fact_reviews,
)
from revlens.operators.views import vw_daily_metrics, vw_pull_requests, vw_reviews
from revlens.plans.workspace import Workspace
from revlens.schemas import PUBLISH_KEYS, TABLE_KEYS, WAREHOUSE_SCHEMAS
from revlens.session import new_run_dir
from revlens.sources.staging import (
    STAGED_PR_COLUMNS,
    STAGED_REVIEW_COLUMNS,
    run_part,
    latest_pull_requests,
    latest_reviews,
    staged_pull_requests,
    staged_reviews,
)
from revlens.sources.store import TableStore, Version, month_part

WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)
CLEARED_TABLES = ["dim_repositories", "dim_users", "fact_pull_requests", "fact_reviews",
                  "fact_daily_repo_metrics"]


class PublishError(RuntimeError):
    """Raised when a built table breaks a key before it is published."""


def quarantine_rows(result: LoadResult, table: str, key: str) -> DataFrame:
    """Rejected and skipped rows of a fact load as quarantine records."""
    def part(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(kind).alias("kind"),
            F.col(key).cast("string").alias("record_key"),
            "reason",
            F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("record"),
        )
    return part(result.rejected, "rejected").unionByName(part(result.skipped, "skipped"))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Create or replace the three denormalised views as temp views."""
    vw_pull_requests(tables["fact_pull_requests"], tables["dim_repositories"], tables["dim_users"],
                     tables["dim_date"]).createOrReplaceTempView("vw_pull_requests")
    vw_reviews(tables["fact_reviews"], tables["fact_pull_requests"], tables["dim_repositories"],
               tables["dim_users"], tables["dim_date"]).createOrReplaceTempView("vw_reviews")
    vw_daily_metrics(tables["fact_daily_repo_metrics"], tables["dim_repositories"],
                     tables["dim_date"]).createOrReplaceTempView("vw_daily_metrics")


@dataclass
class FullLoad:
    """What a full load wrote: the six published tables, the quarantine and
    the per-table summary."""

    tables: dict[str, DataFrame]
    clean_prs: DataFrame
    clean_reviews: DataFrame
    quarantine: DataFrame
    dropped_users: DataFrame
    summary: DataFrame
    checks: DataFrame
    published: bool
    row_counts: dict[str, int]


def counts_frame(spark: SparkSession, counts: dict[str, int], name: str, value: str) -> DataFrame:
    """Counts that were taken while the tables were written, as a table."""
    return spark.createDataFrame(list(counts.items()), f"{name} string, {value} long")


def table_checks(tables: dict[str, DataFrame], counts: dict[str, int], unique: dict[str, list[list[str]]]) -> DataFrame:
    """Per built table: rows, broken column rules, repeated keys and references
    without a match.  A table that was not built counts as empty."""
    spark = next(iter(tables.values())).sparkSession
    built = {n: tables[n] if n in tables else spark.createDataFrame([], ddl) for n, ddl in WAREHOUSE_SCHEMAS.items()}
    prs, reviews, daily = built["fact_pull_requests"], built["fact_reviews"], built["fact_daily_repo_metrics"]
    none = lambda name: F.lit(0).cast("long").alias(name)
    one = F.count(F.lit(1))
    parts = [counts_frame(spark, {n: counts[n] for n in tables}, "table_name", "row_count").select("*", none("row_violations"), none("duplicate_keys"), none("missing_references"))]
    rules = quality.check_row_constraints(prs, reviews, daily, built["dim_repositories"], built["dim_users"])
    parts.append(rules.groupBy("table_name").agg(one.alias("n")).select("table_name", none("row_count"), F.col("n").alias("row_violations"), none("duplicate_keys"), none("missing_references")))
    keys = quality.check_unique_keys(tables, {k: unique[k] for k in tables})
    parts.append(keys.groupBy("table_name").agg(one.alias("n")).select("table_name", none("row_count"), none("row_violations"), F.col("n").alias("duplicate_keys"), none("missing_references")))
    if len(tables) == len(WAREHOUSE_SCHEMAS):
        refs = quality.check_foreign_keys(prs, reviews, daily, built["dim_repositories"], built["dim_users"], built["dim_date"], prs)
        parts.append(refs.groupBy("table_name").agg(one.alias("n")).select("table_name", none("row_count"), none("row_violations"), none("duplicate_keys"), F.col("n").alias("missing_references")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    sums = [F.sum(c).alias(c) for c in ("row_count", "row_violations", "duplicate_keys", "missing_references")]
    return stacked.groupBy("table_name").agg(*sums)


# What each warehouse table is built from.
DEPENDS_ON = {
    "dim_date": set(),
    "dim_repositories": set(),
    "dim_users": set(),
    "fact_pull_requests": {"dim_repositories", "dim_users"},
    "fact_reviews": {"dim_users", "fact_pull_requests"},
    "fact_daily_repo_metrics": {"dim_repositories"},
}


def _with_dependencies(names) -> set[str]:
    wanted = set(names)
    while True:
        more = set().union(*(DEPENDS_ON[n] for n in wanted)) - wanted
        if not more:
            return wanted
        wanted |= more


def full_load_job(spark: SparkSession, folder: str, warehouse: str, loaded_at: str | None = None,
                  strict_keys: bool = True, only: list[str] | None = None, strict: bool = False,
                  on_fault: str = "raise") -> FullLoad:
    """Rebuild the warehouse from all landed PR and review records.

    Creates missing tables, keeps the calendar (adding missing days), empties
    the facts and the repository and user dimensions, rebuilds them over all
    input rows at once, quarantines rejected and skipped rows, checks column
    rules, keys and references of the new tables and only then publishes them.
    With ``strict`` a violation among the clean records stops the publishing
    too.  A fault raises, or leaves the former tables current if ``on_fault``
    is ``"keep"``.  ``only`` limits the rebuild to some tables and what they
    are built from.
    """
    wanted = _with_dependencies(only or WAREHOUSE_TABLES)
    store = TableStore(spark, warehouse)
    ws = Workspace(spark, folder, loaded_at=loaded_at)
    t = ws.tables

    # All that the run writes; nothing of it is visible before the one publish at the end.
    written: dict[str, Version] = {}
    tables: dict[str, DataFrame] = {}

    def aside(name: str, df: DataFrame) -> DataFrame:
        written[name] = store.write(name, df)
        return store.read_version(written[name])

    def stage(name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        if name.startswith("fact_"):
            written[name] = store.write_parts(name, df, month_part(), sort_by)
        else:
            written[name] = store.write(name, df)
        tables[name] = store.read_version(written[name])
        return tables[name]

    for name, ddl in WAREHOUSE_SCHEMAS.items():
        if name not in wanted and not store.exists(name):
            aside(name, spark.createDataFrame([], ddl))
    if "dim_date" in wanted:
        stage("dim_date", insert_missing_dates(store.read("dim_date"), build_dim_date(spark)))
    needs_prs = {"fact_pull_requests", "fact_reviews", "fact_daily_repo_metrics"} & wanted
    clean_prs = aside("clean_pull_requests", ws.clean_prs) if needs_prs else None
    clean_reviews = aside("clean_reviews", clean_review_rows(ws.review_feed, clean_prs, at_once=True)) if "fact_reviews" in wanted else None
    # Cleared tables are rebuilt with no previous rows.
    if "dim_repositories" in wanted:
        stage("dim_repositories", build_dim_repositories(t.pr_records, t.repo_metadata, None, loaded_at))
    if "dim_users" in wanted:
        stage("dim_users", build_dim_users(t.pr_records, t.review_records, t.accounts, None, loaded_at))
    quarantines = []

    def load_fact(name: str, load, rows: DataFrame, *dims: str, key: str, sort_by: list[str]) -> None:
        loaded = load(rows, *[tables[d] for d in dims], keep=lambda df: aside(f"judged_{name}", df))
        stage(name, loaded.table, sort_by)
        quarantines.append(quarantine_rows(loaded, name, key))

    if "fact_pull_requests" in wanted:
        load_fact("fact_pull_requests", load_fact_pull_requests, clean_prs, "dim_repositories", "dim_users", key="pr_id", sort_by=["repo_key", "date_key"])
    if "fact_reviews" in wanted:
        load_fact("fact_reviews", load_fact_reviews, clean_reviews, "fact_pull_requests", "dim_users", key="review_id", sort_by=["date_key"])
    if "fact_daily_repo_metrics" in wanted:
        load_fact("fact_daily_repo_metrics", load_fact_daily_metrics, clean_prs, "dim_repositories", key="repo_full_name", sort_by=["repo_key", "date_key"])

    quarantine = aside("quarantine", reduce(DataFrame.unionByName, quarantines)) if quarantines else None
    dropped = dropped_user_logins(t.pr_records, t.review_records)

    counts = {name: version.rows for name, version in written.items()}
    checks = table_checks(tables, counts, TABLE_KEYS if on_fault == "keep" else PUBLISH_KEYS)
    failed = checks.where("row_violations + duplicate_keys + missing_references > 0") if strict_keys else checks.limit(0)
    faults = failed.select("table_name").collect()
    if strict and clean_prs is not None and clean_reviews is not None:
        found = quality.validate_clean_prs(clean_prs).limit(1).collect() + quality.validate_clean_reviews(clean_reviews).limit(1).collect()
        faults += found
    published = not faults
    if not published and on_fault == "raise":
        raise PublishError(f"built tables break their constraints; nothing was published: {faults[:6]}")
    if published:
        store.publish(*written.values())
        if set(WAREHOUSE_TABLES) <= set(tables):
            register_views(spark, tables)

    summary = _summary(spark, {n: counts[n] for n in tables}, quarantine, dropped if "dim_users" in tables else None)
    return FullLoad(tables, clean_prs, clean_reviews, quarantine, dropped, summary, checks, published, counts)


def _summary(spark: SparkSession, counts: dict[str, int], quarantine: DataFrame | None, dropped: DataFrame | None) -> DataFrame:
    """One row per built table: rows written and rows rejected or skipped
    (for the user dimension, the logins dropped for a null id)."""
    none, n = F.lit(0).cast("long"), F.count(F.lit(1))
    parts = [counts_frame(spark, counts, "table_name", "rows_written").withColumn("rows_rejected", none)]
    if quarantine is not None:
        parts.append(quarantine.groupBy("table_name").agg(none.alias("rows_written"), n.alias("rows_rejected")))
    if dropped is not None:
        parts.append(dropped.agg(n.alias("rows_rejected")).select(F.lit("dim_users").alias("table_name"), none.alias("rows_written"), "rows_rejected"))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.where(F.col("table_name").isin(*counts)).groupBy("table_name").agg(F.sum("rows_written").alias("rows_written"), F.sum("rows_rejected").alias("rows_rejected"))


def _stage(store: TableStore, name: str, landed: DataFrame, as_staged: Callable[[DataFrame], DataFrame], key: list[str], *aside: Version) -> DataFrame:
    """Bring a staging table up to date with the latest landing of each key; ``as_staged`` gives their staged columns.

    The table is kept in parts by run.  Only runs that lose or gain a row are
    written; landings that are staged already change nothing."""
    staged = store.read(name)
    if staged is None:
        version = store.write_parts(name, landed, run_part("run_id"), ["seq"], finish=as_staged)
    else:
        rows = as_staged(landed)
        own = F.struct(*key).alias("own")  # null ids are equal too
        known = staged.select(own, F.col("_seq").alias("known"))
        later = F.col("known").isNull() | (F.col("_seq") > F.col("known"))
        fresh = store.read_version(store.write(f"{name}_fresh", rows.withColumn("own", own).join(known, "own", "left").where(later).drop("own", "known")))
        renewed = fresh.select(own)
        outdated = staged.withColumn("own", own).join(renewed, "own", "left_semi")
        runs = [r[0] for r in fresh.select(run_part()).union(outdated.select(run_part())).distinct().collect()]
        kept = store.read(name, parts=runs).withColumn("own", own).join(renewed, "own", "left_anti").drop("own")
        version = store.write_parts(name, kept.unionByName(fresh), run_part(), ["_seq"], replaces=runs)
    store.publish(version, *aside)
    return store.read(name)


def stage_prs_job(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Upsert landed PR records into the staging table (latest landing per key)."""
    ws = Workspace(spark, folder)
    landed = latest_pull_requests(ws.tables.pr_records, ws.tables.pr_details)
    return _stage(TableStore(spark, warehouse), "raw_pull_requests", landed, staged_pull_requests, ["pr_id", "repo_id"])


def stage_reviews_job(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Upsert landed reviews into the staging table, quarantining reviews of
    unknown PRs."""
    store = TableStore(spark, warehouse)
    ws = Workspace(spark, folder)
    known, quarantined = latest_reviews(ws.tables.review_records, ws.tables.pr_records)
    return _stage(store, "raw_reviews", known, staged_reviews, ["review_id"], store.write("raw_reviews_quarantine", quarantined))


# ---- (spark, folder) entry points ----


def clean_pull_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean PRs, stored as a table; returns the stored table."""
    store = TableStore(spark, new_run_dir(spark, "clean"))
    return store.write_published("clean_pull_requests", Workspace(spark, folder).clean_prs)


def clean_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews, stored as a table; returns the stored table."""
    store = TableStore(spark, new_run_dir(spark, "clean"))
    return store.write_published("clean_reviews", Workspace(spark, folder).clean_reviews)


def gated_full_load(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Full load behind its checks; one row of counts per table and whether all were published."""
    load = full_load_job(spark, folder, new_run_dir(spark, "warehouse"), strict=strict, on_fault="keep")
    return load.checks.withColumn("published", F.lit(load.published))


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full load into a fresh warehouse; one summary row per table."""
    return full_load_job(spark, folder, new_run_dir(spark, "warehouse")).summary


def build_dim_repositories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the repository dimension."""
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    t = Workspace(spark, folder).tables
    dim = build_dim_repositories(t.pr_records, t.repo_metadata, store.read("dim_repositories"))
    return store.write_published("dim_repositories", dim).select(*DIM_REPOSITORY_COLUMNS)


def build_dim_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the user dimension."""
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    t = Workspace(spark, folder).tables
    dim = build_dim_users(t.pr_records, t.review_records, t.accounts, store.read("dim_users"))
    return store.write_published("dim_users", dim).select(*DIM_USER_COLUMNS)


def load_fact_pull_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimensions and load the PR fact into a fresh warehouse."""
    load = full_load_job(spark, folder, new_run_dir(spark, "warehouse"), only=["fact_pull_requests"])
    return load.tables["fact_pull_requests"].select(*FACT_PR_COLUMNS)


def load_fact_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the review fact (with its dimensions and PR fact) into a fresh warehouse."""
    load = full_load_job(spark, folder, new_run_dir(spark, "warehouse"), only=["fact_reviews"])
    return load.tables["fact_reviews"].select(*FACT_REVIEW_COLUMNS)


def load_fact_daily_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily repository metrics fact into a fresh warehouse."""
    load = full_load_job(spark, folder, new_run_dir(spark, "warehouse"), only=["fact_daily_repo_metrics"])
    return load.tables["fact_daily_repo_metrics"].select(*FACT_DAILY_COLUMNS)


def kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts into a fresh warehouse and store the dashboard table beside them."""
    root = new_run_dir(spark, "warehouse")
    tables = full_load_job(spark, folder, root, only=["fact_reviews"]).tables
    rows = rollup.kpi_rollup(tables["fact_pull_requests"], tables["fact_reviews"], tables["dim_repositories"])
    return TableStore(spark, root).write_published("kpi_rollup", rows)


def stage_raw_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Stage landed PR records with payload, run id and derived repository id."""
    return stage_prs_job(spark, folder, new_run_dir(spark, "warehouse")).select(*STAGED_PR_COLUMNS)


def stage_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stage landed reviews with payload, run id and their PR and repository ids."""
    return stage_reviews_job(spark, folder, new_run_dir(spark, "warehouse")).select(*STAGED_REVIEW_COLUMNS)


def _full_load_with_staging(spark: SparkSession, folder: str) -> TableStore:
    """A fresh warehouse with all eight tables."""
    root = new_run_dir(spark, "warehouse")
    full_load_job(spark, folder, root)
    stage_prs_job(spark, folder, root)
    stage_reviews_job(spark, folder, root)
    return TableStore(spark, root)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the eight warehouse and staging tables after a full load."""
    store = _full_load_with_staging(spark, folder)
    return counts_frame(spark, {name: store.count(name) for name in TABLE_KEYS}, "table_name", "row_count")


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate key values of the staging, dimension and fact tables."""
    store = _full_load_with_staging(spark, folder)
    return quality.check_unique_keys({name: store.read(name) for name in TABLE_KEYS}, TABLE_KEYS)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The counts a full load produces, one row per metric.

    Written tables were counted while they were written; only the flag of
    reviewed PRs and the reasons of the quarantine are read for it."""
    load = full_load_job(spark, folder, new_run_dir(spark, "warehouse"))
    landed = Workspace(spark, folder).tables
    aside = {(r["table_name"], r["kind"]): r["count"] for r in load.quarantine.groupBy("table_name", "kind").count().collect()}
    prs, reviews, written = landed.pr_records.count(), landed.review_records.count(), load.row_counts
    both = lambda table: aside.get((table, "rejected"), 0) + aside.get((table, "skipped"), 0)
    return counts_frame(spark, {
        "raw_pr_rows": prs,
        "pr_duplicates_dropped": prs - written["clean_pull_requests"],
        "prs_flagged_reviewed": load.clean_prs.where("is_reviewed").count(),
        "raw_review_rows": reviews,
        "review_duplicates_dropped": reviews - written["clean_reviews"],
        "prs_loaded": written["fact_pull_requests"],
        "prs_rejected": both("fact_pull_requests"),
        "reviews_loaded": written["fact_reviews"],
        "reviews_skipped": aside.get(("fact_reviews", "skipped"), 0),
        "reviews_rejected": aside.get(("fact_reviews", "rejected"), 0),
        "daily_rows_loaded": written["fact_daily_repo_metrics"],
        "daily_rows_rejected": both("fact_daily_repo_metrics"),
    }, "metric", "value")
