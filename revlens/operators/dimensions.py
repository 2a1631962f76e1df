"""Building the calendar, repository and user dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import calendar_columns, date_key, repo_full_name, split_repo_name, synthetic_repo_id
from revlens.functions.calendar import CALENDAR_END, CALENDAR_START
from revlens.operators.keep import keep_first
from revlens.operators.upsert import assign_keys, upsert

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "quarter", "month", "month_name", "week_of_year",
    "day_of_week", "day_name", "is_weekend",
]

DIM_REPOSITORY_COLUMNS = [
    "repo_key", "repo_id", "repo_name", "org_name", "full_name", "default_branch", "language",
    "is_private", "created_at", "updated_at",
]

DIM_USER_COLUMNS = ["user_key", "user_id", "login", "display_name", "avatar_url", "user_type"]


def build_dim_date(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END, pad_names: bool = True
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (4,018 rows for the
    default 2020-2030 calendar)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        *calendar_columns("full_date", pad_names=pad_names),
    )


def insert_missing_dates(existing: DataFrame | None, calendar: DataFrame) -> DataFrame:
    """Add calendar days absent from ``existing``; present days stay as they are."""
    if existing is None:
        return calendar
    missing = calendar.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.unionByName(missing)


def repository_candidates(pr_records: DataFrame, repo_metadata: DataFrame) -> DataFrame:
    """One row per distinct ``owner/repo`` of the PR records, enriched with the
    metadata row of exactly that full name.  Without metadata the id is derived
    from the name, the branch is ``main`` and the repository is public."""
    names = pr_records.select(repo_full_name("owner", "repo").alias("full_name"))
    return repositories_from_names(names, repo_metadata)


def repositories_from_names(full_names: DataFrame, repo_metadata: DataFrame) -> DataFrame:
    """Repository rows for the distinct ``full_name`` values given."""
    names = full_names.select("full_name").where(F.col("full_name").isNotNull()).distinct()
    meta = repo_metadata.select(
        "full_name",
        F.col("id").alias("meta_id"),
        F.col("default_branch").alias("meta_branch"),
        F.col("language").alias("meta_language"),
        F.col("private").alias("meta_private"),
        F.col("created_at").alias("meta_created_at"),
        F.col("updated_at").alias("meta_updated_at"),
    )
    org, repo = split_repo_name("full_name")
    return names.join(meta, "full_name", "left").select(
        F.coalesce(F.col("meta_id"), synthetic_repo_id("full_name")).alias("repo_id"),
        repo.alias("repo_name"),
        org.alias("org_name"),
        "full_name",
        F.coalesce(F.col("meta_branch"), F.lit("main")).alias("default_branch"),
        F.col("meta_language").alias("language"),
        F.coalesce(F.col("meta_private"), F.lit(False)).alias("is_private"),
        F.col("meta_created_at").alias("created_at"),
        F.col("meta_updated_at").alias("updated_at"),
    )


def build_dim_repositories(
    pr_records: DataFrame,
    repo_metadata: DataFrame,
    existing: DataFrame | None = None,
    loaded_at=None,
) -> DataFrame:
    """Upsert the repository dimension by full name.

    Existing repositories keep their ``repo_key``; the id, names, branch,
    privacy, times and ``loaded_at`` are overwritten and a null language keeps
    the stored one.  Returns the whole dimension with ``loaded_at``.
    """
    loaded = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    source = repository_candidates(pr_records, repo_metadata).withColumn("loaded_at", loaded)
    merged = upsert(existing, source, ["full_name"], "repo_key", keep_if_null=["language"])
    return merged.select(*DIM_REPOSITORY_COLUMNS, "loaded_at")


def user_landings(pr_records: DataFrame, review_records: DataFrame) -> DataFrame:
    """Every landed login with its id; authors (rank 0) stand before reviewers."""
    authors = pr_records.select(
        F.col("user.login").alias("login"), F.col("user.id").alias("user_id"),
        F.lit(0).alias("source_rank"), F.col("seq").alias("_seq"),
    )
    reviewers = review_records.select(
        F.col("user.login").alias("login"), F.col("user.id").alias("user_id"),
        F.lit(1).alias("source_rank"), F.col("seq").alias("_seq"),
    )
    return authors.unionByName(reviewers).where(F.col("login").isNotNull())


def user_candidates(pr_records: DataFrame, review_records: DataFrame) -> DataFrame:
    """Authors, then reviewers, in landing order; one row per login (exact).

    An author record beats a reviewer record and the first record of a login
    decides its id, even when that id is null.
    """
    return keep_first(user_landings(pr_records, review_records), ["login"], [F.col("source_rank"), F.col("_seq")])


def users_by_id(candidates: DataFrame) -> DataFrame:
    """Drop logins whose first record has no id; when two logins share an id
    the later one (in author-then-reviewer landing order) wins."""
    with_id = candidates.where(F.col("user_id").isNotNull())
    return keep_first(with_id, ["user_id"], [F.col("source_rank").desc(), F.col("_seq").desc()])


def described_users(users: DataFrame, accounts: DataFrame, now: Column) -> DataFrame:
    """Users with the type, name and avatar of their account."""
    acc = accounts.select(
        "login", F.col("type").alias("acc_type"), F.col("name").alias("acc_name"),
        F.col("avatar_url").alias("acc_avatar"),
    )
    return users.join(acc, "login", "left").select(
        "user_id",
        "login",
        F.col("acc_name").alias("display_name"),
        F.col("acc_avatar").alias("avatar_url"),
        F.coalesce(F.col("acc_type"), F.lit("User")).alias("user_type"),
        now.alias("first_seen_at"),
        now.alias("updated_at"),
    )


def build_dim_users(
    pr_records: DataFrame,
    review_records: DataFrame,
    accounts: DataFrame,
    existing: DataFrame | None = None,
    loaded_at=None,
) -> DataFrame:
    """Upsert the user dimension by user id, typed from account records.

    ``login``, ``user_type`` and ``updated_at`` are overwritten, a null
    display name or avatar keeps the stored one, and ``first_seen_at`` is set
    on insert only.  Returns the whole dimension with both audit times.
    """
    now = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    source = described_users(users_by_id(user_candidates(pr_records, review_records)), accounts, now)
    if existing is not None:
        taken = source.select("login", F.col("user_id").alias("__owner"))
        stale = F.col("__owner").isNotNull() & (F.col("__owner") != F.col("user_id"))
        existing = existing.join(taken, "login", "left").withColumn("login", F.when(~F.coalesce(stale, F.lit(False)), F.col("login"))).select(*existing.columns)
    merged = upsert(
        existing, source, ["user_id"], "user_key",
        insert_only=["first_seen_at"], keep_if_null=["display_name", "avatar_url"],
    )
    return merged.select(*DIM_USER_COLUMNS, "first_seen_at", "updated_at")


def given_logins(authors: DataFrame, reviewers: DataFrame, order: list[str]) -> DataFrame:
    """The login that each landing run (``run_id``) gives each user id.

    Authors come before reviewers, each in ``order``.  The first record of a
    login in a run decides its id; of two logins with one id the later wins."""
    place = F.struct(*order)
    both = authors.select("run_id", "login", "user_id", F.lit(0).alias("rank"), place.alias("place")).unionByName(
        reviewers.select("run_id", "login", "user_id", F.lit(1).alias("rank"), place.alias("place")))
    first = keep_first(both.where(F.col("login").isNotNull()), ["run_id", "login"], [F.col("rank"), F.col("place")])
    last = keep_first(first.where(F.col("user_id").isNotNull()), ["run_id", "user_id"], [F.col("rank").desc(), F.col("place").desc()])
    return last.select("run_id", "user_id", "login")


def apply_logins(dim_users: DataFrame, given: DataFrame, accounts: DataFrame) -> DataFrame:
    """The user dimension after runs, in order, have given ids their logins.

    New ids get keys, known ids keep theirs and may change login.  A login
    belongs to one id: any other that had it keeps its row with a null login.
    An id with a new login takes that account's type, name and avatar; a null
    name or avatar keeps the former value.

    All runs are applied at once: who held a login last follows from the order
    of its runs, and whether an id's login was new from the runs before."""
    order = F.asc_nulls_first("run_id")
    by_id, by_login = Window.partitionBy("user_id").orderBy(order), Window.partitionBy("login").orderBy(order)
    stored = dim_users.select("user_id", F.col("login").alias("stored_login"))
    gifts = given.withColumns({
        "place": F.row_number().over(by_id), "former_login": F.lag("login").over(by_id),
        "former_holder": F.lag("user_id").over(by_login), "next_holder": F.lead("user_id").over(by_login),
    }).join(stored, "user_id", "left")
    first = F.col("place") == 1
    held = F.when(first, F.col("stored_login")).otherwise(F.col("former_login")).eqNullSafe(F.col("login"))
    # It still held the login if nobody else was given it in between.
    still = F.when(first, F.col("former_holder").isNull()).otherwise(F.col("former_holder") == F.col("user_id"))
    acc = accounts.select("login", F.coalesce("type", F.lit("User")).alias("a_type"), F.col("name").alias("a_name"), F.col("avatar_url").alias("a_avatar"))
    gifts = gifts.withColumn("new", ~(held & F.coalesce(still, F.lit(False)))).join(acc, "login", "left")

    def last(value: str, when: Column) -> Column:
        return F.max_by(F.when(when, F.col(value)), F.when(when, F.col("place")))

    source = gifts.groupBy("user_id").agg(
        F.max_by(F.struct(F.when(F.col("next_holder").isNull(), F.col("login")).alias("login")), "place").getField("login").alias("g_login"),
        F.max("new").alias("moved"), last("a_type", F.col("new")).alias("a_type"),
        last("a_name", F.col("new") & F.col("a_name").isNotNull()).alias("a_name"), last("a_avatar", F.col("new") & F.col("a_avatar").isNotNull()).alias("a_avatar"))
    taken = given.select("login").distinct().withColumn("taken", F.lit(True))
    known = dim_users.join(taken, "login", "left").join(source, "user_id", "left")
    moved = F.coalesce("moved", F.lit(False))
    kept = known.select(
        "user_key", "user_id",
        F.when(F.col("moved").isNotNull(), F.col("g_login")).when(F.col("taken").isNull(), F.col("login")).alias("login"),
        F.when(moved, F.coalesce("a_name", "display_name")).otherwise(F.col("display_name")).alias("display_name"),
        F.when(moved, F.coalesce("a_avatar", "avatar_url")).otherwise(F.col("avatar_url")).alias("avatar_url"),
        F.when(moved, F.coalesce("a_type", F.lit("User"))).otherwise(F.col("user_type")).alias("user_type"),
        "first_seen_at", F.when(moved, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    fresh = source.join(dim_users.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.col("g_login").alias("login"), F.col("a_name").alias("display_name"), F.col("a_avatar").alias("avatar_url"),
        F.coalesce("a_type", F.lit("User")).alias("user_type"), F.current_timestamp().alias("first_seen_at"), F.current_timestamp().alias("updated_at"))
    return kept.unionByName(assign_keys(fresh, ["user_id"], "user_key", dim_users.select("user_key"))).select(*dim_users.columns)


def dropped_user_logins(pr_records: DataFrame, review_records: DataFrame) -> DataFrame:
    """Logins left out of the user dimension because their first record has
    no user id."""
    return user_candidates(pr_records, review_records).where(F.col("user_id").isNull())
