"""Incremental daily load: newly landed API pages upserted into an existing
warehouse, as a restartable stream.

The landed pages are read with ``readStream`` and a declared schema.  Each
micro-batch

1. parses PR and review pages (unreadable pages are quarantined),
2. adds the parsed landings to the landing history,
3. recomputes only what the batch touched, from the whole history:
   the PRs it landed (values of the latest run's first landing, insert-only
   values kept), the review flags of PRs that received reviews, and the
   daily metrics of the (repository, day) pairs of touched PRs,
4. replaces, in each fact, the months it touched (facts are stored by month
   of their insert-only day key), so a batch rewrites a few months, never a
   whole fact,
5. publishes all tables in one step.

A batch that dies at any point has published nothing, and its repetition
starts from the same tables; so no review is lost because its PR seemed known.
Because every value is derived from the full history ordered by run, the
result does not depend on how runs are split into batches, and replaying a
run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import date_key, date_key_in_calendar, hours_between, parse_api_time
from revlens.operators.dimensions import apply_logins, given_logins, repositories_from_names
from revlens.operators.facts import (
    FACT_DAILY_COLUMNS,
    STORED_PR_COLUMNS,
    STORED_REVIEW_COLUMNS,
    PR_INSERT_ONLY,
    REVIEW_STATES,
    daily_groups,
    daily_metric_key,
    reasons,
    stored_from_hours,
)
from revlens.operators.feeds import latest_details
from revlens.operators.keep import keep_first, stored_keys
from revlens.operators.replay import fact_values
from revlens.operators.upsert import upsert
from revlens.plans.warehouse import full_load_job
from revlens.plans.workspace import Workspace
from revlens.schemas import API_PAGE_SCHEMA
from revlens.session import ensure_checkpoint_dir, new_run_dir, prepare
from revlens.sources.pages import land_pr_pages, land_review_pages
from revlens.sources.store import TableStore, month_part
from revlens.sources.tables import stream_table

INCREMENTAL_PR_COLUMNS = [
    "pr_id", "repo_full_name", "pr_number", "title", "state", "created_at", "merged_at",
    "closed_at", "lines_added", "lines_deleted", "files_changed", "cycle_time_hours", "is_reviewed",
]
USER_COLUMNS = ["user_key", "user_id", "login", "display_name", "avatar_url", "user_type"]
PAGE_ORDER = ["fetched_at", "path", "position"]
PR_KEY = ["repo_full_name", "pr_number"]


def _order_of_page_landing() -> F.Column:
    """Order of page landings: run, then fetch time, path and position."""
    return F.struct(F.lit(1).alias("src"), F.lit(None).cast("long").alias("seq"), "run_id",
                    "fetched_at", "path", "position")


def _order_of_record(seq: str) -> F.Column:
    """Landed records come before any page, in their own arrival order."""
    return F.struct(F.lit(0).alias("src"), F.col(seq).alias("seq"), F.lit(None).cast("string").alias("run_id"),
                    F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("path"),
                    F.lit(None).cast("int").alias("position"))


class IncrementalLoader:
    """Applies micro-batches of landed pages to the warehouse at ``warehouse``.

    A batch reads the tables as they stand, writes its changes aside and publishes
    all of them in one step, together with its number in ``stream``.  If it is
    interrupted, the repeated batch starts from the same tables; if it was
    published already, the repeated batch does nothing."""

    def __init__(self, spark: SparkSession, folder: str, warehouse: str, stream: str = "pages"):
        self.spark = spark
        self.ws = Workspace(spark, folder)
        self.store = TableStore(spark, warehouse)
        self.stream = stream

    def _write(self, name: str, rows: DataFrame, months: DataFrame, sort_by: list[str]) -> None:
        """Replace the touched months of a fact by the given rows, which may leave a month empty."""
        touched = [str(r[0]) for r in months.collect()]
        self.changes.add(self.store.write_parts(name, rows, month_part(), sort_by, replaces=touched))

    def _append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add the batch's rows to a history table; returns these rows."""
        version = self.store.write_parts(name, rows.withColumn("batch", F.lit(self.batch)), F.lit(str(self.batch)), append=True)
        self.changes.add(version)
        return self.store.read_version(version)

    def _months(self, name: str, months: DataFrame) -> DataFrame:
        """The rows of a fact in the given months; only those are read."""
        return self.changes.read(name, parts=[str(r[0]) for r in months.collect()])

    # ---- one micro-batch ----

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        prepare(self.spark)
        self.changes, self.batch = self.store.update(), batch_id
        if self.changes.applied(self.stream) >= batch_id:
            return
        pulls = land_pr_pages(pages)
        reviews = land_review_pages(pages)
        quarantine = pulls.quarantine.withColumn("kind", F.lit("pulls")).unionByName(
            reviews.quarantine.withColumn("kind", F.lit("reviews"))
        )
        self._append("unreadable_pages", quarantine)
        new_pulls = self._append("landed_pulls", pulls.rows)
        new_reviews = self._append("landed_reviews", reviews.rows)
        # Of a page that landed again, the latest rows count.
        all_pulls, all_reviews = (keep_first(self.changes.read(n), ["path", "position"], [F.desc("batch")]) for n in ("landed_pulls", "landed_reviews"))

        repos = self._update_repositories(new_pulls)
        users = self._update_users(new_pulls, new_reviews)
        before = self.changes.read("fact_pull_requests")
        self._update_prs(before, new_pulls, all_pulls, all_reviews, new_reviews, repos, users)
        rejected = fact_values(new_pulls).where(F.col("reject_reason").isNotNull())
        self._append("rejected_pulls", rejected.select("path", "position", "pr_id", F.col("reject_reason").alias("reason")))
        fact_prs = self.changes.read("fact_pull_requests")

        # Reviews may have landed before their PR: a PR new to the fact brings them in.
        arrived = fact_prs.join(before.select("pr_id"), "pr_id", "left_anti").select("repo_full_name", F.col("pr_number").cast("long").alias("pr_number"))
        touched = new_reviews.select(*PR_KEY).unionByName(arrived).where(F.col("pr_number").isNotNull()).distinct()
        judged = self.store.read_version(self.store.write("judged_reviews", self._review_values(touched, all_reviews, fact_prs)))
        self._append("rejected_reviews", judged.where(F.col("reason").isNotNull()).select("path", "position", "review_id", "reason"))
        self._update_reviews(judged.where(F.col("reason").isNull()).drop("reason", "path", "position"), users)
        self._update_daily(new_pulls, all_pulls, repos)
        self.changes.publish(**{self.stream: batch_id})

    @staticmethod
    def _months_of(df: DataFrame) -> DataFrame:
        """Distinct months (``yyyyMM``) of a ``date_key`` column: at most one
        row per calendar month."""
        return df.select((F.col("date_key") / F.lit(100)).cast("int").alias("__month")).where("__month is not null").distinct()

    def _update_repositories(self, new_pulls: DataFrame) -> DataFrame:
        existing = self.changes.read("dim_repositories")
        names = new_pulls.select(F.col("repo_full_name").alias("full_name"))
        fresh = repositories_from_names(names, self.ws.tables.repo_metadata).join(
            existing.select("full_name"), "full_name", "left_anti"
        ).withColumn("loaded_at", F.current_timestamp())
        merged = upsert(existing, fresh, ["full_name"], "repo_key")
        return self.changes.add(self.store.write("dim_repositories", merged))

    def _update_users(self, new_pulls: DataFrame, new_reviews: DataFrame) -> DataFrame:
        """Give the batch's authors and reviewers their keys and logins, run by run."""
        authors = new_pulls.select(F.col("author_login").alias("login"), F.col("author_id").alias("user_id"), "run_id", *PAGE_ORDER)
        reviewers = new_reviews.select(F.col("reviewer_login").alias("login"), F.col("reviewer_id").alias("user_id"), "run_id", *PAGE_ORDER)
        given = given_logins(authors, reviewers, PAGE_ORDER)
        return self.changes.add(self.store.write("dim_users", apply_logins(self.changes.read("dim_users"), given, self.ws.tables.accounts)))

    def _review_keys_among(self, all_reviews: DataFrame, keys: DataFrame) -> DataFrame:
        """Which of ``keys`` (repository, PR number) have any review ever
        landed, in the records or the pages; the scan is cut down to those
        keys before anything is deduplicated."""
        keys = keys.where(F.col("pr_number").isNotNull()).distinct()
        landed = self.ws.review_feed.select(*PR_KEY).unionByName(all_reviews.select(*PR_KEY))
        return landed.join(keys, PR_KEY, "left_semi").distinct()

    def _update_prs(self, facts, new_pulls, all_pulls, all_reviews, new_reviews, repos, users) -> None:
        touched = new_pulls.select("pr_id").distinct()
        landings = fact_values(all_pulls.join(touched, "pr_id", "left_semi"))
        valid = landings.where(F.col("reject_reason").isNull())
        per_run = keep_first(valid, ["pr_id", "run_id"], [F.col("fetched_at"), F.col("path"), F.col("position")])
        first = F.struct("pr_number", "title", F.col("created_ts").alias("created_at"), "date_key", "author_login")
        last = F.struct(
            "repo_full_name", F.col("fact_state").alias("state"), F.col("merged_ts").alias("merged_at"),
            F.col("closed_ts").alias("closed_at"), "cycle_hours", "commits", "comments", "review_comments",
        )
        per_pr = per_run.groupBy("pr_id").agg(F.min_by(first, "run_id").alias("f"), F.max_by(last, "run_id").alias("l"))
        rows = per_pr.select(
            "pr_id",
            F.col("l.repo_full_name").alias("repo_full_name"),
            F.col("f.author_login").alias("author_login"),
            F.col("f.date_key").alias("date_key"),
            F.col("f.pr_number").cast("int").alias("pr_number"),
            F.col("f.title").alias("title"),
            F.col("l.state").alias("state"),
            F.col("f.created_at").alias("created_at"),
            F.col("l.merged_at").alias("merged_at"),
            F.col("l.closed_at").alias("closed_at"),
            F.col("l.commits").try_cast("int").alias("commits_count"),
            F.col("l.comments").try_cast("int").alias("comments_count"),
            F.col("l.review_comments").try_cast("int").alias("review_comments_count"),
            stored_from_hours(F.col("l.cycle_hours")).alias("cycle_time_hours"),
            F.lit(None).cast("string").alias("merge_method"),
        )
        details = latest_details(self.ws.tables.pr_details).select(
            F.concat_ws("/", "owner", "repo").alias("repo_full_name"), F.col("number").cast("long").alias("pr_number"),
            *(F.col(c).try_cast("int").alias(n) for c, n in (("additions", "lines_added"), ("deletions", "lines_deleted"), ("changed_files", "files_changed"))))
        rows = rows.join(details, PR_KEY, "left")
        rows = (
            rows.join(repos.select(F.col("full_name").alias("repo_full_name"), "repo_key"), "repo_full_name")
            .join(users.select(F.col("login").alias("author_login"), F.col("user_key").alias("author_key")),
                  "author_login", "left")
        )
        # Existing PRs keep their insert-only number, so flag by the stored key.
        keyed = rows.join(
            facts.select("pr_id", F.col("repo_full_name").alias("old_repo"), F.col("pr_number").alias("old_number")),
            "pr_id", "left",
        )
        keyed = keyed.withColumn("__key_number", F.coalesce("old_number", "pr_number").cast("long"))
        wanted = keyed.select("repo_full_name", F.col("__key_number").alias("pr_number"))
        review_keys = self._review_keys_among(all_reviews, wanted).withColumn("__has_review", F.lit(True))
        flagged = keyed.join(
            review_keys.withColumnRenamed("pr_number", "__key_number"), ["repo_full_name", "__key_number"], "left"
        ).withColumn("is_reviewed", F.coalesce("__has_review", F.lit(False)))
        source = self.store.read_version(self.store.write("landed_facts", flagged.withColumn("pr_key", F.col("pr_id")).select(*STORED_PR_COLUMNS)))
        # Reviews landed for PRs the batch did not re-land can only set the flag.
        new_keys = (
            new_reviews.select(*PR_KEY).where(F.col("pr_number").isNotNull()).distinct()
            .withColumn("pr_number", F.col("pr_number").cast("int"))
        )
        # Months touched: those of re-landed PRs (their stored day, else the
        # new one) and of PRs whose review flag may flip.
        stored_days = facts.select("pr_id", F.col("date_key").alias("__stored_day"))
        landed_days = source.join(stored_days, "pr_id", "left").select(
            F.coalesce("__stored_day", "date_key").alias("date_key")
        )
        reviewed = stored_keys(facts.join(new_keys, PR_KEY, "left_semi").select(F.col("pr_id").alias("__reviewed_id"), "date_key"))
        months = self._months_of(landed_days.unionByName(reviewed.select("date_key"))).checkpoint()
        # Landed PRs have their flag; the stored ones get it by id, compared as the upsert does, so that they travel once for both.
        stored = self._months("fact_pull_requests", months)
        stored = stored.join(reviewed.select("__reviewed_id"), F.col("pr_id").eqNullSafe(F.col("__reviewed_id")), "left").withColumn(
            "is_reviewed", F.col("is_reviewed") | F.col("__reviewed_id").isNotNull()).drop("__reviewed_id")
        rows = upsert(stored, source, ["pr_id"], insert_only=["pr_key", *PR_INSERT_ONLY])
        self._write("fact_pull_requests", rows.select(*STORED_PR_COLUMNS), months, ["repo_key", "date_key"])

    def _review_values(self, touched: DataFrame, all_reviews: DataFrame, fact_prs: DataFrame) -> DataFrame:
        """Fact values of every review that landed for a touched PR key, from all
        its landings: ``reason`` is set on landings that the fact rejects."""
        columns = ["review_id", *PR_KEY, "reviewer_login", "state", "submitted_at", "body_length"]
        nowhere = [F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("position")]
        landed = self.ws.review_feed.select(*columns, _order_of_record("_seq").alias("ord"), *nowhere).unionByName(
            all_reviews.select(*columns, _order_of_page_landing().alias("ord"), "path", "position"))
        ids = stored_keys(landed.join(stored_keys(touched), PR_KEY, "left_semi").select("review_id").distinct())
        own = landed.join(ids, "review_id", "left_semi").withColumn("ts", parse_api_time("submitted_at"))
        timed = landed.join(stored_keys(own.select(*PR_KEY).distinct()), PR_KEY, "left_semi").withColumn("ts", parse_api_time("submitted_at"))
        marks = timed.where(F.col("ts").isNotNull()).groupBy(*PR_KEY).agg(F.min(F.struct("ts", "ord")).alias("first"))
        # All landed records count as one first run.
        per_run = keep_first(own.withColumn("run", F.coalesce("ord.run_id", F.lit(""))), ["review_id", "run"], [F.col("ord")])
        prs = fact_prs.groupBy("repo_full_name", F.col("pr_number").cast("long").alias("pr_number")).agg(
            F.min(F.struct("pr_id", "pr_key", "created_at")).alias("pr"))
        found = per_run.join(prs, PR_KEY).join(marks, PR_KEY, "left").withColumns({"hours": hours_between("pr.created_at", "ts"), "date_key": date_key("ts")})
        judged = found.withColumn("reason", reasons(
            ("submitted_at_null", F.col("ts").isNull()),
            ("date_outside_calendar", ~date_key_in_calendar("date_key")),
            ("invalid_state", F.coalesce(~F.col("state").isin(*REVIEW_STATES), F.lit(True))),
            ("negative_response_time", F.col("hours") < 0),
        ))
        first = F.struct("pr.pr_id", "pr.pr_key", "reviewer_login", "ts", "date_key", F.coalesce(F.col("ord") == F.col("first.ord"), F.lit(False)).alias("is_first"))
        last = F.struct("state", "hours", "body_length")
        rows = judged.where(F.col("reason").isNull()).groupBy("review_id").agg(F.min_by(first, "ord").alias("f"), F.max_by(last, "ord").alias("l"))
        values = rows.select(
            "review_id", F.col("f.pr_key").alias("pr_key"), F.col("f.pr_id").alias("pr_id"), F.col("f.reviewer_login").alias("reviewer_login"),
            F.col("f.date_key").alias("date_key"), F.col("l.state").alias("review_state"), F.col("f.ts").alias("submitted_at"),
            stored_from_hours(F.col("l.hours")).alias("response_time_hours"), F.when(F.col("l.body_length") > 0, 1).otherwise(0).alias("comments_count"),
            F.col("f.is_first").alias("is_first_review"))
        return values.withColumn("reason", F.lit(None).cast("string")).unionByName(
            judged.where(F.col("reason").isNotNull() & F.col("path").isNotNull()).select("review_id", "reason", "path", "position"), allowMissingColumns=True)

    def _update_reviews(self, values: DataFrame, users: DataFrame) -> None:
        """Rewrite the months of the review fact that hold, or held, the given reviews.

        All values follow from the whole landing history, so they replace the
        stored ones; a reviewer who has lost the login keeps the stored key."""
        existing = self.changes.read("fact_reviews")
        stored = existing.select("review_id", F.col("reviewer_key").alias("__stored_reviewer"), F.col("date_key").alias("__stored_day"))
        keyed = values.join(users.select(F.col("login").alias("reviewer_login"), F.col("user_key").alias("reviewer_key")), "reviewer_login", "left").join(stored, "review_id", "left")
        source = keyed.withColumns({"reviewer_key": F.coalesce("__stored_reviewer", "reviewer_key"), "review_key": F.col("review_id")})
        days = source.select("date_key").unionByName(source.where(F.col("__stored_day").isNotNull()).select(F.col("__stored_day").alias("date_key")))
        months = self._months_of(days).checkpoint()
        rows = upsert(self._months("fact_reviews", months), source.select(*STORED_REVIEW_COLUMNS), ["review_id"], insert_only=["review_key"])
        self._write("fact_reviews", rows.select(*STORED_REVIEW_COLUMNS), months, ["date_key"])

    def _update_daily(self, new_pulls, all_pulls, repos) -> DataFrame:
        records = self.ws.pr_feed.select(
            *PR_KEY, "created_at", "merged_at", "closed_at", "commits", "author_login",
            _order_of_record("_seq").alias("ord"),
        )
        # Within a run the first landing of a PR counts.
        pages = keep_first(all_pulls, [*PR_KEY, "run_id"], [F.col(c) for c in PAGE_ORDER]).select(
            *PR_KEY, "created_at", "merged_at", "closed_at", "commits", "author_login",
            _order_of_page_landing().alias("ord"),
        )
        # Days of every landing of the batch's PRs, also of PRs that the fact rejects.
        landed = records.select(*PR_KEY, "created_at").unionByName(pages.select(*PR_KEY, "created_at"))
        days = landed.join(new_pulls.select(*PR_KEY).distinct(), PR_KEY, "left_semi").select(
            "repo_full_name", date_key(parse_api_time("created_at")).alias("date_key")).where(F.col("date_key").isNotNull()).distinct()
        # Every landing of a PR shares its repository, so cutting the history
        # down to touched repositories keeps each PR's latest landing exact.
        repos_touched = days.select("repo_full_name").distinct()
        history = records.unionByName(pages).join(repos_touched, "repo_full_name", "left_semi")
        latest = keep_first(history, PR_KEY, [F.col("ord").desc()])
        prs = latest.select(
            "repo_full_name",
            date_key(parse_api_time("created_at")).alias("date_key"),
            parse_api_time("merged_at").alias("merged_at"),
            parse_api_time("closed_at").alias("closed_at"),
            F.col("commits").alias("commits_count"),
            "author_login",
        ).join(days, ["repo_full_name", "date_key"], "left_semi")
        groups = daily_groups(prs).join(
            repos.select(F.col("full_name").alias("repo_full_name"), "repo_key"), "repo_full_name"
        ).where(date_key_in_calendar("date_key"))
        rows = groups.select(
            "repo_key", "repo_full_name", "date_key",
            F.col("open_prs").cast("int").alias("open_prs"),
            F.col("merged_prs").cast("int").alias("merged_prs"),
            F.col("total_commits").try_cast("int").alias("total_commits"),
            F.col("active_contributors").cast("int").alias("active_contributors"),
            daily_metric_key().alias("metric_key"),
            F.lit(0).alias("test_file_count"),
            F.lit(0).alias("production_file_count"),
            F.lit(None).cast("decimal(6,4)").alias("test_coverage_ratio"),
        )
        test_columns = ["test_file_count", "production_file_count", "test_coverage_ratio"]
        rows = self.store.read_version(self.store.write("landed_days", rows))
        months = self._months_of(rows).checkpoint()
        merged = upsert(self._months("fact_daily_repo_metrics", months), rows, ["repo_key", "date_key"], insert_only=["metric_key", *test_columns])
        self._write("fact_daily_repo_metrics", merged.select(*FACT_DAILY_COLUMNS), months, ["repo_key", "date_key"])


def run_incremental_load(spark: SparkSession, folder: str, warehouse: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Stream every landed page file of ``folder`` (its ``api_pages`` table,
    a file or a folder new files land in) into the warehouse until caught up;
    ``checkpoint`` records which files have been applied.  All waiting
    files make one batch unless ``max_files_per_trigger`` says otherwise."""
    ensure_checkpoint_dir(spark)
    loader = IncrementalLoader(spark, folder, warehouse, stream=checkpoint)
    stream = stream_table(spark, folder, "api_pages", API_PAGE_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(loader.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _loaded(spark: SparkSession, folder: str) -> TableStore:
    """A fresh warehouse after a full load and all landed pages."""
    prepare(spark)
    warehouse = new_run_dir(spark, "warehouse")
    full_load_job(spark, folder, warehouse)
    run_incremental_load(spark, folder, warehouse, f"{warehouse}/_checkpoints/incremental")
    return TableStore(spark, warehouse)


def incremental_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full load, then the landed pages as a stream; returns the PR fact."""
    return _loaded(spark, folder).read("fact_pull_requests").select(*INCREMENTAL_PR_COLUMNS)


def incremental_user_load(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension after the landed pages: every user who has a login."""
    return _loaded(spark, folder).read("dim_users").where(F.col("login").isNotNull()).select(*USER_COLUMNS)


def incremental_review_load(spark: SparkSession, folder: str) -> DataFrame:
    """The review fact after the landed pages, with the login that each review landed under."""
    return _loaded(spark, folder).read("fact_reviews").select(
        "review_id", "pr_id", "reviewer_login", "review_state", "submitted_at", "response_time_hours", "comments_count", "is_first_review")
