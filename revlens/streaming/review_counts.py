"""Distinct reviews and reviewers per repository and submission day, counted
while review records arrive as a stream.

Two streaming queries share the source: one drops repeated (repository,
day, review id) triples, the other repeated (repository, day, reviewer) triples, each followed by a
running count per (repository, day).  Deduplication state lives in the
state store, so late arrivals of any age still count toward their day and a
repeated landing never counts twice.  Each micro-batch writes the counts it
changed under its batch id; the current count of a key is the one from its
latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import parse_api_time, repo_full_name
from revlens.schemas import REVIEW_RECORD_SCHEMA
from revlens.session import new_run_dir, prepare
from revlens.sources.tables import stream_table

KEY = ["repo_full_name", "day"]


def review_day_rows(records: DataFrame) -> DataFrame:
    """Review landings reduced to repository, submission day, id and login;
    rows without a readable time are left out."""
    return records.select(
        repo_full_name("owner", "repo").alias("repo_full_name"),
        F.to_date(parse_api_time("submitted_at")).alias("day"),
        F.col("id").alias("review_id"),
        F.col("user.login").alias("login"),
    ).where(F.col("day").isNotNull())


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return write


def _start(counts: DataFrame, out: str, checkpoint: str):
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_review_count_streams(spark: SparkSession, folder: str, state_root: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Run both counting streams over every file of the ``review_records``
    table of ``folder`` until they are caught up; files are taken oldest
    first, and files landing later are picked up by the next run."""
    stream = stream_table(spark, folder, "review_records", REVIEW_RECORD_SCHEMA, max_files_per_trigger)
    rows = review_day_rows(stream)
    reviews = (
        rows.where(F.col("review_id").isNotNull())
        .dropDuplicates([*KEY, "review_id"])
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reviewers = (
        rows.where(F.col("login").isNotNull())
        .dropDuplicates([*KEY, "login"])
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    queries = [
        _start(reviews, f"{state_root}/review_counts", f"{state_root}/_checkpoints/review_counts"),
        _start(reviewers, f"{state_root}/reviewer_counts", f"{state_root}/_checkpoints/reviewer_counts"),
    ]
    for q in queries:
        q.awaitTermination()


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest count of every (repository, day) from both outputs."""
    def latest(name: str, alias: str) -> DataFrame:
        return spark.read.parquet(f"{state_root}/{name}").groupBy(*KEY).agg(
            F.max_by("n", "batch_id").alias(alias)
        )
    reviews = latest("review_counts", "review_count")
    reviewers = latest("reviewer_counts", "reviewer_count")
    return reviews.join(reviewers, KEY, "left").select(
        *KEY, "review_count", F.coalesce(F.col("reviewer_count"), F.lit(0)).alias("reviewer_count")
    )


def streaming_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the review records of a landing folder and return the counts."""
    prepare(spark)
    state_root = new_run_dir(spark, "review-counts")
    run_review_count_streams(spark, folder, state_root)
    return current_counts(spark, state_root)
