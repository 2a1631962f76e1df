"""Reading the landed tables of one landing folder.

A landing folder holds one Parquet table per feed: ``pr_records``,
``review_records``, ``pr_details``, ``repo_metadata``, ``accounts``,
``repo_files``, ``test_globs`` and ``api_pages``.  Tables are read lazily and
each job selects only the columns it needs, so the Parquet scan prunes the
rest and receives the job's filters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revlens import schemas
from revlens.session import prepare

TABLE_NAMES = (
    "pr_records",
    "review_records",
    "pr_details",
    "repo_metadata",
    "accounts",
    "repo_files",
    "test_globs",
    "api_pages",
)


# Declared schema of each landed table: no footer is read to infer it, and a
# file whose columns drift from it fails loudly instead of changing types.
DECLARED = {
    "pr_records": schemas.PR_RECORD_SCHEMA,
    "review_records": schemas.REVIEW_RECORD_SCHEMA,
    "pr_details": schemas.PR_DETAIL_SCHEMA,
    "repo_metadata": schemas.REPO_METADATA_SCHEMA,
    "accounts": schemas.ACCOUNT_SCHEMA,
    "repo_files": schemas.REPO_FILE_SCHEMA,
    "test_globs": schemas.TEST_GLOB_SCHEMA,
    "api_pages": schemas.API_PAGE_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder`` as a lazy DataFrame with its declared
    schema (inferred only for tables without one)."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One landed table of ``folder`` as a stream with a declared schema.

    A table that is a folder of Parquet files is streamed as that folder, so
    files landing in it later are picked up; a table that is a single file
    is streamed from its parent folder, restricted to that file name.
    Without ``max_files_per_trigger`` all waiting files make one batch.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


class LandingTables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def pr_records(self) -> DataFrame:
        return self.table("pr_records")

    @cached_property
    def review_records(self) -> DataFrame:
        return self.table("review_records")

    @cached_property
    def pr_details(self) -> DataFrame:
        return self.table("pr_details")

    @cached_property
    def repo_metadata(self) -> DataFrame:
        return self.table("repo_metadata")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def repo_files(self) -> DataFrame:
        return self.table("repo_files")

    @cached_property
    def test_globs(self) -> DataFrame:
        return self.table("test_globs")

    @cached_property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")
