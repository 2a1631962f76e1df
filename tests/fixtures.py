"""Small landing folders built by the tests themselves.

The hand-worked fixture: two repositories, six PR landings (one PR landed
twice, first merged then reopened) and six review landings (one repeated,
one for a PR that never landed).  All names and values are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from revlens import schemas

LANDED = dt.datetime(2025, 1, 2, 2, 0, 0)


def pr(seq, pid, repo, number, state, author, created, merged, closed, commits,
       run="run-20250102T0200", title=None, comments=0, review_comments=0, updated=None):
    owner, name = repo.split("/")
    user = None if author is None else {"login": author[0], "id": author[1]}
    return (seq, run, LANDED, owner, name, pid, number, title if title is not None else f"PR {pid}",
            state, None, user, None, None, created, updated or created, merged, closed, commits,
            comments, review_comments)


def review(seq, rid, repo, number, reviewer, state, submitted, body_len, run="run-20250102T0200"):
    owner, name = repo.split("/")
    user = None if reviewer is None else {"login": reviewer[0], "id": reviewer[1]}
    body = None if body_len is None else "x" * body_len
    return (seq, run, LANDED, owner, name, number, rid, user, body, state, submitted,
            "0" * 40, f"https://example.invalid/{repo}/pull/{number}#review-{rid}")


GOLDEN_PRS = [
    pr(1, 101, "acme/api", 1, "closed", ("ann", 1), "2024-12-27T09:00:00Z", "2024-12-30T09:00:00Z", "2024-12-30T09:00:00Z", 3),
    pr(2, 102, "acme/api", 2, "closed", ("bo", 2), "2024-12-27T12:00:00Z", "2025-01-01T12:00:18Z", "2025-01-01T12:00:18Z", 2),
    pr(3, 103, "acme/api", 3, "open", None, "2024-12-27T15:00:00Z", None, None, None),
    pr(4, 104, "acme/api", 4, "closed", ("ann", 1), "2024-01-02T00:00:00Z", "2024-01-02T06:00:00Z", "2024-01-02T06:00:00Z", 1),
    pr(5, 101, "acme/api", 1, "open", ("ann", 1), "2024-12-27T09:00:00Z", None, None, 9),
    pr(6, 201, "acme/web", 1, "closed", ("cy", 3), "2024-06-01T00:00:00Z", None, "2024-06-02T00:00:00Z", None),
]

GOLDEN_REVIEWS = [
    review(1, 901, "acme/api", 1, ("bo", 99), "COMMENTED", "2024-12-27T11:00:00Z", 12),
    review(2, 902, "acme/api", 1, ("di", 4), "APPROVED", "2024-12-27T11:00:00Z", 0),
    review(3, 903, "acme/api", 1, ("di", 4), "APPROVED", "2024-12-28T09:00:00Z", None),
    review(4, 904, "acme/api", 4, ("bo", 99), "APPROVED", "2024-01-03T00:00:00Z", 5),
    review(5, 905, "acme/api", 77, ("ed", None), "COMMENTED", "2024-12-29T00:00:00Z", 1),
    review(6, 901, "acme/api", 1, ("bo", 99), "COMMENTED", "2024-12-27T11:00:00Z", 12),
]


def write_landing(spark: SparkSession, prs, reviews, details=(), metadata=(), accounts=(),
                  files=(), globs=(), pages=(), folder: str | None = None) -> str:
    """Write a landing folder of the given rows and return its path."""
    folder = folder or tempfile.mkdtemp(prefix="revlens-landing-")
    tables = {
        "pr_records": (prs, schemas.PR_RECORD_SCHEMA),
        "review_records": (reviews, schemas.REVIEW_RECORD_SCHEMA),
        "pr_details": (details, schemas.PR_DETAIL_SCHEMA),
        "repo_metadata": (metadata, schemas.REPO_METADATA_SCHEMA),
        "accounts": (accounts, schemas.ACCOUNT_SCHEMA),
        "repo_files": (files, schemas.REPO_FILE_SCHEMA),
        "test_globs": (globs, schemas.TEST_GLOB_SCHEMA),
        "api_pages": (pages, schemas.API_PAGE_SCHEMA),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(list(rows), ddl).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
