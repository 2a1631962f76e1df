"""Session settings the jobs rely on, and where jobs may write.

All API times are UTC, so every job pins the session time zone to UTC before
it builds a plan.  Jobs that persist tables write below a shared folder: the
``spark.revlens.warehouse.dir`` setting if present, else the cluster's
``spark.checkpoint.dir``.  Only a session on one machine may leave both unset;
it then writes below its SQL warehouse folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_SETTING = "spark.revlens.warehouse.dir"
#: Bytes of rows that a task hands to Python at a time.  Counted in rows alone, a batch of long texts takes
#: many times its size, in the JVM and in Python, for each task that runs.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every plan in this library assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write to; raises when the session names none."""
    root = (
        _conf(spark, WAREHOUSE_SETTING)
        or _conf(spark, "spark.checkpoint.dir")
    )
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = _conf(spark, "spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            f"or {WAREHOUSE_SETTING} on the session"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/revlens/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_root(spark)}/revlens/checkpoints"
    sc.setCheckpointDir(path)
    return path
