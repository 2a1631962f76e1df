"""Positions within large groups without sorting a whole group in one task.

``row_number()`` over a window partitioned by the group puts a group on one
task; a repository holding a third of all rows would be sorted by a single
core.  Here rows are range-partitioned on (group, order), so a large group
spreads over many partitions in order; each partition numbers its rows
locally; and a small table of per-partition group counts (at most one row per
partition and group) turns local numbers into positions within the group.
The numbered rows are checkpointed first, so the numbering is fixed before it
is used twice and a lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def positions_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                     name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``groups``
    in ``order`` (which must make rows unique within a group)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _LOCAL_BITS)
    numbered = numbered.withColumn("__local", local)
    spans = numbered.groupBy("__pid", *groups).agg(
        F.min("__local").alias("__start"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    # Null-safe on the group columns: a null group is a group like any other.
    o = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in offsets.columns])
    cond = F.col("__pid") == F.col("__o___pid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__o_{g}"))
    joined = numbered.join(o, cond)
    position = F.col("__local") - F.col("__o___start") + F.col("__o___before") + 1
    return joined.withColumn(name, position.cast("long")).drop(
        "__pid", "__mid", "__local", *o.columns
    )
