"""Surrogate keys and the generic upsert used by every warehouse table.

Surrogate keys: rows already in a table keep theirs; new natural keys get
``max(existing key) + 1, + 2, ...``.  The numbering is distributed: new rows
are hashed into a fixed number of buckets, each bucket is numbered by a window
over its own rows, and bucket offsets come from a table of per-bucket counts
whose size is the bucket count, not the data size.  The numbering depends only
on the natural keys, so a recomputed task gives the same keys.

Upsert: a full outer join of the target with the source on the natural key.
Target rows absent from the source survive unchanged.  For matched rows each
column is overwritten by the source, kept from the target (insert-only
columns), or overwritten unless the source value is null (keep-if-null
columns).  Parquet tables have no ``MERGE``; the merged table is written to a
new location by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 256


def assign_keys(
    new_rows: DataFrame,
    natural_key: Sequence[str],
    key_name: str,
    existing_keys: DataFrame | None = None,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Add ``key_name`` numbering ``new_rows`` after the largest key in
    ``existing_keys`` (a one-column DataFrame of keys, or None).

    ``natural_key`` must be unique within ``new_rows``.
    """
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    bucketed = new_rows.withColumn(
        "__bucket", F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets)).cast("int")
    )
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    if existing_keys is not None:
        base = existing_keys.agg(F.coalesce(F.max(F.col(key_name)), F.lit(0)).cast("long").alias("__n"))
    else:
        base = new_rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("__n"))
    base = base.select(F.lit(-1).cast("int").alias("__bucket"), "__n")
    # At most ``buckets + 1`` rows: one window over them is bounded work.
    offsets = (
        counts.unionByName(base)
        .withColumn(
            "__offset",
            F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(F.col("__bucket") >= 0)
        .select("__bucket", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    )
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order))
    return (
        bucketed.withColumn("__rn", within)
        .join(F.broadcast(offsets), "__bucket")
        .withColumn(key_name, (F.col("__offset") + F.col("__rn")).cast("long"))
        .drop("__bucket", "__rn", "__offset")
    )


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    natural_key: Sequence[str],
    key_name: str | None = None,
    insert_only: Sequence[str] = (),
    keep_if_null: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``natural_key``.

    ``source`` must be unique on ``natural_key``.  Columns of the result are
    the target's; source columns not listed in ``insert_only`` or
    ``keep_if_null`` overwrite the target even with null.  When ``target`` is
    None the source is inserted into an empty table.
    """
    if target is None:
        return assign_keys(source, natural_key, key_name) if key_name else source

    columns = list(target.columns)
    t = target.withColumn("__in_target", F.lit(True)).alias("t")
    s = source.withColumn("__in_source", F.lit(True)).alias("s")
    cond = None
    for k in natural_key:
        part = F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = part if cond is None else cond & part
    joined = t.join(s, cond, "full_outer")
    in_target = F.coalesce(F.col("t.__in_target"), F.lit(False))
    in_source = F.coalesce(F.col("s.__in_source"), F.lit(False))

    def pick(c: str):
        tc = F.col(f"t.{c}")
        if c == key_name or c not in source.columns:
            return tc.alias(c)
        sc = F.col(f"s.{c}")
        if c in natural_key or c in insert_only:
            return F.when(in_target, tc).otherwise(sc).alias(c)
        if c in keep_if_null:
            return F.when(in_source, F.coalesce(sc, tc)).otherwise(tc).alias(c)
        return F.when(in_source, sc).otherwise(tc).alias(c)

    merged = joined.select(*[pick(c) for c in columns], in_target.alias("__in_target"))
    if not key_name:
        return merged.drop("__in_target")
    kept = merged.where(F.col("__in_target")).drop("__in_target")
    fresh = assign_keys(
        merged.where(~F.col("__in_target")).drop("__in_target", key_name),
        natural_key,
        key_name,
        target.select(key_name),
    )
    return kept.unionByName(fresh).select(*columns)
