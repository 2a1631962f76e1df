"""Keep one row per key by an ordering: the generic deduplication operator.

``row_number() == 1`` over a window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle, so each map task already keeps only
its best row per key.  A hot key therefore costs one row per map task in the
shuffle, not all of its rows.  Null keys form one group, as in SQL
``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir

#: Up to this many keys, the rows that hold them are picked by a broadcast.
BROADCAST_KEYS = 2_000_000
_RANK = "__keep_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` in ``order`` (which must make rows unique)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def parted_by_repeats(df: DataFrame, key: str) -> tuple[DataFrame | None, DataFrame]:
    """(once, again): the rows whose ``key`` occurs once, and those whose key repeats or is null.

    Counts the keys at once; nothing else is shuffled.  If very many keys repeat, all rows are in the second."""
    ensure_checkpoint_dir(df.sparkSession)
    repeated = df.groupBy(F.col(key).alias("__key")).count().where((F.col("count") > 1) & F.col("__key").isNotNull()).select("__key").checkpoint()
    if repeated.count() > BROADCAST_KEYS:
        return None, df
    repeats = F.broadcast(repeated)
    known = df.where(F.col(key).isNotNull())
    again = known.join(repeats, F.col(key) == F.col("__key"), "left_semi").unionByName(df.where(F.col(key).isNull()))
    return known.join(repeats, F.col(key) == F.col("__key"), "left_anti"), again


def keep_first_of_rare(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """``keep_first`` for a key that seldom repeats: only rows whose key does are shuffled.

    Counts the keys at once."""
    once, again = parted_by_repeats(df, key)
    first = keep_first(again, [key], order)
    return first if once is None else once.unionByName(first)


def stored_keys(keys: DataFrame) -> DataFrame:
    """The keys, computed at once; a join broadcasts them unless they are very many, so that its other side stays in place."""
    ensure_checkpoint_dir(keys.sparkSession)
    stored = keys.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_KEYS else stored
