"""Giving rows the values of the group they belong to, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is joined by a broadcast; there are at most as many such groups.
LARGE_GROUPS = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, on: Sequence[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, of which each has one row, ``size`` rows to meet and no null key.

    Both should be stored: each is read twice.  ``total`` is the number of rows.
    The rows of a large group stay where they are; all others are shuffled, and no key has many of them."""
    large = F.col(size) > total / LARGE_GROUPS
    heavy = F.broadcast(groups.where(large))
    light = rows.join(F.broadcast(groups.where(large).select(*on)), [*on], "left_anti")
    return rows.join(heavy, [*on]).unionByName(light.join(groups.where(~large), [*on]))
