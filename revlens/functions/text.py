"""Names, ids and text measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.util import as_col


def repo_full_name(owner: Column | str, repo: Column | str) -> Column:
    """``owner/repo`` exactly as landed (letter case kept)."""
    return F.concat(as_col(owner), F.lit("/"), as_col(repo))


def split_repo_name(full_name: Column | str) -> tuple[Column, Column]:
    """(org_name, repo_name): the text before the first ``/`` and between the
    first and second ``/``.  A name without ``/`` gives a null repo name."""
    parts = F.split(as_col(full_name), "/")
    return F.get(parts, 0), F.get(parts, 1)


def synthetic_repo_id(full_name: Column | str) -> Column:
    """Repository id derived from its name when metadata has none: CRC-32 of
    the UTF-8 bytes, low 31 bits."""
    return F.crc32(F.encode(as_col(full_name), "UTF-8")).bitwiseAND(0x7FFFFFFF)


def body_length(body: Column | str) -> Column:
    """Number of Unicode code points of a review body; null gives 0."""
    return F.coalesce(F.char_length(as_col(body)), F.lit(0)).cast("long")
