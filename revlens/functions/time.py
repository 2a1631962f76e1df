"""Parsing the API's time strings.

The API promises ``yyyy-MM-ddTHH:mm:ssZ``.  The strict reader accepts exactly
that form naming a real UTC instant and gives null for anything else
(fractions, offsets, a space separator, impossible dates, junk).  The lenient
reader accepts ISO 8601 date-times with a ``T`` or space separator, an
optional fraction and an optional ``Z`` or numeric offset (none means UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.util import as_col

API_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_TIME_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def parse_api_time(value: Column | str) -> Column:
    """Strict ``yyyy-MM-ddTHH:mm:ssZ`` to a UTC timestamp, else null."""
    c = as_col(value)
    return F.when(
        c.rlike(API_TIME_REGEX),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def parse_iso_time(value: Column | str) -> Column:
    """Lenient ISO 8601 date-time to a timestamp, else null.

    Needs the session time zone to be UTC so that a string without an offset
    reads as UTC (``revlens.session.prepare`` sets it).
    """
    c = as_col(value)
    return F.when(c.rlike(ISO_TIME_REGEX), c.try_cast("timestamp"))
