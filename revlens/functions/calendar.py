"""Calendar keys, week labels and day attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.util import as_col

# First and last day of the warehouse calendar (the date dimension's range).
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def date_key(ts: Column | str) -> Column:
    """UTC date of a timestamp as the integer ``yyyyMMdd``."""
    c = as_col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_in_calendar(key: Column | str) -> Column:
    """True when an integer ``yyyyMMdd`` key lies within the calendar range."""
    c = as_col(key)
    return c.between(20200101, 20301231)


def week_start(ts: Column | str) -> Column:
    """Monday of the (UTC) week of a timestamp or date, as a date."""
    return F.to_date(F.date_trunc("week", as_col(ts)))


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def merge_week_label(ts: Column | str) -> Column:
    """Calendar year of the value, ``-W``, two-digit ISO week.

    Mixes calendar year and ISO week on purpose: 2024-12-30 is ``2024-W01``.
    """
    c = as_col(ts)
    return F.concat(F.year(c).cast("string"), F.lit("-W"), _two_digits(F.weekofyear(c)))


def iso_week_label(ts: Column | str) -> Column:
    """ISO 8601 week-numbering year, ``-W``, two-digit ISO week:
    2024-12-30 is ``2025-W01`` and 2021-01-03 is ``2020-W53``."""
    c = as_col(ts)
    iso_year = F.extract(F.lit("YEAROFWEEK"), c)
    return F.concat(iso_year.cast("string"), F.lit("-W"), _two_digits(F.weekofyear(c)))


def calendar_columns(d: Column | str, pad_names: bool = True) -> list[Column]:
    """Attributes of a date: year, quarter, month, month_name, week_of_year,
    day_of_week (ISO, Monday is 1), day_name, is_weekend.

    Month and day names are English; with ``pad_names`` they are padded with
    blanks to nine characters, as the warehouse's calendar stores them.
    """
    c = as_col(d)
    month_name = F.date_format(c, "MMMM")
    day_name = F.date_format(c, "EEEE")
    if pad_names:
        month_name = F.rpad(month_name, 9, " ")
        day_name = F.rpad(day_name, 9, " ")
    iso_dow = F.weekday(c) + 1
    return [
        F.year(c).cast("smallint").alias("year"),
        F.quarter(c).cast("smallint").alias("quarter"),
        F.month(c).cast("smallint").alias("month"),
        month_name.alias("month_name"),
        F.weekofyear(c).cast("smallint").alias("week_of_year"),
        iso_dow.cast("smallint").alias("day_of_week"),
        day_name.alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    ]
