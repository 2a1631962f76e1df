"""Durations and exactly rounded measures.

Stored hours are ``DECIMAL(10,2)`` rounded half up from whole seconds.  Means
and ratios that are reported rounded are computed from exact integer sums, so
no intermediate rounding can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.util import as_col


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative kept, null if either is)."""
    return F.timestamp_diff("SECOND", as_col(start), as_col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds between two instants divided by 3600, as a double."""
    return seconds_between(start, end) / F.lit(3600.0)


def stored_hours(start: Column | str, end: Column | str) -> Column:
    """Hours rounded half up to two places as ``DECIMAL(10,2)``.

    Computed from whole seconds in decimal arithmetic; the quotient is exact to
    six places and a tie sits at k/36 + 1/72 hours, so rounding is exact.
    """
    secs = seconds_between(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(3600).cast("decimal(4,0)"), 2).try_cast("decimal(10,2)")


def _idiv(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative integral ``a`` and positive integral ``b``."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def _div_half_up(num: Column, den: Column) -> Column:
    """``round(num / den)`` half up (away from zero) for integral ``num`` and
    positive integral ``den``, using integer division only."""
    quotient = _idiv(F.abs(num) * 2 + den, den * 2)
    return quotient * F.signum(num).cast("decimal(1,0)")


def mean_half_up(total: Column, count: Column, scale: int, places: int, divisor: int = 1) -> Column:
    """Exact ``round(total / (count * divisor), places)`` half up, as a double.

    ``total`` is a decimal sum with ``scale`` fractional digits and ``count``
    the number of summed values.  Null when ``count`` is 0 or null.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    num = units * F.lit(10**places)
    den = count.cast("decimal(38,0)") * F.lit(divisor * 10**scale)
    rounded = _div_half_up(num, den)
    return F.when(count > 0, rounded.cast("double") / F.lit(float(10**places)))


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """Exact ``round(numerator / denominator, places)`` half up for integer
    counts, as a double.  Null when the denominator is 0 or null."""
    num = numerator.cast("decimal(38,0)") * F.lit(10**places)
    rounded = _div_half_up(num, denominator.cast("decimal(38,0)"))
    return F.when(denominator > 0, rounded.cast("double") / F.lit(float(10**places)))
