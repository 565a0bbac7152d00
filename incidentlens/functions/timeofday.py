"""Time-of-day buckets over ``HHMM`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day as inclusive HHMM ranges; minutes are not validated, so
# 575 counts as morning.
DAY_PERIODS: list[tuple[str, int, int]] = [
    ("morning", 500, 1159),
    ("noon", 1200, 1659),
    ("evening", 1700, 2059),
    ("night", 2100, 2359),
    ("night", 0, 459),
]


def day_period(t: Column | str, default: str | None = None) -> Column:
    """Part of the day of an ``HHMM`` integer.

    Values outside every range are NULL, or ``default`` when given (the
    raw-text report calls every other whole number night). A NULL time stays
    NULL either way.
    """
    t = F.col(t) if isinstance(t, str) else t
    expr = None
    for label, lo, hi in DAY_PERIODS:
        cond = t.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if default is not None:
        expr = expr.when(t.isNotNull(), default)
    return expr


def hour_of_day(t: Column | str) -> Column:
    """Hour of a valid ``HHMM`` time (0-2359 with minutes below 60); else NULL."""
    t = F.col(t) if isinstance(t, str) else t
    valid = t.between(0, 2359) & (F.pmod(t, F.lit(100)) < 60)
    return F.when(valid, F.floor(t / 100).cast("int"))
