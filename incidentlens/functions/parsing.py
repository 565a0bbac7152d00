"""Text-to-value parsing for the dirty columns of the extracts.

Every parser returns NULL for malformed input instead of raising, in both
ANSI and non-ANSI mode, so one bad cell never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates in the extracts are US-formatted with a 12-hour clock.
US_DATE_PATTERN = "MM/dd/yyyy hh:mm:ss a"
# The exact textual form the pattern stands for: two-digit month and day,
# four-digit year, two-digit clock fields and an AM/PM marker.
US_DATE_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"
WHOLE_NUMBER_REGEX = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us_date(c: Column | str) -> Column:
    """Calendar date of ``MM/dd/yyyy hh:mm:ss a`` text; NULL for any other text.

    The regular-expression guard keeps the accepted form exact (for example
    a five-digit year is rejected), and ``try_to_date`` rejects impossible
    dates such as 02/30.
    """
    c = _col(c)
    return F.when(c.rlike(US_DATE_REGEX), F.try_to_date(c, US_DATE_PATTERN))


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Integer value of text trimmed of white space; NULL unless a whole number."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_REGEX), F.trim(c).try_cast(type_name))


def money_to_int(c: Column | str) -> Column:
    """Whole dollars of money text such as ``$52,300``; NULL for ``n/a`` or NULL."""
    return whole_number(F.regexp_replace(_col(c), r"[$,]", ""))


def first_zip(c: Column | str) -> Column:
    """First run of decimal digits as an integer: ``90123-4567`` gives 90123."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def text_to(c: Column | str, type_name: str) -> Column:
    """Value of text as a number; NULL if the text is not one."""
    c = _col(c)
    if type_name in ("int", "bigint", "smallint", "tinyint"):
        return whole_number(c, type_name)
    return F.trim(c).try_cast(type_name)
