"""Row-level validity checks of raw incident rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlens.functions.geo import is_located
from incidentlens.functions.parsing import us_date, whole_number

# Reason names, in the order they are reported.
REASONS: list[str] = ["bad_date_occ", "bad_date_rptd", "bad_time", "unlocated"]


def bad_date(text: Column | str) -> Column:
    """True when a raw date is NULL or not of the exact US form."""
    return us_date(text).isNull()


def bad_time(text: Column | str) -> Column:
    """True when a raw HHMM time is not a whole number from 0 to 2359."""
    t = whole_number(text)
    return F.coalesce(~t.between(0, 2359), F.lit(True))


def unlocated(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """True when a coordinate is missing or the point is (0, 0)."""
    return ~is_located(lat, lon)


def reason_flags(date_occ="date_occ", date_rptd="date_rptd", time_occ="time_occ",
                 lat="lat", lon="lon") -> dict[str, Column]:
    """The four reason predicates over raw (untyped) columns, by reason name."""
    return {
        "bad_date_occ": bad_date(date_occ),
        "bad_date_rptd": bad_date(date_rptd),
        "bad_time": bad_time(time_occ),
        "unlocated": unlocated(lat, lon),
    }


def reasons(**columns) -> Column:
    """Comma-joined names of the reasons that hold, in the listed order.

    An empty string means the row is good.
    """
    flags = reason_flags(**columns)
    return F.concat_ws(",", *[F.when(flags[name], F.lit(name)) for name in REASONS])
