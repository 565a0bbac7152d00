"""Column-level building blocks: parsers, buckets, labels, distances, checks."""

from incidentlens.functions.descent import DESCENT_LABELS, descent_label
from incidentlens.functions.geo import (
    EARTH_RADIUS_KM,
    grid_cell,
    haversine_km,
    is_located,
    km_units,
    mean_km,
    register_distance_function,
    rounded_km,
    units_to_km,
)
from incidentlens.functions.parsing import (
    US_DATE_PATTERN,
    first_zip,
    money_to_int,
    text_to,
    us_date,
    whole_number,
)
from incidentlens.functions.timeofday import DAY_PERIODS, day_period, hour_of_day
from incidentlens.functions.validation import REASONS, bad_date, bad_time, reasons, unlocated

__all__ = [
    "DAY_PERIODS", "DESCENT_LABELS", "EARTH_RADIUS_KM", "REASONS", "US_DATE_PATTERN",
    "bad_date", "bad_time", "day_period", "descent_label", "first_zip", "grid_cell",
    "haversine_km", "hour_of_day", "is_located", "km_units", "mean_km", "money_to_int",
    "reasons", "register_distance_function", "rounded_km", "text_to", "units_to_km",
    "unlocated", "us_date", "whole_number",
]
