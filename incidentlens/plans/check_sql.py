"""Shared pieces of the DuckDB SQL that states what the reports return.

Each report module keeps, beside its code, a DuckDB statement of the same
result over the raw tables (registered as views under their table names).
The tests run both and compare. These fragments type the raw extracts the
way the library does.
"""

from __future__ import annotations

# Exact text form of an extract date, and a whole number with white space.
US_DATE_RE = r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)"
WHOLE_RE = r"^\s*([+-]?[0-9]+)\s*$"


def us_date(col: str) -> str:
    """DuckDB expression: the date of exact ``MM/dd/yyyy hh:mm:ss a`` text."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{US_DATE_RE}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END"
    )


def whole_number(col: str) -> str:
    """DuckDB expression: the integer of trimmed whole-number text."""
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{WHOLE_RE}', 1), '') AS INTEGER)"


def first_zip(col: str) -> str:
    """DuckDB expression: the first run of digits as an integer."""
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '([0-9]+)', 1), '') AS INTEGER)"


def money(col: str) -> str:
    """DuckDB expression: money text as whole dollars."""
    return whole_number(f"regexp_replace({col}, '[$,]', '', 'g')")


INCIDENT_COLUMNS = [
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "location", "cross_street", "lat", "lon",
]


def typed_select(table: str) -> str:
    """SELECT of one extract with dates and time typed and a source column."""
    cols = []
    for c in INCIDENT_COLUMNS:
        if c in ("date_rptd", "date_occ"):
            cols.append(f"{us_date(c)} AS {c}")
        elif c == "time_occ":
            cols.append(f"{whole_number(c)} AS {c}")
        else:
            cols.append(c)
    cols.append(f"'{table}' AS source")
    return f"SELECT {', '.join(cols)} FROM {table}"


# Both extracts typed and appended, as a CTE body.
TYPED_INCIDENTS = (
    typed_select("crimes_2010_2019") + "\nUNION ALL\n" + typed_select("crimes_2020_on")
)
# The early extract alone, typed.
TYPED_EARLY_INCIDENTS = typed_select("crimes_2010_2019")


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """DuckDB expression: haversine km, sphere radius 6371, clamped term."""
    term = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    clamped = f"(CASE WHEN {term} > 1.0 THEN 1.0 WHEN {term} < 0.0 THEN 0.0 ELSE {term} END)"
    return f"(12742.0 * asin(sqrt({clamped})))"


def km_units(lat1: str, lon1: str, lat2: str, lon2: str, swap: bool = False) -> str:
    """DuckDB expression: haversine km rounded half up, in 1e-4 km units."""
    if swap:
        lat1, lon1, lat2, lon2 = lon1, lat1, lon2, lat2
    return f"CAST(floor({haversine_km(lat1, lon1, lat2, lon2)} * 10000.0 + 0.5) AS BIGINT)"


LOCATED = "(lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0))"

DESCENT_CASE = """CASE vict_descent
  WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese'
  WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian'
  WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native'
  WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian'
  WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan'
  WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White'
  WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian' END"""

DAY_PERIOD_CASE = """CASE
  WHEN t BETWEEN 500 AND 1159 THEN 'morning'
  WHEN t BETWEEN 1200 AND 1659 THEN 'noon'
  WHEN t BETWEEN 1700 AND 2059 THEN 'evening'
  WHEN t BETWEEN 2100 AND 2359 THEN 'night'
  WHEN t BETWEEN 0 AND 459 THEN 'night' END"""
