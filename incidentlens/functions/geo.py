"""Great-circle distance and point predicates, as built-in Column expressions.

Distances are reported in kilometres rounded half up to four decimals. The
rounded value is carried as a whole number of 0.1-metre units (a long), so
ranking and averaging are exact: a mean is ``sum(units) / count / 1e4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
UNITS_PER_KM = 10_000  # four decimals of a kilometre


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def haversine_km(lat1, lon1, lat2, lon2, swap_axes: bool = False) -> Column:
    """Haversine great-circle distance in km on a sphere of radius 6371.

    Arguments are degrees. With ``swap_axes`` each point's longitude is used
    as its latitude and the reverse, reproducing extracts whose distance
    helper took its arguments in (lon, lat) order. A NULL argument gives
    NULL; the haversine term is clamped to [0, 1] so rounding never yields
    NaN.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    if swap_axes:
        lat1, lon1, lat2, lon2 = lon1, lat1, lon2, lat2
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2) - F.radians(lat1)
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def sql_double(value: float) -> str:
    """A double as a Spark SQL literal that parses back to the same value."""
    return f"({float(value)!r}D)"


def haversine_km_sql(lat1: str, lon1: str, lat2: str, lon2: str, swap_axes: bool = False) -> str:
    """Spark SQL text of ``haversine_km`` over SQL operands (names or literals).

    Building a long expression as one SQL string costs one call into the
    JVM instead of one per operator; the formula is the same term for term,
    so results agree with ``haversine_km`` to the bit.
    """
    if swap_axes:
        lat1, lon1, lat2, lon2 = lon1, lat1, lon2, lat2
    a = (
        f"(POW(SIN((RADIANS({lat2}) - RADIANS({lat1})) / 2), 2) + COS(RADIANS({lat1})) * "
        f"COS(RADIANS({lat2})) * POW(SIN((RADIANS({lon2}) - RADIANS({lon1})) / 2), 2))"
    )
    clamped = f"(CASE WHEN {a} > 1.0D THEN 1.0D WHEN {a} < 0.0D THEN 0.0D ELSE {a} END)"
    return f"(12742.0D * ASIN(SQRT({clamped})))"


def km_units_sql(km_sql: str) -> str:
    """Spark SQL text of ``km_units``."""
    return f"FLOOR({km_sql} * 10000.0D + 0.5D)"


def km_units(km: Column) -> Column:
    """Kilometres rounded half up to four decimals, as a long count of units."""
    return F.floor(km * float(UNITS_PER_KM) + 0.5)


def units_to_km(units: Column) -> Column:
    """Back from units to kilometres."""
    return units / float(UNITS_PER_KM)


def rounded_km(lat1, lon1, lat2, lon2, swap_axes: bool = False) -> Column:
    """Haversine kilometres rounded half up to four decimals."""
    return units_to_km(km_units(haversine_km(lat1, lon1, lat2, lon2, swap_axes)))


def mean_km(units: Column) -> Column:
    """Aggregate: exact mean of rounded distances held as units."""
    return F.sum(units).cast("double") / F.count(units) / float(UNITS_PER_KM)


def is_located(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """True when both coordinates are present and not both zero."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ((lat != 0.0) | (lon != 0.0))


def grid_cell(c: Column | str, cells_per_degree: int = 100) -> Column:
    """Index of a grid cell along one axis: degrees times cells, rounded down."""
    return F.floor(_col(c) * float(cells_per_degree)).cast("int")


# SQL definitions of the registered distance function, the same formula as
# ``rounded_km`` so the SQL and DataFrame paths agree to the bit. The
# haversine term gets its own function so that the clamp can name it once.
DISTANCE_FUNCTION_SQL: list[str] = [
    """
CREATE OR REPLACE TEMPORARY FUNCTION {name}_haversine_term(
  lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
RETURNS DOUBLE
RETURN POW(SIN((RADIANS(lat2) - RADIANS(lat1)) / 2), 2)
  + COS(RADIANS(lat1)) * COS(RADIANS(lat2)) * POW(SIN((RADIANS(lon2) - RADIANS(lon1)) / 2), 2)
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION {name}_unit_clamp(v DOUBLE)
RETURNS DOUBLE
RETURN CASE WHEN v > 1.0D THEN 1.0D WHEN v < 0.0D THEN 0.0D ELSE v END
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
RETURNS DOUBLE
RETURN FLOOR(12742.0D * ASIN(SQRT({name}_unit_clamp({name}_haversine_term(lat1, lon1, lat2, lon2))))
  * 10000.0D + 0.5D) / 10000.0D
""",
]


def register_distance_function(spark, name: str = "great_circle_km") -> str:
    """Register ``name(lat1, lon1, lat2, lon2)`` as a SQL function returning km.

    It is a SQL function, not a Python UDF: Catalyst inlines its body, so it
    runs inside whole-stage code generation with no Python worker.
    """
    for statement in DISTANCE_FUNCTION_SQL:
        spark.sql(statement.format(name=name))
    return name
