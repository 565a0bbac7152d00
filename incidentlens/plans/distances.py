"""Distances from armed incidents to their assigned and their nearest station.

Assigned-station reports join incidents to the station table on
``area = prec``; the station side is broadcast after its size is checked.
Nearest-station reports never join rows with stations: each row computes its
distance to every station in one generated loop (see ``operators.sites``),
and the per-report choice is a ``min`` over one long, so a report number repeated across both extracts collapses in a hash
aggregate with a map-side partial step.

Every distance is haversine km on a sphere of radius 6371, rounded half up
to four decimals. ``swap_axes=True`` reproduces extracts whose distance
helper read latitude as longitude and the reverse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.geo import (
    haversine_km,
    is_located,
    km_units,
    mean_km,
    register_distance_function,
    units_to_km,
)
from incidentlens.operators.joins import broadcast_if_small
from incidentlens.operators.nearest_places import nearest_places
from incidentlens.operators.sites import MAX_SITES, SiteIndex, SiteTableTooLarge, collect_sites
from incidentlens.plans import check_sql
from incidentlens.session import new_output_dir
from incidentlens.sources.extracts import load_incidents
from incidentlens.sources.lookups import read_stations
from incidentlens.sources.sinks import write_table

FIREARM_CODES = (100, 199)


# -- row selections ---------------------------------------------------------

def located(incidents: DataFrame) -> DataFrame:
    """Rows with both coordinates present and not both zero."""
    return incidents.where(is_located("lat", "lon"))


def armed(incidents: DataFrame, firearm: bool) -> DataFrame:
    """Located rows with a weapon code; with ``firearm`` only codes 100-199."""
    code = F.col("weapon_used_cd")
    cond = code.between(*FIREARM_CODES) if firearm else code.isNotNull()
    return located(incidents).where(cond)


def site_index(spark: SparkSession, data_dir: str, swap_axes: bool = False) -> SiteIndex | None:
    """The station table as literal sites, or None where it holds too many for that."""
    try:
        return SiteIndex(collect_sites(read_stations(spark, data_dir)), swap_axes)
    except SiteTableTooLarge:
        return None


# -- assigned station -------------------------------------------------------

def with_assigned_station(incidents: DataFrame, stations: DataFrame,
                          swap_axes: bool = False) -> DataFrame:
    """Join each row to the station with ``prec = area``; add ``units``.

    Rows whose area matches no station drop out; a repeated precinct would
    repeat the row, as a join does.
    """
    st = stations.select("prec", "division", F.col("y").alias("st_lat"), F.col("x").alias("st_lon"))
    joined = incidents.join(broadcast_if_small(st, MAX_SITES), F.col("area") == F.col("prec"))
    units = km_units(haversine_km("lat", "lon", "st_lat", "st_lon", swap_axes))
    return joined.withColumn("units", units)


def mean_distance(df: DataFrame, key, count_name: str = "incident_count") -> DataFrame:
    """Mean rounded distance and row count per key."""
    return df.groupBy(key).agg(
        mean_km(F.col("units")).alias("average_distance"),
        F.count(F.lit(1)).alias(count_name),
    )


def firearm_assigned_by_year(spark: SparkSession, data_dir: str,
                             swap_axes: bool = False) -> DataFrame:
    """Mean distance from located firearm incidents to their own area's station, per year."""
    inc = armed(load_incidents(spark, data_dir), firearm=True).where(F.col("date_occ").isNotNull())
    joined = with_assigned_station(inc, read_stations(spark, data_dir), swap_axes)
    return mean_distance(joined, F.year("date_occ").alias("year")).orderBy("year")


def weapon_assigned_by_division(spark: SparkSession, data_dir: str,
                                swap_axes: bool = False) -> DataFrame:
    """Mean distance from located armed incidents to their own station, per division."""
    inc = armed(load_incidents(spark, data_dir), firearm=False)
    joined = with_assigned_station(inc, read_stations(spark, data_dir), swap_axes)
    return mean_distance(joined, "division").orderBy(F.col("incident_count").desc(), "division")


def firearm_assigned_by_year_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """``firearm_assigned_by_year`` with latitude and longitude swapped."""
    return firearm_assigned_by_year(spark, data_dir, swap_axes=True)


def weapon_assigned_by_division_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """``weapon_assigned_by_division`` with latitude and longitude swapped."""
    return weapon_assigned_by_division(spark, data_dir, swap_axes=True)


# -- nearest station --------------------------------------------------------

def nearest_per_report(rows: DataFrame, index: SiteIndex, date_tie_break: bool = False) -> DataFrame:
    """One row per report number: its nearest (row, station) pair.

    Least rounded distance wins, ties go to the lower precinct and, with
    ``date_tie_break``, then to the earlier occurrence date. Returns
    ``dr_no, prec, division, units`` and, with the tie-break, ``date_occ``.
    """
    choices = index.choices(rows, "dr_no", *(["date_occ"] if date_tie_break else []))
    key = index.dated_choice(F.col("choice"), F.col("date_occ")) if date_tie_break else F.col("choice")
    best = choices.groupBy("dr_no").agg(F.min(key).alias("key"))
    undated = SiteIndex.undated(F.col("key")) if date_tie_break else F.col("key")
    cols = [
        "dr_no",
        index.choice_prec(undated).alias("prec"),
        index.choice_division(undated).alias("division"),
        index.choice_units(undated).alias("units"),
    ]
    if date_tie_break:
        cols.append(SiteIndex.dated_date(F.col("key")).alias("date_occ"))
    return best.select(*cols)


def with_nearest_station(rows: DataFrame, stations: DataFrame, swap_axes: bool = False) -> DataFrame:
    """Add ``nearest_units`` and ``nearest_prec`` to located rows, for any number of stations.

    Each distinct point looks for its station once (``operators.nearest_places``).
    """
    places = stations.select(F.col("prec").alias("id"), F.col("y").alias("lat"), F.col("x").alias("lon"))
    near = nearest_places(rows, places.where("id IS NOT NULL"), swap_axes).select(
        "lat", "lon", F.col("units").alias("nearest_units"), F.col("id").alias("nearest_prec"))
    return rows.join(near, ["lat", "lon"])


def nearest_per_report_of_many(rows: DataFrame, stations: DataFrame, swap_axes: bool = False,
                               date_tie_break: bool = False) -> DataFrame:
    """``nearest_per_report`` for station tables too large to inline."""
    order = ["nearest_units", "nearest_prec"] + (["date_occ"] if date_tie_break else [])
    best = (with_nearest_station(rows, stations, swap_axes)
            .groupBy("dr_no").agg(F.min(F.struct(*order)).alias("best")).select("dr_no", "best.*")
            .withColumnsRenamed({"nearest_units": "units", "nearest_prec": "prec"}))
    names = stations.groupBy("prec").agg(F.min("division").alias("division"))
    cols = ["dr_no", "prec", "division", "units"] + (["date_occ"] if date_tie_break else [])
    return best.join(broadcast_if_small(names), "prec").select(*cols)


def nearest_for_reports(rows: DataFrame, spark: SparkSession, data_dir: str,
                        swap_axes: bool = False, date_tie_break: bool = False) -> DataFrame:
    """Nearest station per report: literal sites when the table is small, else a search."""
    index = site_index(spark, data_dir, swap_axes)
    if index is None:
        return nearest_per_report_of_many(rows, read_stations(spark, data_dir), swap_axes, date_tie_break)
    return nearest_per_report(rows, index, date_tie_break)


def firearm_nearest_by_year(spark: SparkSession, data_dir: str,
                            swap_axes: bool = False) -> DataFrame:
    """Mean distance from firearm incidents to their nearest station, once per report."""
    inc = armed(load_incidents(spark, data_dir), firearm=True).where(F.col("date_occ").isNotNull())
    kept = nearest_for_reports(inc, spark, data_dir, swap_axes, date_tie_break=True)
    return mean_distance(kept, F.year("date_occ").alias("year")).orderBy("year")


def weapon_nearest_by_division(spark: SparkSession, data_dir: str,
                               swap_axes: bool = False) -> DataFrame:
    """Mean distance from armed incidents to their nearest station, per its division."""
    inc = armed(load_incidents(spark, data_dir), firearm=False)
    kept = nearest_for_reports(inc, spark, data_dir, swap_axes)
    return mean_distance(kept, "division").orderBy(F.col("incident_count").desc(), "division")


def firearm_nearest_by_year_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """``firearm_nearest_by_year`` with latitude and longitude swapped throughout."""
    return firearm_nearest_by_year(spark, data_dir, swap_axes=True)


def weapon_nearest_by_division_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """``weapon_nearest_by_division`` with latitude and longitude swapped throughout."""
    return weapon_nearest_by_division(spark, data_dir, swap_axes=True)


def nearest_station_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report number with a located row: nearest station and distance."""
    inc = located(load_incidents(spark, data_dir))
    kept = nearest_for_reports(inc, spark, data_dir)
    return kept.select("dr_no", "prec", "division", units_to_km(F.col("units")).alias("distance_km"))


# -- per-row distances ------------------------------------------------------

def station_distances(incidents: DataFrame, index: SiteIndex) -> DataFrame:
    """Per located row: distance to its own area's station and to the nearest one, in units."""
    choice = index.choice("lat", "lon")
    return located(incidents).select(
        "dr_no",
        "area",
        index.assigned_units("area").alias("assigned_units"),
        index.choice_prec(choice).alias("nearest_prec"),
        index.choice_units(choice).alias("nearest_units"),
    )


def station_distances_of_many(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """``station_distances`` for station tables too large to inline."""
    rows = located(incidents).select("dr_no", "area", "lat", "lon")
    by_point = rows.select("area", "lat", "lon").distinct()
    own = with_assigned_station(by_point, stations).groupBy("area", "lat", "lon").agg(
        F.min("units").alias("assigned_units"))
    return with_nearest_station(rows, stations).join(own, ["area", "lat", "lon"], "left").select(
        "dr_no", "area", "assigned_units", "nearest_prec", "nearest_units")


def distances_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """``station_distances`` of the extracts, for any number of stations."""
    index, incidents = site_index(spark, data_dir), load_incidents(spark, data_dir)
    if index is None:
        return station_distances_of_many(incidents, read_stations(spark, data_dir))
    return station_distances(incidents, index)


def incident_station_distances(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """Write the per-incident distance table and return it as written."""
    path = output or new_output_dir(spark, "incident_station_distances")
    write_table(distances_per_row(spark, data_dir).select(
        "dr_no", "area", units_to_km(F.col("assigned_units")).alias("assigned_km"), "nearest_prec",
        units_to_km(F.col("nearest_units")).alias("nearest_km")), path)
    return spark.read.parquet(path)


def pairs_with_many(rows: DataFrame, stations: DataFrame, block: int = MAX_SITES) -> DataFrame:
    """``SiteIndex.pairs`` for station tables too large to inline.

    Stations are gathered in blocks of a set size; a row meets each block
    once and is written out beside its stations there.
    """
    held = stations.where("y IS NOT NULL AND x IS NOT NULL AND prec IS NOT NULL")
    blocks = -(-held.count() // block)
    gathered = held.groupBy(F.pmod(F.xxhash64("prec", "x", "y", "fid"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("prec", "division", "y", "x")).alias("stations"))
    beside = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(gathered, "block")
    return beside.select("dr_no", "lat", "lon", F.inline("stations")).select(
        "dr_no", "prec", "division", km_units(haversine_km("lat", "lon", "y", "x")).alias("units"))


def incident_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located incident row paired with every station, with their distance.

    The pairs are generated from arrays of stations, so rows aren't joined with
    them one by one; output grows as rows times stations, which is what this
    report asks for.
    """
    index = site_index(spark, data_dir)
    inc = located(load_incidents(spark, data_dir)).select("dr_no", "lat", "lon")
    pairs = pairs_with_many(inc, read_stations(spark, data_dir)) if index is None else index.pairs(inc, "dr_no")
    return pairs.select("dr_no", "prec", units_to_km(F.col("units")).alias("distance_km"))


def nearest_differs_from_assigned_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: located rows nearer to another station than to their own."""
    rows = distances_per_row(spark, data_dir).where("assigned_units IS NOT NULL")
    return (
        rows.groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("located_count"),
            F.count(F.when(F.col("nearest_units") < F.col("assigned_units"), 1)).alias("misassigned_count"),
        )
        .withColumn("misassigned_share", F.col("misassigned_count") / F.col("located_count"))
        .orderBy("area")
    )


# -- SQL surface ------------------------------------------------------------

DISTANCE_SQL = """
SELECT c.dr_no, s.prec, {fn}(c.lat, c.lon, s.y, s.x) AS distance_km
FROM {incidents} c
JOIN {stations} s ON c.area = s.prec
"""


def distance_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL statement that calls the registered distance function per joined row."""
    fn = register_distance_function(spark)
    load_incidents(spark, data_dir).createOrReplaceTempView("incidents")
    read_stations(spark, data_dir).createOrReplaceTempView("stations")
    return spark.sql(DISTANCE_SQL.format(fn=fn, incidents="incidents", stations="stations"))


# -- distribution of nearest distances ---------------------------------------

def nearest_distance_percentiles_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of nearest-station distance per division.

    ``percentile_disc`` keeps one counter per distinct value; distances are
    whole units, so its state is bounded by the distance range, not by the
    number of rows, and it merges map-side partial states.
    """
    inc = armed(load_incidents(spark, data_dir), firearm=False)
    kept = nearest_for_reports(inc, spark, data_dir)
    return (
        kept.groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY units)").alias("median_units"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY units)").alias("p90_units"),
        )
        .select(
            "division",
            "incident_count",
            units_to_km(F.col("median_units")).alias("median_km"),
            units_to_km(F.col("p90_units")).alias("p90_km"),
        )
        .orderBy("division")
    )


def approx_distance_percentiles_by_division(spark: SparkSession, data_dir: str,
                                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per division (rank error 1/accuracy)."""
    inc = armed(load_incidents(spark, data_dir), firearm=False)
    kept = nearest_for_reports(inc, spark, data_dir)
    q = F.percentile_approx("units", [0.5, 0.9], accuracy)
    return (
        kept.groupBy("division")
        .agg(F.count(F.lit(1)).alias("incident_count"), q.alias("q"))
        .select(
            "division",
            "incident_count",
            units_to_km(F.col("q")[0]).alias("median_km"),
            units_to_km(F.col("q")[1]).alias("p90_km"),
        )
        .orderBy("division")
    )


# DuckDB statements of the same results over the raw tables, for tests.
_INC = f"WITH inc AS ({check_sql.TYPED_INCIDENTS})"
_LOC = check_sql.LOCATED


def _assigned_sql(firearm: bool, by_year: bool, swap: bool) -> str:
    weapon = "weapon_used_cd BETWEEN 100 AND 199" if firearm else "weapon_used_cd IS NOT NULL"
    date = " AND date_occ IS NOT NULL" if firearm else ""
    key = "CAST(year(c.date_occ) AS INTEGER) AS year" if by_year else "s.division"
    order = "1" if by_year else "3 DESC, 1"
    units = check_sql.km_units("c.lat", "c.lon", "s.y", "s.x", swap)
    return f"""{_INC},
c AS (SELECT * FROM inc WHERE {_LOC} AND {weapon}{date})
SELECT {key}, CAST(sum({units}) AS DOUBLE) / count(*) / 1e4 AS average_distance,
       CAST(count(*) AS BIGINT) AS incident_count
FROM c JOIN police_stations s ON c.area = s.prec GROUP BY 1 ORDER BY {order}"""


def _nearest_sql(firearm: bool, by_year: bool, swap: bool) -> str:
    weapon = "weapon_used_cd BETWEEN 100 AND 199" if firearm else "weapon_used_cd IS NOT NULL"
    date = " AND date_occ IS NOT NULL" if firearm else ""
    units = check_sql.km_units("c.lat", "c.lon", "s.y", "s.x", swap)
    key = "CAST(year(date_occ) AS INTEGER) AS year" if by_year else "division"
    order = "1" if by_year else "3 DESC, 1"
    return f"""{_INC},
c AS (SELECT * FROM inc WHERE {_LOC} AND {weapon}{date}),
p AS (SELECT c.dr_no, c.date_occ, s.prec, s.division, {units} AS units
      FROM c CROSS JOIN police_stations s),
k AS (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY units, prec, date_occ) AS rn FROM p)
SELECT {key}, CAST(sum(units) AS DOUBLE) / count(*) / 1e4 AS average_distance,
       CAST(count(*) AS BIGINT) AS incident_count
FROM k WHERE rn = 1 GROUP BY 1 ORDER BY {order}"""


FIREARM_ASSIGNED_BY_YEAR_DUCKDB = _assigned_sql(True, True, False)
WEAPON_ASSIGNED_BY_DIVISION_DUCKDB = _assigned_sql(False, False, False)
FIREARM_ASSIGNED_BY_YEAR_SWAPPED_DUCKDB = _assigned_sql(True, True, True)
WEAPON_ASSIGNED_BY_DIVISION_SWAPPED_DUCKDB = _assigned_sql(False, False, True)
FIREARM_NEAREST_BY_YEAR_DUCKDB = _nearest_sql(True, True, False)
WEAPON_NEAREST_BY_DIVISION_DUCKDB = _nearest_sql(False, False, False)
FIREARM_NEAREST_BY_YEAR_SWAPPED_DUCKDB = _nearest_sql(True, True, True)
WEAPON_NEAREST_BY_DIVISION_SWAPPED_DUCKDB = _nearest_sql(False, False, True)

_PAIRS = f"""{_INC},
c AS (SELECT * FROM inc WHERE {_LOC}),
p AS (SELECT c.dr_no, c.area, c.date_occ, s.prec, s.division,
             {check_sql.km_units('c.lat', 'c.lon', 's.y', 's.x')} AS units, c.row_id
      FROM (SELECT *, row_number() OVER () AS row_id FROM c) c CROSS JOIN police_stations s)"""

INCIDENT_STATION_PAIRS_DUCKDB = f"""{_PAIRS}
SELECT dr_no, prec, units / 1e4 AS distance_km FROM p"""

NEAREST_STATION_PER_REPORT_DUCKDB = f"""{_PAIRS},
k AS (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY units, prec, date_occ) AS rn FROM p)
SELECT dr_no, prec, division, units / 1e4 AS distance_km FROM k WHERE rn = 1"""

INCIDENT_STATION_DISTANCES_DUCKDB = f"""{_PAIRS},
r AS (SELECT row_id, any_value(dr_no) AS dr_no, any_value(area) AS area,
             min(units) FILTER (WHERE prec = area) AS assigned,
             arg_min(prec, units * 1000000 + prec) AS nearest_prec, min(units) AS nearest
      FROM p GROUP BY row_id)
SELECT dr_no, area, assigned / 1e4 AS assigned_km, nearest_prec,
       nearest / 1e4 AS nearest_km FROM r"""

NEAREST_DIFFERS_FROM_ASSIGNED_BY_AREA_DUCKDB = f"""{_PAIRS},
r AS (SELECT row_id, any_value(area) AS area,
             min(units) FILTER (WHERE prec = area) AS assigned, min(units) AS nearest
      FROM p GROUP BY row_id)
SELECT area, CAST(count(*) AS BIGINT) AS located_count,
       CAST(count(*) FILTER (WHERE nearest < assigned) AS BIGINT) AS misassigned_count,
       count(*) FILTER (WHERE nearest < assigned) / count(*) AS misassigned_share
FROM r WHERE assigned IS NOT NULL GROUP BY area ORDER BY area"""

DISTANCE_SQL_FUNCTION_DUCKDB = f"""{_INC}
SELECT c.dr_no, s.prec, {check_sql.km_units('c.lat', 'c.lon', 's.y', 's.x')} / 1e4 AS distance_km
FROM inc c JOIN police_stations s ON c.area = s.prec"""

NEAREST_DISTANCE_PERCENTILES_BY_DIVISION_DUCKDB = f"""{_INC},
c AS (SELECT * FROM inc WHERE {_LOC} AND weapon_used_cd IS NOT NULL),
p AS (SELECT c.dr_no, c.date_occ, s.prec, s.division,
             {check_sql.km_units('c.lat', 'c.lon', 's.y', 's.x')} AS units
      FROM c CROSS JOIN police_stations s),
k AS (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY units, prec, date_occ) AS rn FROM p),
kept AS (SELECT division, units FROM k WHERE rn = 1),
ranked AS (SELECT division, units,
                  row_number() OVER (PARTITION BY division ORDER BY units) AS i,
                  count(*) OVER (PARTITION BY division) AS n FROM kept)
SELECT division, CAST(any_value(n) AS BIGINT) AS incident_count,
       min(units) FILTER (WHERE i >= 0.5 * n) / 1e4 AS median_km,
       min(units) FILTER (WHERE i >= 0.9 * n) / 1e4 AS p90_km
FROM ranked GROUP BY division ORDER BY division"""
