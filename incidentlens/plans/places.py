"""Incidents and the places around them: sites, geocoded points and better station positions.

The tables of places may be of any size. Each distinct position of an
incident looks for its nearest place once (see ``operators.nearest_places``),
however many incidents it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.geo import haversine_km, is_located, units_to_km
from incidentlens.functions.parsing import first_zip
from incidentlens.operators.nearest_places import nearest_places
from incidentlens.operators.sites import Site, collect_sites
from incidentlens.plans import check_sql
from incidentlens.session import materialize
from incidentlens.sources.extracts import load_incidents
from incidentlens.sources.lookups import read_geocodes, read_sites, read_stations

PLACEMENT_ROUNDS = 20


def nearest_site_per_report(incidents: DataFrame, sites: DataFrame, swap_axes: bool = False) -> DataFrame:
    """Nearest of ``sites`` (``id``, ``lat``, ``lon``) to any row of each report number.

    Returns ``dr_no``, ``units`` and ``id``; the least rounded distance wins, then the lower id.
    """
    rows = incidents.where(is_located()).select("dr_no", "lat", "lon")
    near = nearest_places(rows, sites, swap_axes)
    chosen = rows.join(near, ["lat", "lon"]).groupBy("dr_no").agg(F.min(F.struct("units", "id")).alias("choice"))
    return chosen.select("dr_no", "choice.*")


def stations_beyond_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report number with a located row: the nearest of all police sites, and its distance."""
    sites = read_sites(spark, data_dir).where(is_located()).withColumnRenamed("site_id", "id")
    chosen = nearest_site_per_report(load_incidents(spark, data_dir), sites)
    return chosen.select("dr_no", F.col("id").alias("site_id"), units_to_km(F.col("units")).alias("distance_km"))


def zip_for_every_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ZIP code for each located incident position: that of the nearest geocoded point.

    ``distance_km`` is 0 where the position itself is geocoded, so a reader
    can tell exact codes from borrowed ones. Without any geocoded ZIP both
    are NULL.
    """
    points = (load_incidents(spark, data_dir).where(is_located())
              .groupBy("lat", "lon").agg(F.count("*").alias("incident_count")))
    codes = read_geocodes(spark, data_dir).select("lat", "lon", first_zip("zipcode").alias("id")).where("id IS NOT NULL")
    near = nearest_places(points, codes)
    return points.join(near, ["lat", "lon"], "left").select(
        "lat", "lon", F.col("id").alias("zip_code"), units_to_km(F.col("units")).alias("distance_km"), "incident_count")


def _assigned(points: DataFrame, stations: list[Site]) -> DataFrame:
    """Each point with the number of its nearest station in the list, and their distance in km."""
    positions = F.array(*[F.struct(F.lit(s.lat).alias("lat"), F.lit(s.lon).alias("lon")) for s in stations])
    distances = F.transform(positions, lambda s: haversine_km("lat", "lon", s["lat"], s["lon"]))
    nearest = F.array_position("km", F.array_min("km")) - 1
    return points.select("*", distances.alias("km")).select(
        "lat", "lon", "incident_count", nearest.alias("station"), F.array_min("km").alias("km"))


def _per_station(points: DataFrame, stations: list[Site]) -> dict[int, tuple]:
    """Incidents, mean position and mean distance of those nearest to each station that has any."""
    weight = F.col("incident_count")
    held = _assigned(points, stations).groupBy("station").agg(
        F.sum(weight).alias("n"), *(F.sum(F.col(c) * weight).alias(c) for c in ("lat", "lon", "km")))
    return {r.station: (r.n, r.lat / r.n, r.lon / r.n, r.km / r.n) for r in held.collect()}


def station_placement(spark: SparkSession, data_dir: str, rounds: int = PLACEMENT_ROUNDS) -> DataFrame:
    """Where the stations would stand closer to incidents, and by how much.

    Each round moves every station to the mean position of the incidents
    nearest to it. Between rounds only the stations' positions are kept, a
    table whose size is checked; incidents stay where they are, one row for
    each distinct position.
    """
    points = materialize(load_incidents(spark, data_dir).where("lat <> 0 AND lon <> 0")
                         .groupBy("lat", "lon").agg(F.count("*").alias("incident_count")))
    stations = collect_sites(read_stations(spark, data_dir))
    held = first = _per_station(points, stations) if stations else {}
    for _ in range(rounds):
        stations = [Site(s.prec, s.division, *held[i][1:3]) if i in held else s for i, s in enumerate(stations)]
        held = _per_station(points, stations) if stations else {}
    nothing = (0, None, None, None)
    return spark.createDataFrame(
        [(s.prec, s.division, s.lat, s.lon, held.get(i, nothing)[0], first.get(i, nothing)[3], held.get(i, nothing)[3])
         for i, s in enumerate(stations)],
        "prec int, division string, lat double, lon double, incident_count bigint, km_before double, km_after double")


# DuckDB statements of the same results over the raw tables, for tests: every pair is measured.
_POINTS = f"""WITH inc AS ({check_sql.TYPED_INCIDENTS}),
points AS (SELECT lat, lon, CAST(count(*) AS BIGINT) AS incident_count FROM inc WHERE {check_sql.LOCATED} GROUP BY 1, 2)"""

STATIONS_BEYOND_BOUND_DUCKDB = f"""{_POINTS},
pairs AS (SELECT p.lat, p.lon, {check_sql.km_units('p.lat', 'p.lon', 's.lat', 's.lon')} AS units, s.site_id
          FROM points p CROSS JOIN (SELECT * FROM station_sites WHERE {check_sql.LOCATED}) s),
near AS (SELECT lat, lon, min((units, site_id)) AS k FROM pairs GROUP BY 1, 2),
chosen AS (SELECT dr_no, min(k) AS k FROM inc JOIN near USING (lat, lon) GROUP BY 1)
SELECT dr_no, k[2] AS site_id, k[1] / 1e4 AS distance_km FROM chosen"""

ZIP_FOR_EVERY_POINT_DUCKDB = f"""{_POINTS},
codes AS (SELECT DISTINCT lat, lon, {check_sql.first_zip('zipcode')} AS zip FROM geocodes),
pairs AS (SELECT p.lat, p.lon, {check_sql.km_units('p.lat', 'p.lon', 'c.lat', 'c.lon')} AS units, c.zip
          FROM points p CROSS JOIN codes c WHERE c.zip IS NOT NULL),
near AS (SELECT lat, lon, min((units, zip)) AS k FROM pairs GROUP BY 1, 2)
SELECT lat, lon, k[2] AS zip_code, k[1] / 1e4 AS distance_km, incident_count
FROM points LEFT JOIN near USING (lat, lon)"""
