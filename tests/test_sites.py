"""Nearest and assigned station logic on small hand-built tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from incidentlens.functions.geo import mean_km
from incidentlens.operators import sites as site_ops
from incidentlens.operators.sites import Site, SiteIndex, collect_sites
from incidentlens.plans.distances import mean_distance, nearest_per_report, with_assigned_station

STATION_DDL = "x double, y double, fid int, division string, location string, prec int"
INCIDENT_DDL = "dr_no long, area int, lat double, lon double, date_occ date"


def stations(spark, rows):
    return spark.createDataFrame(rows, STATION_DDL)


def python_units(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dlat = math.radians(lat2) - math.radians(lat1)
    dlon = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    a = min(1.0, max(0.0, a))
    km = 12742.0 * math.asin(math.sqrt(a))
    return math.floor(km * 10000.0 + 0.5), km * 10000.0


def test_eastern_station_wins_unless_axes_swapped(spark):
    st = stations(spark, [(-118.25, 34.06, 1, "NORTH", "a", 1), (-118.24, 34.05, 2, "EAST", "b", 2)])
    inc = spark.createDataFrame([(1, 1, 34.05, -118.25, None)], INCIDENT_DDL)
    plain = nearest_per_report(inc, SiteIndex(collect_sites(st))).first()
    swapped = nearest_per_report(inc, SiteIndex(collect_sites(st), swap_axes=True)).first()
    assert (plain.division, plain.units) == ("EAST", 9213)
    assert (swapped.division, swapped.units) == ("NORTH", 5263)


def test_tie_goes_to_lower_precinct_then_earlier_date(spark):
    st = stations(spark, [(-118.3, 34.1, 1, "B", "a", 7), (-118.3, 34.1, 2, "A", "b", 3)])
    import datetime as dt
    inc = spark.createDataFrame(
        [(5, 1, 34.0, -118.2, dt.date(2021, 5, 1)), (5, 1, 34.0, -118.2, dt.date(2020, 5, 1))],
        INCIDENT_DDL,
    )
    row = nearest_per_report(inc, SiteIndex(collect_sites(st)), date_tie_break=True).first()
    assert row.prec == 3 and row.division == "A"
    assert row.date_occ == dt.date(2020, 5, 1)


def test_repeated_report_counts_once_for_nearest_twice_for_assigned(spark):
    st = stations(spark, [(-118.25, 34.06, 1, "NORTH", "a", 1), (-118.24, 34.05, 2, "EAST", "b", 2)])
    inc = spark.createDataFrame(
        [(9, 1, 34.05, -118.25, None), (9, 1, 34.05, -118.25, None), (10, 21, 34.0, -118.2, None)],
        INCIDENT_DDL,
    )
    assigned = mean_distance(with_assigned_station(inc, st), "division").collect()
    assert [(r.division, r.incident_count) for r in assigned] == [("NORTH", 2)]
    nearest = nearest_per_report(inc, SiteIndex(collect_sites(st)))
    assert sorted(r.dr_no for r in nearest.collect()) == [9, 10]


def test_assigned_units_null_without_station(spark):
    st = stations(spark, [(-118.25, 34.06, 1, "NORTH", "a", 1)])
    index = SiteIndex(collect_sites(st))
    inc = spark.createDataFrame([(1, 1, 34.05, -118.25, None), (2, 5, 34.05, -118.25, None),
                                 (3, None, 34.05, -118.25, None)], INCIDENT_DDL)
    got = [r[0] for r in inc.select(index.assigned_units("area")).orderBy("dr_no").collect()]
    assert got == [11119, None, None]


@pytest.mark.parametrize("unrolled", [True, False])
def test_choice_matches_brute_force(spark, monkeypatch, unrolled):
    if not unrolled:
        monkeypatch.setattr(site_ops, "MAX_UNROLLED_SITES", 0)
    rnd = random.Random(7)
    sites = [Site(p, f"D{p}", 33.7 + rnd.random() * 0.6, -118.7 + rnd.random() * 0.6)
             for p in range(1, 22)]
    # a repeated position: two precincts at one point
    sites.append(Site(30, "TWIN", sites[0].lat, sites[0].lon))
    sites.sort(key=lambda s: (s.prec, s.division))
    points = [(i, 33.6 + rnd.random() * 0.9, -118.8 + rnd.random() * 0.9) for i in range(400)]
    points.append((1000, sites[0].lat, sites[0].lon))
    df = spark.createDataFrame(points, "id long, lat double, lon double")
    index = SiteIndex(sites)
    got = {r.id: (r.units, r.prec) for r in df.select(
        "id", index.choice_units(index.choice()).alias("units"),
        index.choice_prec(index.choice()).alias("prec")).collect()}
    for pid, lat, lon in points:
        scored = []
        for s in sites:
            units, raw = python_units(lat, lon, s.lat, s.lon)
            scored.append((units, s.prec, raw))
        best = min(scored)
        near_boundary = abs(best[2] - math.floor(best[2]) - 0.5) < 1e-6
        if not near_boundary:
            assert got[pid] == best[:2], pid
    assert got[1000] == (0, 1)


def test_pairs_cover_every_station(spark):
    st = stations(spark, [(-118.25, 34.06, 1, "N", "a", 1), (-118.24, 34.05, 2, "E", "b", 2),
                          (-118.30, 34.00, 3, "W", "c", 3)])
    index = SiteIndex(collect_sites(st))
    inc = spark.createDataFrame([(1, 1, 34.05, -118.25, None), (1, 1, 34.05, -118.25, None)],
                                INCIDENT_DDL)
    pairs = index.pairs(inc, "dr_no")
    assert pairs.count() == 6
    assert pairs.where(F.col("units") < 0).count() == 0


def test_site_table_bound(spark, monkeypatch):
    st = stations(spark, [(-118.0 - i / 100, 34.0, i, "D", "a", i) for i in range(5)])
    with pytest.raises(ValueError):
        collect_sites(st, max_sites=4)


def test_mean_is_exact_over_units(spark):
    df = spark.createDataFrame([(1, 3), (1, 4)], "k int, units long")
    assert df.groupBy("k").agg(mean_km(F.col("units")).alias("m")).first().m == pytest.approx(0.00035)
