"""Nearest places, and station reports with more stations than fit into an expression."""

from __future__ import annotations

import math
import random

import pytest

from incidentlens import streaming
from incidentlens.operators.nearest_places import nearest_places
from incidentlens.plans import distances, places


def km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 12742 * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def units(*positions):
    return math.floor(km(*positions) * 10_000 + 0.5)


@pytest.mark.parametrize("swap_axes", [False, True])
def test_nearest_place_is_that_of_every_pair(spark, swap_axes):
    draw = random.Random(5)
    crowd = [(34 + draw.gauss(0, 0.02), -118.2 + draw.gauss(0, 0.02)) for _ in range(250)]
    far = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    edge = [(10.0, 179.999), (10.0, -179.999), (90.0, 0.0), (-90.0, 12.0), (89.9999, 180.0), (0.0, 0.0)]
    held = [(i, *p) for i, p in enumerate([*crowd, *far, *edge, crowd[3], crowd[3]])]
    points = [(34 + draw.gauss(0, 0.05), -118.2 + draw.gauss(0, 0.05)) for _ in range(150)]
    points += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    points += [*edge, crowd[3], (10.0, 180.0), (0.0, -118.0), (34.0, 0.0)]
    found = nearest_places(spark.createDataFrame([*points, points[0], (None, 1.0)], "lat double, lon double"),
                           spark.createDataFrame([*held, (900, None, 2.0)], "id long, lat double, lon double"), swap_axes)
    rows = {(r.lat, r.lon): (r.units, r.id) for r in found.collect()}
    turn = (lambda lat, lon: (lon, lat)) if swap_axes else (lambda lat, lon: (lat, lon))
    for point in set(points):
        scored = sorted((units(*turn(*point), *turn(lat, lon)), i) for i, lat, lon in held)
        got = rows.pop(point)
        # The last bit of a distance may round either way.
        assert got == scored[0] or (abs(got[0] - scored[0][0]) <= 1 and got[1] in {i for u, i in scored if u - scored[0][0] <= 1})
    assert not rows


def test_no_places_no_rows(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    assert nearest_places(points, spark.createDataFrame([], "id long, lat double, lon double")).count() == 0


@pytest.mark.parametrize("report", [
    distances.firearm_nearest_by_year, distances.weapon_nearest_by_division_swapped, distances.nearest_station_per_report,
    distances.incident_station_distances, distances.incident_station_pairs, distances.nearest_differs_from_assigned_by_area,
    streaming.stream_weapon_nearest_by_division])
def test_reports_are_the_same_with_many_stations(spark, data_root, monkeypatch, tmp_path, report):
    folder = f"{data_root}/sf0.001"
    output = {"output": str(tmp_path / "few")} if "stream" in report.__name__ else {}
    few = report(spark, folder, **output).collect()
    for module in (distances, streaming.extracts):
        monkeypatch.setattr(module, "site_index", lambda *_: None)
    output = {"output": str(tmp_path / "many")} if output else {}
    assert sorted(report(spark, folder, **output).collect(), key=str) == sorted(few, key=str)


def test_pairs_gather_stations_in_blocks(spark):
    stations = spark.createDataFrame([(i / 100, 34.0, i, "D", "a", i) for i in range(50)],
                                     "x double, y double, fid int, division string, location string, prec int")
    rows = spark.createDataFrame([(1, 34.0, 0.0), (2, 34.0, 0.1)], "dr_no long, lat double, lon double")
    pairs = distances.pairs_with_many(rows, stations, block=8).collect()
    assert sorted((r.dr_no, r.prec) for r in pairs) == [(d, p) for d in (1, 2) for p in range(50)]


def test_stations_move_to_the_middle_of_their_incidents(spark, data_root):
    rows = places.station_placement(spark, f"{data_root}/sf0.001", rounds=4).collect()
    incidents = [(r.lat, r.lon) for r in distances.load_incidents(spark, f"{data_root}/sf0.001")
                 .where("lat <> 0 AND lon <> 0").select("lat", "lon").collect()]
    stations = sorted(tuple(r) for r in places.read_stations(spark, f"{data_root}/sf0.001").select("prec", "y", "x").collect())

    def assigned():
        near = {}
        for point in incidents:
            best = min((km(*point, lat, lon), prec) for prec, lat, lon in stations)
            near.setdefault(best[1], []).append((best[0], *point))
        return near

    def mean(held, part):
        return sum(h[part] for h in held) / len(held) if held else None

    before = near = assigned()
    for _ in range(4):
        stations = [(p, mean(near[p], 1), mean(near[p], 2)) if p in near else (p, lat, lon) for p, lat, lon in stations]
        near = assigned()
    assert [r.prec for r in rows] == [s[0] for s in stations]
    for row, (prec, lat, lon) in zip(rows, stations, strict=True):
        held = near.get(prec, [])
        assert row.incident_count == len(held)
        assert (row.lat, row.lon) == pytest.approx((lat, lon))
        assert row.km_before == pytest.approx(mean(before.get(prec, []), 0))
        assert row.km_after == pytest.approx(mean(held, 0))
