"""Series of crimes and hotspot scores on small tables that the tests build."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np

from incidentlens.operators import close_pairs
from incidentlens.plans.patterns import hotspot_scores, linked_reports, near_repeats
from tests.test_places import units

DAY = dt.date(2020, 2, 25)
INCIDENTS = "dr_no long, crm_cd int, lat double, lon double, date_occ date"


def series_of(rows):
    """Groups of linked report numbers, by comparing every pair of rows."""
    group = {r[0]: {r[0]} for r in rows}
    for a in rows:
        for b in rows:
            if (a[1] == b[1] and abs((a[4] - b[4]).days) <= 7 and group[a[0]] is not group[b[0]]
                    and units(*a[2:4], *b[2:4]) <= 2000):
                group[a[0]] |= group[b[0]]
                for number in group[a[0]]:
                    group[number] = group[a[0]]
    return {number: min(held) for number, held in group.items() if len(held) > 1}


def test_series_equal_those_of_every_pair(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(150), draw.choice([1, 1, 2]), 34 + draw.randrange(12) * 0.0011, -118 + draw.randrange(12) * 0.0013,
             DAY + dt.timedelta(days=draw.randrange(150))) for _ in range(220)]
    # One busy corner, and one report number at two places.
    rows += [(1000 + i, 3, 34.5, -118.5, DAY + dt.timedelta(days=i % 40)) for i in range(200)]
    rows += [(2000, 4, 34.6, -118.6, DAY), (2000, 4, 34.9, -118.9, DAY), (2001, 4, 34.9, -118.9, DAY)]
    found = linked_reports(spark.createDataFrame([*rows, rows[0]], INCIDENTS)).collect()
    expected = series_of(rows)
    assert {r.dr_no: r.series_id for r in found} == expected and len(found) == len(expected)
    busy = next(r for r in found if r.dr_no == 1007)
    assert (busy.report_count, busy.first_date, busy.last_date) == (200, DAY, DAY + dt.timedelta(days=39))


def test_series_of_nothing(spark):
    assert linked_reports(spark.createDataFrame([(1, 2, 0.0, 0.0, DAY), (2, 2, 34.0, 1.0, None)], INCIDENTS)).count() == 0


def test_even_years_have_no_score(spark):
    cells = spark.createDataFrame([(2020, 1, 1, 5), (2020, 9, 9, 5), (2021, 1, 1, 3), (2022, 1, 1, 1), (2022, 1, 2, 9)],
                                  "year int, cell_lat int, cell_lon int, incident_count long")
    assert {r.score for r in hotspot_scores(cells).collect()} == {None}


def test_close_pairs_are_made_in_small_portions(monkeypatch):
    monkeypatch.setattr(close_pairs, "PAIRS_AT_ONCE", 50)
    made = []
    members = close_pairs._members
    monkeypatch.setattr(close_pairs, "_members", lambda *ranges: (made.append(len(x[0])) or x for x in members(*ranges)))
    draw = np.random.default_rng(5)
    # Around the pole and on both sides of 180 degrees; the last points have a thousand days each.
    lat = np.concatenate([90 - draw.random(60) / 200, draw.random(60) / 200, np.repeat([34.0, 34.001], 1000)]).round(4)
    lon = np.concatenate([draw.random(60) * 360 - 180, 180.002 - draw.random(60) / 200, np.full(2000, -118.0)]).round(4)
    lon = np.where(lon > 180, lon - 360, lon)
    day = np.concatenate([draw.integers(0, 60, 120), np.tile(np.arange(1000) * 30, 2)])
    rows = list(dict.fromkeys(zip(lat.tolist(), lon.tolist(), day.tolist(), strict=True)))
    n = draw.integers(1, 4, len(rows))
    home = np.array([lon > -179.999 for _, lon, _ in rows])
    near, soon = close_pairs.count_close_pairs(*map(np.array, zip(*rows, strict=True)), n, home, [0, 1000, 4000], [7, 28])
    # A portion holds 50 pairs or one point's days. Of the four million pairs at the two points, few are near in time.
    assert max(made) <= 1000 and sum(made) < 20_000
    wanted = np.zeros((3, 2), int)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if home[i] and abs(a[2] - b[2]) <= 28 and abs(a[0] - b[0]) < 0.01 and (apart := units(*a[:2], *b[:2])) <= 4000:
                wanted[(apart > 0) + (apart > 1000), int(abs(a[2] - b[2]) > 7)] += n[i] * (n[j] - (i == j))
    assert soon.tolist() == wanted.tolist() and near[2] >= soon[2].sum() > 0


def test_near_repeats_equal_those_of_every_pair(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice([1, 1, 2, None]), 34 + draw.randrange(40) * 0.0011, -118 + draw.randrange(40) * 0.0013,
             DAY + dt.timedelta(days=draw.randrange(90))) for i in range(400)]
    pairs = Counter()
    for a in rows:
        for b in rows[:a[0]]:
            apart, days = units(*a[2:4], *b[2:4]), abs((a[4] - b[4]).days)
            if a[1] and a[1] == b[1] and apart <= 4000 and days <= 28:
                pairs[a[1], -(-apart // 1000) * 100, max(7, -(-days // 7) * 7)] += 1
    found = near_repeats(spark.createDataFrame(rows, INCIDENTS)).collect()
    assert {(r.crm_cd, r.within_m, r.within_days): r.pair_count for r in found if r.pair_count} == pairs
