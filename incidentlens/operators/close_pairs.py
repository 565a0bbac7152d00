"""Counting pairs of events that lie close together, by distance and by days between them.

Events are counted by point and day. Points are compared once, whatever number of
events they have. For each two that are near each other, the days of the one with fewer
are looked up among those of the other, so pairs far apart in time are never made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from incidentlens.functions.geo import EARTH_RADIUS_KM, UNITS_PER_KM

# Pairs that are held in memory at once, about.
PAIRS_AT_ONCE = 1 << 21


def _members(firsts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Go through ranges of positions: each position next to the number of its range."""
    ends = np.cumsum(counts)
    at = done = 0
    while at < len(counts):
        upto = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
        some = counts[at:upto]
        shift = firsts[at:upto] - (ends[at:upto] - some - done)
        yield np.repeat(np.arange(at, upto), some), np.arange(ends[upto - 1] - done) + np.repeat(shift, some)
        at, done = upto, int(ends[upto - 1])


def _sums(kinds: np.ndarray, amounts: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Whole amounts summed by kind; in two parts, since numpy sums them as floating-point numbers."""
    high, low = (np.bincount(kinds, part, int(np.prod(shape))).astype(np.int64) for part in (amounts >> 24, amounts & 0xFFFFFF))
    return ((high << 24) + low).reshape(shape)


def _near_points(lat: np.ndarray, lon: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Each two different points within reach, once, and the first of ``ends`` that their distance doesn't exceed.

    Points stand in columns through space as wide as the reach, in order of height.
    """
    reach = (ends[-1] + 1) / UNITS_PER_KM / EARTH_RADIUS_KM
    up, around = np.radians(lat), np.radians(lon)
    space = np.stack([np.cos(up) * np.cos(around), np.cos(up) * np.sin(around), np.sin(up)])
    across, along, height = (space - space.min(axis=1, keepdims=True)) / reach
    across, along = across.astype(np.int64), along.astype(np.int64) + 1
    wide, high = along.max() + 2, height.max() + 3
    column = across * wide + along
    order = np.argsort(column * high + height, kind="stable")
    column, height, space, up, around = column[order], height[order], space[:, order], up[order], around[order]
    placed = column * high + height
    for step in (0, 1, wide - 1, wide, wide + 1):
        level = (column + step) * high + height
        first = np.searchsorted(placed, level - 1.001) if step else np.arange(1, len(order) + 1)
        for a, b in _members(first, np.maximum(np.searchsorted(placed, level + 1.001) - first, 0)):
            near = sum((axis[a] - axis[b]) ** 2 for axis in space) <= reach * reach
            a, b = a[near], b[near]
            term = np.sin((up[b] - up[a]) / 2) ** 2 + np.cos(up[a]) * np.cos(up[b]) * np.sin((around[b] - around[a]) / 2) ** 2
            units = np.floor(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(term, 0, 1))) * UNITS_PER_KM + 0.5)
            band = np.searchsorted(ends, units)
            near = band < len(ends)
            yield order[a[near]], order[b[near]], band[near]


def count_close_pairs(lat: np.ndarray, lon: np.ndarray, day: np.ndarray, n: np.ndarray, home: np.ndarray,
                      units: list[int], days: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Twice the number of close pairs of events: by distance, and by distance and days apart.

    There are ``n`` events at a point on a ``day``. ``units`` (of 0.1 m) and ``days`` are the upper
    ends of the bands; the first is 0 units. Only events at ``home`` meet others: a pair with one of
    them counts once, a pair of two counts twice.
    """
    units, days = np.array(units), np.array(days)
    near, soon = np.zeros(len(units), np.int64), np.zeros((len(units), len(days)), np.int64)
    if not home.any():
        return near, soon
    order = np.lexsort((day, lon, lat))
    lat, lon, day, n, home = (x[order] for x in (lat, lon, day, n, home))
    firsts = np.flatnonzero(np.append(True, (lat[1:] != lat[:-1]) | (lon[1:] != lon[:-1])))
    rows = np.diff(np.append(firsts, len(lat)))
    held, at_home = np.add.reduceat(n, firsts), home[firsts].astype(np.int64)
    far = days[-1]
    day = day.astype(np.int64) - day.min() + far
    span = day.max() + far + 1
    placed = np.repeat(np.arange(len(firsts)), rows) * span + day

    def meet(a: np.ndarray, b: np.ndarray, band: np.ndarray, weight: np.ndarray) -> None:
        fewer, more = np.where(rows[a] <= rows[b], a, b), np.where(rows[a] <= rows[b], b, a)
        for pair, row in _members(firsts[fewer], rows[fewer]):
            sought = more[pair] * span + day[row]
            first = np.searchsorted(placed, sought - far)
            met = np.searchsorted(placed, sought + far, side="right") - first
            some = np.flatnonzero(met)
            pair, row = pair[some], row[some]
            for which, other in _members(first[some], met[some]):
                one = row[which]
                apart = np.searchsorted(days, np.abs(day[one] - day[other]))
                soon[:] += _sums(band[pair[which]] * len(days) + apart, weight[pair[which]] * n[one] * n[other], soon.shape)

    for a, b, band in _near_points(lat[firsts], lon[firsts], units):
        weight = at_home[a] + at_home[b]
        some = weight > 0
        a, b, band, weight = a[some], b[some], band[some], weight[some]
        near += _sums(band, weight * held[a] * held[b], near.shape)
        meet(a, b, band, weight)
    # Events at one point meet each other in both directions, and themselves.
    own = np.flatnonzero(at_home)
    near[0] += (held[own] * (held[own] - 1)).sum()
    meet(own, own, np.zeros_like(own), np.ones_like(own))
    soon[0, 0] -= held[own].sum()
    return near, soon
