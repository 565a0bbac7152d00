"""Distances from incidents to a small, fixed set of sites (police stations).

The station table is a lookup of bounded size (checked when it is loaded).
Instead of a cross join, each incident row computes its distance to every
station inside one projection: the station coordinates are literals, so the
per-station terms constant-fold and the whole computation runs in
whole-stage generated code with no join and no shuffle.

The nearest station is encoded as one long, the distance above an ``index``
where ``index`` orders the stations by precinct. Ordering by that long is
ordering by (rounded distance, precinct), so "least distance, ties to the
lower precinct" is a plain ``min``, which Spark aggregates with a hash
aggregate and a map-side partial step. A date can be packed below it for a
further tie-break.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.geo import (
    haversine_km,
    haversine_km_sql,
    km_units,
    km_units_sql,
    sql_double,
)

# Up to this many sites the per-site distances are written out as separate
# expressions; above it they are evaluated over an array literal.
MAX_UNROLLED_SITES = 64
# The largest site table accepted. Its rows are read once on the driver.
MAX_SITES = 4096

# Dates are packed as days after 0001-01-01, which fit in 22 bits.
_DATE_BITS = 22
_DAY_OFFSET = 719_162  # days from 0001-01-01 to 1970-01-01
# Largest possible rounded distance in units: half the circumference.
_MAX_UNITS = 200_160_000


class SiteTableTooLarge(ValueError):
    """The site table exceeds the bound for literal sites."""


@dataclass(frozen=True)
class Site:
    """One station: precinct number, division name and position in degrees."""

    prec: int
    division: str | None
    lat: float
    lon: float


def collect_sites(stations: DataFrame, max_sites: int = MAX_SITES) -> list[Site]:
    """Read a station table (columns prec, division, y, x) into a sorted list.

    Stations without a position or precinct cannot be matched and are
    skipped. Raises when the table holds more than ``max_sites`` rows, so
    the literal expressions built from it stay bounded.
    """
    rows = (
        stations.where(F.col("y").isNotNull() & F.col("x").isNotNull() & F.col("prec").isNotNull())
        .select("prec", "division", "y", "x")
        .limit(max_sites + 1)
        .collect()
    )
    if len(rows) > max_sites:
        raise SiteTableTooLarge(
            f"station table has more than {max_sites} rows; nearest-station search "
            "over literal sites is bounded by that size"
        )
    sites = [Site(int(r.prec), r.division, float(r.y), float(r.x)) for r in rows]
    return sorted(sites, key=lambda s: (s.prec, s.division or "", s.lat, s.lon))


class SiteIndex:
    """Distance expressions from a point to each of a fixed list of sites."""

    def __init__(self, sites: list[Site], swap_axes: bool = False):
        if not sites:
            raise ValueError("no sites to measure against")
        self.sites = sites
        self.swap_axes = swap_axes
        self.n = len(sites)
        self.bits = (self.n - 1).bit_length()

    # -- per-site distances -------------------------------------------------

    def _sites_literal(self) -> Column:
        return F.array(*[
            F.struct(F.lit(s.lat).alias("lat"), F.lit(s.lon).alias("lon")) for s in self.sites
        ])

    def units_sql(self, site: Site, lat: str, lon: str) -> str:
        """Spark SQL text of the rounded distance in units to one site."""
        km = haversine_km_sql(lat, lon, sql_double(site.lat), sql_double(site.lon), self.swap_axes)
        return km_units_sql(km)

    def choice(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Nearest site as a long, units above the site's index; NULL without a position.

        ``lat`` and ``lon`` name columns. Up to ``MAX_UNROLLED_SITES`` the
        per-site terms are written out as one SQL expression (built as text,
        parsed once by the JVM); beyond it they run over an array literal.
        """
        if self.n <= MAX_UNROLLED_SITES:
            terms = [f"{self.units_sql(s, f'`{lat}`', f'`{lon}`')} << {self.bits} | {i}L"
                     for i, s in enumerate(self.sites)]
            return F.expr(terms[0] if self.n == 1 else f"LEAST({', '.join(terms)})")
        lat, lon = F.col(lat), F.col(lon)
        keyed = F.transform(
            self._sites_literal(),
            lambda s, i: km_units(haversine_km(lat, lon, s["lat"], s["lon"], self.swap_axes)) * (1 << self.bits) + i,
        )
        return F.array_min(keyed)

    def choices(self, rows: DataFrame, *columns: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Each row's ``columns`` beside the ``choice`` of every site, where the least one is the nearest.

        For a minimum over many rows this takes one short loop instead of a
        long expression, which the JVM would leave uncompiled.
        """
        sites = F.array(*[F.struct(F.lit(i).alias("_site"), F.lit(s.lat).alias("_site_lat"), F.lit(s.lon).alias("_site_lon"))
                          for i, s in enumerate(self.sites)])
        beside = rows.select(*columns, F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), F.inline(sites))
        units = km_units(haversine_km("_lat", "_lon", "_site_lat", "_site_lon", self.swap_axes))
        return beside.select(*columns, F.shiftleft(units, self.bits).bitwiseOR(F.col("_site")).alias("choice"))

    def choice_units(self, choice: Column) -> Column:
        """Rounded distance in units of an encoded choice."""
        return F.shiftright(choice, self.bits)

    def choice_index(self, choice: Column) -> Column:
        return choice.bitwiseAND(F.lit((1 << self.bits) - 1)).cast("int")

    def choice_prec(self, choice: Column) -> Column:
        """Precinct of the site of an encoded choice."""
        precs = F.array(*[F.lit(s.prec) for s in self.sites])
        return F.element_at(precs, self.choice_index(choice) + 1)

    def choice_division(self, choice: Column) -> Column:
        """Division of the site of an encoded choice."""
        names = F.array(*[F.lit(s.division).cast("string") for s in self.sites])
        return F.element_at(names, self.choice_index(choice) + 1)

    # -- choices with a date tie-break --------------------------------------

    def dated_choice(self, choice: Column, date: Column) -> Column:
        """Pack a date below an encoded choice: ordering is (choice, date)."""
        if _MAX_UNITS << self.bits >= (1 << (62 - _DATE_BITS)):
            raise ValueError("too many sites to pack a date tie-break")
        days = F.unix_date(date).cast("long") + F.lit(_DAY_OFFSET)
        return F.shiftleft(choice, _DATE_BITS) + days

    @staticmethod
    def undated(dated: Column) -> Column:
        """The encoded choice of a dated choice."""
        return F.shiftright(dated, _DATE_BITS)

    @staticmethod
    def dated_date(dated: Column) -> Column:
        """The date of a dated choice."""
        days = dated.bitwiseAND(F.lit((1 << _DATE_BITS) - 1)) - F.lit(_DAY_OFFSET)
        return F.date_from_unix_date(days.cast("int"))

    # -- assigned site and all pairs ---------------------------------------

    def assigned_units(self, key: str, lat: str = "lat", lon: str = "lon") -> Column:
        """Rounded distance in units to the site whose precinct equals column ``key``.

        NULL when no site has that precinct (or the key is NULL); with a
        repeated precinct the nearer of its sites.
        """
        layers: list[dict[int, Site]] = []
        for site in self.sites:
            layer = next((held for held in layers if site.prec not in held), None)
            if layer is None:
                layers.append(layer := {})
            layer[site.prec] = site

        def position(layer: dict[int, Site], axis: str) -> Column:
            cases = " ".join(f"WHEN {p} THEN {sql_double(getattr(s, axis))}" for p, s in layer.items())
            return F.expr(f"CASE `{key}` {cases} END")

        units = [km_units(haversine_km(lat, lon, position(x, "lat"), position(x, "lon"), self.swap_axes))
                 for x in layers]
        return units[0] if len(units) == 1 else F.least(*units)

    def pairs(self, rows: DataFrame, *columns: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Each row's ``columns`` beside every site: ``prec``, ``division`` and ``units``."""
        sites = F.array(*[
            F.struct(F.lit(s.prec).alias("prec"), F.lit(s.division).cast("string").alias("division"),
                     F.lit(s.lat).alias("_site_lat"), F.lit(s.lon).alias("_site_lon"))
            for s in self.sites
        ])
        beside = rows.select(*columns, F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), F.inline(sites))
        km = haversine_km("_lat", "_lon", "_site_lat", "_site_lon", self.swap_axes)
        return beside.select(*columns, "prec", "division", km_units(km).alias("units"))
