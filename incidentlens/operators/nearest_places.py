"""Exact nearest place for every point, however many there are of both.

Positions are put on the unit sphere and into cubic cells. Starting with one
cell that holds everything, each step splits the cells and keeps, for each
cell of points, only the cells of places that can hold a nearest one: those
whose least possible distance is not above the greatest possible distance of
another. What is left at the end is measured. Cells in space know neither
poles nor longitude 180, and cells without points or places cost nothing, so
crowded centres and lone points far away take a similar number of steps.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.geo import haversine_km, km_units
from incidentlens.session import materialize

# Bits that number the cells along each axis, step by step: from 800 km wide,
# of which the earth has about a thousand, to 24 metres.
STEPS = (4, 7, 10, 13, 16, 19)
AXIS_BITS = STEPS[-1]
# Cells are split until none holds more places than this.
PLACES_PER_CELL = 16
# Places whose rounded distances are equal differ by less than this in a
# straight line, in Earth radii; both stay, so that their ids decide.
TIE_MARGIN = 1e-7


def _axes(cell: str) -> list[str]:
    """SQL of the three numbers of a cell."""
    return [f"((shiftright({cell}, {AXIS_BITS * place})) & {(1 << AXIS_BITS) - 1})" for place in (2, 1, 0)]


def _pack(axes: list[str]) -> str:
    """SQL of one long from the three numbers of a cell."""
    x, y, z = axes
    return f"(shiftleft({x}, {2 * AXIS_BITS}) | shiftleft({y}, {AXIS_BITS}) | {z})"


def _wider(cell: str, bits: int) -> str:
    """SQL of the cell that holds ``cell`` when numbers have so many bits less."""
    return _pack([f"shiftright({axis}, {bits})" for axis in _axes(cell)])


def _finest_cell(swap_axes: bool) -> str:
    """SQL of the cell of ``lat`` and ``lon`` on the unit sphere, at the smallest width."""
    up, around = ("radians(lon)", "radians(lat)") if swap_axes else ("radians(lat)", "radians(lon)")
    on_sphere = [f"cos({up}) * cos({around})", f"cos({up}) * sin({around})", f"sin({up})"]
    cells = 1 << AXIS_BITS
    return _pack([f"least(floor(({x} + 1) * {cells // 2}), {cells - 1}L)" for x in on_sphere])


def _bits_needed(places: DataFrame) -> int:
    """Bits at which no cell of places is crowded, or the most there are."""
    levels = ", ".join(f"struct({bits} AS bits, {_wider('cell', AXIS_BITS - bits)} AS at)" for bits in STEPS[:-1])
    held = places.selectExpr(f"inline(array({levels}))").groupBy("bits", "at").count()
    crowded = held.where(F.col("count") > PLACES_PER_CELL).agg(F.max("bits")).first()[0]
    return next(bits for bits in STEPS if bits > (crowded or 0))


def _split(pairs: DataFrame, points: DataFrame, places: DataFrame, before: int, bits: int) -> DataFrame:
    """Pairs of cells with ``bits`` bits, from pairs with as many as ``before``."""
    def parts(rows: DataFrame, name: str) -> DataFrame:
        cells = rows.selectExpr(f"{_wider('cell', AXIS_BITS - bits)} AS {name}_part").distinct()
        return cells.selectExpr("*", f"{_wider(f'{name}_part', bits - before)} AS {name}")

    inner = pairs.join(parts(points, "of"), "of").join(parts(places, "near"), "near")
    apart = [f"abs({a} - {b})" for a, b in zip(_axes("of_part"), _axes("near_part"), strict=True)]
    least = " + ".join(f"pow(greatest({d} - 1, 0), 2)" for d in apart)
    most = " + ".join(f"pow({d} + 1, 2)" for d in apart)
    margin = TIE_MARGIN * (1 << bits) / 2
    return (inner.selectExpr("of_part AS of", "near_part AS near", f"sqrt({least}) AS least", f"sqrt({most}) AS most")
            .selectExpr("*", "min(most) OVER (PARTITION BY of) AS enough")
            .where(f"least <= enough + {margin}D").select("of", "near"))


def nearest_places(points: DataFrame, places: DataFrame, swap_axes: bool = False) -> DataFrame:
    """The nearest of ``places`` (``id``, ``lat``, ``lon``) for each distinct ``lat`` and ``lon`` of ``points``.

    Returns ``lat``, ``lon``, ``units`` (the distance, see ``functions.geo``)
    and ``id``. The least rounded distance wins, then the lower id. Positions
    with a NULL take no part; without places there are no rows. With
    ``swap_axes`` latitude is read as longitude and the reverse.
    """
    cell = F.expr(_finest_cell(swap_axes)).alias("cell")
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    points = materialize(points.where(located).select("lat", "lon").distinct().select("*", cell))
    places = materialize(places.where(located).groupBy("lat", "lon").agg(F.min("id").alias("id")).select(
        F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"), "id", cell))
    bits = _bits_needed(places)
    pairs = points.sparkSession.range(1).selectExpr("0L AS of", "0L AS near")
    for before, step in pairwise((0, *STEPS)):
        if step <= bits:
            pairs = _split(pairs, points, places, before, step)

    def at_last_step(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(name, F.expr(_wider("cell", AXIS_BITS - bits))).drop("cell")

    measured = (pairs.join(at_last_step(places, "near"), "near").join(at_last_step(points, "of"), "of")
                .select("lat", "lon", F.struct(
                    km_units(haversine_km("lat", "lon", "place_lat", "place_lon", swap_axes)).alias("units"), "id",
                ).alias("choice")))
    return measured.groupBy("lat", "lon").agg(F.min("choice").alias("choice")).select("lat", "lon", "choice.*")
