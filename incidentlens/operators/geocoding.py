"""Reverse geocoding and ZIP income selection.

The geocode and income lookups do not grow with the incident data. Joins of
incidents against them broadcast the lookup side only after its row count
is checked; beyond the bound Spark shuffles both sides (and AQE splits a hot
coordinate's partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.parsing import first_zip, money_to_int
from incidentlens.operators.joins import broadcast_if_small
from incidentlens.operators.ranking import top_k

LOS_ANGELES = "Los Angeles"
# Geocode rows beyond this count are joined by shuffle instead of broadcast.
GEOCODE_BROADCAST_ROWS = 2_000_000


def clean_geocodes(raw: DataFrame) -> DataFrame:
    """One typed row per geocode row: lat, lon and the first ZIP of its text."""
    return raw.select("lat", "lon", first_zip("zipcode").alias("zip_code"))


def clean_income(raw: DataFrame) -> DataFrame:
    """One typed row per income row: ZIP, community and whole-dollar income."""
    return raw.select(
        "zip_code", "community", money_to_int("estimated_median_income").alias("median_income")
    )


def income_zips_with_geocodes(income: DataFrame, geocodes: DataFrame,
                              community: str = LOS_ANGELES) -> DataFrame:
    """Income rows of a community (case-sensitive substring) with a geocoded ZIP.

    A semi join: each income row appears at most once however many geocode
    rows share its ZIP.
    """
    zips = geocodes.select("zip_code").where(F.col("zip_code").isNotNull())
    return (
        income.where(F.col("community").contains(community))
        .join(broadcast_if_small(zips, GEOCODE_BROADCAST_ROWS), "zip_code", "left_semi")
    )


def income_extremes(candidates: DataFrame, k: int = 3, highest: bool = True) -> DataFrame:
    """The ``k`` income rows with the highest (or lowest) income, ranked 1..k.

    NULL incomes are never chosen; ties go to the lower ZIP, then community.
    """
    income = F.col("median_income")
    order = [income.desc() if highest else income.asc(), F.col("zip_code").asc(),
             F.col("community").asc()]
    ranked = top_k(candidates.where(income.isNotNull()), order, k, rank_col="income_rank")
    return ranked.select("income_rank", "zip_code", "community", "median_income")


def attach_zip(points: DataFrame, geocodes: DataFrame, zips: DataFrame | None = None) -> DataFrame:
    """Inner join on exactly equal (lat, lon): each matching geocode row counts.

    ``geocodes`` is the cleaned table (lat, lon, zip_code). With ``zips`` (a
    table with a ``zip_code`` column, possibly more columns such as a band)
    only geocode points in those ZIPs are used, and their extra columns come
    along; rows that repeat in ``zips`` count once. Points without a match drop out; NULL coordinates never match.
    """
    lookup = geocodes
    if zips is not None:
        lookup = geocodes.join(zips.distinct(), "zip_code", "inner")
    lookup = broadcast_if_small(lookup, GEOCODE_BROADCAST_ROWS)
    return points.join(lookup, ["lat", "lon"], "inner")


def zip_of(c: Column | str) -> Column:
    """The ZIP code of geocode text (first run of digits)."""
    return first_zip(c)
