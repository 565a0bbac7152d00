"""Victim descent reports, ZIP income selection and reverse geocoding.

The income-band reports pick a handful of ZIP codes from the small income
table, narrow the geocode points to those ZIPs, and only then meet the
incident rows: the incident side is filtered at the scan and joined against
a broadcast of a few points, so it is never shuffled by coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.descent import descent_label
from incidentlens.operators.geocoding import (
    attach_zip,
    clean_geocodes,
    clean_income,
    income_extremes,
    income_zips_with_geocodes,
)
from incidentlens.plans import check_sql
from incidentlens.sources.extracts import EARLY_EXTRACT, load_incidents
from incidentlens.sources.lookups import read_geocodes, read_income

REPORT_YEAR = 2015
BAND_SIZE = 3


def count_descent_labels(incidents: DataFrame) -> DataFrame:
    """Rows with a descent code per label; unknown codes form a NULL label."""
    return (
        incidents.where(F.col("vict_descent").isNotNull())
        .groupBy(descent_label("vict_descent").alias("vict_descent"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("incident_count").desc(), F.col("vict_descent").asc_nulls_last())
    )


def descent_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim counts by descent label over all incidents."""
    return count_descent_labels(load_incidents(spark, data_dir))


def victim_age_by_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim count and age statistics per descent label, known ages only."""
    inc = load_incidents(spark, data_dir).where(
        F.col("vict_descent").isNotNull() & (F.col("vict_age") > 0)
    )
    return (
        inc.groupBy(descent_label("vict_descent").alias("vict_descent"))
        .agg(
            F.count(F.lit(1)).alias("victim_count"),
            F.avg("vict_age").alias("mean_age"),
            F.min("vict_age").alias("min_age"),
            F.max("vict_age").alias("max_age"),
        )
        .orderBy(F.col("victim_count").desc(), F.col("vict_descent").asc_nulls_last())
    )


def clean_income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed income table: money text turned into whole dollars."""
    return clean_income(read_income(spark, data_dir))


def clean_geocode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reverse-geocoding table: one ZIP code per point row."""
    return clean_geocodes(read_geocodes(spark, data_dir))


def known_income_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Los Angeles income rows whose ZIP appears among the geocodes."""
    return income_zips_with_geocodes(
        clean_income_table(spark, data_dir), clean_geocode_table(spark, data_dir)
    )


def top_income_zips(spark: SparkSession, data_dir: str, k: int = BAND_SIZE) -> DataFrame:
    """The three highest-income geocoded Los Angeles ZIP rows, ranked."""
    return income_extremes(known_income_zips(spark, data_dir), k, highest=True)


def bottom_income_zips(spark: SparkSession, data_dir: str, k: int = BAND_SIZE) -> DataFrame:
    """The three lowest-income geocoded Los Angeles ZIP rows, ranked."""
    return income_extremes(known_income_zips(spark, data_dir), k, highest=False)


def reverse_geocode_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows with the ZIP of every geocode row at exactly their point."""
    inc = load_incidents(spark, data_dir).select("dr_no", "lat", "lon")
    return attach_zip(inc, clean_geocode_table(spark, data_dir)).select(
        "dr_no", "lat", "lon", "zip_code"
    )


def _reported_in(incidents: DataFrame, year: int | None) -> DataFrame:
    rows = incidents.where(F.col("vict_descent").isNotNull() & F.col("date_rptd").isNotNull())
    if year is not None:
        rows = rows.where(
            (F.col("date_rptd") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
            & (F.col("date_rptd") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
        )
    return rows


def descent_in_zips(incidents: DataFrame, geocodes: DataFrame, zips: DataFrame,
                    by: list[str] | None = None) -> DataFrame:
    """Victims by descent label at geocode points of the chosen ZIPs.

    ``zips`` holds ``zip_code`` and any grouping columns named in ``by``.
    Each matching geocode row counts once.
    """
    by = by or []
    own = [c for c in by if c in incidents.columns]
    located = attach_zip(incidents.select("lat", "lon", "vict_descent", *own), geocodes, zips)
    keys = by + [descent_label("vict_descent").alias("vict_descent")]
    return located.groupBy(*keys).agg(F.count(F.lit(1)).alias("incident_count"))


def descent_income_band(spark: SparkSession, data_dir: str, highest: bool,
                        year: int = REPORT_YEAR, k: int = BAND_SIZE) -> DataFrame:
    """Victims by descent, reported in ``year``, in the top or bottom ``k`` ZIPs."""
    geocodes = clean_geocode_table(spark, data_dir)
    band = income_extremes(
        income_zips_with_geocodes(clean_income_table(spark, data_dir), geocodes), k, highest
    ).select("zip_code")
    inc = _reported_in(load_incidents(spark, data_dir, extracts=(EARLY_EXTRACT,)), year)
    return descent_in_zips(inc, geocodes, band).orderBy(
        F.col("incident_count").desc(), F.col("vict_descent").asc_nulls_last()
    )


def descent_high_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims by descent, reported in 2015, in the three highest-income ZIPs."""
    return descent_income_band(spark, data_dir, highest=True)


def descent_low_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims by descent, reported in 2015, in the three lowest-income ZIPs."""
    return descent_income_band(spark, data_dir, highest=False)


def descent_income_bands_by_year(spark: SparkSession, data_dir: str,
                                 k: int = BAND_SIZE) -> DataFrame:
    """Both income-band descent reports for every report year, in one table."""
    geocodes = clean_geocode_table(spark, data_dir)
    known = income_zips_with_geocodes(clean_income_table(spark, data_dir), geocodes)
    bands = (
        income_extremes(known, k, highest=True).select("zip_code", F.lit("high").alias("band"))
        .unionByName(
            income_extremes(known, k, highest=False).select("zip_code", F.lit("low").alias("band"))
        )
    )
    inc = _reported_in(load_incidents(spark, data_dir, extracts=(EARLY_EXTRACT,)), None)
    inc = inc.withColumn("report_year", F.year("date_rptd"))
    return (
        descent_in_zips(inc, geocodes, bands, by=["report_year", "band"])
        .select("report_year", "band", "vict_descent", "incident_count")
        .orderBy("report_year", "band", F.col("incident_count").desc(),
                 F.col("vict_descent").asc_nulls_last())
    )


def descent_by_zip_for_year(spark: SparkSession, data_dir: str,
                            year: int = REPORT_YEAR) -> DataFrame:
    """Victims by descent code per reverse-geocoded ZIP, reported in ``year``."""
    inc = _reported_in(load_incidents(spark, data_dir), year).select("lat", "lon", "vict_descent")
    located = attach_zip(inc, clean_geocode_table(spark, data_dir))
    return (
        located.groupBy("zip_code", "vict_descent")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("zip_code", "vict_descent")
    )


def income_vs_incidents_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP: its median income next to the number of geocoded incidents.

    Incidents are first counted per point (a partial aggregate, so a hot
    corner collapses map-side), then matched to geocodes and summed per ZIP;
    the two small per-ZIP tables meet in a full outer join.
    """
    points = (
        load_incidents(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    )
    per_zip = (
        attach_zip(points, clean_geocode_table(spark, data_dir))
        .where(F.col("zip_code").isNotNull())
        .groupBy("zip_code").agg(F.sum("n").alias("incident_count"))
    )
    income = clean_income_table(spark, data_dir).groupBy("zip_code").agg(
        F.max("median_income").alias("median_income")
    )
    return (
        per_zip.join(income, "zip_code", "full_outer")
        .select("zip_code", "median_income",
                F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"))
        .orderBy("zip_code")
    )


# DuckDB statements of the same results over the raw tables, for tests.
_GEO = f"""geo AS (SELECT lat, lon, {check_sql.first_zip('zipcode')} AS zip_code FROM geocodes)"""
_KNOWN = f"""known AS (
  SELECT zip_code, community, {check_sql.money('estimated_median_income')} AS median_income
  FROM zip_income
  WHERE community LIKE '%Los Angeles%'
    AND zip_code IN (SELECT zip_code FROM geo WHERE zip_code IS NOT NULL))"""

DESCENT_LABEL_COUNTS_DUCKDB = f"""WITH inc AS ({check_sql.TYPED_INCIDENTS})
SELECT {check_sql.DESCENT_CASE} AS vict_descent, CAST(count(*) AS BIGINT) AS incident_count
FROM inc WHERE vict_descent IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"""

VICTIM_AGE_BY_DESCENT_DUCKDB = f"""WITH inc AS ({check_sql.TYPED_INCIDENTS})
SELECT {check_sql.DESCENT_CASE} AS vict_descent, CAST(count(*) AS BIGINT) AS victim_count,
       avg(vict_age) AS mean_age, min(vict_age) AS min_age, max(vict_age) AS max_age
FROM inc WHERE vict_descent IS NOT NULL AND vict_age > 0 GROUP BY 1"""

CLEAN_INCOME_DUCKDB = f"""SELECT zip_code, community,
  {check_sql.money('estimated_median_income')} AS median_income FROM zip_income"""

CLEAN_GEOCODES_DUCKDB = f"""SELECT lat, lon, {check_sql.first_zip('zipcode')} AS zip_code
FROM geocodes"""

INCOME_ZIPS_WITH_GEOCODES_DUCKDB = f"""WITH {_GEO}, {_KNOWN}
SELECT zip_code, community, median_income FROM known"""


def _extreme_sql(direction: str) -> str:
    return f"""WITH {_GEO}, {_KNOWN}
SELECT CAST(row_number() OVER (ORDER BY median_income {direction}, zip_code, community)
            AS INTEGER) AS income_rank, zip_code, community, median_income
FROM known WHERE median_income IS NOT NULL
ORDER BY median_income {direction}, zip_code, community LIMIT 3"""


TOP_INCOME_ZIPS_DUCKDB = _extreme_sql("DESC")
BOTTOM_INCOME_ZIPS_DUCKDB = _extreme_sql("ASC")

REVERSE_GEOCODE_INCIDENTS_DUCKDB = f"""WITH inc AS ({check_sql.TYPED_INCIDENTS}), {_GEO}
SELECT inc.dr_no, inc.lat, inc.lon, geo.zip_code
FROM inc JOIN geo ON inc.lat = geo.lat AND inc.lon = geo.lon"""


def _band_sql(direction: str) -> str:
    return f"""WITH inc AS ({check_sql.TYPED_EARLY_INCIDENTS}), {_GEO}, {_KNOWN},
band AS (SELECT zip_code FROM known WHERE median_income IS NOT NULL
         ORDER BY median_income {direction}, zip_code, community LIMIT 3)
SELECT {check_sql.DESCENT_CASE} AS vict_descent, CAST(count(*) AS BIGINT) AS incident_count
FROM inc JOIN geo ON inc.lat = geo.lat AND inc.lon = geo.lon
WHERE geo.zip_code IN (SELECT zip_code FROM band)
  AND inc.vict_descent IS NOT NULL AND year(inc.date_rptd) = 2015
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"""


DESCENT_HIGH_INCOME_DUCKDB = _band_sql("DESC")
DESCENT_LOW_INCOME_DUCKDB = _band_sql("ASC")

DESCENT_INCOME_BANDS_BY_YEAR_DUCKDB = f"""WITH inc AS ({check_sql.TYPED_EARLY_INCIDENTS}),
{_GEO}, {_KNOWN},
bands AS (
  (SELECT zip_code, 'high' AS band FROM known WHERE median_income IS NOT NULL
   ORDER BY median_income DESC, zip_code, community LIMIT 3)
  UNION
  (SELECT zip_code, 'low' AS band FROM known WHERE median_income IS NOT NULL
   ORDER BY median_income ASC, zip_code, community LIMIT 3))
SELECT CAST(year(inc.date_rptd) AS INTEGER) AS report_year, bands.band,
       {check_sql.DESCENT_CASE} AS vict_descent, CAST(count(*) AS BIGINT) AS incident_count
FROM inc JOIN geo ON inc.lat = geo.lat AND inc.lon = geo.lon
JOIN bands ON geo.zip_code = bands.zip_code
WHERE inc.vict_descent IS NOT NULL AND inc.date_rptd IS NOT NULL
GROUP BY 1, 2, 3"""

DESCENT_BY_ZIP_FOR_YEAR_DUCKDB = f"""WITH inc AS ({check_sql.TYPED_INCIDENTS}), {_GEO}
SELECT geo.zip_code, inc.vict_descent, CAST(count(*) AS BIGINT) AS incident_count
FROM inc JOIN geo ON inc.lat = geo.lat AND inc.lon = geo.lon
WHERE inc.vict_descent IS NOT NULL AND year(inc.date_rptd) = 2015
GROUP BY 1, 2"""

INCOME_VS_INCIDENTS_BY_ZIP_DUCKDB = f"""WITH inc AS ({check_sql.TYPED_INCIDENTS}), {_GEO},
per_zip AS (SELECT geo.zip_code, count(*) AS n
            FROM inc JOIN geo ON inc.lat = geo.lat AND inc.lon = geo.lon
            WHERE geo.zip_code IS NOT NULL GROUP BY 1),
income AS (SELECT zip_code, max({check_sql.money('estimated_median_income')}) AS median_income
           FROM zip_income GROUP BY 1)
SELECT COALESCE(per_zip.zip_code, income.zip_code) AS zip_code, income.median_income,
       CAST(COALESCE(per_zip.n, 0) AS BIGINT) AS incident_count
FROM per_zip FULL OUTER JOIN income ON per_zip.zip_code = income.zip_code"""
