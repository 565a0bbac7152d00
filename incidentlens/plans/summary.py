"""Summary tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.timeofday import day_period
from incidentlens.plans import check_sql
from incidentlens.sources.extracts import load_incidents

FIREARM_CODES = (100, 199)
DIMENSIONS = ["year", "area", "part_1_2", "day_period"]


def _grouped_by(names: list[str]):
    """Names of the columns that a row of a cube is grouped by, joined by commas."""
    return F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in names))


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident figures for every combination of year, area, seriousness and part of the day.

    Holds all subtotals: ``grouped_by`` names the columns that a row counts
    by, and the others are NULL. Reports are counted once in each row.

    Almost every report number lies in one combination only, and then adds up
    like a row. So rows are first summed by combination, and only the numbers
    found in several are kept apart; the sixteen groupings are made from what
    is left, not from sixteen copies of each incident.
    """
    weapon = F.col("weapon_used_cd")
    rows = load_incidents(spark, data_dir).select(
        "dr_no", F.year("date_occ").alias("year"), "area", "part_1_2", day_period("time_occ").alias("day_period"),
        weapon.isNotNull().cast("int").alias("weapon"),
        F.coalesce(weapon.between(*FIREARM_CODES), F.lit(False)).cast("int").alias("firearm"))
    in_combination = rows.groupBy("dr_no", *DIMENSIONS).agg(
        F.count("*").alias("incidents"), F.sum("weapon").alias("weapons"), F.sum("firearm").alias("firearms"))
    spread = F.expr("count(*) OVER (PARTITION BY dr_no)") > 1
    cells = (
        in_combination.withColumn("spread", spread)
        .groupBy(*DIMENSIONS, F.when(F.col("spread"), F.col("dr_no")).alias("spread_report"))
        .agg(F.sum("incidents").alias("incidents"), F.sum("weapons").alias("weapons"), F.sum("firearms").alias("firearms"),
             F.sum(F.when(F.col("spread"), 0).otherwise(1)).alias("reports")))
    return cells.cube(*DIMENSIONS).agg(
        _grouped_by(DIMENSIONS).alias("grouped_by"),
        F.sum("incidents").alias("incident_count"),
        (F.sum("reports") + F.count_distinct("spread_report")).alias("report_count"),
        F.sum("weapons").alias("weapon_count"), F.sum("firearms").alias("firearm_count"),
    ).select("grouped_by", *DIMENSIONS, "incident_count", "report_count", "weapon_count", "firearm_count")


# DuckDB statement of the same result over the raw tables, for tests.
INCIDENT_CUBE_DUCKDB = f"""WITH inc AS ({check_sql.TYPED_INCIDENTS}),
d AS (SELECT *, CAST(year(date_occ) AS INTEGER) AS year, {check_sql.DAY_PERIOD_CASE} AS day_period
      FROM (SELECT *, time_occ AS t FROM inc))
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(area) = 0 THEN 'area' END,
                 CASE WHEN grouping(part_1_2) = 0 THEN 'part_1_2' END,
                 CASE WHEN grouping(day_period) = 0 THEN 'day_period' END) AS grouped_by,
       year, area, part_1_2, day_period, CAST(count(*) AS BIGINT) AS incident_count,
       CAST(count(DISTINCT dr_no) AS BIGINT) AS report_count, CAST(count(weapon_used_cd) AS BIGINT) AS weapon_count,
       CAST(count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS BIGINT) AS firearm_count
FROM d GROUP BY CUBE (year, area, part_1_2, day_period)"""
