"""Incident mix reports: crime codes, method codes, premises, hotspots, weapons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.geo import grid_cell, is_located
from incidentlens.operators.ranking import top_k, top_n_per_group
from incidentlens.plans import check_sql
from incidentlens.sources.extracts import load_incidents

FIREARM_CODES = (100, 199)


def crime_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (crime code, description), with the share of all rows, busiest first.

    The total is a scalar subquery over the already-counted codes; Spark
    reuses the counting exchange for it instead of scanning twice.
    """
    counts = (
        load_incidents(spark, data_dir)
        .groupBy("crm_cd", "crm_cd_desc").agg(F.count(F.lit(1)).alias("incident_count"))
    )
    total = counts.agg(F.sum("incident_count")).scalar()
    return (
        counts.select("crm_cd", "crm_cd_desc", "incident_count",
                      (F.col("incident_count") / total).alias("share"))
        .orderBy(F.col("incident_count").desc(), "crm_cd", "crm_cd_desc")
    )


def mocode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method code: appearances, and rows containing it at least once.

    Each row is exploded once per distinct code it holds, carrying how many
    times the code appears in it, so one aggregate yields both counts.
    """
    codes = F.filter(F.split(F.col("mocodes"), r"\s+"), lambda s: s != "")
    per_row = load_incidents(spark, data_dir).select(codes.alias("codes")).where(
        F.size("codes") > 0
    )
    exploded = per_row.select(
        F.inline(
            F.transform(
                F.array_distinct("codes"),
                lambda c: F.struct(
                    c.alias("mocode"),
                    F.size(F.filter("codes", lambda x: x == c)).alias("times"),
                ),
            )
        )
    )
    return (
        exploded.groupBy("mocode")
        .agg(F.sum("times").cast("long").alias("occurrences"),
             F.count(F.lit(1)).alias("report_rows"))
        .orderBy(F.col("occurrences").desc(), "mocode")
    )


def busiest_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` located points with the most incident rows, ranked.

    Counting per point is a partial aggregate; only ``k`` rows per task
    reach the final top-k.
    """
    points = (
        load_incidents(spark, data_dir).where(is_located("lat", "lon"))
        .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("incident_count"))
    )
    order = [F.col("incident_count").desc(), F.col("lat").asc(), F.col("lon").asc()]
    return top_k(points, order, k, rank_col="location_rank").select(
        "location_rank", "lat", "lon", "incident_count"
    )


def grid_cell_counts(spark: SparkSession, data_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Located incidents per grid cell of ``1 / cells_per_degree`` degrees."""
    inc = load_incidents(spark, data_dir).where(is_located("lat", "lon"))
    return (
        inc.groupBy(grid_cell("lat", cells_per_degree).alias("cell_lat"),
                    grid_cell("lon", cells_per_degree).alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("cell_lat", "cell_lon")
    )


def weapon_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area (NULL a group): rows, armed rows, firearm rows and their shares."""
    code = F.col("weapon_used_cd")
    return (
        load_incidents(spark, data_dir)
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(code).alias("weapon_count"),
            F.count(F.when(code.between(*FIREARM_CODES), 1)).alias("firearm_count"),
        )
        .withColumn("weapon_share", F.col("weapon_count") / F.col("row_count"))
        .withColumn("firearm_share", F.col("firearm_count") / F.col("row_count"))
        .orderBy("area")
    )


def premises_top_by_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent premises texts in each area, ties to the smaller text."""
    inc = load_incidents(spark, data_dir).where(
        F.col("area").isNotNull() & F.col("premis_desc").isNotNull()
    )
    counts = inc.groupBy("area", "premis_desc").agg(F.count(F.lit(1)).alias("incident_count"))
    ranked = top_n_per_group(
        counts, ["area"], [F.col("incident_count").desc(), F.col("premis_desc").asc()], n,
        "premises_rank",
    )
    return ranked.select("area", "premises_rank", "premis_desc", "incident_count").orderBy(
        "area", "premises_rank"
    )


# DuckDB statements of the same results over the raw tables, for tests.
_INC = f"WITH inc AS ({check_sql.TYPED_INCIDENTS})"

CRIME_CODE_COUNTS_DUCKDB = f"""{_INC}
SELECT crm_cd, crm_cd_desc, CAST(count(*) AS BIGINT) AS incident_count,
       count(*) / (SELECT count(*) FROM inc) AS share
FROM inc GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2"""

MOCODE_FREQUENCY_DUCKDB = f"""{_INC},
codes AS (SELECT row_number() OVER () AS rid, unnest(regexp_split_to_array(mocodes, '\\s+')) AS mocode
          FROM inc WHERE mocodes IS NOT NULL)
SELECT mocode, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT rid) AS BIGINT) AS report_rows
FROM codes WHERE mocode <> '' GROUP BY 1 ORDER BY 2 DESC, 1"""

BUSIEST_LOCATIONS_DUCKDB = f"""{_INC},
p AS (SELECT lat, lon, CAST(count(*) AS BIGINT) AS incident_count
      FROM inc WHERE {check_sql.LOCATED} GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, lat, lon) AS INTEGER) AS location_rank,
       lat, lon, incident_count
FROM p ORDER BY incident_count DESC, lat, lon LIMIT 10"""

GRID_CELL_COUNTS_DUCKDB = f"""{_INC}
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS incident_count
FROM inc WHERE {check_sql.LOCATED} GROUP BY 1, 2 ORDER BY 1, 2"""

WEAPON_SHARE_BY_AREA_DUCKDB = f"""{_INC}
SELECT area, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(weapon_used_cd) AS BIGINT) AS weapon_count,
       CAST(count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS BIGINT) AS firearm_count,
       count(weapon_used_cd) / count(*) AS weapon_share,
       count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) / count(*) AS firearm_share
FROM inc GROUP BY 1 ORDER BY 1"""

PREMISES_TOP_BY_AREA_DUCKDB = f"""{_INC},
c AS (SELECT area, premis_desc, CAST(count(*) AS BIGINT) AS incident_count FROM inc
      WHERE area IS NOT NULL AND premis_desc IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY incident_count DESC,
                     premis_desc COLLATE C) AS INTEGER) AS premises_rank FROM c)
SELECT area, premises_rank, premis_desc, incident_count FROM r WHERE premises_rank <= 3
ORDER BY 1, 2"""
