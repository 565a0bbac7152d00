"""Reports by time of day: street incidents per part of the day, hourly counts.

The text reports read the raw CSV lines of both extracts and split them with
Spark's CSV parser inside the scan's projection, so lines never leave the
JVM and counting is one partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.parsing import whole_number
from incidentlens.functions.timeofday import day_period, hour_of_day
from incidentlens.plans import check_sql
from incidentlens.sources.csv_text import line_fields, read_lines
from incidentlens.sources.extracts import EXTRACTS, load_incidents, table_format, table_path

STREET = "STREET"
CSV_LINES = "crime_csv_lines"


def count_day_periods(incidents: DataFrame, premises: str | None = STREET,
                      default: str | None = None) -> DataFrame:
    """Rows per part of the day, busiest first; NULL period is its own row.

    ``premises`` keeps only rows whose premises text equals it exactly
    (case and spaces matter); ``None`` keeps every row.
    """
    rows = incidents
    if premises is not None:
        rows = rows.where(F.col("premis_desc") == premises)
    return (
        rows.groupBy(day_period("time_occ", default).alias("day_period"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("incident_count").desc(), F.col("day_period").asc_nulls_last())
    )


def street_day_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents on premises STREET by part of the day, busiest period first."""
    inc = load_incidents(spark, data_dir).select("premis_desc", "time_occ")
    return count_day_periods(inc, STREET)


def day_periods_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents by occurrence year and part of the day."""
    inc = load_incidents(spark, data_dir).where(
        (F.col("premis_desc") == STREET) & F.col("date_occ").isNotNull()
    )
    return (
        inc.groupBy(F.year("date_occ").alias("year"), day_period("time_occ").alias("day_period"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("year", "day_period")
    )


def day_periods_by_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by premises text (exact, NULL a group) and part of the day."""
    inc = load_incidents(spark, data_dir)
    return (
        inc.groupBy("premis_desc", day_period("time_occ").alias("day_period"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("premis_desc", "day_period")
    )


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by hour of occurrence; invalid times form a NULL hour."""
    inc = load_incidents(spark, data_dir)
    return (
        inc.groupBy(hour_of_day("time_occ").alias("hour"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("hour")
    )


def street_lines(lines: DataFrame) -> DataFrame:
    """(time_occ) of raw CSV lines whose 16th field is exactly STREET.

    Header, empty and short lines have no such field and never pass.
    """
    fields = lines.select(line_fields("value").alias("f"))
    return fields.where(F.col("f.premis_desc") == STREET).select(
        whole_number(F.col("f.time_occ")).alias("time_occ")
    )


def street_day_periods_from_lines(lines: DataFrame, default: str | None = None) -> DataFrame:
    """Street day-period counts over a table of raw CSV lines."""
    return count_day_periods(street_lines(lines), None, default)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV lines of both extracts as one table of (path, value).

    Where the folder has no such table but text files of these lines, or the
    CSV extracts, their lines are read.
    """
    if table_format(spark, data_dir, CSV_LINES, "txt") == "txt":
        return read_lines(spark, table_path(data_dir, CSV_LINES, "txt"))
    if table_format(spark, data_dir, EXTRACTS[0]) == "csv":
        return read_lines(spark, [table_path(data_dir, name, "csv") for name in EXTRACTS])
    return spark.read.parquet(table_path(data_dir, CSV_LINES))


def street_day_periods_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street day-period counts computed from the raw CSV lines of both extracts."""
    return street_day_periods_from_lines(read_csv_lines(spark, data_dir))


def street_day_periods_night_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the text report, but any whole-number time outside the ranges is night."""
    return street_day_periods_from_lines(read_csv_lines(spark, data_dir), default="night")


_INC = f"WITH inc AS ({check_sql.TYPED_INCIDENTS})"

STREET_DAY_PERIODS_DUCKDB = f"""{_INC},
p AS (SELECT {check_sql.DAY_PERIOD_CASE} AS day_period
      FROM (SELECT time_occ AS t FROM inc WHERE premis_desc = 'STREET'))
SELECT day_period, CAST(count(*) AS BIGINT) AS incident_count FROM p GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST"""

DAY_PERIODS_BY_YEAR_DUCKDB = f"""{_INC},
p AS (SELECT CAST(year(date_occ) AS INTEGER) AS year, {check_sql.DAY_PERIOD_CASE} AS day_period
      FROM (SELECT date_occ, time_occ AS t FROM inc
            WHERE premis_desc = 'STREET' AND date_occ IS NOT NULL))
SELECT year, day_period, CAST(count(*) AS BIGINT) AS incident_count FROM p GROUP BY 1, 2
ORDER BY 1, 2"""

DAY_PERIODS_BY_PREMISES_DUCKDB = f"""{_INC},
p AS (SELECT premis_desc, {check_sql.DAY_PERIOD_CASE} AS day_period
      FROM (SELECT premis_desc, time_occ AS t FROM inc))
SELECT premis_desc, day_period, CAST(count(*) AS BIGINT) AS incident_count FROM p GROUP BY 1, 2
ORDER BY 1, 2"""

HOURLY_COUNTS_DUCKDB = f"""{_INC}
SELECT CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60
            THEN CAST(time_occ // 100 AS INTEGER) END AS hour,
       CAST(count(*) AS BIGINT) AS incident_count
FROM inc GROUP BY 1 ORDER BY 1"""
