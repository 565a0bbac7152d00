"""Loading, profiling and validating the crime extracts.

Jobs that produce tables write them under a fresh folder of the shared
output location (``spark.checkpoint.dir`` unless a path is given) and
return what was written, read back; reruns write to new folders, so a
restarted job never appends to a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlens.operators import profiling
from incidentlens.plans import check_sql
from incidentlens.plans.periods import read_csv_lines
from incidentlens.session import new_output_dir
from incidentlens.sources.csv_text import split_lines
from incidentlens.sources.extracts import (
    EARLY_EXTRACT,
    RECENT_EXTRACT,
    load_incidents,
    raw_incidents,
    type_incidents,
)
from incidentlens.sources.lookups import read_stations
from incidentlens.sources.sinks import write_table


def load_crime_extracts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load both extracts with declared schemas, type them, append, write one table."""
    path = output or new_output_dir(spark, "incidents")
    write_table(load_incidents(spark, data_dir), path)
    return spark.read.parquet(path)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and total row count of the typed incident table."""
    return profiling.schema_profile(load_incidents(spark, data_dir)).orderBy("ordinal")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the typed incident table: NULL count and share."""
    return profiling.null_profile(load_incidents(spark, data_dir)).orderBy("ordinal")


def quarantine_invalid_reports(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """Set aside rows with unusable dates, times or positions, with their reasons.

    Writes good rows, typed, to ``<output>/incidents`` and bad rows, whole
    and with their reasons, to ``<output>/quarantine``; returns the
    quarantine's (source, dr_no, reasons).
    """
    path = output or new_output_dir(spark, "quarantine")
    good, bad = profiling.split_valid(raw_incidents(spark, data_dir, with_source=True))
    write_table(type_incidents(good), f"{path}/incidents")
    write_table(bad, f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine").select("source", "dr_no", "reasons")


def duplicate_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers on two or more rows, with how often and whether copies differ."""
    raw = raw_incidents(spark, data_dir, with_source=True)
    return profiling.duplicate_reports(raw, EARLY_EXTRACT, RECENT_EXTRACT)


def extract_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, distinct reports, exact copies and unusable values."""
    return profiling.quality_summary(raw_incidents(spark, data_dir, with_source=True))


def area_name_mismatches(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """(area, area_name) pairs whose name disagrees with the station division.

    With ``fail`` the job raises when any mismatch exists, so a load can be
    stopped; otherwise the mismatches are returned as a flag table.
    """
    found = profiling.area_name_mismatches(
        load_incidents(spark, data_dir), read_stations(spark, data_dir)
    )
    if fail:
        profiling.require_no_rows(found, "area names disagree with station divisions")
    return found


def csv_lines_to_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed incident rows from raw CSV lines; set-aside lines written beside them.

    Writes ``<output>/incidents`` and ``<output>/rejected_lines`` (path,
    line and reason) and returns the typed rows as written.
    """
    path = output or new_output_dir(spark, "csv_lines")
    rows, rejected = split_lines(read_csv_lines(spark, data_dir))
    write_table(rows, f"{path}/incidents")
    write_table(rejected, f"{path}/rejected_lines")
    return spark.read.parquet(f"{path}/incidents")


# DuckDB statements of the same results over the raw tables, for tests.
_RAW = "SELECT *, 'crimes_2010_2019' AS source FROM crimes_2010_2019 UNION ALL " \
       "SELECT *, 'crimes_2020_on' AS source FROM crimes_2020_on"
_COLS = ", ".join(check_sql.INCIDENT_COLUMNS)
_BAD_TIME = (f"COALESCE(NOT ({check_sql.whole_number('time_occ')} BETWEEN 0 AND 2359), TRUE)")
_UNLOCATED = f"(NOT COALESCE({check_sql.LOCATED}, FALSE))"

LOAD_CRIME_EXTRACTS_DUCKDB = f"SELECT * EXCLUDE (source) FROM ({check_sql.TYPED_INCIDENTS})"

COLUMN_NULL_PROFILE_DUCKDB = "WITH inc AS (" + check_sql.TYPED_INCIDENTS + "),\n" + \
    "t AS (SELECT count(*) AS n, " + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS c{i}"
        for i, c in enumerate(check_sql.INCIDENT_COLUMNS)
    ) + " FROM inc)\n" + "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS ordinal, '{c}' AS column_name, CAST(c{i} AS BIGINT) AS null_count, "
        f"c{i} / n AS null_share FROM t"
        for i, c in enumerate(check_sql.INCIDENT_COLUMNS)
    )

QUARANTINE_INVALID_REPORTS_DUCKDB = f"""WITH raw AS ({_RAW}),
f AS (SELECT source, dr_no,
        {check_sql.us_date('date_occ')} IS NULL AS b1,
        {check_sql.us_date('date_rptd')} IS NULL AS b2,
        {_BAD_TIME} AS b3, {_UNLOCATED} AS b4 FROM raw)
SELECT source, dr_no, concat_ws(',', CASE WHEN b1 THEN 'bad_date_occ' END,
  CASE WHEN b2 THEN 'bad_date_rptd' END, CASE WHEN b3 THEN 'bad_time' END,
  CASE WHEN b4 THEN 'unlocated' END) AS reasons
FROM f WHERE b1 OR b2 OR b3 OR b4"""

DUPLICATE_REPORT_IDS_DUCKDB = f"""WITH raw AS ({_RAW}),
d AS (SELECT {_COLS}, count(*) AS n, bool_or(source = 'crimes_2010_2019') AS e,
             bool_or(source = 'crimes_2020_on') AS r FROM raw GROUP BY ALL)
SELECT dr_no, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       bool_or(e) AND bool_or(r) AS in_both_extracts
FROM d GROUP BY dr_no HAVING sum(n) >= 2 ORDER BY 2 DESC, 1"""

EXTRACT_QUALITY_SUMMARY_DUCKDB = f"""WITH raw AS ({_RAW}),
d AS (SELECT {_COLS}, source, count(*) AS n FROM raw GROUP BY ALL)
SELECT source, CAST(sum(n) AS BIGINT) AS row_count,
  CAST(count(DISTINCT dr_no) AS BIGINT) AS distinct_reports,
  CAST(sum(n) - count(*) AS BIGINT) AS exact_copies,
  CAST(sum(CASE WHEN {check_sql.us_date('date_occ')} IS NULL
                  OR {check_sql.us_date('date_rptd')} IS NULL THEN n ELSE 0 END) AS BIGINT)
    AS bad_dates,
  CAST(sum(CASE WHEN {_BAD_TIME} THEN n ELSE 0 END) AS BIGINT) AS bad_times,
  CAST(sum(CASE WHEN {_UNLOCATED} THEN n ELSE 0 END) AS BIGINT) AS unlocated
FROM d GROUP BY source ORDER BY source"""

AREA_NAME_MISMATCHES_DUCKDB = """WITH raw AS (SELECT area, area_name FROM crimes_2010_2019
  UNION ALL SELECT area, area_name FROM crimes_2020_on)
SELECT r.area, r.area_name, s.division, CAST(count(*) AS BIGINT) AS row_count
FROM raw r LEFT JOIN police_stations s ON r.area = s.prec
WHERE NOT COALESCE(upper(regexp_replace(r.area_name, '^\\s+|\\s+$', '', 'g'))
                   = upper(regexp_replace(s.division, '^\\s+|\\s+$', '', 'g')), FALSE)
GROUP BY 1, 2, 3 ORDER BY 1, 2"""

TABLE_PROFILE_DUCKDB = "WITH t AS (SELECT (SELECT count(*) FROM crimes_2010_2019) + " \
    "(SELECT count(*) FROM crimes_2020_on) AS n)\n" + "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS ordinal, '{c}' AS column_name, '{t}' AS data_type, "
        f"TRUE AS nullable, CAST(n AS BIGINT) AS row_count FROM t"
        for i, (c, t) in enumerate(zip(check_sql.INCIDENT_COLUMNS, [
            "bigint", "date", "date", "int", "int", "string", "int", "int", "int", "string",
            "string", "int", "string", "string", "int", "string", "int", "string", "string",
            "string", "int", "int", "int", "int", "string", "string", "double", "double"]))
    )
