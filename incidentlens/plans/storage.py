"""Table maintenance jobs: partitioned writes, CSV export and report upserts.

Each job writes under the shared output location and returns what it wrote,
read back, so the result shows the stored table and not the in-memory plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.parsing import us_date
from incidentlens.plans import check_sql
from incidentlens.schemas import INCIDENT_NAMES
from incidentlens.session import job_dir, new_output_dir
from incidentlens.sources.csv_text import read_extract_csv, write_extract
from incidentlens.sources.extracts import EARLY_EXTRACT, RECENT_EXTRACT, load_incidents, raw_incidents
from incidentlens.sources.sinks import write_table

# Columns of the current-state table kept by the upsert job, key first.
CURRENT_COLUMNS = ["dr_no", "date_rptd", "date_occ", "status", "area", "weapon_used_cd",
                   "lat", "lon"]

# Rows of one report beyond which its history is first reduced where the rows are read.
CROWDED_ROWS = 10_000


def write_by_year(incidents: DataFrame, path: str) -> None:
    """Write typed incidents partitioned by occurrence year (NULL has its own folder).

    ``overwrite`` replaces the folder, so a rerun never adds to old data.
    Rows are gathered by year first, and a large year is split over several
    tasks, so files are few and of like size.
    """
    by_year = incidents.withColumn("year", F.year("date_occ")).hint("rebalance", F.col("year"))
    write_table(by_year, path, partition_by=["year"])


def write_incidents_by_year(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed table partitioned by year; report each partition's row count."""
    path = output or job_dir(spark, "incidents_by_year", data_dir)
    write_by_year(load_incidents(spark, data_dir), path)
    written = spark.read.parquet(path)
    return (
        written.groupBy(F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("year")
    )


def csv_extract_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export the typed table as a CSV extract in the original layout; read it back."""
    path = output or new_output_dir(spark, "csv_extract")
    write_extract(load_incidents(spark, data_dir), path)
    back = read_extract_csv(spark, path)
    return back.select("dr_no", "date_rptd", "date_occ", "time_occ", "area", "crm_cd_desc",
                       "premis_desc", "location", "lat", "lon")


def latest_per_report(rows: DataFrame) -> DataFrame:
    """One row per report number: the one with the latest report date.

    NULL dates lose to any date; among rows tied on the date the rest of the
    row decides, so the result is deterministic and every column comes from
    one row. The per-key maximum is an aggregate with a map-side partial
    step, so a report number repeated many times never gathers in one task
    as raw rows.
    """
    rest = [c for c in CURRENT_COLUMNS if c != "dr_no"]
    best = rows.groupBy("dr_no").agg(F.max(F.struct(*rest)).alias("best"))
    return best.select("dr_no", *[F.col(f"best.{c}").alias(c) for c in rest])


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge update rows into a current-state table by report number.

    Existing reports take the update when it is later, new reports are
    inserted, and merging the same updates twice changes nothing.
    """
    return latest_per_report(
        current.select(*CURRENT_COLUMNS).unionByName(updates.select(*CURRENT_COLUMNS))
    )


def upsert_latest_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the current-state table from the early extract and merge in the recent one.

    Each state is written as a new version folder (``v0``, ``v1``); the
    merge reads the stored previous version, so it can run again later
    against new extracts.
    """
    base = output or new_output_dir(spark, "current_reports")
    early = load_incidents(spark, data_dir, extracts=(EARLY_EXTRACT,))
    write_table(latest_per_report(early.select(*CURRENT_COLUMNS)), f"{base}/v0")
    recent = load_incidents(spark, data_dir, extracts=(RECENT_EXTRACT,))
    write_table(merge_latest(spark.read.parquet(f"{base}/v0"), recent), f"{base}/v1")
    return spark.read.parquet(f"{base}/v1")


def crowded_reports(rows: DataFrame) -> list[int]:
    """Numbers of reports with so many rows that one task should not get them all.

    A sketch of fixed size counts them, so only a short list leaves the tasks.
    """
    often = rows.selectExpr("inline(approx_top_k(dr_no, 100, 5000))")
    return [r["item"] for r in often.where(F.col("count") > CROWDED_ROWS).where("item IS NOT NULL").collect()]


def greatest_of_day(dated: DataFrame) -> DataFrame:
    """Of each report's rows of one date, the greatest."""
    return dated.groupBy("dr_no", "valid_from").agg(F.max("held").alias("held"))


def report_versions(rows: DataFrame) -> DataFrame:
    """Every version of each report among raw extract rows, with all columns and its validity.

    Of a report's rows of one report date the greatest counts, so neither
    repeated rows nor their order change anything. A version begins where any
    column but the report date differs from the row before. Rows are moved
    once, by report; a report with very many is first reduced to one row a day.
    """
    watched = [c for c in INCIDENT_NAMES if c not in ("dr_no", "date_rptd")]
    dated = rows.select("dr_no", us_date("date_rptd").alias("valid_from"), F.struct(*INCIDENT_NAMES[1:]).alias("held"))
    if crowded := crowded_reports(rows):
        is_crowded = F.coalesce(F.col("dr_no").isin(crowded), F.lit(False))
        dated = greatest_of_day(dated.where(is_crowded)).unionByName(dated.where(~is_crowded))
    daily = greatest_of_day(dated.repartition("dr_no"))
    along = Window.partitionBy("dr_no").orderBy(F.asc_nulls_first("valid_from"))
    before = daily.withColumns({"before": F.lag("held").over(along), "place": F.row_number().over(along)})
    changes = F.concat_ws(",", *(F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"before.{c}")), c) for c in watched))
    begun = before.withColumn("changed_columns", F.when(F.col("place") == 1, "").otherwise(changes)).where(
        "place = 1 OR changed_columns <> ''")
    return begun.select(
        "dr_no", F.row_number().over(along).alias("version"), "valid_from", F.lead("valid_from").over(along).alias("valid_to"),
        "changed_columns", *(F.col(f"held.{c}").alias(c) for c in INCIDENT_NAMES[1:]))


def report_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Keep every version of each report as later extracts correct it.

    Writes the history table and returns from it when each version held and
    what it changed.
    """
    path = output or new_output_dir(spark, "report_history")
    write_table(report_versions(raw_incidents(spark, data_dir)), path)
    return spark.read.parquet(path).select("dr_no", "version", "valid_from", "valid_to", "status", "changed_columns")


# DuckDB statements of the same results over the raw tables, for tests.
_INC = f"WITH inc AS ({check_sql.TYPED_INCIDENTS})"

WRITE_INCIDENTS_BY_YEAR_DUCKDB = f"""{_INC}
SELECT CAST(year(date_occ) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS row_count
FROM inc GROUP BY 1 ORDER BY 1"""

CSV_EXTRACT_ROUNDTRIP_DUCKDB = f"""{_INC}
SELECT dr_no, date_rptd, date_occ, time_occ, area, NULLIF(crm_cd_desc, '') AS crm_cd_desc,
       NULLIF(premis_desc, '') AS premis_desc, NULLIF(location, '') AS location, lat, lon
FROM inc"""

_RAW = ", ".join(check_sql.INCIDENT_COLUMNS)
_WATCHED = [c for c in check_sql.INCIDENT_COLUMNS if c not in ("dr_no", "date_rptd")]
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _WATCHED)
_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in check_sql.INCIDENT_COLUMNS)

REPORT_HISTORY_DUCKDB = f"""WITH a AS (SELECT *, {check_sql.us_date('date_rptd')} AS valid_from FROM
  (SELECT {_RAW} FROM crimes_2010_2019 UNION ALL SELECT {_RAW} FROM crimes_2020_on)),
d AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY dr_no, valid_from ORDER BY {_GREATEST_FIRST}) = 1),
c AS (SELECT dr_no, valid_from, status, row_number() OVER w AS place, concat_ws(',', {_CHANGES}) AS changes FROM d
      WINDOW w AS (PARTITION BY dr_no ORDER BY valid_from NULLS FIRST))
SELECT dr_no, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to, status,
       CASE WHEN place = 1 THEN '' ELSE changes END AS changed_columns
FROM c WHERE place = 1 OR changes <> '' WINDOW w AS (PARTITION BY dr_no ORDER BY valid_from NULLS FIRST)"""
