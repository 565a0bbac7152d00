"""All published reports from the files that the city publishes, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.functions.parsing import text_to
from incidentlens.plans import calendar, demographics, distances, periods
from incidentlens.schemas import RAW_INCIDENT_SCHEMA
from incidentlens.session import new_output_dir
from incidentlens.sources.extracts import EXTRACTS, raw_incidents, table_path
from incidentlens.sources.lookups import read_geocodes, read_income, read_stations
from incidentlens.sources.sinks import write_table

# Columns of the table of reports; ``label`` takes the column named beside a report below.
REPORT_COLUMNS = {"year": "int", "month": "int", "month_rank": "int", "label": "string",
                  "incident_count": "bigint", "average_distance": "double"}


def _with_numbers(text: DataFrame) -> DataFrame:
    """An extract's text columns, with numbers as the Parquet extracts hold them."""
    return text.select(*(
        F.col(f.name) if f.dataType == T.StringType() else text_to(f.name, f.dataType.simpleString()).alias(f.name)
        for f in RAW_INCIDENT_SCHEMA.fields))


def land_tables(spark: SparkSession, csv_dir: str, output: str | None = None) -> str:
    """Write the extracts and lookups of a folder of CSV files as Parquet; return that folder.

    The text is parsed once, by many tasks however few files there are, and
    reports then read only the columns they need.
    """
    path = output or new_output_dir(spark, "landed_tables")
    tables = {name: _with_numbers(raw_incidents(spark, csv_dir, extracts=(name,), fmt="csv")) for name in EXTRACTS} | {
        "geocodes": read_geocodes(spark, csv_dir), "zip_income": read_income(spark, csv_dir),
        "police_stations": read_stations(spark, csv_dir)}
    for name, table in tables.items():
        write_table(table, table_path(path, name))
    return path


def reports_from_files(spark: SparkSession, csv_dir: str, output: str | None = None) -> DataFrame:
    """The published reports, computed from CSV and text files alone, as rows of one table.

    ``csv_dir`` holds the extracts and lookups as ``<table>.csv``, each a file
    or a folder of files with header lines, and the extracts' raw lines as
    text in ``crime_csv_lines.txt``.
    """
    tables = land_tables(spark, csv_dir, output)
    reports = {
        "peak_months": (calendar.peak_months(spark, tables), None),
        "street_day_periods": (periods.street_day_periods(spark, tables), "day_period"),
        "street_day_periods_text": (periods.street_day_periods_text(spark, csv_dir), "day_period"),
        "descent_high_income": (demographics.descent_high_income(spark, tables), "vict_descent"),
        "descent_low_income": (demographics.descent_low_income(spark, tables), "vict_descent"),
        "firearm_assigned_by_year": (distances.firearm_assigned_by_year(spark, tables), None),
        "weapon_assigned_by_division": (distances.weapon_assigned_by_division(spark, tables), "division"),
        "firearm_nearest_by_year": (distances.firearm_nearest_by_year(spark, tables), None),
        "weapon_nearest_by_division": (distances.weapon_nearest_by_division(spark, tables), "division"),
    }
    rows = None
    for name, (report, label) in reports.items():
        if label:
            report = report.withColumnRenamed(label, "label")
        held = report.select(F.lit(name).alias("report"), *(
            (F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()))
        rows = held if rows is None else rows.unionByName(held)
    return rows
