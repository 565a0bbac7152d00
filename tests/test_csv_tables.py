"""Reports over CSV folders, and text fields that CSV must quote."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incidentlens.plans import calendar, demographics, distances, periods, quality
from incidentlens.schemas import CSV_HEADER_NAMES, INCIDENT_NAMES
from incidentlens.sources.csv_text import CSV_WRITE_OPTIONS, read_extract_csv, write_extract
from incidentlens.sources.extracts import EXTRACTS, load_incidents


@pytest.fixture(scope="module")
def csv_dir(spark, sf_dir, tmp_path_factory):
    """The tables as CSV, with the header names of the published files."""
    folder = str(tmp_path_factory.mktemp("csv"))
    for name in EXTRACTS:
        raw = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        text = raw.select(*(F.col(a).alias(b) for a, b in zip(INCIDENT_NAMES, CSV_HEADER_NAMES, strict=True)))
        text.write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}.csv")
    headers = {"police_stations": ["X", "Y", "FID", "DIVISION", "LOCATION", "PREC"],
               "geocodes": ["LAT", "LON", "ZIPcode"],
               "zip_income": ["Zip Code", "Community", "Estimated Median Income"]}
    for name, names in headers.items():
        table = spark.read.parquet(f"{sf_dir}/{name}.parquet").toDF(*names)
        table.select(*reversed(names)).write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}.csv")
    return folder


@pytest.mark.parametrize("report", [
    calendar.peak_months, demographics.descent_high_income, distances.weapon_nearest_by_division,
    quality.extract_quality_summary])
def test_reports_are_the_same_from_csv(spark, sf_dir, csv_dir, report):
    assert report(spark, csv_dir).collect() == report(spark, sf_dir).collect()


def test_text_report_reads_csv_files(spark, sf_dir, csv_dir):
    assert periods.street_day_periods_text(spark, csv_dir).collect() == periods.street_day_periods(spark, sf_dir).collect()


def test_line_breaks_and_quotes_survive_a_csv_extract(spark, sf_dir, tmp_path):
    # Made-up places with everything that CSV must quote.
    places = ["A\nB", "A\r\nB", 'say "A", B', ",", None]
    rows = load_incidents(spark, sf_dir).limit(1).drop("location").crossJoin(
        spark.createDataFrame([(p,) for p in places], "location string")).select(*INCIDENT_NAMES)
    write_extract(rows, str(tmp_path / "extract"))
    back = read_extract_csv(spark, str(tmp_path / "extract")).collect()
    assert sorted(back, key=str) == sorted(rows.collect(), key=str)
