"""CSV text handling: splitting raw lines, text reports, and extract round trips."""

from __future__ import annotations

import csv
import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from incidentlens.plans.periods import street_day_periods_from_lines
from incidentlens.schemas import CSV_HEADER_NAMES, INCIDENT_NAMES, TYPED_INCIDENT_SCHEMA
from incidentlens.sources.csv_text import read_extract_csv, split_lines, write_extract

HEADER = ",".join(CSV_HEADER_NAMES)


def line(**fields) -> str:
    """A made-up extract line: 28 fields, defaults empty, values given by name."""
    values = [fields.get(n, "") for n in INCIDENT_NAMES]
    return ",".join(values)


def test_split_lines_handles_quotes_headers_and_short_lines(spark):
    good = line(dr_no="100", date_occ="01/08/2020 12:00:00 AM", time_occ="0930",
                crm_cd_desc='"say ""x"", y"', premis_desc="STREET", lat="34.05", lon="-118.25")
    odd_date = line(dr_no="101", date_occ="1/8/2020 12:00:00 AM", time_occ=" 2400")
    rows = [("a.csv", HEADER), ("a.csv", good), ("a.csv", good), ("b.csv", ""),
            ("b.csv", "100,01/08/2020 12:00:00 AM"), ("b.csv", odd_date), ("b.csv", good + ",extra")]
    lines = spark.createDataFrame(rows, "path string, value string")
    typed, rejected = split_lines(lines)
    got = typed.orderBy("dr_no").collect()
    assert typed.schema == TYPED_INCIDENT_SCHEMA
    assert [r.dr_no for r in got] == [100, 100, 101]
    assert got[0].crm_cd_desc == 'say "x", y'
    assert got[0].date_occ == dt.date(2020, 1, 8) and got[0].time_occ == 930
    assert got[0].lat == 34.05 and got[0].mocodes is None
    assert got[2].date_occ is None and got[2].time_occ == 2400
    assert sorted((r.path, r.reason) for r in rejected.collect()) == [
        ("b.csv", "empty"), ("b.csv", "field_count"), ("b.csv", "field_count")]


def _python_day_period(t, default=None):
    for label, lo, hi in [("morning", 500, 1159), ("noon", 1200, 1659), ("evening", 1700, 2059),
                          ("night", 2100, 2359), ("night", 0, 459)]:
        if t is not None and lo <= t <= hi:
            return label
    return default if t is not None else None


def _python_text_counts(path, default=None):
    counts = Counter()
    for value in pq.read_table(path).column("value").to_pylist():
        fields = next(csv.reader([value])) if value else []
        if len(fields) < 16 or fields[15] != "STREET":
            continue
        text = fields[3].strip()
        t = int(text) if text.lstrip("+-").isdigit() else None
        counts[_python_day_period(t, default)] += 1
    return counts


def test_street_text_report_matches_python_csv(spark, sf_dir):
    path = os.path.join(sf_dir, "crime_csv_lines.parquet")
    lines = spark.read.parquet(path)
    for default in (None, "night"):
        got = {r.day_period: r.incident_count
               for r in street_day_periods_from_lines(lines, default).collect()}
        assert got == dict(_python_text_counts(path, default))


def test_text_and_typed_reports_agree_on_rows_they_share(spark):
    # made-up lines; the same rows as a typed table must count the same
    rows = [line(dr_no=str(i), time_occ=t, premis_desc=p)
            for i, (t, p) in enumerate([("0930", "STREET"), ("2400", "STREET"), ("", "STREET"),
                                        ("1200", "Street"), ("0001", "STREET"), ("1730", "STREET ")])]
    lines = spark.createDataFrame([("f.csv", v) for v in rows], "path string, value string")
    typed, _ = split_lines(lines)
    from incidentlens.plans.periods import count_day_periods

    a = {r.day_period: r.incident_count for r in count_day_periods(typed).collect()}
    b = {r.day_period: r.incident_count for r in street_day_periods_from_lines(lines).collect()}
    assert a == b == {"morning": 1, "night": 1, None: 2}


def test_extract_round_trip_keeps_odd_values(spark, scratch_dir):
    # made-up rows for the test, with commas, quotes, padding and NULLs
    rows = [
        (1, dt.date(2015, 3, 9), dt.date(2015, 3, 1), 5, 1, "NORTH", 101, 1, 230,
         'ASSAULT, "AGGRAVATED"', "0416 1822", 42, "M", "H", 101, "STREET", 102, "GUN", "IC",
         "Invest Cont", 230, None, None, None, "100  MAIN   ST      ", None, 34.0512, -118.2501),
        (2, None, None, None, None, "SOUTH", None, None, 510, "VEHICLE - TAKEN", None, None, None,
         None, None, None, None, None, None, None, None, None, None, None, "", "X, Y", 0.0, 0.0),
        (2, None, None, 2359, 3, "SOUTH", None, None, 510, "line with 'single' quotes", None, -1,
         "-", "-", None, "Street", None, None, None, None, None, None, None, None, "A", "B",
         None, -118.0),
    ]
    df = spark.createDataFrame(rows, TYPED_INCIDENT_SCHEMA)
    path = os.path.join(scratch_dir, "extract")
    write_extract(df, path)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n") == HEADER
    back = read_extract_csv(spark, path)

    def norm(r):
        return tuple(None if v == "" else v for v in r)

    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, df.collect()), key=str)
    assert back.where(F.col("location") == "100  MAIN   ST      ").count() == 1
