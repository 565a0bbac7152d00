"""Laws of forecasts, late-report estimates, near repeats and report histories, on small tables that the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from incidentlens.plans import storage
from incidentlens.plans.outlook import expected_reports, forecast
from incidentlens.plans.patterns import near_repeats
from incidentlens.plans.storage import report_versions
from incidentlens.schemas import RAW_INCIDENT_SCHEMA, TYPED_INCIDENT_SCHEMA

COUNTS = "area int, at int, incident_count long"


def test_forecasts_learn_from_earlier_months_only(spark):
    counts = [(1, 24_000 + i, 10 + i % 12) for i in range(40)] + [(2, 24_020, 6)]
    changed = [(a, m, n if m < 24_035 else 999) for a, m, n in counts]
    before, after = ({(r.area, r.year * 12 + r.month - 1): r for r in forecast(spark.createDataFrame(t, COUNTS)).collect()}
                     for t in (counts, changed))
    assert len(before) == 26 and before[1, 24_040].incident_count is None and before[2, 24_039].incident_count == 0
    assert before[1, 24_040].forecast_count == 15.5 and before[2, 24_040].forecast_count == 0.25
    assert all(before[k].forecast_count == after[k].forecast_count for k in before if k[1] <= 24_035)


def test_young_months_grow_as_older_ones_did(spark):
    # Half of each month's reports arrive a month late; the last month has only the first half.
    rows = [(10 * m + i, dt.date(2020, m + i % 2, 20), dt.date(2020, m, 5)) for m in range(1, 7) for i in range(4) if m + i % 2 < 7]
    found = expected_reports(spark.createDataFrame([*rows, rows[0]], "dr_no long, date_rptd date, date_occ date")).collect()
    assert {r.month: (r.reported_count, r.expected_count) for r in found} == {**{m: (4, 4.0) for m in range(1, 6)}, 6: (2, 4.0)}


def test_history_ignores_repeats_and_order(spark):
    def row(date, **values):
        held = {"dr_no": 1, "date_rptd": date, "status": "IC", **values}
        return tuple(held.get(c) for c in RAW_INCIDENT_SCHEMA.names)

    rows = [row("01/03/2020 12:00:00 AM", status="AO"), row(None), row("01/01/2020 12:00:00 AM"),
            row("01/04/2020 12:00:00 AM", status="AO", area=3, lat=1.0)]
    for table in (rows, rows[::-1] + rows):
        found = report_versions(spark.createDataFrame(table, RAW_INCIDENT_SCHEMA)).orderBy("version").collect()
        days = [None, dt.date(2020, 1, 3), dt.date(2020, 1, 4), None]
        assert [(r.valid_from, r.valid_to, r.changed_columns) for r in found] == [
            (days[0], days[1], ""), (days[1], days[2], "status"), (days[2], None, "area,lat")]


def test_history_moves_rows_once_and_spreads_crowded_reports(spark, monkeypatch):
    def row(number, day, status):
        held = {"dr_no": number, "date_rptd": day and f"01/{day:02d}/2020 12:00:00 AM", "status": status}
        return tuple(held.get(c) for c in RAW_INCIDENT_SCHEMA.names)

    # Made-up reports: one with many rows, some without a date, a status or a number.
    rows = [row(1, 1 + i % 9, "AO" if i % 4 else "IC") for i in range(60)] + [row(1, None, None)] * 3
    rows += [row(2, 5, "IC"), row(2, 5, "IC"), row(2, 7, None), row(None, 3, "IC"), row(None, None, "AO")]
    table = spark.createDataFrame(rows, RAW_INCIDENT_SCHEMA)
    shuffles, found = [], []
    for most in (storage.CROWDED_ROWS, 20):
        monkeypatch.setattr(storage, "CROWDED_ROWS", most)
        versions = storage.report_versions(table)
        shuffles.append(versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        found.append(sorted(map(str, versions.collect())))
    assert storage.crowded_reports(table) == [1]
    assert shuffles == [1, 2] and found[0] == found[1]
    # Report 1 has IC, the greatest status, on every day; its rows without a date come first.
    assert len(found[0]) == 6


@pytest.mark.parametrize("report, schema", [
    (forecast, COUNTS), (expected_reports, TYPED_INCIDENT_SCHEMA), (near_repeats, TYPED_INCIDENT_SCHEMA),
    (report_versions, RAW_INCIDENT_SCHEMA)])
def test_nothing_gives_nothing(spark, report, schema):
    assert report(spark.createDataFrame([], schema)).count() == 0
