"""Every report with a DuckDB statement of its result is compared with it."""

from __future__ import annotations

import math

import pytest

from incidentlens import streaming
from incidentlens.plans import (
    calendar,
    catalog,
    demographics,
    distances,
    outlook,
    patterns,
    periods,
    places,
    quality,
    storage,
    summary,
)

CASES = [
    (calendar.monthly_counts, calendar.MONTHLY_COUNTS_DUCKDB),
    (calendar.yearly_counts_by_area, calendar.YEARLY_COUNTS_BY_AREA_DUCKDB),
    (calendar.peak_months, calendar.PEAK_MONTHS_DUCKDB),
    (calendar.peak_months_sql, calendar.PEAK_MONTHS_DUCKDB),
    (calendar.peak_months_by_area, calendar.PEAK_MONTHS_BY_AREA_DUCKDB),
    (calendar.firearm_monthly_counts, calendar.FIREARM_MONTHLY_COUNTS_DUCKDB),
    (calendar.report_delay_by_year, calendar.REPORT_DELAY_BY_YEAR_DUCKDB),
    (calendar.cross_year_reports, calendar.CROSS_YEAR_REPORTS_DUCKDB),
    (calendar.status_by_year, calendar.STATUS_BY_YEAR_DUCKDB),
    (calendar.monthly_change_by_area, calendar.MONTHLY_CHANGE_BY_AREA_DUCKDB),
    (calendar.report_delay_percentiles_by_area, calendar.REPORT_DELAY_PERCENTILES_BY_AREA_DUCKDB),
    (periods.street_day_periods, periods.STREET_DAY_PERIODS_DUCKDB),
    (periods.day_periods_by_year, periods.DAY_PERIODS_BY_YEAR_DUCKDB),
    (periods.day_periods_by_premises, periods.DAY_PERIODS_BY_PREMISES_DUCKDB),
    (periods.hourly_counts, periods.HOURLY_COUNTS_DUCKDB),
    (demographics.descent_label_counts, demographics.DESCENT_LABEL_COUNTS_DUCKDB),
    (demographics.victim_age_by_descent, demographics.VICTIM_AGE_BY_DESCENT_DUCKDB),
    (demographics.clean_income_table, demographics.CLEAN_INCOME_DUCKDB),
    (demographics.clean_geocode_table, demographics.CLEAN_GEOCODES_DUCKDB),
    (demographics.known_income_zips, demographics.INCOME_ZIPS_WITH_GEOCODES_DUCKDB),
    (demographics.top_income_zips, demographics.TOP_INCOME_ZIPS_DUCKDB),
    (demographics.bottom_income_zips, demographics.BOTTOM_INCOME_ZIPS_DUCKDB),
    (demographics.reverse_geocode_incidents, demographics.REVERSE_GEOCODE_INCIDENTS_DUCKDB),
    (demographics.descent_high_income, demographics.DESCENT_HIGH_INCOME_DUCKDB),
    (demographics.descent_low_income, demographics.DESCENT_LOW_INCOME_DUCKDB),
    (demographics.descent_income_bands_by_year, demographics.DESCENT_INCOME_BANDS_BY_YEAR_DUCKDB),
    (demographics.descent_by_zip_for_year, demographics.DESCENT_BY_ZIP_FOR_YEAR_DUCKDB),
    (demographics.income_vs_incidents_by_zip, demographics.INCOME_VS_INCIDENTS_BY_ZIP_DUCKDB),
    (distances.firearm_assigned_by_year, distances.FIREARM_ASSIGNED_BY_YEAR_DUCKDB),
    (distances.weapon_assigned_by_division, distances.WEAPON_ASSIGNED_BY_DIVISION_DUCKDB),
    (distances.firearm_assigned_by_year_swapped, distances.FIREARM_ASSIGNED_BY_YEAR_SWAPPED_DUCKDB),
    (distances.weapon_assigned_by_division_swapped,
     distances.WEAPON_ASSIGNED_BY_DIVISION_SWAPPED_DUCKDB),
    (distances.firearm_nearest_by_year, distances.FIREARM_NEAREST_BY_YEAR_DUCKDB),
    (distances.weapon_nearest_by_division, distances.WEAPON_NEAREST_BY_DIVISION_DUCKDB),
    (distances.firearm_nearest_by_year_swapped, distances.FIREARM_NEAREST_BY_YEAR_SWAPPED_DUCKDB),
    (distances.weapon_nearest_by_division_swapped,
     distances.WEAPON_NEAREST_BY_DIVISION_SWAPPED_DUCKDB),
    (distances.incident_station_distances, distances.INCIDENT_STATION_DISTANCES_DUCKDB),
    (distances.incident_station_pairs, distances.INCIDENT_STATION_PAIRS_DUCKDB),
    (distances.nearest_station_per_report, distances.NEAREST_STATION_PER_REPORT_DUCKDB),
    (distances.nearest_differs_from_assigned_by_area,
     distances.NEAREST_DIFFERS_FROM_ASSIGNED_BY_AREA_DUCKDB),
    (distances.distance_sql_function, distances.DISTANCE_SQL_FUNCTION_DUCKDB),
    (distances.nearest_distance_percentiles_by_division,
     distances.NEAREST_DISTANCE_PERCENTILES_BY_DIVISION_DUCKDB),
    (quality.load_crime_extracts, quality.LOAD_CRIME_EXTRACTS_DUCKDB),
    (quality.table_profile, quality.TABLE_PROFILE_DUCKDB),
    (quality.column_null_profile, quality.COLUMN_NULL_PROFILE_DUCKDB),
    (quality.quarantine_invalid_reports, quality.QUARANTINE_INVALID_REPORTS_DUCKDB),
    (quality.duplicate_report_ids, quality.DUPLICATE_REPORT_IDS_DUCKDB),
    (quality.extract_quality_summary, quality.EXTRACT_QUALITY_SUMMARY_DUCKDB),
    (quality.area_name_mismatches, quality.AREA_NAME_MISMATCHES_DUCKDB),
    (catalog.crime_code_counts, catalog.CRIME_CODE_COUNTS_DUCKDB),
    (catalog.mocode_frequency, catalog.MOCODE_FREQUENCY_DUCKDB),
    (catalog.busiest_locations, catalog.BUSIEST_LOCATIONS_DUCKDB),
    (catalog.grid_cell_counts, catalog.GRID_CELL_COUNTS_DUCKDB),
    (catalog.weapon_share_by_area, catalog.WEAPON_SHARE_BY_AREA_DUCKDB),
    (catalog.premises_top_by_area, catalog.PREMISES_TOP_BY_AREA_DUCKDB),
    (places.stations_beyond_bound, places.STATIONS_BEYOND_BOUND_DUCKDB),
    (places.zip_for_every_point, places.ZIP_FOR_EVERY_POINT_DUCKDB),
    (patterns.crime_series, patterns.CRIME_SERIES_DUCKDB),
    (patterns.hotspot_scores_by_year, patterns.HOTSPOT_SCORES_BY_YEAR_DUCKDB),
    (patterns.mocode_pairs, patterns.MOCODE_PAIRS_DUCKDB),
    (patterns.near_repeat_effect, patterns.NEAR_REPEAT_EFFECT_DUCKDB),
    (outlook.incident_forecast, outlook.INCIDENT_FORECAST_DUCKDB),
    (outlook.late_report_estimate, outlook.LATE_REPORT_ESTIMATE_DUCKDB),
    (storage.report_history, storage.REPORT_HISTORY_DUCKDB),
    (summary.incident_cube, summary.INCIDENT_CUBE_DUCKDB),
    (storage.write_incidents_by_year, storage.WRITE_INCIDENTS_BY_YEAR_DUCKDB),
    (storage.csv_extract_roundtrip, storage.CSV_EXTRACT_ROUNDTRIP_DUCKDB),
    (streaming.stream_ingest_extracts, quality.LOAD_CRIME_EXTRACTS_DUCKDB),
    (streaming.stream_monthly_counts, calendar.MONTHLY_COUNTS_DUCKDB),
    (streaming.stream_street_day_periods, periods.STREET_DAY_PERIODS_DUCKDB),
    (streaming.stream_weapon_nearest_by_division, distances.WEAPON_NEAREST_BY_DIVISION_DUCKDB),
    (streaming.stream_drop_exact_duplicates, streaming.DISTINCT_ROWS_DUCKDB),
]

ORDERED = {calendar.peak_months, calendar.peak_months_sql, periods.street_day_periods,
           distances.weapon_assigned_by_division, distances.firearm_nearest_by_year,
           demographics.top_income_zips, catalog.busiest_locations}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            v = round(v, 9)
        out.append(v)
    return tuple(out)


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("fn, sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_duckdb(spark, sf_dir, duck, fn, sql):
    df = fn(spark, sf_dir)
    got = [_norm(r) for r in df.collect()]
    expected = [_norm(r) for r in duck.execute(sql).fetchall()]
    assert len(df.columns) == len(duck.execute(sql).description)
    if fn in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)
