"""Reports without an exact SQL statement, checked by laws and brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from incidentlens.plans import calendar, distances, quality, storage
from incidentlens.sources.extracts import load_incidents, raw_incidents


def test_quarantine_plus_good_rows_equal_input(spark, sf_dir, scratch_dir):
    bad = quality.quarantine_invalid_reports(spark, sf_dir, output=scratch_dir)
    good = spark.read.parquet(f"{scratch_dir}/incidents")
    assert bad.count() + good.count() == raw_incidents(spark, sf_dir).count()
    assert good.where(F.col("date_occ").isNull() | F.col("date_rptd").isNull()).count() == 0
    assert bad.where(F.col("reasons") == "").count() == 0


def test_upsert_keeps_latest_row_per_report(spark, sf_dir, scratch_dir):
    got = storage.upsert_latest_reports(spark, sf_dir, output=scratch_dir).toPandas()
    typed = load_incidents(spark, sf_dir).select(*storage.CURRENT_COLUMNS).toPandas()
    assert len(got) == typed["dr_no"].nunique()
    assert got["dr_no"].is_unique
    latest = pd.to_datetime(typed["date_rptd"]).groupby(typed["dr_no"]).max()
    kept = pd.to_datetime(got["date_rptd"]).groupby(got["dr_no"]).max()
    assert latest.sort_index().equals(kept.sort_index())
    # every kept row is one of the input rows of its report
    rows = {tuple(map(str, r)) for r in typed.itertuples(index=False)}
    for r in got.itertuples(index=False):
        assert tuple(map(str, r)) in rows


def test_upsert_merging_again_changes_nothing(spark, sf_dir, scratch_dir):
    state = storage.upsert_latest_reports(spark, sf_dir, output=scratch_dir)
    recent = load_incidents(spark, sf_dir, extracts=("crimes_2020_on",))
    again = storage.merge_latest(state, recent)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, state.collect()), key=str)


def test_approx_distinct_within_five_percent(spark, sf_dir):
    approx = {r.year: r for r in calendar.approx_distinct_reports_by_year(spark, sf_dir).collect()}
    inc = load_incidents(spark, sf_dir).where(F.col("date_occ").isNotNull())
    exact = inc.groupBy(F.year("date_occ").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("dr_no").alias("d")).collect()
    for r in exact:
        assert approx[r.year].row_count == r.rows
        assert abs(approx[r.year].distinct_reports - r.d) <= 0.05 * r.d


def test_percentiles_exact_and_approximate(spark, sf_dir):
    exact = {r.division: r for r in
             distances.nearest_distance_percentiles_by_division(spark, sf_dir).collect()}
    approx = {r.division: r for r in
              distances.approx_distance_percentiles_by_division(spark, sf_dir).collect()}
    inc = distances.armed(load_incidents(spark, sf_dir), firearm=False)
    kept = distances.nearest_per_report(inc, distances.site_index(spark, sf_dir)).collect()
    groups = defaultdict(list)
    for r in kept:
        groups[r.division].append(r.units / 1e4)
    for division, values in groups.items():
        values.sort()
        n = len(values)
        for p, name in ((0.5, "median_km"), (0.9, "p90_km")):
            rank = math.ceil(p * n)
            assert getattr(exact[division], name) == values[rank - 1]
            got = getattr(approx[division], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - rank) for i in ranks) <= max(1, 0.01 * n)
        assert exact[division].incident_count == approx[division].incident_count == n


def test_nearest_never_farther_than_assigned(spark, sf_dir, scratch_dir):
    df = distances.incident_station_distances(spark, sf_dir, output=scratch_dir)
    assert df.where(F.col("nearest_km") > F.col("assigned_km")).count() == 0
    assert df.where((F.col("nearest_km") < 0) | (F.col("assigned_km") < 0)).count() == 0


def test_pairs_count_is_rows_times_stations(spark, sf_dir):
    pairs = distances.incident_station_pairs(spark, sf_dir)
    located = distances.located(load_incidents(spark, sf_dir)).count()
    assert pairs.count() == located * 21


def test_period_counts_add_up_to_street_rows(spark, sf_dir):
    from incidentlens.plans.periods import street_day_periods

    total = sum(r.incident_count for r in street_day_periods(spark, sf_dir).collect())
    street = load_incidents(spark, sf_dir).where(F.col("premis_desc") == "STREET").count()
    assert total == street


def test_repartitioning_changes_no_result(spark, sf_dir):
    inc = load_incidents(spark, sf_dir)
    a = sorted(calendar.peak_months_of(inc).collect())
    b = sorted(calendar.peak_months_of(inc.repartition(17, "dr_no")).collect())
    assert a == b


def test_area_name_check_can_fail_the_load(spark, sf_dir):
    found = quality.area_name_mismatches(spark, sf_dir)
    if found.count() > 0:
        try:
            quality.area_name_mismatches(spark, sf_dir, fail=True)
        except ValueError:
            return
        raise AssertionError("mismatches present but the check did not fail")
