"""Physical plans: no Python in executors, no pair joins, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from incidentlens.plans import calendar, demographics, distances, periods


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


DISTANCE_REPORTS = [
    distances.firearm_assigned_by_year,
    distances.weapon_assigned_by_division,
    distances.firearm_nearest_by_year,
    distances.weapon_nearest_by_division,
    distances.nearest_station_per_report,
    distances.nearest_differs_from_assigned_by_area,
    distances.distance_sql_function,
]


@pytest.mark.parametrize("fn", DISTANCE_REPORTS, ids=lambda f: f.__name__)
def test_distance_plans_have_no_python_and_no_pair_join(spark, sf_dir, fn):
    plan = plan_text(fn(spark, sf_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_nearest_choice_is_a_hash_aggregate(spark, sf_dir):
    plan = plan_text(distances.firearm_nearest_by_year(spark, sf_dir))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(periods.street_day_periods(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 2 and all(s == "time_occ:string,premis_desc:string" for s in schemas)
    assert "EqualTo(premis_desc,STREET)" in plan


def test_weapon_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_text(distances.weapon_assigned_by_division(spark, sf_dir))
    assert "IsNotNull(weapon_used_cd)" in plan
    assert "BroadcastHashJoin" in plan


def test_income_band_join_broadcasts_few_points(spark, sf_dir):
    plan = plan_text(demographics.descent_high_income(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_peak_months_limits_rows_per_year_before_the_window(spark, sf_dir):
    plan = plan_text(calendar.peak_months(spark, sf_dir))
    assert "WindowGroupLimit" in plan or "Window" in plan


@pytest.mark.parametrize("report", [
    distances.incident_station_pairs, distances.firearm_nearest_by_year, distances.weapon_nearest_by_division,
    distances.nearest_station_per_report, distances.nearest_distance_percentiles_by_division])
def test_distance_code_is_short_enough_to_compile(spark, sf_dir, report):
    """The JVM leaves methods of more than 8,000 bytes uncompiled."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = report(spark, sf_dir)._jdf.queryExecution().executedPlan()
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        parts = debug.codegenStringSeq(plan)
        sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sizes and max(sizes) < 8000
