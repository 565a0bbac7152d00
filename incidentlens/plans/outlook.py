"""What is yet to come: next month's incidents, and reports still to arrive for past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.plans import check_sql
from incidentlens.session import materialize
from incidentlens.sources.extracts import load_incidents

# Whole years, so that every season weighs alike.
LEARNED_MONTHS = 24
# The last year, which shows how good the forecasts are, and the month after it.
FORECAST_MONTHS = 13


def _month(date: str) -> Column:
    """Months since the year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def _year_and_month(month: str) -> list[Column]:
    return [F.floor(F.col(month) / 12).cast("int").alias("year"), (F.col(month) % 12 + 1).cast("int").alias("month")]


# -- forecast -------------------------------------------------------------------

def forecast(counts: DataFrame) -> DataFrame:
    """Forecasts from ``counts`` (``area``, ``at``, ``incident_count``), ``at`` being a month's number.

    A month's forecast is the area's mean over the two years before it, or
    over what there is of them. Each count is sent to the forecasts that learn
    from it, so months without reports need no rows.
    """
    span = counts.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    first, last = span.first or 0, span.last or 0
    start = last - FORECAST_MONTHS + 2
    asked = counts.select("area").distinct().withColumn("at", F.explode(F.sequence(F.lit(start), F.lit(last + 1))))
    learned = (
        counts.where(F.col("at") >= start - LEARNED_MONTHS)
        .select("area", F.explode(F.sequence(F.col("at") + 1, F.col("at") + LEARNED_MONTHS)).alias("at"), "incident_count")
        .groupBy("area", "at").agg(F.sum("incident_count").alias("learned")))
    months = F.greatest(F.lit(1), F.least(F.lit(LEARNED_MONTHS), F.col("at") - first))
    return asked.join(counts, ["area", "at"], "left").join(learned, ["area", "at"], "left").select(
        "area", *_year_and_month("at"),
        F.when(F.col("at") <= last, F.coalesce("incident_count", F.lit(0))).alias("incident_count"),
        (F.coalesce("learned", F.lit(0)) / months).alias("forecast_count"))


def incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's incidents per area, for planning patrols, beside forecasts of the last twelve months.

    The forecasts of past months were made as if those months had not been
    seen yet, and stand beside the true counts. Each report counts once in a
    month; months without reports count 0.
    """
    seen = load_incidents(spark, data_dir).where("area IS NOT NULL AND date_occ IS NOT NULL")
    return forecast(materialize(seen.groupBy("area", _month("date_occ").alias("at")).agg(
        F.count_distinct("dr_no").alias("incident_count"))))


# -- late reports ---------------------------------------------------------------

def expected_reports(incidents: DataFrame) -> DataFrame:
    """How many reports each occurrence month will have; see ``late_report_estimate``."""
    reports = incidents.where("date_rptd >= date_occ").groupBy("dr_no").agg(
        F.min(F.struct("date_rptd", "date_occ")).alias("report"))
    cells = materialize(
        reports.select(_month("report.date_occ").alias("at"), _month("report.date_rptd").alias("reported"))
        .groupBy("at", (F.col("reported") - F.col("at")).alias("lag")).agg(F.count("*").alias("n")))
    span = cells.agg(F.min("at").alias("first"), F.max(F.col("at") + F.col("lag")).alias("last")).first()
    oldest, last = (span.last or 0) - (span.first or 0), span.last or 0
    aged = cells.withColumn("age", last - F.col("at"))
    # A month's reports of a lag count from the step that brings them in until the month's present age.
    growth = (
        aged.where("age > 0")
        .select("n", "lag", F.explode(F.expr("sequence(greatest(lag - 1, 0), age - 1)")).alias("step"))
        .groupBy("step").agg(F.sum("n").alias("after"), F.sum(F.when(F.col("lag") <= F.col("step"), F.col("n"))).alias("before"))
        .select("step", F.coalesce(F.col("after") / F.col("before"), F.lit(1.0)).alias("growth")))
    months = aged.groupBy("at", "age").agg(F.sum("n").alias("reported_count"))
    ahead = F.when(F.col("age") < oldest, F.sequence(F.col("age"), F.lit(oldest - 1)))
    return (months.select("*", F.explode_outer(ahead).alias("step")).join(growth, "step", "left")
            .groupBy("at", "reported_count").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("growth"))
            .select(*_year_and_month("at"), "reported_count", (F.col("reported_count") * F.col("growth")).alias("expected_count")))


def late_report_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incidents each month will have once all are reported.

    Reports arrive months late, so recent months look quieter than they were.
    How much older months grew from one month of age to the next tells how much
    younger ones still will. Each report counts once, as first reported.
    """
    return expected_reports(load_incidents(spark, data_dir))


# DuckDB statements of the same results over the raw tables, for tests.
_INC = f"WITH inc AS ({check_sql.TYPED_INCIDENTS})"

INCIDENT_FORECAST_DUCKDB = f"""{_INC},
c AS (SELECT area, year(date_occ) * 12 + month(date_occ) - 1 AS mon, count(DISTINCT dr_no) AS n FROM inc
      WHERE area IS NOT NULL AND date_occ IS NOT NULL GROUP BY 1, 2),
s AS (SELECT min(mon) AS first, max(mon) AS last FROM c),
q AS (SELECT area, unnest(range(last - 11, last + 2)) AS mon, first, last FROM (SELECT DISTINCT area FROM c), s)
SELECT area, CAST(mon // 12 AS INTEGER) AS year, CAST(mon % 12 + 1 AS INTEGER) AS month,
       CASE WHEN mon <= last THEN CAST(coalesce((SELECT n FROM c WHERE c.area = q.area AND c.mon = q.mon), 0) AS BIGINT) END
         AS incident_count,
       coalesce((SELECT sum(n) FROM c WHERE c.area = q.area AND c.mon BETWEEN q.mon - 24 AND q.mon - 1), 0)
         / greatest(1, least(24, mon - first)) AS forecast_count
FROM q"""

LATE_REPORT_ESTIMATE_DUCKDB = f"""{_INC},
r AS (SELECT dr_no, min((date_rptd, date_occ)) AS r FROM inc WHERE date_rptd >= date_occ GROUP BY 1),
m AS (SELECT year(r[2]) * 12 + month(r[2]) - 1 AS mon, year(r[1]) * 12 + month(r[1]) - 1 AS reported FROM r),
a AS (SELECT mon, reported - mon AS lag, (SELECT max(reported) FROM m) - mon AS age FROM m),
k AS (SELECT unnest(range((SELECT max(age) FROM a))) AS k),
g AS (SELECT k, coalesce(count(*) FILTER (WHERE lag <= k + 1) / nullif(count(*) FILTER (WHERE lag <= k), 0), 1) AS g
      FROM k JOIN a ON age > k GROUP BY 1)
SELECT CAST(mon // 12 AS INTEGER) AS year, CAST(mon % 12 + 1 AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS reported_count,
       count(*) * coalesce((SELECT product(g) FROM g WHERE k >= age), 1) AS expected_count
FROM a GROUP BY mon, age"""
