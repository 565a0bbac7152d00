"""Reports over occurrence and report dates: monthly counts, peak months, delays.

Every report aggregates with a hash aggregate that combines map-side before
its shuffle, so a busy month or area never gathers raw rows in one task.
Window ranking runs only over the aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.operators.ranking import top_n_per_group
from incidentlens.plans import check_sql
from incidentlens.sources.extracts import EXTRACTS, load_incidents, read_extract, table_path

FIREARM_CODES = (100, 199)


def _occurred(incidents: DataFrame) -> DataFrame:
    """Rows with a parsed occurrence date, with its year and month."""
    return (
        incidents.where(F.col("date_occ").isNotNull())
        .withColumn("year", F.year("date_occ"))
        .withColumn("month", F.month("date_occ"))
    )


def count_by_month(incidents: DataFrame) -> DataFrame:
    """Rows per (year, month) of the occurrence date; empty months absent."""
    return _occurred(incidents).groupBy("year", "month").agg(F.count(F.lit(1)).alias("incident_count"))


def rank_peak_months(monthly: DataFrame, n: int = 3, within: list[str] | None = None) -> DataFrame:
    """Top ``n`` months by count within each year (and ``within`` keys).

    Ties go to the earlier month; ranks are 1..n.
    """
    keys = (within or []) + ["year"]
    return top_n_per_group(
        monthly, keys, [F.col("incident_count").desc(), F.col("month").asc()], n, "month_rank"
    )


def peak_months_of(incidents: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest occurrence months of each year, ordered for reading."""
    return (
        rank_peak_months(count_by_month(incidents), n)
        .select("year", "month", "incident_count", "month_rank")
        .orderBy("year", F.col("incident_count").desc(), "month_rank")
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts for every occurrence year and month that has incidents."""
    return count_by_month(load_incidents(spark, data_dir)).orderBy("year", "month")


def yearly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts per occurrence year and area (NULL area is a group)."""
    return (
        _occurred(load_incidents(spark, data_dir))
        .groupBy("year", "area").agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("year", "area")
    )


def peak_months(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each occurrence year, the three months with the most incidents."""
    return peak_months_of(load_incidents(spark, data_dir), n)


def peak_months_by_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each area and occurrence year, the three busiest months."""
    inc = _occurred(load_incidents(spark, data_dir)).where(F.col("area").isNotNull())
    monthly = inc.groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("incident_count"))
    return (
        rank_peak_months(monthly, n, within=["area"])
        .select("area", "year", "month", "incident_count", "month_rank")
        .orderBy("area", "year", "month_rank")
    )


# Spark SQL form of the peak-months report over two named views of the raw
# extracts; {early} and {recent} are the view names.
PEAK_MONTHS_SQL = """
WITH incidents AS (
  SELECT date_occ FROM {early}
  UNION ALL
  SELECT date_occ FROM {recent}
),
dated AS (
  SELECT CASE
           WHEN date_occ RLIKE '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)$'
           THEN try_to_date(date_occ, 'MM/dd/yyyy hh:mm:ss a')
         END AS occurred
  FROM incidents
),
ranked AS (
  SELECT YEAR(occurred) AS year,
         MONTH(occurred) AS month,
         COUNT(*) AS incident_count,
         ROW_NUMBER() OVER (PARTITION BY YEAR(occurred)
                            ORDER BY COUNT(*) DESC, MONTH(occurred) ASC) AS month_rank
  FROM dated
  WHERE occurred IS NOT NULL
  GROUP BY YEAR(occurred), MONTH(occurred)
)
SELECT year, month, incident_count, CAST(month_rank AS INT) AS month_rank
FROM ranked
WHERE month_rank <= {n}
ORDER BY year, incident_count DESC, month_rank
"""


def peak_months_sql(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The peak-months report as one SQL statement over views of both extracts."""
    early, recent = raw_extract_views(spark, data_dir)
    return spark.sql(PEAK_MONTHS_SQL.format(early=early, recent=recent, n=int(n)))


def firearm_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firearm incidents (weapon codes 100-199) per occurrence year and month."""
    inc = load_incidents(spark, data_dir).where(F.col("weapon_used_cd").between(*FIREARM_CODES))
    return count_by_month(inc).orderBy("year", "month")


def report_delay_by_year(spark: SparkSession, data_dir: str, late_days: int = 365) -> DataFrame:
    """Days from occurrence to report per occurrence year: mean, max, late rows."""
    inc = _occurred(load_incidents(spark, data_dir)).where(F.col("date_rptd").isNotNull())
    delay = F.datediff("date_rptd", "date_occ")
    return (
        inc.withColumn("delay", delay)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
            F.count(F.when(F.col("delay") > late_days, 1)).alias("late_count"),
        )
        .orderBy("year")
    )


def cross_year_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents reported in a later calendar year than they occurred."""
    inc = load_incidents(spark, data_dir).where(
        F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull()
    )
    later = inc.where(F.year("date_rptd") > F.year("date_occ"))
    return (
        later.groupBy(F.year("date_occ").alias("occurrence_year"),
                      F.year("date_rptd").alias("report_year"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("occurrence_year", "report_year")
    )


def status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case status counts per occurrence year (status exact, NULL a group)."""
    return (
        _occurred(load_incidents(spark, data_dir))
        .groupBy("year", "status").agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("year", "status")
    )


def approx_distinct_reports_by_year(spark: SparkSession, data_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct report numbers.

    ``rsd`` is the relative standard deviation of the estimate; the sketch
    is fixed-size per year, so the aggregate needs no shuffle of report
    numbers.
    """
    return (
        _occurred(load_incidents(spark, data_dir))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("dr_no", rsd).alias("distinct_reports"),
        )
        .orderBy("year")
    )


def raw_extract_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register both raw extracts as temporary views named after them."""
    for name in EXTRACTS:
        read_extract(spark, table_path(data_dir, name)).createOrReplaceTempView(name)
    return list(EXTRACTS)



# DuckDB statements of the same results over the raw tables, for tests.
_INC = f"WITH inc AS ({check_sql.TYPED_INCIDENTS})"

MONTHLY_COUNTS_DUCKDB = f"""{_INC}
SELECT CAST(year(date_occ) AS INTEGER) AS year, CAST(month(date_occ) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS incident_count
FROM inc WHERE date_occ IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

YEARLY_COUNTS_BY_AREA_DUCKDB = f"""{_INC}
SELECT CAST(year(date_occ) AS INTEGER) AS year, area, CAST(count(*) AS BIGINT) AS incident_count
FROM inc WHERE date_occ IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

PEAK_MONTHS_DUCKDB = f"""{_INC},
m AS (SELECT CAST(year(date_occ) AS INTEGER) AS year, CAST(month(date_occ) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS incident_count
      FROM inc WHERE date_occ IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month)
                     AS INTEGER) AS month_rank FROM m)
SELECT year, month, incident_count, month_rank FROM r WHERE month_rank <= 3
ORDER BY year, incident_count DESC, month_rank"""

PEAK_MONTHS_BY_AREA_DUCKDB = f"""{_INC},
m AS (SELECT area, CAST(year(date_occ) AS INTEGER) AS year,
             CAST(month(date_occ) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS incident_count
      FROM inc WHERE date_occ IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area, year
                     ORDER BY incident_count DESC, month) AS INTEGER) AS month_rank FROM m)
SELECT area, year, month, incident_count, month_rank FROM r WHERE month_rank <= 3
ORDER BY area, year, month_rank"""

FIREARM_MONTHLY_COUNTS_DUCKDB = f"""{_INC}
SELECT CAST(year(date_occ) AS INTEGER) AS year, CAST(month(date_occ) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS incident_count
FROM inc WHERE date_occ IS NOT NULL AND weapon_used_cd BETWEEN 100 AND 199
GROUP BY 1, 2 ORDER BY 1, 2"""

REPORT_DELAY_BY_YEAR_DUCKDB = f"""{_INC},
d AS (SELECT CAST(year(date_occ) AS INTEGER) AS year,
             CAST(date_rptd - date_occ AS INTEGER) AS delay
      FROM inc WHERE date_occ IS NOT NULL AND date_rptd IS NOT NULL)
SELECT year, CAST(count(*) AS BIGINT) AS row_count, avg(delay) AS mean_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days,
       CAST(count(*) FILTER (WHERE delay > 365) AS BIGINT) AS late_count
FROM d GROUP BY 1 ORDER BY 1"""

CROSS_YEAR_REPORTS_DUCKDB = f"""{_INC}
SELECT CAST(year(date_occ) AS INTEGER) AS occurrence_year,
       CAST(year(date_rptd) AS INTEGER) AS report_year, CAST(count(*) AS BIGINT) AS incident_count
FROM inc WHERE date_occ IS NOT NULL AND date_rptd IS NOT NULL
  AND year(date_rptd) > year(date_occ)
GROUP BY 1, 2 ORDER BY 1, 2"""

STATUS_BY_YEAR_DUCKDB = f"""{_INC}
SELECT CAST(year(date_occ) AS INTEGER) AS year, status, CAST(count(*) AS BIGINT) AS incident_count
FROM inc WHERE date_occ IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def monthly_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of incident counts per area, to spot unusual months.

    One row per (area, year, month) with incidents (non-NULL area, parsable
    occurrence date): its count, the count of the calendar month before in
    the same area (0 when that month had none) and the difference. The
    window runs over the aggregated monthly counts of one area at a time.
    """
    inc = _occurred(load_incidents(spark, data_dir)).where(F.col("area").isNotNull())
    monthly = (
        inc.groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("incident_count"))
        .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1)
    )
    w = Window.partitionBy("area").orderBy("month_index")
    prev_index = F.lag("month_index").over(w)
    prev_count = F.lag("incident_count").over(w)
    previous = F.when(prev_index == F.col("month_index") - 1, prev_count).otherwise(F.lit(0))
    return (
        monthly.withColumn("previous_count", previous.cast("long"))
        .withColumn("change", F.col("incident_count") - F.col("previous_count"))
        .select("area", "year", "month", "incident_count", "previous_count", "change")
        .orderBy("area", "year", "month")
    )


MONTHLY_CHANGE_BY_AREA_DUCKDB = f"""{_INC},
m AS (SELECT area, CAST(year(date_occ) AS INTEGER) AS year, CAST(month(date_occ) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS incident_count
      FROM inc WHERE date_occ IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.area, a.year, a.month, a.incident_count,
       CAST(COALESCE(b.incident_count, 0) AS BIGINT) AS previous_count,
       a.incident_count - COALESCE(b.incident_count, 0) AS change
FROM m a LEFT JOIN m b ON a.area = b.area
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1
ORDER BY 1, 2, 3"""


def report_delay_percentiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of days from occurrence to report, per area.

    Rows need a non-NULL area and both dates parsable. The p-th percentile of
    n sorted delays v1..vn is the smallest vi with i >= p * n. Delays are
    whole days, so ``percentile_disc`` keeps one counter per distinct delay
    and its partial states merge map-side; a busy area costs no more memory
    than a quiet one.
    """
    inc = load_incidents(spark, data_dir).where(
        F.col("area").isNotNull() & F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull()
    )
    delays = inc.select("area", F.datediff("date_rptd", "date_occ").alias("delay"))
    return (
        delays.groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int")
            .alias("median_delay_days"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay)").cast("int")
            .alias("p90_delay_days"),
        )
        .orderBy("area")
    )


REPORT_DELAY_PERCENTILES_BY_AREA_DUCKDB = f"""{_INC},
d AS (SELECT area, CAST(date_rptd - date_occ AS INTEGER) AS delay FROM inc
      WHERE area IS NOT NULL AND date_occ IS NOT NULL AND date_rptd IS NOT NULL),
r AS (SELECT area, delay, row_number() OVER (PARTITION BY area ORDER BY delay) AS i,
             count(*) OVER (PARTITION BY area) AS n FROM d)
SELECT area, CAST(any_value(n) AS BIGINT) AS row_count,
       CAST(min(delay) FILTER (WHERE i >= 0.5 * n) AS INTEGER) AS median_delay_days,
       CAST(min(delay) FILTER (WHERE i >= 0.9 * n) AS INTEGER) AS p90_delay_days
FROM r GROUP BY area ORDER BY area"""
