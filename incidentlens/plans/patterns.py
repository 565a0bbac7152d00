"""Patterns across incidents: series of like crimes, hotspots, and codes that go together."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, is_located, km_units
from incidentlens.llm.tables import let_workers_import
from incidentlens.operators.close_pairs import count_close_pairs
from incidentlens.operators.components import components
from incidentlens.plans import check_sql
from incidentlens.session import materialize
from incidentlens.sources.extracts import load_incidents

SERIES_KM = 0.2
SERIES_DAYS = 7
NEAR_METRES = (100, 200, 300, 400)
NEAR_DAYS = (7, 14, 21, 28)
# Width of the cubes in which near repeats are counted, in times their reach.
CUBE = 16


# -- series ---------------------------------------------------------------------

def _runs(rows: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Chain rows of the same crime at the same point whose dates are close.

    Returns the links of report numbers within these runs, and one row for
    each run: its crime, point, first and last date, and its least report
    number, which stands for it. Only distinct days of a point are sorted.
    """
    point = ["crm_cd", "lat", "lon"]
    daily = rows.groupBy(*point, "date_occ").agg(F.min("dr_no").alias("of_day"))
    along = Window.partitionBy(*point).orderBy("date_occ")
    begins = F.coalesce(F.date_diff("date_occ", F.lag("date_occ").over(along)) > days, F.lit(True))
    numbered = materialize(daily.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(along)))
    runs = numbered.groupBy(*point, "run").agg(
        F.min("of_day").alias("report"), F.min("date_occ").alias("first"), F.max("date_occ").alias("last"))
    same_day = rows.join(numbered, [*point, "date_occ"]).select(F.col("of_day").alias("a"), F.col("dr_no").alias("b"))
    same_run = numbered.join(runs, [*point, "run"]).select(F.col("report").alias("a"), F.col("of_day").alias("b"))
    return same_day.unionByName(same_run), runs


def _links_between(runs: DataFrame, km: float, days: int) -> DataFrame:
    """Links of runs of the same crime at points within ``km``, with dates within ``days``.

    Since dates within a run are at most ``days`` apart, two runs hold such
    dates if and only if one begins at most ``days`` after the other's end.
    Points are put into cubes in space, four times as wide as they may be
    apart; each run looks into the cubes within its reach.
    """
    reach = (km + 0.0001) / EARTH_RADIUS_KM
    on_sphere = _on_sphere()
    placed = materialize(runs.select("*", *(c.alias(axis) for axis, c in on_sphere.items())))
    cells = placed.select("*", *(F.floor(F.col(axis) / (4 * reach)).alias(f"cell_{axis}") for axis in on_sphere))
    looks = placed.select("crm_cd", *(F.col(c).alias(f"of_{c}") for c in ("report", "lat", "lon", "first", "last")), *on_sphere)
    for axis in on_sphere:
        ends = [F.floor((F.col(axis) + side * reach) / (4 * reach)) for side in (-1, 1)]
        looks = looks.withColumn(f"cell_{axis}", F.explode(F.sequence(*ends)))
    return (
        cells.join(looks.drop(*on_sphere), ["crm_cd", *(f"cell_{axis}" for axis in on_sphere)])
        .where("report < of_report")
        .where((F.col("first") <= F.date_add("of_last", days)) & (F.col("of_first") <= F.date_add("last", days)))
        .where(km_units(haversine_km("lat", "lon", "of_lat", "of_lon")) <= round(km * 10_000))
        .select(F.col("report").alias("a"), F.col("of_report").alias("b")))


def linked_reports(incidents: DataFrame, km: float = SERIES_KM, days: int = SERIES_DAYS) -> DataFrame:
    """Series of like crimes among ``incidents``; see ``crime_series``."""
    rows = materialize(incidents.where(is_located() & F.col("date_occ").isNotNull())
                       .select("dr_no", "crm_cd", "lat", "lon", "date_occ").distinct())
    within, runs = _runs(rows, days)
    members = components(within.unionByName(_links_between(runs, km, days)))
    least = members.select(F.col("component").alias("node"), "component").distinct()
    members = members.unionByName(least).select(F.col("node").alias("dr_no"), F.col("component").alias("series_id"))
    dates = rows.groupBy("dr_no").agg(F.min("date_occ").alias("first_date"), F.max("date_occ").alias("last_date"))
    series = members.join(dates, "dr_no").groupBy("series_id").agg(
        F.count("*").alias("report_count"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    return members.join(series, "series_id").select("dr_no", "series_id", "report_count", "first_date", "last_date")


def crime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the same crime, close in place and time, chained together into series.

    Two reports are linked if they name the same crime at most seven days
    and 0.2 km apart; a series is all that links connect. Incidents at one
    point are chained along their dates instead of paired, so a busy corner
    costs as much as it has days, not pairs of incidents.
    """
    return linked_reports(load_incidents(spark, data_dir))


# -- near repeats ---------------------------------------------------------------

def _on_sphere() -> dict[str, Column]:
    up, around = F.radians("lat"), F.radians("lon")
    return {"x": F.cos(up) * F.cos(around), "y": F.cos(up) * F.sin(around), "z": F.sin(up)}


def _pairs_nearby(dated: DataFrame) -> DataFrame:
    """Pairs of reports of a crime by how far apart they are: ``crm_cd``, ``within_m``, ``within_days``, ``pairs``.

    ``dated`` has the number ``n`` of reports of a crime at a point on a day. Rows
    without ``within_days`` count pairs whatever their dates. Space is dealt out in
    cubes. Each row goes to its own, its home, and to those within its reach, so that
    every pair is met twice: by each of its reports at home.
    """
    let_workers_import(dated.sparkSession)
    reach = (NEAR_METRES[-1] / 1000 + 0.0001) / EARTH_RADIUS_KM
    cubes, home = [], F.lit(True)
    rows = dated.where("crm_cd IS NOT NULL").select(
        "crm_cd", "lat", "lon", F.unix_date("date_occ").alias("day"), "n", *(c.alias(axis) for axis, c in _on_sphere().items()))
    for axis in _on_sphere():
        low, own, high = (F.floor((F.col(axis) + side * reach) / (CUBE * reach)) for side in (-1, 0, 1))
        rows = rows.withColumn(f"cube_{axis}", F.explode(F.sequence(low, high)))
        home &= F.col(f"cube_{axis}") == own
        cubes.append(f"cube_{axis}")

    def count(reports: pa.Table) -> pa.Table:
        near, soon = count_close_pairs(*(reports[c].to_numpy() for c in ("lat", "lon", "day", "n", "home")),
                                       [0, *(10 * m for m in NEAR_METRES)], list(NEAR_DAYS))
        found = [(m, d, int(twice)) for m, any_day, by_days in zip((0, *NEAR_METRES), near, soon, strict=True)
                 for d, twice in zip((None, *NEAR_DAYS), (any_day, *by_days), strict=True) if twice]
        metres, days, pairs = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"crm_cd": pa.array(reports["crm_cd"].to_pylist()[:1] * len(found), pa.int32()),
                         "within_m": pa.array(metres, pa.int32()), "within_days": pa.array(days, pa.int32()),
                         "twice": pa.array(pairs, pa.int64())})

    # Rows are small, but comparing them isn't: a set number of parts keeps Spark from joining them.
    parts = int(dated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select("crm_cd", *cubes, "lat", "lon", "day", "n", home.alias("home")).repartition(parts, "crm_cd", *cubes)
            .groupBy("crm_cd", *cubes).applyInArrow(count, "crm_cd int, within_m int, within_days int, twice long")
            .groupBy("crm_cd", "within_m", "within_days").agg(F.expr("sum(twice) div 2").alias("pairs")))


def _band(value: Column, ends: tuple[int, ...]) -> Column:
    """The least of ``ends`` that the value doesn't exceed, or NULL."""
    return F.coalesce(*(F.when(value <= end, end) for end in ends))


def near_repeats(incidents: DataFrame) -> DataFrame:
    """The Knox table of each crime among ``incidents``; see ``near_repeat_effect``."""
    reports = incidents.where(is_located() & F.col("date_occ").isNotNull()).groupBy("dr_no").agg(
        F.min(F.struct("date_occ", "crm_cd", "lat", "lon")).alias("report")).select("report.*")
    dated = materialize(reports.groupBy("crm_cd", "lat", "lon", "date_occ").agg(F.count("*").alias("n")))
    close = materialize(_pairs_nearby(dated))
    nearby = close.where("within_days IS NULL").drop("within_days")
    days = dated.groupBy("crm_cd", "date_occ").agg(F.sum("n").alias("n"))
    later = days.select("crm_cd", F.explode(F.sequence(F.lit(0), F.lit(NEAR_DAYS[-1]))).alias("after"), "date_occ",
                        F.col("n").alias("of_n")).withColumn("date_occ", F.expr("date_add(date_occ, after)"))
    pairs = F.when(F.col("after") == 0, F.expr("n * (n - 1) div 2")).otherwise(F.col("n") * F.col("of_n"))
    soon = days.join(later, ["crm_cd", "date_occ"]).groupBy("crm_cd", _band(F.col("after"), NEAR_DAYS).alias("within_days")).agg(
        F.sum(pairs).alias("soon"))
    every = days.groupBy("crm_cd").agg(F.sum("n").alias("n")).select("crm_cd", F.expr("n * (n - 1) div 2").alias("every"))
    expected = F.col("nearby").cast("double") * F.col("soon") / F.col("every")
    return (
        nearby.withColumnRenamed("pairs", "nearby").join(soon, "crm_cd").join(every, "crm_cd")
        .where("nearby > 0 AND soon > 0").join(close, ["crm_cd", "within_m", "within_days"], "left")
        .select("crm_cd", "within_m", "within_days", F.coalesce("pairs", F.lit(0)).alias("pair_count"),
                expected.alias("expected_count"))
        .withColumn("ratio", F.col("pair_count") / F.col("expected_count")))


def near_repeat_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime, how much likelier another one is nearby soon afterwards than chance would have it.

    Pairs of reports of a crime are counted by distance and by days between
    them. Were place and time unrelated, both bands together would hold the
    expected number. Reports at one point, or of one day, are counted before
    they are paired, and pairs far apart are never made.
    """
    return near_repeats(load_incidents(spark, data_dir))


# -- hotspots -------------------------------------------------------------------

def hotspot_scores(cells: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score of each cell of a year; see ``hotspot_scores_by_year``.

    ``cells`` has ``year``, ``cell_lat``, ``cell_lon`` and ``incident_count``. The
    spread of a year is worked out in whole numbers, so equal counts give exactly 0.
    """
    n, total, squares = (F.col(c).cast("decimal(38,0)") for c in ("n", "total", "squares"))
    years = cells.groupBy("year").agg(
        F.count("*").alias("n"), F.sum("incident_count").alias("total"),
        F.sum(F.col("incident_count").cast("decimal(19,0)") * F.col("incident_count")).alias("squares"),
    ).select("year", "n", (F.col("total") / F.col("n")).alias("mean"),
             (F.sqrt((n * squares - total * total).cast("double")) / F.col("n")).alias("deviation"))
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    sent = (cells.withColumn("up", F.explode(steps)).withColumn("along", F.explode(steps))
            .select("year", (F.col("cell_lat") + F.col("up")).alias("cell_lat"),
                    (F.col("cell_lon") + F.col("along")).alias("cell_lon"), "incident_count",
                    ((F.col("up") == 0) & (F.col("along") == 0)).alias("own")))
    around = sent.groupBy("year", "cell_lat", "cell_lon").agg(
        F.sum(F.when(F.col("own"), F.col("incident_count"))).alias("incident_count"),
        F.sum("incident_count").alias("area_count"), F.count("*").alias("w"),
    ).where("incident_count IS NOT NULL")
    w, n = F.col("w"), F.col("n")
    spread = F.col("deviation") * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0)))
    score = (F.col("area_count") - F.col("mean") * w) / F.nullif(spread, F.lit(0.0))
    return around.join(years, "year").select(
        "year", "cell_lat", "cell_lon", "incident_count", "area_count", F.round(score, 4).alias("score"))


def hotspot_scores_by_year(spark: SparkSession, data_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Per year and map cell: how far it and its eight neighbours stand out from the city.

    High scores mark hotspots, low ones quiet surroundings. Cells without
    incidents in a year play no part in it. Each cell sends its count to its
    neighbours, so nothing is joined but the few figures of each year.
    """
    inc = load_incidents(spark, data_dir).where(is_located() & F.col("date_occ").isNotNull())
    cells = inc.groupBy(F.year("date_occ").alias("year"), grid_cell("lat", cells_per_degree).alias("cell_lat"),
                        grid_cell("lon", cells_per_degree).alias("cell_lon")).agg(F.count("*").alias("incident_count"))
    return hotspot_scores(cells)


# -- method codes ---------------------------------------------------------------

def mocode_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of method codes that share reports, with how often and their lift.

    Lift is how much more often they meet than if codes were spread over
    reports by chance. A report's codes are those of all its rows. Pairs are
    counted within each task first, so what is shuffled grows with the
    number of different pairs, not of reports.
    """
    codes = (load_incidents(spark, data_dir).select("dr_no", F.explode(F.split("mocodes", r"\s+")).alias("code"))
             .where("code <> ''").distinct())
    reports = codes.groupBy("dr_no").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    # Each code is also paired with itself, which counts its reports.
    pairs = materialize(
        reports.select("codes", F.posexplode("codes").alias("at", "mocode_a"))
        .select("mocode_a", F.explode(F.expr("slice(codes, at + 1, size(codes))")).alias("mocode_b"))
        .groupBy("mocode_a", "mocode_b").agg(F.count("*").alias("report_count")))
    alone = pairs.where("mocode_a = mocode_b")
    n = codes.agg(F.count_distinct("dr_no").alias("n"))
    held = [alone.select(F.col("mocode_a").alias(f"mocode_{side}"), F.col("report_count").alias(side)) for side in "ab"]
    return (pairs.where("mocode_a < mocode_b").join(held[0], "mocode_a").join(held[1], "mocode_b")
            .select("mocode_a", "mocode_b", "report_count",
                    (F.col("report_count") * n.scalar() / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


# DuckDB statements of the same results over the raw tables, for tests: every pair is compared.
_INC = f"WITH RECURSIVE inc AS ({check_sql.TYPED_INCIDENTS})"

CRIME_SERIES_DUCKDB = f"""{_INC},
r AS (SELECT DISTINCT dr_no, crm_cd, lat, lon, date_occ FROM inc WHERE {check_sql.LOCATED} AND date_occ IS NOT NULL),
links AS (SELECT DISTINCT a.dr_no AS a, b.dr_no AS b FROM r a JOIN r b ON a.crm_cd = b.crm_cd AND a.dr_no <> b.dr_no
          AND abs(a.date_occ - b.date_occ) <= 7 AND {check_sql.km_units('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 2000),
reach AS (SELECT a AS dr_no, a AS other FROM links UNION SELECT reach.dr_no, b FROM reach JOIN links ON other = a),
s AS (SELECT dr_no, min(other) AS series_id FROM reach GROUP BY 1),
d AS (SELECT series_id, CAST(count(DISTINCT dr_no) AS BIGINT) AS report_count, min(date_occ) AS first_date,
             max(date_occ) AS last_date FROM s JOIN r USING (dr_no) GROUP BY 1)
SELECT dr_no, series_id, report_count, first_date, last_date FROM s JOIN d USING (series_id)"""

HOTSPOT_SCORES_BY_YEAR_DUCKDB = f"""{_INC},
c AS (SELECT CAST(year(date_occ) AS INTEGER) AS year, CAST(floor(lat * 100) AS INTEGER) AS cell_lat,
             CAST(floor(lon * 100) AS INTEGER) AS cell_lon, CAST(count(*) AS BIGINT) AS incident_count
      FROM inc WHERE {check_sql.LOCATED} AND date_occ IS NOT NULL GROUP BY 1, 2, 3),
y AS (SELECT year, count(*) AS n, avg(incident_count) AS m, stddev_pop(incident_count) AS s FROM c GROUP BY 1),
a AS (SELECT c.year, c.cell_lat, c.cell_lon, any_value(c.incident_count) AS incident_count,
             CAST(sum(o.incident_count) AS BIGINT) AS area_count, count(*) AS w
      FROM c JOIN c o ON c.year = o.year AND abs(c.cell_lat - o.cell_lat) <= 1 AND abs(c.cell_lon - o.cell_lon) <= 1
      GROUP BY 1, 2, 3)
SELECT year, cell_lat, cell_lon, incident_count, area_count,
       round((area_count - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0), 4) AS score
FROM a JOIN y USING (year)"""

MOCODE_PAIRS_DUCKDB = f"""{_INC},
c AS (SELECT DISTINCT dr_no, code FROM (SELECT dr_no, unnest(regexp_split_to_array(mocodes, '\\s+')) AS code FROM inc)
      WHERE code <> ''),
k AS (SELECT code, count(*) AS n FROM c GROUP BY 1)
SELECT a.code AS mocode_a, b.code AS mocode_b, CAST(count(*) AS BIGINT) AS report_count,
       count(*) * (SELECT count(DISTINCT dr_no) FROM c) / (any_value(ka.n) * any_value(kb.n)) AS lift
FROM c a JOIN c b ON a.dr_no = b.dr_no AND a.code < b.code JOIN k ka ON ka.code = a.code JOIN k kb ON kb.code = b.code
GROUP BY 1, 2"""

NEAR_REPEAT_EFFECT_DUCKDB = f"""{_INC},
r AS (SELECT dr_no, min((date_occ, crm_cd, lat, lon)) AS r FROM inc WHERE {check_sql.LOCATED} AND date_occ IS NOT NULL GROUP BY 1),
p AS (SELECT dr_no, r[1] AS d, r[2] AS crm_cd, r[3] AS lat, r[4] AS lon FROM r),
q AS (SELECT a.crm_cd, {check_sql.km_units('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS u, abs(a.d - b.d) AS days
      FROM p a JOIN p b ON a.crm_cd = b.crm_cd AND a.dr_no < b.dr_no),
b AS (SELECT crm_cd, CASE WHEN u = 0 THEN 0 WHEN u <= 4000 THEN CAST(ceil(u / 1000) * 100 AS INTEGER) END AS within_m,
             CASE WHEN days <= 7 THEN 7 WHEN days <= 28 THEN CAST(ceil(days / 7) * 7 AS INTEGER) END AS within_days FROM q),
m AS (SELECT crm_cd, within_m, count(*) AS n FROM b WHERE within_m IS NOT NULL GROUP BY 1, 2),
t AS (SELECT crm_cd, within_days, count(*) AS n FROM b WHERE within_days IS NOT NULL GROUP BY 1, 2),
e AS (SELECT crm_cd, count(*) AS n FROM b GROUP BY 1),
k AS (SELECT crm_cd, within_m, within_days, count(*) AS n FROM b GROUP BY 1, 2, 3)
SELECT crm_cd, within_m, within_days, CAST(coalesce(k.n, 0) AS BIGINT) AS pair_count,
       CAST(m.n AS DOUBLE) * t.n / e.n AS expected_count, coalesce(k.n, 0) / (CAST(m.n AS DOUBLE) * t.n / e.n) AS ratio
FROM m JOIN t USING (crm_cd) JOIN e USING (crm_cd) LEFT JOIN k USING (crm_cd, within_m, within_days)"""
