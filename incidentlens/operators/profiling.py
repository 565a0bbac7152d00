"""Table profiling and data-quality operators.

Checks that compare whole rows (exact copies, distinct rows per report)
first count rows by report number, and compare whole rows only for numbers
that occur more than once; no step gathers the rows of one report number or one source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.validation import REASONS, reason_flags
from incidentlens.operators.joins import broadcast_if_small
from incidentlens.schemas import INCIDENT_NAMES


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, type name, nullability and total rows.

    The schema is metadata; only the row count runs as a job, and the column
    rows are generated from literals next to it without a join.
    """
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*entries)), "row_count")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, NULL count and NULL share, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    counted = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counted.select(F.inline(F.array(*entries)), "_rows").select(
        "ordinal", "column_name", "null_count",
        (F.col("null_count") / F.col("_rows")).alias("null_share"),
    )


def with_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: comma-joined names of the checks that fail."""
    flags = reason_flags()
    return raw.withColumn(
        "reasons", F.concat_ws(",", *[F.when(flags[r], F.lit(r)) for r in REASONS])
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into good rows and bad rows carrying their reasons."""
    marked = with_reasons(raw)
    good = marked.where(F.col("reasons") == "").drop("reasons")
    bad = marked.where(F.col("reasons") != "")
    return good, bad


def identical_rows(raw: DataFrame, columns: list[str] | None = None,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """Distinct full rows (NULLs equal) with their multiplicity ``n``.

    ``extra`` adds aggregates per distinct row (for example which sources it
    came from).
    """
    columns = columns or INCIDENT_NAMES
    aggs = [F.count(F.lit(1)).alias("n")] + [e.alias(k) for k, e in (extra or {}).items()]
    return raw.groupBy(*columns).agg(*aggs)


def repeated_rows(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Whole rows whose report number is in ``keys``; NULL equals NULL."""
    numbers = broadcast_if_small(keys.select(F.col("dr_no").alias("_repeated")))
    return raw.join(numbers, F.col("dr_no").eqNullSafe(F.col("_repeated")), "left_semi")


def duplicate_reports(raw_with_source: DataFrame, early: str, recent: str) -> DataFrame:
    """Report numbers on two or more rows: total rows, distinct rows, both extracts."""
    numbers = raw_with_source.groupBy("dr_no").count().where("count >= 2")
    rows = identical_rows(
        repeated_rows(raw_with_source, numbers),
        extra={
            "in_early": F.max((F.col("source") == early).cast("int")),
            "in_recent": F.max((F.col("source") == recent).cast("int")),
        },
    )
    return (
        rows.groupBy("dr_no")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            ((F.max("in_early") == 1) & (F.max("in_recent") == 1)).alias("in_both_extracts"),
        )
        .orderBy(F.col("row_count").desc(), "dr_no")
    )


def quality_summary(raw_with_source: DataFrame) -> DataFrame:
    """Per source: rows, distinct reports, exact copies and unusable values."""
    flags = reason_flags()
    reports = raw_with_source.groupBy("source", "dr_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flags["bad_date_occ"] | flags["bad_date_rptd"]).alias("bad_dates"),
        F.count_if(flags["bad_time"]).alias("bad_times"),
        F.count_if(flags["unlocated"]).alias("unlocated"),
    )
    copies = (
        identical_rows(repeated_rows(raw_with_source, reports.where("n >= 2").select("dr_no").distinct()),
                       INCIDENT_NAMES + ["source"])
        .groupBy(F.col("source").alias("_source")).agg(F.sum(F.col("n") - 1).alias("copies"))
    )
    totals = reports.groupBy("source").agg(
        F.sum("n").alias("row_count"), F.count("dr_no").alias("distinct_reports"),
        *(F.sum(c).alias(c) for c in ("bad_dates", "bad_times", "unlocated")))
    return (
        totals.join(copies, F.col("source") == F.col("_source"), "left")
        .select(
            "source", "row_count", "distinct_reports",
            F.coalesce("copies", F.lit(0)).alias("exact_copies"),
            "bad_dates", "bad_times", "unlocated",
        )
        .orderBy("source")
    )


# Station tables up to this size are broadcast for the area-name check.
STATION_BROADCAST_ROWS = 100_000


def strip_space(c: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def area_name_mismatches(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """(area, area_name) pairs whose rows disagree with the station division.

    A row matches when its area name equals the division of the station with
    ``prec = area`` after trimming and ignoring case; rows without a station
    never match. Returns the station division (NULL when missing) and the
    count of non-matching rows.
    """
    st = stations.select(F.col("prec"), F.col("division"))
    joined = incidents.select("area", "area_name").join(
        broadcast_if_small(st, STATION_BROADCAST_ROWS), F.col("area") == F.col("prec"), "left"
    )
    same = F.upper(strip_space(F.col("area_name"))) == F.upper(strip_space(F.col("division")))
    return (
        joined.where(~F.coalesce(same, F.lit(False)))
        .groupBy("area", "area_name", "division")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("area", "area_name")
    )


def require_no_rows(df: DataFrame, what: str) -> None:
    """Raise when ``df`` has any row; used to fail a load on a broken check."""
    if df.limit(1).count() > 0:
        raise ValueError(f"data check failed: {what}")
