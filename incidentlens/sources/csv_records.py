"""CSV files as records, read by many tasks even where quoted fields hold line breaks.

Spark splits a large text file at line ends, but a line end inside quotes is
part of a field. Whether a line starts inside quotes follows from the number
of quote marks before it. They are counted for each stretch of some thousand
lines first, a small table. In most stretches every line is a record and stays
where it was read; only lines of the others are moved, to be joined in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_STRETCH = 10_000
_KEYS = ["file", "block", "stretch"]
_STRETCH = ", ".join(_KEYS)


def _joined(pieces: str, order: str) -> Column:
    """The texts of grouped pieces in their order, with the line breaks between them."""
    held = F.array_sort(F.collect_list(F.struct(order, pieces)))
    return F.array_join(F.transform(held, lambda piece: piece[pieces]), "\n")


def _joined_records(lines: DataFrame, header: bool) -> DataFrame:
    """The records of stretches in which some go over several lines."""
    # ``record`` numbers the records of a stretch; 0 is the rest of one that began in an earlier stretch.
    numbered = lines.selectExpr(
        "*", f"ahead + sum(quotes) OVER (PARTITION BY {_STRETCH} ORDER BY line) - quotes AS before",
    ).selectExpr("*", f"count_if(before % 2 = 0) OVER (PARTITION BY {_STRETCH} ORDER BY line) AS record")
    records = numbered.groupBy(*_KEYS, "record").agg(
        _joined("value", "line").alias("value"), F.expr("bool_or(line <=> header_line)").alias("first"),
        F.first((F.col("ahead") + F.col("held")) % 2 == 1).alias("goes_on"),
    ).selectExpr("*", f"record = 0 OR (goes_on AND record = max(record) OVER (PARTITION BY {_STRETCH})) AS in_part")
    # Records that cross stretches: two parts a stretch at most.
    parts = records.where("in_part").selectExpr(
        "*", "count_if(record > 0) OVER (PARTITION BY file ORDER BY block, stretch, record) AS crossing")
    crossing = parts.withColumn("place", F.struct("block", "stretch", "record")).groupBy("file", "crossing").agg(
        F.expr("bool_or(first)").alias("first"), _joined("value", "place").alias("value"))
    found = records.where("NOT in_part").select("file", "first", "value").unionByName(
        crossing.select("file", "first", "value"))
    return (found.where("NOT first") if header else found).select("file", "value")


def read_records(spark: SparkSession, paths: str | list[str], header: bool = True) -> DataFrame:
    """One row for each CSV record: ``file`` and ``value``, its text as written.

    With ``header`` the first record of each file is left out, as blank lines
    always are. Files may end their lines with or without carriage returns.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    ).withColumn("stretch", F.expr(f"line div {LINES_PER_STRETCH}"))
    along = f"PARTITION BY file ORDER BY {_STRETCH}"
    stretches = lines.groupBy(*_KEYS).agg(
        F.sum("quotes").alias("held"), F.min("line").alias("first_line"), F.expr("bool_or(quotes % 2 = 1)").alias("broken"),
    ).selectExpr(*_KEYS, "held", "broken", f"sum(held) OVER ({along}) - held AS ahead",
                 f"if(row_number() OVER ({along}) = 1, first_line, NULL) AS header_line")
    apart = "broken OR ahead % 2 = 1"
    # One row for thousands of lines: small beside any text.
    whole = lines.join(F.broadcast(stretches.where(f"NOT ({apart})")), _KEYS)
    if header:
        whole = whole.where("NOT line <=> header_line")
    records = whole.select("file", "value").unionByName(
        _joined_records(lines.join(F.broadcast(stretches.where(apart)), _KEYS), header))
    return records.select("file", F.regexp_replace("value", r"\r\z", "").alias("value")).where("value <> ''")
