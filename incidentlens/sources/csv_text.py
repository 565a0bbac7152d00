"""CSV extracts as text: split raw lines into fields, and write and re-read extracts.

Raw lines are split with Spark's own CSV parser (``from_csv``), which honours
quoted fields and doubled quotes. Its malformed-record column tells lines
with the wrong number of fields apart, so no hand-written parser is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.schemas import CSV_HEADER_NAMES, INCIDENT_NAMES, TEXT_INCIDENT_SCHEMA, ddl
from incidentlens.sources.extracts import CSV_READ_OPTIONS, type_incidents

_CORRUPT = "_malformed_line"

# Options of ``from_csv`` for one extract line.
LINE_OPTIONS: dict[str, str] = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Options for writing an extract in the original layout.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


ROWS_PER_FILE = 500_000


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text lines of several files as one table of (path, value)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("path"), F.col("value")
    )


def line_fields(value: str = "value", count_check: bool = False):
    """Struct of the 28 text fields of a CSV line.

    Short lines leave the missing fields NULL. With ``count_check`` the
    struct also carries ``_malformed_line``, set when the field count is not
    28.
    """
    schema = ddl(TEXT_INCIDENT_SCHEMA)
    options = dict(LINE_OPTIONS)
    if count_check:
        schema += f", `{_CORRUPT}` string"
        options["columnNameOfCorruptRecord"] = _CORRUPT
    return F.from_csv(F.col(value), schema, options)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (path, value) lines into typed incident rows and set-aside lines.

    Header lines (first field ``DR_NO``) are dropped. Empty lines and lines
    without exactly 28 fields go to the second table with their path and a
    reason (``empty`` or ``field_count``). Repeated lines stay repeated.
    """
    parsed = lines.select(
        "path", "value", line_fields("value", count_check=True).alias("f")
    )
    is_empty = F.trim(F.col("value")) == ""
    is_header = F.coalesce(F.col("f.dr_no") == "DR_NO", F.lit(False))
    wrong_count = F.col(f"f.{_CORRUPT}").isNotNull()
    reason = F.when(is_empty, "empty").when(wrong_count, "field_count")
    classified = parsed.where(~is_header).withColumn("reason", reason)
    rows = classified.where(F.col("reason").isNull()).select(
        *[F.col(f"f.{n}").alias(n) for n in INCIDENT_NAMES]
    )
    rejected = classified.where(F.col("reason").isNotNull()).select("path", "value", "reason")
    return type_incidents(rows), rejected


def to_extract_text(typed: DataFrame) -> DataFrame:
    """Typed incidents as the 28 text columns of an extract, with original headers.

    Dates become ``MM/dd/yyyy 12:00:00 AM`` and the time of day four digits.
    """
    exprs = []
    for name, header in zip(INCIDENT_NAMES, CSV_HEADER_NAMES):
        c = F.col(name)
        if name in ("date_rptd", "date_occ"):
            e = F.concat(F.date_format(c, "MM/dd/yyyy"), F.lit(" 12:00:00 AM"))
        elif name == "time_occ":
            e = F.format_string("%04d", c)
            e = F.when(c.isNotNull(), e)
        else:
            e = c.cast("string")
        exprs.append(e.alias(header))
    return typed.select(*exprs)


def write_extract(typed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write typed incidents as a CSV extract with the original header line.

    Files with line breaks in fields are read whole, so their size is bounded.
    """
    to_extract_text(typed).write.option("maxRecordsPerFile", ROWS_PER_FILE).mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV extract written in the original layout, and type it."""
    raw = spark.read.schema(TEXT_INCIDENT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    return type_incidents(raw)
