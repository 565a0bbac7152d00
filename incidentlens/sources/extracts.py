"""Readers for the crime extracts and the typed incident table.

Each extract is read with a declared 28-column schema (no inference, so a
scan never touches data just to learn types), typed column by column with
NULL-on-error parsers, and the extracts are appended by position with
duplicates kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.functions.parsing import text_to, us_date, whole_number
from incidentlens.schemas import (
    INCIDENT_COLUMNS,
    INCIDENT_NAMES,
    RAW_INCIDENT_SCHEMA,
    TEXT_INCIDENT_SCHEMA,
    ddl,
)
from incidentlens.sources.csv_records import read_records

# File stems of the two extracts: reports dated before 2020, and the rest.
EXTRACTS: tuple[str, ...] = ("crimes_2010_2019", "crimes_2020_on")
EARLY_EXTRACT, RECENT_EXTRACT = EXTRACTS

_DATE_COLUMNS = {"date_rptd", "date_occ"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in a folder holding one file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def table_format(spark: SparkSession, data_dir: str, name: str, other: str = "csv") -> str:
    """``other`` where the folder holds table ``name`` only in that format, else ``parquet``."""
    def exists(fmt: str) -> bool:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name, fmt))
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)

    return other if not exists("parquet") and exists(other) else "parquet"


def read_extract(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """One raw extract, read with the declared schema of its format.

    Parquet extracts carry typed numbers and text dates; CSV extracts are
    read all as text (header line skipped, RFC 4180 quoting with doubled
    quotes, white space kept) and typed later.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "parquet":
        return spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(*paths)
    if fmt == "csv":
        fields = F.from_csv("value", F.lit(ddl(TEXT_INCIDENT_SCHEMA)), CSV_RECORD_OPTIONS)
        return read_records(spark, paths).select(fields.alias("fields")).select("fields.*")
    raise ValueError(f"unsupported extract format: {fmt}")


# CSV dialect of the extracts: comma separated, double-quoted fields with
# doubled quotes inside, empty field for NULL, white space significant.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Quoted fields may hold line breaks. Spark reads such a file in one task;
    # extracts, which may be large, are read by ``read_records`` instead.
    "multiLine": "true",
}
CSV_RECORD_OPTIONS = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "enforceSchema")}


def type_incidents(raw: DataFrame) -> DataFrame:
    """Type the 28 incident columns; malformed values become NULL.

    Dates parse only from ``MM/dd/yyyy hh:mm:ss a``, the time of day is the
    trimmed whole number, numbers held as text are parsed, and everything
    else passes through unchanged (text is neither trimmed nor re-cased).
    Extra columns (such as a source name) are kept after the 28.
    """
    source_types = {f.name: f.dataType for f in raw.schema.fields}
    exprs = []
    for name, _, typed in INCIDENT_COLUMNS:
        c = F.col(name)
        src = source_types[name]
        if name in _DATE_COLUMNS:
            e = us_date(c) if isinstance(src, T.StringType) else c.cast("date")
        elif name == "time_occ":
            e = whole_number(c) if isinstance(src, T.StringType) else c.cast("int")
        elif src == typed:
            e = c
        elif isinstance(src, T.StringType):
            e = text_to(c, typed.simpleString())
        else:
            e = c.cast(typed)
        exprs.append(e.alias(name))
    extra = [n for n in raw.columns if n not in INCIDENT_NAMES]
    return raw.select(*exprs, *extra)


def append_extracts(frames: list[DataFrame]) -> DataFrame:
    """Append extracts by column position, keeping every row."""
    return reduce(DataFrame.union, frames)


def raw_incidents(spark: SparkSession, data_dir: str, extracts=EXTRACTS,
                  with_source: bool = False, fmt: str | None = None) -> DataFrame:
    """Both raw extracts appended; optionally with a ``source`` name column.

    Without ``fmt``, each is read in the format that the folder holds.
    """
    frames = []
    for name in extracts:
        held = fmt or table_format(spark, data_dir, name)
        df = read_extract(spark, table_path(data_dir, name, held), held)
        if with_source:
            df = df.withColumn("source", F.lit(name))
        frames.append(df)
    return append_extracts(frames)


def load_incidents(spark: SparkSession, data_dir: str, extracts=EXTRACTS,
                   with_source: bool = False, fmt: str | None = None) -> DataFrame:
    """The typed incident table: both extracts typed and appended."""
    return type_incidents(raw_incidents(spark, data_dir, extracts, with_source, fmt))
