"""Declared schemas of the incident extracts and their lookup tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of a crime extract, in file order: (name, raw type, typed type).
# Raw types are those of the Parquet extracts; dates and the time of day
# arrive as text and are typed on load.
INCIDENT_COLUMNS: list[tuple[str, T.DataType, T.DataType]] = [
    ("dr_no", T.LongType(), T.LongType()),
    ("date_rptd", T.StringType(), T.DateType()),
    ("date_occ", T.StringType(), T.DateType()),
    ("time_occ", T.StringType(), T.IntegerType()),
    ("area", T.IntegerType(), T.IntegerType()),
    ("area_name", T.StringType(), T.StringType()),
    ("rpt_dist_no", T.IntegerType(), T.IntegerType()),
    ("part_1_2", T.IntegerType(), T.IntegerType()),
    ("crm_cd", T.IntegerType(), T.IntegerType()),
    ("crm_cd_desc", T.StringType(), T.StringType()),
    ("mocodes", T.StringType(), T.StringType()),
    ("vict_age", T.IntegerType(), T.IntegerType()),
    ("vict_sex", T.StringType(), T.StringType()),
    ("vict_descent", T.StringType(), T.StringType()),
    ("premis_cd", T.IntegerType(), T.IntegerType()),
    ("premis_desc", T.StringType(), T.StringType()),
    ("weapon_used_cd", T.IntegerType(), T.IntegerType()),
    ("weapon_desc", T.StringType(), T.StringType()),
    ("status", T.StringType(), T.StringType()),
    ("status_desc", T.StringType(), T.StringType()),
    ("crm_cd_1", T.IntegerType(), T.IntegerType()),
    ("crm_cd_2", T.IntegerType(), T.IntegerType()),
    ("crm_cd_3", T.IntegerType(), T.IntegerType()),
    ("crm_cd_4", T.IntegerType(), T.IntegerType()),
    ("location", T.StringType(), T.StringType()),
    ("cross_street", T.StringType(), T.StringType()),
    ("lat", T.DoubleType(), T.DoubleType()),
    ("lon", T.DoubleType(), T.DoubleType()),
]

INCIDENT_NAMES: list[str] = [name for name, _, _ in INCIDENT_COLUMNS]

RAW_INCIDENT_SCHEMA = T.StructType(
    [T.StructField(name, raw, True) for name, raw, _ in INCIDENT_COLUMNS]
)
TYPED_INCIDENT_SCHEMA = T.StructType(
    [T.StructField(name, typed, True) for name, _, typed in INCIDENT_COLUMNS]
)
# All 28 columns as text: the shape of a CSV extract before typing.
TEXT_INCIDENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in INCIDENT_NAMES]
)

# Header line of the published CSV extracts, in column order. The fifth name
# carries a trailing space in the original files.
CSV_HEADER_NAMES: list[str] = [
    "DR_NO", "Date Rptd", "DATE OCC", "TIME OCC", "AREA ", "AREA NAME",
    "Rpt Dist No", "Part 1-2", "Crm Cd", "Crm Cd Desc", "Mocodes", "Vict Age",
    "Vict Sex", "Vict Descent", "Premis Cd", "Premis Desc", "Weapon Used Cd",
    "Weapon Desc", "Status", "Status Desc", "Crm Cd 1", "Crm Cd 2", "Crm Cd 3",
    "Crm Cd 4", "LOCATION", "Cross Street", "LAT", "LON",
]

STATION_SCHEMA = T.StructType([
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
    T.StructField("fid", T.IntegerType(), True),
    T.StructField("division", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("prec", T.IntegerType(), True),
])

SITE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])

GEOCODE_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("zipcode", T.StringType(), True),
])

INCOME_SCHEMA = T.StructType([
    T.StructField("zip_code", T.IntegerType(), True),
    T.StructField("community", T.StringType(), True),
    T.StructField("estimated_median_income", T.StringType(), True),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema, as accepted by ``from_csv`` and ``readStream``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
