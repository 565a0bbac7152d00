"""Readers for the lookup tables: stations, reverse geocodes and ZIP incomes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.schemas import GEOCODE_SCHEMA, INCOME_SCHEMA, SITE_SCHEMA, STATION_SCHEMA
from incidentlens.sources.extracts import CSV_READ_OPTIONS, table_format, table_path

STATIONS = "police_stations"
SITES = "station_sites"
GEOCODES = "geocodes"
INCOME = "zip_income"


def read_lookup(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A lookup table from Parquet, or from CSV with columns found by their header names.

    Header names match in any case, with blanks for underscores; CSV columns
    may come in any order, and values that don't parse become NULL.
    """
    if table_format(spark, data_dir, name) == "parquet":
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    text = spark.read.options(**CSV_READ_OPTIONS | {"enforceSchema": "false"}).csv(table_path(data_dir, name, "csv"))
    named = text.toDF(*(re.sub(r"\W+", "_", c.strip("\ufeff ").lower()) for c in text.columns))
    return named.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police stations: x (longitude), y (latitude), division and precinct."""
    return read_lookup(spark, data_dir, STATIONS, STATION_SCHEMA)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where officers are posted, from stations to kiosks: site_id, name and position."""
    return read_lookup(spark, data_dir, SITES, SITE_SCHEMA)


def read_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse-geocoding points with their raw ZIP text."""
    return read_lookup(spark, data_dir, GEOCODES, GEOCODE_SCHEMA)


def read_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median household income per ZIP code, as money text."""
    return read_lookup(spark, data_dir, INCOME, INCOME_SCHEMA)
