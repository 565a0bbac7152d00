"""Structured Streaming over crime extracts arriving as files.

Every query keeps its progress and state in a checkpoint folder, so a
stopped query resumes where it stopped. Sinks are exactly-once: the file
sink commits each micro-batch through its own log, and the running-count
queries publish each micro-batch's updated rows into a folder named after
the batch id with ``overwrite``, so a replayed batch replaces its own output
instead of adding to it. Running values only grow (counts) or shrink
(nearest distance) as rows arrive, so the current value of a key is the
maximum (or minimum) over everything published for it.

No watermark is set: a row may arrive years after it occurred and must
still be counted, so the state is kept for every key. Keys are calendar
months and day periods (bounded) or report numbers and whole rows (kept in
RocksDB, which spills to local disk and checkpoints incrementally).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.geo import is_located, mean_km
from incidentlens.functions.timeofday import day_period
from incidentlens.operators.sites import SiteIndex
from incidentlens.plans.distances import nearest_per_report_of_many, site_index
from incidentlens.schemas import INCIDENT_NAMES, RAW_INCIDENT_SCHEMA, TYPED_INCIDENT_SCHEMA
from incidentlens.session import STATE_STORE_PROVIDER, job_dir
from incidentlens.sources.extracts import type_incidents
from incidentlens.sources.lookups import read_stations

# File names of the extracts inside the watched folder.
EXTRACT_GLOB = "crimes_*.parquet"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(STATE_STORE_KEY, STATE_STORE_PROVIDER)


def read_extract_stream(spark: SparkSession, folder: str, glob: str = EXTRACT_GLOB,
                        files_per_batch: int | None = None) -> DataFrame:
    """Raw extract rows from Parquet files arriving in ``folder``.

    An extract is a file whose name matches ``glob``, or a folder of part
    files with such a name. The schema is declared, so new files are never
    sampled. A micro-batch takes all new files, or ``files_per_batch`` at most.
    """
    reader = spark.readStream.schema(RAW_INCIDENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def _run(writer, checkpoint: str, available_now: bool = True):
    """Start a stream with its checkpoint; with ``available_now`` drain and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _publish_batches(path: str):
    """foreachBatch function writing each batch to ``path/batch=<id>``, replacing it."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return publish


# -- ingest -------------------------------------------------------------------

def ingest_stream(raw_stream: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True):
    """Type arriving extract rows and append them to the typed table, exactly once."""
    writer = type_incidents(raw_stream).writeStream.format("parquet").option("path", output)
    return _run(writer.outputMode("append"), checkpoint, available_now)


def stream_ingest_extracts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest both extracts as a file stream into the typed table; return the table."""
    base = output or job_dir(spark, "stream_ingest", data_dir)
    ingest_stream(read_extract_stream(spark, data_dir), f"{base}/incidents", f"{base}/_checkpoint")
    return spark.read.schema(TYPED_INCIDENT_SCHEMA).parquet(f"{base}/incidents")


# -- running counts -------------------------------------------------------------

def running_counts(keyed_stream: DataFrame, keys: list[str], output: str, checkpoint: str,
                   available_now: bool = True):
    """Maintain a running row count per key; publish updated keys each batch."""
    counts = keyed_stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("incident_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_publish_batches(output))
    return _run(writer, checkpoint, available_now)


def current_counts(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Current count per key from the published batches (the largest one seen)."""
    published = spark.read.parquet(output)
    return published.groupBy(*keys).agg(F.max("incident_count").alias("incident_count"))


def monthly_keys(raw_stream: DataFrame) -> DataFrame:
    typed = type_incidents(raw_stream).where(F.col("date_occ").isNotNull())
    return typed.select(F.year("date_occ").alias("year"), F.month("date_occ").alias("month"))


def street_period_keys(raw_stream: DataFrame) -> DataFrame:
    typed = type_incidents(raw_stream).where(F.col("premis_desc") == "STREET")
    return typed.select(day_period("time_occ").alias("day_period"))


def stream_monthly_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running incident counts per occurrence year and month over the extract stream."""
    use_rocksdb_state(spark)
    base = output or job_dir(spark, "stream_monthly_counts", data_dir)
    running_counts(monthly_keys(read_extract_stream(spark, data_dir)), ["year", "month"],
                   f"{base}/counts", f"{base}/_checkpoint")
    return current_counts(spark, f"{base}/counts", ["year", "month"]).orderBy("year", "month")


def stream_street_day_periods(spark: SparkSession, data_dir: str,
                              output: str | None = None) -> DataFrame:
    """Running street incident counts by part of the day over the extract stream."""
    use_rocksdb_state(spark)
    base = output or job_dir(spark, "stream_street_day_periods", data_dir)
    running_counts(street_period_keys(read_extract_stream(spark, data_dir)), ["day_period"],
                   f"{base}/counts", f"{base}/_checkpoint")
    return current_counts(spark, f"{base}/counts", ["day_period"]).orderBy(
        F.col("incident_count").desc()
    )


# -- nearest station per report ----------------------------------------------------

def running_nearest(raw_stream: DataFrame, index: SiteIndex, output: str, checkpoint: str,
                    available_now: bool = True):
    """Keep, per report number, the encoded nearest (row, station) seen so far."""
    typed = type_incidents(raw_stream).where(
        is_located("lat", "lon") & F.col("weapon_used_cd").isNotNull()
    )
    best = (
        typed.select("dr_no", index.choice("lat", "lon").alias("key"))
        .groupBy("dr_no").agg(F.min("key").alias("key"))
    )
    writer = best.writeStream.outputMode("update").foreachBatch(_publish_batches(output))
    return _run(writer, checkpoint, available_now)


def running_nearest_of_many(raw_stream: DataFrame, stations: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True):
    """``running_nearest`` for station tables too large to inline.

    Each batch publishes the nearest station of its own reports.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        nearest_per_report_of_many(batch, stations).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    armed = type_incidents(raw_stream).where(is_located("lat", "lon") & F.col("weapon_used_cd").isNotNull())
    return _run(armed.select("dr_no", "lat", "lon").writeStream.foreachBatch(publish), checkpoint, available_now)


def nearest_by_division(spark: SparkSession, output: str, index: SiteIndex | None) -> DataFrame:
    """Mean chosen distance and report count per division from published choices."""
    published = spark.read.parquet(output)
    if index is None:
        kept = published.groupBy("dr_no").agg(F.min(F.struct("units", "prec", "division")).alias("best")).select("best.*")
    else:
        kept = published.groupBy("dr_no").agg(F.min("key").alias("key")).select(
            index.choice_division(F.col("key")).alias("division"),
            index.choice_units(F.col("key")).alias("units"),
        )
    return (
        kept.groupBy("division")
        .agg(mean_km(F.col("units")).alias("average_distance"),
             F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("incident_count").desc(), "division")
    )


def stream_weapon_nearest_by_division(spark: SparkSession, data_dir: str,
                                      output: str | None = None) -> DataFrame:
    """Running nearest-station distance per division, each report number once."""
    use_rocksdb_state(spark)
    base = output or job_dir(spark, "stream_weapon_nearest", data_dir)
    index, rows = site_index(spark, data_dir), read_extract_stream(spark, data_dir)
    if index is None:
        running_nearest_of_many(rows, read_stations(spark, data_dir), f"{base}/choices", f"{base}/_checkpoint")
    else:
        running_nearest(rows, index, f"{base}/choices", f"{base}/_checkpoint")
    return nearest_by_division(spark, f"{base}/choices", index)


# -- exact duplicates ----------------------------------------------------------------

def distinct_rows_stream(raw_stream: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True):
    """Pass rows through, dropping any identical (all 28 columns) to one already seen."""
    unique = raw_stream.dropDuplicates(INCIDENT_NAMES)
    writer = unique.writeStream.format("parquet").option("path", output).outputMode("append")
    return _run(writer, checkpoint, available_now)


def stream_drop_exact_duplicates(spark: SparkSession, data_dir: str,
                                 output: str | None = None) -> DataFrame:
    """The extract stream with exact copies dropped; returns the rows written."""
    use_rocksdb_state(spark)
    base = output or job_dir(spark, "stream_distinct_rows", data_dir)
    distinct_rows_stream(read_extract_stream(spark, data_dir), f"{base}/rows",
                         f"{base}/_checkpoint")
    return spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(f"{base}/rows")


# DuckDB statement of the de-duplicated rows over the raw tables, for tests.
DISTINCT_ROWS_DUCKDB = """SELECT DISTINCT * FROM (
  SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_on)"""
