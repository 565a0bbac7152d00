"""Reading the corpus tables, and materializing intermediate ones."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.session import new_output_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def let_workers_import(spark: SparkSession) -> None:
    """Have Python workers look for this library where the driver found it.

    Where executors don't share that folder, ship the library with ``--py-files``.
    Unless the session has a limit, texts go to workers 4 MB at a time:
    10,000 rows, Spark's own limit, may be any amount of memory.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name``: a Parquet file, or a folder of them, in ``data_dir``."""
    let_workers_import(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a compressed table in the shared folder and go on from there.

    What follows neither computes them again nor depends on an executor that
    may be lost.
    """
    path = new_output_dir(rows.sparkSession, "steps")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def source_key(source: str | Column = "source") -> Column:
    """A source's name as text that is never NULL; NULL sources form one group."""
    source = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
