"""Writers for tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table; ``overwrite`` makes a rerun replace, not add."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a finished report in full: CSV with a header, or Parquet.

    Sorted reports keep their row order along the part files, which are
    written in parallel.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(header="true", escape='"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported report format: {fmt}")
