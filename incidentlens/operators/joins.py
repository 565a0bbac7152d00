"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; only counts leave the tasks."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when its row count is within ``max_rows``.

    Beyond the bound the hint is withheld and Spark falls back to a shuffle
    join (sort-merge, with AQE splitting skewed partitions).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
