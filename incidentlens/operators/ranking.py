"""Ranking operators: numbered top rows per group and overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered 1..n in ``rank_col``.

    ``order_by`` must break every tie so the result is deterministic. Apply it
    to aggregated rows: Spark plans a per-group limit on both sides of the
    shuffle, so only ``n`` rows per group and map task are exchanged.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (a bounded top-k, not a full sort).

    With ``rank_col`` the rows are numbered 1..k. The ``k`` rows are
    gathered by Spark's take-ordered operator, so only ``k`` rows per
    partition move.
    """
    top = df.orderBy(*order_by).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w))
