"""Ranks and running totals within groups that may hold any share of all rows.

A plain window over a group sorts the whole group in one task. Here each
group is cut into cells of a sort key that is spread evenly over [0, 1), such
as a hash or a rank's fraction: cell totals are small and summed first, and
only the rows of one cell are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cells per group: one cell of a group of 10 billion rows has 2.5 million.
CELLS = 4096


def even_draw(*columns: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1), spread evenly and fixed by the columns and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / float(1 << 52)


def with_running_total(rows: DataFrame, group: str, key: str, ties: list[str], amount: str,
                       before: str, total: str, cells: int = CELLS) -> DataFrame:
    """Add what the rows ahead in the group amount to, and the group's total.

    ``group`` must not be NULL; ``key`` is a number in [0, 1) and ``ties``
    settle equal keys. Rows equal in key and ties may swap places. ``rows``
    is read twice, so pass a table or a checkpoint if it is costly.
    """
    held = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"),
                       F.floor(F.col(key) * cells).cast("int").alias("cell"))
    sums = held.groupBy("group", "cell").agg(F.sum(f"row.{amount}").alias("in_cell"))
    along = Window.partitionBy("group").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    offsets = sums.select(
        "group", "cell",
        (F.sum("in_cell").over(along) - F.col("in_cell")).alias("ahead"),
        F.sum("in_cell").over(Window.partitionBy("group")).alias("all"),
    )
    within = (Window.partitionBy("group", "cell")
              .orderBy(*(F.col(f"row.{c}") for c in [key, *ties]))
              .rowsBetween(Window.unboundedPreceding, -1))
    return held.join(offsets, ["group", "cell"]).select(
        "row.*",
        (F.col("ahead") + F.coalesce(F.sum(f"row.{amount}").over(within), F.lit(0)))
        .cast("long").alias(before),
        F.col("all").cast("long").alias(total),
    )
