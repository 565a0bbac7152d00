"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.session import materialize


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the least node around them.

    With ``larger_only`` each node moves its larger neighbours, otherwise
    itself and its smaller ones. Only minima are gathered by node, never its
    neighbours.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        moved = around.join(least, "a").where("b > a").select(F.col("b").alias("node"), "least")
    else:
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        moved = links.join(least, "b").select(F.col("a").alias("node"), "least").unionByName(
            least.select(F.col("b").alias("node"), "least"))
    return moved.where("node > least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for all that isn't least itself.

    ``links`` has ``a`` and ``b``, integers in either order; NULLs and loops
    count for nothing. Alternates between two kinds of stars until nothing
    moves, which takes about as many rounds as the longest path has digits.
    """
    links = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
        links = materialize(_towards_least(_towards_least(links, True), False))
