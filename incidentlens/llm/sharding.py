"""Shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked, all rows are put in order of their rank's fraction
of the source, and the sequence is cut into shards of equal length. Any
stretch of that sequence holds the sources in proportion, so every shard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.order import even_draw, with_running_total
from incidentlens.llm.tables import materialize, read_table, source_key

SHARDS = 8


def interleave_into_shards(rows: DataFrame, shards: int = SHARDS, source: str = "source",
                           seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place within it, from 0).

    Shard sizes differ by one row at most, and so does, but for rounding, each
    source's count per shard. All columns decide a row's place, so reruns over
    equal rows agree; fully identical rows are interchangeable. NULL is a
    source of its own. An empty table stays empty. Existing columns named
    ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    drawn = materialize(rows.select(
        F.struct("*").alias("row"), source_key(source).alias("of"), F.lit(1).alias("one"),
        even_draw(*rows.columns, seed=seed).alias("draw"), F.xxhash64(*rows.columns).alias("tie"),
    ))
    ranked = with_running_total(drawn, "of", "draw", ["tie"], "one", "rank", "in_source")
    placed = materialize(ranked.select(
        "row", "of", "rank", "one", F.lit(0).alias("everything"),
        ((F.col("rank") + 0.5) / F.col("in_source")).alias("fraction"),
    ))
    lined_up = with_running_total(placed, "everything", "fraction", ["of", "rank"], "one",
                                  "place", "n")
    shard = F.expr(f"place * {shards} div n")
    return lined_up.select("row.*", "place", "n", shard.cast("int").alias("shard")).select(
        *rows.columns, "shard",
        F.expr(f"place - (shard * n + {shards - 1}) div {shards}").alias("slot"),
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.

    ``size`` is the text's bytes plus one; NULL texts have no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
