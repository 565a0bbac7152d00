"""Mixing sources to target weights along a low-discrepancy schedule.

Multiples of the golden ratio, taken modulo 1, fall evenly over [0, 1).
Mapped through the sources' cumulative shares they give a schedule of slots in
which every stretch holds the sources near their shares. Each source's
documents are shuffled into one stream of words, cut into blocks of equal
length, and its k-th slot takes its k-th block; a stream that ends before the
source's target starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.llm.order import CELLS, even_draw, with_running_total
from incidentlens.llm.tables import materialize, read_table, source_key, word_count

# Fractional part of the golden ratio.
GOLDEN = 0.6180339887498949
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 512


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Words that each source should give, by its weight but ``most`` times its size at most.

    ``sizes`` has a row per source: ``of`` (its key), ``source``, and
    ``source_size``. Weights repeat over the sources in code-point order, NULL
    last. What a source can't give goes to the others by weight: in order of
    size per weight, sources are full as long as the level that the rest would
    share lies above them.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    fullest_last = Window.orderBy("room_per_weight", "of")
    ahead = fullest_last.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (
        sizes.withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * float(most))
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * share)
    )
    levels = weighed.withColumn(
        "level",
        (F.col("wanted") - F.coalesce(F.sum("room").over(ahead), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))),
    )
    open_level = F.max(F.when(F.col("room_per_weight") > F.col("level"), F.col("level")))
    return levels.select(
        "of", "source_size",
        F.when(F.col("room_per_weight") <= F.col("level"), F.col("room"))
        .otherwise(open_level.over(everything) * F.col("weight")).alias("target"),
    )


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, its source ``of``, and its ``turn`` within the source.

    A source whose share is too small to meet any point gets one slot at the end.
    """
    along = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    shares = materialize(
        targets.where("target > 0")
        .withColumn("wanted", F.sum("target").over(everything))
        .withColumn("upto", F.sum("target").over(along) / F.col("wanted"))
        .withColumn("from", F.coalesce(F.lag("upto").over(Window.orderBy("of")), F.lit(0.0)))
        .withColumn("upto", F.when(F.lead("of").over(Window.orderBy("of")).isNull(), 2.0)
                    .otherwise(F.col("upto")))
    )
    wanted = shares.agg(F.max("wanted")).first()[0] or 0
    slots = int(wanted // block_words) + 1 if wanted else 0
    points = targets.sparkSession.range(slots).select(
        F.col("id").alias("slot"), F.pmod(F.col("id") * GOLDEN, F.lit(1.0)).alias("point"))
    # Points meet only the sources whose stretch touches their own small cell.
    touched = shares.select(
        "of", "from", "upto",
        F.explode(F.sequence(F.floor(F.col("from") * CELLS),
                             F.least(F.floor(F.col("upto") * CELLS), F.lit(CELLS)))).alias("cell"))
    met = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(touched, "cell").where(
        "point >= from AND point < upto").select("slot", "of")
    unmet = shares.join(met.select("of").distinct(), "of", "left_anti").select(
        (F.lit(slots) + F.row_number().over(Window.orderBy("of")) - 1).alias("slot"), "of")
    scheduled = materialize(met.unionByName(unmet).select(
        "slot", "of", F.lit(1).alias("one"),
        F.least(F.col("slot") / float(max(slots, 1)), F.lit(1 - 1e-9)).alias("along")))
    return with_running_total(scheduled, "of", "along", ["slot"], "one", "turn", "turns").select(
        "slot", "of", "turn", "turns")


def place_in_streams(documents: DataFrame, seed: int = 29) -> DataFrame:
    """Shuffle each source's documents into one stream of words.

    ``documents`` has ``of`` (source key) and ``size`` (words); adds ``start``,
    the words ahead in the stream, and ``source_size``. A document with words
    is known by ``of`` and ``start``.
    """
    columns = documents.columns
    drawn = materialize(documents.select(
        "*", even_draw(*columns, seed=seed).alias("_draw"), F.xxhash64(*columns).alias("_tie")))
    return with_running_total(drawn, "of", "_draw", ["_tie"], "size", "start",
                              "source_size").drop("_draw", "_tie")


def mix_sources(placed: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents in slots, and the sources' targets.

    ``placed`` comes from :func:`place_in_streams` and also has ``source``. A
    piece has ``slot``, ``of`` and ``start`` (its document), ``round`` (0 for
    the stream's first pass), ``first_word`` and ``words``. Documents without
    words give no piece; an empty table gives none.
    """
    sizes = placed.groupBy("of").agg(F.first("source").alias("source"),
                                     F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, most))
    slots = materialize(slot_schedule(targets, block_words))
    turns = slots.groupBy("of").agg(F.max("turns").alias("turns"))
    plans = targets.join(turns, "of").select(
        "of", F.round("target").cast("long").alias("due"),
        F.ceil(F.round("target") / F.col("turns")).cast("long").alias("block"),
    ).where("due > 0")
    passes = (
        placed.select("of", "start", "size", "source_size").where("size > 0").join(plans, "of")
        .withColumn("round", F.explode(F.expr("sequence(0, (due - 1) div source_size)")))
        .withColumn("from", F.col("round") * F.col("source_size") + F.col("start"))
        .withColumn("upto", F.least(F.col("from") + F.col("size"), F.col("due")))
        .where("from < upto")
    )
    pieces = passes.withColumn("turn", F.explode(F.expr("sequence(from div block, (upto - 1) div block)")))
    begins = F.greatest("from", F.col("turn") * F.col("block"))
    ends = F.least("upto", (F.col("turn") + 1) * F.col("block"))
    return pieces.join(slots.select("of", "turn", "slot"), ["of", "turn"]).select(
        "slot", "of", "start", "round", (begins - F.col("from")).alias("first_word"),
        (ends - begins).alias("words")), targets


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", source_key().alias("of"), word_count("text").alias("size"))
    placed = materialize(place_in_streams(documents))
    pieces, targets = mix_sources(placed)
    none = F.lit(None)
    taken = (
        placed.select("of", "start", F.struct("doc_id", "size", "source_size", "source").alias("row"),
                      F.lit(0).cast("long").alias("words"))
        .where("row.size > 0")
        .unionByName(pieces.select("of", "start", none.alias("row"), "words"))
        .groupBy("of", "start").agg(F.first("row", ignorenulls=True).alias("row"),
                                    F.sum("words").alias("taken"))
        .select("row.*", "of", "taken")
    )
    wordless = placed.where("size = 0").select(
        "doc_id", "size", "source_size", "source", "of", F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(wordless).join(targets.select("of", "target"), "of").select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, whole, once for each pass that takes them.

    ``documents`` has ``text`` and ``source``; all columns stay. The last
    document that a pass reaches counts if at least half of its words do.
    Documents without words are in no mix.
    """
    placed = materialize(place_in_streams(documents.select(
        F.struct("*").alias("document"), "source", source_key().alias("of"), word_count("text").alias("size"))))
    pieces, _ = mix_sources(placed)
    passes = pieces.groupBy("of", "start", "round").agg(F.sum("words").alias("words"))
    return placed.where("size > 0").join(passes, ["of", "start"]).where("2 * words >= size").select("document.*")
