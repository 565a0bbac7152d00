"""From raw documents to token ids, in stages that each read the last one's table.

Toxic documents go, one document of each group of near-copies stays, passages
that still occur twice are cut out, sources are mixed to their target weights,
and what is left becomes token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm import byte_bpe, mixing, near_duplicates, repeated_text, toxicity
from incidentlens.llm.tables import let_workers_import, read_table
from incidentlens.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table of labels, doesn't call toxic."""
    let_workers_import(spark)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_documents(docs, model).where(
        F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest id.

    Documents without an id stay; rows that repeat both id and text become one.
    """
    groups = near_duplicates.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id", "text"]).join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur twice.

    A character that a cut goes through goes too, and so do documents of which
    nothing is left.
    """
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = repeated_text.remove_repeats(docs)
    shortened = cut.where("n_removed = 0 OR n_removed < n_bytes").withColumn(
        "text", F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text")))
    return shortened.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions that their sources' weights ask for, some twice."""
    let_workers_import(spark)
    return mixing.mixed_documents(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    let_workers_import(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.encode_documents(docs, ranks).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_text", cut_repeats),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written and read again."""
    docs, output = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
