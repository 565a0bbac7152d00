"""Document fingerprints whose likeness estimates how much text is shared.

MinHash: each of 63 universal hash functions ranks a document's word shingles
differently, and the fingerprint keeps 16 bits of each function's least value.
Two fingerprints agree in about the share of shingles that the documents have
in common.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.llm.centres import compare, joining_links, shingle_sets
from incidentlens.llm.shingles import shingle_set
from incidentlens.llm.tables import let_workers_import, materialize, read_table

WORDS = 5
LEAST_JACCARD = 0.8
HASHES = 63
# Values of a band. Each value is in two bands, with different others.
BAND = 4
SHINGLES_AT_ONCE = 8192
ROWS_PER_STRETCH = 4000
MOST_STRETCHES = 10_000


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts of the universal hash functions, modulo 2**64."""
    rng = np.random.default_rng(7)
    factors, shifts = rng.integers(0, 1 << 63, (2, HASHES, 1), dtype=np.uint64)
    return factors * np.uint64(2) + np.uint64(1), shifts


def signature(shingles: np.ndarray) -> np.ndarray:
    """Middle bits of each function's least value; all ones for an empty set."""
    factors, shifts = _functions()
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), SHINGLES_AT_ONCE):
        np.minimum(least, (shingles[i:i + SHINGLES_AT_ONCE] * factors + shifts).min(1), out=least)
    return (least >> np.uint64(24)).astype(">u2")


def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([signature(shingle_set(text, WORDS)).tobytes() for text in texts.to_pylist()], pa.binary())


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(z.to_pylist()), np.uint16).reshape(-1, HASHES) for z in (a, b))
    return pa.array((x == y).mean(1), pa.float64())


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a whole text; NULL counts as empty."""
    return F.arrow_udf(_fingerprint, "binary")(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of hash functions on which two fingerprints agree, from 0 to 1."""
    return F.arrow_udf(_likeness, "double")(a, b)


def _bands(prints: str) -> Column:
    """Bands of neighbouring values, and of values that lie far apart."""
    count = HASHES // BAND
    places = [range(BAND * i, BAND * i + BAND) for i in range(count)] + [range(i, BAND * count, count) for i in range(count)]
    return F.array(*(F.concat(*(F.substring(prints, 2 * i + 1, 2) for i in band)) for band in places))


def matching_documents(documents: DataFrame, least: float = LEAST_JACCARD) -> DataFrame:
    """Documents beside an earlier one that they nearly copy: ``doc_id``, ``match_id``, ``jaccard``.

    Documents of equal fingerprint form a class, known by its least id; bands
    of the fingerprint put classes into buckets. Of a group of near-copies,
    enough matches are returned to connect it, not every pair. The Jaccard similarity
    of the full shingle sets decides. Documents without words or id match none.
    """
    let_workers_import(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    wordless = F.lit(bytearray(signature(np.zeros(0, np.uint64)).tobytes()))
    printed = materialize(texts.select("doc_id", fingerprint("text").alias("print")).where(F.col("print") != wordless))
    classes = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("node")))
    members = classes.select("node", F.posexplode(_bands("print")).alias("band", "part")).select(
        "node", F.xxhash64("band", "part").alias("bucket"))
    copies = printed.join(classes, "print").where("doc_id > node").select(
        F.col("node").alias("centre"), F.col("doc_id").alias("node")).distinct()
    sets = shingle_sets(copies.select(F.explode(F.array("centre", "node")).alias("node")), texts, WORDS)
    links = joining_links(members, texts, WORDS, least).unionByName(compare(copies, sets).where(F.col("jaccard") >= least))
    return links.select(F.greatest("centre", "node").alias("doc_id"), F.least("centre", "node").alias("match_id"),
                        "jaccard").distinct()


def with_next(rows: DataFrame, key: str, value: str, derived: dict[str, Column]) -> DataFrame:
    """Add ``next_<name>`` columns from the row that follows by ``key``; the first follows the last.

    They hold the row's ``value`` and what is ``derived`` from it, which is
    worked out once and becomes a column too.

    Rows are cut into stretches of the key, and each stretch also gets the
    first row of the one after it, so no task sees more than a stretch. NULL
    keys come first; rows of equal key follow each other by their value.
    """
    number = F.col(key).cast("double")
    count = rows.count()
    cuts = min(count // ROWS_PER_STRETCH, MOST_STRETCHES)
    marks = rows.select(number.alias("at")).approxQuantile(
        "at", [(i + 1) / (cuts + 1) for i in range(cuts)], 0.2 / (cuts + 1)) if cuts else []
    edges = [-float("inf"), *(sorted(set(marks)) or [0.0]), float("inf")]
    placed = Bucketizer(splits=edges, inputCol="_at", outputCol="_stretch").transform(
        rows.withColumn("_at", F.coalesce(number, F.lit(-float("inf"))))).drop("_at")
    order = [key, value]
    heads = placed.groupBy("_stretch").agg(F.min(F.struct(*order)).alias("head"))
    before = Window.orderBy("_stretch")
    last = F.max("_stretch").over(Window.partitionBy())
    heads = heads.select("head.*", F.coalesce(F.lag("_stretch").over(before), last).alias("_stretch"),
                         F.lit(True).alias("_borrowed"))
    along = Window.partitionBy("_stretch").orderBy("_borrowed", *order)
    return (placed.withColumn("_borrowed", F.lit(False)).unionByName(heads, allowMissingColumns=True)
            .withColumns(derived)
            .select("*", *(F.lead(v).over(along).alias(f"next_{v}") for v in [value, *derived]))
            .where("NOT _borrowed").drop("_borrowed", "_stretch"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to an edited copy's and to the next document's.

    In the edited copy, the last quarter of the characters makes way for as
    many from the start of the next document.
    """
    texts = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts, "doc_id", "text", {"print": fingerprint("text")})
    length = F.char_length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = paired.select(
        "doc_id", length.cast("long").alias("n_chars"), "print", "next_print",
        F.concat(F.substring("text", F.lit(1), length - quarter),
                 F.substring("next_text", F.lit(1), quarter)).alias("edited"))
    return edited.withColumn("edited_print", fingerprint("edited")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("print")).alias("fingerprint"), F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
