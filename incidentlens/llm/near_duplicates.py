"""Groups of near-copies by one-permutation MinHash.

One hash of each shingle serves the whole sketch: hashes fall into bins by
their upper bits, and a bin keeps the least. Empty bins borrow from a bin that
a fixed random sequence finds for them, the same for every document. Documents
that agree on a band of bins share a bucket.

In a bucket, every document is proposed as a copy of one: the member that
shares most buckets with others, as an original does among its edited copies.
So candidates grow with the number of documents and not with its square.
Those that the centre turns down are compared in blocks with what can resemble
them. Full shingle sets decide.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.centres import joining_links
from incidentlens.llm.remembered import let_go_of_idle
from incidentlens.llm.shingles import scramble, shingle_set
from incidentlens.llm.tables import let_workers_import, materialize, read_table
from incidentlens.operators.components import components

WORDS = 5
PERCENT_ALIKE = 80
# Documents of similarity 0.85 share a bucket but for one pair in a million, of 0.8 but for one in 5,000; of 0.5, a quarter do.
BANDS = 36
BINS_PER_BAND = 7
BINS = BANDS * BINS_PER_BAND
BORROWING = 512


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bin, the bins that it asks for a value while it is empty."""
    return np.random.default_rng(3).integers(0, BINS, (BORROWING, BINS))


def bin_minima(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set: a value for each bin."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.minimum(np.searchsorted(bins, np.arange(BINS, dtype=np.uint64)), len(hashes) - 1)
    filled = bins[first] == np.arange(BINS)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        offers = filled[_lenders()[:, empty]]
        lender = np.where(offers.any(0), _lenders()[offers.argmax(0), empty], np.flatnonzero(filled)[0])
        first[empty] = first[lender]
    return hashes[first]


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """The buckets of a set, one for each band."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bin_minima(hashes).reshape(BANDS, BINS_PER_BAND).T:
        keys = scramble(keys + column)
    return keys.view(np.int64)


SKETCH = "struct<n_shingles: bigint, set_digest: binary, buckets: array<bigint>>"


def _sketch(words: int):
    def sketch(texts: pa.Array) -> pa.Array:
        let_go_of_idle()
        sets = [shingle_set(text, words) for text in texts.to_pylist()]
        keys = [band_keys(s) for s in sets]
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        return pa.StructArray.from_arrays([
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))),
        ], ["n_shingles", "set_digest", "buckets"])

    return F.arrow_udf(sketch, SKETCH)


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT_ALIKE) -> DataFrame:
    """The group of near-copies of every document.

    ``documents`` has ``doc_id`` and ``text``. Returns, once per row,
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that is reachable over links; documents are linked if their sets of
    ``words``-word shingles share ``percent`` % of their union. Documents
    without words are linked with nothing, nor are those without ``doc_id``;
    rows that repeat a ``doc_id`` belong together.
    """
    let_workers_import(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    sketched = materialize(texts.select("doc_id", _sketch(words)("text").alias("sketch")).select(
        "doc_id", "sketch.*"))
    # Equal sets form a class, known by its smallest id; only classes are compared.
    classes = materialize(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_digest")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")))
    members = classes.select("node", F.explode("buckets").alias("bucket"))
    links = sketched.where("n_shingles > 0").join(classes, "set_digest").where("doc_id > node").select(
        F.col("node").alias("a"), F.col("doc_id").alias("b"))
    alike = joining_links(members, texts, words, percent / 100)
    found = components(links.unionByName(alike.select(F.col("centre").alias("a"), F.col("node").alias("b"))))
    return sketched.join(found, sketched.doc_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles, and the one to keep of each."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
