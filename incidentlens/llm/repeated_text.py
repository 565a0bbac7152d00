"""Removing passages that occur more than once anywhere in a corpus.

A suffix array puts equal passages next to each other, but one array over the
whole corpus fits no machine. So passages that can be equal are brought
together first. Every string of 200 bytes has an anchor: among its 32-byte
pieces, the one with the least hash. Equal strings have equal anchors, so only
stretches around anchors that occur twice can hold repeats. Identical
stretches count as one. The different stretches around an anchor go to one
task, which sorts the suffixes of many anchors' stretches in a single array
and compares neighbours. Where thousands of stretches lie around one anchor,
such as a line that most documents have, their strings are dealt out one by
one instead and counted by hash, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.remembered import let_go_of_idle
from incidentlens.llm.shingles import scramble
from incidentlens.llm.suffixes import packed_words, shares_prefix, suffix_array
from incidentlens.llm.tables import let_workers_import, materialize, read_table

# Bytes of the repeated strings, and of an anchor; both multiples of eight.
LENGTH = 200
ANCHOR = 32
# Text that one suffix array covers, unless a single anchor has more.
BLOCK_BYTES = 2 << 20
# Different stretches around one anchor that a task may hold together: as many as fill a block.
CROWD = BLOCK_BYTES // (2 * LENGTH - ANCHOR)

# A place packs a stretch's first start, number of starts, and whether its anchor recurs.
STRETCHES = "struct<anchor: array<bigint>, digest: array<bigint>, place: array<bigint>>"


def string_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes, from a text's packed words."""
    count = len(words) - length + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(0, length, 8):
        hashes = (hashes ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return scramble(hashes)


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Cut the starts of a text's strings into stretches of equal anchor.

    Returns the anchors' hashes, each stretch's first start and number of
    starts, and whether its anchor occurs in it again, as in periodic text.
    """
    none = np.zeros(0, np.int64)
    if len(text) < LENGTH:
        return none, none, none, none
    hashes = string_hashes(packed_words(np.frombuffer(text, np.uint8), 0), ANCHOR)
    # Least hash over all pieces of a string, by doubling the reach.
    reach, wanted, least = 1, LENGTH - ANCHOR + 1, hashes
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    firsts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(firsts, len(least)))
    again = [np.count_nonzero(hashes[f:f + n + LENGTH - ANCHOR] == least[f]) > 1
             for f, n in zip(firsts.tolist(), counts.tolist(), strict=True)]
    return least[firsts].view(np.int64), firsts, counts, np.array(again, np.int64)


def _stretches(texts: pa.Array) -> pa.Array:
    let_go_of_idle()
    columns, ends = [[], [], []], [0]
    for text in texts.to_pylist():
        data = (text or "").encode()
        anchors, firsts, counts, again = stretches(data)
        digests = [xxhash.xxh3_64_intdigest(data[f:f + n + LENGTH - 1])
                   for f, n in zip(firsts.tolist(), counts.tolist(), strict=True)]
        found = (anchors, np.array(digests, np.uint64).view(np.int64), firsts << 33 | counts << 1 | again)
        for column, values in zip(columns, found, strict=True):
            column.append(values)
        ends.append(ends[-1] + len(anchors))
    offsets = pa.array(ends, pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *c]))) for c in columns],
        ["anchor", "digest", "place"])


def repeated_runs(texts: list[bytes]) -> list[list[dict]]:
    """For each text, the runs of starts whose string also starts elsewhere in the texts."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    words = packed_words(joined, LENGTH)
    order = suffix_array(joined, words, LENGTH)
    # Texts may hold the byte that parts them, so only strings that end within their text count.
    sizes = np.array([len(text) + 1 for text in texts])
    left = np.repeat((np.cumsum(sizes) - 1).astype(np.int32), sizes) - np.arange(len(joined), dtype=np.int32)
    shared = shares_prefix(words, order[left[order] >= LENGTH], LENGTH)
    out, at = [], 0
    for text in texts:
        here = shared[at:at + max(0, len(text) - LENGTH + 1)].astype(np.int8)
        edges = np.flatnonzero(np.diff(here, prepend=0, append=0)).tolist()
        out.append([{"first": a, "n": b - a} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        at += len(text) + 1
    return out


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through stretches sorted by anchor, in blocks that hold whole anchors."""
    let_go_of_idle()
    kind = pa.list_(pa.struct([("first", pa.int32()), ("n", pa.int32())]))
    keys: list[tuple[int, int]] = []
    texts: list[bytes] = []
    size, last = 0, None

    def block() -> pa.RecordBatch:
        anchors, digests = zip(*keys, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(digests, pa.int64()), pa.array(repeated_runs(texts), kind)],
            ["anchor", "digest", "runs"])

    for batch in batches:
        for anchor, digest, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= BLOCK_BYTES and anchor != last:
                yield block()
                keys, texts, size = [], [], 0
            keys.append((anchor, digest))
            texts.append(text)
            size, last = size + len(text), anchor
    if texts:
        yield block()


def _cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    out = []
    for text, places in zip(texts.to_pylist(), wanted.to_pylist(), strict=True):
        data = text.encode()
        out.append([data[p["first"]:p["first"] + p["n"] + LENGTH - 1] for p in places])
    return pa.array(out, pa.list_(pa.binary()))


def _strings(texts: pa.Array) -> pa.Array:
    return pa.array([string_hashes(packed_words(np.frombuffer(text, np.uint8), 0), LENGTH).view(np.int64)
                     for text in texts.to_pylist()], pa.list_(pa.int64()))


def _repeats_in_crowds(pieces: DataFrame) -> DataFrame:
    """Runs of repeated strings in each stretch (``anchor``, ``digest``, ``text``), by counting every string."""
    strings = materialize(pieces.select("anchor", "digest", F.arrow_udf(_strings, "array<bigint>")("text").alias("strings"))).select(
        "anchor", "digest", F.posexplode("strings").alias("first", "string"))
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return strings.join(repeated, "string").groupBy("anchor", "digest").agg(
        F.collect_list(F.struct("first", F.lit(1).alias("n"))).alias("runs"))


REMOVED = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"


def _remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, places in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
        data = (text or "").encode()
        kept, at, spans, end = [], 0, 0, -1
        for first, n in sorted((p["first"], p["n"]) for p in places or ()):
            if first > end:
                kept.append(data[at:first])
                spans += 1
            end = max(end, first + n + LENGTH - 1)
            at = end
        kept.append(data[at:])
        left = b"".join(kept)
        out.append({"kept": left, "n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": spans})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def find_repeats(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``runs`` of starts of repeated strings for each ``row`` that has any.

    ``texts`` has ``row``, a number that rows share only if their texts are
    equal, and ``text``. Anchors with more than ``crowd`` different
    stretches have their strings counted instead of sorted.
    """
    cut = materialize(texts.select("row", F.arrow_udf(_stretches, STRETCHES)("text").alias("stretches")))
    all_stretches = cut.select("row", F.inline(F.arrays_zip("stretches.anchor", "stretches.digest", "stretches.place")))
    # Most anchors occur once; their stretches hold no repeats and go no further.
    again = F.col("place").bitwiseAND(1)
    recurring = all_stretches.groupBy("anchor").agg(F.count("*").alias("met"), F.max(again).alias("again")).where(
        "met > 1 OR again = 1").select("anchor", "met")
    met = materialize(all_stretches.join(recurring, "anchor"))
    # One row speaks for all stretches of the same content.
    kinds = materialize(
        met.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.max("met").alias("met"), F.min(F.struct(
            "row", F.shiftright("place", 33).cast("int").alias("first"),
            F.shiftright("place", 1).bitwiseAND((1 << 32) - 1).cast("int").alias("n"))).alias("one")))
    alone = kinds.where("copies = met AND copies > 1")
    mixed = kinds.where("copies < met OR copies = 1")
    crowds = materialize(mixed.groupBy("anchor").count().where(F.col("count") > crowd).select(
        "anchor", F.lit(True).alias("crowded")))
    crowded = not crowds.isEmpty()
    marked = mixed.join(crowds, "anchor", "left") if crowded else mixed.withColumn("crowded", F.lit(False))
    wanted = marked.groupBy("one.row").agg(F.collect_list(F.struct("one.first", "one.n", "anchor", "digest", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))
    holders = texts.join(wanted, "row").dropDuplicates(["row"])

    def pieces(crowded: bool) -> DataFrame:
        chosen = holders.select("text", F.filter("wanted", lambda x: x["crowded"] == crowded).alias("wanted")).where(
            F.size("wanted") > 0)
        places = F.transform("wanted", lambda x: F.struct(x["first"].alias("first"), x["n"].alias("n")))
        return (chosen.select("wanted", F.arrow_udf(_cut, "array<binary>")("text", places).alias("pieces"))
                .select(F.inline(F.arrays_zip("wanted", "pieces")))
                .select("wanted.anchor", "wanted.digest", F.col("pieces").alias("text")))

    found = pieces(False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_blocks, "anchor bigint, digest bigint, runs array<struct<first: int, n: int>>")
    if crowded:
        found = found.unionByName(_repeats_in_crowds(pieces(True)))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("one.n").alias("n")))
    key = ["anchor", "digest"]
    repeats = found.join(mixed.where("copies > 1").select(*key), key, "left_anti").where(F.size("runs") > 0).unionByName(
        alone.unionByName(mixed.where("copies > 1")).select(*key, whole.alias("runs")))
    # Rows of equal text have equal stretches, so one of each is enough.
    first = F.shiftright("place", 33).cast("int").alias("first")
    return (met.select("row", first, *key).distinct().join(materialize(repeats), key).select(
        "row", F.transform("runs", lambda r: F.struct((r["first"] + F.col("first")).alias("first"), r["n"].alias("n"))).alias("runs"))
        .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs")))


def remove_repeats(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Remove each byte that lies in a 200-byte string which also starts elsewhere.

    Every copy goes, in the same document or another; strings may overlap, and
    the input decides, not what is left. Adds ``kept`` (the other bytes of the
    UTF-8 ``text``), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    removed runs. A NULL text counts as empty; columns of these names are
    replaced.
    """
    let_workers_import(documents.sparkSession)
    documents = documents.drop("kept", "n_bytes", "n_removed", "n_spans")
    row = F.xxhash64("text", F.reverse("text")).alias("row")
    keyed = documents.select(F.struct("*").alias("document"), row)
    runs = find_repeats(documents.select(row, "text"), crowd)
    return keyed.join(runs, "row", "left").select(
        "document", F.arrow_udf(_remove, REMOVED)("document.text", "runs").alias("rest")).select("document.*", "rest.*")


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur twice."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
