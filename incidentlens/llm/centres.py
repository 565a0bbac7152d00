"""Links that join near-copies among documents that share buckets.

All members of a bucket are held against one centre, as an original would be
among its edited copies; that takes one comparison a member. Two documents
that a centre turned down can still be alike, and so can one of them and a copy
of the centre. Such pairs are compared in blocks, inside tasks: pairs are never
rows, and a block returns only links that join what wasn't joined before.

One minus the Jaccard similarity is a distance. So documents of a centre can
only be alike if their distances to it differ by less than copies may be apart;
others are not compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.shingles import overlap, shingle_set
from incidentlens.llm.tables import materialize
from incidentlens.operators.components import components
from incidentlens.operators.joins import broadcast_if_small

# What a task compares at once has about so many documents and shingles on each side.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 2_000_000
# Shingles whose presence is held in memory at once, for the documents of two blocks.
COLUMNS = 8192


def _sets(words: int):
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text, words).tobytes() for text in texts.to_pylist()], pa.binary())

    return F.arrow_udf(sets, "binary")


def _jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
        shared = overlap(x, y)
        out.append(shared / max(1, len(x) + len(y) - shared))
    return pa.array(out, pa.float64())


def texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct texts whose ``doc_id`` is among the nodes.

    Most texts resemble no other. While the nodes' ids fit on every executor, only the texts that they name are moved.
    """
    named = broadcast_if_small(nodes.select(F.col("node").alias("doc_id")).distinct())
    return texts.join(named, "doc_id").withColumn("digest", F.xxhash64("text")).dropDuplicates(["doc_id", "digest"])


def shingle_sets(nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The ``set`` of each text whose ``doc_id`` is among the nodes; ids with several texts have several."""
    return materialize(texts_of(nodes, texts).select(F.col("doc_id").alias("node"), _sets(words)("text").alias("set")))


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``jaccard`` to pairs of ``centre`` and ``node``, by the full shingle sets of the two."""
    judged = (
        pairs.join(sets.select(F.col("node").alias("centre"), F.col("set").alias("a")), "centre")
        .join(sets.select("node", F.col("set").alias("b")), "node")
        .select("centre", "node", F.arrow_udf(_jaccard, "double")("a", "b").alias("jaccard")))
    return materialize(judged.groupBy("centre", "node").agg(F.max("jaccard").alias("jaccard")))


def held_against_centres(members: DataFrame) -> DataFrame:
    """Distinct pairs of each ``node`` and the ``centre`` of a ``bucket`` it is in.

    The centre is the member that meets most others in all its buckets; of
    equal ones, the least.
    """
    crowds = members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    crowded = materialize(members.join(crowds, "bucket"))
    weights = crowded.groupBy("node").agg((-F.sum("crowd")).alias("lightness"))
    centres = crowded.join(weights, "node").groupBy("bucket").agg(F.min(F.struct("lightness", "node")).alias("first"))
    return materialize(crowded.join(centres, "bucket").select(F.col("first.node").alias("centre"), "node")
                       .where("centre <> node").distinct())


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``a`` shares with each of ``b``."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    sides = []
    for sets in (a, b):
        rows, hashes = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.searchsorted(both, hashes)
        held = np.flatnonzero(both[np.minimum(at, len(both) - 1)] == hashes) if len(both) else at[:0]
        held = held[np.argsort(at[held], kind="stable")]
        sides.append((rows[held], at[held]))
    counts = np.zeros((len(a), len(b)))
    for start in range(0, len(both), COLUMNS):
        present = []
        for sets, (rows, at) in zip((a, b), sides, strict=True):
            low, high = np.searchsorted(at, (start, start + COLUMNS))
            table = np.zeros((len(sets), min(COLUMNS, len(both) - start)), np.float32)
            table[rows[low:high], at[low:high] - start] = 1
            present.append(table)
        counts += present[0] @ present[1].T
    return counts


def _joining_links(least: float):
    def search(looking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(looking) and len(held):
            a, b = ([np.frombuffer(s, np.uint64) for s in side["set"]] for side in (looking, held))
            shared = shared_counts(a, b)
            jaccard = shared / (np.array([len(s) for s in a])[:, None] + [len(s) for s in b] - shared)
            ids = held["node"].to_numpy()
            own, groups = looking["component"].to_numpy(copy=True), held["component"].to_numpy(copy=True)
            for i, node in enumerate(looking["node"]):
                alike = np.flatnonzero((jaccard[i] >= least) & (groups != own[i]))
                joined, first = np.unique(groups[alike], return_index=True)
                out += [(ids[j], node, jaccard[i, j]) for j in alike[first]]
                into = own[i]
                own[np.isin(own, joined)] = into
                groups[np.isin(groups, joined)] = into
        return pd.DataFrame(out, columns=["centre", "node", "jaccard"])

    return search


def links_beside_centres(tried: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links among the documents of each centre that join components which ``tried`` leaves apart.

    ``tried`` has ``centre``, ``node`` and ``jaccard``. Documents lie in rings
    around their centre, as wide as copies may be apart, so those that are apart
    from it look into three rings. Both sides of a ring are dealt into blocks.
    """
    found = components(tried.where(F.col("jaccard") >= least).select(F.col("centre").alias("a"), F.col("node").alias("b")))
    of_centre = found.select(F.col("node").alias("centre"), F.col("component").alias("around"))
    around = materialize(
        tried.join(found, "node", "left").join(of_centre, "centre", "left").select(
            "centre", "node", F.floor(F.col("jaccard") / (1 - least + 1e-9)).alias("ring"),
            F.coalesce("component", "node").alias("component"), F.coalesce("around", "centre").alias("around")))
    looking = around.where("component <> around").withColumn("ring", F.explode(F.expr("sequence(ring - 1, ring + 1)")))
    key = ["centre", "ring"]
    sizes = sets.groupBy("node").agg(F.max(F.length("set") / 8).alias("n_shingles"))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        full = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
        return side.join(sizes, "node").groupBy(*key).agg(
            (F.floor(full) + 1).alias(name), F.min("node").alias(f"{name}_first"), F.max("node").alias(f"{name}_last"))

    dealt = materialize(
        blocks(looking, "looking").join(blocks(around, "held"), key)
        .where("least(looking_first, held_first) < greatest(looking_last, held_last)").select(*key, "looking", "held"))

    def deal(side: DataFrame, own: str, other: str):
        return (side.join(dealt, key).withColumn(own, F.pmod(F.xxhash64("node"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .join(sets, "node")
                # New columns, since both sides come from one table.
                .select(*(F.col(c).alias(c) for c in (*key, "looking", "held", "node", "component", "set")))
                .groupBy(*key, "looking", "held"))

    return materialize(deal(looking, "looking", "held").cogroup(deal(around, "held", "looking")).applyInPandas(
        _joining_links(least), "centre long, node long, jaccard double"))


def joining_links(members: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """Links (``centre``, ``node``, ``jaccard``) over which all that share a bucket and are alike are connected.

    ``members`` has ``bucket`` and ``node``, the ``doc_id`` of a text. Documents
    are alike if the Jaccard similarity of their sets of ``words``-word shingles is at ``least`` so much.
    """
    pairs = held_against_centres(members)
    sets = shingle_sets(pairs.select(F.explode(F.array("centre", "node")).alias("node")), texts, words)
    tried = compare(pairs, sets)
    return tried.where(F.col("jaccard") >= least).unionByName(links_beside_centres(tried, sets, least))
