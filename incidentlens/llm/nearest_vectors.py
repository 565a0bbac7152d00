"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table hashes a vector by rounding a few random projections. A query
looks into its own bucket and into the buckets around it, in the order in
which they are likeliest to hold near vectors: a bucket is the likelier, the
closer the query's projections lie to the borders between. Candidates of all
tables are merged and ranked by their exact inner product.

Vectors and queries are dealt into blocks, and each block of vectors, with its
own tables, meets each block of queries. However many vectors share a bucket,
a task holds one block of each.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.tables import materialize, read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
TABLES = 3
PROJECTIONS = 6
WIDTH = 1.6
PROBES = 400
VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 5_000
# Queries whose products with a block of vectors are held in memory at once.
QUERIES_AT_ONCE = 16


class ProbedTables:
    """Hash tables over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 11):
        """``longest`` is a bound of all vectors' norms, in this block and others.

        One coordinate more brings every vector to that norm, so that the
        nearest by distance are those of the largest inner product.
        """
        rng = np.random.default_rng(seed)
        self.slopes = rng.normal(size=(TABLES, vectors.shape[1] + 1, PROJECTIONS))
        self.shifts = rng.uniform(0, WIDTH, (TABLES, PROJECTIONS))
        self.steps = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
        # A step changes a cell's code by the same amount everywhere.
        self.code_steps = self._code(self.steps) - self._code(np.zeros(PROJECTIONS))
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))
        self.buckets = []
        for table in range(TABLES):
            codes = self._code(np.floor(self._project(np.hstack([scaled, rest]), table)))
            self.buckets.append(np.unique(codes, return_inverse=True))

    def _project(self, points: np.ndarray, table: int) -> np.ndarray:
        return (points @ self.slopes[table] + self.shifts[table]) / WIDTH

    @staticmethod
    def _code(cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) + 512) @ (1 << (10 * np.arange(PROJECTIONS)))

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Rows found in the likeliest buckets of any table."""
        point = np.append(query / np.linalg.norm(query), 0.0)[None]
        found = np.zeros(len(self.buckets[0][1]), bool)
        for table, (codes, bucket_of) in enumerate(self.buckets):
            at = self._project(point, table)[0]
            cell = np.floor(at)
            inside = at - cell
            to_border = np.stack([inside**2, np.zeros_like(at), (1 - inside)**2])
            cost = to_border[self.steps + 1, np.arange(PROJECTIONS)].sum(1)
            likely = np.argpartition(cost, PROBES)[:PROBES] if len(cost) > PROBES else slice(None)
            probed = self._code(cell) + self.code_steps[likely]
            at = np.minimum(np.searchsorted(codes, probed), len(codes) - 1)
            opened = np.zeros(len(codes), bool)
            opened[at[codes[at] == probed]] = True
            found |= opened[bucket_of]
        return np.flatnonzero(found)


def usable(vector: str = "embedding") -> Column:
    """Whether a vector takes part: not NULL, not zero, and all of it finite numbers."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return values.isNotNull() & finite & F.exists(values, lambda x: x != 0)


def _best(rows: np.ndarray, near: np.ndarray, error: float, neighbours: int) -> np.ndarray:
    """The rows that may be among the best, by products that are wrong by up to ``error``."""
    if len(rows) <= neighbours:
        return rows
    products = near[rows]
    least = np.partition(products, -neighbours)[-neighbours]
    return rows[~(products < least - 2 * error)]


def _search(neighbours: int, longest: float):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("id", kind="stable")
            ids, matrix = vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype(np.float64)
            tables = ProbedTables(matrix, longest)
            rounding = 2 * matrix.shape[1] * np.finfo(np.float64).eps * longest
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                part = queries.iloc[start:start + QUERIES_AT_ONCE]
                asked = np.stack(part["vector"]).astype(np.float64)
                for query_id, query, near in zip(part["id"], asked, asked @ matrix.T, strict=True):
                    rows = tables.candidates(query)
                    rows = _best(rows[ids[rows] != query_id], near, rounding * np.linalg.norm(query), neighbours)
                    # Equal vectors get equal products here, so that ids settle ties.
                    scores = np.einsum("ij,j->i", matrix[rows], query)
                    best = np.lexsort((ids[rows], -scores))[:neighbours]
                    out.append((np.full(len(best), query_id), ids[rows][best], scores[best]))
        columns = [np.concatenate(column) for column in zip(*out, strict=True)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(["query_id", "id", "score"], columns, strict=True)))

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The vectors with the largest inner product with each query, as far as probing finds them.

    Both tables have ``id`` and ``vector`` (an array of numbers). Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id, and a vector isn't its own neighbour. Vectors that are NULL, zero or
    not finite, without an id, or of another length than most, take no part.
    """
    held = materialize(vectors.where(usable("vector") & F.col("id").isNotNull()).select("id", "vector"))
    lengths = held.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)")).alias("square"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    length, n, square = common or (0, 0, 1.0)
    asked = queries.where(usable("vector") & F.col("id").isNotNull() & (F.size("vector") == length)).select("id", "vector")
    vector_blocks, query_blocks = n // VECTORS_PER_BLOCK + 1, asked.count() // QUERIES_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("id", "vector"), F.lit(vector_blocks))
    query_block = F.pmod(F.xxhash64("id", "vector"), F.lit(query_blocks))
    def every(blocks: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))

    dealt = held.where(F.size("vector") == length).select(
        "id", "vector", block.alias("block"), every(query_blocks).alias("query_block"))
    met = asked.select("id", "vector", every(vector_blocks).alias("block"), query_block.alias("query_block"))
    keys = ["block", "query_block"]
    found = dealt.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInPandas(
        _search(neighbours, float(np.sqrt(square))), "query_id bigint, id bigint, score double")
    # A few rows come from each block, so a query's rows are few.
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "id"))), 1, neighbours)
    return found.groupBy("query_id").agg(best.alias("best")).select(
        "query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("id"),
        (-F.col("hit.less")).alias("score"))


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors to every vector whose id is divisible by 20, among all."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0)).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
