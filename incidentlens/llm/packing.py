"""Packing tokenized documents into sequences of a set length, with next to no room wasted.

How many pieces have each length is a table of at most as many rows as a
sequence has tokens, whatever the size of the corpus. The plan is made from
it: take the longest piece left, look up single lengths, pairs and triples
whose sum is exactly the gap, and use up such a combination as often as the
counts allow; where there is none, the longest piece that fits goes in, and
what remains of the gap is looked up in turn. Each piece then finds its place
by its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.order import even_draw, with_running_total
from incidentlens.llm.tables import let_workers_import, materialize, read_table
from incidentlens.llm.token_files import TOKENIZER_FILE, piece_ids

CAPACITY = 2048
END_ID = 0


class ExactComplements:
    """Lengths that are left, and combinations of up to three of them by their sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        some = (counts > 0).astype(np.float64)
        # Sums of pairs that may still be had; one that is found missing never comes back.
        self.pair_sums = np.convolve(some, some)[:len(counts)] > 0.5

    def longest(self, gap: int, used: Counter) -> int:
        """The longest length left that fits into the gap, or 0."""
        for length in np.flatnonzero(self.counts[:gap + 1])[::-1].tolist():
            if self.counts[length] > used[length]:
                return length
        return 0

    def _pair(self, total: int, used: Counter) -> tuple[int, ...]:
        if not self.pair_sums[total]:
            return ()
        both = (self.counts[:total + 1] > 0) & (self.counts[total::-1] > 0)
        larger = np.flatnonzero(both)[::-1].tolist()
        self.pair_sums[total] = bool(larger)
        for a in larger:
            b = total - a
            if a >= b and self.counts[a] > used[a] and self.counts[b] > used[b] + (a == b):
                return a, b
        return ()

    def filling(self, gap: int, used: Counter) -> tuple[int, ...]:
        """One to three lengths that fill the gap exactly, with the longest first; or none."""
        if self.counts[gap] > used[gap]:
            return (gap,)
        if pair := self._pair(gap, used):
            return pair
        left = np.flatnonzero(self.counts[:gap])
        for a in left[self.pair_sums[gap - left]][::-1].tolist():
            if self.counts[a] > used[a] and (pair := self._pair(gap - a, used + Counter([a]))):
                return a, *pair
        return ()


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are packed like that.

    ``counts`` holds the number of pieces of each length, from 0 to the capacity.
    """
    held = ExactComplements(counts.copy())
    plan = []
    while held.counts.any():
        together: Counter = Counter()
        gap = len(counts) - 1
        while gap and (length := held.longest(gap, together)):
            more = (length,)
            if together and (exact := held.filling(gap, together)):
                more = exact
            together.update(more)
            gap -= sum(more)
        times = min(int(held.counts[length]) // many for length, many in together.items())
        for length, many in together.items():
            held.counts[length] -= many * times
        plan.append((tuple(sorted(together.elements(), reverse=True)), times))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, in order of length and rank."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` with a ``length`` from 1 to ``capacity``.

    Pieces of a sequence follow each other without a gap. ``pieces`` is read
    several times, so pass a table. Columns of these names are replaced.
    """
    let_workers_import(pieces.sparkSession)
    counts = np.zeros(capacity + 1, np.int64)
    for length, many in pieces.groupBy("length").count().collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit into {capacity}")
        counts[length] = many
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_plan(counts)))

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        held = places.value
        length, rank = np.asarray(lengths, np.int64), np.asarray(ranks, np.int64)
        by_place = held[:, 0] << 50 | held[:, 1]
        at = held[np.searchsorted(by_place, length << 50 | rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])], ["sequence_id", "offset"])

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = pieces.select(F.struct(*columns).alias("row"), "length", F.lit(1).alias("one"))
    ranked = with_running_total(row.withColumn("draw", even_draw("row")), "length", "draw", [], "one", "rank", "all")
    found = F.arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>")(F.col("length").cast("long"), "rank")
    return ranked.select("row", found.alias("place")).select("row.*", "place.*")


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """The tokens of ``documents`` (``doc_id``, ``text``) in pieces of at most ``capacity``.

    A document's ids are closed by ``end_id``; a NULL text is empty. Returns ``doc_id``,
    ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``, and ``token_ids`` if asked for.
    """
    let_workers_import(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(texts: pa.Array) -> pa.Array:
        known, end = piece_ids(definition.value), array("i", [end_id]).tobytes()
        lengths, checks, held, ends = [], [], [], [0]
        for text in texts.to_pylist():
            ids = known.encode(text or "") + end
            for at in range(0, len(ids), 4 * capacity):
                part = ids[at:at + 4 * capacity]
                lengths.append(len(part) // 4)
                checks.append(zlib.crc32(part))
                held.append(part)
            ends.append(len(lengths))
        fields = {"length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64())}
        if with_ids:
            fields["token_ids"] = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(np.frombuffer(b"".join(held), np.int32)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    kind = "array<struct<length: bigint, ids_crc32: bigint" + (", token_ids: array<int>" if with_ids else "") + ">>"
    pieces = documents.select("doc_id", F.posexplode(F.arrow_udf(cut, kind)("text")).alias("piece", "held"))
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "held.*")


def packing_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 2048: where each piece lies."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"),
                          tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed(materialize(pieces))
