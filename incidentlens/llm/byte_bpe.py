"""Exact byte-level BPE in time linear in the text, and its inverse.

Merging pairs one by one takes longer than linear time on long words. Here
an automaton gives the longest token that starts at each byte, and the
encoder walks through them, falling back to shorter tokens. What makes the
walk exact: a row of tokens is the result of merging if and only if each two
neighbours are, and whether two tokens can be neighbours is worked out once
and remembered.
"""

from __future__ import annotations

import base64
import os
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.remembered import Remembered, each_text, kept_in_worker
from incidentlens.llm.tables import read_table

# Splits a text before merging; merges never cross a split.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
# Entries that a worker remembers, of words and of token pairs.
REMEMBERED = 300_000


class ByteBPE:
    """Encoder and decoder for a vocabulary of byte strings in merge order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The automaton takes text, so bytes are held as the Latin-1 characters of the same code.
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.prefixes = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.prefixes.add_word(token, rank)
        self.shorter = Remembered(self._shorter, REMEMBERED)
        self.edges = Remembered(self._edges, REMEMBERED)
        self.can_meet = Remembered(self._can_meet, REMEMBERED)
        self.words = Remembered(self._word, REMEMBERED)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as 32-bit integers."""
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _word(self, word: str) -> bytes:
        return array("i", self.encode_word(word.encode().decode("latin-1"))).tobytes()

    def encode_word(self, word: str) -> list[int]:
        """Token ids of bytes held as Latin-1 characters, as merging them would give."""
        ranks, shorter, can_meet = self.ranks, self.shorter, self.can_meet
        if word in ranks:
            return [ranks[word]]
        reach, most, end = self.prefixes.longest_prefix, self.longest, len(word)
        found, last, at, token = [], "", 0, None
        dead_ends = set()
        while at < end:
            if token is None:
                ahead = word[at:at + most]
                token = ahead[:reach(ahead)]
                if token not in ranks:
                    token = shorter[token]
            while token and (at + len(token) in dead_ends or not can_meet[last, token]):
                token = shorter[token]
            if token:
                found.append(token)
                at += len(token)
                last, token = token, None
            else:
                if not found:
                    raise ValueError("the vocabulary lacks single bytes")
                dead_ends.add(at)
                token = found.pop()
                at -= len(token)
                last = found[-1] if found else ""
        return [ranks[token] for token in found]

    def _shorter(self, token: str) -> str:
        """The next shorter token that it starts with."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")

    def _merge(self, word: str, below: int) -> list[str]:
        """Merge the word's bytes pair by pair, lowest rank first, with ranks under ``below``."""
        parts = list(word)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], below), i)
                          for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edges(self, token: str) -> tuple[list, list] | None:
        """The parts that lie at the token's left and right edge while it is merged.

        Each comes with the rank of the merge that takes it up. None for a
        token that merging never makes.
        """
        whole = float("inf")
        left, right = [(token, whole)], [(token, whole)]
        for edge, side in ((left, 0), (right, -1)):
            while len(part := edge[-1][0]) > 1:
                two = self._merge(part, self.ranks[part])
                if len(two) != 2:
                    return None
                edge.append((two[side], self.ranks[part]))
        return left, right

    def _can_meet(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves the two tokens as neighbours, not joined across their border."""
        first, second = pair
        if (edges := self.edges[second]) is None:
            return False
        if not first:
            return True
        for a, a_taken in self.edges[first][1]:
            for b, b_taken in edges[0]:
                # Of equal ranks, the merge further left comes first.
                if (rank := self.ranks.get(a + b)) is not None and rank < a_taken and rank <= b_taken:
                    return False
        return True


def read_ranks(path: str) -> bytes:
    """The file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as file:
        return file.read()


@kept_in_worker
def byte_bpe(rank_lines: bytes) -> ByteBPE:
    """The encoder for a rank file's content; a worker keeps it from task to task."""
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return ByteBPE({base64.b64decode(token): int(rank) for token, rank in pairs})


def _offsets(lengths: list[int]) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


class DocumentCodec:
    """Columns of token ids and of decoded bytes, for a vocabulary read on the driver."""

    def __init__(self, spark: SparkSession, rank_path: str):
        lines = spark.sparkContext.broadcast(read_ranks(rank_path))
        both = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

        def encode(texts: pa.Array) -> pa.Array:
            bpe = byte_bpe(lines.value)
            ids = [bpe.encode(text or "") for text in each_text(texts)]
            flat = np.frombuffer(b"".join(ids), np.int32)
            return pa.ListArray.from_arrays(_offsets([len(x) // 4 for x in ids]), pa.array(flat))

        def decode(ids: pa.Array) -> pa.Array:
            bpe = byte_bpe(lines.value)
            flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
            return pa.array([bpe.decode(flat[a:b].tolist()) for a, b in pairwise(ends.tolist())], pa.binary())

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], fields=list(both))

        self._round_trip = F.arrow_udf(round_trip, "struct<token_ids: array<int>, decoded: binary>")
        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: str | Column) -> Column:
        """Token ids of each whole text; none for a NULL or empty text."""
        return self._encode(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that the ids stand for; no bytes for NULL."""
        return self._decode(ids)

    def round_trip(self, text: str | Column) -> Column:
        """``token_ids`` of each text and ``decoded``, their bytes.

        Spark would encode every text twice for ``encode`` and a ``decode`` of its result.
        """
        return self._round_trip(text)


def encode_documents(documents: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, and ``decoded``, the bytes that they decode to.

    A column of either name is replaced; all others stay as they are. The text
    is encoded whole, without special tokens.
    """
    both = DocumentCodec(documents.sparkSession, rank_path).round_trip(text)
    return documents.withColumns({name: both[name] for name in ("token_ids", "decoded")})


def round_trip_report(spark: SparkSession, data_dir: str,
                      rank_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
