"""Token ids in Parquet files that can be read in part.

Documents lie in ascending ``doc_id`` order, one row each. Ids are stored as a
list column; its dictionary keeps an id in about two bytes. Row groups are of
a set size, and page indexes (which Spark's writer adds) let a reader that
wants a few documents skip the pages of the others, and one that wants only
lengths never touches the ids.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from incidentlens.llm.tables import read_table
from incidentlens.session import new_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Options of the Parquet writer: sizes in bytes, and ids by dictionary, or by
# differences where a row group has too many distinct ids.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "v2",
}
# Pieces of text whose ids a worker remembers.
REMEMBERED = 800_000
# Words that go to the tokenizer's model at once.
WORDS_AT_ONCE = 10_000
# Marks that the tokenizer always parts from a letter or digit before them.
END_MARKS = "!#$%&*+,-./:;=?@^~()[]{}"
# Letters that normal forms leave alone. The tokenizer never parts a word of these.
LETTERS = [c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªº"]
only_letters = re.compile(f"[{''.join(LETTERS)}]+").fullmatch


@lru_cache(maxsize=2)
def piece_ids(definition: str) -> PieceIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return PieceIds(tokenizer)


def stands_apart(last: str) -> bool:
    """Whether the tokenizer parts a word that ends in this character from marks after it.

    Its normal form or lower case may end in a mark of its own, which is joined with those.
    """
    return unicodedata.normalize("NFC", last).lower()[-1:].isalnum()


def put_together(lists: pa.ListArray, picks: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Longer lists out of ``lists``: each holds the picks from one end to the next."""
    picked = lists.take(pa.array(picks))
    return pa.ListArray.from_arrays(pa.array(np.asarray(picked.offsets)[ends]), picked.values)


class PieceIds(dict):
    """Ids of texts by way of their pieces between spaces.

    The tokenizer drops white space and joins nothing across it, so a text's
    ids are those of its pieces; most pieces occur again and again. A word
    with marks at its end has the ids of the word and those of the marks. Words
    of plain letters go straight to the tokenizer's model, in the letters that
    the steps ahead of it would make of them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.letters = {ord(c): self._prepared(c) for c in LETTERS}
        self.ignores_case = self._prepared("ABCDEFGHIJKLMNOPQRSTUVWXYZ") == self._prepared("abcdefghijklmnopqrstuvwxyz")
        self.model_alone = Tokenizer(self.model)
        self.model_alone.pre_tokenizer = CharDelimiterSplit(" ")
        # Ids that only the end of a word has, if the model tells them apart.
        suffix, tokens = getattr(self.model, "end_of_word_suffix", None), tokenizer.get_vocab(with_added_tokens=False)
        self.closing = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.closing[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True

    def _prepared(self, word: str) -> str:
        """The word as the tokenizer's model gets it."""
        steps = self.tokenizer
        plain = steps.normalizer.normalize_str(word) if steps.normalizer else word
        return "".join(piece for piece, _ in steps.pre_tokenizer.pre_tokenize_str(plain))

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        if len(self) > REMEMBERED:
            self.clear()
        if self.ignores_case and text.isascii():
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def learn(self, words: list[str]) -> None:
        """Work out the ids of words of plain letters, many at once.

        If the ids don't show where each word ends, the words are left to be looked up one by one.
        """
        for some in batched(words, WORDS_AT_ONCE):
            prepared = " ".join(some).translate(self.letters)
            ids = np.array(self.model_alone.encode_batch_fast([prepared], add_special_tokens=False)[0].ids, np.int32)
            ends = ((np.flatnonzero(self.closing[ids]) + 1) * 4).tolist()
            if len(ends) == len(some):
                held = ids.tobytes()
                self.update(zip(some, [held[a:b] for a, b in pairwise([0, *ends])], strict=True))

    def encode_all(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, closed by ``end_id``; NULL counts as empty.

        Arrow finds the distinct pieces of all texts and cuts the marks off
        their ends, so each word is looked up once, however often it occurs.
        """
        if len(self) > REMEMBERED:
            self.clear()
        split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        found = split.flatten().dictionary_encode()
        pieces = found.dictionary
        if self.ignores_case:
            pieces = pc.if_else(pc.string_is_ascii(pieces), pc.ascii_lower(pieces), pieces)
        words = pc.utf8_rtrim(pieces, characters=END_MARKS)
        last = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
        apart = np.array([stands_apart(c) for c in last.dictionary.to_pylist()], bool)[np.asarray(last.indices)]
        # Every piece becomes two strings over the same characters: the word, and its marks or nothing.
        starts = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:][:len(pieces) + 1]
        cuts = np.repeat(starts, 2)[:-1]
        cuts[1::2] = np.where(apart, starts[:-1] + np.asarray(pc.binary_length(words)), starts[1:])
        parts = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pieces.buffers()[2]).dictionary_encode()

        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self]
        # Python replaces letters much faster in text that is all ASCII.
        self.learn([word for word in new if word.isascii() and word.isalpha()])
        self.learn([word for word in new if not word.isascii() and only_letters(word)])
        ids = [*map(self.__getitem__, distinct), array("i", [end_id]).tobytes()]
        of_parts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32()),
                                            pa.array(np.frombuffer(b"".join(ids), np.int32)))
        # The end id follows the pieces as one more, and each text's pieces in turn.
        of_pieces = put_together(of_parts, np.append(parts.indices, len(parts.dictionary)),
                                 np.append(np.arange(0, len(cuts), 2), len(cuts)))
        ends = np.asarray(split.offsets) - split.offsets[0].as_py()
        return put_together(of_pieces, np.insert(np.asarray(found.indices), ends[1:], len(pieces)),
                            ends + np.arange(len(ends)))

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(END_MARKS)
        if only_letters(piece):
            ids = array("i", [token.id for token in self.model.tokenize(piece.translate(self.letters))]).tobytes()
        elif word != piece and stands_apart(word[-1:]):
            ids = self[word] + self[piece[len(word):]]
        else:
            ids = array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids


def token_column(spark: SparkSession, tokenizer_path: str, end_id: int = END_ID):
    """A function from a text column to its ids, closed by ``end_id``; NULL counts as empty."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> pa.Array:
        return piece_ids(definition.value).encode_all(texts, end_id)

    return F.arrow_udf(encode, "array<int>")


def _crc32(ids: pa.Array) -> pa.Array:
    held = memoryview(np.asarray(ids.values).astype("<u4").tobytes())
    ends = (np.asarray(ids.offsets, np.int64) * 4).tolist()
    return pa.array([zlib.crc32(held[a:b]) for a, b in pairwise(ends)], pa.int64(), mask=np.asarray(ids.is_null()))


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str,
                      end_id: int = END_ID) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``) and write them in ``doc_id`` order.

    Each row gets ``place``, which grows along the files: the file's number in
    the upper bits, the row's in the lower 33. Rows of equal ``doc_id`` lie in
    an order that their texts decide. Other columns are left out.
    """
    encode = token_column(documents.sparkSession, tokenizer_path, end_id)
    # Spark looks at some of the keys on the driver to find even ranges, so texts stay out of them.
    (documents.select("doc_id", "text", F.xxhash64("text").alias("draw")).repartitionByRange("doc_id", "draw")
     .sortWithinPartitions("doc_id", "draw", "text")
     .select("doc_id", F.monotonically_increasing_id().alias("place"), encode("text").alias("token_ids"))
     .select("doc_id", "place", F.size("token_ids").alias("n_tokens"), "token_ids")
     .write.options(**FILE_OPTIONS).parquet(path))


def token_starts(files: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all rows ahead.

    Only lengths are summed ahead of time: one total for each file.
    """
    part = F.shiftright("place", 33)
    along = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    ahead = files.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("held")).select(
        "part", (F.sum("held").over(along) - F.col("held")).alias("ahead"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("part", part).join(ahead, "part").withColumn(
        "start", F.col("ahead") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    ).drop("part", "ahead")


def read_documents(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """Documents whose id lies between two ids; other row groups and pages are skipped."""
    return spark.read.parquet(path).where(F.col("doc_id").between(first, last))


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Write every document's token ids to files; return what the files hold of each."""
    path = output or new_output_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    files = spark.read.parquet(path)
    checked = files.select("doc_id", "place", "n_tokens",
                           F.arrow_udf(_crc32, "bigint")("token_ids").alias("ids_crc32"))
    return token_starts(checked).select(
        "doc_id", F.col("start").cast("long").alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
