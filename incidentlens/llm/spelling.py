"""Spelling variants in a corpus: rare words beside common ones that differ in one letter.

A single error leaves one half of a word as it was. So words are dealt into
groups by their halves, and each group gets an index of its words: the ranks
of all suffixes of its delimited vocabulary, in which the words that start
with some letters form an interval. A search matches one half of a word
exactly and goes on across the other, where it may replace, add or skip one
letter. Words are read forward to keep their first half and backward to keep
their second.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.tables import let_workers_import, materialize

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH = 7
MIN_COUNT = 2
TIMES_COMMONER = 10
# Words that share a group's index, on average.
GROUP_WORDS = 30_000
# Words with the same half are spread over several groups beyond this number.
HALF_WORDS = 20_000
# Symbols of the index: the end of a word, and its start by reading direction.
END, FORWARD, BACKWARD, FIRST_LETTER = 0, 1, 2, 3


def word_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters with at least ``min_length``, in lower case (A to Z only)."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))


class SuffixRanks:
    """Intervals of suffix ranks over delimited words, grown a letter at a time.

    ``words`` are arrays of symbols, each with its start symbol first.
    """

    def __init__(self, letters: np.ndarray, ends: np.ndarray):
        # Words lie backward, so that letters are added at their end.
        sizes = np.diff(ends, prepend=0)
        n = len(letters) + len(ends)
        self.starts = ends - sizes + np.arange(len(ends))
        self.text = np.full(n, END)
        within = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        self.text[np.repeat(self.starts + sizes, sizes) - within] = letters
        self.n = n
        self.order = self._sorted()
        self.before = self.text[self.order - 1]
        self.steps = np.sort(self.before * n + np.arange(n))

    def _sorted(self) -> np.ndarray:
        """Suffixes in order: by as many symbols as fit into a number, then by twice as many each time."""
        bits = int(self.text.max()).bit_length()
        width, key = 62 // bits, np.zeros(self.n, np.int64)
        for ahead in range(width):
            key = (key << bits) | np.roll(self.text, -ahead)
        while True:
            order = np.argsort(key)
            rank = np.empty(self.n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[order[-1]] == self.n - 1 or width > self.n:
                return order
            key = rank * self.n + np.roll(rank, -width)
            width *= 2

    def grow(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more symbol."""
        return np.searchsorted(self.steps, symbol * self.n + low), np.searchsorted(self.steps, symbol * self.n + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every symbol that continues each interval: the interval's number, the symbol, and where it leads.

        The intervals must be equal or apart, as those of texts of one length are.
        """
        starts, first, which = np.unique(low, return_index=True, return_inverse=True)
        sizes = high[first] - starts
        ranks = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        symbols = int(self.text.max()) + 1
        held = np.unique(np.repeat(np.arange(len(starts)), sizes) * symbols + self.before[ranks])
        of, symbol = held // symbols, held % symbols
        to = self.grow(symbol, starts[of], starts[of] + sizes[of])
        begins = np.searchsorted(of, np.arange(len(starts) + 1))
        many = np.diff(begins)[which]
        some = np.repeat(np.arange(len(low)), many)
        taken = np.arange(len(some)) + np.repeat(begins[which] - np.cumsum(many) + many, many)
        return some, symbol[taken], to[0][taken], to[1][taken]

    def words_at(self, ranks: np.ndarray) -> np.ndarray:
        """Numbers of the words whose ends have these ranks."""
        return np.searchsorted(self.starts, self.order[ranks])


def one_error_apart(letters: np.ndarray, ends: np.ndarray, asked: np.ndarray, exact: np.ndarray):
    """Pairs of a word and another that differ in one letter after the word's first ``exact`` symbols.

    ``letters`` holds all words, each with its start symbol and closed at
    ``ends``. Words must differ from each other. Only ``asked`` words are searched for.
    """
    index = SuffixRanks(letters, ends)
    padded = np.append(letters, END)
    begins = ends - np.diff(ends, prepend=0)
    word, at = asked, begins[asked]
    low, high = np.zeros(len(word), np.int64), np.full(len(word), index.n)
    wrong = [np.zeros(0, np.int64)] * 4
    found = []
    while len(word) or len(wrong[0]):
        # Where an error was made, the rest must match.
        w, k, lo, hi = wrong
        done = k == ends[w]
        lo, hi = index.grow(np.where(done, END, padded[k]), lo, hi)
        match = done & (lo < hi)
        found.append((w[match], index.words_at(lo[match])))
        on = ~done & (lo < hi)
        wrong = [w[on], k[on] + 1, lo[on], hi[on]]
        if not len(word):
            continue
        free = at - begins[word] >= exact[word]
        w, k, lo, hi = word[free], at[free], low[free], high[free]
        last, here = k == ends[w], padded[k]
        # Another letter in this one's place, or before it.
        some, other, to_lo, to_hi = index.branches(lo, hi)
        differs = (other >= FIRST_LETTER) & (last[some] | (other != here[some]))
        some, to_lo, to_hi = some[differs], to_lo[differs], to_hi[differs]
        replaced = ~last[some]
        # This letter left out; of a run of equal ones, the last.
        skipped = ~last & ((k + 1 == ends[w]) | (padded[np.minimum(k + 1, len(letters))] != here))
        wrong = [np.concatenate(x) for x in zip(
            wrong, (w[some], k[some], to_lo, to_hi),
            (w[some][replaced], k[some][replaced] + 1, to_lo[replaced], to_hi[replaced]),
            (w[skipped], k[skipped] + 1, lo[skipped], hi[skipped]), strict=True)]
        # No error yet: go on while other words share all letters so far.
        on = at < ends[word]
        word, at, low, high = word[on], at[on], low[on], high[on]
        low, high = index.grow(padded[at], low, high)
        shared = high - low > 1
        word, at, low, high = word[shared], at[shared] + 1, low[shared], high[shared]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


PAIRS = "word string, near string, near_n bigint"


def _near_in_group(rows: pa.Table) -> pa.Table:
    """Near words of a group's questions among its words; see ``near_words`` for the columns."""
    backward, asks, n, draw, part, parts = (
        rows[c].to_numpy() for c in ("backward", "asks", "n", "draw", "part", "parts"))
    held: dict[tuple[bool, str], int] = {}
    number = np.array([held.setdefault(word, len(held)) for word in zip(backward.tolist(), rows["word"].to_pylist(), strict=True)])
    first = np.unique(number, return_index=True)[1]
    counts, draws = n[first], draw[first]
    words = list(held)
    coded = [np.frombuffer((w[::-1] if backward else w).encode("utf-32-le"), np.uint32) for backward, w in words]
    sizes = np.array([len(c) for c in coded])
    ends = np.cumsum(sizes + 1)
    letters = np.empty(ends[-1], np.int64)
    starts = ends - sizes - 1
    is_start = np.zeros(len(letters), bool)
    is_start[starts] = True
    letters[starts] = [BACKWARD if backward else FORWARD for backward, _ in words]
    letters[~is_start] = np.unique(np.concatenate(coded), return_inverse=True)[1] + FIRST_LETTER
    half = sizes // 2
    exact = 1 + np.where(letters[starts] == BACKWARD, sizes - half, half)
    a, b = one_error_apart(letters, ends, np.unique(number[asks]), exact)
    # Each part of a common half answers for its own words.
    split = {}
    for i in np.flatnonzero(asks & (parts > 1)).tolist():
        split.setdefault(int(number[i]), []).append((int(part[i]), int(parts[i])))
    kept = np.array([x not in split or any(draws[y] % of == which for which, of in split[x])
                     for x, y in zip(a.tolist(), b.tolist(), strict=True)], bool) if split else np.ones(len(a), bool)
    # What both halves find counts once.
    for i in np.flatnonzero(kept & (letters[starts[a]] == BACKWARD)).tolist():
        size = half[a[i]]
        kept[i] = words[a[i]][1][:size] != words[b[i]][1][:size]
    a, b = a[kept], b[kept]
    texts = pa.array([word for _, word in words], pa.string())
    return pa.table({"word": texts.take(pa.array(a)), "near": texts.take(pa.array(b)), "near_n": pa.array(counts[b], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of ``word`` and ``near`` that differ in exactly one letter, with ``near_n``.

    ``vocabulary`` has distinct words of at least two letters and their ``n``. A word asks
    in the groups of its own two halves; it answers in those of the halves
    that words one letter shorter or longer ask with, too.
    """
    let_workers_import(vocabulary.sparkSession)
    half = "floor(length(word) / 2)"
    odd = "(2 * (length(word) % 2) - 1)"
    roles = F.expr(f"""inline(array(
        struct(false AS backward, true AS asks, left(word, {half}) AS half),
        struct(false AS backward, false AS asks, left(word, {half} + {odd}) AS half),
        struct(true AS backward, true AS asks, right(word, length(word) - {half}) AS half),
        struct(true AS backward, false AS asks, right(word, length(word) - {half} - {odd}) AS half)))""")
    rows = vocabulary.select("word", "n", (F.xxhash64("word").bitwiseAND(F.lit((1 << 62) - 1))).alias("draw"), roles)
    common = rows.groupBy("backward", "half").count().where(F.col("count") > HALF_WORDS).select(
        "backward", "half", F.ceil(F.col("count") / HALF_WORDS).alias("parts"))
    spread = rows.join(common, ["backward", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # Every part hears each question, but holds only its own words.
    parts = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.col("draw") % F.col("parts")))
    groups = max(1, math.ceil(4 * vocabulary.count() / GROUP_WORDS))
    dealt = spread.withColumn("part", F.explode(parts)).withColumn(
        "group", F.pmod(F.xxhash64("backward", "half", "part"), F.lit(groups)))
    # A group is little data but much work: without a set number, Spark would put many into one task.
    return dealt.repartition(groups, "group").groupBy("group").applyInArrow(_near_in_group, PAIRS)


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its forms end. Each round goes twice as far."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
        roots = moved.drop("further")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      times: int = TIMES_COMMONER) -> DataFrame:
    """Words of a corpus with the commoner word that each is a variant of.

    ``words`` has one row for each occurrence of a ``word``; NULLs and words
    that are shorter or rarer than asked play no part. Returns ``word``,
    ``form`` (the commonest word one letter away, if at least ``times`` as
    common; the smallest of several), ``root`` (the last of form after form),
    ``n``, ``n_near`` (how many words are one letter away) and ``form_n``.
    """
    if min_length < 2:
        raise ValueError("words of one letter have no halves")
    vocabulary = materialize(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                             .where(F.col("n") >= min_count))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    formed = materialize(vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
