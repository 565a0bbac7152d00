"""A toxicity score from the character n-grams of a document's words.

A word's vector is the mean of its n-grams' vectors, a document's the mean of
its distinct words', and a linear softmax on top tells toxic from clean; vectors and
softmax are trained together. A misspelt or inflected word that training never
saw shares most n-grams with words it did see, so it scores alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.remembered import Remembered, each_text, kept_in_worker
from incidentlens.llm.tables import read_table

# Labelled documents of each class that the classifier is fitted on, at most.
TOXIC_SAMPLE = 1500
CLEAN_SAMPLE = 3000
BUCKETS = 1 << 17
GRAMS = (4, 5)
# Words without a vector that count in every mean, so that a few odd words
# don't decide on a short document.
BLANKS = 20
DIMENSIONS = 8
# Updates of the model, in passes over the sample; small samples get more passes.
UPDATES = 800
BATCH = 50
STEP = 0.3
THRESHOLD = 0.3
REMEMBERED_WORDS = 400_000


def words_of(text: str | None) -> set[str]:
    return set(text.lower().split()) if text else set()


def gram_buckets(word: str) -> list[int]:
    """Hash buckets of the word's n-grams; punctuation around the word is left out."""
    end = len(word)
    start = 0
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    marked = f"<{word[start:end]}>"
    return [zlib.crc32(marked[i:i + n].encode()) % BUCKETS
            for n in GRAMS for i in range(max(1, len(marked) - n + 1))]


class ToxicityModel:
    """Trained vectors folded into one number per n-gram, and the bias.

    The model is linear in the vectors, so a document's log-odds are the mean
    over its distinct words of the mean of their n-grams' numbers, plus the bias.
    """

    def __init__(self, gram_scores: np.ndarray, bias: float):
        self.gram_scores, self.bias = gram_scores, bias

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        known = _word_scores(self.gram_scores.tobytes())
        sets = map(words_of, texts)
        odds = np.array([self.bias + sum(map(known.__getitem__, words)) / (len(words) + BLANKS) for words in sets])
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@kept_in_worker
def _word_scores(gram_scores: bytes) -> Remembered:
    """Each word's share of the score."""
    scores = np.frombuffer(gram_scores, np.float32)
    return Remembered(lambda word: float(scores[gram_buckets(word)].mean()), REMEMBERED_WORDS)


def _gram_bag(words: set[str], grams_of) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct n-gram buckets, and how much each counts in its mean."""
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    grams = [grams_of(word) for word in words]
    lengths = np.array([len(g) for g in grams])
    mass = np.bincount(np.concatenate(grams), np.repeat(1 / (lengths * (len(words) + BLANKS)), lengths), BUCKETS)
    held = np.flatnonzero(mass)
    return held.astype(np.int32), mass[held].astype(np.float32)


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Train vectors and softmax by Adagrad on texts, their 0/1 labels and row weights."""
    grams_of = lru_cache(maxsize=200_000)(lambda word: np.array(gram_buckets(word)))
    bags = [_gram_bag(words_of(text), grams_of) for text in texts]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full(x.shape, 1e-8, np.float32) for x in (vectors, softmax, bias)]
    labels = np.eye(2, dtype=np.float32)[toxic]
    epochs = -(-UPDATES * BATCH // max(1, len(texts)))
    for epoch in range(epochs):
        step = STEP * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for rows in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            gram = np.concatenate([bags[r][0] for r in rows])
            if not len(gram):
                continue
            mass = np.concatenate([bags[r][1] for r in rows])
            of_row = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            starts = np.flatnonzero(np.diff(of_row, prepend=-1))
            filled = of_row[starts]
            mean = np.zeros((len(rows), DIMENSIONS), np.float32)
            mean[filled] = np.add.reduceat(vectors[gram] * mass[:, None], starts)
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - labels[rows]) * weight[rows, None]
            slopes = (error @ softmax.T)[of_row] * mass[:, None]
            touched, at = np.unique(gram, return_inverse=True)
            slope = np.stack([np.bincount(at, slopes[:, d]) for d in range(DIMENSIONS)], 1)
            for values, past, s, where in ((vectors, seen[0], slope, touched),
                                           (softmax, seen[1], mean.T @ error, slice(None)),
                                           (bias, seen[2], error.sum(0), slice(None))):
                past[where] += s * s
                values[where] -= step * s / np.sqrt(past[where])
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def sample_labelled(documents: DataFrame, labels: DataFrame, toxic: int = TOXIC_SAMPLE,
                    clean: int = CLEAN_SAMPLE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels and weights of a bounded, repeatable sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; a document labelled both ways
    counts as toxic, and one without a 0/1 label is left out. Weights restore
    the classes' shares among all labelled documents.
    """
    labelled = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    held = dict(labelled.groupBy("toxic").count().collect())
    drawn = [labelled.where(F.col("toxic") == label)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for label, most in ((1, toxic), (0, clean))]
    chosen = drawn[0].unionByName(drawn[1])
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text")
            .limit(toxic + clean).toPandas())
    label = rows["toxic"].to_numpy(np.int64)
    drawn_of = {1: min(toxic, held.get(1, 0)), 0: min(clean, held.get(0, 0))}
    weight = np.array([held[x] / drawn_of[x] for x in label])
    return list(rows["text"]), label, (weight / max(weight.mean() if len(weight) else 1, 1e-9)).astype(np.float32)


def is_held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on labelled documents that aren't held out."""
    return fit(*sample_labelled(documents, labels.where(~is_held_out())))


def score_documents(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1; a NULL or empty text gets what the bias alone gives.

    Only the text decides. An existing column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(each_text(texts)), pa.float64())

    return documents.withColumn("toxicity", F.arrow_udf(score, "double")(text))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether training could see its label."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents, read_table(spark, data_dir, "labels"))
    return score_documents(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
