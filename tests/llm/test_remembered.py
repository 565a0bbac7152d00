"""What workers keep in memory."""

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from incidentlens.llm import byte_bpe, remembered, toxicity
from incidentlens.llm.remembered import Remembered, each_text
from incidentlens.llm.tables import let_workers_import


def test_words_that_come_once_are_not_kept():
    bpe = byte_bpe.ByteBPE({bytes([i]): i for i in range(256)})
    model = toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS, np.float32), 0.0)
    # Made-up words.
    text = " ".join(f"w{'abcdefghij'[i % 10]}{i:x}q" for i in range(20_000)) + " often" * 50
    bpe.encode(text)
    model.scores([text])
    assert " often" in bpe.words and len(bpe.words) < 2_000
    assert len(toxicity._word_scores(model.gram_scores.tobytes())) < 2_000


def test_memory_is_bounded_and_values_stay_right():
    squares = Remembered(lambda x: x * x, 10)
    assert [squares[i % 40] for i in range(400)] == [(i % 40) ** 2 for i in range(400)]
    assert 0 < len(squares) <= 10


def test_each_text_comes_once_and_in_order():
    texts = [None if i % 7 == 0 else str(i) for i in range(1001)]
    assert list(each_text(pa.array(texts))) == texts
    assert list(each_text(pa.array([], pa.string()))) == []


def test_workers_forget_what_later_tasks_have_no_use_for(monkeypatch):
    task = type("Task", (), {"taskAttemptId": lambda self: self.number})()
    monkeypatch.setattr(remembered.TaskContext, "get", lambda: task)
    made = []
    one, other = (remembered.kept_in_worker(lambda key, name=name: made.append(name) or [key]) for name in "ab")
    for task.number in range(3):
        assert (one(5), other(6)) == ([5], [6])
    assert made == ["a", "b"]
    for task.number in range(3, 5):
        remembered.let_go_of_idle()
    assert not remembered._now and not remembered._before
    assert one(5) == [5] and made == ["a", "b", "a"]


def test_workers_get_long_texts_a_few_at_a_time(spark):
    let_workers_import(spark)
    size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts)), "long")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"), "id")
    # Random numbers keep the text from being folded into a constant.
    texts = texts.withColumn("text", F.concat("text", F.rand(1).cast("string")))
    assert texts.select(size("text").alias("n")).agg(F.max("n")).first()[0] < 10 << 20
