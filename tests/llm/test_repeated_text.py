"""How the work of removing repeats grows with copies, over made-up texts."""

import random
import tracemalloc

from incidentlens.llm import repeated_text
from incidentlens.llm.shingles import shingle_set
from incidentlens.llm.tables import let_workers_import


def joined_rows(plan) -> int:
    """The most rows that a join in an executed plan gave."""
    kind, rows = plan.getClass().getSimpleName(), 0
    if kind == "AdaptiveSparkPlanExec":
        return joined_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return joined_rows(plan.plan())
    if "Join" in kind:
        rows = plan.metrics().apply("numOutputRows").value()
    children = plan.children()
    return max([rows, *(joined_rows(children.apply(i)) for i in range(children.size()))])


def test_copies_of_a_text_are_gathered_once(spark):
    let_workers_import(spark)
    text, most = " ".join(f"word{i}" for i in range(400)), []
    for copies in (2, 50):
        runs = repeated_text.find_repeats(spark.createDataFrame([(1, text)] * copies, "row long, text string"))
        assert [r.row for r in runs.collect()] == [1]
        most.append(joined_rows(runs._jdf.queryExecution().executedPlan()))
    assert most[0] == most[1] > 0


def test_texts_that_hold_null_bytes_match_only_themselves(spark):
    """Made-up texts whose ends could match what lies between texts."""
    texts = ["\0" * 199 + "a", "b" + "\0" * 198 + "c", "a" * 20 + "\0" * 179, "d" * 270 + "\0" * 5, "\0" * 120 + "e" * 150]
    expected = repeats_of([t.encode() for t in texts])
    rows = repeated_text.remove_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in rows} == dict(enumerate(expected))


def repeats_of(texts: list[bytes]) -> list[int]:
    """Bytes of each text under a 200-byte string that also starts elsewhere, by looking at every string."""
    starts: dict[bytes, list[tuple[int, int]]] = {}
    for number, text in enumerate(texts):
        for at in range(len(text) - 199):
            starts.setdefault(text[at:at + 200], []).append((number, at))
    gone = [set() for _ in texts]
    for places in starts.values():
        for number, at in places if len(places) > 1 else []:
            gone[number].update(range(at, at + 200))
    return [len(g) for g in gone]


def test_runs_in_a_block_stay_within_their_texts():
    texts = [b"x" * 100 + b"\0" * 120, b"\0" * 100 + b"y" * 150, b"\0" * 99 + b"z" * 101, b"x" * 130 + b"\0" * 90]
    found = repeated_text.repeated_runs(texts)
    expected = repeats_of(texts)
    assert [sum(r["n"] for r in runs) > 0 for runs in found] == [n > 0 for n in expected]


def measured(work) -> tuple[int, int]:
    """Bytes that the work leaves behind, and the most that it takes."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_a_task_needs_little_more_memory_than_its_block():
    draw = random.Random(6)
    texts = [bytes(draw.choices(b"aeinorst ", k=400)) for _ in range(1500)]
    _, most = measured(lambda: repeated_text.repeated_runs(texts))
    assert most < 45 * sum(map(len, texts))


def test_shingles_leave_no_words_in_memory():
    left, _ = measured(lambda: [shingle_set(" ".join(f"made{i}up{j}" for j in range(100)), 3) for i in range(300)])
    assert left < 100_000
