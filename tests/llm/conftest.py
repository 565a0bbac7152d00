"""Small tables that the tests build; all texts are made up."""

import pytest

from incidentlens.llm.tables import let_workers_import

WORDS = "alder birch cedar dune ember fjord grove heath inlet jetty knoll larch marsh notch".split()


def made_up_text(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 31 + i * i * 7 + i // 3) % len(WORDS)] + str((seed * i) % 97) for i in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near-copies, a shared passage, periodic text, odd texts, and a clashing column."""
    let_workers_import(spark)
    shared, base = made_up_text(99, 60), made_up_text(1, 120)
    texts = [base, base, base.replace("alder", "ALDER", 1) + " end", made_up_text(2, 80) + shared,
             shared + made_up_text(3, 80), "ab " * 200, "", None, "é漢😀 \t\n x", "one", made_up_text(5, 9000)]
    rows = [(i, t, f"s{i % 3}" if i != 4 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "two words", "s0", 1)],
                                 "doc_id long, text string, source string, start int")
