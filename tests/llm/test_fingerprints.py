"""Matches by fingerprint against all pairs, over made-up texts."""

from incidentlens.llm import fingerprints


def test_copies_match_beside_unrelated_documents_of_lower_id(spark):
    common = " ".join(f"common{i}" for i in range(300))
    texts = [common + "".join(f" own{i // 2}x{j}" for j in range(60)) + " end" * (i % 2) for i in range(120)]
    sets = [set(zip(*(t.split()[k:] for k in range(5)), strict=False)) for t in texts]
    right = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)}
    assert len(right) == 60
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.match_id) for r in fingerprints.matching_documents(table).collect()} == right
