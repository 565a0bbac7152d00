"""Each operator against a plain computation over small made-up tables."""

import gzip
import os
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incidentlens.llm import (
    byte_bpe,
    centres,
    fingerprints,
    mixing,
    near_duplicates,
    nearest_vectors,
    repeated_text,
    sharding,
    token_files,
    toxicity,
    warc,
)
from incidentlens.llm.suffixes import packed_words, suffix_array
from incidentlens.llm.tables import source_key, word_count
from incidentlens.operators.components import components


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_gives_the_tokens_of_merging(documents):
    path = vocabulary(byte_bpe.RANK_FILE)
    bpe = byte_bpe.byte_bpe(byte_bpe.read_ranks(path))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: r for r, t in bpe.tokens.items()})
    for row in byte_bpe.encode_documents(documents, path).collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_byte_bpe_encodes_each_text_once(documents):
    encoded = byte_bpe.encode_documents(documents, vocabulary(byte_bpe.RANK_FILE)).select("token_ids", "decoded")
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    calls = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert len(calls) == 1 and calls[0].count("(text#") == 1


def test_suffixes_come_in_order():
    rng = np.random.default_rng(1)
    for letters in (2, 3, 200):
        text = rng.integers(1, letters + 1, 300).astype(np.uint8)
        data = text.tobytes()
        order = suffix_array(text, packed_words(text, 304), 304)
        assert order.tolist() == sorted(range(300), key=lambda i: data[i:])


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 0])
def test_repeats_are_removed_everywhere(documents, crowd):
    n = repeated_text.LENGTH
    rows = repeated_text.remove_repeats(documents, crowd).collect()
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    for row, text in zip(rows, data, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - n + 1):
            if seen[text[i:i + n]] > 1:
                gone[i:i + n] = True
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row.n_removed, row.n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_token_files_hold_every_document_in_order(spark, documents, scratch_dir):
    path, tokenizer = f"{scratch_dir}/tokens", Tokenizer.from_file(vocabulary(token_files.TOKENIZER_FILE))
    token_files.write_token_files(documents, path, vocabulary(token_files.TOKENIZER_FILE))
    rows = token_files.token_starts(spark.read.parquet(path)).orderBy("start").collect()
    texts = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    ids = [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in texts]
    assert [r.token_ids for r in rows] == ids
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert {r.doc_id for r in token_files.read_documents(spark, path, 2, 3).collect()} == {2, 3}


def test_near_copies_form_groups(documents):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents).collect()}
    assert groups == {i: 0 if i in (1, 2) else i for i in groups}


def test_near_copies_are_found_in_crowded_buckets(spark):
    # Made-up texts: families that share most words, each with an edited copy and an edited copy of that.
    def text(family: int, edits: int) -> str:
        words = [f"common{i}" for i in range(340)] + [f"own{family}x{i}" for i in range(60)]
        return " ".join(f"edit{family}x{i}" if i < edits else w for i, w in enumerate(words))

    rows = [(10 * family + i, text(family, edits)) for family in range(150) for i, edits in enumerate((0, 36, 72))]
    columns, held = {}, np.zeros((len(rows), 40_000), np.float32)
    for row, (_, words) in zip(held, rows, strict=True):
        row[[columns.setdefault(s, len(columns)) for s in zip(*(words.split()[k:] for k in range(5)), strict=False)]] = 1
    shared, sizes = held @ held.T, held.sum(1)
    alike = shared >= 0.8 * (sizes[:, None] + sizes - shared)
    least = np.arange(len(rows))
    for _ in range(3):
        least = np.array([least[a].min() for a in alike])
    right = {i: rows[at][0] for (i, _), at in zip(rows, least, strict=True)}
    assert len(set(right.values())) == 150
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()} == right


def test_only_texts_of_candidates_are_moved(spark):
    table = spark.range(100).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = centres.texts_of(spark.createDataFrame([(3,), (7,), (3,)], "node long"), table)
        assert {r.text for r in found.collect()} == {"text 3", "text 7"}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_components_of_a_path_and_a_star(spark):
    links = [(i + 1, i) for i in range(1, 9)] + [(20, i) for i in range(21, 25)] + [(3, 3), (None, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 10)}, **{i: 20 for i in range(21, 25)}}


def test_shards_are_even_and_keep_rows(documents):
    rows = sharding.interleave_into_shards(documents, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == documents.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]


def test_fingerprints_tell_copies_from_others(documents):
    found = {r.doc_id: r.match_id for r in fingerprints.matching_documents(documents).collect()}
    assert found == {1: 0, 2: 0}
    after = fingerprints.with_next(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
                                   .select("doc_id", F.col("doc_id").cast("string").alias("t")), "doc_id", "t", {})
    assert {r.doc_id: r.next_t for r in after.collect()} == {i: str((i + 1) % 11) for i in range(11)}


def test_archives_return_every_page(spark, scratch_dir):
    # Made-up pages: three equal large ones, odd URLs, an empty page and none.
    pages = [(1, "http://a/?q=1 2", "x" * 1500), (2, "http://b/\r\nX: é", "x" * 1500), (3, None, "x" * 1500),
             (4, "c", "é"), (5, "d", None), (None, "e", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.read_records(warc.write_archives(table, f"{scratch_dir}/warc")).collect()
    assert {(r.page_id, r.url, r.payload_bytes) for r in rows} == {
        (i, u, len((h or "").encode())) for i, u, h in pages}
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {1: 3, 2: 3}


def test_archives_hold_records_as_gzip_members(spark, scratch_dir):
    # Made-up pages; the folder's name has characters that a URI escapes.
    pages = [(i, f"http://a/{i}", f"<p>page {i}</p>" * 400) for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, f"{scratch_dir}/a b", archive_bytes=50_000).collect()
    files = {r.file for r in index}
    assert len(index) == 40 and len(files) > 1
    assert sum(r.length for r in index) < sum(len(h) for _, _, h in pages) / 4
    whole = b"".join(gzip.decompress(Path(unquote(urlparse(f).path)).read_bytes()) for f in files)
    assert whole.count(b"WARC/1.1\r\n") == 40 and all(h.encode() in whole for _, _, h in pages)


def test_search_finds_nearly_all_nearest(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [0.0] * 16)],
                                  "id long, vector array<double>")
    found = nearest_vectors.nearest_vectors(table, table.where("id % 50 = 0"), 10).collect()
    right = {(q, i) for q in range(0, 600, 50)
             for i in [x for x in np.argsort(-(vectors @ vectors[q])) if x != q][:10]}
    assert len(found) == len(right)
    assert len({(r.query_id, r.id) for r in found} & right) >= 0.9 * len(right)


def test_search_scores_only_likely_neighbours_and_keeps_ties():
    # Made-up vectors of few values, so that many are equal; ids repeat, too.
    vectors = np.random.default_rng(5).integers(1, 4, size=(400, 5)).astype(float)
    table = pd.DataFrame({"id": np.arange(400) // 2, "vector": list(vectors)})
    longest = float(np.linalg.norm(vectors, axis=1).max())
    found = nearest_vectors._search(7, longest)(table, table[:60])
    tables, expected = nearest_vectors.ProbedTables(vectors, longest), []
    for own, query in zip(table["id"][:60], vectors, strict=False):
        scored = [(-(vectors[i] @ query), table["id"][i]) for i in tables.candidates(query) if table["id"][i] != own]
        expected += [(own, i, -less) for less, i in sorted(scored)[:7]]
    assert list(found.itertuples(index=False, name=None)) == expected
    near = np.array([5.0, 1.0, 3.0, 3.0 - 1e-9, 2.0, 4.0])
    assert nearest_vectors._best(np.arange(1, 6), near, 1e-8, 2).tolist() == [2, 3, 5]


def test_mix_meets_its_targets(documents):
    placed = mixing.place_in_streams(documents.select("doc_id", "source", source_key().alias("of"),
                                                      word_count("text").alias("size")))
    pieces, targets = mixing.mix_sources(placed, block_words=50)
    taken = {r["of"]: r["n"] for r in pieces.groupBy("of").agg(F.sum("words").alias("n")).collect()}
    for row in targets.collect():
        assert abs(taken.get(row["of"], 0) - row.target) <= 1 and row.target <= 2 * row.source_size


def test_classifier_knows_inflected_words():
    # Made-up stems stand for insults.
    texts = [f"plain words number {i} here" + (f" zarkof{'abcdefgh'[i % 8]}" if i % 2 else "") for i in range(200)]
    model = toxicity.fit(texts, np.arange(200) % 2, np.ones(200, np.float32))
    bad, good, empty = model.scores(["plain words here zarkofxx", "plain words here", None])
    assert bad > 0.5 > good and 0 <= empty <= 1


@pytest.mark.parametrize("operator", [
    sharding.interleave_into_shards, near_duplicates.near_duplicates, repeated_text.remove_repeats,
    mixing.mixed_documents, fingerprints.matching_documents])
def test_empty_tables_stay_empty(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_checksum_covers_little_endian_ids():
    import pyarrow as pa

    got = token_files._crc32(pa.array([[1, 2], []], pa.list_(pa.int32())))
    assert got.to_pylist() == [zlib.crc32(b"\1\0\0\0\2\0\0\0"), 0]
