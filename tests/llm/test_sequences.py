"""Packing, spelling variants and conversation repair against plain computations on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incidentlens.llm import conversations, spelling
from incidentlens.llm.packing import packed, packing_plan, token_pieces
from incidentlens.llm.token_files import TOKENIZER_FILE, PieceIds

# -- packing --------------------------------------------------------------------


@pytest.mark.parametrize("lengths", [[], [2048] * 5, [50] * 1000, range(1, 2049), [1500, 548, 1000, 500, 300, 248, 2047, 1]])
def test_plans_place_every_piece_and_waste_little(lengths):
    counts = np.bincount(np.array(lengths, np.int64), minlength=2049)
    plan = packing_plan(counts)
    placed = Counter()
    for together, times in plan:
        assert sum(together) <= 2048
        placed.update({length: many * times for length, many in Counter(together).items()})
    assert placed == Counter(lengths)
    assert sum(times for _, times in plan) <= math.ceil(sum(lengths) / 2048 * 1.025)


def test_packed_pieces_fill_sequences_and_hold_the_tokens(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(documents, path, capacity=64, with_ids=True).withColumn("offset", F.lit("clash")).checkpoint()
    rows = packed(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for row in documents.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        expected.update((row.doc_id, at // 64, at, tuple(ids[at:at + 64])) for at in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.token_ids)) for r in rows) == expected
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) and r.length == len(r.token_ids) for r in rows)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) <= math.ceil(sum(r.length for r in rows) / 64) + 1
    assert packed(pieces.where("false"), 64).count() == 0


def test_ids_of_any_script_equal_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    known, draw = PieceIds(tokenizer), random.Random(2)
    letters = "aB1İıßéΣς漢ก́̇ǅ²½ \t\n,.!;:~'’-_()…"
    texts = ["BİLGİ, VE", *("".join(draw.choices(letters, k=draw.randrange(1, 9))) for _ in range(20_000))]
    for text, plain in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(known.encode(text), np.int32).tolist() == plain.ids, text


def test_words_of_plain_letters_need_only_the_model():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    known, draw = PieceIds(tokenizer), random.Random(4)
    letters = [c for c in map(chr, range(0x100)) if c.isalpha()]
    texts = [" ".join("".join(draw.choices(some, k=draw.randrange(1, 12))) for _ in range(9)) + "."
             for some in (letters, "aeinorstTHE", "äöüßÄÖÜéeinst") for _ in range(1000)]
    plain = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    # Whole texts are no longer needed: only what holds other characters goes through all steps.
    asked = []
    known.tokenizer = type("Steps", (), {"encode": lambda _, piece, **options: asked.append(piece) or tokenizer.encode(piece, **options)})()
    assert [np.frombuffer(known.encode(text), np.int32).tolist() for text in texts] == plain
    assert all(not piece.isalpha() or set(piece) & {"ª", "º"} for piece in asked)


def test_texts_encoded_together_have_the_tokenizers_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    known, draw = PieceIds(tokenizer), random.Random(6)
    # Made-up strings; the normal form of the letter before the first full stop ends in a mark.
    letters = "aB1İıßéΣς漢\u0958\u0307\u0331H² \t\n\v\x1c\x85\u2003,.!;:~'’-_()…<|>="
    texts = ["\u0958. x", None, "", *("".join(draw.choices(letters, k=draw.randrange(0, 12))) for _ in range(20_000))]
    plain = [[*e.ids, 7] for e in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert known.encode_all(pa.array(texts), 7).to_pylist() == plain
    assert known.encode_all(pa.array(texts, pa.large_string()).slice(1, 50), 7).to_pylist() == plain[1:51]
    assert known.encode_all(pa.array([], pa.string()), 7).to_pylist() == []
    assert np.frombuffer(known.encode(texts[0]), np.int32).tolist() == plain[0][:-1]


def test_a_word_is_worked_out_once_for_all_texts_and_marks():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    known = PieceIds(tokenizer)
    texts = ["Heath grove, heath! größe", "GROVE; heath... größe?"] * 50
    plain = [[*e.ids, 2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    # Words of letters are worked out together, not one by one.
    known.model = None
    assert known.encode_all(pa.array(texts), 2).to_pylist() == plain
    assert {word for word in known if word.isalpha()} == {"heath", "grove", "größe"}


# -- spelling variants ------------------------------------------------------------

def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("half_words", [20_000, 3])
def test_variants_are_those_of_every_pair_of_words(spark, monkeypatch, half_words):
    monkeypatch.setattr(spelling, "HALF_WORDS", half_words)
    monkeypatch.setattr(spelling, "GROUP_WORDS", 100)
    draw = random.Random(8)
    vocabulary = {"".join(draw.choices("abé", k=draw.randrange(1, 7))): draw.choice([1, 2, 3, 40, 500]) for _ in range(250)}
    vocabulary |= {"aaaaaaaa": 3, "aaaaaaa": 40, "b" * 3000: 2, "b" * 1500 + "a" + "b" * 1499: 30}
    words = spark.createDataFrame([*vocabulary.items(), (None, 5)], "word string, many int").selectExpr(
        "word", "explode(sequence(1, many)) AS at")
    held = {w: n for w, n in vocabulary.items() if len(w) >= 4 and n >= 2}
    near = {w: [x for x in held if abs(len(w) - len(x)) <= 1 and one_apart(w, x)] for w in held}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-held[x], x), default=None)
        if best and held[best] >= 10 * held[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    found = spelling.spelling_variants(words, min_length=4).collect()
    assert {tuple(r) for r in found} == {
        (w, forms.get(w), root(w), n, len(near[w]), held.get(forms.get(w))) for w, n in held.items()}
    assert len(found) == len(held) and len({root(w) for w in forms}) < len(forms)


def test_words_of_texts(spark, documents):
    odd = spark.createDataFrame([(1, "Straße3ÉCOLEs x-rayed"), (2, None), (3, "")], "doc_id int, text string")
    assert [r.word for r in spelling.word_runs(odd, 5).collect()] == ["straße", "École".replace("cole", "coles"), "rayed"]
    assert spelling.spelling_variants(spelling.word_runs(documents.where("false"))).count() == 0


# -- conversations --------------------------------------------------------------

FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(symbols: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and letters by trying every edit; a symbol is a turn's kind and side."""
    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        following = FOLLOWING[last]
        if inserted < 3:
            options.append((3, "I", i, following, inserted + 1))
        if i < len(symbols):
            kind, side = symbols[i]
            options.append((4, "D", i + 1, last, 0))
            if kind != "gone":
                extra = 3 * (kind == "cut")
                options.append((3 + extra, "R", i + 1, following, 0))
                if side == following or (side == "s" and not last):
                    options.append((extra, "K", i + 1, side, 0))
        found = []
        for cost, letter, *to in options:
            more, letters = rest(*to) if to else (0, "")
            found.append((cost + more, letter + letters))
        return min(found, default=(10 ** 9, ""))

    return rest(0, "", 0)


def test_edits_are_the_cheapest_with_the_least_letters():
    draw = random.Random(6)
    for _ in range(1500):
        symbols = draw.choices(range(len(conversations.SYMBOLS)), k=draw.randrange(12))
        cost, letters, _ = conversations.cheapest_edits(bytes(symbols))
        assert (cost, letters) == cheapest([conversations.SYMBOLS[s] for s in symbols])


# Made-up turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "Two, and"), (2, 5, "assistant", " \t\n"),
    (3, None, None, None), (3, None, "user", "Why?"), (None, 1, "assistant", "Lost."), (4, 7, "assistant", ""),
]


def test_conversations_are_audited_and_repaired(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("audit", F.lit("clash"))
    audits = conversations.conversation_audit(turns)
    found = {r.conv_id: r for r in audits.collect()}
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(found[2])[1:8] == (3, 1, 1, 1, 2, 14, "KDRD")
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 1, 7, "DKI")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert tuple(found[4])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    repaired = {}
    for row in sorted(conversations.repaired_turns(turns, audits).collect(), key=lambda r: r.turn):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert repaired == {
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")],
        2: [("user", "One."), ("assistant", "Two, and")],
        3: [("user", "Why?"), ("assistant", "")], None: [("user", ""), ("assistant", "Lost.")]}
    for row in conversations.with_repaired_digest(turns, audits).collect():
        text = "\n".join(f"{role}:{text}" for role, text in repaired.get(row.conv_id, []))
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert conversations.conversation_audit(turns.where("false")).count() == 0
