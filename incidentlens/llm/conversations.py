"""Repair of conversations whose turns were lost, cut short, repeated or given to the wrong side.

A conversation should start with at most one system turn, then alternate
between user and assistant and end with the assistant. The cheapest edits that
make it so follow from the costs of finishing it from each point on. These
costs, taken relative to the least, form a few dozen vectors only, so how a
block of turns changes them is worked out once for every possible block.
Conversations are then gone through backward, a block at a time, by looking
up. Going forward again, each block is taken apart into its turns to choose
among edits of equal cost.

Only a letter for each turn is held of a conversation, as the record of its
edits has; its texts stream past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from incidentlens.llm.tables import let_workers_import

WHITE_SPACE = " \t\n\v\f\r"
# What edits cost. A turn that stays although it is cut short costs extra.
DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3
# Faults of a turn, the first that applies.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What may come next after nothing yet, a system, a user and an assistant turn; and where it leads.
ALTERNATING = [("u", 2), ("u", 2), ("a", 3), ("u", 2)]
AT_END = (0, 2 * INSERT, INSERT, 0)
BLOCK = 3
# Stands for a NULL turn number.
UNKNOWN = -1 << 63
# Turns as edits see them: whether they must go or are cut short, and their side.
SYMBOLS = [("gone", "")] + [(state, side) for state in ("sound", "cut") for side in ("s", "u", "a", "")]


def _options(symbol: int, state: int) -> Iterator[tuple[str, int, int, str]]:
    """Edits of a turn by letter: their cost, the state they lead to, and the side that the turn is on then."""
    kind, side = SYMBOLS[symbol]
    yield "D", DELETE, state, "-"
    if kind != "gone":
        extra = CUT_SHORT if kind == "cut" else 0
        following, to = ALTERNATING[state]
        if side == "s" and state == 0:
            yield "K", extra, 1, side
        elif side == following:
            yield "K", extra, to, side
        yield "R", REROLE + extra, to, following


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from each state, with one more turn ahead of those that ``after`` covers."""
    costs = [min(cost + after[to] for _, cost, to, _ in _options(symbol, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[ALTERNATING[state][1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """Which vector of relative costs follows from which, for each turn and each block of turns."""

    def __init__(self):
        self.vectors = [AT_END]
        number, steps = {AT_END: 0}, []
        for vector in self.vectors:
            for symbol in range(len(SYMBOLS)):
                costs = _before(symbol, vector)
                least = min(costs)
                relative = tuple(c - least for c in costs)
                if relative not in number:
                    number[relative] = len(self.vectors)
                    self.vectors.append(relative)
                steps.append((number[relative], least))
        self.step = np.array(steps).reshape(len(self.vectors), len(SYMBOLS), 2).tolist()
        self.block = [self._through(vector) for vector in range(len(self.vectors))]
        self.known_edits = {}

    def _through(self, vector: int) -> dict[bytes, tuple[int, int]]:
        found = {}
        for block in product(range(len(SYMBOLS)), repeat=BLOCK):
            at, cost = vector, 0
            for symbol in reversed(block):
                at, more = self.step[at][symbol]
                cost += more
            found[bytes(block)] = (at, cost)
        return found

    def edits(self, symbol: int, after: int, state: int) -> tuple[str, str, int]:
        """The least letters among the cheapest edits up to this turn, their sides, and the state after it."""
        key = symbol, after, state
        if key not in self.known_edits:
            self.known_edits[key] = self._edits(*key)
        return self.known_edits[key]

    def _edits(self, symbol: int, after: int, state: int) -> tuple[str, str, int]:
        now, more = self.step[after][symbol]
        letters = sides = ""
        while True:
            left = self.vectors[now][state] + more
            choices = [(letter, to, side) for letter, cost, to, side in _options(symbol, state)
                       if cost + self.vectors[after][to] == left]
            following, to = ALTERNATING[state]
            if INSERT + self.vectors[now][to] + more == left:
                choices.append(("I", to, following))
            letter, state, side = min(choices)
            letters, sides = letters + letter, sides + side
            if letter != "I":
                return letters, sides, state


@cache
def _tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(symbols: bytes) -> tuple[int, str, str]:
    """Cost, letters and sides of the cheapest edits of a conversation; of equal ones, the least letters.

    Letters are those of keep, rerole, delete and insert; ``sides`` has the
    initial of each turn's role after its edit, or a dash.
    """
    tables = _tables()
    head = len(symbols) % BLOCK
    starts = [*range(head, len(symbols), BLOCK)]
    vector, cost, after = 0, 0, []
    for start in reversed(starts):
        after.append(vector)
        vector, more = tables.block[vector][symbols[start:start + BLOCK]]
        cost += more
    blocks = [(start, start + BLOCK, end) for start, end in zip(starts, reversed(after), strict=True)]
    if head:
        blocks.insert(0, (0, head, vector))
        for symbol in reversed(symbols[:head]):
            vector, more = tables.step[vector][symbol]
            cost += more
    cost += tables.vectors[vector][0]
    state, letters, sides = 0, [], []
    for start, end, vector in blocks:
        inside = [vector]
        for symbol in symbols[end - 1:start:-1]:
            inside.append(tables.step[inside[-1]][symbol][0])
        for symbol, following in zip(symbols[start:end], reversed(inside), strict=True):
            more_letters, more_sides, state = tables.edits(symbol, following, state)
            letters.append(more_letters)
            sides.append(more_sides)
    while AT_END[state]:
        following, state = ALTERNATING[state]
        letters.append("I")
        sides.append(following)
    return cost, "".join(letters), "".join(sides)


AUDIT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
         "audit string, sides string")
# Codes of a turn: its side's place in this text, and its fault.
SIDES = "sua-"
_SYMBOL_OF = bytes(0 if fault in (BLANK, DUPLICATE) else 1 + side + (4 if fault == TRUNCATED else 0)
                   for side in range(4) for fault in range(4))
_LEGAL = {(SIDES.index(a), SIDES.index(b)) for a, b in ("su", "ua", "au")}
_IS_ILLEGAL = np.array([[(a, b) not in _LEGAL for b in range(4)] for a in range(4)])


def _audited(conversation, codes: np.ndarray, turns: np.ndarray) -> tuple:
    """The record of one conversation from its turns' codes and numbers."""
    faults, sides = np.bincount(codes % 4, minlength=4), codes // 4
    known = turns[turns != UNKNOWN]
    gaps = int(known[-1]) - int(known[0]) - int(np.count_nonzero(known[1:] != known[:-1])) if len(known) else 0
    cost, letters, after = cheapest_edits(codes.astype(np.uint8).tobytes().translate(_SYMBOL_OF + bytes(240)))
    return (conversation, gaps, *(int(faults[f]) for f in (BLANK, DUPLICATE, TRUNCATED)),
            int(_IS_ILLEGAL[sides[:-1], sides[1:]].sum()), cost, letters, after)


def _runs(values: list) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    start = 0
    for i in range(1, len(values) + 1):
        if i == len(values) or values[i] != values[start]:
            yield start, i
            start = i


def _audit(schema: pa.Schema):
    """Records of the conversations in sorted batches of ``conv_id``, ``turn`` and ``code``."""
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, open_parts = None, []

        def close() -> list[tuple]:
            return [_audited(open_id, *map(np.concatenate, zip(*open_parts, strict=True)))] if open_parts else []

        for batch in batches:
            ids, done = batch["conv_id"].to_pylist(), []
            codes = batch["code"].to_numpy()
            turns = batch["turn"].fill_null(UNKNOWN).to_numpy()
            for start, end in _runs(ids):
                if ids[start] != open_id:
                    done += close()
                    open_id, open_parts = ids[start], []
                open_parts.append((codes[start:end], turns[start:end]))
            yield _batch(done, schema)
        yield _batch(close(), schema)

    return audit


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema)


def _described(turns: DataFrame) -> DataFrame:
    """Turns with what orders them and tells them apart; NULL roles and texts are one space."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).select(
        "*", F.left("text", F.lit(64)).alias("opening"), F.unhex(F.md5("text")).alias("digest"))


def _fault() -> Column:
    ending = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    return F.when(ending == "", BLANK).when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def conversation_audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns, for each ``conv_id``, ``gaps`` (turn
    numbers missing in between), how many turns are ``blank``, ``duplicate`` and ``truncated``, the ``illegal``
    pairs of neighbours, ``cost``, ``audit`` (a letter for each edit) and ``sides`` (the role's initial after it).
    """
    let_workers_import(turns.sparkSession)
    side = F.instr(F.lit(SIDES[:3]), F.left("role", F.lit(1)))
    narrow = _described(turns).select(
        "conv_id", "turn", "role", "opening", "digest", _fault().alias("fault"),
        F.when((F.col("role") != "") & (side > 0), side - 1).otherwise(3).alias("side")).repartition("conv_id")
    again = F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn)") > 1
    coded = narrow.withColumn("fault", F.when(again & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))).select(
        "*", (F.col("side") * 4 + F.col("fault")).alias("code"))
    schema = _with_id(turns, AUDIT)
    # Of equal turns, the first is no duplicate.
    return coded.sortWithinPartitions("conv_id", "turn", "role", "opening", "digest", F.col("fault") == DUPLICATE).select(
        "conv_id", "turn", "code").mapInArrow(_audit(to_arrow_schema(schema)), schema)


def _with_id(turns: DataFrame, columns: str) -> T.StructType:
    """A schema with ``conv_id`` as it is and more columns."""
    return T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns)])


def _by_turn(audit: str, sides: str) -> Iterator[list[tuple[str, str]]]:
    """The edits up to each turn; those after the last one go with it."""
    turns, open_edits = [], []
    for edit in zip(audit, sides, strict=True):
        open_edits.append(edit)
        if edit[0] != "I":
            turns.append(open_edits)
            open_edits = []
    if turns:
        turns[-1] += open_edits
    return iter(turns)


def _edited(edits: list[tuple[str, str]], role: str, text: str) -> Iterator[tuple[str, str]]:
    """Roles and texts that come of a turn and what is inserted around it."""
    for letter, side in edits:
        if letter == "I":
            yield ROLES[side], ""
        elif letter != "D":
            yield (role if letter == "K" else ROLES[side]), text


def _streamed(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's record, followed by its turns in order."""
    return (_described(turns).unionByName(audits, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "opening", "digest")
            .drop("turn", "opening", "digest"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits of ``conversation_audit``: ``conv_id``, ``turn`` (from 0), ``role``, ``text``."""
    schema = _with_id(turns, "turn bigint, role string, text string")
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, place = iter(()), 0
        for batch in batches:
            done = []
            columns = (batch[c].to_pylist() for c in ("conv_id", "audit", "sides", "role", "text"))
            for conversation, audit, sides, role, text in zip(*columns, strict=True):
                if audit is not None:
                    edits, place = _by_turn(audit, sides), 0
                    continue
                for turn in _edited(next(edits), role, text):
                    done.append((conversation, place, *turn))
                    place += 1
            yield _batch(done, arrow)

    return _streamed(turns, audits).mapInArrow(repair, schema)


def with_repaired_digest(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with ``repaired_sha256``, that of the repaired ``role:text`` lines.

    A digest needs its text in order, so a conversation is read by one task; it is never held whole.
    """
    schema = _with_id(turns, f"{AUDIT}, repaired_sha256 string")
    arrow, names = to_arrow_schema(schema), schema.names[:-1]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, edits, text_so_far, begun = None, iter(()), hashlib.sha256(), False
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    if record:
                        done.append((*record, text_so_far.hexdigest()))
                    record, edits = [row[name] for name in names], _by_turn(row["audit"], row["sides"])
                    text_so_far, begun = hashlib.sha256(), False
                    continue
                for role, text in _edited(next(edits), row["role"], row["text"]):
                    text_so_far.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                    begun = True
            yield _batch(done, arrow)
        yield _batch([(*record, text_so_far.hexdigest())] if record else [], arrow)

    return _streamed(turns, audits).mapInArrow(digest, schema)
