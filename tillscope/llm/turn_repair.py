"""Repair the turn structure of conversations by the cheapest edits.

A well-formed conversation has an opening system turn or none, and then user
and assistant turns in pairs. What a repair costs depends only on the roles and
faults of the turns, one letter each. These signatures are read from their end,
where they share suffixes across all conversations: each distinct suffix is one
node of an automaton and is solved once, for every state of the grammar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.stored import stored
from tillscope.session import ship_package

#: Costs of edits, and of leaving a turn that breaks off.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Last letters of a signature by which equal suffixes are brought together.
ENDING = 64
HEAD_CHARS = 32
_SPACES = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}
_ORDERLY = {"su", "ua", "au"}

# States of the grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that has to follow in each state, and the state after a role. A system turn is only allowed at the start.
_NEXT = "uuau"
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, signature string"
)


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "string": pa.string()}[kind]


def _batches(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [part.split() for part in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, _arrow_type(kind)) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


class _Structure:
    """What a conversation's turns, read in order, add up to."""

    def __init__(self, key: int | None):
        self.key = key
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before: str | None = None
        self.letters = bytearray()

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if self.before is not None and self.before + initial not in _ORDERLY:
            self.illegal += 1
        self.before = initial
        if fault:
            self.faults[fault] += 1
        letter = "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        self.letters += letter.encode()

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.key, gaps, *self.faults.values(), self.illegal, self.letters.decode()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of ``REPORT_SCHEMA`` for each conversation, from its turns in order."""
    now = None
    for batch in batches:
        rows = []
        for key, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or key != now.key:
                rows += [now.row()] if now else []
                now = _Structure(key)
            now.add(*turn)
        yield _batches(rows, REPORT_SCHEMA)
    if now:
        yield _batches([now.row()], REPORT_SCHEMA)


def _leaving(letter: str, after: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Cheapest ``(cost, first edit)`` in every state before a turn, given those after it.

    In a state, each edit leads to one state only, so edits of equal cost are
    told apart by their first letter, and the least letter gives the least audit.
    """
    costs = []
    for state in range(4):
        options = [(after[state][0] + DELETE, "D")]
        role = letter.lower()
        if role != "x":
            extra = 0 if letter == role else TRUNCATED
            if role == _NEXT[state] or (role == "s" and state == _START):
                options.append((after[_AFTER[role]][0] + extra, "K"))
            options.append((after[_AFTER[_NEXT[state]]][0] + extra + REROLE, "R"))
        costs.append(min(options))
    return _with_inserts(costs)


def _with_inserts(costs: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The same once turns may also be inserted; two in a row lead from user or assistant back to where they began."""
    out = list(costs)
    for state in (_USER, _ASSISTANT):
        out[state] = min(costs[state], (costs[_AFTER[_NEXT[state]]][0] + INSERT, "I"))
    for state in (_START, _SYSTEM):
        out[state] = min(costs[state], (out[_USER][0] + INSERT, "I"))
    return out


class SuffixAutomaton:
    """Nodes of the suffixes of one signature; those that the next one shares are kept.

    Signatures should come sorted by their reversed letters, so that equal
    suffixes are neighbours and each is solved once. Memory grows with the longest signature only.
    """

    def __init__(self) -> None:
        never = 1 << 60
        self.nodes = [_with_inserts([(0, ""), (never, ""), (never, ""), (0, "")])]
        self.reversed = ""

    def solve(self, signature: str) -> tuple[int, str]:
        """The cost of the cheapest repair, and its edits: K(eep), R(erole), D(elete), I(nsert)."""
        letters = signature[::-1]
        shared, most = 0, min(len(letters), len(self.reversed))
        while shared < most and letters[shared] == self.reversed[shared]:
            shared += 1
        del self.nodes[shared + 1 :]
        for letter in letters[shared:]:
            self.nodes.append(_leaving(letter, self.nodes[-1]))
        self.reversed = letters
        return self.nodes[-1][_START][0], self._edits()

    def _edits(self) -> str:
        state, at, edits = _START, len(self.reversed), []
        while edit := self.nodes[at][state][1]:
            edits.append(edit)
            if edit in "RI":
                state = _AFTER[_NEXT[state]]
            elif edit == "K":
                state = _AFTER[self.reversed[at - 1].lower()]
            at -= edit != "I"
        return "".join(edits)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = SuffixAutomaton()
    for batch in batches:
        rows = [(signature, *automaton.solve(signature)) for signature in batch.column(0).to_pylist()]
        yield _batches(rows, "signature string, cost bigint, audit string")


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[str]]:
    """The turns with the columns that fix their order within a conversation.

    Turns of equal number are ordered by role, then the opening of the text, then hashes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text).select(
        "*", F.substring("text", 1, HEAD_CHARS).alias("head"), F.xxhash64("role", "text").alias("d1"), F.xxhash64("text", "role").alias("d2")
    )
    return rows, ["turn", "role", "head", "d1", "d2"]


def inspect_turns(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation; ``turns`` has ``conv_id, turn, role, text``.

    Columns: ``conv_id``; ``gaps``, how many turn numbers are missing between
    the first and the last; how many turns are ``blank``, ``duplicate`` (role and
    text seen before) or ``truncated`` (no final ``.``, ``!`` or ``?``), each
    turn counted for its first fault; ``illegal``, neighbours whose roles cannot
    follow each other; ``cost`` and ``audit``, the edits in order, of the
    cheapest repair, the least in alphabetical order among equals.

    Null roles and texts count as empty, null turn numbers come first, and a null
    conv_id is one conversation. Only hashes and one letter a turn are gathered by conversation.
    """
    ship_package(turns.sparkSession)
    rows, order = _ordered(turns)
    said = F.rtrim("text", F.lit(_SPACES))
    copy = F.row_number().over(Window.partitionBy("conv_id", "d1", "d2").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    light = rows.select(
        "conv_id", *order, F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(said == "", "blank").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    ).repartition("conv_id").withColumn("copy", copy)
    fault = F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    in_order = light.sortWithinPartitions("conv_id", *order, "copy").select("conv_id", "turn", "initial", fault.alias("fault"))
    found = stored(in_order.mapInArrow(_signatures, REPORT_SCHEMA), "turn-signatures")

    distinct = found.select("signature").distinct().withColumn("reversed", F.reverse("signature"))
    # Long signatures of one ending are spread by a hash, so no ending has to fit into one task.
    dealt = distinct.repartitionByRange(F.substring("reversed", 1, ENDING), F.xxhash64("signature")).sortWithinPartitions("reversed")
    solved = stored(dealt.select("signature").mapInArrow(_solve, "signature string, cost bigint, audit string"), "turn-repairs")
    return found.join(solved, "signature").drop("signature")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns of each conversation; its edits come first, then its turns in order."""
    schema = "conv_id bigint, place bigint, edit string, role string, text string"
    audit, at, place, state = "", 0, 0, _START

    def inserted(key: int | None) -> Iterator[tuple]:
        nonlocal at, place, state
        while audit[at : at + 1] == "I":
            role = _NEXT[state]
            yield key, place, "I", _ROLES[role], ""
            at, place, state = at + 1, place + 1, _AFTER[role]

    for batch in batches:
        rows = []
        for key, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                audit, at, place, state = edits, 0, 0, _START
                rows += inserted(key)
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                initial = role[0] if edit == "K" else _NEXT[state]
                rows.append((key, place, edit, role if edit == "K" else _ROLES[initial], text))
                place, state = place + 1, _AFTER[initial]
            rows += inserted(key)
        yield _batches(rows, schema)


def repair_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place`` (from 0), ``edit`` (K, R or I), ``role, text``.

    ``report`` is what ``inspect_turns`` found in the same turns. Deleted turns
    are gone, inserted ones have an empty text. Rows of a conversation are in
    order and in one task, which passes them on turn by turn; one without any turn left has no row.
    """
    rows, order = _ordered(turns)
    edits = report.select("conv_id", F.col("audit").alias("edits"))
    both = edits.unionByName(rows, allowMissingColumns=True).withColumn("follows", F.col("edits").isNull())
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", "follows", *order)
    return in_order.select("conv_id", "edits", "role", "text").mapInArrow(_apply, "conv_id bigint, place bigint, edit string, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, key, digest = "conv_id bigint, repaired_sha256 string", None, None
    for batch in batches:
        rows = []
        for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                rows += [(key, digest.hexdigest())] if digest else []
                key, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _batches(rows, schema)
    if digest:
        yield _batches([(key, digest.hexdigest())], schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """``inspect_turns`` with ``repaired_sha256``, a digest of each repaired conversation as lines ``role:text``."""
    report = stored(inspect_turns(turns), "turn-report")
    digests = repair_turns(turns, report).select("conv_id", "place", "role", "text").mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    found = report.alias("r").join(digests.alias("d"), F.col("r.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    return found.select("r.*", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
