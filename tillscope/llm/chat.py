"""Format conversations for training in windows of bounded length."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tokens import word_tokens
from tillscope.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens of a window, and how many of them may repeat earlier turns besides the system turn.
BUDGET = 1024
HISTORY = 256
_CONTROL = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

WINDOW_SCHEMA = (
    "conv_id bigint, window bigint, text string, n_tokens bigint, first_turn bigint, n_repeated bigint, "
    "loss array<struct<start: bigint, end: bigint>>"
)


def escape(text: str) -> str:
    """Control strings get a backslash after their bracket, one more than they had."""
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _ESCAPED.sub(r"<\1", text)


def _role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _plain_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


class Turn(NamedTuple):
    """A formatted turn; ``before`` is the number of tokens of the conversation's earlier turns."""

    text: str
    tokens: int
    before: int
    loss: tuple[int, int] | None


class Conversation:
    """Turns of one conversation on their way into windows; keeps only those of the current window and its history."""

    def __init__(self, key: int, budget: int, history: int):
        self.key, self.budget, self.history = key, budget, history
        self.system: Turn | None = None
        self.past: deque[Turn] = deque()
        self.new: list[Turn] = []
        self.total = self.seen = self.windows = 0

    def add(self, role: str, text: str, count: object) -> Iterator[tuple]:
        head = f"{START}{_role(role)}\n"
        body = escape(text)
        full = head + body + END
        turn = Turn(full, count(full), self.total, (len(head), len(head) + len(body)) if role == "assistant" else None)
        if self.new and turn.before + turn.tokens - self.new[0].before > self._room(self.new[0]):
            yield self.window()
        self.new.append(turn)
        self.total += turn.tokens

    def _room(self, first: Turn) -> int:
        """Tokens left for new turns once the system turn and the history before ``first`` are in."""
        return self.budget - (self.system.tokens if self.system else 0) - (first.before - self.past[0].before if self.past else 0)

    def window(self) -> tuple:
        """The current window; its turns become the next one's history."""
        repeated = [*([self.system] if self.system else []), *self.past]
        at, text, loss = 0, [], []
        for k, turn in enumerate([*repeated, *self.new]):
            text.append(turn.text)
            if turn.loss and k >= len(repeated):
                loss.append({"start": at + turn.loss[0], "end": at + turn.loss[1]})
            at += len(turn.text)
        tokens = sum(t.tokens for t in [*repeated, *self.new])
        row = (self.key, self.windows, "".join(text), tokens, self.seen, len(repeated), loss)
        if not self.seen and self.new[0].text.startswith(f"{START}system\n"):
            self.system = self.new.pop(0)
            self.seen = 1
        self.seen += len(self.new)
        self.windows += 1
        self.past.extend(self.new)
        self.new = []
        while self.past and self.total - self.past[0].before > self.history:
            self.past.popleft()
        return row


def format_windows(conversations: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as rows of ``WINDOW_SCHEMA``, in order.

    Turns are taken in the order of ``turn`` (then role and text, nulls first);
    running sums of their tokens say how many fit into a window of ``budget``
    tokens. Every window starts with the conversation's opening system turn and
    up to ``history`` tokens of whole turns repeated from before; ``loss`` marks
    the assistant's texts among the new turns only, so each is learned once. A
    turn is never cut: one longer than the room has a window to itself beyond the
    budget. Null roles and texts count as empty; a null conv_id is one conversation.

    A task reads its conversations turn by turn and keeps one window in memory.
    """
    ship_package(conversations.sparkSession)
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer).encode
        count = lambda text: len(encode(text)) // 4
        current = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if current is None or current.key != row["conv_id"]:
                    rows += [current.window()] if current else []
                    current = Conversation(row["conv_id"], budget, history)
                rows += current.add(row["role"] or "", row["text"] or "", count)
            yield _batch(rows)
        if current:
            yield _batch([current.window()])

    return ordered.select("conv_id", "role", "text").mapInArrow(run, WINDOW_SCHEMA)


_WINDOW_TYPES = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("first_turn", pa.int64()),
    ("n_repeated", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_WINDOW_TYPES.names, row)) for row in rows], schema=_WINDOW_TYPES)


def new_turns(text: str, n_repeated: int) -> list[tuple[str, str]]:
    """Role and text of the turns that a window adds, read back from its formatted text."""
    return [(_plain_role(role), unescape(body)) for role, body in _TURN.findall(text)[n_repeated:]]


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation as the formatted windows hold it; ``windows`` as ``format_windows`` returns them."""
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        state = None

        def result() -> dict:
            key, turns, all_, chars, loss, size = state
            return dict(zip(names, (key, turns, all_.hexdigest(), chars, loss.hexdigest(), size)))

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if state is None or row["window"] == 0:
                    rows += [result()] if state else []
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in new_turns(row["text"], row["n_repeated"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    learned = unescape(row["text"][span["start"] : span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(row["text"])
            yield pa.RecordBatch.from_pylist(rows, schema=_digest_types(names))
        if state:
            yield pa.RecordBatch.from_pylist([result()], schema=_digest_types(names))

    return windows.mapInArrow(run, schema)


def _digest_types(names: list[str]) -> pa.Schema:
    return pa.schema([(x, pa.string() if x.endswith("sha256") else pa.int64()) for x in names])
