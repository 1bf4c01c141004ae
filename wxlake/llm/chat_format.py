"""Conversations written as training text that can be read back exactly.

Each turn becomes

    <turn> assistant
    What it said.
    </turn>

A text may hold such marks itself.  Every turn is therefore read again by the same parser that a
reader would use, and where the result differs from the source, the marks inside it are escaped with
a backslash until it is identical.  Other texts, backslashes included, stay as they are.

A conversation is the concatenation of its turns' pieces.  A piece that the parser reads as exactly
its own turn leaves it where it began, so what holds for each piece holds for the conversation, and
none needs to be held in memory as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "<turn> ", "</turn>"
MARK = re.compile(r"\\*(?:<turn> |</turn>)")
LEARNT = ("assistant",)

PIECES = "role string, formatted string, loss_start int, loss_end int"


def escaped(text: str) -> str:
    """One more backslash before every mark, whether or not it has some."""
    return MARK.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return MARK.sub(lambda m: m[0].removeprefix("\\"), text)


def escaped_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def read_turns(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) pairs of a formatted text, or None if it doesn't follow the grammar.

    A turn is ``<turn> ``, a role up to the end of the line, a text without a bare mark, and
    ``</turn>`` on a line of its own.
    """
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        if line < 0 or not formatted.startswith(OPEN, at):
            return None
        mark = next((m for m in MARK.finditer(formatted, line + 1) if m[0][0] != "\\"), None)
        if mark is None or mark[0] != CLOSE or mark.start() < line + 2 or not (
                formatted[mark.start() - 1] == "\n" == formatted[mark.end():mark.end() + 1]):
            return None
        turns.append((unescaped_role(formatted[at + len(OPEN):line]), unescaped(formatted[line + 1:mark.start() - 1])))
        at = mark.end() + 1
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The piece for a turn, and where its text starts and ends in it."""
    for header, body in ((role, text), (role, escaped(text)), (escaped_role(role), escaped(text))):
        start = len(OPEN) + len(header) + 1
        piece = f"{OPEN}{header}\n{body}\n{CLOSE}\n"
        if read_turns(piece) == [(role, text)]:
            return piece, start, start + len(body)
    raise ValueError(f"turn can't be read back: {role!r}, {text[:200]!r}")


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 learnt: tuple[str, ...] = LEARNT) -> DataFrame:
    """One piece of training text per turn; those of a conversation follow each other in order.

    ``loss_start`` and ``loss_end`` bound, in code points of the piece, the text that a model should
    learn to write: that of the roles ``learnt``, and nothing of other turns.  NULL roles and
    texts count as empty.  Turns without a number come first, those with the same number are
    ordered by role and text, and repeated rows are separate turns.  Other columns are dropped.
    """
    order = ["conversation", "turn", "role", "text"]
    rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
                        *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    schema = T.StructType([T.StructField(conversation, rows.schema["conversation"].dataType)] + T.StructType.fromDDL(PIECES).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch.column(1).to_pylist()
            made = [format_turn(r, t.as_py()) for r, t in zip(roles, batch.column(2))]
            ends = [(start, end) if r in learnt else (0, 0) for r, (_, start, end) in zip(roles, made)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([m[0] for m in made], pa.string()),
                 pa.array([s for s, _ in ends], pa.int32()), pa.array([e for _, e in ends], pa.int32())], names=schema.names)

    ordered = rows.repartition("conversation").sortWithinPartitions(*order)
    return ordered.select("conversation", "role", "text").mapInArrow(run, schema)


class _Digest:
    """What was read back from one conversation so far."""

    def __init__(self) -> None:
        self.turns = self.learnt_chars = self.chars = 0
        self.text, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, start: int, end: int) -> None:
        for role, text in read_turns(piece):
            self.turns += 1
            self.text.update(f"{role}\n{text}\n".encode())
        learnt = unescaped(piece[start:end])
        self.learnt.update(learnt.encode())
        self.learnt_chars += len(learnt)
        self.chars += len(piece)

    def values(self) -> tuple:
        return self.turns, self.text.hexdigest(), self.learnt_chars, self.learnt.hexdigest(), self.chars


def read_back(pieces: DataFrame) -> DataFrame:
    """One row per conversation of ``format_turns``, from its formatted text alone.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn, ``loss_sha256`` the text
    to be learnt; both without escapes.  Pieces are read one after another as ``format_turns`` left
    them, so pass its result itself: the files of a stored copy may part a conversation.
    """
    key = pieces.columns[0]
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = T.StructType([pieces.schema[key]] + T.StructType.fromDDL(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = kind = None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conversation, piece, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, *digest.values()))
                    current, digest = conversation, _Digest()
                digest.add(piece, start, end)
            if done:
                yield made(done, kind)
        if digest is not None:
            yield made([(current, *digest.values())], kind)

    def made(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)

    return pieces.select(F.col(f"`{key}`"), "formatted", "loss_start", "loss_end").mapInArrow(run, schema)
