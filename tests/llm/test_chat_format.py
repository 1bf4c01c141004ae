"""Formatted conversations read back exactly.  All turns are made up for these tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from wxlake.llm import chat_format as C

PARTS = st.lists(st.sampled_from(["\\", "<turn> ", "</turn>", "\n", "a", " ", "n", "</tu", "é", "\r"]), max_size=9).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(PARTS, PARTS), max_size=4))
def test_any_turns_come_back(turns):
    pieces = [C.format_turn(role, text) for role, text in turns]
    assert C.read_turns("".join(p for p, _, _ in pieces)) == turns
    assert [C.unescaped(p[start:end]) for p, start, end in pieces] == [text for _, text in turns]


def test_only_conflicts_are_escaped():
    assert C.format_turn("user", "a \\ b\n### c")[0] == "<turn> user\na \\ b\n### c\n</turn>\n"
    assert C.format_turn("user", "see </turn>")[0] == "<turn> user\nsee \\</turn>\n</turn>\n"
    assert C.format_turn("user", "see \\</turn>")[0] == "<turn> user\nsee \\\\</turn>\n</turn>\n"


def test_other_text_is_refused():
    for text in ("x", "<turn> user", "<turn> user\nhi", "<turn> user\nhi</turn>\n", "<turn> user\n</turn>\n",
                 "<turn> user\na\n</turn>\nb", "<turn> user\n<turn> b\n\n</turn>\n"):
        assert C.read_turns(text) is None
    assert C.read_turns("") == []


def test_conversations(spark):
    rows = [(1, 2, "assistant", "two </turn>"), (1, 1, "user", None), (1, 10, "assistant", "tén"), (1, 2, "assistant", "two </turn>"),
            (2, None, None, "x" * 300_000), (2, 0, "user", ""), (None, 0, "assistant", "lost"), (3, 0, "user", "b"), (3, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: tuple(r)[1:] for r in C.read_back(C.format_turns(turns.repartition(4))).collect()}
    want = {1: [("user", ""), *[("assistant", "two </turn>")] * 2, ("assistant", "tén")],
            2: [("", "x" * 300_000), ("user", "")], None: [("assistant", "lost")], 3: [("user", "a"), ("user", "b")]}
    assert got.keys() == want.keys()
    for conversation, held in want.items():
        learnt = "".join(text for role, text in held if role == "assistant")
        assert got[conversation] == (
            len(held), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in held).encode()).hexdigest(),
            len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), sum(len(C.format_turn(*t)[0]) for t in held))
    assert C.read_back(C.format_turns(turns.limit(0))).collect() == []
