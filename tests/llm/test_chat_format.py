"""Chat formatting: what was said must come back from the tokens, and the mask must hold the learnt texts only."""

import hashlib
from collections import defaultdict

import pytest

from tidemark.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, part string, tokens string"  # two clashing names

# Made up for the test: marks, hidden marks, white space at the edges, and texts that end in part of a mark.
SAID = ["hello", r"\### Assistant: </turn> ok", r"<\turn>x<\\/turn><text>", "  two\n\n", "", None, "<", "end<\\", "é漢😀 ",
        " " * 5000 + "a", "long " * 20000]


@pytest.fixture(scope="module")
def conversations():
    rows = [(c, t, "assistant" if (c + t) % 2 else "user", SAID[(3 * c + t) % len(SAID)])
            for c in range(20) for t in range(c % 7)]
    rows += [(100, t, "assistant" if t % 3 else "us<turn>er", f"turn {t}") for t in range(0, 5000, 7)]
    rows += [(101, 0, None, "nobody"), (101, None, "assistant", "first"), (102, 0, "user", "twice"), (102, 0, "user", "twice")]
    return [(*row, "x", "y") for row in rows]


def test_tokens_read_back_as_what_was_said(spark, conversations):
    said = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(conversations, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        said[conv_id].append((role or "", text or ""))
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(conversations, SCHEMA)).collect()}
    assert got.keys() == said.keys()
    for conv_id, turns in said.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        row = got[conv_id]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()


def test_long_conversations_come_in_parts_and_others_whole(spark, conversations):
    rows = chat_format.format_conversations(spark.createDataFrame(conversations, SCHEMA)).collect()
    parts = defaultdict(list)
    for r in rows:
        parts[r.conv_id].append(r.part)
    assert sorted(parts.pop(100)) == [0, 1, 2, 3, 4]
    assert all(p == [0] for p in parts.values())
    decode = chat_format.ChatVocabulary(chat_format.read_ranks()).encoding.decode
    for r in rows:
        assert decode(r.tokens) == r.text


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chat_format.conversation_digests(empty).count() == 0


@pytest.mark.parametrize("text", [*filter(None, SAID), "<" * 9, r"<\\\text>", "</turn></turn>"])
def test_hidden_marks_come_back(text):
    hidden = chat_format.hide_marks(text)
    assert not any(mark in hidden for mark in chat_format.MARKS)
    assert chat_format.show_marks(hidden) == text
