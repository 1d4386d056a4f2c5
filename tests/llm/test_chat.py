"""Formatted chats give back what was said."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from mvtariff.llm import chat

# Texts made up for this test, of pieces that could be taken for marks of a template.
PIECES = ["<", "|", "\\", "s>", "/", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[", "<|end|>", "<|turn|>", "<|content|>", "<|image|>", "\n", "ü", "𝄞", "a"]
hostile = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@given(st.lists(st.tuples(hostile, hostile), max_size=5))
def test_every_turn_reads_back(said):
    formatter = chat.Formatter()
    for role, text in said:
        formatter.turn(role, [{"type": "text", "text": text}])
    text = "".join(formatter.written)
    assert chat.turns(text) == said
    assert not any(mark in text for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|image|>"))


def test_parts_become_placeholders(spark):
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, ref, width, height, seconds, pages)

    rows = [
        (1, 2, "assistant", [part("text", "A cat <"), part("text", "|end|> or"), part("image", ref="b.png"), part("text", " a dog.")]),
        (1, 1, "user", [part("image", ref="a.png", width=57, height=28), part("audio", ref="a.ogg", seconds=1.5), part("text", "What?"), part("document", ref="a.pdf", pages=2)]),
        (2, None, None, None), (2, 5, "assistant", [part("video", "later"), part("text")]),
    ]
    chats = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PARTS}")
    found = {r.conv_id: r for r in chat.formatted(chats, "parts").collect()}
    one, two = found[1], found[2]
    assert chat.turns(one.text) == [("user", "<|image|><|audio|>What?<|document|>"), ("assistant", "A cat <|end|> or<|image|> a dog.")]
    assert [(a.type, a.ref, a.n_tokens) for a in one.attachments] == [("image", "a.png", 3), ("audio", "a.ogg", 38), ("document", "a.pdf", 2048), ("image", "b.png", 1)]
    assert all(one.text[a.start :].startswith(f"<|{a.type}|>") for a in one.attachments)
    assert [chat.unescaped(one.text[s.start : s.end]) for s in one.loss] == ["A cat <|end|> or", " a dog."]
    assert (chat.turns(two.text), len(two.loss), two.attachments) == ([("", ""), ("assistant", "later")], 1, [])


def test_digests_of_odd_chats(spark):
    long = "wörd " * 50_000
    rows = [
        (1, 2, "assistant", "fine"), (1, 1, "user", "how"), (1, 1, "user", "how"), (1, 1, "assistant", "at once"),
        (2, 1, "assistant", None), (2, 0, None, long), (None, 0, "assistant", long), (3, None, "user", ""),
    ]
    schema = "conv_id long, turn int, role string, text string, content int, loss int"
    found = {r.conv_id: r for r in chat.chat_report(spark.createDataFrame([(*row, 1, 1) for row in rows], schema)).collect()}
    expected = {
        1: [("user", "how"), ("user", "how"), ("assistant", "at once"), ("assistant", "fine")],
        2: [("", long), ("assistant", "")], None: [("assistant", long)], 3: [("user", "")],
    }
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert set(found) == set(expected)
    for conv_id, said in expected.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert chat.chat_report(spark.createDataFrame([], schema)).collect() == []
