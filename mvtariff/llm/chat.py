"""Format chats for training: marked turns, escaped texts, placeholders for attachments, and a loss mask.

A turn is a text or a list of typed parts.  A visitor flattens the parts in
order: texts are escaped, and an image, sound or document becomes a placeholder,
whose reference and number of tokens are recorded.

All marks of the template start with ``<|``.  In texts and roles, a backslash
is put after the first character of such a mark and of the control strings of
other common templates, one more if backslashes stand there already.  So no text
can end its turn, and :func:`turns` and :func:`unescaped` give back every text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
#: Roles whose texts are learned.
LEARNED_ROLES = frozenset(["assistant"])
#: An image takes a token for each square of so many pixels, a sound so many tokens a second, a document so many a page.
IMAGE_SQUARE, SOUND_TOKENS, PAGE_TOKENS = 28, 25, 1024
PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"

_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_PLAIN, _ESCAPED = re.compile(rf"([<\[]\\*){_CONTROL}"), re.compile(rf"([<\[]\\*)\\{_CONTROL}")
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(CONTENT)}(.*?){re.escape(END)}", re.DOTALL)
_CHUNK = 4_000_000
_SPAN, _ATTACHMENT = [("start", pa.int64()), ("end", pa.int64())], [("type", pa.string()), ("ref", pa.string()), ("start", pa.int64()), ("n_tokens", pa.int64())]
_TYPES = [None, pa.string(), pa.list_(pa.struct(_SPAN)), pa.list_(pa.struct(_ATTACHMENT))]
DIGESTS = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def escaped(text: str) -> str:
    """A text in which no control string is left."""
    return _PLAIN.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Formatter:
    """A visitor that writes a chat part by part."""

    written: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def turn(self, role: str | None, parts: list[dict]) -> None:
        """Write a turn.  Texts that follow each other are one text; a part of no known type is one, too."""
        visits = {"image": self.image, "audio": self.audio, "document": self.document}
        self.write(f"{TURN}{escaped(role or '')}{CONTENT}")
        for visit, alike in groupby(parts, lambda part: visits.get(part["type"])):
            if visit:
                for part in alike:
                    self.attach(part, visit(part))
            else:
                self.text("".join(part["text"] or "" for part in alike), role in LEARNED_ROLES)
        self.write(END)

    def text(self, text: str, learned: bool) -> None:
        start = self.length
        self.write(escaped(text))
        if learned and text:
            self.loss.append({"start": start, "end": self.length})

    def image(self, part: dict) -> int:
        return math.ceil((part["width"] or 0) / IMAGE_SQUARE) * math.ceil((part["height"] or 0) / IMAGE_SQUARE)

    def audio(self, part: dict) -> int:
        return math.ceil((part["seconds"] or 0) * SOUND_TOKENS)

    def document(self, part: dict) -> int:
        return (part["pages"] or 0) * PAGE_TOKENS

    def attach(self, part: dict, n_tokens: int) -> None:
        """Write a placeholder, which expands to so many tokens and to one at least."""
        self.attachments.append({"type": part["type"], "ref": part["ref"], "start": self.length, "n_tokens": max(1, n_tokens)})
        self.write(f"<|{part['type']}|>")


def turns(text: str) -> list[tuple[str, str]]:
    """The role and the text of every turn of a formatted chat, as they were before; attachments are left as placeholders."""
    return [(unescaped(role), unescaped(content)) for role, content in _TURN.findall(text)]


def _chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chat of ``(conv_id, role, content)``, whose turns follow each other."""
    def turn_rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    names, rows, size = ["conv_id", "text", "loss", "attachments"], [], 0
    for conv_id, chat in groupby(turn_rows(), itemgetter(0)):
        formatter = Formatter()
        for _, role, content in chat:
            formatter.turn(role, [{"type": "text", "text": content}] if isinstance(content, str) else content or [])
        rows.append((conv_id, "".join(formatter.written), formatter.loss, formatter.attachments))
        size += formatter.length
        if size >= _CHUNK:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], names)


def formatted(conversations: DataFrame, content: str = "text") -> DataFrame:
    """Format the chats of ``conversations (conv_id, turn, role, <content>)``, a text or an array of parts (``PARTS``).

    Returns for each ``conv_id`` the whole ``text``; ``loss``, the places in it
    that are to be learned, which are the texts of the assistant; and
    ``attachments``, each with its type, reference, place and number of tokens.
    Places count characters, ends exclusive.

    Turns follow their number, those without one first; turns of one number
    follow by falling role, so that a question comes before its answer, and then
    by content.  Repeated rows are turns of their own.  A missing role or content
    is an empty one; rows without a ``conv_id`` form one chat.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, text string, loss array<struct<start: long, end: long>>, attachments array<struct<type: string, ref: string, start: long, n_tokens: long>>"
    rows = conversations.select("conv_id", "turn", "role", F.col(content).alias("content")).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", F.desc("role"), "content").select("conv_id", "role", "content").mapInArrow(_chats, schema)


def _digests(texts: pa.Array, losses: pa.Array) -> pa.Array:
    """What a formatted chat says, read back from it."""
    rows = []
    for text, loss in zip(texts.to_pylist(), losses.to_pylist()):
        said, learned = turns(text), "".join(unescaped(text[span["start"] : span["end"]]) for span in loss)
        whole = "".join(f"{role}\n{content}\n" for role, content in said)
        rows.append({
            "n_turns": len(said), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(learned),
            "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(text),
        })
    return pa.array(rows, pa.struct([(name, pa.string() if "sha" in name else pa.int64()) for name in DIGESTS]))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted chat, read back from its text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, each with a line end), ``loss_chars`` and ``loss_sha256`` (the texts to
    be learned, nothing between them) and ``formatted_chars``.
    """
    kinds = ", ".join(f"{name}: {'string' if 'sha' in name else 'long'}" for name in DIGESTS)
    read = F.arrow_udf(_digests, f"struct<{kinds}>")
    return formatted(conversations).select("conv_id", read("text", "loss").alias("read")).select("conv_id", "read.*")
