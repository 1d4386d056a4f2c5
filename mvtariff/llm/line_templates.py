"""Drop lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as log parsers do: first by their
number of tokens, then by their leading tokens, or by a wildcard where these
vary; what remains is the template, in which fields that vary are generalised.
A token with a digit is always a field.  Besides, any one part of a line may be
a field: a token in lines of up to seven, a quarter of the tokens in longer ones.
So "Posted by Ann in News" and "Posted by Bob in News" share a template.  At
least four fixed words must remain, which keeps different short sentences apart.

A template recurs if it stands in many different documents, or in fewer the more
fixed words it has: short lines meet by chance, long passages do not.  A part
is only known to be a field if it varies in many documents.  Documents are told
apart by a fingerprint of all their words (Charikar, 2002), which copies share
and near copies almost share: a document that was copied as a whole counts once,
and the copies of a template's first document keep their lines and are left to
near-duplicate removal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mvtariff.llm.near_duplicates import shingle_hashes
from mvtariff.llm.staging import staged
from mvtariff.llm.text import as_bytes, blank_separated

#: Lines of fewer tokens vary by single tokens, others by quarters.
QUARTERS_FROM_TOKENS = 8
QUARTERS = 4
#: Different documents from which on a template recurs: the most for those of up
#: to ``SHORT_WORDS`` fixed words or with an open part, one less for each word
#: more, and two at least.
MOST_DOCUMENTS = 8
SHORT_WORDS = 4
#: Near copies differ in no more of the 64 bits of their fingerprints; a shingle
#: similarity of 0.75 makes as many differ on average.
COPY_BITS = 11

_FIELD = b"<*>"
_DIGITS = b"0123456789"
_DIGIT = re.compile(rb"\d")


def _digest(value: bytes) -> int:
    return int.from_bytes(blake2b(value, digest_size=8).digest(), "little")


def _key(template: int, documents: int) -> int:
    """The hash of a template; its last three bits say from how many documents on it recurs, less one."""
    return template & ~7 | documents - 1


def template_keys(line: bytes) -> list[int]:
    """Keys of the templates that a line matches, the one without an open part first.

    A blank line matches none.
    """
    tokens = line.split()
    if not tokens:
        return []
    if len(line.translate(None, _DIGITS)) < len(line):
        tokens = [_FIELD if _DIGIT.search(token) else token for token in tokens]
    fixed = len(tokens) - tokens.count(_FIELD)
    documents = min(MOST_DOCUMENTS, max(2, MOST_DOCUMENTS + SHORT_WORDS - fixed))
    if fixed <= SHORT_WORDS:
        return [_key(_digest(b"%d " % len(tokens) + b" ".join(tokens)), documents)]
    size = 1 if len(tokens) < QUARTERS_FROM_TOKENS else -(-len(tokens) // QUARTERS)
    parts = [tokens[i : i + size] for i in range(0, len(tokens), size)]
    digests = [_digest(b"%d %d " % (len(tokens), i) + b" ".join(part)) for i, part in enumerate(parts)]
    whole = reduce(xor, digests)
    opened = [whole ^ digest for part, digest in zip(parts, digests) if 0 < len(part) - part.count(_FIELD) <= fixed - SHORT_WORDS]
    return [_key(whole, documents), *(_key(template, MOST_DOCUMENTS) for template in opened)]


def fingerprint(text: bytes) -> int:
    """64 bits, each the more frequent value of that bit in the hashes of the text's five-word shingles."""
    shingles = shingle_hashes(blank_separated(text))
    ones = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "little")


def _document_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, template, print) for every template of every document, once each."""
    for batch in batches:
        rows, templates, prints = [], [], []
        for row, text in enumerate(as_bytes(batch.column(1))):
            seen = {key for line in (text or b"").split(b"\n") for key in template_keys(line)}
            if seen:
                rows += [row] * len(seen)
                templates += seen
                prints += [fingerprint(text)] * len(seen)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(np.array(templates, np.uint64).view(np.int64)),
                pa.array(np.array(prints, np.uint64).view(np.int64)),
            ],
            ["doc_id", "template", "print"],
        )


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines that match one of their dropped templates."""
    out = []
    for text, keys in zip(as_bytes(texts), dropped.to_pylist()):
        if text is None or not keys:
            out.append({"text": text, "n_dropped": 0})
            continue
        lines, keys = text.split(b"\n"), {key % 2**64 for key in keys}
        kept = [line for line in lines if keys.isdisjoint(template_keys(line))]
        out.append({"text": b"\n".join(kept), "n_dropped": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.binary()), ("n_dropped", pa.int64())])).cast(
        pa.struct([("text", pa.string()), ("n_dropped", pa.int64())])
    )


def without_recurring_lines(documents: DataFrame, n_dropped: str | None = None) -> DataFrame:
    """Documents with the lines of recurring templates taken out of ``text``.

    The document with the smallest ``doc_id`` keeps its lines of a template, as
    do its near copies, so nothing vanishes from the corpus.  All columns stay as they are but
    ``text``; ``n_dropped`` names a column to add with the number of lines
    taken out.  A missing text stays missing.  Rows that share a doc_id are
    treated as one document; rows without one keep a template only if no
    document with an id has it.
    """
    templates = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _document_templates, "doc_id long, template long, print long"
    )
    templates = staged(templates, "templates")
    recurring = (
        templates.groupBy("template", "print")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("owner"), F.min_by("print", "doc_id").alias("first"))
        .where(F.col("n") > F.col("template").bitwiseAND(7))
        .drop("n")
    )
    is_copy = F.bit_count(F.col("print").bitwiseXOR(F.col("first"))) <= COPY_BITS
    dropped = (
        templates.join(recurring, "template")
        .where(~F.col("doc_id").eqNullSafe(F.col("owner")) & ~F.coalesce(is_copy, F.lit(False)))
        .groupBy(F.col("doc_id").alias("dropped_id"))
        .agg(F.collect_set("template").alias("dropped"))
    )
    without = F.arrow_udf(_without, "struct<text: string, n_dropped: long>")
    whole = documents.select(F.struct("*").alias("row"))
    joined = whole.join(dropped, F.col("row.doc_id").cast("long").eqNullSafe(F.col("dropped_id")), "left")
    stripped = joined.select("row", without(F.when(F.col("dropped").isNotNull(), F.col("row.text")), "dropped").alias("new"), "dropped")
    text = F.when(F.col("dropped").isNotNull(), F.col("new.text")).otherwise(F.col("row.text"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != n_dropped]
    return stripped.select(*columns, *([F.col("new.n_dropped").alias(n_dropped)] if n_dropped else []))
