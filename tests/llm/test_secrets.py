"""Places of known forms against Python's regular expressions, also in texts with very many of them."""

from __future__ import annotations

import hashlib
import random
import re

from mvtariff.llm import secrets


def known_forms(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank, kind, end) of the known forms, in order."""
    found = [
        (m.start(), 0, "assign", m.end()) for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6
    ]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_forms_match_a_plain_search(spark):
    # Credentials made up for this test.
    draw = random.Random(3)
    pieces = ["password", "Token", "api_key", "APIKEY", '"', "'", " ", " ", "=", ":", "\n", "é", "𝄞", "AKIA", "Q7Z" * 6, "0a1b2c" * 4, "abcdef", "deadbeef" * 3, "x", "hunter2"]
    texts = ["".join(draw.choices(pieces, k=80)) for _ in range(150)]
    texts += ["\n".join("".join(draw.choices("0123456789abcdef", k=32)) for _ in range(6000)), "token=secret99 " * 3000, "", None]
    rows = [(i, text, 1, 1, 1) for i, text in enumerate(texts)]
    rows += [rows[3], (None, texts[3], 1, 1, 1)]
    found = secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string, key int, runs int, known int")).collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted((r[0] for r in rows), key=str)
    for row in found:
        spans = known_forms(texts[3 if row.doc_id is None else row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        kinds = [kind for _, _, kind, _ in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in row.spans.split(",") if not s.startswith("random")] == listed.split(",") or not listed
