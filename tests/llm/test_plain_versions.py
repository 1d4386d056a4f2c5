"""Every measure of the text reports against a plain version, on texts put together at random."""

from __future__ import annotations

import random
from zlib import crc32

import pytest

from mvtariff.llm import licences, likelihood, quality
from tests.llm import brute

PIECES = [
    "MIT", "License", "license,", "Apache", "the apache-license", "GENERAL", "General Public License", "public license", "mit_license", "K", "İ",
    "word", "word word", "É", "é", "𝄞 note", "#", "a|b", "<p>", "100%", "\n", "\n", "\n\n", "same line\n", "\t", "\x0b", " ", " ", "\x1c", "\x85", "--",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(8)
    made = ["".join(piece + draw.choice([" ", " ", ""]) for piece in draw.choices(PIECES, k=draw.choice([3, 30, 200]))) for _ in range(120)]
    return [None, "", " \n ", "mit license", *made, made[0], " ".join(made) * 5]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, f"host{i % 3}", 1, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, source string, words long, n_words long")


def test_quality_measures(documents, texts):
    rows = quality.quality_report(documents).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        expected = brute.quality(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected, texts[row.doc_id]
        assert not (row.kept and row.base_failed)


def test_licence_places(documents, texts):
    rows = licences.licence_report(documents).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        expected = brute.licences(texts[row.doc_id], licences.PHRASES)
        assert {name: row[name] for name in expected} == expected, texts[row.doc_id]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


@pytest.mark.parametrize("frequent", [likelihood.FREQUENT_WORDS, 5])
def test_word_likelihoods(documents, texts, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent)
    held_out = {i for i in range(len(texts)) if crc32(str(i).encode()) % 7 == 2}
    single = documents.dropDuplicates(["doc_id"])
    expected = brute.word_likelihoods(dict(enumerate(texts)), set(range(len(texts))) - held_out)
    rows = likelihood.likelihood_report(single).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_tokens, n_known, train_tokens, score = expected[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (row.doc_id in held_out, n_tokens, n_known, train_tokens)
        assert row.base_score == pytest.approx(score, rel=1e-9)
