"""Language identification: first the family, then the language within it.

Closely related languages share most of their letter sequences, so one decision
between all languages mixes an easy question with a hard one.  Here linear
support vector machines first vote, one against one, on the language family;
one-versus-one machines trained only within that family then pick the language.
A text is the square root of its relative letter-trigram counts, hashed to
``FEATURES`` numbers; every trigram of the text counts.

A vote always has a winner, also for junk and for languages it does not know.
So the mean log frequency of a text's trigrams in the chosen language is compared
with that of the labelled texts: how far it strays tells if the text is in that
language at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mvtariff.llm.text import as_bytes

FEATURES = 4096
#: Labelled rows of each language that the machines are fitted on, at most.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_PARTS = 256
#: Upper bound of a machine's dual weights (the C of a linear SVM).
COST = 50.0
#: Share of a text that a trigram has in a language where it was never seen.
UNSEEN_SHARE = 1e-3
#: Neighbouring trigrams share letters, so a text tells less than as many independent ones.
OVERLAP = 3
#: Family of each language code; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ast ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "semitic": "am ar he mt",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "dravidian": "kn ml ta te",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "austronesian": "id jv ms su tl",
}
UNDETERMINED = "und"

_LETTERS = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalpha() else i if i >= 128 else 32 for i in range(256))


def features(text: bytes) -> np.ndarray:
    """Unit-length square roots of the hashed letter-trigram frequencies of a whole text."""
    codes = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    blanks = (codes[:-2] == 32) & (codes[1:-1] == 32)
    counts = np.bincount(hashed[~blanks], minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum()))


def fit_machine(rows: np.ndarray, positive: np.ndarray, cost: float = COST, sweeps: int = 60) -> np.ndarray:
    """A linear support vector machine by dual coordinate descent; the last weight is the bias."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    signs = np.where(positive, 1.0, -1.0)
    norms, alphas, weights = (rows * rows).sum(axis=1), np.zeros(len(rows)), np.zeros(rows.shape[1])
    order = np.random.default_rng(7)
    for _ in range(sweeps):
        moved = 0.0
        for i in order.permutation(len(rows)):
            change = np.clip(alphas[i] + (1 - signs[i] * (rows[i] @ weights)) / norms[i], 0, cost) - alphas[i]
            if change:
                alphas[i] += change
                weights += change * signs[i] * rows[i]
                moved = max(moved, abs(change))
        if moved < 1e-3:
            break
    return weights


@dataclass
class Vote:
    """One-versus-one machines between some classes."""

    classes: list[str]
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Vote:
        classes = sorted(set(labels.tolist()))
        machines = {}
        for i, j in combinations(range(len(classes)), 2):
            pair = (labels == classes[i]) | (labels == classes[j])
            machines[i, j] = fit_machine(rows[pair], labels[pair] == classes[i])
        return cls(classes, machines)

    def winner(self, row: np.ndarray) -> tuple[str, float]:
        """The class with most votes (then the larger margins), and how sure its closest duel was."""
        votes, margins = np.zeros(len(self.classes)), defaultdict(list)
        for (i, j), weights in self.machines.items():
            margin = float(row @ weights[:-1] + weights[-1])
            votes[i if margin >= 0 else j] += 1
            margins[i].append(margin)
            margins[j].append(-margin)
        best = max(range(len(self.classes)), key=lambda i: (votes[i], sum(margins[i]), -i))
        return self.classes[best], 1 / (1 + np.exp(-3 * np.clip(min(margins[best], default=10.0), -50, 50)))


@dataclass
class Likeness:
    """Log frequencies of a language's trigrams, and what its own texts reach on average under them."""

    logs: np.ndarray
    middle: float
    spread: float
    variance: float

    @classmethod
    def fit(cls, rows: np.ndarray) -> Likeness:
        """Each half of the texts is measured by the other; medians keep wrong labels from counting."""
        shares, half = rows * rows, np.arange(len(rows)) % 2 == 0

        def logs(texts: np.ndarray) -> np.ndarray:
            summed = texts.sum(axis=0) + UNSEEN_SHARE
            return np.log(summed / summed.sum())

        own = logs(shares)
        means = np.concatenate([shares[half] @ logs(shares[~half]), shares[~half] @ logs(shares[half])]) if len(rows) > 1 else shares @ own
        middle = float(np.median(means))
        return cls(own, middle, 1.4826 * float(np.median(np.abs(means - middle))), float(np.exp(own) @ (own - np.exp(own) @ own) ** 2))

    def straying(self, row: np.ndarray) -> float:
        """How many standard deviations a text lies below the language's own; one of few trigrams may lie lower."""
        deviation = np.sqrt(self.spread**2 + OVERLAP * self.variance / max(1, np.count_nonzero(row)))
        return float((self.middle - (row * row) @ self.logs) / max(deviation, 1e-9))


@dataclass
class LanguageModel:
    """A vote between families, one within each family, and what each language looks like."""

    families: Vote
    languages: dict[str, Vote]
    likeness: dict[str, Likeness]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: list[str]) -> LanguageModel:
        family = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
        codes, names = np.array(labels), np.array([family.get(x, x) for x in labels])
        return cls(Vote.fit(rows, names), {name: Vote.fit(rows[names == name], codes[names == name]) for name in set(names.tolist())},
                   {code: Likeness.fit(rows[codes == code]) for code in set(labels)})

    def predict(self, text: bytes) -> tuple[str, float, float]:
        row = features(text)
        family, sure = self.families.winner(row)
        language, surer = self.languages[family].winner(row)
        return language, sure * surer, self.likeness[language].straying(row)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text).astype(np.float16).tobytes() for text in as_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), pa.array(rows, pa.binary())], ["lang", "features"])


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Fit the machines on up to ``SAMPLE_PER_LANGUAGE`` rows of ``(doc_id, text, lang)`` for each language.

    The sample is drawn by a hash of ``doc_id``.  Rows without language or
    letters are left out; without any other row there is no model.
    """
    labelled = labelled.select(F.col("doc_id").alias("id"), "text", "lang").where("lang is not null")
    # The first of each part of a language, then the first of these: no task gets rows from every input task.
    sample = labelled.select("id", "lang", F.xxhash64("id").alias("hash"))
    for group in (["lang", F.pmod("hash", F.lit(SAMPLE_PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash", "id"))
        sample = sample.withColumn("place", place).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    chosen = labelled.where(has_letter("text")).join(F.broadcast(sample.select("id").distinct()), "id", "left_semi")
    rows = chosen.select("lang", "text").mapInArrow(_features, "lang string, features binary").collect()
    if not rows:
        return None
    return LanguageModel.fit(np.stack([np.frombuffer(r.features, np.float16) for r in rows]).astype(np.float64), [r.lang for r in rows])


def has_letter(text: str) -> Column:
    """Whether a text column holds any letter of any script."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identified(model: LanguageModel | None, documents: DataFrame) -> Column:
    """A column ``struct<lang, score, straying>`` for the ``text`` of each document.

    ``straying`` is how many standard deviations the text is less like the
    language than the labelled texts are.  A missing text, one without a letter,
    and every text if there is no model is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) if text is not None and shared.value else (UNDETERMINED, 0.0, 0.0) for text in as_bytes(texts)]
        langs, scores, straying = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(straying, pa.float64())], ["lang", "score", "straying"]
        )

    return F.arrow_udf(predict, "struct<lang: string, score: double, straying: double>")(F.when(has_letter("text"), F.col("text")))


def language_report(documents: DataFrame) -> DataFrame:
    """Predict the language of every row of ``documents (doc_id, text, lang)``.

    A quarter of the documents, those whose ``crc32(doc_id) mod 4`` is 2, are
    held out: their labels are never seen.  Returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score`` (0 to 1: how clear the closest votes were).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identified(model, documents).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
