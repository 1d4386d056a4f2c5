"""Score texts by how well a model of the corpus predicts them.

Two scores are given: the log10 probability of the bytes of a text under
context-tree weighting (:mod:`mvtariff.llm.context_tree`), and that of its words
under add-one word frequencies.  Both count every training document whole.

The model is a table of all byte sequences of the corpus with their
probabilities.  Every task holds the most frequent; the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mvtariff.llm.context_tree import PARTS, TOP, TOP_DEPTH, ContextTree, Scorer, sequences
from mvtariff.llm.staging import staged
from mvtariff.llm.text import as_bytes

#: Frequent byte sequences whose probabilities every task holds, at most; the others are joined.
FREQUENT_SEQUENCES = 1 << 21
#: Byte sequences in a part of the model that one task computes, on average.
PART_SEQUENCES = 1 << 17
#: Frequent words whose counts every task holds, at most; the others are joined.
FREQUENT_WORDS = 1 << 18
LONGEST_FREQUENT_WORD = 64

_CHUNK_BYTES = 2_000_000
_DISTINCT_WORDS = 300_000


@dataclass
class FrequentSequences:
    """Sequences and log10 probabilities, as sent to the executors; each Python worker makes its table once."""

    keys: np.ndarray | None
    values: np.ndarray | None

    @cached_property
    def scorer(self) -> Scorer:
        scorer = Scorer(self.keys.view(np.uint64), self.values)
        self.keys = self.values = None  # the table holds them now
        return scorer


def _chunks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Lower-cased texts in lists of about so many bytes, a long text alone."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or b"").lower())
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, n, learned) for the sequences of ``(text, training)``: how often in all texts and in those for training."""
    for batch in batches:
        texts, training = as_bytes(batch.column(0)), batch.column(1).to_pylist()
        for kind in (True, False):
            for chunk in _chunks([text for text, learn in zip(texts, training) if bool(learn) == kind]):
                keys, counts = np.unique(sequences(chunk)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts), pa.array(counts * kind)], ["item", "n", "learned"])


def _part(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, ContextTree] | None:
    """The sequences of a partition, how often each stands in all texts, and their part of the tree."""
    table = pa.Table.from_batches(held) if (held := list(batches)) else None
    if not table:
        return None
    keys, learned = table["item"].to_numpy().astype(np.uint64), table["learned"].to_numpy()
    return keys, table["n"].to_numpy(), ContextTree.fit(keys[learned > 0], learned[learned > 0].astype(np.float64), PARTS)


def _part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bit, node, value): log probabilities of a part of the tree, summed by the nodes of the top that they hang from."""
    if part := _part(batches):
        for bit, (ids, values) in enumerate(part[2].last):
            nodes, where = np.unique(ids & np.uint64((1 << (8 * (TOP_DEPTH - 1) + bit)) - 1), return_inverse=True)
            sums = np.bincount(where, values, len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes), bit)), pa.array(nodes.astype(np.int64)), pa.array(sums)], ["bit", "node", "value"])


def sequence_values(documents: DataFrame, training: Column) -> DataFrame:
    """``(item, n, value)`` for every sequence of the texts: its count, and its log10 probability after those for training."""
    counted = documents.select("text", training.alias("training")).mapInArrow(_sequence_counts, "item long, n long, learned long")
    counts = staged(counted.groupBy("item").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")), "sequences")
    context = F.shiftright("item", 8).bitwiseAND(256**TOP_DEPTH - 1)
    parts = counts.repartition(counts.count() // PART_SEQUENCES + 1, context)
    sums = parts.mapInArrow(_part_sums, "bit long, node long, value double").groupBy("bit", "node").agg(F.sum("value").alias("value")).toArrow()
    bits, nodes, values = (sums[name].to_numpy() for name in ("bit", "node", "value"))
    short = counts.where("learned > 0").groupBy(F.col("item").bitwiseAND(256**TOP_DEPTH - 1).alias("item")).agg(F.sum("learned").alias("n")).toArrow()
    deeper = [(nodes[bits == bit].astype(np.uint64), values[bits == bit]) for bit in range(8)]
    tree = ContextTree.fit(short["item"].to_numpy().astype(np.uint64), short["n"].to_numpy().astype(np.float64), TOP, deeper)
    top = documents.sparkSession.sparkContext.broadcast(tree)

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if part := _part(batches):
            keys, n, tree = part
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n), pa.array(top.value.log10(keys, tree))], ["item", "n", "value"])

    return staged(parts.mapInArrow(valued, "item long, n long, value double"), "values")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["item", "n"])

    for batch in batches:
        for text in as_bytes(batch.column(0)):
            counts.update((text or b"").lower().split())
            if len(counts) >= _DISTINCT_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts (item, n)`` from the least power of two on that leaves no more than ``most``."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 62
    for power, size in sizes:
        total += size
        if total > most:
            break
        least = power
    return counts.where(F.col("n") >= 2**least)


def _listed(names: list[str], kinds: list[pa.DataType], lists: list[tuple]) -> pa.ListArray:
    """An Arrow array of lists of pairs; each list is given as the first and the second members of its pairs."""
    offsets = np.concatenate([[0], np.cumsum([len(first) for first, _ in lists])]).astype(np.int32)
    members = [pa.array([], kind) if not lists else pa.concat_arrays([pa.array(pair[k], kind) for pair in lists]) for k, kind in enumerate(kinds)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(members, names))


def _scored(scorer: Scorer, frequent: dict[bytes, float], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the score of its frequent sequences and the others; its words, those that are frequent with their summed log10(count + 1), and the rest."""
    for batch in batches:
        row = 0
        for chunk in _chunks(as_bytes(batch.column(1))):
            words, known, sums, rest = [], [], [], []
            for text in chunk:
                tokens = text.split()
                values = list(map(frequent.get, tokens))
                rare = [token for token, value in zip(tokens, values) if value is None]
                words.append(len(tokens))
                known.append(len(tokens) - len(rare))
                sums.append(math.fsum(filter(None, values)))
                counts = Counter(rare)
                rest.append((list(counts), list(counts.values())))
            scores, others = scorer.log10(chunk)
            others = [(items.view(np.int64), times) for items, times in others]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(chunk)), pa.array(scores), _listed(["item", "times"], [pa.int64(), pa.int64()], others), pa.array(words, pa.int64()),
                    pa.array(known, pa.int64()), pa.array(sums, pa.float64()), _listed(["word", "times"], [pa.binary(), pa.int64()], rest),
                ],
                ["doc_id", "score", "others", "n_words", "n_frequent", "frequent_sum", "rare"],
            )
            row += len(chunk)


def likelihoods(documents: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``documents (doc_id, text)`` by a model of those where ``training`` holds.

    A text is its lower-cased (A-Z) words between blanks and one end.  Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability of the tokens under
    add-one frequencies) and ``score`` (that of the bytes and the end under
    context-tree weighting; ``-score / log10(2)`` is the code length in bits).
    A missing text is an empty one; without training rows every bit is even.
    """
    spark = documents.sparkSession
    learned = documents.where(training).select("text")
    values = sequence_values(documents, training)
    held = most_frequent(values, FREQUENT_SEQUENCES).select("item", "value").toArrow()
    model = spark.sparkContext.broadcast(FrequentSequences(held["item"].to_numpy(), held["value"].to_numpy()))
    vocabulary = staged(learned.mapInArrow(_word_counts, "item string, n long").groupBy("item").agg(F.sum("n").alias("n")), "words")
    n_texts = learned.count()
    n_words, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    top = most_frequent(vocabulary, FREQUENT_WORDS).where(F.octet_length("item") <= LONGEST_FREQUENT_WORD)
    top = top.select(F.col("item").cast("binary"), F.log10(F.col("n") + 1).alias("value")).toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(top["item"].to_pylist(), top["value"].to_pylist())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _scored(model.value.scorer, frequent.value, batches)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {doc_id}, score double, others array<struct<item: long, times: long>>, n_words long, n_frequent long, frequent_sum double, rare array<struct<word: binary, times: long>>"
    )
    scored = staged(scored, "scores")
    key = F.xxhash64("doc_id", "score", "n_words").alias("key")
    rare = scored.select(key, F.explode("rare").alias("r")).select("key", F.col("r.word").cast("string").alias("item"), "r.times").distinct()
    joined = rare.join(vocabulary, "item").groupBy("key").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_sum")
    )
    others = scored.select(key, F.explode("others").alias("o")).select("key", "o.item", "o.times").distinct()
    others = others.join(values, "item").groupBy("key").agg(F.sum(F.col("times") * F.col("value")).alias("others_score"))
    n_tokens = F.col("n_words") + 1
    base = F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) + math.log10(n_texts + 1) - n_tokens * math.log10(train_tokens + distinct + 1)
    return scored.drop("rare", "others").withColumn("key", key).join(joined, "key", "left").join(others, "key", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("others_score", F.lit(0.0))).alias("score"),
    )


def likelihood_report(documents: DataFrame) -> DataFrame:
    """Scores of all documents; a seventh of them, where ``crc32(doc_id) mod 7`` is 2, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = likelihoods(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
