"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern; an item of
fewer words is one pattern.  A shift table, keyed by blocks of two words, tells
how far the search may jump without missing a pattern; where it says zero, the
bucket of patterns ending in that block is compared directly.  On clean text
the search looks at every ninth word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mvtariff.llm.staging import staged
from mvtariff.llm.text import alphanumeric, as_bytes

WINDOW_WORDS = 10
#: Benchmark text that one pass over the documents searches for, in bytes.
PASS_BYTES = 32_000_000

FOUND = "struct<n_words: long, hit: array<int>, items: array<string>>"


class Patterns:
    """Equally long word sequences, each with the items it stands for."""

    def __init__(self, length: int, patterns: dict[tuple, set]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = defaultdict(dict)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                key = words[end - self.block : end]
                self.shifts[key] = min(self.shifts.get(key, self.jump), length - end)
            self.ending[words[-self.block :]][words] = items

    def search(self, words: list[bytes], found: Callable[[int, set], None]) -> None:
        """Call ``found(start, items)`` for every place where a pattern stands."""
        end, block, shifts, jump = self.length, self.block, self.shifts, self.jump
        while end <= len(words):
            shift = shifts.get(key := tuple(words[end - block : end]), jump)
            if not shift:
                items = self.ending[key].get(tuple(words[end - self.length : end]))
                if items is not None:
                    found(end - self.length, items)
                shift = 1
            end += shift


def compile_patterns(items: list[tuple[str | None, str | None]]) -> list[Patterns]:
    """Search tables for the windows of ``(item_id, text)`` rows, one for each window length."""
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = alphanumeric(text.encode() if text else None)
        length = min(WINDOW_WORDS, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start : start + length])].add(item)
    return [Patterns(length, patterns) for length, patterns in sorted(by_length.items())]


def _search(tables: list[Patterns], words: list[bytes], hit: set[int], items: set) -> None:
    for table in tables:
        def found(start: int, names: set, length: int = table.length) -> None:
            hit.update(range(start, start + length))
            items.update(names)

        table.search(words, found)


def _searcher(rows: list[tuple], spark) -> Callable[..., Column]:
    """A column function that adds the occurrences of some items to those found before."""
    shared = spark.sparkContext.broadcast(rows)
    compiled: list[list[Patterns]] = []

    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not compiled:
            compiled.append(compile_patterns(shared.value))
        out = []
        for text, old in zip(as_bytes(texts), before.to_pylist()):
            words = alphanumeric(text)
            hit, items = (set(old["hit"]), set(old["items"])) if old else (set(), set())
            _search(compiled[0], words, hit, items)
            out.append({"n_words": len(words), "hit": sorted(hit), "items": sorted(x for x in items if x is not None)})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(search, FOUND)


def with_occurrences(documents: DataFrame, benchmark: DataFrame, column: str) -> DataFrame:
    """Add what is found of ``benchmark (item_id, text)`` in each document's ``text``.

    The new column holds ``n_words``, ``hit`` (the positions of words inside an
    occurrence) and ``items`` (sorted ids of the items found).  Benchmark text
    is sent to the executors in parts of at most about ``PASS_BYTES``, each with
    a pass over the documents; public test suites fit into one.  A missing text
    has no words; an item without id marks words but is not listed.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    documents = documents.withColumn(column, F.lit(None).cast(FOUND))
    for part in range(parts):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        documents = documents.withColumn(column, _searcher(rows, spark)(F.col("text"), F.col(column)))
        if part < parts - 1:
            documents = staged(documents, "searched")
    return documents


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report the benchmark passages in each row of ``documents (doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``n_items``, ``items_sha256`` (of the comma-joined sorted item ids),
    ``contaminated`` and ``items`` (those ids).
    """
    found = with_occurrences(documents.select("doc_id", "text"), benchmark, "found")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size("found.hit").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hit") > 0).alias("contaminated"),
        F.col("found.items").alias("items"),
    )
