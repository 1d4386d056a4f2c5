"""Near-duplicate documents by min-max hashing.

A document is its set of distinct five-word shingles.  Each random permutation
of the shingle hashes gives two signature values, its minimum and its maximum,
so a signature of 128 values costs 64 permutations; both agree between two
documents with a probability equal to their Jaccard similarity.  Bands of four
values put similar documents into common buckets, and every link is confirmed
on the full shingle sets.

At a similarity of 0.75 a pair shares none of the 32 bands with a probability
of 5e-6; below 0.3 it shares one with a probability of a fifth at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mvtariff.llm.components import connected_components
from mvtariff.llm.staging import staged
from mvtariff.llm.text import as_bytes, blank_separated

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 64
BAND_ROWS = 4
#: Documents, and bytes of text, in a block that is compared as a whole.
BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 8_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 4096


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20140501)
    factors = draw.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors[:, None], draw.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)[:, None]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """Distinct 64-bit hashes of the five-word shingles; of all words if they are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for offset in range(width):
        rolled = _mixed(rolled + hashes[offset : offset + len(rolled)])
    return np.unique(rolled)


def band_buckets(shingles: np.ndarray) -> np.ndarray:
    """Bucket numbers of the bands of a non-empty set's min-max signature."""
    factors, offsets = _permutations()
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(values), _SLICE):
        permuted = values[start : start + _SLICE] * factors + offsets
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    bands = np.concatenate([low, high]).reshape(-1, BAND_ROWS).astype(np.uint64)
    buckets = np.arange(len(bands), dtype=np.uint64)
    for row in range(BAND_ROWS):
        buckets = _mixed(buckets + bands[:, row])
    return buckets.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, buckets = [], [], []
        for text in as_bytes(batch.column(1)):
            words = blank_separated(text)
            shingles = shingle_hashes(words)
            keys.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None)
            sizes.append(len(shingles))
            buckets.append(band_buckets(shingles) if words else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(buckets, pa.list_(pa.int64()))],
            ["doc_id", "content", "n_shingles", "buckets"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text of a, text of b) whose full sets are similar enough."""
    last_id, last_set = None, np.empty(0, np.uint64)
    for batch in batches:
        keep = []
        for hub, text, hub_text in zip(batch.column(1).to_pylist(), as_bytes(batch.column(2)), as_bytes(batch.column(3))):
            if hub != last_id:
                last_id, last_set = hub, shingle_hashes(blank_separated(hub_text))
            other = shingle_hashes(blank_separated(text))
            common = len(np.intersect1d(other, last_set, assume_unique=True))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(other) + len(last_set) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links_to_pivots(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links ``(a, b)`` of the documents in a bucket with its smallest one."""
    pivots = members.groupBy("bucket").agg(F.min("doc").alias("b"))
    pairs = members.join(pivots, "bucket").where("doc <> b").select(F.col("doc").alias("a"), "b").distinct()
    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirmed, "a long, b long")
    )


def _common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    shingles, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    columns = np.cumsum(counts > 1) - 1
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = counts[where] > 1
    owners, columns = owners[shared], columns[where[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    by_column = np.argsort(columns, kind="stable")
    owners, columns = owners[by_column], columns[by_column]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, _SLICE):
        here = slice(*np.searchsorted(columns, [first, first + _SLICE]))
        held = np.zeros((len(sets), _SLICE), np.float32)
        held[owners[here], columns[here] - first] = 1
        common += held @ held.T
    return common


def _block_links(table: pa.Table) -> pa.Table:
    """Links between the documents of a block that connect different labels, one for each two labels."""
    sets = [shingle_hashes(blank_separated(text)) for text in as_bytes(table["text"].combine_chunks())]
    sizes = np.array([len(x) for x in sets])
    common = _common_shingles(sets)
    labels, codes = np.unique(table["label"].to_numpy(), return_inverse=True)
    similar = 100 * common >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    one, other = np.nonzero(similar & (codes[:, None] < codes[None, :]))
    _, first = np.unique(codes[one] * len(labels) + codes[other], return_index=True)
    docs = table["doc"].to_numpy()
    return pa.table({"a": docs[one[first]], "b": docs[other[first]]})


def _links_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the labels that are mixed in each bucket of ``(bucket, doc, label)``.

    All documents of a bucket are compared, but inside tasks: a large bucket is
    dealt into blocks, and each task takes two of them.
    """
    sized = members.join(texts.select(F.col("doc_id").alias("doc"), F.octet_length("text").alias("size")), "doc")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_BYTES)).cast("int")
    blocks = sized.groupBy("bucket").agg(blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("doc"), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    dealt = members.join(blocks, "bucket").withColumn("block", block).withColumn("other", F.explode(others))
    dealt = dealt.select("bucket", "doc", "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    whole = dealt.join(texts.toDF("doc", "text"), "doc").select("bucket", "low", "high", "doc", "label", "text")
    return whole.groupBy("bucket", "low", "high").applyInArrow(_block_links, "a long, b long")


def _linked(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of the documents in ``members (bucket, doc)``, connected by links of similar texts.

    First every bucket is compared with one of its documents, which joins most
    copies of a text for the cost of one comparison each.  Only buckets that
    still hold different components are compared in full.
    """
    links = staged(_links_to_pivots(members, texts), "links")
    components = staged(connected_components(links), "components")
    labelled = members.join(components, F.col("doc") == F.col("node"), "left").select("bucket", "doc", F.coalesce("component", "doc").alias("label"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low < high and n > 2")
    members = staged(labelled.join(mixed.select("bucket"), "bucket"), "mixed-buckets")
    return connected_components(links.union(_links_in_blocks(members, texts)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by a shingle similarity of 0.75 or more.

    Returns, for each row of ``documents (doc_id, text)``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that can be reached
    over links) and ``kept`` (whether that is its own).

    Texts with equal words are one vertex of the graph, however many copies
    there are.  A document without words is alone.  Rows that share a doc_id
    share what is found for either text; a row without doc_id is grouped with
    equal texts only, and kept if none of them has an id.
    """
    sketches = staged(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _sketches, "doc_id long, content binary, n_shingles long, buckets array<long>"
        ),
        "sketches",
    )
    first = staged(sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc")), "contents")
    buckets = (
        sketches.join(first.select(F.col("doc").alias("doc_id"), "content"), ["doc_id", "content"])
        .select("doc_id", F.explode("buckets").alias("bucket"))
        .select("bucket", F.col("doc_id").alias("doc"))
    )
    shared = buckets.groupBy("bucket").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    members = staged(buckets.join(shared.select("bucket"), "bucket"), "buckets")
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    texts = staged(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    components = _linked(members, texts)
    vertices = first.join(components, F.col("doc") == F.col("node"), "left").select("content", F.coalesce("component", "doc").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "content")
        .join(vertices, "content", "left")
        .select("doc_id", "n_shingles", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
