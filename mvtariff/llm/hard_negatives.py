"""Mine hard negatives: the best-scoring rows of other labels for pairs of an anchor and a positive.

Scores are exact inner products of whole-numbered vectors, computed with the
tables of the Four Russians.  For each group of eight dimensions a table holds
the sum of every subset of an anchor's components.  Packing one bit of the
components of a candidate gives a byte for each group, which indexes the table,
and the sums of all bits, shifted and added, are the score.

Anchors are taken in blocks whose tables fit a task; each block is compared
with all rows, and a task passes on no more than the best for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mvtariff.llm.staging import staged
from mvtariff.llm.vectors import matrix, usual_size, whole_numbers
from mvtariff.operators.numbering import numbered
from mvtariff.session import fresh_path

#: Sums in the tables of a block of anchors, at most.
TABLE_SUMS = 1 << 21
#: Candidates that are scored and ranked at a time.
CANDIDATES = 4096
_LOOKED_UP = 256
_NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The sums of every subset of each eight components: (groups, 256 subsets, anchors)."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    return np.stack([subsets @ padded[:, i : i + 8].T for i in range(0, padded.shape[1], 8)])


def looked_up(sums: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every row with every anchor whose subset sums are given."""
    scores = np.zeros((len(rows), sums.shape[2]), np.int64)
    sign_bit = int(np.abs(rows).max(initial=0)).bit_length()
    for start in range(0, len(rows), _LOOKED_UP):
        part, total = rows[start : start + _LOOKED_UP], scores[start : start + _LOOKED_UP]
        for bit in range(sign_bit, -1, -1):
            subsets = np.packbits(part >> bit & 1, axis=1, bitorder="little")
            total *= 2
            for group, table in enumerate(sums):
                total += table[subsets[:, group]]
            if bit == sign_bit:
                np.negative(total, out=total)
    return scores


class _Best:
    """The ``n`` best candidates so far for each of a number of pairs or anchors, ties by the smaller id."""

    def __init__(self, pairs: int, n: int):
        self.scores, self.ids = np.full((pairs, n), _NONE), np.zeros((pairs, n), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.hstack([self.scores, scores]), np.hstack([self.ids, ids])
        order = np.lexsort((ids, -np.maximum(scores, -np.iinfo(np.int64).max)), axis=1)[:, : self.scores.shape[1]]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self) -> pa.RecordBatch:
        pair, place = np.nonzero(self.scores > _NONE)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(self.ids[pair, place]), pa.array(self.scores[pair, place])], ["pair", "id", "score"])


def _ranked(anchors: pa.Table, size: int, same_label: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some candidates at a time their ids, and for each anchor their keys in rising order.

    A key is the score times ``CANDIDATES`` plus the place of the id, so that one
    sort orders by score and id.  Candidates of the other kind of label, and
    those with the anchor's own id, have the key ``_NONE``.
    """
    sums = subset_sums(matrix(anchors["x"].combine_chunks(), size))
    anchor_ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    for batch in batches:
        for start in range(0, len(batch), CANDIDATES):
            part = batch.slice(start, CANDIDATES)
            ids = part.column(0).to_numpy()
            order = np.argsort(-ids, kind="stable")
            ids, label = ids[order], part.column(1).to_numpy()[order]
            keys = looked_up(sums, matrix(part.column(2), size)[order]) * CANDIDATES + np.arange(len(ids))[:, None]
            keys[((label[:, None] == labels) != same_label) | (ids[:, None] == anchor_ids)] = _NONE
            yield ids, np.sort(keys.T, axis=1)


def _decoded(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.where(keys > _NONE, keys // CANDIDATES, _NONE), ids[np.where(keys > _NONE, keys % CANDIDATES, 0)]


def _best_of_all(rows: DataFrame, n: int) -> DataFrame:
    """The best ``n`` rows of each pair with their ``place``, from the best of every task."""
    order = Window.partitionBy("pair").orderBy(F.desc("score"), "id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """Hard negatives for the anchors among the rows of ``vectors (vec_id, label, embedding)``.

    An anchor's positives are the ``n_positives`` best-scoring other rows of its
    label.  The negatives of such a pair are the ``n_negatives`` best-scoring
    rows of other labels whose score is from ``least_percent`` to
    ``most_percent`` of the positive's.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to the smaller id.

    Rows without an id or a label, or whose vector takes no part
    (:mod:`mvtariff.llm.vectors`), are left out.  Repeated rows count one by one,
    but a row with the anchor's own id is never its positive or negative.
    """
    spark, numbers = vectors.sparkSession, "pair long, id long, score long"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers("embedding").alias("x"), is_anchor.alias("is_anchor"))
    rows = staged(rows.dropna(subset=["vec_id", "label", "x"]), "vectors")
    size = usual_size(rows)
    rows = rows.where(F.size("x") == size)
    anchors = staged(numbered(rows.where("is_anchor").drop("is_anchor"), ["vec_id", "label"], "number"), "anchors")
    n_anchors, block = anchors.count(), max(1, TABLE_SUMS // (256 * max(1, -(-size // 8))))
    candidates, path = rows.select("vec_id", "label", "x"), fresh_path(spark, "negatives")

    for start in range(0, n_anchors, block):
        some = anchors.where(F.col("number").between(start + 1, start + block)).orderBy("number").toArrow()
        sent = spark.sparkContext.broadcast(some)

        def positives(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = _Best(len(sent.value), n_positives)
            for ids, keys in _ranked(sent.value, size, True, batches):
                best.add(*_decoded(keys[:, -n_positives:], ids))
            yield best.rows()

        pairs = _best_of_all(candidates.mapInArrow(positives, numbers), n_positives).orderBy("pair", "place").toArrow()
        of_pair = spark.sparkContext.broadcast((pairs["pair"].to_numpy(), pairs["score"].to_numpy()))

        def negatives(batches: Iterator[pa.RecordBatch], sent=sent, of_pair=of_pair) -> Iterator[pa.RecordBatch]:
            anchor, positive_score = of_pair.value
            best = _Best(len(anchor), n_negatives)
            for ids, keys in _ranked(sent.value, size, False, batches):
                most = (most_percent * positive_score // 100 + 1) * CANDIDATES
                ends = np.array([np.searchsorted(keys[a], key) for a, key in zip(anchor, most)], np.int64)
                places = ends[:, None] - np.arange(1, n_negatives + 1)
                scores, found = _decoded(np.where(places >= 0, keys[anchor[:, None], np.maximum(places, 0)], _NONE), ids)
                scores[(scores > _NONE) & (100 * np.maximum(scores, _NONE // 200) < least_percent * positive_score[:, None])] = _NONE
                best.add(scores, found)
            yield best.rows()

        known = spark.createDataFrame(
            pa.table({"pair": np.arange(len(pairs)), "anchor_id": some["vec_id"].take(pairs["pair"]), "positive_id": pairs["id"], "positive_score": pairs["score"]})
        )
        found = _best_of_all(candidates.mapInArrow(negatives, numbers), n_negatives)
        found.join(F.broadcast(known), "pair").select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(schema).parquet(path) if n_anchors else spark.createDataFrame([], schema)
