"""Whiten embeddings: uncorrelated components of unit variance, the largest first.

Vectors are projected on the eigenvectors of their covariance, found by contour
integration (:mod:`mvtariff.llm.contour`), and divided by the standard deviation
along each.  The covariance is taken over the different vectors of the table:
a vector that is repeated very often counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mvtariff.llm.contour import largest_eigenpairs
from mvtariff.llm.staging import staged
from mvtariff.llm.vectors import matrix, usual_size, whole_numbers

_LIMB = 24


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all parts of each row of a matrix."""
    rows: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows[row] = rows.get(row, 0) + part.values.to_numpy()
    yield _as_rows(rows)


def _as_rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int32()), pa.array(list(rows.values()), pa.list_(pa.float64()))], ["row", "part"])


def products(points: DataFrame, size: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of v v' over all vectors ``x`` of a table, where ``values`` turns vectors into the v's.

    Tasks add up their own vectors and pass on one matrix, whose rows are added up apart.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            v = values(matrix(batch.column(0), size))
            total = total + v.T @ v
        yield _as_rows(dict(enumerate(total)) if np.ndim(total) else {})

    schema = "row int, part array<double>"
    rows = points.select("x").mapInArrow(of_task, schema).repartition("row").mapInArrow(_added_up, schema).toArrow().sort_by("row")
    return np.array(rows["part"].to_pylist())


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact sum of (n x - S)^2 over the components of each vector, from limbs of S that cannot overflow."""
    limbs = [np.array([s >> shift & (1 << _LIMB) - 1 if shift < 2 * _LIMB else s >> shift for s in sums]) for shift in (0, _LIMB, 2 * _LIMB)]
    products = zip(*((x @ limb).tolist() for limb in limbs))
    squares, constant = (x * x).sum(axis=1).tolist(), sum(s * s for s in sums)
    return [n * n * a - 2 * n * (b + (c << _LIMB) + (d << 2 * _LIMB)) + constant for a, (b, c, d) in zip(squares, products)]


def whitened(embeddings: DataFrame, n_components: int) -> DataFrame:
    """The first components of every row of ``embeddings (vec_id, embedding)``, one row for each.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (different vectors),
    ``deviation`` (the squared distance from their mean times ``n`` squared,
    exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error``, the largest difference between the covariance of the
    whitened vectors and the identity.  Vectors that take no part
    (:mod:`mvtariff.llm.vectors`) have no rows, nor have components without
    variance: a table whose vectors are all equal gives an empty result.
    Repeated rows are returned as often as they stand there.
    """
    x = embeddings.select("vec_id", whole_numbers("embedding").alias("x")).where("x is not null")
    points = staged(x.select("x").distinct(), "points")
    size = usual_size(points)
    x, points = (table.where(F.size("x") == size) for table in (x, points))
    sums = points.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n, sums = sums[0]["n"] if sums else 1, [row["sum"] for row in sums]
    mean = np.array(sums, float) / n
    covariance = products(points, size, lambda v: v - mean) / n if sums else np.zeros((0, 0))
    variances, components = largest_eigenpairs(covariance, n_components)
    kept = variances > len(mean) * np.finfo(float).eps * np.trace(covariance)
    variances, scaled = variances[kept], components[:, kept] / np.sqrt(variances[kept])
    explained, n_kept = variances / np.trace(covariance), len(variances)
    error = float(np.abs(products(points, size, lambda v: (v - mean) @ scaled) / n - np.eye(n_kept)).max()) if n_kept else 0.0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(1), size)
            each = np.repeat(np.arange(len(v)), n_kept)
            deviations = pa.array(_deviations(v, n, sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, n_kept + 1, dtype=np.int32), len(v))),
                    deviations.take(pa.array(each)), pa.array(((v - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(v))),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    vec_id = embeddings.schema["vec_id"].dataType.simpleString()
    found = (x if n_kept else x.limit(0)).mapInArrow(rows, f"vec_id {vec_id}, component int, deviation decimal(38,0), whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
