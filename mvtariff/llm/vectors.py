"""Embedding vectors as whole numbers, so that sums and products of them are exact.

A component ``c`` becomes ``floor(256 * c)``; those beyond ``LARGEST`` in size
count as that large.  A vector takes part if it has no missing or non-finite
component and as many components as most vectors of its table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 22


def whole_numbers(embedding: str) -> Column:
    """The components of a vector as whole numbers; null if the vector is missing or a component is not a finite number."""
    def whole(c: Column) -> Column:
        return F.greatest(F.least(F.floor(c.cast("double") * 256), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, whole))


def usual_size(vectors: DataFrame) -> int:
    """The size of most vectors ``x`` (in a tie the larger one), 0 for an empty table."""
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    return found["size"] if (found := sizes.first()) else 0


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of vectors of one size as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)
