"""Consecutive row numbers in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned by the sort (one distributed sort),
each partition's row count is taken (a few rows per partition), and each row's
number is its partition's offset plus its position inside the partition, as
``RDD.zipWithIndex`` does.  The sorted rows are checkpointed to the cluster's
checkpoint folder first, so the counts and the positions are read from the
same partitions and the data is sorted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def numbered(df: DataFrame, order_cols, name: str = "seq") -> DataFrame:
    """``df`` with a column ``name`` = 1, 2, ... in ``order_cols`` order (ascending)."""
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")) \
        .checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position inside the partition in the lower 33.
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ordered.join(F.broadcast(offsets), "_part") \
        .withColumn(name, F.col("_offset") + position + F.lit(1)) \
        .drop("_part", "_mid", "_offset")
