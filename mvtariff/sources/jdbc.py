"""Location and fact tables in an external relational database over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column
(the surrogate id), so a large table is read by many tasks in parallel; writes
go in batches.  Connection settings are always passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10000) -> DataFrame:
    """Read ``table``; with a partition column and bounds, as parallel range queries."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = 10000,
                num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table`` in batches, from at most ``num_partitions`` connections."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df if num_partitions is None else df.coalesce(num_partitions)
    out.write.jdbc(url, table, mode=mode, properties=props)
