"""Tables handed from one step of a job to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mvtariff.session import fresh_path


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    The files cut the lineage: a later step reads them again after an executor
    is lost, instead of repeating everything before them.
    """
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
