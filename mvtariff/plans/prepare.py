"""Yearly wide tables: join, audit, de-duplicate, write; and stacking of years."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality, wide
from ..sources.parquet import overwrite_partition, overwrite_partitions, read_partitioned
from ..tables import DEMAND_SCHEMA, ENERGY_SCHEMA, LOCATIONS_SCHEMA


def _wide_schema() -> T.StructType:
    fields = {}
    for f in ENERGY_SCHEMA.fields:
        name = {"anio": "anio_x", "mes": "mes_x", "loaded_at": "loaded_at_x"}.get(f.name, f.name)
        fields[name] = f.dataType
    for f in DEMAND_SCHEMA.fields:
        name = {"anio": "anio_y", "mes": "mes_y", "loaded_at": "loaded_at_y"}.get(f.name, f.name)
        fields.setdefault(name, f.dataType)
    for f in LOCATIONS_SCHEMA.fields:
        fields.setdefault(f.name, f.dataType)
    return T.StructType([T.StructField(c, fields[c]) for c in wide.WIDE_COLUMNS])


WIDE_SCHEMA = _wide_schema()


@dataclass
class Prepared:
    """Result of :func:`annual_prepare`: where the table is and its null report."""

    path: str
    null_counts: DataFrame


def distinct_wide_rows(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                       year: int | None = None) -> DataFrame:
    """Wide rows with rows repeated in every column kept once.

    A wide row holds every column of its energy row, its demand row and its
    location, so two wide rows are equal exactly when their source rows are.
    De-duplicating the inputs therefore gives the de-duplicated product, while
    shuffling linear input instead of the product.  Equal rows are dealt to
    the same task, which drops the repeats and pairs what is left.
    """
    placed = wide.join_locations(wide.for_year(demand, year), locations)
    e, d = wide.dealt_for_pairing(wide.for_year(energy, year), placed)
    return wide.join_facts(e.dropDuplicates(), d.dropDuplicates(), year, sliced=True).select(*wide.WIDE_COLUMNS)


def annual_prepare(energy: DataFrame, demand: DataFrame, locations: DataFrame, path: str,
                   year: int | None = None) -> Prepared:
    """Build, audit and write the wide table of ``year`` (every year when None).

    The null report counts the joined rows before de-duplication and is
    written beside the table, under ``<path>/_null_counts`` (a folder that
    readers of the table skip), partitioned by ``anio``.  The table is
    partitioned by ``anio_x``; writing a year replaces only that year, in the
    table and in the report.
    """
    spark = energy.sparkSession
    report = f"{path.rstrip('/')}/_null_counts"
    nulls = quality.null_counts(energy, demand, locations, year) \
        .select(F.lit(year).cast("int").alias("anio"), "column_name", "null_count")
    overwrite_partitions(nulls, report, "anio")
    rows = distinct_wide_rows(energy, demand, locations, year)
    if year is None:
        overwrite_partitions(rows, path, "anio_x")
    else:
        overwrite_partition(rows, path, "anio_x", year)
    written = spark.read.parquet(report)
    written = written.where(F.col("anio").isNull()) if year is None else written.where(F.col("anio") == year)
    return Prepared(path=path, null_counts=written.select("column_name", "null_count"))


def read_prepared(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """The written wide table (one year or all) with its schema."""
    df = read_partitioned(spark, path, WIDE_SCHEMA)
    return df if year is None else df.where(F.col("anio_x") == F.lit(year))


def stack_years(tables) -> DataFrame:
    """Bag union of several tables aligned by column name; missing columns become NULL.

    Columns follow the first table's order, then new ones in order of appearance.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


_WIDE_ALL = "WITH wide AS (" + wide.WIDE_ROWS_SQL + ")\n"

ANNUAL_PREPARE_SQL = _WIDE_ALL + "SELECT DISTINCT * FROM wide WHERE anio_x = 2021"

CSV_SINK_SQL = _WIDE_ALL + """
SELECT id_tarifa, id_infraestructura, id_region, anio_x, mes_x, base, distribucion, estado, municipio, division
FROM (SELECT DISTINCT * FROM wide WHERE anio_x = 2021)
"""

STACK_YEARS_SQL = _WIDE_ALL + "SELECT DISTINCT * FROM wide"
