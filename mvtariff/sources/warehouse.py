"""The tariff schema as catalog tables: a database with the location dimension and the
two fact tables, typed, the facts partitioned by year.

Parquet tables enforce no keys; the schema's primary, unique and foreign keys
are audited by :mod:`mvtariff.operators.quality` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..tables import DEMAND_SCHEMA, ENERGY_SCHEMA, LOCATIONS_SCHEMA

# Catalog table name and schema of each stored table, and its partition column.
TABLES = (
    ("locations", LOCATIONS_SCHEMA, None),
    ("energy_rates", ENERGY_SCHEMA, "anio"),
    ("demand_charges", DEMAND_SCHEMA, "anio"),
)


def _ddl(schema, partition: str | None) -> str:
    # A partition column must come last in a data-source table's column list.
    fields = [f for f in schema.fields if f.name != partition]
    fields += [f for f in schema.fields if f.name == partition]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in fields)


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` and its three tables, if they do not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, schema, partition in TABLES:
        partitioned = f" PARTITIONED BY (`{partition}`)" if partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema, partition)}) "
                  f"USING parquet{partitioned}")


def append(df: DataFrame, database: str, name: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    spark = df.sparkSession
    target = spark.table(f"`{database}`.`{name}`").columns
    df.select(*target).write.insertInto(f"`{database}`.`{name}`")


def read(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A catalog table with its columns in the schema's order."""
    schema = dict((n, s) for n, s, _ in TABLES)[name]
    return spark.table(f"`{database}`.`{name}`").select(*schema.fieldNames())


# Energy rows read back from the created database equal the loaded table.
CREATE_TABLES_SQL = "SELECT * FROM energy_rates"
