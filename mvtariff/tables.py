"""Names, schemas and loading of the tariff tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five prices: energy rates in $/kWh, then demand charges in $/kW.
ENERGY_MEASURES = ("base", "intermedia", "punta")
DEMAND_MEASURES = ("distribucion", "capacidad")
MEASURES = ENERGY_MEASURES + DEMAND_MEASURES

PRICE = T.DecimalType(10, 4)

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("id_region", T.LongType()),
    T.StructField("estado", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("division", T.StringType()),
])

ENERGY_SCHEMA = T.StructType([
    T.StructField("id_tarifa", T.LongType()),
    T.StructField("id_region", T.LongType()),
    T.StructField("anio", T.IntegerType()),
    T.StructField("mes", T.StringType()),
    T.StructField("base", PRICE),
    T.StructField("intermedia", PRICE),
    T.StructField("punta", PRICE),
    T.StructField("loaded_at", T.TimestampType()),
])

DEMAND_SCHEMA = T.StructType([
    T.StructField("id_infraestructura", T.LongType()),
    T.StructField("id_region", T.LongType()),
    T.StructField("anio", T.IntegerType()),
    T.StructField("mes", T.StringType()),
    T.StructField("distribucion", PRICE),
    T.StructField("capacidad", PRICE),
    T.StructField("loaded_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("estado", T.StringType()),
    T.StructField("estado_pos", T.IntegerType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("municipio_pos", T.IntegerType()),
    T.StructField("divisiones", T.ArrayType(T.StringType())),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("anio", T.IntegerType()),
    T.StructField("mes", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("html", T.StringType()),
])

TABLES = (
    "municipality_catalog", "locations", "energy_rates", "demand_charges",
    "tariff_pages", "page_layouts", "state_shapes",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, stored as ``<folder>/<name>.parquet``.

    Load times may be stored without a time zone; they are read as Spark
    timestamps (wall-clock values in the session time zone), the type every
    schema of this package declares, so tables from different writers union.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[F.col(f.name).cast(T.TimestampType()).alias(f.name)
                       if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
                       for f in df.schema.fields])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, f).energy``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return load(self.spark, self.folder, name)

    @property
    def energy(self) -> DataFrame:
        return self["energy_rates"]

    @property
    def demand(self) -> DataFrame:
        return self["demand_charges"]

    @property
    def locations(self) -> DataFrame:
        return self["locations"]

    @property
    def catalog(self) -> DataFrame:
        return self["municipality_catalog"]

    @property
    def pages(self) -> DataFrame:
        return self["tariff_pages"]

    @property
    def layouts(self) -> DataFrame:
        return self["page_layouts"]

    @property
    def shapes(self) -> DataFrame:
        return self["state_shapes"]
