"""GeoJSON feature collections of state shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsontext import compact_json

# Geometry and the name are read as raw JSON text: the name may be a list or a
# bare string, and the geometry is passed on untouched.
FEATURE_COLLECTION = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([T.StructField("sta_name", T.StringType())])),
        T.StructField("geometry", T.StringType()),
    ]))),
])


def geojson_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: ``feature_pos`` (document order, from 1), ``name`` and ``geometry``.

    ``name`` is the first element of a list-valued ``sta_name`` or the string
    itself, unchanged; ``geometry`` is compact JSON text.
    """
    doc = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).json(path)
    features = doc.select(F.posexplode("features").alias("p", "f"))
    raw = F.col("f.properties.sta_name")
    name = F.when(F.ltrim(raw).startswith("["), F.get_json_object(raw, "$[0]")).otherwise(raw)
    compact = compact_json(F.col("f.geometry"))
    return features.select((F.col("p") + 1).cast("int").alias("feature_pos"), name.alias("name"),
                           compact.alias("geometry"))
