"""Map features: name normalisation and the state-month price map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import aggregates

# Official long state names on the map and the names used in the tariff data.
STATE_ALIASES = {
    "SIERRA ALTA DE LOS RÍOS": "SIERRA ALTA",
    "VALLE VERDE DE IGNACIO": "VALLE VERDE",
    "LOMA BRAVA DE ZARAGOZA": "LOMA BRAVA",
    "DISTRITO DE LA CIUDAD CAPITAL": "CIUDAD CAPITAL",
}


def feature_name(sta_name: Column) -> Column:
    """The name in a feature's ``sta_name`` JSON text: the first list element or the bare string."""
    is_list = F.ltrim(sta_name).startswith("[")
    return F.when(is_list, F.get_json_object(sta_name, "$[0]")).otherwise(F.get_json_object(sta_name, "$"))


def normalize_state_name(name: Column, aliases=None) -> Column:
    """Upper-case (accents included) and map official long names to tariff names; blanks kept."""
    aliases = STATE_ALIASES if aliases is None else aliases
    pairs = []
    for k, v in aliases.items():
        pairs += [F.lit(k), F.lit(v)]
    upper = F.upper(name)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), upper), upper)


def normalize_state_names(shapes: DataFrame, aliases=None) -> DataFrame:
    """``(feature_id, raw_name, estado)`` for each map feature."""
    raw = feature_name(F.col("sta_name"))
    return shapes.select("feature_id", raw.alias("raw_name"),
                         normalize_state_name(raw, aliases).alias("estado"))


def state_geometry_join(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                        shapes: DataFrame, price: str = "base") -> DataFrame:
    """Each state's monthly mean of ``price`` with its map shape, matched by normalised name.

    The feature table has one row per state shape and does not grow with the
    facts; the planner broadcasts it.
    """
    profile = aggregates.state_month_profile(energy, demand, locations) \
        .select("estado", "mes", F.col(f"{price}_mean").alias("value"))
    features = shapes.select("feature_id", "geometry",
                             normalize_state_name(feature_name(F.col("sta_name"))).alias("estado"))
    return profile.join(features, "estado").select("estado", "mes", "feature_id", "geometry", "value")


_NAME_SQL = "CASE WHEN ltrim(sta_name) LIKE '[%' THEN sta_name->>0 ELSE sta_name->>'$' END"
_NORMALIZED_SQL = "CASE upper({n}) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in STATE_ALIASES.items()) + " ELSE upper({n}) END"

NORMALIZE_STATE_NAMES_SQL = f"""
SELECT feature_id, {_NAME_SQL} AS raw_name, {_NORMALIZED_SQL.format(n=_NAME_SQL)} AS estado
FROM state_shapes
"""

STATE_GEOMETRY_JOIN_SQL = "WITH profile AS (" + aggregates.STATE_MONTH_PROFILE_SQL + f"""),
features AS (SELECT feature_id, geometry, {_NORMALIZED_SQL.format(n=_NAME_SQL)} AS estado FROM state_shapes)
SELECT p.estado, p.mes, f.feature_id, f.geometry, p.base_mean AS value
FROM profile p JOIN features f ON f.estado = p.estado
"""
