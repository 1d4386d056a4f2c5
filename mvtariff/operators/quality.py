"""Data-quality audits of the location dimension and the fact tables.

Parquet tables enforce no keys, so the stored schema's rules (primary keys,
the unique natural key of a location, NOT NULL, VARCHAR lengths, foreign keys
with cascading changes) are checked and applied here as Spark jobs.  Every
audit is an aggregation or an anti/semi join; none collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import DEMAND_MEASURES, ENERGY_MEASURES
from . import wide

FACT_TABLES = {
    "energy_rates": ("id_tarifa", ENERGY_MEASURES),
    "demand_charges": ("id_infraestructura", DEMAND_MEASURES),
}


# -- nulls ----------------------------------------------------------------------

def null_counts(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                year: int | None = None) -> DataFrame:
    """NULL count of every column of the wide rows, without materialising them.

    An energy or location value is repeated once per demand partner, and a
    demand value once per energy partner.  Each side's null indicators are
    first counted per (id_region, anio), partially on each partition, and
    those counts are weighted by the other side's row count for the key.
    """
    e = wide.for_year(energy, year)
    d = wide.for_year(demand, year)
    loc = locations.select("id_region", "estado", "municipio", "division")
    energy_cols = [("id_tarifa", "id_tarifa"), ("id_region", "id_region"), ("anio_x", "anio"),
                   ("mes_x", "mes"), ("base", "base"), ("intermedia", "intermedia"),
                   ("punta", "punta"), ("loaded_at_x", "loaded_at")]
    demand_cols = [("id_infraestructura", "id_infraestructura"), ("anio_y", "anio"), ("mes_y", "mes"),
                   ("distribucion", "distribucion"), ("capacidad", "capacidad"),
                   ("loaded_at_y", "loaded_at")]
    location_cols = [("estado", "estado"), ("municipio", "municipio"), ("division", "division")]

    def per_key(side: DataFrame, cols) -> DataFrame:
        return side.groupBy(*wide.KEY).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(src).isNull()).alias(f"_null_{out}") for out, src in cols])

    # Each fact table is aggregated once; its row counts are the other side's weights.
    e_keyed = per_key(e, energy_cols)
    d_keyed = per_key(d, demand_cols)
    d_rows = d_keyed.select(*wide.KEY, F.col("_rows").alias("w"))
    e_rows = e_keyed.join(loc.select("id_region"), "id_region", "inner") \
        .select(*wide.KEY, F.col("_rows").alias("w"))
    e_side = e_keyed.join(d_rows, wide.KEY, "inner").join(loc, "id_region", "inner")
    d_side = d_keyed.drop("_rows").join(e_rows, wide.KEY, "inner")

    def total(weighted: Column) -> Column:
        return F.coalesce(F.sum(weighted), F.lit(0)).cast("long")

    def unpivoted(counts: DataFrame, names) -> DataFrame:
        rows = [F.struct(F.lit(out).alias("column_name"), F.col(out).alias("null_count")) for out in names]
        return counts.select(F.inline(F.array(*rows)))

    e_counts = e_side.agg(
        *[total(F.col(f"_null_{out}") * F.col("w")).alias(out) for out, _ in energy_cols],
        *[total(F.when(F.col(src).isNull(), F.col("_rows") * F.col("w"))).alias(out) for out, src in location_cols])
    d_counts = d_side.agg(*[total(F.col(f"_null_{out}") * F.col("w")).alias(out) for out, _ in demand_cols])
    return unpivoted(e_counts, [c for c, _ in energy_cols + location_cols]) \
        .unionByName(unpivoted(d_counts, [c for c, _ in demand_cols]))


def rows_with_nulls(facts: DataFrame, table: str = "demand_charges") -> DataFrame:
    """Fact rows missing any price, with the names of the missing price columns."""
    id_col, prices = FACT_TABLES[table]
    flags = F.array(*[F.when(F.col(p).isNull(), F.lit(p)) for p in prices])
    any_null = reduce(lambda a, b: a | b, [F.col(p).isNull() for p in prices])
    return facts.where(any_null).select(
        F.col(id_col).alias("row_id"), "id_region", "anio", "mes",
        F.filter(flags, lambda x: x.isNotNull()).alias("null_columns"))


# -- duplicates ------------------------------------------------------------------

#: Tasks that compare rows.  Up to 200, Spark's shuffle also writes rows straight through without holding them.
COMPARING_TASKS = 100


def _equal_rows_together(facts: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt out by ``columns``, so that grouping by these holds a small share of the table per task.

    Nearly all rows differ.  Grouping them where they are read would hold each
    file split in memory and shuffle as much; and since rows shuffle well
    compressed, adaptive execution would merge them into few large tasks.
    """
    return facts.repartition(COMPARING_TASKS, *columns)


def duplicate_groups(energy: DataFrame, demand: DataFrame) -> DataFrame:
    """Groups of two or more fact rows equal in everything but surrogate id and load time."""
    out = []
    all_prices = ENERGY_MEASURES + DEMAND_MEASURES
    for table, df in (("energy_rates", energy), ("demand_charges", demand)):
        _, prices = FACT_TABLES[table]
        keys = ["id_region", "anio", "mes", *prices]
        groups = _equal_rows_together(df.select(*keys), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        out.append(groups.select(
            F.lit(table).alias("table_name"), "id_region", "anio", "mes",
            *[(F.col(p) if p in prices else F.lit(None).cast("decimal(10,4)")).alias(p) for p in all_prices],
            "n"))
    return out[0].unionByName(out[1])


def drop_duplicate_rows(facts: DataFrame, subset=None, id_column: str = "id_tarifa") -> DataFrame:
    """One row per group of rows equal in ``subset`` (all columns by default).

    With a subset, the kept row is the one with the smallest surrogate id.  The
    choice is an aggregate (``min_by``), so hot groups are combined map-side.
    """
    if subset is None:
        return _equal_rows_together(facts, *facts.columns).dropDuplicates()
    others = [c for c in facts.columns if c not in subset]
    kept = facts.groupBy(*subset).agg(
        F.min_by(F.struct(*others), F.col(id_column)).alias("_kept"))
    return kept.select(*subset, "_kept.*").select(*facts.columns)


# -- schema rules ----------------------------------------------------------------

def _any_null(*columns: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _too_long(**limits: int) -> Column:
    """Whether a text has more characters than its column may hold."""
    return reduce(lambda a, b: a | b, [
        F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False)) for c, limit in limits.items()])


def _violations(table: str, totals: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """One row per rule from a row that holds a sum for each."""
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations")) for rule in rules])))


def _location_violations(locations: DataFrame) -> DataFrame:
    """Each location is grouped by its id and by its place, in one pass over the table."""
    place, none = ("estado", "municipio", "division"), F.lit(None)
    by_id = F.struct(
        F.lit(True).alias("by_id"), "id_region", *[none.cast("string").alias(c) for c in place],
        _any_null("id_region", "estado", "municipio").cast("long").alias("not_null"),
        _too_long(estado=50, municipio=70, division=70).cast("long").alias("length"))
    by_place = F.struct(
        F.lit(False).alias("by_id"), none.cast("long").alias("id_region"), *place,
        F.lit(0).cast("long").alias("not_null"), F.lit(0).cast("long").alias("length"))
    groups = locations.select(F.inline(F.array(by_id, by_place))).groupBy("by_id", "id_region", *place).agg(
        F.count(F.lit(1)).alias("c"), F.sum("not_null").alias("not_null"), F.sum("length").alias("length"))
    is_id, shared = F.col("by_id"), F.col("c") > 1
    return _violations("locations", groups.agg(
        F.sum(F.when(is_id & (F.col("id_region").isNull() | shared), F.col("c"))).alias("primary_key"),
        F.sum(F.when(~is_id & ~_any_null(*place) & shared, F.col("c"))).alias("unique_location"),
        F.sum("not_null").alias("not_null"), F.sum("length").alias("length")),
        ("primary_key", "unique_location", "not_null", "length"))


def _fact_violations(table: str, facts: DataFrame, location_ids: DataFrame) -> DataFrame:
    """Rules about single rows are summed while rows are grouped by their id, in one pass over the table."""
    id_col, _ = FACT_TABLES[table]
    known = location_ids.withColumn("known", F.lit(True))
    groups = facts.select(id_col, "id_region", "mes").join(known, "id_region", "left").groupBy(id_col).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(_any_null(id_col, "id_region", "mes")).alias("not_null"),
        F.count_if(_too_long(mes=15)).alias("length"), F.count_if(F.col("known").isNull()).alias("foreign_key"))
    return _violations(table, groups.agg(
        F.sum(F.when(F.col(id_col).isNull() | (F.col("c") > 1), F.col("c"))).alias("primary_key"),
        *[F.sum(rule).alias(rule) for rule in ("not_null", "length", "foreign_key")]),
        ("primary_key", "not_null", "length", "foreign_key"))


def constraint_violations(locations: DataFrame, energy: DataFrame, demand: DataFrame) -> DataFrame:
    """Breaches of the stored schema per table and rule; a rule with none reports 0.

    Rules: ``primary_key`` (id NULL or repeated; each such row counts),
    ``unique_location`` (equal non-null state, municipality and division),
    ``not_null`` (ids, estado, municipio, mes), ``length`` (estado 50,
    municipio and division 70, mes 15 characters) and ``foreign_key`` (a fact
    whose location id is not in the dimension).  Each fact table is read once.
    """
    ids = locations.select("id_region").where(F.col("id_region").isNotNull()).distinct()
    return _location_violations(locations) \
        .unionByName(_fact_violations("energy_rates", energy, ids)) \
        .unionByName(_fact_violations("demand_charges", demand, ids))


def orphan_facts(energy: DataFrame, demand: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact rows whose location id is not in the dimension."""
    loc_ids = locations.select("id_region")
    out = []
    for table, df in (("energy_rates", energy), ("demand_charges", demand)):
        id_col, _ = FACT_TABLES[table]
        out.append(df.join(loc_ids, "id_region", "left_anti").select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), "id_region", "anio", "mes"))
    return out[0].unionByName(out[1])


def count_state_month(energy: DataFrame, locations: DataFrame, year: int, month: str,
                      estado: str) -> DataFrame:
    """Energy rows loaded for one state, month and year (exact matches); always one row."""
    ids = locations.where(F.col("estado") == F.lit(estado)).select("id_region")
    rows = energy.where((F.col("anio") == F.lit(year)) & (F.col("mes") == F.lit(month))) \
        .join(ids, "id_region", "left_semi")
    return rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(year).cast("int").alias("anio"), F.lit(month).alias("mes"),
        F.lit(estado).alias("estado"), "n")


def ingest_progress(energy: DataFrame, locations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per loaded (anio, mes): the furthest place in catalog order that has rows, and the row count.

    Rows are counted per location and month before they meet the places, so a
    location with a large share of the rows joins as a handful of counts.
    """
    place_pos = catalog.groupBy("estado", "municipio").agg(
        F.max(F.struct("estado_pos", "municipio_pos")).alias("pos"))
    places = locations.select("id_region", "estado", "municipio").join(place_pos, ["estado", "municipio"], "inner")
    matched = energy.groupBy("id_region", "anio", "mes").agg(F.count(F.lit(1)).alias("n")).join(places, "id_region", "inner")
    reached = matched.groupBy("anio", "mes").agg(
        F.max(F.struct(F.col("pos.estado_pos"), F.col("pos.municipio_pos"),
                       F.col("estado"), F.col("municipio"))).alias("r"),
        F.sum("n").alias("n_rows"))
    return reached.select("anio", "mes", "r.estado", "r.municipio", "r.estado_pos",
                          "r.municipio_pos", "n_rows")


def apply_location_changes(locations: DataFrame, facts: DataFrame, deleted_ids: DataFrame,
                           rekeyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cascade deletions and re-keyings of locations to a fact table.

    ``deleted_ids`` has ``id_region``; ``rekeyed`` maps ``id_region`` to
    ``new_id_region``.  Facts of deleted locations go, facts of re-keyed ones
    take the new id, other facts (orphans included) stay as they are.  Both
    change tables are keyed by location, so the joins are many-to-one.
    Returns the changed dimension and the changed facts.
    """
    def change(df: DataFrame) -> DataFrame:
        kept = df.join(deleted_ids.select("id_region"), "id_region", "left_anti")
        moved = kept.join(rekeyed.select("id_region", "new_id_region"), "id_region", "left")
        return moved.withColumn("id_region", F.coalesce("new_id_region", "id_region")) \
            .select(*df.columns)
    return change(locations), change(facts)


NULL_COUNTS_SQL = "WITH wide AS (" + wide.WIDE_ROWS_SQL + " WHERE e.anio = 2021)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM wide"
        for c in wide.WIDE_COLUMNS)

ROWS_WITH_NULLS_SQL = """
SELECT id_infraestructura AS row_id, id_region, anio, mes,
       list_filter([CASE WHEN distribucion IS NULL THEN 'distribucion' END,
                    CASE WHEN capacidad IS NULL THEN 'capacidad' END], lambda x: x IS NOT NULL) AS null_columns
FROM demand_charges WHERE distribucion IS NULL OR capacidad IS NULL
"""

DUPLICATE_GROUPS_SQL = """
SELECT 'energy_rates' AS table_name, id_region, anio, mes, base, intermedia, punta,
       NULL::DECIMAL(10,4) AS distribucion, NULL::DECIMAL(10,4) AS capacidad, count(*) AS n
FROM energy_rates GROUP BY id_region, anio, mes, base, intermedia, punta HAVING count(*) > 1
UNION ALL
SELECT 'demand_charges', id_region, anio, mes, NULL, NULL, NULL, distribucion, capacidad, count(*)
FROM demand_charges GROUP BY id_region, anio, mes, distribucion, capacidad HAVING count(*) > 1
"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT DISTINCT * FROM energy_rates
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH loc_ids AS (SELECT DISTINCT id_region FROM locations WHERE id_region IS NOT NULL)
SELECT 'locations' AS table_name, 'primary_key' AS rule,
       (SELECT coalesce(sum(c) FILTER (WHERE id_region IS NULL OR c > 1), 0)::BIGINT
        FROM (SELECT id_region, count(*) c FROM locations GROUP BY id_region)) AS violations
UNION ALL SELECT 'locations', 'unique_location',
       (SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0)::BIGINT FROM (
          SELECT count(*) c FROM locations
          WHERE estado IS NOT NULL AND municipio IS NOT NULL AND division IS NOT NULL
          GROUP BY estado, municipio, division))
UNION ALL SELECT 'locations', 'not_null',
       (SELECT count(*) FILTER (WHERE id_region IS NULL OR estado IS NULL OR municipio IS NULL) FROM locations)
UNION ALL SELECT 'locations', 'length',
       (SELECT count(*) FILTER (WHERE coalesce(length(estado) > 50, false) OR coalesce(length(municipio) > 70, false)
                                 OR coalesce(length(division) > 70, false)) FROM locations)
UNION ALL SELECT 'energy_rates', 'primary_key',
       (SELECT coalesce(sum(c) FILTER (WHERE id_tarifa IS NULL OR c > 1), 0)::BIGINT
        FROM (SELECT id_tarifa, count(*) c FROM energy_rates GROUP BY id_tarifa))
UNION ALL SELECT 'energy_rates', 'not_null',
       (SELECT count(*) FILTER (WHERE id_tarifa IS NULL OR id_region IS NULL OR mes IS NULL) FROM energy_rates)
UNION ALL SELECT 'energy_rates', 'length',
       (SELECT count(*) FILTER (WHERE coalesce(length(mes) > 15, false)) FROM energy_rates)
UNION ALL SELECT 'energy_rates', 'foreign_key',
       (SELECT count(*) FROM energy_rates e WHERE NOT EXISTS (SELECT 1 FROM loc_ids l WHERE l.id_region = e.id_region))
UNION ALL SELECT 'demand_charges', 'primary_key',
       (SELECT coalesce(sum(c) FILTER (WHERE id_infraestructura IS NULL OR c > 1), 0)::BIGINT
        FROM (SELECT id_infraestructura, count(*) c FROM demand_charges GROUP BY id_infraestructura))
UNION ALL SELECT 'demand_charges', 'not_null',
       (SELECT count(*) FILTER (WHERE id_infraestructura IS NULL OR id_region IS NULL OR mes IS NULL) FROM demand_charges)
UNION ALL SELECT 'demand_charges', 'length',
       (SELECT count(*) FILTER (WHERE coalesce(length(mes) > 15, false)) FROM demand_charges)
UNION ALL SELECT 'demand_charges', 'foreign_key',
       (SELECT count(*) FROM demand_charges e WHERE NOT EXISTS (SELECT 1 FROM loc_ids l WHERE l.id_region = e.id_region))
"""

ORPHAN_FACTS_SQL = """
SELECT 'energy_rates' AS table_name, id_tarifa AS row_id, id_region, anio, mes FROM energy_rates
WHERE id_region NOT IN (SELECT id_region FROM locations WHERE id_region IS NOT NULL)
UNION ALL
SELECT 'demand_charges', id_infraestructura, id_region, anio, mes FROM demand_charges
WHERE id_region NOT IN (SELECT id_region FROM locations WHERE id_region IS NOT NULL)
"""

COUNT_STATE_MONTH_SQL = """
SELECT 2021 AS anio, 'ENERO' AS mes, 'NUEVA ESPERANZA' AS estado, count(*) AS n
FROM energy_rates e
WHERE e.anio = 2021 AND e.mes = 'ENERO'
  AND EXISTS (SELECT 1 FROM locations l WHERE l.id_region = e.id_region AND l.estado = 'NUEVA ESPERANZA')
"""

INGEST_PROGRESS_SQL = """
WITH place AS (SELECT estado, municipio, max({'e': estado_pos, 'm': municipio_pos}) AS pos
               FROM municipality_catalog GROUP BY estado, municipio),
m AS (SELECT e.anio, e.mes, l.estado, l.municipio, p.pos.e AS estado_pos, p.pos.m AS municipio_pos
      FROM energy_rates e JOIN locations l ON l.id_region = e.id_region
      JOIN place p ON p.estado = l.estado AND p.municipio = l.municipio)
SELECT anio, mes,
       arg_max(estado, [estado_pos, municipio_pos]) AS estado,
       arg_max(municipio, [estado_pos, municipio_pos]) AS municipio,
       max(estado_pos) AS estado_pos,
       arg_max(municipio_pos, [estado_pos, municipio_pos]) AS municipio_pos,
       count(*) AS n_rows
FROM m GROUP BY anio, mes
"""
