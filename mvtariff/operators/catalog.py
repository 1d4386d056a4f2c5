"""The ordered catalog of places (state -> municipality -> divisions) and the
collection plans derived from it.

Order lives in explicit position columns (``estado_pos``, ``municipio_pos``,
``division_pos``), never in the physical row order.  Representatives and modal
lists are aggregations (``min``/``max`` of structs, ``max_by``), so a state with
far more municipalities than the others is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.months import month_name, month_ordinal
from . import sampling
from .distributions import attach
from .numbering import numbered

CATALOG_COLUMNS = ["estado", "estado_pos", "municipio", "municipio_pos", "divisiones"]


def catalog_triples(catalog: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per catalog row and division entry, with ``division_pos`` from 1.

    With ``keep_empty`` a municipality with an empty list gives one row with a
    NULL division and position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return catalog.select("estado", "estado_pos", "municipio", "municipio_pos",
                          explode("divisiones").alias("p", "division")) \
        .select("estado", "estado_pos", "municipio", "municipio_pos",
                (F.col("p") + 1).cast("int").alias("division_pos"), "division")


def catalog_flatten(catalog: DataFrame) -> DataFrame:
    """Ordered (state, municipality, division) triples, numbered 1.. in catalog order."""
    triples = catalog_triples(catalog)
    return numbered(triples, ["estado_pos", "municipio_pos", "division_pos"], "seq").select(
        "seq", "estado", "estado_pos", "municipio", "municipio_pos", "division_pos", "division")


def catalog_nest(triples: DataFrame) -> DataFrame:
    """One row per (estado, municipio_pos) with its divisions in ``division_pos`` order."""
    nested = triples.groupBy("estado", "estado_pos", "municipio", "municipio_pos").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("division_pos", "division")))).alias("d"))
    return nested.select("estado", "estado_pos", "municipio", "municipio_pos",
                         F.transform("d", lambda x: x["division"]).alias("divisiones"))


def division_representatives(catalog: DataFrame, keep_all: bool = False) -> DataFrame:
    """The first municipality of each division in each state.

    A municipality that is first for several divisions keeps only the one it
    lists last (by first appearance in its list); ``keep_all`` keeps them all.
    """
    firsts = catalog_triples(catalog).groupBy("estado", "estado_pos", "municipio", "municipio_pos", "division") \
        .agg(F.min("division_pos").alias("first_pos"))
    reps = firsts.groupBy("estado", "division").agg(
        F.min(F.struct("municipio_pos", "first_pos", "estado_pos", "municipio")).alias("r"))
    reps = reps.select("estado", "division", "r.*")
    if keep_all:
        kept = reps
    else:
        kept = reps.groupBy("estado", "estado_pos", "municipio", "municipio_pos").agg(
            F.max_by("division", "first_pos").alias("division"))
    return kept.select("estado", "estado_pos", "municipio", "municipio_pos", "division")


def non_modal_municipalities(catalog: DataFrame) -> DataFrame:
    """Municipalities whose ordered division list differs from their state's most common one.

    A tie between lists goes to the list whose first municipality comes first.
    """
    places = catalog.dropDuplicates(["estado", "municipio_pos"])
    lists = places.groupBy("estado", "divisiones").agg(
        F.count(F.lit(1)).alias("n"), F.min("municipio_pos").alias("first_pos"))
    modal = lists.groupBy("estado").agg(
        F.max_by("divisiones", F.struct(F.col("n"), -F.col("first_pos"))).alias("modal_divisiones"))
    return places.join(modal, "estado").where(F.col("divisiones") != F.col("modal_divisiones")) \
        .select("estado", "municipio", "municipio_pos", "divisiones", "modal_divisiones")


def _months_from(start_ordinal) -> DataFrame:
    return F.explode(F.sequence(start_ordinal, F.lit(12)))


def collection_grid(catalog: DataFrame, year: int) -> DataFrame:
    """Every catalog place and division with every month of ``year``: the pages a full load expects."""
    triples = catalog_triples(catalog, keep_empty=True)
    return triples.select(
        F.lit(year).cast("int").alias("anio"), _months_from(F.lit(1)).alias("month_num"),
        "estado", "municipio", "municipio_pos", "division_pos", "division") \
        .select("anio", F.col("month_num").cast("int").alias("month_num"),
                month_name("month_num").alias("mes"),
                "estado", "municipio", "municipio_pos", "division_pos", "division")


def resume_from_state(catalog: DataFrame, estado: str) -> DataFrame:
    """Catalog rows from ``estado`` on, in list order; no rows if the state is absent."""
    marker = catalog.where(F.col("estado") == F.lit(estado)).agg(F.min("estado_pos").alias("_from"))
    return attach(catalog, marker).where(F.col("estado_pos") >= F.col("_from")) \
        .select(*CATALOG_COLUMNS)


def collection_plan(catalog: DataFrame, year: int, start_month: str) -> DataFrame:
    """Representative places x months from ``start_month`` to December; none for an unknown month."""
    reps = division_representatives(catalog)
    start = month_ordinal(F.lit(start_month))
    return reps.select("*", _months_from(start).alias("month_num")).select(
        F.lit(year).cast("int").alias("anio"), month_name("month_num").alias("mes"),
        F.col("month_num").cast("int").alias("month_num"),
        "estado", "estado_pos", "municipio", "municipio_pos", "division")


def sampled_collection_plan(catalog: DataFrame, year: int, month: str, k: int = 20,
                            seed: int = 42) -> DataFrame:
    """Pages of a sampled load: up to k seeded municipalities per state, each with its divisions."""
    sample = sampling.sample_per_state(catalog, k, seed)
    return catalog_triples(sample, keep_empty=True).select(
        F.lit(year).cast("int").alias("anio"), F.lit(month).alias("mes"),
        "estado", "municipio", "municipio_pos", "division_pos", "division")


_MONTHS_SQL = "months(month_num, mes) AS (VALUES " + ", ".join(
    f"({i}, '{m}')" for i, m in enumerate(
        ("ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
         "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE"), start=1)) + ")"

_TRIPLES_SQL = """triples AS (
  SELECT estado, estado_pos, municipio, municipio_pos, CAST(u.i AS INTEGER) AS division_pos, divisiones[u.i] AS division
  FROM municipality_catalog, LATERAL (SELECT unnest(range(1, len(divisiones) + 1)) AS i) u)"""

CATALOG_FLATTEN_SQL = "WITH " + _TRIPLES_SQL + """
SELECT row_number() OVER (ORDER BY estado_pos, municipio_pos, division_pos) AS seq,
       estado, estado_pos, municipio, municipio_pos, division_pos, division
FROM triples
"""

_REPRESENTATIVES_SQL = _TRIPLES_SQL + """,
firsts AS (SELECT estado, estado_pos, municipio, municipio_pos, division, min(division_pos) AS first_pos
           FROM triples GROUP BY ALL),
reps AS (SELECT estado, division, arg_min(municipio_pos, municipio_pos) AS municipio_pos
         FROM firsts GROUP BY estado, division),
rep_rows AS (SELECT f.* FROM firsts f JOIN reps r USING (estado, division, municipio_pos)),
kept AS (SELECT estado, estado_pos, municipio, municipio_pos, arg_max(division, first_pos) AS division
         FROM rep_rows GROUP BY estado, estado_pos, municipio, municipio_pos)"""

DIVISION_REPRESENTATIVES_SQL = "WITH " + _REPRESENTATIVES_SQL + """
SELECT estado, estado_pos, municipio, municipio_pos, division FROM kept
"""

NON_MODAL_MUNICIPALITIES_SQL = """
WITH places AS (SELECT DISTINCT ON (estado, municipio_pos) * FROM municipality_catalog),
lists AS (SELECT estado, divisiones, count(*) AS n, min(municipio_pos) AS first_pos FROM places GROUP BY ALL),
modal AS (SELECT estado, arg_max(divisiones, [n, -first_pos]) AS modal_divisiones FROM lists GROUP BY estado)
SELECT p.estado, p.municipio, p.municipio_pos, p.divisiones, m.modal_divisiones
FROM places p JOIN modal m USING (estado) WHERE p.divisiones <> m.modal_divisiones
"""

COLLECTION_GRID_SQL = "WITH " + _MONTHS_SQL + """,
triples AS (
  SELECT estado, municipio, municipio_pos, CAST(u.i AS INTEGER) AS division_pos, divisiones[u.i] AS division
  FROM municipality_catalog, LATERAL (SELECT unnest(range(1, len(divisiones) + 1)) AS i) u
  UNION ALL
  SELECT estado, municipio, municipio_pos, NULL, NULL FROM municipality_catalog WHERE len(divisiones) = 0)
SELECT 2021 AS anio, month_num, mes, estado, municipio, municipio_pos, division_pos, division
FROM triples, months
"""

RESUME_FROM_STATE_SQL = """
SELECT * FROM municipality_catalog
WHERE estado_pos >= (SELECT min(estado_pos) FROM municipality_catalog WHERE estado = 'SABINAS')
"""

COLLECTION_PLAN_SQL = "WITH " + _MONTHS_SQL + ", " + _REPRESENTATIVES_SQL + """
SELECT 2021 AS anio, mes, month_num, estado, estado_pos, municipio, municipio_pos, division
FROM kept, months WHERE month_num >= 7
"""

CATALOG_NEST_SQL = """
SELECT estado, estado_pos, municipio, municipio_pos, divisiones
FROM (SELECT DISTINCT * FROM municipality_catalog) WHERE len(divisiones) > 0
"""
