"""Orderings, rankings and top-k reports.

Rankings run on already aggregated rows (one per state, or per division and
month), so the ordering windows see a bounded number of rows; top-k filters on
``row_number`` let Spark apply the limit before the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.months import month_ordinal, month_start_date
from ..tables import MEASURES
from . import aggregates, wide


def top_states_by_max(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                      price: str = "base", k: int = 10) -> DataFrame:
    """The k states with the highest maximum of ``price``; ties by state name."""
    stats = wide.wide_group_stats(energy, demand, locations, ["estado"], [price], ("max",))
    ranked = stats.where(F.col(f"{price}__max").isNotNull()) \
        .select("estado", F.col(f"{price}__max").cast("double").alias("max_value"))
    order = Window.orderBy(F.desc("max_value"), F.asc("estado"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("rank", "estado", "max_value")


def bottom_states_by_min(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                         price: str = "distribucion", k: int = 10) -> DataFrame:
    """The k states with the lowest positive state-month minimum of ``price``.

    The positivity filter runs on each state-month minimum, so one zero price
    removes its whole state-month from the ranking.
    """
    stats = wide.wide_group_stats(energy, demand, locations, ["estado", "mes"], [price], ("min",))
    monthly_min = F.col(f"{price}__min").cast("double")
    per_state = stats.where(monthly_min > 0).groupBy("estado") \
        .agg(F.min(monthly_min).alias("min_value"))
    order = Window.orderBy(F.asc("min_value"), F.asc("estado"))
    return per_state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("rank", "estado", "min_value")


def division_trend(monthly_means: DataFrame, measures=MEASURES) -> DataFrame:
    """Monthly division means as dated series, numbered by date, division, then month text.

    Rows whose month text is not a month name have no date; the year breaks
    their ties so the numbering is a total order.
    """
    dated = monthly_means.withColumn("fecha", month_start_date("anio", "mes"))
    order = Window.orderBy(F.asc_nulls_last("fecha"), F.asc_nulls_last("division"), F.asc("mes"),
                           F.asc("anio"))
    return dated.withColumn("seq", F.row_number().over(order)) \
        .select("seq", "fecha", "anio", "mes", "division", *measures)


def calendar_sort(profile: DataFrame, measure: str = "base") -> DataFrame:
    """State-month profile ordered by state, then calendar month (unknown names last)."""
    with_ord = profile.withColumn("month_ord", month_ordinal("mes"))
    order = Window.orderBy(F.asc("estado"), F.asc_nulls_last("month_ord"), F.asc("mes"))
    return with_ord.withColumn("seq", F.row_number().over(order)).select(
        "seq", "estado", "mes", "month_ord",
        f"{measure}_mean", f"{measure}_max", f"{measure}_min")


def preview_rows(facts: DataFrame, n: int = 5, id_column: str = "id_tarifa") -> DataFrame:
    """The n rows with the smallest surrogate id (a top-k, not a full sort)."""
    return facts.orderBy(id_column).limit(n)


_WIDE_ALL_YEARS = "WITH wide AS (" + wide.WIDE_ROWS_SQL + ")\n"

TOP_STATES_BY_MAX_SQL = _WIDE_ALL_YEARS + """
SELECT CAST(row_number() OVER (ORDER BY max_value DESC, estado) AS INTEGER) AS rank, estado, max_value
FROM (SELECT estado, max(base)::DOUBLE AS max_value FROM wide WHERE base IS NOT NULL GROUP BY estado)
ORDER BY rank LIMIT 10
"""

BOTTOM_STATES_BY_MIN_SQL = _WIDE_ALL_YEARS + """
SELECT CAST(row_number() OVER (ORDER BY min_value, estado) AS INTEGER) AS rank, estado, min_value
FROM (SELECT estado, min(m) AS min_value
      FROM (SELECT estado, mes_x, min(distribucion)::DOUBLE AS m FROM wide GROUP BY estado, mes_x)
      WHERE m > 0 GROUP BY estado)
ORDER BY rank LIMIT 10
"""

_MONTH_CASE = "CASE mes " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(
        ("ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
         "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE"), start=1)) + " END"

DIVISION_TREND_SQL = "WITH monthly AS (" + aggregates.DIVISION_MONTHLY_MEANS_SQL + """),
dated AS (SELECT *, CASE WHEN (""" + _MONTH_CASE + """) IS NOT NULL
                   THEN make_date(anio, (""" + _MONTH_CASE + """), 1) END AS fecha FROM monthly)
SELECT CAST(row_number() OVER (ORDER BY fecha NULLS LAST, division NULLS LAST, mes, anio) AS INTEGER) AS seq,
       fecha, anio, mes, division, base, intermedia, punta, distribucion, capacidad
FROM dated
"""

CALENDAR_SORT_SQL = "WITH profile AS (" + aggregates.STATE_MONTH_PROFILE_SQL + """),
o AS (SELECT *, CAST(""" + _MONTH_CASE + """ AS INTEGER) AS month_ord FROM profile)
SELECT CAST(row_number() OVER (ORDER BY estado, month_ord NULLS LAST, mes) AS INTEGER) AS seq,
       estado, mes, month_ord, base_mean, base_max, base_min
FROM o
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM energy_rates ORDER BY id_tarifa LIMIT 5
"""
