"""Grouped price statistics over the wide rows.

All of them run on sums per location and month or year, each side weighted by
its partners' number, so none materialises the energy x demand product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import MEASURES
from ..functions.formatting import format_stats_sql
from . import wide


def division_monthly_means(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                           year: int | None = None) -> DataFrame:
    """Mean of each price per (anio, mes, division); mes is the energy row's text as stored."""
    stats = wide.wide_group_stats(energy, demand, locations, ["anio", "mes", "division"],
                                  stats=("n", "s"), year=year)
    return stats.select("anio", "mes", "division", *[wide.mean_of(m).alias(m) for m in MEASURES])


def state_month_profile(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                        year: int | None = None) -> DataFrame:
    """Mean, max and min of each price per (estado, mes), years pooled."""
    stats = wide.wide_group_stats(energy, demand, locations, ["estado", "mes"],
                                  stats=("n", "s", "max", "min"), year=year)
    cols = []
    for m in MEASURES:
        cols += [wide.mean_of(m).alias(f"{m}_mean"),
                 F.col(f"{m}__max").cast("double").alias(f"{m}_max"),
                 F.col(f"{m}__min").cast("double").alias(f"{m}_min")]
    return stats.select("estado", "mes", *cols)


def division_mean_of_means(monthly_means: DataFrame, measure: str = "base") -> DataFrame:
    """Unweighted mean per division of the monthly means (each month counts once)."""
    return monthly_means.groupBy("division").agg(F.avg(measure).alias(f"{measure}_mean"))


def segment_mean_variance(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                          year: int | None = None) -> DataFrame:
    """Mean and sample variance of each price per (estado, division)."""
    place = ["estado", "division"]
    spread = wide.wide_spread(energy, demand, locations, place, year=year)
    cols = []
    for m in MEASURES:
        own = F.col("measure") == F.lit(m)
        cols += [F.max(F.when(own, F.col(stat))).alias(f"{m}_{stat}") for stat in ("mean", "var")]
    return spread.groupBy(*place).agg(*cols)


def summary_stats(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                  year: int | None = None) -> DataFrame:
    """Overall mean, sample standard deviation, max and min of each price: five rows."""
    spread = wide.wide_spread(energy, demand, locations, year=year)
    return wide.measure_frame(energy.sparkSession).join(spread, "measure", "left").orderBy("measure_pos").select(
        "measure", "mean", F.sqrt("var").alias("stddev"), "max", "min")


def distinct_divisions(locations: DataFrame) -> DataFrame:
    """Distinct division values (NULL included) with the number of locations holding each."""
    return locations.groupBy("division").agg(F.count(F.lit(1)).alias("n_locations"))


# The price pairs shown as scatter views.
SCATTER_PAIRS = (("base", "intermedia"), ("base", "capacidad"),
                 ("intermedia", "punta"), ("capacidad", "distribucion"))


def scatter_pairs(monthly_means: DataFrame, pairs=SCATTER_PAIRS) -> DataFrame:
    """One row per monthly-mean row and price pair, with x and y the two means."""
    structs = [F.struct(F.lit(f"{a}_{b}").alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
               for a, b in pairs]
    return monthly_means.select("anio", "mes", "division", F.inline(F.array(*structs))) \
        .select("pair", "anio", "mes", "division", "x", "y")


_WIDE_ALL_YEARS = "WITH wide AS (" + wide.WIDE_ROWS_SQL + ")\n"

DIVISION_MONTHLY_MEANS_SQL = _WIDE_ALL_YEARS + """
SELECT anio_x AS anio, mes_x AS mes, division,
       avg(base::DOUBLE) AS base, avg(intermedia::DOUBLE) AS intermedia, avg(punta::DOUBLE) AS punta,
       avg(distribucion::DOUBLE) AS distribucion, avg(capacidad::DOUBLE) AS capacidad
FROM wide GROUP BY anio_x, mes_x, division
"""

STATE_MONTH_PROFILE_SQL = _WIDE_ALL_YEARS + """
SELECT estado, mes_x AS mes,
""" + ",\n".join(
    f"  avg({m}::DOUBLE) AS {m}_mean, max({m})::DOUBLE AS {m}_max, min({m})::DOUBLE AS {m}_min"
    for m in MEASURES) + """
FROM wide GROUP BY estado, mes_x
"""

DIVISION_MEAN_OF_MEANS_SQL = "WITH monthly AS (" + DIVISION_MONTHLY_MEANS_SQL + """)
SELECT division, avg(base) AS base_mean FROM monthly GROUP BY division
"""

SEGMENT_MEAN_VARIANCE_SQL = _WIDE_ALL_YEARS + """
SELECT estado, division,
""" + ",\n".join(f"  avg({m}::DOUBLE) AS {m}_mean, var_samp({m}::DOUBLE) AS {m}_var" for m in MEASURES) + """
FROM wide GROUP BY estado, division
"""

SUMMARY_STATS_SQL = _WIDE_ALL_YEARS + "\n UNION ALL\n".join(
    f"SELECT '{m}' AS measure, avg({m}::DOUBLE) AS mean, stddev_samp({m}::DOUBLE) AS stddev, "
    f"max({m})::DOUBLE AS max, min({m})::DOUBLE AS min FROM wide" for m in MEASURES)

DISTINCT_DIVISIONS_SQL = """
SELECT division, count(*) AS n_locations FROM locations GROUP BY division
"""

SCATTER_PAIRS_SQL = "WITH monthly AS (" + DIVISION_MONTHLY_MEANS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}_{b}' AS pair, anio, mes, division, {a} AS x, {b} AS y FROM monthly"
    for a, b in SCATTER_PAIRS)

FORMAT_STATS_SQL = format_stats_sql(SUMMARY_STATS_SQL)
