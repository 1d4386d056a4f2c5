"""Wide rows: energy facts paired with the demand facts of the same location and year.

The tariff model stores energy rates and demand charges in separate fact
tables.  The analysis works on *wide rows*: every energy row paired with every
demand row of the same ``(id_region, anio)``, months not matched, then joined
to the location.  A location with twelve months on each side gives 144 rows.

Materialising that product is only done where the pairs themselves are the
result (:func:`join_facts`, :func:`wide_rows`).  Every statistic over wide rows
is computed *factorised* instead: the demand side is reduced to one row of
sufficient statistics per ``(id_region, anio)``, the energy side to one per
``(id_region, anio, mes)``, both partially on each partition before any
shuffle, and the two meet many-to-one, each weighted by the other's row
count.  The work is linear in the fact rows, and a hot location (one key
holding a large share of the rows) reaches the join as a handful of rows,
instead of costing the square of its rows.

Sums of prices are taken on the stored ``decimal(10,4)`` values, so they are
exact and means are the exact sum over the count.  Variances add squared
deviations from means (:func:`wide_spread`), never differences of large sums
of squares, so prices far above their spread keep their digits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from ..tables import DEMAND_MEASURES, ENERGY_MEASURES, MEASURES

KEY = ["id_region", "anio"]

WIDE_COLUMNS = [
    "id_tarifa", "id_region", "anio_x", "mes_x", "base", "intermedia", "punta", "loaded_at_x",
    "id_infraestructura", "anio_y", "mes_y", "distribucion", "capacidad", "loaded_at_y",
    "estado", "municipio", "division",
]

# Row-count weights as decimals, so weighted price sums (and so the means) stay
# exact.  Sums of squares only feed variances, which are computed in double
# precision anyway, so they are summed as doubles: decimal squares of
# decimal(10,4) prices exceed a long and are several times slower.
_WEIGHT = "decimal(16,0)"


def for_year(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of one year, or all rows when ``year`` is None."""
    return df if year is None else df.where(F.col("anio") == F.lit(year))


#: Tasks that pair one year's rows, and the energy rows of one location and year that a task takes at a time.
PAIRING_TASKS, SLICE_ROWS = 32, 50_000


def dealt_for_pairing(energy: DataFrame, demand: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt out by location, year and ``_slice``, for :func:`join_facts` with ``sliced``.

    The product has many times the rows of its inputs, so tasks of the usual
    input size would be too large, and a location with many repeated loads
    would keep one task busy alone.  Its energy rows are cut into slices by
    their id; each slice meets a copy of the location's few demand rows.
    """
    busy = F.broadcast(energy.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > SLICE_ROWS))
    slices = F.coalesce(F.ceil(F.col("_rows") / SLICE_ROWS), F.lit(1)).cast("int")
    e = energy.join(busy, KEY, "left").withColumn("_slice", F.pmod(F.hash("id_tarifa"), slices))
    d = demand.join(busy, KEY, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    return tuple(side.select(*columns, "_slice").repartition(PAIRING_TASKS, *KEY, "_slice")
                 for side, columns in ((e, energy.columns), (d, demand.columns)))


def join_facts(energy: DataFrame, demand: DataFrame, year: int | None = None,
               align_months: bool = False, sliced: bool = False) -> DataFrame:
    """Pair energy rows with demand rows of the same location and year.

    Clashing names take ``_x`` (energy) and ``_y`` (demand).  With
    ``align_months`` the month text must match too.  Rows without a partner
    drop out.  The join is a shuffle join on ``(id_region, anio)``; adaptive
    execution splits a skewed location across several tasks.  ``sliced``
    tables come from :func:`dealt_for_pairing` and are not shuffled again.
    """
    e = for_year(energy, year).withColumnsRenamed(
        {"anio": "anio_x", "mes": "mes_x", "loaded_at": "loaded_at_x"})
    d = for_year(demand, year).withColumnsRenamed(
        {"id_region": "_d_region", "anio": "anio_y", "mes": "mes_y", "loaded_at": "loaded_at_y"})
    cond = (e["id_region"] == d["_d_region"]) & (e["anio_x"] == d["anio_y"])
    if align_months:
        cond = cond & (e["mes_x"] == d["mes_y"])
    if sliced:
        d = d.withColumnRenamed("_slice", "_d_slice")
        return e.join(d, cond & (e["_slice"] == d["_d_slice"]), "inner").drop("_d_region", "_slice", "_d_slice")
    return e.join(d, cond, "inner").drop("_d_region")


def join_locations(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach estado, municipio and division by ``id_region``; orphans drop out.

    The location dimension is small next to the facts, so the planner
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    loc = locations.select("id_region", "estado", "municipio", "division")
    return facts.join(loc, "id_region", "inner").select(*facts.columns, "estado", "municipio", "division")


def wide_rows(energy: DataFrame, demand: DataFrame, locations: DataFrame,
              year: int | None = None, align_months: bool = False) -> DataFrame:
    """The materialised wide rows (see the module docstring).

    Demand rows get their location before they are paired, so only fact rows
    are shuffled and sorted, never the product.
    """
    placed = join_locations(for_year(demand, year), locations)
    return join_facts(energy, placed, year, align_months).select(*WIDE_COLUMNS)


# ---------------------------------------------------------------------------
# Factorised statistics
# ---------------------------------------------------------------------------

def demand_by_key(demand: DataFrame, year: int | None = None) -> DataFrame:
    """One row per (id_region, anio): demand row count and per-price sufficient statistics."""
    aggs = [F.count(F.lit(1)).alias("d_rows")]
    for m in DEMAND_MEASURES:
        c = F.col(m)
        aggs += [
            F.count(c).alias(f"{m}__n"),
            F.sum(c).alias(f"{m}__s"),
            F.max(c).alias(f"{m}__max"),
            F.min(c).alias(f"{m}__min"),
        ]
    return for_year(demand, year).groupBy(*KEY).agg(*aggs)


def energy_by_month(energy: DataFrame, year: int | None = None) -> DataFrame:
    """One row per (id_region, anio, mes): energy row count and per-price sufficient statistics.

    The aggregation is partial on each partition before its shuffle, so a
    location holding a large share of the rows (repeated loads) arrives as a
    handful of rows instead of all of them.
    """
    aggs = [F.count(F.lit(1)).alias("e_rows")]
    for m in ENERGY_MEASURES:
        c = F.col(m)
        aggs += [
            F.count(c).alias(f"{m}__n"),
            F.sum(c).alias(f"{m}__s"),
            F.max(c).alias(f"{m}__max"),
            F.min(c).alias(f"{m}__min"),
        ]
    return for_year(energy, year).groupBy(*KEY, "mes").agg(*aggs)


def paired_energy(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                  year: int | None = None) -> DataFrame:
    """Energy statistics per location and month, for keys with a demand partner and a location.

    Each row stands for ``e_rows * d_rows`` wide rows: the energy side's sums
    count once per demand row of the location-year and the demand side's
    sums once per energy row of the month.  Any aggregate over wide rows
    grouped by ``anio``, ``mes`` or location columns is computed from these
    rows alone (see :func:`moment_columns`).
    """
    loc = locations.select("id_region", "estado", "municipio", "division")
    return energy_by_month(energy, year).join(demand_by_key(demand, year), KEY, "inner") \
        .join(loc, "id_region", "inner")


@dataclass(frozen=True)
class Moments:
    """Aggregate columns of one price over wide rows: count, exact sums, extremes."""

    n: Column
    s: Column
    max: Column
    min: Column


def _moment_aggs(m: str) -> Moments:
    # Each statistic of one side is repeated once per row of the other side.
    other = F.col("d_rows") if m in ENERGY_MEASURES else F.col("e_rows")
    w = other.cast(_WEIGHT)
    return Moments(
        n=F.sum(F.col(f"{m}__n") * other),
        s=F.sum(F.col(f"{m}__s") * w),
        max=F.max(F.col(f"{m}__max")),
        min=F.min(F.col(f"{m}__min")),
    )


def moment_columns(measures=MEASURES, stats=("n", "s", "max", "min")) -> list[Column]:
    """Aggregate expressions ``<measure>__<stat>`` over :func:`paired_energy` rows."""
    out = []
    for m in measures:
        mom = _moment_aggs(m)
        for st in stats:
            out.append(getattr(mom, st).alias(f"{m}__{st}"))
    return out


def mean_of(m: str) -> Column:
    """Mean from the moment columns: exact decimal sum over the count."""
    n = F.col(f"{m}__n")
    return F.when(n > 0, F.col(f"{m}__s").cast("double") / n.cast("double"))


def wide_group_stats(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                     group_cols, measures=MEASURES, stats=("n", "s", "max", "min"),
                     year: int | None = None) -> DataFrame:
    """Per-group moment columns of the wide rows, grouped by energy or location columns."""
    paired = paired_energy(energy, demand, locations, year)
    return paired.groupBy(*group_cols).agg(*moment_columns(measures, stats))


def _deviations_by_key(facts: DataFrame, measures, rows: str) -> DataFrame:
    """Per (id_region, anio): row count, and each price's count, sum, extremes and squared deviations."""
    aggs = [F.count(F.lit(1)).alias(rows)]
    for m in measures:
        c = F.col(m)
        aggs.append(F.struct(
            F.count(c).alias("n"), F.sum(c).alias("s"), F.max(c).alias("max"), F.min(c).alias("min"),
            (F.var_pop(c.cast("double")) * F.count(c)).alias("dev")).alias(m))
    return facts.groupBy(*KEY).agg(*aggs)


def wide_spread(energy: DataFrame, demand: DataFrame, locations: DataFrame, group_cols=(),
                measures=MEASURES, year: int | None = None) -> DataFrame:
    """``(*group_cols, measure, n, mean, var, max, min)`` of each price over the wide rows.

    ``var`` is the sample variance (divisor n - 1), NULL with fewer than two
    values.  Groups are named by location columns.  A group's squared
    deviations are those inside each location-year plus those of the
    location-years' means from the group's mean.  The table of location-years
    is checkpointed, so the facts are read once for both passes.
    """
    shared_dir(energy.sparkSession)
    loc = locations.select("id_region", *group_cols)
    keyed = _deviations_by_key(for_year(energy, year), ENERGY_MEASURES, "e_rows") \
        .join(_deviations_by_key(for_year(demand, year), DEMAND_MEASURES, "d_rows"), KEY) \
        .join(loc, "id_region")
    prices = [F.struct(F.lit(m).alias("measure"),
                       F.col("d_rows" if m in ENERGY_MEASURES else "e_rows").alias("w"),
                       *[F.col(f"{m}.{f}").cast(t).alias(f) for f, t in
                         (("n", "long"), ("s", "decimal(24,4)"), ("max", "double"), ("min", "double"),
                          ("dev", "double"))]) for m in measures]
    parts = keyed.select(*group_cols, F.inline(F.array(*prices))).checkpoint(eager=True)
    group = [*group_cols, "measure"]
    n = F.sum(F.col("n") * F.col("w"))
    totals = parts.groupBy(*group).agg(
        n.alias("n"), (F.sum(F.col("s") * F.col("w").cast(_WEIGHT)).cast("double") / F.nullif(n, F.lit(0))).alias("mean"),
        F.max("max").alias("max"), F.min("min").alias("min"))
    same = reduce(lambda a, b: a & b, [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in group])
    off = F.col("p.s").cast("double") / F.col("p.n") - F.col("t.mean")
    deviations = parts.where(F.col("n") > 0).alias("p").join(totals.alias("t"), same) \
        .groupBy(*[F.col(f"p.{c}").alias(c) for c in group]) \
        .agg(F.sum(F.col("p.w") * (F.col("p.dev") + F.col("p.n") * off * off)).alias("dev"))
    same = reduce(lambda a, b: a & b, [F.col(f"t.{c}").eqNullSafe(F.col(f"d.{c}")) for c in group])
    var = F.when(F.col("t.max") == F.col("t.min"), F.lit(0.0)).otherwise(F.col("d.dev") / (F.col("t.n") - 1))
    return totals.alias("t").join(deviations.alias("d"), same, "left").select(
        *[F.col(f"t.{c}") for c in group], "t.n", "t.mean", F.when(F.col("t.n") >= 2, var).alias("var"),
        "t.max", "t.min")


# ---------------------------------------------------------------------------
# Weighted values: the multiset of one price over the wide rows
# ---------------------------------------------------------------------------

def _values_by_key(df: DataFrame, measures, transform=None) -> DataFrame:
    """``(id_region, anio, measure, value, c)``: how often each non-null value occurs per key."""
    structs = []
    for m in measures:
        v = F.col(m).cast("double")
        if transform is not None:
            v = transform(v)
        structs.append(F.struct(F.lit(m).alias("measure"), v.alias("value")))
    return df.select(*KEY, F.inline(F.array(*structs))).where(F.col("value").isNotNull()) \
        .groupBy(*KEY, "measure", "value").agg(F.count(F.lit(1)).alias("c"))


def weighted_values(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                    year: int | None = None, measures=MEASURES, transform=None) -> DataFrame:
    """``(measure, value, cnt)``: each distinct price value and how many wide rows hold it.

    An energy value is held by as many wide rows as its location-year has demand
    rows, and a demand value by as many as the location-year has energy rows
    (both counted with the location join).  ``transform`` maps the double value
    first (for example ``log1p``).  Nulls are skipped.  Values are counted per
    location-year before the weights are joined, so the join sees distinct
    values, not fact rows.
    """
    e = for_year(energy, year)
    d = for_year(demand, year)
    loc_ids = locations.select("id_region")
    e_loc = e.join(loc_ids, "id_region", "inner")
    parts = []
    em = [m for m in measures if m in ENERGY_MEASURES]
    dm = [m for m in measures if m in DEMAND_MEASURES]
    if em:
        d_rows = d.groupBy(*KEY).agg(F.count(F.lit(1)).alias("w"))
        parts.append(_values_by_key(e_loc, em, transform).join(d_rows, KEY, "inner"))
    if dm:
        e_rows = e_loc.groupBy(*KEY).agg(F.count(F.lit(1)).alias("w"))
        parts.append(_values_by_key(d, dm, transform).join(e_rows, KEY, "inner"))
    values = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return values.groupBy("measure", "value").agg(F.sum(F.col("c") * F.col("w")).alias("cnt"))


def staged_values(energy: DataFrame, demand: DataFrame, locations: DataFrame,
                  year: int | None = None, measures=MEASURES, transform=None) -> DataFrame:
    """:func:`weighted_values`, computed once and checkpointed to the cluster's shared folder.

    Quantile, outlier, histogram and density reports read the weighted values
    several times (split points, ranks, fences, counts).  Staging them means
    the fact tables are scanned and paired once; every later step reads the
    small table of distinct values, and a lost executor recomputes only from it.
    """
    shared_dir(energy.sparkSession)
    return weighted_values(energy, demand, locations, year, measures, transform).checkpoint(eager=True)


def measure_frame(spark, measures=MEASURES) -> DataFrame:
    """One row per measure name, in the given order, with its position."""
    rows = F.array(*[F.struct(F.lit(i + 1).alias("measure_pos"), F.lit(m).alias("measure"))
                     for i, m in enumerate(measures)])
    return spark.range(1).select(F.inline(rows))


# Wide rows of one year, as DuckDB SQL over views named like the tables.
WIDE_ROWS_SQL = """
SELECT e.id_tarifa, e.id_region, e.anio AS anio_x, e.mes AS mes_x, e.base, e.intermedia, e.punta,
       e.loaded_at AS loaded_at_x, d.id_infraestructura, d.anio AS anio_y, d.mes AS mes_y,
       d.distribucion, d.capacidad, d.loaded_at AS loaded_at_y, l.estado, l.municipio, l.division
FROM energy_rates e
JOIN demand_charges d ON e.id_region = d.id_region AND e.anio = d.anio
JOIN locations l ON l.id_region = e.id_region
"""
