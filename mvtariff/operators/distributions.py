"""Distributions of the prices over the wide rows: quantiles, fences, outliers,
box-plot numbers, histograms, kernel density and correlations.

Everything starts from the *weighted values* of :func:`wide.weighted_values`:
one row per distinct price value with the number of wide rows that hold it.
The energy x demand product is never built, and a hot location only raises
a count.

Exact quantiles use a distributed rank: distinct values are cut into value
buckets at approximate split points, bucket totals (a few hundred rows) give
each bucket's rank offset, and a running sum inside each bucket gives every
value its rank range.  No task ever holds all values of a price.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from ..tables import DEMAND_MEASURES, ENERGY_MEASURES, MEASURES
from . import wide
from .aggregates import DIVISION_MONTHLY_MEANS_SQL

BUCKETS = 64
BINS = 50
GRID_POINTS = 1000
BANDWIDTH_FACTOR = 0.3
#: Cells of the fast Gauss transform in one bandwidth, and terms of its series.
CELLS_PER_BANDWIDTH = 16
SERIES_TERMS = 16
#: Bandwidths from which on exp(-z^2 / 2) is zero in double precision.
KERNEL_REACH = 39


# -- distributed exact rank ---------------------------------------------------------

def ranked_values(values: DataFrame, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Rank ranges of weighted values.

    ``values`` has ``(measure, value, cnt)``.  Returns ``(ranked, totals)``:
    ``ranked`` adds ``rank_lo`` and ``rank_hi``, the 1-based inclusive range of
    ranks the value occupies in sorted order; ``totals`` has ``(measure, n)``.
    """
    probs = [i / buckets for i in range(1, buckets)]
    splits = values.groupBy("measure").agg(
        F.percentile_approx("value", probs, 10000).alias("splits"))
    tagged = values.join(F.broadcast(splits), "measure").withColumn(
        "bucket", F.size(F.filter("splits", lambda s: s < F.col("value")))).drop("splits")
    per_bucket = tagged.groupBy("measure", "bucket").agg(F.sum("cnt").alias("bucket_cnt"))
    before = Window.partitionBy("measure").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "measure", "bucket", F.coalesce(F.sum("bucket_cnt").over(before), F.lit(0)).alias("offset"))
    totals = per_bucket.groupBy("measure").agg(F.sum("bucket_cnt").alias("n"))
    running = Window.partitionBy("measure", "bucket").orderBy("value") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tagged.join(F.broadcast(offsets), ["measure", "bucket"]) \
        .withColumn("rank_hi", F.col("offset") + F.sum("cnt").over(running)) \
        .withColumn("rank_lo", F.col("rank_hi") - F.col("cnt") + F.lit(1)) \
        .select("measure", "value", "cnt", "rank_lo", "rank_hi")
    return ranked, totals


def quantiles(ranked: DataFrame, totals: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles: the p-quantile sits at 0-based index (n - 1) p.

    Returns one row per measure with ``n`` and a column per name in ``probs``.
    """
    targets = totals.select(
        "measure", "n",
        F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p"))
                           for name, p in probs.items()])))
    index = (F.col("n") - 1).cast("double") * F.col("p")
    targets = targets.withColumn("k", F.floor(index).cast("long") + 1) \
        .withColumn("frac", index - F.floor(index)) \
        .withColumn("k1", F.least(F.col("k") + 1, F.col("n")))
    t = targets.alias("t")
    r = ranked.alias("r")
    hit_lo = (F.col("r.rank_lo") <= F.col("t.k")) & (F.col("t.k") <= F.col("r.rank_hi"))
    hit_hi = (F.col("r.rank_lo") <= F.col("t.k1")) & (F.col("t.k1") <= F.col("r.rank_hi"))
    matched = r.join(F.broadcast(t), (F.col("r.measure") == F.col("t.measure")) & (hit_lo | hit_hi))
    per_target = matched.groupBy(F.col("t.measure").alias("measure"), "t.name", "t.frac", "t.n").agg(
        F.max(F.when(hit_lo, F.col("r.value"))).alias("v_lo"),
        F.max(F.when(hit_hi, F.col("r.value"))).alias("v_hi"))
    q = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    return per_target.groupBy("measure").agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("name") == name, q)).alias(name) for name in probs])


# -- fences and outliers --------------------------------------------------------

def iqr_fences_from(values: DataFrame) -> DataFrame:
    """``(measure, n, q1, q3, iqr, lower, upper)`` from weighted values."""
    ranked, totals = ranked_values(values)
    q = quantiles(ranked, totals, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("measure", "n", "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - F.lit(1.5) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(1.5) * iqr).alias("upper"))


def iqr_fences(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int) -> DataFrame:
    """Quartiles and 1.5 IQR fences of each price; all five prices present."""
    values = wide.staged_values(energy, demand, locations, year)
    fences = iqr_fences_from(values)
    measures = wide.measure_frame(energy.sparkSession)
    return measures.join(fences, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "q1", "q3", "iqr", "lower", "upper")


def _outside(value: Column) -> Column:
    return (value < F.col("lower")) | (value > F.col("upper"))


def outlier_counts(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int) -> DataFrame:
    """Wide rows outside each price's fences; zero for a price without outliers."""
    values = wide.staged_values(energy, demand, locations, year)
    fences = iqr_fences_from(values).select("measure", "lower", "upper")
    counts = values.join(F.broadcast(fences), "measure") \
        .groupBy("measure").agg(F.sum(F.when(_outside(F.col("value")), F.col("cnt"))).alias("c"))
    measures = wide.measure_frame(energy.sparkSession)
    return measures.join(counts, "measure", "left").select(
        "measure", F.coalesce("c", F.lit(0)).cast("long").alias("n_outliers"))


def _outlier_side_rows(facts: DataFrame, measures, fences: DataFrame) -> DataFrame:
    """Fact rows with a price outside its fences, one row per (price, fact row)."""
    id_cols = [c for c in ("id_tarifa", "id_infraestructura") if c in facts.columns]
    structs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    unpivoted = facts.select(*id_cols, *wide.KEY, F.inline(F.array(*structs))) \
        .where(F.col("value").isNotNull())
    return unpivoted.join(F.broadcast(fences), "measure").where(_outside(F.col("value"))) \
        .drop("lower", "upper")


def outlier_rows(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int) -> DataFrame:
    """Wide rows whose price lies strictly outside that price's fences.

    The fences are global, so the outlying fact rows are found first on each
    side and only they are paired with their partners: the join input is the
    outliers, not the full product.
    """
    e = wide.for_year(energy, year)
    d = wide.for_year(demand, year)
    values = wide.staged_values(energy, demand, locations, year)
    fences = iqr_fences_from(values).select("measure", "lower", "upper")
    loc = locations.select("id_region", "estado", "division")
    e_out = _outlier_side_rows(e, ENERGY_MEASURES, fences) \
        .join(d.select("id_infraestructura", *wide.KEY), wide.KEY)
    d_out = _outlier_side_rows(d, DEMAND_MEASURES, fences) \
        .join(e.select("id_tarifa", *wide.KEY), wide.KEY)
    cols = ["measure", "id_tarifa", "id_infraestructura", "estado", "division", "value"]
    return e_out.unionByName(d_out.select(*e_out.columns)).join(loc, "id_region").select(*cols)


def outliers_by_state(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int) -> DataFrame:
    """Outlying wide rows per (price, state), ranked within each price by count."""
    e = wide.for_year(energy, year)
    d = wide.for_year(demand, year)
    values = wide.staged_values(energy, demand, locations, year)
    fences = iqr_fences_from(values).select("measure", "lower", "upper")
    d_rows = d.groupBy(*wide.KEY).agg(F.count(F.lit(1)).alias("w"))
    e_rows = e.groupBy(*wide.KEY).agg(F.count(F.lit(1)).alias("w"))
    e_out = _outlier_side_rows(e, ENERGY_MEASURES, fences).join(d_rows, wide.KEY)
    d_out = _outlier_side_rows(d, DEMAND_MEASURES, fences).join(e_rows, wide.KEY)
    loc = locations.select("id_region", "estado")
    counts = e_out.select("measure", "id_region", "w").unionByName(d_out.select("measure", "id_region", "w")) \
        .join(loc, "id_region").groupBy("measure", "estado").agg(F.sum("w").alias("n"))
    order = Window.partitionBy("measure").orderBy(F.desc("n"), F.asc("estado"))
    return counts.withColumn("rank", F.row_number().over(order)).select("measure", "rank", "estado", "n")


def box_summary(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int) -> DataFrame:
    """Quartiles, median, whiskers (extreme values inside the fences) and outlier count per price."""
    values = wide.staged_values(energy, demand, locations, year)
    ranked, totals = ranked_values(values)
    q = quantiles(ranked, totals, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("measure", "q1", "median", "q3",
                      (F.col("q1") - F.lit(1.5) * iqr).alias("lower"),
                      (F.col("q3") + F.lit(1.5) * iqr).alias("upper"))
    v = F.col("value")
    whiskers = values.join(F.broadcast(fences.select("measure", "lower", "upper")), "measure") \
        .groupBy("measure").agg(
            F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
            F.coalesce(F.sum(F.when(_outside(v), F.col("cnt"))), F.lit(0)).cast("long").alias("n_outliers"))
    every = wide.measure_frame(energy.sparkSession).join(fences.join(whiskers, "measure"), "measure", "left")
    return every.fillna(0, ["n_outliers"]).select(
        "measure", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


# -- histograms and density -------------------------------------------------------

def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery; Spark merges the subqueries over
    the same aggregate into one and evaluates it once, before ``df`` is read,
    so no join is planned.  An empty aggregate gives nulls.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def histogram_from(values: DataFrame, bins: int = BINS, measures=MEASURES) -> DataFrame:
    """Equal-width bins from min to max per measure; the last bin is closed; every bin present.

    A measure without values has empty bins without bounds.
    """
    stats = values.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = wide.measure_frame(values.sparkSession, measures).drop("measure_pos").join(stats, "measure", "left")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    spread = F.col("hi") > F.col("lo")
    binned = values.join(F.broadcast(stats), "measure").select(
        "measure", "cnt",
        F.when(spread, F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1,
                               F.lit(bins))).otherwise(F.lit(1)).alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.sum("cnt").alias("count"))
    grid = stats.select("measure", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.when(spread, F.col("lo") + (F.col("bin") - 1).cast("double") * width).otherwise(F.col("lo"))
    upper = F.when(spread, F.col("lo") + F.col("bin").cast("double") * width).otherwise(F.col("lo"))
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histogram(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int,
              bins: int = BINS) -> DataFrame:
    """Fifty equal-width bins per price over the wide rows."""
    return histogram_from(wide.staged_values(energy, demand, locations, year), bins)


def log_base_values(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int) -> DataFrame:
    """Weighted values of ln(1 + base) over the wide rows."""
    return wide.staged_values(energy, demand, locations, year, measures=("base",), transform=F.log1p)


def log_density_histogram(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int,
                          bins: int = BINS) -> DataFrame:
    """Histogram of ln(1 + base) with heights count / width (areas add up to n)."""
    h = histogram_from(log_base_values(energy, demand, locations, year), bins, ("base",))
    width = F.col("upper") - F.col("lower")
    return h.select("bin", "lower", "upper", "count",
                    F.when(width > 0, F.col("count") / width).alias("density"))


def kernel_density_from(values: DataFrame, points: int = GRID_POINTS,
                        factor: float = BANDWIDTH_FACTOR) -> DataFrame:
    """Gaussian kernel density of weighted values on an evenly spaced grid.

    Bandwidth ``factor * s`` (s the sample standard deviation); the grid runs
    from ``min - range/2`` to ``max + range/2``.  Without values there are no
    rows; where all values are equal, the density is null.

    A fast Gauss transform: values are gathered in cells much narrower than the
    bandwidth, and each cell is reduced to a few moments about its centre.  With
    z and u the distances of a grid point and a value from the centre, in
    bandwidths, ``exp(-(z - u)^2 / 2) = exp(-z^2 / 2) exp(-u^2 / 2) exp(z u)``,
    and the last factor is a power series whose error stays below 1e-11 of the
    sum.  A cell only reaches the grid points at which its kernel isn't zero in
    double precision, so that the number of pairs has a bound that does not
    depend on the data: cells are the more, the fewer points each of them reaches.
    """
    moments = values.agg(F.sum("cnt").alias("n"),
                         (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
                         F.min("value").alias("lo"), F.max("value").alias("hi"))
    spread = attach(values, moments).agg(
        F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2).alias("ss"))
    stats = attach(moments, spread).select(
        "n", "lo",
        F.when(F.col("hi") > F.col("lo"), F.lit(factor) * F.sqrt(F.col("ss") / (F.col("n") - 1))).alias("h"),
        (F.col("lo") - (F.col("hi") - F.col("lo")) / 2).alias("a"),
        ((F.col("hi") - F.col("lo")) * 2 / F.lit(float(points - 1))).alias("step"))
    h, step = F.col("h"), F.col("step")
    centre = F.col("lo") + F.col("cell") * (h / CELLS_PER_BANDWIDTH)
    u = (F.col("value") - centre) / h
    placed = attach(values, stats).where(h > 0) \
        .withColumn("cell", F.round((F.col("value") - F.col("lo")) / h * CELLS_PER_BANDWIDTH)) \
        .select("cell", u.alias("u"), (F.col("cnt") * F.exp(-u * u / 2)).alias("weight"))
    cells = placed.groupBy("cell").agg(*[
        (F.sum(F.col("weight") * F.pow("u", F.lit(k))) / math.factorial(k)).alias(f"m{k}") for k in range(SERIES_TERMS)])
    first = F.greatest(F.lit(1), F.ceil((centre - F.col("a") - KERNEL_REACH * h) / step) + 1)
    last = F.least(F.lit(points), F.floor((centre - F.col("a") + KERNEL_REACH * h) / step) + 1)
    gx = F.col("a") + (F.col("point") - 1).cast("double") * step
    reached = attach(cells, stats).where(first <= last) \
        .withColumn("point", F.explode(F.sequence(first, last))).withColumn("z", (gx - centre) / h)
    series = reduce(lambda tail, k: tail * F.col("z") + F.col(f"m{k}"), reversed(range(SERIES_TERMS)), F.lit(0.0))
    sums = reached.groupBy("point").agg(F.sum(F.exp(-F.col("z") * F.col("z") / 2) * series).alias("k"))
    norm = F.col("n") * h * F.lit(math.sqrt(2 * math.pi))
    grid = stats.where("n > 0").withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    return grid.join(sums, "point", "left").select(
        F.col("point").cast("int").alias("point"), gx.alias("x"),
        F.when(h > 0, F.coalesce("k", F.lit(0.0)) / norm).alias("density"))


def kernel_density(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int,
                   points: int = GRID_POINTS, factor: float = BANDWIDTH_FACTOR) -> DataFrame:
    """Kernel density of ln(1 + base) over the wide rows."""
    return kernel_density_from(log_base_values(energy, demand, locations, year), points, factor)


# -- correlations -------------------------------------------------------------

def _unordered_pairs(measures):
    return [(measures[i], measures[j]) for i in range(len(measures)) for j in range(i, len(measures))]


def _pair_stats(a: str, b: str) -> Column:
    """Where both prices are present: count, means, extremes, squared and joint deviations from the means."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
    n = F.count(x)
    return F.struct(
        n.alias("n"), F.avg(x).alias("mean_a"), F.avg(y).alias("mean_b"),
        (F.var_pop(x) * n).alias("aa"), (F.var_pop(y) * n).alias("bb"), (F.covar_pop(x, y) * n).alias("ab"),
        F.min(x).alias("min_a"), F.max(x).alias("max_a"), F.min(y).alias("min_b"), F.max(y).alias("max_b"))


def _pair_row(a: str, b: str, s: Column, weight: Column) -> Column:
    """Statistics of a pair whose rows each count ``weight`` times."""
    return F.struct(
        F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), (s["n"] * weight).cast("double").alias("n"),
        *[(s[f] * weight).alias(f) for f in ("aa", "bb", "ab")],
        *[s[f].alias(f) for f in ("mean_a", "mean_b", "min_a", "max_a", "min_b", "max_b")])


def _cross_pair_row(a: str, b: str, x: Column, y: Column) -> Column:
    """Statistics of the product of two sides: every value of one meets every value of the other."""
    return F.struct(
        F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), (x["n"] * y["n"]).cast("double").alias("n"),
        (x["aa"] * y["n"]).alias("aa"), (y["aa"] * x["n"]).alias("bb"), F.lit(0.0).alias("ab"),
        x["mean_a"].alias("mean_a"), y["mean_a"].alias("mean_b"), x["min_a"].alias("min_a"),
        x["max_a"].alias("max_a"), y["min_a"].alias("min_b"), y["max_a"].alias("max_b"))


def _pearson(parts: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson r of ``pairs``, both ways round, from the statistics of disjoint parts of the rows.

    Deviations inside the parts and those of the parts' means from the common
    mean add up, so no large sums of squares are subtracted.
    """
    pair = ["measure_a", "measure_b"]
    n = F.col("n")
    present = parts.where(n > 0)
    # One row per pair of prices: its size is bounded.
    centres = present.groupBy(*pair).agg(*[
        (F.sum(n * F.col(f"mean_{s}")) / F.sum(n)).alias(f"centre_{s}") for s in "ab"])
    off_a, off_b = (F.col(f"mean_{s}") - F.col(f"centre_{s}") for s in "ab")
    sums = present.join(F.broadcast(centres), pair).groupBy(*pair).agg(
        F.sum(n).alias("n"), F.sum(F.col("aa") + n * off_a * off_a).alias("aa"),
        F.sum(F.col("bb") + n * off_b * off_b).alias("bb"), F.sum(F.col("ab") + n * off_a * off_b).alias("ab"),
        ((F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))).alias("vary"))
    r = F.when(F.col("measure_a") == F.col("measure_b"), F.lit(1.0)) \
        .otherwise(F.col("ab") / F.sqrt(F.col("aa")) / F.sqrt(F.col("bb")))
    defined = (n >= 2) & F.col("vary") & (F.col("aa") > 0) & (F.col("bb") > 0)
    every = parts.sparkSession.createDataFrame(pairs, "measure_a string, measure_b string")
    one_way = every.join(sums, pair, "left").select(*pair, F.when(defined, r).alias("r"))
    return one_way.select(F.explode(F.array_distinct(F.array(
        F.struct("measure_a", "measure_b", "r"),
        F.struct(F.col("measure_b").alias("measure_a"), F.col("measure_a").alias("measure_b"), "r")))).alias("x")) \
        .select("x.*")


def correlation_matrix_rows(rows: DataFrame, measures=MEASURES) -> DataFrame:
    """Pearson r of every ordered pair of columns of plain rows (pairwise complete)."""
    pairs = _unordered_pairs(list(measures))
    shared_dir(rows.sparkSession)
    # One row, which the steps below read several times.
    one = rows.agg(*[_pair_stats(a, b).alias(f"{a}-{b}") for a, b in pairs]).checkpoint(eager=True)
    return _pearson(one.select(F.inline(F.array(*[
        _pair_row(a, b, F.col(f"`{a}-{b}`"), F.lit(1)) for a, b in pairs]))), pairs)


def correlation_matrix(energy: DataFrame, demand: DataFrame, locations: DataFrame, year: int) -> DataFrame:
    """Pearson r of every ordered pair of prices over the wide rows of ``year`` (25 rows).

    Each fact table is reduced once to statistics per (id_region, anio),
    partially on each partition, and the two meet in one join.  Pairs of one
    side count once per row of the other side; an energy and a demand price
    don't vary together inside a location-year, as all its rows meet.  The
    joined table is checkpointed, since the means are taken before the deviations.
    """
    shared_dir(energy.sparkSession)
    e = wide.for_year(energy, year).join(locations.select("id_region"), "id_region")
    d = wide.for_year(demand, year)
    sides = []
    for facts, measures, rows in ((e, ENERGY_MEASURES, "e_rows"), (d, DEMAND_MEASURES, "d_rows")):
        pairs = _unordered_pairs(list(measures))
        sides.append(facts.groupBy(*wide.KEY).agg(
            F.count(F.lit(1)).alias(rows), *[_pair_stats(a, b).alias(f"{a}-{b}") for a, b in pairs]))
    keyed = sides[0].join(sides[1], wide.KEY).checkpoint(eager=True)
    rows = [_pair_row(a, b, F.col(f"`{a}-{b}`"), F.col(other))
            for measures, other in ((ENERGY_MEASURES, "d_rows"), (DEMAND_MEASURES, "e_rows"))
            for a, b in _unordered_pairs(list(measures))]
    rows += [_cross_pair_row(a, b, F.col(f"`{a}-{a}`"), F.col(f"`{b}-{b}`"))
             for a in ENERGY_MEASURES for b in DEMAND_MEASURES]
    return _pearson(keyed.select(F.inline(F.array(*rows))), _unordered_pairs(list(MEASURES)))


def correlation_strength(matrix: DataFrame) -> DataFrame:
    """Sign and weak / moderate / strong label of each r (cuts 0.3 and 0.7, boundaries up)."""
    r = F.col("r")
    sign = F.when(r > 0, "positive").when(r < 0, "negative").when(r == 0, "zero")
    strength = F.when(F.abs(r) >= 0.7, "strong").when(F.abs(r) >= 0.3, "moderate") \
        .when(r.isNotNull(), "weak")
    return matrix.select("measure_a", "measure_b", "r", F.round(r, 2).alias("r_rounded"),
                         sign.alias("sign"), strength.alias("strength"))


# -- the same reports as DuckDB SQL -----------------------------------------------

_WIDE_2021 = "WITH wide AS (" + wide.WIDE_ROWS_SQL + " WHERE e.anio = 2021),\n"
_VALUES = "v AS (" + "\n UNION ALL ".join(
    f"SELECT '{m}' AS measure, {m}::DOUBLE AS value FROM wide WHERE {m} IS NOT NULL" for m in MEASURES) + "),\n"
_MEASURES = "m(measure) AS (VALUES " + ", ".join(f"('{m}')" for m in MEASURES) + "),\n"
_FENCES = """q AS (SELECT measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                quantile_cont(value, 0.75) AS q3 FROM v GROUP BY measure),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
"""

IQR_FENCES_SQL = _WIDE_2021 + _VALUES + _MEASURES + _FENCES + """
SELECT m.measure, coalesce(n, 0) AS n, q1, q3, iqr, lower, upper FROM m LEFT JOIN f USING (measure)
"""

OUTLIER_COUNTS_SQL = _WIDE_2021 + _VALUES + _MEASURES + _FENCES + """
SELECT m.measure, coalesce((SELECT count(*) FROM v JOIN f USING (measure)
                            WHERE v.measure = m.measure AND (value < lower OR value > upper)), 0) AS n_outliers
FROM m
"""

OUTLIER_ROWS_SQL = _WIDE_2021 + _VALUES + _FENCES + """,
u AS (""" + "\n UNION ALL ".join(
    f"SELECT '{m}' AS measure, id_tarifa, id_infraestructura, estado, division, {m}::DOUBLE AS value FROM wide"
    for m in MEASURES) + """)
SELECT u.* FROM u JOIN f USING (measure) WHERE u.value < f.lower OR u.value > f.upper
"""

OUTLIERS_BY_STATE_SQL = OUTLIER_ROWS_SQL.replace(
    "SELECT u.* FROM u JOIN f USING (measure) WHERE u.value < f.lower OR u.value > f.upper",
    """, o AS (SELECT u.* FROM u JOIN f USING (measure) WHERE u.value < f.lower OR u.value > f.upper)
SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, estado) AS INTEGER) AS rank,
       estado, count(*) AS n
FROM o GROUP BY measure, estado""")

BOX_SUMMARY_SQL = _WIDE_2021 + _VALUES + _FENCES + """
SELECT f.measure, q1, median, q3,
       min(value) FILTER (WHERE value >= lower) AS whisker_low,
       max(value) FILTER (WHERE value <= upper) AS whisker_high,
       count(*) FILTER (WHERE value < lower OR value > upper) AS n_outliers
FROM v JOIN f USING (measure) GROUP BY f.measure, q1, median, q3
"""

_HISTOGRAM_TAIL = """s AS (SELECT measure, min(value) AS lo, max(value) AS hi FROM v GROUP BY measure),
b AS (SELECT measure, CASE WHEN hi > lo THEN least(CAST(floor((value - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 50)
                           ELSE 1 END AS bin FROM v JOIN s USING (measure)),
c AS (SELECT measure, bin, count(*) AS count FROM b GROUP BY measure, bin),
h AS (SELECT s.measure, g.bin::INTEGER AS bin,
             CASE WHEN hi > lo THEN lo + (g.bin - 1) * ((hi - lo) / 50.0) ELSE lo END AS lower,
             CASE WHEN hi > lo THEN lo + g.bin * ((hi - lo) / 50.0) ELSE lo END AS upper,
             coalesce(c.count, 0) AS count
      FROM s CROSS JOIN range(1, 51) g(bin) LEFT JOIN c ON c.measure = s.measure AND c.bin = g.bin)
"""

HISTOGRAM_SQL = _WIDE_2021 + _VALUES + _HISTOGRAM_TAIL + "SELECT * FROM h"

LOG_DENSITY_HISTOGRAM_SQL = _WIDE_2021 + """v AS (SELECT 'base' AS measure, ln(1 + base::DOUBLE) AS value
      FROM wide WHERE base IS NOT NULL),
""" + _HISTOGRAM_TAIL + """
SELECT bin, lower, upper, count, CASE WHEN upper > lower THEN count / (upper - lower) END AS density FROM h
"""

KERNEL_DENSITY_SQL = _WIDE_2021 + """v AS (SELECT ln(1 + base::DOUBLE) AS x FROM wide WHERE base IS NOT NULL),
vc AS (SELECT x, count(*) AS c FROM v GROUP BY x),
s AS (SELECT count(*) AS n, 0.3 * stddev_samp(x) AS h, min(x) - (max(x) - min(x)) / 2 AS a,
             max(x) + (max(x) - min(x)) / 2 AS b FROM v),
g AS (SELECT i::INTEGER AS point, a + (i - 1) * ((b - a) / 999.0) AS gx FROM s, range(1, 1001) t(i))
SELECT point, gx AS x, sum(c * exp(-0.5 * ((gx - x) / h) * ((gx - x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, vc, s GROUP BY point, gx, n, h
"""

_PAIRS_SQL = "p AS (" + "\n UNION ALL ".join(
    f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, "
    f"CASE WHEN count({a} * {b}) >= 2 AND min(CASE WHEN {b} IS NOT NULL THEN {a} END) "
    f"< max(CASE WHEN {b} IS NOT NULL THEN {a} END) AND min(CASE WHEN {a} IS NOT NULL THEN {b} END) "
    f"< max(CASE WHEN {a} IS NOT NULL THEN {b} END) THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM wide"
    for a in MEASURES for b in MEASURES) + ")\nSELECT * FROM p"

CORRELATION_MATRIX_SQL = _WIDE_2021 + _PAIRS_SQL

# The same matrix over the monthly division means of all years.
CORRELATION_MATRIX_MONTHLY_SQL = "WITH wide AS (" + DIVISION_MONTHLY_MEANS_SQL + "),\n" + _PAIRS_SQL

CORRELATION_STRENGTH_SQL = CORRELATION_MATRIX_SQL.replace(
    "\nSELECT * FROM p", """
SELECT measure_a, measure_b, r, round(r, 2) AS r_rounded,
       CASE WHEN r > 0 THEN 'positive' WHEN r < 0 THEN 'negative' WHEN r = 0 THEN 'zero' END AS sign,
       CASE WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.3 THEN 'moderate'
            WHEN r IS NOT NULL THEN 'weak' END AS strength
FROM p""")
