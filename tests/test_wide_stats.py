"""Statistics over wide rows, computed factorised, against the materialised product in pandas.

The input has a hot location holding most rows, null and zero prices, dirty
month texts, a null division, orphan facts and repeated loads.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mvtariff.operators import aggregates, distributions, rankings, wide
from mvtariff.tables import MEASURES
from tests import builders

MONTHS = ["ENERO", "FEBRERO", "MARZO", "enero", "MARZO "]


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(7)
    locs = [(1, "NORTE GRANDE", "PUEBLO A", "NORTE"), (2, "NORTE GRANDE", "PUEBLO B", "NORTE"),
            (3, "SUR CHICO", "PUEBLO C", "SUR"), (4, "SUR CHICO", "PUEBLO D", None),
            (5, "CIUDAD CAPITAL", "CENTRO", "CENTRO")]
    weights = [0.05, 0.1, 0.1, 0.05, 0.5, 0.2]   # id 6 is an orphan; id 5 is hot

    def price(scale):
        u = rng.random()
        if u < 0.08:
            return None
        if u < 0.12:
            return 0
        return round(float(rng.gamma(4.0, scale / 4.0)), 4)

    e_rows, d_rows = [], []
    for i in range(600):
        region = int(rng.choice(6, p=weights)) + 1
        year = int(rng.choice([2021, 2022]))
        mes = MONTHS[int(rng.integers(len(MONTHS)))]
        e_rows.append((i + 1, region, year, mes, price(1.5), price(2.5), price(3.0)))
    for i in range(200):
        region = int(rng.choice(6, p=[0.2, 0.2, 0.2, 0.2, 0.1, 0.1])) + 1
        year = int(rng.choice([2021, 2022]))
        mes = MONTHS[int(rng.integers(len(MONTHS)))]
        d_rows.append((i + 1, region, year, mes, price(130.0), price(330.0)))
    e_rows += [(1000 + k,) + e_rows[3][1:] for k in range(3)]  # a repeated load
    e = builders.energy(spark, e_rows)
    d = builders.demand(spark, d_rows)
    loc = builders.locations(spark, locs)
    ep = pd.DataFrame(e_rows, columns=["id_tarifa", "id_region", "anio", "mes", "base", "intermedia", "punta"])
    dp = pd.DataFrame(d_rows, columns=["id_infraestructura", "id_region", "anio", "mes", "distribucion",
                                       "capacidad"])
    lp = pd.DataFrame(locs, columns=["id_region", "estado", "municipio", "division"])
    wp = ep.merge(dp, on=["id_region", "anio"], suffixes=("_x", "_y")).merge(lp, on="id_region")
    wp["anio_x"] = wp["anio"]
    for m in MEASURES:
        wp[m] = wp[m].astype("float64")
    return e, d, loc, wp


def _close(a, b, rel=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def test_pairs_are_the_product_within_location_and_year(spark, tables):
    e, d, loc, wp = tables
    pairs = wide.wide_rows(e, d, loc)
    assert pairs.count() == len(wp)
    aligned = wide.join_facts(e, d, 2021, align_months=True).count()
    ep, dp = e.toPandas(), d.toPandas()
    expected = len(ep[ep.anio == 2021].merge(dp[dp.anio == 2021], on=["id_region", "anio", "mes"]))
    assert aligned == expected


def test_division_monthly_means(spark, tables):
    e, d, loc, wp = tables
    got = {(r["anio"], r["mes"], r["division"]): r for r in aggregates.division_monthly_means(e, d, loc).collect()}
    grouped = wp.groupby(["anio_x", "mes_x", "division"], dropna=False)[list(MEASURES)].mean()
    assert len(got) == len(grouped)
    for (anio, mes, division), row in grouped.iterrows():
        division = None if isinstance(division, float) else division
        r = got[(anio, mes, division)]
        for m in MEASURES:
            assert _close(r[m], _nan_to_none(row[m])), (anio, mes, division, m)


def test_segment_mean_variance_and_profile(spark, tables):
    e, d, loc, wp = tables
    got = {(r["estado"], r["division"]): r for r in aggregates.segment_mean_variance(e, d, loc).collect()}
    grouped = wp.groupby(["estado", "division"], dropna=False)
    for (estado, division), g in grouped:
        division = None if isinstance(division, float) else division
        r = got[(estado, division)]
        for m in MEASURES:
            values = g[m].dropna()
            assert _close(r[f"{m}_mean"], _nan_to_none(values.mean()))
            var = values.var(ddof=1) if len(values) >= 2 else None
            assert _close(r[f"{m}_var"], _nan_to_none(var), rel=1e-7)
    profile = {(r["estado"], r["mes"]): r for r in aggregates.state_month_profile(e, d, loc).collect()}
    for (estado, mes), g in wp.groupby(["estado", "mes_x"]):
        r = profile[(estado, mes)]
        for m in MEASURES:
            assert _close(r[f"{m}_max"], _nan_to_none(g[m].max()))
            assert _close(r[f"{m}_min"], _nan_to_none(g[m].min()))


def test_summary_stats(spark, tables):
    e, d, loc, wp = tables
    got = {r["measure"]: r for r in aggregates.summary_stats(e, d, loc).collect()}
    assert list(got) == list(MEASURES)
    for m in MEASURES:
        assert _close(got[m]["mean"], wp[m].mean())
        assert _close(got[m]["stddev"], wp[m].std(ddof=1), rel=1e-7)
        assert _close(got[m]["max"], wp[m].max())
        assert _close(got[m]["min"], wp[m].min())


def test_rankings_follow_the_wide_rows(spark, tables):
    e, d, loc, wp = tables
    top = [(r["rank"], r["estado"], r["max_value"]) for r in
           rankings.top_states_by_max(e, d, loc, "punta").orderBy("rank").collect()]
    per_state = wp.groupby("estado")["punta"].max().dropna().reset_index()
    per_state = per_state.sort_values(["punta", "estado"], ascending=[False, True]).head(10)
    assert top == [(i + 1, s, v) for i, (s, v) in enumerate(zip(per_state.estado, per_state.punta))]
    bottom = [(r["estado"], r["min_value"]) for r in
              rankings.bottom_states_by_min(e, d, loc, "distribucion").orderBy("rank").collect()]
    monthly = wp.groupby(["estado", "mes_x"])["distribucion"].min()
    monthly = monthly[monthly > 0].groupby(level=0).min().reset_index()
    monthly = monthly.sort_values(["distribucion", "estado"]).head(10)
    assert bottom == list(zip(monthly.estado, monthly.distribucion))


def test_weighted_values_are_the_wide_multiset(spark, tables):
    e, d, loc, wp = tables
    got = wide.weighted_values(e, d, loc, 2021).groupBy("measure").agg(F.sum("cnt").alias("n")).collect()
    w21 = wp[wp.anio_x == 2021]
    assert {r["measure"]: r["n"] for r in got} == {m: int(w21[m].notna().sum()) for m in MEASURES}


def test_quartiles_fences_and_box_numbers(spark, tables):
    e, d, loc, wp = tables
    w21 = wp[wp.anio_x == 2021]
    fences = {r["measure"]: r for r in distributions.iqr_fences(e, d, loc, 2021).collect()}
    box = {r["measure"]: r for r in distributions.box_summary(e, d, loc, 2021).collect()}
    counts = {r["measure"]: r["n_outliers"] for r in distributions.outlier_counts(e, d, loc, 2021).collect()}
    rows = distributions.outlier_rows(e, d, loc, 2021).groupBy("measure").count().collect()
    per_row = {r["measure"]: r["count"] for r in rows}
    for m in MEASURES:
        x = w21[m].dropna().to_numpy()
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert fences[m]["n"] == len(x)
        assert _close(fences[m]["q1"], q1) and _close(fences[m]["q3"], q3)
        assert _close(fences[m]["lower"], lo) and _close(fences[m]["upper"], hi)
        assert _close(box[m]["median"], med)
        assert _close(box[m]["whisker_low"], x[x >= lo].min())
        assert _close(box[m]["whisker_high"], x[x <= hi].max())
        outside = int(((x < lo) | (x > hi)).sum())
        assert box[m]["n_outliers"] == outside == counts[m] == per_row.get(m, 0)


def test_quantiles_across_many_rank_buckets(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(10, 3, 3000), 2)
    pdf = pd.Series(values).value_counts().rename_axis("value").reset_index(name="cnt")
    pdf.insert(0, "measure", "x")
    df = spark.createDataFrame(pdf)
    ranked, totals = distributions.ranked_values(df, buckets=16)
    got = distributions.quantiles(ranked, totals, {"a": 0.0, "b": 0.1, "c": 0.5, "d": 0.999, "e": 1.0}).first()
    expected = np.percentile(values, [0, 10, 50, 99.9, 100])
    for name, want in zip("abcde", expected):
        assert _close(got[name], float(want))
    assert got["n"] == len(values)


def test_box_summary_example(spark):
    values = spark.createDataFrame([("x", float(v), 1) for v in (1, 2, 3, 4, 5, 100)], "measure string, value double, cnt long")
    fences = distributions.iqr_fences_from(values).first()
    assert (fences["q1"], fences["q3"]) == (2.25, 4.75)
    ranked, totals = distributions.ranked_values(values)
    assert distributions.quantiles(ranked, totals, {"median": 0.5}).first()["median"] == 3.5


def test_histogram_bins(spark, tables):
    e, d, loc, wp = tables
    w21 = wp[wp.anio_x == 2021]
    hist = distributions.histogram(e, d, loc, 2021).toPandas()
    for m in MEASURES:
        h = hist[hist.measure == m].sort_values("bin")
        x = w21[m].dropna().to_numpy()
        assert list(h["bin"]) == list(range(1, 51))
        counts, edges = np.histogram(x, bins=50, range=(x.min(), x.max()))
        assert list(h["count"]) == list(counts)
        assert np.allclose(h["lower"], edges[:-1]) and np.allclose(h["upper"], edges[1:])


def test_histogram_of_a_constant(spark):
    values = spark.createDataFrame([("x", 2.5, 4)], "measure string, value double, cnt long")
    h = distributions.histogram_from(values, measures=("x",)).orderBy("bin").collect()
    assert len(h) == 50 and h[0]["count"] == 4 and sum(r["count"] for r in h) == 4
    assert all(r["lower"] == r["upper"] == 2.5 for r in h)


def test_log_density_histogram_areas_add_up_to_n(spark, tables):
    e, d, loc, wp = tables
    rows = distributions.log_density_histogram(e, d, loc, 2021).collect()
    n = int(wp[wp.anio_x == 2021]["base"].notna().sum())
    assert sum(r["count"] for r in rows) == n
    assert math.isclose(sum(r["density"] * (r["upper"] - r["lower"]) for r in rows), n, rel_tol=1e-9)


def test_kernel_density_against_brute_force(spark, tables):
    e, d, loc, wp = tables
    x = np.log1p(wp[wp.anio_x == 2021]["base"].dropna().to_numpy())
    got = distributions.kernel_density(e, d, loc, 2021).orderBy("point").toPandas()
    assert len(got) == 1000 and list(got["point"]) == list(range(1, 1001))
    lo, hi = x.min(), x.max()
    grid = np.linspace(lo - (hi - lo) / 2, hi + (hi - lo) / 2, 1000)
    h = 0.3 * x.std(ddof=1)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], dens, rtol=1e-9, atol=1e-12)


def test_kernel_density_example(spark):
    values = spark.createDataFrame([("x", float(v), 1) for v in (0, 1, 2)], "measure string, value double, cnt long")
    grid = distributions.kernel_density_from(values, points=5).orderBy("point").collect()
    at_one = [r for r in grid if r["x"] == 1.0][0]
    assert math.isclose(at_one["density"], 0.446696, abs_tol=1e-6)


@pytest.mark.parametrize("far", [0.0, 40.0, 1e6])
def test_kernel_density_agrees_with_the_direct_sum_everywhere(spark, far):
    """Also far out in the tails, and with one value so far off that most grid points have no density."""
    rng = np.random.default_rng(11)
    x, counts = np.append(rng.normal(3, 1, 400), far), rng.integers(1, 2000, 401)
    values = spark.createDataFrame([("x", float(v), int(c)) for v, c in zip(x, counts)], "measure string, value double, cnt long")
    got = distributions.kernel_density_from(values).orderBy("point").toPandas()
    n, mean = counts.sum(), np.average(x, weights=counts)
    h = 0.3 * math.sqrt((counts * (x - mean) ** 2).sum() / (n - 1))
    z = (got["x"].to_numpy()[:, None] - x) / h
    direct = (counts * np.exp(-z * z / 2)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 1000 and np.allclose(got["density"], direct, rtol=1e-9, atol=1e-290)


def test_kernel_density_without_spread(spark):
    schema = "measure string, value double, cnt long"
    assert distributions.kernel_density_from(spark.createDataFrame([], schema)).collect() == []
    rows = distributions.kernel_density_from(spark.createDataFrame([("x", 2.0, 3)], schema)).collect()
    assert len(rows) == 1000 and all(r["x"] == 2.0 and r["density"] is None for r in rows)


def test_correlation_matrix_is_pairwise_complete(spark, tables):
    e, d, loc, wp = tables
    w21 = wp[wp.anio_x == 2021]
    got = {(r["measure_a"], r["measure_b"]): r["r"] for r in distributions.correlation_matrix(e, d, loc, 2021).collect()}
    assert len(got) == 25
    for a in MEASURES:
        for b in MEASURES:
            both = w21[[a, b]].dropna()
            want = np.corrcoef(both[a], both[b])[0, 1] if a != b else 1.0
            assert _close(got[(a, b)], float(want), rel=1e-7), (a, b)
            assert got[(a, b)] == got[(b, a)]


def test_correlation_of_a_constant_is_null(spark):
    e = builders.energy(spark, [(1, 1, 2021, "ENERO", 1.0, 2.0, 3.0), (2, 1, 2021, "FEBRERO", 1.0, 4.0, 5.0)])
    d = builders.demand(spark, [(1, 1, 2021, "ENERO", 7.0, 8.0)])
    loc = builders.locations(spark, [(1, "E", "M", "D")])
    got = {(r["measure_a"], r["measure_b"]): r["r"] for r in distributions.correlation_matrix(e, d, loc, 2021).collect()}
    assert got[("base", "intermedia")] is None and got[("distribucion", "capacidad")] is None
    assert math.isclose(got[("intermedia", "punta")], 1.0)
    strength = {(r["measure_a"], r["measure_b"]): r for r in
                distributions.correlation_strength(distributions.correlation_matrix(e, d, loc, 2021)).collect()}
    assert strength[("intermedia", "punta")]["strength"] == "strong"
    assert strength[("base", "intermedia")]["sign"] is None


@pytest.mark.parametrize("level", [3000, 200_000])
def test_spread_far_below_the_price_level_keeps_its_digits(spark, level):
    rng = np.random.default_rng(7)
    prices = np.round(level + rng.normal(0, 0.001, (3, 12, 2)), 4)
    charges = np.round(level + rng.normal(0, 0.001, (3, 12)), 4)
    energy = builders.energy(spark, [(100 * r + i, r, 2021, "ENERO", *prices[r, i], None)
                                     for r in range(3) for i in range(12)])
    demand = builders.demand(spark, [(100 * r + i, r, 2021, "ENERO", charges[r, i], None)
                                     for r in range(3) for i in range(12)])
    places = builders.locations(spark, [(r, "A", f"M{r}", "X") for r in range(3)])
    # Offsets from the level are exact to more digits than the prices themselves.
    wide_rows = np.array([(*(prices[r, i] - level), charges[r, j] - level)
                          for r in range(3) for i in range(12) for j in range(12)])
    stats = {r.measure: r.stddev for r in aggregates.summary_stats(energy, demand, places).collect()}
    for name, column in zip(("base", "intermedia", "distribucion"), wide_rows.T):
        assert stats[name] == pytest.approx(column.std(ddof=1), rel=1e-7)
    r = {(x.measure_a, x.measure_b): x.r
         for x in distributions.correlation_matrix(energy, demand, places, 2021).collect()}
    expected = np.corrcoef(wide_rows.T)
    assert len(r) == 25 and r["punta", "base"] is None
    assert r["base", "intermedia"] == pytest.approx(expected[0, 1], abs=1e-7)
    assert r["distribucion", "base"] == pytest.approx(expected[0, 2], abs=1e-7)
