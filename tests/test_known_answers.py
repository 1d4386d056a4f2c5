"""Small reports whose results can be worked out by hand; all names and prices are made up."""

from __future__ import annotations

import math

import pytest

from mvtariff import jobs
from mvtariff.operators import aggregates, distributions, geo, wide
from tests import builders


@pytest.fixture(scope="module")
def tables(spark):
    energy = builders.energy(spark, [
        (1, 1, 2021, "ENERO", 1.0, 2.0, 3.0), (2, 1, 2021, "FEBRERO", 3.0, 4.0, 5.0),
        (3, 2, 2021, "ENERO", 5.0, None, 7.0), (4, 9, 2021, "ENERO", 8.0, 8.0, 8.0)])
    demand = builders.demand(spark, [(1, 1, 2021, "ENERO", 10.0, 20.0), (2, 2, 2021, "ENERO", 30.0, 40.0)])
    locations = builders.locations(spark, [
        (1, "LOMA", "M1", "NORTE"), (2, "VALLE", "M2", "NORTE"), (3, "VALLE", "M3", None), (4, "VALLE", "M4", None)])
    return energy, demand, locations


def test_facts_take_their_location_and_orphans_drop_out(tables):
    energy, _, locations = tables
    rows = wide.join_locations(energy, locations).collect()
    assert {(r.id_tarifa, r.estado, r.municipio, r.division) for r in rows} == {
        (1, "LOMA", "M1", "NORTE"), (2, "LOMA", "M1", "NORTE"), (3, "VALLE", "M2", "NORTE")}


def test_divisions_with_the_missing_one(tables):
    found = {r.division: r.n_locations for r in aggregates.distinct_divisions(tables[2]).collect()}
    assert found == {"NORTE": 2, None: 2}


def test_months_count_once_in_the_mean_of_means(tables):
    means = aggregates.division_monthly_means(*tables)
    # January's mean is 3, of two prices; February's only price is made 3.5.
    changed = means.replace(3.0, 3.5, subset=["base"]).where("mes = 'FEBRERO'").union(means.where("mes = 'ENERO'"))
    assert [(r.division, r.base_mean) for r in aggregates.division_mean_of_means(changed).collect()] == [("NORTE", 3.25)]


def test_scatter_pairs_of_monthly_means(tables):
    rows = aggregates.scatter_pairs(aggregates.division_monthly_means(*tables).where("mes = 'ENERO'")).collect()
    assert {r.pair: (r.x, r.y) for r in rows} == {
        "base_intermedia": (3.0, 2.0), "base_capacidad": (3.0, 30.0), "intermedia_punta": (2.0, 5.0), "capacidad_distribucion": (30.0, 20.0)}


def test_states_meet_their_shapes_by_name(spark, tables):
    shapes = spark.createDataFrame([(1, '["Loma"]', "{1}"), (2, '"valle"', "{2}"), (3, '"Nowhere"', "{3}")],
                                   "feature_id int, sta_name string, geometry string")
    rows = geo.state_geometry_join(*tables, shapes).collect()
    assert {(r.estado, r.mes, r.feature_id, r.geometry, r.value) for r in rows} == {
        ("LOMA", "ENERO", 1, "{1}", 1.0), ("LOMA", "FEBRERO", 1, "{1}", 3.0), ("VALLE", "ENERO", 2, "{2}", 5.0)}


def test_states_ranked_by_their_outliers(spark):
    places = [(i, "LOMA" if i < 8 else "VALLE", f"M{i}", "NORTE") for i in range(12)]
    prices = {7: 90.0, 10: 95.0, 11: 99.0}
    energy = builders.energy(spark, [(i, i, 2021, "ENERO", prices.get(i, 1.0 + i / 10), 1.0, None) for i in range(12)])
    demand = builders.demand(spark, [(i, i, 2021, "ENERO", 1.0, 1.0) for i in range(12)])
    rows = distributions.outliers_by_state(energy, demand, builders.locations(spark, places), 2021).collect()
    assert [(r.measure, r["rank"], r.estado, r.n) for r in rows] == [("base", 1, "VALLE", 2), ("base", 2, "LOMA", 1)]


def test_log_prices(spark, tables, tmp_path):
    tables[0].write.parquet(str(tmp_path / "energy_rates.parquet"))
    found = {r.id_tarifa: r.log_base for r in jobs.log_transform(spark, str(tmp_path)).collect()}
    assert found == pytest.approx({1: math.log(2), 2: math.log(4), 3: math.log(6), 4: math.log(9)})
