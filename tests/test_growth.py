"""Where reports move, write or hold data, on small tables: what keeps them in proportion to large ones.

All rows are made up for the tests.
"""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from mvtariff import jobs
from mvtariff.operators import quality, tariffs, wide
from mvtariff.plans import prepare
from tests import builders


@pytest.fixture
def tables(spark):
    places = [(1, "CIUDAD CAPITAL", "CENTRO", "NORTE"), (2, "LOMA BRAVA", "AÑIL", "SUR")]
    energy = [(i, 1 + i % 2, 2021, "ENERO", 1 + i % 3, 2, 3) for i in range(1, 9)]
    demand = [(i, 1 + i % 2, 2021, "ENERO", 4, 5) for i in range(1, 5)]
    return builders.energy(spark, energy), builders.demand(spark, demand), builders.locations(spark, places)


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _prepared(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_progress_counts_rows_before_they_meet_places(spark, tables):
    energy, _, locations = tables
    catalog = builders.catalog(spark, [("CIUDAD CAPITAL", 1, "CENTRO", 1, ["NORTE"]), ("LOMA BRAVA", 2, "AÑIL", 1, ["SUR"])])
    reached = quality.ingest_progress(energy, locations, catalog)
    assert [tuple(r) for r in reached.collect()] == [(2021, "ENERO", "LOMA BRAVA", "AÑIL", 2, 1, 8)]
    assert "keys=[id_region" in _plan(reached)


def test_equal_rows_are_grouped_by_many_tasks(spark, tables):
    energy, demand, _ = tables
    again = energy.withColumn("id_tarifa", energy["id_tarifa"] + 100)
    groups = quality.duplicate_groups(energy.union(again), demand.limit(2))
    assert sorted((r["id_region"], r["base"], r["n"]) for r in groups.collect()) == [(1, 1, 2), (1, 2, 2), (1, 3, 4), (2, 1, 2), (2, 2, 4), (2, 3, 2)]
    for found in (quality.duplicate_groups(energy, demand), quality.drop_duplicate_rows(energy)):
        below = [part.split("\n")[1] for part in _prepared(found).split("Exchange")[1:]]
        assert below and not any("Aggregate" in operator for operator in below)


def test_price_history_is_not_moved_price_by_price(tables):
    plan = _prepared(tariffs.price_history(*tables))
    assert "Exchange" not in plan[:plan.index("Generate")]


def test_price_history_sorts_loads_once(tables):
    plan = _prepared(tariffs.price_history(*tables))
    assert plan[:plan.index("Exchange")].count("Sort [") == 1


def test_places_are_attached_before_rows_are_paired(tables):
    for rows in (wide.wide_rows(*tables), prepare.distinct_wide_rows(*tables, 2021)):
        plan = _plan(rows)
        assert "anio" in plan[plan.index("Join"):].split("\n")[0]


def test_a_location_with_many_loads_is_paired_by_several_tasks(tables, monkeypatch):
    monkeypatch.setattr(wide, "SLICE_ROWS", 1)
    energy, demand, locations = tables
    rows = prepare.distinct_wide_rows(energy.union(energy), demand.union(demand), locations.union(locations), 2021)
    found = rows.withColumn("task", F.spark_partition_id()).where("id_region = 1").collect()
    assert len({(r["id_tarifa"], r["id_infraestructura"]) for r in found}) == len(found) == 8
    assert len({r["task"] for r in found}) > 1


def test_wide_csv_is_written_compressed(spark, tables, tmp_path):
    for name, table in zip(("energy_rates", "demand_charges", "locations"), tables):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    back = jobs.csv_sink(spark, str(tmp_path))
    assert back.count() == 16 and all(f.endswith(".csv.gz") for f in back.inputFiles())
