"""Tariffs of divisions and what follows from them; types of CSV columns; monthly loads."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from mvtariff.operators import tariffs
from tests import builders
from tests.builders import page, price_table, standard_rows
from tests.compare import assert_same_rows, duckdb_rows

PAGE = page(price_table(standard_rows()))


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, n)


@pytest.fixture(scope="module")
def facts(spark):
    """Five places of division D, of which one reports another price, one of division F and one without a division."""
    places = [(i, "E", f"M{i}", "D") for i in range(1, 6)] + [(6, "E", "M6", "F"), (7, "E", "M7", None), (8, "e ", "m7", None), (9, "E", "M9", None)]
    base = {1: 2, 2: 2, 3: 2, 4: 3, 5: 0, 6: 5, 7: 2}
    rows = [(100 * m + i, i, 2024, month, price * m, 1, None) for m, month in ((1, "ENERO"), (2, "Febrero ")) for i, price in base.items()]
    charges = [(100 + i, i, 2024, "ENERO", 10, 20) for i in (1, 6)]
    return builders.energy(spark, rows), builders.demand(spark, charges), builders.locations(spark, places)


def test_prices_stay_on_record_until_they_change(spark):
    loads = [(1, 5), (2, 5), (3, None), (4, 5), (5, 5), (6, 6)]
    energy = spark.createDataFrame(
        [(i, 1, 2024, "ENERO", None if p is None else Decimal(p), Decimal(1), None, day(n)) for i, (n, p) in enumerate(loads)]
        + [(99, 1, 2024, "enero", Decimal(7), Decimal(1), None, day(6))], builders.ENERGY_SCHEMA)
    history = tariffs.price_history(energy, builders.demand(spark, []), builders.locations(spark, [(1, "E", "M", "D")]))
    spans = {m: [(r.valid_from.day, r.valid_to and r.valid_to.day, r.price and int(r.price)) for r in sorted(history.where(f"measure = '{m}'").collect(), key=lambda r: r.valid_from)]
             for m in ("base", "intermedia", "punta")}
    assert spans == {"base": [(1, 3, 5), (3, 4, None), (4, 6, 5), (6, None, 7)], "intermedia": [(1, None, 1)], "punta": [(1, None, None)]}


def test_history_with_missing_keys_and_repeated_rows(spark):
    loads = [(1, 1, 2024, "ENERO", 10, day(2)), (1, 1, 2024, "ENERO", 10, day(2)), (2, 1, 2024, "ENERO", 20, None), (3, 2, 2024, "ENERO", 20, day(3)),
             (4, 1, None, "ENERO", 30, day(1)), (5, None, 2024, "ENERO", 40, day(1)), (6, 1, 2024, None, 50, day(1)), (7, 9, 2024, "ENERO", 60, day(1))]
    demand = spark.createDataFrame([(i, r, y, m, Decimal(p), None, at) for i, r, y, m, p, at in loads], builders.DEMAND_SCHEMA)
    places = builders.locations(spark, [(1, "E", "M", None), (2, "e", "m ", None)])
    history = tariffs.price_history(builders.energy(spark, []), demand, places)
    found = {(r.anio, r.measure, r.valid_from and r.valid_from.day): (r.id_region, r.valid_to and r.valid_to.day, r.price and int(r.price)) for r in history.collect()}
    assert found == {
        (2024, "distribucion", None): (1, 2, 20), (2024, "distribucion", 2): (1, 3, 10), (2024, "distribucion", 3): (1, None, 20),
        (2024, "capacidad", None): (1, None, None), (None, "distribucion", 1): (1, None, 30), (None, "capacidad", 1): (1, None, None)}
    assert history.count() == len(found)


def _tariff(spark, rows):
    return spark.createDataFrame([(d, m, 2024, n, Decimal(p), 1, 1) for d, m, n, p in rows],
                                 "division string, measure string, anio int, month_num int, price decimal(10,4), places long, agreeing long")


def test_index_ignores_late_and_missing_divisions(spark):
    rows = [("A", "base", n, p) for n, p in ((1, 10), (2, 20), (4, 40))] + [("B", "base", n, p) for n, p in ((2, 700), (3, 700), (4, 1400))]
    found = sorted(tariffs.tariff_index(_tariff(spark, rows)).collect(), key=lambda r: r.month_num)
    assert [round(r.price_index, 9) for r in found] == [100, 200, 200, 400] and [r.divisions for r in found] == [0, 1, 2, 2]


def test_bills(spark):
    prices = [("A", m, 1, p) for m, p in (("base", 1), ("intermedia", 2), ("punta", 3), ("distribucion", 4), ("capacidad", 5))]
    at = lambda hour, minute=0, month=1: datetime.datetime(2024, month, 2, hour, minute)
    readings = [
        (1, 0, at(0), 1.0), (1, 0, at(0), 1.0), (2, 0, at(6), 2.0), (3, 0, at(6, 59), 3.0), (4, 0, at(21), 1.0), (5, 0, at(22), 1.0),
        (6, 0, at(3, month=2), 0.0), (7, -1, at(3), 4.0), (8, None, at(3), 1.0), (9, 0, None, 1.0), (10, 0, at(3), -1.0), (11, 0, at(3), float("nan")), (12, 0, at(3), None),
    ]
    readings = spark.createDataFrame(readings, "reading_id long, site long, ts timestamp, kwh double")
    found = {(r.site, r.month_num): tuple(r)[3:] for r in tariffs.site_bills(readings, _tariff(spark, prices + [("B", "punta", 1, 9)])).collect()}
    assert found == {
        (0, 1): ("A", 1.0, 6.0, 1.0, 5.0, 16.0, 45.0, 61.0), (0, 2): ("A", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (-1, 1): ("B", 4.0, 0.0, 0.0, 4.0, None, None, None),
    }


@pytest.mark.parametrize("name,sql", [
    ("division_tariffs", tariffs.DIVISION_TARIFFS_SQL), ("price_history", tariffs.PRICE_HISTORY_SQL),
    ("infer_divisions", tariffs.INFER_DIVISIONS_SQL), ("tariff_index", tariffs.TARIFF_INDEX_SQL)])
def test_reports_match_sql(spark, data_dir, name, sql):
    from mvtariff import jobs

    rows = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    assert_same_rows(rows.collect(), duckdb_rows(data_dir / "sf0.001", sql), rows.columns)
