"""Sources and sinks (CSV, GeoJSON, partitioned Parquet), the yearly preparation and page loads.

Every file is written below a fresh folder of the test; all names are made up.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from mvtariff.functions.jsontext import compact_json
from mvtariff.plans import prepare
from mvtariff.sources import geojson
from mvtariff.tables import ENERGY_SCHEMA
from tests import builders
from tests.builders import page, price_table, standard_rows

ODD_LOCATIONS = [
    (1, "SIERRA ALTA", "SAN JOSÉ, EL ALTO", "NORTE, CENTRO Y SUR"),
    (2, "CIUDAD CAPITAL", 'BARRIO "VIEJO"', None),
    (3, "LOMA BRAVA", "AÑIL\nSEGUNDA LÍNEA", "ÚNICA"),
    (4, "VALLE VERDE", "  BLANCOS  ", ""),
]


def test_geojson_scan(spark, tmp_path):
    # a made-up feature collection: list and bare-string names, nested geometry
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"sta_name": ["Valle Verde "]},
         "geometry": {"type": "Polygon", "coordinates": [[[1.5, 2], [3, 4.25], [1.5, 2]]]}},
        {"type": "Feature", "properties": {"sta_name": "LOMA BRAVA"},
         "geometry": {"type": "Point", "coordinates": [-99.1, 19.4]}},
    ]}
    path = tmp_path / "shapes.geojson"
    path.write_text(json.dumps(doc, indent=2), encoding="utf-8")
    got = geojson.geojson_scan(spark, str(path)).orderBy("feature_pos").collect()
    assert [(r["feature_pos"], r["name"]) for r in got] == [(1, "Valle Verde "), (2, "LOMA BRAVA")]
    assert got[0]["geometry"] == '{"type":"Polygon","coordinates":[[[1.5,2],[3,4.25],[1.5,2]]]}'
    assert json.loads(got[1]["geometry"]) == doc["features"][1]["geometry"]


def _facts(spark):
    e = builders.energy(spark, [(1, 1, 2021, "ENERO", 1, 2, 3), (2, 1, 2021, "FEBRERO", 1, 2, None),
                                (3, 1, 2021, "ENERO", 1, 2, 3), (4, 2, 2022, "ENERO", 5, 5, 5),
                                (5, 9, 2021, "ENERO", 1, 1, 1)])
    d = builders.demand(spark, [(1, 1, 2021, "ENERO", 10, 20), (2, 1, 2021, "MARZO", 11, None),
                                (3, 2, 2022, "ENERO", 12, 22)])
    loc = builders.locations(spark, [(1, "E", "M", "D"), (2, "F", "N", None)])
    return e, d, loc


def test_annual_prepare_and_stack(spark, tmp_path):
    e, d, loc = _facts(spark)
    path = str(tmp_path / "wide")
    done = prepare.annual_prepare(e, d, loc, path, 2021)
    nulls = {r["column_name"]: r["null_count"] for r in done.null_counts.collect()}
    assert nulls["punta"] == 2 and nulls["capacidad"] == 3 and nulls["division"] == 0
    first = prepare.read_prepared(spark, path, 2021)
    assert first.count() == 6                       # 3 energy x 2 demand rows of location 1
    prepare.annual_prepare(e, d, loc, path, 2022)
    prepare.annual_prepare(e, d, loc, path, 2021)    # rewriting 2021 leaves 2022 alone
    table = prepare.read_prepared(spark, path)
    assert table.groupBy("anio_x").count().orderBy("anio_x").collect() == [(2021, 6), (2022, 1)]
    years = [table.where(F.col("anio_x") == y) for y in (2021, 2022)]
    stacked = prepare.stack_years([years[0], years[1].drop("municipio")])
    assert stacked.columns == table.columns
    assert stacked.count() == 7 and stacked.where(F.col("municipio").isNull()).count() == 1


PAGE = page(price_table(standard_rows()))


def _saved(spark):
    return builders.pages(spark, [
        (1, 2024, "JULIO", "E", "M", "D", PAGE),
        (2, 2024, "JUNIO", "E", "M", "D", PAGE),                       # before the start month
        (3, 2024, "AGOSTO", "E", "M", "NUEVA", PAGE),                  # division not in the catalog
        (4, 2024, "AGOSTO", "F", "N", None, PAGE),                     # empty list: null division
        (5, 2024, "AGOSTO", "F", "N", None, PAGE),                     # fetched twice
        (6, 2024, "SEPTIEMBRE", "G", "O", "H", page(price_table(standard_rows(base="n/a")))),
    ])


def test_database_tables(spark, tmp_path):
    from mvtariff.sources import warehouse
    e, d, loc = _facts(spark)
    warehouse.create_tables(spark, "tariffs_test", str(tmp_path / "db"))
    warehouse.create_tables(spark, "tariffs_test", str(tmp_path / "db"))   # creating again changes nothing
    warehouse.append(loc, "tariffs_test", "locations")
    warehouse.append(e, "tariffs_test", "energy_rates")
    warehouse.append(d, "tariffs_test", "demand_charges")
    back = warehouse.read(spark, "tariffs_test", "energy_rates")
    assert back.columns == e.columns and sorted(back.collect()) == sorted(e.collect())
    assert spark.sql("SHOW PARTITIONS tariffs_test.energy_rates").count() == 2
    assert warehouse.read(spark, "tariffs_test", "demand_charges").count() == 3


def test_json_keeps_its_strings_and_numbers(spark):
    texts = ['{ "a b" : [ 1.50,\n\t2e3 ] }', r'{"q": "say \" x \\" , "r":  "  "}', '"' + "long text " * 20_000 + '"  ', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.t for r in rows.select("i", compact_json(F.col("t")).alias("t")).orderBy("i").collect()]
    assert got == ['{"a b":[1.50,2e3]}', r'{"q":"say \" x \\","r":"  "}', texts[2].rstrip(), "", None]
