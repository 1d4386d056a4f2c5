"""Small hand-made tariff tables for tests.

All names, prices and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from mvtariff.tables import (CATALOG_SCHEMA, DEMAND_SCHEMA, ENERGY_SCHEMA, LOCATIONS_SCHEMA,
                             PAGES_SCHEMA)

LOADED = datetime.datetime(2024, 1, 15, 8, 30)


def _dec(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.0001"))


def energy(spark, rows):
    """Rows of (id_tarifa, id_region, anio, mes, base, intermedia, punta)."""
    return spark.createDataFrame(
        [(i, r, y, m, _dec(b), _dec(it), _dec(p), LOADED) for i, r, y, m, b, it, p in rows], ENERGY_SCHEMA)


def demand(spark, rows):
    """Rows of (id_infraestructura, id_region, anio, mes, distribucion, capacidad)."""
    return spark.createDataFrame(
        [(i, r, y, m, _dec(d), _dec(c), LOADED) for i, r, y, m, d, c in rows], DEMAND_SCHEMA)


def locations(spark, rows):
    """Rows of (id_region, estado, municipio, division)."""
    return spark.createDataFrame(list(rows), LOCATIONS_SCHEMA)


def catalog(spark, rows):
    """Rows of (estado, estado_pos, municipio, municipio_pos, divisiones)."""
    return spark.createDataFrame(list(rows), CATALOG_SCHEMA)


def pages(spark, rows):
    """Rows of (page_id, anio, mes, estado, municipio, division, html)."""
    return spark.createDataFrame(
        [(pid, LOADED + datetime.timedelta(minutes=pid), y, m, e, mu, d, h)
         for pid, y, m, e, mu, d, h in rows], PAGES_SCHEMA)


def price_table(rows, classes="table table-bordered") -> str:
    """An HTML price table: each row is a list of ('th' | 'td', text) cells."""
    body = "".join("<tr>" + "".join(f"<{t}>{x}</{t}>" for t, x in r) + "</tr>" for r in rows)
    return f'<table class="{classes}">{body}</table>'


def standard_rows(base="1.5418", intermedia="2.4978", punta="3.1450", distribucion="134.75",
                  capacidad="335.14"):
    rows = [[("th", "Cargo"), ("th", "Tipo"), ("th", "Unidad"), ("th", "Importe")]]
    for label, value in (("Base", base), ("Intermedia", intermedia), ("Punta", punta)):
        if value is not None:
            rows.append([("th", label), ("td", "Variable"), ("td", "$/kWh"), ("td", value)])
    for label, value in (("Distribución", distribucion), ("Capacidad", capacidad)):
        if value is not None:
            rows.append([("td", label), ("td", "$/kW"), ("td", value)])
    return rows


def page(*blocks: str) -> str:
    """A page whose container holds a paragraph and then the given blocks."""
    return ("<!DOCTYPE html><html><head><meta charset='utf-8'><title>Tarifas</title></head><body>"
            "<div class='contenido'><p>Cuotas</p>" + "".join(blocks) + "</div></body></html>")
