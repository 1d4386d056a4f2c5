"""Physical plans: filters and columns reach the scans, Python runs once per page, fact rows
never meet an unpartitioned window and distribution reports scan the facts once."""

from __future__ import annotations

import re

import pytest

from mvtariff import jobs
from mvtariff.operators import wide
from mvtariff.tables import Tables
from tests import builders
from tests.builders import page, price_table, standard_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("tables")
    e = builders.energy(spark, [(i, 1 + i % 3, 2020 + i % 2, "ENERO", 1.0 + i, 2.0, 3.0) for i in range(40)])
    d = builders.demand(spark, [(i, 1 + i % 3, 2020 + i % 2, "ENERO", 10.0 + i, 20.0) for i in range(12)])
    loc = builders.locations(spark, [(1, "E", "M1", "BAJÍO"), (2, "E", "M2", "NORTE"), (3, "F", "M3", "NORTE")])
    saved = builders.pages(spark, [(i, 2021, "ENERO", "E", "M1", "BAJÍO", page(price_table(standard_rows())))
                                   for i in range(6)])
    for name, df in (("energy_rates", e), ("demand_charges", d), ("locations", loc), ("tariff_pages", saved)):
        df.write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str):
    return [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]


def test_year_filter_and_columns_reach_the_scan(spark, folder):
    plan = _plan(wide.energy_by_month(Tables(spark, folder).energy, 2021))
    scans = _scans(plan, "energy_rates")
    assert scans and all("EqualTo(anio,2021)" in s for s in scans)
    assert all("loaded_at" not in s.split("ReadSchema")[1] for s in scans)


def test_segment_filter_reaches_the_location_scan(spark, folder):
    scans = _scans(_plan(jobs.filter_segment(spark, folder)), "locations")
    assert scans and all("EqualTo(division,BAJÍO)" in s for s in scans)


def test_distribution_reports_read_staged_values(spark, folder):
    for report in (jobs.iqr_fences, jobs.box_summary, jobs.histogram, jobs.shapiro_wilk):
        plan = _plan(report(spark, folder))
        assert not _scans(plan, "energy_rates") and not _scans(plan, "demand_charges"), report.__name__


# A window without partition columns sorts all its input in one task.
UNPARTITIONED_WINDOW = re.compile(r"Window .*\n\s*\+- Sort .*\n\s*\+- Exchange SinglePartition")


def test_no_unpartitioned_window_over_fact_rows(spark, folder):
    # the dated trend numbers its aggregated rows with one such window, so the pattern is live
    assert UNPARTITIONED_WINDOW.search(_plan(jobs.division_trend(spark, folder)))
    for report in (jobs.iqr_fences, jobs.outliers_by_state, jobs.shapiro_wilk, jobs.box_summary,
                   jobs.division_monthly_means, jobs.summary_stats, jobs.null_counts, jobs.correlation_matrix):
        assert not UNPARTITIONED_WINDOW.search(_plan(report(spark, folder))), report.__name__


def test_schema_rules_read_each_fact_table_once(spark, folder):
    plan = _plan(jobs.constraint_violations(spark, folder))
    assert len(_scans(plan, "energy_rates")) == len(_scans(plan, "demand_charges")) == 1
