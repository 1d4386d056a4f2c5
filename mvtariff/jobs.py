"""Ready-made reports: one function per report, taking ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet`` (see :mod:`mvtariff.tables`).
Each function reads the whole tables, applies the report's default parameters
and returns a lazy DataFrame; nothing is collected.  The defaults mirror the
analysis the tariff study ran: year 2021 for the distribution and inference
reports, divisions BAJÍO and NORTE for the t-test, a sample of three rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (aggregates, catalog, distributions, filters, geo, inference, pages, panel,
                        places, quality, rankings, sampling, tariffs, wide)
from .functions import formatting
from .plans import ingest, prepare
from .session import fresh_path
from .sources import csv, parquet, warehouse
from .tables import Tables

# Default parameters of the reports.
ANALYSIS_YEAR = 2021
SEGMENT_ESTADO = "CIUDAD CAPITAL"
SEGMENT_DIVISION = "CENTRO OCCIDENTE"
SAMPLE_SIZE = 3
SEED = 42


def _facts(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t.energy, t.demand, t.locations


# -- wide rows and joins -----------------------------------------------------

def join_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Energy x demand pairs of the analysis year, months not matched."""
    e, d, _ = _facts(spark, folder)
    return wide.join_facts(e, d, ANALYSIS_YEAR).select(
        "id_tarifa", "id_region", "anio_x", "mes_x", "base", "intermedia", "punta",
        "id_infraestructura", "anio_y", "mes_y", "distribucion", "capacidad")


def join_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Energy rows with their state, municipality and division."""
    e, _, loc = _facts(spark, folder)
    return wide.join_locations(e.drop("loaded_at"), loc)


# -- grouped statistics ------------------------------------------------------

def division_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each price per year, month and division."""
    return aggregates.division_monthly_means(*_facts(spark, folder))


def state_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, max and min of each price per state and month, years pooled."""
    return aggregates.state_month_profile(*_facts(spark, folder))


def division_mean_of_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean per division of the monthly mean base price."""
    return aggregates.division_mean_of_means(aggregates.division_monthly_means(*_facts(spark, folder)))


def segment_mean_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample variance of each price per state and division."""
    return aggregates.segment_mean_variance(*_facts(spark, folder))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Overall mean, standard deviation, max and min of each price."""
    return aggregates.summary_stats(*_facts(spark, folder))


def distinct_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct divisions of the location dimension with their location counts."""
    return aggregates.distinct_divisions(Tables(spark, folder).locations)


def scatter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter-view value pairs from the monthly division means."""
    return aggregates.scatter_pairs(aggregates.division_monthly_means(*_facts(spark, folder)))


# -- rankings and orderings --------------------------------------------------

def top_states_by_max(spark: SparkSession, folder: str) -> DataFrame:
    """Ten states with the highest maximum base price."""
    return rankings.top_states_by_max(*_facts(spark, folder), price="base")


def bottom_states_by_min(spark: SparkSession, folder: str) -> DataFrame:
    """Ten states with the lowest positive state-month minimum distribution charge."""
    return rankings.bottom_states_by_min(*_facts(spark, folder), price="distribucion")


def division_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Dated monthly division means, ordered by date and division."""
    return rankings.division_trend(aggregates.division_monthly_means(*_facts(spark, folder)))


def calendar_sort(spark: SparkSession, folder: str) -> DataFrame:
    """State-month base-price profile in state and calendar order."""
    return rankings.calendar_sort(aggregates.state_month_profile(*_facts(spark, folder)))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five energy rows by id."""
    return rankings.preview_rows(Tables(spark, folder).energy, 5)


# -- filters ------------------------------------------------------------------

def filter_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows of the BAJÍO division in the analysis year."""
    e, d, loc = _facts(spark, folder)
    return filters.segment_rows(e, d, loc, ANALYSIS_YEAR, "BAJÍO").select(
        "id_tarifa", "id_infraestructura", "estado", "division", "base", "intermedia")


def exclude_month(spark: SparkSession, folder: str) -> DataFrame:
    """Energy rows without the not-yet-published month (DICIEMBRE by default)."""
    return filters.exclude_month(Tables(spark, folder).energy, "DICIEMBRE")


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Demand rows with a positive distribution charge."""
    return filters.filter_positive(Tables(spark, folder).demand, "distribucion")


def months_from(spark: SparkSession, folder: str) -> DataFrame:
    """Energy rows from JULIO to the end of the year."""
    return filters.months_from(Tables(spark, folder).energy, "JULIO")


def month_number(spark: SparkSession, folder: str) -> DataFrame:
    """Two-digit month number of each energy row."""
    from .functions.months import month_number as number
    return Tables(spark, folder).energy.select("id_tarifa", "mes", number("mes").alias("month_num"))


def month_start_date(spark: SparkSession, folder: str) -> DataFrame:
    """First day of each energy row's month."""
    from .functions.months import month_start_date as start
    return Tables(spark, folder).energy.select("id_tarifa", "anio", "mes", start("anio", "mes").alias("fecha"))


def log_transform(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + base) of each energy row."""
    return Tables(spark, folder).energy.select(
        "id_tarifa", F.log1p(F.col("base").cast("double")).alias("log_base"))


# -- audits -------------------------------------------------------------------

AUDIT_YEAR = 2021
AUDIT_MONTH = "ENERO"
AUDIT_ESTADO = "NUEVA ESPERANZA"


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per column of the analysis year's wide rows (before de-duplication)."""
    return quality.null_counts(*_facts(spark, folder), year=ANALYSIS_YEAR)


def rows_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Demand rows missing a price, with the missing columns named."""
    return quality.rows_with_nulls(Tables(spark, folder).demand, "demand_charges")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated fact rows (equal but for ids and load time) with their group sizes."""
    t = Tables(spark, folder)
    return quality.duplicate_groups(t.energy, t.demand)


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Energy rows with exact repeats removed."""
    return quality.drop_duplicate_rows(Tables(spark, folder).energy)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key, uniqueness, not-null, length and foreign-key breaches per table."""
    t = Tables(spark, folder)
    return quality.constraint_violations(t.locations, t.energy, t.demand)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose location id is missing from the dimension."""
    e, d, loc = _facts(spark, folder)
    return quality.orphan_facts(e, d, loc)


def count_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Energy rows loaded for NUEVA ESPERANZA in ENERO 2021."""
    t = Tables(spark, folder)
    return quality.count_state_month(t.energy, t.locations, AUDIT_YEAR, AUDIT_MONTH, AUDIT_ESTADO)


def ingest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Furthest catalog place reached by the load of each year and month."""
    t = Tables(spark, folder)
    return quality.ingest_progress(t.energy, t.locations, t.catalog)


# -- distributions, tests and samples --------------------------------------------

WELCH_DIVISIONS = ("BAJÍO", "NORTE")


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and outlier fences of each price in the analysis year."""
    return distributions.iqr_fences(*_facts(spark, folder), ANALYSIS_YEAR)


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows outside a price's interquartile fences."""
    return distributions.outlier_rows(*_facts(spark, folder), ANALYSIS_YEAR)


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier count of each price."""
    return distributions.outlier_counts(*_facts(spark, folder), ANALYSIS_YEAR)


def outliers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by their number of outliers of each price."""
    return distributions.outliers_by_state(*_facts(spark, folder), ANALYSIS_YEAR)


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of each price."""
    return distributions.box_summary(*_facts(spark, folder), ANALYSIS_YEAR)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty-bin histogram of each price."""
    return distributions.histogram(*_facts(spark, folder), ANALYSIS_YEAR)


def log_density_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty-bin density histogram of ln(1 + base)."""
    return distributions.log_density_histogram(*_facts(spark, folder), ANALYSIS_YEAR)


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of ln(1 + base) on 1,000 points."""
    return distributions.kernel_density(*_facts(spark, folder), ANALYSIS_YEAR)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of prices over the analysis year's wide rows."""
    return distributions.correlation_matrix(*_facts(spark, folder), ANALYSIS_YEAR)


def correlation_matrix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of prices over the monthly division means."""
    return distributions.correlation_matrix_rows(aggregates.division_monthly_means(*_facts(spark, folder)))


def correlation_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Sign and strength labels of the price correlations."""
    return distributions.correlation_strength(correlation_matrix(spark, folder))


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's t-test of base and intermedia between BAJÍO and NORTE."""
    return inference.welch_t_test(*_facts(spark, folder), ANALYSIS_YEAR, *WELCH_DIVISIONS)


def shapiro_wilk(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk normality test of each price."""
    return inference.shapiro_wilk(*_facts(spark, folder), ANALYSIS_YEAR)


def sample_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Three seeded random wide rows of the capital's CENTRO OCCIDENTE segment."""
    return sampling.sample_segment(*_facts(spark, folder), ANALYSIS_YEAR, SEGMENT_ESTADO,
                                   SEGMENT_DIVISION, SAMPLE_SIZE, SEED)


def compare_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Segment variance against the variance of a three-row sample of it."""
    return inference.compare_variance(*_facts(spark, folder), ANALYSIS_YEAR, SEGMENT_ESTADO,
                                      SEGMENT_DIVISION, SAMPLE_SIZE, SEED)


def sample_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty seeded random municipalities per state."""
    return sampling.sample_per_state(Tables(spark, folder).catalog, 20, SEED)


# -- catalog, map and pages -----------------------------------------------------

PLAN_YEAR = 2021
PLAN_START_MONTH = "JULIO"
RESUME_ESTADO = "SABINAS"


def catalog_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog as ordered (state, municipality, division) triples."""
    return catalog.catalog_flatten(Tables(spark, folder).catalog)


def division_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """First municipality of each division in each state."""
    return catalog.division_representatives(Tables(spark, folder).catalog)


def non_modal_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities whose division list differs from their state's most common list."""
    return catalog.non_modal_municipalities(Tables(spark, folder).catalog)


def collection_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Pages a full load of the plan year expects."""
    return catalog.collection_grid(Tables(spark, folder).catalog, PLAN_YEAR)


def collection_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages a load of the plan year from JULIO must fetch."""
    return catalog.collection_plan(Tables(spark, folder).catalog, PLAN_YEAR, PLAN_START_MONTH)


def sampled_collection_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of a sampled load of ENERO of the plan year."""
    return catalog.sampled_collection_plan(Tables(spark, folder).catalog, PLAN_YEAR, "ENERO", 20, SEED)


def resume_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog from SABINAS on."""
    return catalog.resume_from_state(Tables(spark, folder).catalog, RESUME_ESTADO)


def normalize_state_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map feature names turned into tariff state names."""
    return geo.normalize_state_names(Tables(spark, folder).shapes)


def state_geometry_join(spark: SparkSession, folder: str) -> DataFrame:
    """State-month mean base price with each state's map shape."""
    t = Tables(spark, folder)
    return geo.state_geometry_join(t.energy, t.demand, t.locations, t.shapes, "base")


def layout_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with their year's form element ids."""
    t = Tables(spark, folder)
    return pages.layout_lookup(t.pages, t.layouts)


def dropdown_options(spark: SparkSession, folder: str) -> DataFrame:
    """Options of the state dropdown of each saved page."""
    t = Tables(spark, folder)
    return pages.dropdown_options(t.pages, t.layouts, "estado")


def page_table_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of class-table tables of each saved page."""
    return pages.page_table_count(Tables(spark, folder).pages)


def page_table_select(spark: SparkSession, folder: str) -> DataFrame:
    """Price tables picked from each saved page."""
    return pages.page_table_select(Tables(spark, folder).pages)


def extract_energy_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Energy price texts of each selected table."""
    return pages.extract_energy_rates(Tables(spark, folder).pages)


def extract_demand_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Demand charge texts of each selected table."""
    return pages.extract_demand_charges(Tables(spark, folder).pages)


def page_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Energy and demand records of each saved page; rejected records are written to a table of their own."""
    path = fresh_path(spark, "page-records")
    pages.page_records(Tables(spark, folder).pages).write.parquet(path)  # pages are parsed once
    facts, rejects = pages.split_records(spark.read.parquet(path))
    rejects.write.parquet(fresh_path(spark, "page-rejects"))
    return facts


# -- pipelines ---------------------------------------------------------------------

INGEST_YEAR = 2024
INGEST_START_MONTH = "JULIO"


def format_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Overall price statistics as two-decimal display labels."""
    return formatting.format_stats(aggregates.summary_stats(*_facts(spark, folder)))


def annual_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis year's wide table, written (nulls reported) and read back."""
    path = fresh_path(spark, "wide")
    prepare.annual_prepare(*_facts(spark, folder), path, ANALYSIS_YEAR)
    return prepare.read_prepared(spark, path, ANALYSIS_YEAR)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis year's wide table written as a folder of compressed CSV (replacing it) and read back."""
    rows = prepare.distinct_wide_rows(*_facts(spark, folder), ANALYSIS_YEAR)
    path = fresh_path(spark, "wide-csv")
    csv.csv_sink(rows, path, compression="gzip")
    back = csv.csv_scan(spark, path, prepare.WIDE_SCHEMA, multi_line=True)
    return back.select("id_tarifa", "id_infraestructura", "id_region", "anio_x", "mes_x", "base",
                       "distribucion", "estado", "municipio", "division")


def stack_years(spark: SparkSession, folder: str) -> DataFrame:
    """Every year's wide table stacked into one, written and read back."""
    e, d, loc = _facts(spark, folder)
    years = sorted(r[0] for r in e.select("anio").distinct().collect())
    stacked = prepare.stack_years([prepare.distinct_wide_rows(e, d, loc, y) for y in years])
    out = fresh_path(spark, "wide-stacked")
    stacked.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def upsert_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension with the unseen places of the saved pages added."""
    t = Tables(spark, folder)
    return ingest.upsert_locations(t.locations, t.pages)


def ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved pages of 2024 from JULIO loaded into the dimension and fact tables."""
    t = Tables(spark, folder)
    loaded = ingest.ingest_pages(t.pages, t.catalog, t.locations, INGEST_YEAR, INGEST_START_MONTH,
                                 fresh_path(spark, "ingest"))
    return spark.read.parquet(loaded.records).select(*pages.FACT_COLUMNS, "id_region")


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The tariff database created in a fresh folder, loaded with the tables, energy read back."""
    t = Tables(spark, folder)
    database = "tariffs_" + fresh_path(spark, "db").rsplit("-", 1)[1]
    warehouse.create_tables(spark, database, fresh_path(spark, "warehouse"))
    warehouse.append(t.locations, database, "locations")
    warehouse.append(t.energy, database, "energy_rates")
    warehouse.append(t.demand, database, "demand_charges")
    return warehouse.read(spark, database, "energy_rates")


# -- clean prices per place and month ------------------------------------------------

def price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One row of all prices per place and month, written by year and read back."""
    rows = panel.price_panel(*_facts(spark, folder))
    path = fresh_path(spark, "price-panel")
    # Years are gathered before writing, in several tasks each, so that files stay few.
    rows.hint("rebalance", "anio").write.mode("overwrite").partitionBy("anio").parquet(path)
    return parquet.read_partitioned(spark, path, rows.schema)


def division_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Each division's tariff per month; contradicting prices and a corrected price panel are written."""
    rows = price_panel(spark, folder)
    path = fresh_path(spark, "division-tariffs")
    tariffs.division_tariffs(rows).write.parquet(path)
    found = spark.read.parquet(path)
    tariffs.contradicting_prices(rows, found).write.parquet(fresh_path(spark, "contradicting-prices"))
    tariffs.corrected_panel(rows, found).write.parquet(fresh_path(spark, "corrected-panel"))
    return found


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price with the time span in which it was on record."""
    return tariffs.price_history(*_facts(spark, folder))


def infer_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """The division found for each place without one; the dimension filled with them is written."""
    loc, rows = Tables(spark, folder).locations, price_panel(spark, folder)
    path = fresh_path(spark, "inferred-divisions")
    tariffs.infer_divisions(loc, rows, tariffs.division_tariffs(rows)).write.parquet(path)
    found = spark.read.parquet(path)
    tariffs.with_divisions(loc, found).write.parquet(fresh_path(spark, "filled-locations"))
    return found


def tariff_index(spark: SparkSession, folder: str) -> DataFrame:
    """How far each price has risen across the country since its first month."""
    return tariffs.tariff_index(tariffs.division_tariffs(panel.price_panel(*_facts(spark, folder))))


def monthly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """All saved pages loaded month by month into a new store, and what each load added."""
    return ingest.load_months(Tables(spark, folder).pages, fresh_path(spark, "monthly-store"))


def division_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean prices per division and month against the month and the year before."""
    return panel.division_price_changes(panel.price_panel(*_facts(spark, folder)))


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly prices per division forecast for the coming year and, as a test, for the last one."""
    return panel.price_forecast(division_price_changes(spark, folder))


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose prices never reached one of the fact tables."""
    return panel.refetch_plan(Tables(spark, folder).catalog, *_facts(spark, folder))


def reconcile_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored prices checked against the saved pages."""
    return panel.reconcile_pages(Tables(spark, folder).pages, panel.price_panel(*_facts(spark, folder)))


def merge_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations that differ only in spelling merged: three new tables, and a report of the ids."""
    e, d, loc = _facts(spark, folder)
    ids = places.remaining_ids(loc)
    kept = loc.join(ids.where("id_region = merged_id"), "id_region", "left_semi")
    for name, table in (("locations", kept), ("energy_rates", places.rekeyed(e, ids)),
                        ("demand_charges", places.rekeyed(d, ids))):
        table.write.parquet(fresh_path(spark, f"merged-{name}"))
    return places.merge_report(loc, e, d)
