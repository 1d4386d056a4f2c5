"""Each ready-made report agrees with the SQL beside its code, run in DuckDB over the same tables.

The comparison runs on the smallest scale and on the copy of the tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from mvtariff import jobs
from mvtariff.operators import aggregates, catalog, distributions, geo, quality, rankings
from mvtariff.plans import prepare
from mvtariff.sources import warehouse
from tests.compare import assert_same_rows, duckdb_rows

REPORT_SQL = {
    "division_monthly_means": aggregates.DIVISION_MONTHLY_MEANS_SQL,
    "state_month_profile": aggregates.STATE_MONTH_PROFILE_SQL,
    "division_mean_of_means": aggregates.DIVISION_MEAN_OF_MEANS_SQL,
    "segment_mean_variance": aggregates.SEGMENT_MEAN_VARIANCE_SQL,
    "summary_stats": aggregates.SUMMARY_STATS_SQL,
    "distinct_divisions": aggregates.DISTINCT_DIVISIONS_SQL,
    "scatter_pairs": aggregates.SCATTER_PAIRS_SQL,
    "top_states_by_max": rankings.TOP_STATES_BY_MAX_SQL,
    "bottom_states_by_min": rankings.BOTTOM_STATES_BY_MIN_SQL,
    "division_trend": rankings.DIVISION_TREND_SQL,
    "calendar_sort": rankings.CALENDAR_SORT_SQL,
    "preview_rows": rankings.PREVIEW_ROWS_SQL,
    "null_counts": quality.NULL_COUNTS_SQL,
    "rows_with_nulls": quality.ROWS_WITH_NULLS_SQL,
    "duplicate_groups": quality.DUPLICATE_GROUPS_SQL,
    "drop_duplicate_rows": quality.DROP_DUPLICATE_ROWS_SQL,
    "constraint_violations": quality.CONSTRAINT_VIOLATIONS_SQL,
    "orphan_facts": quality.ORPHAN_FACTS_SQL,
    "count_state_month": quality.COUNT_STATE_MONTH_SQL,
    "ingest_progress": quality.INGEST_PROGRESS_SQL,
    "iqr_fences": distributions.IQR_FENCES_SQL,
    "outlier_rows": distributions.OUTLIER_ROWS_SQL,
    "outlier_counts": distributions.OUTLIER_COUNTS_SQL,
    "outliers_by_state": distributions.OUTLIERS_BY_STATE_SQL,
    "box_summary": distributions.BOX_SUMMARY_SQL,
    "histogram": distributions.HISTOGRAM_SQL,
    "log_density_histogram": distributions.LOG_DENSITY_HISTOGRAM_SQL,
    "kernel_density": distributions.KERNEL_DENSITY_SQL,
    "correlation_matrix": distributions.CORRELATION_MATRIX_SQL,
    "correlation_strength": distributions.CORRELATION_STRENGTH_SQL,
    "correlation_matrix_monthly": distributions.CORRELATION_MATRIX_MONTHLY_SQL,
    "catalog_flatten": catalog.CATALOG_FLATTEN_SQL,
    "division_representatives": catalog.DIVISION_REPRESENTATIVES_SQL,
    "non_modal_municipalities": catalog.NON_MODAL_MUNICIPALITIES_SQL,
    "collection_grid": catalog.COLLECTION_GRID_SQL,
    "collection_plan": catalog.COLLECTION_PLAN_SQL,
    "resume_from_state": catalog.RESUME_FROM_STATE_SQL,
    "normalize_state_names": geo.NORMALIZE_STATE_NAMES_SQL,
    "state_geometry_join": geo.STATE_GEOMETRY_JOIN_SQL,
    "format_stats": aggregates.FORMAT_STATS_SQL,
    "annual_prepare": prepare.ANNUAL_PREPARE_SQL,
    "csv_sink": prepare.CSV_SINK_SQL,
    "stack_years": prepare.STACK_YEARS_SQL,
    "create_tables": warehouse.CREATE_TABLES_SQL,
}

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_dir, name, scale):
    folder = data_dir / scale
    if not folder.exists():
        pytest.skip(f"{folder} is absent")
    df = getattr(jobs, name)(spark, str(folder))
    assert_same_rows(df.collect(), duckdb_rows(folder, REPORT_SQL[name]), df.columns)
