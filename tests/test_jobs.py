"""Tests for batch job outputs and for job behaviour on interruption or rerun."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfmargin.jobs import backfill, dashboard
from shelfmargin.jobs.analysis import run_analysis
from shelfmargin.queries import business, business_sql, storage_sql
from shelfmargin.queries.summary import create_warehouse_with_summary
from shelfmargin.sources.tables import Sources
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    settings,
    write_sources,
)


def get_statuses_by_table(outcomes):
    return {
        outcome.table_name: (outcome.status, outcome.rows_added) for outcome in outcomes
    }


def test_backfill_rewrites_only_affected_months(spark, warehouse):
    folder = get_data_folder("sf0.001")
    historical, incremental = Sources.from_folder(spark, folder).split_at(
        date(2025, 12, 1)
    )
    backfill.rebuild_monthly_sales(historical.retail_sales, warehouse)
    original_files = warehouse.read(backfill.MONTHLY_SALES_TABLE).inputFiles()
    for _ in range(2):
        backfill.backfill_monthly_sales(incremental.retail_sales, warehouse, "december")
    monthly_sales_df = warehouse.read(backfill.MONTHLY_SALES_TABLE)
    assert_matches_sql(monthly_sales_df, storage_sql.BACKFILLED_MONTHLY_SALES, folder)
    files = (
        monthly_sales_df.select("month_rewritten", F.input_file_name())
        .distinct()
        .collect()
    )
    outcomes = {(rewritten, path in original_files) for rewritten, path in files}
    assert outcomes == {(True, False), (False, True)}


def test_findings_report_on_empty_summary(spark, tmp_path):
    assert business.analysis_findings_report(
        spark, write_sources(tmp_path)
    ).collect() == [(0, 0, 0, *[None] * 11)]


def test_refresh_feeds_is_idempotent(spark):
    folder = get_data_folder("sf0.001")
    warehouse = create_warehouse_with_summary(spark, folder)
    for _ in range(2):
        dashboard.refresh_feeds(
            Sources.from_folder(spark, folder).retail_sales, warehouse
        )
    assert_matches_sql(
        dashboard.read_panels(warehouse), business_sql.DASHBOARD_PANELS, folder
    )
