"""Run data profiling, business reports and statistical inference on the summary table."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.jobs.publish import SUMMARY_TABLE
from shelfmargin.operators.combining import union_all
from shelfmargin.operators.quantiles import DuplicateBucketEdgesError
from shelfmargin.plans import brands, cohorts, inventory, profile, purchasing, vendors
from shelfmargin.plans.publication import filter_profitable_rows
from shelfmargin.scratch import scratch_scope
from shelfmargin.session import run_concurrently, create_small_df
from shelfmargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FINDINGS_TABLE = "findings"

TableWriter = Callable[[str, DataFrame], DataFrame]


def run_analysis(warehouse: Warehouse, summary_table: str = SUMMARY_TABLE) -> DataFrame:
    """Overwrite each profile and report table, and return a single row of key findings.

    The summary's files are resolved once, so all outputs use the same snapshot even if it is
    republished during the run. The findings table is written last.
    """
    start_time = time.monotonic()
    summary = warehouse.read(summary_table)
    profitable_df = filter_profitable_rows(summary)

    def write_table(table: str, df: DataFrame) -> DataFrame:
        warehouse.replace(table, df)
        return warehouse.read(table)

    steps = [
        lambda: _compare_cohorts(profitable_df, write_table),
        lambda: _analyze_order_sizes(profitable_df, write_table),
        lambda: _analyze_promotions(profitable_df, write_table),
        lambda: write_table("summary_box_stats", profile.box_stats(summary)),
        lambda: write_table("summary_statistics", profile.describe_summary(summary)),
        lambda: _analyze_procurement(profitable_df, write_table),
        lambda: write_table("summary_density_curves", profile.density_curves(summary)),
        lambda: write_table("summary_histograms", profile.histograms(summary)),
        lambda: write_table("correlations", profile.correlations(summary)),
        lambda: write_table("frequent_values", profile.top_text_values(summary)),
        lambda: write_table("unsold_capital", inventory.unsold_capital(profitable_df)),
        lambda: write_table(
            "low_turnover_vendors", inventory.low_turnover_vendors(profitable_df)
        ),
        lambda: write_table("top_vendors", vendors.top_vendors_by_sales(profitable_df)),
        lambda: write_table("top_brands", brands.top_brands_by_sales(profitable_df)),
    ]
    with scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, lambda step: step(), steps)
    findings = write_table(FINDINGS_TABLE, _build_findings(summary, warehouse))
    log.info("Analysed %s in %.2f s", summary_table, time.monotonic() - start_time)
    return findings


def _analyze_promotions(profitable_df: DataFrame, write_table: TableWriter) -> None:
    flags = write_table("promotion_flags", brands.promotion_flags(profitable_df))
    write_table("promotion_candidates", brands.promotion_candidates(flags))


def _analyze_procurement(profitable_df: DataFrame, write_table: TableWriter) -> None:
    shares = write_table("purchase_shares", vendors.purchase_shares(profitable_df))
    pareto = write_table("purchase_pareto", vendors.purchase_pareto(shares))
    write_table("procurement_concentration", vendors.procurement_concentration(pareto))


def _analyze_order_sizes(profitable_df: DataFrame, write_table: TableWriter) -> None:
    try:
        effect = purchasing.bulk_price_effect(purchasing.order_sizes(profitable_df))
    except DuplicateBucketEdgesError as error:
        log.warning("No finding on order sizes: %s", error)
        effect = create_small_df(
            profitable_df.sparkSession, [], purchasing.BULK_PRICE_EFFECT_SCHEMA
        )
    write_table("bulk_price_effect", effect)


def _compare_cohorts(profitable_df: DataFrame, write_table: TableWriter) -> None:
    cohorts_df = cohorts.sales_cohorts(profitable_df)
    write_table("cohort_margin_intervals", cohorts.margin_intervals(cohorts_df))
    write_table("cohort_margin_test", cohorts.margin_test(cohorts_df))
    write_table("cohort_margin_distributions", cohorts.margin_distributions(cohorts_df))


def _build_findings(summary: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Combine key metrics from the report tables into one row. Empty tables yield null metrics."""
    read = warehouse.read
    unit_price_exprs = [
        f"if(order_size = '{size}', mean_unit_price, NULL) AS {size.lower()}_unit_price"
        for size in purchasing.ORDER_SIZES
    ]
    top_ten_share_expr = "max_by(cumulative_share, place) AS top_ten_purchase_share"
    metric_dfs = [
        summary.selectExpr("count(*) AS summary_count"),
        filter_profitable_rows(summary).selectExpr("count(*) AS profitable_count"),
        read("promotion_candidates").selectExpr("count(*) AS promotion_count"),
        read("top_vendors").selectExpr("min_by(vendor_name, place) AS top_vendor"),
        read("top_brands").selectExpr("min_by(brand, place) AS top_brand"),
        read("purchase_pareto").selectExpr(top_ten_share_expr),
        read("bulk_price_effect").selectExpr(unit_price_exprs),
        read("unsold_capital").select("total_unsold_value"),
        read("cohort_margin_test").select(
            "top_mean", "low_mean", "t_statistic", "significant"
        ),
    ]
    findings = union_all(metric_dfs)
    return findings.agg(*[F.max(name).alias(name) for name in findings.columns])
