"""Business reports on brands, vendors, order sizes, inventory, margins and trends.

Unless noted otherwise, each report uses the profitable rows of the published summary.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.jobs.analysis import run_analysis
from shelfmargin.jobs.dashboard import read_panels, refresh_feeds
from shelfmargin.plans import (
    brands,
    cohorts,
    inventory,
    publication,
    purchasing,
    trends,
    vendors,
)
from shelfmargin.queries.summary import (
    profitable_rows,
    build_publishable_summary,
    create_warehouse_with_summary,
)
from shelfmargin.scratch import materialize
from shelfmargin.sources.tables import read_table


def analysis_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis job on a stored summary and return its key findings."""
    return run_analysis(create_warehouse_with_summary(spark, data_dir))


def dashboard_feeds_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five dashboard feeds and return their panel data."""
    warehouse = create_warehouse_with_summary(spark, data_dir)
    refresh_feeds(read_table(spark, data_dir, "retail_sales"), warehouse)
    return read_panels(warehouse)


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total sales and mean margin per brand across vendors."""
    return brands.brand_performance(profitable_rows(spark, data_dir))


def brand_promotion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every brand, flagging those with low sales and a high margin."""
    return brands.promotion_flags(profitable_rows(spark, data_dir))


def approx_promotion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion flags from approximate thresholds, which need only one scan."""
    return brands.approximate_promotion_flags(profitable_rows(spark, data_dir))


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands flagged for promotion, ranked by ascending sales."""
    return brands.promotion_candidates(brand_promotion_flags(spark, data_dir))


def top_brands_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by sales."""
    return brands.top_brands_by_sales(profitable_rows(spark, data_dir))


def brand_sales_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands by sales with their cumulative share, to show revenue concentration."""
    return brands.sales_pareto_curve(profitable_rows(spark, data_dir))


def top_vendors_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by sales."""
    return vendors.top_vendors_by_sales(profitable_rows(spark, data_dir))


def vendor_purchase_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's totals and share of total purchases."""
    return vendors.purchase_shares(profitable_rows(spark, data_dir))


def purchase_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by purchase share, with their cumulative share."""
    return vendors.purchase_pareto(vendor_purchase_shares(spark, data_dir))


def procurement_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchase share of the top ten vendors with that of all other vendors."""
    return vendors.procurement_concentration(purchase_pareto(spark, data_dir))


def low_performing_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten vendors by sales, using all published rows."""
    return vendors.low_performing_vendors(build_publishable_summary(spark, data_dir))


def vendor_profit_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's overall profit margin, using all published rows."""
    return vendors.profit_margins(build_publishable_summary(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard with one row of metrics per vendor, using all published rows."""
    summary_df = materialize(
        build_publishable_summary(spark, data_dir).drop("description")
    )
    return vendors.build_scorecard(
        summary_df,
        brands.promotion_flags(publication.filter_profitable_rows(summary_df)),
    )


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor numbers that are linked by shared names in the raw line items."""
    return vendors.resolve_vendor_identities(
        *_read_purchases_and_sales(spark, data_dir)
    )


def order_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each vendor-brand pair as a small, medium or large order, with its unit price."""
    return purchasing.order_sizes(profitable_rows(spark, data_dir))


def bulk_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unit prices for small, medium and large orders."""
    return purchasing.bulk_price_effect(order_size_buckets(spark, data_dir))


def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit after freight for all published rows, counting each vendor's freight once."""
    return purchasing.allocate_freight(build_publishable_summary(spark, data_dir))


def low_turnover_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vendors with the lowest mean stock turnover across their slow-moving brands."""
    return inventory.low_turnover_vendors(profitable_rows(spark, data_dir))


def unsold_capital_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by unsold stock value, with the total across all vendors."""
    return inventory.unsold_capital(profitable_rows(spark, data_dir))


def never_sold_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published vendor-brand pairs that were purchased but never sold."""
    return inventory.never_sold_stock(
        build_publishable_summary(spark, data_dir),
        read_table(spark, data_dir, "purchases"),
    )


def unsold_stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FIFO aging of each vendor's unsold stock from the raw line items."""
    return inventory.stock_aging(*_read_purchases_and_sales(spark, data_dir))


def sales_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the top and bottom sales quartiles."""
    return cohorts.sales_cohorts(profitable_rows(spark, data_dir))


def cohort_margin_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean margin and its 95% confidence interval for each sales cohort."""
    return cohorts.margin_intervals(sales_cohorts(spark, data_dir))


def cohort_margin_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the margins of the top and low sales cohorts."""
    return cohorts.margin_test(sales_cohorts(spark, data_dir))


def cohort_margin_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin histogram and density curve for each sales cohort."""
    return cohorts.margin_distributions(sales_cohorts(spark, data_dir))


def vendor_quartile_margin_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the margins of vendor-level cohorts, using all published rows."""
    return cohorts.margin_test(
        cohorts.vendor_cohorts(build_publishable_summary(spark, data_dir))
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales, growth and a seasonal index from the raw line items."""
    return trends.monthly_sales_trend(read_table(spark, data_dir, "retail_sales"))


def vendor_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's profit and stock turnover by month from the raw line items."""
    return trends.vendor_monthly_kpis(*_read_purchases_and_sales(spark, data_dir))


def _read_purchases_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "purchases"), read_table(
        spark, data_dir, "retail_sales"
    )
