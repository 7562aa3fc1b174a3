"""Feed tables that back the dashboard panels."""

from pyspark.sql import DataFrame

from shelfmargin.jobs.publish import SUMMARY_TABLE
from shelfmargin.operators.combining import union_labelled
from shelfmargin.plans import brands, trends, vendors
from shelfmargin.plans.publication import filter_profitable_rows
from shelfmargin.scratch import scratch_scope
from shelfmargin.session import run_concurrently
from shelfmargin.sources.warehouse import Warehouse

# Maps each panel to the SQL expressions for its label and amount.
PANELS = {
    "sales_trend": ("date_format(sales_month, 'yyyy-MM')", "sales_dollars"),
    "top_vendors": ("vendor_name", "total_sales_dollars"),
    "low_vendors": ("vendor_name", "total_sales_dollars"),
    "profit_margins": ("vendor_name", "profit_margin"),
    "promotion_brands": ("string(brand)", "total_sales_dollars"),
}


def get_feed_table_name(panel: str) -> str:
    return f"feed_{panel}"


def refresh_feeds(
    sales: DataFrame, warehouse: Warehouse, summary_table: str = SUMMARY_TABLE
) -> None:
    """Overwrite each panel's feed table. Feeds derived from the summary share one snapshot."""
    summary = warehouse.read(summary_table)
    profitable_df = filter_profitable_rows(summary)
    feed_builders = {
        "promotion_brands": lambda: brands.promotion_candidates(
            brands.promotion_flags(profitable_df)
        ),
        "sales_trend": lambda: trends.monthly_sales_trend(sales),
        "top_vendors": lambda: vendors.top_vendors_by_sales(profitable_df),
        "low_vendors": lambda: vendors.low_performing_vendors(summary),
        "profit_margins": lambda: vendors.profit_margins(summary),
    }

    def refresh_feed(panel: str) -> None:
        warehouse.replace(get_feed_table_name(panel), feed_builders[panel]())

    with scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, refresh_feed, feed_builders)


def read_panels(warehouse: Warehouse) -> DataFrame:
    """Union all feed tables into a DataFrame with ``panel``, ``label`` and ``amount`` columns."""
    panel_dfs = {}
    for panel, (label, amount) in PANELS.items():
        feed_df = warehouse.read(get_feed_table_name(panel))
        panel_dfs[panel] = feed_df.selectExpr(
            f"{label} AS label", f"double({amount}) AS amount"
        )
    return union_labelled(panel_dfs, "panel")
