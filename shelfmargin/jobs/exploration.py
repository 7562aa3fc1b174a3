"""Exploratory reports on newly loaded source tables, written to the same warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.jobs.housekeeping import profile_tables, store_previews
from shelfmargin.operators.combining import union_labelled
from shelfmargin.plans import exploration, summary, totals
from shelfmargin.schemas import MONEY_WIDE
from shelfmargin.scratch import scratch_scope
from shelfmargin.session import run_concurrently
from shelfmargin.sources.tables import Sources, resolve_source_table_names
from shelfmargin.sources.warehouse import Warehouse

PROFILE_TABLE = "source_catalog_profile"

# Maps each vendor report to its primary amount column.
_AMOUNT_COLUMNS = {
    "vendor_drilldown": "sales_dollars",
    "vendor_invoice_slice": "dollars",
    "freight_by_vendor": "total_additional_charges",
    "purchase_ranking": "total_purchase_dollars",
    "sales_by_vendor_brand": "total_sales_dollars",
    "priced_summary_kpis": "gross_profit",
}


def run_exploration(warehouse: Warehouse, vendor: int) -> None:
    """Overwrite the source profile and previews, the vendor drill-down and aggregate reports."""
    sources = Sources.from_warehouse(warehouse)
    purchases = sources.purchases
    prices = sources.purchase_prices
    sales = sources.retail_sales
    invoices = sources.vendor_invoice
    source_dfs = {
        table: warehouse.read(name)
        for table, name in resolve_source_table_names(warehouse).items()
    }
    report_builders = {
        "purchase_ranking": lambda: summary.rank_purchases(purchases, prices),
        "priced_summary_kpis": lambda: summary.sort_by_purchases_desc(
            summary.compute_priced_kpis(summary.build_priced_summary(sources))
        ),
        "sales_by_vendor_brand": lambda: summary.sort_by_sales_asc(sales),
        "vendor_drilldown": lambda: exploration.vendor_drilldown(
            purchases, sales, prices, vendor
        ),
        "vendor_invoice_slice": lambda: exploration.vendor_invoices(invoices, vendor),
        "freight_by_vendor": lambda: totals.freight_totals(invoices),
        PROFILE_TABLE: lambda: profile_tables(source_dfs),
    }

    def write_report(name: str) -> None:
        warehouse.replace(name, report_builders[name](), notes={"vendor": vendor})

    with scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, write_report, report_builders)
    store_previews(source_dfs, warehouse)


def findings_by_vendor(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total amount per vendor and report, for reconciliation."""

    def aggregate_by_vendor(report: str, amount_col: str) -> DataFrame:
        df = totals.with_vendor_number(warehouse.read(report))
        if "vendor_number" not in df.columns:
            vendor = F.lit(warehouse.version(report).notes["vendor"]).cast("long")
            df = df.withColumn("vendor_number", vendor)
        return df.groupBy("vendor_number").agg(
            F.count("*").alias("row_count"),
            F.sum(amount_col).cast(MONEY_WIDE).alias("amount"),
        )

    return union_labelled(
        {
            name: aggregate_by_vendor(name, _AMOUNT_COLUMNS[name])
            for name in _AMOUNT_COLUMNS
        },
        "report",
    )
