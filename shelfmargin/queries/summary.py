"""Queries for the vendor-brand summary, from intermediate aggregates to the published table."""

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.jobs.publish import SUMMARY_TABLE, publish_summary
from shelfmargin.plans import publication, summary, totals
from shelfmargin.plans.totals import Totals
from shelfmargin.schemas import SUMMARY_KEY
from shelfmargin.sources.store import get_rejects_table_name
from shelfmargin.sources.tables import Sources, read_table
from shelfmargin.sources.warehouse import Warehouse


def freight_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total invoiced freight per vendor. Invoices are not deduplicated."""
    return totals.freight_totals(read_table(spark, data_dir, "vendor_invoice"))


def listed_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals per vendor and brand, inner-joined to the price list."""
    purchases_df = totals.labelled_purchases(read_table(spark, data_dir, "purchases"))
    prices_df = totals.vendor_listings(read_table(spark, data_dir, "purchase_prices"))
    return totals.listed_purchase_totals(purchases_df, prices_df).select(
        totals.PURCHASE_COLUMNS
    )


def purchase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each combination of vendor, brand and purchase price by total spend."""
    purchases_df = read_table(spark, data_dir, "purchases")
    return summary.rank_purchases(
        purchases_df, read_table(spark, data_dir, "purchase_prices")
    )


def sales_by_vendor_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per vendor and brand, sorted by sales dollars ascending."""
    return summary.sort_by_sales_asc(read_table(spark, data_dir, "retail_sales"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals grouped by vendor number, brand and raw vendor name."""
    sales_df = totals.with_vendor_number(read_table(spark, data_dir, "retail_sales"))
    return totals.sales_totals(sales_df, [*SUMMARY_KEY, "vendor_name"])


def vendor_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, list prices, sales and freight per vendor and brand, before cleaning."""
    return summary.build_listed_summary(Totals.of(Sources.from_folder(spark, data_dir)))


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned summary with profit, margin, turnover and sales-to-purchase ratio."""
    return summary.compute_listed_kpis(vendor_brand_summary(spark, data_dir))


def priced_vendor_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw summary by purchase price, including brands listed by other vendors."""
    priced_df = summary.build_priced_summary(Sources.from_folder(spark, data_dir))
    return summary.sort_by_purchases_desc(priced_df)


def priced_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned summary by purchase price. Unsold items have a margin of -Infinity."""
    priced_df = summary.build_priced_summary(Sources.from_folder(spark, data_dir))
    return summary.sort_by_purchases_desc(summary.compute_priced_kpis(priced_df))


def summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish job, which also writes rejected rows, and return the summary table."""
    warehouse = Warehouse.scratch(spark)
    publish_summary(Sources.from_folder(spark, data_dir), warehouse)
    return warehouse.read(SUMMARY_TABLE)


def summary_caseless_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with grouping that ignores case and trailing spaces, reducing duplicate keys."""
    warehouse = Warehouse.scratch(spark)
    publish_summary(Sources.from_folder(spark, data_dir), warehouse, ignore_case=True)
    return warehouse.read(SUMMARY_TABLE)


def summary_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish job and return the cleaned rows it rejected, with rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    publish_summary(Sources.from_folder(spark, data_dir), warehouse)
    return warehouse.read(get_rejects_table_name(SUMMARY_TABLE))


def build_publishable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the publish job would write, without publishing them."""
    return publication.build_published_summary(
        Totals.of(Sources.from_folder(spark, data_dir))
    )


def profitable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows with positive profit, margin and sales quantity."""
    return publication.filter_profitable_rows(
        build_publishable_summary(spark, data_dir)
    )


def create_warehouse_with_summary(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse containing the published summary for downstream jobs."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(SUMMARY_TABLE, build_publishable_summary(spark, data_dir))
    return warehouse
