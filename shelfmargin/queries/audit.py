"""Data quality reports: profiling, null counts, duplicate detection and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.jobs.housekeeping import profile_tables, store_previews
from shelfmargin.plans import audit, exploration, summary_checks
from shelfmargin.plans.totals import Totals
from shelfmargin.schemas import SOURCE_SCHEMAS
from shelfmargin.sources.catalog import (
    load_catalog_tables,
    register_parquet,
    temporary_database,
)
from shelfmargin.sources.tables import Sources, read_table, get_table_path
from shelfmargin.sources.warehouse import Warehouse

SPOT_CHECK_VENDOR = 4466


def source_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, types and nulls of the catalog tables, and write a preview of each."""
    with temporary_database(spark) as database:
        for table in SOURCE_SCHEMAS:
            register_parquet(spark, database, table, get_table_path(data_dir, table))
        tables = load_catalog_tables(spark, database)
        store_previews(tables, Warehouse.scratch(spark))
        return profile_tables(tables)


def vendor_drilldown(
    spark: SparkSession, data_dir: str, vendor: int = SPOT_CHECK_VENDOR
) -> DataFrame:
    """Return one vendor's purchases, sales and list prices per brand."""
    table_names = ("purchases", "retail_sales", "purchase_prices")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return exploration.vendor_drilldown(*tables, vendor)


def vendor_invoice_slice(
    spark: SparkSession, data_dir: str, vendor: int = SPOT_CHECK_VENDOR
) -> DataFrame:
    """Return one vendor's raw invoices, including duplicates."""
    return exploration.vendor_invoices(
        read_table(spark, data_dir, "vendor_invoice"), vendor
    )


def summary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate summary keys, which cannot be published, and how their rows differ."""
    return summary_checks.find_key_violations(
        Totals.of(Sources.from_folder(spark, data_dir))
    )


def summary_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the summary before cleaning fills them."""
    return summary_checks.count_nulls(Totals.of(Sources.from_folder(spark, data_dir)))


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and re-sent rows that inflate totals, per table."""
    return audit.duplicate_row_counts(Sources.from_folder(spark, data_dir))


def purchase_lines_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete purchase lines, normalize whitespace, fill nulls and deduplicate."""
    return audit.clean_purchase_lines(read_table(spark, data_dir, "purchases"))


def text_values_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare priced summary names and descriptions before and after whitespace normalization."""
    purchases = read_table(spark, data_dir, "purchases")
    return summary_checks.compare_raw_and_clean_text(
        purchases, read_table(spark, data_dir, "purchase_prices")
    )


def volume_cast_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report which price list volumes are numeric. In strict mode, other text raises an error."""
    return audit.parse_volumes(read_table(spark, data_dir, "purchase_prices"), strict)


def summary_coverage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all purchase and sales lines by outcome: published, or the reason for exclusion."""
    return audit.reconcile_coverage(Sources.from_folder(spark, data_dir))


def summary_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors and brands for which the listed and priced summaries differ."""
    return summary_checks.compare_variants(Sources.from_folder(spark, data_dir))


def invoice_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each purchase order's receipts against its invoices to detect double billing."""
    purchases = read_table(spark, data_dir, "purchases")
    return audit.reconcile_invoices(
        purchases, read_table(spark, data_dir, "vendor_invoice")
    )
