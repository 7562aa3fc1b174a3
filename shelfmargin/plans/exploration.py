"""Single-vendor spot checks of the source tables. The filter is pushed down to each scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import sum_money
from shelfmargin.operators.combining import full_outer_join


def filter_by_vendor(df: DataFrame, vendor_number: int) -> DataFrame:
    """Filter any source table to a single vendor."""
    vendor_column = "vendor_no" if "vendor_no" in df.columns else "vendor_number"
    return df.filter(F.col(vendor_column) == vendor_number)


def vendor_invoices(invoices: DataFrame, vendor_number: int) -> DataFrame:
    """Return a vendor's invoices as stored, including duplicates."""
    return filter_by_vendor(invoices, vendor_number).select(
        "vendor_number", "po_number", "invoice_date", "quantity", "dollars", "freight"
    )


def find_vendor_with_most_invoices(invoices: DataFrame) -> int | None:
    """Return the vendor with the most invoices (lowest number on ties), or None if none exists."""
    counts = invoices.dropna(subset="vendor_number").groupBy("vendor_number").count()
    top_vendor = counts.orderBy(F.desc("count"), "vendor_number").first()
    return top_vendor.vendor_number if top_vendor else None


def vendor_purchases_by_brand(purchases: DataFrame, vendor_number: int) -> DataFrame:
    """Aggregate purchases from a vendor by brand. Unit prices are summed unweighted."""
    by_brand = filter_by_vendor(purchases, vendor_number).groupBy("brand")
    return by_brand.agg(
        sum_money("purchase_price").alias("paid_price_sum"),
        F.sum("quantity").alias("purchase_quantity"),
        sum_money("dollars").alias("purchase_dollars"),
    )


def vendor_sales_by_brand(sales: DataFrame, vendor_number: int) -> DataFrame:
    """Aggregate a vendor's sales by brand. Unit prices are summed unweighted."""
    by_brand = filter_by_vendor(sales, vendor_number).groupBy("brand")
    return by_brand.agg(
        F.sum("sales_quantity").alias("sales_quantity"),
        sum_money("sales_price").alias("sales_price_sum"),
        sum_money("excise_tax").alias("excise_tax"),
        sum_money("sales_dollars").alias("sales_dollars"),
    )


def vendor_prices_by_brand(prices: DataFrame, vendor_number: int) -> DataFrame:
    """Sum a vendor's list prices and costs by brand; a sum above the price reveals duplicates."""
    by_brand = filter_by_vendor(prices, vendor_number).groupBy("brand")
    return by_brand.agg(
        sum_money("price").alias("list_price_sum"),
        sum_money("purchase_price").alias("list_cost_sum"),
    )


def vendor_drilldown(
    purchases: DataFrame, sales: DataFrame, prices: DataFrame, vendor_number: int
) -> DataFrame:
    """Full outer join a vendor's purchase, sales and list price aggregates on brand."""
    aggregates = [
        vendor_purchases_by_brand(purchases, vendor_number),
        vendor_sales_by_brand(sales, vendor_number),
        vendor_prices_by_brand(prices, vendor_number),
    ]
    return full_outer_join(aggregates, ["brand"]).filter(F.col("brand").isNotNull())
