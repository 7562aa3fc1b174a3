"""The vendor-by-brand summary, which joins purchases, list prices, sales and freight.

There are two variants. The *listed* variant joins the price list on vendor and brand and reports
the list cost; this is the one that is published. The *priced* variant excludes free goods, joins
on brand alone and reports the price paid. In both, a vendor's total freight is repeated on each
of its rows, so it must not be summed across brands.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.measures import build_kpi_columns
from shelfmargin.operators.cleaning import (
    cast_numeric,
    collapse_whitespace,
    fill_missing,
    trim_strings,
)
from shelfmargin.operators.quality import count_missing_per_row
from shelfmargin.operators.ranking import with_rank
from shelfmargin.operators.skew import Lookup, range_partition_by_key, salted_join
from shelfmargin.plans.totals import (
    PURCHASE_LABELS,
    Totals,
    freight_totals,
    listed_purchase_totals,
    purchase_totals_by_price,
    priced_purchase_totals,
    sales_totals,
    with_vendor_number,
)
from shelfmargin.schemas import SUMMARY_KEY, SUMMARY_SCHEMA
from shelfmargin.sources.tables import Sources

SUMMARY_COLUMNS = SUMMARY_SCHEMA.names[: SUMMARY_SCHEMA.names.index("gross_profit")]


def attach_freight(df: DataFrame, freight: DataFrame, *extra_columns: str) -> DataFrame:
    """Join vendor freight onto summary rows and select the summary and ``extra_columns``."""
    salt_columns = [name for name in SUMMARY_COLUMNS if name in df.columns]
    joined = salted_join(df, freight, ["vendor_number"], spread_by=salt_columns)
    return joined.select(*SUMMARY_COLUMNS, *extra_columns)


def build_listed_summary(totals: Totals) -> DataFrame:
    """Build the uncleaned listed variant.

    Products that were never sold are kept; products that were never purchased are dropped. Sales
    are grouped by vendor name but joined without it, so each extra spelling produces an extra row.
    """
    sales_lookup = Lookup(totals.sold.drop("vendor_name"), SUMMARY_KEY)
    joined = listed_purchase_totals(totals.purchased, totals.listed, sales_lookup)
    return attach_freight(joined, totals.freight)


def compute_listed_kpis(summary: DataFrame) -> DataFrame:
    """Clean the listed variant and add the KPIs; division by zero yields 0."""
    return compute_listed_kpis_with_repairs(summary).drop(
        "nulls_filled", "duplicates_removed"
    )


def compute_listed_kpis_with_repairs(summary: DataFrame) -> DataFrame:
    """Like :func:`compute_listed_kpis`, with per-row counts of nulls filled and duplicates removed.

    Deduplication runs before trimming, so rows that differ only in surrounding whitespace are
    kept and surface as key violations rather than being merged silently.
    """
    filled = fill_missing(summary.withColumn("nulls", count_missing_per_row(summary)))
    deduplicated = filled.groupBy(summary.columns).agg(
        F.sum("nulls").alias("nulls_filled"),
        (F.count("*") - 1).alias("duplicates_removed"),
    )
    return clean_listed_summary(deduplicated).withColumns(build_kpi_columns())


def clean_listed_summary(df: DataFrame) -> DataFrame:
    """Trim strings in null-filled summary rows and cast ``volume`` to a number (0 if invalid)."""
    return trim_strings(cast_numeric(df, "volume")).fillna({"volume": 0})


def build_priced_summary(sources: Sources) -> DataFrame:
    """Build the uncleaned priced variant. A brand's total sales repeat for each price paid."""
    purchases_by_price = purchase_totals_by_price(sources.purchases, PURCHASE_LABELS)
    sales_by_key = sales_totals(with_vendor_number(sources.retail_sales), SUMMARY_KEY)
    sales_lookup = Lookup(sales_by_key, SUMMARY_KEY, unique=True)
    joined = priced_purchase_totals(
        purchases_by_price, sources.purchase_prices, sales_lookup
    )
    return attach_freight(joined, freight_totals(sources.vendor_invoice))


def compute_priced_kpis(summary: DataFrame) -> DataFrame:
    """Clean the priced variant and add the KPIs; division by zero yields infinity or NaN."""
    cleaned = collapse_whitespace(
        fill_missing(cast_numeric(summary, "volume")).dropDuplicates()
    )
    return cleaned.withColumns(build_kpi_columns(on_zero="infinity"))


def sort_by_purchases_desc(df: DataFrame) -> DataFrame:
    """Sort by total purchase dollars in descending order, nulls last."""
    return range_partition_by_key(
        df, [F.col("total_purchase_dollars").desc_nulls_last()]
    )


def sort_by_sales_asc(sales: DataFrame) -> DataFrame:
    """Aggregate sales by vendor and brand and sort by ascending revenue, nulls first."""
    totals = sales_totals(sales, ["vendor_no", "brand"])
    return range_partition_by_key(
        totals, [F.col("total_sales_dollars").asc_nulls_first()]
    )


def rank_purchases(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Rank purchase totals per vendor, brand and price paid by spend, excluding free goods."""
    totals = priced_purchase_totals(
        purchase_totals_by_price(purchases, ["vendor_name"]), prices
    ).select(
        "vendor_number",
        "vendor_name",
        "brand",
        "purchase_price",
        "volume",
        "actual_price",
        F.col("total_purchase_quantity").alias("total_quantity"),
        "total_purchase_dollars",
    )
    return with_rank(totals, "total_purchase_dollars", "place")
