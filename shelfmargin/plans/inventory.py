"""Slow-moving and unsold inventory, and the capital tied up in it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import sum_money, total_money, total_quantity
from shelfmargin.functions.measures import truncate_to_month, unsold_value
from shelfmargin.functions.numbers import format_compact_amount, ratio
from shelfmargin.operators.ranking import top_k
from shelfmargin.plans.totals import with_vendor_number
from shelfmargin.schemas import MONEY_WIDE, SUMMARY_KEY
from shelfmargin.scratch import materialize_with_metrics


def low_turnover_vendors(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` vendor names with the lowest mean turnover over rows with turnover < 1."""
    slow_movers = summary.filter(F.col("stock_turnover") < 1)
    vendors = slow_movers.groupBy("vendor_name").agg(
        ratio(sum_money("stock_turnover"), F.count("*")).alias("mean_turnover"),
        F.count("*").alias("slow_rows"),
    )
    return top_k(vendors, ["mean_turnover", "vendor_name"], k)


def unsold_capital(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vendor names by unsold stock value, with the total for all vendors."""
    vendors, metrics = materialize_with_metrics(
        summary.groupBy("vendor_name").agg(F.sum(unsold_value()).alias("unsold_value")),
        total=F.sum("unsold_value"),
    )
    total = F.lit(metrics["total"]).cast(MONEY_WIDE)
    return top_k(vendors, [F.desc("unsold_value"), "vendor_name"], k).select(
        "vendor_name",
        "unsold_value",
        format_compact_amount(F.col("unsold_value")).alias("unsold_label"),
        "place",
        total.alias("total_unsold_value"),
        format_compact_amount(total).alias("total_label"),
    )


def never_sold_stock(summary: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return products that were purchased but never sold, with first and last receipt dates.

    The profitable-rows filter excludes these products.
    """
    unsold = summary.filter("total_sales_quantity = 0 AND total_purchase_quantity > 0")
    receipts = purchases.filter(F.col("quantity") > 0)
    receipt_dates = receipts.groupBy(SUMMARY_KEY).agg(
        F.min("receiving_date").alias("first_received"),
        F.max("receiving_date").alias("last_received"),
    )
    return unsold.join(receipt_dates, SUMMARY_KEY, "left").select(
        *SUMMARY_KEY,
        "vendor_name",
        "description",
        "total_purchase_quantity",
        unsold_value().alias("unsold_value"),
        "first_received",
        "last_received",
    )


def stock_aging(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate unsold stock by vendor and receipt month, allocating sales to receipts FIFO.

    Receipts are pre-aggregated into daily lots, so each window partition of the running sum has
    at most one row per calendar day, even for the highest-volume brand.
    """
    lot_key = [*SUMMARY_KEY, "receiving_date"]
    receipts = purchases.dropna(subset=lot_key).filter(F.col("quantity") > 0)
    lots = receipts.groupBy(lot_key).agg(
        total_quantity("quantity"), total_money("dollars")
    )
    units_sold = (
        with_vendor_number(sales)
        .groupBy(SUMMARY_KEY)
        .agg(F.sum("sales_quantity").alias("sold"))
    )

    fifo_window = Window.partitionBy(SUMMARY_KEY).orderBy("receiving_date")
    cumulative_unsold = F.sum("quantity").over(fifo_window) - F.greatest(
        "sold", F.lit(0)
    )
    remaining_value = (
        F.col("dollars").cast("double") * F.col("remainder") / F.col("quantity")
    )
    return (
        lots.join(units_sold, SUMMARY_KEY, "left")
        .withColumn("remainder", F.least("quantity", cumulative_unsold))
        .filter(F.col("remainder") > 0)
        .groupBy(
            "vendor_number", truncate_to_month("receiving_date").alias("received_month")
        )
        .agg(
            F.count_distinct("brand").alias("brand_count"),
            F.sum("remainder").alias("unsold_quantity"),
            F.sum(remaining_value).alias("unsold_value"),
        )
    )
