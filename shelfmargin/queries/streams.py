"""Queries that run a streaming job over all available input and return its sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmargin.sources.archive import restore_delivery
from shelfmargin.sources.tables import read_table
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming import feeds
from shelfmargin.streaming.csv_ingest import start_csv_ingest
from shelfmargin.streaming.sinks import StreamTarget


def stream_csv_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived sales delivery as multiple CSV files, appending each exactly once."""
    num_files = max(spark.sparkContext.defaultParallelism, 4)
    input_dir = (
        restore_delivery(spark, data_dir, ["retail_sales.csv"], num_files)
        + "/retail_sales.csv"
    )
    return _run_stream(
        spark, "retail_sales", start_csv_ingest, input_dir, "retail_sales"
    )


def stream_vendor_brand_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update profit and stock turnover per vendor and brand from the purchase and sales streams."""
    purchases_stream = feeds.read_table_stream(spark, data_dir, "purchases")
    sales_stream = feeds.read_table_stream(spark, data_dir, "retail_sales")
    return _run_stream(
        spark,
        "live_kpis",
        feeds.start_vendor_brand_kpis,
        purchases_stream,
        sales_stream,
    )


def stream_daily_vendor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per vendor, updating the totals when late data arrives."""
    sales_stream = feeds.read_table_stream(spark, data_dir, "retail_sales")
    return _run_stream(
        spark, "daily_sales", feeds.start_daily_vendor_sales, sales_stream
    )


def stream_invoice_dedup_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the invoice stream and aggregate freight per vendor."""
    invoices_stream = feeds.read_table_stream(spark, data_dir, "vendor_invoice")
    return _run_stream(
        spark, "live_freight", feeds.start_invoice_freight, invoices_stream
    )


def stream_purchase_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming purchases that are unlisted, unpriced or above the list price."""
    purchases_stream = feeds.read_table_stream(spark, data_dir, "purchases")
    prices_df = read_table(spark, data_dir, "purchase_prices")
    return _run_stream(
        spark, "price_alerts", feeds.start_price_alerts, purchases_stream, prices_df
    )


def _run_stream(
    spark: SparkSession, table: str, start: Callable[..., StreamingQuery], *inputs
) -> DataFrame:
    target = StreamTarget(Warehouse.scratch(spark), table)
    start(*inputs, target).awaitTermination()
    return target.read()
