"""Streaming queries over the source tables. Each converges to the equivalent batch result.

None of them uses a watermark: however late the data arrives, a line item must count toward its
own date and a duplicate invoice must still be detected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfmargin.functions.aggregates import total_money, total_quantity
from shelfmargin.operators.combining import add_up
from shelfmargin.plans import purchasing, trends
from shelfmargin.schemas import SOURCE_SCHEMAS, SUMMARY_KEY
from shelfmargin.scratch import materialize
from shelfmargin.session import create_small_df
from shelfmargin.sources.files import has_wildcards
from shelfmargin.streaming.sinks import StreamTarget


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that, unlike Spark's default, includes files much older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, a single file or a growing folder, as a stream."""
    if has_wildcards(str(folder)):
        raise ValueError(
            f"Spark streams files more than once if their path has wildcards: {folder}"
        )
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        SOURCE_SCHEMAS[table]
    )
    # A glob pattern can match a single file; a plain path would have to be a folder.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def start_daily_vendor_sales(sales: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert sales totals per vendor and day. Late rows update their day, however old it is."""
    totals_df = trends.daily_vendor_sales(sales)
    return target.start_upserts(
        totals_df, ["vendor_no", "sales_date"], "trunc(sales_date, 'month')"
    )


def start_vendor_brand_kpis(
    purchases: DataFrame, sales: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Upsert profit and turnover per vendor and brand."""
    return target.start_upserts(trends.running_kpis(purchases, sales), SUMMARY_KEY)


def start_invoice_freight(invoices: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert invoice totals per vendor, deduplicating on all columns except ``loaded_at``."""
    key = "vendor_number"

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = materialize(_aggregate_invoices_by_vendor(batch_df))
        stored_df = target.read()
        affected_df = stored_df.join(
            delta_df, stored_df[key].eqNullSafe(delta_df[key]), "left_semi"
        )
        totals_df = add_up(affected_df.unionByName(delta_df), [key])
        target.warehouse.merge(target.table, totals_df, [key], batch_id)

    target.prepare(_aggregate_invoices_by_vendor(invoices))
    return target.start(
        deduplicate_stream(invoices.drop("loaded_at")), upsert_totals, "update"
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task. An aggregation combines them
    map-side instead, and a row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped_df.groupBy(df.columns).agg(is_new).filter("is_new").drop("is_new")
    )


def start_price_alerts(
    purchases: DataFrame, prices: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append purchase lines that deviate from the price list snapshot taken at stream start."""
    costs_df = materialize(purchasing.list_costs(prices))
    lines_df = purchases.drop("vendor_name", "description", "dollars", "loaded_at")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.warehouse.append(
            target.table, purchasing.price_alerts(batch_df, costs_df), batch_id
        )

    empty_df = create_small_df(prices.sparkSession, [], lines_df.schema)
    target.prepare(purchasing.price_alerts(empty_df, costs_df))
    return target.start(lines_df, append_batch)


def _aggregate_invoices_by_vendor(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("vendor_number").agg(
        F.count("*").alias("invoice_count"),
        total_quantity("quantity"),
        total_money("dollars"),
        total_money("freight"),
    )
