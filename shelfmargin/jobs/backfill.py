"""Monthly sales per vendor, partitioned by month so late data rewrites only affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.operators.combining import add_up
from shelfmargin.plans.trends import monthly_sales
from shelfmargin.scratch import materialize, scratch_scope
from shelfmargin.sources.table_log import TableLayout
from shelfmargin.sources.warehouse import Warehouse

MONTHLY_SALES_TABLE = "monthly_vendor_sales"

_KEY_COLUMNS = ["sales_month", "vendor_no"]


def rebuild_monthly_sales(sales: DataFrame, warehouse: Warehouse) -> None:
    """Recompute monthly totals from the full sales history and overwrite the table."""
    totals = _with_added_lines(monthly_sales(sales, "vendor_no"), F.lit(0))
    output_df = totals.withColumn("month_rewritten", F.lit(False))
    warehouse.replace(
        MONTHLY_SALES_TABLE, output_df, TableLayout(partition_by="sales_month")
    )


def backfill_monthly_sales(
    new_sales: DataFrame, warehouse: Warehouse, load_id: str
) -> None:
    """Idempotently merge a batch of sales, overwriting only the affected month partitions.

    ``added_lines`` is the number of sales lines added to a row by the latest load that rewrote
    its partition.
    """
    if warehouse.has_load(MONTHLY_SALES_TABLE, load_id):
        return
    with scratch_scope(warehouse.spark):
        new_df = materialize(monthly_sales(new_sales, "vendor_no"))
        existing_df = warehouse.read_partitions_of(MONTHLY_SALES_TABLE, new_df)
        union_df = _with_added_lines(existing_df, F.lit(0)).union(
            _with_added_lines(new_df, new_df.line_count)
        )
        output_df = add_up(union_df, _KEY_COLUMNS).withColumn(
            "month_rewritten", F.lit(True)
        )
        warehouse.replace_partitions(MONTHLY_SALES_TABLE, output_df, load_id)


def _with_added_lines(totals: DataFrame, added_lines: Column) -> DataFrame:
    added_lines = added_lines.cast("long").alias("added_lines")
    return totals.select(
        *_KEY_COLUMNS, "line_count", added_lines, "sales_quantity", "sales_dollars"
    )
