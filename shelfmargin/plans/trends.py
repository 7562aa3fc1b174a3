"""Sales and profit trends. Windows run over monthly aggregates, so their partitions stay small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import total_money, total_quantity
from shelfmargin.functions.measures import build_kpi_columns, truncate_to_month
from shelfmargin.functions.numbers import percent, ratio
from shelfmargin.operators.combining import union_all
from shelfmargin.plans.totals import with_vendor_number
from shelfmargin.schemas import MONEY_WIDE, SUMMARY_KEY


def monthly_sales(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate line count, quantity and dollars by month of sale, regardless of load time."""
    dated_df = sales.filter(F.col("sales_date").isNotNull())
    return dated_df.groupBy(
        truncate_to_month("sales_date").alias("sales_month"), *group_cols
    ).agg(*_sales_aggregates())


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Return monthly sales with month-over-month growth and a seasonal index."""
    dollars = F.col("sales_dollars")
    month = F.col("sales_month")
    month_window = Window.orderBy(month)
    is_consecutive_month = F.lag(month).over(month_window) == F.add_months(month, -1)
    previous_dollars = F.when(is_consecutive_month, F.lag(dollars).over(month_window))

    seasonal_window = Window.partitionBy(F.month(month))
    global_window = Window.partitionBy()
    seasonal_index = ratio(
        F.sum(dollars).over(seasonal_window) * F.count("*").over(global_window),
        F.sum(dollars).over(global_window) * F.count("*").over(seasonal_window),
        on_zero="null",
    )
    return (
        monthly_sales(sales)
        .withColumn(
            "growth_percent",
            percent(dollars - previous_dollars, previous_dollars, on_zero="null"),
        )
        .withColumn("seasonal_index", seasonal_index)
        .orderBy(month)
    )


def daily_vendor_sales(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Aggregate sales by vendor and sale date, with subtotals for late-arriving lines.

    Supports batch and streaming input.
    """
    is_late = (
        F.datediff(F.col("loaded_at").cast("date"), "sales_date") > late_after_days
    )
    group_cols = ["vendor_no", "sales_date"]
    return (
        sales.dropna(subset=group_cols)
        .withColumn("late_dollars", F.when(is_late, F.col("sales_dollars")))
        .groupBy(group_cols)
        .agg(
            *_sales_aggregates(),
            total_money("excise_tax"),
            F.count_if(is_late).alias("late_lines"),
            total_money("late_dollars"),
        )
    )


def vendor_monthly_kpis(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Return monthly purchases and sales per vendor with cumulative profit, margin and turnover."""

    def cumulative_sum(col_name: str) -> Column:
        return F.sum(col_name).over(
            Window.partitionBy("vendor_number").orderBy("kpi_month")
        )

    cumulative_cols = {
        "profit_to_date": cumulative_sum("gross_profit").cast(MONEY_WIDE),
        "margin_to_date": percent(
            cumulative_sum("gross_profit"), cumulative_sum("sales_dollars")
        ),
        "turnover_to_date": ratio(
            cumulative_sum("sales_quantity"), cumulative_sum("purchase_quantity")
        ),
    }
    return (
        _union_purchases_and_sales(purchases, sales)
        .dropna(subset=["vendor_number", "day"])
        .groupBy("vendor_number", truncate_to_month("day").alias("kpi_month"))
        .agg(*_purchase_and_sales_aggregates())
        .withColumn("gross_profit", build_kpi_columns(prefix="")["gross_profit"])
        .withColumns(cumulative_cols)
    )


def running_kpis(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute running KPIs for each vendor and brand with at least one purchase.

    Supports batch and streaming input. Aggregating a union of purchases and sales avoids a join,
    so a sale may arrive before its purchase.
    """
    return (
        _union_purchases_and_sales(purchases, sales)
        .dropna(subset=SUMMARY_KEY)
        .groupBy(SUMMARY_KEY)
        .agg(
            *_purchase_and_sales_aggregates(),
            F.bool_or("is_purchase").alias("was_bought"),
        )
        .filter("was_bought")
        .drop("was_bought")
        .withColumns(build_kpi_columns(prefix=""))
    )


def _sales_aggregates() -> list[Column]:
    line_count = F.count("*").alias("line_count")
    return [line_count, total_quantity("sales_quantity"), total_money("sales_dollars")]


def _union_purchases_and_sales(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Union purchase and sales lines into one DataFrame."""
    purchase_lines_df = purchases.select(
        *SUMMARY_KEY,
        F.col("receiving_date").alias("day"),
        F.col("quantity").alias("purchase_quantity"),
        F.col("dollars").alias("purchase_dollars"),
        F.lit(True).alias("is_purchase"),
    )
    sales_lines_df = with_vendor_number(sales).select(
        *SUMMARY_KEY,
        F.col("sales_date").alias("day"),
        "sales_quantity",
        "sales_dollars",
    )
    return union_all([purchase_lines_df, sales_lines_df])


def _purchase_and_sales_aggregates() -> list[Column]:
    return [
        total_quantity("purchase_quantity"),
        total_money("purchase_dollars"),
        total_quantity("sales_quantity"),
        total_money("sales_dollars"),
    ]
