"""Business metrics shared by the summary, vendor reports and streaming queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import OnZero, percent, ratio
from shelfmargin.schemas import MONEY_SUM, MONEY_WIDE


def build_kpi_columns(
    prefix: str = "total_", on_zero: OnZero = "zero"
) -> dict[str, Column]:
    """Build the gross profit, profit margin, stock turnover and sales-to-purchase ratio columns.

    The inputs are ``purchase_quantity``, ``purchase_dollars``, ``sales_quantity`` and
    ``sales_dollars``, each prefixed with ``prefix``. Freight and excise tax are not deducted.
    """
    cost = F.col(f"{prefix}purchase_dollars")
    revenue = F.col(f"{prefix}sales_dollars")
    purchase_qty = F.col(f"{prefix}purchase_quantity")
    sales_qty = F.col(f"{prefix}sales_quantity")
    profit = (revenue - cost).cast(MONEY_SUM)
    return {
        "gross_profit": profit,
        "profit_margin": percent(profit, revenue, on_zero),
        "stock_turnover": ratio(sales_qty, purchase_qty, on_zero),
        "sales_to_purchase_ratio": ratio(revenue, cost, on_zero),
    }


def is_profitable() -> Column:
    """Check whether a summary row has positive gross profit, profit margin and sales quantity."""
    return (
        (F.col("gross_profit") > 0)
        & (F.col("profit_margin") > 0)
        & (F.col("total_sales_quantity") > 0)
    )


def unit_purchase_price() -> Column:
    """Return a summary row's average unit cost, or null if its purchase quantity is 0."""
    return ratio(
        F.col("total_purchase_dollars"), F.col("total_purchase_quantity"), "null"
    )


def unsold_value() -> Column:
    """Return the value of unsold inventory at list cost; negative if sales exceed purchases."""
    unsold = F.col("total_purchase_quantity").cast("decimal(19,0)") - F.col(
        "total_sales_quantity"
    )
    return (unsold * F.col("purchase_price")).cast(MONEY_WIDE)


def truncate_to_month(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")
