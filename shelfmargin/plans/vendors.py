"""Vendor rankings and scorecards.

Rankings group by exact ``vendor_name``: vendors that share a name are merged, and different
spellings are ranked separately. :func:`resolve_vendor_identities` shows where that happens.
Ties are broken by name in code point order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import alias_columns, sum_money
from shelfmargin.functions.measures import (
    is_profitable,
    build_kpi_columns,
    unsold_value,
)
from shelfmargin.functions.numbers import (
    format_compact_amount,
    percent,
    rounded_percent,
)
from shelfmargin.functions.text import collapse
from shelfmargin.operators.components import connected_components
from shelfmargin.operators.ranking import top_k, with_rank
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.plans.brands import filter_flagged_brands
from shelfmargin.plans.totals import with_vendor_number
from shelfmargin.schemas import MONEY_WIDE
from shelfmargin.scratch import materialize, materialize_with_metrics

_SHARE_TYPE = "decimal(12,2)"


def vendor_totals(summary: DataFrame) -> DataFrame:
    """Sum the summary's purchases, gross profit and sales by vendor name."""
    amount_cols = ["total_purchase_dollars", "gross_profit", "total_sales_dollars"]
    return summary.groupBy("vendor_name").agg(
        *[sum_money(name).alias(name) for name in amount_cols]
    )


def top_vendors_by_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vendors by sales, with compact labels for the amounts."""
    top_df = top_k(
        vendor_totals(summary), [F.desc("total_sales_dollars"), "vendor_name"], k
    )
    sales_label = _amount_label("total_sales_dollars", "sales")
    return top_df.select("vendor_name", "total_sales_dollars", sales_label, "place")


def low_performing_vendors(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the bottom ``k`` vendors by sales, which may be zero or negative."""
    bottom_df = top_k(vendor_totals(summary), ["total_sales_dollars", "vendor_name"], k)
    return bottom_df.select(
        "vendor_name",
        "total_sales_dollars",
        "total_purchase_dollars",
        "gross_profit",
        "place",
    )


def profit_margins(summary: DataFrame) -> DataFrame:
    """Compute each vendor's margin as a ratio of sums, so that brands are weighted by sales."""
    margin = percent(F.col("gross_profit"), F.col("total_sales_dollars")).alias(
        "profit_margin"
    )
    return vendor_totals(summary).select(
        "vendor_name", "total_sales_dollars", "gross_profit", margin
    )


def purchase_shares(summary: DataFrame) -> DataFrame:
    """Return vendor totals with their percentage of all purchases, rounded to two decimals."""
    purchase_dollars = F.col("total_purchase_dollars")
    vendors_df, metrics = materialize_with_metrics(
        vendor_totals(summary), total=F.sum(purchase_dollars)
    )
    grand_total = F.lit(metrics["total"]).cast(MONEY_WIDE)
    return vendors_df.withColumn(
        "purchase_share", rounded_percent(purchase_dollars, grand_total)
    )


def purchase_pareto(shares: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vendors by purchase share; ``cumulative_share`` sums rounded shares."""
    sort_order = [
        F.desc("purchase_share"),
        F.desc("total_purchase_dollars"),
        "vendor_name",
    ]
    cumulative_share = F.sum("purchase_share").over(Window.orderBy("place"))
    return top_k(shares, sort_order, k).select(
        "vendor_name",
        "place",
        "total_purchase_dollars",
        "purchase_share",
        cumulative_share.cast(_SHARE_TYPE).alias("cumulative_share"),
        _amount_label("total_purchase_dollars", "purchase"),
        _amount_label("gross_profit", "profit"),
        _amount_label("total_sales_dollars", "sales"),
    )


def procurement_concentration(pareto: DataFrame) -> DataFrame:
    """Return the top vendors' shares plus an "Other Vendors" row, summing to exactly 100."""
    vendor_struct = F.struct(
        "place", "vendor_name", F.lit(False).alias("is_other"), "purchase_share"
    )
    top_df = pareto.agg(
        F.sort_array(F.collect_list(vendor_struct)).alias("listed"),
        F.coalesce(F.sum("purchase_share"), F.lit(0))
        .cast(_SHARE_TYPE)
        .alias("top_ten_share"),
    )
    other_vendors_struct = F.struct(
        (F.size("listed") + 1).alias("place"),
        F.lit("Other Vendors").alias("vendor_name"),
        F.lit(True).alias("is_other"),
        (100 - F.col("top_ten_share")).cast(_SHARE_TYPE).alias("purchase_share"),
    )
    return top_df.select(
        F.inline(F.array_append("listed", other_vendors_struct)), "top_ten_share"
    )


def build_scorecard(summary: DataFrame, promotion_flags: DataFrame) -> DataFrame:
    """Build one row per vendor number with sales, profit, freight, stock and promotion metrics."""
    flagged_brands_df = filter_flagged_brands(promotion_flags).select(
        "brand", "promotion_flag"
    )
    metric_aggs = {
        "brand_count": F.count("*"),
        "profitable_brands": F.count_if(is_profitable()),
        "promotion_brands": F.count("promotion_flag"),
        "purchase_dollars": sum_money("total_purchase_dollars"),
        "sales_dollars": sum_money("total_sales_dollars"),
        "purchase_quantity": F.sum("total_purchase_quantity"),
        "sales_quantity": F.sum("total_sales_quantity"),
        "unsold_value": F.sum(unsold_value()).cast(MONEY_WIDE),
    }
    per_name_df = (
        hot_key_join(summary, Lookup(flagged_brands_df, ["brand"], unique=True))
        .groupBy("vendor_number", "vendor_name")
        .agg(
            F.max("total_additional_charges").alias("freight"),
            *alias_columns(metric_aggs),
        )
    )
    most_frequent_name = F.min_by(
        "vendor_name", F.struct(-F.col("brand_count"), "vendor_name")
    )
    vendors_df = per_name_df.groupBy("vendor_number").agg(
        most_frequent_name.alias("vendor_name"),
        F.max("freight").alias("freight"),
        *[
            F.sum(name).cast(per_name_df.schema[name].dataType).alias(name)
            for name in metric_aggs
        ],
    )
    scorecard_df = vendors_df.withColumns(build_kpi_columns(prefix="")).select(
        "vendor_number",
        "vendor_name",
        "brand_count",
        "profitable_brands",
        "promotion_brands",
        "purchase_dollars",
        "sales_dollars",
        "gross_profit",
        "freight",
        "profit_margin",
        "stock_turnover",
        "unsold_value",
    )
    return with_rank(scorecard_df, "sales_dollars", "sales_place")


def resolve_vendor_identities(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Group vendor numbers into connected components by shared name, ignoring case and spacing.

    Each vendor number is linked only to the smallest number with the same name, so a widely
    shared name produces one edge per vendor rather than one per pair.
    """
    columns = ["vendor_number", "vendor_name"]
    raw_names_df = purchases.select(columns).union(
        with_vendor_number(sales).select(columns)
    )
    normalized_name = F.nullif(
        F.lower(collapse(F.col("vendor_name"))), F.lit("")
    ).alias("name")
    names_df = materialize(
        raw_names_df.dropna(subset="vendor_number")
        .distinct()
        .select("vendor_number", normalized_name)
        .distinct()
    )

    non_null_names_df = names_df.dropna()
    min_vendor_df = non_null_names_df.groupBy("name").agg(
        F.min("vendor_number").alias("first_user")
    )
    edges_df = hot_key_join(
        non_null_names_df, Lookup(min_vendor_df, ["name"], unique=True)
    )
    components_df = connected_components(edges_df, "vendor_number", "first_user")

    vendors_df = materialize(
        names_df.groupBy("vendor_number")
        .agg(F.count("name").alias("name_count"), F.min("name").alias("first_name"))
        .join(
            components_df.withColumnRenamed("node", "vendor_number"),
            "vendor_number",
            "left",
        )
        .withColumn("group_id", F.coalesce("root", "vendor_number"))
    )
    groups_df = vendors_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("first_name").alias("group_name")
    )
    return hot_key_join(
        vendors_df, Lookup(groups_df, ["group_id"], unique=True)
    ).select("vendor_number", "group_id", "group_size", "name_count", "group_name")


def _amount_label(amount_col: str, prefix: str) -> Column:
    return format_compact_amount(F.col(amount_col)).alias(f"{prefix}_label")
