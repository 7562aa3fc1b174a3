"""Source data audits: duplicate counts, summary coverage and invoice reconciliation."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import sum_money
from shelfmargin.functions.numbers import count_or_zero, money_or_zero
from shelfmargin.operators.cleaning import (
    cast_numeric,
    collapse_whitespace,
    drop_missing,
    fill_missing,
)
from shelfmargin.operators.combining import add_up, full_outer_join, union_labelled
from shelfmargin.operators.quality import count_duplicates
from shelfmargin.plans.publication import build_published_summary
from shelfmargin.plans.summary_checks import count_duplicate_rows
from shelfmargin.plans.totals import Totals
from shelfmargin.schemas import SUMMARY_KEY
from shelfmargin.scratch import materialize
from shelfmargin.sources.tables import Sources

_PURCHASE_ORDER_KEY = ["vendor_number", "po_number"]


def duplicate_row_counts(sources: Sources) -> DataFrame:
    """Count duplicate and re-sent rows per source table, and duplicates in the filled summary."""
    counts = {
        name: count_duplicates(df, "loaded_at")
        for name, df in sources.by_name().items()
    }
    counts["summary"] = count_duplicate_rows(Totals.of(sources))
    return union_labelled(counts, "table_name").fillna({"resent_rows": 0})


def clean_purchase_lines(purchases_df: DataFrame) -> DataFrame:
    """Drop ``loaded_at`` and incomplete lines, fill nulls, normalize whitespace and deduplicate."""
    return (
        purchases_df.drop("loaded_at")
        .transform(drop_missing, [*SUMMARY_KEY, "po_number", "receiving_date"])
        .transform(fill_missing)
        .transform(collapse_whitespace)
        .dropDuplicates()
    )


def parse_volumes(prices_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each distinct volume string as a number. If ``strict``, invalid text is an error."""
    volume_counts_df = prices_df.groupBy("volume").agg(F.count("*").alias("row_count"))
    parse_status = (
        F.when(F.col("volume_text").isNull(), "missing")
        .when(F.col("volume").isNull(), "invalid")
        .otherwise("number")
    )
    parsed_df = cast_numeric(
        volume_counts_df.withColumn("volume_text", F.col("volume")), "volume", strict
    )
    return parsed_df.select(
        "volume_text", "volume", parse_status.alias("verdict"), "row_count"
    )


def reconcile_coverage(sources: Sources) -> DataFrame:
    """Total purchase and sales lines by outcome: published in the summary, or why excluded."""
    totals = Totals.of(sources, F.count("*").alias("lines"))
    totals = replace(
        totals, purchased=materialize(totals.purchased), sold=materialize(totals.sold)
    )

    def flag_keys(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select(*SUMMARY_KEY, F.lit(True).alias(flag_col))

    purchases_df = totals.purchased.groupBy(SUMMARY_KEY).agg(
        _line_totals_struct("purchase").alias("purchases")
    )
    sales_df = totals.sold.groupBy(SUMMARY_KEY).agg(
        _line_totals_struct("sales").alias("retail_sales")
    )
    outcome = (
        F.when(F.col("vendor_number").isNull() | F.col("brand").isNull(), "null_key")
        .when(F.col("purchases").isNull(), "never_bought")
        .when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("is_published").isNull(), "rejected")
        .otherwise("published")
    )
    return (
        full_outer_join([purchases_df, sales_df], SUMMARY_KEY)
        .join(
            flag_keys(sources.purchase_prices, "is_listed").distinct(),
            SUMMARY_KEY,
            "left",
        )
        .join(
            flag_keys(build_published_summary(totals), "is_published"),
            SUMMARY_KEY,
            "left",
        )
        .withColumn("outcome", outcome)
        .unpivot("outcome", ["purchases", "retail_sales"], "table_name", "lines")
        .dropna(subset="lines")
        .select("table_name", "outcome", "lines.*")
        .transform(add_up, ["table_name", "outcome"])
    )


def reconcile_invoices(purchases_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Compare the received and invoiced quantity and dollars for each purchase order."""
    received_df = _aggregate_by_order(purchases_df, "line_count", "received")
    freight = sum_money("freight").alias("freight")
    invoiced_df = _aggregate_by_order(invoices_df, "invoice_count", "invoiced", freight)
    totals_match = F.expr(
        "received_quantity = invoiced_quantity AND received_dollars = invoiced_dollars"
    )
    status = (
        F.when(F.col("invoice_count") == 0, "not_invoiced")
        .when(F.col("line_count") == 0, "not_received")
        .when(totals_match, "matched")
        .otherwise("mismatch")
    )
    return (
        full_outer_join([received_df, invoiced_df], _PURCHASE_ORDER_KEY)
        .fillna(0)
        .withColumn("status", status)
    )


def _line_totals_struct(transaction_type: str) -> Column:
    return F.struct(
        F.sum("lines").alias("row_count"),
        count_or_zero(F.sum(f"total_{transaction_type}_quantity")).alias("quantity"),
        money_or_zero(F.sum(f"total_{transaction_type}_dollars")).alias("dollars"),
    )


def _aggregate_by_order(
    lines_df: DataFrame, count_alias: str, prefix: str, *extra_aggs: Column
) -> DataFrame:
    grouped = drop_missing(lines_df, _PURCHASE_ORDER_KEY).groupBy(_PURCHASE_ORDER_KEY)
    return grouped.agg(
        F.count("*").alias(count_alias),
        F.sum("quantity").alias(f"{prefix}_quantity"),
        sum_money("dollars").alias(f"{prefix}_dollars"),
        *extra_aggs,
    )
