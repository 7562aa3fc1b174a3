"""Data quality checks on the unpublished summaries, computed without building their rows.

A key's summary rows are the Cartesian product of its purchase totals, price entries and sales
totals, so a key with many spellings has a large join fan-out. These checks must scale to such
keys in order to detect them, so they aggregate each of the three join sides to one row per key
and multiply the counts.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import alias_columns
from shelfmargin.functions.numbers import count_or_zero
from shelfmargin.functions.parsing import parse_measurement
from shelfmargin.functions.text import collapse, strip
from shelfmargin.operators.cleaning import fill_missing
from shelfmargin.operators.combining import full_outer_join
from shelfmargin.operators.skew import Lookup, hot_key_join, salted_join
from shelfmargin.plans.summary import SUMMARY_COLUMNS
from shelfmargin.plans.totals import (
    PRICE_LIST_COLUMNS,
    PURCHASE_LABELS,
    PURCHASE_TOTALS,
    SALES_TOTALS,
    Totals,
    brand_listings,
    count_once_per_listing,
    purchase_totals_by_price,
)
from shelfmargin.schemas import MONEY_WIDE, SUMMARY_KEY
from shelfmargin.scratch import materialize
from shelfmargin.sources.tables import Sources

_SIDES = ("purchased", "listed", "sold")


def count_nulls(totals: Totals) -> DataFrame:
    """Count the listed variant's null and non-null values per column, plus an ``(all)`` total."""
    columns_by_side = {
        "purchased": [*PURCHASE_LABELS, *PURCHASE_TOTALS],
        "listed": PRICE_LIST_COLUMNS,
        "sold": SALES_TOTALS,
    }
    count_aggs = {
        side: {name: F.count(name) for name in names}
        for side, names in columns_by_side.items()
    }
    per_key_df = salted_join(
        _join_side_aggregates(totals, **count_aggs),
        totals.freight,
        ["vendor_number"],
        ["brand"],
    )

    row_count = _joined_row_count()
    non_null_counts = dict.fromkeys(SUMMARY_KEY, row_count)
    non_null_counts["total_additional_charges"] = F.when(
        F.col("total_additional_charges").isNotNull(), row_count
    )
    for side, names in columns_by_side.items():
        non_null_counts.update(
            {name: F.col(name) * _joined_row_count(without=side) for name in names}
        )

    sum_aggs = {
        name: count_or_zero(F.sum(count))
        for name, count in {"rows": row_count, **non_null_counts}.items()
    }
    return (
        per_key_df.agg(*alias_columns(sum_aggs))
        .unpivot("rows", SUMMARY_COLUMNS, "column_name", "filled")
        .withColumn("column_name", F.explode(F.array("column_name", F.lit("(all)"))))
        .groupBy("column_name")
        .agg(
            F.expr("sum(rows - filled) AS null_cells"),
            F.sum("filled").alias("filled_cells"),
        )
    )


def count_duplicate_rows(totals: Totals) -> DataFrame:
    """Count the listed variant's total, distinct and duplicate rows after filling nulls."""
    row_count = count_or_zero(F.sum(_joined_row_count()))
    distinct_count = count_or_zero(F.sum("distinct_rows"))
    return _with_distinct_row_counts(_fill_missing_totals(totals)).agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_rows"),
        (row_count - distinct_count).alias("duplicate_rows"),
    )


def find_key_violations(totals: Totals) -> DataFrame:
    """Return duplicate keys in the cleaned listed variant, with distinct value counts."""
    volume = F.coalesce(parse_measurement(F.col("volume")), F.lit(0.0))
    per_key_df = _with_distinct_row_counts(
        _fill_missing_totals(totals),
        purchased={
            "name_count": F.count_distinct(strip(F.col("vendor_name"))),
            "description_count": F.count_distinct(strip(F.col("description"))),
        },
        listed={
            "price_count": F.count_distinct("purchase_price", "actual_price", volume)
        },
    )
    return per_key_df.filter(F.col("distinct_rows") > 1).select(
        *SUMMARY_KEY,
        F.col("distinct_rows").alias("row_count"),
        "name_count",
        "description_count",
        "price_count",
        "sales_total_count",
    )


def compare_variants(sources: Sources) -> DataFrame:
    """Return the keys where the two uncleaned variants differ in row count, purchases or sales."""
    spend_aggs = {"spent": F.sum("total_purchase_dollars")}
    listing_aggs = {"listings": F.sum("times_listed")}
    totals = Totals.of(sources)
    listed_df = _aggregate_side(totals, "purchased", spend_aggs).join(
        _aggregate_side(totals, "listed", listing_aggs), SUMMARY_KEY
    )
    paid_df = purchase_totals_by_price(sources.purchases, PURCHASE_LABELS)
    paid_per_key_df = _aggregate_by_key(paid_df, SUMMARY_KEY, "purchased", spend_aggs)
    brands_df = _aggregate_brand_listings(sources.purchase_prices, listing_aggs)
    priced_df = hot_key_join(
        paid_per_key_df, Lookup(brands_df, ["brand"], "inner", unique=True), store=True
    )

    def select_metrics(per_key_df: DataFrame, variant: str) -> DataFrame:
        return per_key_df.dropna(subset=SUMMARY_KEY).select(
            *SUMMARY_KEY,
            (F.col("purchased") * F.col("listed")).alias(f"{variant}_pairs"),
            (F.col("spent") * F.col("listings")).alias(f"{variant}_spent"),
        )

    sales_df = _aggregate_side(totals, "sold", {"earned": F.sum("total_sales_dollars")})
    # The listed variant fans out per vendor name in sales; the priced one aggregates those first.
    sales_fanout = F.coalesce("sold", F.lit(1))
    comparison_cols = {
        "listed_rows": F.col("listed_pairs") * sales_fanout,
        "priced_rows": F.col("priced_pairs"),
        "listed_purchases": (F.col("listed_spent") * sales_fanout).cast(MONEY_WIDE),
        "priced_purchases": F.col("priced_spent").cast(MONEY_WIDE),
        "listed_sales": (F.col("earned") * F.col("listed_pairs")).cast(MONEY_WIDE),
        "priced_sales": (F.col("earned") * F.col("priced_pairs")).cast(MONEY_WIDE),
    }
    amounts_differ = F.expr(
        "listed_purchases != priced_purchases OR listed_sales != priced_sales"
    )
    difference = (
        F.when(F.col("priced_rows") == 0, "only_listed")
        .when(F.col("listed_rows") == 0, "only_priced")
        .when(F.col("listed_rows") != F.col("priced_rows"), "row_count")
        .when(amounts_differ, "amounts")
    )
    return (
        full_outer_join(
            [select_metrics(listed_df, "listed"), select_metrics(priced_df, "priced")],
            SUMMARY_KEY,
        )
        .join(sales_df, SUMMARY_KEY, "left")
        .select(*SUMMARY_KEY, *alias_columns(comparison_cols))
        .fillna(0)
        .select(*SUMMARY_KEY, difference.alias("difference"), *comparison_cols)
        .dropna(subset="difference")
    )


def compare_raw_and_clean_text(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each name and description in the priced variant with its normalized value.

    ``spelling_count`` is the number of raw values that normalize to the same value.
    """
    paid_df = purchase_totals_by_price(purchases, PURCHASE_LABELS)
    brand_lookup = Lookup(
        _aggregate_brand_listings(prices, {}), ["brand"], "inner", unique=True
    )
    values_df = materialize(
        hot_key_join(paid_df, brand_lookup, store=True)
        .unpivot("listed", PURCHASE_LABELS, "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(F.sum("listed").alias("row_count"))
        .withColumn("clean_value", collapse(F.col("raw_value")))
    )
    join_keys = ["column_name", "clean_value"]
    spelling_counts_df = values_df.groupBy(join_keys).agg(
        F.count("*").alias("spelling_count")
    )
    is_changed = (F.col("raw_value") != F.col("clean_value")).alias("changed")
    return hot_key_join(
        values_df, Lookup(spelling_counts_df, join_keys, unique=True)
    ).select(
        "column_name",
        "raw_value",
        "clean_value",
        is_changed,
        "row_count",
        "spelling_count",
    )


def _aggregate_by_key(
    df: DataFrame, group_cols: list[str], side: str, extra_aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate to one row per key, with the row count in a column named after ``side``."""
    return df.groupBy(group_cols).agg(
        F.count("*").alias(side), *alias_columns(extra_aggs)
    )


def _aggregate_side(
    totals: Totals, side: str, extra_aggs: dict[str, Column]
) -> DataFrame:
    return _aggregate_by_key(getattr(totals, side), SUMMARY_KEY, side, extra_aggs)


def _aggregate_brand_listings(
    prices: DataFrame, extra_aggs: dict[str, Column]
) -> DataFrame:
    return _aggregate_by_key(brand_listings(prices), ["brand"], "listed", extra_aggs)


def _join_side_aggregates(totals: Totals, **extra_aggs: dict[str, Column]) -> DataFrame:
    """Join each side's row count and extra aggregates into one row per listed-variant key."""
    purchases_df, listings_df, sales_df = (
        _aggregate_side(totals, side, extra_aggs.get(side, {})) for side in _SIDES
    )
    return (
        purchases_df.join(listings_df, SUMMARY_KEY)
        .join(sales_df, SUMMARY_KEY, "left")
        .fillna({"sold": 1})
    )


def _joined_row_count(without: str | None = None) -> Column:
    return F.expr(" * ".join(side for side in _SIDES if side != without))


def _fill_missing_totals(totals: Totals) -> Totals:
    dfs_by_side = {
        side: getattr(totals, side).dropna(subset=SUMMARY_KEY) for side in _SIDES
    }
    dfs_by_side["purchased"] = materialize(dfs_by_side["purchased"])
    return replace(
        totals, **{side: fill_missing(df) for side, df in dfs_by_side.items()}
    )


def _with_distinct_row_counts(
    filled_totals: Totals, **extra_aggs: dict[str, Column]
) -> DataFrame:
    """Add ``distinct_rows`` and ``sales_total_count`` to :func:`_join_side_aggregates`.

    Expects totals whose nulls have been filled.
    """
    sales_aggs = {"sales_total_count": F.count_distinct(*SALES_TOTALS)}
    return (
        _join_side_aggregates(filled_totals, sold=sales_aggs, **extra_aggs)
        .fillna({"sales_total_count": 1})
        .join(_count_distinct_pairs(filled_totals), SUMMARY_KEY)
        .withColumn("distinct_rows", F.col("pairs") * F.col("sales_total_count"))
    )


def _count_distinct_pairs(filled_totals: Totals) -> DataFrame:
    """Count the distinct rows per key that joining purchases to price entries would produce.

    This is usually distinct purchases times distinct entries. However, entries that become equal
    after filling nulls may differ in ``times_listed`` and so scale the purchase totals
    differently. Entries are therefore grouped by their set of multipliers, and only those groups
    are joined.
    """
    # Each of the three price list columns can be null or zero: at most eight multipliers per set.
    multipliers = F.sort_array(F.collect_set("times_listed"))
    multiplier_groups_df = (
        filled_totals.listed.groupBy(*SUMMARY_KEY, *PRICE_LIST_COLUMNS)
        .agg(
            F.when(F.size(multipliers) > 1, multipliers)
            .otherwise(F.lit([1]))
            .alias("factors")
        )
        .groupBy(*SUMMARY_KEY, "factors")
        .agg(F.count("*").alias("entries"))
        .withColumn("times_listed", F.explode("factors"))
    )
    joined_df = hot_key_join(
        filled_totals.purchased, Lookup(multiplier_groups_df, SUMMARY_KEY, "inner")
    )
    scaled_df = count_once_per_listing(joined_df).distinct()
    return scaled_df.groupBy(SUMMARY_KEY).agg(F.sum("entries").alias("pairs"))
