"""Pre-aggregation of each source table before any joins.

Joining raw line items would cause join fan-out and a full shuffle of the largest tables.
These aggregates combine map-side, so a hot vendor or brand shuffles only one row per task.
Strings are grouped without normalization, and a sum is null if it has no non-null inputs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import sum_money
from shelfmargin.operators.cleaning import get_string_columns
from shelfmargin.operators.combining import union_labelled
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.schemas import MONEY_SUM, SUMMARY_KEY
from shelfmargin.sources.tables import Sources

PURCHASE_LABELS = ["vendor_name", "description"]
PURCHASE_TOTALS = ["total_purchase_quantity", "total_purchase_dollars"]
PRICE_LIST_COLUMNS = ["purchase_price", "actual_price", "volume"]
SALES_TOTALS = [
    "total_sales_quantity",
    "total_sales_dollars",
    "total_excise_tax",
    "total_sales_price",
]
PURCHASE_COLUMNS = [
    "vendor_number",
    *PURCHASE_LABELS,
    "brand",
    *PRICE_LIST_COLUMNS,
    *PURCHASE_TOTALS,
]

# Grouping columns and additive measures for each kind of total.
GRAINS = {
    "purchased": [*SUMMARY_KEY, *PURCHASE_LABELS],
    "listed": [*SUMMARY_KEY, *PRICE_LIST_COLUMNS],
    "sold": [*SUMMARY_KEY, "vendor_name"],
    "freight": ["vendor_number"],
}
_MEASURES = {
    "purchased": PURCHASE_TOTALS,
    "listed": ["times_listed"],
    "sold": SALES_TOTALS,
    "freight": ["total_additional_charges"],
}


def purchase_totals(
    purchases: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Sum purchase quantity and dollars per group."""
    return purchases.groupBy(group_cols).agg(
        F.sum("quantity").alias("total_purchase_quantity"),
        sum_money("dollars").alias("total_purchase_dollars"),
        *extra_aggs,
    )


def sales_totals(
    sales: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Sum quantity, revenue and excise tax per group. ``total_sales_price`` sums unit prices."""
    return sales.groupBy(group_cols).agg(
        F.sum("sales_quantity").alias("total_sales_quantity"),
        sum_money("sales_dollars").alias("total_sales_dollars"),
        sum_money("excise_tax").alias("total_excise_tax"),
        sum_money("sales_price").alias("total_sales_price"),
        *extra_aggs,
    )


def freight_totals(invoices: DataFrame) -> DataFrame:
    """Sum invoiced freight per vendor, including duplicate invoices."""
    total_freight = sum_money("freight").alias("total_additional_charges")
    return invoices.groupBy("vendor_number").agg(total_freight)


def price_list_entries(prices: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the distinct price list entries with their occurrence counts."""
    entries_df = prices.withColumnRenamed("price", "actual_price")
    return entries_df.groupBy(group_cols).agg(F.count("*").alias("times_listed"))


def with_vendor_number(sales: DataFrame) -> DataFrame:
    """Rename ``vendor_no`` to ``vendor_number`` to match the other tables."""
    return sales.withColumnRenamed("vendor_no", "vendor_number")


def count_once_per_listing(rows: DataFrame) -> DataFrame:
    """Multiply purchase totals by ``times_listed`` to match a join on duplicate price rows."""
    times_listed = F.col("times_listed")
    scaled_cols = {
        "total_purchase_quantity": F.col("total_purchase_quantity") * times_listed,
        "total_purchase_dollars": (F.col("total_purchase_dollars") * times_listed).cast(
            MONEY_SUM
        ),
    }
    return rows.withColumns(scaled_cols).drop("times_listed")


def labelled_purchases(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate purchases by vendor, brand, vendor name and description."""
    return purchase_totals(purchases, [*SUMMARY_KEY, *PURCHASE_LABELS], *extra_aggs)


def vendor_listings(prices: DataFrame) -> DataFrame:
    """Return the distinct price list entries for each vendor and brand."""
    return price_list_entries(prices, [*SUMMARY_KEY, *PRICE_LIST_COLUMNS])


def listed_purchase_totals(
    purchase_totals_df: DataFrame, listings_df: DataFrame, *extra_lookups: Lookup
) -> DataFrame:
    """Inner join purchase totals to the price list entries of the same vendor and brand."""
    joined_df = hot_key_join(
        purchase_totals_df,
        Lookup(listings_df, SUMMARY_KEY, "inner"),
        *extra_lookups,
        store=True,
    )
    return count_once_per_listing(joined_df)


def purchase_totals_by_price(purchases: DataFrame, label_cols: list[str]) -> DataFrame:
    """Aggregate purchases by vendor, brand, labels and price paid, excluding free goods."""
    paid_df = purchases.filter(F.col("purchase_price") > 0)
    return purchase_totals(paid_df, [*SUMMARY_KEY, *label_cols, "purchase_price"])


def brand_listings(prices: DataFrame) -> DataFrame:
    """Return each brand's distinct list prices and volumes across all vendors."""
    return price_list_entries(prices, ["brand", "actual_price", "volume"])


def priced_purchase_totals(
    paid_df: DataFrame, prices: DataFrame, *extra_lookups: Lookup
) -> DataFrame:
    """Inner join the output of :func:`purchase_totals_by_price` to the listings on brand."""
    brand_lookup = Lookup(brand_listings(prices), ["brand"], "inner")
    return count_once_per_listing(
        hot_key_join(paid_df, brand_lookup, *extra_lookups, store=True)
    )


@dataclass(frozen=True)
class Totals:
    """The source aggregates needed to build the summary. Totals are additive across loads."""

    purchased: DataFrame
    listed: DataFrame
    sold: DataFrame
    freight: DataFrame

    @classmethod
    def of(cls, sources: Sources, *extra_aggs: Column) -> "Totals":
        """Aggregate the source tables, applying ``extra_aggs`` to both purchases and sales."""
        sales = with_vendor_number(sources.retail_sales)
        return cls(
            purchased=labelled_purchases(sources.purchases, *extra_aggs),
            listed=vendor_listings(sources.purchase_prices),
            sold=sales_totals(sales, [*SUMMARY_KEY, "vendor_name"], *extra_aggs),
            freight=freight_totals(sources.vendor_invoice),
        )

    @classmethod
    def unstacked(cls, rows: DataFrame) -> "Totals":
        """Split the output of :meth:`stacked` back into one DataFrame per kind."""
        columns_by_kind = {kind: [*GRAINS[kind], *_MEASURES[kind]] for kind in GRAINS}
        return cls(
            **{
                kind: rows.filter(rows.kind == kind).select(columns_by_kind[kind])
                for kind in GRAINS
            }
        )

    def stacked(self, load_id: str | None = None) -> DataFrame:
        """Union all kinds, tagged with ``load_id``, so they can be stored in a single write."""
        unioned_df = union_labelled(
            {kind: getattr(self, kind) for kind in GRAINS}, "kind"
        )
        return unioned_df.withColumn("load", F.lit(load_id).cast("string"))

    def ignoring_case(self) -> "Totals":
        """Re-aggregate the totals ignoring case and trailing spaces, like many database collations.

        Each group keeps its minimum string value, so the result is independent of row order.
        """

        def reaggregate(kind: str) -> DataFrame:
            df = getattr(self, kind)
            string_cols = get_string_columns(df)
            normalized_keys = [
                F.lower(F.rtrim(name)) if name in string_cols else name
                for name in GRAINS[kind]
            ]
            sum_aggs = [
                F.sum(name).cast(df.schema[name].dataType) for name in _MEASURES[kind]
            ]
            aggs = map(
                Column.alias,
                [*map(F.min, string_cols), *sum_aggs],
                [*string_cols, *_MEASURES[kind]],
            )
            return (
                df.groupBy(normalized_keys).agg(*aggs).select(df.columns)
                if string_cols
                else df
            )

        return Totals(**{kind: reaggregate(kind) for kind in GRAINS})
