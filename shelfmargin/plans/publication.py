"""Validate summary rows and cast them to the published schema.

A row is rejected if it has a duplicate key, if a string exceeds the maximum length, or if a
number overflows its column type.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import has_distinct_values
from shelfmargin.functions.measures import is_profitable, build_kpi_columns
from shelfmargin.operators.cleaning import fill_missing
from shelfmargin.operators.combining import with_pushdown_barrier, union_all
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.plans.summary import (
    SUMMARY_COLUMNS,
    attach_freight,
    compute_listed_kpis_with_repairs,
    build_listed_summary,
    clean_listed_summary,
)
from shelfmargin.plans.totals import (
    PRICE_LIST_COLUMNS,
    PURCHASE_LABELS,
    PURCHASE_TOTALS,
    SALES_TOTALS,
    Totals,
    count_once_per_listing,
)
from shelfmargin.schemas import (
    MONEY,
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
    SUMMARY_MAX_TEXT_LENGTH,
)
from shelfmargin.scratch import materialize

REPAIR_COLUMNS = ["nulls_filled", "duplicates_removed"]

_MONEY_COLUMNS = [column.name for column in SUMMARY_SCHEMA if column.dataType == MONEY]
_REJECTION_RULES = {
    "text_too_long": f"greatest(length(vendor_name), length(description)) > {SUMMARY_MAX_TEXT_LENGTH}",
    "number_out_of_range": " OR ".join(f"{name} IS NULL" for name in _MONEY_COLUMNS),
}


def build_published_summary(totals: Totals) -> DataFrame:
    """Build the published summary: one row per vendor and brand, with no nulls."""
    unique_rows = _deduplicate_by_key(totals).filter("NOT is_repeated")
    cleaned = clean_listed_summary(
        fill_missing(attach_freight(unique_rows, totals.freight))
    )
    return with_pushdown_barrier(cast_to_published_schema(cleaned)).filter(
        f"NOT ({' OR '.join(_REJECTION_RULES.values())})"
    )


def validate_keys(totals: Totals) -> DataFrame:
    """Return one row per key in the published schema, with its rejection ``reasons``, if any.

    Keys not flagged ``is_repeated`` also carry their :data:`REPAIR_COLUMNS` and, if rejected,
    their ``original`` values.
    """
    extra_columns = ["is_repeated", *REPAIR_COLUMNS]
    df = attach_freight(_deduplicate_by_key(totals), totals.freight, *extra_columns)
    freight_null_count = F.expr(
        "if(total_additional_charges IS NULL, duplicates_removed + 1, 0)"
    )
    df = df.withColumn("nulls_filled", df.nulls_filled + freight_null_count)
    validated = _with_rejection_reasons(
        clean_listed_summary(fill_missing(df)), *extra_columns
    )
    return validated.withColumn(
        "original", F.when(F.col("reasons") != "", F.col("original"))
    )


def get_rejected_rows(totals: Totals, validated_keys: DataFrame) -> DataFrame:
    """Return the cleaned rows of rejected keys with KPIs, ``reasons`` and :data:`REPAIR_COLUMNS`."""
    duplicate_keys = materialize(
        validated_keys.filter("is_repeated").select(SUMMARY_KEY)
    )
    # Duplicate keys are rare. Filter to them first so the join needn't count and shuffle all keys.
    lookup = Lookup(duplicate_keys, SUMMARY_KEY, "inner", unique=True)
    field_names = ["purchased", "listed", "sold"]
    filtered_fields = {
        name: hot_key_join(getattr(totals, name), lookup) for name in field_names
    }
    duplicate_totals = Totals.unstacked(
        materialize(replace(totals, **filtered_fields).stacked())
    )
    duplicate_summary = compute_listed_kpis_with_repairs(
        build_listed_summary(duplicate_totals)
    )
    duplicate_rejects = _with_rejection_reasons(
        duplicate_summary.withColumn("is_repeated", F.lit(True)),
        "is_repeated",
        *REPAIR_COLUMNS,
    )
    other_rejects = validated_keys.filter("NOT is_repeated AND reasons != ''")
    rejects = duplicate_rejects.unionByName(other_rejects).select(
        "original.*", "reasons", *REPAIR_COLUMNS
    )
    return rejects.withColumns(build_kpi_columns()).select(
        *SUMMARY_SCHEMA.names, "reasons", *REPAIR_COLUMNS
    )


def cast_to_published_schema(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Cast cleaned summary rows to the published schema; numbers that overflow become null.

    Ratios are computed on low-precision decimals so that Spark retains enough scale for rounding
    to four places (halves away from zero) to give the same result as rounding the exact quotient.
    """

    def try_cast_money(expr: str) -> str:
        return f"try_cast({expr} AS {MONEY.simpleString()})"

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"if({denominator} = 0, 0, {try_cast_money(f'{numerator} / {denominator}')})"

    exprs = {
        name: try_cast_money(name) if name in _MONEY_COLUMNS else name
        for name in SUMMARY_COLUMNS
    }
    purchase_dollars = exprs["total_purchase_dollars"]
    sales_dollars = exprs["total_sales_dollars"]
    exprs["gross_profit"] = profit = try_cast_money(
        "total_sales_dollars - total_purchase_dollars"
    )
    exprs["profit_margin"] = safe_divide(
        f"cast({profit} * 100 AS decimal(17,4))", sales_dollars
    )
    sales_quantity = "cast(total_sales_quantity AS decimal(19,0))"
    exprs["stock_turnover"] = safe_divide(sales_quantity, "total_purchase_quantity")
    exprs["sales_to_purchase_ratio"] = safe_divide(sales_dollars, purchase_dollars)
    return df.select(
        *[F.expr(f"{expr} AS {name}") for name, expr in exprs.items()], *extra_columns
    )


def filter_profitable_rows(summary: DataFrame) -> DataFrame:
    """Filter to rows with profitable sales, which are the input to the business analyses."""
    return summary.filter(is_profitable())


def _with_rejection_reasons(df: DataFrame, *extra_columns: str) -> DataFrame:
    df = with_pushdown_barrier(
        cast_to_published_schema(
            df, F.struct(SUMMARY_COLUMNS).alias("original"), *extra_columns
        )
    )
    rules = {"duplicate_key": "is_repeated", **_REJECTION_RULES}
    reasons = [F.when(F.expr(condition), reason) for reason, condition in rules.items()]
    return df.withColumn("reasons", F.concat_ws(",", *reasons))


def _deduplicate_by_key(totals: Totals) -> DataFrame:
    """Return one null-filled summary row per key, without freight, with an ``is_repeated`` flag.

    A key's rows are the Cartesian product of its purchase totals, price list entries and sales
    totals. The key has exactly one distinct row if and only if each of the three inputs has one
    distinct value, i.e. its min equals its max. A single aggregation checks this and computes
    the repair counts without materializing the product.
    """

    def pack_as_struct(
        df: DataFrame, struct_name: str, columns: list[str], *extra_columns: str
    ) -> DataFrame:
        null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))
        filled = fill_missing(
            df.dropna(subset=SUMMARY_KEY).withColumn(f"{struct_name}_nulls", null_count)
        )
        return filled.select(
            *SUMMARY_KEY,
            F.struct(columns).alias(struct_name),
            f"{struct_name}_nulls",
            *extra_columns,
        )

    packed_inputs = [
        pack_as_struct(
            totals.purchased, "purchase", [*PURCHASE_LABELS, *PURCHASE_TOTALS]
        ),
        pack_as_struct(totals.listed, "entry", PRICE_LIST_COLUMNS, "times_listed"),
        pack_as_struct(totals.sold, "sales", SALES_TOTALS),
    ]
    value_columns = ["purchase", "entry", "sales", "times_listed"]
    min_values = [F.min(column).alias(column) for column in value_columns]
    conflict_flags = [
        has_distinct_values(column).alias(f"{column}_varies")
        for column in value_columns
    ]
    row_count = "double(count(purchase)) * count(entry) * greatest(count(sales), 1)"
    nulls_per_row = f"avg(purchase_nulls) + avg(entry_nulls) + nvl(avg(sales_nulls), {len(SALES_TOTALS)})"
    repair_counts = [
        F.expr(f"try_cast(rint({expr}) AS bigint) AS {name}")
        for name, expr in zip(
            REPAIR_COLUMNS, [f"{row_count} * ({nulls_per_row})", f"{row_count} - 1"]
        )
    ]
    has_nonzero_purchases = " OR ".join(
        f"purchase.{name} != 0" for name in PURCHASE_TOTALS
    )
    is_repeated = F.expr(
        "purchase_varies OR entry_varies OR sales_varies IS TRUE "
        f"OR times_listed_varies AND ({has_nonzero_purchases}) AS is_repeated"
    )
    return (
        union_all(packed_inputs)
        .groupBy(SUMMARY_KEY)
        .agg(*min_values, *conflict_flags, *repair_counts)
        .filter("purchase IS NOT NULL AND entry IS NOT NULL")
        .select(
            *SUMMARY_KEY,
            "purchase.*",
            "entry.*",
            "sales.*",
            value_columns[-1],
            is_repeated,
            *REPAIR_COLUMNS,
        )
        .transform(count_once_per_listing)
    )
