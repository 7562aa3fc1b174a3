"""Approximate profiling of raw tables in one scan, with a fixed-size sketch per task and column."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import count_or_zero

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_REGISTER_BITS = 15
# With this many tracked values, the count error is at most _COUNT_ERROR times the row count.
_MAX_TRACKED_VALUES = 10_000
_COUNT_ERROR = 3.5 / 16_384


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one row per column and percentile, with a data value at approximately that rank."""
    probabilities = F.lit([percent / 100 for percent in percents])

    def estimate_quantiles(value: Column) -> Column:
        sketch = F.kll_sketch_agg_double(value.cast("double"), _QUANTILE_SKETCH_SIZE)
        return F.when(
            F.count(value) > 0, F.kll_sketch_get_quantile_double(sketch, probabilities)
        )

    return (
        _aggregate_per_column(df, columns, estimate_quantiles)
        .select("*", F.posexplode(F.lit(list(percents))).alias("index", "percent"))
        .select(
            "column_name",
            "percent",
            "value_count",
            F.get("found", "index").alias("estimate"),
        )
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row per column, with its estimated number of distinct non-null values."""

    def estimate_distinct(value: Column) -> Column:
        # Hash the values first: the sketch supports few types and ignores empty strings.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _REGISTER_BITS))

    estimate = F.least(count_or_zero("found"), "value_count").alias("distinct_estimate")
    return _aggregate_per_column(df, df.columns, estimate_distinct).select(
        "column_name", "value_count", estimate
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return values making up at least ``min_support`` of a string column, with estimated counts.

    Values down to 90% of ``min_support`` are also reported, to avoid false negatives.
    """
    if min_support / 10 < _COUNT_ERROR:
        raise ValueError("The share is too small for the sketch's error")
    top_values = F.expr(
        f"approx_top_k(value, {math.ceil(2 / min_support)}, {_MAX_TRACKED_VALUES})"
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name")
        .agg(F.count("*").alias("value_count"), top_values.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("text_value", "count_estimate"),
            "value_count",
        )
        .filter(F.col("count_estimate") >= 0.9 * min_support * F.col("value_count"))
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            agg_func(F.col(name)).alias("found"),
        )
        for name in columns
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))
