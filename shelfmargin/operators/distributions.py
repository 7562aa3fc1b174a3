"""Descriptive statistics, histograms and box plot statistics for distribution charts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import (
    alias_columns,
    mean,
    mean_of_longs,
    sample_variance,
)
from shelfmargin.functions.numbers import (
    count_or_zero,
    explode_sequence,
    integer_divide,
)
from shelfmargin.operators.quantiles import QUARTILES
from shelfmargin.operators.series import Series

IQR_MULTIPLIER = Decimal("1.5")

# Tolerance for floating-point rounding at a fence, relative to the magnitude of the quartiles.
_FENCE_TOLERANCE = 1e-14


def describe(series: Series) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per series."""
    value = F.col("value")
    agg_exprs = {
        "mean": mean_of_longs(value) if series.is_whole else mean(value),
        "std": F.sqrt(sample_variance(value)),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }
    summary_df = series.summarize(
        **{name: series.amount(agg_exprs[name]) for name in agg_exprs}
    )
    stats_df = (
        series.numbers()
        .join(F.broadcast(summary_df), "series", "left")
        .join(F.broadcast(series.quartiles), "series", "left")
        .fillna({"value_count": 0})
    )
    return series.named(
        stats_df,
        "value_count",
        "mean",
        "std",
        "min_value",
        *_quartile_values(series),
        "max_value",
    )


def histogram(series: Series, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from minimum to maximum, including empty bins.

    Each bin includes its lower edge, and the last bin also includes the maximum. The range of a
    constant series is padded by 0.5 on each side.
    """
    value = F.col("value")
    min_value = F.col("least")
    max_value = F.col("greatest")
    start = series.exact(min_value)
    offset = (series.exact(value) - start) * bins
    width = series.exact(max_value) - start
    bin_index = (
        integer_divide(offset, width) if series.is_exact else F.floor(offset / width)
    )
    if series.is_whole:
        fits_64_bits = (min_value > -(2**62 // bins)) & (max_value < 2**62 // bins)
        int64_bin_index = integer_divide(
            (value - min_value) * bins, max_value - min_value
        )
        bin_index = F.when(fits_64_bits, int64_bin_index).otherwise(bin_index)
    is_constant = min_value == max_value
    bin_number = F.least(
        F.when(is_constant, bins // 2).otherwise(bin_index) + 1, F.lit(bins)
    )
    binned_df = series.alongside(series.spreads).withColumn(
        "bin_number", bin_number.cast("int")
    )
    counts_df = binned_df.groupBy("series", "bin_number").count()

    def bin_edge(index: Column) -> Column:
        padding = F.when(is_constant, index / bins - 0.5).otherwise(0)
        return series.amount(start * bins + index * width) / bins + padding

    all_bins_df = series.spreads.drop("count").withColumn(
        "bin_number", explode_sequence(bins)
    )
    return series.named(
        all_bins_df.join(F.broadcast(counts_df), ["series", "bin_number"], "left"),
        "bin_number",
        bin_edge(F.col("bin_number") - 1).alias("bin_low"),
        bin_edge(F.col("bin_number")).alias("bin_high"),
        count_or_zero("count").alias("row_count"),
    )


def box_stats(series: Series) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per series. Values on a fence are inliers."""
    side = F.col("side")
    inlier_value = F.when(side.isNull(), F.col("value"))
    agg_exprs = {
        **{name: F.max(name) for name in QUARTILES},
        "whisker_low": series.amount(F.min(inlier_value)),
        "whisker_high": series.amount(F.max(inlier_value)),
        "low_outliers": F.count_if(side == "low"),
        "high_outliers": F.count_if(side == "high"),
    }
    return series.named(
        _with_fences(series).groupBy("series").agg(*alias_columns(agg_exprs)),
        *agg_exprs,
    )


def find_outliers(series: Series) -> DataFrame:
    """Return values strictly outside the IQR fences, with the series' passthrough columns."""
    fence = F.when(F.col("side") == "low", F.col("lower_fence")).otherwise(
        F.col("upper_fence")
    )
    return series.named(
        _with_fences(series).filter(F.col("side").isNotNull()),
        *series.values.drop("series", "value").columns,
        series.amount(F.col("value")).alias("outlier_value"),
        "side",
        fence.alias("fence"),
    )


def _with_fences(series: Series) -> DataFrame:
    """Add quartiles, IQR fences and the outlier ``side`` (null for inliers) to each value."""

    def get_quartile(name: str) -> Column:
        quartile = F.col(name)
        if not series.is_exact:
            return quartile["value"]
        lower = series.exact(quartile["lower"])
        upper = series.exact(quartile["upper"])
        return lower + (upper - lower) * quartile["fraction"].cast("decimal(2,2)")

    q1, q3 = get_quartile("q1"), get_quartile("q3")
    fence_offset = (q3 - q1) * F.lit(IQR_MULTIPLIER)
    if not series.is_exact:
        fence_offset += (F.abs(q1) + F.abs(q3)) * _FENCE_TOLERANCE
    lower_bound = q1 - fence_offset
    upper_bound = q3 + fence_offset
    if series.is_whole:
        # A fence that overflows 64 bits becomes null, which is safe: no value can lie beyond it.
        lower_bound = F.ceil(lower_bound).try_cast("long")
        upper_bound = F.floor(upper_bound).try_cast("long")
    fences_df = series.quartiles.select(
        "series",
        *_quartile_values(series),
        series.amount(q1 - fence_offset).alias("lower_fence"),
        series.amount(q3 + fence_offset).alias("upper_fence"),
        lower_bound.alias("lowest"),
        upper_bound.alias("highest"),
    )
    value = F.col("value")
    side = F.when(value < F.col("lowest"), "low").when(value > F.col("highest"), "high")
    return series.alongside(fences_df).withColumn("side", side)


def _quartile_values(series: Series) -> list[Column]:
    return [series.amount(F.col(name)["value"]).alias(name) for name in QUARTILES]
