"""Gaussian kernel density estimation (KDE) in time linear in the row count.

All values contribute, without evaluating each one at every curve point. As in the fast Gauss
transform (Greengard and Strain, 1991), values are aggregated into a few moments per narrow cell,
and each cell is evaluated only at nearby points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import clamp, explode_sequence, flush_to_zero
from shelfmargin.operators.series import Series

# With cells 1/8 of a bandwidth wide, 12 terms keep the truncation error near double precision.
# Beyond 12 bandwidths, the kernel is below 1e-31.
_CELLS_PER_BANDWIDTH = 8
_NUM_SERIES_TERMS = 12
_KERNEL_CUTOFF = 12


def density_curve(series: Series, points: int = 200, bins: int = 30) -> DataFrame:
    """Compute a KDE curve from minimum to maximum, scaled to match histogram counts.

    The bandwidth follows Scott's rule. A constant series produces no rows.
    """
    min_value = F.col("least")
    width = F.col("width")
    bandwidth = F.col("bandwidth")

    def offset_from_min(value: Column) -> Column:
        wide_offset = series.exact(value) - series.exact(min_value)
        return F.coalesce(
            F.try_subtract(value, min_value).cast("double"), wide_offset.cast("double")
        )

    curve_params_df = series.spreads.select(
        "series",
        min_value,
        offset_from_min(F.col("greatest")).alias("width"),
        (F.col("deviation") * F.pow("count", -0.2)).alias("bandwidth"),
    ).filter((width > 0) & (bandwidth > 0))

    spacing = width / (points - 1)
    scaled_df = series.alongside(curve_params_df).select(
        "series",
        (spacing / bandwidth).alias("spacing"),
        (offset_from_min(F.col("value")) / bandwidth).alias("position"),
    )
    kernel_sums_df = _compute_kernel_sums(_compute_cell_moments(scaled_df), points)

    x = series.amount(min_value.cast("double") + (F.col("point_number") - 1) * spacing)
    density = F.coalesce("kernel_sum", F.lit(0.0)) / (bandwidth * math.sqrt(math.tau))
    all_points_df = curve_params_df.withColumn("point_number", explode_sequence(points))
    return series.named(
        all_points_df.join(
            F.broadcast(kernel_sums_df), ["series", "point_number"], "left"
        ),
        "point_number",
        x.alias("x"),
        flush_to_zero(density * width / bins).alias("height"),
    )


def _compute_cell_moments(values_df: DataFrame) -> DataFrame:
    """Compute each cell's power series coefficients in the distance from the cell centre.

    With ``u`` the offset from the centre to a curve point and ``d`` the offset to a value, the
    kernel is ``exp(-u^2/2) * exp(-d^2/2) * exp(u*d)``. The Taylor expansion of the last factor
    separates ``u`` from ``d``.
    """
    centre = F.rint(F.col("position") * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH
    terms = [
        F.expr(f"sum(weight{' * d' * k}) / {math.factorial(k)}")
        for k in range(_NUM_SERIES_TERMS)
    ]
    return (
        values_df.withColumns({"centre": centre, "d": F.col("position") - centre})
        .withColumn("weight", F.expr("exp(-d * d / 2)"))
        .groupBy("series", "spacing", "centre")
        .agg(F.array(terms).alias("terms"))
    )


def _compute_kernel_sums(cells_df: DataFrame, points: int) -> DataFrame:
    def point_number_at(offset: int) -> Column:
        point_number = F.floor((F.col("centre") + offset) / F.col("spacing")) + 1
        return clamp(point_number, 1, points).cast("int")

    nearby_points = F.explode(
        F.sequence(point_number_at(-_KERNEL_CUTOFF), point_number_at(_KERNEL_CUTOFF))
    )
    u = (F.col("point_number") - 1) * F.col("spacing") - F.col("centre")
    polynomial = F.aggregate(
        F.reverse("terms"), F.lit(0.0), lambda acc, term: acc * u + term
    )
    return (
        cells_df.withColumn("point_number", nearby_points)
        .groupBy("series", "point_number")
        .agg(F.sum(F.exp(-u * u / 2) * polynomial).alias("kernel_sum"))
    )
