"""Regression models for purchase prices, sale prices and freight, fitted on all line items."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import has_distinct_values
from shelfmargin.functions.numbers import clamp, flush_to_zero
from shelfmargin.operators.regression import (
    fit_least_absolute_deviations,
    linear_prediction,
)
from shelfmargin.schemas import SUMMARY_KEY

_FREIGHT_COEFFICIENTS = ("base_charge", "per_bottle", "per_dollar")


def estimate_bulk_discounts(purchases: DataFrame) -> DataFrame:
    """Regress log unit price on log quantity for each vendor, with brand fixed effects.

    Demeaning within each brand is equivalent to fitting one intercept per brand, so the slope
    is a ratio of summed per-brand moments.
    """
    brand_moments = (
        purchases.dropna(subset=SUMMARY_KEY)
        .filter("quantity > 0 AND purchase_price > 0")
        .withColumns({"x": F.log("quantity"), "y": F.log("purchase_price")})
        .groupBy(SUMMARY_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.when(has_distinct_values("x"), F.regr_sxx("y", "x")).alias("sxx"),
            F.when(
                has_distinct_values("x") & has_distinct_values("y"),
                F.regr_sxy("y", "x"),
            )
            .otherwise(0)
            .alias("sxy"),
        )
    )
    vendor_slopes = brand_moments.groupBy("vendor_number").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("brand_count"),
        flush_to_zero(F.try_divide(F.sum("sxy"), F.sum("sxx"))).alias("slope"),
    )
    return vendor_slopes.withColumn(
        "doubling_percent", 100 * F.expm1(F.col("slope") * math.log(2))
    )


def estimate_price_elasticities(sales: DataFrame) -> DataFrame:
    """Regress log quantity per sale on log price for each brand sold at multiple prices."""
    brand_moments = (
        sales.filter("brand IS NOT NULL AND sales_quantity > 0 AND sales_price > 0")
        .withColumns({"x": F.log("sales_price"), "y": F.log("sales_quantity")})
        .groupBy("brand")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("sales_price").alias("price_count"),
            F.when(has_distinct_values("y"), F.covar_pop("x", "y")).alias("covariance"),
            F.var_pop("x").alias("x_variance"),
            F.var_pop("y").alias("y_variance"),
        )
    )
    slope = F.try_divide("covariance", "x_variance")
    r_squared = slope * F.try_divide("covariance", "y_variance")
    return brand_moments.filter(F.col("price_count") > 1).select(
        "brand",
        "line_count",
        "price_count",
        flush_to_zero(F.coalesce(slope, F.lit(0.0))).alias("elasticity"),
        flush_to_zero(clamp(r_squared, 0, 1)).alias("r_squared"),
    )


def estimate_expected_freight(
    invoices: DataFrame, suspicious_factor: float = 3
) -> DataFrame:
    """Predict each invoice's freight from its quantity and amount, and flag high outliers."""
    feature_columns = ["quantity", "dollars"]
    valid_invoices = invoices.filter("quantity > 0 AND dollars > 0 AND freight > 0")
    coefficients = fit_least_absolute_deviations(
        valid_invoices, feature_columns, "freight"
    )
    return (
        valid_invoices.select("vendor_number", "po_number", *feature_columns, "freight")
        .withColumns(dict(zip(_FREIGHT_COEFFICIENTS, map(F.lit, coefficients))))
        .withColumn(
            "expected_freight", linear_prediction(coefficients, feature_columns)
        )
        .withColumn(
            "suspicious",
            F.col("freight") > suspicious_factor * F.col("expected_freight"),
        )
    )
