"""Reports based on fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.plans import brands, pricing
from shelfmargin.plans.forecast import forecast_sales
from shelfmargin.plans.slow_movers import score_slow_movers
from shelfmargin.queries.summary import profitable_rows, build_publishable_summary
from shelfmargin.sources.tables import read_table

FORECAST_START = date(2025, 10, 1)


def bulk_discount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each vendor's unit price when the line item quantity doubles."""
    return pricing.estimate_bulk_discounts(read_table(spark, data_dir, "purchases"))


def brand_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each brand."""
    return pricing.estimate_price_elasticities(
        read_table(spark, data_dir, "retail_sales")
    )


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected freight per valid invoice and flag charges over three times the estimate."""
    return pricing.estimate_expected_freight(
        read_table(spark, data_dir, "vendor_invoice")
    )


def vendor_sales_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast one quarter of sales per vendor, alongside a mean baseline and actual sales."""
    return forecast_sales(read_table(spark, data_dir, "retail_sales"), start)


def slow_mover_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's probability of selling fewer units than were purchased.

    Brands whose ID is divisible by five form the holdout set.
    """
    return score_slow_movers(
        build_publishable_summary(spark, data_dir), held_out=F.col("brand") % 5 == 0
    )


def brand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the profitable brands into four segments by sales and margin."""
    return brands.segment_brands(profitable_rows(spark, data_dir))
