"""Forecasts of each vendor's monthly sales.

A single vendor's monthly sales are too noisy to estimate seasonality, so the forecast is top-down.
Total market sales are forecast as the same month last year times year-over-year growth, then
allocated to vendors by recent market share. Months are indexed by their ``offset`` from the first
forecast month, so historical months have negative offsets.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import money_or_zero
from shelfmargin.plans.trends import monthly_sales
from shelfmargin.scratch import materialize

_MONTHS_PER_YEAR = 12


def forecast_sales(
    sales: DataFrame, start_date: date, horizon_months: int = 3, decay: float = 0.9
) -> DataFrame:
    """Forecast sales per vendor and month from ``start_date``, using earlier months only.

    Market shares are exponentially weighted: each month has ``decay`` times the weight of the
    following month. Actual sales and a monthly average baseline are included for comparison.
    """
    start_month = F.lit(start_date.replace(day=1))
    offset = F.col("offset")
    dollars = F.col("sales_dollars")
    history = materialize(
        monthly_sales(sales.dropna(subset="vendor_no"), "vendor_no")
        .withColumn("offset", F.months_between("sales_month", start_month).cast("int"))
        .select("vendor_no", offset, dollars)
    )
    monthly_totals = (
        history.filter(offset < 0).groupBy(offset).agg(F.sum(dollars).cast("double"))
    )
    market_sales = dict(sorted(monthly_totals.collect()))

    # Integer weights keep the per-vendor sums exact, so forecasts are deterministic across reruns.
    weights = {
        month: round(10**6 * decay ** (max(market_sales) - month))
        for month in market_sales
    }
    weighted_market_sales = sum(
        weights[month] * market_sales[month] for month in market_sales
    )
    market_share = F.try_divide(
        F.sum(_month_weight(weights) * dollars),
        F.lit(float(max(weighted_market_sales, 0))),
    )
    actuals = [
        money_or_zero(F.sum(F.when(offset == month, dollars)))
        for month in range(horizon_months)
    ]
    vendors = history.groupBy("vendor_no").agg(
        F.sum(F.when(offset < 0, dollars)).cast("double").alias("past_dollars"),
        F.greatest(market_share, F.lit(0.0)).alias("share"),
        F.array(actuals).alias("actuals"),
    )

    market_forecast = F.lit(
        [
            max(_forecast_market_sales(market_sales, month), 0.0)
            for month in range(horizon_months)
        ]
    )
    return (
        vendors.dropna(subset="past_dollars")
        .select("*", F.posexplode("actuals").alias("ahead", "actual_dollars"))
        .select(
            "vendor_no",
            F.add_months(start_month, "ahead").alias("forecast_month"),
            "actual_dollars",
            F.try_divide("past_dollars", F.lit(len(market_sales))).alias(
                "baseline_dollars"
            ),
            (F.col("share") * F.get(market_forecast, "ahead")).alias(
                "forecast_dollars"
            ),
        )
    )


def _month_weight(weights: dict[int, int]) -> Column:
    """Look up the weight for each row's month offset; null from the first forecast month on."""
    weight_by_offset = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(weights.values()))
    )
    return F.try_element_at(weight_by_offset.cast("map<int, int>"), F.col("offset"))


def _forecast_market_sales(market_sales: dict[int, float], offset: int) -> float:
    """Forecast a month's market sales, falling back to the mean if it has no prior-year value."""
    if offset - _MONTHS_PER_YEAR not in market_sales:
        return fmean(market_sales.values()) if market_sales else 0.0
    comparable_months = [
        month for month in market_sales if month - _MONTHS_PER_YEAR in market_sales
    ][-_MONTHS_PER_YEAR:]
    recent_total = sum(market_sales[month] for month in comparable_months)
    prior_year_total = sum(
        market_sales[month - _MONTHS_PER_YEAR] for month in comparable_months
    )
    return market_sales[offset - _MONTHS_PER_YEAR] * (
        recent_total / prior_year_total if prior_year_total > 0 else 1
    )
