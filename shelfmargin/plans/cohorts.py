"""Profit margin comparison between the top and low sales cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.operators.combining import union_labelled
from shelfmargin.operators.density import density_curve
from shelfmargin.operators.distributions import histogram
from shelfmargin.operators.inference import mean_confidence_interval, welch_t_test
from shelfmargin.operators.quantiles import exact_quantiles
from shelfmargin.operators.series import Series
from shelfmargin.plans.vendors import profit_margins
from shelfmargin.schemas import SUMMARY_KEY
from shelfmargin.scratch import materialize

TOP, LOW = "top", "low"


def sales_cohorts(
    df: DataFrame,
    members: list[str] = SUMMARY_KEY,
    low_quantile: float = 0.25,
    high_quantile: float = 0.75,
) -> DataFrame:
    """Assign rows to the top (sales >= ``high_quantile``) and low (<= ``low_quantile``) cohorts.

    ``members`` lists the key columns that identify a row. All rows tied with a threshold are
    included, and they appear in both cohorts if the two thresholds are equal.
    """
    df = materialize(df.select(*members, "total_sales_dollars", "profit_margin"))
    quantiles = exact_quantiles(
        df, "total_sales_dollars", {TOP: high_quantile, LOW: low_quantile}
    ).first()
    sales = F.col("total_sales_dollars")
    cohort_labels = F.array(
        F.when(sales >= quantiles[TOP]["upper"], TOP),
        F.when(sales <= quantiles[LOW]["lower"], LOW),
    )
    threshold = F.when(F.col("cohort") == TOP, quantiles[TOP]["value"]).otherwise(
        quantiles[LOW]["value"]
    )
    return (
        df.select(F.explode(cohort_labels).alias("cohort"), "*")
        .filter(F.col("cohort").isNotNull())
        .withColumn("threshold", threshold.cast("double"))
    )


def vendor_cohorts(summary: DataFrame) -> DataFrame:
    """Assign vendors with positive sales to cohorts, using vendor-level sales and margins."""
    vendors = profit_margins(summary).filter(F.col("total_sales_dollars") > 0)
    return sales_cohorts(vendors, members=["vendor_name"])


def margin_intervals(cohorts: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each cohort's unweighted mean margin and its confidence interval."""
    intervals = mean_confidence_interval(
        cohorts, "profit_margin", ["cohort"], confidence
    )
    return intervals.withColumnsRenamed(
        {"value_count": "member_count", "mean": "mean_margin", "std": "std_margin"}
    )


def margin_test(cohorts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compare the mean margins of the top and low cohorts with Welch's t-test."""
    return welch_t_test(cohorts, "profit_margin", "cohort", TOP, LOW, alpha)


def margin_distributions(cohorts: DataFrame) -> DataFrame:
    """Return each cohort's margin histogram and density curve as points for a single chart."""
    cohort_filters = {name: F.col("cohort") == name for name in (TOP, LOW)}
    margins = Series.of(cohorts, ["profit_margin"], cohort_filters, "cohort")
    histogram_points = histogram(margins).withColumns(
        {
            "point_number": F.col("bin_number"),
            "x": (F.col("bin_low") + F.col("bin_high")) / 2,
            "height": F.col("row_count").cast("double"),
        }
    )
    points = union_labelled(
        {"histogram": histogram_points, "density": density_curve(margins)}, "series"
    )
    return points.select("cohort", "series", "point_number", "x", "height")
