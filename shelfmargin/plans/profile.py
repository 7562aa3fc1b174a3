"""Statistical profile of the published summary, with and without unprofitable rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.measures import is_profitable
from shelfmargin.operators import distributions
from shelfmargin.operators.cleaning import get_numeric_columns, get_string_columns
from shelfmargin.operators.density import density_curve
from shelfmargin.operators.inference import correlation_matrix
from shelfmargin.operators.quality import value_counts
from shelfmargin.operators.ranking import top_k_per_group
from shelfmargin.operators.series import Series
from shelfmargin.operators.trimming import trim_outliers_iteratively
from shelfmargin.plans.publication import filter_profitable_rows
from shelfmargin.schemas import SUMMARY_KEY

KEY_MEASURES = ["gross_profit", "profit_margin", "total_sales_quantity"]


def describe_summary(summary: DataFrame) -> DataFrame:
    """Compute descriptive statistics for every numeric column, including the two ID columns."""
    return distributions.describe(Series.of(summary, get_numeric_columns(summary)))


def histograms(summary: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram per numeric column, for all rows and for the profitable rows."""
    return distributions.histogram(_build_population_series(summary), bins)


def density_curves(
    summary: DataFrame, num_points: int = 200, bins: int = 30
) -> DataFrame:
    """Compute a density curve for each of the :func:`histograms`, on the same scale."""
    return density_curve(_build_population_series(summary), num_points, bins)


def box_stats(summary: DataFrame) -> DataFrame:
    """Compute box plot statistics for every numeric column, over all rows."""
    return distributions.box_stats(Series.of(summary, get_numeric_columns(summary)))


def outliers(summary: DataFrame) -> DataFrame:
    """Return every value outside the box plot whiskers, with its vendor and brand."""
    return distributions.find_outliers(
        Series.of(summary, get_numeric_columns(summary), keep=SUMMARY_KEY)
    )


def outlier_trimming(summary: DataFrame) -> DataFrame:
    """Report how iterative outlier removal affects profit, margin and sales quantity."""
    return trim_outliers_iteratively(Series.of(summary, KEY_MEASURES))


def top_text_values(summary: DataFrame, k: int = 15) -> DataFrame:
    """Return the most frequent vendor names and descriptions among the profitable rows."""
    counts = value_counts(filter_profitable_rows(summary), get_string_columns(summary))
    return top_k_per_group(
        counts, ["column_name"], [F.desc("row_count"), "text_value"], k
    )


def correlations(summary: DataFrame) -> DataFrame:
    """Compute the correlation matrix of all numeric columns over the profitable rows."""
    return correlation_matrix(
        filter_profitable_rows(summary), get_numeric_columns(summary)
    )


def _build_population_series(summary: DataFrame) -> Series:
    population_filters = {"all": F.lit(True), "profitable": is_profitable()}
    return Series.of(
        summary, get_numeric_columns(summary), population_filters, "population"
    )
