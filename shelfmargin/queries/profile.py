"""Exact and approximate statistical profiles of the summary and the raw line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.operators import sketches
from shelfmargin.operators.cleaning import get_numeric_columns
from shelfmargin.operators.combining import union_labelled
from shelfmargin.operators.quantiles import exact_quantiles
from shelfmargin.plans import profile
from shelfmargin.queries.summary import build_publishable_summary
from shelfmargin.scratch import materialize
from shelfmargin.sources.tables import Sources, read_table


def summary_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per numeric summary column."""
    return profile.describe_summary(_materialize_numeric_summary(spark, data_dir))


def summary_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the numeric columns, for all rows and for profitable rows."""
    return profile.histograms(_materialize_numeric_summary(spark, data_dir))


def summary_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate for each summary histogram."""
    return profile.density_curves(_materialize_numeric_summary(spark, data_dir))


def summary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric summary column."""
    return profile.box_stats(_materialize_numeric_summary(spark, data_dir))


def summary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers, such as premium prices and large losses, with their vendor and brand."""
    return profile.outliers(_materialize_numeric_summary(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim profit, margin and sales quantity outliers until none remain, reporting each pass."""
    return profile.outlier_trimming(build_publishable_summary(spark, data_dir))


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent vendor names and descriptions among the profitable rows."""
    return profile.top_text_values(build_publishable_summary(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns over the profitable rows."""
    return profile.correlations(build_publishable_summary(spark, data_dir))


def vendor_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 15th, 25th, 75th and 85th percentiles of each vendor's sale amounts."""
    percentiles = {"p15": 0.15, "p25": 0.25, "p75": 0.75, "p85": 0.85}
    sales_df = read_table(spark, data_dir, "retail_sales")
    amount_counts_df = materialize(
        sales_df.groupBy("vendor_no", "sales_dollars").count()
    )
    quantiles_df = exact_quantiles(
        amount_counts_df, "sales_dollars", percentiles, by=["vendor_no"], weight="count"
    )
    return quantiles_df.withColumns(
        {name: F.col(f"{name}.value") for name in percentiles}
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of sales quantity, price, dollars and excise tax."""
    measure_cols = ["sales_quantity", "sales_price", "sales_dollars", "excise_tax"]
    sales_df = read_table(spark, data_dir, "retail_sales")
    return sketches.approximate_quantiles(
        sales_df, measure_cols, percents=[15, 25, 50, 75, 85]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each source column."""
    counts_by_table = {
        table: sketches.approximate_distinct_counts(df.drop("loaded_at"))
        for table, df in Sources.from_folder(spark, data_dir).by_name().items()
    }
    return union_labelled(counts_by_table, "table_name")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor names and descriptions that occur in at least 0.5% of the raw line items."""
    text_cols_by_table = {
        "retail_sales": ["vendor_name"],
        "purchases": ["vendor_name", "description"],
    }
    frequent_values_by_table = {
        table: sketches.frequent_values(read_table(spark, data_dir, table), columns)
        for table, columns in text_cols_by_table.items()
    }
    return union_labelled(frequent_values_by_table, "table_name")


def _materialize_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary_df = build_publishable_summary(spark, data_dir)
    return materialize(summary_df.select(get_numeric_columns(summary_df)))
