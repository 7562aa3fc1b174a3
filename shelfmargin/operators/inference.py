"""Correlations, confidence intervals and Welch's t-test, each computed in a single aggregation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions import student_t
from shelfmargin.functions.aggregates import mean, sample_variance, has_distinct_values
from shelfmargin.functions.numbers import clamp, finite_column_or_null, flush_to_zero
from shelfmargin.session import create_small_df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over pairwise-complete rows.

    The result is null where either column is constant. Only the upper triangle of the matrix is
    computed; the lower triangle mirrors it.
    """
    num_columns = len(columns)
    column_pairs = [
        (columns[i], columns[j], min(i, j) * num_columns + max(i, j))
        for i, j in product(range(num_columns), repeat=2)
    ]
    x_index = (F.col("cell") / num_columns).cast("int")
    y_index = F.col("cell") % num_columns
    values = F.array(
        [finite_column_or_null(df, name).cast("double") for name in columns]
    )
    points_df = (
        df.select(values.alias("numbers"))
        .withColumn(
            "cell", F.explode(F.lit(sorted({cell for *_, cell in column_pairs})))
        )
        .select(
            "cell",
            F.get("numbers", x_index).alias("x"),
            F.get("numbers", y_index).alias("y"),
        )
        .dropna()
    )

    raw_correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    correlation = F.when(x_index == y_index, 1.0).otherwise(
        flush_to_zero(clamp(raw_correlation, -1, 1))
    )
    correlations_df = points_df.groupBy("cell").agg(
        F.count("*").alias("pair_count"),
        F.when(has_distinct_values("x") & has_distinct_values("y"), correlation).alias(
            "correlation"
        ),
    )
    pairs_df = create_small_df(
        df.sparkSession, column_pairs, "column_x string, column_y string, cell int"
    )
    return (
        pairs_df.join(F.broadcast(correlations_df), "cell", "left")
        .drop("cell")
        .fillna({"pair_count": 0})
    )


def mean_confidence_interval(
    df: DataFrame, column: str, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute a column's mean and its t confidence interval (null for fewer than two values)."""
    value = F.col(column)
    margin_of_error = F.col("t_critical") * F.try_divide("std", F.sqrt("value_count"))
    return (
        df.dropna(subset=column)
        .groupBy(*by)
        .agg(
            F.count(value).alias("value_count"),
            mean(value).alias("mean"),
            F.sqrt(sample_variance(value)).alias("std"),
        )
        .withColumn(
            "t_critical", student_t.critical_value(confidence, F.col("value_count") - 1)
        )
        .withColumns(
            {
                "lower_bound": F.col("mean") - margin_of_error,
                "upper_bound": F.col("mean") + margin_of_error,
            }
        )
    )


def welch_t_test(
    df: DataFrame,
    column: str,
    group_column: str,
    group_a: str,
    group_b: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Run a two-sided Welch's t-test comparing two group means, without assuming equal variances.

    Returns one row. The four test result columns are null if either group has fewer than two values
    or if both are constant. The count and mean columns are prefixed with the group names.
    """
    sample_a, sample_b = (
        F.when(F.col(group_column) == name, F.col(column))
        for name in (group_a, group_b)
    )
    # Squared standard errors of the two means.
    se2_a, se2_b = (
        F.try_divide(sample_variance(sample), F.count(sample))
        for sample in (sample_a, sample_b)
    )
    dof = (se2_a + se2_b) ** 2 / (
        se2_a**2 / (F.count(sample_a) - 1) + se2_b**2 / (F.count(sample_b) - 1)
    )
    result_df = df.dropna(subset=column).agg(
        F.count(sample_a).alias(f"{group_a}_count"),
        F.count(sample_b).alias(f"{group_b}_count"),
        mean(sample_a).alias(f"{group_a}_mean"),
        mean(sample_b).alias(f"{group_b}_mean"),
        F.when(
            se2_a + se2_b > 0, (mean(sample_a) - mean(sample_b)) / F.sqrt(se2_a + se2_b)
        ).alias("t_statistic"),
        F.when(se2_a + se2_b > 0, dof).alias("degrees_of_freedom"),
    )
    p_value = student_t.two_sided_p(F.col("t_statistic"), F.col("degrees_of_freedom"))
    result_df = result_df.withColumn("p_value", flush_to_zero(p_value, below=1e-12))
    return result_df.withColumn("significant", F.col("p_value") < alpha)
