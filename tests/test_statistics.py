import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from shelfmargin.operators import distributions
from shelfmargin.operators.density import density_curve
from shelfmargin.operators.inference import (
    correlation_matrix,
    mean_confidence_interval,
    welch_t_test,
)
from shelfmargin.operators.series import Series
from shelfmargin.operators.trimming import trim_outliers_iteratively
from shelfmargin.queries import business, business_sql, profile, summary_sql
from shelfmargin.session import create_small_df
from tests.support import assert_same_rows, get_data_folder, connect_duckdb


def make_series(spark, values, data_type="decimal(15,4)"):
    convert = Decimal if data_type.startswith("decimal") else lambda value: value
    return Series.of(
        create_small_df(
            spark, [(convert(value),) for value in values], f"x {data_type}"
        ),
        ["x"],
    )


def test_values_on_bin_edges_fall_in_upper_bin(spark):
    bins_df = distributions.histogram(
        make_series(spark, [f"{tenth / 10:.1f}" for tenth in range(1, 32)])
    )
    assert [row.row_count for row in bins_df.orderBy("bin_number").collect()] == [
        1
    ] * 29 + [2]


def test_constant_series_has_histogram_but_no_density_curve(spark):
    series = make_series(spark, ["0.1"] * 3)
    non_empty_bins_df = distributions.histogram(series).where("row_count > 0")
    assert_same_rows(non_empty_bins_df.collect(), [("x", 16, 0.1, 0.1 + 1 / 30, 3)])
    assert density_curve(series).isEmpty()
    assert distributions.describe(series).first().std == 0


def test_histogram_and_density_of_doubles_match_numpy(spark):
    values = np.append(np.random.default_rng(4).lognormal(0, 2, 3000), 1e5)
    series = make_series(spark, [*values.tolist(), math.inf, math.nan, None], "double")
    bins = distributions.histogram(series).orderBy("bin_number").collect()
    assert [row.row_count for row in bins] == np.histogram(values, 30)[0].tolist()

    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_sums = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).sum(axis=1)
    heights = kernel_sums * np.ptp(values) / 30 / (bandwidth * math.sqrt(math.tau))
    curve = density_curve(series).orderBy("point_number").collect()
    assert [row.height for row in curve] == pytest.approx(
        np.where(heights < 1e-9, 0, heights), rel=1e-10, abs=0
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    series = make_series(
        spark, ["-0.2001", "-0.2", "0.1", "0.1", "0.2", "0.3", "0.3", "0.6", "0.6001"]
    )
    assert_same_rows(
        distributions.box_stats(series).collect(),
        [("x", 0.1, 0.2, 0.3, -0.2, 0.6, 1, 1)],
    )
    assert_same_rows(
        distributions.find_outliers(series).collect(),
        [("x", -0.2001, "low", -0.2), ("x", 0.6001, "high", 0.6)],
    )


def brute_force_outlier_trim(name, values):
    values, iterations = sorted(map(Fraction, values)), []

    def quantile(probability):
        rank = probability * (len(values) - 1)
        lower = values[math.floor(rank)]
        upper = values[math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    while not iterations or iterations[-1][-1]:
        q1 = quantile(Fraction(1, 4))
        q3 = quantile(Fraction(3, 4))
        lower_fence, upper_fence = q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3 / 2
        inliers = [value for value in values if lower_fence <= value <= upper_fence]
        stats = map(float, (sum(values) / len(values), lower_fence, upper_fence))
        iterations.append(
            (name, len(iterations) + 1, len(values), *stats, len(values) - len(inliers))
        )
        values = inliers
    return iterations


@pytest.mark.parametrize("kind", ["long", "double"])
def test_iterative_trim_removes_outliers_from_both_tails(spark, kind):
    values = [sign * 2**power for power in range(12) for sign in (1, -1, 1)] + [3] * 10
    result = trim_outliers_iteratively(make_series(spark, values, kind)).collect()
    assert len(result) > 3
    assert_same_rows(result, brute_force_outlier_trim("x", values))


def test_iterative_trim_of_summary_matches_brute_force(spark):
    folder = get_data_folder("sf0.001")
    summary = connect_duckdb(folder).sql(summary_sql.PUBLISHED_SUMMARY)
    expected = [
        row
        for name in ("gross_profit", "profit_margin", "total_sales_quantity")
        for row in brute_force_outlier_trim(
            name, [value for (value,) in summary.select(name).fetchall()]
        )
    ]
    assert_same_rows(profile.iterative_outlier_trim(spark, folder).collect(), expected)


def test_correlations_skip_missing_values_pairwise(spark):
    rng = random.Random(5)
    rows = [
        (1e9 + x, rng.choice([None, x + rng.random() * 40]), 0.1, -2.0 * x)
        for x in range(60)
    ]
    columns = ["shifted", "patchy", "constant", "opposite"]
    df = create_small_df(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(5)
    expected = pd.DataFrame(rows, columns=columns).corr()
    for row in correlation_matrix(df, columns).collect():
        if "constant" in (row.column_x, row.column_y):
            assert row.correlation is None
        else:
            assert -1 <= row.correlation <= 1
            assert row.correlation == pytest.approx(
                expected[row.column_x][row.column_y]
            )


def reference_two_sided_p_value(t, dof):
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    x = np.linspace(0, abs(t), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * np.trapezoid(scale * (1 + x * x / dof) ** (-(dof + 1) / 2), x)


def assert_matches_welch_test(result, top, low):
    a, b = top.var() / len(top), low.var() / len(low)
    t = (top.mean() - low.mean()) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(top) - 1) + b * b / (len(low) - 1))
    p = reference_two_sided_p_value(t, dof)
    assert result[:-1] == pytest.approx(
        (len(top), len(low), top.mean(), low.mean(), t, dof, p), abs=1e-9
    )
    assert result.significant == (p < 0.05)


def test_cohort_confidence_intervals_and_t_test_match_reference(spark):
    folder = get_data_folder("sf0.001")
    margins = (
        connect_duckdb(folder)
        .sql(business_sql.SALES_COHORTS)
        .df()
        .groupby("cohort")
        .profit_margin
    )
    top, low = (margins.get_group(name).astype(float) for name in ("top", "low"))
    assert_matches_welch_test(
        business.cohort_margin_test(spark, folder).first(), top, low
    )
    for row, sample in zip(
        sorted(business.cohort_margin_intervals(spark, folder).collect()),
        (low, top),
        strict=True,
    ):
        half_width = row.t_critical * sample.sem()
        assert reference_two_sided_p_value(
            row.t_critical, len(sample) - 1
        ) == pytest.approx(0.05)
        assert row[1:4] == pytest.approx((len(sample), sample.mean(), sample.std()))
        assert row[5:] == pytest.approx(
            (sample.mean() - half_width, sample.mean() + half_width)
        )


def test_vendor_quartile_margin_t_test_matches_reference(spark):
    folder = get_data_folder("sf0.001")
    vendors = (
        connect_duckdb(folder)
        .sql(business_sql.VENDOR_PROFIT_MARGINS)
        .df()
        .query("total_sales_dollars > 0")
    )
    sales = vendors.total_sales_dollars.astype(float)
    margins = vendors.profit_margin
    result = business.vendor_quartile_margin_test(spark, folder).first()
    assert_matches_welch_test(
        result,
        margins[sales >= sales.quantile(0.75)],
        margins[sales <= sales.quantile(0.25)],
    )


def run_welch_test(spark, sample_a, sample_b):
    rows = [("a", x) for x in sample_a] + [("b", x) for x in sample_b]
    df = create_small_df(spark, rows, "g string, x double").repartition(3)
    return welch_t_test(df, "x", "g", "a", "b").first()


@pytest.mark.parametrize(
    ("first", "second"), [([], []), ([1.0], [1.0, 2.0]), ([0.1] * 7, [0.7] * 9)]
)
def test_t_test_returns_nulls_for_undersized_or_constant_groups(spark, first, second):
    assert run_welch_test(spark, first, second)[4:] == (None,) * 4


def test_swapping_groups_negates_t_statistic(spark):
    sample_a = [1.0, 1.0, 1.0]
    sample_b = [1000.0, 1000.1, 1000.2] * 9
    original = run_welch_test(spark, sample_a, sample_b)
    swapped = run_welch_test(spark, sample_b, sample_a)
    assert original.t_statistic == pytest.approx(-swapped.t_statistic)
    assert (
        (original.p_value, original.significant)
        == (swapped.p_value, swapped.significant)
        == (0, True)
    )


def test_single_value_has_no_confidence_interval(spark):
    result = mean_confidence_interval(
        create_small_df(spark, [(2.0,), (None,)], "x double"), "x"
    ).first()
    assert result == (1, 2.0, None, None, None, None)


def assert_within_rank_error(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approximate_quantiles_are_within_rank_error(spark):
    folder = get_data_folder("sf0.1")
    sales = (
        connect_duckdb(folder)
        .sql("SELECT COLUMNS('sales_[qpd][uro]|tax')::DOUBLE FROM retail_sales")
        .df()
    )
    result = profile.approx_sales_quantiles(spark, folder).collect()
    assert len(result) == 20
    for row in result:
        values = sales[row.column_name].dropna()
        assert row.value_count == len(values) and (values == row.estimate).any()
        assert_within_rank_error(values, row.estimate, row.percent / 100)


def test_approximate_promotion_flags_are_consistent_with_thresholds(spark):
    folder = get_data_folder("sf0.1")
    flags = business.approx_promotion_flags(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in flags],
        connect_duckdb(folder).sql(business_sql.BRAND_PERFORMANCE).fetchall(),
    )
    ((sales_threshold, margin_threshold),) = {row[3:5] for row in flags}
    sales, margins = np.array([row[1:3] for row in flags], dtype=float).T
    assert_within_rank_error(sales, sales_threshold, 0.15)
    assert_within_rank_error(margins, margin_threshold, 0.85)
    expected = (sales <= sales_threshold) & (margins >= margin_threshold)
    assert [row.promotion_flag != "Normal" for row in flags] == expected.tolist()


def test_approximate_distinct_counts(spark, sample_or_odd):
    connection = connect_duckdb(sample_or_odd)
    result = profile.approx_distinct_counts(spark, sample_or_odd).collect()
    assert len(result) == 29
    for table, column, value_count, estimate in result:
        exact_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((non_null_count, distinct_count),) = connection.sql(exact_sql).fetchall()
        assert value_count == non_null_count
        assert (
            abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)
            and 0 < estimate <= non_null_count
        )


def test_approximate_frequent_values(spark, sample_or_odd):
    result = profile.approx_frequent_values(spark, sample_or_odd).collect()
    for table, column in [
        ("retail_sales", "vendor_name"),
        ("purchases", "vendor_name"),
        ("purchases", "description"),
    ]:
        values = (
            connect_duckdb(sample_or_odd)
            .sql(f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL")
            .fetchall()
        )
        counts, total = Counter(value for (value,) in values), len(values)
        reported = {row.text_value: row for row in result if row[:2] == (table, column)}
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.004 * total and row.value_count == total
            assert abs(row.count_estimate - counts[value]) <= 0.001 * total
