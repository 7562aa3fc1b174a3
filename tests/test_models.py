from datetime import date
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmargin.operators.clustering import k_means
from shelfmargin.operators.regression import fit_least_absolute_deviations
from shelfmargin.plans.forecast import forecast_sales
from shelfmargin.plans.slow_movers import score_slow_movers
from shelfmargin.queries import models
from shelfmargin.queries.business_sql import BRAND_PERFORMANCE
from shelfmargin.queries.summary import build_publishable_summary
from shelfmargin.scratch import materialize
from shelfmargin.session import create_small_df
from shelfmargin.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_folder,
    connect_duckdb,
    write_sources,
)


def brute_force_min_loss(features, target):
    """Return the minimum L1 loss by exhaustive search.

    At least one optimal fit passes through as many points as it has independent coefficients,
    so it is enough to try every subset of that size.
    """
    subsets = map(
        list, combinations(range(len(target)), np.linalg.matrix_rank(features))
    )
    fits = (np.linalg.lstsq(features[subset], target[subset])[0] for subset in subsets)
    return min(np.abs(target - features @ coefficients).sum() for coefficients in fits)


@pytest.mark.parametrize(
    "shape", ["outliers", "collinear", "exact", "repeats", "single", "huge"]
)
def test_lad_loss_is_within_one_percent_of_optimum(spark, shape):
    rng = np.random.default_rng(6)
    size = 1 if shape == "single" else 24
    quantity = rng.integers(1, 400, size).astype(float)
    dollars = quantity * (10 if shape == "collinear" else rng.uniform(5, 30, size))
    freight = 2 + 0.03 * quantity + 0.004 * dollars
    if shape != "exact":
        freight *= rng.uniform(0.8, 1.2, size) * rng.choice([1, 1, 1, 1, 40], size)
    points = np.column_stack([np.ones(size), quantity, dollars, freight])
    if shape == "repeats":
        points[:8] = points[0]
    if shape == "huge":
        points[0, 2] = 9e10

    df = create_small_df(
        spark, points[:, 1:].tolist(), "quantity double, dollars double, freight double"
    )
    coefficients = fit_least_absolute_deviations(df, ["quantity", "dollars"], "freight")
    features, target = points[:, :3], points[:, 3]
    assert (
        np.abs(target - features @ coefficients).sum()
        <= 1.01 * brute_force_min_loss(features, target) + 0.01
    )


def test_lad_fit_is_robust_to_extreme_outlier(spark):
    noise = np.random.default_rng(9).normal(0, 0.05, 300)
    rows = [(float(x), 2 + 0.5 * x + error) for x, error in enumerate(noise)] + [
        (150.0, 1e11)
    ]
    coefficients = fit_least_absolute_deviations(
        create_small_df(spark, rows, "x double, y double"), ["x"], "y"
    )
    assert coefficients == pytest.approx([2, 0.5], rel=0.02)


def test_freight_model_flags_charges_far_above_prediction(spark, sample_or_odd):
    invoices = models.freight_cost_model(spark, sample_or_odd).collect()
    valid_invoices_sql = """SELECT vendor_number, po_number, quantity, dollars, freight FROM vendor_invoice
        WHERE quantity > 0 AND dollars > 0 AND freight > 0"""
    assert_same_rows(
        [row[:5] for row in invoices],
        connect_duckdb(sample_or_odd).sql(valid_invoices_sql).fetchall(),
    )
    for row in invoices:
        expected = (
            row.base_charge
            + row.per_bottle * row.quantity
            + row.per_dollar * float(row.dollars)
        )
        assert row.expected_freight == pytest.approx(expected)
        assert row.suspicious == (row.freight > 3 * row.expected_freight)
    assert 0 < sum(row.suspicious for row in invoices) < 0.1 * len(invoices)


def test_forecast_outperforms_mean_baseline(spark):
    folder = get_data_folder("sf0.01")
    rows = models.vendor_sales_forecast(spark, folder).collect()
    expected = connect_duckdb(folder).sql("""
        WITH s AS (SELECT vendor_no, date_trunc('month', sales_date)::DATE AS m,
                coalesce(sales_dollars, 0) AS d, sales_date < '2025-10-01' AS trains
            FROM retail_sales WHERE vendor_no IS NOT NULL AND sales_date IS NOT NULL)
        SELECT vendor_no, ahead, coalesce(sum(d) FILTER (m = ahead), 0),
            sum(d) FILTER (trains) / (SELECT count(DISTINCT m) FROM s WHERE trains)
        FROM (SELECT *, unnest(['2025-10-01', '2025-11-01', '2025-12-01']::DATE[]) AS ahead FROM s)
        GROUP BY 1, 2 HAVING bool_or(trains)
        """)
    assert_same_rows([row[:4] for row in rows], expected.fetchall())
    actual, baseline, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert np.abs(forecast - actual).sum() <= 0.8 * np.abs(baseline - actual).sum()


def test_forecast_is_independent_of_future_rows_and_row_order(spark, sample_or_odd):
    sales_df = read_table(spark, sample_or_odd, "retail_sales")
    start = models.FORECAST_START

    def collect_forecasts(df):
        return sorted(forecast_sales(df, start).drop("actual_dollars").collect())

    forecasts = collect_forecasts(sales_df)
    assert forecasts == collect_forecasts(
        sales_df.where(F.col("sales_date") < start).repartition(5)
    )
    assert all(0 <= row.forecast_dollars < np.inf for row in forecasts)


def test_forecast_with_less_than_one_year_of_history(spark, tmp_path):
    sales = [
        {"vendor_no": 1, "sales_date": date(2025, 9, 3), "sales_dollars": 30},
        {"vendor_no": 2, "sales_date": date(2025, 9, 4), "sales_dollars": -5},
        {"vendor_no": 3, "sales_date": date(2025, 10, 1), "sales_dollars": 9},
    ]
    forecast_df = models.vendor_sales_forecast(
        spark, write_sources(tmp_path, retail_sales=sales)
    )
    assert_same_rows(
        forecast_df.select("vendor_no", "forecast_dollars").collect(),
        [(1, 30.0), (2, 0.0)] * 3,
    )


def test_slow_mover_classifier_meets_auc_threshold_on_held_out_rows(spark):
    scores = models.slow_mover_classifier(spark, get_data_folder("sf0.1")).toPandas()
    assert scores.slow_probability.between(0, 1).all()
    assert (scores.held_out == (scores.brand % 5 == 0)).all()
    held_out = scores[scores.held_out]
    n_positive = held_out.is_slow.sum()
    n_negative = (~held_out.is_slow).sum()
    u_statistic = (
        held_out.slow_probability.rank()[held_out.is_slow].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) > 0.64


def test_held_out_sales_do_not_leak_into_scores(spark):
    summary_df = materialize(
        build_publishable_summary(spark, get_data_folder("sf0.001"))
    )
    is_held_out = F.col("brand") % 5 == 0

    def collect_scores(sales_quantity):
        scored_df = score_slow_movers(
            summary_df.withColumn("total_sales_quantity", sales_quantity), is_held_out
        )
        return scored_df.drop("is_slow").collect()

    sales_quantity = F.col("total_sales_quantity")
    assert_same_rows(
        collect_scores(sales_quantity),
        collect_scores(F.when(is_held_out, 0).otherwise(sales_quantity)),
    )
    assert {
        row.slow_probability
        for row in collect_scores(F.when(is_held_out, sales_quantity).otherwise(0))
    } == {1}
    assert {row.slow_probability for row in collect_scores(F.lit(10**9))} == {0}
    untrained_df = score_slow_movers(summary_df, held_out=F.lit(True))
    assert {row.slow_probability for row in untrained_df.collect()} == {0.5}


def test_brand_segments_are_compact_and_converged(spark, sample_or_odd):
    brands = models.brand_segments(spark, sample_or_odd).toPandas().sort_values("brand")
    raw = connect_duckdb(sample_or_odd).sql(
        f"SELECT ln(total_sales_dollars), mean_margin FROM ({BRAND_PERFORMANCE}) "
        "WHERE total_sales_dollars > 0 ORDER BY brand"
    )
    raw = np.array(raw.fetchall())
    points = brands[["sales_score", "margin_score"]].to_numpy()
    assert points == pytest.approx((raw - raw.mean(axis=0)) / raw.std(axis=0))

    centroids = brands.groupby("segment")[["sales_score", "margin_score"]].mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4]
        and centroids.sales_score.is_monotonic_increasing
    )
    assigned_centroids = brands[["centre_sales", "centre_margin"]].to_numpy()
    assert assigned_centroids == pytest.approx(centroids.loc[brands.segment].to_numpy())
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == brands.segment).mean() >= 0.99
    assert ((points - assigned_centroids) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(
    ("xs", "groups"),
    [
        ([0.1] * 3, 1),
        ([-1.0, 1.0, 1.0], 2),
        ([0.0, 0.001, 0.002, 0.003, 0.003], 4),
        ([0.0, 0.01, 0.02, 0.03, 9.0], 4),
    ],
)
def test_k_means_maximises_non_empty_clusters_for_few_or_dense_points(
    spark, xs, groups
):
    assignments = k_means(
        create_small_df(spark, [(x, 0.0) for x in xs], "x double, y double"),
        "x",
        "y",
        4,
    ).collect()
    assert {row.cluster for row in assignments} == set(range(1, groups + 1))
    assert all(
        a.cluster <= b.cluster
        for a, b in product(assignments, assignments)
        if a.x <= b.x
    )


@pytest.mark.parametrize(
    "report",
    [
        models.freight_cost_model,
        models.vendor_sales_forecast,
        models.slow_mover_classifier,
        models.brand_segments,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, tmp_path, report):
    assert report(spark, write_sources(tmp_path)).collect() == []
