import math
import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings as hypothesis_settings, strategies
from pyspark.sql import functions as F

from shelfmargin.operators import quantiles
from shelfmargin.operators.quantiles import (
    DuplicateBucketEdgesError,
    exact_quantiles,
    quantile_buckets,
)
from shelfmargin.operators.ranking import (
    top_k,
    top_k_per_group,
    with_rank,
    with_running_totals,
)
from shelfmargin.session import create_small_df
from tests.support import NO_COALESCE_SETTINGS, get_physical_plan, settings

QUANTILES = {
    "least": 0,
    "p15": 0.15,
    "third": 1 / 3,
    "median": 0.5,
    "p85": 0.85,
    "most": 1,
}


def get_quantile_values(row):
    return [row[name]["value"] for name in QUANTILES]


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.floats(-1e12, 1e12) | strategies.sampled_from([0.0, 1.0]), min_size=1
    )
)
def test_quantiles_match_numpy(spark, values):
    df = create_small_df(spark, [(value,) for value in values], "x double")
    result = exact_quantiles(df, "x", QUANTILES).first()
    assert get_quantile_values(result) == pytest.approx(
        np.quantile(values, list(QUANTILES.values())), rel=1e-9, abs=1e-3
    )


def test_dense_bins_are_split_until_quantiles_are_exact(spark):
    values = [2**62 + index**2 for index in range(400)] + [2**62 + 900] * 200
    df = create_small_df(spark, [(value,) for value in values], "x long")
    result = exact_quantiles(df, "x", QUANTILES, fan_out=8).first()
    sorted_values = sorted(values)
    for name, probability in QUANTILES.items():
        rank = probability * (len(values) - 1)
        assert (result[name]["lower"], result[name]["upper"]) == (
            sorted_values[math.floor(rank)],
            sorted_values[math.ceil(rank)],
        )


@pytest.mark.parametrize("broadcast_cells", [0, 1000])
def test_weighted_group_quantiles_with_and_without_broadcast(
    spark, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(quantiles, "_BROADCAST_CELLS", broadcast_cells)
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            Decimal(rng.randint(9900, 9990)) / 100,
            rng.randint(1, 5),
        )
        for _ in range(300)
    ]
    rows += [(4, Decimal(7), 1), (None, Decimal(1), 1), (5, None, 1)]
    df = create_small_df(spark, rows, "g int, x decimal(15,4), n long")
    result = {
        row.g: row for row in exact_quantiles(df, "x", QUANTILES, ["g"], "n").collect()
    }
    assert sorted(result) == [1, 2, 3, 4]
    for group, row in result.items():
        expanded_values = [float(x) for g, x, n in rows if g == group for _ in range(n)]
        assert row.value_count == len(expanded_values)
        assert get_quantile_values(row) == pytest.approx(
            np.quantile(expanded_values, list(QUANTILES.values())), rel=1e-12
        )


def test_quantiles_ignore_null_and_non_finite_values(spark):
    df = create_small_df(
        spark,
        [(x,) for x in [1.0, 2.0, 4.0, 10.0, math.nan, -math.inf, None]],
        "x double",
    )
    assert get_quantile_values(
        exact_quantiles(df, "x", QUANTILES).first()
    ) == pytest.approx([1, 1.45, 2, 3, 7.3, 10])
    assert (
        get_quantile_values(
            exact_quantiles(df.where("x IS NULL"), "x", QUANTILES).first()
        )
        == [None] * 6
    )


@pytest.mark.parametrize(
    ("values", "buckets"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 1, 2, 2, 3, 3]),
        ([1, 9], [1, 3]),
        ([1, 2, 2, 2, 3, 4], [1, 1, 1, 1, 3, 3]),
    ],
)
def test_buckets_keep_equal_values_together(spark, values, buckets):
    df = create_small_df(spark, [(value,) for value in values], "x long")
    result = df.select(quantile_buckets(df, "x", 3)).collect()
    assert [bucket for (bucket,) in result] == buckets


@pytest.mark.parametrize("values", [[1, 1, 1, 1, 2, 3], [5]])
def test_duplicate_bucket_edges_raise_error(spark, values):
    with pytest.raises(DuplicateBucketEdgesError, match="repeat"):
        quantile_buckets(
            create_small_df(spark, [(value,) for value in values], "x long"), "x", 3
        )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [(key, rng.choice([None, -3, 5, 5, 11])) for key in range(500)]
    with settings(spark, NO_COALESCE_SETTINGS):
        df = create_small_df(spark, rows, "key long, x long")
        result = with_running_totals(
            df, [F.desc("key")], {"place": F.lit(1), "total": F.col("x")}
        ).collect()
    expected_totals = accumulate(x or 0 for _, x in reversed(rows))
    assert sorted((row.place, row.key, row.total) for row in result) == [
        (position, 500 - position, total)
        for position, total in enumerate(expected_totals, start=1)
    ]


def test_ties_across_range_partitions_get_same_rank(spark):
    values = [7] * 300 + [None] * 200 + list(range(50)) * 2
    with settings(spark, NO_COALESCE_SETTINGS):
        df = create_small_df(spark, enumerate(values), "key long, x long")
        actual = [row.place for row in sorted(with_rank(df, "x", "place").collect())]
    expected = pd.Series(values, dtype=float).rank(
        method="min", ascending=False, na_option="bottom"
    )
    assert actual == expected.tolist()


def test_top_k_avoids_global_sort(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 2)
    overall_df = top_k(df, [F.desc("g"), "id"], 2)
    per_group_df = top_k_per_group(df, ["g"], [F.desc("id")], 1)
    assert overall_df.collect() == [(1, 1, 1), (3, 1, 2)]
    assert sorted(per_group_df.collect()) == [(998, 0, 1), (999, 1, 1)]
    assert "TakeOrderedAndProject" in get_physical_plan(overall_df)
    assert "1, Partial" in get_physical_plan(per_group_df)
