import random

import pytest

from shelfmargin.operators.quality import count_duplicates
from shelfmargin.operators.skew import build_hot_key_filter
from shelfmargin.session import create_small_df
from tests.support import get_physical_plan

SCHEMA = "vendor long, brand long, name string, loaded_at long"


def brute_force_duplicate_counts(rows):
    distinct_rows = len(set(rows))
    distinct_payloads = len({row[:-1] for row in rows})
    return (
        len(rows),
        distinct_rows,
        len(rows) - distinct_rows,
        distinct_rows - distinct_payloads,
    )


def generate_edge_case_rows(count):
    rng = random.Random(1)
    column_values = (
        [None, 1, 2],
        [None, 1, 2],
        [None, "", "a", "A", "a "],
        [None, 1, 2, 3],
    )
    return [tuple(map(rng.choice, column_values)) for _ in range(count)]


def test_plan_has_single_shuffle(spark):
    counts_df = count_duplicates(
        create_small_df(spark, generate_edge_case_rows(200), SCHEMA), "loaded_at"
    )
    assert get_physical_plan(counts_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("count", [0, 200])
def test_comparison_is_null_safe_and_sensitive_to_case_and_whitespace(spark, count):
    rows = generate_edge_case_rows(count)
    df = create_small_df(spark, rows, SCHEMA)
    assert count_duplicates(df, "loaded_at").first() == brute_force_duplicate_counts(
        rows
    )
    assert count_duplicates(df).first() == (*brute_force_duplicate_counts(rows)[:3], 0)


def test_table_with_only_load_timestamp_column(spark):
    rows = [(1,), (1,), (2,), (None,)]
    df = create_small_df(spark, rows, "loaded_at long")
    assert count_duplicates(df, "loaded_at").first() == brute_force_duplicate_counts(
        rows
    )


def test_hot_keys_are_excluded_from_sort_but_fully_counted(spark):
    exact_duplicates = [(1, 1, "a", 1)] * 6_000
    reloaded_rows = [(None, None, None, loaded_at) for loaded_at in range(6_000)]
    rows = (
        exact_duplicates
        + reloaded_rows
        + generate_edge_case_rows(200)
        + [(3, brand, "b", 1) for brand in range(18_000)]
    )
    df = create_small_df(spark, rows, SCHEMA)
    payload_columns = df.columns[:-1]
    group_counts_df = (
        df.filter(~build_hot_key_filter(df, payload_columns))
        .groupBy(payload_columns)
        .count()
    )
    max_group_size, total_rows = group_counts_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_group_size < 20 and total_rows > 17_000
    assert count_duplicates(df, "loaded_at").first() == brute_force_duplicate_counts(
        rows
    )
