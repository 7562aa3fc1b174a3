"""Helpers for combining DataFrames with unions, joins and aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, adding a first column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def full_outer_join(totals: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames already grouped by the join keys, reusing their shuffles."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), totals)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block predicate pushdown on expensive columns.

    Spark pushes a filter below a projection by inlining the projection's expressions into it. This
    evaluates them repeatedly and can grow a stage's generated code beyond what the JVM compiles.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by summing all non-key columns, preserving their data types."""
    measures = [field for field in totals.schema if field.name not in keys]
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
    return totals.groupBy(*keys).agg(*sum_exprs)
