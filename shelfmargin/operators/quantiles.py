"""Exact quantiles by histogram-based selection, for groups of any size.

Spark's exact ``percentile`` gathers all of a group's distinct values in one task. Here the
values are counted into histogram cells, which allows partial aggregation before the shuffle. The
few cells that contain a target rank are then split until each holds one distinct value. This
usually takes two scans, plus one for each factor of several thousand in a cell's size.

Each cell has a value count (``_rows``), bounds (``_min`` and ``_max``), the number of smaller
values in its group (``_before``) and the size of that group (``_total``).
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import finite_column_or_null
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.scratch import materialize_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_CELLS_PER_LOG_UNIT = 128
_BROADCAST_CELLS = 200_000
_CELL_CONTAINS_RANK = "_rank - _before BETWEEN 0 AND _rows - 1"


class DuplicateBucketEdgesError(ValueError):
    """Raised when too many values are equal to form the requested number of buckets."""


def exact_quantiles(
    rows: DataFrame,
    column: str,
    probabilities: Mapping[str, float | Fraction],
    by: Sequence[str] = (),
    weight: str | None = None,
    fan_out: int = 65_536,
) -> DataFrame:
    """Compute exact quantiles, interpolated linearly at the zero-based rank ``p * (n - 1)``.

    The result has one row per group, with ``value_count`` and one struct column per named
    probability. The struct holds the quantile as a double (``value``), the adjacent data values
    (``lower`` and ``upper``) and the interpolation ``fraction``. A data value is at most the
    quantile if and only if it is at most ``lower``, so thresholds can be applied without rounding.

    Rows with a null group key or without a finite value are skipped. ``weight`` names a column of
    frequency weights. ``fan_out`` is the number of sub-cells a cell is split into per scan.
    """
    by = list(by)
    exact_probs = {
        name: Fraction(p).limit_denominator(10**9) for name, p in probabilities.items()
    }
    if not all(0 <= prob <= 1 for prob in exact_probs.values()):
        raise ValueError("Probabilities must lie between 0 and 1")
    ranks_sql = _target_ranks_sql(exact_probs.values())

    values_df = _assign_log_cells(rows, column, by, weight)
    cells = _build_initial_cells(values_df, by)
    max_unresolved_size = math.inf
    while max_unresolved_size > fan_out:
        cells, metrics = materialize_with_metrics(
            cells.filter(f"exists({ranks_sql}, _rank -> {_CELL_CONTAINS_RANK})"),
            cells=F.count("*"),
            largest=F.max(F.when(F.col("_min") < F.col("_max"), F.col("_rows"))),
        )
        max_unresolved_size = metrics["largest"] or 0
        if max_unresolved_size:
            cells = _split_cells(
                values_df, cells, by, fan_out, metrics["cells"] <= _BROADCAST_CELLS
            )

    rank_values_df = (
        cells.selectExpr("*", f"posexplode({ranks_sql}) AS (_index, _rank)")
        .filter(_CELL_CONTAINS_RANK)
        .groupBy(by)
        .agg(
            F.coalesce(F.max("_total"), F.lit(0)).alias("value_count"),
            F.map_from_entries(F.collect_list(F.struct("_index", "_min"))).alias(
                "_found"
            ),
        )
    )
    quantile_cols = [
        _interpolate(index, prob).alias(name)
        for index, (name, prob) in enumerate(exact_probs.items())
    ]
    return rank_values_df.select(*by, "value_count", *quantile_cols)


def quantile_buckets(rows: DataFrame, column: str, num_buckets: int) -> Column:
    """Return each value's 1-based equal-frequency bucket number, with inclusive upper edges.

    Unlike ``ntile`` this keeps equal values together, so the buckets may differ in size.
    """
    probabilities = {
        f"edge_{index}": Fraction(index, num_buckets)
        for index in range(num_buckets + 1)
    }
    value_count, *edges = exact_quantiles(rows, column, probabilities).first()
    if value_count and any(
        left["lower"] == right["upper"] for left, right in pairwise(edges)
    ):
        edge_values = [edge["value"] for edge in edges]
        raise DuplicateBucketEdgesError(
            f"Cannot split {column} into {num_buckets} buckets: edges {edge_values} repeat"
        )
    return sum(
        ((F.col(column) > edge["lower"]).cast("int") for edge in edges[1:-1]), F.lit(1)
    )


def _target_ranks_sql(probabilities: Iterable[Fraction]) -> str:
    """Build SQL for an array with the floor and ceiling of each rank ``p * (n - 1)``.

    Uses integer arithmetic, with separate quotient and remainder terms to avoid overflow.
    """
    structs_sql = ", ".join(
        f"named_struct('top', {prob.numerator}, 'bottom', {prob.denominator}, 'up', {rounding_offset})"
        for prob in probabilities
        for rounding_offset in (0, prob.denominator - 1)
    )
    quotient_term = "(_total - 1) div p.bottom * p.top"
    remainder_term = "((_total - 1) % p.bottom * p.top + p.up) div p.bottom"
    return f"transform(array({structs_sql}), p -> {quotient_term} + {remainder_term})"


def _assign_log_cells(
    rows: DataFrame, column: str, by: list[str], weight: str | None
) -> DataFrame:
    """Assign each value to a log-scale cell. The range of doubles bounds the number of cells."""
    value = finite_column_or_null(rows, column)
    weight_col = F.col(weight) if weight else F.lit(1)
    cell_id = F.expr(
        f"int(signum(_value) * log1p(abs(double(_value))) * {_CELLS_PER_LOG_UNIT})"
    )
    values_df = rows.select(*by, value.alias("_value"), weight_col.alias("_weight"))
    return values_df.dropna(subset=[*by, "_value"]).withColumn("_cell", cell_id)


def _cell_aggregates() -> list[Column]:
    return [
        F.sum("_weight").alias("_rows"),
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
    ]


def _build_initial_cells(values_df: DataFrame, by: list[str]) -> DataFrame:
    running_window = Window.partitionBy(*by).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_cols = {
        "_before": F.sum("_rows").over(running_window) - F.col("_rows"),
        "_total": F.sum("_rows").over(group_window),
    }
    return (
        values_df.groupBy(*by, "_cell").agg(*_cell_aggregates()).withColumns(count_cols)
    )


def _split_cells(
    values_df: DataFrame, cells: DataFrame, by: list[str], fan_out: int, broadcast: bool
) -> DataFrame:
    """Split small cells into their distinct values and large ones into equal-width sub-cells."""
    join_keys = [*by, "_cell"]
    if broadcast:
        joined_df = values_df.join(F.broadcast(cells), join_keys)
    else:
        joined_df = hot_key_join(values_df, Lookup(cells, join_keys, "inner"))
    is_small = f"_rows <= {fan_out} OR _min = _max"
    subcell_id = f"floor(double(_value - _min) / double(_max - _min) * {fan_out})"
    subcells_df = (
        joined_df.filter("_value BETWEEN _min AND _max")
        .groupBy(
            *join_keys,
            "_before",
            "_total",
            F.expr(f"if({is_small}, _value, NULL) AS _single"),
            F.expr(f"if({is_small}, NULL, {subcell_id}) AS _part"),
        )
        .agg(*_cell_aggregates())
        .drop("_single", "_part")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*by, "_before").orderBy("_min")
    )
    return subcells_df.withColumn(
        "_before", F.col("_before") + running_count - F.col("_rows")
    )


def _interpolate(index: int, probability: Fraction) -> Column:
    lower = f"_found[{2 * index}]"
    upper = f"_found[{2 * index + 1}]"
    numerator = probability.numerator
    denominator = probability.denominator
    fraction = f"(value_count - 1) % {denominator} * {numerator} % {denominator} / {denominator}"
    value = f"double({lower}) + (double({upper}) - double({lower})) * ({fraction})"
    return F.expr(
        f"({value} AS value, {lower} AS lower, {upper} AS upper, {fraction} AS fraction)"
    )
