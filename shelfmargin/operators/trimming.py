"""Iterative removal of IQR (box plot) outliers until none are left.

The remaining values of a series always form a contiguous range in sort order, so the distinct
values are sorted and ranked only once. Each iteration then reads only the parts of that table
that hold the quartiles and the two tails, and collects a few numbers per series.
"""

import math
from decimal import Context, Decimal, localcontext
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmargin.operators.distributions import IQR_MULTIPLIER
from shelfmargin.operators.ranking import with_running_totals
from shelfmargin.operators.series import Series
from shelfmargin.scratch import materialize
from shelfmargin.session import create_small_df

_REPORT_SCHEMA = (
    "series int, round_number int, value_count bigint, mean double, "
    "lower_fence double, upper_fence double, removed_count bigint"
)
_DECIMAL_CONTEXT = Context(prec=80)

Number = Decimal | float
Fences = tuple[Number, Number]


class _Stretch(NamedTuple):
    """An inclusive range of ranks from ``first`` to ``last``, with the sum of its values."""

    first: int
    last: int
    total: Number

    @property
    def size(self) -> int:
        return self.last - self.first + 1

    def quartile_ranks(self) -> list[Decimal]:
        return [
            self.first + Decimal(quartile * (self.size - 1)) / 4 for quartile in (1, 3)
        ]

    def without(self, tail: "_Stretch") -> "_Stretch":
        if tail.first == self.first:
            return _Stretch(tail.last + 1, self.last, self.total - tail.total)
        return _Stretch(self.first, tail.first - 1, self.total - tail.total)


def trim_outliers_iteratively(series: Series) -> DataFrame:
    """Return one row per series and iteration, ending with the iteration that removes nothing."""
    counts_df = series.values.groupBy("series", "value").count()
    counts_df = counts_df.withColumn("value", series.exact(F.col("value")))
    ranked_df = with_running_totals(
        counts_df, ["series", "value"], {"last": F.col("count")}
    )
    ranked_df = materialize(
        ranked_df.withColumn("first", F.col("last") - F.col("count") + 1)
    )

    report_rows, iteration = [], 0
    active_ranges = _collect_range_stats(ranked_df, F.col("series"))
    with localcontext(_DECIMAL_CONTEXT):
        while active_ranges:
            iteration += 1
            fences = _compute_fences(ranked_df, active_ranges)
            trimmed_ranges = _trim_to_fences(ranked_df, active_ranges, fences)
            for series_id, rank_range in active_ranges.items():
                scaled_stats = (rank_range.total / rank_range.size, *fences[series_id])
                stats = [float(stat / series.units[series_id]) for stat in scaled_stats]
                removed_count = rank_range.size - trimmed_ranges[series_id].size
                report_rows.append(
                    (series_id, iteration, rank_range.size, *stats, removed_count)
                )
            active_ranges = {
                series_id: trimmed
                for series_id, trimmed in trimmed_ranges.items()
                if trimmed != active_ranges[series_id]
            }

    report_df = create_small_df(ranked_df.sparkSession, report_rows, _REPORT_SCHEMA)
    return series.named(report_df, *report_df.columns[1:])


def _collect_range_stats(ranked_df: DataFrame, group_key: Column) -> dict:
    total = F.sum(F.col("value") * F.col("count"))
    stats_df = ranked_df.groupBy(group_key).agg(F.min("first"), F.max("last"), total)
    return {group: _Stretch(*stats) for group, *stats in stats_df.collect()}


def _compute_fences(
    ranked_df: DataFrame, active_ranges: dict[int, _Stretch]
) -> dict[int, Fences]:
    ranks = [
        rank
        for rank_range in active_ranges.values()
        for rank in rank_range.quartile_ranks()
    ]
    predicates = [
        f"`first` <= {math.ceil(rank)} AND `last` >= {math.floor(rank)}"
        for rank in ranks
    ]
    quartile_rows = ranked_df.filter(" OR ".join(predicates)).collect()
    value_type = type(quartile_rows[0]["value"])

    fences = {}
    for series_id, rank_range in active_ranges.items():
        q1, q3 = (
            _interpolate(quartile_rows, rank) for rank in rank_range.quartile_ranks()
        )
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        fences[series_id] = (
            value_type(q1 - fence_offset),
            value_type(q3 + fence_offset),
        )
    return fences


def _interpolate(rows: list[Row], rank: Decimal) -> Decimal:
    lower, upper = (
        next(
            Decimal(row["value"])
            for row in rows
            if row["first"] <= int_rank <= row["last"]
        )
        for int_rank in (math.floor(rank), math.ceil(rank))
    )
    return lower + (upper - lower) * (rank % 1)


def _trim_to_fences(
    ranked_df: DataFrame, active_ranges: dict[int, _Stretch], fences: dict[int, Fences]
) -> dict[int, _Stretch]:
    """Return each series' rank range with the values outside its fences removed."""
    below_fence, above_fence = [], []
    for series_id, (lower, upper) in fences.items():
        in_range = F.col("first").between(
            active_ranges[series_id].first, active_ranges[series_id].last
        )
        below_fence.append(in_range & (F.col("value") < lower))
        above_fence.append(in_range & (F.col("value") > upper))
    outliers_df = ranked_df.filter(reduce(or_, below_fence + above_fence))

    trimmed_ranges = dict(active_ranges)
    for (series_id, _), tail in _collect_range_stats(
        outliers_df, F.struct("series", reduce(or_, below_fence))
    ).items():
        trimmed_ranges[series_id] = trimmed_ranges[series_id].without(tail)
    return trimmed_ranges
