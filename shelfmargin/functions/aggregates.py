"""Exact or numerically stable alternatives to Spark's built-in aggregate functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import (
    UNITS_PER_DOLLAR,
    count_or_zero,
    money_or_zero,
    integer_divide,
)
from shelfmargin.schemas import MONEY_SUM


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_money(column: str) -> Column:
    """The exact sum of a ``decimal(15,4)`` column; the same as ``F.sum``, but faster.

    Spark sums wide decimals through objects on the heap, which dominates a scan of sale lines.
    Two 64-bit counters, for whole thousands and for the rest, stay in primitive arithmetic.
    """
    units = f"bigint(rint(double(`{column}`) * {UNITS_PER_DOLLAR}))"
    thousands = f"sum({units} div {1000 * UNITS_PER_DOLLAR}) * 1000BD"
    remainder = f"sum({units} % {1000 * UNITS_PER_DOLLAR}) * 0.0001BD"
    return F.expr(f"cast({thousands} + {remainder} AS {MONEY_SUM.simpleString()})")


def total_money(column: str) -> Column:
    """Sum a money column, keeping its name and coalescing null to 0."""
    return money_or_zero(sum_money(column)).alias(column)


def total_quantity(column: str) -> Column:
    """Sum an integer column, keeping its name and coalescing null to 0."""
    return count_or_zero(F.sum(column)).alias(column)


def mean(value: Column) -> Column:
    """Return the mean as a double, since ``F.avg`` would round decimals to eight places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def mean_of_longs(value: Column) -> Column:
    """Return the :func:`mean` of 64-bit integers, summed in three parts to avoid overflow."""
    base = 2**21
    parts = [
        value % base,
        integer_divide(value, base) % base,
        integer_divide(value, base**2),
    ]
    total = sum(
        F.sum(part).cast("decimal(20,0)") * base**power
        for power, part in enumerate(parts)
    )
    return F.try_divide(total.cast("double"), F.count(value))


def has_distinct_values(value: Column | str) -> Column:
    """Check for more than one distinct value. A floating-point variance cannot do this reliably."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Return the sample variance (n - 1 denominator), or exactly 0 for constant values."""
    return F.when((F.count(value) > 1) & ~has_distinct_values(value), 0.0).otherwise(
        F.var_samp(value)
    )
