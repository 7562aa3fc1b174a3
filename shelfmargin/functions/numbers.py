"""Exact money arithmetic, safe division and compact amount formatting."""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from shelfmargin.schemas import MONEY_SUM

OnZero = Literal["zero", "null", "infinity"]

UNITS_PER_DOLLAR = 10_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def finite_column_or_null(df: DataFrame, name: str) -> Column:
    """Apply :func:`finite_or_null` to a floating-point column; return other types unchanged."""
    is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return finite_or_null(F.col(name)) if is_float else F.col(name)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact integer division on integers or decimals, truncating toward zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def explode_sequence(count: Column | int) -> Column:
    """Generate one row for each integer from 1 to ``count``."""
    return F.explode(F.sequence(F.lit(1), F.lit(count)))


def money_or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to 0 and cast to ``MONEY_SUM``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def count_or_zero(count: Column | str) -> Column:
    """Coalesce a null count or quantity total to 0."""
    return F.coalesce(count, F.lit(0))


def ratio(numerator: Column, denominator: Column, on_zero: OnZero = "zero") -> Column:
    """Divide two amounts or counts and return a double.

    Both operands are scaled to whole ten-thousandths, so equivalent fractions produce identical
    doubles and tie correctly. Depending on ``on_zero``, division by zero returns 0, null, or
    infinity with the numerator's sign (NaN for 0/0).
    """
    match on_zero:
        case "zero":
            fallback = F.lit(0.0)
        case "null":
            fallback = F.lit(None)
        case "infinity":
            fallback = numerator.cast("double") * math.inf
        case _:
            raise ValueError(f"Unknown rule for a zero divisor: {on_zero}")
    # Adding zero normalizes -0.0 to 0.0.
    quotient = _to_scaled_units(numerator) / _to_scaled_units(denominator) + 0.0
    return F.when(denominator == 0, fallback).otherwise(quotient)


def percent(part: Column, total: Column, on_zero: OnZero = "zero") -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(part * 100, total, on_zero)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return an exact percentage rounded half-even to two decimals, or null if ``total`` is 0.

    Rounding is based on the remainder because decimal division would cause double rounding.
    """
    scaled = F.abs(part) * 10_000
    divisor = F.abs(total)
    hundredths = integer_divide(scaled, divisor)
    twice_remainder = scaled % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (hundredths % 2 == 1)
    )
    sign = F.when((part < 0) == (total < 0), 1).otherwise(-1)
    rounded = sign * (hundredths + round_up.cast("long")) * F.expr("0.01BD")
    return F.when(total != 0, rounded.cast(DecimalType(12, 2)))


def flush_to_zero(value: Column, below: float = 1e-9) -> Column:
    """Replace values of magnitude less than ``below`` with 0 to suppress rounding error."""
    return F.when(F.abs(value) < below, 0.0).otherwise(value)


def format_compact_amount(amount: Column) -> Column:
    """Format an amount as ``" 1.23 M"``, ``" 4.50 K"`` or ``"-2500.00"``, rounding half-even."""

    def format_scaled(power: int) -> Column:
        return (
            (F.bround(amount, 2 - power) / 10**power)
            .cast(DecimalType(38, 2))
            .cast("string")
        )

    return (
        F.when(amount >= 10**6, F.concat(F.lit(" "), format_scaled(6), F.lit(" M")))
        .when(amount >= 10**3, F.concat(F.lit(" "), format_scaled(3), F.lit(" K")))
        .otherwise(format_scaled(0))
    )


def _to_scaled_units(amount: Column) -> Column:
    """Scale an amount to whole ten-thousandths, which a double holds exactly up to 15 digits."""
    return F.rint(amount.cast("double") * UNITS_PER_DOLLAR)
