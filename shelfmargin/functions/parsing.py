"""Strict string parsers that return null for invalid input.

Spark's built-in casts are too lenient for validation: they accept padding, ``NaN``, ``1d`` or a
bare year as a date, and they round excess decimal places.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

from shelfmargin.functions.numbers import finite_or_null
from shelfmargin.functions.text import strip


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Whitespace is only allowed for ``StringType``."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z"), text.try_cast(data_type)
    )


def parse_measurement(text: Column) -> Column:
    """Parse a finite number, such as a bottle volume, ignoring surrounding whitespace."""
    return finite_or_null(parse(strip(text), DoubleType()))


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return r"[+-]?[0-9]++"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return rf"[+-]?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
        case DoubleType():
            return r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
        case BooleanType():
            return "(?i)true|false"
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    raise TypeError(f"Text cannot be read as {data_type.simpleString()}")
