"""Cleaning transformations applied to columns by data type."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shelfmargin.functions import text
from shelfmargin.functions.parsing import parse_measurement

STRING_FILL_VALUE = "0"


def get_numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def get_string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return rows.dropna(subset=list(columns))


def fill_missing(rows: DataFrame) -> DataFrame:
    """Fill missing values with 0 in numeric columns and ``"0"`` in string columns."""
    return rows.fillna(0).fillna(STRING_FILL_VALUE)


def trim_strings(rows: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace in all string columns."""
    return _transform_string_columns(rows, text.strip)


def collapse_whitespace(rows: DataFrame) -> DataFrame:
    """Trim all string columns and collapse each internal run of whitespace to a single space."""
    return _transform_string_columns(rows, text.collapse)


def cast_numeric(rows: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Cast a string column to double.

    Unparseable values become null. In strict mode, the job fails and reports the value instead.
    """
    raw = F.col(column)
    parsed = parse_measurement(raw)
    if strict:
        message = F.concat(F.lit(f"{column} is not a number: '"), raw, F.lit("'"))
        parsed = F.when(
            raw.isNotNull() & parsed.isNull(), F.raise_error(message)
        ).otherwise(parsed)
    return rows.withColumn(column, parsed)


def _transform_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {name: transform(F.col(name)) for name in get_string_columns(rows)}
    )
