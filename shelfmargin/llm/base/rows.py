"""Pass a caller's columns through an operator without column name collisions.

An operator wraps each input row in a struct, adds its own working columns alongside it, and
unwraps the struct at the end. A result column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(rows: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Select ``working_cols`` plus a ``row`` struct containing all input columns."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return rows.select(*aliased_cols, F.struct(rows["*"]).alias("row"))


def unwrap_rows(
    wrapped_df: DataFrame, /, *keep_cols: str, **result_cols: Column
) -> DataFrame:
    """Select the input columns in their original order, then ``keep_cols`` and ``result_cols``."""
    result_cols = {**{name: F.col(name) for name in keep_cols}, **result_cols}
    input_cols = {}
    for name in wrapped_df.schema["row"].dataType.names:
        input_cols[name.lower() if name.lower() in result_cols else name] = F.col(
            "row"
        )[name]
    return wrapped_df.select(
        [col.alias(name) for name, col in (input_cols | result_cols).items()]
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
