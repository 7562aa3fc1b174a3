"""Data quality metrics: missing values, duplicates and primary key violations."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfmargin.functions.numbers import count_or_zero
from shelfmargin.operators.skew import build_hot_key_filter
from shelfmargin.schemas import MONEY_SUM, MONEY_WIDE, quote_identifier

_TYPE_FAMILIES = (
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def profile_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type family and null count, in a single scan."""
    counts_df = df.agg(
        F.count("*"), *[F.count(_nan_to_null(field)) for field in df.schema]
    )
    return build_profile_from_counts(df.schema, counts_df)


def build_profile_from_counts(schema: StructType, counts_df: DataFrame) -> DataFrame:
    """Build the :func:`profile_schema` output from precomputed counts.

    ``counts_df`` has one row: the total row count followed by each column's non-null count.
    """
    counts_df = counts_df.toDF(
        *[f"count_{position}" for position in range(len(schema) + 1)]
    )
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(_get_type_family(field.dataType)).alias("type_family"),
            F.lit(isinstance(field.dataType, NumericType)).alias("is_numeric"),
            count_or_zero("count_0").cast("long").alias("table_rows"),
            count_or_zero(f"count_{position}").cast("long").alias("non_null_rows"),
        )
        for position, field in enumerate(schema, start=1)
    ]
    profile_df = counts_df.select(F.inline(F.array(column_profiles)))
    return profile_df.withColumn(
        "null_rows", F.col("table_rows") - F.col("non_null_rows")
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's count and sum, summing strings by length and dates as epoch days."""
    numeric_converters = {StringType: F.length, DateType: F.unix_date}
    column_totals = []
    for field in df.schema:
        value = _nan_to_null(field)
        numeric_value = numeric_converters.get(type(field.dataType), F.positive)(
            value
        ).cast(MONEY_SUM)
        column_totals.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("table_rows"),
                F.count(value).alias("non_null_rows"),
                count_or_zero(F.sum(numeric_value))
                .cast(MONEY_WIDE)
                .alias("control_total"),
            )
        )
    return df.agg(F.array(column_totals).alias("columns")).select(F.inline("columns"))


def count_missing_per_row(df: DataFrame) -> Column:
    """Return an expression that counts the null or NaN values in each row."""
    null_flags = F.array([_nan_to_null(field).isNull() for field in df.schema])
    return F.size(F.array_remove(null_flags, False))


def count_duplicates(df: DataFrame, load_time: str | None = None) -> DataFrame:
    """Return one row counting exact duplicates and rows resent with a different load time.

    Most rows are unique, so grouping both with and without the load time would shuffle the table
    twice. That is done only for hot keys (heavily repeated content), which would overload the task
    that sorts them.
    """
    if load_time in df.columns:
        content_columns = [name for name in df.columns if name != load_time]
        is_hot = build_hot_key_filter(df, content_columns)
        non_hot_counts_df = _count_duplicates_by_sorting(
            df.filter(~is_hot), content_columns, load_time
        )
        counts_df = non_hot_counts_df.unionByName(
            _count_duplicates_by_grouping(df.filter(is_hot), content_columns)
        )
    else:
        counts_df = _count_distinct_rows(df).withColumns(
            {"_versions": F.lit(1), "_contents": F.lit(1)}
        )
    total_count = count_or_zero(F.sum("_rows"))
    distinct_count = count_or_zero(F.sum("_versions"))
    return counts_df.agg(
        total_count.alias("row_count"),
        distinct_count.alias("distinct_rows"),
        (total_count - distinct_count).alias("duplicate_rows"),
        (distinct_count - count_or_zero(F.sum("_contents"))).alias("resent_rows"),
    )


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row counts."""
    has_null = reduce(or_, [F.col(key).isNull() for key in keys])
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts_df.filter(has_null | (F.col("row_count") > 1))


def key_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the row count, distinct key count and maximum rows per key."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            count_or_zero(F.sum("count")).alias("row_count"),
            F.count("*").alias("key_count"),
            count_or_zero(F.max("count")).alias("largest_key_rows"),
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct non-null value in the given string columns."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "text_value")
    return (
        unpivoted_df.filter(F.col("text_value").isNotNull())
        .groupBy("column_name", "text_value")
        .agg(F.count("*").alias("row_count"))
    )


def _count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``_rows``."""
    return df.groupBy(df.columns).agg(F.count("*").alias("_rows"))


def _count_duplicates_by_sorting(
    df: DataFrame, content_columns: list[str], load_time: str
) -> DataFrame:
    """Compute partial counts per row, using a window ordered by load time.

    ``_versions`` flags the first row per content and load time, and ``_contents`` flags the first
    row per content.
    """
    window = Window.partitionBy(content_columns).orderBy(load_time)
    row_number = F.row_number().over(window)
    return df.select(
        F.lit(1).alias("_rows"),
        (row_number == F.rank().over(window)).cast("int").alias("_versions"),
        (row_number == 1).cast("int").alias("_contents"),
    )


def _count_duplicates_by_grouping(
    df: DataFrame, content_columns: list[str]
) -> DataFrame:
    """Compute partial counts per distinct content. Both aggregations use a map-side combine."""
    grouped = _count_distinct_rows(df).groupBy(content_columns)
    counts_df = grouped.agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_versions")
    )
    return counts_df.select(
        "_rows", "_versions", F.least("_versions", F.lit(1)).alias("_contents")
    )


def _nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    column = F.col(quote_identifier(field.name))
    is_floating_point = isinstance(field.dataType, (FloatType, DoubleType))
    return F.when(~F.isnan(column), column) if is_floating_point else column


def _get_type_family(data_type: DataType) -> str:
    families = (
        family
        for type_class, family in _TYPE_FAMILIES
        if isinstance(data_type, type_class)
    )
    return next(families, data_type.typeName())
