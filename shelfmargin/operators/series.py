"""Unpivot a table's columns and subsets to long format, so their statistics share each scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from shelfmargin.functions.aggregates import alias_columns
from shelfmargin.functions.numbers import finite_column_or_null
from shelfmargin.operators.quantiles import QUARTILES, exact_quantiles
from shelfmargin.session import create_small_df

# A double preserves up to this many significant decimal digits.
_DOUBLE_DIGITS = 15


@dataclass(frozen=True)
class Series:
    """A fixed set of numeric series: ``values`` holds each ``value`` with its ``series`` ID.

    The number of series depends on the caller's arguments, not on the data, so a table with one
    row per series can always be broadcast. Nulls, NaN and infinities are excluded.

    Values stay exact unless a column is a float. If all columns allow it, values are stored as
    scaled 64-bit integers, which Spark processes much faster than wide decimals. ``units`` holds
    the scale factor of each series, for example 100 for two decimal places.
    """

    values: DataFrame
    labels: Mapping[str, list[str]]
    units: list[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        subsets: Mapping[str, Column] | None = None,
        subset_label: str = "subset",
        keep: Sequence[str] = (),
    ) -> "Series":
        """Build one series per column, or per subset and column if ``subsets`` is given.

        ``subsets`` maps names to filter conditions, which may overlap. Most operators scan the
        data more than once, so ``df`` should be materialized.
        """
        numeric_cols, scale_factors = _cast_to_common_type(df, columns)
        labels = {"column_name": list(columns)}
        df = df.withColumn("_numbers", F.array(numeric_cols))
        series_offset = F.lit(0)
        if subsets is not None:
            labels = {
                subset_label: [subset for subset, _ in product(subsets, columns)],
                "column_name": [column for _, column in product(subsets, columns)],
            }
            subset_flags = F.posexplode(F.array(*subsets.values())).alias(
                "_subset", "_belongs"
            )
            df = df.select("*", subset_flags).filter("_belongs")
            series_offset = F.col("_subset") * len(columns)
            scale_factors = scale_factors * len(subsets)

        exploded_values = F.posexplode_outer("_numbers").alias("_column", "value")
        values_df = df.select(exploded_values, series_offset.alias("_first"), *keep)
        value = finite_column_or_null(values_df, "value").alias("value")
        values_df = values_df.select(F.expr("_first + _column AS series"), value, *keep)
        return cls(values_df.dropna(subset="value"), labels, scale_factors)

    @property
    def is_whole(self) -> bool:
        """Whether the values are stored as scaled 64-bit integers."""
        return isinstance(self.values.schema["value"].dataType, IntegralType)

    @property
    def is_exact(self) -> bool:
        """Whether values can be compared with bin edges and outlier fences without rounding."""
        return self.is_whole or isinstance(
            self.values.schema["value"].dataType, DecimalType
        )

    @cached_property
    def quartiles(self) -> DataFrame:
        """The exact quartiles of each non-empty series, computed once and cached."""
        return _collect_to_local_df(
            exact_quantiles(self.values, "value", QUARTILES, by=["series"])
        )

    @cached_property
    def spreads(self) -> DataFrame:
        """The cached count, minimum, maximum and standard deviation of each non-empty series."""
        agg_funcs = {
            "count": F.count,
            "least": F.min,
            "greatest": F.max,
            "deviation": F.stddev_samp,
        }
        return _collect_to_local_df(
            self.summarize(**{name: func("value") for name, func in agg_funcs.items()})
        )

    def exact(self, value: Column) -> Column:
        """Widen integer values to decimal so that sums and differences cannot overflow."""
        return value.cast("decimal(20,0)") if self.is_whole else value

    def amount(self, value: Column) -> Column:
        """Convert a value of the row's series to a double on its source column's scale."""
        return value.cast("double") / F.lit(self.units)[F.col("series")]

    def numbers(self) -> DataFrame:
        """Return one row per series ID, including empty series."""
        series_count = len(self.labels["column_name"])
        return self.values.sparkSession.range(0, series_count, 1, 1).selectExpr(
            "int(id) AS series"
        )

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Return one row of aggregates per non-empty series."""
        return self.values.groupBy("series").agg(*alias_columns(aggregates))

    def alongside(self, per_series_df: DataFrame) -> DataFrame:
        """Broadcast join a table with one row per series to the values."""
        return self.values.join(F.broadcast(per_series_df), "series")

    def named(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select the labels of each row's series, followed by ``columns``."""
        label_cols = {
            label: F.lit(names)[F.col("series")] for label, names in self.labels.items()
        }
        return df.select(*alias_columns(label_cols), *columns)


def _cast_to_common_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[Column], list[int]]:
    """Cast the columns to a common type and return them with their scale factors."""
    scales = {name: _get_decimal_scale(df.schema[name].dataType) for name in columns}
    if None in scales.values():
        exprs = [
            f"cast(`{n}` AS decimal(19,0))" if scales[n] == 0 else f"`{n}`"
            for n in columns
        ]
        return list(map(F.expr, exprs)), [1] * len(columns)
    exprs = [
        f"rint(double(`{n}`) * 1e{scales[n]})" if scales[n] else f"`{n}`"
        for n in columns
    ]
    return [F.expr(f"bigint({expr})") for expr in exprs], [
        10 ** scales[n] for n in columns
    ]


def _get_decimal_scale(data_type: DataType) -> int | None:
    if isinstance(data_type, DecimalType) and data_type.precision <= _DOUBLE_DIGITS:
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else None


def _collect_to_local_df(per_series_df: DataFrame) -> DataFrame:
    return create_small_df(
        per_series_df.sparkSession, per_series_df.collect(), per_series_df.schema
    )
