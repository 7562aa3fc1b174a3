"""Top-k lists, ranks and running totals that never sort a whole table in one task.

An unpartitioned window would move all rows to a single task. Instead, the rows are
range-partitioned on the sort order and each range is processed independently. The totals of the
preceding ranges are then added from an offsets table with one row per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmargin.scratch import materialize_with_metrics


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1 in ``place``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add running sums over a sort order that has no ties. Summing 1 gives the row number."""
    ranged_df, range_count = _assign_range_ids(df, order_by)
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_totals = F.struct(
        [F.sum(name).over(preceding_window).alias(name) for name in totals]
    )
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select("_range", preceding_totals.alias("_ahead"))
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    zero = F.lit(0)
    running_totals = {
        name: F.coalesce(f"_ahead.{name}", zero)
        + F.coalesce(F.sum(value).over(running_window), zero)
        for name, value in totals.items()
    }
    return (
        _partition_by_range(ranged_df, range_count, offsets_df)
        .withColumns(running_totals)
        .drop("_range", "_ahead")
    )


def with_rank(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a 1-based descending rank. Nulls come last, and ties share a rank and leave gaps.

    Tied rows may span several ranges, so a frequent value does not cause partition skew.
    Each range is an output partition, so the result is in rank order without another shuffle.
    """
    descending = F.col(column).desc_nulls_last()
    ranged_df, range_count = _assign_range_ids(
        df, [descending, F.xxhash64(*df.columns)]
    )
    range_stats_df = (
        ranged_df.groupBy("_range", F.col(column).alias("value"))
        .count()
        .groupBy("_range")
        .agg(
            F.sum("count").alias("rows"),
            F.min(F.struct("value", "count")).alias("last"),
        )
    )
    # For each range: the number of preceding rows, their last value, and how many tie on it.
    range_window = Window.orderBy("_range")
    tie_count = F.sum("last.count").over(
        Window.partitionBy("last.value").orderBy("_range")
    )
    offsets_df = range_stats_df.withColumn("ties", tie_count).select(
        "_range",
        (F.sum("rows").over(range_window) - F.col("rows")).alias("_ahead"),
        F.lag("last.value").over(range_window).alias("_value_ahead"),
        F.lag("ties", default=0).over(range_window).alias("_ties_ahead"),
    )
    continues_tie = F.col(column).eqNullSafe(F.col("_value_ahead"))
    preceding_ties = F.when(continues_tie, F.col("_ties_ahead")).otherwise(0)
    rank = (
        F.col("_ahead")
        - preceding_ties
        + F.rank().over(Window.partitionBy("_range").orderBy(descending))
    )
    ranked_df = _partition_by_range(ranged_df, range_count, offsets_df).withColumn(
        output_column, rank
    )
    return ranked_df.sortWithinPartitions("_range", descending).select(
        *df.columns, output_column
    )


def _assign_range_ids(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add range partition IDs. Boundaries are sampled, so materialize to keep the IDs stable."""
    ranged_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df, metrics = materialize_with_metrics(ranged_df, last=F.max("_range"))
    return materialized_df, (metrics["last"] or 0) + 1


def _partition_by_range(
    ranged_df: DataFrame, range_count: int, offsets_df: DataFrame
) -> DataFrame:
    """Repartition to one partition per range and broadcast join each range's offsets."""
    return ranged_df.repartitionById(range_count, "_range").join(
        F.broadcast(offsets_df), "_range"
    )
