"""Utilities for spans: half-open ranges to remove from a document."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into sorted ``spans`` per key."""
    window = Window.partitionBy(*key).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("start") > previous_max_end, F.lit(True)).cast(
        "int"
    )
    return (
        ranges.distinct()
        .withColumn("opens", is_span_start)
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*key, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def split_around_spans(
    data: bytes, starts: Iterable[int], ends: Iterable[int]
) -> list[bytes]:
    """Return the slices of ``data`` before, between and after the given sorted spans."""
    return [data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])]
