"""Materialize intermediate results so they survive executor loss, and clean up shuffle files.

By default, Spark keeps shuffle files until garbage collection happens to run on the driver. A job
that shuffles a corpus more than once would need disk space for every copy at the same time.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from shelfmargin.scratch import materialize, materialize_with_metrics, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint directory and return the materialized DataFrame."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def store_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also compute aggregate metrics during the write."""
    with freeing_shuffles(rows.sparkSession):
        return materialize_with_metrics(rows, **metrics)


def store_result(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``steps``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, steps())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
