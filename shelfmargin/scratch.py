"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that wrote it, cuts the lineage of iterative jobs and
tells the planner its true size. Each application works in a new subfolder of its own, which is
removed when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmargin.session import is_local
from shelfmargin.sources.files import FileSystem, escape_glob

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, not yet created path that is accessible to all executors."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, for jobs that write output elsewhere."""
    with FileSystem(spark).temporary_subfolder(get_application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once by writing it to Parquet and reading it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_columns))
    return materialized_df, observation.get


def get_application_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, which lasts until the application exits."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            parent = checkpoint_dir or f"file://{tempfile.gettempdir()}"
            _application_folders[key] = FileSystem(spark).subfolder_until_exit(parent)
        return _application_folders[key]
