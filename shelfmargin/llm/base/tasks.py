"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfmargin
from shelfmargin.scratch import get_application_folder
from shelfmargin.sources.files import FileSystem

Batches = Iterator[pa.RecordBatch]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[list]], schema: str | StructType
) -> DataFrame:
    """Apply ``work`` to each partition. It must yield lists of columns in schema order."""
    _prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_values(func: Callable, return_type: str, *cols: Column | str) -> Column:
    """Apply ``func`` to the given columns row by row, as an Arrow-optimized Python UDF."""
    _prepare_session(SparkSession.active())
    return F.udf(func, return_type, useArrow=True)(*cols)


def slice_batches(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches into slices with about ``target_bytes`` in a string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
        for start, end in pairwise([*find_run_starts(slice_ids), len(sizes)]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = find_run_starts(keys)[-1]
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, treating the arrays as a composite key."""
    is_run_start = np.arange(len(keys[0])) == 0
    for values in keys:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size unless it is already set.

    Each batch is copied several times, off-heap and in Python, so Spark's 64 MB default costs
    hundreds of megabytes per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors so it does not need to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(shelfmargin.__file__).parent
    # A package imported from an archive was already distributed through --py-files.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs = FileSystem(spark)
    path = f"{get_application_folder(spark)}/sources-{uuid.uuid4().hex}.zip"
    fs.write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(fs.uri(path))
    _shipped_app_ids.add(sc.applicationId)
