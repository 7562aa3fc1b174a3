"""Shuffle large numbers of small records, such as one per word of a corpus.

With one row per record, Spark's per-row overhead would far exceed the actual work. Instead, a task
packs its records for each bucket into a single row with one binary column per field. Data many
times larger than the corpus is shuffled in multiple passes, each of which deletes its shuffle files
when it finishes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession

from shelfmargin.llm.base.steps import store
from shelfmargin.llm.base.tasks import (
    Batches,
    align_batches_to_groups,
    map_batches,
    find_run_starts,
)
from shelfmargin.operators.combining import union_all
from shelfmargin.session import get_shuffle_partitions

Records = dict[str, np.ndarray]
Fields = Mapping[str, DTypeLike]

_BUCKET_BYTES = 2**24
_BUFFER_BYTES = 2**23
_LEAST_TURN_BYTES = 2**27


class ShufflePass(NamedTuple):
    """One of ``count`` passes, covering a range of routing hashes and about ``size`` bytes."""

    number: int
    count: int
    size: int

    def takes(self, route_hashes: np.ndarray) -> np.ndarray:
        return (route_hashes.view(np.uint64) >> 32) * self.count >> 32 == self.number


def run_in_passes(
    run_pass: Callable[[ShufflePass], DataFrame], size: int, room: int
) -> DataFrame:
    """Process ``size`` bytes in passes of about ``room`` bytes and union the stored results."""
    count = max(math.ceil(size / max(room, _LEAST_TURN_BYTES)), 1)
    return union_all(
        [store(run_pass(ShufflePass(i, count, size // count))) for i in range(count)]
    )


def get_bucket_count(spark: SparkSession, size: int) -> int:
    """Return the number of buckets :func:`shuffle_records` uses for ``size`` bytes."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(math.ceil(size / num_partitions / _BUCKET_BYTES), 1)


def shuffle_records(
    rows: DataFrame,
    make_records: Callable[[Batches], Iterable[Records]],
    fields: Fields,
    size: int,
) -> DataFrame:
    """Shuffle about ``size`` bytes of records by their ``route`` field, a 64-bit hash."""
    return repartition_by_bucket(pack(rows, make_records, fields, size))


def pack(
    rows: DataFrame,
    make_records: Callable[[Batches], Iterable[Records]],
    fields: Fields,
    size: int,
) -> DataFrame:
    """Pack records into binary rows by bucket, as input to the shuffle.

    DataFrames packed with the same ``size`` use the same buckets and can be shuffled together.
    """
    num_buckets = get_bucket_count(rows.sparkSession, size)

    def pack_partition(batches: Batches) -> Iterator[list]:
        for records in _buffer_records(make_records(batches)):
            bucket_ids = (
                records["route"] - records["route"] // num_buckets * num_buckets
            )
            bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
            order = np.argsort(bucket_ids, kind="stable")
            run_starts = find_run_starts(bucket_ids[order])
            offsets = np.append(run_starts, len(order))
            columns = (
                to_binary_array(records[name].take(order, 0), offsets)
                for name in fields
            )
            yield [bucket_ids[order[run_starts]].astype(np.int32), *columns]

    schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])
    return map_batches(rows, pack_partition, schema)


def repartition_by_bucket(packed_df: DataFrame) -> DataFrame:
    """Repartition and sort packed rows so that each bucket is contiguous in one partition."""
    num_partitions = get_shuffle_partitions(packed_df.sparkSession)
    return packed_df.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )


def read_shuffled_records(batches: Batches, fields: Fields) -> Iterator[Records]:
    """Unpack the output of :func:`shuffle_records`, yielding only complete buckets."""
    for batch in align_batches_to_groups(batches, "bucket"):
        yield {
            name: from_binary_array(batch[name], dtype)
            for name, dtype in fields.items()
        }


def take(records: Records, indices: np.ndarray) -> Records:
    """Return the records at the given indices."""
    return {name: values.take(indices, 0) for name, values in records.items()}


def find_group_representatives(hashes: np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to the index of one representative shared by all equal hashes.

    Hashes are inserted into a table indexed by their upper bits. Only those whose slot ends up
    holding a different hash need to be sorted.
    """
    bits = len(hashes).bit_length() + 1
    slots = (hashes.view(np.uint64) >> 64 - bits).view(np.int64)
    table = np.empty(2**bits, np.int32)
    table[slots] = np.arange(len(hashes), dtype=np.int32)
    representatives = table[slots].astype(np.int64)
    collided = np.flatnonzero(hashes[representatives] != hashes)
    collided = collided[np.argsort(hashes[collided])]
    starts = find_run_starts(hashes[collided])
    representatives[collided] = np.repeat(
        collided[starts], np.diff(starts, append=len(collided))
    )
    return representatives


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the values between each pair of consecutive offsets as one binary element."""
    byte_offsets = (
        offsets.astype(np.int64) * values.itemsize * math.prod(values.shape[1:])
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        "binary"
    )


def from_binary_array(column: pa.Array, kind: DTypeLike) -> np.ndarray:
    """Deserialize a :func:`to_binary_array` column into one array of dtype ``kind``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], kind)


def _buffer_records(record_batches: Iterable[Records]) -> Iterator[Records]:
    def concat_records(chunks: list[Records]) -> Records:
        return {
            name: np.concatenate([records[name] for records in chunks])
            for name in chunks[0]
        }

    buffer, buffered_bytes = [], 0
    for records in record_batches:
        buffer.append(records)
        buffered_bytes += sum(values.nbytes for values in records.values())
        if buffered_bytes >= _BUFFER_BYTES:
            combined = concat_records(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffered_bytes:
        yield concat_records(buffer)
