"""Read and write a corpus as a directory of bit-packed token ID files, ordered by document ID.

Documents are sorted before tokenization, so token IDs are never shuffled: each task streams its
range partition to its own files. Every task attempt uses unique file names, and the *manifest*, a
Parquet table that Spark commits last, lists only the files from successful attempts. A lost
executor can therefore leave an orphaned file, but never causes missing or duplicate data.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.llm.base.rows import doc_id, text_or_empty
from shelfmargin.llm.base.steps import store
from shelfmargin.llm.base.tasks import (
    Batches,
    slice_batches,
    map_batches,
    find_run_starts,
)
from shelfmargin.llm.tokens.bit_packing import PackedReader, PackedWriter, get_bit_width
from shelfmargin.llm.tokens.encoding import (
    encoder_for,
    broadcast_tokenizer,
    get_vocabulary_size,
)
from shelfmargin.operators.ranking import with_running_totals
from shelfmargin.operators.skew import range_partition_by_key
from shelfmargin.session import get_shuffle_partitions
from shelfmargin.sources.files import FileSystem, escape_glob

_SLICE_BYTES = 2**22
_IDS_PER_BATCH = 2**20


def write_token_files(
    documents_df: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    file_ids: int = 2**26,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write in ascending ``doc_id`` order.

    A file is closed once it holds at least ``file_ids`` tokens; documents never span files. Raises
    ``FileExistsError`` if the directory already contains a manifest.

    Each row is one document, including duplicates, and other columns are ignored. Null text is
    treated as empty. Null document IDs sort last, and ties are broken by a hash of the text.
    """
    spark = documents_df.sparkSession
    filesystem = FileSystem(spark)
    if filesystem.exists(f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds token files")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    bit_width = get_bit_width(
        max(get_vocabulary_size(tokenizer_broadcast.value), end_id + 1)
    )
    filesystem.make_folder(directory)
    base_uri = filesystem.uri(directory)

    def write_partition(batches: Batches) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        slices = slice_batches(batches, "text", _SLICE_BYTES)
        for file_index, first_batch in enumerate(slices):
            file_name = f"{partition_id:07}-{file_index:05}-{uuid.uuid4().hex}.ids"
            arrow_fs, path = _resolve_filesystem(f"{base_uri}/{file_name}")
            with arrow_fs.open_output_stream(path) as stream:
                writer = PackedWriter(stream, bit_width)
                for batch in chain([first_batch], slices):
                    encoded = encoder_for(tokenizer_broadcast.value).encode(
                        batch["text"]
                    )
                    writer.write(batch["doc_id"], encoded.each_ending_in(end_id))
                    if writer.id_count >= file_ids:
                        break
                writer.finish()
            yield [[file_name], [writer.document_count], [writer.id_count]]

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    texts_df = documents_df.select(doc_id(), text_or_empty()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    schema = "file string, n_documents long, n_tokens long"
    files_df = store(
        map_batches(
            range_partition_by_key(texts_df, sort_keys), write_partition, schema
        )
    )
    manifest_df = with_running_totals(files_df, ["file"], {"start": F.col("n_tokens")})
    manifest_df = manifest_df.withColumn("start", F.col("start") - F.col("n_tokens"))
    manifest_df.write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return each ``file`` with its ``n_documents``, ``n_tokens`` and corpus ``start`` offset."""
    return spark.read.parquet(escape_glob(f"{directory}/manifest"))


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return each ``doc_id`` with its corpus ``start`` offset, ``n_tokens`` and binary ``ids``."""
    base_uri = FileSystem(spark).uri(directory)

    def read_partition(batches: Batches) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_token_file(f"{base_uri}/{entry['file']}") as stream:
                reader = PackedReader(stream)
                offsets = reader.offsets[:-1]
                for start, end in pairwise(
                    [*find_run_starts(offsets // _IDS_PER_BATCH), len(offsets)]
                ):
                    documents = reader.documents(start, end)
                    span_columns = entry["start"] + offsets[start:end], np.diff(
                        documents.offsets
                    )
                    yield [
                        reader.doc_ids[start:end],
                        *span_columns,
                        documents.to_binary(),
                    ]

    manifest_df = read_manifest(spark, directory).repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def open_token_file(uri: str) -> BinaryIO:
    """Open a token file for a :class:`PackedReader`, from a Spark task or a training loop."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
