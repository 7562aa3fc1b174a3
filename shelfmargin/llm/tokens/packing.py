"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are placed in descending order of length, each into the best-fitting
sequence that stays within all three limits (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011).

Pieces are hashed into shards of about 2,000, which are packed independently after a single
shuffle. Each shard is a representative sample of the lengths and wastes about half a sequence. To
reclaim that space, pieces from the least-filled sequences of all shards are combined and repacked
until they fit in one shard or a pass no longer reduces the sequence count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import Literal

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmargin.llm.base.rows import doc_id, unwrap_rows, text_or_empty, wrap_rows
from shelfmargin.llm.base.steps import store_with_metrics
from shelfmargin.llm.base.tasks import (
    Batches,
    slice_batches,
    align_batches_to_groups,
    map_batches,
    find_run_starts,
)
from shelfmargin.llm.base.texts import (
    concat_ranges,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from shelfmargin.llm.tokens.encoding import TokenIds, encoder_for, broadcast_tokenizer
from shelfmargin.session import get_shuffle_partitions

_SLICE_BYTES = 2**22
_PIECES_PER_SHARD = 2_000
# Soft limit on pieces repacked per shard, so each pass processes a fraction of the previous one.
_MAX_REPACK_PIECES = _PIECES_PER_SHARD // 4
_SEQUENCES_PER_PARTITION = 2**40


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits and the heuristic used to choose a sequence for each piece.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` allows. ``weights``
    apply to tokens, documents and attention, in that order, with each capacity normalized to 1.
    ``residual_norm`` picks the sequence with the least remaining capacity after placement;
    ``dot_product`` picks the one with the least remaining capacity weighted by the piece's demand.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    choose_by: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.capacities.min() < 1:
            raise ValueError("Every capacity must be positive")
        if self.choose_by not in ("residual_norm", "dot_product"):
            raise ValueError(f"Unknown rule: {self.choose_by}")

    @property
    def capacities(self) -> np.ndarray:
        max_documents = self.tokens if self.documents is None else self.documents
        max_attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, max_documents, max_attention], float)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(int(self.capacities[2])))


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize and pack documents by running :func:`split_into_pieces` then :func:`pack_pieces`."""
    pieces_df = split_into_pieces(
        documents_df, tokenizer_path, end_id, limits.longest_piece
    )
    return pack_pieces(pieces_df, documents_df.count(), limits)


def split_into_pieces(
    documents_df: DataFrame, tokenizer_path: str, end_id: int, length: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of at most ``length`` tokens.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its binary ``ids``. Only a document's first piece can be shorter than the limit.

    Every input row is treated as a document, including duplicates, and other columns are ignored.
    ``doc_id`` may be null. A null or empty text yields one piece containing only ``end_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def split_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoded = (
                encoder_for(tokenizer_broadcast.value)
                .encode(batch["text"])
                .each_ending_in(end_id)
            )
            token_counts = np.diff(encoded.offsets)
            piece_counts = -(-token_counts // length)
            row_indices = offsets_to_parent_indices(sizes_to_offsets(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * length
            )
            starts = np.maximum(ends - length, 0)
            ids = TokenIds(encoded.ids, sizes_to_offsets(ends - starts)).to_binary()
            yield [
                batch["doc_id"].take(row_indices),
                piece_indices,
                starts,
                ends - starts,
                ids,
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        documents_df.select(doc_id(), text_or_empty()), split_batches, schema
    )


def pack_pieces(
    pieces_df: DataFrame, document_count: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    ``pieces_df`` must have ``doc_id``, ``piece`` and ``length``. ``document_count`` only determines
    the shard count, so an estimate is sufficient. Every row is placed exactly once, including
    duplicates, and other columns are preserved unless an output column has the same name. Ties are
    broken by ``doc_id`` and ``piece``. A length that is null or does not fit in an empty sequence
    raises an error.
    """
    wrapped_df = wrap_rows(pieces_df, length=F.col("length").cast("long"))
    finalized_dfs = []
    packed_df, metrics = _pack_shards(
        wrapped_df, document_count, limits, earlier_passes=0
    )
    while metrics["loose_shards"] > 1:
        underfilled_df = packed_df.filter("is_loose").select(wrapped_df.columns)
        repacked_df, repack_metrics = _pack_shards(
            underfilled_df, metrics["loose_pieces"], limits, len(finalized_dfs) + 1
        )
        if repack_metrics["sequences"] >= metrics["loose_sequences"]:
            break
        finalized_dfs.append(packed_df.filter(~F.col("is_loose")))
        packed_df, metrics = repacked_df, repack_metrics
    return unwrap_rows(
        reduce(DataFrame.union, [*finalized_dfs, packed_df]), "sequence_id", "offset"
    )


def _pack_shards(
    pieces_df: DataFrame, piece_count: int, limits: SequenceLimits, earlier_passes: int
) -> tuple[DataFrame, dict[str, int]]:
    """Run one packing pass and return the materialized result and its metrics.

    ``is_loose`` flags pieces whose sequence was selected for repacking.
    """
    piece_hash = F.xxhash64("row.doc_id", "row.piece", "length", F.spark_partition_id())
    piece_hash = (
        F.xxhash64(piece_hash, F.lit(earlier_passes)) if earlier_passes else piece_hash
    )
    shard_count = max(math.ceil(piece_count / _PIECES_PER_SHARD), 1)
    # A full-length piece fills a sequence by itself, so a negative shard id lets it skip packing.
    full_piece_shard = F.when(
        F.col("length") == limits.tokens, piece_hash.bitwiseOR(-(2**63))
    )
    sharded_df = pieces_df.withColumn(
        "shard", full_piece_shard.otherwise(F.pmod(piece_hash, F.lit(shard_count)))
    )
    partition_count = get_shuffle_partitions(pieces_df.sparkSession)
    partitioned_df = sharded_df.repartitionById(
        partition_count, F.pmod("shard", F.lit(partition_count)).cast("int")
    )
    partitioned_df = partitioned_df.sortWithinPartitions(
        "shard", F.desc("length"), "row.doc_id", "row.piece"
    )
    placement_ddl = "length long, sequence_id long, offset long, is_loose boolean, is_emptiest boolean"
    schema = StructType([sharded_df.schema["row"], *StructType.fromDDL(placement_ddl)])
    pack_partition = partial(
        _pack_batches,
        limits=limits,
        earlier_partitions=earlier_passes * partition_count,
    )
    is_sequence_start = F.col("offset") == 0
    return store_with_metrics(
        map_batches(partitioned_df, pack_partition, schema),
        sequences=F.count_if(is_sequence_start),
        loose_pieces=F.count_if("is_loose"),
        loose_sequences=F.count_if(is_sequence_start & F.col("is_loose")),
        loose_shards=F.count_if(is_sequence_start & F.col("is_emptiest")),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces to one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each one's zero-based sequence index and offset."""
    capacities = limits.capacities
    scaled_weights = np.array(limits.weights) / capacities**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    free_capacity = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequence_indices = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    sequence_count = 0
    for piece_index, demand in enumerate(demands):
        residuals = free_capacity[:, :sequence_count] - demand[:, None]
        candidates = np.flatnonzero((residuals >= 0).all(axis=0))
        if not len(candidates):
            best_index = sequence_count
            sequence_count = sequence_count + 1
        elif limits.choose_by == "residual_norm":
            best_index = candidates[
                (scaled_weights @ residuals[:, candidates] ** 2).argmin()
            ]
        else:
            best_index = candidates[
                (scaled_weights * demand @ residuals[:, candidates]).argmin()
            ]
        sequence_indices[piece_index], offsets[piece_index] = (
            best_index,
            limits.tokens - free_capacity[0, best_index],
        )
        free_capacity[:, best_index] -= demand
    return sequence_indices, offsets


def _select_sequences_to_repack(
    sequence_indices: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> np.ndarray:
    """Return a shard's underfilled sequences to repack, in ascending order of token count."""
    token_counts = np.bincount(sequence_indices, lengths)
    piece_counts = np.bincount(sequence_indices)
    order = np.argsort(token_counts, kind="stable")
    return order[
        (token_counts[order] < max_tokens)
        & (sizes_to_offsets(piece_counts[order])[:-1] < _MAX_REPACK_PIECES)
    ]


def _pack_batches(
    batches: Batches, limits: SequenceLimits, earlier_partitions: int
) -> Iterator[list]:
    next_id = (
        earlier_partitions + TaskContext.get().partitionId()
    ) * _SEQUENCES_PER_PARTITION
    for batch in align_batches_to_groups(batches, "shard"):
        shard_ids = batch["shard"].to_numpy()
        lengths = batch["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > limits.longest_piece:
            raise ValueError(
                f"Pieces must have from 1 to {limits.longest_piece} tokens"
            )
        full_piece_count = np.searchsorted(shard_ids, 0)
        sequence_ids = next_id + np.arange(len(batch))
        offsets = np.zeros(len(batch), np.int64)
        is_loose, is_emptiest = np.zeros((2, len(batch)), bool)
        next_id += full_piece_count
        for start, end in pairwise(
            [
                *(full_piece_count + find_run_starts(shard_ids[full_piece_count:])),
                len(batch),
            ]
        ):
            # Duplicate rows share a hash and can cause skew, so split oversized shards evenly.
            subshard_count = math.ceil((end - start) / (2 * _PIECES_PER_SHARD))
            for subshard in (
                slice(first, end, subshard_count)
                for first in range(start, start + subshard_count)
            ):
                local_ids, offsets[subshard] = pack_best_fit(lengths[subshard], limits)
                sequence_ids[subshard] = next_id + local_ids
                next_id += local_ids.max() + 1
                repack_ids = _select_sequences_to_repack(
                    local_ids, lengths[subshard], limits.tokens
                )
                is_loose[subshard] = np.isin(local_ids, repack_ids)
                is_emptiest[subshard] = np.isin(local_ids, repack_ids[:1])
        order = np.lexsort([offsets, sequence_ids])
        columns = lengths, sequence_ids, offsets, is_loose, is_emptiest
        yield [batch["row"].take(order), *(column[order] for column in columns)]
