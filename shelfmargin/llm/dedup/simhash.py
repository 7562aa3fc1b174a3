"""Near-duplicate detection with SimHash, using deletion-variant signatures as join keys.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs by at most one bit. A segment's signatures are the segment itself and its variants
with one bit replaced by a wildcard, so such a pair shares a signature. This needs half as many
segments as the usual pigeonhole scheme, and keys twice as wide yield far fewer false positives.

Only distinct fingerprints are joined, so exact duplicates add no join cost, and a fingerprint has
at most 2,080 neighbors within two bits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.llm.base.rows import doc_id, unwrap_rows, text_or_empty, wrap_rows
from shelfmargin.llm.base.steps import store
from shelfmargin.llm.base.tasks import Batches, slice_batches, map_batches
from shelfmargin.llm.base.texts import (
    Texts,
    concat_ranges,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from shelfmargin.operators.components import connected_components
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.session import get_shuffle_partitions

_SEED = 42
_SLICE_BYTES = 2**19
_SHINGLE_BATCH_SIZE = 2**18
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the shingles; a text shorter than ``shingle_words``
    is a single shingle. Fingerprints within Hamming distance ``max_distance`` are connected, and
    ``component_id`` is the smallest id in the connected component.

    The output has one row per input row, including duplicates; other columns are ignored. A null
    or blank text has fingerprint zero and is matched like any other. Null ids are skipped when
    labeling a component, so ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(documents, F.lit(0), shingle_words)
    clustered = _with_component_representative(fingerprints, max_distance)
    return clustered.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`simhash_components`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a row hash.
    """
    digest = F.xxhash64(F.to_json(F.struct(documents["*"])))
    fingerprints = _compute_fingerprints(documents, digest, shingle_words)
    clustered = _with_component_representative(fingerprints, max_distance)
    is_representative = _dedup_sort_key() == F.col("first")
    # Omit rows that pass through unchanged, so the lookup table only grows with the duplicates.
    duplicates = store(
        clustered.groupBy(F.xxhash64("doc_id").alias("id_hash"), "digest")
        .agg(F.bool_or(is_representative).alias("stays"), F.count("*").alias("rows"))
        .filter(~F.col("stays") | (F.col("rows") > 1))
    )
    join_keys = ["id_hash", "digest"]
    wrapped = wrap_rows(documents, id_hash=F.xxhash64(doc_id()), digest=digest)
    flagged = hot_key_join(
        wrapped, Lookup(duplicates, join_keys, unique=True, row_counts="rows")
    )
    deduplicated = flagged.filter(F.col("stays").isNull())
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(join_keys)
        )
    return unwrap_rows(deduplicated)


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs (``one``, ``other``) of distinct 64-bit fingerprints within ``max_distance``.

    When a segment differs by one bit, that bit is set in one value and clear in the other. One
    side of the join therefore wildcards only set bits and the other only clear bits, so a pair
    matches at most once per segment.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    # Materialize both sides, or Spark would estimate them at the input's size and broadcast them.
    left_signatures = store(
        _generate_signatures(repartitioned, max_distance, wildcard_on=1).toDF(
            "one", "signature"
        )
    )
    right_signatures = store(
        _generate_signatures(repartitioned, max_distance, wildcard_on=0).toDF(
            "other", "signature"
        )
    )
    left, right = F.col("one"), F.col("other")
    candidates = hot_key_join(
        left_signatures, Lookup(right_signatures, ["signature"], "inner")
    )
    is_within_distance = F.bit_count(left.bitwiseXOR(right)).between(1, max_distance)
    return store(candidates.filter(is_within_distance).select(left, right))


def compute_simhashes(column: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    texts, starts, ends, word_offsets = _normalize_text(column)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    row_indices = offsets_to_parent_indices(sizes_to_offsets(shingle_counts))
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = (
        np.minimum(first_words + shingle_words, word_offsets[1:][row_indices]) - 1
    )
    byte_counts = np.zeros((8, len(column) * 256))
    for offset in range(0, len(first_words), _SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        hashes = texts.xxh64(starts[first_words[chunk]], ends[last_words[chunk]], _SEED)
        histogram_offsets = row_indices[chunk] * 256
        for byte_index, values in enumerate(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts[byte_index] += np.bincount(
                histogram_offsets + values, minlength=len(column) * 256
            )
    bit_counts = (
        (byte_counts.reshape(8, -1, 256) @ _BYTE_TO_BITS)
        .transpose(1, 0, 2)
        .reshape(-1, 64)
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _normalize_text(
    column: pa.Array,
) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts and collapse whitespace so that each shingle is a contiguous byte range."""
    texts = column.cast(pa.binary()).to_pylist()
    normalized = Texts.of(
        pa.array([b" ".join(text.lower().split()) for text in texts], pa.binary())
    )
    return normalized, *normalized.words()


def _compute_fingerprints(
    documents: DataFrame, digest: Column, shingle_words: int
) -> DataFrame:
    texts = documents.select(
        doc_id(), digest.cast("long").alias("digest"), text_or_empty()
    )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return store(
        map_batches(texts, fingerprint_fn, "doc_id long, digest long, fingerprint long")
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Iterator[list]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield [
            batch["doc_id"],
            batch["digest"],
            compute_simhashes(batch["text"], shingle_words),
        ]


def _generate_signatures(
    fingerprints: DataFrame, max_distance: int, wildcard_on: int
) -> DataFrame:
    """Emit each segment's exact signature, plus a wildcard variant per ``wildcard_on`` bit."""
    num_segments = max_distance // 2 + 1
    masks, wildcards = [], []
    for low, high in pairwise(
        64 * segment // num_segments for segment in range(num_segments + 1)
    ):
        for wildcard in (0, *(1 << bit for bit in range(low, high))):
            masks.append((1 << high) - (1 << low) - wildcard)
            wildcards.append(wildcard)
    variants = F.arrays_zip(
        _long_array(masks).alias("mask"), _long_array(wildcards).alias("bit")
    )
    fingerprint = F.col("fingerprint")
    signature = F.xxhash64("mask", fingerprint.bitwiseAND(F.col("mask")))
    return (
        fingerprints.select(fingerprint, F.inline(variants))
        .filter(fingerprint.bitwiseAND(F.col("bit")) == F.col("bit") * wildcard_on)
        .select(fingerprint, signature.alias("signature"))
    )


def _long_array(unsigned_values: list[int]) -> Column:
    return F.lit(np.array(unsigned_values, np.uint64).view(np.int64))


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")


def _with_component_representative(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``first``, the id and digest of the representative row of each row's component."""
    join_keys = ["fingerprint"]
    distinct = store(
        fingerprints.groupBy(join_keys).agg(
            F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_pairs(distinct.select(join_keys), max_distance),
        "one",
        "other",
    )
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), join_keys, "left")
    with_roots = store(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    representatives = store(
        with_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.count("*").alias("members")
        )
    )
    assignments = hot_key_join(
        with_roots.drop("first"),
        Lookup(representatives, ["root"], unique=True, row_counts="members"),
    )
    assignments = store(assignments.select("fingerprint", "first", "copies"))
    return hot_key_join(
        fingerprints, Lookup(assignments, join_keys, unique=True, row_counts="copies")
    )
