"""Order-independent document fingerprints that can be updated incrementally without the document.

Each paragraph is hashed to a vector of 128 small signed integers, and a fingerprint is the sum of
its paragraphs' vectors modulo 2**16 (after Bellare and Micciancio, 1997). The fingerprint of two
texts combined is therefore the sum of their fingerprints, and inserting or deleting a paragraph is
one addition or subtraction. A paragraph is a non-empty line; duplicates count each time.

The summands are kept far below the modulus, so a fingerprint is also a random projection of its
paragraphs, which lets :func:`fingerprint_similarity` estimate their overlap. The hash guards
against accidental collisions, not adversarial ones. Duplicates are also counted modulo 2**16, so
adding exactly that many copies of a paragraph leaves the fingerprint unchanged.

Throughout this module, a null text is treated as empty, and a null fingerprint as that of the
empty text (all zeros).
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import shake_128
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.llm.base.rows import unwrap_rows, wrap_rows
from shelfmargin.llm.base.tasks import map_values

NUM_LANES = 128

_LANE_DTYPE = np.dtype("<i2")
_PARAGRAPH_BATCH_SIZE = 8192


def fingerprint(text: Column | str) -> Column:
    """Return the binary fingerprint of a text. Paragraph order does not affect it."""
    return update_fingerprint(F.lit(None), F.lit(None), text)


def add_to_fingerprint(known: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint ``known`` with the given text's paragraphs added."""
    return update_fingerprint(known, F.lit(None), paragraphs)


def delete(known: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint ``known`` with the given text's paragraphs removed."""
    return update_fingerprint(known, paragraphs, F.lit(None))


def update_fingerprint(
    known: Column | str, old: Column | str, new: Column | str
) -> Column:
    """Return the fingerprint after replacing ``old`` with ``new``, hashing only what changed."""
    return map_values(
        _update_fingerprint, "binary", *map(_as_binary, (known, old, new))
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints have in common, from 0 to 1.

    The result is exactly 1 for equal fingerprints. Otherwise it estimates the Jaccard index with a
    standard error of about 0.05, weighting a repeated paragraph by the square of its count. The
    estimate is too low once the sums overflow, which happens when the texts differ by tens of
    thousands of paragraphs, or by hundreds of copies of one paragraph.
    """
    return map_values(
        _estimate_similarity, "double", _as_binary(one), _as_binary(other)
    )


def with_fingerprints(documents_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``.

    All rows are preserved, including duplicates. An existing ``fingerprint`` column is replaced
    and other columns are kept. Does not shuffle.
    """
    return documents_df.withColumn("fingerprint", fingerprint("text"))


def with_edited_fingerprints(
    documents_df: DataFrame, edited_text_col: str
) -> DataFrame:
    """Like :func:`with_fingerprints`, for rows that also contain an edited version of their text.

    Also adds ``edited_fingerprint``, computed incrementally from the changed paragraphs, and
    ``near_edited``, the :func:`fingerprint_similarity` of the two fingerprints.
    """
    schema = "fingerprint binary, edited_fingerprint binary, near_edited double"
    comparison = map_values(
        _compare_versions, schema, _as_binary("text"), _as_binary(edited_text_col)
    )
    results_df = wrap_rows(documents_df, compared=comparison).select(
        "row", "compared.*"
    )
    return unwrap_rows(results_df, *results_df.columns[1:])


def collection_fingerprints(
    documents_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one ``fingerprint`` per group, aggregated over all of its texts.

    Equal fingerprints mean two copies of a source have the same paragraphs, however those are
    distributed across rows. Sums are partially aggregated before the shuffle, so a hot key costs
    one row per task.
    """
    lanes = map_values(_text_to_lanes, "array<short>", _as_binary("text"))
    sums = F.array([F.sum(F.col("lanes")[lane]) for lane in range(NUM_LANES)])
    totals_df = (
        documents_df.select(F.struct(*group_cols).alias("row"), lanes.alias("lanes"))
        .groupBy("row")
        .agg(sums.alias("sums"))
    )
    return unwrap_rows(
        totals_df, fingerprint=map_values(_encode_fingerprint, "binary", "sums")
    )


def _as_binary(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("binary")


def _split_paragraphs(text: bytes | None) -> Iterable[bytes]:
    return filter(None, (text or b"").split(b"\n"))


def _sum_paragraph_hashes(paragraphs: Iterable[bytes]) -> np.ndarray:
    total = np.zeros(NUM_LANES, _LANE_DTYPE)
    for batch in batched(paragraphs, _PARAGRAPH_BATCH_SIZE):
        digests = b"".join(
            [shake_128(paragraph).digest(NUM_LANES) for paragraph in batch]
        )
        total += (
            np.frombuffer(digests, np.int8)
            .reshape(-1, NUM_LANES)
            .sum(axis=0, dtype=_LANE_DTYPE)
            * 2
        )
        # Odd values from -255 to 255 have zero mean, so long documents accumulate no shared bias.
        total += len(batch)
    return total


def _decode_fingerprint(known: bytes | None) -> np.ndarray:
    return (
        np.zeros(NUM_LANES, _LANE_DTYPE)
        if known is None
        else np.frombuffer(known, _LANE_DTYPE)
    )


def _update_fingerprint(
    known: bytes | None, old: bytes | None, new: bytes | None
) -> bytes:
    deleted = _split_paragraphs(old)
    inserted = _split_paragraphs(new)
    if old and new:
        old_counts = Counter(deleted)
        new_counts = Counter(inserted)
        deleted = (old_counts - new_counts).elements()
        inserted = (new_counts - old_counts).elements()
    return _encode_fingerprint(
        _decode_fingerprint(known)
        - _sum_paragraph_hashes(deleted)
        + _sum_paragraph_hashes(inserted)
    )


def _compare_versions(
    old: bytes | None, new: bytes | None
) -> tuple[bytes, bytes, float]:
    old_fingerprint = _update_fingerprint(None, None, old)
    new_fingerprint = _update_fingerprint(old_fingerprint, old, new)
    return (
        old_fingerprint,
        new_fingerprint,
        _estimate_similarity(old_fingerprint, new_fingerprint),
    )


def _text_to_lanes(text: bytes | None) -> list[int]:
    return _sum_paragraph_hashes(_split_paragraphs(text)).tolist()


def _encode_fingerprint(sums: Sequence[int]) -> bytes:
    return np.asarray(sums).astype(_LANE_DTYPE).tobytes()


def _estimate_similarity(one: bytes | None, other: bytes | None) -> float:
    a = _decode_fingerprint(one).astype(float)
    b = _decode_fingerprint(other).astype(float)
    intersection = a @ b
    union = a @ a + b @ b - intersection
    return max(float(intersection / union), 0.0) if union else 1.0
