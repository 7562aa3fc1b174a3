"""Index the phrases (word n-grams) shared between documents. Only these can be alignment seeds.

Each document is encoded as an *outline*: a 32-bit hash and a byte of flags per word. Seed matching
and passage alignment use this encoding and do not need the original text.

A *shared run* (``stretches`` in the index) is a sequence of shared phrases that only occur
together, which is typical of copied text. Any document containing the run's first phrase, its
*leader*, contains the whole run, so the run is shuffled as a single record.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.llm.base.parcels import (
    Records,
    ShufflePass,
    to_binary_array,
    get_bucket_count,
    run_in_passes,
    read_shuffled_records,
    find_group_representatives,
    shuffle_records,
    take,
    from_binary_array,
)
from shelfmargin.llm.base.steps import store_result
from shelfmargin.llm.base.tasks import (
    Batches,
    slice_batches,
    map_batches,
    find_run_starts,
)
from shelfmargin.llm.base.texts import (
    GOLDEN_RATIO_64,
    Texts,
    concat_ranges,
    hash_rows,
    hash_windows,
    sizes_to_offsets,
    offsets_to_parent_indices,
    mix64,
    window_argmin,
    gather_windows,
)

OCCURRENCE_FIELDS = {"doc_id": np.int64, "version": np.int32, "start": np.int32}

_DOCUMENT_KEY = ["doc_id", "version"]
_PHRASE_FIELDS = {**OCCURRENCE_FIELDS, "phrase": np.int64, "is_frequent": bool}
_SHARED_FIELDS = {**OCCURRENCE_FIELDS, "company": np.uint64}
_SHARED, _MINIMIZER, _FOLLOWER = 1, 2, 4
_SLICE_BYTES = 2**19
_SLICE_WORDS = 2**18
# A phrase is frequent if its count in one batch slice reaches this minimum and bucket fraction.
_FREQUENT_PLACES, _FREQUENT_SHARE = 8, 0.25
# A phrase is skewed above this count and fraction of all occurrences, so only a few can qualify.
_CROWDED_PLACES, _CROWDED_SHARE = 2**14, 1e-4


class SharedPhraseIndex(NamedTuple):
    """The materialized ``outlines`` and the statistics used to plan later shuffles.

    ``stretches`` is the total number of shared runs. ``long_seeds`` estimates how many long seeds
    start at a minimizer or may extend past their run. ``crowded`` holds the skewed phrases, which
    are too common for a single task. ``room`` is the byte budget of one shuffle pass.
    """

    outlines: DataFrame
    stretches: int
    long_seeds: int
    crowded: np.ndarray
    room: int


class Outlines:
    """A batch of outlines concatenated into flat arrays, with phrases of ``length`` words.

    ``leaders`` holds the start of each shared run and ``sizes`` its number of phrases. Methods
    take ``positions`` as batch-level word indices in ascending order.
    """

    def __init__(self, batch: pa.RecordBatch, length: int):
        self.batch, self.length, (self.words, self.offsets) = (
            batch,
            length,
            unpack_word_hashes(batch),
        )
        flags = from_binary_array(batch["marks"], np.uint8)
        self.is_shared = flags & _SHARED != 0
        self.is_minimizer = flags & _MINIMIZER != 0
        self.leaders, self.sizes = _find_shared_runs(flags)

    @classmethod
    def read(cls, batches: Batches, length: int) -> Iterator["Outlines"]:
        return (
            cls(batch, length)
            for batch in slice_batches(batches, "marks", _SLICE_WORDS)
        )

    @cached_property
    def phrases(self) -> np.ndarray:
        """The hash of the phrase starting at each word."""
        return _hash_phrases(self.words, self.length)

    def phrases_at(self, positions: np.ndarray) -> np.ndarray:
        """Hash the phrases at ``positions`` without computing all of :attr:`phrases`."""
        return hash_rows(gather_windows(self.words, positions, self.length))

    def places(self, positions: np.ndarray) -> Records:
        return _build_occurrence_records(self.batch, self.offsets, positions)

    def wholly_shared(self, num_phrases: int) -> np.ndarray:
        """Return the start of each window of ``num_phrases`` consecutive shared phrases.

        No other window can have a duplicate.
        """
        shared = np.flatnonzero(self.is_shared)
        gapped = shared + _get_row_indices(self.offsets, shared)
        window_ends = gapped[num_phrases - 1 :]
        return shared[: len(window_ends)][
            window_ends - gapped[: len(window_ends)] < num_phrases
        ]

    def flanks(
        self, positions: np.ndarray, length: np.ndarray | int, width: int
    ) -> np.ndarray:
        """Return one-byte hashes of the words around each seed, zero-padded at text boundaries."""
        codes = (self.words - self.words // 255 * 255).astype(np.uint8) + 1
        padded = np.insert(codes, np.repeat(self.offsets, width), 0)
        left_starts = positions + width * _get_row_indices(self.offsets, positions)
        starts = np.column_stack([left_starts, left_starts + width + length])
        return gather_windows(padded, starts.ravel(), width).reshape(-1, 2, width)


def build_shared_phrase_index(
    texts: DataFrame, length: int, window: int, choices: int
) -> SharedPhraseIndex:
    """Index the texts that share a phrase of ``length`` words.

    Also flag the minimizer among the first ``choices`` phrases of every ``window`` words.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def find_shared_starts(turn: ShufflePass) -> DataFrame:
        share = _FREQUENT_SHARE / get_bucket_count(texts.sparkSession, 2 * turn.size)
        phrases = shuffle_records(
            texts,
            partial(_extract_phrases, length, turn, share),
            _PHRASE_FIELDS,
            2 * turn.size,
        )
        occurrences = shuffle_records(
            phrases, _find_shared_occurrences, _SHARED_FIELDS, turn.size
        )
        schema = "doc_id long, version int, starts binary, companies binary"
        return map_batches(occurrences, _collect_shared_starts, schema)

    def build_outlines() -> DataFrame:
        shared_starts = run_in_passes(
            find_shared_starts, 2 * text_bytes, room=text_bytes
        )
        shared_agg = F.collect_list(F.struct("starts", "companies")).alias("shared")
        matched_texts = texts.join(
            shared_starts.groupBy(_DOCUMENT_KEY).agg(shared_agg).hint("merge"),
            _DOCUMENT_KEY,
        )
        schema = (
            "doc_id long, version int, words binary, marks binary, places long, "
            "stretches long, long_seeds long, frequent array<struct<phrase long, places long>>"
        )
        return map_batches(
            matched_texts, partial(_index_documents, length, window, choices), schema
        )

    outlines = store_result(texts.sparkSession, build_outlines)
    totals = outlines.agg(*map(F.sum, ["places", "stretches", "long_seeds"])).first()
    num_occurrences, *counts = (total or 0 for total in totals)
    # Only the outlines stay materialized, so later passes can use the space a phrase pass needed.
    return SharedPhraseIndex(
        outlines,
        *counts,
        _find_skewed_phrases(outlines, num_occurrences),
        room=2 * text_bytes
    )


def unpack_word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's ``words`` column as a flat array of hashes, plus the row offsets."""
    packed = Texts.of(batch["words"])
    return packed.codes.view("<u4"), packed.offsets // 4


def _fold_hashes(hashes: np.ndarray) -> np.ndarray:
    """Fold 64-bit hashes to 32 bits with end-around carry, preserving their value modulo 255."""
    low = hashes.astype("<u4")
    high = (hashes >> 32).astype("<u4")
    low += high
    return low + (low < high)


def _hash_phrases(words: np.ndarray, length: int) -> np.ndarray:
    return hash_windows(words.astype(np.uint64), length)


def _find_shared_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_shared = flags & _SHARED != 0
    continues_run = np.append(flags & _FOLLOWER != 0, False)
    run_starts = np.flatnonzero(is_shared & ~continues_run[:-1])
    return run_starts, np.flatnonzero(is_shared & ~continues_run[1:]) + 1 - run_starts


def _get_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return offsets_to_parent_indices(positions.searchsorted(offsets))


def _build_occurrence_records(
    batch: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> Records:
    counts = np.diff(positions.searchsorted(offsets))
    key_columns = {
        name: batch[name].to_numpy().repeat(counts) for name in _DOCUMENT_KEY
    }
    return {
        **key_columns,
        "start": (positions - offsets[:-1].repeat(counts)).astype(np.int32),
    }


def hash_document_keys(occurrences: Records) -> np.ndarray:
    id_hashes = mix64(occurrences["doc_id"].view(np.uint64))
    return mix64(id_hashes + occurrences["version"].view(np.uint32)).view(np.int64)


def _extract_phrases(
    length: int, turn: ShufflePass, share: float, batches: Batches
) -> Iterator[Records]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = Texts.of(batch["text"]).lower()
        words = texts.words()
        phrases = _hash_phrases(_fold_hashes(texts.word_hashes(words)), length)
        is_selected = turn.takes(phrases)
        cross_boundary = (words.offsets[1:, None] - np.arange(1, length)).ravel()
        is_selected[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(phrases))]
        ] = False
        positions = np.flatnonzero(is_selected)
        occurrences = _build_occurrence_records(batch, words.offsets, positions)
        phrases = phrases[positions]
        # Frequent phrases are assumed to be shared. One occurrence goes to the phrase's bucket to
        # flag it there; the rest are partitioned by document to avoid skew.
        values, counts = _find_frequent_phrases(phrases)
        is_frequent = np.isin(phrases, values[counts >= share * len(positions)])
        rerouted = np.flatnonzero(is_frequent)
        partition_keys = phrases.copy()
        rerouted = np.delete(
            rerouted, np.unique(phrases[rerouted], return_index=True)[1]
        )
        partition_keys[rerouted] = hash_document_keys(take(occurrences, rerouted))
        yield {
            **occurrences,
            "phrase": phrases,
            "is_frequent": is_frequent,
            "route": partition_keys,
        }


def _find_frequent_phrases(phrases: np.ndarray) -> list[np.ndarray]:
    """Return the phrases that occur at least ``_FREQUENT_PLACES`` times, and their counts."""
    slots = phrases & (2 ** len(phrases).bit_length() - 1)
    candidates = phrases[np.bincount(slots)[slots] >= _FREQUENT_PLACES]
    values, counts = np.unique(candidates, return_counts=True)
    return [column[counts >= _FREQUENT_PLACES] for column in (values, counts)]


def _find_shared_occurrences(batches: Batches) -> Iterator[Records]:
    for records in read_shuffled_records(batches, _PHRASE_FIELDS):
        groups = find_group_representatives(records["phrase"])
        doc_ids = records["doc_id"]
        is_shared = np.zeros(len(groups), bool)
        is_shared[groups[(doc_ids != doc_ids[groups]) | records["is_frequent"]]] = True
        occurrences = take(records, np.flatnonzero(is_shared[groups]))
        doc_hashes = hash_document_keys(occurrences)
        phrases = occurrences.pop("phrase")
        is_frequent = occurrences.pop("is_frequent")
        cooccurrence_hashes = _hash_cooccurrences(
            phrases, is_frequent, doc_hashes, occurrences["start"]
        )
        yield {**occurrences, "company": cooccurrence_hashes, "route": doc_hashes}


def _hash_cooccurrences(
    phrases: np.ndarray,
    is_frequent: np.ndarray,
    documents: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """For each occurrence of a phrase, hash the relative locations of its other occurrences.

    Adjacent phrases with equal hashes belong to the same shared run. The hash is 0, which never
    extends a run, for frequent phrases (whose occurrences are not all in this bucket) and for
    phrases repeated within a document.
    """
    groups = find_group_representatives(phrases)
    min_starts = starts.copy()
    sums = np.zeros(len(starts), np.uint64)
    np.minimum.at(min_starts, groups, starts)
    occurrence_hashes = mix64((documents + starts - min_starts[groups]).view(np.uint64))
    np.add.at(sums, groups, occurrence_hashes)
    is_repeat = find_group_representatives(documents + phrases) != np.arange(
        len(phrases)
    )
    is_excluded = np.zeros(len(phrases), bool)
    is_excluded[groups[is_frequent | is_repeat]] = True
    return np.where(is_excluded[groups], 0, mix64(sums[groups]) + occurrence_hashes)


def _collect_shared_starts(batches: Batches) -> Iterator[list]:
    for occurrences in read_shuffled_records(batches, _SHARED_FIELDS):
        occurrences = take(
            occurrences,
            np.argsort(hash_document_keys(occurrences) + occurrences["start"]),
        )
        doc_starts = find_run_starts(occurrences["doc_id"], occurrences["version"])
        offsets = np.append(doc_starts, len(occurrences["start"]))
        packed_columns = (
            to_binary_array(occurrences[name], offsets) for name in ("start", "company")
        )
        yield [
            occurrences["doc_id"][doc_starts],
            occurrences["version"][doc_starts],
            *packed_columns,
        ]


def _flag_shared_words(shared: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flag each word that starts a shared phrase, and whether that phrase continues a run."""
    starts, cooccurrence_hashes = shared.flatten().flatten()
    counts = pc.binary_length(starts).to_numpy() // 4
    starts = from_binary_array(starts, np.int32)
    cooccurrence_hashes = from_binary_array(cooccurrence_hashes, np.uint64)
    positions = (
        np.repeat(offsets[pc.list_parent_indices(shared).to_numpy()], counts) + starts
    )
    flags = np.zeros(offsets[-1], np.uint8)
    hash_by_position = np.zeros(offsets[-1], np.uint64)
    flags[positions], hash_by_position[positions] = _SHARED, cooccurrence_hashes
    continues_run = (
        (starts > 0)
        & (cooccurrence_hashes != 0)
        & (cooccurrence_hashes == hash_by_position[positions - 1])
    )
    flags[positions[continues_run]] |= _FOLLOWER
    return flags


def _index_documents(
    length: int, window: int, choices: int, batches: Batches
) -> Iterator[list]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = Texts.of(batch["text"]).lower()
        words = texts.words()
        hashes, flags = texts.word_hashes(words), _flag_shared_words(
            batch["shared"], words.offsets
        )
        shared = np.flatnonzero(flags)
        hashes32, occurrence_counts = _fold_hashes(hashes), np.diff(
            np.searchsorted(shared, words.offsets)
        )
        run_starts, run_lengths = _find_shared_runs(flags)
        # The frequent run leaders of the whole slice are stored on its first row.
        frequent = _find_frequent_phrases(
            hash_rows(gather_windows(hashes32, run_starts, length))
        )
        frequent = pa.StructArray.from_arrays(frequent, ["phrase", "places"])
        frequent = pa.ListArray.from_arrays(
            [0, *[len(frequent)] * len(batch)], frequent
        )
        run_offsets = np.searchsorted(run_starts, words.offsets)
        long_seeds = np.minimum(run_lengths, window - length) + 2 * run_lengths // (
            choices + 1
        )
        counts = (
            occurrence_counts,
            np.diff(run_offsets),
            np.diff(sizes_to_offsets(long_seeds)[run_offsets]),
        )
        ranks = hashes
        for shift in range(1, length):
            ranks = ranks[:-1] * GOLDEN_RATIO_64 + hashes[shift:]
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        minimizers = window_argmin(ranks, choices)[
            concat_ranges(words.offsets[:-1], window_counts)
        ]
        flags[minimizers[find_run_starts(minimizers)]] |= _MINIMIZER
        word_columns = (
            to_binary_array(values, words.offsets) for values in (hashes32, flags)
        )
        yield [*batch.select(_DOCUMENT_KEY).columns, *word_columns, *counts, frequent]


def _find_skewed_phrases(outlines: DataFrame, num_occurrences: int) -> np.ndarray:
    """Return the hot phrases to split across tasks. The selection never affects results."""
    counts = outlines.select(F.inline("frequent"))
    totals = counts.groupBy("phrase").agg(F.sum("places").alias("places"))
    skewed = totals.filter(
        F.col("places") > max(_CROWDED_PLACES, _CROWDED_SHARE * num_occurrences)
    )
    return np.array([row.phrase for row in skewed.collect()], np.int64)
