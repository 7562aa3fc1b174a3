"""Match each seed to its first occurrence in the corpus."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from shelfmargin.llm.base.parcels import (
    Fields,
    Records,
    ShufflePass,
    run_in_passes,
    pack,
    read_shuffled_records,
    find_group_representatives,
    shuffle_records,
    take,
)
from shelfmargin.llm.base.tasks import Batches, find_run_starts
from shelfmargin.llm.base.texts import concat_ranges, hash_rows, mix64, gather_windows
from shelfmargin.llm.dedup.chaining import (
    can_extend_through_flank,
    merge_overlapping_seeds,
)
from shelfmargin.llm.dedup.shared_phrases import (
    OCCURRENCE_FIELDS,
    Outlines,
    SharedPhraseIndex,
    hash_document_keys,
)

_SOURCE_FIELDS = {
    "source_id": np.int64,
    "source_version": np.int32,
    "source_start": np.int32,
}
MATCH_FIELDS = {**OCCURRENCE_FIELDS, **_SOURCE_FIELDS, "length": np.int32}

_SEED_FIELDS = {**OCCURRENCE_FIELDS, "seed": np.int64, "length": np.int32}
_SEED_BYTES, _MATCH_BYTES = 20, 36
# Periodic text repeats the same seed every period. The first and last occurrence in each block of
# this many words cover the rest.
_REPEAT_WORDS = 12
# Long seeds are partitioned by the minimum hash of this many phrases, so that adjacent seeds are
# co-located and can be merged.
_ROUTING_PHRASES = 16
_NUM_SALTS = 16
_PAIR_BATCH_SIZE = 2**13


def first_matches(
    shared: SharedPhraseIndex,
    lengths: Sequence[int],
    flank_words: int,
    min_identity: float,
) -> DataFrame:
    """Match each seed that could be part of a copied passage to its first occurrence.

    ``lengths`` holds the short, long and full-window seed lengths. Matches are returned as packed
    ``MATCH_FIELDS`` records, with :func:`hash_document_pairs` as their partition key.
    """

    def build_matches(
        seed_fn: Callable, fields: Fields, match_fn: Callable, turn: ShufflePass
    ) -> DataFrame:
        def generate_seeds(batches: Batches) -> Iterator[Records]:
            for outlines in Outlines.read(batches, lengths[0]):
                yield from (
                    _salt_skewed_keys(records, hot_keys)
                    for records in seed_fn(outlines, turn)
                )

        def match_seeds(batches: Batches) -> Iterator[Records]:
            for records in read_shuffled_records(batches, fields):
                own, sources, shift, length = match_fn(
                    records, *_pair_with_first_occurrences(records)
                )
                ids, versions, starts = (records[name] for name in OCCURRENCE_FIELDS)
                doc_cols, source_cols = (
                    [ids[idx], versions[idx], starts[idx] + shift]
                    for idx in (own, sources)
                )
                matches = dict(
                    zip(
                        MATCH_FIELDS, [*doc_cols, *source_cols, length.astype(np.int32)]
                    )
                )
                yield matches | {"route": hash_document_pairs(matches)}

        return pack(
            shuffle_records(shared.outlines, generate_seeds, fields, turn.size),
            match_seeds,
            MATCH_FIELDS,
            estimated_bytes,
        )

    estimated_bytes = (shared.stretches + shared.long_seeds) * _MATCH_BYTES
    hot_keys = shared.crowded
    short_seed_fields = {**_SEED_FIELDS, "flanks": (np.uint8, (2, flank_words))}
    find_runs = partial(_find_extensible_runs, lengths, min_identity)
    match_short = partial(
        build_matches,
        partial(_generate_short_seeds, lengths, flank_words),
        short_seed_fields,
        find_runs,
    )
    match_long = partial(
        build_matches,
        partial(_generate_long_seeds, lengths),
        _SEED_FIELDS,
        _merge_seed_matches,
    )
    short_matches_df = run_in_passes(
        match_short, shared.stretches * (_SEED_BYTES + 2 * flank_words), shared.room
    )
    return short_matches_df.union(
        run_in_passes(match_long, shared.long_seeds * _SEED_BYTES, shared.room)
    )


def hash_document_pairs(matches: Records) -> np.ndarray:
    """Hash the (document, source) pair of each match."""
    source_hashes = hash_document_keys(
        dict(zip(OCCURRENCE_FIELDS, map(matches.get, _SOURCE_FIELDS)))
    )
    return hash_document_keys(matches) + mix64(source_hashes.view(np.uint64)).view(
        np.int64
    )


def _generate_short_seeds(
    lengths: Sequence[int], flank_words: int, outlines: Outlines, turn: ShufflePass
) -> Iterator[Records]:
    """Yield short seeds without sampling, since the allowed edits may leave only one intact.

    Seeds in the same run first occur in the same document, so they are shuffled as one record.
    """
    short_len, _, window_len = lengths
    seeds = outlines.phrases_at(outlines.leaders)
    pass_idx = np.flatnonzero(turn.takes(seeds))
    deduped_idx = pass_idx[
        _deduplicate_seeds(
            outlines, outlines.leaders[pass_idx], seeds[pass_idx], window_len
        )
    ]
    positions = outlines.leaders[deduped_idx]
    sizes = outlines.sizes[deduped_idx].astype(np.int32) + short_len - 1
    seeds = seeds[deduped_idx]
    flanks = outlines.flanks(positions, sizes, flank_words)
    yield outlines.places(positions) | dict(
        seed=seeds, length=sizes, flanks=flanks, route=seeds
    )


def _generate_long_seeds(
    lengths: Sequence[int], outlines: Outlines, turn: ShufflePass
) -> Iterator[Records]:
    """Yield long (minimizer) seeds and full-window seeds.

    Full-window seeds within a single run are skipped, as they would duplicate its short-seed match.
    """
    short_len, long_len, window_len = lengths
    minimizer_starts = outlines.wholly_shared(long_len - short_len + 1)
    minimizer_starts = minimizer_starts[outlines.is_minimizer[minimizer_starts]]
    window_starts = outlines.wholly_shared(window_len - short_len + 1)
    endpoint_runs = np.searchsorted(
        outlines.leaders,
        [window_starts, window_starts + window_len - short_len],
        side="right",
    )
    for length, positions in [
        (long_len, minimizer_starts),
        (window_len, window_starts[endpoint_runs[0] != endpoint_runs[1]]),
    ]:
        last_offset = length - short_len
        partition_keys = gather_windows(
            outlines.phrases, positions, min(_ROUTING_PHRASES, last_offset + 1)
        ).min(axis=1)
        positions, partition_keys = (
            values[turn.takes(partition_keys)] for values in (positions, partition_keys)
        )
        phrase_hashes = outlines.phrases[
            np.add.outer(positions, [*range(0, last_offset, short_len), last_offset])
        ]
        seeds = hash_rows(phrase_hashes.view(np.uint64)) + length
        sizes = np.full(len(positions), length, np.int32)
        records = outlines.places(positions) | dict(
            seed=seeds, length=sizes, route=partition_keys
        )
        yield take(records, _deduplicate_seeds(outlines, positions, seeds, window_len))


def _deduplicate_seeds(
    outlines: Outlines, positions: np.ndarray, seeds: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the indices of each seed's first and last occurrence in each short block of text."""
    order = np.argsort(seeds, kind="stable")
    block_starts = positions - outlines.places(positions)["start"] % min(
        _REPEAT_WORDS, min_words
    )
    run_starts = find_run_starts(seeds[order], block_starts[order])
    is_boundary = np.zeros(len(order), bool)
    is_boundary[order[run_starts]] = is_boundary[order[run_starts - 1]] = True
    return np.flatnonzero(is_boundary)


def _salt_skewed_keys(records: Records, hot_keys: np.ndarray) -> Records:
    """Salt hot partition keys and replicate the first occurrence of their seeds to every salt."""
    hot_idx = np.flatnonzero(np.isin(records["route"], hot_keys))
    count = len(records["route"])
    if not len(hot_idx):
        return records
    hot_records = take(records, hot_idx)
    first_idx = hot_idx[np.unique(_find_first_occurrences(hot_records))]
    salts = np.zeros(count, np.int64)
    salts[hot_idx] = hash_document_keys(hot_records) % _NUM_SALTS
    records = take(
        records, np.append(np.arange(count), np.repeat(first_idx, _NUM_SALTS))
    )
    records["route"] += np.append(salts, np.tile(np.arange(_NUM_SALTS), len(first_idx)))
    return records


def _find_first_occurrences(records: Records) -> np.ndarray:
    """For each record, return the index of its seed's first occurrence by id, version and start."""
    groups = find_group_representatives(records["seed"])
    candidates = np.arange(len(records["seed"]))
    for name, dtype in OCCURRENCE_FIELDS.items():
        values = records[name][candidates]
        group_min = np.full(len(groups), np.iinfo(dtype).max, dtype)
        np.minimum.at(group_min, groups[candidates], values)
        candidates = candidates[values == group_min[groups[candidates]]]
    first_by_group = np.empty_like(groups)
    first_by_group[groups[candidates]] = candidates
    return first_by_group[groups]


def _pair_with_first_occurrences(records: Records) -> tuple[np.ndarray, np.ndarray]:
    first_idx = _find_first_occurrences(records)
    duplicate_idx = np.flatnonzero(records["doc_id"][first_idx] < records["doc_id"])
    return duplicate_idx, first_idx[duplicate_idx]


def _find_extensible_runs(
    lengths: Sequence[int],
    min_identity: float,
    records: Records,
    own: np.ndarray,
    sources: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the record pair, offset and length of seed runs that could extend into a passage."""
    (short_len, _, window_len), flanks = lengths, records["flanks"]
    width = flanks.shape[-1]
    runs = [np.empty((3, 0), np.int32)]

    def get_outward_flanks(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([flanks[rows, 0, ::-1], flanks[rows, 1]])

    for batch_start in range(0, len(own), _PAIR_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
        can_extend = can_extend_through_flank(
            get_outward_flanks(own[batch]),
            get_outward_flanks(sources[batch]),
            window_len,
            min_identity,
        )
        # Once a run is twice the flank width, every seed has an identical flank on one side, so
        # any further seeds need no check.
        sizes = records["length"][own[batch]] - short_len + 1
        num_checked = np.minimum(sizes, 2 * width)
        pairs = np.repeat(np.arange(len(sizes)), num_checked)
        shifts = concat_ranges(0, num_checked)
        extends_left = can_extend[np.minimum(shifts, width), pairs]
        is_extensible = (
            extends_left
            | can_extend[
                np.minimum(num_checked[pairs] - 1 - shifts, width), pairs + len(sizes)
            ]
        )
        run_starts = find_run_starts(pairs, is_extensible)
        word_counts = (
            np.diff(run_starts, append=len(is_extensible))
            + (sizes - num_checked)[pairs[run_starts]]
            + short_len
            - 1
        )
        runs.append(
            np.stack(
                [batch_start + pairs[run_starts], shifts[run_starts], word_counts]
            )[:, is_extensible[run_starts]]
        )
    pairs, shifts, word_counts = np.hstack(runs, dtype=np.int32)
    return own[pairs], sources[pairs], shifts, word_counts


def _merge_seed_matches(
    records: Records, own: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, ...]:
    doc_groups = find_group_representatives(hash_document_keys(records))
    starts = records["start"]
    pair_ids = doc_groups[own] * len(doc_groups) + doc_groups[sources]
    run_starts, lengths = merge_overlapping_seeds(
        pair_ids, starts[own], starts[sources], records["length"][own]
    )
    return own[run_starts], sources[run_starts], 0, lengths
