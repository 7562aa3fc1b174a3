"""Find matches for short seeds that no passage from their first source covers.

Each such *uncovered* seed is compared with every earlier source, using the words on its flanks.
Two occurrences are compared only at the start of their run of equal words, so a common line costs
one comparison per pair of documents containing it. For a hot seed, the uncovered occurrences and
the sources are each split into slices, and every pair of slices is compared in a tile, unless both
lie inside the same line. A word repeated many times yields the same seed at every position; those
occurrences are shuffled as one row, and are compared only if their rows have more in common.

Most seeds are shared by chance. A prefilter drops them using a one-byte hash of each nearby word,
so only occurrences that may have a match are shuffled with their full context. No run of equal
words starts inside a stretch of shared phrases, so only its first occurrence (the *leader*) is
prefiltered.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmargin.llm.base.parcels import (
    Records,
    ShufflePass,
    repartition_by_bucket,
    run_in_passes,
    pack,
    read_shuffled_records,
    shuffle_records,
    take,
)
from shelfmargin.llm.base.steps import store
from shelfmargin.llm.base.tasks import (
    Batches,
    slice_batches,
    align_batches_to_groups,
    map_batches,
    find_run_starts,
)
from shelfmargin.llm.base.texts import (
    concat_ranges,
    hash_rows,
    sizes_to_offsets,
    offsets_to_parent_indices,
    gather_windows,
)
from shelfmargin.llm.dedup.chaining import (
    MultisetBitmaps,
    Match,
    chain_through,
    build_length_prefilter,
    prefilter_by_alignment,
    build_repeat_run_prefilter,
    compute_flank_edits,
    filter_by_min_length,
    max_allowed_edits,
    find_surviving_pairs,
)
from shelfmargin.llm.dedup.shared_phrases import (
    OCCURRENCE_FIELDS,
    Outlines,
    SharedPhraseIndex,
    hash_document_keys,
    unpack_word_hashes,
)
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.session import get_shuffle_partitions

_DOCUMENT_KEY = ["doc_id", "version"]
_SOURCE_KEY = ["source_id", "source_version"]
_OCCURRENCE_COLUMNS = ["seed", "start", "size", "before", "is_open", "is_edge"]
_OCCURRENCE_SCHEMA = (
    "doc_id long, version int, seed long, start int, size int, before long, is_open boolean, "
    "is_edge boolean"
)
_UNCOVERED_FIELDS = {
    **OCCURRENCE_FIELDS,
    "tile": np.int64,
    "before": "<u4",
    "is_open": bool,
    "is_edge": bool,
}
_UNCOVERED_RECORD_BYTES = 24
# Above this many occurrences nearly all pass the prefilter by chance, unless there are few pairs
# per occurrence, as inside a common line.
_PREFILTER_OCCURRENCES = 2**9
_PREFILTER_PAIRS = 2**6
_SLICE_BYTES = 2**17
_SLICE_PLACES = 2**12
_GRID_COLUMNS = 2**31
_OCCURRENCES_PER_ROW = 2**5
_IDLE_SEEDS, _IDLE_PLACES = 2**14, 2**5
_PAIR_CACHE_SIZE = 2**12
_PAIR_BATCH_SIZE = 2**16
# With at least this many sources, comparing a block of occurrences against all of them is faster
# than enumerating the pairs.
_SOURCES_PER_BLOCK = 2**7


def find_candidate_starts(
    phrase_index: SharedPhraseIndex,
    covered_df: DataFrame,
    seed_words: int,
    min_words: int,
    min_extension: int,
    min_identity: float,
) -> DataFrame:
    """Return each document's ``starts`` of seeds that may match in :func:`find_later_matches`.

    A passage extends ``min_extension`` words on at least one side of its seed, so an occurrence is
    a candidate only if its alignment with another survives that far. Hot seeds skip the prefilter
    and are handled by the tiled comparison.
    """
    hot_seeds = phrase_index.crowded
    match_params = (seed_words, min_words, min_identity)
    width = max(
        min_extension + max_allowed_edits(min_extension, min_identity),
        min_words - seed_words,
    )
    fields = {**_UNCOVERED_FIELDS, "shift": np.int32, "flanks": (np.uint8, (2, width))}
    estimated_bytes = phrase_index.stretches * _UNCOVERED_RECORD_BYTES

    def prefilter(batches: Batches) -> Iterator[Records]:
        for records in read_shuffled_records(batches, fields):
            leaders = take(records, np.flatnonzero(records["shift"] == 0))
            yield _route_by_document(
                _find_edge_seed_occurrences(
                    take(records, np.flatnonzero(records["shift"])), leaders
                )
            )
            yield _route_by_document(
                _filter_by_passage_length(
                    _filter_by_alignment_reach(leaders, min_extension, min_identity),
                    *match_params,
                )
            )

    def run_prefilter_pass(turn: ShufflePass) -> DataFrame:
        generate_occurrences = partial(
            _generate_flanked_occurrences, seed_words, width, hot_seeds, turn
        )
        outlines_df = phrase_index.outlines.select(*_DOCUMENT_KEY, "words", "marks")
        outlines_df = outlines_df.join(
            covered_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
        )
        return pack(
            shuffle_records(outlines_df, generate_occurrences, fields, turn.size),
            prefilter,
            OCCURRENCE_FIELDS,
            estimated_bytes,
        )

    def extract_hot_occurrences(batches: Batches) -> Iterator[Records]:
        for outlines in Outlines.read(batches, seed_words):
            is_hot = np.isin(outlines.phrases_at(outlines.leaders), hot_seeds)
            positions = concat_ranges(outlines.leaders[is_hot], outlines.sizes[is_hot])
            yield _route_by_document(outlines.places(positions))

    def collect_starts(batches: Batches) -> Iterator[list]:
        return map(
            _group_starts_by_document, read_shuffled_records(batches, OCCURRENCE_FIELDS)
        )

    occurrences_df = run_in_passes(
        run_prefilter_pass,
        estimated_bytes + phrase_index.stretches * 2 * width,
        phrase_index.room,
    )
    if len(hot_seeds):
        occurrences_df = occurrences_df.union(
            pack(
                phrase_index.outlines,
                extract_hot_occurrences,
                OCCURRENCE_FIELDS,
                estimated_bytes,
            )
        )
    return map_batches(
        repartition_by_bucket(occurrences_df),
        collect_starts,
        "doc_id long, version int, starts array<int>",
    )


def find_later_matches(
    documents_df: DataFrame, seed_words: int, min_words: int, min_identity: float
) -> DataFrame:
    """Return the matches of passages through seeds outside the already covered ``spans``.

    Besides ``spans``, ``documents_df`` must have each document's hashed ``words`` and its
    ``starts`` from :func:`find_candidate_starts`.
    """
    occurrences_df = _find_uncovered_occurrences(
        documents_df, seed_words, _context_width(min_words)
    )
    compare = partial(
        _compare_occurrences,
        length=seed_words,
        min_words=min_words,
        min_identity=min_identity,
    )
    schema = (
        "doc_id long, version int, start int, source_id long, source_version int, "
        "source_start int, run int, matches array<struct<start int, source_start int, length int>>"
    )
    source_window = Window.partitionBy(*_DOCUMENT_KEY, "start").orderBy(
        *_SOURCE_KEY, "source_start"
    )
    max_previous_run = F.max("run").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Keep a later source only if its run includes seeds that the earlier sources' runs do not.
    return (
        map_batches(_tiles(occurrences_df), compare, schema)
        .withColumn("so_far", F.coalesce(max_previous_run, F.lit(0)))
        .filter(F.col("run") > F.col("so_far"))
        .select(*_DOCUMENT_KEY, *_SOURCE_KEY, F.inline("matches"))
    )


def _generate_flanked_occurrences(
    length: int, width: int, crowded: np.ndarray, turn: ShufflePass, batches: Batches
) -> Iterator[Records]:
    """Yield leaders and edges (``shift`` words after their leader), keyed by the leader's phrase."""
    for outlines in Outlines.read(batches, length):
        is_uncovered, is_edge = _flag_uncovered_seeds(
            outlines.batch["spans"], outlines.offsets, length
        )
        is_selected = is_edge & outlines.is_shared
        is_selected[outlines.leaders] = True
        positions = np.flatnonzero(is_selected)
        leaders = outlines.leaders[
            outlines.leaders.searchsorted(positions, "right") - 1
        ]
        seeds = outlines.phrases_at(leaders)
        pass_indices = np.flatnonzero(turn.takes(seeds) & ~np.isin(seeds, crowded))
        positions = positions[pass_indices]
        leaders = leaders[pass_indices]
        seeds = seeds[pass_indices]
        occurrences = outlines.places(positions)
        # Two documents have the same word before a seed only if they share the phrase starting there.
        follows_shared = (occurrences["start"] > 0) & outlines.is_shared[positions - 1]
        prev_hashes = np.where(
            follows_shared,
            outlines.phrases_at(positions - 1),
            hash_document_keys(occurrences),
        )
        yield occurrences | {
            "tile": seeds,
            "before": prev_hashes.astype("<u4"),
            "is_open": is_uncovered[positions],
            "is_edge": is_edge[positions],
            "shift": (positions - leaders).astype(np.int32),
            "flanks": outlines.flanks(positions, length, width),
            "route": seeds,
        }


def _route_by_document(places: Records) -> Records:
    return {name: places[name] for name in OCCURRENCE_FIELDS} | {
        "route": hash_document_keys(places)
    }


def _group_starts_by_document(places: Records) -> list:
    order = np.lexsort([places["version"], places["doc_id"]])
    doc_ids, versions, starts = (places[name][order] for name in OCCURRENCE_FIELDS)
    group_starts = find_run_starts(doc_ids, versions)
    offsets = np.append(group_starts, len(starts)).astype(np.int32)
    return [
        doc_ids[group_starts],
        versions[group_starts],
        pa.ListArray.from_arrays(offsets, starts),
    ]


def _find_edge_seed_occurrences(edges: Records, leaders: Records) -> Records:
    """Return all occurrences of each seed at an edge inside a stretch, if it has more than two."""
    tiles, shifts = np.unique(np.stack([edges["tile"], edges["shift"]]), axis=1)
    order = np.argsort(leaders["tile"])
    group_starts, group_ends = (
        leaders["tile"].searchsorted(tiles, side, order) for side in ("left", "right")
    )
    counts = np.where(group_ends - group_starts > 2, group_ends - group_starts, 0)
    indices = order[concat_ranges(group_starts, counts)]
    occurrences = {name: leaders[name][indices] for name in OCCURRENCE_FIELDS}
    occurrences["start"] += np.repeat(shifts, counts)
    return occurrences


def _filter_by_alignment_reach(
    places: Records, min_extension: int, min_identity: float
) -> Records:
    """Keep occurrences in a pair whose alignment survives ``min_extension`` words on either side.

    The result may include false positives.
    """
    order = np.argsort(places["tile"])
    group_starts = find_run_starts(places["tile"][order])
    prev_hashes = places["before"][order]
    counts = np.diff(group_starts, append=len(order))
    prev_differs = np.minimum.reduceat(
        prev_hashes, group_starts
    ) != np.maximum.reduceat(prev_hashes, group_starts)
    has_run_start = prev_differs | np.logical_or.reduceat(
        places["is_edge"][order], group_starts
    )
    # With only two occurrences, one is the first source and the other was already compared with it.
    is_candidate = has_run_start & (counts > 2)
    places = take(places, order[np.repeat(is_candidate, counts)])
    keep_mask = np.repeat(
        counts[is_candidate] > _PREFILTER_OCCURRENCES, counts[is_candidate]
    )
    keep_mask[keep_mask] = _has_many_pairs(take(places, np.flatnonzero(keep_mask)))
    flanks = _orient_flanks(places)
    bitmaps = [MultisetBitmaps(flank[:min_extension]) for flank in flanks]
    min_equal_words = min_extension - max_allowed_edits(min_extension, min_identity)
    pair_buffers = [[], []]

    def align_and_flush(flank: np.ndarray, buffer: list[np.ndarray]) -> None:
        pairs = np.hstack(buffer)
        keep_mask[
            pairs[:, find_surviving_pairs(flank, *pairs, min_extension, min_identity)]
        ] = True
        buffer.clear()

    remaining = {
        **places,
        "is_open": places["is_open"] & ~keep_mask,
        "is_holder": ~keep_mask,
    }
    for queries, sources in _pairs(remaining):
        undecided = np.flatnonzero(~(keep_mask[queries] & keep_mask[sources]))
        queries = queries[undecided]
        sources = sources[undecided]
        for flank, bitmap, buffer in zip(flanks, bitmaps, pair_buffers):
            similar = np.flatnonzero(
                bitmap.most_in_common(queries, sources) >= min_equal_words
            )
            if len(similar):
                buffer.append(np.stack([queries[similar], sources[similar]]))
            if sum(chunk.size for chunk in buffer) >= _PAIR_BATCH_SIZE:
                align_and_flush(flank, buffer)
    for flank, buffer in zip(flanks, pair_buffers):
        if buffer:
            align_and_flush(flank, buffer)
    return take(places, np.flatnonzero(keep_mask))


def _filter_by_passage_length(
    places: Records, length: int, min_words: int, min_identity: float
) -> Records:
    """Keep occurrences in a pair whose flanks could form a long enough passage.

    The result may include false positives. A shared line extends an alignment a long way, but
    rarely makes a whole passage. Seeds that fill several tiles, and runs of a repeated word, skip
    this filter and are handled by the tiled comparison.
    """
    _, seed_indices, seed_counts = np.unique(
        places["tile"], return_inverse=True, return_counts=True
    )
    is_deferred = seed_counts > _SLICE_PLACES
    match_params = (length, min_words, min_identity)
    is_deferred[seed_indices[places["before"] == places["tile"].astype("<u4")]] = True
    indices = np.flatnonzero(~is_deferred[seed_indices])
    keep_mask = is_deferred[seed_indices]
    indices = indices[np.argsort(places["doc_id"][indices])]
    remaining = take(places, indices) | {"is_holder": np.ones(len(indices), bool)}
    flanks = _orient_flanks(remaining)
    candidates = _generate_block_pairs(remaining, np.arange(len(indices)))
    length_prefilter = build_length_prefilter(flanks, *match_params)
    for pairs in _batch_pairs(
        _filter_run_start_pairs(remaining, length_prefilter(*chunk))
        for chunk in candidates
    ):
        pairs = pairs[:, ~keep_mask[indices[pairs]].all(axis=0)]
        keep_mask[
            indices[pairs[:, prefilter_by_alignment(flanks, pairs, *match_params)]]
        ] = True
    return take(places, np.flatnonzero(keep_mask))


def _orient_flanks(places: Records) -> list[np.ndarray]:
    """Return the left and right ``flanks``, one column per occurrence, nearest word first."""
    flanks = places["flanks"]
    return [
        np.ascontiguousarray(flank.T) for flank in (flanks[:, 0, ::-1], flanks[:, 1])
    ]


def _has_many_pairs(places: Records) -> np.ndarray:
    """Return a mask of the occurrences whose seed has too many pairs to enumerate."""
    _, queries, _, range_sizes = _find_partner_ranges(
        {**places, "is_holder": np.ones(len(places["tile"]), bool)}
    )
    _, seed_indices, seed_counts = np.unique(
        places["tile"], return_inverse=True, return_counts=True
    )
    pair_counts = np.bincount(
        seed_indices[queries], range_sizes.sum(axis=1), len(seed_counts)
    )
    return (pair_counts > _PREFILTER_PAIRS * seed_counts)[seed_indices]


def _find_uncovered_occurrences(
    documents_df: DataFrame, length: int, margin: int
) -> DataFrame:
    """Return uncovered seeds and their earlier sources, with the hashed ``words`` within the margin.

    Each row represents ``size`` consecutive occurrences of the same seed that are either all
    uncovered or all covered.
    """
    extract = partial(
        _extract_occurrences,
        length=length,
        idle=_find_skippable_seeds(documents_df, length),
    )
    occurrences_df = store(map_batches(documents_df, extract, _OCCURRENCE_SCHEMA))
    seeds_df = store(_find_uncovered_seeds(occurrences_df))
    candidates_df = store(
        hot_key_join(
            occurrences_df,
            Lookup(seeds_df, ["seed"], "inner", unique=True, row_counts="places"),
        )
        .filter("is_open OR doc_id < last_open_id")
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct(*_OCCURRENCE_COLUMNS, *_grid_coordinates())).alias(
                "places"
            )
        )
    )
    joined_df = documents_df.select(*_DOCUMENT_KEY, "words").join(
        candidates_df.hint("shuffle_hash"), _DOCUMENT_KEY
    )
    attach_context = partial(_attach_context_words, length=length, margin=margin)
    schema = f"{_OCCURRENCE_SCHEMA}, row long, rows long, column long, columns long, words binary"
    return map_batches(joined_df, attach_context, schema)


def _find_skippable_seeds(documents_df: DataFrame, length: int) -> np.ndarray:
    """Return the most frequent seeds that :func:`_find_uncovered_seeds` would discard.

    These occur, for example, inside a heavily duplicated passage. Skipping them saves one row per
    occurrence and does not affect the results.
    """
    aggregations = [
        ("seed", "count"),
        ("word", "min"),
        ("word", "max"),
        ("id", "min"),
        ("open", "max"),
    ]

    def pre_aggregate(batches: Batches) -> Iterator[list]:
        for (
            doc_ids,
            _,
            seeds,
            _,
            sizes,
            prev_hashes,
            is_uncovered,
            is_edge,
        ) in _extract_occurrences(batches, length, []):
            words = np.where(is_edge | (sizes > 1), -1, prev_hashes)
            columns = dict(
                seed=seeds,
                word=words,
                id=doc_ids,
                open=pc.if_else(is_uncovered, doc_ids, None),
            )
            seed_stats = (
                pa.table(columns)
                .group_by("seed", use_threads=False)
                .aggregate(aggregations)
            )
            yield [
                seed_stats[name].combine_chunks()
                for name in ["seed", *map("_".join, aggregations)]
            ]

    schema = (
        "seed long, places long, low long, high long, first_id long, last_open_id long"
    )
    has_run_start = (F.min("low") < 0) | (F.min("low") != F.max("high"))
    is_uncovered = F.coalesce(
        has_run_start & (F.min("first_id") < F.max("last_open_id")), F.lit(False)
    )
    skippable_df = (
        map_batches(documents_df, pre_aggregate, schema)
        .groupBy("seed")
        .agg(F.sum("places").alias("places"), is_uncovered.alias("is_open"))
        .filter(~F.col("is_open") & (F.col("places") > _IDLE_PLACES))
        .orderBy(F.desc("places"))
    )
    return np.array([row.seed for row in skippable_df.take(_IDLE_SEEDS)], np.int64)


def _find_uncovered_seeds(places: DataFrame) -> DataFrame:
    """Return the seeds where an uncovered occurrence starts a run, with their occurrence counts.

    ``usual`` holds the counts for occurrences that only continue a run from the most frequent
    preceding word.
    """
    word_stats_df = places.groupBy("seed", _continuation_key().alias("word")).agg(
        F.count("*").alias("places"),
        F.count_if("is_open").alias("open_places"),
        F.min("doc_id").alias("first_id"),
        F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("last_open_id"),
    )
    continuation_stats = F.when(
        F.col("word").isNotNull(), F.struct("places", "open_places", "word")
    )
    return (
        word_stats_df.groupBy("seed")
        .agg(
            F.sum("places").alias("places"),
            F.sum("open_places").alias("open_places"),
            F.min("first_id").alias("first_id"),
            F.max("last_open_id").alias("last_open_id"),
            F.max(continuation_stats).alias("usual"),
        )
        .filter("NOT usual.places <=> places AND first_id < last_open_id")
    )


def _continuation_key() -> Column:
    """Return a key shared by rows that start no run of equal words together. Null never matches."""
    return F.when(~F.col("is_edge") & (F.col("size") == 1), F.col("before"))


def _grid_coordinates() -> Iterator[Column]:
    """Yield an occurrence's ``row`` and ``column``, and how many ``rows`` and ``columns`` it spans.

    If most occurrences of a hot seed follow the same word (``usual``), they get the last slices and
    are compared only with the other occurrences.
    """
    is_split = (F.col("places") > _SLICE_PLACES) & (
        2 * F.col("usual.places") > F.col("places")
    )
    is_majority = is_split & (_continuation_key() == F.col("usual.word"))
    salt = F.hash(*_DOCUMENT_KEY, "start")
    for axis, count_col in [("row", "open_places"), ("column", "places")]:
        majority_count = F.when(is_split, F.col("usual")[count_col]).otherwise(0)
        majority_slices, other_slices = (
            F.ceil(size / _SLICE_PLACES)
            for size in (majority_count, F.col(count_col) - majority_count)
        )
        num_slices = F.greatest(
            F.when(is_majority, majority_slices).otherwise(other_slices), F.lit(1)
        )
        yield (
            F.when(is_majority, other_slices).otherwise(0) + F.pmod(salt, num_slices)
        ).alias(axis)
        yield F.when(is_majority, other_slices).otherwise(
            other_slices + majority_slices
        ).alias(f"{axis}s")


def _tiles(places: DataFrame) -> DataFrame:
    """Replicate occurrences across their seed's grid and repartition by tile.

    An occurrence is a query (``is_open``) along one row and a source (``is_holder``) along one
    column.
    """
    width = F.lit(_GRID_COLUMNS)
    row = F.col("row")
    column = F.col("column")
    row_cells = F.sequence(row * width, row * width + F.col("columns") - 1)
    column_cells = F.sequence(column, F.col("rows") * width - 1, width)
    cells = F.array_union(
        F.when(F.col("is_open"), row_cells).otherwise(F.array()),
        F.when(F.col("rows") > 0, column_cells).otherwise(F.array()),
    )
    return (
        places.withColumn("cell", F.explode(cells))
        .withColumn(
            "is_open", F.col("is_open") & (F.expr(f"cell DIV {_GRID_COLUMNS}") == row)
        )
        .withColumn("is_holder", F.col("cell") % width == column)
        .withColumn("tile", F.xxhash64("seed", "cell"))
        .drop("seed", "cell", "row", "rows", "column", "columns")
        .repartition(get_shuffle_partitions(places.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )


def _extract_occurrences(
    batches: Batches, length: int, idle: ArrayLike
) -> Iterator[list]:
    for batch in filter(len, batches):
        hashes, offsets = unpack_word_hashes(batch)
        rows = pc.list_parent_indices(batch["starts"]).to_numpy()
        starts = batch["starts"].flatten().to_numpy()
        positions, order = np.unique(offsets[rows] + starts, return_index=True)
        rows, starts = rows[order], starts[order]
        is_uncovered, is_edge = (
            mask[positions]
            for mask in _flag_uncovered_seeds(batch["spans"], offsets, length)
        )
        prev_hashes = np.where(
            starts > 0, hashes[positions - 1].astype("<u4").astype(np.int64), 2**32
        )
        seeds = hash_rows(gather_windows(hashes, positions, length))
        island_ids = positions - np.arange(len(positions))
        run_starts = find_run_starts(
            rows, seeds, island_ids, is_uncovered, np.cumsum(is_edge)
        )
        index_in_run = concat_ranges(0, np.diff(run_starts, append=len(rows)))
        run_starts = np.flatnonzero(index_in_run % _OCCURRENCES_PER_ROW == 0)
        sizes = np.diff(run_starts, append=len(rows)).astype(np.int32)
        keep_mask = ~np.isin(seeds[run_starts], idle)
        run_starts = run_starts[keep_mask]
        sizes = sizes[keep_mask]
        key_columns = batch.select(_DOCUMENT_KEY).take(rows[run_starts]).columns
        attributes = (
            prev_hashes[run_starts],
            is_uncovered[run_starts],
            is_edge[run_starts],
        )
        yield [*key_columns, seeds[run_starts], starts[run_starts], sizes, *attributes]


def _flag_uncovered_seeds(
    spans: pa.Array, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over word positions: the seed there is uncovered, and it is an edge.

    An edge is an uncovered seed with no uncovered seed starting one word earlier in its document.
    """
    is_word_uncovered = np.ones(offsets[-1], bool)
    flat_spans = spans.flatten()
    doc_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    for start, end in zip(
        *(doc_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end"))
    ):
        is_word_uncovered[start:end] = False
    is_seed_uncovered = is_word_uncovered.copy()
    for shift in range(1, length):
        is_seed_uncovered[:-shift] |= is_word_uncovered[shift:]
    follows_uncovered = np.append(False, is_seed_uncovered)
    follows_uncovered[offsets] = False
    return is_seed_uncovered, is_seed_uncovered & ~follows_uncovered[:-1]


def _attach_context_words(batches: Batches, length: int, margin: int) -> Iterator[list]:
    """Yield each occurrence row with its surrounding words, zero-padded past the ends of the text."""
    for batch in slice_batches(batches, "words", _SLICE_BYTES):
        hashes, offsets = unpack_word_hashes(batch)
        padded = np.insert(
            np.maximum(hashes, 1), np.repeat(offsets, margin), 0
        ).tobytes()
        rows = pc.list_parent_indices(batch["places"]).to_numpy()
        occurrences = batch["places"].flatten()
        starts = 4 * (
            offsets[rows] + margin * rows + occurrences.field("start").to_numpy()
        )
        ends = starts + 4 * (
            occurrences.field("size").to_numpy() - 1 + length + 2 * margin
        )
        contexts = [
            padded[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield [
            *batch.select(_DOCUMENT_KEY).take(rows).columns,
            *occurrences.flatten(),
            contexts,
        ]


def _context_width(min_words: int) -> int:
    """Return the number of context words shuffled with an occurrence on each side."""
    return 2 * min_words


def _compare_occurrences(
    batches: Batches, length: int, min_words: int, min_identity: float
) -> Iterator[list]:
    match_params = (length, min_words, min_identity)
    margin = _context_width(min_words)

    # Cached because periodic text has the same context at every repetition.
    @lru_cache(_PAIR_CACHE_SIZE)
    def find_matches(*contexts: bytes) -> list[Match]:
        return chain_through(
            *(np.frombuffer(context, "<u4") for context in contexts), *match_params
        )

    for batch in align_batches_to_groups(batches, "tile"):
        words, offsets = unpack_word_hashes(batch)
        # Use 16-bit codes: with one byte per word, runs of different words would collide too often.
        codes = np.maximum(words.astype(np.uint16), words != 0)
        rows = {
            name: np.asarray(batch[name])
            for name in batch.schema.names
            if name != "words"
        }
        rows["at"] = offsets[:-1] + margin
        rows = take(
            rows, np.lexsort([rows[name] for name in reversed(OCCURRENCE_FIELDS)])
        )
        occurrences = _expand_occurrences(rows, words)
        flanks = _extract_flanks(
            codes, occurrences["at"], occurrences["at"] + length, margin
        )
        candidates = _generate_candidate_pairs(rows, codes, margin, *match_params)
        length_prefilter = build_length_prefilter(flanks, *match_params)
        longest_runs = np.zeros(len(occurrences["at"]), int)
        results = []
        for pairs in _batch_pairs(
            _filter_run_start_pairs(occurrences, length_prefilter(*chunk))
            for chunk in candidates
        ):
            edits = (
                compute_flank_edits(flank, *pairs, min_identity) for flank in flanks
            )
            for query, source in sorted(
                pairs[:, filter_by_min_length(*edits, *match_params)].T.tolist()
            ):
                positions, starts = (
                    occurrences[name][[query, source]] for name in ("at", "start")
                )
                query_words, source_words = (
                    words[pos - margin : pos + length + margin] for pos in positions
                )
                run_length = int(
                    np.append(
                        ((query_words == source_words) & (query_words != 0))[margin:],
                        False,
                    ).argmin()
                )
                if run_length > longest_runs[query] and (
                    matches := find_matches(
                        query_words.tobytes(), source_words.tobytes()
                    )
                ):
                    longest_runs[query] = run_length
                    matches = np.add(matches, [*(starts - margin), 0])
                    results.append(
                        (query, source, run_length, list(map(tuple, matches.tolist())))
                    )
        if results:
            *pairs, run_lengths, chains = map(list, zip(*results))
            yield [
                *(
                    occurrences[name][indices]
                    for indices in pairs
                    for name in OCCURRENCE_FIELDS
                ),
                run_lengths,
                chains,
            ]


def _expand_occurrences(rows: Records, words: np.ndarray) -> Records:
    """Expand run-length encoded rows into single occurrences. ``at`` is the index into ``words``."""
    occurrences = take(rows, offsets_to_parent_indices(sizes_to_offsets(rows["size"])))
    shifts = concat_ranges(0, rows["size"])
    occurrences["at"] += shifts
    occurrences["start"] += shifts
    occurrences["is_edge"] &= shifts == 0
    occurrences["before"] = np.where(
        shifts == 0, occurrences["before"], words[occurrences["at"] - 1]
    )
    return occurrences


def _extract_flanks(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the codes before and after each range, one column per range, nearest code first."""
    flanks = np.empty((2, width, len(starts)), codes.dtype)
    chunk_size = _PAIR_BATCH_SIZE // width + 1
    for chunk in (
        slice(offset, offset + chunk_size)
        for offset in range(0, len(starts), chunk_size)
    ):
        flanks[0, ::-1, chunk] = gather_windows(codes, starts[chunk] - width, width).T
        flanks[1, :, chunk] = gather_windows(codes, ends[chunk], width).T
    return flanks


def _generate_candidate_pairs(
    rows: Records,
    codes: np.ndarray,
    margin: int,
    length: int,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and source index arrays that broadcast to a superset of the pairs to compare.

    Queries are the uncovered occurrences. All pairs for a given query are in the same chunk.
    """
    positions, sizes = rows["at"], rows["size"]
    is_run = (gather_windows(codes, positions, length) == codes[positions, None]).all(
        axis=1
    )
    row_offsets = sizes_to_offsets(sizes)
    run_rows = np.flatnonzero(is_run)
    other_rows = np.flatnonzero(~is_run)
    positions = positions[run_rows]
    lengths = sizes[run_rows] - 1 + length
    flanks = _extract_flanks(codes, positions, positions + lengths, margin)
    run_prefilter = build_repeat_run_prefilter(
        flanks, codes[positions], lengths, min_words, min_identity
    )
    run_pairs = _generate_run_pairs(
        take(rows, run_rows), row_offsets[run_rows], run_prefilter
    )
    return chain(
        run_pairs,
        _generate_block_pairs(take(rows, other_rows), row_offsets[other_rows]),
    )


def _generate_run_pairs(
    rows: Records,
    row_offsets: np.ndarray,
    prefilter: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each two similar rows, pair the first occurrence of each with all those of the other."""
    # Rows with the same preceding word still start a run of equal words at any nonzero offset.
    prev_hashes = np.where(
        rows["size"] > 1, 2**32 + 1 + np.arange(len(row_offsets)), rows["before"]
    )
    for queries, sources in starmap(prefilter, _pairs({**rows, "before": prev_hashes})):
        counts = rows["size"][queries] + rows["size"][sources] - 1
        query_starts = find_run_starts(queries)
        chunk_starts = query_starts[
            find_run_starts(sizes_to_offsets(counts)[query_starts] // _PAIR_BATCH_SIZE)
        ]
        for chunk in starmap(slice, pairwise([*chunk_starts, len(queries)])):
            diagonals = concat_ranges(1 - rows["size"][queries[chunk]], counts[chunk])
            query_offsets, source_offsets = (
                np.repeat(row_offsets[indices[chunk]], counts[chunk])
                for indices in (queries, sources)
            )
            yield query_offsets + np.maximum(
                -diagonals, 0
            ), source_offsets + np.maximum(diagonals, 0)


def _generate_block_pairs(
    rows: Records, places: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`_pairs`, but cross join queries that pair with most of a large tile to its sources."""
    should_enumerate = rows["is_open"].copy()
    order = np.argsort(rows["tile"], kind="stable")
    tile_offsets = np.append(find_run_starts(rows["tile"][order]), len(order))
    for tile_index in np.flatnonzero(np.diff(tile_offsets) >= _SOURCES_PER_BLOCK):
        tile_rows = order[tile_offsets[tile_index] : tile_offsets[tile_index + 1]]
        _, group_ids, counts = np.unique(
            rows["before"][tile_rows], return_inverse=True, return_counts=True
        )
        block_queries = tile_rows[
            should_enumerate[tile_rows]
            & (rows["is_edge"][tile_rows] | (2 * counts[group_ids] < len(tile_rows)))
        ]
        tile_sources = tile_rows[rows["is_holder"][tile_rows]]
        block_size = _PAIR_BATCH_SIZE // len(tile_rows) + 1
        should_enumerate[block_queries] = False
        # Group the edges together, since most start a text and have no preceding words to compare.
        block_queries = block_queries[
            np.argsort(rows["is_edge"][block_queries], kind="stable")
        ]
        for offset in range(0, len(block_queries), block_size):
            block = block_queries[offset : offset + block_size]
            yield places[block, None], places[tile_sources[tile_sources < block.max()]]
    for queries, sources in _pairs({**rows, "is_open": should_enumerate}):
        yield places[queries], places[sources]


def _filter_run_start_pairs(places: Records, pairs: np.ndarray) -> np.ndarray:
    """Keep pairs that have an earlier source and were not already compared at the previous word."""
    (query_id, source_id), (query_prev, source_prev) = (
        places["doc_id"][pairs],
        places["before"][pairs],
    )
    return pairs[
        :,
        (source_id < query_id)
        & ((query_prev != source_prev) | places["is_edge"][pairs[0]]),
    ]


def _batch_pairs(pairs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer pairs (one per column) into batches large enough to align at once."""
    buffer, size = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        size += chunk.size
        if size >= _PAIR_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _find_partner_ranges(places: Records) -> tuple[np.ndarray, ...]:
    """Return a sort order, the query indices, and the starts and sizes of two ranges per query.

    The ranges index into the sort order and cover the sources with which the query starts a run.
    """
    names = ["tile", "before", "is_open", "is_holder", "is_edge"]
    tile, prev_hashes, is_uncovered, is_source, is_edge = (
        places[name] for name in names
    )
    # Composite sort key: each tile's sources get their own key range, ordered by preceding word.
    tile_stride = 2**33
    tile_base = np.unique(tile, return_inverse=True)[1] * tile_stride
    sort_keys = np.where(is_source, tile_base + prev_hashes, -1)
    order = np.argsort(sort_keys)
    queries = np.flatnonzero(is_uncovered)
    bounds = np.column_stack(
        [
            tile_base,
            tile_base + prev_hashes,
            tile_base + prev_hashes + ~is_edge,
            tile_base + tile_stride,
        ]
    )
    bounds = np.searchsorted(sort_keys[order], bounds[queries])
    return order, queries, bounds[:, ::2], bounds[:, 1::2] - bounds[:, ::2]


def _pairs(places: Records) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of uncovered seeds and all earlier sources with which they start a run."""
    order, queries, range_starts, range_sizes = _find_partner_ranges(places)
    doc_ids = places["doc_id"]
    pair_counts = range_sizes.sum(axis=1)
    chunk_starts = find_run_starts(
        sizes_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE
    )
    for start, end in pairwise([*chunk_starts, len(queries)]):
        query_rows = np.repeat(queries[start:end], pair_counts[start:end])
        source_rows = order[
            concat_ranges(
                range_starts[start:end].ravel(), range_sizes[start:end].ravel()
            )
        ]
        is_earlier = doc_ids[source_rows] < doc_ids[query_rows]
        yield query_rows[is_earlier], source_rows[is_earlier]
