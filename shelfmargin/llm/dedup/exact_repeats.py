"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of the minimum length that counts as a repeat. Each window has an
*anchor*, a content-defined substring of it, so identical windows have identical anchors. Adjacent
windows with the same anchor form a *segment*.

1. Count the anchors. A segment whose anchor occurs once cannot contain a repeat and is dropped.
2. Shuffle the remaining segments of each anchor to one shard, then deduplicate and count them.
3. Build a suffix array per shard. Adjacent suffixes with a common prefix of at least the window
   length are repeats. Hashes are only used for partitioning; matching compares the actual bytes.

Adjacent segments overlap by almost a full window, so a rare anchor's segments are partitioned by
its *home*, one of the text blocks in which it occurs. Most anchors of a copied passage get the same
home, which keeps their segments adjacent and lets shuffle compression remove the overlap. The
shard's suffix array also stores the overlap only once.

A skewed anchor has too many distinct segments, for example at the edges of a very common passage.
Its segments are deduplicated and split again with longer anchors. The longest anchor is the window
itself, which is unique to that window's content.

A passage of short words can be long in words but short in bytes. These passages are found by
running the same steps on strings in which each word is encoded as four bytes. Byte and word anchors
are both counted first, so a single shuffle joins each text with all of its candidate segments.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.llm.base.parcels import to_binary_array
from shelfmargin.llm.base.rows import doc_id, unwrap_rows, text_or_empty, wrap_rows
from shelfmargin.llm.base.steps import store, store_with_metrics, store_result
from shelfmargin.llm.base.tasks import (
    Batches,
    slice_batches,
    align_batches_to_groups,
    map_batches,
    map_values,
    find_run_starts,
)
from shelfmargin.llm.base.texts import (
    GOLDEN_RATIO_64,
    Texts,
    read_uint64_windows,
    hash_rows,
    sizes_to_offsets,
    offsets_to_parent_indices,
    mix64,
    window_argmin,
    gather_windows,
)
from shelfmargin.llm.dedup.spans import merge_spans, split_around_spans
from shelfmargin.llm.dedup.suffix_array import SuffixArray
from shelfmargin.operators.combining import with_pushdown_barrier, union_labelled
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.session import get_shuffle_partitions

# Rows with the same id and text are treated as one document when computing spans.
_DOCUMENT_KEY = ["id_hash", "text_hash"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SEGMENT_COLUMNS = ["skip", "size", "anchor", "home"]
_SLICE_BYTES = 2**22
_WINDOW_BATCH_SIZE = 2**16
_SHARD_BYTES = 2**18
_CODE_BYTES = 4
# Periodic text has the same anchor throughout, so split it into segments of about this many windows.
_PERIODIC_WINDOWS = 1024
# Caps the segments a home receives for each anchor in its text block, regardless of the corpus.
_RARE_ANCHOR_THRESHOLD = 16
_STRETCH_BYTES = 2**12


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    max_variants: int = 512,
    min_words: int | None = None,
) -> DataFrame:
    """Add the repeated byte ``spans`` of ``text`` and the ``kept_bytes`` outside those spans.

    A byte is repeated if it is part of a substring of length ``min_bytes`` that also occurs in
    another row or elsewhere in the same text, including overlaps. Every occurrence is reported,
    including the first. ``max_variants`` limits the distinct segments per anchor in a shard, which
    bounds task memory; it does not affect the result.

    If ``min_words`` is set, also add ``word_spans``: the zero-based ranges of words in a repeated
    run of that many words, regardless of byte length. Words are split on ASCII whitespace and
    compared by a 32-bit hash. This does not affect ``spans`` or ``kept_bytes``.

    Returns one row per input row. Other columns are preserved unless an output column has the same
    name. Null text is treated as empty. Ids may be null or duplicated, and duplicate rows count as
    repeats.
    """
    spans_df = _with_spans(documents, min_bytes, max_variants, min_words)
    kept_bytes = F.coalesce(
        _apply_to_spans(_remove_byte_spans, "binary", "spans"),
        _text_to_binary(F.col("row.text")),
    )
    span_cols = {name: F.coalesce(name, F.array()) for name in _span_columns(min_words)}
    return unwrap_rows(spans_df, **span_cols, kept_bytes=kept_bytes)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    max_variants: int = 512,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text`` and drop rows that become empty.

    If ``min_words`` is set, word spans are also removed. Both span types are computed on the input.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. Texts
    without repeats, including null and empty ones, and all other columns are unchanged.
    """
    spans_df = _with_spans(documents, min_bytes, max_variants, min_words)
    remaining_text = _apply_to_spans(
        _remove_text_spans, "string", *_span_columns(min_words)
    )
    cleaned_df = with_pushdown_barrier(
        spans_df.select("row", remaining_text.alias("rest"))
    )
    retained_df = cleaned_df.filter(~F.col("rest").eqNullSafe(""))
    return unwrap_rows(retained_df, text=F.coalesce("rest", "row.text"))


def _span_columns(min_words: int | None) -> list[str]:
    return ["spans"] if min_words is None else ["spans", "word_spans"]


def _with_spans(
    documents: DataFrame, min_bytes: int, max_variants: int, min_words: int | None
) -> DataFrame:
    """Return the wrapped rows with one column per span type, null where a row has no such spans."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    key_cols = {
        "id_hash": F.xxhash64(doc_id()),
        "text_hash": F.xxhash64(text_or_empty()),
    }
    strings = wrap_rows(
        documents, **key_cols, start=F.lit(0), bytes=_text_to_binary(F.col("text"))
    ).drop("row")
    spark = documents.sparkSession
    spans_df = store_result(
        spark, partial(_find_all_spans, strings, min_bytes, max_variants, min_words)
    )
    return wrap_rows(documents, **key_cols).join(
        spans_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    )


def _find_all_spans(
    strings: DataFrame, min_bytes: int, max_variants: int, min_words: int | None
) -> DataFrame:
    def find_candidates(window_bytes: int, in_words: bool) -> tuple[DataFrame, int]:
        return _find_shared_segments(
            strings,
            window_bytes,
            _anchor_lengths(window_bytes)[0],
            max_variants,
            in_words,
        )

    byte_candidates_df, max_byte_anchor_count = find_candidates(
        min_bytes, in_words=False
    )
    if min_words is None:
        joined_df = _join_segments_to_texts(
            strings, _DOCUMENT_KEY, wanted=byte_candidates_df
        )
        return _find_byte_spans(
            joined_df, max_byte_anchor_count, min_bytes, max_variants
        )
    word_candidates_df, max_word_anchor_count = find_candidates(
        _CODE_BYTES * min_words, in_words=True
    )
    joined_df = store(
        _join_segments_to_texts(
            strings,
            _DOCUMENT_KEY,
            wanted=byte_candidates_df,
            wanted_words=word_candidates_df,
        )
    )
    materialize = partial(store_result, strings.sparkSession)
    byte_spans_df = materialize(
        partial(
            _find_byte_spans, joined_df, max_byte_anchor_count, min_bytes, max_variants
        )
    )
    word_spans_df = materialize(
        partial(
            _find_word_spans, joined_df, max_word_anchor_count, min_words, max_variants
        )
    )
    return byte_spans_df.join(word_spans_df, _DOCUMENT_KEY, "full")


def _find_word_spans(
    holders: DataFrame, most: int, min_words: int, max_variants: int
) -> DataFrame:
    texts_df = holders.select(
        *_POSITION_KEY, F.col("wanted_words").alias("wanted"), "bytes"
    )
    encoded_df = map_batches(texts_df, _encode_words, texts_df.schema)
    spans_df = _find_byte_spans(encoded_df, most, _CODE_BYTES * min_words, max_variants)
    # Round inward, as a repeat can start or end inside the code of a word that is not part of it.
    ranges_df = spans_df.select(*_DOCUMENT_KEY, F.inline("spans")).select(
        *_DOCUMENT_KEY,
        F.ceil(F.col("start") / _CODE_BYTES).cast("int").alias("start"),
        F.floor(F.col("end") / _CODE_BYTES).cast("int").alias("end"),
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return ranges_df.groupBy(_DOCUMENT_KEY).agg(sorted_spans.alias("word_spans"))


def _encode_words(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "bytes", _SHARD_BYTES):
        texts = Texts.of(batch["bytes"])
        words = texts.words()
        codes = texts.word_hashes(words).astype(f"<u{_CODE_BYTES}")
        yield [
            *batch.drop_columns("bytes").columns,
            to_binary_array(codes, words.offsets),
        ]


def _find_byte_spans(
    holders: DataFrame, most: int, min_bytes: int, max_variants: int
) -> DataFrame:
    segments = _shard_segments(holders, most, min_bytes, max_variants)
    repeats_df = store(_sort_shards(segments, min_bytes))
    matched_df = hot_key_join(
        segments.select(*_DOCUMENT_KEY, "start", "digest"),
        Lookup(repeats_df, ["digest"], "inner", unique=True, row_counts="copies"),
    )
    ranges_df = matched_df.select(
        *_DOCUMENT_KEY, "start", F.explode("ranges").alias("range")
    ).select(
        *_DOCUMENT_KEY,
        (F.col("start") + F.col("range")[0]).alias("start"),
        (F.col("start") + F.col("range")[1]).alias("end"),
    )
    return merge_spans(ranges_df, _DOCUMENT_KEY)


def _anchor_lengths(min_bytes: int) -> list[int]:
    return sorted({max(min_bytes // 4, 1), min_bytes - min_bytes // 25, min_bytes})


def _shard_segments(
    holders: DataFrame, most: int, min_bytes: int, max_variants: int
) -> DataFrame:
    """Return segments covering all repeated windows, with at most ``max_variants`` per anchor.

    ``holders`` (texts joined with their candidate segments) and ``most`` (the maximum anchor
    count) must be computed with the shortest anchor length.
    """
    segments = _extract_segments(holders)
    completed_dfs = []
    for anchor_bytes in _anchor_lengths(min_bytes)[1:]:
        skewed_df = (
            _find_skewed_anchors(segments, max_variants)
            if most > max_variants
            else None
        )
        if skewed_df is None or skewed_df.isEmpty():
            break
        flagged_df = hot_key_join(segments, Lookup(skewed_df, ["anchor"], unique=True))
        is_skewed = F.col("variants").isNotNull()
        # Partitioning by content keeps duplicate segments together. One copy is then split again.
        anchor = F.when(is_skewed, F.xxhash64("digest")).otherwise(F.col("anchor"))
        completed_dfs.append(flagged_df.withColumn("anchor", anchor).drop("variants"))
        variants_df = flagged_df.filter(is_skewed).dropDuplicates(["digest"])
        strings = store(variants_df.select(*_POSITION_KEY, "bytes"))
        candidates_df, most = _find_shared_segments(
            strings, min_bytes, anchor_bytes, max_variants
        )
        segments = _extract_segments(
            _join_segments_to_texts(strings, _POSITION_KEY, wanted=candidates_df)
        )
    return reduce(DataFrame.unionByName, completed_dfs, segments)


def _find_shared_segments(
    strings: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    max_variants: int,
    in_words: bool = False,
) -> tuple[DataFrame, int]:
    """Return the positions of segments with a repeated anchor, and the maximum anchor count.

    ``home`` is null unless the anchor is rare. A rare anchor is never skewed.
    """
    splitter = _split_word_segments if in_words else _split_segments
    split_fn = partial(splitter, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
    schema = "id_hash long, text_hash long, start int, anchor long, skip int, size int, times int"
    anchors_df = store(map_batches(strings, split_fn, schema))
    count = F.sum("times")
    block_hash = F.hash(*_POSITION_KEY, F.floor(F.col("skip") / _STRETCH_BYTES))
    home = F.when(count <= min(_RARE_ANCHOR_THRESHOLD, max_variants), F.min(block_hash))
    counts_df = anchors_df.groupBy("anchor").agg(
        count.alias("count"), home.alias("home")
    )
    shared_df, metrics = store_with_metrics(
        counts_df.filter(F.col("count") > 1), most=F.max("count")
    )
    lookup = Lookup(shared_df, ["anchor"], "inner", unique=True, row_counts="count")
    return (
        store(
            hot_key_join(anchors_df, lookup).select(*_POSITION_KEY, *_SEGMENT_COLUMNS)
        ),
        metrics["most"] or 0,
    )


def _join_segments_to_texts(
    strings: DataFrame, key: list[str], **segments_by_kind: DataFrame
) -> DataFrame:
    """Inner join strings with their :func:`_find_shared_segments` results, one column per kind."""
    aggregations = [
        F.sort_array(
            F.collect_set(F.when(F.col("kind") == kind, F.struct(_SEGMENT_COLUMNS)))
        ).alias(kind)
        for kind in segments_by_kind
    ]
    # A struct of arrays takes half the memory of an array of structs in the join's hash table.
    fields = [F.struct(_segment_fields(kind)).alias(kind) for kind in segments_by_kind]
    grouped_df = (
        union_labelled(segments_by_kind, "kind")
        .groupBy(key)
        .agg(*aggregations)
        .select(*key, *fields)
    )
    return strings.join(grouped_df.hint("shuffle_hash"), key)


def _segment_fields(column: str) -> list[Column]:
    return [F.col(column)[name].alias(name) for name in _SEGMENT_COLUMNS]


def _extract_segments(holders: DataFrame) -> DataFrame:
    """Explode the ``wanted`` column into one row per segment, with the segment's bytes."""
    exploded_df = holders.select(
        *_POSITION_KEY, "bytes", F.inline(F.arrays_zip(*_segment_fields("wanted")))
    )
    content = F.substring("bytes", F.col("skip") + 1, F.col("size"))
    segments = exploded_df.select(
        *_DOCUMENT_KEY,
        (F.col("start") + F.col("skip")).alias("start"),
        "anchor",
        "home",
        content.alias("bytes"),
        F.concat(F.col("anchor").cast("string").cast("binary"), content).alias(
            "digest"
        ),
    )
    digest = F.substring(F.unhex(F.sha2("digest", 256)), 1, 16)
    return store(segments.withColumn("digest", digest))


def _find_skewed_anchors(segments: DataFrame, max_variants: int) -> DataFrame:
    common_df = segments.filter(F.col("home").isNull())
    variant_counts_df = common_df.groupBy("anchor").agg(
        F.count_distinct("digest").alias("variants")
    )
    return store(variant_counts_df.filter(F.col("variants") > max_variants))


def _split_word_segments(
    batches: Batches, min_bytes: int, anchor_bytes: int
) -> Iterator[list]:
    encoded_batches = (
        pa.record_batch(columns, [*_POSITION_KEY, "bytes"])
        for columns in _encode_words(batches)
    )
    return _split_segments(encoded_batches, min_bytes, anchor_bytes)


def _split_segments(
    batches: Batches, min_bytes: int, anchor_bytes: int
) -> Iterator[list]:
    """Yield each segment's anchor, position in its string, and anchor selection count."""
    # Identical windows that overlap by half are periodic, so merge them and the windows between
    # them into one segment.
    max_step = max(min_bytes // 2, 1) if anchor_bytes == min_bytes else 1
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        texts = Texts.of(batch["bytes"])
        if len(texts.data) < min_bytes:
            continue
        starts, positions = _find_anchor_changes(texts, min_bytes, anchor_bytes)
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        last_windows = np.append(starts[1:] - 1, len(texts.data))
        ends = np.minimum(last_windows + min_bytes, texts.offsets[rows + 1])
        valid_idx = np.flatnonzero(ends - starts >= min_bytes)
        anchors = _hash_anchors(texts.codes, positions[valid_idx], anchor_bytes)
        order = np.lexsort([anchors, rows[valid_idx]])
        rows, starts, ends = (
            column[valid_idx[order]] for column in (rows, starts, ends)
        )
        anchors = anchors[order]
        offsets = starts - texts.offsets[rows]
        has_gap = starts - np.roll(ends - min_bytes, 1) > max_step
        run_starts = find_run_starts(
            rows, anchors, np.cumsum(has_gap), offsets // _PERIODIC_WINDOWS
        )
        counts = np.diff(run_starts, append=len(rows))
        sizes = ends[run_starts + counts - 1] - starts[run_starts]
        position_keys = batch.select(_POSITION_KEY).take(rows[run_starts])
        yield [
            *position_keys.columns,
            anchors[run_starts],
            offsets[run_starts],
            sizes,
            counts,
        ]


def _find_anchor_changes(
    texts: Texts, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts and anchor positions wherever a text begins or the anchor moves."""
    prefixes = read_uint64_windows(texts.data)
    unused_bits = np.uint64(8 * max(8 - anchor_bytes, 0))
    candidate_count = min_bytes - anchor_bytes + 1
    window_count = len(texts.data) - min_bytes + 1
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    window_starts, positions, previous = [], [], -1
    for low in range(0, window_count, _WINDOW_BATCH_SIZE):
        high = min(low + _WINDOW_BATCH_SIZE, window_count)
        ranks = (
            prefixes[low : high + candidate_count - 1] << unused_bits
        ) * GOLDEN_RATIO_64
        minimizers = window_argmin(ranks, candidate_count)
        anchor_changed = np.diff(minimizers, prepend=previous - low) != 0
        changes = np.flatnonzero(anchor_changed | is_text_start[low:high])
        window_starts.append(changes + low)
        positions.append(minimizers[changes] + low)
        previous = minimizers[-1] + low
    return np.concatenate(window_starts), np.concatenate(positions)


def _hash_anchors(
    codes: np.ndarray, positions: np.ndarray, anchor_bytes: int
) -> np.ndarray:
    hashes = np.empty(len(positions), np.int64)
    batch_size = max(_SHARD_BYTES // anchor_bytes, 1)
    for offset in range(0, len(positions), batch_size):
        anchors = gather_windows(
            codes, positions[offset : offset + batch_size], anchor_bytes
        )
        words = np.pad(anchors, [(0, 0), (0, -anchor_bytes % 8)]).view("<u8")
        hashes[offset : offset + batch_size] = hash_rows(mix64(words))
    return hashes


def _sort_shards(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``digest``, ``copies`` and repeated ``ranges`` for distinct segments with repeats."""
    search_fn = partial(_search_shards, min_bytes=min_bytes)
    schema = "digest binary, copies long, ranges array<array<int>>"
    return map_batches(
        _partition_segments(segments).sortWithinPartitions("home"), search_fn, schema
    )


def _partition_segments(segments: DataFrame) -> DataFrame:
    """Partition segments by ``home``, deduplicate them and count their ``copies``.

    Segments of rare anchors keep one of their positions. Only duplicates under a common anchor
    could overload a task, so only those are pre-aggregated.
    """
    is_rare = F.col("home").isNotNull()
    variant_key = ["anchor", "digest", "bytes"]
    position = F.struct("text_hash", "start").alias("place")
    rare_df = segments.filter(is_rare).select(
        *variant_key, "home", position, F.lit(1).alias("copies")
    )
    common_df = (
        segments.filter(~is_rare).groupBy(variant_key).agg(F.count("*").alias("copies"))
    )
    # A repeat is shuffled along with its copy, so double the partition count to keep sizes stable.
    num_partitions = 2 * get_shuffle_partitions(segments.sparkSession)
    return (
        rare_df.unionByName(
            common_df.withColumn("home", F.hash("anchor")), allowMissingColumns=True
        )
        .repartition(num_partitions, "home")
        .groupBy("home", *variant_key)
        .agg(F.sum("copies").alias("copies"), F.min("place").alias("place"))
        .select("home", *variant_key, "copies", "place.*")
    )


def _search_shards(batches: Batches, min_bytes: int) -> Iterator[list]:
    for batch in align_batches_to_groups(
        slice_batches(batches, "bytes", _SHARD_BYTES), "home"
    ):
        shard = batch.sort_by([("text_hash", "ascending"), ("start", "ascending")])
        texts = _merge_overlapping_segments(shard["bytes"].to_pylist(), min_bytes - 1)
        segment_ids = offsets_to_parent_indices(texts.offsets)
        windows = _find_repeated_windows(shard, texts, segment_ids, min_bytes)
        run_starts = find_run_starts(
            windows - np.arange(len(windows)), segment_ids[windows]
        )
        rows = segment_ids[windows[run_starts]]
        starts = windows[run_starts] - texts.offsets[rows]
        ends = starts + np.diff(run_starts, append=len(windows)) + min_bytes - 1
        ranges, group_starts = (
            np.column_stack([starts, ends]).tolist(),
            find_run_starts(rows).tolist(),
        )
        grouped_ranges = [
            ranges[start:end]
            for start, end in zip(group_starts, [*group_starts[1:], None])
        ]
        yield [
            *shard.select(["digest", "copies"]).take(rows[group_starts]).columns,
            grouped_ranges,
        ]


def _merge_overlapping_segments(segments: list[bytes], overlap: int) -> Texts:
    """Concatenate segments, storing the overlap between consecutive segments only once."""
    trimmed = [
        current.removesuffix(following[:overlap])
        for current, following in pairwise(segments)
    ]
    return Texts.of(pa.array([*trimmed, segments[-1]]))


def _find_repeated_windows(
    shard: pa.RecordBatch, texts: Texts, segment_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that occur more than once in a shard.

    Windows are counted per anchor, because one occurrence can be in segments of different anchors.
    """
    suffixes = SuffixArray(texts.data, min_bytes)
    ends = texts.offsets[:-1] + pc.binary_length(shard["bytes"]).to_numpy()
    is_window = suffixes.order + min_bytes <= ends[segment_ids[suffixes.order]]
    windows = suffixes.order[is_window]
    content_ids = sizes_to_offsets(suffixes.adjacent_prefixes() < min_bytes)[is_window]
    window_segments = segment_ids[windows]
    anchor_ids = shard["anchor"].dictionary_encode().indices.to_numpy()
    group_ids = np.unique(
        content_ids * len(shard) + anchor_ids[window_segments], return_inverse=True
    )[1]
    occurrences = np.bincount(group_ids, shard["copies"].to_numpy()[window_segments])
    return np.sort(windows[occurrences[group_ids] > 1])


def _text_to_binary(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _apply_to_spans(func, return_type: str, *span_cols: str) -> Column:
    """Apply ``func`` to each row's bytes and span boundaries; rows without spans yield null."""
    content = F.when(
        F.coalesce(*span_cols).isNotNull(), F.col("row.text").cast("binary")
    )
    boundary_cols = [
        f"{name}.{boundary}" for name in span_cols for boundary in ("start", "end")
    ]
    return map_values(func, return_type, content, *boundary_cols)


def _remove_byte_spans(
    data: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    return None if data is None else b"".join(split_around_spans(data, starts, ends))


def _remove_text_spans(
    data: bytes | None,
    starts: list[int] | None,
    ends: list[int] | None,
    word_starts: list[int] | None = None,
    word_ends: list[int] | None = None,
) -> str | None:
    if data is None:
        return None
    if word_starts is not None:
        words = Texts(data, np.array([0, len(data)])).words()
        starts, ends = ([], []) if starts is None else (starts, ends)
        # Sorting starts and ends independently preserves the gaps, even when spans overlap.
        starts = sorted([*starts, *words.starts[word_starts]])
        ends = sorted([*ends, *words.ends[np.subtract(word_ends, 1)]])
    return "".join(
        chunk.decode(errors="ignore")
        for chunk in split_around_spans(data, starts, ends)
    )
