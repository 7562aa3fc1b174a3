"""Detect exact and near-duplicate passages that a document copied from an earlier one.

1. Generate *seeds*, which are word k-mers. Short seeds tolerate edits, and all those shared by two
   documents are used. Long seeds are minimizers and remain selective in corpora so large that most
   short phrases occur by chance. Every passage-length window that could have a duplicate is also a
   seed, so an exact copy is matched to a true source even if other documents contain parts of it.
2. Join each seed with its first occurrence, so a passage in a million documents produces a million
   matches rather than all pairs. Short seeds carry one byte per flanking word, which allows
   candidates with too many edits to be pruned without reading the texts.
3. Chain each document's matches per source, ordered in both documents, with a gap penalty.
4. Fetch only the word blocks around each chain from the outlines, and align them.
5. The earliest document with a seed may contain only part of a passage. Short seeds not covered by
   a passage are therefore matched against all earlier documents that contain them (see
   :mod:`~shelfmargin.llm.dedup.later_holders`), and steps 3 and 4 are repeated.

Words are split on ASCII whitespace, compared with ASCII case folding, and indexed from 0.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.llm.base.parcels import (
    Records,
    repartition_by_bucket,
    pack,
    read_shuffled_records,
    find_group_representatives,
    take,
)
from shelfmargin.llm.base.rows import doc_id, unwrap_rows, text_or_empty, wrap_rows
from shelfmargin.llm.base.steps import store, store_result
from shelfmargin.llm.base.tasks import Batches, map_batches, map_values, find_run_starts
from shelfmargin.llm.base.texts import Texts, sizes_to_offsets
from shelfmargin.llm.dedup.chaining import (
    Match,
    find_best_chains,
    merge_overlapping_seeds,
    long_passages,
    find_exact_passages,
)
from shelfmargin.llm.dedup.first_holders import (
    MATCH_FIELDS,
    first_matches,
    hash_document_pairs,
)
from shelfmargin.llm.dedup.later_holders import (
    find_later_matches,
    find_candidate_starts,
)
from shelfmargin.llm.dedup.shared_phrases import build_shared_phrase_index
from shelfmargin.llm.dedup.spans import merge_spans, split_around_spans
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.session import get_shuffle_partitions

# The version is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SOURCE_KEY = ["source_id", "source_version"]
_PAIR_SCHEMA = "doc_id long, version int, source_id long, source_version int"
_BLOCK_WORDS = 128


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds for passage matching.

    A passage has at least ``min_words`` words and at most ``1 - min_identity`` edits per word.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 0.04

    def __post_init__(self):
        if not (
            0 < self.min_identity <= 1 and 1 <= self.seed_words <= self.min_words // 2
        ):
            raise ValueError(
                "Seeds must fit twice into a passage, and the identity be a share"
            )

    @property
    def flank_words(self) -> int:
        """Minimum number of words a passage extends on at least one side of a short seed."""
        return (self.min_words - self.seed_words + 1) // 2


def find_passages(
    documents: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` that also occurs in a smaller ``source_id``.

    The passage spans words ``start`` to ``end`` in the document and ``source_start`` to
    ``source_end`` in the source, and ``edits`` is the number of edits between the two. If several
    documents contain a passage, the earliest is the source.

    Null and empty texts have no passages, and other columns are ignored. Rows with a null id are
    skipped, rows that share an id are not compared with each other, and duplicate rows count once.
    """
    return _compute_passages(documents, rules).drop("version", "source_version")


def remove_passages(
    documents: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the passages found by :func:`find_passages` from ``text``; sources keep their copy.

    Adds ``n_passages`` (passages in which the row is the copy or the source), ``source_ids`` (the
    documents it copied from) and ``n_removed_words``. Returns one row per input row. Other columns
    are preserved unless an output column has the same name. Texts without copied passages,
    including null ones, are unchanged.
    """
    passages_df = _compute_passages(documents, rules)
    sources_df = passages_df.select(*_SOURCE_KEY, F.lit(None)).toDF(
        *_DOCUMENT_KEY, "source_id"
    )
    stats_df = (
        passages_df.select(*_DOCUMENT_KEY, "source_id")
        .union(sources_df)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.count("*").alias("passages"), F.collect_set("source_id").alias("sources")
        )
    )
    spans_df = merge_spans(
        passages_df.select(*_DOCUMENT_KEY, "start", "end"), _DOCUMENT_KEY
    )
    summary_df = store(stats_df.join(spans_df, _DOCUMENT_KEY, "left"))
    wrapped_df = wrap_rows(documents, doc_id=doc_id(), version=_text_version())
    joined_df = wrapped_df.join(summary_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
    content = F.when(F.col("spans").isNotNull(), F.col("row.text").cast("binary"))
    remaining_text = map_values(
        _remove_word_spans, "string", content, "spans.start", "spans.end"
    )
    zero = F.lit(0).cast("long")
    removed_count = F.aggregate(
        "spans", zero, lambda total, span: total + span["end"] - span["start"]
    )
    return unwrap_rows(
        joined_df,
        text=F.coalesce(remaining_text, "row.text"),
        n_passages=F.coalesce("passages", zero),
        source_ids=F.coalesce(F.sort_array("sources"), F.array()),
        n_removed_words=F.coalesce(removed_count, zero),
    )


def _text_version() -> Column:
    return F.hash(text_or_empty()).alias("version")


def _compute_passages(documents: DataFrame, rules: PassageConfig) -> DataFrame:
    texts = documents.select(doc_id(), _text_version(), text_or_empty()).filter(
        F.col("doc_id").isNotNull()
    )
    return store_result(texts.sparkSession, lambda: _run_both_passes(texts, rules))


def _run_both_passes(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    short_len, long_len, window_len = lengths = (
        rules.seed_words,
        rules.min_words // 2 + 1,
        rules.min_words,
    )
    phrase_index = build_shared_phrase_index(
        texts, short_len, window=window_len, choices=window_len - long_len + 1
    )
    find_first_matches = partial(
        first_matches, phrase_index, lengths, rules.flank_words, rules.min_identity
    )
    word_hashes_df = phrase_index.outlines.select(*_DOCUMENT_KEY, "words")
    first_pass_df = store_result(
        texts.sparkSession,
        lambda: _align_matches(find_first_matches(), word_hashes_df, rules),
    )
    covered_df = store(
        merge_spans(first_pass_df.select(*_DOCUMENT_KEY, "start", "end"), _DOCUMENT_KEY)
    )
    starts_df = find_candidate_starts(
        phrase_index,
        covered_df,
        short_len,
        window_len,
        rules.flank_words,
        rules.min_identity,
    )
    candidates_df = starts_df.join(
        covered_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    )
    candidate_docs_df = store(
        word_hashes_df.join(candidates_df.hint("shuffle_hash"), _DOCUMENT_KEY)
    )
    later_matches_df = find_later_matches(
        candidate_docs_df, short_len, window_len, rules.min_identity
    )
    later_matches_df = pack(
        later_matches_df, _to_match_records, MATCH_FIELDS, phrase_index.room
    )
    return first_pass_df.union(
        _align_matches(
            later_matches_df, candidate_docs_df.select(word_hashes_df.columns), rules
        )
    ).distinct()


def _to_match_records(batches: Batches) -> Iterator[Records]:
    for batch in batches:
        matches = {name: batch[name].to_numpy() for name in MATCH_FIELDS}
        yield matches | {"route": hash_document_pairs(matches)}


def _align_matches(
    matches: DataFrame, word_hashes_df: DataFrame, rules: PassageConfig
) -> DataFrame:
    chains_df = store(_build_chains(matches, rules))
    num_partitions = get_shuffle_partitions(word_hashes_df.sparkSession)
    excerpts_df = (
        _join_context_blocks(chains_df, word_hashes_df, margin=rules.min_words * 2)
        .repartition(num_partitions, "chain")
        .groupBy("chain")
        .agg(
            F.sort_array(F.collect_list(F.struct("in_source", "block", "words"))).alias(
                "blocks"
            )
        )
    )
    range_schema = "start int, end int, source_start int, source_end int, edits int"
    align_fn = partial(_align_batches, rules=rules)
    joined_df = excerpts_df.join(chains_df.hint("shuffle_hash"), "chain")
    return map_batches(
        joined_df, align_fn, f"{_PAIR_SCHEMA}, {range_schema}"
    ).distinct()


def _build_chains(matches: DataFrame, rules: PassageConfig) -> DataFrame:
    """Chain packed matches and assign each a ``chain`` id. A chain may be a single short seed."""
    schema = f"{_PAIR_SCHEMA}, matches array<struct<start int, source_start int, length int>>"
    chains_df = map_batches(
        repartition_by_bucket(matches), partial(_chain_batches, rules=rules), schema
    )
    return chains_df.withColumn("chain", F.monotonically_increasing_id())


def _chain_batches(batches: Batches, rules: PassageConfig) -> Iterator[list]:
    for seeds in read_shuffled_records(batches, MATCH_FIELDS):
        pair_ids = find_group_representatives(hash_document_pairs(seeds))
        run_starts, lengths = merge_overlapping_seeds(
            pair_ids, *(seeds[name] for name in Match._fields)
        )
        merged_seeds = take(seeds, run_starts) | {"length": lengths}
        matches = list(
            map(Match, *(merged_seeds[name].tolist() for name in Match._fields))
        )
        rows, chains = [], []
        for start, end in pairwise(
            [*find_run_starts(pair_ids[run_starts]).tolist(), len(run_starts)]
        ):
            for chain in find_best_chains(matches[start:end], rules.gap_cost):
                rows.append(start)
                chains.append([tuple(match) for match in chain])
        yield [
            *(merged_seeds[name][rows] for name in [*_DOCUMENT_KEY, *_SOURCE_KEY]),
            chains,
        ]


def _join_context_blocks(
    chains_df: DataFrame, word_hashes_df: DataFrame, margin: int
) -> DataFrame:
    """Fetch the hashed ``words`` of the blocks within ``margin`` of each chain, in both documents.

    ``block`` is the index of the first block. Block ranges shared by several chains are read once.
    """
    first_match = F.element_at("matches", 1)
    last_match = F.element_at("matches", -1)

    def select_block_range(
        key_cols: list[str], start_field: str, in_source: bool
    ) -> DataFrame:
        bounds = (
            F.greatest(first_match[start_field] - margin, F.lit(0)),
            last_match[start_field] + last_match["length"] + margin,
        )
        blocks = ((word_offset / _BLOCK_WORDS).cast("int") for word_offset in bounds)
        return chains_df.select(*key_cols, *blocks, "chain", F.lit(in_source))

    join_key = [*_DOCUMENT_KEY, "block", "last_block"]
    requests_df = select_block_range(_DOCUMENT_KEY, "start", False).union(
        select_block_range(_SOURCE_KEY, "source_start", True)
    )
    requests_df = requests_df.toDF(*join_key, "chain", "in_source")
    ranges = F.collect_list(F.struct("block", "last_block")).alias("ranges")
    doc_ranges_df = (
        requests_df.select(join_key).distinct().groupBy(_DOCUMENT_KEY).agg(ranges)
    )
    joined_df = word_hashes_df.join(doc_ranges_df.hint("shuffle_hash"), _DOCUMENT_KEY)

    def with_words(block_range: Column) -> Column:
        block_bytes = 4 * _BLOCK_WORDS
        block_count = block_range["last_block"] - block_range["block"] + 1
        words = F.substring(
            "words", block_bytes * block_range["block"] + 1, block_bytes * block_count
        )
        return block_range.withField("words", words)

    blocks_df = joined_df.select(
        *_DOCUMENT_KEY, F.inline(F.transform("ranges", with_words))
    )
    return hot_key_join(
        requests_df, Lookup(store(blocks_df.distinct()), join_key, "inner", unique=True)
    )


def _align_batches(batches: Batches, rules: PassageConfig) -> Iterator[list]:
    """Align each chain and yield the resulting passages.

    Most chains are a single match that no edit can extend. Only the rest are aligned individually.
    """
    thresholds = rules.min_words, rules.min_identity
    for batch in filter(len, batches):
        words, lows, highs, shifts = _unpack_excerpts(batch["blocks"])
        offsets = sizes_to_offsets(pc.list_value_length(batch["matches"]).to_numpy())
        *starts, lengths = map(
            np.asarray, map(batch["matches"].flatten().field, Match._fields)
        )
        starts = np.stack(starts) - np.repeat(shifts, np.diff(offsets), axis=1)
        chain_starts = starts[:, offsets[:-1]]
        before, after, is_resolved = find_exact_passages(
            words, lows + chain_starts, lows, highs, *thresholds
        )
        is_resolved &= (np.diff(offsets) == 1) & (after >= lengths[offsets[:-1]])
        ranges = [
            bound for side in chain_starts for bound in (side - before, side + after)
        ]
        exact_passages = np.column_stack(
            [np.arange(len(batch)), *ranges, np.zeros_like(after)]
        )
        results = [exact_passages[is_resolved & (before + after >= rules.min_words)]]
        matches = np.column_stack([*starts, lengths])
        for row in np.flatnonzero(~is_resolved).tolist():
            chain = list(
                map(Match._make, matches[offsets[row] : offsets[row + 1]].tolist())
            )
            sides = (
                words[low:high].tobytes()
                for low, high in zip(lows[:, row], highs[:, row])
            )
            passages = long_passages(
                *(array("I", side) for side in sides), chain, *thresholds
            )
            results += [(row, *passage) for passage in passages]
        rows, *ranges, edits = np.vstack(results).T
        pairs = batch.select([*_DOCUMENT_KEY, *_SOURCE_KEY]).take(rows)
        yield [*pairs.columns, *(ranges + np.repeat(shifts[:, rows], 2, axis=0)), edits]


def _unpack_excerpts(block_lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Return all word hashes, plus the bounds and first word index for both sides of each chain."""
    in_source, block_indices, words = map(
        block_lists.flatten().field, ["in_source", "block", "words"]
    )
    run_starts = find_run_starts(
        pc.list_parent_indices(block_lists).to_numpy(), np.asarray(in_source)
    )
    content = Texts.of(words)
    offsets = np.append(content.offsets[run_starts], len(content.data)) // 4
    per_side = (
        offsets[:-1],
        offsets[1:],
        _BLOCK_WORDS * block_indices.to_numpy()[run_starts],
    )
    return content.codes.view("<u4"), *(values.reshape(-1, 2).T for values in per_side)


def _remove_word_spans(
    data: bytes | None, starts: list[int], ends: list[int]
) -> str | None:
    """Remove word spans along with their trailing whitespace."""
    if data is None:
        return None
    word_offsets = np.append(
        Texts(data, np.array([0, len(data)])).words().starts, len(data)
    )
    return b"".join(
        split_around_spans(data, word_offsets[starts], word_offsets[ends])
    ).decode(errors="replace")
