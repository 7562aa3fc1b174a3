import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmargin.llm.base import parcels, steps
from shelfmargin.llm.dedup import (
    chaining,
    fuzzy_passages,
    later_holders,
    shared_phrases,
)
from shelfmargin.llm.dedup.chaining import (
    Match,
    align_chain,
    compute_chain_scores,
    build_length_prefilter,
    edit_distance,
    compute_flank_edits,
    filter_by_min_length,
)
from shelfmargin.llm.dedup.fuzzy_passages import find_passages, remove_passages
from tests.llm.corpus import documents, preserves_extra_columns, generate_random_text
from tests.support import assert_same_rows

WORDS = st.lists(st.integers(0, 3), max_size=12)
MATCHES = st.lists(
    st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9))
)


def levenshtein(left, right):
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_word in enumerate(right):
            substitution_cost = prev_costs[column] + (left_word != right_word)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_removed] = generate_random_text(rng, num_added).split()
    return " ".join(words)


@given(MATCHES, st.sampled_from([0, 0.125, 1]))
def test_chain_scores_match_brute_force(matches, gap_cost):
    matches, expected = sorted(matches), []
    for match in matches:
        gains = [
            score
            - gap_cost
            * (
                match.start
                - predecessor.end
                + match.source_start
                - predecessor.source_end
            )
            for predecessor, score in zip(matches, expected)
            if predecessor.end <= match.start
            and predecessor.source_end <= match.source_start
        ]
        expected.append(match.length + max([0, *gains]))
    assert compute_chain_scores(matches, gap_cost)[0] == pytest.approx(expected)


@given(WORDS, WORDS, st.integers(0, 12))
def test_edit_distance(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_chain_is_split_at_mismatched_region():
    words = list(range(640))
    source = [*words[:300], *range(1000, 1040), *words[340:]]
    passages = align_chain(words, source, [Match(9, 9, 280), Match(350, 350, 280)], 0.8)
    assert list(passages) == [(0, 300, 0, 300, 0), (340, 640, 340, 640, 0)]


def test_finds_injected_passages_without_false_positives(spark):
    rng = random.Random(2)
    texts = []
    injected_pairs = {}
    for kind, length, num_edits in [
        ("exact", 50, 0),
        ("fuzzy", 120, 9),
        ("short", 49, 0),
    ] * 40:
        passage = generate_random_text(rng, length)
        for version in (passage, apply_random_edits(rng, passage, num_edits)):
            padding = [
                generate_random_text(rng, rng.choice([0, 3, 200])) for _ in range(2)
            ]
            texts.append(f"{padding[0]} {version}\n{padding[1]}")
        injected_pairs.setdefault(kind, set()).add((len(texts) - 1, len(texts) - 2))
    result = find_passages(documents(spark, enumerate(texts))).collect()
    pairs = {(row.doc_id, row.source_id) for row in result}
    assert (
        injected_pairs["exact"]
        <= pairs
        <= injected_pairs["exact"] | injected_pairs["fuzzy"]
    )
    assert len(pairs & injected_pairs["fuzzy"]) >= 39
    for row in result:
        doc_words = texts[row.doc_id].split()[row.start : row.end]
        source_words = texts[row.source_id].split()[row.source_start : row.source_end]
        assert levenshtein(doc_words, source_words) <= row.edits <= 0.2 * len(doc_words)


def test_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(5)
    passage = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 60_000)
    duplicate = generate_random_text(rng, 70)
    uppercased = passage.encode().upper().decode().replace(" ", "\t ")
    cases = [
        (-5, f"first {passage}", f"first {passage}", [], 0),
        *[(n, f"a{n} {passage} z{n}", f"a{n} z{n}", [-5], 60) for n in range(100, 250)],
        (1, f"loud {uppercased}", "loud ", [-5], 60),
        (1, "same id, other text", "same id, other text", [], 0),
        (2, long_text, long_text, [], 0),
        (3, f"{long_text} end", "end", [2], 60_000),
        *[(4, duplicate, duplicate, [], 0), (5, duplicate, "", [4], 70)] * 2,
        (0, "la " * 49 + "end", "la " * 49 + "end", [], 0),
        (6, "la " * 700, "la " * 700, [], 0),
        (7, "la " * 900, "", [6], 900),
        (None, passage, passage, [], 0),
        (8, None, None, [], 0),
        (9, "", "", [], 0),
    ]
    rows = remove_passages(documents(spark, [case[:2] for case in cases])).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.source_ids, row.n_removed_words) for row in rows],
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )
    assert [row.n_passages for row in rows if row.doc_id == -5] == [151]
    assert preserves_extra_columns(rows)


def test_earlier_partial_matches_do_not_mask_exact_passage(spark):
    rng, texts, expected = random.Random(11), [], []
    for length in [50, 55, 60, 70] * 10:
        words = generate_random_text(rng, length).split()
        for part in (words[:49], words[-49:]):
            texts.append(
                " ".join(
                    [
                        generate_random_text(rng, 60),
                        *part,
                        generate_random_text(rng, 60),
                    ]
                )
            )
        texts += [" ".join(words)] * 2
        expected.append((len(texts) - 1, len(texts) - 2, 0, length, 0, length, 0))
    assert_same_rows(
        find_passages(documents(spark, enumerate(texts))).collect(), expected
    )


@pytest.mark.parametrize("in_tiles", [False, True])
def test_earlier_partial_matches_do_not_mask_edited_passage(
    spark, monkeypatch, in_tiles
):
    if in_tiles:
        monkeypatch.setattr(later_holders, "_SLICE_PLACES", 2)
    rng, texts, expected = random.Random(14), [], []
    for num_partial_copies in [1, 2, 7] * 3:
        words = generate_random_text(rng, 60).split()
        for part in [words[:45], words[-45:]] * num_partial_copies:
            texts.append(
                " ".join(
                    [
                        generate_random_text(rng, 60),
                        *part,
                        generate_random_text(rng, 60),
                    ]
                )
            )
        # The edits are synthetic test data.
        edited_words = [
            f"edit{pos}" if pos % 8 == 7 else word for pos, word in enumerate(words)
        ]
        source_id = len(texts)
        texts += [
            " ".join(words),
            " ".join(words),
            " ".join([generate_random_text(rng, 130), *edited_words]),
        ]
        expected.append((source_id + 1, source_id, 0, 60, 0, 60, 0))
        expected.append((source_id + 2, source_id, 130, 190, 0, 60, 7))
    assert_same_rows(
        find_passages(documents(spark, enumerate(texts))).collect(), expected
    )


def test_periodic_text_is_removed_through_last_repetition(spark):
    rows = remove_passages(
        documents(spark, [(1, "la " * 50), (2, "la " * 55)])
    ).collect()
    assert {row.doc_id: row.n_removed_words for row in rows} == {1: 0, 2: 55}


def test_finds_short_densely_edited_passages_even_from_single_seed(spark):
    rng, texts, expected = random.Random(12), [], []
    single_seed_at_start = range(5, 60, 5)
    single_seed_at_end = range(4, 55, 5)
    for edit_positions in [
        range(5, 60, 10),
        range(7, 60, 8),
        single_seed_at_start,
        single_seed_at_end,
    ] * 15:
        words = generate_random_text(rng, 60).split()
        # The edits are synthetic test data.
        edited_words = [
            f"edit{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        texts += [
            " ".join(words),
            f"{generate_random_text(rng, 30)} {' '.join(edited_words)} {generate_random_text(rng, 30)}",
        ]
        expected.append(
            (len(texts) - 1, len(texts) - 2, 30, 90, 0, 60, len(edit_positions))
        )
    assert_same_rows(
        find_passages(documents(spark, enumerate(texts))).collect(), expected
    )


def test_finds_min_length_passage_with_edits_near_boundaries(spark):
    words = generate_random_text(random.Random(13), 50).split()
    # The edits are synthetic test data.
    edited_words = [
        f"edit{pos}" if pos in (1, 3, 25, 46, 48) else word
        for pos, word in enumerate(words)
    ]
    result = find_passages(
        documents(spark, enumerate(map(" ".join, [words, edited_words])))
    ).collect()
    assert_same_rows(result, [(1, 0, 0, 50, 0, 50, 5)])


def test_incidental_shared_phrases_are_not_materialized_individually(
    spark, monkeypatch
):
    row_counts, materialize = [], steps.materialize

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    rng = random.Random(15)
    phrases = [generate_random_text(rng, 5) for _ in range(30)]
    texts = [
        " ".join(f"{phrase} {generate_random_text(rng, 40)}" for phrase in phrases)
        for _ in range(40)
    ]
    assert find_passages(documents(spark, enumerate(texts))).collect() == []
    assert max(row_counts) <= len(texts)


def test_multiple_passes_and_hot_phrases_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_LEAST_TURN_BYTES", 1)
    monkeypatch.setattr(shared_phrases, "_CROWDED_PLACES", 8)
    rng = random.Random(16)
    words = generate_random_text(rng, 60).split()
    # The edits are synthetic test data.
    edited_words = [
        f"edit{pos}" if pos % 8 == 7 else word for pos, word in enumerate(words)
    ]
    texts = [
        words[:45],
        words[-45:],
        *[words] * 40,
        edited_words,
        [generate_random_text(rng, 12_000)],
    ]
    result = find_passages(documents(spark, enumerate(map(" ".join, texts)))).collect()
    exact_matches = [(doc_id, 2, 0, 60, 0, 60, 0) for doc_id in range(3, 42)]
    assert_same_rows(result, [*exact_matches, (42, 2, 0, 60, 0, 60, 7)])


@pytest.mark.parametrize("min_words, min_identity", [(50, 0.8), (30, 0.9), (64, 0.7)])
def test_prefilters_keep_all_pairs_that_can_reach_min_length(min_words, min_identity):
    rng = np.random.default_rng(17)
    num_pairs = 1500
    width = 2 * min_words

    def mutate_flank(flank):
        mutation_probs = np.where(
            np.arange(width) < rng.integers(width), rng.uniform(0, 0.5), 1
        )
        flank = np.where(
            rng.random(width) < mutation_probs, rng.integers(1, 256, width), flank
        )
        return np.resize(
            np.repeat(flank, rng.choice(3, width, p=[0.02, 0.96, 0.02])), width
        )

    originals = rng.integers(1, 256, (2, num_pairs, width))
    sides = [
        np.array([*side, *map(mutate_flank, side)], np.uint8).T for side in originals
    ]
    ids = np.arange(2 * num_pairs)
    filter_args = (5, min_words, min_identity)
    pairs = ids[num_pairs:], ids[:num_pairs]
    expected = set(
        filter_by_min_length(
            *(compute_flank_edits(side, *pairs, min_identity) for side in sides),
            *filter_args,
        )
    )
    assert (
        set()
        < expected
        <= set(build_length_prefilter(sides, *filter_args)(*pairs)[1])
        < set(pairs[1])
    )
    flanks = np.stack([sides[0][::-1].T, sides[1].T], axis=1)
    occurrences = dict(
        doc_id=ids, tile=ids % num_pairs, before=ids, is_open=ids >= 0, is_edge=ids < 0
    )
    occurrences = parcels.take(
        {**occurrences, "flanks": flanks}, np.append(ids, pairs[1])
    )
    filtered = later_holders._filter_by_alignment_reach(
        occurrences, (min_words - 4) // 2, min_identity
    )
    assert expected <= set(filtered["tile"]) < set(pairs[1])


@pytest.fixture
def stored_counts(monkeypatch):
    row_counts, materialize = [], steps.materialize

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    return row_counts


def test_phrases_of_duplicate_text_are_not_materialized_individually(
    spark, stored_counts
):
    text = generate_random_text(random.Random(18), 2000)
    result = find_passages(documents(spark, enumerate([text] * 3))).collect()
    assert_same_rows(result, [(doc_id, 0, 0, 2000, 0, 2000, 0) for doc_id in (1, 2)])
    assert max(stored_counts) < 500


def test_word_repetitions_are_not_materialized_individually(spark, stored_counts):
    rng = random.Random(19)
    # The repeated-word texts are synthetic test data.
    texts = [
        f"{generate_random_text(rng, 60)} {'zzz ' * 30}{generate_random_text(rng, 60)}"
        for _ in range(40)
    ]
    assert find_passages(documents(spark, enumerate(texts))).collect() == []
    assert max(stored_counts) <= 5 * len(texts)


def test_runs_with_same_prefix_are_compared_at_every_offset(spark):
    prefix = generate_random_text(random.Random(20), 13)
    # The repeated-word texts are synthetic test data.
    texts = [
        f"{prefix} {'zzz ' * 14}",
        "zzz " * 37,
        f"{prefix} {'zzz ' * 33}",
        f"{prefix} {'zzz ' * 37}",
    ]
    rows = remove_passages(documents(spark, enumerate(texts))).collect()
    removals = {
        row.doc_id: (row.source_ids, row.n_removed_words)
        for row in rows
        if row.source_ids
    }
    assert removals == {3: ([2], 50)}


def test_prefilter_does_not_match_runs_of_different_words_or_padding():
    runs = np.repeat(np.arange(1, 11, dtype=np.uint8).reshape(5, 2), 20, axis=0)
    for sides in ([runs, runs], [np.zeros_like(runs)] * 2):
        assert (
            build_length_prefilter(sides, 5, 50, 0.8)(np.array([1]), np.array([0])).size
            == 0
        )


def test_repetitions_in_long_run_are_aligned_once(monkeypatch):
    calls, rows = [], []
    monkeypatch.setattr(
        later_holders, "chain_through", lambda *args: calls.append(args)
    )
    for doc_id, length in enumerate([49, 2000]):
        words = np.pad(np.full(length, 7, "<u4"), 100)
        for start in range(length - 4):
            occurrence = dict(doc_id=doc_id, version=0, start=start, size=1, tile=0)
            context = dict(
                before=7 if start else 2**32, is_open=True, is_edge=start == 0
            )
            rows.append(
                dict(
                    **occurrence,
                    **context,
                    is_holder=True,
                    words=words[start:][:205].tobytes(),
                )
            )
    assert (
        list(
            later_holders._compare_occurrences(
                [pa.RecordBatch.from_pylist(rows)], 5, 50, 0.8
            )
        )
        == []
    )
    assert 0 < len(calls) < 300


@given(*[st.lists(st.integers(0, 9), max_size=40)] * 2, st.sampled_from([0.2, 0.5]))
def test_candidate_ends_include_every_extension_end(left, right, edit_rate):
    args = left, right, (0, 0), edit_rate + 1e-9
    ends = {end for end, _, _ in chaining._iter_extensions(*args)}
    assert ends <= {0, *chaining._iter_candidate_ends(*args)}


def test_phrases_of_frequent_passage_are_not_materialized_individually(
    spark, monkeypatch, stored_counts
):
    monkeypatch.setattr(shared_phrases, "_CROWDED_PLACES", 8)
    texts = [generate_random_text(random.Random(21), 60)] * 600
    result = find_passages(documents(spark, enumerate(texts))).collect()
    assert_same_rows(result, [(doc_id, 0, 0, 60, 0, 60, 0) for doc_id in range(1, 600)])
    assert max(stored_counts) <= 2 * len(texts)


def test_common_line_occurrences_that_cannot_reach_min_length_are_pruned_before_tiling(
    spark, monkeypatch
):
    row_counts, tiles = [], later_holders._tiles

    def tiles_spy(occurrences_df):
        row_counts.append(occurrences_df.count())
        return tiles(occurrences_df)

    monkeypatch.setattr(later_holders, "_tiles", tiles_spy)
    rng = random.Random(22)
    line = generate_random_text(rng, 15)
    texts = [
        f"{generate_random_text(rng, 60)} {line} {generate_random_text(rng, 60)}"
        for _ in range(600)
    ]
    assert find_passages(documents(spark, enumerate(texts))).collect() == []
    assert row_counts[0] < len(texts) / 2


def test_tiling_skips_pairs_of_occurrences_inside_same_line(spark, monkeypatch):
    monkeypatch.setattr(later_holders, "_SLICE_PLACES", 4)
    prev_word_by_doc = {
        doc_id: doc_id if doc_id in (7, 50) else 1 for doc_id in range(100)
    }
    rows = [
        (doc_id, 0, 5, 9, 1, word, True, doc_id == 80)
        for doc_id, word in prev_word_by_doc.items()
    ]
    occurrences_df = spark.createDataFrame(rows, later_holders._OCCURRENCE_SCHEMA)
    with_counts_df = occurrences_df.join(
        later_holders._find_uncovered_seeds(occurrences_df), "seed"
    )
    grid_df = with_counts_df.select(
        *occurrences_df.columns, *later_holders._grid_coordinates()
    )
    tiled_rows = later_holders._tiles(grid_df).collect()
    actual_pairs = [
        (left.doc_id, right.doc_id)
        for left in tiled_rows
        for right in tiled_rows
        if left.tile == right.tile and left.is_open and right.is_holder
    ]
    expected_pairs = [
        (left, right)
        for left in prev_word_by_doc
        for right in prev_word_by_doc
        if {left, right} & {7, 50, 80}
    ]
    assert sorted(actual_pairs) == expected_pairs
    assert len(tiled_rows) < 4 * len(rows)


def test_single_matches_are_aligned_individually_only_when_edits_could_extend_them(
    monkeypatch,
):
    rng = np.random.default_rng(23)
    rows = []
    expected = []
    calls = []
    for doc_id in range(600):
        words, source = rng.integers(0, rng.choice([5, 10**6]), (2, 128), "<u4")
        start = rng.integers(0, 61)
        end = rng.integers(65, 129)
        is_copied = rng.random(128) < rng.choice([0, 0, 0, 0.7])
        is_copied[start:end] = True
        source = np.where(is_copied, words, source)[: rng.integers(end, 129)]
        match = Match(60, 60, 5)
        passages = chaining.long_passages(
            words.tolist(), source.tolist(), [match], 50, 0.8
        )
        expected += [(doc_id, 0, -1, 0, *passage) for passage in passages]
        sides = [(False, words), (True, source)]
        blocks = [
            dict(in_source=in_source, block=0, words=side.tobytes())
            for in_source, side in sides
        ]
        pair = dict(doc_id=doc_id, version=0, source_id=-1, source_version=0)
        rows.append(dict(**pair, blocks=blocks, matches=[match._asdict()]))

    def long_passages_spy(*args):
        calls.append(args)
        return chaining.long_passages(*args)

    monkeypatch.setattr(fuzzy_passages, "long_passages", long_passages_spy)
    batch = pa.RecordBatch.from_pylist(rows)
    (columns,) = fuzzy_passages._align_batches([batch], fuzzy_passages.PassageConfig())
    assert sorted(zip(*(column.tolist() for column in columns))) == expected
    assert len(calls) < 0.6 * len(rows)


@given(MATCHES.filter(len))
def test_vectorized_chain_scoring_matches_scoring_with_zero_gap_cost(matches):
    matches = sorted(matches)
    assert chaining._score_chains_without_gap_cost(
        np.array(matches)
    ) == compute_chain_scores(matches, 0)


@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_equal_hashes_have_one_representative(values):
    hashes = np.array(values, np.int64)
    representatives = parcels.find_group_representatives(hashes)
    assert hashes[representatives].tolist() == values
    assert len(set(representatives)) == len(set(values))


def test_empty_input(spark):
    assert remove_passages(documents(spark, [])).collect() == []
