import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmargin.llm.dedup import exact_repeats
from shelfmargin.llm.dedup.exact_repeats import find_repeats, remove_repeats
from shelfmargin.llm.dedup.suffix_array import SuffixArray
from shelfmargin.operators import skew
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    generate_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan

PIECES = [b"a", b"b", b"\x00", b"\xff", b"abracadabra" * 3, b"\x00" * 9, b"ba" * 20]
REPETITIVE_BYTES = (
    st.lists(st.sampled_from(PIECES), max_size=30).map(b"".join) | st.binary()
)


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES, st.sampled_from([1, 5, 8, 20, 2000]))
def test_suffix_array_order_and_lcp_are_correct_up_to_depth(data, depth):
    suffixes = SuffixArray(data, depth)
    prefixes = [data[start : start + depth] for start in suffixes.order]
    assert sorted(suffixes.order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert suffixes.adjacent_prefixes().tolist() == expected_lcp


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        for data in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), data, doc_windows in zip(rows, texts, windows):
        repeat_mask = bytearray(len(data))
        for pos, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[pos : pos + length] = b"\1" * length
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(spark, rows, length, **options):
    result = find_repeats(documents(spark, rows), length, **options).collect()
    assert preserves_extra_columns(result)
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), row.kept_bytes) for row in result
    ]
    assert_same_rows(actual, brute_force_repeats(rows, length))


def test_sample_data_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    at_threshold, below_threshold, self_repeat, duplicate, long_text = (
        generate_random_text(rng, n) for n in (90, 90, 70, 80, 30_000)
    )
    at_threshold, below_threshold = (
        text.encode().hex()[:size]
        for text, size in ((at_threshold, 400), (below_threshold, 399))
    )
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents")[:120]
    ] + [
        (1001, f"<{at_threshold}>"),
        (1002, at_threshold),
        (1003, f"<{below_threshold}>"),
        (1004, f"[{below_threshold}]"),
        (1005, f"{self_repeat} | {self_repeat}"),
        (1006, "a" * 400),
        (1007, "b" * 401),
        (1008, "<" + "xyz" * 5000 + ">"),
        (1009, duplicate),
        (1009, duplicate),
        (1009, generate_random_text(rng, 80)),
        (None, long_text),
        (None, long_text[65_000:66_500] + long_text[-500:]),
        (1010, None),
        (1011, ""),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_in_repetitive_text(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aab€", k=rng.randint(0, 60)))) for n in range(150)]
    assert_matches_brute_force(spark, rows, length)


def test_frequent_passage_does_not_exceed_max_variants_per_anchor(spark, monkeypatch):
    rng = random.Random(4)
    max_variant_counts = []
    sort_shards = exact_repeats._sort_shards

    def sort_shards_spy(segments, min_bytes):
        variant_counts_df = (
            segments.select("anchor", "digest").distinct().groupBy("anchor").count()
        )
        max_variant_counts.append(variant_counts_df.agg({"count": "max"}).first()[0])
        return sort_shards(segments, min_bytes)

    monkeypatch.setattr(exact_repeats, "_sort_shards", sort_shards_spy)
    passages = (
        generate_random_text(rng, 80),
        generate_random_text(rng, 90).encode().hex()[:395],
    )
    rows = [
        (
            n,
            generate_random_text(rng, 50)
            + passages[n % 2]
            + generate_random_text(rng, 50),
        )
        for n in range(200)
    ]
    assert_matches_brute_force(spark, rows, 400, max_variants=5)
    assert max_variant_counts[0] <= 5


def test_resegmenting_skewed_periodic_text_and_duplicates_matches_brute_force(spark):
    rng, rows = random.Random(6), []
    for doc_id in range(300):
        unit = rng.choice(["a", "ab ", "one two three ", f"{doc_id} "])
        run = (unit * 200)[rng.randrange(3) : rng.randint(40, 130)]
        rows += [
            (doc_id, generate_random_text(rng, 3) + run + generate_random_text(rng, 3))
        ] * rng.choice([1, 1, 1, 2])
    assert_matches_brute_force(spark, rows, 50, max_variants=1)


def test_hot_anchor_uses_skew_join_before_resegmenting(spark, monkeypatch):
    rng = random.Random(7)
    lookup_columns = []
    join_on_grid = skew._join_on_grid

    def join_on_grid_spy(df, lookup, hot_keys):
        lookup_columns.append(lookup.table.columns)
        return join_on_grid(df, lookup, hot_keys)

    monkeypatch.setattr(skew, "_join_on_grid", join_on_grid_spy)
    monkeypatch.setattr(skew, "_LEAST_HOT_ROWS", 10)
    rows = [(doc_id, "".join(rng.choices("ab", k=16))) for doc_id in range(300)]
    assert_matches_brute_force(spark, rows, 13, max_variants=5)
    assert ["anchor", "variants"] in lookup_columns


@pytest.fixture
def searched(monkeypatch):
    """Capture the segments passed to the suffix array search, with their partition IDs."""
    segments = []
    map_batches = exact_repeats.map_batches

    def map_batches_spy(df, func, schema):
        if "copies" in df.columns:
            segments.extend(
                df.withColumn("partition", F.spark_partition_id()).collect()
            )
        return map_batches(df, func, schema)

    monkeypatch.setattr(exact_repeats, "map_batches", map_batches_spy)
    return segments


def test_segments_of_rarely_duplicated_passage_share_a_partition(spark, searched):
    passage = random.Random(8).randbytes(1500).hex()
    assert_matches_brute_force(spark, [(1, f"<{passage}>"), (2, f"[{passage}]")], 400)
    assert len({segment.anchor for segment in searched}) > 10
    assert len({segment.partition for segment in searched}) == 1


def test_overlap_between_adjacent_segments_is_sorted_once(spark, searched, monkeypatch):
    passage = random.Random(8).randbytes(1500).hex()
    input_sizes = []
    assert_matches_brute_force(spark, [(1, passage), (None, passage), (1, None)], 400)

    def suffix_array_spy(data, depth):
        input_sizes.append(len(data))
        return SuffixArray(data, depth)

    monkeypatch.setattr(exact_repeats, "SuffixArray", suffix_array_spy)
    shard = pa.RecordBatch.from_pylist([segment.asDict() for segment in searched])
    [(digests, _, _)] = exact_repeats._search_shards([shard], 400)
    assert len(digests) == len(searched)
    assert input_sizes == [len(passage)]


def test_rare_and_frequent_duplicates_are_searched_once_regardless_of_doc_id(
    spark, searched
):
    rng = random.Random(9)
    rows = [(None, None), (1, None), (1, "")]
    copy_counts = [
        2,
        exact_repeats._RARE_ANCHOR_THRESHOLD,
        exact_repeats._RARE_ANCHOR_THRESHOLD + 1,
        200,
    ]
    for count in copy_counts:
        passage = rng.randbytes(1500).hex()
        rows += [(rng.choice([None, 1, i]), passage) for i in range(count)]
    assert_matches_brute_force(spark, rows, 400)
    assert len({bytes(segment.digest) for segment in searched}) == len(searched)
    assert {segment.copies for segment in searched} == set(copy_counts)
    assert len({segment.partition for segment in searched if segment.copies == 200}) > 1


def test_remove_repeats_keeps_valid_utf8_and_drops_fully_removed_documents(spark):
    shared = "0123456789"
    rows = [
        (1, f"aé{shared}äb"),
        (2, f"c©{shared}öd"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    deduped_df = remove_repeats(documents(spark, rows), min_bytes=10)
    assert get_physical_plan(deduped_df).count("ArrowEvalPython") == 1
    result = deduped_df.collect()
    assert {row.doc_id: row.text for row in result} == {
        1: "ab",
        2: "cd",
        4: None,
        5: "",
        6: "own",
    }
    assert preserves_extra_columns(result)


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    assert find_repeats(documents(spark, []), min_words=9).collect() == []


def test_repeated_word_ngrams_match_brute_force(spark):
    rng, length = random.Random(21), 9
    texts = [
        " ".join(rng.choices(["a", "bé", "cc"], k=rng.randrange(90))) for _ in range(40)
    ]
    rows = [*enumerate(texts), (None, None), (0, texts[0])]
    expected = []
    words = [(text or "").split() for _, text in rows]
    ngrams = [
        [
            tuple(doc_words[pos : pos + length])
            for pos in range(len(doc_words) - length + 1)
        ]
        for doc_words in words
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _, kept_bytes), doc_ngrams in zip(
        brute_force_repeats(rows, 400), ngrams
    ):
        starts = [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        expected.append(
            (
                doc_id,
                kept_bytes,
                sorted({pos + n for pos in starts for n in range(length)}),
            )
        )
    actual = [
        (
            row.doc_id,
            row.kept_bytes,
            [pos for span in row.word_spans for pos in range(*span)],
        )
        for row in find_repeats(documents(spark, rows), min_words=length).collect()
    ]
    assert_same_rows(actual, expected)


def test_byte_and_word_searches_share_one_text_shuffle(spark, monkeypatch):
    plans, store = [], exact_repeats.store

    def store_spy(df):
        plans.append(get_physical_plan(df))
        return store(df)

    monkeypatch.setattr(exact_repeats, "store", store_spy)
    long_word = random.Random(5).randbytes(200).hex()
    letters = "a b c d e f g h i"
    rows = [
        (1, long_word),
        (1, long_word),
        (None, letters),
        (2, letters.replace(" ", "\t")),
    ]
    rows += [(3, "nothing here occurs twice"), (None, None), (1, "")]
    result = find_repeats(documents(spark, rows), min_words=9).collect()
    actual = [
        (
            row.doc_id,
            row.text,
            list(map(tuple, row.spans)),
            list(map(tuple, row.word_spans)),
        )
        for row in result
    ]
    expected_spans = [([(0, 400)], [])] * 2 + [([], [(0, 9)])] * 2 + [([], [])] * 3
    assert_same_rows(
        actual, [(*row, *spans) for row, spans in zip(rows, expected_spans)]
    )
    assert sum("ShuffledHashJoin" in plan for plan in plans) == 1
