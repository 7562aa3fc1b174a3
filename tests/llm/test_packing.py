import math
import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmargin.llm.queries import get_tokenizer_path
from shelfmargin.llm.tokens import packing
from shelfmargin.llm.tokens.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    decode_token_ids,
    generate_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

TOKENIZER = "byte_bpe_50k.json"


def collect_contiguous_sequences(rows, max_tokens):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces) for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= max_tokens
    return sequences


@given(
    st.lists(st.integers(1, 8), max_size=40),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_assigns_each_piece_to_best_fit_sequence_within_limits(lengths, heuristic):
    capacities = (16, 4, 64)
    weights = (1, 0.5, 2)
    free_capacities = []
    expected = []
    for length in lengths:
        demand = np.array([length, 1, length**2]) / capacities
        scores = [
            (
                np.dot(
                    weights,
                    residual * (residual if heuristic == "residual_norm" else demand),
                ),
                sequence_id,
            )
            for sequence_id, residual in enumerate(
                free - demand for free in free_capacities
            )
            if residual.min() >= 0
        ]
        if not scores:
            free_capacities.append(np.ones(3))
        expected.append(min(scores)[1] if scores else len(free_capacities) - 1)
        free_capacities[expected[-1]] -= demand
    limits = SequenceLimits(*capacities, weights, heuristic)
    assert pack_best_fit(np.array(lengths, int), limits)[0].tolist() == expected


def test_documents_are_chunked_tightly_packed_and_assembled(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, generate_random_text(random.Random(8), 20_000)),
        rows[0],
    ]
    rows += [(2000 + num_words, " the" * num_words) for num_words in (2047, 2048, 4095)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append((doc_id, piece_index, start, end - start, ids[start:end]))
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(TOKENIZER), end_id=0
    )
    result = packed_df.collect()
    assert_same_rows(
        [(*row[:4], decode_token_ids(row.ids)) for row in result], expected
    )
    sequences = collect_contiguous_sequences(result, 2048)
    assert len(sequences) <= math.ceil(sum(row.length for row in result) / 2048) + 1
    assert_same_rows(
        assemble_sequences(packed_df).select("ids", "doc_ids").collect(),
        [
            (b"".join(p.ids for p in pieces), [p.doc_id for p in pieces])
            for pieces in sequences
        ],
    )


def test_enforces_limits_across_shards_and_with_duplicate_rows(spark):
    pieces_df = spark.range(3000).selectExpr(
        "if(id < 1000, NULL, id) AS doc_id",
        "0 AS piece",
        "if(id < 1000, 3, id % 50 + 1) AS length",
    )
    limits = SequenceLimits(tokens=100, documents=6, attention=3000)
    rows = pack_pieces(pieces_df, 8 * packing._PIECES_PER_SHARD, limits).collect()
    assert_same_rows([row[:3] for row in rows], pieces_df.collect())
    for sequence in collect_contiguous_sequences(rows, 100):
        assert len(sequence) <= 6 and sum(piece.length**2 for piece in sequence) <= 3000
    with pytest.raises(Exception, match="from 1 to 10 tokens"):
        pack_pieces(pieces_df, 1, SequenceLimits(tokens=100, attention=100)).collect()


@pytest.mark.parametrize("count, shards", [(40, 16), (9000, 300)])
def test_merges_partially_filled_sequences_across_shards(spark, count, shards):
    pieces_df = spark.range(count).selectExpr(
        "id AS doc_id", "0 AS piece", "5L AS length"
    )
    rows = pack_pieces(
        pieces_df, shards * packing._PIECES_PER_SHARD, SequenceLimits(100)
    ).collect()
    assert_same_rows([row[:3] for row in rows], pieces_df.collect())
    assert len(collect_contiguous_sequences(rows, 100)) == count * 5 // 100


def test_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(TOKENIZER), 0).collect()
        == []
    )
