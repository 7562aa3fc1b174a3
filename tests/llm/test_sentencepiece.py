import random
import struct
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfmargin.llm.queries import get_tokenizer_path
from shelfmargin.llm.tokens.encoding import TokenIds
from shelfmargin.llm.tokens.piece_codec import PieceCodec, decode_pieces, encode_pieces
from shelfmargin.llm.tokens.piece_model import PieceType, PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    decode_token_ids,
    generate_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

FRAGMENTS = [*"abc .,\n▁é🙂1", "  ", " " * 14, "the", "<s>", "<unk>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
)


def get_model_path():
    return get_tokenizer_path("piece_bpe_32k.model")


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(squeeze_spaces):
    """Build a synthetic serialized unigram model with scores that avoid ties."""
    rng = random.Random(4)
    vocab = [
        "▁",
        *"abc.",
        "ab",
        "bc",
        "ca",
        "▁a",
        "▁ab",
        "abc",
        "c.",
        "▁the",
        "t",
        "h",
        "e",
    ]
    pieces = [("<unk>", 0, PieceType.UNKNOWN), ("<s>", 0, PieceType.CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
    pieces += [(token, -rng.uniform(1, 9), PieceType.NORMAL) for token in vocab]
    encoded = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    byte_fallback = b"\x98\x02\x01"
    remove_extra_whitespaces = bytes([0x20, squeeze_spaces])
    return (
        b"".join(encoded)
        + encode_protobuf_field(2, byte_fallback)
        + encode_protobuf_field(3, remove_extra_whitespaces)
    )


@cache
def implementations(kind):
    synthetic_model = build_unigram_model(squeeze_spaces=kind == "squeezing")
    model_proto = (
        Path(get_model_path()).read_bytes() if kind == "bpe" else synthetic_model
    )
    converted = PieceModel.parse(model_proto).to_tokenizer()
    return (
        PieceCodec(model_proto),
        converted,
        SentencePieceProcessor(model_proto=model_proto),
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram", "squeezing"])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_converted_tokenizer_matches_sentencepiece(kind, texts):
    codec, converted, native = implementations(kind)
    expected = [native.encode(text) for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.offsets)
    ] == expected
    assert [converted.encode(text).ids for text in texts] == expected
    decoded = [native.decode(ids) if ids else "" for ids in expected]
    assert (
        codec.decode(encoded).to_pylist()
        == [converted.decode(ids) for ids in expected]
        == decoded
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    codec, _, native = implementations("bpe")
    encoded = TokenIds(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert codec.decode(encoded).to_pylist() == [native.decode(ids)]


def test_detects_mismatched_ids_and_rejects_invalid_model_files():
    codec = implementations("bpe")[0]
    texts = pa.array(["one", "two"])
    assert codec.has_parity(texts, codec.encode(pa.array(["one", "too"]))) == [
        True,
        False,
    ]
    for invalid_proto in (b"", b"not a model", build_unigram_model(False)[:-1]):
        with pytest.raises(ValueError):
            PieceModel.parse(invalid_proto)


def test_dataframe_encode_decode_round_trip(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")[:50]]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_random_text(random.Random(4), 30_000)),
        rows[0],
    ]
    encoded_df = encode_pieces(documents(spark, rows), get_model_path())
    result = encoded_df.collect()
    native = implementations("bpe")[2]
    assert all(row.has_parity and row.round_trips for row in result)
    assert all(row.n_tokens * 4 == len(row.ids) for row in result)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [(doc_id, native.encode(text)) for doc_id, text in texts]
    assert_same_rows(
        [(row.doc_id, decode_token_ids(row.ids)) for row in result], expected
    )
    assert_same_rows(decode_pieces(encoded_df, get_model_path()).collect(), texts)


def test_empty_input_and_null_ids(spark):
    assert encode_pieces(documents(spark, []), get_model_path()).collect() == []
    null_ids_df = spark.sql("SELECT 1 AS doc_id, CAST(NULL AS binary) AS ids")
    assert decode_pieces(null_ids_df, get_model_path()).collect() == [(1, "")]
