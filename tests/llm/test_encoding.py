import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmargin.llm.queries import get_tokenizer_path
from shelfmargin.llm.tokens import encoding
from shelfmargin.llm.tokens.encoding import encoder_for
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t.,!'sA1é<\u00a0\u0301\u2003\u0085\x1cΣ漢",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=8
)


@cache
def both(name):
    definition = Path(get_tokenizer_path(name)).read_bytes()
    return encoder_for(definition), Tokenizer.from_buffer(definition)


def assert_same_token_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_same_token_ids(*both(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_overflow_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 5000)
    texts = [row["text"] for row in read_sample_rows("documents")[:30]]
    for batch in (texts[:20], EDGE_CASE_TEXTS, texts[10:], []):
        assert_same_token_ids(*both(name), batch)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Path(get_tokenizer_path(TOKENIZER_FILES[0])).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    serialized = json.dumps(definition).encode()
    assert_same_token_ids(
        encoder_for(serialized), Tokenizer.from_buffer(serialized), EDGE_CASE_TEXTS
    )
