"""Tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words.

Most words in a corpus are duplicates. Texts are split only where the tokenizer is guaranteed to
split them too, and each Python worker caches the ids of the words it has seen. This gives the same
ids as encoding the whole text, several times faster. In DataFrames, ids are stored in binary
columns as little-endian uint32 values.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfmargin.llm.base.texts import Texts

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_TEXT_BATCH_SIZE = 512
_CACHE_BYTES = 40 * 2**20

# Normalizers and pre-tokenizers that never operate across the boundaries from `_word_starts`.
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class TokenIds(NamedTuple):
    """Flattened lists of token ids. List ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array) -> "TokenIds":
        """Deserialize a binary column, treating nulls as empty lists."""
        data, offsets = Texts.of(column)
        return cls(np.frombuffer(data, "<u4"), offsets // 4)

    def to_binary(self) -> pa.Array:
        arrays = (
            4 * self.offsets.astype(np.int64),
            np.ascontiguousarray(self.ids, "<u4"),
        )
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def each_ending_in(self, end_id: int) -> "TokenIds":
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return TokenIds(ids, self.offsets + np.arange(len(self.offsets)))


class Encoder:
    """A tokenizer with a word cache. If ``find_word_starts`` is None, each text is one word."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        find_word_starts: Callable[[Texts], np.ndarray] | None,
        threads: int | None = None,
    ):
        self._tokenizer = tokenizer
        self._word_starts = find_word_starts
        self._threads = threads
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, column: pa.Array) -> TokenIds:
        """Encode each text in full without adding special tokens. Nulls are treated as empty."""
        texts = Texts.of(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._word_starts and texts.data:
            is_boundary[:-1] = self._word_starts(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        words = words.dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return TokenIds(ids_per_word.values.to_numpy(), offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct ``words``, encoding and caching any cache misses."""
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        self._ids = pa.concat_arrays(
            [self._ids, *self._ask_tokenizer(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_indices)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            retained_count = len(self._words) * 7 // 8
            self._words, self._ids = (
                self._words[:retained_count],
                self._ids[:retained_count],
            )
        return ids

    def _ask_tokenizer(self, words: Sequence[str]) -> Iterable[pa.Array]:
        task_context = TaskContext.get()
        threads = self._threads or (task_context.cpus() if task_context else 1)
        # The library reads these settings only from the environment and defaults to all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        for batch in batched(words, _TEXT_BATCH_SIZE):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents, so the file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def get_vocabulary_size(definition: bytes) -> int:
    """Return the highest token id plus one for a ``tokenizers`` JSON definition."""
    return max(Tokenizer.from_buffer(definition).get_vocab().values()) + 1


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return this worker's cached encoder for a ``tokenizers`` JSON definition."""
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if config["model"].get("dropout"):
        raise ValueError(
            "A tokenizer with dropout gives other ids when a task is run again"
        )
    lead_bytes = bytes(token["content"].encode()[0] for token in config["added_tokens"])
    find_word_starts = partial(_word_starts, special_leads=lead_bytes)
    return Encoder(tokenizer, find_word_starts if _can_encode_by_word(config) else None)


def _can_encode_by_word(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizer = next(iter(pre_tokenizer.get("pretokenizers", [])), pre_tokenizer)
    added_tokens_are_word_local = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" .,;:!?\n")
        for token in config["added_tokens"]
    )
    return (
        added_tokens_are_word_local
        and all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and (
            pre_tokenizer == _WORD_PRE_TOKENIZER
            or pre_tokenizer.items() >= _BYTE_LEVEL_PRE_TOKENIZER.items()
        )
    )


def _word_starts(texts: Texts, special_leads: bytes) -> np.ndarray:
    """Return a mask of split points: spaces directly before words and punctuation after letters."""
    is_start = np.zeros(len(texts.data), bool)
    is_non_word = texts.is_any_of(
        bytes(range(33)) + _UNICODE_SPACE_LEAD_BYTES + special_leads
    )
    is_start[:-1] = texts.is_any_of(b" ")[:-1] & ~is_non_word[1:]
    is_start[texts.offsets - 1] = False
    follows_letter = texts.is_any_of(string.ascii_letters.encode())[:-1]
    is_start[1:] |= follows_letter & texts.is_any_of(b".,;:!?\n")[1:]
    return is_start
