"""Encode and decode a corpus with a SentencePiece model, using the ``tokenizers`` library.

The two libraries break some ties differently, so the converted tokenizer supports a parity check:
each full text can be encoded with both, and the output reports whether the ids match.
"""

import codecs
import string
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfmargin.llm.base.rows import doc_id, text_or_empty
from shelfmargin.llm.base.tasks import Batches, slice_batches, map_batches
from shelfmargin.llm.base.texts import Texts
from shelfmargin.llm.tokens.encoding import Encoder, TokenIds, broadcast_tokenizer
from shelfmargin.llm.tokens.piece_model import SPACE_MARKER, PieceType, PieceModel

_SLICE_BYTES = 2**22
_WORD_BREAKS = (string.whitespace + string.punctuation).encode()
_DECODE_ERROR_HANDLER = "shelfmargin.replace_each_byte"

codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_pieces(
    documents_df: DataFrame, model_path: str, threads: int = 2, verify: bool = True
) -> DataFrame:
    """Encode each text to ``doc_id``, ``n_tokens`` and binary ``ids``, using ``threads`` per task.

    With ``verify``, ``has_parity`` reports whether the ``sentencepiece`` library produces the same
    ids, and ``round_trips`` whether decoding them restores the text. The round trip fails if the
    model's normalization changes the text or the text contains the space marker itself.

    Returns one row per input row, including duplicates, and ignores other columns. ``doc_id`` may
    be null. A null or empty text produces no token ids, and texts are never truncated.
    """
    model_broadcast = broadcast_tokenizer(documents_df.sparkSession, model_path)

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            codec = _get_codec(model_broadcast.value, threads)
            texts = batch["text"]
            encoded = codec.encode(texts)
            columns = [batch["doc_id"], np.diff(encoded.offsets), encoded.to_binary()]
            if verify:
                columns.append(codec.has_parity(texts, encoded))
                columns.append(pc.equal(codec.decode(encoded), texts))
            yield columns

    schema = "doc_id long, n_tokens long, ids binary"
    verification_fields = ", has_parity boolean, round_trips boolean" if verify else ""
    return map_batches(
        documents_df.select(doc_id(), text_or_empty()),
        encode_batches,
        schema + verification_fields,
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's binary ``ids``, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, control tokens are skipped, and each invalid UTF-8 byte
    is replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """
    model_broadcast = broadcast_tokenizer(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            ids = TokenIds.from_binary(batch["ids"])
            yield [batch["doc_id"], _get_codec(model_broadcast.value, 1).decode(ids)]

    return map_batches(
        encoded_df.select(doc_id(), "ids"), decode_batches, "doc_id long, text string"
    )


class PieceCodec:
    """Encodes, decodes and verifies batches of texts with a SentencePiece model."""

    def __init__(self, content: bytes, threads: int = 1):
        self._content, self._threads = content, threads
        self._model = model = PieceModel.parse(content)
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        # Words can be encoded independently if the dummy prefix is the only context-dependent step.
        self._by_word = model.byte_fallback and not (
            model.character_map or model.squeeze_spaces
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        if self._by_word:
            texts = pc.replace_substring(texts, SPACE_MARKER, " ")
            if self._model.dummy_prefix:
                prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
                texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return self._encoder.encode(texts)

    def decode(self, encoded: TokenIds) -> pa.Array:
        data, byte_offsets = Texts.of(self._surfaces.take(encoded.ids))
        texts = []
        for start, end in pairwise(encoded.offsets.tolist()):
            byte_start = byte_offsets[start] + self._prefix_length(
                encoded.ids[start:end]
            )
            texts.append(
                data[byte_start : byte_offsets[end]].decode(
                    errors=_DECODE_ERROR_HANDLER
                )
            )
        return pa.array(texts, pa.string())

    def has_parity(self, texts: pa.Array, encoded: TokenIds) -> list[bool]:
        ranges = pairwise(encoded.offsets.tolist())
        return [
            self._native.encode(text) == encoded.ids[start:end].tolist()
            for text, (start, end) in zip(texts.to_pylist(), ranges)
        ]

    @cached_property
    def _native(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _encoder(self) -> Encoder:
        if not self._by_word:
            return Encoder(self._model.to_tokenizer(), None, self._threads)
        unprefixed_tokenizer = replace(self._model, dummy_prefix=False).to_tokenizer()
        return Encoder(unprefixed_tokenizer, self._word_starts, self._threads)

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Lookup table of the byte pairs that appear adjacent in at least one vocabulary piece."""
        is_joinable = np.zeros((256, 256), bool)
        for text, _, piece_type in self._model.pieces:
            if piece_type in (PieceType.NORMAL, PieceType.USER_DEFINED):
                for byte_pair in pairwise(text.replace(SPACE_MARKER, " ").encode()):
                    is_joinable[byte_pair] = True
        return is_joinable

    def _word_starts(self, texts: Texts) -> np.ndarray:
        is_start = texts.is_any_of(_WORD_BREAKS).copy()
        break_indices = np.flatnonzero(is_start)
        is_start[break_indices] = ~self._joinable[
            texts.codes[break_indices - 1], texts.codes[break_indices]
        ]
        return is_start

    def _prefix_length(self, ids: np.ndarray) -> int:
        """Count the leading space markers to strip because they are not part of the text."""
        model, length = self._model, 0
        pieces = (model.pieces[token_id] for token_id in ids)
        for text in (piece.text for piece in pieces if piece.kind != PieceType.CONTROL):
            length += text.startswith(SPACE_MARKER) and (
                model.dummy_prefix or model.squeeze_spaces
            )
            if text != SPACE_MARKER or not model.squeeze_spaces:
                break
        return length


@lru_cache(maxsize=1)
def _get_codec(content: bytes, threads: int) -> PieceCodec:
    return PieceCodec(content, threads)
