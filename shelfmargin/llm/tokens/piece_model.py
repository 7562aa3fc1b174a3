"""Parse a SentencePiece model file and convert it to a ``tokenizers`` library tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _MARKER_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding settings of a unigram or BPE model. Token IDs index ``pieces``."""

    pieces: tuple[Piece, ...]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        fields = list(_fields(content))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER, _NORMALIZER)
        )
        pieces = tuple(
            _parse_piece(value) for number, value in fields if number == _PIECES
        )
        algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
        if not pieces or algorithm not in (_UNIGRAM, _BPE):
            raise ValueError("Not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("Only models that mark the start of a word are supported")
        return cls(
            pieces=pieces,
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def to_tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token IDs as SentencePiece."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        if self.squeeze_spaces or self.dummy_prefix:
            prefix_pattern = Regex(r"\A +" if self.squeeze_spaces else r"\A ")
            decoder_steps.append(decoders.Replace(prefix_pattern, ""))
        tokenizer.decoder = decoders.Sequence(decoder_steps)
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token ID."""
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: self.unknown_surface,
        }
        return [
            (
                bytes([int(text[1:-1], 16)])
                if piece_type == PieceType.BYTE
                else special_surfaces.get(
                    piece_type, text.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for text, _, piece_type in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Model:
        """Build the unigram model.

        Pieces that must never match are prefixed with a space, which normalized text never has.
        """
        scores = [
            score
            for _, score, piece_type in self.pieces
            if piece_type == PieceType.NORMAL
        ]
        min_score = min(scores)
        max_score = max(*scores, 0.0)
        vocabulary = []
        for text, score, piece_type in self.pieces:
            if piece_type == PieceType.NORMAL:
                vocabulary.append((text, score))
            elif piece_type == PieceType.USER_DEFINED:
                vocabulary.append((text, max_score))
            else:
                vocabulary.append(
                    (text if piece_type == PieceType.BYTE else f" {text}", min_score)
                )
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, deriving the merge rules because the file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
        SentencePiece breaks ties by merging leftmost first, so longer left pieces take priority.
        """
        scores = {
            text: score
            for text, score, piece_type in self.pieces
            if piece_type == PieceType.NORMAL
        }
        merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = 0
        for byte_index, byte in enumerate(message[offset : offset + 10]):
            value |= (byte & 0x7F) << 7 * byte_index
            if byte < 0x80:
                offset += byte_index + 1
                return value
        raise ValueError("The model file is damaged")

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = read_varint() if wire_type == 2 else {1: 8, 5: 4}.get(wire_type)
        if size is None or offset + size > len(message):
            raise ValueError("The model file is damaged")
        yield field_number, message[offset : offset + size]
        offset += size
