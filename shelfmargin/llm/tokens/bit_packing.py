"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. The file layout is:

=================  ==============================================================================
blocks             ``block_ids`` ids each, fewer in the last. Each group of 64 ids is packed into
                   ``bits`` 64-bit words, least significant bit first; the last is zero-padded.
block offsets      int64 per block: its byte offset in the file
document offsets   int64 per document, plus an end offset: the number of preceding token ids
document ids       int64 per document, 0 for null
null flags         one byte per document
footer             ``PACKIDS1``, then as int64: ``bits``, ``block_ids``, id count, document count
=================  ==============================================================================

The index is written last so files can be streamed to an object store. Reading does not need Spark.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from shelfmargin.llm.base.texts import sizes_to_offsets
from shelfmargin.llm.tokens.encoding import TokenIds

_MAGIC = b"PACKIDS1"
_FOOTER = struct.Struct("<8s4q")
_IDS_PER_GROUP = 64
_IDS_PER_BLOCK = 2**16


def get_bit_width(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"The id {ids.max()} does not fit {bit_width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP))
        .reshape(-1, _IDS_PER_GROUP)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bit_width, 64)
        words[word] |= values << shift
        if shift + bit_width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack_bits(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete groups of ids, including any zero padding in the last group."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bit_width).T)
    lanes = np.empty((_IDS_PER_GROUP, words.shape[1]), np.uint32)
    for lane in range(_IDS_PER_GROUP):
        word, shift = divmod(lane * bit_width, 64)
        values = words[word] >> shift
        lanes[lane] = (
            values | words[word + 1] << (64 - shift)
            if shift + bit_width > 64
            else values
        )
    return lanes.T.ravel() & np.uint32(2**bit_width - 1)


class PackedWriter:
    """Streaming writer for packed files. Call :meth:`finish` to write the index and footer."""

    def __init__(self, stream: BinaryIO, bit_width: int):
        self._stream, self._bits = stream, bit_width
        self._waiting = np.empty(0, np.uint32)
        self._block_offsets: list[int] = []
        self._lengths = [np.empty(0, np.int64)]
        self._doc_ids = [pa.array([], pa.int64())]
        self.id_count = self.document_count = 0

    def write(self, doc_ids: pa.Array, encoded: TokenIds) -> None:
        # Copy the column, since a reference would keep its entire source batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(encoded.offsets))
        self.id_count += len(encoded.ids)
        self.document_count += len(doc_ids)
        self._waiting = np.concatenate([self._waiting, encoded.ids])
        while len(self._waiting) >= _IDS_PER_BLOCK:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        document_offsets = sizes_to_offsets(np.concatenate(self._lengths))
        for index_section in (
            self._block_offsets,
            document_offsets,
            doc_ids.fill_null(0),
        ):
            self._stream.write(np.asarray(index_section, "<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        footer_fields = (self._bits, _IDS_PER_BLOCK, self.id_count, self.document_count)
        self._stream.write(_FOOTER.pack(_MAGIC, *footer_fields))

    def _write_block(self) -> None:
        self._block_offsets.append(self._stream.tell())
        self._stream.write(pack_bits(self._waiting[:_IDS_PER_BLOCK], self._bits))
        self._waiting = self._waiting[_IDS_PER_BLOCK:]


class PackedReader:
    """Random-access reader for packed files. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        footer = self._read(footer_offset, _FOOTER.size) if footer_offset >= 0 else b""
        if not footer.startswith(_MAGIC):
            raise ValueError("Not a complete file of packed ids")
        _, self.bits, self._block_ids, self.id_count, document_count = _FOOTER.unpack(
            footer
        )
        block_count = -(-self.id_count // self._block_ids)
        int64_count = block_count + 2 * document_count + 1
        index = self._read(
            footer_offset - 8 * int64_count - document_count,
            8 * int64_count + document_count,
        )
        self._block_offsets, self.offsets, doc_ids = np.split(
            np.frombuffer(index, "<i8", int64_count),
            [block_count, block_count + document_count + 1],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index[8 * int64_count :], bool)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the groups that contain them."""
        if not 0 <= start <= end <= self.id_count:
            raise IndexError(f"{start} to {end} is not within {self.id_count} ids")
        chunks = [np.empty(0, np.uint32)]
        while start < end:
            block, offset_in_block = divmod(start, self._block_ids)
            count = min(end - start, self._block_ids - offset_in_block)
            group, offset_in_group = divmod(offset_in_block, _IDS_PER_GROUP)
            position = self._block_offsets[block] + 8 * self.bits * group
            packed = self._read(
                position,
                8 * self.bits * -(-(offset_in_group + count) // _IDS_PER_GROUP),
            )
            chunks.append(
                unpack_bits(packed, self.bits)[
                    offset_in_group : offset_in_group + count
                ]
            )
            start += count
        return np.concatenate(chunks)

    def documents(self, start: int, end: int) -> TokenIds:
        """Return the token ids of the documents in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return TokenIds(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])

    def _read(self, position: int, size: int) -> bytes:
        self._stream.seek(position)
        return self._stream.read(size)
