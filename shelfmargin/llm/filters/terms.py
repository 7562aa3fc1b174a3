"""Hashed term features built from lowercased words and their prefixes.

A word's first few bytes approximate its stem. This is language-independent and lets a model
recognize inflections and compounds that it did not see in training.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmargin.llm.base.tasks import find_run_starts
from shelfmargin.llm.base.texts import (
    ASCII_SPACES,
    Texts,
    read_uint64_windows,
    offsets_to_parent_indices,
    mix64,
)
from shelfmargin.llm.filters.classifier_chain import SparseFeatures

_SEPARATORS = ASCII_SPACES + string.punctuation.encode()
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_STEM_BYTES = (4, 5, 6, 7)
# Small enough to pack a hash and a row index into one 64-bit sort key.
_HASH_BITS = 44
_STRETCH_WORDS, _STRETCH_BITS = 512, 22
# Length normalization: a single occurrence has value 1 in a text of about this many words.
_USUAL_WORDS, _EXTRA_WORDS = 256, 30


class Terms(NamedTuple):
    """Term occurrences: term ``hashes[i]`` occurs at word ``places[i]`` of text ``rows[i]``."""

    rows: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, with_stems: bool = True) -> "Terms":
        normalized = Texts.of(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            )
        )
        words = normalized.words(_SEPARATORS)
        prefixes = read_uint64_windows(normalized.data)[words.starts]
        lengths = words.ends - words.starts
        word_indices = [np.arange(len(lengths))]
        hashes = [normalized.word_hashes(words)]
        for stem_bytes in _STEM_BYTES if with_stems else ():
            word_indices.append(np.flatnonzero(lengths > stem_bytes))
            hashes.append(mix64(prefixes[word_indices[-1]] << (64 - 8 * stem_bytes)))
        word_indices = np.concatenate(word_indices)
        hashes = np.concatenate(hashes) >> (64 - _HASH_BITS)
        rows = offsets_to_parent_indices(words.offsets)[word_indices]
        positions = word_indices - words.offsets[rows]
        return cls(rows, positions, hashes.view(np.int64), np.diff(words.offsets))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted rows and hashes, with terms deduplicated within each text."""
        keys = np.sort(self.rows << _HASH_BITS | self.hashes)
        return np.divmod(keys[find_run_starts(keys)], 2**_HASH_BITS)

    def features(self, vocabulary: np.ndarray) -> SparseFeatures:
        """Build one feature per vocabulary term from its peak frequency in any chunk of a text.

        Taking the maximum over chunks keeps incidental occurrences from accumulating in a long
        text, and keeps the text's length from diluting an abusive passage.
        """
        term_indices = pc.index_in(self.hashes, pa.array(vocabulary))
        matches = pc.indices_nonzero(term_indices.is_valid()).to_numpy()
        flat_indices = (
            self.rows[matches] * len(vocabulary) + term_indices.drop_null().to_numpy()
        )
        chunk_ids = self.places[matches] // _STRETCH_WORDS
        keys, counts = np.unique(
            flat_indices << _STRETCH_BITS | chunk_ids, return_counts=True
        )
        group_starts = find_run_starts(keys >> _STRETCH_BITS)
        rows, columns = np.divmod(keys[group_starts] >> _STRETCH_BITS, len(vocabulary))
        smoothed_lengths = (
            np.minimum(self.word_counts[rows], _STRETCH_WORDS) + _EXTRA_WORDS
        )
        values = (
            np.maximum.reduceat(counts, group_starts) ** 0.5
            * (_USUAL_WORDS / smoothed_lengths) ** 0.25
        )
        return SparseFeatures(
            rows, columns, values, (len(self.word_counts), len(vocabulary))
        )
