"""Vectorized word splitting and 64-bit word hashing for a chunk of texts."""

from __future__ import annotations

import numpy as np

from wickline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    runs,
    splitmix64,
)


def append_separators(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text so that words cannot span text boundaries."""
    return np.insert(data, offsets[1:], 0x20), offsets + np.arange(len(offsets))


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(members))


class Words:
    """Words in separator-terminated texts, defined as maximal runs of ``in_word`` bytes.

    A word's hash is the sum of one pseudo-random value per (byte, position) pair, so the hash of
    any prefix is available from the same cumulative sums.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
        self.starts, ends = runs(in_word)
        self.lengths = ends - self.starts
        self.bounds = np.searchsorted(self.starts, offsets)
        self.texts = offsets_to_row_indices(self.bounds)
        self._first = lengths_to_offsets(self.lengths)[:-1]
        hash_keys = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        hash_keys <<= 8
        hash_keys |= data[in_word]
        self._sums = np.zeros(len(hash_keys) + 1, np.uint64)
        np.cumsum(splitmix64(hash_keys), out=self._sums[1:])

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        return self._sums[self._first + lengths] - self._sums[self._first]
