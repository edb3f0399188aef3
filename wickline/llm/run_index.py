"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2020). Its size is proportional to the number of
runs, which barely grows when a passage is repeated. The full suffix array is only needed during
construction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wickline.llm.arrays import run_start_mask, offsets_to_row_indices

# The alphabet reserves two sentinel symbols; byte values are offset to avoid colliding with them.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_COMPARISON_BATCH_SIZE = 1 << 16


def concat_passages(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate passages with a separator after each, returning the text and start offsets."""
    text = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    return np.append(text, np.uint16(_END)), offsets[:-1] + np.arange(len(offsets) - 1)


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only the tied suffixes in each round."""
    padded = np.pad(text, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(len(text), np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + len(text)]
    suffixes = np.argsort(keys)
    ranks = np.empty(len(text), np.int64)
    rows = np.arange(len(text))
    keys = keys[suffixes]
    prefix_length = _SYMBOLS_PER_KEY
    while len(rows):
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        ranks[suffixes[rows]] = group_ranks
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows = rows[is_tied]
        starts = suffixes[rows]
        keys = group_ranks[is_tied] * len(text) + ranks[starts + prefix_length]
        order = np.argsort(keys, kind="stable")
        suffixes[rows], keys, prefix_length = (
            starts[order],
            keys[order],
            2 * prefix_length,
        )
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct suffixes."""
    lengths, active = np.zeros(len(left), np.int64), np.flatnonzero(left != right)
    while len(active):
        width = min(max(4, _COMPARISON_BATCH_SIZE // len(active)), len(text))
        offsets = lengths[active] + np.arange(width)[:, None]
        left_text, right_text = (
            text.take(side[active] + offsets, mode="clip") for side in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_text == right_text).sum(0)
        lengths[active] += n_matched
        active = active[n_matched == width]
    return lengths


@dataclass(frozen=True)
class RunIndex:
    """Stores the symbol, length, and first and last suffix array samples of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> RunIndex:
        suffixes = _suffix_array(text)
        bwt = text[suffixes - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt))
        lengths = np.diff(run_starts, append=len(text))
        return cls(
            bwt[run_starts],
            lengths,
            suffixes[run_starts],
            suffixes[run_starts + lengths - 1],
        )

    def matching_statistics(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lexicographic predecessor and LCP length of each suffix of the indexed text.

        Both are in text order and are computed directly only for suffixes that start a run. Any
        other position reuses the previous position's match with its first symbol dropped.
        """
        order = np.argsort(self.first_samples)
        samples = self.first_samples[order]
        predecessors = self.last_samples[order - 1]
        sample_idx = offsets_to_row_indices(np.append(samples, len(text)))
        offsets = np.arange(len(text)) - samples[sample_idx]
        lcp = _common_prefix_lengths(text, samples, predecessors)
        return predecessors[sample_idx] + offsets, lcp[sample_idx] - offsets


def mark_repeated_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions whose ``length``-symbol substring has an earlier occurrence."""
    predecessors, lcp = RunIndex.of(text).matching_statistics(text)
    # Matches of at least `length` symbols link all occurrences of a substring, but not in text order.
    positions = np.arange(len(text))
    matched = np.flatnonzero(lcp >= length)
    parents = np.where(lcp >= length, predecessors, positions)
    active = matched
    while len(active):
        parents[active] = parents[parents[active]]
        active = active[parents[parents[active]] != parents[active]]
    earliest = positions.copy()
    np.minimum.at(earliest, parents[matched], matched)
    return earliest[parents] < positions
