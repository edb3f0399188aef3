"""Exact Jaccard self-join over a bounded number of sets, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang (2017). Index-level skipping groups each token's posting
list into blocks by set size, sorted by token position, so a probe can skip the rest of a block
once too few tokens remain to reach the required overlap. Answer-level skipping reuses the overlaps
of a nearly identical earlier set and updates them incrementally from the set difference.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import TypeVar

import numpy as np

from wickline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

Size = TypeVar("Size", int, np.ndarray)

# With fewer cached overlaps than this, direct intersection is cheaper than an incremental update.
_MIN_DERIVED = 3


@dataclass(frozen=True)
class SimilarityThreshold:
    """Filter bounds for a Jaccard threshold of ``above / below``, in exact integer arithmetic."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> SimilarityThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def overlap(self, size: int, other_size: Size) -> Size:
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(-self.above * (size + other_size) // (self.above + self.below))

    def least_size(self, size: int) -> int:
        """Return the minimum size of a similar set."""
        return -(-self.above * size // self.below)

    def probe_prefix(self, size: int) -> int:
        """Return the prefix length that covers the first token shared with any similar set."""
        return size - self.least_size(size) + 1

    def index_prefix(self, size: int) -> int:
        """Like ``probe_prefix``, but only for similar sets of equal or greater size."""
        return size - self.overlap(size, size) + 1

    def extension(self, size: int) -> int:
        """Return the prefix extension ``n``; similar sets then share ``n + 1`` prefix tokens."""
        return size * self.above * (self.below - self.above) // (3 * self.below**2)


def _holds(tokens: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return tokens.take(tokens.searchsorted(wanted), mode="clip") == wanted


class SkippingJoin:
    """Self-join of sorted token sets, given in ascending size, on selected prefix tokens.

    ``positions`` selects the join tokens of each set. A similar pair is always found if its first
    common token is a join token, so partitioning the join by token does not lose any pairs.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        positions: Sequence[list[int]],
        threshold: SimilarityThreshold,
    ):
        self._sets = sets
        self._positions = positions
        self._threshold = threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._overlaps = np.full((len(sets), len(sets)), -1, np.int32)
        self._blocks: dict[int, dict[int, tuple[list[int], list[int]]]] = defaultdict(
            dict
        )

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the indices of the earlier sets it matched."""
        for set_id, tokens in enumerate(self._sets):
            candidates = np.array(sorted(self._probe(set_id)), int)
            self._measure(set_id, candidates)
            min_overlap = self._threshold.overlap(len(tokens), self._sizes[candidates])
            yield set_id, candidates[self._overlaps[set_id, candidates] >= min_overlap]
            self._index(set_id)

    def found_only_here(self, set_id: int, matches: np.ndarray) -> np.ndarray:
        """Deduplicate across partitions: keep matches whose first common token is a join token."""
        tokens = self._sets[set_id]
        postings, offsets = self._holders(
            tokens[: self._threshold.probe_prefix(len(tokens))]
        )
        first_common = np.full(len(self._sets), len(tokens))
        np.minimum.at(first_common, postings, offsets_to_row_indices(offsets))
        return matches[np.isin(first_common[matches], self._positions[set_id])]

    def _named(self, set_id: int) -> Iterator[tuple[int, int]]:
        positions = self._positions[set_id]
        return zip(positions, self._sets[set_id][positions].tolist())

    def _index(self, set_id: int) -> None:
        size = len(self._sets[set_id])
        prefix_length = self._threshold.index_prefix(size)
        for position, token in self._named(set_id):
            if position < prefix_length:
                positions, postings = self._blocks[token].setdefault(size, ([], []))
                insert_at = bisect_right(positions, position)
                positions.insert(insert_at, position)
                postings.insert(insert_at, set_id)

    def _probe(self, set_id: int) -> set[int]:
        size, candidates = len(self._sets[set_id]), set()
        for position, token in self._named(set_id):
            for other_size, (positions, postings) in reversed(
                self._blocks.get(token, {}).items()
            ):
                min_overlap = self._threshold.overlap(size, other_size)
                if min_overlap > other_size:
                    break
                if min_overlap <= size - position:
                    candidates.update(
                        postings[: bisect_right(positions, other_size - min_overlap)]
                    )
        return candidates

    def _measure(self, set_id: int, pending: np.ndarray) -> None:
        """Compute and cache the overlap between a set and each candidate."""
        tokens = self._sets[set_id]
        overlaps = self._overlaps[set_id]
        while len(pending):
            other_id, pending = pending[-1], pending[:-1]
            other_tokens = self._sets[other_id]
            is_shared = _holds(tokens, other_tokens)
            overlaps[other_id] = np.count_nonzero(is_shared)
            is_cached = self._overlaps[other_id, pending] >= 0
            diff_size = len(tokens) + len(other_tokens) - 2 * overlaps[other_id]
            if (
                2 * diff_size <= len(tokens)
                and np.count_nonzero(is_cached) >= _MIN_DERIVED
            ):
                added = tokens[~_holds(other_tokens, tokens)]
                removed = other_tokens[~is_shared]
                derived = (
                    self._overlaps[other_id] + self._count(added) - self._count(removed)
                )
                overlaps[pending[is_cached]] = derived[pending[is_cached]]
                pending = pending[~is_cached]

    @cached_property
    def _full_lists(self) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate(self._sets)
        order = np.argsort(tokens)
        return (
            tokens[order],
            offsets_to_row_indices(lengths_to_offsets(self._sizes))[order],
        )

    def _holders(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists of the given tokens and their offsets."""
        tokens, postings = self._full_lists
        starts = tokens.searchsorted(wanted)
        counts = tokens.searchsorted(wanted, "right") - starts
        return postings[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    def _count(self, wanted: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        return np.bincount(self._holders(wanted)[0], minlength=len(self._sets))
