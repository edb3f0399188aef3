"""Plan which piece lengths share a sequence, using only the length histogram.

Uses non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends on the
window size, not the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Longer windows use at most this many length bins, which bounds the least-squares problem.
_MAX_LENGTHS = 1024
_MAX_STEPS_PER_LENGTH = 4
_DEFERRED_UPDATES = 64

Pattern = tuple[list[int], int]


class Slot(NamedTuple):
    """Placement of ``n_pieces`` equal-length pieces with consecutive ranks from ``first_rank``.

    The first piece starts at token ``position`` in the concatenation of all sequences, and each
    subsequent piece starts ``stride`` tokens later.
    """

    length: int
    first_rank: int
    n_pieces: int
    position: int
    stride: int


def length_combinations(window: int) -> np.ndarray:
    """Return all length triples that sum to ``window``, longest first; 0 means no piece."""
    first, second = np.indices((window + 1, window + 1)).reshape(2, -1)
    third = window - first - second
    return np.column_stack([first, second, third])[
        (first >= second) & (second >= third) & (third >= 0)
    ]


class _InverseGram:
    """A symmetric matrix that buffers rank-one updates and applies them as one matrix product."""

    def __init__(self, size: int):
        self._applied = np.zeros((size, size))
        self._vectors = np.zeros((_DEFERRED_UPDATES, size))
        self._scales = np.zeros(_DEFERRED_UPDATES)
        self._deferred = 0

    def add(self, vector: np.ndarray, scale: float) -> None:
        if self._deferred == _DEFERRED_UPDATES:
            self._applied += self._vectors.T * self._scales @ self._vectors
            self._scales[:], self._deferred = 0, 0
        self._vectors[self._deferred], self._scales[self._deferred] = vector, scale
        self._deferred += 1

    def rows(self, indices: np.ndarray | int) -> np.ndarray:
        return (
            self._applied[indices]
            + self._vectors.T[indices] * self._scales @ self._vectors
        )


def solve_repeats(candidates: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of the combinations that best fit the histogram.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are
    lengths, so the repeat counts are large enough to tolerate rounding.
    """
    size = len(histogram)
    basis = np.zeros(size, int)
    repeats = np.zeros(size)
    in_use = np.zeros(size, bool)
    inverse = _InverseGram(size)
    length_columns = np.ascontiguousarray(candidates.T)
    for _ in range(_MAX_STEPS_PER_LENGTH * size):
        selected = candidates[basis]
        residual = histogram - np.bincount(
            selected.ravel(), np.repeat(repeats, 3), size
        )
        residual[0] = 0
        gains = sum(residual.take(lengths) for lengths in length_columns)
        best = gains.argmax()
        if gains[best] <= max(0.01, 1e-5 * histogram.max()):
            break
        column = np.bincount(candidates[best], minlength=size)
        column[0] = 0
        dot_products = column[selected].sum(1) * in_use
        nonzero_idx = np.flatnonzero(dot_products)
        direction = -dot_products[nonzero_idx] @ inverse.rows(nonzero_idx) * in_use
        curvature = column @ column + dot_products @ direction
        free_idx = in_use.argmin()
        basis[free_idx], in_use[free_idx], direction[free_idx] = best, True, 1
        inverse.add(direction, 1 / curvature)
        target = repeats + direction * gains[best] / curvature
        while (negative_idx := np.flatnonzero(target < 0)).size:
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - target[negative_idx]
            )
            blocking_idx = negative_idx[step_sizes.argmin()]
            repeats = np.maximum(repeats + step_sizes.min() * (target - repeats), 0)
            row = inverse.rows(blocking_idx)
            inverse.add(row, -1 / row[blocking_idx])
            in_use[blocking_idx] = False
            target = (target - row * target[blocking_idx] / row[blocking_idx]) * in_use
        repeats = target
    return np.bincount(basis, repeats, len(candidates))


def _consume_pattern(
    remaining: np.ndarray, lengths: list[int], max_repeats: float = np.inf
) -> int:
    """Subtract up to ``max_repeats`` copies of a pattern from ``remaining``; return the count."""
    required = Counter(lengths)
    repeats = int(
        min(max_repeats, *(remaining[length] // n for length, n in required.items()))
    )
    for length, n in required.items():
        remaining[length] -= n * repeats
    return repeats


def _least_squares_patterns(remaining: np.ndarray) -> Iterator[Pattern]:
    """Yield the rounded least-squares patterns that ``remaining`` allows, updating it in place."""
    window = len(remaining) - 1
    bin_width = -(-window // _MAX_LENGTHS)
    bins = -(-np.arange(window + 1) // bin_width)
    candidates = length_combinations(window // bin_width)
    solution = solve_repeats(
        candidates, np.bincount(bins, remaining)[: window // bin_width + 1]
    )
    for index in sorted(
        np.flatnonzero(solution >= 0.5), key=lambda index: -solution[index]
    ):
        repeats_left = int(solution[index] + 0.5)
        bin_lengths = [
            np.flatnonzero(bins == size) for size in candidates[index] if size
        ]
        while repeats_left:
            lengths = [
                int(options[remaining[options].argmax()]) for options in bin_lengths
            ]
            if not (repeats := _consume_pattern(remaining, lengths, repeats_left)):
                break
            repeats_left -= repeats
            yield lengths, repeats


def _greedy_patterns(remaining: np.ndarray) -> Iterator[Pattern]:
    """Consume all remaining pieces, longest fit first, repeating each pattern while possible."""
    while remaining.any():
        lengths, capacity = [], len(remaining) - 1
        max_length = capacity
        while (available_lengths := np.flatnonzero(remaining[: max_length + 1])).size:
            length = int(available_lengths[-1])
            count = int(min(remaining[length], capacity // length))
            lengths += [length] * count
            capacity -= length * count
            max_length = min(capacity, length - 1)
        yield lengths, _consume_pattern(remaining, lengths)


def plan_slots(histogram: np.ndarray, max_padding: int) -> list[Slot]:
    """Assign positions to the ``histogram[length]`` pieces of each length up to the window size.

    Pieces whose pattern needs more than ``max_padding`` padding tokens are instead concatenated
    after all others, to be split again at sequence boundaries.
    """
    remaining = histogram.copy()
    window = len(histogram) - 1
    full_windows = [window], _consume_pattern(remaining, [window])
    patterns = [
        full_windows,
        *_least_squares_patterns(remaining),
        *_greedy_patterns(remaining),
    ]
    slots, assigned, position = [], Counter(), 0
    for lengths, repeats in patterns:
        if repeats and window - sum(lengths) <= max_padding:
            offset = 0
            for length in lengths:
                slots.append(
                    Slot(length, assigned[length], repeats, position + offset, window)
                )
                assigned[length] += repeats
                offset += length
            position += repeats * window
    for length, count in enumerate(histogram.tolist()):
        if n_unassigned := count - assigned[length]:
            slots.append(Slot(length, assigned[length], n_unassigned, position, length))
            position += n_unassigned * length
    return slots
