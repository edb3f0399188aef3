"""Anchors (minimizers): short content hashes used to match identical byte windows.

A window's anchor is the minimum hash of its k-grams, with k about a third of the window size.
Identical windows have the same anchor, and adjacent windows usually share one, so a text has
few distinct anchors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wickline.llm.arrays import run_start_mask, splitmix64

_BLOCK_BITS = 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``n_places`` counts its positions in the run."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    n_places: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes, span = data.astype(np.uint64), 1
    while span < length:
        combined = hashes[:-span] * _MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[span:]
        hashes, span = combined, 2 * span
    return splitmix64(hashes)


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the minimizer position changes, and their anchors."""
    kgram_size = 1 << max(window_size // 3, 1).bit_length() - 1
    hashes = _substring_hashes(data, kgram_size)
    position_bits = len(data).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    span, n_kgrams = 1, window_size - kgram_size + 1
    while span < n_kgrams:
        step = min(span, n_kgrams - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    change_indices = np.flatnonzero(run_start_mask(minimizers))
    return change_indices, hashes[
        minimizers[change_indices] & (1 << position_bits) - 1
    ].view(np.int64)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group each text's windows into anchor runs, in order. Texts shorter than a window have none."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for block_start in range(0, len(data) - window_size + 1, 1 << _BLOCK_BITS):
        end = block_start + (1 << _BLOCK_BITS) + window_size - 1
        change_indices, hashes = _find_anchor_changes(
            data[block_start:end], window_size
        )
        starts.append(block_start + change_indices)
        anchors.append(hashes)
    start, anchor = np.concatenate(starts), np.concatenate(anchors)
    end = np.append(start, len(data) - window_size + 1)[1:]
    # Windows sharing a minimizer position overlap, so those fully inside a text are in the same one.
    text_index = np.searchsorted(offsets, end - 1, "right") - 1
    start, end = np.maximum(start, offsets[text_index]), np.minimum(
        end, offsets[text_index + 1] - window_size + 1
    )
    text_index, start, end, anchor = (
        column[start < end] for column in (text_index, start, end, anchor)
    )
    run_starts = np.flatnonzero(run_start_mask(text_index, anchor))
    n_positions = np.diff(run_starts, append=len(text_index))
    text_index, start, end = (
        text_index[run_starts],
        start[run_starts],
        end[run_starts + n_positions - 1],
    )
    return AnchorRuns(
        text_index,
        start - offsets[text_index],
        end - start,
        anchor[run_starts],
        n_positions,
    )
