"""Hashed word shingle sets, sorted in a global rarest-first order.

A prefix-filter join is exact under any fixed order, but a good order keeps its posting lists short.
Shingles are sorted by estimated corpus frequency, then by descending length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    flat_bytes,
    iter_chunks,
    concat_ranges,
    splitmix64,
)
from wickline.llm.frames import Batches, Columns, map_batches
from wickline.llm.words import Words, byte_lookup_table, append_separators

CHUNK_BYTES = 1 << 19

_IS_SPACE = byte_lookup_table(b" \t\n\x0b\x0c\r")
_LOWER = np.frombuffer(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()),
    np.uint8,
)

# Token bit layout, from most to least significant: frequency level, shortness, hash.
_SHORTNESS_BITS, _HASH_BITS = 5, 54
_MAX_LEVEL = 31
_HASH_TABLE_SIZE = 1 << 20
_COUNT_BUFFER_SIZE = 1 << 21


def _shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle tokens in text order, without frequency levels, and per-text offsets."""
    data, offsets = append_separators(*flat_bytes(texts))
    words = Words(_LOWER[data], offsets, ~_IS_SPACE[data])
    # Pad each text with empty words so that a text shorter than n_words still yields one shingle.
    pad_idx = np.repeat(words.bounds[1:], n_words - 1)
    word_hashes = np.insert(words.hashes(), pad_idx, 0)
    word_offsets = lengths_to_offsets(np.insert(words.lengths, pad_idx, 0))
    counts = np.diff(words.bounds)
    counts = np.maximum(counts - n_words + 1, counts > 0)
    starts = concat_ranges(
        words.bounds[:-1] + (n_words - 1) * np.arange(len(texts)), counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(n_words):
        hashes = splitmix64(hashes + word_hashes[starts + position])
    max_shortness = (1 << _SHORTNESS_BITS) - 1
    shortness = np.maximum(
        max_shortness
        - 2 * (word_offsets[starts + n_words] - word_offsets[starts]) // n_words,
        0,
    )
    return shortness.astype(
        np.uint64
    ) << _HASH_BITS | hashes >> 64 - _HASH_BITS, lengths_to_offsets(counts)


def shingle_sets(
    texts: pa.Array, n_words: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct shingle tokens, sorted using ``frequency_levels`` if provided.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``n_words``
    words yields one shingle; a null or blank text yields none.
    """
    tokens, offsets = _shingles(texts, n_words)
    if levels is not None:
        tokens |= (
            levels[tokens % _HASH_TABLE_SIZE].astype(np.uint64)
            << _SHORTNESS_BITS + _HASH_BITS
        )
    sorted_tokens = map(np.sort, np.split(tokens, offsets[1:-1]))
    return [tokens[run_start_mask(tokens)] for tokens in sorted_tokens]


def _count_repeats(n_words: int, batches: Batches) -> Iterator[Columns]:
    def count_frequent_tokens(token_arrays: list[np.ndarray]) -> Columns:
        tokens, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
        return (tokens[counts > 2] % _HASH_TABLE_SIZE).astype(np.int32), counts[
            counts > 2
        ]

    buffer: list[np.ndarray] = []
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        buffer.append(np.concatenate(shingle_sets(chunk["text"], n_words)))
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield count_frequent_tokens(buffer)
            buffer = []
    if buffer:
        yield count_frequent_tokens(buffer)


def frequency_levels(documents: DataFrame, n_words: int) -> np.ndarray:
    """Estimate the log-scaled shingle frequency for each bucket of a fixed-size hash table."""
    count_partition = partial(_count_repeats, n_words)
    partial_counts = map_batches(
        documents.select("text"), count_partition, "cell int, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_HASH_TABLE_SIZE)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return np.minimum(np.log2(1 + counts / (1 + 4 * counts.mean())), _MAX_LEVEL).astype(
        np.uint8
    )
