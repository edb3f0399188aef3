"""Tokenize text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wickline.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flat_bytes,
    chunk_slices,
    concat_ranges,
)
from wickline.llm.words import byte_lookup_table

# Token ids are passed between operators as binary columns of this dtype.
ID_DTYPE = np.dtype("<u4")

_MAX_KNOWN_WORDS = 1_000_000
_MAX_CACHED_IDS = 1 << 23
_CALL_BYTES = 1 << 13

# Candidate sets of bytes to split before, from most to least aggressive. A tokenizer uses the first
# set for which encoding the probe text word by word gives the same ids as encoding it whole.
_DELIMITER_SETS = (b" \n.,", b" ", b"")
_PROBE_TEXT = (
    "It's one of the  2024 tests, isn't it?\n \n\n In the end: Éa ü (b)\t\tc . 1 000 New York.\n"
    "See e.g. www.example.com,and so on...\n\nThe,\nend "
)
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())

# A plain word is one of these prefixes, then a letter, then zero or more lowercase letters.
_WORD_PREFIXES = (" ", "\n", "")
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LOWERCASE_LETTERS = "".join(filter(str.islower, _LETTERS))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a vocabulary file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _word_starts(data: np.ndarray, cuts: bytes) -> np.ndarray:
    """Find delimiters to split at: punctuation after a letter, whitespace after non-whitespace."""
    positions = np.flatnonzero(byte_lookup_table(cuts)[data[1:]]) + 1
    prev_starts = positions - 1
    for _ in range(3):
        prev_starts -= data[prev_starts] >> 6 == 0b10
    lead_byte = data[prev_starts]
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3, so exclude those lead bytes.
    is_visible = (
        (lead_byte > 0x20)
        & (lead_byte != 0xC2)
        & ((lead_byte < 0xE1) | (lead_byte > 0xE3))
    )
    return positions[
        np.where(data[positions] <= 0x20, is_visible, _IS_LETTER[lead_byte])
    ]


def _is_word_agnostic(step: dict | None) -> bool:
    """Return whether a normalizer or pre-tokenizer is known to have no word-specific rules."""
    if step is None or step["type"] in ("NFC", "Lowercase", "ByteLevel"):
        return True
    if step["type"] == "Sequence":
        return all(
            map(
                _is_word_agnostic,
                step.get("normalizers") or step.get("pretokenizers", []),
            )
        )
    if step["type"] in ("Replace", "Split") and "Regex" in step["pattern"]:
        literals = re.sub(r"\\p\{[LN]\}|\\s|'[a-z]+", "", step["pattern"]["Regex"])
        return set(literals) <= set("[]^+| ")
    return False


class _PlainWords:
    """Fast path for words that reach the tokenizer model unsplit, after a per-character mapping.

    For these words, the library's normalization and pre-tokenization cost more than token merging.
    """

    def __init__(self, tokenizer: Tokenizer, definition: dict):
        def pre_tokenize(text: str) -> list[str]:
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            if tokenizer.pre_tokenizer is None:
                return [text]
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        def is_safe_prefix(prefix: str) -> bool:
            words = [
                prefix + first + rest
                for first in _LETTERS
                for rest in ("", _LOWERCASE_LETTERS)
            ]
            return all(
                pre_tokenize(word) == [word.translate(self._spelling)] for word in words
            )

        self._tokenize = tokenizer.model.tokenize
        self._spelling = ["".join(pre_tokenize(chr(code))) for code in range(0x100)]
        word_chars = set(_LETTERS).union(_WORD_PREFIXES)
        added_tokens = definition.get("added_tokens", [])
        has_word_tokens = any(
            set(token["content"]) <= word_chars for token in added_tokens
        )
        steps = definition.get("normalizer"), definition.get("pre_tokenizer")
        use_fast_path = all(map(_is_word_agnostic, steps)) and not has_word_tokens
        self._leads = (
            list(filter(is_safe_prefix, _WORD_PREFIXES)) if use_fast_path else []
        )

    def among(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words eligible for the fast path."""
        if not self._leads:
            return np.zeros(len(words), bool)
        pattern = rf"\A(?:{'|'.join(self._leads)})[{_LETTERS}][{_LOWERCASE_LETTERS}]*\z"
        return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)

    def encode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of plain words and the token count per word."""
        ids, offsets = [], [0]
        for word in words:
            ids += [
                token.id for token in self._tokenize(word.translate(self._spelling))
            ]
            offsets.append(len(ids))
        return np.array(ids, ID_DTYPE), np.diff(offsets)


class WordTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    When tokens never span word boundaries, texts are encoded word by word, mostly from a bounded
    cache. Vocabularies without that property fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = _PlainWords(self._tokenizer, json.loads(definition))
        self._entries: dict[str, int] = {}
        self._ids = np.empty(0, ID_DTYPE)
        self._bounds = np.zeros(1, np.int64)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        for delimiters in _DELIMITER_SETS:
            self._cuts = delimiters
            if self.encode(pa.array([_PROBE_TEXT]), 0)[0].tolist() == [
                *expected_ids,
                0,
            ]:
                break

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_word_starts(data, self._cuts)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_column(data, word_offsets).dictionary_encode()
        entries = self._look_up(words.dictionary.cast(pa.string()))[
            words.indices.to_numpy()
        ]
        starts = self._bounds[entries]
        lengths = self._bounds[entries + 1] - starts
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids = np.insert(
            self._ids[concat_ranges(starts, lengths)], token_offsets[1:], end_id
        )
        return ids, token_offsets + np.arange(len(token_offsets))

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        while len(self._entries) > _MAX_KNOWN_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._entries = dict(islice(self._entries.items(), len(self._entries) // 2))
            self._bounds = self._bounds[: len(self._entries) + 1]
            self._ids = self._ids[: self._bounds[-1]]
        texts = words.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, texts, repeat(-1)), np.int64, len(texts)
        )
        misses = np.flatnonzero(entries < 0)
        is_plain = self._plain.among(words.take(misses))
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        misses = np.concatenate([plain_misses, other_misses])
        entries[misses] = len(self._entries) + np.arange(len(misses))
        plain_ids, plain_lengths = self._plain.encode(texts[plain_misses])
        ids = [self._ids, plain_ids]
        lengths = [plain_lengths]
        for chunk_slice in chunk_slices(words.take(other_misses), _CALL_BYTES):
            chunk = texts[other_misses[chunk_slice]].tolist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_DTYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        self._entries.update(zip(texts[misses], entries[misses].tolist()))
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.concatenate(lengths).cumsum()
        )
        self._ids = np.concatenate(ids)
        return entries


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """Return this Python worker's tokenizer, whose word cache is reused across tasks."""
    return WordTokenizer(definition)
