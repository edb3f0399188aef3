"""Dense features for toxicity classification, computed over full texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.arrays import lengths_to_offsets, flat_bytes
from wickline.llm.words import Words, byte_lookup_table, append_separators

# Words that are abusive in most contexts, in English, German, French and Spanish.
SEED_LEXICONS = {
    "insult": (
        "idiot idiots moron morons stupid dumb loser losers pathetic worthless disgusting scum "
        "trash clown imbecile jerk freak ugly trottel dummkopf abschaum vollidiot crétin abruti "
        "imbécile ordure idiota imbécil estúpido basura"
    ),
    "profanity": (
        "fuck fucking fucker shit bullshit bitch asshole bastard damn crap scheiße arschloch "
        "wichser merde putain connard salope mierda puta cabrón gilipollas"
    ),
    "threat": (
        "kill murder shoot stab strangle destroy hate töten umbringen hasse tuer crève "
        "déteste matar muere odio"
    ),
}
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú "
    "tus usted ustedes"
)
# Leetspeak digits and symbols, and the letters they map to.
LOOKALIKES = b"013457@$"
LOOKALIKE_LETTERS = b"oieastas"

# A term is a whole word or its six- or four-byte prefix, which also matches inflected forms.
TERM_BYTES = (None, 6, 4)
STRONG_WEIGHT = 2.5
PROXIMITY_WORDS = 5
PASSAGE_WORDS = 100

FEATURES = (
    *(f"{name}_density" for name in SEED_LEXICONS),
    *(
        f"{kind}_{size or 'word'}"
        for size in TERM_BYTES
        for kind in ("mean_weight", "strong")
    ),
    "abuse_density",
    "abuse_count",
    "abuse_in_worst_passage",
    "second_person_density",
    "abuse_near_second_person",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "elongation_rate",
)

_LOOKALIKE_TO_LETTER = np.frombuffer(
    bytes.maketrans(LOOKALIKES, LOOKALIKE_LETTERS), np.uint8
)
_IS_LETTER = byte_lookup_table(
    string.ascii_letters.encode() + bytes(range(0x80, 0x100))
)
_IS_DIGIT = byte_lookup_table(string.digits.encode())
_IS_MASK = byte_lookup_table(b"@$*")
_IS_CAPITAL = byte_lookup_table(string.ascii_uppercase.encode())
_IS_EXCLAMATION = byte_lookup_table(b"!?")
_IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())


class Lexicon:
    """Lookup table from distinct terms to weights. Unknown terms have weight 0."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        self._terms = pd.Index(terms, dtype=np.int64)
        self._weights = np.append(weights, 0.0)

    def weights(self, terms: np.ndarray) -> np.ndarray:
        return self._weights[self._terms.get_indexer(terms)]


class NormalizedTexts:
    """A chunk of texts split into lowercase words, with leetspeak characters mapped to letters."""

    def __init__(self, texts: pa.Array):
        self._written, self._written_bounds = append_separators(*flat_bytes(texts))
        data, self._bounds = append_separators(*flat_bytes(pc.utf8_lower(texts)))
        is_letter = _IS_LETTER[data]
        # In UTF-8, two-byte symbols start with C2, and dashes and quotation marks with E2.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            is_letter[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        is_alnum = is_letter | _IS_DIGIT[data]
        is_symbol = _IS_MASK[data]
        is_word_symbol = is_symbol & (
            np.roll(is_alnum, -1) | np.roll(is_symbol, -1) & np.roll(is_alnum, -2)
        )
        in_word = is_alnum | is_word_symbol
        self._obfuscated = in_word & ~is_letter & np.roll(is_letter, -1)
        self._elongated = (
            is_letter & (data == np.roll(data, 1)) & (data == np.roll(data, 2))
        )
        self.words = Words(_LOOKALIKE_TO_LETTER[data], self._bounds, in_word)

    def terms(self) -> list[np.ndarray]:
        """Return one array of per-word term hashes for each prefix length in ``TERM_BYTES``."""
        hashes = [self.words.hashes(size) + np.uint64(size or 0) for size in TERM_BYTES]
        return [terms.view(np.int64) for terms in hashes]

    def features(
        self, lexicons: Sequence[Lexicon], lexicon_ids: np.ndarray
    ) -> np.ndarray:
        """Return one row of ``FEATURES`` per text, using the lexicon selected by ``lexicon_ids``."""
        terms = self.terms()
        word_lexicon_ids = lexicon_ids[self.words.texts]
        categories = _build_seed_lexicon().weights(terms[0])
        seed_masks = [
            categories == category for category in range(1, len(SEED_LEXICONS) + 1)
        ]
        is_second_person = categories > len(SEED_LEXICONS)
        is_abusive = np.any(seed_masks, axis=0)
        lexicon_features = []
        for hashes in terms:
            weights = np.choose(
                word_lexicon_ids, [lexicon.weights(hashes) for lexicon in lexicons]
            )
            lexicon_features += [weights, weights >= STRONG_WEIGHT]
            is_abusive |= lexicon_features[-1]
        hits = np.flatnonzero(is_abusive)
        max_passage_hits = np.zeros(len(lexicon_ids))
        near_second_person = np.zeros(len(is_abusive), bool)
        passage_hits = self._around(hits, is_abusive, PASSAGE_WORDS // 2)
        np.maximum.at(max_passage_hits, self.words.texts[hits], passage_hits)
        near_second_person[hits] = (
            self._around(hits, is_second_person, PROXIMITY_WORDS) > 0
        )
        byte_tables = _IS_CAPITAL, _IS_EXCLAMATION, _IS_PUNCTUATION
        columns = [
            *map(self._density, [*seed_masks, *lexicon_features, is_abusive]),
            np.bincount(self.words.texts[hits], minlength=len(lexicon_ids)),
            max_passage_hits,
            *map(self._density, [is_second_person, near_second_person]),
            *(
                _marked_fraction(table[self._written], self._written_bounds)
                for table in byte_tables
            ),
            _marked_fraction(self._obfuscated, self._bounds),
            _marked_fraction(self._elongated, self._bounds),
        ]
        return np.column_stack(columns)

    def _density(self, values: np.ndarray) -> np.ndarray:
        n_words = np.diff(self.words.bounds)
        nonzero = np.flatnonzero(values)
        return np.bincount(
            self.words.texts[nonzero], values[nonzero], len(n_words)
        ) / np.maximum(n_words, 1)

    def _around(
        self, positions: np.ndarray, mask: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the words flagged by ``mask`` within ``radius`` of each position in the same text."""
        text_ids = self.words.texts[positions]
        prefix_sums = lengths_to_offsets(mask)
        starts = np.maximum(positions - radius, self.words.bounds[text_ids])
        ends = np.minimum(positions + radius + 1, self.words.bounds[text_ids + 1])
        return prefix_sums[ends] - prefix_sums[starts]


def _marked_fraction(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.diff(offsets)


@cache
def _build_seed_lexicon() -> Lexicon:
    """Map each listed word to a 1-based category id: the seed lexicons, then ``SECOND_PERSON``."""
    word_lists = NormalizedTexts(pa.array([*SEED_LEXICONS.values(), SECOND_PERSON]))
    return Lexicon(word_lists.terms()[0], word_lists.words.texts + 1.0)
