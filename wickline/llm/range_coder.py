"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Lanes advance in lockstep, each with its own coder
state, and update one shared model, so every operation is vectorized across lanes. The model is
reset for each block and uses exact arithmetic, so blocks decode independently on any machine.

Layout (little-endian): a CRC-32 of the rest of the block; the id count, the alphabet size and a
CRC-32 of the ids (32 bits each); the code word count per lane (16 bits each); the code words
(32 bits each).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from wickline.llm.arrays import lengths_to_offsets
from wickline.llm.tokenizing import ID_DTYPE

ID_BITS = 19

_IDS_PER_LANE = 512
_HEADER = struct.Struct("<III")

_BASE_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _BASE_BITS + _WEIGHT_BITS
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_N_MIXING_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
_CONTEXT_TABLE_SIZE = 1 << 18

# The coder state holds one code word plus _REST_BITS low bits. The coder renormalizes and emits a
# word when the range fits in the low bits.
_WORD_BITS = 32
_REST_BITS = 30


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MixingModel:
    """Models the distribution of each lane's next id as a weighted mixture of three predictors.

    Order 0 assigns each id a frequency based on its count so far. Orders 1 and 2 predict the
    majority successor of the last one or two ids, each with a confidence counter. Weights are
    learned per mixing context (both confidences and whether the predictions agree) from each
    order's contribution to the probability of the observed ids.

    Values fit in 32 bits, so double-precision division yields the exact integer quotient and is
    faster than integer division.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._table = np.zeros(alphabet_size + _CONTEXT_TABLE_SIZE, np.int32)
        self._slots = np.zeros((2, n_lanes), np.int64)
        self._credit = np.full((2, _N_MIXING_CONTEXTS), 1 << _WEIGHT_BITS - 2, np.int64)
        self._trials = np.ones(_N_MIXING_CONTEXTS, np.int64)
        self._step = 0
        self._scale_counts()
        self._predict()

    def _scale_counts(self) -> None:
        counts = 16 * self._counts + 1
        freqs = 1 + counts * ((1 << _BASE_BITS) - len(counts)) // counts.sum()
        self._share, self._below = freqs.astype(np.int32), lengths_to_offsets(
            freqs
        ).astype(np.int32)
        self._id_at: np.ndarray | None = None

    def _predict(self) -> None:
        self._entries = (
            self._table.take(self._slots) & (1 << ID_BITS + _CONFIDENCE_BITS) - 1
        )
        self._guesses, self._trust = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )
        orders_agree = self._guesses[0] == self._guesses[1]
        self._case = (
            (self._trust[0] << _CONFIDENCE_BITS | self._trust[1]) << 1 | orders_agree
        ).astype(np.intp)
        context_weights = (self._credit // (self._trials + 1)).astype(np.int32)
        weights = context_weights.take(self._case, axis=1, mode="wrap")
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << _BASE_BITS

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each lane's target value."""
        if self._id_at is None:
            ids = np.arange(
                len(self._share), dtype=np.min_scalar_type(len(self._share))
            )
            self._id_at = np.repeat(ids, self._share)
        first_is_lower = self._guesses[0] <= self._guesses[1]
        offsets = targets - self._base_weight * self._below.take(self._guesses)
        offsets[0] -= self._masses[1] * ~first_is_lower
        offsets[1] -= self._masses[0] * first_is_lower
        mass_below = np.minimum(np.maximum(offsets, 0), self._masses)
        base_targets = (targets - mass_below[0] - mass_below[1]) / self._base_weight
        return self._id_at.take(base_targets.astype(np.intp)).astype(np.int64)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each id's interval, then update the model with the ids."""
        ids_int32 = ids.astype(np.int32)
        hits = (self._guesses == ids_int32).astype(np.int32)
        hit_mass = self._masses * hits
        mass_below = self._masses * (self._guesses < ids_int32)
        start = (
            self._base_weight * self._below.take(ids) + mass_below[0] + mass_below[1]
        )
        width = self._base_weight * self._share.take(ids) + hit_mass[0] + hit_mass[1]
        self._step += 1
        self._learn_weights(
            np.floor(hit_mass.astype(float) / (width * 2.0**-_WEIGHT_BITS))
        )
        self._learn_successors(ids, hits)
        self._learn_counts(ids)
        self._predict()
        return start, width

    def _learn_weights(self, contributions: np.ndarray) -> None:
        self._trials += np.bincount(self._case, minlength=_N_MIXING_CONTEXTS)
        for total, contribution in zip(self._credit, contributions):
            total += np.bincount(self._case, contribution, _N_MIXING_CONTEXTS).astype(
                np.int64
            )

    def _learn_successors(self, ids: np.ndarray, hits: np.ndarray) -> None:
        updated = self._entries + hits + (hits & (self._trust < _MAX_CONFIDENCE)) - 1
        replacements = ids.astype(np.int32) << _CONFIDENCE_BITS
        entries = replacements + (updated - replacements) * ((hits | self._trust) > 0)
        # Slot collisions between lanes keep the largest entry. Storing the step in the high bits
        # ensures that new entries overwrite older ones.
        entries |= self._step - 1 << ID_BITS + _CONFIDENCE_BITS
        np.maximum.at(self._table, self._slots.ravel(), entries.ravel())
        bigram_hashes = (
            self._slots[0] * 0x9E3779B1 >> 8
        ) + ids & _CONTEXT_TABLE_SIZE - 1
        self._slots[0], self._slots[1] = ids, len(self._counts) + bigram_hashes

    def _learn_counts(self, ids: np.ndarray) -> None:
        """Buffer the ids and rescale order-0 frequencies whenever the number seen has doubled."""
        self._uncounted.append(ids)
        if self._step.bit_count() == 1 and self._step < _IDS_PER_LANE:
            buffered_ids = np.concatenate(self._uncounted)
            self._counts += np.bincount(buffered_ids, minlength=len(self._counts))
            self._uncounted = []
            self._scale_counts()


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and ids per lane. The last lane is zero-padded."""
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a block. All ids must be below ``2 ** ID_BITS``."""
    ids = np.ascontiguousarray(ids, ID_DTYPE)
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > 1 << ID_BITS:
        raise ValueError(f"token ids must be below {1 << ID_BITS}")
    n_lanes, n_steps = _lane_shape(len(ids))
    id_matrix = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    model = _MixingModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, 1 << _WORD_BITS + _REST_BITS)
    words = np.zeros((n_steps + 1, n_lanes), np.int64)
    n_words = np.zeros(n_lanes, np.int64)
    for step_ids in np.ascontiguousarray(id_matrix.T):
        start, width = model.advance(step_ids.astype(np.int64))
        range_size >>= _TOTAL_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _REST_BITS)
        words[n_words[renorm_lanes], renorm_lanes] = low[renorm_lanes] >> _REST_BITS
        n_words[renorm_lanes] += 1
        low[renorm_lanes] = (low[renorm_lanes] & (1 << _REST_BITS) - 1) << _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS
    words[n_words, np.arange(n_lanes)] = -(-low >> _REST_BITS)
    n_words += 1
    words = words[: n_words.max()]
    for position in range(len(words) - 1, 0, -1):
        words[position - 1] += words[position] >> _WORD_BITS
    payload = words.astype("<u4").T[np.arange(len(words)) < n_words[:, None]]
    header = _HEADER.pack(len(ids), alphabet_size, zlib.crc32(ids))
    body = header + n_words.astype("<u2").tobytes() + payload.tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` on a checksum mismatch."""
    body = memoryview(block)[4:]
    if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("the stored bytes do not match their checksum")
    n_ids, alphabet_size, checksum = _HEADER.unpack_from(body)
    n_lanes, n_steps = _lane_shape(n_ids)
    n_words = np.frombuffer(body, "<u2", n_lanes, _HEADER.size)
    words = np.zeros((n_lanes, n_words.max() + 2), np.int64)
    payload = np.frombuffer(body, "<u4", offset=_HEADER.size + n_words.nbytes)
    words[np.arange(words.shape[1]) < n_words[:, None]] = payload
    # The coder state is not word-aligned, so each refill combines the low bits of one word with
    # the high bits of the next.
    leftover_bits = _WORD_BITS - _REST_BITS
    refills = (words[:, 1:-1] & (1 << leftover_bits) - 1) << _REST_BITS | words[
        :, 2:
    ] >> leftover_bits
    value = words[:, 0] << _REST_BITS | words[:, 1] >> leftover_bits
    range_size = np.full(n_lanes, 1 << _WORD_BITS + _REST_BITS)
    n_refills = np.zeros(n_lanes, np.int64)
    model = _MixingModel(alphabet_size, n_lanes)
    id_matrix = np.empty((n_steps, n_lanes), ID_DTYPE)
    for step in range(n_steps):
        range_size >>= _TOTAL_BITS
        id_matrix[step] = step_ids = model.id_at((value // range_size).astype(np.int32))
        start, width = model.advance(step_ids)
        value -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _REST_BITS)
        value[renorm_lanes] = (
            value[renorm_lanes] << _WORD_BITS
            | refills[renorm_lanes, n_refills[renorm_lanes]]
        )
        n_refills[renorm_lanes] += 1
        range_size[renorm_lanes] <<= _WORD_BITS
    ids = id_matrix.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
