"""Tests for tokenization, range coding, token files and packing, using `tokenizers` as the reference."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.comparing import group_rows, collect_rows
from tests.llm.brute_force import make_reference_encoder
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import tokenizing
from wickline.llm.packing import assemble_sequences, pack_documents
from wickline.llm.packing_plan import length_combinations, plan_slots, solve_repeats
from wickline.llm.range_coder import (
    ID_BITS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from wickline.llm.token_files import read_token_files, write_token_files
from wickline.llm.tokenizing import ID_DTYPE, WordTokenizer, get_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\u0085",
    "\x1c",
    "'s",
    "É",
    "é",
    "Σ",
]
EDGE_CASE_FRAGMENTS += [
    "́",
    "word",
    "12",
    "?!",
    ".",
    ",",
    "日本",
    "😀",
    "<|endoftext|>",
    "\x00",
]


def as_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_DTYPE).tolist()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_cached_tokenizer_matches_reference_with_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_WORDS", 20)
    tokenizer = WordTokenizer(Path(get_tokenizer_path(name)).read_text())
    reference_encode = make_reference_encoder(name)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), 7)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            [*reference_encode(text), 7] for text in texts
        ]

    assert_matches_reference()


def test_falls_back_to_full_text_encoding_when_tokenizer_crosses_word_boundaries():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Strip()
    ids, _ = WordTokenizer(tokenizer.to_str()).encode(pa.array(["one two three"]), 0)
    assert ids.tolist() == [*tokenizer.encode("one two three").ids, 0]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_plain_words_bypass_tokenizer_pipeline(name):
    tokenizer = WordTokenizer(Path(get_tokenizer_path(name)).read_text())
    text = "Straße Été señor qzx A"
    tokenizer._tokenizer = None
    assert tokenizer.encode(pa.array([text]), 7)[0].tolist() == [
        *make_reference_encoder(name)(text),
        7,
    ]


@pytest.mark.parametrize("rule", ["added word", "respelling"])
def test_added_tokens_and_replace_normalizers_apply_to_plain_words(rule):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    text = "a quizzqx word"
    if rule == "added word":
        tokenizer.add_tokens(["zqx"])
    else:
        tokenizer.normalizer = normalizers.Replace("zqx", "es")
    ids, _ = WordTokenizer(tokenizer.to_str()).encode(pa.array([text]), 0)
    assert ids.tolist() == [*tokenizer.encode(text).ids, 0]


@pytest.mark.parametrize("n_ids", [0, 1, 2, 511, 512, 513, 40_000])
@pytest.mark.parametrize("alphabet", [1, 3, 1 << ID_BITS])
def test_blocks_round_trip(n_ids, alphabet):
    ids = np.random.default_rng(n_ids).integers(0, alphabet, n_ids)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_range_coder_uses_each_context_order():
    def bits_per_token(ids):
        return 8 * len(encode_block(ids)) / len(ids)

    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 64, (2, 60_000))
    assert bits_per_token(1000 * (first % 4)) < 2.4
    assert bits_per_token(np.column_stack([first, 64 + first]).ravel()) < 4
    third = 128 + (first + second) % 64
    predictable = np.column_stack([first, 64 + second, third]).ravel()
    shuffled = np.column_stack([first, 64 + second, rng.permutation(third)]).ravel()
    assert bits_per_token(predictable) < bits_per_token(shuffled) - 1.5


def test_range_coder_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(50) % 7)
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            decode_block(block[:offset])
    with pytest.raises(ValueError, match="below"):
        encode_block(np.array([1 << ID_BITS]))


def test_token_files_round_trip_all_rows_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 3000),
        *(random_text(n, 5 * n) for n in range(25)),
    ]
    rows = [(100 - 7 * n, text) for n, text in enumerate(texts)]
    rows += [rows[-1], (None, "without an id")]
    df = with_conflicting_columns(documents(spark, rows))
    path = str(tmp_path / "tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_token_files(
            df, path, get_tokenizer_path(WORD_BPE), end_id=1, block_tokens=2000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = collect_rows(read_token_files(spark, path).orderBy("start"))
    reference_encode = make_reference_encoder(WORD_BPE)
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    expected = [(doc_id, [*reference_encode(text), 1]) for doc_id, text in rows]
    assert [(row["doc_id"], as_list(row["ids"])) for row in actual] == expected
    end_offsets = list(accumulate(len(ids) for _, ids in expected))
    assert [(row["start"], row["start"] + row["n_tokens"]) for row in actual] == [
        *zip([0, *end_offsets], end_offsets)
    ]


def test_empty_input_produces_no_tokens_or_chunks(spark, tmp_path):
    empty_df = documents(spark, [])
    path = str(tmp_path / "tokens")
    write_token_files(empty_df, path, get_tokenizer_path(WORD_BPE), end_id=1)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(empty_df, get_tokenizer_path(BYTE_BPE), end_id=0).count() == 0


def test_solver_satisfies_nnls_optimality_conditions():
    candidates = length_combinations(40)
    assert len(candidates) == len({tuple(row) for row in candidates}) == 154
    histogram = np.append(0, np.random.default_rng(1).integers(0, 100, 40))
    repeat_counts = solve_repeats(candidates, histogram)
    matrix = np.array([np.bincount(row, minlength=41)[1:] for row in candidates])
    negative_gradient = matrix @ (histogram[1:] - repeat_counts @ matrix)
    assert repeat_counts.min() >= 0 and negative_gradient.max() < 0.02
    assert np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-6


@pytest.mark.parametrize("window", [1, 2, 50, 1024, 2500])
@pytest.mark.parametrize("low, high", [(0, 1), (0.6, 0.6), (0, 0.05)])
def test_packing_plan_places_all_chunks_with_no_overlap_and_bounded_padding(
    window, low, high
):
    lengths = (
        np.random.default_rng(0).uniform(low * window, high * window, 2000).astype(int)
        + 1
    )
    slots = plan_slots(np.bincount(lengths, minlength=window + 1), window // 50)
    placements = sorted(
        (slot.position + n * slot.stride, slot.length, slot.first_rank + n)
        for slot in slots
        for n in range(slot.n_pieces)
    )
    expected = [
        (size, rank)
        for size, n in Counter(lengths.tolist()).items()
        for rank in range(n)
    ]
    assert sorted(placement[1:] for placement in placements) == sorted(expected)
    end = 0
    for position, length, _ in placements:
        assert position == end or (
            position % window == 0 and 0 < position - end <= window // 50
        )
        end = position + length


def test_packing_preserves_all_tokens_and_fills_sequences_contiguously(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 5000),
                *(random_text(n, n % 37) for n in range(300)),
            ]
        )
    )
    rows += [
        rows[-1],
        (None, "without an id"),
        *((1000 + n, random_text(5, 17)) for n in range(150)),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(df, get_tokenizer_path(BYTE_BPE), end_id=0, window=64)
    chunks = collect_rows(packed_df.orderBy("start"))
    reference_encode = make_reference_encoder(BYTE_BPE)
    reconstructed = Counter()
    for (doc_id, _, n_tokens), doc_chunks in group_rows(
        chunks, "doc_id", "row_key", "doc_tokens"
    ).items():
        offsets = accumulate((chunk["length"] for chunk in doc_chunks), initial=0)
        assert [*(chunk["start"] for chunk in doc_chunks), n_tokens] == list(offsets)
        reconstructed[
            doc_id, *as_list(b"".join(chunk["ids"] for chunk in doc_chunks))
        ] += 1
    assert reconstructed == Counter(
        (doc_id, *reference_encode(text), 0) for doc_id, text in rows
    )

    sequences = collect_rows(
        assemble_sequences(packed_df, pad_id=9, window=64).orderBy("sequence_id")
    )
    chunks_by_sequence = group_rows(
        sorted(chunks, key=lambda chunk: chunk["offset"]), "sequence_id"
    )
    for sequence_id, sequence in enumerate(sequences):
        ids = []
        for chunk in chunks_by_sequence[(sequence_id,)]:
            assert chunk["offset"] == len(ids)
            ids += as_list(chunk["ids"])
        assert as_list(sequence["ids"]) == ids + [9] * (64 - len(ids))
        assert sum(sequence["lengths"]) >= 63 or sequence is sequences[-1]
