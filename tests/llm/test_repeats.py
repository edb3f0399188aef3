"""Tests for the run-length index and duplicate substring removal against brute-force references."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.arrays import lengths_to_offsets
from wickline.llm.repeats import remove_duplicate_substrings
from wickline.llm.run_index import RunIndex, concat_passages


def run_remove_repeats(df, *args) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in collect_rows(remove_duplicate_substrings(df, *args))
    )


def join_passages(passages: list[str]) -> np.ndarray:
    encoded = [passage.encode() for passage in passages]
    return concat_passages(
        np.frombuffer(b"".join(encoded), np.uint8),
        lengths_to_offsets([*map(len, encoded)]),
    )[0]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\x00", max_size=40), min_size=1, max_size=4))
def test_index_bwt_and_matching_statistics_match_brute_force(passages):
    text = join_passages(passages * 2)
    symbols, index = text.tolist(), RunIndex.of(text)
    suffix_array = sorted(range(len(text)), key=lambda start: symbols[start:])
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        symbols[s - 1] for s in suffix_array
    ]
    match_positions, match_lengths = index.matching_statistics(text)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        assert match_positions[start] == prev_start
        assert match_lengths[start] == len(
            commonprefix([symbols[start:], symbols[prev_start:]])
        )


def test_index_size_is_nearly_constant_with_duplicate_passages():
    single_index, repeated_index = (
        RunIndex.of(join_passages([random_text(1, 300)] * copies)) for copies in (1, 50)
    )
    assert len(repeated_index.symbols) <= len(single_index.symbols) + 2


def test_removes_duplicate_substrings_in_known_example(spark):
    rows = [(3, "xxabcdyy"), (1, "abcd"), (2, "bcd"), (4, "zzzzzz"), (5, "cdyy-abcd")]
    assert run_remove_repeats(documents(spark, rows), 4) == {
        (1, 4, (), b"abcd"): 1,
        (2, 3, (), b"bcd"): 1,
        (3, 8, ((2, 6),), b"xxyy"): 1,
        (4, 6, ((1, 6),), b"z"): 1,
        (5, 9, ((0, 4), (5, 9)), b"-"): 1,
    }


@pytest.mark.parametrize("window, max_places", [(100, 256), (100, 3), (9, 20)])
def test_removal_matches_brute_force_regardless_of_partitioning(
    spark, window, max_places
):
    base = random_text(1, 400)
    passage = random_text(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(replace_random_words(base, n, 3) for n in range(8)),
        "é" * 40_000,
    ]
    texts += [
        f"{random_text(n, n)} {passage} {random_text(-n, 9)}" for n in range(3, 40)
    ]
    texts += [passage.encode()[:n].decode(errors="ignore") for n in (99, 100, 101)]
    texts += [f"{random_text(50, 9000)} {base} {random_text(50, 9000)[:5000]}"]
    Random(0).shuffle(texts)
    rows = [*enumerate(texts, -5), (None, f"last of all {passage}")]
    df = with_conflicting_columns(documents(spark, rows[::-1] + rows[:3]))
    expected = remove_repeated_spans(rows, window)
    assert run_remove_repeats(df, window, max_places) == Counter(
        expected + expected[:3]
    )


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    deduplicated_texts = [
        row[3]
        for row in run_remove_repeats(
            documents(spark, [(1, "abcdef1"), (1, "abcdef2")]), 6
        )
    ]
    assert sorted(map(len, deduplicated_texts)) == [1, 7]


def test_handles_empty_input_and_null_text(spark):
    assert not run_remove_repeats(documents(spark, []))
    assert run_remove_repeats(documents(spark, [(1, None)])) == {(1, 0, (), b""): 1}
