"""Tests for the Jaccard join and connected components, using an all-pairs reference."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import jaccard, skipping_join
from wickline.llm.components import connected_components
from wickline.llm.jaccard import drop_near_duplicates, jaccard_join
from wickline.llm.skipping_join import SkippingJoin, SimilarityThreshold


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_jaccard_join(
    rows: list[tuple], n_words: int, percent: int
) -> list[tuple]:
    """Return (doc ID, shingle count, cluster ID, number of similar rows) for each row."""
    sets = [shingles(text, n_words) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(sets[left], sets[right], percent):
            degrees.update([left, right])
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (rows[n][0], len(sets[n]), cluster_ids[n], degrees[n]) for n in range(len(rows))
    ]


def make_near_duplicates() -> list[tuple]:
    base = random_text(1, 150)
    chain = [random_text(2, 150)]
    for step in range(20):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[base] * 9,
        *(replace_random_words(base, n, n % 5) for n in range(70)),
    ]
    texts += [
        "One  TWO",
        "one\ttwo",
        "É b c",
        "é b c",
        random_text(3, 30_000),
        random_text(3, 30_000) + " end",
    ]
    texts += [f"{random_text(4, 90)} {random_text(n, n % 14)}" for n in range(30)]
    Random(0).shuffle(texts)
    return [
        *enumerate(texts, -3),
        (5, base),
        (5, base),
        (None, base),
        (None, "no id at all"),
    ]


def local_join(sets: list[set], similarity: float) -> set[tuple]:
    threshold = SimilarityThreshold.of(similarity)
    positions = [list(range(threshold.probe_prefix(len(tokens)))) for tokens in sets]
    join = SkippingJoin(
        [np.array(sorted(tokens)) for tokens in sets], positions, threshold
    )
    return {(match, probe) for probe, matches in join.answers() for match in matches}


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_skipping_join_matches_brute_force(percent):
    rng = Random(percent)
    bases = [set(rng.sample(range(90), size)) for size in (1, 9, 10, 40, 45)]
    variants = [
        base ^ set(rng.sample(range(90), n % 6)) for base in bases for n in range(30)
    ]
    sets = sorted(filter(None, variants), key=len)
    pairs = combinations(range(len(sets)), 2)
    expected = {
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], percent)
    }
    assert local_join(sets, percent / 100) == expected


def test_skipping_join_avoids_pairwise_intersections_for_near_duplicates(monkeypatch):
    calls, original_holds = [], skipping_join._holds
    monkeypatch.setattr(
        skipping_join, "_holds", lambda *sets: calls.append(1) or original_holds(*sets)
    )
    assert (
        len(local_join([{*range(100), 200 + n} for n in range(80)], 0.9))
        == 80 * 79 // 2
    )
    assert len(calls) < 3 * 80


@pytest.mark.parametrize("run_length", [5, 1000])
def test_connected_components_on_path_and_star_graphs(spark, run_length):
    path = Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(40, 60)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    edges_df = spark.createDataFrame(edges).selectExpr(
        "struct(_1 AS id) a", "struct(_2 AS id) b"
    )
    roots = {
        row.node.id: row.root.id
        for row in connected_components(edges_df, run_length).collect()
    }
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        range(41, 60), 40
    ) | {2: 1}


@pytest.mark.parametrize(
    "n_words, percent, count_links, chunk_sets",
    [(3, 90, False, 4), (3, 90, True, 7), (5, 80, True, 128)],
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, n_words, percent, count_links, chunk_sets
):
    monkeypatch.setattr(jaccard, "_COPIES_PER_RUN", 3)
    rows = make_near_duplicates()
    docs = with_conflicting_columns(documents(spark, rows))
    joined = collect_rows(
        jaccard_join(docs, n_words, percent / 100, count_links, chunk_sets)
    )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_jaccard_join(rows, n_words, percent)
    ]
    assert Counter(tuple(row.values()) for row in joined) == Counter(expected)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    rows = [
        (2, "a b c d e"),
        (3, "a b c d"),
        (1, "a b c x"),
        (2, "a b c d e"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs, n_words=1, similarity=0.8)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_values(deduplicated, "doc_id", "node") == [
        (n, "mine") for n in (1, 2, 4, 5)
    ]


def test_jaccard_join_handles_empty_input(spark):
    assert jaccard_join(documents(spark, []), count_links=False).count() == 0
