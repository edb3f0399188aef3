"""Tests for inner product and nearest neighbour search against brute-force NumPy references."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_values
from tests.llm.brute_force import brute_force_top_k
from tests.llm.building import with_conflicting_columns
from wickline.llm import neighbours, pivot_search
from wickline.llm.multiprobe import MultiprobeHasher, probe_order
from wickline.llm.neighbours import exact_neighbours, nearest_neighbours
from wickline.llm.pivot_search import top_inner_products

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [np.nan]),
    (-4, [-np.inf, 1.0]),
    (None, [1.0]),
]
RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def make_vectors_df(spark, vectors, extra_rows=()):
    rows = [*enumerate(vector.tolist() for vector in vectors), *extra_rows]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def select_every_nth(df, step):
    return df.filter(F.coalesce(F.col("vec_id") % step <= 0, F.lit(True)))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(n_rows: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, dimension))
    centroids *= 100 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.round(
        rng.choice(centroids, n_rows) + rng.normal(0, 3, (n_rows, dimension))
    )


@pytest.mark.parametrize("ring_rows", [24, 4096])
def test_inner_product_search_is_exact_with_ties_duplicates_and_invalid_rows(
    spark, ring_rows
):
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 5)).astype(float)
    vectors[::3], vectors[7], vectors[14], vectors[28, 2:] = (
        vectors[0],
        0,
        40 * vectors[1],
        0,
    )
    ragged_vectors = [
        vector[:2] if n == 28 else vector for n, vector in enumerate(vectors)
    ]
    df = make_vectors_df(
        spark, ragged_vectors, [*INVALID_VECTORS, (35, vectors[35].tolist())]
    )
    result_df = top_inner_products(df, select_every_nth(df, 7), 6, ring_rows)
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        vectors, 7, 6, by_distance=False
    )


def test_inner_product_search_prunes_most_rings_for_clustered_vectors(
    spark, monkeypatch
):
    scan_fractions = []
    original_meet = pivot_search.meet

    def record_scan_fraction(pairs_df, queries_df, rings_df, *args):
        scan_fractions.append(
            pairs_df.count() / (queries_df.count() * rings_df.count())
        )
        return original_meet(pairs_df, queries_df, rings_df, *args)

    monkeypatch.setattr(pivot_search, "meet", record_scan_fraction)
    vectors = make_clustered_vectors(3000, 8)
    df = make_vectors_df(spark, vectors)
    result_df = top_inner_products(df, select_every_nth(df, 20), 5, ring_rows=128)
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        vectors, 20, 5, by_distance=False
    )
    assert max(scan_fractions) < 0.3


def test_probes_query_bucket_first_then_adjacent_buckets_by_boundary_distance():
    assert [row.nonzero()[0].tolist() for row in probe_order(2)[:5]] == [
        [],
        [0],
        [1],
        [0, 1],
        [2],
    ]
    hasher = MultiprobeHasher(
        np.eye(2)[:, None], np.zeros((1, 2)), np.array([[3, 1000]], np.uint64)
    )
    probes = hasher.probes(np.array([[0.3, 0.9]]))[0, 0]
    bucket_centres = np.array(
        [[0.5, 0.5], [0.5, 1.5], [-0.5, 0.5], [-0.5, 1.5], [1.5, 0.5]]
    )
    assert probes[:5].tolist() == hasher.buckets(bucket_centres)[:, 0].tolist()
    assert len(set(probes)) == len(probes) == 9


@pytest.mark.parametrize("shape, block_rows", [("uniform", 20_000), ("clustered", 500)])
def test_lsh_has_high_recall_without_brute_force_fallback(
    spark, monkeypatch, shape, block_rows
):
    unclustered_vectors = np.random.default_rng(2).normal(size=(3000, 32))
    vectors = (
        unclustered_vectors if shape == "uniform" else make_clustered_vectors(3000, 32)
    )
    vectors[1::3] = vectors[1]
    df = make_vectors_df(
        spark, vectors, [*INVALID_VECTORS, (-5, [0.0, -0.0]), (-6, [])]
    )
    with monkeypatch.context() as patch:
        patch.delattr(neighbours, "_brute_force")
        result_df = nearest_neighbours(
            df, select_every_nth(df, 25), 10, block_rows=block_rows
        )
    actual = collect_sorted_values(result_df, *RESULT_COLUMNS)
    expected = brute_force_top_k(vectors, 25, 10, by_distance=True)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.93
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[vec_id]), 1e-12
        )
    assert (
        collect_sorted_values(
            exact_neighbours(df, select_every_nth(df, 25), 10), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    vectors = np.array([[1.0, 2], [3, 1], [1000, -500], [3, 1]])[:n_rows]
    df = make_vectors_df(spark, vectors)
    for search, by_distance in (top_inner_products, False), (nearest_neighbours, True):
        actual = collect_sorted_values(search(df, df, 10), *RESULT_COLUMNS)
        assert actual == brute_force_top_k(vectors, 1, 10, by_distance)
