"""Exact top-k inner product search using a pivot-distance index (iDistance; Jagadish et al., 2005).

An extra coordinate projects all vectors onto a sphere, which reduces maximum inner product search
to nearest neighbour search. Each vector is keyed by its nearest pivot and its distance to that
pivot, so a block of the sorted index forms a ring around a pivot. By the triangle inequality, the
difference between the pivot distances of a vector and a query is a lower bound on their distance.

The first pass searches the closest ring to get an initial search radius for each query. The second
pass joins queries only to the rings within that radius, scans each ring's annuli nearest first,
and prunes those that fall outside the radius as it shrinks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import Batches, Columns, map_batches, save
from wickline.llm.vectors import (
    BLOCK_ROWS,
    Candidates,
    slice_batches,
    top_k_indices,
    from_payload,
    to_matrix,
    meet,
    pack_blocks,
    rank_top_k,
    to_payload,
    get_valid_vectors,
)

PIVOT_SAMPLE = 16_384
MAX_PIVOTS = 1024

_ANNULI_PER_RING = 16
_LLOYD_ROUNDS = 5

# Pad search radii by this fraction of the sphere's radius, well above any rounding error.
_PRUNING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _PivotIndex:
    """The index geometry and the batch functions that build and search the index."""

    dimension: int
    sphere: float
    pivots: np.ndarray
    k: int

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        extra_coord = np.sqrt(np.maximum(self.sphere**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, extra_coord])

    def _stretch(self, queries: np.ndarray) -> np.ndarray:
        """Return the factors that scale queries to the sphere's radius, preserving rankings."""
        norms = np.linalg.norm(queries, axis=1)
        return np.divide(self.sphere, norms, out=np.zeros_like(norms), where=norms > 0)

    def _lift_queries(self, queries: np.ndarray) -> np.ndarray:
        return np.pad(queries * self._stretch(queries)[:, None], [(0, 0), (0, 1)])

    def _radii(self, scales: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Convert each query's lower bound on the score to a search radius."""
        has_bound = np.isfinite(bounds)
        squared = 2 * (self.sphere**2 - scales * np.where(has_bound, bounds, 0))
        return np.where(
            has_bound,
            np.sqrt(np.maximum(squared, 0)) + _PRUNING_TOLERANCE * self.sphere,
            np.inf,
        )

    def distances(
        self, points: np.ndarray, cells: slice | list[int] = slice(None)
    ) -> np.ndarray:
        pivots = self.pivots[cells]
        squared = (
            (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
        )
        return np.sqrt(np.maximum(squared, 0))

    def keyed(self, is_query: bool, batches: Batches) -> Iterator[Columns]:
        project = self._lift_queries if is_query else self.lift
        for batch in slice_batches(batches, BLOCK_ROWS):
            distances = self.distances(
                project(to_matrix(batch["embedding"], self.dimension))
            )
            yield distances.argmin(1), distances.min(1), batch["vec_id"], batch[
                "embedding"
            ]

    def _expand(
        self, query_batch: pa.RecordBatch, ring: pa.RecordBatch, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top-k vectors in a ring that score at least its bound.

        Tightens ``bounds`` in place.
        """
        queries, vectors = (
            to_matrix(batch["embedding"], self.dimension)
            for batch in (query_batch, ring)
        )
        query_ids = query_batch["vec_id"].to_numpy()
        vec_ids = ring["vec_id"].to_numpy()
        keys = ring["key"].to_numpy()
        scales = self._stretch(queries)
        query_keys = self.distances(
            self._lift_queries(queries), ring["cell"][:1].to_pylist()
        )[:, 0]
        annuli = np.array_split(np.arange(len(ring)), min(_ANNULI_PER_RING, len(ring)))
        min_dists = [
            np.maximum(keys[rows[0]] - query_keys, query_keys - keys[rows[-1]])
            for rows in annuli
        ]
        top_k = np.empty(0, int), np.empty(0, np.int64), np.empty(0)
        for rows, min_dist in sorted(
            zip(annuli, min_dists), key=lambda pair: pair[1].mean()
        ):
            active = np.flatnonzero(min_dist <= self._radii(scales, bounds))
            if not len(active):
                continue
            is_not_self = query_ids[active, None] != vec_ids[rows]
            scores = np.where(is_not_self, queries[active] @ vectors[rows].T, -np.inf)
            if len(rows) >= self.k:
                kth_scores = np.partition(scores, -self.k, axis=1)[:, -self.k]
                bounds[active] = np.maximum(bounds[active], kth_scores)
            row_idx, col_idx = np.nonzero(
                is_not_self & (scores >= bounds[active, None])
            )
            new_matches = (
                active[row_idx],
                vec_ids[rows[col_idx]],
                scores[row_idx, col_idx],
            )
            query_idx, match_ids, match_scores = map(
                np.concatenate, zip(top_k, new_matches)
            )
            top_idx = top_k_indices(query_idx, -match_scores, match_ids, self.k)
            top_k = query_idx[top_idx], match_ids[top_idx], match_scores[top_idx]
            counts = np.bincount(top_k[0], minlength=len(bounds))
            bounds[counts == self.k] = top_k[2][np.cumsum(counts)[counts == self.k] - 1]
        return query_ids[top_k[0]], *top_k[1:]

    def first_bounds(
        self, query_batch: pa.RecordBatch, ring: pa.RecordBatch | None
    ) -> list[Columns]:
        """Add a lower bound on each query's k-th best score, keying the block by its first id."""
        bounds = np.full(len(query_batch), -np.inf)
        if ring is not None:
            self._expand(query_batch, ring, bounds)
        return [
            (
                query_batch["vec_id"][:1],
                [to_payload(query_batch.append_column("bound", bounds))],
            )
        ]

    def reaches(self, batches: Batches) -> Iterator[Columns]:
        """Yield the key range to scan for each query block and pivot."""
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                query_batch = from_payload(payload)
                queries = to_matrix(query_batch["embedding"], self.dimension)
                radii = self._radii(
                    self._stretch(queries), query_batch["bound"].to_numpy()
                )[:, None]
                keys = self.distances(self._lift_queries(queries))
                cells = range(len(self.pivots))
                yield [block_id] * len(cells), cells, (keys - radii).min(0), (
                    keys + radii
                ).max(0)

    def search(
        self, query_batch: pa.RecordBatch, ring: pa.RecordBatch
    ) -> list[Columns]:
        return [self._expand(query_batch, ring, query_batch["bound"].to_numpy().copy())]


def _fit_index(candidates: Candidates, k: int, ring_rows: int) -> _PivotIndex:
    """Fit pivots with k-means on a sample. Pivots affect pruning efficiency, never the results."""
    index = _PivotIndex(candidates.dimension, candidates.max_norm, np.empty(0), k)
    sample = candidates.sample(PIVOT_SAMPLE).toArrow()["embedding"]
    points = index.lift(to_matrix(sample, candidates.dimension))
    n_pivots = min(1 + 2 * candidates.count // ring_rows, MAX_PIVOTS)
    pivots = (
        points[:n_pivots] if len(points) else np.zeros((1, candidates.dimension + 1))
    )
    for _ in range(_LLOYD_ROUNDS if len(points) else 0):
        assignments = replace(index, pivots=pivots).distances(points).argmin(1)
        pivots = np.array(
            [points[assignments == cell].mean(0) for cell in np.unique(assignments)]
        )
    return replace(index, pivots=pivots)


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, ring_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. The output has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties are broken by ascending id, and a query with fewer than ``k``
    candidates returns all of them. Scores are doubles, exact below 2 ** 53 for integer vectors.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Short vectors are zero-padded. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    queries = get_valid_vectors(queries)
    candidates = Candidates.of(get_valid_vectors(vectors), queries, k)
    index = _fit_index(candidates, k, ring_rows)

    def build_blocks(df: DataFrame, is_query: bool, block_rows: int) -> DataFrame:
        embedding_type = df.schema["embedding"].dataType.simpleString()
        schema = f"cell bigint, key double, vec_id bigint, embedding {embedding_type}"
        return pack_blocks(
            map_batches(df, partial(index.keyed, is_query), schema), block_rows
        )

    rings = build_blocks(candidates.rows, False, ring_rows)
    query_blocks = build_blocks(queries, True, max(ring_rows // 4, 1))
    ring_metadata = rings.drop("payload")

    midpoint = (F.col("low") + F.col("high")) / 2
    nearest_rings = (
        query_blocks.select(
            F.col("block").alias("query_block"), "cell", midpoint.alias("own_key")
        )
        .join(ring_metadata, "cell", "left")
        .groupBy("query_block")
        .agg(F.min_by("block", F.abs(midpoint - F.col("own_key"))).alias("block"))
    )
    with_bounds = meet(
        nearest_rings,
        query_blocks,
        rings,
        index.first_bounds,
        "block bigint, payload binary",
    )
    query_blocks = save(with_bounds)

    key_range_schema = (
        "query_block bigint, cell bigint, nearest double, farthest double"
    )
    candidate_rings = (
        map_batches(query_blocks, index.reaches, key_range_schema)
        .join(ring_metadata, "cell")
        .filter(
            (F.col("high") >= F.col("nearest")) & (F.col("low") <= F.col("farthest"))
        )
        .select("query_block", "block")
    )
    return rank_top_k(
        meet(candidate_rings, query_blocks, rings, index.search), F.desc("score"), k
    )
