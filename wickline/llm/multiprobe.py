"""Multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007) and parameter tuning.

Each table hashes a vector by quantizing several Gaussian projections into slots. A neighbour
outside the query's bucket most likely lies across the slot boundaries closest to the query, so
additional buckets are probed in order of expected squared distance to the boundaries crossed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from wickline.llm.arrays import splitmix64

MAX_PROBES = 256

_MAX_PROJECTIONS = 32
_WIDTHS_PER_RADIUS = (1.5, 2.5, 4.0)

# Approximate cost of sending one probe, measured in candidate comparisons.
_PROBE_COST = 4


@cache
def probe_order(n_projections: int) -> np.ndarray:
    """Return a mask of the slot boundaries each probe crosses, most likely probe first.

    The first probe crosses none. Columns are a query's boundaries from nearest to farthest, so
    columns ``j`` and ``-1 - j`` belong to the same projection.
    """
    n = n_projections
    rank = np.arange(1, n_projections + 1)
    near_costs = rank * (rank + 1) / (4 * (n + 1) * (n + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (n + 1) + near_costs)[::-1]]
    ).tolist()
    probes, heap = [()], [(costs[0], (0,))]
    while heap and len(probes) < MAX_PROBES:
        _, boundaries = heapq.heappop(heap)
        if all(2 * n - 1 - boundary not in boundaries for boundary in boundaries):
            probes.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * n:
            for successor in (*boundaries[:-1], next_boundary), (
                *boundaries,
                next_boundary,
            ):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )
    return np.array(
        [np.isin(range(2 * n), boundaries) for boundaries in probes], np.uint64
    )


@dataclass(frozen=True)
class MultiprobeHasher:
    """Per-table LSH projections in units of slot width. Unmixed keys are linear in slot indices."""

    directions: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    n_probes: int = MAX_PROBES

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, n_projections: int, width: float
    ) -> MultiprobeHasher:
        rng = np.random.default_rng(0)
        shape = (n_tables, n_projections)
        directions = rng.normal(size=(dimension, *shape)) / width
        return cls(
            directions, rng.random(shape), rng.integers(0, 2**64, shape, np.uint64)
        )

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmixed key and fractional position in each slot, per vector and table."""
        positions = np.tensordot(vectors, self.directions, 1) + self.offsets
        slots, fractions = np.divmod(np.clip(positions, -(2.0**62), 2.0**62), 1)
        keys = (slots.astype(np.int64).view(np.uint64) * self.factors).sum(2)
        return keys + np.arange(len(self.factors), dtype=np.uint64), fractions

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys differ across tables."""
        return splitmix64(self._slots(vectors)[0]).view(np.int64)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, in probe order."""
        keys, fractions = self._slots(queries)
        nearest = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        deltas = np.take_along_axis(
            np.where(fractions < 0.5, -self.factors, self.factors), nearest, 2
        )
        deltas = np.concatenate([deltas, -deltas[..., ::-1]], axis=2)
        perturbations = probe_order(fractions.shape[2])[: self.n_probes]
        return splitmix64(keys[..., None] + deltas @ perturbations.T).view(np.int64)


def tune_hasher(
    queries: np.ndarray,
    query_idx: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    n_rows: int,
    n_tables: int,
    recall: float,
) -> MultiprobeHasher:
    """Return the lowest-cost hasher that reaches the target ``recall``.

    ``neighbours`` holds the true neighbours of ``queries[query_idx]``. The cost includes probes
    and candidates, with the candidate count extrapolated from ``sample`` to ``n_rows``. If no
    configuration reaches the target, all vectors share one bucket and the search is exhaustive.
    """
    dimension = sample.shape[1]
    best = replace(MultiprobeHasher.draw(dimension, 1, 1, np.inf), n_probes=1)
    best_cost = np.inf
    distances = np.linalg.norm(queries[query_idx] - neighbours, axis=1)
    if not distances.any():
        return best
    for width in np.quantile(distances[distances > 0], 0.9) * np.array(
        _WIDTHS_PER_RADIUS
    ):
        for n_projections in range(2, _MAX_PROJECTIONS + 1, 2):
            hasher = MultiprobeHasher.draw(dimension, n_tables, n_projections, width)
            probes = hasher.probes(queries)
            hits = (probes[query_idx] == hasher.buckets(neighbours)[..., None]).any(1)
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(0) >= recall
            if not meets_recall[-1]:
                break
            probes = probes[..., : meets_recall.argmax() + 1]
            keys = np.sort(hasher.buckets(sample), axis=None)
            n_candidates = (
                keys.searchsorted(probes, "right") - keys.searchsorted(probes)
            ).sum()
            cost = _PROBE_COST * probes.size + n_candidates * n_rows / len(sample)
            if cost < best_cost:
                best = replace(hasher, n_probes=probes.shape[2])
                best_cost = cost
    return best
