"""Approximate nearest neighbours using multiprobe LSH, reranked by exact Euclidean distance.

Each hash table indexes all vectors, and buckets are partitioned into cells of about one block.
A query is sent once to each cell it probes. The hasher is tuned on the input data: a brute-force
search over all rows finds the true neighbours of a few sampled vectors, and the lowest-cost
configuration that reaches the target recall is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import run_start_mask, concat_ranges
from wickline.llm.frames import Batches, Columns, broadcast_if_small, map_batches, save
from wickline.llm.multiprobe import MultiprobeHasher, tune_hasher
from wickline.llm.vectors import (
    BLOCK_ROWS,
    MATCHES_SCHEMA,
    Candidates,
    slice_batches,
    top_k_indices,
    to_matrix,
    meet,
    pack_blocks,
    rank_top_k,
    get_valid_vectors,
)

TUNING_QUERIES = 256
TUNING_SAMPLE = 8192

_MAX_BATCH_VALUES = 1 << 17


def _rerank(
    query_batch: pa.RecordBatch,
    block: pa.RecordBatch,
    is_candidate: np.ndarray,
    dimension: int,
    k: int,
) -> Columns:
    """Return each query's ``k`` nearest candidates in a block by exact Euclidean distance."""
    queries, vectors = (
        to_matrix(batch["embedding"], dimension) for batch in (query_batch, block)
    )
    query_ids = query_batch["vec_id"].to_numpy()
    ids = block["vec_id"].to_numpy()
    query_idx, row_idx = np.nonzero(is_candidate & (query_ids[:, None] != ids))
    distances = np.empty(len(row_idx))
    chunk_size = max(_MAX_BATCH_VALUES // dimension, 1)
    for start in range(0, len(row_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = np.sqrt(
            np.square(queries[query_idx[chunk]] - vectors[row_idx[chunk]]).sum(1)
        )
    top_k = top_k_indices(query_idx, distances, ids[row_idx], k)
    return query_ids[query_idx[top_k]], ids[row_idx[top_k]], distances[top_k]


def _brute_force_scan(
    dimension: int, k: int, queries: pa.RecordBatch, block: pa.RecordBatch
) -> list[Columns]:
    """Search a block exhaustively, pruning by matrix-product distance with a rounding margin."""
    vectors = to_matrix(block["embedding"], dimension)
    results = []
    for query_batch in slice_batches([queries]):
        query_vectors = to_matrix(query_batch["embedding"], dimension)
        sq_norms = (query_vectors**2).sum(1)[:, None] + (vectors**2).sum(1)
        sq_distances = sq_norms - 2 * query_vectors @ vectors.T
        tolerance = 1e-10 * sq_norms
        kth = min(k, len(vectors) - 1)
        cutoff = np.partition(sq_distances + tolerance, kth, axis=1)[:, kth, None]
        results.append(
            _rerank(
                query_batch, block, ~(sq_distances - tolerance > cutoff), dimension, k
            )
        )
    return results


@dataclass(frozen=True)
class _HashTables:
    """Executor-side functions that build and probe the hash tables."""

    hashing: MultiprobeHasher
    n_cells: int
    dimension: int
    k: int

    def entries(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for keys in self.hashing.buckets(
                to_matrix(batch["embedding"], self.dimension)
            ).T:
                yield keys % self.n_cells, keys, batch["vec_id"], batch["embedding"]

    def visits(self, batches: Batches) -> Iterator[Columns]:
        for query_batch in slice_batches(batches):
            keys = self.hashing.probes(
                to_matrix(query_batch["embedding"], self.dimension)
            )
            query_idx = np.repeat(np.arange(len(query_batch)), keys[0].size)
            keys = keys.ravel()
            keys = keys[np.lexsort([keys % self.n_cells, query_idx])]
            starts = np.flatnonzero(run_start_mask(query_idx, keys % self.n_cells))
            probes = pa.ListArray.from_arrays(np.append(starts, len(keys)), keys)
            rows = query_batch.take(query_idx[starts])
            yield keys[starts] % self.n_cells, keys[starts], rows["vec_id"], rows[
                "embedding"
            ], probes

    def probe(
        self, queries: pa.RecordBatch, block: pa.RecordBatch
    ) -> Iterator[Columns]:
        """Probe a block and rerank the hits, deduplicating vectors indexed by multiple tables."""
        buckets = block["key"].to_numpy()
        _, unique_idx, vector_idx = np.unique(
            block["vec_id"], return_index=True, return_inverse=True
        )
        vectors = block.take(unique_idx)
        for query_batch in slice_batches([queries]):
            keys = query_batch["probes"].flatten().to_numpy()
            query_idx = np.repeat(
                np.arange(len(query_batch)), query_batch["probes"].value_lengths()
            )
            starts = buckets.searchsorted(keys)
            sizes = buckets.searchsorted(keys, "right") - starts
            is_candidate = np.zeros((len(query_batch), len(vectors)), bool)
            is_candidate[
                np.repeat(query_idx, sizes), vector_idx[concat_ranges(starts, sizes)]
            ] = True
            yield _rerank(query_batch, vectors, is_candidate, self.dimension, self.k)


def _non_zero_vectors(df: DataFrame) -> DataFrame:
    return get_valid_vectors(df.filter(F.exists("embedding", lambda x: x != 0)))


def _join_on_cell(query_blocks: DataFrame, index: DataFrame) -> DataFrame:
    query_cells = query_blocks.select(F.col("block").alias("query_block"), "cell")
    return query_cells.join(index.select("block", "cell"), "cell").drop("cell")


def _brute_force(
    candidates: Candidates, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    query_blocks, index = (
        pack_blocks(df.withColumns({"cell": F.lit(0), "key": F.lit(0)}), block_rows)
        for df in (queries, candidates.rows)
    )
    scan = partial(_brute_force_scan, candidates.dimension, k)
    return rank_top_k(
        meet(_join_on_cell(query_blocks, index), query_blocks, index, scan),
        F.asc("score"),
        k,
    )


def _fit_hasher(
    candidates: Candidates, k: int, n_tables: int, recall: float
) -> MultiprobeHasher:
    sample = candidates.sample(TUNING_SAMPLE).toArrow()
    queries = sample.take(np.arange(min(TUNING_QUERIES, len(sample))))
    scan_block = partial(_brute_force_scan, candidates.dimension, k, queries)

    def scan(batches: Batches) -> Iterator[Columns]:
        for block in slice_batches(batches, BLOCK_ROWS):
            yield from scan_block(block)

    ground_truth = rank_top_k(
        map_batches(candidates.rows, scan, MATCHES_SCHEMA), F.asc("score"), k
    )
    ground_truth = candidates.rows.join(
        broadcast_if_small(ground_truth, k * len(queries)), "vec_id"
    ).toArrow()
    query_idx = pc.index_in(ground_truth["query_id"], queries["vec_id"]).to_numpy()
    vectors, neighbours = (
        to_matrix(table["embedding"], candidates.dimension)
        for table in (sample, ground_truth)
    )
    return tune_hasher(
        vectors[: len(queries)],
        query_idx,
        neighbours,
        vectors,
        candidates.count,
        n_tables,
        recall,
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find exact neighbours by blockwise brute force, to measure ``nearest_neighbours`` recall."""
    queries = _non_zero_vectors(queries)
    return _brute_force(
        Candidates.of(_non_zero_vectors(vectors), queries, k), queries, k, BLOCK_ROWS
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    n_tables: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the Euclidean distance as ``score``; ties go to the smaller id. Queries with
    fewer than ``k`` matches fall back to brute force. Tuning for ``recall`` uses ``TUNING_QUERIES``
    vectors as queries and ``TUNING_SAMPLE`` vectors to estimate bucket sizes.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Rows
    are deduplicated by id, keeping the greatest vector. Short vectors are zero-padded. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    queries = save(_non_zero_vectors(queries))
    candidates = Candidates.of(_non_zero_vectors(vectors), queries, k)
    n_cells = 1 + n_tables * candidates.count // block_rows
    tables = _HashTables(
        _fit_hasher(candidates, k, n_tables, recall), n_cells, candidates.dimension, k
    )

    def build_schema(df: DataFrame) -> str:
        embedding_type = df.schema["embedding"].dataType.simpleString()
        return f"cell bigint, key bigint, vec_id bigint, embedding {embedding_type}"

    entries = map_batches(
        candidates.rows, tables.entries, build_schema(candidates.rows)
    )
    probes = map_batches(
        queries, tables.visits, f"{build_schema(queries)}, probes array<bigint>"
    )
    index = pack_blocks(entries, block_rows)
    query_blocks = pack_blocks(probes, block_rows)
    matches = meet(
        _join_on_cell(query_blocks, index), query_blocks, index, tables.probe
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = save(rank_top_k(deduplicated, F.asc("score"), k))

    complete_ids = top_k.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = save(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return top_k
    fallback_matches = _brute_force(candidates, incomplete_queries, k, block_rows)
    return top_k.join(complete_ids, "query_id", "left_semi").union(fallback_matches)
