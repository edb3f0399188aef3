"""Shared vector search utilities: input validation, block packing and top-k merging.

Index rows and queries are each packed into blocks of bounded size. A search selects the block pairs
to compare using block ids only, and each pair is then processed as one bounded step of a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import run_start_mask
from wickline.llm.frames import Batches, Columns, bounded_sample, map_batches, save

BLOCK_ROWS = 4096
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"

_BLOCKS_SCHEMA = "block bigint, cell bigint, low double, high double, payload binary"
_BLOCKS_PER_TASK_BITS = 32


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop null ids and non-finite vectors, then keep the maximum ``embedding`` per ``vec_id``."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        df.filter(is_finite & F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class Candidates:
    """Materialized candidate vectors for a top-k search, with summary statistics."""

    rows: DataFrame
    count: int
    dimension: int
    max_norm: float

    @classmethod
    def of(cls, vectors: DataFrame, queries: DataFrame, k: int) -> Candidates:
        # Ties are broken by lowest id, so only the first k + 1 duplicates can appear in a result.
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        df = save(
            vectors.withColumn("copy", row_number)
            .filter(F.col("copy") <= k + 1)
            .drop("copy")
        )
        norm = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2), F.sqrt
        )
        max_dim = F.greatest(F.max(F.size("embedding")), F.lit(1))
        n_rows, dimension, max_norm = df.agg(F.count("*"), max_dim, F.max(norm)).first()
        return cls(
            df, n_rows, max(dimension, *queries.agg(max_dim).first()), max_norm or 0.0
        )

    def sample(self, size: int) -> DataFrame:
        """Return a deterministic sample of at most ``size`` rows."""
        return bounded_sample(self.rows, F.xxhash64("vec_id"), size, self.count)


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to the rows of a float64 matrix, zero-padded to ``dimension``."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dimension))
    has_value = np.arange(dimension) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix


def slice_batches(batches: Iterable[pa.RecordBatch], size: int = 256) -> Batches:
    """Slice batches to at most ``size`` rows to keep the score matrix against a block small."""
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def to_payload(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_payload(payload: pa.BinaryScalar) -> pa.RecordBatch | None:
    return (
        pa.ipc.open_stream(payload.as_py()).read_next_batch()
        if payload.is_valid
        else None
    )


def _rebatch_by_cell(batches: Batches, size: int) -> Batches:
    buffer, n_rows, cell = [], 0, None
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(cells)).tolist(), len(cells)]
        ):
            while start < end:
                if buffer and (n_rows == size or cells[start] != cell):
                    yield pa.concat_batches(buffer)
                    buffer, n_rows = [], 0
                buffer.append(batch[start : min(end, start + size - n_rows)])
                cell = cells[start]
                start = start + len(buffer[-1])
                n_rows = n_rows + len(buffer[-1])
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(size: int, batches: Batches) -> Iterator[Columns]:
    block_ids = count(TaskContext.get().partitionId() << _BLOCKS_PER_TASK_BITS)
    for block_id, batch in zip(block_ids, _rebatch_by_cell(batches, size)):
        keys = batch["key"].to_numpy().astype(float)
        yield [block_id], batch["cell"][:1], keys[:1], keys[-1:], [to_payload(batch)]


def pack_blocks(df: DataFrame, size: int) -> DataFrame:
    """Pack each ``cell`` into materialized blocks of at most ``size`` rows.

    ``low`` and ``high`` hold each block's ``key`` range. Including ``vec_id`` in the range
    partitioning avoids skew, since even a single cell or key can span many tasks.
    """
    sort_keys = "cell", "key", "vec_id"
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return save(map_batches(sorted_df, partial(_pack, size), _BLOCKS_SCHEMA))


def meet(
    meetings: DataFrame,
    queries: DataFrame,
    index: DataFrame,
    step: Callable[[pa.RecordBatch, pa.RecordBatch | None], Iterable[Columns]],
    schema: str = MATCHES_SCHEMA,
) -> DataFrame:
    """Apply ``step`` to the rows of each ``(query_block, block)`` pair. ``block`` may be null."""

    def process_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for payloads in zip(batch["queries"], batch["payload"]):
                yield from step(*map(from_payload, payloads))

    query_blocks = queries.select(
        F.col("block").alias("query_block"), F.col("payload").alias("queries")
    )
    pairs = meetings.join(query_blocks, "query_block").join(index, "block", "left")
    return map_batches(pairs.select("queries", "payload"), process_pairs, schema)


def top_k_indices(
    query_ids: np.ndarray, cost: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` lowest-cost entries, sorted by cost, then id."""
    order = np.lexsort([ids, cost, query_ids])
    positions = np.arange(len(order))
    return order[
        positions - np.maximum.accumulate(positions * run_start_mask(query_ids[order]))
        < k
    ]


def rank_top_k(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` rows with ``rank``. Spark prunes the rest before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
