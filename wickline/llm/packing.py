"""Pack tokenized documents into fixed-length sequences with little padding.

Each document is split into full-window pieces and a shorter remainder. A plan built from the
histogram of piece lengths assigns a position to the n-th piece of each length, so a piece only
needs its rank within that length. Each task ranks its own pieces, and per-task counts convert
these to global ranks. This avoids sorting or collecting all pieces of one length, however skewed
the lengths are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_chunks,
    concat_ranges,
)
from wickline.llm.frames import (
    Batches,
    Columns,
    broadcast_if_small,
    literal_table,
    map_batches,
    save,
)
from wickline.llm.packing_plan import plan_slots
from wickline.llm.tokenizing import ID_DTYPE, broadcast_tokenizer, worker_tokenizer

_PIECE_SCHEMA = (
    "doc_id bigint, row_key bigint, start bigint, length bigint, doc_tokens bigint, "
    "task int, task_rank bigint, ids binary"
)
_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, n_pieces bigint, position bigint, stride bigint"
)
_ROWS_PER_TASK_BITS = 33


def _tokenize_and_split(
    vocabulary: Broadcast[str], end_id: int, window: int, batches: Batches
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    row_key = partition_id << _ROWS_PER_TASK_BITS
    running_counts = np.zeros(window + 1, np.int64)
    for chunk in iter_chunks(batches):
        ids, offsets = worker_tokenizer(vocabulary.value).encode(chunk["text"], end_id)
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // window)
        row_idx = offsets_to_row_indices(lengths_to_offsets(n_pieces))
        start = window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
        length = np.minimum(doc_tokens[row_idx] - start, window)
        counts = np.bincount(length, minlength=window + 1)
        rank = np.empty_like(length)
        rank[np.argsort(length, kind="stable")] = concat_ranges(running_counts, counts)
        metadata = (
            chunk["doc_id"].take(row_idx),
            row_key + row_idx,
            start,
            length,
            doc_tokens[row_idx],
        )
        yield *metadata, np.full(len(row_idx), partition_id), rank, binary_column(
            ids, lengths_to_offsets(length)
        )
        running_counts += counts
        row_key += len(chunk)


def _split_at_sequence_boundaries(pieces: DataFrame, window: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    position = F.col("position")
    skip = F.col("skip")
    size = F.col("size")
    head_length = F.least("length", window - position % window)
    segments = F.array(
        F.struct(F.lit(0).cast("bigint").alias("skip"), head_length.alias("size")),
        F.struct(
            head_length.alias("skip"), (F.col("length") - head_length).alias("size")
        ),
    )
    bytes_per_id = ID_DTYPE.itemsize
    return (
        pieces.select("*", F.inline(segments))
        .filter(size > 0)
        .select(
            "doc_id",
            "row_key",
            (F.col("start") + skip).alias("start"),
            size.alias("length"),
            "doc_tokens",
            F.expr(f"(position + skip) div {window}").alias("sequence_id"),
            ((position + skip) % window).alias("offset"),
            F.substring("ids", bytes_per_id * skip + 1, bytes_per_id * size).alias(
                "ids"
            ),
        )
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 1024,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and assign each token to one sequence.

    Returns one row per piece: ``doc_id``, ``row_key``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id`` (dense from 0), ``offset`` within the sequence (contiguous from
    0) and ``ids`` (little-endian uint32). ``max_padding`` caps the padded fraction of every
    sequence except the last; at 1, a document that fits the window is never split.

    A null or empty text produces only ``end_id``. Every input row is packed, including rows with a
    null or duplicate ``doc_id``, which ``row_key`` distinguishes. Other columns are ignored, and
    empty input produces no pieces.
    """
    spark = documents.sparkSession
    tokenize = partial(
        _tokenize_and_split, broadcast_tokenizer(spark, tokenizer_path), end_id, window
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    pieces = save(map_batches(texts, tokenize, _PIECE_SCHEMA))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    counts = pieces.groupBy("length", "task").count()
    counts = save(counts.withColumn("earlier", running_total - F.col("count")))
    histogram = np.zeros(window + 1, np.int64)
    n_count_rows = 0
    for length, n, n_tasks in (
        counts.groupBy("length").agg(F.sum("count"), F.count("*")).collect()
    ):
        histogram[length] = n
        n_count_rows += n_tasks
    plan = plan_slots(histogram, int(max_padding * window))
    slots = literal_table(spark, (slot._asdict() for slot in plan), _SLOT_SCHEMA)

    rank_in_slot = F.col("earlier") + F.col("task_rank") - F.col("first_rank")
    positioned_pieces = (
        pieces.join(broadcast_if_small(counts, n_count_rows), ["length", "task"])
        .join(broadcast_if_small(slots, len(plan)), "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < F.col("n_pieces")))
        .withColumn("position", F.col("position") + rank_in_slot * F.col("stride"))
    )
    return _split_at_sequence_boundaries(positioned_pieces, window)


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 1024) -> DataFrame:
    """Build training rows: ``sequence_id``, piece ``lengths``, and ``ids`` padded to ``window``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        window * ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", F.col("pieces.length").alias("lengths"), padded.alias("ids")
        )
    )
