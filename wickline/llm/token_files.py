"""Read and write a corpus as range-coded token ids, sorted by ascending ``doc_id``.

A token directory contains two tables. Each row of ``frames`` stores consecutive whole documents:
their ids, lengths and encoded token blocks. ``shards`` is written last and records each file's
starting token offset in the corpus. Parquet is only a container for the blocks, so that Spark's
commit protocol handles task retries and any file system Spark supports can store them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.arrays import binary_column, lengths_to_offsets, iter_chunks
from wickline.llm.frames import WRITE_CONF, Batches, Columns, literal_table, map_batches
from wickline.llm.range_coder import decode_block, encode_block
from wickline.llm.tokenizing import broadcast_tokenizer, worker_tokenizer
from wickline.session import with_defaults

BLOCK_TOKENS = 1 << 21

_FRAMES_SCHEMA = (
    "shard int, shard_offset bigint, n_tokens bigint, doc_ids array<bigint>, "
    "lengths array<bigint>, blocks array<binary>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_Document = tuple[int | None, np.ndarray]


def _group_into_frames(
    documents: Iterator[_Document], block_tokens: int
) -> Iterator[list[_Document]]:
    """Group consecutive documents that fit in one block. An oversized one gets its own frame."""
    frame, n_tokens = [], 0
    for doc_id, ids in documents:
        if frame and n_tokens + len(ids) > block_tokens:
            yield frame
            frame, n_tokens = [], 0
        frame.append((doc_id, ids))
        n_tokens += len(ids)
    if frame:
        yield frame


def _encode(
    vocabulary: Broadcast[str], end_id: int, block_tokens: int, batches: Batches
) -> Iterator[Columns]:
    def tokenize_documents() -> Iterator[_Document]:
        for chunk in iter_chunks(batches):
            ids, offsets = worker_tokenizer(vocabulary.value).encode(
                chunk["text"], end_id
            )
            yield from zip(chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))

    shard = TaskContext.get().partitionId()
    shard_offset = 0
    for frame in _group_into_frames(tokenize_documents(), block_tokens):
        doc_ids, doc_tokens = zip(*frame)
        ids = np.concatenate(doc_tokens)
        starts = range(0, len(ids), block_tokens)
        blocks = [encode_block(ids[start : start + block_tokens]) for start in starts]
        yield [shard], [shard_offset], [len(ids)], [doc_ids], [
            list(map(len, doc_tokens))
        ], [blocks]
        shard_offset += len(ids)


def _decode(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            ids = np.concatenate([decode_block(block.as_py()) for block in blocks])
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            starts = pa.array(start.as_py() + offsets[:-1])
            yield doc_ids.values, starts, lengths.values, binary_column(ids, offsets)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory.

    A null or empty text produces only ``end_id``, and a text longer than a block spans several.
    Rows with a duplicate ``doc_id`` are all written, ordered by text hash, and null ids sort
    last. Other columns are ignored. Empty input produces a directory with no documents.
    """
    spark = documents.sparkSession
    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("text_hash")
    sorted_df = (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(
        _encode, broadcast_tokenizer(spark, tokenizer_path), end_id, block_tokens
    )
    with with_defaults(spark, WRITE_CONF):
        map_batches(sorted_df, encode, _FRAMES_SCHEMA).write.parquet(
            f"{path}/frames", compression="none"
        )
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
    sizes = sorted(frames.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    shards = [
        {"shard": shard, "shard_start": start}
        for (shard, _), start in zip(sizes, starts)
    ]
    literal_table(spark, shards, _SHARDS_SCHEMA).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the document's token offset in the corpus, and ``ids`` contains little-endian
    unsigned 32-bit integers. A checksum mismatch in any block fails the read.
    """
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    joined_df = frames.join(shards, "shard").select(
        start, "doc_ids", "lengths", "blocks"
    )
    return map_batches(joined_df, _decode, _DOCUMENTS_SCHEMA)
