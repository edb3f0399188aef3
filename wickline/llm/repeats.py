"""Exact substring deduplication using run-length indexes.

The corpus is too large for one index, so it is partitioned by content. Each anchor that occurs
more than once is assigned a bucket (the ``home`` column), derived from one document region that
contains it, and the anchor's windows are shuffled to that bucket. Identical windows are therefore
always co-located, a copied passage is shuffled as a unit, and text with unique anchors, which
cannot be duplicated, is not bucketed. A batch of buckets forms a small, highly repetitive
collection in which a ``run_index`` finds the windows that have an earlier occurrence.

Hot anchors, which are too frequent for one bucket, are exploded into individual windows and
grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.anchors import find_anchor_runs
from wickline.llm.arrays import (
    run_start_mask,
    flat_bytes,
    iter_chunks,
    concat_ranges,
    runs,
)
from wickline.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Batches,
    Columns,
    document_key,
    map_batches,
    save,
)
from wickline.llm.run_index import concat_passages, mark_repeated_substrings

MAX_OCCURRENCES_PER_BUCKET = 256

_REGION_BYTES = 4096
_INDEX_BYTES = 1 << 18

_ANCHORS_SCHEMA = "route bigint, anchor bigint, region int, n_places bigint"
_WINDOWS_SCHEMA = f"node {DOCUMENT_KEY_TYPE}, start bigint, n_windows bigint"
_PASSAGES_SCHEMA = f"{_WINDOWS_SCHEMA}, home bigint, is_crowded boolean, text binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def _list_anchors(window: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        anchor_runs = find_anchor_runs(*flat_bytes(chunk["text"]), window)
        region = anchor_runs.start // _REGION_BYTES
        yield chunk["route"].take(
            anchor_runs.text
        ), anchor_runs.anchor, region, anchor_runs.n_places


def _extract_passages(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield runs of consecutive windows assigned to the same bucket, with their bytes."""
    for chunk in iter_chunks(batches):
        shared = chunk["shared"].flatten()
        anchors, shared_idx = np.unique(
            shared.field("anchor").to_numpy(), return_index=True
        )
        data, offsets = flat_bytes(chunk["text"])
        anchor_runs = find_anchor_runs(data, offsets, window)
        anchor_idx = pd.Index(anchors).get_indexer(anchor_runs.anchor)
        matched = np.flatnonzero(anchor_idx >= 0)
        shared = shared.take(shared_idx[anchor_idx[matched]])
        rows = anchor_runs.text[matched]
        starts = anchor_runs.start[matched]
        buckets = shared.field("home").to_numpy()
        n_skipped = matched - np.arange(len(matched))
        first_idx = np.flatnonzero(run_start_mask(rows, n_skipped, buckets))
        n_windows = np.add.reduceat(anchor_runs.n_windows[matched], first_idx)
        rows, starts = rows[first_idx], starts[first_idx]
        byte_ranges = zip(
            (offsets[rows] + starts).tolist(), (n_windows + window - 1).tolist()
        )
        passages = [
            data[offset : offset + length].tobytes() for offset, length in byte_ranges
        ]
        is_hot = shared.field("is_crowded").take(first_idx)
        yield chunk["node"].take(rows), starts, n_windows, buckets[
            first_idx
        ], is_hot, passages


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch passages sorted by bucket so that no bucket is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, _INDEX_BYTES):
        buckets = chunk["home"].to_numpy()
        if last_bucket_start := buckets.searchsorted(buckets[-1]):
            yield pa.concat_batches([*buffer, chunk[:last_bucket_start]])
            buffer = []
        buffer.append(chunk[last_bucket_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _first_occurrences_by_index(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield runs of first-occurrence windows. Each bucket's passages must be in corpus order."""
    for passages in _rebatch_by_bucket(batches):
        text, offsets = concat_passages(*flat_bytes(passages["text"]))
        is_window_start = np.zeros(len(text), bool)
        is_window_start[concat_ranges(offsets, passages["n_windows"].to_numpy())] = True
        starts, ends = runs(is_window_start & ~mark_repeated_substrings(text, window))
        rows = offsets.searchsorted(starts, "right") - 1
        doc_offsets = passages["start"].to_numpy()[rows] + starts - offsets[rows]
        yield passages["node"].take(rows), doc_offsets, ends - starts


def _first_occurrences_by_grouping(passages: DataFrame, window: int) -> DataFrame:
    shift = F.col("shift")
    return (
        passages.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
        )
        .groupBy(F.substring("text", shift + 1, F.lit(window)))
        .agg(
            F.min(F.struct("node", (F.col("start") + shift).alias("start"))).alias(
                "first"
            )
        )
        .select("first.*", F.lit(1).alias("n_windows"))
    )


def _remove_duplicate_spans(window: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        data, offsets = flat_bytes(chunk["text"])
        spans, deduped_texts = [], []
        for text, marks in zip(
            np.split(data, offsets[1:-1]), chunk["marks"].to_pylist()
        ):
            is_duplicate = np.zeros(len(text), bool)
            for mark in marks or ():
                is_duplicate[mark["start"] : mark["start"] + mark["n_windows"]] = (
                    not mark["is_first"]
                )
            for end in runs(is_duplicate)[1]:
                is_duplicate[end : end + window - 1] = True
            spans.append(list(zip(*runs(is_duplicate))))
            deduped_texts.append(text[~is_duplicate].tobytes())
        yield chunk["doc_id"], np.diff(offsets), spans, deduped_texts


def _find_candidate_passages(
    texts: DataFrame, window: int, max_occurrences: int
) -> DataFrame:
    """Return all windows whose anchor occurs more than once, as passages with their bucket."""
    keyed_texts = texts.withColumn("route", F.xxhash64("node"))
    anchors = save(
        map_batches(keyed_texts, partial(_list_anchors, window), _ANCHORS_SCHEMA)
    )
    is_hot = F.sum("n_places") > max_occurrences
    bucket = F.when(is_hot, F.col("anchor")).otherwise(F.min(F.expr("route ^ region")))
    anchor_buckets = save(
        anchors.groupBy("anchor")
        .agg(
            bucket.alias("home"),
            is_hot.alias("is_crowded"),
            F.sum("n_places").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    shared_anchors = (
        anchors.join(anchor_buckets, "anchor")
        .groupBy("route")
        .agg(F.collect_set(F.struct("anchor", "home", "is_crowded")).alias("shared"))
    )
    extract = partial(_extract_passages, window)
    return save(
        map_batches(
            keyed_texts.join(save(shared_anchors), "route"), extract, _PASSAGES_SCHEMA
        )
    )


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 100,
    max_occurrences: int = MAX_OCCURRENCES_PER_BUCKET,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring with an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings never span documents, may
    overlap, and are matched against the original input. Returns one row per input row with
    ``doc_id``, ``n_bytes``, the maximal removed ``spans``, and the remaining bytes as ``kept``,
    which may contain partial UTF-8 characters. ``max_occurrences`` limits index size and does not
    affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id are ordered by
    text. Rows with the same id and text count as one document and each get its result. Other
    columns are ignored. Empty input produces empty output.
    """
    texts = documents.select(document_key().alias("node"), "text")
    candidates = _find_candidate_passages(texts, window, max_occurrences)
    distinct_passages = (
        candidates.groupBy("home", "is_crowded", "text")
        .agg(F.min(F.struct("node", "start", "n_windows")).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )
    partitioned = distinct_passages.where(~F.col("is_crowded")).repartition("home")
    first_occurrences = map_batches(
        partitioned.sortWithinPartitions("home", "node", "start"),
        partial(_first_occurrences_by_index, window),
        _WINDOWS_SCHEMA,
    ).union(
        _first_occurrences_by_grouping(distinct_passages.where("is_crowded"), window)
    )
    # A candidate window is a duplicate unless it is a first occurrence, so first-occurrence marks
    # sort last and override the others.
    marks = (
        candidates.select(*first_occurrences.columns, F.lit(False).alias("is_first"))
        .union(first_occurrences.withColumn("is_first", F.lit(True)))
        .groupBy("node")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("is_first", "start", "n_windows"))
            ).alias("marks")
        )
    )
    marked_texts = texts.join(save(marks), "node", "left").select(
        "node.doc_id", "text", "marks"
    )
    return map_batches(
        marked_texts, partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )
