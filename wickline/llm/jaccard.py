"""Near-duplicate clustering with an exact Jaccard similarity join on word-shingle sets.

Identical sets are deduplicated before the join. Two similar sets share a prefix token, and each
such token is assigned to a *bucket* (the ``home`` column), keyed by one of the sets containing it.
A set is shuffled once to each of its tokens' buckets, and near duplicates have almost all of their
prefix tokens in the same one. ``skipping_join`` joins the sets within each bucket.

A large bucket is split into chunks, and each pair of chunks is compared in a *tile*. Every chunk is
first compared with chunk 0, which connects most of a large cluster in linear time. Only the sets
left outside that cluster are then compared with all chunks, so no link that could merge two
components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import iter_chunks
from wickline.llm.components import connected_components
from wickline.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Batches,
    Columns,
    broadcast_if_small,
    document_key,
    map_batches,
    save,
)
from wickline.llm.shingles import CHUNK_BYTES, frequency_levels, shingle_sets
from wickline.llm.skipping_join import SkippingJoin, SimilarityThreshold

CHUNK_SETS = 128

# When sizing chunks, every this many tokens in a set count as one additional set.
_TOKENS_PER_SET = 8192
_ROWS_PER_BATCH = 10_000
_COPIES_PER_RUN = 4096

_SUMMARY_SCHEMA = (
    f"node {DOCUMENT_KEY_TYPE}, key bigint, check bigint, "
    "size bigint, n_indexed int, n_probed int, n_posted int, n_needed int, prefix array<bigint>"
)
_TILE_RESULT_SCHEMA = (
    f"home bigint, node {DOCUMENT_KEY_TYPE}, root {DOCUMENT_KEY_TYPE}, n_links bigint"
)


class _TileMember(NamedTuple):
    """A set in the tile for chunks ``low`` and ``high``. ``node`` is its minimum document key."""

    home: int
    low: int
    high: int
    chunk: int
    key: int
    node: dict
    n_copies: int
    positions: list[int]
    tokens: bytes


@dataclass(frozen=True)
class _Shingler:
    """Batch functions that shingle text. A set's ID is a 128-bit digest: ``key`` and ``check``."""

    n_words: int
    threshold: SimilarityThreshold
    levels: Broadcast[np.ndarray]

    def _sets(self, batches: Batches) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            yield chunk["node"], shingle_sets(
                chunk["text"], self.n_words, self.levels.value
            )

    def summaries(self, batches: Batches) -> Iterator[Columns]:
        for nodes, sets in self._sets(batches):
            digests = b"".join(
                blake2b(tokens, digest_size=16).digest() for tokens in sets
            )
            key, check = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            yield nodes, key, check, *map(list, zip(*map(self._summary, sets)))

    def _summary(self, tokens: np.ndarray) -> tuple:
        """Return a set's size, prefix lengths, minimum overlap and extended prefix.

        The extended prefix of any similar set shares at least ``min_overlap`` tokens with it.
        """
        size, threshold = len(tokens), self.threshold
        n_probed = threshold.probe_prefix(size)
        min_overlap = 1 + threshold.extension(threshold.least_size(size))
        prefix = tokens[: n_probed + threshold.extension(size)].view(np.int64)
        return (
            size,
            threshold.index_prefix(size),
            n_probed,
            len(prefix),
            min_overlap,
            prefix,
        )

    def whole_sets(self, batches: Batches) -> Iterator[Columns]:
        for nodes, sets in self._sets(batches):
            yield nodes, [tokens.tobytes() for tokens in sets]


def _join_tile(
    members: list[_TileMember], threshold: SimilarityThreshold, count_links: bool
) -> Iterator[tuple]:
    """Yield each member's tile-local component root and the link count attributed to this tile."""
    sets = [np.frombuffer(member.tokens, np.int64) for member in members]
    positions = [
        [
            p
            for p in (member.positions if count_links else range(n_probed))
            if p < n_probed
        ]
        for member, n_probed in zip(
            members, map(threshold.probe_prefix, map(len, sets))
        )
    ]
    join = SkippingJoin(sets, positions, threshold)
    chunks, keys, copies = np.array([(m.chunk, m.key, m.n_copies) for m in members]).T
    # Prefer roots from the lower chunk so that tiles sharing that chunk choose the same roots.
    sort_order = np.lexsort([keys, chunks])
    labels = np.argsort(sort_order)
    n_links = np.zeros(len(members), np.int64)
    for current, matches in join.answers():
        merge_mask = np.zeros(len(members), bool)
        merge_mask[labels[matches]] = merge_mask[labels[current]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
        if count_links and len(matches):
            matches = join.found_only_here(current, matches)
            if members[0].low != members[0].high:
                matches = matches[chunks[matches] != chunks[current]]
            n_links[current] += copies[matches].sum()
            n_links[matches] += copies[current]
    for member, root, n in zip(members, sort_order[labels], n_links.tolist()):
        yield member.home, member.node, members[root].node, n


def _join_tiles(
    threshold: SimilarityThreshold, count_links: bool, batches: Batches
) -> Iterator[Columns]:
    members = (
        _TileMember(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    results = (
        result
        for _, tile in groupby(
            members, lambda member: (member.home, member.low, member.high)
        )
        for result in _join_tile(list(tile), threshold, count_links)
    )
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*rows)]


def _postings(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.posexplode("prefix").alias("position", "token"))


def _filter_candidate_sets(distinct_sets: DataFrame) -> DataFrame:
    """Keep sets that share enough prefix tokens with all other sets combined to possibly match.

    This prunes long texts with only one copied passage before any full set is shuffled.
    """
    unshared_counts = (
        _postings(distinct_sets)
        .groupBy("token")
        .agg(F.min("key").alias("key"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") == 1)
        .groupBy("key")
        .count()
    )
    n_shared = F.col("n_posted") - F.coalesce("count", F.lit(0))
    candidate_keys = (
        distinct_sets.groupBy("key")
        .agg(F.sum("n_posted").alias("n_posted"), F.min("n_needed").alias("n_needed"))
        .join(unshared_counts, "key", "left")
        .filter(n_shared >= F.col("n_needed"))
    )
    return save(distinct_sets.join(candidate_keys, "key", "left_semi"))


def _assign_buckets(sets: DataFrame, count_links: bool) -> DataFrame:
    """Assign each set to its buckets, with the positions of each bucket's tokens in the set.

    Similar sets share ``n_needed`` prefix tokens, so they still have a bucket in common if each
    skips buckets covering fewer than half that many. Only link counting requires both to be in the
    bucket of their first shared token.
    """
    postings = _postings(sets)
    token_buckets = postings.groupBy("token").agg(
        F.min("key").alias("home"), F.count("*").alias("n")
    )
    assignments = (
        postings.join(save(token_buckets.filter(F.col("n") > 1).drop("n")), "token")
        .groupBy("key", "size", "home")
        .agg(F.collect_set("position").alias("positions"))
        .join(sets.drop("prefix"), ["key", "size"])
    )
    if not count_links:
        n_tokens = F.size("positions")
        set_window = Window.partitionBy("key", "size", "check").orderBy(
            n_tokens, "home"
        )
        assignments = assignments.withColumn(
            "n_left_out", F.sum(n_tokens).over(set_window)
        )
        assignments = assignments.filter(2 * F.col("n_left_out") >= F.col("n_needed"))
    load = (1 + F.col("size") / _TOKENS_PER_SET).alias("load")
    return save(
        assignments.select("home", "key", "node", "n_copies", "positions", load)
    )


class _BucketJoiner:
    """Runs the similarity join passes over the sets assigned to each bucket."""

    def __init__(
        self,
        assignments: DataFrame,
        texts: DataFrame,
        shingler: _Shingler,
        chunk_sets: int,
    ):
        self.visits = assignments
        self.texts = texts
        self.shingling = shingler
        self.chunk_sets = chunk_sets
        n_chunks = self._n_chunks(F.col("load")).alias("n_chunks")
        bucket_sizes = assignments.groupBy("home").agg(
            n_chunks, F.count("*").alias("n_visits")
        )
        self.sizes = save(bucket_sizes.filter(F.col("n_visits") > 1))
        totals = self.sizes.agg(F.sum("n_visits"), F.max("n_chunks")).fillna(0)
        self.n_visits, self.most_chunks = totals.first()

    def _n_chunks(self, load: Column) -> Column:
        return F.ceil(F.sum(load) / self.chunk_sets)

    def _with_tokens(self, assignments: DataFrame) -> DataFrame:
        assigned_nodes = broadcast_if_small(assignments.select("node"), self.n_visits)
        assigned_texts = self.texts.join(assigned_nodes, "node", "left_semi")
        sets = map_batches(
            assigned_texts,
            self.shingling.whole_sets,
            f"node {DOCUMENT_KEY_TYPE}, tokens binary",
        )
        return assignments.join(sets.dropDuplicates(["node"]), "node")

    def _join(self, chunked: DataFrame, count_links: bool = False) -> DataFrame:
        """Compare each of a bucket's first ``n_open`` chunks with all ``n_chunks`` of its chunks."""
        is_open = F.col("chunk") < F.col("n_open")
        last_partner = F.when(is_open, F.col("n_chunks")).otherwise(F.col("n_open")) - 1
        # Replicate each set in batches so that no single task creates all copies for a huge bucket.
        batch_start = F.explode(
            F.sequence(F.lit(0), last_partner, F.lit(_COPIES_PER_RUN))
        )
        replica_batches = self._with_tokens(chunked).withColumn("run", batch_start)
        if self.most_chunks > _COPIES_PER_RUN:
            replica_batches = replica_batches.repartition("key", "run")
        partner = F.explode(
            F.sequence("run", F.least(F.col("run") + _COPIES_PER_RUN - 1, last_partner))
        )
        members = (
            replica_batches.withColumn("partner", partner)
            .withColumn("low", F.least("chunk", "partner"))
            .withColumn("high", F.greatest("chunk", "partner"))
            .select(*_TileMember._fields)
            .repartitionByRange("home", "low", "high")
            .sortWithinPartitions("home", "low", "high", F.length("tokens"), "key")
        )
        join_fn = partial(_join_tiles, self.shingling.threshold, count_links)
        return save(map_batches(members, join_fn, _TILE_RESULT_SCHEMA))

    def _chunked(self, n_open: Column) -> DataFrame:
        chunk_cols = {"chunk": F.pmod("key", "n_chunks"), "n_open": n_open}
        return self.visits.join(self.sizes, "home").withColumns(chunk_cols)

    def count_links(self) -> DataFrame:
        """Compare all chunk pairs, counting each link in exactly one tile."""
        return self._join(self._chunked(F.col("n_chunks")), count_links=True)

    def connect(self) -> DataFrame:
        """Compare chunk pairs, skipping those whose sets are all known to be in one component."""
        first_pass = self._join(self._chunked(F.lit(1)))
        if self.most_chunks <= 2:
            return first_pass
        large_buckets = self.sizes.filter(F.col("n_chunks") > 2).select("home")
        main_roots = save(
            first_pass.groupBy("home", "root")
            .count()
            .groupBy("home")
            .agg(F.max_by("root", "count").alias("root"))
            .join(large_buckets, "home")
        )
        main_members = (
            first_pass.join(main_roots, ["home", "root"])
            .select("home", "node", "root")
            .distinct()
        )
        assignments = save(
            self.visits.join(large_buckets, "home").join(
                main_members, ["home", "node"], "left"
            )
        )
        is_unresolved = F.col("root").isNull()
        load = F.col("load")
        n_open = self._n_chunks(F.when(is_unresolved, load).otherwise(0))
        n_closed = self._n_chunks(F.when(is_unresolved, 0).otherwise(load))
        chunk_counts = save(
            assignments.groupBy("home").agg(
                n_open.alias("n_open"), n_closed.alias("n_closed")
            )
        )
        chunk = F.when(is_unresolved, F.pmod("key", "n_open"))
        rechunked = (
            assignments.join(chunk_counts.filter(F.col("n_open") > 0), "home")
            .withColumn(
                "chunk", chunk.otherwise(F.col("n_open") + F.pmod("key", "n_closed"))
            )
            .withColumn("n_chunks", F.col("n_open") + F.col("n_closed"))
        )
        return first_pass.union(self._join(rechunked))


def _find_components(
    documents: DataFrame,
    n_words: int,
    similarity: float,
    chunk_sets: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's document key ``node``, set ``size``, component ``root`` and ``n_links``."""
    threshold = SimilarityThreshold.of(similarity)
    levels = documents.sparkSession.sparkContext.broadcast(
        frequency_levels(documents, n_words)
    )
    shingler = _Shingler(n_words, threshold, levels)
    texts = documents.select(document_key().alias("node"), "text")
    summaries = save(map_batches(texts, shingler.summaries, _SUMMARY_SCHEMA))
    summary_aggs = [F.any_value(name).alias(name) for name in summaries.columns[3:]]
    distinct_sets = save(
        summaries.filter(F.col("size") > 0)
        .groupBy("key", "check")
        .agg(F.min("node").alias("node"), F.count("*").alias("n_copies"), *summary_aggs)
    )

    joiner = _BucketJoiner(
        _assign_buckets(_filter_candidate_sets(distinct_sets), count_links),
        texts,
        shingler,
        chunk_sets,
    )
    tile_results = joiner.count_links() if count_links else joiner.connect()

    components = distinct_sets.join(
        connected_components(tile_results.select("node", "root")), "node", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "node"))
    n_links = F.lit(None).cast("bigint")
    if count_links:
        link_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("found"))
        components = components.join(link_counts, "node", "left")
        n_links = F.coalesce("found", F.lit(0)) + F.col("n_copies") - 1
    components = save(
        components.select("key", "check", "root", n_links.alias("n_links"))
    )
    return summaries.join(components, ["key", "check"], "left").select(
        "node", "size", F.coalesce("root", "node").alias("root"), "n_links"
    )


def jaccard_join(
    documents: DataFrame,
    n_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Link documents whose ``n_words``-word shingle sets have at least this Jaccard similarity.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID
    in its connected component) and, with ``count_links``, ``n_links`` (the number of other rows
    linked to it). Counting takes time proportional to the number of links between distinct sets;
    clustering alone does not. ``chunk_sets`` bounds per-task memory and never affects the result.

    A text shorter than ``n_words`` forms a single shingle. A null text, or one without words,
    matches nothing. Rows with a duplicate or null ``doc_id`` are joined like any other; a component
    with only null IDs has a null ``component_id``. Other columns are ignored. Empty input produces
    empty output.
    """
    components = _find_components(
        documents, n_words, similarity, chunk_sets, count_links
    )
    return components.select(
        "node.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("root.doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``jaccard_join`` component, unchanged.

    Rows with the same ID and text are deduplicated, even if the text is empty.
    """
    components = _find_components(
        documents, n_words, similarity, CHUNK_SETS, count_links=False
    )
    duplicate_nodes = (
        components.filter(F.col("node") != F.col("root")).select("node").distinct()
    )
    dedup_window = Window.partitionBy("node").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        documents.select(document_key().alias("node"), F.struct("*").alias("row"))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(duplicate_nodes, "node", "left_anti")
        .select("row.*")
    )
