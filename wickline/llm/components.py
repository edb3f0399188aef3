"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each iteration, tasks contract bounded batches of edges with union-find, similar to a
map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import Batches, Columns, map_batches, save

CONTRACTION_BATCH_EDGES = 100_000


def _contract_partition(run_length: int, batches: Batches) -> Iterator[Columns]:
    """Link each node to the minimum node reachable within its batch of ``run_length`` edges."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while node in parents:
            grandparent = parents.get(parents[node], parents[node])
            parents[node], node = grandparent, grandparent
        return node

    edges = (edge.values() for batch in batches for edge in batch.to_pylist())
    while edge_batch := [
        [tuple(node.values()) for node in edge] for edge in islice(edges, run_length)
    ]:
        for edge in edge_batch:
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        yield list(parents), [find_root(node) for node in parents]
        parents.clear()


def _contract_edges(edges: DataFrame, n_edges: int, run_length: int) -> DataFrame:
    node_type = edges.schema[0].dataType.simpleString()
    coalesced = (
        edges.toDF("node", "root")
        .filter("node != root")
        .coalesce(1 + n_edges // run_length)
    )
    stars = map_batches(
        coalesced,
        partial(_contract_partition, run_length),
        f"node {node_type}, root {node_type}",
    )
    return save(stars.distinct())


def _rewire(adjacency: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum of each centre's neighbourhood, and ``edges`` redirected to it.

    The minima are materialized before the join so that Spark can split skewed partitions.
    """
    min_node = F.least("centre", F.min("neighbour")).alias("root")
    roots = save(adjacency.groupBy("centre").agg(min_node))
    return roots, edges.join(roots, "centre").select(
        F.col("neighbour").alias("node"), "root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root is also a leaf."""
    leaves = edges.select("node", F.lit(True).alias("is_leaf"))
    endpoints = leaves.union(edges.select("root", F.lit(False)))
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("n") > 1)).count() == 0


def connected_components(
    edges: DataFrame, run_length: int = CONTRACTION_BATCH_EDGES
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` has two columns of the same struct type. Self-loops and duplicate edges are ignored.
    """
    star_edges = _contract_edges(edges, edges.count(), run_length)
    while not _is_star_forest(star_edges):
        to_smaller = star_edges.toDF("centre", "neighbour")
        to_larger = star_edges.toDF("neighbour", "centre")
        _, star_edges = _rewire(to_smaller.unionByName(to_larger), to_larger)
        to_smaller = save(star_edges).toDF("centre", "neighbour")
        roots, star_edges = _rewire(to_smaller, to_smaller)
        star_edges = _contract_edges(
            star_edges.union(roots), to_smaller.count(), run_length
        )
    return star_edges
