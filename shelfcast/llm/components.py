"""Distributed connected components on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, greatest, least, when

from shelfcast.operators.joins import salted_join
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

# Number of edges a task buffers before merging them.
LINKS_PER_MERGE = 1 << 20

Links = tuple[np.ndarray, np.ndarray]


def add_component_min(nodes: DataFrame, adjacency: DataFrame, value: str) -> DataFrame:
    """Add a ``smallest`` column to ``nodes`` with the minimum non-null ``value`` in each ``node``'s component.

    ``adjacency`` has a ``node`` and a ``neighbours`` array. A node may span multiple rows, and edges are undirected.
    """
    labelled = nodes.join(connected_components(adjacency), "node", "left")
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    components = labelled.groupBy("root").agg(
        F.min(value).alias("smallest"), count("*").alias("members")
    )
    return salted_join(
        labelled, materialize(components, "components"), ["root"], "members"
    ).drop("root")


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Each task first reduces its edges to star graphs, so a dense component is never shuffled pairwise. The stars are
    then merged by connect and shortcut iterations (Liu and Tarjan 2019), about log n of them for a path of n nodes.
    """
    register_pickle_by_value()
    edges = _reduce_partitions_to_stars(adjacency).hint("rebalance", "parent")
    edges = materialize(
        _reduce_partitions_to_stars(
            edges.select("node", array("parent").alias("neighbours"))
        ),
        "edges",
    )
    changed_edges = edges
    while not changed_edges.isEmpty():
        edges = materialize(_connect_and_shortcut(edges), "edges")
        changed_edges = edges.filter("moved")
    return edges.select("node", col("parent").alias("root"))


def reduce_to_stars(edge_batches: Iterable[Links]) -> Iterator[Links]:
    """Yield edges that point to smaller nodes, preserving connectivity without increasing the edge count."""
    buffer, num_buffered = [], 0
    for endpoints in edge_batches:
        buffer.append(np.stack(endpoints))
        num_buffered += len(endpoints[0])
        if num_buffered >= LINKS_PER_MERGE:
            merged = _merge_links(np.hstack(buffer))
            buffer = [np.stack(merged)]
            num_buffered = len(merged[0])
            if num_buffered >= LINKS_PER_MERGE // 2:
                yield merged
                buffer, num_buffered = [], 0
    if num_buffered:
        yield _merge_links(np.hstack(buffer))


def _merge_links(edges: np.ndarray) -> Links:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _reduce_partitions_to_stars(adjacency: DataFrame) -> DataFrame:
    def to_edges(batch: pa.RecordBatch) -> Links:
        nodes, neighbours = batch.columns
        return (
            np.repeat(nodes.to_numpy(), neighbours.value_lengths().to_numpy()),
            neighbours.flatten().to_numpy(),
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, parents in reduce_to_stars(map(to_edges, batches)):
            yield pa.record_batch({"node": nodes, "parent": parents})

    return adjacency.select("node", "neighbours").mapInArrow(
        reduce_partition, "node long, parent long"
    )


def _connect_and_shortcut(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent and reattach its other edges to its smallest parent.

    Children are counted before the shuffle so that the join can be salted for heavily skewed parents.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    grandparents = min_parents.select(
        col("node").alias("parent"), col("least").alias("grandparent")
    )
    parents = (
        edges.groupBy("parent")
        .agg(count("*").alias("children"))
        .join(grandparents, "parent", "left")
    )
    joined = salted_join(
        edges.select("node", "parent").distinct().join(min_parents, "node"),
        parents,
        ["parent"],
        "children",
    )
    is_extra_edge = col("parent") != col("least")
    endpoints = when(is_extra_edge, col("least")).otherwise(col("node")), coalesce(
        "grandparent", "parent"
    )
    moved = is_extra_edge | col("grandparent").isNotNull()
    edges = joined.select(
        greatest(*endpoints).alias("node"),
        least(*endpoints).alias("parent"),
        moved.alias("moved"),
    )
    return edges.filter(col("node") != col("parent"))
