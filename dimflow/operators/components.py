"""Connected components of a graph partitioned into blocks of any size, with no edges between blocks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.joins import lookup, materialize_if_large
from dimflow.scratch import materialize

EDGES_PER_MERGE = 250_000

_EDGE_COLUMNS = ["block", "node", "neighbour"]


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label every node of (block, node, neighbour) `edges` with the smallest node of its `component`.

    Sorting co-locates a block's edges, and each chunk of about `edges_per_merge` edges is merged locally,
    which resolves all small blocks in one pass. Local components that share a node across chunks become
    the nodes of a smaller graph, solved recursively. A node's edges are contiguous, so each step shortens
    long chains, but they may span tasks, so task size does not depend on the maximum degree.
    """
    edges = materialize(
        edges.select(_EDGE_COLUMNS).filter("node != neighbour").distinct()
    )
    n_partitions = math.ceil(2 * edges.count() / edges_per_merge)
    if not n_partitions:
        return edges.select("node", F.col("node").alias("component"))

    symmetric_edges = edges.union(edges.select("block", "neighbour", "node"))
    sorted_edges = (
        symmetric_edges.repartitionByRange(*_EDGE_COLUMNS)
        .coalesce(n_partitions)
        .sortWithinPartitions(*_EDGE_COLUMNS)
    )
    local_components = materialize(_merge_edge_chunks(sorted_edges, edges_per_merge))
    labels = local_components.groupBy("node").agg(F.min("part").alias("label"))
    contracted_edges = (
        local_components.join(labels, "node")
        .select("block", "part", "label")
        .toDF(*_EDGE_COLUMNS)
    )

    merged = materialize_if_large(
        connected_components(contracted_edges, edges_per_merge).withColumnRenamed(
            "node", "label"
        )
    )
    return lookup(labels, merged, ["label"]).select(
        "node", F.coalesce("component", "label").alias("component")
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _merge_edge_chunks(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = [batch]
            while (
                sum(map(len, buffer)) < edges_per_merge
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
            block, node, neighbour = (
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            )
            nodes, labels = local_connected_components(node, neighbour)
            blocks = np.empty(len(nodes), np.int64)
            blocks[np.searchsorted(nodes, node)] = blocks[
                np.searchsorted(nodes, neighbour)
            ] = block
            yield pa.record_batch({"block": blocks, "node": nodes, "part": labels})

    typed_edges = edges.select([F.col(name).cast("bigint") for name in _EDGE_COLUMNS])
    return typed_edges.mapInArrow(
        merge_partition, "block bigint, node bigint, part bigint"
    )
