"""Distributed connected components over 64-bit ids. No task has to hold a whole component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import columns_to_numpy
from reelwise.llm.frames import store
from reelwise.scratch import drop_materialized

_EDGES_SCHEMA = "node long, parent long"


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges' distinct node ids, sorted, and the minimum id in each node's component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return ids, ids[roots]


def connected_components(edges: DataFrame, batch_size: int = 2**20) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum id in its ``component``.

    The minimum node itself is omitted. In each iteration, tasks contract their local edges into
    star graphs, and pointer jumping attaches every node to its grandparent. Edges are partitioned
    only by child, which avoids skew when one node has many children.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edge_batch in _batch_edges_by_node(batches, batch_size):
            ids, roots = local_connected_components(
                *columns_to_numpy(edge_batch, "node", "parent")
            )
            yield pa.record_batch({"node": ids, "parent": roots}).filter(ids != roots)

    edges = edges.toDF("node", "parent")
    previous_tables = ()
    while True:
        by_node = edges.mapInArrow(contract, _EDGES_SCHEMA).repartition("node")
        stars = store(
            by_node.sortWithinPartitions("node").mapInArrow(contract, _EDGES_SCHEMA),
            "stars",
        )
        drop_materialized(*previous_tables)
        unconverged = store(_find_unconverged_nodes(stars), "unsettled")
        if unconverged.isEmpty():
            drop_materialized(unconverged)
            return stars.toDF("node", "component")
        previous_tables = stars, unconverged
        edges = stars.join(
            unconverged.toDF("parent", "grandparent"), "parent", "left"
        ).select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents, or a parent and children."""
    parent_nodes = edges.select(F.col("parent").alias("node"))
    return (
        edges.unionByName(parent_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("edges"))
        .filter("parent IS NOT NULL AND edges > 1")
        .drop("edges")
    )


def _batch_edges_by_node(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``batch_size`` edges without splitting a node's consecutive edges."""
    buffer, num_buffered = [], 0
    for batch in batches:
        if num_buffered >= batch_size:
            other_node_idx = np.flatnonzero(
                batch["node"].to_numpy() != buffer[-1]["node"][-1].as_py()
            )
            if len(other_node_idx):
                yield pa.Table.from_batches([*buffer, batch[: other_node_idx[0]]])
                buffer = []
                num_buffered = 0
                batch = batch[other_node_idx[0] :]
        buffer.append(batch)
        num_buffered += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
