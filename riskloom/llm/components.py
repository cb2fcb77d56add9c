"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from riskloom.llm.parcels import coalesce_tables
from riskloom.runtime import checkpoint

EDGE_SCHEMA = "node long, parent long"

_CONTRACTION_BATCH_BYTES = 16 << 20


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract the edges to a star forest in `EDGE_SCHEMA`, linking each node to the minimum node of its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[parent[is_child]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node of its component as `parent`, omitting the minimum nodes themselves.

    `edges` must match `EDGE_SCHEMA`, with `node > parent`. Each step is checkpointed, and no node's edges need to fit
    in one task: minimum neighbours are found by partial aggregation, and Spark splits high-degree nodes in the join.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("parent", "node"))
        min_neighbours = (
            symmetric_edges.groupBy("node")
            .agg(least("node", F.min("parent")))
            .toDF("parent", "smallest")
        )
        large_star = edges.join(checkpoint(min_neighbours), "parent").select(
            "node", col("smallest").alias("parent")
        )
        edges = checkpoint(_small_star(large_star))
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its parents to their minimum, and contract the other edges in the same partition.

    Contracting any subset of edges preserves the components, so Spark can safely split a high-degree node's edges.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_tables(map(pa.table, batches), _CONTRACTION_BATCH_BYTES):
            yield contract_to_stars(
                table["node"].to_numpy(), table["parent"].to_numpy()
            )

    return (
        edges.hint("rebalance", "node")
        .sortWithinPartitions("node", "parent")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("node", "1 AS parents", "0 AS children").union(
        edges.selectExpr("parent", "0", "1")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.max("children").alias("children")
    )
    return degrees.where("parents + children > 1").count() == 0
