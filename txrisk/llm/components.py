"""Compute the connected components of an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.tasks import Batches
from txrisk.sources.scratch import Scratch

EDGE_SCHEMA = "node long, other long"

_MAX_EDGES_IN_MEMORY = 1 << 20


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply edges in place to the union-find array ``roots``, which maps each index to the smallest connected one."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _build_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [
            batch[column].to_numpy()
            for column in ("node", "other")
            for batch in edge_batches
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    merge_roots(roots, *node_indices.reshape(2, -1))
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _contract_edges(batches: Batches) -> Batches:
    """Replace each in-memory chunk of edges with edges to the smallest node of each local component."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(buffer)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node), omitting the component roots.

    ``edges`` has ``node`` and ``other``. Each iteration makes every node's smallest neighbour its parent and moves
    all edges up to the parents, roughly halving every path. No task has to hold all the edges of a node.
    """
    oriented_columns = ("greatest(node, other) AS node", "least(node, other) AS other")
    while True:
        edges = edges.where("node != other").selectExpr(*oriented_columns).distinct()
        edges = scratch.table(edges.mapInArrow(_contract_edges, EDGE_SCHEMA), "links")
        endpoints = edges.selectExpr(
            "inline(array((node, other), (other AS node, bigint(NULL) AS other)))"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("other").alias("parent"),
            F.expr("min(other) < max(other) OR count(other) < count(*)").alias(
                "unsettled"
            ),
        )
        parents = scratch.table(nodes.where("parent IS NOT NULL"), "parents")
        if parents.where("unsettled").isEmpty():
            return parents.selectExpr("node", "parent AS component")
        edges = (
            edges.join(parents.select("node", "parent"), "node")
            .join(
                parents.selectExpr("node AS other", "parent AS above"), "other", "left"
            )
            .selectExpr(
                "IF(other = parent, node, parent) AS node",
                "coalesce(above, other) AS other",
            )
        )
