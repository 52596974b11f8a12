"""Grow batches of regression trees on tiles and convert them to a node table.

Each pass over the tiles processes the open nodes of many trees. A large node is split once per pass, using histograms
pre-aggregated in each partition. If a node's rows fit in a task's memory budget, they are shuffled to a single task
instead, which grows the entire subtree.
"""

import math
import pickle
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, fields
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.models.forest import NODE_COLUMNS, Forest
from txrisk.models.splits import (
    Bud,
    Split,
    find_best_split,
    histogram,
    grow_subtree,
    histogram_totals,
)
from txrisk.models.tiles import MIN_HESSIAN, read_tiles
from txrisk.session import get_broadcast_threshold

_LEAF_DEFAULTS = {
    "is_leaf": True,
    "feature": "",
    "threshold": 0.0,
    "left_node": -1,
    "right_node": -1,
    "gain": 0.0,
}
_GRADIENT_BYTES = 16
# Each pass shuffles about this many task memory budgets per core, which bounds its disk usage.
_BUDGETS_PER_CORE = 2


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. Trees grow level-wise, then their weakest splits are pruned to satisfy ``max_leaves``.

    ``learning_rate`` is the fraction of a Newton step that each tree takes, regardless of class weights. Each tree
    independently samples ``row_share`` of the rows and ``feature_share`` of the features.
    """

    learning_rate: float = 0.05
    max_leaves: int = 63
    min_leaf_rows: int = 100
    feature_share: float = 0.5
    row_share: float = 0.8
    min_gain: float = 0.0
    l2_penalty: float = 1.0

    @classmethod
    def among(cls, metadata: dict) -> "TreeSettings":
        """Build the settings from model metadata, ignoring unrelated keys."""
        return cls(
            **{
                item.name: metadata[item.name]
                for item in fields(cls)
                if item.name in metadata
            }
        )

    def root(self, fit_no: int, fraud_weight: float, seed: int, n_features: int) -> Bud:
        """Create the root node of a tree that samples its rows and features with a 64-bit ``seed``."""
        if not (
            0 < self.row_share <= 1
            and 0 < self.feature_share <= 1
            and self.min_leaf_rows >= 1
        ):
            raise ValueError(
                f"shares must lie in (0, 1], and a leaf needs a row: {self}"
            )
        limits = (
            math.ceil(self.feature_share * n_features),
            self.min_leaf_rows,
            math.ceil(math.log2(self.max_leaves)),
        )
        return Bud(fit_no, fraud_weight, seed, self.row_share, *limits)


@dataclass
class GrownTree:
    """The root's totals (negative gradient, hessian, row count) and the splits keyed by node number."""

    whole: Sequence[float] = (0, 0, 0)
    splits: dict[int, Split] = field(default_factory=dict)


def grow_trees(
    tiles: DataFrame, n_rows: int, edges: np.ndarray, roots: Sequence[Bud]
) -> list[GrownTree]:
    """Grow one tree per root, fitted to the Newton responses of the ``n_rows`` payments in ``tiles``."""
    budget = get_broadcast_threshold(tiles.sparkSession)
    cores = tiles.sparkSession.sparkContext.defaultParallelism
    trees = [GrownTree() for _ in roots]
    bin_layout = (np.isfinite(edges).sum(axis=1) + 1, edges.shape[1])
    queue = deque(
        (tree, root, n_rows * root.row_share) for tree, root in zip(trees, roots)
    )
    while queue:
        scheduled = []
        remaining_bytes = _BUDGETS_PER_CORE * cores * budget
        while queue and (remaining_bytes > 0 or len(scheduled) % cores):
            tree, node, row_count = queue.popleft()
            node_bytes = row_count * (node.packing(*bin_layout).width + _GRADIENT_BYTES)
            scheduled.append((tree, node, node_bytes > budget))
            remaining_bytes -= min(node_bytes, budget)
        node_trees, nodes, is_large = zip(*scheduled)
        partials = _build_node_partials(
            tiles, bin_layout, nodes, is_large
        ).repartitionById(min(len(nodes), cores), "place")
        for node_idx, (totals, splits) in _split_nodes(
            partials, bin_layout, nodes, is_large
        ):
            tree, node = node_trees[node_idx], nodes[node_idx]
            tree.splits |= {node_no: Split(*split) for node_no, split in splits}
            if not node.path:
                tree.whole = totals
            if is_large[node_idx] and splits:
                queue.extend(
                    (tree, *child) for child in node.children(tree.splits[node.node])
                )
    return trees


def _build_node_partials(
    tiles: DataFrame, bin_layout: tuple, nodes: Sequence[Bud], is_large: Sequence[bool]
) -> DataFrame:
    """Emit partial histograms for large nodes and packed rows for the rest, keyed by node index (``place``).

    ``bin_layout`` holds the number of bins that each feature uses and the maximum number of bins per feature.
    """
    (_, max_bins), budget = bin_layout, get_broadcast_threshold(tiles.sparkSession)

    def serialize_partial(node_idx: int, tile_no: int, content) -> pa.RecordBatch:
        columns = {"place": pa.array([node_idx], pa.int32()), "tile_no": [tile_no]}
        return pa.record_batch(
            columns | {"content": [pickle.dumps(content, pickle.HIGHEST_PROTOCOL)]}
        )

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packings = [node.packing(*bin_layout) for node in nodes]
        hists = {}
        for tile in read_tiles(batches):
            get_grad_hess = cache(tile.pulls)
            for idx, node in enumerate(nodes):
                row_indices = node.members(tile)
                codes = packings[idx].codes(tile, row_indices)
                grad_hess = get_grad_hess(node.fit_no, node.fraud_weight)[row_indices]
                if is_large[idx]:
                    hists[idx] = hists.get(idx, 0) + histogram(
                        codes, grad_hess, np.arange(len(row_indices)), max_bins
                    )
                else:
                    yield serialize_partial(idx, tile.number, (codes, grad_hess))
            if sum(hist.nbytes for hist in hists.values()) > budget:
                yield from (
                    serialize_partial(idx, tile.number, hists.pop(idx))
                    for idx in list(hists)
                )
        yield from (
            serialize_partial(idx, tile.number, hist) for idx, hist in hists.items()
        )

    return tiles.mapInArrow(emit_partials, "place int, tile_no bigint, content binary")


def _split_nodes(
    partials: DataFrame,
    bin_layout: tuple,
    nodes: Sequence[Bud],
    is_large: Sequence[bool],
) -> list[tuple]:
    """Return each node's totals and splits by node index. Partials are merged in a deterministic order."""

    def split_node(node: Bud, is_large_node: bool, contents: Iterator) -> tuple:
        packing = node.packing(*bin_layout)
        if is_large_node:
            hist = sum(contents)
            splits = [(node.node, find_best_split(hist, packing, node.min_leaf_rows))]
        else:
            codes, grad_hess = (np.concatenate(chunks) for chunks in zip(*contents))
            hist = histogram(codes, grad_hess, np.arange(len(grad_hess)), packing.size)
            splits = grow_subtree(node, codes, grad_hess, packing, hist)
        return histogram_totals(hist), [
            (node_no, tuple(split)) for node_no, split in splits if split
        ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_partials = (
            pair
            for batch in batches
            for pair in zip(batch["place"].to_pylist(), batch["content"])
        )
        for idx, pairs in groupby(keyed_partials, itemgetter(0)):
            result = split_node(
                nodes[idx],
                is_large[idx],
                (pickle.loads(content.as_buffer()) for _, content in pairs),
            )
            yield pa.record_batch({"place": [idx], "found": [pickle.dumps(result)]})

    results_rdd = (
        partials.sortWithinPartitions("place", "tile_no")
        .mapInArrow(process_partition, "place bigint, found binary")
        .rdd
    )
    results = sorted(results_rdd.collect())
    results_rdd.cleanShuffleDependencies()
    return [(idx, pickle.loads(result)) for idx, result in results]


def to_forest(
    trees: Sequence[GrownTree],
    settings: TreeSettings,
    feature_names: Sequence[str],
    edges: np.ndarray,
    first_tree_no: int,
) -> Forest:
    """Regularise and prune the trees, numbering them from ``first_tree_no``. Node values are full Newton steps."""
    node_rows = [
        node | {"tree_no": tree_no}
        for tree_no, tree in enumerate(trees, first_tree_no)
        for node in _prune_tree(
            _flatten_preorder(tree, settings, feature_names, edges), settings
        )
    ]
    return Forest(
        pa.Table.from_pylist(node_rows).select(NODE_COLUMNS), tuple(feature_names)
    )


def _flatten_preorder(
    tree: GrownTree,
    settings: TreeSettings,
    feature_names: Sequence[str],
    edges: np.ndarray,
) -> list[dict]:
    nodes = []

    def visit(heap_idx: int, neg_grad: float, hess: float, n_rows: float) -> int:
        node = {
            "node_no": len(nodes),
            "missing_type": "nan",
            "default_left": True,
            "cover": int(n_rows),
        } | _LEAF_DEFAULTS
        node["node_value"] = neg_grad / (max(hess, MIN_HESSIAN) + settings.l2_penalty)
        nodes.append(node)
        if split := tree.splits.get(heap_idx):
            threshold = float(edges[split.feature, split.last_bin])
            node |= {
                "is_leaf": False,
                "feature": feature_names[split.feature],
                "threshold": threshold,
                "gain": split.gain,
            }
            node |= {
                "left_node": visit(2 * heap_idx, *split.left),
                "right_node": visit(2 * heap_idx + 1, *split.right),
            }
        return node["node_no"]

    visit(1, *tree.whole)
    return nodes


def _prune_tree(tree: list[dict], settings: TreeSettings) -> list[dict]:
    """Keep the highest-gain splits of a tree given in preorder, capping each gain at its ancestors' minimum."""
    gain_caps, capped_gains = {0: math.inf}, {}
    for node_no, node in enumerate(tree):
        if not node["is_leaf"]:
            capped_gains[node_no] = min(gain_caps[node_no], node["gain"])
            gain_caps |= dict.fromkeys(
                (node["left_node"], node["right_node"]), capped_gains[node_no]
            )
    top_splits = sorted(capped_gains, key=capped_gains.get, reverse=True)[
        : settings.max_leaves - 1
    ]
    splits = {
        node_no for node_no in top_splits if capped_gains[node_no] > settings.min_gain
    }
    reachable = {
        0,
        *(
            tree[node_no][side]
            for node_no in splits
            for side in ("left_node", "right_node")
        ),
    }
    return [
        tree[node_no] if node_no in splits else tree[node_no] | _LEAF_DEFAULTS
        for node_no in sorted(reachable)
    ]
