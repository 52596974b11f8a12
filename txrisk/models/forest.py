"""A gradient-boosted tree ensemble stored as a table of nodes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txrisk.models.trees import Node

NODE_COLUMNS = (
    *(
        "tree_no",
        "node_no",
        "is_leaf",
        "feature",
        "threshold",
        "missing_type",
        "default_left",
    ),
    *("left_node", "right_node", "node_value", "gain", "cover"),
)

# Enough for 3,000 trees of 256 leaves. Ensemble size depends on the hyperparameters, not on the training row count.
MAX_NODES = 2_000_000


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, with values in log-odds, and the feature order of the input vectors."""

    nodes: pa.Table
    feature_names: tuple[str, ...]

    @classmethod
    def collect(cls, nodes_df: DataFrame, feature_names: Sequence[str]) -> "Forest":
        table = nodes_df.selectExpr(*NODE_COLUMNS).limit(MAX_NODES + 1).toArrow()
        if not 0 < table.num_rows <= MAX_NODES:
            raise ValueError(f"a model needs between 1 and {MAX_NODES} nodes")
        unknown = set(
            table.filter(~pc.field("is_leaf"))["feature"].unique().to_pylist()
        ) - set(feature_names)
        if unknown:
            raise ValueError(
                f"the trees test features that the model does not list: {sorted(unknown)}"
            )
        return cls(
            table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")]),
            tuple(feature_names),
        )

    @property
    def n_trees(self) -> int:
        return pc.count_distinct(self.nodes["tree_no"]).as_py()

    @property
    def bias(self) -> float:
        """The margin before any split is applied: the sum of the root node values."""
        return pc.sum(self.nodes.filter(pc.field("node_no") == 0)["node_value"]).as_py()

    @property
    def base_value(self) -> float:
        """The cover-weighted expected margin, which is the baseline for Shapley values."""
        nodes = self.nodes.to_pandas()
        leaves = nodes[nodes.is_leaf]
        return float(
            (
                leaves.node_value
                * leaves.cover
                / leaves.groupby("tree_no").cover.transform("sum")
            ).sum()
        )

    def truncate(self, rounds: int) -> "Forest":
        return Forest(
            self.nodes.filter(pc.field("tree_no") < rounds), self.feature_names
        )

    def after(self, rounds: int) -> "Forest":
        return Forest(
            self.nodes.filter(pc.field("tree_no") >= rounds), self.feature_names
        )

    @classmethod
    def joined(cls, parts: Sequence["Forest"]) -> "Forest":
        """Concatenate consecutive parts of an ensemble into one forest."""
        return cls(
            pa.concat_tables(part.nodes for part in parts).combine_chunks(),
            parts[0].feature_names,
        )

    def with_values(self, values: np.ndarray) -> "Forest":
        col_idx = self.nodes.schema.get_field_index("node_value")
        return Forest(
            self.nodes.set_column(col_idx, "node_value", pa.array(values)),
            self.feature_names,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.parquet(path)

    @cached_property
    def trees(self) -> list[list[tuple]]:
        """The trees in boosting order, each a list of plain tuples with the fields of :class:`Node`."""
        feature_indices = {name: idx for idx, name in enumerate(self.feature_names)}
        rows_by_tree = groupby(self.nodes.to_pylist(), itemgetter("tree_no"))
        return [_build_tree(rows, feature_indices) for _, rows in rows_by_tree]


def _build_tree(rows, feature_indices: dict[str, int]) -> list[tuple]:
    rows_by_node_no = {row["node_no"]: row for row in rows}
    tree, stack = [], [(0, -1, False)]
    while stack:
        node_no, parent, is_left = stack.pop()
        row = rows_by_node_no.pop(node_no)
        if not row["is_leaf"]:
            stack += [
                (row["right_node"], len(tree), False),
                (row["left_node"], len(tree), True),
            ]
        node = Node(
            parent=parent,
            is_left=is_left,
            is_leaf=row["is_leaf"],
            value=row["node_value"],
            cover=row["cover"],
            feature=feature_indices.get(row["feature"], -1),
            threshold=_floor_to_float32(row["threshold"]),
            missing_left=(
                row["threshold"] >= 0
                if row["missing_type"] == "none"
                else row["default_left"]
            ),
            zero_is_missing=row["missing_type"] == "zero",
        )
        tree.append(tuple(node))
    return tree


def _floor_to_float32(threshold: float) -> float:
    """Round a threshold down to float32, so it splits float32 values exactly as the float64 threshold does."""
    with np.errstate(over="ignore"):
        nearest = np.float32(threshold)
    return float(
        nearest
        if float(nearest) <= threshold
        else np.nextafter(nearest, np.float32("-inf"))
    )
