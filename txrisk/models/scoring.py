"""Score a DataFrame of ``features`` vectors using broadcast trees and Arrow batches, without a shuffle."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions.sql import double, string_array_literal
from txrisk.models.forest import Forest
from txrisk.models.trees import (
    Node,
    Tree,
    add_shapley_values,
    to_feature_matrix,
    predict_leaf_values,
    to_list_array,
)

MAX_REASONS = 3


def probability(margin: str) -> str:
    return f"1 / (1 + exp(-{margin}))"


def _map_batches(
    vectors: DataFrame,
    forests: Sequence[Forest],
    keep_cols: Sequence[str],
    added_ddl: str,
    compute: Callable[[list[Tree], np.ndarray], Iterator[dict]],
) -> DataFrame:
    """Return ``keep_cols`` plus the columns in ``added_ddl``, which ``compute`` yields for each batch."""
    broadcast_trees = vectors.sparkSession.sparkContext.broadcast(
        [tree for forest in forests for tree in forest.trees]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = [list(map(Node._make, tree)) for tree in broadcast_trees.value]
        for batch in batches:
            if batch.num_rows:
                for columns in compute(trees, to_feature_matrix(batch["features"])):
                    yield pa.record_batch(
                        {name: batch[name] for name in keep_cols} | columns
                    )

    schema = StructType(
        [*(vectors.schema[name] for name in keep_cols), *StructType.fromDDL(added_ddl)]
    )
    return vectors.selectExpr(*dict.fromkeys([*keep_cols, "features"])).mapInArrow(
        process_partition, schema
    )


def with_margin(
    vectors: DataFrame, forest: Forest, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``margin``, the sum of a row's leaf values across all trees."""

    def compute(trees, matrix):
        yield {"margin": sum(predict_leaf_values(tree, matrix) for tree in trees)}

    return _map_batches(vectors, [forest], keep_cols, "margin double", compute)


def with_raw_scores(
    vectors: DataFrame, forests: Mapping[str, Forest], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and one uncalibrated probability per named forest, computed in a single pass."""
    tree_counts = {name: forest.n_trees for name, forest in forests.items()}

    def compute(trees, matrix):
        tree_iter = iter(trees)
        yield {
            name: sum(
                predict_leaf_values(tree, matrix) for tree in islice(tree_iter, n)
            )
            for name, n in tree_counts.items()
        }

    added_ddl = ", ".join(f"{name} double" for name in forests)
    margins = _map_batches(
        vectors, list(forests.values()), keep_cols, added_ddl, compute
    )
    return margins.selectExpr(
        *keep_cols, *(f"{probability(name)} AS {name}" for name in forests)
    )


def with_contributions(
    vectors: DataFrame, forest: Forest, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``bias``, ``margin`` and per-feature ``contributions``, which sum to margin minus bias."""

    def compute(trees, matrix):
        contribs = np.zeros(matrix.shape)
        margin = sum(predict_leaf_values(tree, matrix, contribs) for tree in trees)
        yield {"margin": margin, "contributions": to_list_array(contribs.T)}

    explained = _map_batches(
        vectors,
        [forest],
        keep_cols,
        "margin double, contributions array<double>",
        compute,
    )
    return explained.selectExpr(
        *keep_cols, f"{double(forest.bias)} AS bias", "margin", "contributions"
    )


def with_reasons(
    vectors: DataFrame,
    forest: Forest,
    keep_cols: Sequence[str],
    top_k: int = MAX_REASONS,
    since: float | None = None,
) -> DataFrame:
    """Return ``keep_cols``, ``margin``, ``latency_ms`` and ``reasons``, the top positive feature contributions.

    Each reason has ``feature``, ``feature_value`` and ``contribution``; ties go to the lower feature index.
    Latency is measured from ``since`` (epoch seconds) until the row's result is ready. If ``since`` is omitted, it
    covers inference only: the time spent scoring and explaining the batch, divided by its row count.
    """

    def compute(trees, matrix):
        start_time = time.perf_counter()
        contribs = np.zeros(matrix.shape)
        margin = sum(predict_leaf_values(tree, matrix, contribs) for tree in trees)
        contribs, rows = np.ascontiguousarray(contribs.T), np.arange(len(margin))
        top_features = np.empty((len(rows), top_k), np.int32)
        top_contribs = np.empty((len(rows), top_k))
        for rank in range(top_k):
            top_features[:, rank] = contribs.argmax(axis=1)
            top_contribs[:, rank] = contribs[rows, top_features[:, rank]]
            contribs[rows, top_features[:, rank]] = 0
        latency_s = (
            (time.perf_counter() - start_time) / len(rows)
            if since is None
            else max(time.time() - since, 0.0)
        )
        yield {
            "margin": margin,
            "_places": to_list_array(top_features),
            "_values": to_list_array(matrix[top_features, rows[:, None]]),
            "_sizes": to_list_array(top_contribs),
            "latency_ms": np.full(len(rows), 1000 * latency_s),
        }

    added_ddl = "margin double, _places array<int>, _values array<float>, _sizes array<double>, latency_ms double"
    reason = f"""struct({string_array_literal(forest.feature_names)}[_places[_rank]] AS feature,
        _values[_rank] AS feature_value, bround(_size, 4) AS contribution)"""
    reasons = f"transform(filter(_sizes, _size -> _size > 0), (_size, _rank) -> {reason}) AS reasons"
    return _map_batches(vectors, [forest], keep_cols, added_ddl, compute).selectExpr(
        *keep_cols, "margin", "latency_ms", reasons
    )


def mean_absolute_shapley(vectors: DataFrame, forest: Forest) -> DataFrame:
    """Return each feature's mean absolute Shapley value (``mean_abs_value``) over all rows."""
    return mean_shapley_values(vectors, forest).drop("mean_value")


def mean_shapley_values(vectors: DataFrame, forest: Forest) -> DataFrame:
    """Return each feature's ``mean_value`` and ``mean_abs_value``, pre-aggregating each batch to two sums per feature."""

    def compute(trees, matrix):
        shap_values = np.zeros(matrix.shape)
        for tree in trees:
            add_shapley_values(tree, matrix, shap_values)
        feature_indices = np.arange(len(matrix), dtype=np.int32)
        totals = {
            "total": shap_values.sum(axis=1),
            "abs_total": np.abs(shap_values).sum(axis=1),
        }
        yield {
            "place": feature_indices,
            **totals,
            "n": np.full(len(matrix), matrix.shape[1]),
        }

    return (
        _map_batches(
            vectors,
            [forest],
            (),
            "place int, total double, abs_total double, n bigint",
            compute,
        )
        .groupBy(
            F.expr(f"{string_array_literal(forest.feature_names)}[place]").alias(
                "feature"
            )
        )
        .agg(
            F.expr("sum(total) / sum(n) AS mean_value"),
            F.expr("sum(abs_total) / sum(n) AS mean_abs_value"),
        )
    )
