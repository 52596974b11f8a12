"""Exact top-k maximum inner product search over sharded M-trees.

Each task pairs a group of queries with a slice of the candidates. It keeps only the queries, their top results and one
tree in memory, so a slice can be far larger than memory and each query is shuffled once per slice, not once per tree.
"""

import math
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.arrays import to_padded_matrix
from txrisk.llm.metric_tree import NO_ROW, NO_SCORE, MetricTree
from txrisk.llm.tasks import Batches, rebatch_by_group
from txrisk.session import get_shuffle_partitions

SHARD_ROWS = 8192
QUERY_BYTES = 64 << 20

IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"

_QUERY_BLOCK = 128
# Limits recomputation when an executor is lost.
_SHARDS_PER_TASK = 32


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each ``embedding`` with only finite values."""
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return (
        embeddings.select("vec_id", "embedding")
        .where(IS_FINITE)
        .selectExpr("vec_id", vector_expr)
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = to_padded_matrix(vectors, width, np.int64)
    if np.square(matrix, dtype=np.float64).sum(axis=1).max() >= 2.0**62:
        raise ValueError(
            "these vectors are so long that their inner products may not fit in 64 bits"
        )
    return matrix


def _search_partition(
    k: int, width: int, skip_own: bool, shard_rows: int, batches: Batches
) -> Batches:
    """Buffer the queries, which arrive first, then index and search the candidates one shard at a time.

    Candidates are sorted by id, so keeping the first result on a tie keeps the smaller id.
    """
    query_rows, candidate_batches = [], []
    for batch in batches:
        query_count = batch["is_query"].true_count
        query_rows.append(batch[:query_count])
        if query_count < len(batch):
            candidate_batches.append(batch[query_count:])
            break
    if not sum(map(len, query_rows)):
        return
    query_rows = pa.concat_batches(query_rows)
    query_ids = query_rows["vec_id"].to_numpy()
    queries = _to_matrix(query_rows["vector"], width)
    best_ids = np.zeros((len(query_rows), k), np.int64)
    best_scores = np.full((len(query_rows), k), NO_SCORE)
    for shard in rebatch_by_group(
        chain(candidate_batches, batches), "vec_id", shard_rows
    ):
        ids, first_indices = np.unique(shard["vec_id"].to_numpy(), return_index=True)
        tree = MetricTree(_to_matrix(shard["vector"].take(first_indices), width))
        self_rows = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        excluded_rows = np.where(
            skip_own & (ids[self_rows] == query_ids), self_rows, NO_ROW
        )
        for block in (
            slice(start, start + _QUERY_BLOCK)
            for start in range(0, len(query_rows), _QUERY_BLOCK)
        ):
            rows, scores = tree.search(
                queries[block], k, excluded_rows[block], to_beat=best_scores[block, -1]
            )
            merged_ids = np.hstack([best_ids[block], ids[rows]])
            scores = np.hstack([best_scores[block], scores])
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best_ids[block], best_scores[block] = np.take_along_axis(
                merged_ids, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
    has_result = best_scores != NO_SCORE
    query_ids = np.repeat(query_ids, has_result.sum(axis=1))
    yield pa.record_batch(
        {
            "query_id": query_ids,
            "vec_id": best_ids[has_result],
            "score": best_scores[has_result],
        }
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's exact top ``k`` candidates.

    Both inputs have ``vec_id`` and an integer ``vector``; see :func:`quantize_embeddings`. Both are hash-partitioned
    by id, so duplicate vectors do not cause skew. Each task holds about ``query_bytes`` of queries and results, plus
    a tree of ``shard_rows`` candidates. No vectors are broadcast or collected to the driver.

    - Ties go to the smaller id. With ``skip_own``, the candidate with the same id as the query is excluded.
    - A query with fewer than ``k`` candidates returns all of them. If either input is empty, the result is empty.
    - Rows with a null id, vector or vector element are dropped. Short and empty vectors are zero-padded.
    - A vector with an L2 norm of 2^31 or more raises an error, since its scores could overflow 64 bits.
    - Duplicate ids are resolved by keeping the lexicographically smallest vector. Other columns are ignored.
    """
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    columns = ("bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector")
    candidates = (
        candidates.selectExpr(*columns)
        .where(is_valid)
        .withColumn("is_query", F.lit(False))
    )
    queries = (
        queries.selectExpr(*columns)
        .where(is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    combined = candidates.union(queries.withColumn("is_query", F.lit(True)))
    stats = combined.selectExpr(
        "count_if(is_query)", "count_if(NOT is_query)", "coalesce(max(size(vector)), 0)"
    )
    query_count, candidate_count, width = stats.first()
    num_groups = max(math.ceil(query_count * 8 * (width + 2 * k) / query_bytes), 1)
    num_shards = max(math.ceil(candidate_count / shard_rows), 1)
    num_slices = min(
        num_shards,
        math.ceil(
            max(
                num_shards / _SHARDS_PER_TASK,
                get_shuffle_partitions(combined.sparkSession) / num_groups,
            )
        ),
    )
    query_tasks = f"transform(sequence(0, {num_slices - 1}), n -> pmod(hash(vec_id), {num_groups}) * {num_slices} + n)"
    candidate_tasks = f"transform(sequence(0, {num_groups - 1}), n -> n * {num_slices} + pmod(hash(vec_id), {num_slices}))"
    local_top_k = (
        combined.selectExpr(
            "*", f"explode(IF(is_query, {query_tasks}, {candidate_tasks})) AS task"
        )
        .repartitionById(num_groups * num_slices, "task")
        .sortWithinPartitions(F.desc("is_query"), "vec_id", "vector")
        .mapInArrow(
            partial(_search_partition, k, width, skip_own, shard_rows),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
