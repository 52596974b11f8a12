import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import add_conflicting_columns
from tests.support import settings
from txrisk.llm.metric_tree import NO_ROW, MetricTree
from txrisk.llm.search import quantize_embeddings, top_k_by_inner_product
from txrisk.session import create_df_from_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    centroids = rng.normal(0, 300, (40, 12))
    return (
        centroids[rng.integers(40, size=count)] + rng.normal(0, 15, (count, 12))
    ).astype(np.int64)


@pytest.mark.parametrize("page_size", [2, 16])
@pytest.mark.parametrize("spread", [0, 1, 1000])
def test_tree_search_is_exact_with_duplicates_and_ties(page_size, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (500, 5))
    rows, scores = MetricTree(vectors, page_size).search(vectors[:30], 7, np.arange(30))
    for query, products in enumerate(vectors[:30] @ vectors.T):
        expected = sorted(
            (-score, row) for row, score in enumerate(products) if row != query
        )[:7]
        assert list(zip(-scores[query], rows[query])) == expected


def test_radius_and_parent_distance_pruning_skips_most_computations():
    vectors = make_clustered_vectors(np.random.default_rng(0), 8000)
    tree = MetricTree(vectors)
    _, scores = tree.search(vectors[:50], 10, np.full(50, NO_ROW))
    assert (scores == -np.sort(-vectors[:50] @ vectors.T)[:, :10]).all()
    assert tree.computed < 0.2 * 50 * len(vectors)


def test_sharded_search_matches_brute_force_and_skips_invalid_rows(spark):
    valid_rows = list(
        enumerate(
            (make_clustered_vectors(np.random.default_rng(1), 300) / 1024).tolist()
        )
    )
    valid_rows += [(300, valid_rows[0][1]), (301, [0.0] * 12), (302, []), (303, [9.0])]
    edge_case_rows = [
        valid_rows[5],
        (None, [9.0] * 12),
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf]),
    ]
    vectors_df = add_conflicting_columns(
        quantize_embeddings(
            add_conflicting_columns(
                create_df_from_tuples(
                    spark, valid_rows + edge_case_rows, EMBEDDINGS_SCHEMA
                )
            ),
            1024,
        )
    )
    result_df = top_k_by_inner_product(
        vectors_df.where("vec_id % 5 = 0 OR vec_id > 300"),
        vectors_df,
        k=4,
        shard_rows=70,
    )

    quantized = {n: [math.floor(1024 * x) for x in vector] for n, vector in valid_rows}
    expected = []
    for query in (n for n in quantized if n % 5 == 0 or n > 300):
        scores = sorted(
            (-sum(a * b for a, b in zip(quantized[query], quantized[n])), n)
            for n in quantized
            if n != query
        )
        expected += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(scores[:4], 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_initial_score_threshold_improves_pruning():
    vectors = make_clustered_vectors(np.random.default_rng(0), 8000)
    cold_tree = MetricTree(vectors)
    warm_tree = MetricTree(vectors)
    no_exclusions = np.full(50, NO_ROW)
    rows, scores = cold_tree.search(vectors[:50], 10, no_exclusions)
    rows_above_threshold, _ = warm_tree.search(
        vectors[:50], 10, no_exclusions, to_beat=scores[:, 2]
    )
    assert (
        rows_above_threshold == np.where(scores > scores[:, 2:3], rows, NO_ROW)
    ).all() and warm_tree.computed < cold_tree.computed


@pytest.mark.parametrize("spread", [1, 1 << 29])
def test_scores_and_ties_are_exact_across_query_batches_and_trees(spark, spread):
    matrix = np.random.default_rng(2).integers(-spread, spread + 1, (400, 3))
    ids = range(-200, 200)
    vectors_df = create_df_from_tuples(
        spark, zip(ids, matrix.tolist()), "vec_id long, vector array<long>"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = top_k_by_inner_product(
            vectors_df.where("vec_id % 10 = 0"),
            vectors_df,
            shard_rows=6,
            query_bytes=2500,
        )
        actual = sorted(actual.collect())
    expected = []
    for query, products in zip(ids[::10], (matrix[::10] @ matrix.T).tolist()):
        top_k = sorted((-score, n) for n, score in zip(ids, products) if n != query)[
            :10
        ]
        expected += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    assert actual == expected


def test_few_or_no_candidates(spark):
    vectors_df = quantize_embeddings(
        create_df_from_tuples(
            spark, [(0, [0.5, -0.0001]), (1, [1.0, 1.0])], EMBEDDINGS_SCHEMA
        ),
        1024,
    )
    assert top_k_by_inner_product(
        vectors_df.where("vec_id = 0"), vectors_df
    ).collect() == [(0, 1, 1, 511 * 1024)]
    assert top_k_by_inner_product(vectors_df, vectors_df.limit(0)).collect() == []
    assert (
        top_k_by_inner_product(vectors_df.limit(0), vectors_df.limit(0)).collect() == []
    )


def test_raises_when_scores_could_overflow(spark):
    vectors_df = quantize_embeddings(
        create_df_from_tuples(spark, [(0, [1e9]), (1, [1.0])], EMBEDDINGS_SCHEMA), 1024
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_k_by_inner_product(vectors_df, vectors_df).collect()
