import math
from collections import Counter

import numpy as np

from tests.llm.corpus import add_conflicting_columns
from txrisk.llm import similar_vectors
from txrisk.llm.cross_polytope import hadamard_transform, tune_lsh
from txrisk.llm.similar_vectors import near_duplicate_vectors
from txrisk.llm.tiles import deal_tiles
from txrisk.session import create_df_from_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def assert_matches_brute_force(
    spark, vectors: np.ndarray, labels: np.ndarray, block_rows: int
) -> int:
    """Check the result against all-pairs cosine similarity and return the number of linked ordered pairs, including self-pairs."""
    ids = np.arange(len(vectors))
    embeddings_df = create_df_from_tuples(
        spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    result_pdf = (
        near_duplicate_vectors(
            add_conflicting_columns(embeddings_df), block_rows=block_rows
        )
        .toPandas()
        .sort_values("vec_id")
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    components = ids
    for _ in range(30):
        components = np.where(adjacency, components, len(ids)).min(axis=1)
    assert result_pdf.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result_pdf.component_id.tolist() == components.tolist()
    assert result_pdf.kept.tolist() == (components == ids).tolist()
    return adjacency.sum()


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_multiprobe_needs_fewer_tables_and_more_rows_need_more_hash_functions():
    lsh_params = tune_lsh(10**5, 64, 0.98, 1e-4, probes=3)
    assert lsh_params.tables < tune_lsh(10**5, 64, 0.98, 1e-4, probes=0).tables / 2
    assert lsh_params.functions < tune_lsh(10**10, 64, 0.98, 1e-4, probes=3).functions


def test_links_and_components_match_brute_force_near_threshold(spark):
    rng = np.random.default_rng(0)
    # A third of the rows share one centroid, with cosine similarities on both sides of the threshold.
    centroids = rng.normal(size=(60, 40))[np.maximum(rng.integers(-30, 60, 900), 0)]
    vectors = (
        (centroids + rng.normal(0, 0.13, centroids.shape))
        * rng.uniform(0.1, 9, (900, 1))
    ).astype(np.float32)
    vectors[800:], labels = vectors[rng.integers(20, size=100)], rng.integers(
        2, size=900
    )
    assert assert_matches_brute_force(spark, vectors, labels, block_rows=16) > 5000


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    max_member_counts = []

    def spy_deal_tiles(members_df, *args):
        max_member_counts.append(
            members_df.selectExpr("max(hosts)", "max(guests)").first()
        )
        return deal_tiles(members_df, *args)

    monkeypatch.setattr(similar_vectors, "deal_tiles", spy_deal_tiles)
    rng = np.random.default_rng(1)
    # Thirty rows lie on the cluster boundary and link to only some of its members.
    noise = (
        rng.normal(size=(2000, 40))
        * np.where(np.arange(2000) < 30, 0.19, 0.04)[:, None]
    )
    vectors = (
        (rng.choice([-1, 1], 40) + noise) * rng.uniform(0.1, 9, (2000, 1))
    ).astype(np.float32)
    vectors[1900:] = vectors[:100]
    assert (
        1900**2
        < assert_matches_brute_force(spark, vectors, np.zeros(2000, int), block_rows=64)
        < 1995**2
    )
    [(max_hosts, max_guests)] = max_member_counts
    assert max_hosts <= 30 and max_guests >= 1870


def test_sums_link_counts_for_distinct_vectors_with_same_id(spark):
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.001], 1), (2, [1.0, 2.002], 1)]
    result_df = near_duplicate_vectors(
        create_df_from_tuples(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 4, 1, True),
        (1, 4, 1, True),
        (2, 2, 1, False),
    ]


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = create_df_from_tuples(
        spark, [(1, [1.0, 0.0], 1), (2, [24.0, 7.0], 1)], EMBEDDINGS_SCHEMA
    )
    for threshold, expected_links in ((24 / 25, 1), (math.nextafter(24 / 25, 1), 0)):
        assert {
            row.n_links
            for row in near_duplicate_vectors(embeddings_df, cosine=threshold).collect()
        } == {expected_links}


def test_edge_case_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    rows += [(None, [1.0, 2.0], 1), (22, [1.0, 2.0, 0.0], 1)]
    linked_rows = [(30, [1.0, 2.0], 1), (31, [1e30, 2e30], 1), (31, [1e30, 2e30], 1)]
    result_df = near_duplicate_vectors(
        create_df_from_tuples(spark, rows + linked_rows, EMBEDDINGS_SCHEMA)
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 2, 30, n == 30) for n, _, _ in linked_rows
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            create_df_from_tuples(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
