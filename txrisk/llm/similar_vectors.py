"""Near-duplicate embedding detection: cross-polytope LSH generates candidate pairs, and exact cosine verifies them.

Only bucket ids are shuffled to find collisions. Shared buckets are compared in tiles, which return link counts and
a spanning forest, never the pairs. A pair is counted only in the lowest-numbered bucket where it collides.
Near-identical vectors in a hot bucket form a clique: they are counted in bulk and compared only with non-members.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import from_list_array, to_padded_matrix, to_list_array
from txrisk.llm.cliques import find_cliques
from txrisk.llm.components import EDGE_SCHEMA, connected_components, merge_roots
from txrisk.llm.cross_polytope import CrossPolytopeLSH, tune_lsh
from txrisk.llm.search import IS_FINITE
from txrisk.llm.tasks import Batches, broadcast_if_small, map_groups
from txrisk.llm.tiles import deal_tiles, iter_tile_pairs
from txrisk.sources.scratch import Scratch, materialize_as_parquet

BLOCK_ROWS = 256

_HASH_BATCH_VALUES = 1 << 13


def _rescale_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two to avoid overflow and underflow when squaring."""
    vectors = to_padded_matrix(embeddings, width, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_buckets(hashing: CrossPolytopeLSH, batches: Batches) -> Batches:
    chunk_rows = max(_HASH_BATCH_VALUES // hashing.width, 1)
    for batch in batches:
        chunks = (
            batch["embedding"][start : start + chunk_rows]
            for start in range(0, len(batch), chunk_rows)
        )
        buckets = np.concatenate(
            [
                hashing.buckets(_rescale_vectors(chunk, hashing.width))
                for chunk in chunks
            ]
        )
        buckets = (
            buckets.reshape(len(batch), -1).view(np.int64)
            + batch["scope"].to_numpy()[:, None]
        )
        yield batch.append_column(
            "buckets",
            to_list_array(
                buckets.ravel(), np.arange(len(batch) + 1) * buckets.shape[1]
            ),
        )


def _verify_candidates(
    hashing: CrossPolytopeLSH, cosine: float, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the link count (weighted by copies) and local component root of each vector linked in these tiles."""
    ids, copies, bucket_ids, cliques = (
        tiles[name].to_numpy() for name in ("vec_id", "copies", "bucket", "clique")
    )
    vectors = _rescale_vectors(tiles["embedding"], hashing.width)
    norms = np.linalg.norm(vectors, axis=1)
    buckets = from_list_array(tiles["buckets"])[0].reshape(
        len(tiles), hashing.tables, -1
    )
    is_primary = (buckets[:, :, 0] == bucket_ids[:, None]).any(axis=1)
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))

    def collides_in_lower_bucket(
        indexed_rows: np.ndarray, query_rows: np.ndarray
    ) -> np.ndarray:
        primary = buckets[indexed_rows, :, :1]
        return (
            (buckets[query_rows] == primary)
            & (primary < bucket_ids[indexed_rows, None, None])
        ).any(axis=(1, 2))

    for left, right in iter_tile_pairs(
        tiles["tile"].to_numpy(), tiles["side"].to_numpy()
    ):
        is_candidate = (is_primary[left] | is_primary[right]) & (
            cliques[left] != cliques[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = (
            np.einsum("ij,ij->i", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= cosine
        )
        left, right = left[is_similar], right[is_similar]
        is_first_collision = ~collides_in_lower_bucket(
            left, right
        ) & ~collides_in_lower_bucket(right, left)
        left = left[is_first_collision]
        right = right[is_first_collision]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        merge_roots(roots, left, right)
    has_links = link_counts > 0
    yield pa.record_batch(
        {
            "node": ids[has_links],
            "other": ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _hash_vectors(
    distinct_df: DataFrame, hashing: CrossPolytopeLSH, scratch: Scratch
) -> DataFrame:
    """Return the vectors with their LSH ``buckets`` and a unique ``row_no``, since ids may repeat."""
    scoped_df = distinct_df.selectExpr(
        "first AS vec_id",
        "copies",
        "embedding",
        "xxhash64(label, size(embedding)) AS scope",
    )
    hashed_df = scoped_df.mapInArrow(
        partial(_assign_buckets, hashing),
        f"{scoped_df.schema.toDDL()}, buckets array<long>",
    )
    return scratch.table(
        hashed_df.drop("scope").withColumn("row_no", F.monotonically_increasing_id()),
        "buckets",
    )


def _assign_bucket_roles(
    members_df: DataFrame, shared_df: DataFrame, cliques_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label the members of each bucket that needs comparisons as hosts or guests.

    Guests are not compared with each other. They are the probe-only members, or the largest clique if it is bigger.
    """
    clique_sizes_df = (
        members_df.join(cliques_df, "row_no").groupBy("bucket", "clique").count()
    )
    buckets_df = shared_df.join(
        clique_sizes_df.groupBy("bucket").agg(
            F.expr("max((count, clique)) AS largest")
        ),
        "bucket",
        "left",
    )
    buckets_df = buckets_df.selectExpr(
        "bucket",
        "IF(largest.count > probing, largest.clique, NULL) AS guest_clique",
        "greatest(largest.count, probing) AS guests",
        "size - guests AS hosts",
    )
    buckets_df = broadcast_if_small(
        scratch.table(buckets_df.where("hosts > 0"), "unsettled")
    )
    joined_df = members_df.join(buckets_df, "bucket").join(cliques_df, "row_no", "left")
    is_guest = "IF(guest_clique IS NULL, is_probe, clique <=> guest_clique) AS is_guest"
    return joined_df.selectExpr(
        "row_no",
        "bucket",
        "hosts",
        "guests",
        is_guest,
        "coalesce(clique, row_no) AS clique",
    )


def _build_similarity_edges(
    distinct_df: DataFrame,
    hashing: CrossPolytopeLSH,
    cosine: float,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``node``-``other`` edges that span each component, with ``links`` summing to each node's link count."""
    hashed_df = _hash_vectors(distinct_df, hashing, scratch)
    members_df = hashed_df.selectExpr(
        "row_no", "posexplode(buckets) AS (place, bucket)"
    )
    members_df = members_df.selectExpr(
        "row_no", "bucket", f"place % {1 + hashing.probes} > 0 AS is_probe"
    )
    sizes_df = members_df.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("count_if(is_probe) AS probing")
    )
    shared_df = scratch.table(
        sizes_df.where("size > greatest(probing, 1)"), "shared-buckets"
    )
    hot_members_df = members_df.join(
        broadcast_if_small(shared_df.where(f"size > {block_rows}")), "bucket"
    )
    cliques_df = find_cliques(hashed_df, hot_members_df, cosine, scratch)
    roles_df = _assign_bucket_roles(
        members_df,
        shared_df,
        broadcast_if_small(cliques_df.select("row_no", "clique")),
        scratch,
    )
    tiles_df = deal_tiles(roles_df.join(hashed_df, "row_no"), "row_no", block_rows)
    verify = partial(_verify_candidates, hashing, cosine)
    edges_df = map_groups(
        tiles_df, "tile", verify, f"{EDGE_SCHEMA}, links long", 4 * block_rows, ["side"]
    )
    return scratch.table(edges_df.union(cliques_df.select(edges_df.columns)), "links")


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    cosine: float = 0.98,
    miss_rate: float = 1e-5,
    probes: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` cosine similarity is at least ``cosine``.
    There are no false positives, and a pair exactly at the threshold is missed with probability about ``miss_rate``.
    ``component_id`` is the smallest id in the connected component, and that row is kept.

    - A row has no links if its id, label or vector is null, or its vector is empty, zero, or has a null or
      non-finite element. Vectors of different lengths never link. A row without an id has a null component.
    - Identical vectors are hashed once and link with each other. Rows that share an id share links and component.
    - Empty input returns an empty result, and other columns are ignored.
    """
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding"
    )
    is_valid = f"vec_id IS NOT NULL AND label IS NOT NULL AND {IS_FINITE} AND exists(embedding, x -> x != 0)"
    distinct_df = vectors_df.where(is_valid).groupBy("label", "embedding")
    with Scratch(embeddings_df.sparkSession) as scratch:
        distinct_df = scratch.table(
            distinct_df.agg(
                F.min("vec_id").alias("first"), F.count("*").alias("copies")
            ),
            "vectors",
        )
        num_vectors, dimensions = distinct_df.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        hashing = tune_lsh(num_vectors, dimensions, cosine, miss_rate, probes)
        edges_df = _build_similarity_edges(
            distinct_df, hashing, cosine, block_rows, scratch
        )
        link_counts_df = scratch.table(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "link-counts"
        )
        node_exprs = (
            "IF(first < vec_id, first, vec_id) AS node",
            "IF(first <= vec_id, copies - 1, 0) AS twins",
        )
        components_df = (
            vectors_df.join(
                distinct_df.where("copies > 1"), ["label", "embedding"], "left"
            )
            .selectExpr("vec_id", *node_exprs)
            .join(link_counts_df, "node", "left")
            .join(connected_components(edges_df, scratch), "node", "left")
            .selectExpr(
                "vec_id",
                "twins + coalesce(links, 0) AS n_links",
                "coalesce(component, node) AS component_id",
            )
        )
        return materialize_as_parquet(
            components_df.selectExpr("*", "vec_id <=> component_id AS kept"),
            "near-duplicate-vectors",
        )
