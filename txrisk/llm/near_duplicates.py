"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, exact Jaccard verifies them.

Candidate pairs are never materialised as rows. Documents are assigned to comparison groups of bounded size (the
``meeting`` column), and each group emits only the edges that merge connected components. There are two passes:

1. Every candidate is compared within its home block (``home``), a block of its largest bucket, together with that
   bucket's most representative member. This resolves a near-duplicate cluster of any size in linear work.
2. Buckets that still span several components are screened in tiles, using sketches only. Likely matches are compared
   in a group keyed by their two home blocks. Every pair that shares a band is thus either checked or already connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    binary_array_to_matrix,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    splitmix64,
    to_binary_array,
    to_list_array,
)
from txrisk.llm.components import EDGE_SCHEMA, connected_components
from txrisk.llm.minhash import MinHash
from txrisk.llm.tasks import (
    broadcast_if_small,
    fields,
    map_groups,
    apply_text_udf,
    temp_column_name,
    with_struct_fields,
)
from txrisk.llm.tiles import BOTH, deal_tiles, iter_tile_pairs
from txrisk.sources.scratch import Scratch, materialize_as_parquet

BLOCK_ROWS = 256

# A document uses one slot of its home block per this many shingles, which also bounds a group's size in bytes.
_SHINGLES_PER_SLOT = 2048


def _compute_signatures(minhash: MinHash, texts: pa.Array) -> pa.Array:
    shingles, offsets = minhash.shingle_sets(texts)
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = (
        shingles.cumsum(),
        splitmix64(shingles).cumsum(),
    )
    band_keys = minhash.band_keys(minhash.sample(shingles, offsets))
    return fields(
        n_shingles=np.diff(offsets),
        fingerprint=to_binary_array(np.diff(prefix_sums[offsets], axis=0)),
        buckets=to_list_array(
            band_keys.ravel(), np.arange(len(texts) + 1) * minhash.bands
        ),
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> pa.Array:
    samples = minhash.sample(*minhash.shingle_sets(texts))
    return fields(
        sketch=to_binary_array(minhash.odd_sketches(samples)),
        bands=to_binary_array(minhash.band_keys(samples)),
    )


def _screen_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Assign both documents of each likely match to the comparison group keyed by their two home blocks.

    Documents in the same home block have already been compared. Each pair is handled only in the lowest-numbered
    bucket that it shares.
    """
    sketches = binary_array_to_matrix(tiles["sketch"], np.uint64)
    bands = binary_array_to_matrix(tiles["bands"], np.int64)
    doc_ids, components, buckets = (
        tiles[name].to_numpy() for name in ("doc_id", "component", "bucket")
    )
    home_blocks, block_indices = np.unique(
        tiles["home"].to_numpy(), return_inverse=True
    )
    has_match_in_block = np.zeros((len(tiles), len(home_blocks)), bool)
    for left, right in iter_tile_pairs(
        tiles["tile"].to_numpy(), tiles["side"].to_numpy()
    ):
        needs_comparison = (components[left] != components[right]) & (
            block_indices[left] != block_indices[right]
        )
        is_candidate = needs_comparison & minhash.may_link(
            sketches[left], sketches[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        shares_lower_bucket = (
            (bands[left] == bands[right]) & (bands[left] < buckets[left, None])
        ).any(axis=1)
        left = left[~shares_lower_bucket]
        right = right[~shares_lower_bucket]
        has_match_in_block[left, block_indices[right]] = has_match_in_block[
            right, block_indices[left]
        ] = True
    rows, matched_blocks = np.nonzero(has_match_in_block)
    yield pa.record_batch(
        {
            "meeting": home_blocks[block_indices[rows]] + home_blocks[matched_blocks],
            "doc_id": doc_ids[rows],
        }
    )


def _confirm(minhash: MinHash, meetings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Emit edges merging the components of same-group documents that pass the sketch and exact Jaccard checks."""
    sketches = binary_array_to_matrix(meetings["sketch"], np.uint64)
    initial_components = meetings["component"].to_numpy()
    shingles, offsets = minhash.shingle_sets(meetings["text"])
    shingles = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    components = initial_components.copy()
    shingle_mask = np.zeros(len(shingles), bool)
    for left, right in iter_tile_pairs(
        meetings["meeting"].to_numpy(), np.full(len(meetings), BOTH)
    ):
        is_candidate = (components[left] != components[right]) & minhash.may_link(
            sketches[left], sketches[right]
        )
        starts = find_run_starts(left[is_candidate])
        for row, candidates in zip(
            left[is_candidate][starts], np.split(right[is_candidate], starts[1:])
        ):
            candidates = candidates[components[candidates] != components[row]]
            if len(candidates):
                row_shingles = shingles[offsets[row] : offsets[row + 1]]
                shingle_mask[row_shingles] = True
                hits = shingle_mask[
                    shingles[ranges(offsets[candidates], sizes[candidates])]
                ]
                shingle_mask[row_shingles] = False
                overlap = np.add.reduceat(
                    hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                matches = candidates[
                    100 * overlap
                    >= minhash.percent * (sizes[row] + sizes[candidates] - overlap)
                ]
                components[np.isin(components, components[matches])] = components[row]
    changed = components != initial_components
    yield pa.record_batch(
        {"node": initial_components[changed], "other": components[changed]}
    )


def _deduplicate_shingle_sets(
    texts: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Add ``original``, the smallest id with an identical shingle set. Only originals keep their ``buckets``."""
    signatures = apply_text_udf(
        partial(_compute_signatures, minhash),
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    sets = scratch.table(with_struct_fields(texts, signatures).drop("text"), "bands")
    groups = sets.where("n_shingles > 0").groupBy("fingerprint")
    groups = groups.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    duplicates = scratch.table(groups.where("copies > 1").drop("copies"), "copies")
    original_expr = "IF(first < doc_id, first, doc_id)"
    buckets_expr = f"IF(doc_id = {original_expr} AND n_shingles > 0, buckets, NULL)"
    sets = sets.join(broadcast_if_small(duplicates), "fingerprint", "left")
    return scratch.table(
        sets.selectExpr(
            "doc_id",
            "n_shingles",
            f"{original_expr} AS original",
            f"{buckets_expr} AS buckets",
        ),
        "sets",
    )


def _find_candidates(
    texts: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the documents that share a bucket, with their shared ``buckets``, ``home``, ``text`` and sketches."""
    members = sets.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    shared_buckets = scratch.table(
        members.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    num_blocks_expr = f"ceil(max(count) * ceil(max(n_shingles) / {_SHINGLES_PER_SLOT}) / {block_rows})"
    agg_exprs = (
        "collect_set(bucket) AS buckets",
        "sum(count) AS typicality",
        "max((count, bucket)).bucket AS largest_bucket",
        f"xxhash64(max((count, bucket)).bucket, pmod(xxhash64(doc_id), {num_blocks_expr})) AS home",
    )
    home_blocks = (
        members.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy("doc_id")
        .agg(*map(F.expr, agg_exprs))
    )
    home_blocks = scratch.table(home_blocks, "homes")
    candidates = texts.join(
        broadcast_if_small(home_blocks.select("doc_id")), "doc_id", "left_semi"
    ).join(home_blocks, "doc_id")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    )
    deduplicated = (
        candidates.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .drop("copy_no")
    )
    sketches = apply_text_udf(
        partial(_compute_sketches, minhash), "sketch binary, bands binary"
    )
    return scratch.table(with_struct_fields(deduplicated, sketches), "candidates")


def _assign_home_groups(candidates: DataFrame) -> DataFrame:
    representatives = (
        candidates.selectExpr(
            "doc_id", "typicality", "explode(buckets) AS largest_bucket"
        )
        .groupBy("largest_bucket")
        .agg(F.expr("max((typicality, doc_id)).doc_id AS doc_id"))
    )
    block_representatives = (
        candidates.select("largest_bucket", "home")
        .distinct()
        .join(representatives, "largest_bucket")
    )
    return (
        candidates.select("home", "doc_id")
        .union(block_representatives.select("home", "doc_id"))
        .toDF("meeting", "doc_id")
    )


def _assign_screened_groups(
    candidates: DataFrame, minhash: MinHash, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Screen the buckets that span several components, skipping pairs within each bucket's largest component."""
    members = candidates.selectExpr("doc_id", "component", "explode(buckets) AS bucket")
    agg_exprs = (
        "max((count, component)).component AS largest",
        "max(count) AS guests",
        "sum(count) - max(count) AS hosts",
    )
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(*map(F.expr, agg_exprs))
    )
    members = members.join(
        scratch.table(buckets.where("hosts > 0"), "unsettled"), "bucket"
    )
    members = members.selectExpr(
        "* EXCEPT (largest)", "component = largest AS is_guest"
    )
    members = members.join(
        candidates.select("doc_id", "home", "sketch", "bands"), "doc_id"
    )
    tiles = deal_tiles(members, "doc_id", 4 * block_rows)
    return map_groups(
        tiles,
        "tile",
        partial(_screen_candidate_pairs, minhash),
        "meeting long, doc_id long",
        4 * block_rows,
        ["side"],
    )


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents match if their sets of word shingles, after ASCII lower-casing, have a Jaccard similarity of at
    least ``minhash.percent``. ``component_id`` is the smallest id in the connected component, and that document is kept.

    - A null or blank text has no shingles and matches nothing. A text shorter than a shingle is one shingle,
      and long texts are never truncated.
    - The similarity threshold is inclusive.
    - Rows with the same id share their matches and component. A row with a null id matches nothing, has a null
      component and is kept.
    - Empty input gives an empty result, and other columns are ignored.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")

    def find_edges(assignments: DataFrame, candidate_docs: DataFrame) -> DataFrame:
        group_members = assignments.distinct().join(
            candidate_docs.select("doc_id", "component", "sketch", "text"), "doc_id"
        )
        return map_groups(
            group_members,
            "meeting",
            partial(_confirm, minhash),
            EDGE_SCHEMA,
            block_rows // 4 + 1,
        )

    def with_component(
        df: DataFrame, node_col: str, components: DataFrame
    ) -> DataFrame:
        joined = df.join(components.toDF(node_col, "smallest"), node_col, "left")
        return joined.withColumn("component", F.coalesce("smallest", node_col)).drop(
            "smallest"
        )

    with Scratch(documents.sparkSession) as scratch:
        sets = _deduplicate_shingle_sets(texts, minhash, scratch)
        candidates = _find_candidates(
            texts, sets, minhash, block_rows, scratch
        ).withColumn("component", F.col("doc_id"))
        first_pass_components = connected_components(
            find_edges(_assign_home_groups(candidates), candidates), scratch
        )
        candidates = with_component(candidates, "doc_id", first_pass_components)
        second_pass_edges = find_edges(
            _assign_screened_groups(candidates, minhash, block_rows, scratch),
            candidates,
        )
        groups = with_component(
            sets.drop("buckets"),
            "original",
            connected_components(
                second_pass_edges.union(first_pass_components), scratch
            ),
        )
        columns = (
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )
        return materialize_as_parquet(groups.selectExpr(*columns), "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    If several rows share the kept id, the one whose text sorts first is retained. All rows with a null id are retained.
    """
    kept_ids = (
        find_near_duplicate_groups(documents, minhash).where("kept").select("doc_id")
    )
    row_number_col = temp_column_name()
    ranked = documents.join(kept_ids, "doc_id", "left_semi").withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    return documents.where("doc_id IS NULL").unionByName(
        ranked.where(F.col(row_number_col) == 1).drop(row_number_col)
    )
