"""Merkle manifest of a corpus: a root hash that commits to every row, and an inclusion proof for each row.

Each source has a tree over its rows, and a tree over the sources' subroots gives the root. Proofs are built by
pointer jumping. Every node starts with a one-step proof *segment*: its siblings and a pointer to its parent. Each
self-join appends the referenced ancestor's segment and copies its pointer, doubling the path length, so a tree of
depth d takes log2(d) joins.

A node is keyed by its ``level`` and the rank of its ``first`` leaf, and also stores the rank of its ``last`` leaf.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.sql import numeric_array_literal
from txrisk.session import get_min_task_rows
from txrisk.sources.scratch import Scratch, materialize_as_parquet

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<before binary, after binary>>"
_SLICES_PER_TASK = 100
# `monotonically_increasing_id` stores the row number in this many low bits and the partition id in the high bits.
_ROW_BITS = 33


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _concat_digests(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda acc, digest: F.concat(acc, digest))


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        parts += [F.coalesce(length_prefix, F.lit("-")), value]
    return F.sha2(F.concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and the sibling digests in ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(
            F.concat(_to_hex(step.before), node, _to_hex(step.after)), 256
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return F.sha2(
        _to_hex(
            _concat_digests(
                F.transform(proof, lambda step: F.concat(step.before, step.after))
            )
        ),
        256,
    )


def _add_global_rank(
    rows: DataFrame, order: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add a zero-based ``rank`` by ``order``, which must have no ties. Only per-partition counts are collected."""
    sorted_df = scratch.table(
        rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()),
        "ranked",
    )
    partition_expr = f"int(shiftright(place, {_ROW_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    rank_expr = f"{numeric_array_literal(offsets, 'bigint')}[{partition_expr}] + place % {1 << _ROW_BITS}"
    return sorted_df.selectExpr("* EXCEPT (place)", f"{rank_expr} AS rank")


def _join_ancestors(
    nodes: DataFrame, ancestors: DataFrame, condition: str
) -> DataFrame:
    """Left join ``nodes`` to ``ancestors`` on ``condition``, adding the matched row as the struct ``above``.

    An ancestor spans the leaves of all nodes it matches, which may be most of the corpus. To avoid skew, it is
    replicated to every rank bucket (``slice``) it spans, and each node joins to the replica in its own bucket.
    """
    bucket_size = max(get_min_task_rows(nodes.sparkSession) // _SLICES_PER_TASK, 1)
    replicas = ancestors.selectExpr(
        "struct(*) AS above",
        f"explode(sequence(first div {bucket_size}, last div {bucket_size}, {bucket_size})) AS stretch",
    ).selectExpr(
        "above",
        f"explode(sequence(stretch, least(stretch + {bucket_size - 1}, above.last div {bucket_size}))) AS slice",
    )
    return nodes.join(
        replicas.hint("merge"),
        F.expr(f"first div {bucket_size} = slice AND {condition}"),
        "left",
    ).drop("slice")


def _build_tree_levels(
    nodes: DataFrame, base: int, arity: int, scratch: Scratch
) -> tuple[list[DataFrame], DataFrame]:
    """Build Merkle trees bottom-up. Return each level's nodes with their one-step proof segments, and the roots.

    ``nodes`` is the bottom level, numbered ``base``. Each node has its ``tree`` id, its ``position`` in the level,
    and the ``width`` of that level in its tree.
    """
    sibling_window = (
        Window.partitionBy("tree", F.expr(f"position div {arity}"))
        .orderBy("position")
        .rowsBetween(-arity, arity)
    )
    child_index = (F.col("position") % arity).cast("int")
    siblings = F.struct(
        _concat_digests(F.slice("run", 1, child_index)).alias("before"),
        _concat_digests(F.slice("run", child_index + 2, arity)).alias("after"),
    )
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    levels = []
    roots = []
    while True:
        level = base + len(levels)
        node_columns = (F.lit(level).alias("level"), "first", "last", "row", "subroot")
        roots.append(nodes.where("width = 1").select(*node_columns, "digest"))
        if max_width <= arity ** len(levels):
            return levels, reduce(DataFrame.unionByName, roots)
        sibling_aggs = {
            "run": F.collect_list("digest"),
            "run_first": F.min("first"),
            "run_last": F.max("last"),
        }
        grouped = nodes.where("width > 1").withColumns(
            {name: agg.over(sibling_window) for name, agg in sibling_aggs.items()}
        )
        grouped = scratch.table(grouped.drop("digest"), "level")
        parent = F.struct(
            F.lit(level + 1).alias("level"), F.col("run_first").alias("first")
        )
        levels.append(
            grouped.select(
                *node_columns, F.array(siblings).alias("proof"), parent.alias("up")
            )
        )
        nodes = grouped.where(child_index == 0).withColumns(
            {
                "position": F.expr(f"position div {arity}"),
                "width": F.expr(f"(width + {arity - 1}) div {arity}"),
                "first": F.col("run_first"),
                "last": F.col("run_last"),
                "digest": F.unhex(F.sha2(_to_hex(_concat_digests(F.col("run"))), 256)),
                **{
                    name: F.lit(None).cast(nodes.schema[name].dataType)
                    for name in ("row", "subroot")
                },
            }
        )


def _jump(nodes: DataFrame, goes_on: str) -> DataFrame:
    """Run one pointer-jumping round: keep the nodes matching ``goes_on`` and append their ancestors' segments."""
    ancestors = nodes.where("level > 0").drop("row")
    return _join_ancestors(
        nodes.where(goes_on),
        ancestors,
        "up.level = above.level AND up.first = above.first",
    ).selectExpr(
        *("level", "first", "last", "row", "above.up AS up"),
        "IF(above IS NULL, proof, concat(proof, above.proof)) AS proof",
        *(f"coalesce({name}, above.{name}) AS {name}" for name in ("subroot", "root")),
    )


def _build_source_leaves(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the leaves of the per-source trees. A tiebreaker lets duplicate rows be split across partitions."""
    with Scratch(rows.sparkSession) as temp_scratch:
        hashed = temp_scratch.table(
            rows.withColumn("tie", F.monotonically_increasing_id()), "leaves"
        )
        ranked = _add_global_rank(
            hashed, ["row.source", "row.doc_id", "row.leaf", "tie"], scratch
        )
    source_ranges = ranked.groupBy("row.source").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    leaves = ranked.selectExpr("row", "rank AS first", "rank AS last")
    return _join_ancestors(
        leaves, source_ranges, "row.source <=> above.source"
    ).selectExpr(
        *(
            "first",
            "last",
            "row",
            "row.leaf AS digest",
            "binary(NULL) AS subroot",
            "above.first AS tree",
        ),
        *("first - above.first AS position", "above.last - above.first + 1 AS width"),
    )


def _rows(
    documents: DataFrame, fields: Sequence[str], carry: Mapping[str, Column]
) -> DataFrame:
    extra_columns = [value.alias(name) for name, value in carry.items()]
    row = F.struct(
        "doc_id", "source", F.unhex(leaf_digest(fields)).alias("leaf"), *extra_columns
    )
    return documents.select(row.alias("row"))


def _build_merkle_trees(
    rows: DataFrame, arity: int, scratch: Scratch
) -> tuple[list, DataFrame, list, DataFrame]:
    """Return the levels and subroots of the per-source trees, then the levels and root of the corpus tree."""
    if arity < 2:
        raise ValueError("a node needs at least two children")
    source_levels, subroots = _build_tree_levels(
        _build_source_leaves(rows, scratch), 0, arity, scratch
    )
    subroots = _add_global_rank(
        subroots.withColumn("subroot", F.col("digest")), ["first"], scratch
    )
    corpus_leaves = subroots.selectExpr(
        "*", "0 AS tree", "rank AS position", f"{subroots.count()}L AS width"
    )
    corpus_levels, root_df = _build_tree_levels(
        corpus_leaves.withColumn("row", F.when(F.lit(False), F.col("row"))),
        len(source_levels) + 1,
        arity,
        scratch,
    )
    return source_levels, subroots, corpus_levels, root_df


def compute_corpus_root(
    documents: DataFrame, fields: Sequence[str] = FIELDS, arity: int = 3
) -> str | None:
    """Return the same root as :func:`build_manifest` without building proofs, or None for empty input.

    Proofs only show that rows belong to a corpus. Compare roots to check that no row is missing.
    """
    with Scratch(documents.sparkSession) as scratch:
        *_, root_df = _build_merkle_trees(_rows(documents, fields, {}), arity, scratch)
        return root_df.agg(F.max(_to_hex(F.col("digest")))).first()[0]


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = 3,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``carry`` columns.

    Each source's leaves are sorted by ``doc_id``. Until one node remains, each group of ``arity`` consecutive nodes
    is replaced by the hash of its concatenated hex digests, as is a smaller final group, even of one node. Subroots
    are sorted by source in byte order and combined the same way to give the root. A proof has one step per level,
    holding the siblings ``before`` and ``after`` the node.

    Null sources and ids sort first, and ties on both are broken by leaf digest. Duplicate rows are separate leaves.
    Null and empty fields hash differently. Texts are hashed in full without being shuffled, and other columns are
    ignored. For a single row, the leaf is the root and the proof is empty. Empty input returns an empty result.
    """
    with Scratch(documents.sparkSession) as scratch:
        source_levels, subroots, corpus_levels, root_df = _build_merkle_trees(
            _rows(documents, fields, carry or {}), arity, scratch
        )
        base = len(source_levels) + 1

        # Source trees differ in depth, so link each subroot to its leaf in the corpus tree with an empty segment.
        empty_proof = f"CAST(array() AS {_PROOF_TYPE}) AS proof"
        subroot_links = subroots.selectExpr(
            "* EXCEPT (digest, rank)",
            empty_proof,
            f"struct({base} AS level, first) AS up",
        )
        root_node = root_df.selectExpr(
            "* EXCEPT (digest)", empty_proof, "digest AS root"
        )
        nodes = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            [*source_levels, subroot_links, *corpus_levels, root_node],
        )

        num_jumps = (base + len(corpus_levels)).bit_length()
        for jump in range(1, num_jumps):
            # After this jump, leaves only point to these levels of their source tree, so the rest can be pruned.
            nodes = scratch.replace(
                _jump(nodes, f"level % {1 << jump} = 0 OR level >= {base}"), "segments"
            )
        manifest = materialize_as_parquet(
            _jump(nodes, "level = 0").select("row.*", "subroot", "root", "proof"),
            "manifest",
        )
    return manifest.withColumns(
        {name: _to_hex(F.col(name)) for name in ("leaf", "subroot", "root")}
    )


def verify_documents(
    documents: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each distinct row's ``doc_id``, its number of ``copies``, and whether it is ``verified``.

    A row is verified if a proof links its leaf to the trusted ``root``, so the manifest itself need not be trusted.
    """
    valid_leaves = (
        manifest.where(compute_root_from_proof(F.col("leaf"), F.col("proof")) == root)
        .select("leaf")
        .distinct()
    )
    leaf_counts = documents.groupBy("doc_id", leaf_digest(fields).alias("leaf")).count()
    joined_df = leaf_counts.join(
        valid_leaves.withColumn("found", F.lit(True)), "leaf", "left"
    )
    return joined_df.selectExpr(
        "doc_id", "count AS copies", "found IS NOT NULL AS verified"
    )


def diff_against_manifest(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each ``doc_id`` that differs from the manifest, with its ``rows_added``, ``rows_lost`` and ``change``.

    ``change`` is ``added`` or ``missing`` if the id is on one side only, ``recounted`` if only its duplicate counts
    differ, and ``altered`` otherwise. Null ids form a single group. Duplicates are pre-aggregated before the shuffle.
    Matching inputs, including two empty ones, return an empty result.
    """
    current_leaves = documents.select(
        "doc_id", leaf_digest(fields).alias("leaf"), F.lit(True).alias("is_present")
    )
    grouped_leaves = current_leaves.union(
        manifest.select("doc_id", "leaf", F.lit(False))
    ).groupBy("doc_id", "leaf")
    change_expr = """CASE WHEN sum(listed) = 0 THEN 'added' WHEN sum(found) = 0 THEN 'missing'
        WHEN every(listed > 0 AND found > 0) THEN 'recounted' ELSE 'altered' END AS change"""
    return (
        grouped_leaves.agg(
            F.expr("count_if(is_present) AS found"),
            F.expr("count_if(NOT is_present) AS listed"),
        )
        .groupBy("doc_id")
        .agg(
            F.expr("sum(greatest(found - listed, 0)) AS rows_added"),
            F.expr("sum(greatest(listed - found, 0)) AS rows_lost"),
            F.expr(change_expr),
        )
        .where("rows_added + rows_lost > 0")
    )
