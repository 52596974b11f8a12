import zlib
from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, prose, collect_as_dicts
from tests.support import get_data_dir
from txrisk.llm import manifest as merkle
from txrisk.llm import queries
from txrisk.llm.manifest import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    verify_documents,
)
from txrisk.sources.tables import read_table


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def build_reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof path: its left and right sibling hashes at every level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // span
            start = node_index - node_index % arity
            path.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, span = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], paths


def build_reference_manifest(rows: list[dict], arity: int = 3) -> list[tuple]:
    """Return a ``(row, leaf hash, subroot, root, proof path)`` tuple for each row."""

    def source_key(row: dict) -> tuple:
        return row["source"] is not None, (row["source"] or "").encode()

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            source_key(row),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            leaf_of(row),
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, source_key)]
    subtrees = [
        build_reference_tree(list(map(leaf_of, group)), arity) for group in groups
    ]
    root, subroot_paths = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, leaf_of(row), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]


def assert_matches_reference(docs_df, arity: int = 3) -> None:
    manifest_df = build_manifest(docs_df, arity=arity)
    digest_cols = proof_digest(manifest_df.proof), compute_root_from_proof(
        manifest_df.leaf, manifest_df.proof
    )
    assert Counter(
        map(
            tuple,
            manifest_df.select(
                "doc_id", "leaf", "subroot", "root", *digest_cols
            ).collect(),
        )
    ) == Counter(
        (row["doc_id"], leaf, subroot, root, digest(*map("".join, path)), root)
        for row, leaf, subroot, root, path in build_reference_manifest(
            collect_as_dicts(docs_df), arity
        )
    )


def test_proofs_match_reference_for_skewed_sources_and_edge_case_rows(spark, any_size):
    rng = Random(1)
    source_sizes = {
        "hot": 250,
        None: 4,
        "": 1,
        "Z": 2,
        "a": 3,
        "￿": 9,
        "🙂": 10,
        "é": 28,
        "lone": 1,
        "more": 1,
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (n, prose(rng, 3), "en", source)
        for n, source in zip(rng.sample(range(-500, 500), len(sources)), sources)
    ]
    rows += [
        (*row, None, "odd")
        for row in [*make_edge_case_rows(900), (900, "tied on the id")]
    ]
    assert_matches_reference(
        documents(spark, rows).withColumns(
            dict.fromkeys(("leaf", "row", "proof", "level"), F.lit(1))
        )
    )


@pytest.mark.parametrize(
    ("sources", "arity"), [("a", 3), ("aaaa", 3), ("abcd", 3), ("aaaaaaaab", 2)]
)
def test_small_trees_match_reference(spark, sources, arity):
    assert_matches_reference(
        documents(
            spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
        ),
        arity,
    )


def test_empty_input_returns_empty_manifest(spark):
    assert build_manifest(documents(spark, [])).count() == 0


def test_join_count_is_logarithmic_in_tree_depth(spark, monkeypatch):
    jump_calls, original_jump = [], merkle._jump
    monkeypatch.setattr(
        merkle, "_jump", lambda *args: jump_calls.append(1) or original_jump(*args)
    )
    manifest_df = build_manifest(
        documents(spark, [(n, "text", "en", "web") for n in range(600)]), arity=2
    )
    assert (
        manifest_df.selectExpr("size(proof)").distinct().collect() == [(10,)]
        and len(jump_calls) == 4
    )


def test_only_unmodified_rows_with_valid_proofs_verify(spark):
    rows = [(n, f"text {n}", "en", "ab"[n % 2]) for n in range(6)]
    manifest_df = build_manifest(documents(spark, rows))
    tampered_manifest_df = manifest_df.withColumn(
        "proof", F.expr("IF(doc_id = 2, slice(proof, 1, 1), proof)")
    )
    docs_df = documents(
        spark, [*rows[:4], rows[0], (4, "altered", "en", "a"), (9, "added", "en", "a")]
    )
    assert sorted(
        verify_documents(
            docs_df, tampered_manifest_df, manifest_df.first().root
        ).collect()
    ) == [
        *(
            (0, 2, True),
            (1, 1, True),
            (2, 1, False),
            (3, 1, True),
            (4, 1, False),
            (9, 1, False),
        )
    ]


def test_missing_row_changes_root_and_diff_classifies_each_change(spark):
    rows = [(n, f"text {n}", "en", "ab"[n % 2]) for n in range(5)] + [
        (None, None, None, None)
    ]
    docs_df = documents(spark, rows)
    empty_df = documents(spark, [])
    manifest_df = build_manifest(docs_df)
    assert (
        merkle.compute_corpus_root(docs_df)
        == manifest_df.first().root
        != merkle.compute_corpus_root(documents(spark, rows[1:]))
    )
    assert (
        merkle.compute_corpus_root(empty_df) is None
        and merkle.diff_against_manifest(docs_df, manifest_df).count() == 0
    )
    modified_df = documents(
        spark, [*rows[1:4], rows[1], (4, "", "en", "a"), (9, "new", "en", "a")]
    )
    diff_df = merkle.diff_against_manifest(
        modified_df.withColumn("leaf", F.lit(1)), manifest_df
    )
    assert {row.doc_id: row[1:] for row in diff_df.collect()} == {
        None: (0, 1, "missing"),
        0: (0, 1, "missing"),
        1: (1, 0, "recounted"),
        4: (1, 1, "altered"),
        9: (1, 0, "added"),
    }


def test_merkle_proofs_query_flags_only_documents_with_newlines_removed(spark):
    data_dir, expected = get_data_dir("sf0.01"), set()
    for row, leaf, subroot, root, path in build_reference_manifest(
        collect_as_dicts(read_table(spark, data_dir, "documents"))
    ):
        is_sampled = zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0
        node = (
            leaf_of(row | {"text": row["text"].replace("\n", "")})
            if is_sampled
            else leaf
        )
        for left_siblings, right_siblings in path:
            node = digest(left_siblings, node, right_siblings)
        is_intact = not (is_sampled and "\n" in row["text"])
        expected.add(
            (
                row["doc_id"],
                leaf,
                subroot,
                root,
                digest(*map("".join, path)),
                node,
                is_intact,
            )
        )
    assert set(map(tuple, queries.merkle_proofs(spark, data_dir).collect())) == expected
