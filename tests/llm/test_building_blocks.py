from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_words
from txrisk.llm.components import EDGE_SCHEMA, connected_components
from txrisk.llm.tasks import tree_sum_partitions
from txrisk.llm.tiles import deal_tiles, iter_tile_pairs
from txrisk.llm.words import LOWER_CASE, split_words
from txrisk.session import overridden, create_df_from_tuples
from txrisk.sources.scratch import Scratch

TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aAbÉ \n\t\x0b\x1c\0 ", "x" * 7, "y" * 60])
).map("".join)


@given(st.lists(st.none() | TEXT_STRATEGY, min_size=2))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_words(pa.array(texts, pa.string())[1:], LOWER_CASE)
    expected = [tokenize_words(t, True) for t in texts[1:]]
    assert words.counts.tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_tree_sum_aggregates_across_many_partitions(spark):
    def count_remainders(batches):
        return (
            np.bincount(batch["id"].to_numpy() % 3, minlength=3) for batch in batches
        )

    assert tree_sum_partitions(
        spark.range(100, numPartitions=40), count_remainders, 3
    ).tolist() == [34, 33, 33]


def test_tiles_have_bounded_size_and_cover_each_pair_with_a_host_once(spark):
    rows = [(member, 7, member >= 20, 20, 15) for member in range(35)]
    members_df = create_df_from_tuples(
        spark,
        rows,
        "member long, bucket long, is_guest boolean, hosts long, guests long",
    )
    tiles_pdf = (
        deal_tiles(members_df, "member", block_rows=4)
        .toPandas()
        .sort_values(["tile", "side"])
    )
    ids = tiles_pdf.member.to_numpy()
    pair_counts = Counter()
    for left, right in iter_tile_pairs(
        tiles_pdf.tile.to_numpy(), tiles_pdf.side.to_numpy()
    ):
        pair_counts.update(tuple(sorted(pair)) for pair in zip(ids[left], ids[right]))
    assert pair_counts == Counter(
        pair for pair in combinations(range(35), 2) if pair[0] < 20
    )
    assert tiles_pdf.groupby("tile").size().max() < 20


def test_connected_components_handles_long_paths_and_hubs_across_partitions(spark):
    path = Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with overridden(spark, no_coalesce_conf), Scratch(spark) as scratch:
        actual = connected_components(
            create_df_from_tuples(spark, edges, EDGE_SCHEMA), scratch
        ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]
