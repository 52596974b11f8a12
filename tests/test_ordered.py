import random

import numpy as np
import pytest

from tests.support import assert_fields, keyed, get_physical_plan, settings
from txrisk.operators.hot_keys import find_hot_keys, salted_left_join
from txrisk.operators.ordered import (
    percentiles,
    running_totals,
    with_range_id,
    with_rank,
)
from txrisk.session import create_df_from_tuples

SCHEMA = "id bigint, kind string, second bigint, value bigint"


def make_skewed_rows(num_rows: int = 900) -> list[tuple]:
    """Generate skewed rows: most share one group key, about half share one timestamp, and some have a null key."""
    rng = random.Random(1)
    kinds = ["big", "big", "big", "small", None]
    return [
        (
            row_id,
            rng.choice(kinds),
            rng.choice([500, rng.randrange(1_000)]),
            rng.choice([None, rng.randrange(99)]),
        )
        for row_id in range(num_rows)
    ]


def test_running_totals_match_brute_force(spark):
    rows = make_skewed_rows()
    df = create_df_from_tuples(spark, rows, SCHEMA)
    totals = keyed(
        running_totals(df, ["second", "id"], ["kind"], sums=["value"], maxima=["id"]),
        "id",
    )
    assert len(totals) == len(rows)
    for row_id, kind, second, _ in rows:
        group = [row for row in rows if row[1] == kind]
        preceding = [row for row in group if (row[2], row[0]) < (second, row_id)]
        expected = {
            "value_before": sum(row[3] or 0 for row in preceding),
            "value_total": sum(row[3] or 0 for row in group),
            "id_before": max((row[0] for row in preceding), default=None),
        }
        assert_fields(totals[row_id], expected)


def test_skewed_sort_key_is_split_across_ranges(spark):
    rows = make_skewed_rows()
    sorted_rows = (
        with_range_id(create_df_from_tuples(spark, rows, SCHEMA), ["second", "id"])
        .orderBy("second", "id")
        .collect()
    )
    range_ids = [row["_range"] for row in sorted_rows]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, set(range_ids))) < len(rows) / 10


def test_ranking_scales_to_many_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 1_000}):
        ranked_df = with_rank(
            spark.range(70_000).selectExpr("id", "id div 9 AS second"),
            "place",
            ["second", "id"],
        )
        assert len(get_physical_plan(ranked_df)) < 500_000
    assert ranked_df.where("place <> id + 1").count() == 0


def test_ranking_supports_ascending_and_descending_order(spark):
    df = create_df_from_tuples(spark, make_skewed_rows(200), SCHEMA)
    for descending in (False, True):
        ranked_rows = with_rank(
            df, "place", ["second", "id"], descending=descending
        ).collect()
        sorted_rows = sorted(
            ranked_rows, key=lambda row: (row.second, row.id), reverse=descending
        )
        assert [row.place for row in sorted_rows] == list(range(1, 201))


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "single": [4.0],
        "constant": [7.0] * 30,
        "pair": [1.0, 2.0],
        "tied": [float(rng.randrange(5)) for _ in range(101)],
        "spread": [rng.gauss(0, 1e6) for _ in range(333)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentages = (0, 25, 50, 95, 99, 100)
    actual = keyed(
        percentiles(
            create_df_from_tuples(spark, rows, "name string, x double"),
            "x",
            percentages,
            ["name"],
        ),
        "name",
    )
    for name, values in groups.items():
        assert [actual[name][f"p{p}"] for p in percentages] == pytest.approx(
            np.percentile(values, percentages), rel=1e-12
        )


def test_running_totals_handles_empty_input(spark):
    assert (
        running_totals(
            create_df_from_tuples(spark, [], SCHEMA), ["second", "id"], sums=["value"]
        ).count()
        == 0
    )


def test_salted_join_matches_plain_left_join(spark, as_if_large):
    df = create_df_from_tuples(spark, make_skewed_rows(), SCHEMA)
    lookup_df = create_df_from_tuples(
        spark, [("big", 1), ("unused", 2)], "kind string, code int"
    )
    assert find_hot_keys(df, "kind").hot["big"] > 8
    assert keyed(salted_left_join(df, lookup_df, "kind", "id"), "id") == keyed(
        df.join(lookup_df, "kind", "left"), "id"
    )
