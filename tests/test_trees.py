import math
import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tests.forests import build_forest, leaf, split, build_tiny_model
from tests.payments import SCHEMA, make_payments
from tests.support import at, get_data_dir, keyed
from txrisk.models.bundle import Model
from txrisk.models.registry import Registry, get_model_roles
from txrisk.models.scoring import (
    mean_absolute_shapley,
    with_contributions,
    with_margin,
    with_reasons,
)
from txrisk.models.trees import Node, add_shapley_values
from txrisk.operators.features import feature_table
from txrisk.queries import inputs, stored_models
from txrisk.session import create_df_from_records, create_df_from_tuples

FEATURE_NAMES = ["a", "b", "c", "d", "unused"]


def vectors(spark, rows, labels=None):
    indexed_rows = zip(range(len(rows)), rows, labels or [0] * len(rows))
    return create_df_from_tuples(
        spark,
        indexed_rows,
        "transaction_id bigint, features array<float>, is_fraud int",
    )


def make_random_tree(rng: random.Random, depth: int) -> dict:
    if depth == 0 or rng.random() < 0.15:
        return leaf(rng.gauss(0, 1), rng.randrange(1, 50))
    children = make_random_tree(rng, depth - 1), make_random_tree(rng, depth - 1)
    missing_type = rng.choice(["none", "zero", "nan"])
    return split(
        rng.choice(FEATURE_NAMES[:4]),
        rng.choice([-1.0, 0.0, 0.5]),
        *children,
        missing_type,
        rng.random() < 0.5
    )


def select_child(node: dict, row: list) -> dict:
    value = row[FEATURE_NAMES.index(node["feature"])]
    use_default = {"none": False, "nan": value is None, "zero": not value}[
        node["missing_type"]
    ]
    return node["children"][
        not (node["default_left"] if use_default else (value or 0) <= node["threshold"])
    ]


def compute_expected_value(node: dict, row: list, known_features) -> float:
    if "children" not in node:
        return node["node_value"]
    if node["feature"] in known_features:
        return compute_expected_value(select_child(node, row), row, known_features)
    return (
        sum(
            child["cover"] * compute_expected_value(child, row, known_features)
            for child in node["children"]
        )
        / node["cover"]
    )


def credits(trees: list[dict], row: list) -> list[float]:
    contributions = dict.fromkeys(FEATURE_NAMES, 0.0)
    for node in trees:
        while "children" in node:
            contributions[node["feature"]] += (
                select_child(node, row)["node_value"] - node["node_value"]
            )
            node = select_child(node, row)
    return list(contributions.values())


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(8)
    trees = [leaf(-2.0), *(make_random_tree(rng, 5) for _ in range(6))]
    rows = [
        [rng.choice([None, 0.0, -1.0, 0.5, 3.0]) for _ in FEATURE_NAMES]
        for _ in range(60)
    ]
    return trees, rows, build_forest(spark, trees, FEATURE_NAMES)


def test_margins_and_contributions_match_reference_traversal(spark, case):
    trees, rows, forest = case
    for row_id, actual in keyed(
        with_contributions(vectors(spark, rows), forest, ["transaction_id"])
    ).items():
        assert actual["margin"] == pytest.approx(
            sum(
                compute_expected_value(tree, rows[row_id], FEATURE_NAMES)
                for tree in trees
            )
        )
        assert actual["contributions"] == pytest.approx(credits(trees, rows[row_id]))
        assert actual["bias"] + sum(actual["contributions"]) == pytest.approx(
            actual["margin"], abs=1e-9
        )


def test_reasons_are_top_positive_contributions(spark, case):
    trees, rows, forest = case
    for row_id, actual in keyed(
        with_reasons(vectors(spark, rows), forest, ["transaction_id"])
    ).items():
        ranked = sorted(
            zip(FEATURE_NAMES, rows[row_id], credits(trees, rows[row_id])),
            key=lambda entry: -entry[2],
        )
        expected = [
            (name, value, round(contribution, 4))
            for name, value, contribution in ranked[:3]
            if contribution > 0
        ]
        assert [tuple(reason.values()) for reason in actual["reasons"]] == expected


def test_shapley_values_match_brute_force_sum_over_coalitions(spark, case):
    trees, rows, forest = case

    def compute_shapley_value(name, row):
        other_features = [other for other in FEATURE_NAMES if other != name]
        return sum(
            (
                compute_expected_value(tree, row, {*coalition, name})
                - compute_expected_value(tree, row, coalition)
            )
            / (len(FEATURE_NAMES) * math.comb(len(other_features), size))
            for size in range(len(FEATURE_NAMES))
            for coalition in combinations(other_features, size)
            for tree in trees
        )

    expected = {
        name: np.mean([abs(compute_shapley_value(name, row)) for row in rows])
        for name in FEATURE_NAMES
    }
    assert dict(
        mean_absolute_shapley(vectors(spark, rows), forest).collect()
    ) == pytest.approx(expected, abs=1e-12)


def test_batched_shapley_reuses_leaf_integrals_and_matches_per_row_values(
    case, monkeypatch
):
    _, rows, forest = case
    matrix = np.tile(np.array(rows, np.float32).T, 20)
    widths = []
    original_exp = np.exp
    batched_values = np.zeros(matrix.shape)
    per_row_values = np.zeros((len(FEATURE_NAMES), len(rows)))
    monkeypatch.setattr(
        np,
        "exp",
        lambda exponents: widths.append(exponents.shape[1]) or original_exp(exponents),
    )
    for nodes in forest.trees:
        tree = list(map(Node._make, nodes))
        add_shapley_values(tree, matrix, batched_values)
        for i in range(len(rows)):
            add_shapley_values(tree, matrix[:, i : i + 1], per_row_values[:, i : i + 1])
    assert batched_values == pytest.approx(
        np.tile(per_row_values, 20), abs=1e-12
    ) and 1 < max(widths) <= 2 ** len(FEATURE_NAMES)


def test_threshold_separates_adjacent_float32_values(spark):
    above_threshold = np.float32(0.1)
    forest = build_forest(spark, [split("a", 0.1, leaf(-1.0), leaf(1.0))], ["a"])
    margins_df = with_margin(
        vectors(
            spark, [[np.nextafter(above_threshold, np.float32(0))], [above_threshold]]
        ),
        forest,
        (),
    )
    assert [row.margin for row in margins_df.collect()] == [-1, 1]


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    model = build_tiny_model(spark, version="9", notes={"best_round": 2})
    model.save(str(tmp_path))
    loaded_model = Model.load(spark, str(tmp_path))
    payments = [
        row | {"device_info": " Télé "} if row["is_fraud"] else row
        for row in make_payments(50)
    ]
    features_df = feature_table(create_df_from_records(spark, payments, SCHEMA))
    assert loaded_model.describe() == model.describe()
    scores = keyed(loaded_model.score(features_df, ["transaction_id"]))
    assert scores == keyed(model.score(features_df, ["transaction_id"]))
    assert len({row["score"] for row in scores.values()}) == 4


def test_model_roles_reflect_registrations_and_promotions(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    model = build_tiny_model(spark)

    def collect_roles():
        roles_df = get_model_roles(
            registry.table("model_versions"), registry.table("retrain_runs")
        )
        return {row[0]: tuple(row[-3:]) for row in roles_df.collect()}

    assert registry.register(model, at(0)).version == registry.champion() == "1"
    assert collect_roles() == {"1": (True, False, False)}
    registry.register(model, at(1))
    assert collect_roles() == {"1": (True, False, False), "2": (False, False, True)}
    registry.record_run(
        {"challenger_version": "2", "run_at": at(2), "decision": "PROMOTED"}
    )
    assert collect_roles() == {"1": (False, True, False), "2": (True, False, True)}
    assert (registry.champion(), registry.last_run_at()) == ("2", at(2))
    with pytest.raises(LookupError):
        registry.load("3")


def test_write_reference_overwrites_only_matching_version(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    model = build_tiny_model(spark, version="1")
    for version, count in (("1", 5), ("2", 4), ("1", 3)):
        registry.write_reference(replace(model, version=version), spark.range(count))
    assert [registry.reference(version).count() for version in "123"] == [3, 4, 0]


def test_drift_reference_matches_batch_scores_on_validation_split(spark):
    data_dir = get_data_dir("sf0.001")
    reference = keyed(stored_models.build_drift_reference(spark, data_dir))
    scores = keyed(stored_models.batch_score(spark, data_dir))
    validation_df = inputs.transactions(spark, data_dir).where(
        inputs.bounds(spark, data_dir).condition("valid")
    )
    assert set(reference) == set(keyed(validation_df.select("transaction_id")))
    assert all(
        row["score"] == scores[transaction_id]["score"]
        for transaction_id, row in reference.items()
    )


def test_shapley_summary_ranks_top_twenty_features(spark):
    rows = sorted(
        stored_models.shapley_summary(spark, get_data_dir("sf0.001")).collect(),
        key=lambda row: -row[2],
    )
    assert [row.importance_rank for row in rows] == list(range(1, 21)) and rows[
        -1
    ].mean_abs_value > 0


def test_stress_test_cost_matches_batch_decisions_on_live_split(spark):
    data_dir = get_data_dir("sf0.01")
    live_df = inputs.transactions(spark, data_dir).where(
        inputs.bounds(spark, data_dir).condition("live")
    )
    decisions_df = stored_models.batch_score(spark, data_dir).join(
        live_df, "transaction_id"
    )
    rows = decisions_df.select("decision", "is_fraud", "transaction_amt").collect()
    costs = [
        {"approve": is_fraud * amount, "review": 5, "block": 25 * (1 - is_fraud)}[
            decision
        ]
        for decision, is_fraud, amount in rows
    ]
    scenarios = keyed(stored_models.policy_stress_test(spark, data_dir), "scenario")
    assert scenarios["actual"]["n_rows"] == scenarios["shifted"]["n_rows"] == len(rows)
    assert scenarios["actual"]["total_cost"] == pytest.approx(sum(costs))
    assert scenarios["shifted"]["total_cost"] > scenarios["actual"]["total_cost"]
