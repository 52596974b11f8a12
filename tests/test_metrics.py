import json
import math

import numpy as np
import pytest

from tests.support import get_data_dir
from txrisk.functions.policy import Costs, Thresholds
from txrisk.models.calibration import Calibration
from txrisk.operators.metrics import (
    ranking_metrics,
    reliability_curve,
    cumulative_score_counts,
)
from txrisk.queries.evaluation import isotonic_calibration
from txrisk.session import create_df_from_tuples
from txrisk.sources.tables import read_table


def scored(spark, labels, scores, amounts=None):
    rows = zip(labels, scores, [10.0] * len(labels) if amounts is None else amounts)
    df = create_df_from_tuples(
        spark, rows, "is_fraud bigint, score double, transaction_amt double"
    )
    return df.selectExpr("*", "'only' AS model_name")


def compute_ranking_metrics(spark, labels, scores):
    return ranking_metrics(
        cumulative_score_counts(scored(spark, labels, scores))
    ).collect()[0]


def test_metrics_match_hand_computed_values(spark):
    actual = compute_ranking_metrics(spark, [1, 0, 1, 0, 0], [0.9, 0.7, 0.5, 0.5, 0.0])
    assert tuple(actual) == pytest.approx((0.75, 0.75, 0.5, 0.5, 0.2))


def test_equal_scores_rank_no_better_than_chance(spark):
    assert tuple(
        compute_ranking_metrics(spark, [1, 0, 0, 0], [0.5] * 4)
    ) == pytest.approx((0.25, 0.5, 0, 0.25, 0.25))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_yields_only_brier_score(spark, label):
    assert tuple(compute_ranking_metrics(spark, [label] * 2, [0.0, 1.0])) == (
        None,
        None,
        None,
        None,
        0.5,
    )


def test_reliability_bins_never_split_ties(spark):
    def get_bin_counts(scores):
        cumulative_df = cumulative_score_counts(
            scored(spark, [0] * len(scores), scores), ["model_name"]
        )
        return sorted(
            (row.bin_no, row.n_rows)
            for row in reliability_curve(cumulative_df).collect()
        )

    assert get_bin_counts([0.3] * 5) == [(0, 5)]
    assert get_bin_counts([0.0] * 8 + [0.2, 0.4, 7.0]) == [(0, 8), (1, 1), (2, 2)]


def test_decisions_use_inclusive_thresholds_and_have_expected_costs(spark):
    scored_df = scored(
        spark, [1, 0, 1, 0, 0, 1], [0.19, 0.0, 0.2, 0.59, 0.6, 1.0], [80.0] * 6
    )
    costs_df = scored_df.selectExpr(
        f"{Thresholds(0.2, 0.6).decide()} AS decision",
        Costs(catch_rate=0.75).of_decision(),
    )
    assert [tuple(row) for row in costs_df.collect()] == [
        *(
            ("approve", 80),
            ("approve", 0),
            ("review", 25),
            ("review", 5),
            ("block", 25),
            ("block", 0),
        )
    ]


def test_review_threshold_cannot_exceed_block_threshold():
    with pytest.raises(ValueError):
        Thresholds(review=0.6, block=0.2)


def test_calibration_matches_isotonic_regression(spark):
    rng = np.random.default_rng(7)
    scores = rng.random(300).round(2)
    labels = (rng.random(300) < scores**2).astype(int)
    calibration = Calibration.fit(scored(spark, labels, scores).repartition(6), "score")
    xs = np.unique(scores)
    rates = np.array(
        [
            [labels[(scores >= min(a, b)) & (scores <= max(a, b))].mean() for b in xs]
            for a in xs
        ]
    )
    minimax = [rates[: i + 1, i:].min(axis=1).max() for i in range(len(xs))]
    test_scores = [-1.0, *xs, *(xs + 0.004), 2.0]
    fitted = (
        create_df_from_tuples(spark, zip(test_scores), "x double")
        .selectExpr(calibration.fitted("x"))
        .collect()
    )
    assert [row[0] for row in fitted] == pytest.approx(
        np.interp(test_scores, xs, minimax)
    )


def test_calibration_preserves_ranking_and_fraud_rate(spark):
    data_dir = get_data_dir("sf0.01")
    saved_scores_df = read_table(spark, data_dir, "saved_scores").select(
        "transaction_id", "is_fraud", "score_tuned"
    )
    scores_pdf = (
        isotonic_calibration(spark, data_dir)
        .join(saved_scores_df, "transaction_id")
        .toPandas()
    )
    assert (
        scores_pdf.calibrated.rank() == scores_pdf.score_tuned.rank()
    ).all() and scores_pdf.calibrated.between(0, 1).all()
    validation_pdf = scores_pdf[scores_pdf.split_name == "valid"]
    assert validation_pdf.fitted.mean() == pytest.approx(validation_pdf.is_fraud.mean())
