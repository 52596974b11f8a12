"""Queries that evaluate the quality, calibration and cost of saved model scores."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.policy import Costs, Thresholds
from txrisk.models.calibration import Calibration
from txrisk.operators import metrics, thresholds
from txrisk.plans.evaluation import report_scores
from txrisk.sources import files
from txrisk.sources.scratch import new_scratch_path
from txrisk.sources.tables import read_table

BASELINE_POLICY = Thresholds(review=0.025, block=0.75)
COST_SETTINGS = {
    "default": Costs(),
    "lean": Costs(review=2, false_decline=10, catch_rate=0.7),
}

_MODEL_KEY = ["model_name"]


def _read_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_scores")


def _read_split_scores(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return metrics.unpivot_model_scores(
        _read_saved_scores(spark, data_dir).where(f"split_name = '{split}'")
    )


def score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall and ROC curves on the test split."""
    return metrics.score_curve(_read_split_scores(spark, data_dir, "test"), _MODEL_KEY)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PR AUC, ROC AUC, two operating points and the Brier score per model and split."""
    group_cols = [*_MODEL_KEY, "split_name"]
    scores_df = metrics.unpivot_model_scores(
        _read_saved_scores(spark, data_dir).drop("transaction_amt")
    )
    return metrics.ranking_metrics(
        metrics.cumulative_score_counts(scores_df, group_cols), group_cols
    )


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed fraud rate in ten quantile bins of the test split."""
    scores_df = _read_split_scores(spark, data_dir, "test").drop("transaction_amt")
    return metrics.reliability_curve(
        metrics.cumulative_score_counts(scores_df, _MODEL_KEY)
    )


def decision_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the baseline policy to each tuned score and compute its cost at review catch rates of 100% and 50%."""
    return _read_saved_scores(spark, data_dir).selectExpr(
        "transaction_id",
        f"{BASELINE_POLICY.decide('score_tuned')} AS decision",
        f"{Costs().of_decision()} AS row_cost",
        f"{Costs(catch_rate=0.5).of_decision()} AS row_cost_half_caught",
    )


def policy_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline policy's test confusion matrix and cost per model, for flagging and for blocking."""
    decisions_df = _read_split_scores(spark, data_dir, "test").selectExpr(
        "*", f"{BASELINE_POLICY.decide()} AS decision"
    )
    return (
        thresholds.policy_outcomes(
            thresholds.count_decisions(decisions_df, _MODEL_KEY), by=_MODEL_KEY
        )
        .selectExpr(
            "*",
            "stack(2, 'flagged', flagged, 'blocked', blocked) AS (action_level, counts)",
        )
        .select(*_MODEL_KEY, "action_level", "counts.*", "total_cost", "no_model_cost")
    )


def threshold_cost_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned model's validation cost and review volume for every candidate threshold pair."""
    valid_df = (
        _read_saved_scores(spark, data_dir)
        .where("split_name = 'valid'")
        .withColumnRenamed("score_tuned", "score")
    )
    return thresholds.cost_grid(thresholds.policy_ladder(valid_df))


def optimize_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost thresholds on the validation split, for the default and lean cost settings."""
    candidates = thresholds.policy_ladder(
        _read_split_scores(spark, data_dir, "valid"), _MODEL_KEY
    )
    return thresholds.cheapest_thresholds(candidates, COST_SETTINGS, _MODEL_KEY)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the tuned scores to fraud probabilities with isotonic regression fitted on the validation split."""
    scores_df = _read_saved_scores(spark, data_dir)
    calibration = Calibration.fit(
        scores_df.where("split_name = 'valid'"), "score_tuned"
    )
    files.write_json(
        spark,
        f"{new_scratch_path(spark, 'calibration')}/knots.json",
        asdict(calibration),
    )
    return scores_df.selectExpr(
        "transaction_id",
        "split_name",
        f"{calibration.fitted('score_tuned')} AS fitted",
        f"{calibration.calibrated('score_tuned')} AS calibrated",
    )


def evaluate_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's thresholds from the validation split and its test metrics, cost and savings."""
    report_df = report_scores(
        _read_saved_scores(spark, data_dir),
        f"{new_scratch_path(spark, 'report')}/metrics.json",
    )
    return report_df.selectExpr(
        *(
            "model_name",
            "review_threshold",
            "block_threshold",
            "valid_cost",
            "test_cost",
            "n_review",
            "n_block",
        ),
        *(
            "pr_auc",
            "roc_auc",
            "brier",
            "saved_vs_no_model",
            "saved_pct",
            "saved_vs_rules",
        ),
    )
