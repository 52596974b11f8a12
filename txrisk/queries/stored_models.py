"""Queries that score with, explain and describe the stored models."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.models import importance, registry, scoring
from txrisk.models.boosting import stopping_curve
from txrisk.models.bundle import REFERENCE_ROWS, Model
from txrisk.models.stages import RiskScorer
from txrisk.operators.sampling import sample_condition
from txrisk.plans.evaluation import describe_models, score_table, stress_test
from txrisk.queries import inputs
from txrisk.session import create_df_from_tuples
from txrisk.sources.scratch import new_scratch_path
from txrisk.sources.tables import read_table

TOP_SHAPLEY_FEATURES = 20


def _load_served_model_and_vectors(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> tuple[Model, DataFrame]:
    model = inputs.load_served_model(spark, data_dir)
    features_df = inputs.features(spark, data_dir, model.feature_names)
    if split:
        features_df = features_df.where(inputs.bounds(spark, data_dir).condition(split))
    return model, model.vectors(features_df, ["transaction_id", "is_fraud"])


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's raw score, calibrated score and decision for every transaction."""
    model = inputs.load_served_model(spark, data_dir)
    output_path = new_scratch_path(spark, "scored")
    return score_table(
        inputs.features(spark, data_dir, model.feature_names), model, output_path
    ).drop("model_version")


def path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each transaction's log-odds exactly into contributions from the features on its decision paths."""
    model, vectors_df = _load_served_model_and_vectors(spark, data_dir)
    return scoring.with_contributions(vectors_df, model.forest, ["transaction_id"])


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three features per transaction with the largest positive contributions, and their values."""
    model, vectors_df = _load_served_model_and_vectors(spark, data_dir)
    return (
        scoring.with_reasons(vectors_df, model.forest, ["transaction_id"])
        .selectExpr("transaction_id", "posexplode(reasons) AS (place, reason)")
        .selectExpr("transaction_id", "place + 1 AS reason_rank", "reason.*")
    )


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by mean absolute Shapley value over the full test split."""
    model, vectors_df = _load_served_model_and_vectors(spark, data_dir, "test")
    rank_expr = (
        "row_number() OVER (ORDER BY mean_abs_value DESC, feature) AS importance_rank"
    )
    ranked_df = scoring.mean_absolute_shapley(vectors_df, model.forest).selectExpr(
        "feature", rank_expr, "mean_abs_value"
    )
    return ranked_df.where(f"importance_rank <= {TOP_SHAPLEY_FEATURES}")


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's validation average precision per boosting round, flagging the best round."""
    model, vectors_df = _load_served_model_and_vectors(spark, data_dir, "valid")
    curve = stopping_curve(vectors_df, model.forest)
    rows = (
        (round_no, pr_auc, round_no == curve.best_round)
        for round_no, pr_auc in enumerate(curve.precisions, 1)
    )
    return create_df_from_tuples(
        spark, rows, "round_no int, valid_pr_auc double, is_best boolean"
    )


def build_drift_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of the validation split as the served model's drift reference and return selected columns."""
    model_registry = inputs.scratch_registry(spark, data_dir)
    validation_filter = inputs.bounds(spark, data_dir).condition("valid")
    model = inputs.load_served_model(spark, data_dir)
    sample_filter = sample_condition(
        inputs.transactions(spark, data_dir).where(validation_filter), REFERENCE_ROWS
    )
    sample_df = inputs.features(spark, data_dir, model.feature_names).where(
        f"{validation_filter} AND {sample_filter}"
    )
    model_registry.write_reference(
        model,
        model.reference_rows(model.vectors(sample_df, ["transaction_id", "is_fraud"])),
    )
    return model_registry.reference(model.version).selectExpr(
        *("transaction_id", "int(is_fraud) AS is_fraud", "score"),
        *("log_amt", "card1_n_prev", "device_type_map", "addr1_freq"),
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model as a bundle, reload it from the bundle alone, and summarize the reloaded model and its scores."""
    model_registry = registry.Registry(spark, data_dir)
    bundles_dir = new_scratch_path(spark, "bundles")
    reloaded_models = []
    for index, version in enumerate(model_registry.versions()):
        RiskScorer(model_registry.load(version)).save(f"{bundles_dir}/{index}")
        reloaded_models.append(
            RiskScorer.read().session(spark).load(f"{bundles_dir}/{index}").model
        )
    feature_names = [name for model in reloaded_models for name in model.feature_names]
    return describe_models(
        inputs.features(spark, data_dir, feature_names), reloaded_models
    )


def policy_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model's quality, decisions and cost on the live split in the baseline and shifted scenarios."""
    model = inputs.load_served_model(spark, data_dir)
    live_start = inputs.bounds(spark, data_dir).live_start
    return stress_test(inputs.payments(spark, data_dir), model, live_start)


def model_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's role (champion, previous champion or challenger) and serving period."""
    versions_df = read_table(spark, data_dir, "model_versions")
    runs_df = read_table(spark, data_dir, "retrain_runs")
    return registry.get_model_roles(versions_df, runs_df)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 25 features by split gain."""
    return importance.feature_importance(read_table(spark, data_dir, "model_nodes"))


def monitored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns to monitor for drift for each model."""
    nodes_df = read_table(spark, data_dir, "model_nodes")
    versions_df = read_table(spark, data_dir, "model_versions")
    return importance.monitored_columns(nodes_df, versions_df)
