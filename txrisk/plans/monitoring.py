"""Monitor the served model: drift detection, retraining triggers and training-serving skew checks."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.models.bundle import Model
from txrisk.models.registry import Registry
from txrisk.operators.drift import DriftRules, drift_summary
from txrisk.operators.encoding import Encoders
from txrisk.operators.features import feature_vectors
from txrisk.operators.predictions import (
    current_performance,
    latest_predictions,
    get_latest_rows,
    outcome_performance,
    with_logged_columns,
)
from txrisk.operators.retraining import RetrainRules
from txrisk.operators.serving_skew import (
    feature_mismatches,
    score_agreement,
    with_logged_values,
)
from txrisk.plans.retraining import retraining_under_way
from txrisk.schema import LOGGED_FEATURES
from txrisk.session import create_df_from_tuples
from txrisk.sources import files
from txrisk.sources.logs import PredictionLog
from txrisk.sources.scratch import materialize

_SELECTION_COLUMNS = (
    "transaction_dt",
    "model_version",
    "logged_at",
    "score",
    "decision",
)


def check_drift(
    predictions: DataFrame,
    labels: DataFrame,
    registry: Registry,
    report_dir: str,
    version: str | None = None,
    rules: DriftRules = DriftRules(),
    now: datetime | None = None,
) -> dict:
    """Compare a model version's latest predictions with its reference data. Defaults to the champion.

    The summary, including live performance, is returned and written to a timestamped file and to
    ``latest.json``. Other versions' predictions are excluded because their encodings are not comparable.
    """
    latest_df = materialize(latest_predictions(predictions, _SELECTION_COLUMNS))
    performance = current_performance(latest_df, labels)
    return _report_drift(
        predictions, latest_df, performance, registry, report_dir, version, rules, now
    )


def check_recent_drift(
    log: PredictionLog,
    outcomes: DataFrame,
    registry: Registry,
    report_dir: str,
    version: str | None = None,
    rules: DriftRules = DriftRules(),
    now: datetime | None = None,
) -> dict:
    """Check drift like :func:`check_drift`, using the latest log partitions and the current ``outcomes`` table."""
    version = version or registry.champion()
    recent_df = log.covering(version, rules.window)
    latest_df = latest_predictions(recent_df, _SELECTION_COLUMNS)
    return _report_drift(
        recent_df,
        latest_df,
        outcome_performance(outcomes),
        registry,
        report_dir,
        version,
        rules,
        now,
    )


def _report_drift(
    predictions: DataFrame,
    latest_df: DataFrame,
    performance: DataFrame,
    registry: Registry,
    report_dir: str,
    version: str | None,
    rules: DriftRules,
    now: datetime | None,
) -> dict:
    spark = registry.spark
    version = version or registry.champion()
    now = now or datetime.now(UTC)
    monitored_cols = registry.describe(version)["monitor_columns"]
    reference_df = registry.reference(version)
    columns = [
        name
        for name in monitored_cols
        if name in {*predictions.columns} & {*reference_df.columns}
    ]
    window_df = get_latest_rows(
        latest_df.where(F.col("model_version") == version), rules.window
    )
    current_df = with_logged_columns(window_df, predictions, columns)
    config_df = create_df_from_tuples(
        spark,
        [(version, monitored_cols)],
        "model_version string, monitor_columns array<string>",
    )

    summary = (
        drift_summary(config_df, reference_df, current_df, columns, rules)
        .collect()[0]
        .asDict(recursive=True)
    )
    summary["performance"] = {row.scope: row.asDict() for row in performance.collect()}
    summary |= {"checked_at": now, "rules": asdict(rules)}
    for name in (f"drift-{now:%Y%m%dT%H%M%S}.json", "latest.json"):
        files.write_json(spark, f"{report_dir}/{name}", summary)
    return summary


def retrain_if_needed(
    summary: dict,
    registry: Registry,
    rules: RetrainRules = RetrainRules(),
    start_retraining: Callable[[str], dict] | None = None,
) -> dict:
    """Decide from a drift summary whether to retrain, and do so if ``start_retraining`` is given.

    The result contains the ``verdict``, the metrics it is based on, and a ``run`` entry with either the
    retraining run record or the reason it was skipped.
    """
    now = summary["checked_at"]
    last_run_at = registry.last_run_at()
    labelled_rows = summary["performance"]["all"]["labelled_rows"]
    minutes_since_run = (
        None if last_run_at is None else (now - last_run_at).total_seconds() / 60
    )
    verdict = rules.trigger_verdict(
        summary["drift_detected"], labelled_rows, minutes_since_run
    )
    skip_reason = {
        "no_drift": "no drift was detected",
        "waiting_for_labels": f"{labelled_rows} of the {rules.min_labelled_rows} labels needed have arrived",
        "cooldown": f"the last run was less than {rules.cooldown_minutes} minutes ago",
    }.get(verdict)
    if skip_reason is None and start_retraining is None:
        skip_reason = "automatic retraining is off"
    if skip_reason is None and retraining_under_way(registry, now):
        skip_reason = "another retraining is under way"
    return {
        "as_of": now,
        "drift_detected": summary["drift_detected"],
        "labelled_rows": labelled_rows,
        "minutes_since_run": minutes_since_run,
        "verdict": verdict,
        "run": (
            {"decision": "SKIPPED", "reason": skip_reason}
            if skip_reason
            else start_retraining("drift")
        ),
    }


def check_serving_skew(
    features: DataFrame, predictions: DataFrame, model: Model, report_path: str
) -> dict:
    """Rescore the logged transactions found in the feature table and report differences from the log."""
    compared_cols = [
        name for name in model.feature_names if name in predictions.columns
    ]
    vectors_df = model.vectors(
        with_logged_values(
            features, predictions, ["score", "decision", *compared_cols]
        ),
        ["logged"],
    )
    pairs_df = materialize(model.score_vectors(vectors_df, ["logged", "features"]))

    mismatches_df = feature_mismatches(pairs_df, model.feature_names, compared_cols)
    mismatches_by_feature = dict(
        mismatches_df.select("feature", "n_mismatched").collect()
    )
    report = score_agreement(pairs_df).collect()[0].asDict()
    n_cells = report["n_rows"] * len(compared_cols)
    n_mismatched = sum(mismatches_by_feature.values())
    report |= {
        "model_version": model.version,
        "n_cells": n_cells,
        "mismatched_cells": n_mismatched,
        "mismatch_rate": n_mismatched / n_cells if n_cells else None,
        "mismatches_by_feature": mismatches_by_feature,
    }
    files.write_json(features.sparkSession, report_path, report)
    return report


def mismatches_by_version(
    features: DataFrame, predictions: DataFrame, registry: Registry
) -> DataFrame:
    """Count mismatches between logged and recomputed values, per registered model version and logged feature.

    Each prediction is recomputed with its own version's encoders. All versions are processed in one pass.
    """
    logged_df = with_logged_values(
        features, predictions, ["model_version", *LOGGED_FEATURES]
    )
    # Small enough to broadcast: one row per training run.
    priors_df = registry.table("model_versions").select("model_version", "target_prior")
    joined_df = logged_df.selectExpr("*", "logged.model_version").join(
        F.broadcast(priors_df), "model_version"
    )
    encoders = Encoders(
        registry.encoder_entries(), "target_prior", scope=("model_version",)
    )
    pairs_df = feature_vectors(
        joined_df, LOGGED_FEATURES, encoders, ["model_version", "logged"]
    )
    return feature_mismatches(
        pairs_df, LOGGED_FEATURES, LOGGED_FEATURES, ["model_version"]
    )
