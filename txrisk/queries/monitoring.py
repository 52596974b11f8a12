"""Model monitoring queries over the prediction and label logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.sql import double
from txrisk.models.registry import Registry, from_micros
from txrisk.operators import predictions
from txrisk.operators.drift import DriftRules, column_distances
from txrisk.operators.feeds import decode_payloads
from txrisk.plans.monitoring import (
    check_drift,
    check_recent_drift,
    check_serving_skew,
    retrain_if_needed,
    mismatches_by_version,
)
from txrisk.plans.workspace import Workspace
from txrisk.queries import inputs
from txrisk.schema import LOGGED_FEATURES
from txrisk.session import create_df_from_records
from txrisk.sources.scratch import new_scratch_path
from txrisk.sources.tables import read_table
from txrisk.streaming.runner import start_append

DECODED_FIELDS = (
    "transaction_amt",
    "product_cd",
    "card1",
    "d1",
    "id_02",
    "v35",
    "p_emaildomain",
    "device_info",
)

_COMPARISON_COLUMNS = ("model_version", "column_name", "n_reference", "n_current")
_COLUMN_DRIFT_THRESHOLD = double(DriftRules.column_limit)
_ALARM_SCHEMA = """status string, current_rows bigint, first_dt bigint, last_dt bigint, mean_score double,
    n_monitored int, drifted_columns array<string>, drifted_share double, score_drift double, drift_detected boolean"""


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each of the 5,000 most recent transactions."""
    columns = ["transaction_dt", "logged_at", "model_version", "score", "decision"]
    latest_df = predictions.latest_predictions(
        inputs.prediction_log(spark, data_dir), columns
    )
    rank_expr = "row_number() OVER (ORDER BY transaction_dt DESC, transaction_id DESC) AS recency_rank"
    return predictions.get_latest_rows(latest_df, DriftRules.window).selectExpr(
        "transaction_id", rank_expr, *columns
    )


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction's latest prediction to its latest label and add the confusion matrix outcome."""
    return predictions.labelled_predictions(
        inputs.prediction_log(spark, data_dir), inputs.label_log(spark, data_dir)
    )


def decode_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged request payloads into typed transactions, with labels where available."""
    latest_df = predictions.latest_predictions(
        inputs.prediction_log(spark, data_dir), ["transaction_dt", "payload"]
    )
    labelled_df = latest_df.join(
        predictions.latest_labels(inputs.label_log(spark, data_dir)),
        "transaction_id",
        "left",
    )
    decoded_df = decode_payloads(labelled_df, DECODED_FIELDS)
    return decoded_df.select(
        "transaction_id", "transaction_dt", *DECODED_FIELDS, "is_fraud"
    )


def live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served models against delayed labels, for the recent window and overall."""
    return predictions.live_performance(
        inputs.prediction_log(spark, data_dir), inputs.label_log(spark, data_dir)
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles and throughput per model version and check the latency budget."""
    return predictions.latency_summary(inputs.prediction_log(spark, data_dir))


def _compute_drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["score", *LOGGED_FEATURES]
    current_df = predictions.latest_predictions(
        inputs.prediction_log(spark, data_dir), ["model_version", *columns]
    )
    return column_distances(
        read_table(spark, data_dir, "drift_reference"),
        current_df,
        columns,
        ["model_version"],
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance from the reference for the score and each logged feature, per model version."""
    return _compute_drift_distances(spark, data_dir).selectExpr(
        *_COMPARISON_COLUMNS,
        "wasserstein AS distance",
        "normed AS normed_distance",
        f"normed >= {_COLUMN_DRIFT_THRESHOLD} AS drifted",
    )


def drift_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance from the reference for low-cardinality features, per model version."""
    return (
        _compute_drift_distances(spark, data_dir)
        .where("is_discrete")
        .selectExpr(
            *_COMPARISON_COLUMNS,
            "int(n_values) AS n_values",
            "drift AS distance",
            f"drift >= {_COLUMN_DRIFT_THRESHOLD} AS drifted",
        )
    )


def _run_drift_check(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> dict:
    log_df = inputs.prediction_log(spark, data_dir)
    labels_df = inputs.label_log(spark, data_dir)
    reports_dir = new_scratch_path(spark, "drift")
    return check_drift(
        log_df,
        labels_df,
        Registry(spark, data_dir),
        reports_dir,
        inputs.SERVED_VERSION,
        now=now,
    )


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check on the served model's most recent predictions."""
    return create_df_from_records(
        spark, [_run_drift_check(spark, data_dir)], _ALARM_SCHEMA
    )


def partitioned_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions into a time-partitioned log and run the drift check on its latest partitions."""
    workspace = Workspace.at(new_scratch_path(spark, "drift"))
    registry = Registry(spark, data_dir)
    prediction_stream, label_stream = (
        inputs.stream(spark, data_dir, table)
        for table in ("prediction_log", "label_log")
    )
    start_append(
        prediction_stream, workspace.predictions, workspace.checkpoints
    ).awaitTermination()
    partitioned_log = workspace.partitioned_log(registry)
    outcomes = workspace.current_outcomes(prediction_stream, label_stream)
    summary = check_recent_drift(
        partitioned_log,
        outcomes,
        registry,
        workspace.drift_reports,
        inputs.SERVED_VERSION,
    )
    return create_df_from_records(spark, [summary], _ALARM_SCHEMA)


def monitor_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to trigger retraining, as of the latest logged prediction."""
    as_of_micros = (
        inputs.prediction_log(spark, data_dir)
        .selectExpr("unix_micros(max(logged_at))")
        .collect()[0][0]
    )
    result = retrain_if_needed(
        _run_drift_check(spark, data_dir, from_micros(as_of_micros)),
        Registry(spark, data_dir),
    )
    schema = "as_of timestamp, drift_detected boolean, labelled_rows bigint, minutes_since_run double, verdict string"
    return create_df_from_records(spark, [result], schema)


def skew_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in features, scores and decisions against an offline run of the first model."""
    model = Registry(spark, data_dir).load(inputs.FIRST_VERSION)
    features_df = inputs.features(spark, data_dir, model.feature_names)
    log_df = inputs.prediction_log(spark, data_dir)
    report = check_serving_skew(
        features_df, log_df, model, f"{new_scratch_path(spark, 'skew')}/report.json"
    )
    return create_df_from_records(
        spark,
        [report],
        """n_rows bigint, n_cells bigint, mismatched_cells bigint, mismatch_rate double, max_score_gap double,
        p99_score_gap double, decision_agreement double""",
    )


def skew_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online/offline mismatches per feature and model version, using each version's own encoders."""
    features_df = inputs.features(spark, data_dir, LOGGED_FEATURES)
    log_df = inputs.prediction_log(spark, data_dir)
    return mismatches_by_version(features_df, log_df, Registry(spark, data_dir))
