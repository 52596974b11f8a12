"""Queries that run the streaming jobs until the stored tables are fully processed.

Order-dependent jobs read their table as files partitioned by time range, a few per micro-batch. The other jobs read
the table in place.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.payment import PSEUDO_USER_EXPR
from txrisk.models.registry import Registry
from txrisk.plans.workspace import Workspace
from txrisk.queries import inputs
from txrisk.schema import (
    AMOUNT_FEATURES,
    EVENT_ORDER,
    NOVELTY_FEATURES,
    TABLE_SCHEMAS,
    VELOCITY_FEATURES,
)
from txrisk.sources.logs import append_once, read_log
from txrisk.sources.scratch import new_scratch_path
from txrisk.sources.tables import read_table
from txrisk.streaming import dashboards, series
from txrisk.streaming.labels import LABEL_SCHEMA, OutcomeTable, start_label_ingestion
from txrisk.streaming.requests import FeatureBatch
from txrisk.streaming.runner import (
    catch_up,
    read_ordered_stream,
    read_stream,
    start_append,
)
from txrisk.streaming.scoring import RELOAD_SCHEMA, ScoringStream


def _create_workspace(spark: SparkSession) -> Workspace:
    return Workspace.at(new_scratch_path(spark, "stream"))


def warm_online_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every card and pseudo-user after loading all history before the live split."""
    state = _create_workspace(spark).feature_state(spark)
    state.warm(
        inputs.payments(spark, data_dir).where(
            inputs.bounds(spark, data_dir).condition("history")
        )
    )
    return state.entities().drop("oldest_recent_dt")


def stream_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and amount features incrementally from state over the transaction stream."""
    workspace = _create_workspace(spark)
    payments_df = inputs.transactions(spark, data_dir).select(
        "transaction_id", "transaction_dt", "transaction_amt", "card1", "addr1", "d1"
    )
    output_columns = ["transaction_id", *VELOCITY_FEATURES, *AMOUNT_FEATURES]

    def write_batch(feature_batch: FeatureBatch) -> None:
        append_once(
            feature_batch.rows.selectExpr(*output_columns),
            workspace.features,
            feature_batch.batch.name,
        )

    state = workspace.feature_state(spark)
    state.reset(payments_df.count())
    catch_up(
        state.start_payments(
            read_ordered_stream(payments_df, EVENT_ORDER, min_batches=3), write_batch
        )
    )
    return read_log(
        spark,
        workspace.features,
        ", ".join(
            f"{name} {'double' if '_amt_' in name else 'bigint'}"
            for name in output_columns
        ),
    )


def stream_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new devices and email domains in the request stream, starting from state seeded with all transactions."""
    workspace = _create_workspace(spark)
    state = workspace.feature_state(spark)
    state.seed(inputs.payments(spark, data_dir))

    def write_batch(feature_batch: FeatureBatch) -> None:
        novelty_df = feature_batch.rows.selectExpr(
            "request_id",
            "transaction_id",
            f"{PSEUDO_USER_EXPR} AS uid",
            *NOVELTY_FEATURES,
        )
        append_once(novelty_df, workspace.features, feature_batch.batch.name)

    catch_up(
        state.start_requests(
            inputs.read_request_stream(spark, data_dir),
            workspace.set_aside,
            write_batch,
        )
    )
    return read_log(
        spark,
        workspace.features,
        """request_id bigint, transaction_id bigint, uid string, uid_n_devices_prev bigint, uid_device_is_new int,
        uid_n_emails_prev bigint, uid_email_is_new int""",
    )


def stream_state_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state retained after processing the request stream: lifetime totals and the last 7 days of events."""
    workspace = _create_workspace(spark)
    state = workspace.feature_state(spark)
    state.reset(read_table(spark, data_dir, "score_requests").count())
    catch_up(
        state.start_requests(
            inputs.read_request_stream(spark, data_dir), workspace.set_aside
        )
    )
    return state.entities().drop("amt_sumsq", "devices", "emails")


def _run_scoring_stream(
    spark: SparkSession, data_dir: str, scoring: ScoringStream
) -> ScoringStream:
    scoring.state.seed(inputs.payments(spark, data_dir))
    catch_up(scoring.start(inputs.read_request_stream(spark, data_dir)))
    return scoring


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: scored (with the served model's score and reason codes), late or invalid."""
    scoring = _run_scoring_stream(
        spark,
        data_dir,
        _create_workspace(spark).scoring(
            Registry(spark, data_dir), inputs.SERVED_VERSION
        ),
    )
    scored_df = scoring.predictions().selectExpr(
        *(
            "request_id",
            "'scored' AS status",
            "transaction_id",
            "activity.card1_cnt_24h",
            "activity.uid_n_prev",
        ),
        *("score", "decision", "reasons.feature AS reasons"),
    )
    rejected_df = scoring.set_aside().select("request_id", "status", "transaction_id")
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the champion at its arrival time, preserving feature state across model changes."""
    scored_df = _run_scoring_stream(
        spark, data_dir, _create_workspace(spark).scoring(Registry(spark, data_dir))
    ).predictions()
    return scored_df.select(
        "request_id",
        "transaction_id",
        "model_version",
        "activity.card1_n_prev",
        "score",
        "decision",
    )


def stream_model_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predictions, serving model versions, and successful and failed reloads per minute of the request stream."""
    workspace = _create_workspace(spark)
    _run_scoring_stream(
        spark, data_dir, workspace.scoring(Registry(spark, data_dir), backfill=True)
    )
    predictions_df = read_stream(
        spark, workspace.predictions, TABLE_SCHEMAS["prediction_log"]
    )
    events_df = dashboards.serving_events(
        predictions_df, read_stream(spark, workspace.reloads, RELOAD_SCHEMA)
    )
    return _run_and_read(
        dashboards.Dashboard(dashboards.MODEL_RELOADS, events_df, workspace.dashboards),
        workspace,
    )


def stream_ingest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid label posts and return the resulting label log."""
    workspace = _create_workspace(spark)
    posts_df = inputs.stream(spark, data_dir, "label_posts")
    start_label_ingestion(
        posts_df, workspace.labels, workspace.quarantine, workspace.checkpoints
    ).awaitTermination()
    return read_log(spark, workspace.labels, LABEL_SCHEMA).selectExpr(
        "post_id",
        "label_no",
        "transaction_id",
        "int(is_fraud) AS is_fraud",
        "transaction_dt",
        "received_at",
    )


def stream_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prediction and label logs and return the latest prediction and label for each transaction."""
    workspace = _create_workspace(spark)
    outcomes = OutcomeTable(spark, workspace.state)
    predictions_df = inputs.stream(spark, data_dir, "prediction_log")
    labels_df = inputs.stream(spark, data_dir, "label_log")
    outcomes.start(predictions_df, labels_df, workspace.checkpoints).awaitTermination()
    return outcomes.read().drop("transaction_dt")


def append_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all predictions to a new log in several micro-batches, restarting after the first, and read it back."""
    workspace = _create_workspace(spark)
    predictions_df = read_ordered_stream(
        inputs.prediction_log(spark, data_dir), ["logged_at"], 4
    )
    hourly_query = start_append(
        predictions_df, workspace.predictions, workspace.checkpoints, interval="1 hour"
    )
    while hourly_query.lastProgress is None:
        hourly_query.awaitTermination(0.05)
    hourly_query.stop()
    start_append(
        predictions_df, workspace.predictions, workspace.checkpoints
    ).awaitTermination()
    return workspace.prediction_log(spark).selectExpr(
        *(
            "transaction_id",
            "logged_at",
            "model_version",
            "score",
            "decision",
            "uid_amt_zscore",
        ),
        "length(payload) AS payload_length",
    )


def _run_and_read(
    job: series.TickSeries | dashboards.Dashboard, workspace: Workspace
) -> DataFrame:
    job.start(f"{workspace.checkpoints}/dashboard").awaitTermination()
    return job.read()


def stream_drift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check every five minutes for the model that is champion at that time."""
    workspace = _create_workspace(spark)
    predictions_df = inputs.stream(spark, data_dir, "prediction_log")
    return _run_and_read(
        series.build_drift_series(
            predictions_df, Registry(spark, data_dir), workspace.dashboards
        ),
        workspace,
    )


def stream_performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live average precision, recall and precision every five minutes as labels arrive."""
    workspace = _create_workspace(spark)
    predictions_df = inputs.stream(spark, data_dir, "prediction_log")
    labels_df = inputs.stream(spark, data_dir, "label_log")
    return _run_and_read(
        series.build_performance_series(
            predictions_df, labels_df, workspace.dashboards
        ),
        workspace,
    )


def _run_dashboard_panel(
    spark: SparkSession, data_dir: str, table: str, panel: dashboards.Panel
) -> DataFrame:
    workspace = _create_workspace(spark)
    return _run_and_read(
        dashboards.Dashboard(
            panel, inputs.stream(spark, data_dir, table), workspace.dashboards
        ),
        workspace,
    )


def stream_decision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, decision mix and serving versions over a one-minute window sliding every five seconds."""
    return _run_dashboard_panel(
        spark, data_dir, "prediction_log", dashboards.DECISION_RATES
    )


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and validation failures per minute."""
    return _run_dashboard_panel(
        spark, data_dir, "score_requests", dashboards.ERROR_RATES
    )


def stream_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative score histogram per five-minute tumbling window."""
    return _run_dashboard_panel(
        spark, data_dir, "prediction_log", dashboards.SCORE_HISTOGRAM
    )


def stream_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score and latency percentiles per minute from fixed histogram buckets."""
    return _run_dashboard_panel(
        spark, data_dir, "prediction_log", dashboards.BUCKET_QUANTILES
    )


def stream_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate of incoming labels over a five-minute window sliding every minute."""
    return _run_dashboard_panel(spark, data_dir, "label_log", dashboards.LABEL_RATE)
