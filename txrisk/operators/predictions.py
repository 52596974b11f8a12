"""Queries over the prediction and label logs, which may contain multiple rows per transaction.

The latest row per transaction is selected by aggregation, so duplicates are reduced before the shuffle and
all downstream joins are one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.hot_keys import prefilter_by_keys
from txrisk.operators.metrics import (
    AVERAGE_PRECISION,
    HAS_BOTH_CLASSES,
    ROC_AUC,
    cumulative_score_counts,
)
from txrisk.operators.ordered import percentiles
from txrisk.operators.timeline import Timeline
from txrisk.session import (
    get_min_task_rows,
    get_shuffle_partitions,
    create_df_from_tuples,
)
from txrisk.sources.scratch import materialize

LATENCY_BUDGET_MS = 50.0
PERFORMANCE_WINDOW = 10_000
MIN_LABELLED_ROWS = 200

# Top-N selection is this many times cheaper per row than the work that `get_min_task_rows` is sized for.
_MERGE_FACTOR = 20


def latest_predictions(prediction_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``transaction_id`` and ``columns`` from each transaction's most recently logged row."""
    latest = prediction_log.groupBy("transaction_id").agg(
        F.expr(f"max_by(struct({', '.join(columns)}), logged_at) AS latest")
    )
    return latest.select("transaction_id", "latest.*")


def latest_labels(label_log: DataFrame) -> DataFrame:
    """Return each transaction's most recently received label, breaking timestamp ties in favor of fraud."""
    latest = label_log.groupBy("transaction_id").agg(
        F.expr("max(received_at) AS received_at"),
        F.expr("max(IF(is_fraud = 1, received_at, NULL)) AS fraud_at"),
    )
    return latest.selectExpr(
        "transaction_id", "int(fraud_at <=> received_at) AS is_fraud", "received_at"
    )


def labelled_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the latest predictions to their latest labels and classify each ``outcome`` as tp, fp, fn or tn."""
    latest_df = latest_predictions(
        predictions, ["transaction_dt", "model_version", "score", "decision"]
    )
    outcome_expr = "IF(decision = 'approve', IF(is_fraud = 1, 'fn', 'tn'), IF(is_fraud = 1, 'tp', 'fp')) AS outcome"
    return latest_df.join(latest_labels(labels), "transaction_id").selectExpr(
        "*", outcome_expr
    )


def get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the last ``limit`` rows in event order.

    Each task computes a local top-N before the results are merged. If that would still overload the
    merging task, the input is first filtered by the timestamp at which the result begins.
    """
    if limit * get_shuffle_partitions(
        df.sparkSession
    ) > _MERGE_FACTOR * get_min_task_rows(df.sparkSession):
        df = materialize(df)
        timeline = Timeline(df)
        if timeline.size > limit:
            df = df.where(
                f"transaction_dt >= {timeline.at([timeline.size - limit])[0].dt}"
            )
    return df.orderBy(F.desc("transaction_dt"), F.desc("transaction_id")).limit(limit)


def with_logged_columns(
    selected_df: DataFrame, prediction_log: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the prediction log to ``selected_df``, joining on ``transaction_id`` and ``logged_at``.

    Selecting rows on a few narrow columns first avoids shuffling the features of all other rows.
    """
    join_keys = ["transaction_id", "logged_at"]
    selected_df = materialize(selected_df)
    logged_df = (
        prefilter_by_keys(prediction_log, selected_df.select(join_keys).distinct())
        .selectExpr(*join_keys, *columns)
        .dropDuplicates(join_keys)
    )
    return selected_df.join(logged_df, join_keys, "left")


def performance(
    labelled_df: DataFrame, groups: DataFrame, min_rows: int = MIN_LABELLED_ROWS
) -> DataFrame:
    """Compute score and decision metrics for each row of ``groups``, whose columns are the grouping keys.

    Groups with fewer than ``min_rows`` rows, or with only one class, get counts but null metrics.
    """
    score_counts = cumulative_score_counts(
        labelled_df.select(*groups.columns, "score", "decision", "is_fraud"),
        groups.columns,
        flagged="count_if(decision <> 'approve')",
        caught="count_if(decision <> 'approve' AND is_fraud = 1)",
    )
    metric_exprs = {
        "pr_auc": AVERAGE_PRECISION,
        "roc_auc": ROC_AUC,
        "recall": "try_divide(sum(caught), sum(frauds))",
        "precision": "coalesce(try_divide(sum(caught), sum(flagged)), 0d)",
        "fraud_rate": "sum(frauds) / sum(n)",
    }
    metrics_df = score_counts.groupBy(*groups.columns).agg(
        F.expr("sum(n) AS labelled_rows"),
        F.expr("sum(frauds) AS n_frauds"),
        *(
            F.expr(
                f"IF(sum(n) >= {min_rows} AND {HAS_BOTH_CLASSES}, {sql}, NULL) AS {name}"
            )
            for name, sql in metric_exprs.items()
        ),
    )
    return groups.join(metrics_df, groups.columns, "left").fillna(
        0, ["labelled_rows", "n_frauds"]
    )


def live_performance(
    predictions: DataFrame, labels: DataFrame, window_size: int = PERFORMANCE_WINDOW
) -> DataFrame:
    """Compute performance over ``all`` labelled predictions and over the ``recent`` ones, across model versions."""
    return current_performance(
        latest_predictions(predictions, ["transaction_dt", "score", "decision"]),
        labels,
        window_size,
    )


def current_performance(
    latest_df: DataFrame, labels: DataFrame, window_size: int = PERFORMANCE_WINDOW
) -> DataFrame:
    """Compute :func:`live_performance` from predictions already deduplicated by transaction."""
    latest_df = latest_df.select(
        "transaction_id", "transaction_dt", "score", "decision"
    )
    return outcome_performance(
        latest_df.join(latest_labels(labels), "transaction_id"), window_size
    )


def outcome_performance(
    outcomes: DataFrame, window_size: int = PERFORMANCE_WINDOW
) -> DataFrame:
    """Compute :func:`live_performance` from a table of each transaction's latest prediction and, if known, its label."""
    columns = ("transaction_id", "transaction_dt", "score", "decision", "is_fraud")
    labelled_df = materialize(outcomes.where("is_fraud IS NOT NULL").select(*columns))
    scoped_df = labelled_df.selectExpr("*", "'all' AS scope").unionByName(
        get_latest_rows(labelled_df, window_size).selectExpr("*", "'recent' AS scope")
    )
    return performance(
        scoped_df,
        create_df_from_tuples(
            outcomes.sparkSession, [("all",), ("recent",)], "scope string"
        ),
    )


def latency_summary(
    prediction_log: DataFrame, budget_ms: float = LATENCY_BUDGET_MS
) -> DataFrame:
    """Compute exact latency percentiles and throughput per model version, without deduplicating the log."""
    elapsed_micros = "unix_micros(max(logged_at)) - unix_micros(min(logged_at))"
    throughput = prediction_log.groupBy("model_version").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"try_divide(count(*), ({elapsed_micros}) / 1e6) AS rows_per_second"),
    )
    return throughput.join(
        percentiles(prediction_log, "latency_ms", (50, 95, 99), ["model_version"]),
        "model_version",
    ).selectExpr(
        *(
            "model_version",
            "n_rows",
            "p50 AS p50_ms",
            "p95 AS p95_ms",
            "p99 AS p99_ms",
            "rows_per_second",
        ),
        f"p95 <= {budget_ms}d AS within_budget",
    )
