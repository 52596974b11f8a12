"""DuckDB reference queries for :mod:`txrisk.queries.monitoring`."""

from txrisk.queries.inputs import FIRST_VERSION, SERVED_VERSION
from txrisk.queries.inputs_sql import (
    FEATURE_VALUES_CTE,
    FEATURES_CTE,
    LATEST_LABELS_CTE,
    LATEST_PREDICTIONS_CTE,
    PAYMENTS_CTE,
    PR_AUC,
    ROC_AUC,
    SCORES_CTE,
    decoded,
    ranked,
    build_query,
    wanted,
)
from txrisk.queries.monitoring import DECODED_FIELDS
from txrisk.schema import LOGGED_FEATURES

ORDER_BY_EVENT_DESC = "ORDER BY transaction_dt DESC, transaction_id DESC"

_LOGGED_FEATURES_SQL = ", ".join(LOGGED_FEATURES)
_LABELLED_CTE = "labelled AS (SELECT * FROM latest_predictions JOIN latest_labels USING (transaction_id))"

RECENT_PREDICTIONS = build_query(
    LATEST_PREDICTIONS_CTE,
    f"""SELECT transaction_id, row_number() OVER ({ORDER_BY_EVENT_DESC})::INT AS recency_rank, transaction_dt, logged_at,
           model_version, score, decision
    FROM latest_predictions QUALIFY recency_rank <= 5000""",
)

LABELLED_PREDICTIONS = build_query(
    *(LATEST_PREDICTIONS_CTE, LATEST_LABELS_CTE, _LABELLED_CTE),
    """SELECT transaction_id, transaction_dt, model_version, score, decision, is_fraud, received_at,
           ['tn', 'fn', 'fp', 'tp'][1 + is_fraud + 2 * (decision <> 'approve')::INT] AS outcome
    FROM labelled""",
)

DECODE_LOGGED_REQUESTS = build_query(
    *(LATEST_PREDICTIONS_CTE, LATEST_LABELS_CTE),
    f"""SELECT transaction_id, transaction_dt, {", ".join(map(decoded, DECODED_FIELDS))}, is_fraud
    FROM latest_predictions LEFT JOIN latest_labels USING (transaction_id)""",
)


def performance(table: str, group_key: str, keys_table: str) -> str:
    """Build a query that computes live performance metrics on ``table`` for each ``group_key`` in ``keys_table``."""
    metrics = {
        "pr_auc": PR_AUC,
        "roc_auc": ROC_AUC,
        "recall": "avg((decision <> 'approve')::INT) FILTER (is_fraud = 1)",
        "precision": "coalesce(avg(is_fraud) FILTER (decision <> 'approve'), 0)",
        "fraud_rate": "avg(is_fraud)",
    }
    has_enough_labels = "count(is_fraud) >= 200 AND count(DISTINCT is_fraud) = 2"
    return f"""SELECT {group_key}, count(is_fraud) AS labelled_rows, count(*) FILTER (is_fraud = 1) AS n_frauds,
        {", ".join(f"if({has_enough_labels}, {sql}, NULL) AS {name}" for name, sql in metrics.items())}
        FROM {keys_table} LEFT JOIN {ranked(table, group_key)} USING ({group_key}) GROUP BY {group_key}"""


LIVE_PERFORMANCE = build_query(
    *(
        LATEST_PREDICTIONS_CTE,
        LATEST_LABELS_CTE,
        _LABELLED_CTE,
        "scopes(scope) AS (VALUES ('all'), ('recent'))",
    ),
    f"""scoped AS (
        SELECT 'all' AS scope, * FROM labelled
        UNION ALL (SELECT 'recent', * FROM labelled {ORDER_BY_EVENT_DESC} LIMIT 10000))""",
    performance("scoped", "scope", "scopes"),
)


def build_distances_sql(key: str) -> str:
    """Build CTEs that compute drift distances between ``reference_rows`` and ``current_rows`` per ``key`` and column."""
    unpivot_exprs = f"unnest({['score', *LOGGED_FEATURES]}) AS column_name, unnest([score, {_LOGGED_FEATURES_SQL}]) AS value"
    partition_clause = f"PARTITION BY {key}, column_name"
    return f"""samples AS (
        SELECT * FROM (SELECT {key}, true AS is_reference, {unpivot_exprs} FROM reference_rows
                       UNION ALL SELECT {key}, false, {unpivot_exprs} FROM current_rows) WHERE value IS NOT NULL),
    sample_sizes AS (
        SELECT {key}, column_name, count(*) FILTER (is_reference) AS n_reference,
               count(*) FILTER (NOT is_reference) AS n_current, count(DISTINCT value)::INT AS n_values,
               stddev_pop(value) FILTER (is_reference) AS deviation
        FROM samples GROUP BY ALL HAVING n_reference > 50 AND n_current > 50),
    shares AS (
        SELECT *, abs(sum(p - q) OVER ({partition_clause} ORDER BY value)) * (lead(value) OVER ({partition_clause} ORDER BY value) - value)
                  AS area
        FROM (SELECT {key}, column_name, value, count(*) FILTER (is_reference) / any_value(n_reference) AS p,
                     count(*) FILTER (NOT is_reference) / any_value(n_current) AS q
              FROM samples JOIN sample_sizes USING ({key}, column_name) GROUP BY ALL)),
    distances AS (
        SELECT *, wasserstein / greatest(deviation, 0.001) AS normed, if(n_values <= 5, shannon, normed) AS drift
        FROM sample_sizes JOIN (
            SELECT {key}, column_name, coalesce(sum(area), 0) AS wasserstein,
                   sqrt(greatest(sum(if(p > 0, p * ln(p / ((p + q) / 2)), 0)
                                     + if(q > 0, q * ln(q / ((p + q) / 2)), 0)) / 2,
                                 0)) AS shannon
            FROM shares GROUP BY ALL) USING ({key}, column_name))"""


def build_drift_alarms_sql(key: str) -> str:
    """Build a CTE that evaluates the drift alarm for each row of ``checks``, using ``current_rows`` and ``distances``."""
    metric_columns = (
        "first_dt",
        "last_dt",
        "mean_score",
        "n_monitored",
        "drifted_columns",
        "drifted_share",
        "score_drift",
    )
    return f"""alarms AS (
        SELECT {key}, model_version, if(ok, 'ok', 'insufficient_data') AS status, coalesce(size, 0) AS current_rows,
               {", ".join(f"if(ok, {name}, NULL) AS {name}" for name in metric_columns)},
               ok AND (drifted_share >= 0.3 OR score_drift >= 0.1) AS drift_detected
        FROM (SELECT *, coalesce(size >= 500 AND score_drift IS NOT NULL, false) AS ok,
                     len(drifted_columns) / greatest(n_monitored, 1) AS drifted_share
              FROM checks
              LEFT JOIN (SELECT {key}, count(*) AS size, min(transaction_dt) AS first_dt,
                                max(transaction_dt) AS last_dt,
                                avg(score) AS mean_score FROM current_rows GROUP BY ALL) USING ({key})
              LEFT JOIN (SELECT {key}, count(*) FILTER (column_name IN monitor_columns)::INT AS n_monitored,
                                coalesce(list(column_name ORDER BY drift DESC, column_name)
                                         FILTER (column_name IN monitor_columns AND drift >= 0.1), [])
                                         AS drifted_columns,
                                max(drift) FILTER (column_name = 'score') AS score_drift
                         FROM distances JOIN checks USING ({key}) JOIN model_versions USING (model_version)
                         GROUP BY {key}) USING ({key})))"""


_DISTANCES_BY_VERSION_CTES = (
    LATEST_PREDICTIONS_CTE,
    "reference_rows AS (SELECT * FROM drift_reference)",
    "current_rows AS (SELECT * FROM latest_predictions)",
    build_distances_sql("model_version"),
)

DRIFT_WASSERSTEIN = build_query(
    *_DISTANCES_BY_VERSION_CTES,
    """SELECT model_version, column_name, n_reference, n_current, wasserstein AS distance, normed AS normed_distance,
           normed >= 0.1 AS drifted FROM distances""",
)

DRIFT_DISCRETE = build_query(
    *_DISTANCES_BY_VERSION_CTES,
    """SELECT model_version, column_name, n_reference, n_current, n_values, shannon AS distance,
           shannon >= 0.1 AS drifted
    FROM distances WHERE n_values <= 5""",
)

_SERVED_DRIFT_CHECK_CTES = (
    LATEST_PREDICTIONS_CTE,
    f"checks AS (SELECT 1 AS check_no, '{SERVED_VERSION}' AS model_version)",
    "reference_rows AS (SELECT * FROM drift_reference JOIN checks USING (model_version))",
    f"current_rows AS (SELECT * FROM latest_predictions JOIN checks USING (model_version) {ORDER_BY_EVENT_DESC} LIMIT 5000)",
    build_distances_sql("check_no"),
    build_drift_alarms_sql("check_no"),
)

DRIFT_MONITOR = build_query(
    *_SERVED_DRIFT_CHECK_CTES, "SELECT * EXCLUDE (check_no, model_version) FROM alarms"
)

MONITOR_AND_RETRAIN = build_query(
    *_SERVED_DRIFT_CHECK_CTES,
    """SELECT *, CASE WHEN NOT drift_detected THEN 'no_drift' WHEN labelled_rows < 5000 THEN 'waiting_for_labels'
                   WHEN minutes_since_run < 60 THEN 'cooldown' ELSE 'retrain' END AS verdict
    FROM (SELECT as_of, drift_detected,
                 (SELECT count(*) FROM latest_predictions SEMI JOIN label_log USING (transaction_id)) AS labelled_rows,
                 (epoch_us(as_of) - (SELECT epoch_us(max(run_at)) FROM retrain_runs)) / 6e7 AS minutes_since_run
          FROM alarms, (SELECT max(logged_at) AS as_of FROM prediction_log))""",
)

_COMPARISON_CTE = f"""compared AS (
    SELECT *, value IS NULL AND logged IS NULL
              OR coalesce(abs(value::DOUBLE - logged) <= 1e-4 + 1e-4 * abs(logged::DOUBLE), false) AS matches
    FROM cells JOIN (SELECT transaction_id AS row_key, unnest({list(LOGGED_FEATURES)}) AS feature,
                            unnest([{_LOGGED_FEATURES_SQL}]) AS logged FROM latest_predictions) USING (row_key, feature))"""

SKEW_CHECK = build_query(
    *(LATEST_PREDICTIONS_CTE, PAYMENTS_CTE, FEATURES_CTE),
    wanted(FIRST_VERSION, "row_key IN (SELECT transaction_id FROM prediction_log)"),
    *(FEATURE_VALUES_CTE, SCORES_CTE, _COMPARISON_CTE),
    """SELECT count(*) AS n_rows, (SELECT count(*) FROM compared) AS n_cells,
           (SELECT count(*) FROM compared WHERE NOT matches) AS mismatched_cells,
           (SELECT avg((NOT matches)::INT) FROM compared) AS mismatch_rate,
           max(abs(s.score - p.score)) AS max_score_gap,
           quantile_cont(abs(s.score - p.score), 0.99) AS p99_score_gap,
           avg((s.decision = p.decision)::INT) AS decision_agreement
    FROM scores s JOIN latest_predictions p ON row_key = transaction_id""",
)

SKEW_BY_FEATURE = build_query(
    *(LATEST_PREDICTIONS_CTE, PAYMENTS_CTE, FEATURES_CTE),
    """wanted AS (
        SELECT transaction_id AS row_key, model_version
        FROM latest_predictions SEMI JOIN model_versions USING (model_version))""",
    *(FEATURE_VALUES_CTE, _COMPARISON_CTE),
    """SELECT model_version, feature, count(*) AS n_rows, count(*) FILTER (NOT matches) AS n_mismatched,
           count(*) FILTER ((value IS NULL) <> (logged IS NULL)) AS n_one_null
    FROM compared GROUP BY ALL""",
)

PARTITIONED_DRIFT_MONITOR = DRIFT_MONITOR
