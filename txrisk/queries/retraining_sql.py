"""DuckDB reference queries for the :mod:`txrisk.queries.retraining` results that do not require model fitting."""

from txrisk.queries.inputs import FIRST_VERSION
from txrisk.queries.inputs_sql import (
    BOUNDS_CTE,
    FEATURE_VALUES_CTE,
    FEATURES_CTE,
    INPUT_FIELDS,
    IS_LIVE,
    TXNS_WITH_IDENTITY,
    LATEST_LABELS_CTE,
    LATEST_PREDICTIONS_CTE,
    PR_AUC,
    SCORES_CTE,
    cost,
    decoded,
    quantile,
    ranked,
    build_query,
)

_MERGED_HISTORY_CTES = (
    *(BOUNDS_CTE, LATEST_PREDICTIONS_CTE, LATEST_LABELS_CTE),
    f"history AS (SELECT {', '.join(INPUT_FIELDS)}, is_fraud::INT AS is_fraud FROM {TXNS_WITH_IDENTITY} WHERE NOT {IS_LIVE})",
    f"""payments AS MATERIALIZED (
        SELECT transaction_id AS row_key, {IS_LIVE} AS is_live, * FROM (
            SELECT *, 'history' AS origin FROM history
            UNION ALL
            SELECT transaction_id, transaction_dt, {", ".join(map(decoded, INPUT_FIELDS[2:]))}, is_fraud, 'log'
            FROM latest_predictions LEFT JOIN latest_labels USING (transaction_id)
            WHERE transaction_id NOT IN (SELECT transaction_id FROM history)))""",
)

_EVENT_TIMES_SQL = "SELECT list(transaction_dt ORDER BY transaction_dt) AS times, sum(is_fraud) AS frauds FROM payments"

_SPLIT_ROLES_CTE = f"""holdout AS (
    SELECT if(len(times) >= 200 AND frauds >= 10, floor({quantile("times", "70", 100)}), NULL) AS holdout_start
    FROM ({_EVENT_TIMES_SQL} WHERE is_live AND is_fraud IS NOT NULL)),
pool AS (
    SELECT floor({quantile("times", "85", 100)}) AS slice_start
    FROM ({_EVENT_TIMES_SQL} WHERE is_fraud IS NOT NULL AND transaction_dt < (SELECT holdout_start FROM holdout))),
roles AS (
    SELECT transaction_id, transaction_dt,
           CASE WHEN is_fraud IS NULL OR holdout_start IS NULL THEN 'unused'
                WHEN transaction_dt >= holdout_start THEN 'holdout'
                WHEN transaction_dt >= slice_start THEN 'calibration' ELSE 'fit' END AS row_role,
           CASE WHEN row_role IN ('fit', 'calibration') THEN if(is_live, 3, 1) END AS weight
    FROM payments, holdout, pool)"""

REBUILD_TRAINING_SET = build_query(
    *(*_MERGED_HISTORY_CTES, FEATURES_CTE),
    """SELECT transaction_id, transaction_dt, origin, is_live, is_fraud, transaction_amt, uid, card1_cnt_7d,
           card1_n_prev, uid_amt_24h, uid_amt_mean_prev, uid_n_devices_prev FROM features""",
)

RETRAIN_SPLIT = build_query(
    *_MERGED_HISTORY_CTES, _SPLIT_ROLES_CTE, "SELECT * FROM roles"
)

PROMOTION_GATE = build_query(
    *(*_MERGED_HISTORY_CTES, _SPLIT_ROLES_CTE, FEATURES_CTE),
    "wanted AS (SELECT transaction_id AS row_key, model_version FROM roles, model_versions WHERE row_role = 'holdout')",
    *(FEATURE_VALUES_CTE, SCORES_CTE),
    "judged AS (SELECT scores.*, is_fraud, transaction_amt FROM scores JOIN payments USING (row_key))",
    f"""results AS (
        SELECT model_version, latency_p95_ms, count(row_key) AS holdout_rows, {PR_AUC} AS pr_auc,
               coalesce(sum({cost()}), 0)::DOUBLE AS total_cost
        FROM model_versions LEFT JOIN {ranked("judged", "model_version")} USING (model_version) GROUP BY ALL)""",
    f"""SELECT r.model_version, r.holdout_rows, r.pr_auc, c.pr_auc AS champion_pr_auc, r.total_cost,
           c.total_cost AS champion_cost,
           CASE WHEN r.latency_p95_ms > 50 THEN 'too_slow' WHEN r.pr_auc - c.pr_auc >= 0.005 THEN 'promote'
                ELSE 'no_gain' END AS verdict
    FROM results r JOIN results c ON c.model_version = '{FIRST_VERSION}' AND r.model_version <> c.model_version""",
)
