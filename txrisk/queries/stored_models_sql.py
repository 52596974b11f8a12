"""DuckDB SQL equivalents of the queries in :mod:`txrisk.queries.stored_models`."""

from txrisk.models.importance import ALWAYS_MONITORED
from txrisk.queries.inputs import SERVED_VERSION
from txrisk.queries.inputs_sql import (
    BOUNDS_CTE,
    FEATURE_VALUES_CTE,
    CONTRIBUTIONS_CTE,
    FEATURES_CTE,
    IS_TEST,
    IS_TRAIN,
    PAYMENTS_CTE,
    FEATURE_POSITIONS_CTE,
    SCORES_CTE,
    ranked,
    build_query,
    wanted,
)

_SERVED_SCORES_CTES = (
    PAYMENTS_CTE,
    FEATURES_CTE,
    wanted(SERVED_VERSION),
    FEATURE_VALUES_CTE,
    SCORES_CTE,
)

BATCH_SCORE = build_query(
    *_SERVED_SCORES_CTES,
    "SELECT row_key AS transaction_id, raw_score, score, decision FROM scores",
)

PATH_ATTRIBUTION = build_query(
    *(*_SERVED_SCORES_CTES, CONTRIBUTIONS_CTE),
    """SELECT row_key AS transaction_id, bias, margin, list(credit ORDER BY place) AS contributions
    FROM scores JOIN credits USING (row_key) GROUP BY ALL""",
)

REASON_CODES = build_query(
    *(*_SERVED_SCORES_CTES, CONTRIBUTIONS_CTE),
    """SELECT row_key AS transaction_id, credit_rank AS reason_rank, feature, value AS feature_value,
           round_even(credit, 4) AS contribution
    FROM credits WHERE credit > 0 AND credit_rank <= 3""",
)

EARLY_STOPPING_CURVE = build_query(
    *(
        BOUNDS_CTE,
        PAYMENTS_CTE,
        FEATURES_CTE,
        wanted(SERVED_VERSION, f"NOT {IS_TRAIN} AND NOT {IS_TEST}"),
        FEATURE_VALUES_CTE,
        SCORES_CTE,
    ),
    """staged AS (
        SELECT (tree_no + 1)::INT AS round_no, is_fraud,
               sum(node_value) OVER (PARTITION BY row_key ORDER BY tree_no) AS score
        FROM paths JOIN payments USING (row_key) WHERE is_leaf)""",
    f"""curve AS MATERIALIZED (
        SELECT round_no, coalesce(avg(caught / flagged) FILTER (is_fraud = 1), 0) AS valid_pr_auc
        FROM {ranked("staged", "round_no")} GROUP BY round_no)""",
    """followed AS (
        SELECT *, round_no AS best_round, valid_pr_auc AS best FROM curve WHERE round_no = 1
        UNION ALL
        SELECT c.*, if(c.valid_pr_auc > best + 1e-12, c.round_no, best_round),
               if(c.valid_pr_auc > best + 1e-12, c.valid_pr_auc, best)
        FROM followed f JOIN curve c ON c.round_no = f.round_no + 1 WHERE f.round_no < best_round + 100)""",
    "SELECT round_no, valid_pr_auc, round_no = max(best_round) OVER () AS is_best FROM followed",
)

MODEL_SAVE_LOAD = build_query(
    *(
        PAYMENTS_CTE,
        FEATURES_CTE,
        "wanted AS (SELECT row_key, model_version FROM payments, model_versions)",
        FEATURE_VALUES_CTE,
        SCORES_CTE,
    ),
    """SELECT model_version, n_trees, n_nodes, n_encoder_keys, len(feature_names) AS n_features,
           mean_score, n_review, n_block
    FROM model_versions
    JOIN (SELECT model_version, count(DISTINCT tree_no) AS n_trees, count(*) AS n_nodes FROM model_nodes GROUP BY ALL)
        USING (model_version)
    JOIN (SELECT model_version, count(*) AS n_encoder_keys FROM model_encoders GROUP BY ALL) USING (model_version)
    JOIN (SELECT model_version, avg(score) AS mean_score, count(*) FILTER (decision = 'review') AS n_review,
                 count(*) FILTER (decision = 'block') AS n_block FROM scores GROUP BY ALL) USING (model_version)""",
)

MODEL_ROLES = build_query(
    """terms AS (
        SELECT *, lead(champion_from) OVER (ORDER BY champion_from) AS champion_until,
               row_number() OVER (ORDER BY champion_from DESC) AS recency
        FROM (SELECT arg_min(model_version, registered_at) AS model_version, min(registered_at) AS champion_from
              FROM model_versions
              UNION ALL SELECT challenger_version, run_at FROM retrain_runs WHERE decision = 'PROMOTED'))""",
    """SELECT model_version, champion_from, champion_until, recency IS NOT DISTINCT FROM 1 AS is_champion,
           recency IS NOT DISTINCT FROM 2 AS is_previous_champion,
           registered_at = max(registered_at) OVER () AND count(*) OVER () > 1 AS is_challenger
    FROM model_versions LEFT JOIN terms USING (model_version)""",
)

FEATURE_IMPORTANCE = """
SELECT model_version, feature,
       row_number() OVER (PARTITION BY model_version ORDER BY sum(gain) DESC, feature)::INT AS gain_rank,
       count(*) AS n_splits, sum(gain) AS total_gain,
       sum(gain) / sum(sum(gain)) OVER (PARTITION BY model_version) AS gain_share
FROM model_nodes WHERE NOT is_leaf GROUP BY model_version, feature QUALIFY gain_rank <= 25"""

MONITORED_COLUMNS = build_query(
    FEATURE_POSITIONS_CTE,
    """by_gain AS (
        SELECT model_version, feature,
               row_number() OVER (PARTITION BY model_version ORDER BY coalesce(sum(gain), 0) DESC, feature) AS gain_rank
        FROM places LEFT JOIN (SELECT * FROM model_nodes WHERE NOT is_leaf) USING (model_version, feature)
        GROUP BY model_version, feature)""",
    f"""SELECT model_version, feature, row_number() OVER (PARTITION BY model_version ORDER BY turn)::INT AS list_no
    FROM (SELECT *, if(gain_rank <= 20, gain_rank, 20 + list_position({list(ALWAYS_MONITORED)}, feature)) AS turn
          FROM by_gain)
    WHERE turn IS NOT NULL""",
)
