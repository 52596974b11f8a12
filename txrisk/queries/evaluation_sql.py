"""DuckDB reference queries for :mod:`txrisk.queries.evaluation`."""

from txrisk.queries.inputs_sql import (
    PR_AUC,
    ROC_AUC,
    cost,
    decide,
    quantile,
    ranked,
    build_query,
)

_SCORED_CTE = "scored AS (UNPIVOT saved_scores ON COLUMNS('^score_.*') INTO NAME model_name VALUE score)"
_TEST_CTE = "tested AS (SELECT * FROM scored WHERE split_name = 'test')"
_BASELINE_DECISION = decide("0.025::DOUBLE", "0.75::DOUBLE")
_BRIER = "avg((least(greatest(score, 0), 1) - is_fraud) ** 2)"

SCORE_CURVE = build_query(
    *(_SCORED_CTE, _TEST_CTE),
    f"""SELECT DISTINCT model_name, dense_rank() OVER (PARTITION BY model_name ORDER BY score DESC) AS point_no,
           score AS threshold, caught::BIGINT AS tp, (flagged - caught)::BIGINT AS fp, caught / flagged AS precision,
           caught / nullif(frauds, 0) AS recall, (flagged - caught) / nullif(legitimate, 0) AS fpr
    FROM {ranked("tested", "model_name")}""",
)

RANKING_METRICS = build_query(
    _SCORED_CTE,
    f"""SELECT model_name, split_name, {PR_AUC} AS pr_auc, {ROC_AUC} AS roc_auc,
           max(if((flagged - caught) / legitimate <= 0.01, caught / frauds, 0)) FILTER (frauds * legitimate > 0)
               AS recall_at_1pct_fpr,
           max(caught / flagged) FILTER (frauds * legitimate > 0 AND caught / frauds >= 0.8)
               AS precision_at_80pct_recall,
           {_BRIER} AS brier
    FROM {ranked("scored", "model_name, split_name")} GROUP BY model_name, split_name""",
)

RELIABILITY_CURVE = build_query(
    *(_SCORED_CTE, _TEST_CTE),
    "clipped AS (SELECT model_name, is_fraud, least(greatest(score, 0), 1) AS score FROM tested)",
    f"""edges AS (
        SELECT DISTINCT model_name, {quantile("sorted", "k", 10)} AS edge
        FROM (SELECT model_name, list(score ORDER BY score) AS sorted, unnest(range(11)) AS k
              FROM clipped GROUP BY model_name))""",
    """bins AS (
        SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY edge) - 1)::INT AS bin_no FROM edges
        QUALIFY bin_no = 0 OR edge < max(edge) OVER (PARTITION BY model_name))""",
    """SELECT clipped.model_name, bin_no, count(*) AS n_rows, avg(score) AS mean_score, avg(is_fraud) AS fraud_rate
    FROM clipped ASOF JOIN bins ON clipped.model_name = bins.model_name AND score >= edge GROUP BY ALL""",
)

DECISION_COSTS = f"""
SELECT transaction_id, {_BASELINE_DECISION} AS decision, {cost()}::DOUBLE AS row_cost,
       {cost(catch=0.5)}::DOUBLE AS row_cost_half_caught
FROM (SELECT *, score_tuned AS score FROM saved_scores)"""

POLICY_CONFUSION = build_query(
    *(_SCORED_CTE, _TEST_CTE),
    f"""SELECT model_name, action_level,
           count(*) FILTER (positive AND is_fraud = 1) AS tp, count(*) FILTER (positive AND is_fraud = 0) AS fp,
           count(*) FILTER (NOT positive AND is_fraud = 1) AS fn, count(*) FILTER (NOT positive AND is_fraud = 0) AS tn,
           sum(if(positive, is_fraud * transaction_amt, 0)) AS fraud_amount_hit,
           sum({cost(_BASELINE_DECISION)})::DOUBLE AS total_cost, sum(is_fraud * transaction_amt) AS no_model_cost
    FROM (SELECT *, unnest(['flagged', 'blocked']) AS action_level,
                 unnest([score >= 0.025::DOUBLE, score >= 0.75::DOUBLE]) AS positive FROM tested)
    GROUP BY model_name, action_level""",
)

_POLICY_CTES = (
    _SCORED_CTE,
    "validated AS (SELECT * FROM scored WHERE split_name = 'valid')",
    f"""candidates AS (
        SELECT DISTINCT model_name, unnest(list_append(
            if(list_unique(sorted) > 400, list_transform(range(400), lambda k: {quantile("sorted", "k", 399)}), sorted),
            'inf'::DOUBLE)) AS threshold
        FROM (SELECT model_name, list(score ORDER BY score) AS sorted FROM validated GROUP BY model_name))""",
    """reach AS (
        SELECT model_name, threshold, (row_number() OVER (PARTITION BY model_name ORDER BY threshold) - 1)::INT AS no,
               count(*) FILTER (score >= threshold) AS hit,
               count(*) FILTER (score >= threshold AND is_fraud = 0) AS hurt,
               sum(if(score < threshold AND is_fraud = 1, transaction_amt::DECIMAL(18, 3), 0))::DECIMAL(28, 3) AS missed
        FROM candidates JOIN validated USING (model_name) GROUP BY model_name, threshold)""",
    "settings(cost_setting, review, decline, catch) AS (VALUES ('default', 5, 25, 1), ('lean', 2, 10, 0.7))",
    """policies AS (
        SELECT r.model_name, cost_setting, r.no AS review_no, b.no AS block_no, r.threshold AS review_threshold,
               b.threshold AS block_threshold, r.hit - b.hit AS n_review, b.hit AS n_block,
               r.missed + review * n_review + (1 - catch) * (b.missed - r.missed) + decline * b.hurt AS exact_cost,
               exact_cost::DOUBLE AS total_cost
        FROM settings, reach r JOIN reach b ON r.model_name = b.model_name AND r.no <= b.no)""",
    """cheapest AS (
        SELECT model_name, cost_setting, review_threshold, block_threshold, total_cost FROM policies
        QUALIFY row_number() OVER (PARTITION BY model_name, cost_setting
            ORDER BY exact_cost, review_no, block_no) = 1)""",
)

THRESHOLD_COST_GRID = build_query(
    *_POLICY_CTES,
    """SELECT * EXCLUDE (model_name, cost_setting, exact_cost) FROM policies
    WHERE model_name = 'score_tuned' AND cost_setting = 'default'""",
)

OPTIMIZE_THRESHOLDS = build_query(*_POLICY_CTES, "SELECT * FROM cheapest")

EVALUATE_SAVED_SCORES = build_query(
    *(*_POLICY_CTES, _TEST_CTE),
    f"""decided AS (
        SELECT *, {decide("review_threshold", "block_threshold")} AS decision
        FROM tested JOIN cheapest USING (model_name) WHERE cost_setting = 'default')""",
    f"""board AS (
        SELECT model_name, review_threshold, block_threshold, total_cost AS valid_cost,
               sum({cost()})::DOUBLE AS test_cost,
               count(*) FILTER (decision = 'review') AS n_review, count(*) FILTER (decision = 'block') AS n_block,
               {PR_AUC} AS pr_auc, {ROC_AUC} AS roc_auc, {_BRIER} AS brier, fsum(is_fraud * transaction_amt) AS at_risk
        FROM {ranked("decided", "model_name")} GROUP BY ALL)""",
    """SELECT * EXCLUDE at_risk, at_risk - test_cost AS saved_vs_no_model,
           100 * (at_risk - test_cost) / nullif(at_risk, 0) AS saved_pct,
           (SELECT test_cost FROM board WHERE model_name = 'score_rules') - test_cost AS saved_vs_rules
    FROM board""",
)
