"""Common table expressions (CTEs) shared by the DuckDB queries.

Each definition is implemented naively (self-joins, sorted lists, recursive tree traversal), so the queries
validate the Spark plans without relying on the same optimizations.
"""

from txrisk.schema import (
    ENCODED_FEATURES,
    FLAG_CODES,
    HISTORY_FEATURES,
    NUMERIC_FIELDS,
    REQUEST_VENDOR_COLUMNS,
    ROW_FEATURES,
    TEXT_FIELDS,
    WINDOWS,
)

NUMERIC_COLUMNS = (*NUMERIC_FIELDS, *REQUEST_VENDOR_COLUMNS)
INPUT_FIELDS = ("transaction_id", "transaction_dt", *NUMERIC_COLUMNS, *TEXT_FIELDS)


def build_query(*parts: str) -> str:
    """Build a SQL statement from the given CTEs, in order, followed by the final query."""
    *ctes, query = parts
    return f"WITH RECURSIVE {', '.join(ctes)}\n{query}" if ctes else query


def _split_point_expr(times: str, fraction: float) -> str:
    return f"{times}[1 + least(greatest(floor(len({times}) * {fraction}::DOUBLE)::BIGINT, 1), len({times}) - 1)]"


BOUNDS_CTE = f"""bounds AS (
    SELECT valid_start, test_start, {_split_point_expr("late", 0.5)} AS live_start
    FROM (SELECT *, list_filter(times, lambda t: t >= test_start) AS late
          FROM (SELECT times, {_split_point_expr("times", 0.7)} AS valid_start, {_split_point_expr("times", 0.85)} AS test_start
                FROM (SELECT list(transaction_dt ORDER BY transaction_dt) AS times FROM card_txns))))"""

IS_TRAIN = "transaction_dt < (SELECT valid_start FROM bounds)"
IS_TEST = "transaction_dt >= (SELECT test_start FROM bounds)"
IS_LIVE = "transaction_dt >= (SELECT live_start FROM bounds)"

TXNS_WITH_IDENTITY = "card_txns LEFT JOIN txn_identity USING (transaction_id)"
PAYMENTS_CTE = (
    f"payments AS (SELECT transaction_id AS row_key, * FROM {TXNS_WITH_IDENTITY})"
)

UID = """concat(card1, '_', coalesce(round_even(addr1, 0)::BIGINT::VARCHAR, 'na'), '_',
    coalesce(floor(transaction_dt // 86400 - d1)::BIGINT::VARCHAR, 'na'))"""


def _velocity_exprs(entity: str) -> str:
    window_filter = "FILTER (e.transaction_dt >= p.transaction_dt - {})"
    window_aggs = ", ".join(
        f"count(e.row_key) {window_filter.format(seconds)} AS {entity}_cnt_{window_name}, "
        f"coalesce(fsum(e.transaction_amt) {window_filter.format(seconds)}, 0) AS {entity}_amt_{window_name}"
        for window_name, seconds in WINDOWS.items()
    )
    return f"""{window_aggs}, count(e.row_key) AS {entity}_n_prev,
        min(p.transaction_dt - e.transaction_dt) AS {entity}_secs_since_last"""


def _novelty_exprs(kind: str, column: str) -> str:
    return f"""count(DISTINCT e.{column}) AS uid_n_{kind}s_prev,
        CASE WHEN count(p.{column}) > 0 AND count(e.row_key) > 0
             THEN (count(*) FILTER (e.{column} = p.{column}) = 0)::INT END AS uid_{kind}_is_new"""


_PRIOR_EVENTS_JOIN = """FROM described p LEFT JOIN described e ON e.{0} = p.{0} AND (e.transaction_dt < p.transaction_dt
    OR e.transaction_dt = p.transaction_dt AND e.transaction_id < p.transaction_id) GROUP BY p.row_key"""

# Requires the `payments` CTE.
FEATURES_CTE = f"""described AS (
    SELECT *, {UID} AS uid, (transaction_dt // 3600 % 24)::INT AS hour_of_day,
           (transaction_dt // 86400 % 7)::INT AS dow, ln(1 + transaction_amt) AS log_amt,
           round(transaction_amt % 1 * 100, 2) AS amt_cents, (p_emaildomain = r_emaildomain)::INT AS email_match
    FROM payments),
card_history AS (SELECT p.row_key, {_velocity_exprs("card1")} {_PRIOR_EVENTS_JOIN.format("card1")}),
user_history AS (
    SELECT p.row_key, {_velocity_exprs("uid")}, favg(e.transaction_amt) AS uid_amt_mean_prev,
           if(var_samp(e.transaction_amt) < 1e-6, 0, stddev_samp(e.transaction_amt)) AS uid_amt_std_prev,
           avg(p.transaction_amt::DECIMAL(18, 6) - e.transaction_amt::DECIMAL(18, 6)) AS above_mean,
           {_novelty_exprs("device", "device_info")}, {_novelty_exprs("email", "p_emaildomain")}
    {_PRIOR_EVENTS_JOIN.format("uid")}),
features AS (
    SELECT *, transaction_amt / nullif(uid_amt_mean_prev, 0) AS uid_amt_to_mean,
           above_mean / (uid_amt_std_prev + 1) AS uid_amt_zscore
    FROM described JOIN card_history USING (row_key) JOIN user_history USING (row_key))"""

FLAG_COLUMNS = ", ".join(
    f"(MAP {codes})[{column}] AS {column}_map" for column, codes in FLAG_CODES.items()
)


def _key(column: str) -> str:
    return f"coalesce({column}{'::DOUBLE::VARCHAR' if column in NUMERIC_COLUMNS else ''}, '__nan__')"


# Requires the `payments` CTE.
CATEGORY_KEYS_CTE = f"""category_keys AS (
    UNPIVOT (SELECT row_key, transaction_dt, is_fraud,
                    {", ".join(f"{_key(name.rpartition('_')[0])} AS {name}" for name in ENCODED_FEATURES)}
             FROM payments)
    ON {", ".join(ENCODED_FEATURES)} INTO NAME feature VALUE category_key)"""

_UNENCODED_FEATURES = (*NUMERIC_COLUMNS, *ROW_FEATURES, *HISTORY_FEATURES)

# Requires the `features` CTE and the `wanted` CTE, which lists the (row_key, model_version) pairs to compute.
FEATURE_VALUES_CTE = f"""{CATEGORY_KEYS_CTE},
cells AS MATERIALIZED (
    SELECT row_key, model_version, feature, value
    FROM (SELECT row_key, model_version, COLUMNS(* EXCLUDE (row_key, model_version))::DOUBLE::FLOAT
          FROM (SELECT row_key, model_version, {", ".join(_UNENCODED_FEATURES)}, {FLAG_COLUMNS}
                FROM features JOIN wanted USING (row_key)))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_key, model_version))))
    UNION ALL
    SELECT row_key, model_version, feature, coalesce(encoded, if(suffix(feature, '_te'), target_prior, 0))::FLOAT
    FROM category_keys JOIN wanted USING (row_key) JOIN model_versions USING (model_version)
    LEFT JOIN model_encoders USING (model_version, feature, category_key))"""

# Requires the `cells` CTE from FEATURE_VALUES_CTE.
SCORES_CTE = """paths AS (
    SELECT row_key, model_version, tree_no, node_no, is_leaf, node_value, NULL::VARCHAR AS credited, node_value AS step
    FROM wanted JOIN model_nodes USING (model_version) WHERE node_no = 0
    UNION ALL
    SELECT t.row_key, t.model_version, t.tree_no, child.node_no, child.is_leaf, child.node_value, t.feature,
           child.node_value - t.node_value
    FROM (SELECT p.row_key, p.model_version, p.tree_no, n.feature, n.node_value,
                 if(CASE WHEN missing_type = 'nan' AND c.value IS NULL THEN default_left
                         WHEN missing_type = 'zero' AND coalesce(c.value, 0) = 0 THEN default_left
                         ELSE coalesce(c.value, 0)::DOUBLE <= threshold END, left_node, right_node) AS node_no
          FROM paths p JOIN model_nodes n USING (model_version, tree_no, node_no)
          JOIN cells c ON c.row_key = p.row_key AND c.model_version = p.model_version AND c.feature = n.feature
          WHERE NOT p.is_leaf) t
    JOIN model_nodes child USING (model_version, tree_no, node_no)),
margins AS (
    SELECT row_key, model_version, sum(node_value) FILTER (is_leaf) AS margin,
           sum(node_value) FILTER (node_no = 0) AS bias, 1 / (1 + exp(-margin)) AS raw_score
    FROM paths GROUP BY row_key, model_version),
scores AS (
    SELECT row_key, model_version, margin, bias, raw_score,
           CASE k WHEN 0 THEN knot_y[1] WHEN len(knot_x) THEN knot_y[k]
                ELSE knot_y[k] + (knot_y[k + 1] - knot_y[k]) * (raw_score - knot_x[k]) / (knot_x[k + 1] - knot_x[k])
           END * (1 - 1e-6) + 1e-6 * raw_score AS score,
           CASE WHEN score >= block_threshold THEN 'block' WHEN score >= review_threshold THEN 'review'
                ELSE 'approve' END AS decision
    FROM (SELECT *, len(list_filter(knot_x, lambda x: x <= raw_score)) AS k
          FROM margins JOIN model_versions USING (model_version)))"""

FEATURE_POSITIONS_CTE = """places AS (
    SELECT model_version, unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS place
    FROM model_versions)"""

# Requires the `paths` CTE from SCORES_CTE.
CONTRIBUTIONS_CTE = f"""{FEATURE_POSITIONS_CTE},
credits AS (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY credit DESC, place)::INT AS credit_rank
    FROM (SELECT row_key, feature, place, value, coalesce(steps, 0) AS credit
          FROM cells JOIN places USING (model_version, feature)
          LEFT JOIN (SELECT row_key, credited AS feature, sum(step) AS steps FROM paths GROUP BY ALL)
          USING (row_key, feature)))"""


def wanted(version: str, condition: str = "true") -> str:
    return f"wanted AS (SELECT row_key, '{version}' AS model_version FROM payments WHERE {condition})"


LATEST_PREDICTIONS_CTE = """latest_predictions AS (
    SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY logged_at DESC) = 1)"""

LATEST_LABELS_CTE = """latest_labels AS (
    SELECT transaction_id, is_fraud::INT AS is_fraud, received_at FROM label_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, is_fraud DESC) = 1)"""


def decoded(field: str) -> str:
    """Return SQL that extracts and casts a field from the JSON ``payload``, which must already be valid."""
    value = f"(payload ->> '{field}')"
    if field in ("transaction_id", "transaction_dt", "card1"):
        return f"try_cast({value} AS DECIMAL(38, 10))::BIGINT AS {field}"
    return f"{value if field in TEXT_FIELDS else f'try_cast({value} AS DOUBLE)'} AS {field}"


def json_number(value: str) -> str:
    """Return SQL that casts a JSON number or plain decimal string to DOUBLE, and anything else to null."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type({value}) = 'VARCHAR'
        AND regexp_full_match(({value} ->> '$'), '-?[0-9]+([.][0-9]+)?') THEN try_cast({value} ->> '$' AS DOUBLE) END"""


def is_integer(number: str) -> str:
    return f"({number} = floor({number}) AND abs({number}) < 2 ** 63)"


VALIDATED_REQUESTS_CTE = f"""request_bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM score_requests),
request_values AS (
    SELECT *, coalesce(json_type(value), 'NULL') AS kind, {json_number("value")} AS number
    FROM (SELECT request_id, unnest({list(INPUT_FIELDS)}) AS field,
                 unnest(json_extract(body, {list(INPUT_FIELDS)})) AS value
          FROM request_bodies WHERE body IS NOT NULL)),
request_faults AS (
    SELECT request_id, list(field ORDER BY field) AS faults FROM request_values
    WHERE NOT coalesce(CASE
        WHEN field IN ('transaction_id', 'transaction_dt', 'card1') THEN number >= 0 AND {is_integer("number")}
        WHEN field = 'transaction_amt' THEN number > 0 AND number <= 1000000
        WHEN field = 'product_cd' THEN (value ->> '$') IN ('W', 'C', 'R', 'H', 'S')
        WHEN kind = 'NULL' THEN true
        WHEN field IN {TEXT_FIELDS} THEN kind = 'VARCHAR' AND length(value ->> '$') <= 200
        ELSE number IS NOT NULL AND (field <> 'd1' OR number >= 0) END, false)
    GROUP BY request_id),
checked_requests AS MATERIALIZED (
    SELECT request_id, received_at, payload, if(body IS NULL, ['payload'], coalesce(faults, [])) AS bad_fields
    FROM request_bodies LEFT JOIN request_faults USING (request_id))"""


def champion_at(as_of: str, comparison_op: str) -> str:
    """Return SQL for the champion version as of ``as_of``, filtering promotions on ``run_at`` with ``comparison_op``."""
    return f"""coalesce(
        (SELECT arg_max(challenger_version, run_at) FROM retrain_runs
         WHERE decision = 'PROMOTED' AND run_at {comparison_op} {as_of}),
        (SELECT arg_min(model_version, registered_at) FROM model_versions))"""


def quantile(sorted_values: str, numerator: str, denominator: int) -> str:
    """Return SQL for the linearly interpolated ``numerator / denominator`` quantile of a sorted list."""
    lower_index = f"({numerator} * (len({sorted_values}) - 1) // {denominator} + 1)"
    remainder = f"({numerator} * (len({sorted_values}) - 1) % {denominator})"
    return f"({sorted_values}[{lower_index}] + coalesce({sorted_values}[{lower_index} + 1] - {sorted_values}[{lower_index}], 0) * {remainder} / {denominator})"


def ranked(table: str, partition_by: str) -> str:
    """Return a subquery adding the mid-rank and cumulative row and fraud counts (by descending score) per partition."""
    cumulative_window = f"OVER (PARTITION BY {partition_by} ORDER BY score DESC)"
    return f"""(SELECT *, count(*) {cumulative_window} AS flagged, sum(is_fraud) {cumulative_window} AS caught,
        rank() OVER (PARTITION BY {partition_by} ORDER BY score) + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank,
        sum(is_fraud) OVER (PARTITION BY {partition_by}) AS frauds, sum(1 - is_fraud) OVER (PARTITION BY {partition_by}) AS legitimate
        FROM {table})"""


# Aggregate expressions over the output of `ranked`; null unless both classes are present.
PR_AUC = "avg(caught / flagged) FILTER (is_fraud = 1 AND legitimate > 0)"
ROC_AUC = "avg((mid_rank - (frauds + 1) / 2) / legitimate) FILTER (is_fraud = 1 AND legitimate > 0)"


def decide(review_threshold: str | float, block_threshold: str | float) -> str:
    return f"CASE WHEN score >= {block_threshold} THEN 'block' WHEN score >= {review_threshold} THEN 'review' ELSE 'approve' END"


def cost(
    decision: str = "decision",
    review_cost: object = 5,
    decline_cost: object = 25,
    catch: object = 1,
) -> str:
    fraud_amount = "is_fraud::TINYINT * transaction_amt::DECIMAL(24, 3)"
    return f"""CASE {decision} WHEN 'approve' THEN {fraud_amount} WHEN 'review' THEN {review_cost} + (1 - {catch}) * {fraud_amount}
        ELSE (1 - is_fraud) * {decline_cost} END"""
