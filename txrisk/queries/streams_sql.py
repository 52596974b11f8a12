"""DuckDB SQL that computes the final results of :mod:`txrisk.queries.streams` as batch queries."""

from txrisk.queries.inputs import SERVED_VERSION
from txrisk.queries.inputs_sql import (
    BOUNDS_CTE,
    FEATURE_VALUES_CTE,
    VALIDATED_REQUESTS_CTE,
    CONTRIBUTIONS_CTE,
    FEATURES_CTE,
    INPUT_FIELDS,
    IS_LIVE,
    TXNS_WITH_IDENTITY,
    LATEST_LABELS_CTE,
    LATEST_PREDICTIONS_CTE,
    PAYMENTS_CTE,
    SCORES_CTE,
    UID,
    champion_at,
    decoded,
    is_integer,
    json_number,
    build_query,
    wanted,
)
from txrisk.queries.monitoring_sql import (
    ORDER_BY_EVENT_DESC,
    build_distances_sql,
    build_drift_alarms_sql,
    performance,
)
from txrisk.schema import AMOUNT_FEATURES, NOVELTY_FEATURES, VELOCITY_FEATURES
from txrisk.streaming.dashboards import BUCKETS, PERCENTILES


def _build_entities_cte(source: str) -> str:
    recent_filter = "FILTER (transaction_dt >= newest - 604800)"
    distinct_values_template = (
        "if(entity_kind = 'uid', list_sort(list_distinct(list({}))), NULL)"
    )
    return f"""entities AS (
        SELECT entity_kind, entity_key, count(*) AS n_seen, fsum(transaction_amt) AS amt_sum,
               fsum(transaction_amt ** 2) AS amt_sumsq, max(transaction_dt) AS last_dt, count(*) {recent_filter} AS n_recent,
               fsum(transaction_amt) {recent_filter} AS amt_recent, min(transaction_dt) {recent_filter} AS oldest_recent_dt,
               {distinct_values_template.format("device_info")} AS devices, {distinct_values_template.format("p_emaildomain")} AS emails
        FROM (SELECT *, max(transaction_dt) OVER (PARTITION BY entity_kind, entity_key) AS newest
              FROM (SELECT unnest(['card1', 'uid']) AS entity_kind, unnest([card1::VARCHAR, {UID}]) AS entity_key,
                           transaction_dt, transaction_amt, device_info, p_emaildomain FROM {source}))
        GROUP BY entity_kind, entity_key)"""


def _build_accepted_requests_cte(history_table: str) -> str:
    """Build the CTEs that select valid requests and drop the late ones.

    A request is late if a previously received valid request or a row of ``history_table`` has the same card and an
    equal or later position in event order.
    """
    late_condition = "e.card1 = r.card1 AND (e.transaction_dt, e.transaction_id) >= (r.transaction_dt, r.transaction_id)"
    return f"""{VALIDATED_REQUESTS_CTE},
    valid_requests AS MATERIALIZED (
        SELECT request_id, received_at, {", ".join(map(decoded, INPUT_FIELDS))}
        FROM checked_requests WHERE len(bad_fields) = 0),
    accepted AS (
        SELECT * FROM valid_requests r
        WHERE NOT EXISTS (FROM {history_table} e WHERE {late_condition}) AND NOT EXISTS (
            FROM valid_requests e
            WHERE {late_condition} AND (e.received_at, e.request_id) < (r.received_at, r.request_id)))"""


_WARM_STATE_CTES = (
    _build_accepted_requests_cte("card_txns"),
    f"""payments AS MATERIALIZED (
        SELECT row_number() OVER () AS row_key, * FROM (
            SELECT is_fraud, {", ".join(INPUT_FIELDS)} FROM {TXNS_WITH_IDENTITY} UNION ALL BY NAME SELECT * FROM accepted))""",
    FEATURES_CTE,
)

WARM_ONLINE_STATE = build_query(
    BOUNDS_CTE,
    _build_entities_cte(f"{TXNS_WITH_IDENTITY} WHERE NOT {IS_LIVE}"),
    "SELECT * EXCLUDE oldest_recent_dt FROM entities",
)

STREAM_VELOCITY = build_query(
    PAYMENTS_CTE,
    FEATURES_CTE,
    f"SELECT transaction_id, {', '.join(VELOCITY_FEATURES + AMOUNT_FEATURES)} FROM features",
)

STREAM_NOVELTY = build_query(
    *_WARM_STATE_CTES,
    f"SELECT request_id, transaction_id, uid, {', '.join(NOVELTY_FEATURES)} FROM features WHERE request_id IS NOT NULL",
)

STREAM_STATE_RETENTION = build_query(
    _build_accepted_requests_cte("(FROM card_txns LIMIT 0)"),
    _build_entities_cte("accepted"),
    "SELECT * EXCLUDE (amt_sumsq, devices, emails) FROM entities",
)

STREAM_SCORE_REQUESTS = build_query(
    *(
        *_WARM_STATE_CTES,
        wanted(SERVED_VERSION, "request_id IS NOT NULL"),
        FEATURE_VALUES_CTE,
        SCORES_CTE,
        CONTRIBUTIONS_CTE,
    ),
    """explained AS (
        SELECT row_key,
               coalesce(list(feature ORDER BY credit_rank) FILTER (credit > 0 AND credit_rank <= 3), []) AS reasons
        FROM credits GROUP BY row_key)""",
    """SELECT request_id,
           CASE WHEN score IS NOT NULL THEN 'scored' WHEN transaction_id IS NOT NULL THEN 'late'
                ELSE 'invalid' END AS status,
           transaction_id, card1_cnt_24h, uid_n_prev, score, decision, reasons
    FROM score_requests LEFT JOIN (SELECT request_id, transaction_id FROM valid_requests) USING (request_id)
    LEFT JOIN (SELECT request_id, card1_cnt_24h, uid_n_prev, score, decision, reasons
               FROM features JOIN scores USING (row_key) JOIN explained USING (row_key)) USING (request_id)""",
)

STREAM_MODEL_REFRESH = build_query(
    *_WARM_STATE_CTES,
    f"""wanted AS (
        SELECT row_key, {champion_at("received_at", "<=")} AS model_version
        FROM payments WHERE request_id IS NOT NULL)""",
    *(FEATURE_VALUES_CTE, SCORES_CTE),
    """SELECT request_id, transaction_id, model_version, card1_n_prev, score, decision
    FROM features JOIN scores USING (row_key)""",
)

STREAM_INGEST_LABELS = build_query(
    """lists AS (
        SELECT post_id, received_at,
               CASE WHEN json_valid(payload) THEN json_extract(payload, '$.labels[*]') END AS items
        FROM label_posts)""",
    f"""posted AS (
        SELECT post_id, received_at, label_no, {json_number("(item -> 'transaction_id')")} AS id,
               {json_number("(item -> 'is_fraud')")} AS label, {json_number("(item -> 'transaction_dt')")} AS dt,
               coalesce(json_type(item -> 'transaction_dt'), 'NULL') = 'NULL' AS undated
        FROM (SELECT post_id, received_at, unnest(items) AS item, generate_subscripts(items, 1) AS label_no
              FROM lists))""",
    f"""SELECT post_id, label_no::INT AS label_no, id::BIGINT AS transaction_id, label::INT AS is_fraud,
           dt::BIGINT AS transaction_dt, received_at
    FROM posted WHERE post_id NOT IN (
        SELECT post_id FROM posted WHERE NOT coalesce(
            label_no <= 10000 AND id >= 0 AND {is_integer("id")} AND label IN (0, 1)
            AND (undated OR {is_integer("dt")}), false))""",
)

STREAM_LABEL_UPSERT = build_query(
    *(LATEST_PREDICTIONS_CTE, LATEST_LABELS_CTE),
    """SELECT transaction_id, logged_at, model_version, score, decision, is_fraud, received_at
    FROM latest_predictions LEFT JOIN latest_labels USING (transaction_id)""",
)

APPEND_PREDICTION_LOG = """
SELECT transaction_id, logged_at, model_version, score, decision, uid_amt_zscore, length(payload)::INT AS payload_length
FROM prediction_log"""


def _build_window_start_sql(
    timestamp_col: str, slide_seconds: int, num_windows: int = 1
) -> str:
    """Build SQL for the start times of the ``num_windows`` windows, ``slide_seconds`` apart, containing ``timestamp_col``."""
    return f"to_timestamp((epoch_us({timestamp_col}) // {slide_seconds * 1_000_000} - unnest(range({num_windows}))) * {slide_seconds})"


def _build_ticks_cte(log_table: str, timestamp_col: str) -> str:
    return f"ticks AS (SELECT DISTINCT {_build_window_start_sql(timestamp_col, 300)} + INTERVAL 5 MINUTE AS tick_at FROM {log_table})"


_PREDICTIONS_AT_TICK_CTE = """predictions_at AS (
    SELECT * EXCLUDE payload FROM ticks JOIN prediction_log ON logged_at < tick_at
    QUALIFY row_number() OVER (PARTITION BY tick_at, transaction_id ORDER BY logged_at DESC) = 1)"""

STREAM_DRIFT_SERIES = build_query(
    *(_build_ticks_cte("prediction_log", "logged_at"), _PREDICTIONS_AT_TICK_CTE),
    f"checks AS (SELECT tick_at, {champion_at('tick_at', '<')} AS model_version FROM ticks)",
    "reference_rows AS (SELECT * FROM drift_reference JOIN checks USING (model_version))",
    f"""current_rows AS (
        SELECT * FROM predictions_at JOIN checks USING (tick_at, model_version)
        QUALIFY row_number() OVER (PARTITION BY tick_at {ORDER_BY_EVENT_DESC}) <= 5000)""",
    *(build_distances_sql("tick_at"), build_drift_alarms_sql("tick_at")),
    "SELECT tick_at, model_version, current_rows, status, drifted_share, score_drift, drift_detected FROM alarms",
)

STREAM_PERFORMANCE_SERIES = build_query(
    *(_build_ticks_cte("label_log", "received_at"), _PREDICTIONS_AT_TICK_CTE),
    """labels_at AS (
        SELECT tick_at, transaction_id, is_fraud FROM ticks JOIN label_log ON received_at < tick_at
        QUALIFY row_number() OVER (PARTITION BY tick_at, transaction_id
            ORDER BY received_at DESC, is_fraud DESC) = 1)""",
    f"""labelled AS (
        SELECT tick_at, score, decision, is_fraud FROM predictions_at JOIN labels_at USING (tick_at, transaction_id)
        QUALIFY row_number() OVER (PARTITION BY tick_at {ORDER_BY_EVENT_DESC}) <= 10000)""",
    f"SELECT * EXCLUDE (roc_auc, fraud_rate) FROM ({performance('labelled', 'tick_at', 'ticks')})",
)

STREAM_DECISION_RATES = f"""
SELECT window_start, count(*) FILTER (decision = 'approve') AS n_approve,
       count(*) FILTER (decision = 'review') AS n_review,
       count(*) FILTER (decision = 'block') AS n_block, count(*) / 60 AS rows_per_second,
       n_review / count(*) AS review_share,
       n_block / count(*) AS block_share, review_share + block_share AS flag_share,
       list_sort(list(DISTINCT model_version)) AS model_versions
FROM (SELECT {_build_window_start_sql("logged_at", 5, 12)} AS window_start, decision, model_version FROM prediction_log)
GROUP BY window_start"""

STREAM_ERROR_RATES = build_query(
    VALIDATED_REQUESTS_CTE,
    f"""SELECT window_start, count(*) AS n_requests, count(*) FILTER (len(bad_fields) > 0) AS n_invalid,
           count(*) FILTER (bad_fields = ['payload']) AS n_unreadable, n_invalid / 60 AS errors_per_second
    FROM (SELECT {_build_window_start_sql("received_at", 60)} AS window_start, bad_fields FROM checked_requests)
    GROUP BY window_start""",
)

STREAM_SCORE_HISTOGRAM = f"""
SELECT window_start, bucket_no::INT AS bucket_no, upper_bound, count(*) FILTER (score <= upper_bound) AS n_at_most
FROM (SELECT {_build_window_start_sql("logged_at", 300)} AS window_start, score FROM prediction_log),
     unnest({list(BUCKETS["score"])}::DOUBLE[]) WITH ORDINALITY buckets(upper_bound, bucket_no)
GROUP BY ALL"""

_QUANTILE_ESTIMATE_TEMPLATE = """coalesce(min(low + (high - low) * ({0} * n_rows / 100 - below) / (upto - below))
    FILTER (100 * below < {0} * n_rows AND 100 * upto >= {0} * n_rows), max(high)) AS p{0}"""

STREAM_BUCKET_QUANTILES = build_query(
    f"""observed AS (
        UNPIVOT (SELECT {_build_window_start_sql("logged_at", 60)} AS window_start, score, latency_ms FROM prediction_log)
        ON score, latency_ms INTO NAME metric VALUE value)""",
    f"""buckets(metric, high) AS (
        VALUES {", ".join(f"('{name}', {bound}::DOUBLE)" for name, bounds in BUCKETS.items() for bound in bounds)})""",
    """counted AS (
        SELECT *, lag(high, 1, 0) OVER rising AS low, lag(upto, 1, 0) OVER rising AS below
        FROM (SELECT window_start, metric, high, count(*) AS n_rows, avg(value) AS mean_value,
                     count(*) FILTER (value <= high) AS upto FROM observed JOIN buckets USING (metric) GROUP BY ALL)
        WINDOW rising AS (PARTITION BY window_start, metric ORDER BY high))""",
    f"""SELECT window_start, metric, max(n_rows) AS n_rows, max(mean_value) AS mean_value,
           {", ".join(map(_QUANTILE_ESTIMATE_TEMPLATE.format, PERCENTILES))}
    FROM counted GROUP BY window_start, metric""",
)

STREAM_LABEL_RATE = f"""
SELECT window_start, count(*) AS n_labels, sum(is_fraud)::BIGINT AS n_frauds, avg(is_fraud) AS fraud_share
FROM (SELECT {_build_window_start_sql("received_at", 60, 5)} AS window_start, is_fraud FROM label_log) GROUP BY window_start"""

# Covers only the model-independent columns of the unattended service's per-tick output.
LONG_FEED_TICKS = build_query(
    "score_requests AS (FROM long_score_requests)",
    "label_posts AS (FROM long_label_posts)",
    _build_accepted_requests_cte("card_txns"),
    f"received AS MATERIALIZED ({STREAM_INGEST_LABELS})",
    """windows AS (
        SELECT DISTINCT (epoch_us(received_at) // 300000000 + 1) * 300 AS tick
        FROM (SELECT received_at FROM score_requests UNION ALL SELECT received_at FROM label_posts))""",
    "span AS (SELECT unnest(range(min(tick), max(tick), 300)) AS tick FROM windows)",
    """ticks AS (
        SELECT to_timestamp(tick) AS tick_at
        FROM (FROM windows UNION FROM span WHERE strftime(to_timestamp(tick), '%a %H:%M') = 'Sun 03:00'))""",
    """SELECT tick_at, (SELECT count(*) FROM accepted WHERE received_at < tick_at) AS scored_rows,
           (SELECT count(DISTINCT transaction_id) FROM accepted a JOIN received r USING (transaction_id)
            WHERE greatest(a.received_at, r.received_at) < tick_at) AS labelled_rows
    FROM ticks""",
)
