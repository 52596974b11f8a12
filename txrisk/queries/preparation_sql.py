"""DuckDB reference queries for :mod:`txrisk.queries.preparation`."""

from txrisk.queries.inputs_sql import (
    BOUNDS_CTE,
    VALIDATED_REQUESTS_CTE,
    IS_TRAIN,
    build_query,
)
from txrisk.schema import TRANSACTIONS_SCHEMA, VENDOR_COLUMNS

TIME_SPLIT = build_query(
    BOUNDS_CTE,
    """spans AS (
        SELECT 'train' AS split_name, (SELECT min(transaction_dt) FROM card_txns) AS start_dt, valid_start AS end_dt
        FROM bounds
        UNION ALL SELECT 'valid', valid_start, test_start FROM bounds
        UNION ALL SELECT 'test', test_start, NULL FROM bounds
        UNION ALL SELECT 'live', live_start, NULL FROM bounds)""",
    """SELECT split_name, start_dt, count(*) AS n_rows,
           (TIMESTAMP '2017-11-30' + to_seconds(min(transaction_dt)))::DATE AS first_date,
           (TIMESTAMP '2017-11-30' + to_seconds(max(transaction_dt)))::DATE AS last_date,
           if(split_name = 'live', NULL, round(avg(is_fraud), 5)) AS fraud_rate
    FROM spans JOIN card_txns ON transaction_dt >= start_dt AND (end_dt IS NULL OR transaction_dt < end_dt)
    GROUP BY split_name, start_dt""",
)

_INTEGER_COLUMNS = [
    field.name for field in TRANSACTIONS_SCHEMA if field.dataType.typeName() == "long"
]
_NUMERIC_COLUMNS = [
    field.name for field in TRANSACTIONS_SCHEMA if field.dataType.typeName() != "string"
]

DOWNCAST_TYPES = f"""
SELECT *, CASE WHEN column_name = 'transaction_amt' THEN 'double' WHEN column_name NOT IN {_INTEGER_COLUMNS} THEN 'float'
               WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
               WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
               WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int' ELSE 'bigint' END AS narrow_type
FROM (SELECT column_name, min(value) AS min_value, max(value) AS max_value
      FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS column_name, unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS value FROM card_txns)
      GROUP BY column_name)"""

CARD_SAMPLE = """
SELECT transaction_id, card1, transaction_dt, transaction_amt, is_fraud::INT AS is_fraud FROM card_txns
WHERE (card1::HUGEINT * 2654435761 % 4294967296 + 4294967296) % 4294967296 / 4294967296 < 0.2"""

LABELS_AS_OF = """
SELECT transaction_id, transaction_dt + 172800 AS label_due_dt,
       if(transaction_dt + 172800 <= max(transaction_dt) OVER (), is_fraud::INT, NULL) AS known_label
FROM card_txns"""

ORDER_KEY_CHECK = """
SELECT transaction_dt, transaction_id, count(*) AS n_rows, count(DISTINCT logged_at) AS n_scorings,
       count(DISTINCT model_version) AS n_versions
FROM prediction_log GROUP BY ALL HAVING n_rows > 1"""

VALIDATE_REQUESTS = build_query(
    VALIDATED_REQUESTS_CTE,
    "SELECT request_id, len(bad_fields) = 0 AS is_valid, bad_fields FROM checked_requests",
)

PAIRWISE_CORRELATION = build_query(
    BOUNDS_CTE,
    f"""signals AS (
        SELECT * FROM (SELECT transaction_id, unnest(range(1, {len(VENDOR_COLUMNS) + 1})) AS number,
                              unnest([{", ".join(VENDOR_COLUMNS)}]) AS value FROM card_txns WHERE {IS_TRAIN})
        WHERE value IS NOT NULL)""",
    """measured AS (
        SELECT x.number AS a, y.number AS b, count(*) AS n_rows, abs(corr(x.value, y.value)) AS r
        FROM signals x JOIN signals y ON x.transaction_id = y.transaction_id AND x.number < y.number GROUP BY ALL)""",
    f"""SELECT 'v' || a AS column_a, 'v' || b AS column_b, coalesce(n_rows, 0) AS n_rows,
           if(isfinite(r), least(r, 1), 0) AS abs_corr
    FROM (SELECT a, unnest(range(a + 1, {len(VENDOR_COLUMNS) + 1})) AS b FROM range(1, {len(VENDOR_COLUMNS)}) t(a))
    LEFT JOIN measured USING (a, b)""",
)
