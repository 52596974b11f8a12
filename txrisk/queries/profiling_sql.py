"""DuckDB reference queries for :mod:`txrisk.queries.profiling`."""

from txrisk.queries.inputs_sql import (
    BOUNDS_CTE,
    IS_TRAIN,
    TXNS_WITH_IDENTITY,
    UID,
    build_query,
)

CLASS_BALANCE = build_query(
    BOUNDS_CTE,
    f"""counts AS (
        SELECT 'all' AS scope, count(*) FILTER (is_fraud = 0) AS n_legit, count(*) FILTER (is_fraud = 1) AS n_fraud
        FROM card_txns
        UNION ALL
        SELECT 'train', count(*) FILTER (is_fraud = 0), count(*) FILTER (is_fraud = 1)
        FROM card_txns WHERE {IS_TRAIN})""",
    """SELECT *, n_fraud / nullif(n_legit + n_fraud, 0) AS fraud_rate, 1 - fraud_rate AS never_fraud_accuracy,
           n_legit / greatest(n_fraud, 1) AS fraud_weight, sqrt(fraud_weight) AS sqrt_fraud_weight FROM counts""",
)

DAILY_VOLUME = """
SELECT *, if(row_number() OVER (ORDER BY day_no) >= 7, avg(fraud_rate) OVER (ORDER BY day_no ROWS 6 PRECEDING), NULL)
          AS rolling_fraud_rate
FROM (SELECT transaction_dt // 86400 AS day_no, count(*) AS n_rows, avg(is_fraud) AS fraud_rate
      FROM card_txns GROUP BY ALL)"""

AMOUNT_SUMMARY = """
SELECT is_fraud::INT AS is_fraud, count(*) AS n_rows, avg(transaction_amt) AS mean_amt,
       stddev_samp(transaction_amt) AS std_amt, min(transaction_amt) AS min_amt,
       quantile_cont(transaction_amt, 0.25) AS p25_amt, quantile_cont(transaction_amt, 0.5) AS p50_amt,
       quantile_cont(transaction_amt, 0.75) AS p75_amt, max(transaction_amt) AS max_amt
FROM card_txns GROUP BY ALL"""

AMOUNT_HISTOGRAM = build_query(
    "logs AS (SELECT is_fraud, ln(1 + transaction_amt) AS x FROM card_txns)",
    """spans AS (
        SELECT is_fraud, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low,
               max(x) + pad AS high, (high - low) / 80 AS width
        FROM logs GROUP BY is_fraud)""",
    """bins AS (
        SELECT *, low + bin_no * width AS bin_low, if(bin_no = 79, high, low + (bin_no + 1) * width) AS bin_high
        FROM (SELECT *, unnest(range(80))::INT AS bin_no FROM spans))""",
    """SELECT bins.is_fraud::INT AS is_fraud, bin_no, bin_low, bin_high, count(x) AS n_rows,
           count(x) / any_value(total * width) AS density
    FROM bins LEFT JOIN logs ON logs.is_fraud = bins.is_fraud AND x >= bin_low AND (x < bin_high OR bin_no = 79)
    GROUP BY ALL""",
)

CATEGORY_RISK = f"""
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST)::INT AS size_rank,
       category, count(*) AS n_rows, avg(is_fraud) AS fraud_rate
FROM (SELECT is_fraud, product_cd, card4, card6, device_type FROM {TXNS_WITH_IDENTITY})
UNPIVOT INCLUDE NULLS (category FOR column_name IN (product_cd, card4, card6, device_type))
GROUP BY column_name, category QUALIFY size_rank <= 8"""

TOP_EMAIL_DOMAINS = """
SELECT *, row_number() OVER (ORDER BY fraud_rate, p_emaildomain)::INT AS rate_rank
FROM (SELECT p_emaildomain, count(*) AS n_rows, avg(is_fraud) AS fraud_rate FROM card_txns
      WHERE p_emaildomain IS NOT NULL GROUP BY ALL ORDER BY n_rows DESC, p_emaildomain LIMIT 12)"""

IDENTITY_COVERAGE = """
SELECT transaction_id IN (SELECT transaction_id FROM txn_identity WHERE id_01 IS NOT NULL) AS covered,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM card_txns) AS row_share, avg(is_fraud) AS fraud_rate
FROM card_txns GROUP BY covered"""

UID_PURITY = f"""
SELECT count(*) AS n_uids, median(size) AS median_size, avg((size > 1)::INT) AS repeat_share,
       count(*) FILTER (size >= 5) AS n_large, avg((frauds IN (0, size))::INT) FILTER (size >= 5) AS pure_share
FROM (SELECT count(*) AS size, sum(is_fraud) AS frauds FROM card_txns GROUP BY {UID})"""

NULL_RATES = f"""
SELECT column_name, total - filled AS n_null, (total - filled) / total AS null_rate
FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM (SELECT * FROM {TXNS_WITH_IDENTITY}))
      ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled)"""

NULL_BLOCKS = f"""
SELECT round_even(100 * n_null / (SELECT count(*) FROM card_txns), 0)::INT AS null_percent, count(*)::INT AS n_columns,
       list_sort(list(column_name[2:]::INT)) AS column_numbers
FROM ({NULL_RATES}) WHERE regexp_full_match(column_name, 'v[0-9]+') GROUP BY null_percent"""
