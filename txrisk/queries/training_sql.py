"""DuckDB SQL equivalents of the queries in :mod:`txrisk.queries.training` that do not fit a model."""

from txrisk.queries.inputs_sql import (
    BOUNDS_CTE,
    FEATURES_CTE,
    IS_TEST,
    IS_TRAIN,
    PAYMENTS_CTE,
    quantile,
    build_query,
)

RULES_BASELINE = build_query(
    *(BOUNDS_CTE, PAYMENTS_CTE, FEATURES_CTE),
    f"amounts AS (SELECT list(transaction_amt ORDER BY transaction_amt) AS sorted FROM card_txns WHERE {IS_TRAIN})",
    f"""SELECT *, (high_amount::INT + new_device::INT + email_mismatch::INT) / 3 AS score
    FROM (SELECT transaction_id, if({IS_TEST}, 'test', 'valid') AS split_name,
                 transaction_amt > (SELECT {quantile("sorted", "95", 100)} FROM amounts) AS high_amount,
                 coalesce(uid_device_is_new = 1, false) AS new_device,
                 coalesce(p_emaildomain <> r_emaildomain, false) AS email_mismatch
          FROM features WHERE NOT {IS_TRAIN})""",
)
