"""DuckDB reference queries for :mod:`txrisk.queries.features`."""

from txrisk import schema
from txrisk.queries.inputs import SERVED_VERSION
from txrisk.queries.inputs_sql import (
    BOUNDS_CTE,
    CATEGORY_KEYS_CTE,
    FEATURE_VALUES_CTE,
    FEATURES_CTE,
    FLAG_COLUMNS,
    IS_TRAIN,
    TXNS_WITH_IDENTITY,
    PAYMENTS_CTE,
    FEATURE_POSITIONS_CTE,
    build_query,
    wanted,
)


def _feature_query(*feature_names: str) -> str:
    return build_query(
        PAYMENTS_CTE,
        FEATURES_CTE,
        f"SELECT transaction_id, {', '.join(feature_names)} FROM features",
    )


ROW_FEATURES = _feature_query("uid", *schema.ROW_FEATURES)
VELOCITY_WINDOWS = _feature_query(*schema.VELOCITY_FEATURES)
AMOUNT_ANOMALY = _feature_query(*schema.AMOUNT_FEATURES)
NOVELTY_FLAGS = _feature_query(*schema.NOVELTY_FEATURES)
ENGINEERED_FEATURES = _feature_query(
    "uid", *schema.ROW_FEATURES, *schema.HISTORY_FEATURES
)
BUILD_FEATURE_TABLE = ENGINEERED_FEATURES

VALUE_MAPS = f"SELECT transaction_id, {FLAG_COLUMNS} FROM {TXNS_WITH_IDENTITY}"

_ENCODER_CTES = (
    BOUNDS_CTE,
    PAYMENTS_CTE,
    CATEGORY_KEYS_CTE,
    f"train AS (SELECT count(*) AS size, avg(is_fraud) AS prior FROM card_txns WHERE {IS_TRAIN})",
    f"""codes AS (
        SELECT feature, category_key, count(*) AS n_rows,
               if(suffix(feature, '_freq'), count(*) / (SELECT size FROM train),
                  (sum(is_fraud) + 100 * (SELECT prior FROM train)) / (count(*) + 100)) AS encoded
        FROM category_keys WHERE {IS_TRAIN} GROUP BY feature, category_key)""",
)


def _encoding_query(
    feature_names: tuple[str, ...], default: str, condition: str
) -> str:
    columns = ", ".join(
        f"coalesce(max(encoded) FILTER (feature = '{name}'), {default}) AS {name}"
        for name in feature_names
    )
    return build_query(
        *_ENCODER_CTES,
        f"""SELECT row_key AS transaction_id, {columns}
        FROM category_keys LEFT JOIN codes USING (feature, category_key) WHERE {condition} GROUP BY row_key""",
    )


FIT_ENCODER_TABLES = build_query(*_ENCODER_CTES, "SELECT * FROM codes")
FREQUENCY_ENCODE = _encoding_query(schema.FREQUENCY_FEATURES, "0", "true")
TARGET_ENCODE = _encoding_query(
    schema.TARGET_FEATURES, "(SELECT prior FROM train)", f"NOT {IS_TRAIN}"
)

FEATURE_MATRIX = build_query(
    *(
        PAYMENTS_CTE,
        FEATURES_CTE,
        wanted(SERVED_VERSION),
        FEATURE_VALUES_CTE,
        FEATURE_POSITIONS_CTE,
    ),
    """SELECT row_key AS transaction_id, list(value ORDER BY place) AS features,
           count(*) FILTER (value IS NULL)::INT AS n_missing
    FROM cells JOIN places USING (model_version, feature) GROUP BY row_key""",
)

BUCKETED_FEATURE_TABLE = BUILD_FEATURE_TABLE
