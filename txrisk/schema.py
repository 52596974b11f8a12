"""Column names and schemas for payment fields, model features and stored tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _make_numbered_columns(
    prefix: str, numbers: Iterable[int], width: int = 1
) -> tuple[str, ...]:
    return tuple(f"{prefix}{number:0{width}d}" for number in numbers)


# Sort key that defines a strict event-time ordering of payments.
EVENT_ORDER = ("transaction_dt", "transaction_id")

COUNT_COLUMNS = _make_numbered_columns("c", range(1, 15))
TIMEDELTA_COLUMNS = _make_numbered_columns("d", range(1, 16))
MATCH_COLUMNS = _make_numbered_columns("m", range(1, 10))
VENDOR_COLUMNS = _make_numbered_columns("v", range(1, 340))

# Numeric fields that every model uses without transformation.
NUMERIC_FIELDS = (
    *(
        "transaction_amt",
        "card1",
        "card2",
        "card3",
        "card5",
        "addr1",
        "addr2",
        "dist1",
        "dist2",
    ),
    *COUNT_COLUMNS,
    *TIMEDELTA_COLUMNS,
    *_make_numbered_columns(
        "id_", (1, 2, 3, 4, 5, 6, 9, 10, 11, 13, 14, 17, 19, 20), width=2
    ),
)

# Default vendor columns in a scoring request; a model may require additional ones.
REQUEST_VENDOR_COLUMNS = _make_numbered_columns("v", range(5, 340, 5))

# Fixed numeric encodings for the flag columns.
_TRUE_FALSE_CODES = {"F": 0, "T": 1}
_FOUND_CODES = {"NotFound": 0, "Found": 1}
FLAG_CODES = {
    "m1": _TRUE_FALSE_CODES,
    "m2": _TRUE_FALSE_CODES,
    "m3": _TRUE_FALSE_CODES,
    "m4": {"M0": 0, "M1": 1, "M2": 2},
    "m5": _TRUE_FALSE_CODES,
    "m6": _TRUE_FALSE_CODES,
    "m7": _TRUE_FALSE_CODES,
    "m8": _TRUE_FALSE_CODES,
    "m9": _TRUE_FALSE_CODES,
    "id_12": _FOUND_CODES,
    "id_15": {"Unknown": 0, "Found": 1, "New": 2},
    "id_16": _FOUND_CODES,
    "id_28": {"Found": 1, "New": 2},
    "id_29": _FOUND_CODES,
    "id_35": _TRUE_FALSE_CODES,
    "id_36": _TRUE_FALSE_CODES,
    "id_37": _TRUE_FALSE_CODES,
    "id_38": _TRUE_FALSE_CODES,
    "device_type": {"desktop": 0, "mobile": 1},
}

# Categorical columns for frequency encoding (share of training rows) and target encoding (fraud rate).
FREQUENCY_COLUMNS = (
    *("card1", "card2", "card4", "card6", "addr1", "p_emaildomain", "r_emaildomain"),
    *("device_info", "product_cd", "id_30", "id_31", "id_33"),
)
TARGET_COLUMNS = (
    *("card1", "card4", "card6", "p_emaildomain", "r_emaildomain"),
    *("device_info", "device_type", "product_cd"),
)
CATEGORY_COLUMNS = tuple(dict.fromkeys(FREQUENCY_COLUMNS + TARGET_COLUMNS))
TEXT_FIELDS = tuple(
    name
    for name in dict.fromkeys((*CATEGORY_COLUMNS, *FLAG_CODES))
    if name not in NUMERIC_FIELDS
)

# Lookback windows for the velocity features, in seconds.
WINDOWS = {"1h": 3_600, "24h": 86_400, "7d": 604_800}
RETENTION_SECONDS = max(WINDOWS.values())

MAPPED_FEATURES = tuple(f"{column}_map" for column in FLAG_CODES)
ROW_FEATURES = ("hour_of_day", "dow", "log_amt", "amt_cents", "email_match")
VELOCITY_FEATURES = tuple(
    f"{entity}_{measure}"
    for entity in ("card1", "uid")
    for measure in (
        *(f"{agg}_{window}" for window in WINDOWS for agg in ("cnt", "amt")),
        "n_prev",
        "secs_since_last",
    )
)
AMOUNT_FEATURES = (
    "uid_amt_mean_prev",
    "uid_amt_std_prev",
    "uid_amt_to_mean",
    "uid_amt_zscore",
)
NOVELTY_FEATURES = (
    "uid_n_devices_prev",
    "uid_device_is_new",
    "uid_n_emails_prev",
    "uid_email_is_new",
)
HISTORY_FEATURES = VELOCITY_FEATURES + AMOUNT_FEATURES + NOVELTY_FEATURES
ENGINEERED_FEATURES = ROW_FEATURES + HISTORY_FEATURES
FREQUENCY_FEATURES = tuple(f"{column}_freq" for column in FREQUENCY_COLUMNS)
TARGET_FEATURES = tuple(f"{column}_te" for column in TARGET_COLUMNS)
ENCODED_FEATURES = FREQUENCY_FEATURES + TARGET_FEATURES

# Features included in every prediction log.
LOGGED_FEATURES = (
    *(
        "transaction_amt",
        "card2",
        "addr1",
        "dist1",
        "c1",
        "c2",
        "c5",
        "c13",
        "d2",
        "d15",
    ),
    *("v20", "v90", "v250", "v325"),
    *(
        "card1_cnt_1h",
        "card1_amt_7d",
        "uid_cnt_24h",
        "uid_amt_zscore",
        "uid_device_is_new",
    ),
    *(
        "card1_freq",
        "p_emaildomain_freq",
        "device_info_freq",
        "card1_te",
        "device_info_te",
    ),
)


def get_model_features(
    vendor_columns: Iterable[str] = REQUEST_VENDOR_COLUMNS,
) -> tuple[str, ...]:
    """Return the feature names, in vector order, for a model that uses the given vendor columns."""
    return (
        *NUMERIC_FIELDS,
        *vendor_columns,
        *MAPPED_FEATURES,
        *ROW_FEATURES,
        *HISTORY_FEATURES,
        *ENCODED_FEATURES,
    )


def get_vendor_input_columns(feature_names: Iterable[str]) -> tuple[str, ...]:
    """Return the vendor columns to read from requests: the defaults plus any in ``feature_names``."""
    required_columns = {*REQUEST_VENDOR_COLUMNS, *feature_names}
    return tuple(name for name in VENDOR_COLUMNS if name in required_columns)


def _build_struct_type(
    names: Iterable[str],
    default_type: DataType,
    type_overrides: Mapping[DataType, Iterable[str]],
) -> StructType:
    column_types = {
        name: data_type
        for data_type, columns in type_overrides.items()
        for name in columns
    }
    return StructType(
        [StructField(name, column_types.get(name, default_type)) for name in names]
    )


TRANSACTIONS_SCHEMA = _build_struct_type(
    (
        *(
            "transaction_id",
            "is_fraud",
            "transaction_dt",
            "transaction_amt",
            "product_cd",
        ),
        *_make_numbered_columns("card", range(1, 7)),
        *("addr1", "addr2", "dist1", "dist2", "p_emaildomain", "r_emaildomain"),
        *COUNT_COLUMNS,
        *TIMEDELTA_COLUMNS,
        *MATCH_COLUMNS,
        *VENDOR_COLUMNS,
    ),
    DoubleType(),
    {
        LongType(): ("transaction_id", "is_fraud", "transaction_dt", "card1"),
        StringType(): TEXT_FIELDS,
    },
)

IDENTITY_SCHEMA = _build_struct_type(
    (
        "transaction_id",
        *_make_numbered_columns("id_", range(1, 39), width=2),
        "device_type",
        "device_info",
    ),
    DoubleType(),
    {
        LongType(): ("transaction_id",),
        StringType(): (*TEXT_FIELDS, "id_23", "id_27", "id_34"),
    },
)

NUMERIC_COLUMNS = frozenset(
    field.name
    for field in (*TRANSACTIONS_SCHEMA, *IDENTITY_SCHEMA)
    if field.dataType != StringType()
)

_LOGGED_FEATURES_DDL = ", ".join(f"{name} float" for name in LOGGED_FEATURES)

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "card_txns": TRANSACTIONS_SCHEMA,
    "txn_identity": IDENTITY_SCHEMA,
    "score_requests": "request_id bigint, received_at timestamp, payload string",
    "label_posts": "post_id bigint, received_at timestamp, payload string",
    "prediction_log": f"""transaction_id bigint, transaction_dt bigint, logged_at timestamp, model_version string,
        score double, decision string, latency_ms double, payload string, {_LOGGED_FEATURES_DDL}""",
    "label_log": "transaction_id bigint, is_fraud bigint, transaction_dt bigint, received_at timestamp",
    "drift_reference": f"model_version string, score double, is_fraud bigint, {_LOGGED_FEATURES_DDL}",
    "model_versions": """model_version string, registered_at timestamp, feature_names array<string>,
        monitor_columns array<string>, knot_x array<double>, knot_y array<double>, review_threshold double,
        block_threshold double, target_prior double, latency_p95_ms double, learning_rate double,
        max_leaves bigint, min_leaf_rows bigint, feature_share double, row_share double""",
    "model_nodes": """model_version string, tree_no bigint, node_no bigint, is_leaf boolean, feature string,
        threshold double, missing_type string, default_left boolean, left_node bigint, right_node bigint,
        node_value double, gain double, cover bigint""",
    "model_encoders": "model_version string, feature string, category_key string, encoded double",
    "retrain_runs": """challenger_version string, run_at timestamp, run_trigger string, champion_version string,
        holdout_rows bigint, holdout_frauds bigint, champion_pr_auc double, challenger_pr_auc double,
        challenger_latency_p95_ms double, decision string, reason string, champion_cost double,
        challenger_cost double, drift_summary string""",
}
TABLE_SCHEMAS |= {
    f"long_{table}": TABLE_SCHEMAS[table] for table in ("score_requests", "label_posts")
}
