"""Queries for row-level features, history features and categorical encodings."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.payment import encode_flag, row_feature_columns
from txrisk.operators.encoding import CategoryCounts, fold_expr
from txrisk.operators.history import history_features
from txrisk.operators.prepare import join_identity
from txrisk.plans.preparation import build_features, sliced_payments, store_encoders
from txrisk.queries import inputs
from txrisk.schema import (
    AMOUNT_FEATURES,
    EVENT_ORDER,
    FLAG_CODES,
    FREQUENCY_FEATURES,
    HISTORY_FEATURES,
    NOVELTY_FEATURES,
    ROW_FEATURES,
    TARGET_FEATURES,
    VELOCITY_FEATURES,
)
from txrisk.sources.buckets import RangeBucketer
from txrisk.sources.scratch import new_scratch_path


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pseudo-user ID and the time, amount and email features of each transaction."""
    return inputs.transactions(spark, data_dir).selectExpr(
        "transaction_id", *row_feature_columns()
    )


def velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card and pseudo-user velocity features over the hour, day and week before each transaction."""
    return history_features(inputs.transactions(spark, data_dir)).selectExpr(
        "transaction_id", *VELOCITY_FEATURES
    )


def amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each amount deviates from the pseudo-user's spending history."""
    return history_features(inputs.transactions(spark, data_dir)).selectExpr(
        "transaction_id", *AMOUNT_FEATURES
    )


def novelty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices and email domains that are new to the pseudo-user, and count those previously seen."""
    return engineered_features(spark, data_dir).selectExpr(
        "transaction_id", *NOVELTY_FEATURES
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pseudo-user ID and all 29 row and history features without reading or storing the raw columns."""
    transactions = inputs.transactions(spark, data_dir)
    payments = join_identity(transactions, inputs.read_identity(spark, data_dir))
    return history_features(payments, cards=transactions, carry=row_feature_columns())


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table and return its pseudo-user ID, row features and history features."""
    output_path = new_scratch_path(spark, "features")
    features = build_features(
        inputs.transactions(spark, data_dir),
        output_path,
        inputs.read_identity(spark, data_dir),
    )
    return features.selectExpr(
        "transaction_id", "uid", *ROW_FEATURES, *HISTORY_FEATURES
    )


def bucketed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments bucketed by time, as ingestion does, and build the feature table without reshuffling them."""
    output_dir = new_scratch_path(spark, "features")
    transactions = inputs.transactions(spark, data_dir)
    bucketer = RangeBucketer(transactions, EVENT_ORDER, transactions.count())
    payments = sliced_payments(
        transactions, inputs.read_identity(spark, data_dir), transactions, bucketer
    )
    features = build_features(
        bucketer.store(payments, f"{output_dir}/transactions"), f"{output_dir}/features"
    )
    return features.selectExpr(
        "transaction_id", "uid", *ROW_FEATURES, *HISTORY_FEATURES
    )


def value_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flag columns as fixed numeric codes."""
    flag_exprs = (f"{encode_flag(column)} AS {column}_map" for column in FLAG_CODES)
    return inputs.payments(spark, data_dir).selectExpr("transaction_id", *flag_exprs)


def fit_encoder_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the frequency and target encodings for every category in the training split."""
    train_df = inputs.payments(spark, data_dir).where(
        inputs.bounds(spark, data_dir).condition("train")
    )
    return store_encoders(train_df, new_scratch_path(spark, "encoders"))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's categories as their relative frequencies in the training split."""
    payments = inputs.payments(spark, data_dir)
    counts = CategoryCounts(
        payments.where(inputs.bounds(spark, data_dir).condition("train")),
        FREQUENCY_FEATURES,
    )
    return counts.encoders().apply(payments, FREQUENCY_FEATURES, ["transaction_id"])


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode validation and test transactions using smoothed fraud rates from the training split."""
    payments = inputs.payments(spark, data_dir)
    is_train = inputs.bounds(spark, data_dir).condition("train")
    encoders = CategoryCounts(payments.where(is_train), TARGET_FEATURES).encoders()
    return encoders.apply(
        payments.where(f"NOT ({is_train})"), TARGET_FEATURES, ["transaction_id"]
    )


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode training transactions using out-of-fold fraud rates to prevent label leakage."""
    train_df = inputs.payments(spark, data_dir).where(
        inputs.bounds(spark, data_dir).condition("train")
    )
    train_df = train_df.selectExpr(
        "* EXCEPT (is_fraud)", "int(is_fraud) AS is_fraud", f"{fold_expr()} AS fold"
    )
    encoders = CategoryCounts(train_df, TARGET_FEATURES).out_of_fold()
    return encoders.apply(
        train_df, TARGET_FEATURES, ["transaction_id", "is_fraud", "fold"]
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each transaction's feature vector for the served model and count its missing values."""
    model = inputs.load_served_model(spark, data_dir)
    vectors_df = model.vectors(
        inputs.features(spark, data_dir, model.feature_names), ["transaction_id"]
    )
    return vectors_df.selectExpr(
        "*", "size(features) - size(array_compact(features)) AS n_missing"
    )
