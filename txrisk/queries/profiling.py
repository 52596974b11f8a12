"""Data profiling queries for the labelled transactions."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import profile
from txrisk.queries import inputs
from txrisk.schema import VENDOR_COLUMNS


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and class weights for the full dataset and the training split."""
    scopes = {"all": "true", "train": inputs.bounds(spark, data_dir).condition("train")}
    return profile.class_balance(inputs.transactions(spark, data_dir), scopes)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily transaction count and fraud rate, with a seven-day rolling mean of the rate."""
    return profile.daily_volume(inputs.transactions(spark, data_dir))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the amount for fraudulent and legitimate transactions."""
    return profile.amount_summary(inputs.transactions(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of the log amount for each label."""
    return profile.amount_histogram(inputs.transactions(spark, data_dir))


def category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and fraud rate of the most frequent products, card networks, card types and device types."""
    return profile.category_risk(
        inputs.payments(spark, data_dir),
        ("product_cd", "card4", "card6", "device_type"),
    )


def top_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve most frequent purchaser email domains, ranked by fraud rate."""
    return profile.top_category_rates(
        inputs.transactions(spark, data_dir), "p_emaildomain"
    )


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and fraud rate of transactions with and without identity data."""
    return profile.identity_coverage(inputs.payments(spark, data_dir))


def uid_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transaction count and label purity of pseudo-users."""
    return profile.pseudo_user_purity(inputs.transactions(spark, data_dir))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every transaction and identity column."""
    return profile.null_rates(
        inputs.transactions(spark, data_dir), inputs.read_identity(spark, data_dir)
    )


def null_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vendor columns by null rate."""
    return profile.group_columns_by_null_rate(
        inputs.transactions(spark, data_dir).selectExpr(*VENDOR_COLUMNS)
    )
