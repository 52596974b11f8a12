"""Input readers and settings shared by the queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from txrisk.models.boosting import Budget
from txrisk.models.bundle import Model
from txrisk.models.registry import Registry
from txrisk.operators.features import feature_table
from txrisk.operators.prepare import join_identity
from txrisk.operators.timeline import SplitBounds, compute_split_bounds
from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources.logs import read_log
from txrisk.sources.scratch import new_scratch_path
from txrisk.sources.tables import read_table, table_path
from txrisk.streaming.runner import read_ordered_stream, read_stream

SERVED_VERSION = "3"
FIRST_VERSION = "1"

MAX_ROUNDS_CONF = "spark.txrisk.roundCap"


def budget(spark: SparkSession) -> Budget:
    """Return the default training budget, with the maximum boosting rounds from the session config if set."""
    return Budget(round_cap=int(spark.conf.get(MAX_ROUNDS_CONF, str(Budget.round_cap))))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def read_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_identity")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions joined with their identity columns."""
    return join_identity(transactions(spark, data_dir), read_identity(spark, data_dir))


def features(
    spark: SparkSession, data_dir: str, feature_names: Iterable[str]
) -> DataFrame:
    """Build the feature table, pruned to the columns needed for the model inputs in ``feature_names``."""
    return feature_table(
        transactions(spark, data_dir), read_identity(spark, data_dir), feature_names
    )


def bounds(spark: SparkSession, data_dir: str) -> SplitBounds:
    return compute_split_bounds(transactions(spark, data_dir))


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(
        spark, table_path(data_dir, "prediction_log"), TABLE_SCHEMAS["prediction_log"]
    )


def label_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(
        spark, table_path(data_dir, "label_log"), TABLE_SCHEMAS["label_log"]
    )


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream directly from its source path."""
    return read_stream(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_request_stream(
    spark: SparkSession, data_dir: str, table: str = "score_requests"
) -> DataFrame:
    """Replay a request table as a stream of multiple micro-batches, in arrival order."""
    return read_ordered_stream(
        read_table(spark, data_dir, table), ["received_at", "request_id"], min_batches=2
    )


def load_served_model(spark: SparkSession, data_dir: str) -> Model:
    return Registry(spark, data_dir).load(SERVED_VERSION)


def scratch_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Return a registry that reads existing models from ``data_dir`` and writes to a scratch directory."""
    return Registry(spark, new_scratch_path(spark, "models"), base=data_dir)
