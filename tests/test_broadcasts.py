"""Tests for the encoders' broadcast behavior. All payments are synthetic."""

import pytest

from tests.forests import leaf, split
from tests.payments import SCHEMA, make_payments
from tests.support import count_executed_broadcasts, keyed, settings
from txrisk.operators.encoding import CategoryCounts
from txrisk.session import (
    BROADCAST_BYTES_KEY,
    MIN_TASK_ROWS_KEY,
    create_df_from_records,
)

FEATURES = ("card1_freq", "addr1_freq", "card1_te", "device_info_te")


@pytest.fixture
def payments(spark):
    return create_df_from_records(spark, make_payments(200), SCHEMA)


@pytest.mark.parametrize("task_rows, hot_key_tables", [(1_000, 0), (10, 1)])
def test_encodings_over_size_limit_are_not_broadcast(
    spark, payments, task_rows, hot_key_tables
):
    counts = CategoryCounts(payments, FEATURES)
    feature_names = ["card1_freq", "card1_te"]
    expected = keyed(
        counts.encoders().apply(payments, feature_names, ["transaction_id"])
    )
    with settings(spark, {BROADCAST_BYTES_KEY: 1, MIN_TASK_ROWS_KEY: task_rows}):
        encoded_df = counts.encoders().apply(
            payments, feature_names, ["transaction_id"]
        )
        assert (
            count_executed_broadcasts(encoded_df) == hot_key_tables
            and keyed(encoded_df) == expected
        )
