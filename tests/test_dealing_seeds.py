"""Tests for partitioning seed history across state pages. All payments are synthetic."""

from tests.support import settings
from txrisk.operators.entity_state import to_entity_cells
from txrisk.streaming import state


def test_each_page_gets_one_seed_batch_regardless_of_task_count(spark, monkeypatch):
    payments_df = spark.range(2_000).selectExpr(
        *("id AS transaction_id", "id AS transaction_dt", "id % 500 AS card1"),
        *("10d AS transaction_amt", "double(NULL) AS addr1", "double(NULL) AS d1"),
    )
    monkeypatch.setattr(state, "_answers", lambda batches_df, *_: batches_df)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        batches = state.earlier_events(
            to_entity_cells(payments_df).selectExpr("*", "true AS is_seed"), 16
        ).collect()
    assert sorted(batch.page for batch in batches) == list(range(16))
