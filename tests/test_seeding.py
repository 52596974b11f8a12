"""Tests for building the initial streaming state from historical payments. All payments are synthetic."""

import re
from collections import Counter

from tests.payments import HOT_CARD_ID, SCHEMA, make_payments
from tests.support import get_physical_plan, settings
from txrisk.operators.entity_state import to_entity_cells, build_initial_state
from txrisk.schema import RETENTION_SECONDS
from txrisk.session import MIN_TASK_ROWS_KEY, create_df_from_records


def test_unskewed_cards_aggregate_with_one_shuffle_and_no_join(spark):
    plan = get_physical_plan(
        build_initial_state(create_df_from_records(spark, make_payments(200), SCHEMA))
    )
    # The second shuffle finds each card's last position.
    assert (
        len(re.findall(r"Exchange hashpartitioning", plan)) == 2 and "Join" not in plan
    )


def test_initial_state_matches_reference_sums_with_and_without_hot_keys(spark):
    records = make_payments(300)
    records += records[:20] + [
        payment | {"card1": None}
        for payment in records
        if payment["card1"] == HOT_CARD_ID
    ]
    payments_df = create_df_from_records(spark, records, SCHEMA)
    latest_dt_by_entity = {}
    expected = {}
    cells = sorted(
        to_entity_cells(payments_df).collect(), key=lambda cell: -cell.transaction_dt
    )
    for cell in cells:
        is_recent = (
            cell.transaction_dt
            >= latest_dt_by_entity.setdefault(cell.entity_key, cell.transaction_dt)
            - RETENTION_SECONDS
        )
        key = (*cell[:4], cell.transaction_dt if is_recent else None)
        max_dt, count, amt_sum, amt_sq_sum = expected.get(
            key, (cell.transaction_dt, 0, 0, 0)
        )
        expected[key] = max_dt, count + 1, amt_sum + cell.amt, amt_sq_sum + cell.amt_sq
    for min_task_rows in (1_000, 10):
        with settings(spark, {MIN_TASK_ROWS_KEY: min_task_rows}):
            state_rows = (
                build_initial_state(payments_df)
                .where("entity_key IS NOT NULL")
                .drop("transaction_id")
                .collect()
            )
        assert Counter(map(tuple, state_rows)) == Counter(
            (*key[:4], *sums) for key, sums in expected.items()
        )
