import random

import numpy as np
import pytest
from txrisk.operators.timeline import SplitBounds, Timeline, compute_split_bounds
from txrisk.session import create_df_from_tuples


def make_transactions_at(spark, timestamps):
    return create_df_from_tuples(
        spark,
        [(dt, dt % 2) for dt in timestamps],
        "transaction_dt bigint, is_fraud bigint",
    )


def test_order_statistics_are_exact_over_full_integer_range(spark):
    rng = random.Random(4)
    timestamps = sorted(
        [
            0,
            0,
            2**63 - 1,
            *(2**62 + rng.randrange(10**12) for _ in range(200)),
            *[5_000] * 100,
        ]
    )
    positions = [0, 1, 2, 101, 102, 200, len(timestamps) - 1]
    order_stats = Timeline(make_transactions_at(spark, timestamps)).at(positions)
    assert order_stats == [
        (timestamps[position], timestamps.index(timestamps[position]))
        for position in positions
    ]


def test_quantiles_interpolate_and_round_down(spark):
    timestamps = [10, 20, 45, 1_000]
    assert (
        Timeline(make_transactions_at(spark, timestamps)).quantile(1 - 0.3)
        == int(np.quantile(timestamps, 0.7))
        == 140
    )
    assert Timeline(make_transactions_at(spark, [8])).quantile(0.85) == 8


def test_split_positions_are_computed_in_double_precision(spark):
    assert compute_split_bounds(make_transactions_at(spark, range(90))) == SplitBounds(
        62, 76, 83
    )


def test_tied_timestamps_stay_in_one_split_and_shift_live_boundary(spark):
    timestamps = [*range(75), *[80] * 12, *range(100, 113)]
    assert compute_split_bounds(make_transactions_at(spark, timestamps)) == SplitBounds(
        70, 80, 100
    )
